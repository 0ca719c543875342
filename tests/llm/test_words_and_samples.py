"""Spelling variants, importance sampling and fingerprints against plain Python.

All texts are made up for the tests, misspelt words included.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from sprintscope.llm import spelling
from sprintscope.llm.fingerprints import digest, fingerprint, likeness
from sprintscope.llm.importance import importance_sample
from sprintscope.llm.spelling import spelling_variants

# The columns after text only clash with names the operators use inside.
SCHEMA = "doc_id long, text string, word string, n long, row int, digest string, score double, bucket int, cell int"


def frame(spark, texts):
    return spark.createDataFrame([(k if k != 2 else None, t, "x", 1, 2, "y", 0.5, 3, 4) for k, t in enumerate(texts)], SCHEMA).repartition(3)


def slip(word, rng):
    at, letter = rng.randrange(len(word)), rng.choice("abcdeé")
    return rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])


def misspelt_texts(seed, n_words):
    rng = random.Random(seed)
    roots = ["".join(rng.choices("abcde", k=rng.randint(6, 9))) for _ in range(n_words)]
    words = []
    for word in roots:
        words += [word] * rng.choice([2, 20, 300])
        for _ in range(3):
            word = slip(word, rng)
            words += [word] * rng.choice([1, 2, 20])
    rng.shuffle(words)
    return [" ".join(words[k::40]) for k in range(40)]


ODD = [None, "", " \n", "Straßenbahn STRASSENBAHN straßenbahn", "É" * 9 + " " + "É" * 9 + " " + "É" * 8 + " " + "É" * 8, "z" * 30_000, "z" * 30_000 + "-" + "z" * 29_999, "x1y" * 50]


def near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1 :] == b for k in range(len(a)) if a[:k] == b[:k])


def variants(texts, times=10):
    lowered = [(t or "").encode().lower().decode() for t in texts]
    n = Counter(w for t in lowered for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= 7)
    n = {w: c for w, c in n.items() if c >= 2}
    around = {w: [v for v in n if abs(len(v) - len(w)) <= 1 and near(v, w)] for w in n}
    form = {w: min(around[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f is not None and n[f] >= times * n[w] else None for w, f in form.items()}
    out = set()
    for w in n:
        root = w
        while form[root] is not None:
            root = form[root]
        out.add((w, form[w], root, n[w], len(around[w]), n.get(form[w])))
    return out


@pytest.mark.parametrize("cell_words", [spelling.CELL_WORDS, 60])
def test_variants_match_all_pairs(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    monkeypatch.setattr(spelling, "SAMPLED_PER_CELL", min(cell_words, 20))
    monkeypatch.setattr(spelling, "LEAF_WORDS", 4)
    texts = [*ODD, *misspelt_texts(1, 150), *misspelt_texts(2, 5)[:2] * 2]
    rows = spelling_variants(frame(spark, texts)).collect()
    assert {tuple(r) for r in rows} == variants(texts)
    assert len(rows) == len(variants(texts)) > 200
    assert len({r["root"] for r in rows}) < len(rows)


def test_variants_of_nothing(spark):
    result = spelling_variants(frame(spark, []))
    assert result.columns == ["word", "form", "root", "n", "n_near", "form_n"] and result.isEmpty()
    assert spelling_variants(frame(spark, [None, "short words only"])).isEmpty()


def sample_by_hand(texts, target, percent, min_words, buckets=50, seed=7):
    def found(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
        return len(words), [zlib.crc32(f.encode()) % buckets for f in words + [" ".join(p) for p in zip(words, words[1:])]]

    own, wanted = Counter(b for t in texts for b in found(t)[1]), Counter(b for t in target for b in found(t)[1])
    n, m = sum(own.values()) + buckets, sum(wanted.values()) + buckets
    rows, able = {}, []
    for k, text in enumerate(texts):
        words, places = found(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * n / ((own[b] + 1) * m))) for b in places]
        weight = sum(gains) // len(gains) if gains else 0
        name = k if k != 2 else hashlib.sha256((text or "").encode()).hexdigest()
        h = int(hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[k if k != 2 else None] = [len(gains), weight, score, None]
        if words >= min_words:
            able.append((-score, k))
    for rank, (_, k) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        rows[k if k != 2 else None][3] = rank
    return rows


def test_importance_sample_matches_plain_python(spark):
    rng = random.Random(3)
    words = [["north", "süd", "Ost", "west1", "up"], ["red", "green", "BLUE", "grey", "42"]]
    texts = [None, "", "one two three four five six", "é" * 5000 + " b", "z" * 70 + " " + "q" * 129, *(", ".join(rng.choices(words[k % 2], k=rng.randint(0, 60))) for k in range(80))]
    texts += texts[-3:]
    target = ["red green; blue", None, "grey 42 red", ""]
    rows = importance_sample(frame(spark, texts), frame(spark, target), percent=30, min_words=6, buckets=50).collect()
    assert {r[0]: list(r[1:]) for r in rows} == sample_by_hand(texts, target, 30, 6)
    assert len(rows) == len(texts)
    colours, directions = ([r["weight"] for r in rows if r["n_features"] > 20 and 5 <= (r["doc_id"] or 0) < 85 and r["doc_id"] % 2 == k] for k in (0, 1))
    assert min(colours) > max(directions)


def test_importance_sample_of_empty_tables_and_repeats(spark):
    empty = frame(spark, [])
    assert importance_sample(empty, empty).isEmpty()
    once = frame(spark, ["a b c d"] * 4)
    rows = importance_sample(once.unionByName(once), empty, percent=50, min_words=2).collect()
    assert len(rows) == 8 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3, 4]


def test_fingerprints_follow_the_texts(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([60, 300, 2000]))) for _ in range(30)]
    edited = [a[: len(a) * 3 // 4] + b[: len(a) // 4] for a, b in zip(texts, texts[1:] + texts[:1], strict=True)]
    odd = [None, "", "a", "ab", "é", "x" * 200_000]
    pairs = [*zip(texts, edited, strict=True), *zip(texts, texts[1:], strict=False), *((t, t) for t in odd), ("", None)]
    rows = spark.createDataFrame([(k, *p, 0) for k, p in enumerate(pairs)], "k int, a string, b string, fingerprint int")
    near_pairs = [r[0] for r in rows.orderBy("k").select(likeness(fingerprint("a"), fingerprint("b"))).collect()]
    changed, other, same = near_pairs[:30], near_pairs[30:59], near_pairs[59:]
    assert all(0 <= x <= 1 for x in near_pairs) and same == [1.0] * 7
    assert all(a > b for a, b in zip(changed, other, strict=False))
    assert digest("a") != digest("b") and digest(None) == digest("") and len({len(digest(t)) for t in odd}) == 1


def test_likeness_beside_nulls(spark):
    rows = spark.createDataFrame([(digest("abc"), None), (None, None), (digest("abc"), digest("abc"))], "a string, b string")
    assert [r[0] for r in rows.coalesce(1).select(likeness("a", "b")).collect()] == [None, None, 1.0]
