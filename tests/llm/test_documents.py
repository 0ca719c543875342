"""Operators on documents, compared with plain Python on small and odd rows.

All texts, labels and benchmark items are made up for the tests.
"""

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sprintscope.llm import language_model
from sprintscope.llm import near_duplicates as near_duplicates_module
from sprintscope.llm.decontamination import contaminated, simhash
from sprintscope.llm.language_model import score_texts
from sprintscope.llm.licences import find_licences, usual_templates
from sprintscope.llm.mixing import mix_sources
from sprintscope.llm.near_duplicates import near_duplicates
from sprintscope.llm.quality import co_train, learn_quality
from sprintscope.llm.repeats import remove_repeats, repeat_digests, repeated_spans
from sprintscope.llm.toxicity import learn_toxicity

# The last columns only clash with names the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, size string, k1 string, node int, copies int"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


def edited(text, seed, share):
    rng = random.Random(seed)
    return " ".join(f"x{rng.random()}" if rng.random() < share else w for w in text.split())


PASSAGE, ITEM = prose("passage", 90), prose("item", 30)
TEXTS = (
    [None, "", " \t\n", "one", "ONE", "two words", "é" * 300, prose("long", 30_000)]
    + [prose(k, 80) for k in range(12)] + [prose(3, 80)] * 3
    + [edited(prose("base", 200), k, 0.004 * k) for k in range(12)]
    + [f"{prose(50 + k, 40)} {PASSAGE} {prose(70 + k, 40)}" for k in range(3)]
    + [f"{prose(90, 60)} {ITEM.upper()} {prose(91, 9)}", f"{prose(92, 60)} {ITEM} end"]
)


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), 1, "x", "y", 2, 3) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, [None, "a", "b", "c"][k % 4]) for k, t in enumerate(TEXTS)]
    return frame(spark, [*rows, rows[10]]).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return frame(spark, []).cache()


def tokens(text):
    return (text or "").encode().lower().split()


@pytest.mark.parametrize("block", [near_duplicates_module.BLOCK_NODES, 3])
def test_near_duplicates_match_all_pairs(docs, empty, monkeypatch, block):
    monkeypatch.setattr(near_duplicates_module, "BLOCK_NODES", block)
    sets = {}
    for k, text in enumerate(TEXTS):
        w = tokens(text)
        sets[k] = {tuple(w[i : i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set())
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates(docs, words_per_shingle=3, percent=85).collect()
    assert len(found) == len(TEXTS) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {k: (len(sets[k]), group[k], group[k] == k) for k in sets}
    assert near_duplicates(empty).count() == 0


def test_repeated_bytes_match_every_window(docs, empty):
    size, seen = 100, Counter()
    data = [(t or "").encode() for t in TEXTS] + [TEXTS[10].encode()]
    for d in data:
        seen.update(d[i : i + size] for i in range(len(d) - size + 1))
    expected = {}
    for k, d in enumerate(data[:-1]):
        covered = bytearray(len(d))
        for i in range(len(d) - size + 1):
            if seen[d[i : i + size]] > 1:
                covered[i : i + size] = b"\1" * size
        kept = bytes(b for b, c in zip(d, covered) if not c)
        expected[k] = (len(d), sum(covered), len(bytes(covered).replace(b"\0", b" ").split()), hashlib.sha256(kept).hexdigest())
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeat_digests(docs, min_bytes=size).collect()}
    assert found == expected
    left = remove_repeats(docs, min_bytes=size)
    assert left.columns == docs.columns and left.count() == len(data)
    assert left.where("doc_id = 0").first().text is None
    assert not any(PASSAGE in (r.text or "") for r in left.collect())
    assert repeat_digests(empty).count() == 0


def test_repeated_runs_of_words_match_every_window(docs):
    size, seen = 20, Counter()
    lists = [tokens(t) for t in TEXTS] + [tokens(TEXTS[10])]
    for own in lists:
        seen.update(tuple(own[i : i + size]) for i in range(len(own) - size + 1))
    kept = {}
    for k, own in enumerate(lists[:-1]):
        covered = {j for i in range(len(own) - size + 1) if seen[tuple(own[i : i + size])] > 1 for j in range(i, i + size)}
        kept[k] = [w for j, w in enumerate(own) if j not in covered]
    assert {r.doc_id: tokens(r.text) for r in remove_repeats(docs, min_words=size).collect()} == kept


def test_repeats_are_cut_in_one_python_step(docs, capsys):
    for result in (remove_repeats(docs, min_words=20), repeat_digests(docs, min_bytes=100), repeated_spans(docs, min_bytes=100)):
        result.explain()
        assert capsys.readouterr().out.count("MapInPandas") == 1


def test_spans_are_byte_offsets_of_what_repeats(docs):
    spans = {r.text: [r.text.encode()[s.first : s.end].decode() for s in r.spans] for r in repeated_spans(docs, min_words=80).collect()}
    assert {t: [w.strip() for w in s] for t, s in spans.items() if PASSAGE in t} == {t: [PASSAGE] for t in TEXTS if t and PASSAGE in t}


def test_totals_pass_32_bits():
    # Two blocks that each saw one word three billion times.
    key = np.array([7], np.uint64).tobytes()
    asked = pd.DataFrame([(k, k == 1, False, 0, key, np.array([3_000_000_000], np.uint32).tobytes()) for k in range(2)], columns=["block", "deleted", "pair", "range", "keys", "counts"])
    answers = language_model._totals(asked).set_index("block")
    assert language_model._unpack_counts(answers.loc[0, "total"]).tolist() == [6_000_000_000]
    assert language_model._unpack_counts(answers.loc[1, "kept"]).tolist() == [3_000_000_000]
    assert answers.loc[-1, "tokens"] == 6_000_000_000


def test_language_model_counts_and_beats_unigrams(docs, empty):
    held = F.col("doc_id") % 7 == 2
    words = {k: [*tokens(t), "end"] for k, t in enumerate(TEXTS)}
    counts = Counter(w for k, own in [*words.items(), (10, words[10])] if k % 7 != 2 for w in own)
    total = sum(counts.values())
    rows = score_texts(docs, held).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        own = words[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(own), sum(counts[w] > 0 for w in own), total, r.doc_id % 7 == 2)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert score_texts(empty, held).count() == 0


def test_benchmark_items_are_found_whole_edited_and_nowhere_else(spark, docs, empty):
    items = spark.createDataFrame([(1, ITEM), (2, edited(ITEM, 1, 0.04)), (3, prose("absent", 30)), (4, None), (5, "not there"), (6, " ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in contaminated(docs, items).collect()}
    last = len(TEXTS) - 1
    assert {d for d, _ in found} == {last - 1, last}
    assert found[last, 1] == 1.0 and all(s >= 0.8 for s in found.values())
    assert contaminated(empty, items).count() == 0 and contaminated(docs, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_word_for_word(spark):
    texts = ["Four  short WORDS here and more", "four short words", "x four short words here", None, "", "one"]
    items = spark.createDataFrame([(1, "four short words here"), (2, "One"), (3, None), (4, "words short")], "item_id long, text string")
    found = contaminated(frame(spark, [(k, t, "a") for k, t in enumerate(texts)]), items).collect()
    assert sorted(found) == [(0, 1, 0, 1.0), (2, 1, 1, 1.0), (5, 2, 0, 1.0)]


@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_fingerprints_hold_the_majority_of_each_bit(spark, size):
    hashes = [random.Random(k).getrandbits(63) for k in range(size)]
    wanted = sum(1 << b for b in range(60) if 2 * sum(h >> b & 1 for h in hashes) > size)
    assert spark.createDataFrame([(hashes,)], "h array<long>").select(simhash(F.col("h"))).first()[0] == wanted


def test_mix_reaches_targets_and_repeats_itself(spark, empty):
    rows = [(k, prose(k, k % 90), [None, "a", "b", "c"][k % 4]) for k in range(800)]
    table = frame(spark, rows).repartition(4).cache()
    found = mix_sources(table).collect()
    assert sorted(found) == sorted(mix_sources(table.repartition(2)).collect())
    taken, target = defaultdict(int), {}
    for r in found:
        source = rows[r.doc_id][2]
        taken[source] += r.taken
        target[source] = r.target
        assert r.size == len(tokens(rows[r.doc_id][1])) and r.taken == r.copies * r["size"] <= 3 * r["size"]
    size = sum(r["size"] for r in found)
    assert target == {s: pytest.approx(size * w / 7) for s, w in (("a", 1), ("b", 2), ("c", 3), (None, 1))}
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in target)
    assert mix_sources(empty).count() == 0


def test_full_sources_pass_their_excess_on(spark):
    rows = [(k, "w " * 10, "a" if k < 190 else "b") for k in range(200)]
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    targets = {r.source_size: r.target for r in mix_sources(frame(spark, rows), weights).collect()}
    assert targets == {1900: pytest.approx(1700), 100: pytest.approx(300)}


def test_licence_notices(spark, docs, empty):
    notes = ["Licensed under the Apache License, Version 2.0.", f"{prose(1, 40)}\nreleased under the MIT license!\n{prose(2, 40)}", "released at noon", None, ""]
    found = {(r.doc_id, r.licence) for r in find_licences(frame(spark, [(k, t, "a") for k, t in enumerate(notes)])).collect()}
    assert found == {(0, "Apache-2.0"), (1, "MIT")}
    assert find_licences(docs).count() == 0 and find_licences(empty).count() == 0


def test_licence_texts_and_notices_inside_other_text(spark):
    before, after = prose(3, 70), prose(4, 50)
    full = dict((licence, text) for licence, text in usual_templates() if len(text) > 1000)
    notes = [
        *(f"{before}\n{text}\n{after}" for text in full.values()),
        f"{before} this work is licensed under the GNU General Public\nLicense, version 3. {after}",
        f"{before} Released under the MIT License. {after}",
    ]
    table = frame(spark, [(k, t, "a") for k, t in enumerate(notes)])
    assert sorted((r.doc_id, r.licence) for r in find_licences(table).collect()) == list(enumerate([*full, "GPL-3.0", "MIT"]))
    own = find_licences(frame(spark, [(1, f"{before}\n{PASSAGE}\n{after}", "a")]), {"own": PASSAGE.replace(" ", "\n", 3)}).collect()
    assert [(r.licence, r.similarity) for r in own] == [("own", 1.0)]


def test_classifiers_on_held_out_documents(spark, empty):
    rows, labels = [], []
    for k in range(600):
        bad, rude = k % 5 == 0, k % 3 == 0
        text = prose(k, 60) + (f" zzork{k % 7} " if rude else " ") + prose(-k, 20)
        rows.append((k, text.upper().replace(" ", "!! ") if bad else text, "junk" if bad else "a"))
        labels.append((k, int(not bad), int(rude)))
    rows += [(600, None, None), (601, "", "a")]
    table = frame(spark, rows)
    known = spark.createDataFrame([*labels, (700, None, None)], "doc_id long, quality int, toxic int")
    toxic = learn_toxicity(table, known, F.col("doc_id") < 400)
    good = learn_quality(table, known.where("doc_id < 400"))
    found = table.select("doc_id", toxic("text").alias("toxic"), good().alias("good")).collect()
    assert all(0 <= r.toxic <= 1 and 0 <= r.good <= 1 for r in found) and len(found) == 602
    tested = [r for r in found if 400 <= r.doc_id < 600]
    assert sum((r.toxic >= 0.3) == (r.doc_id % 3 == 0) for r in tested) >= 190
    assert sum((r.good >= 0.5) == (r.doc_id % 5 != 0) for r in tested) >= 190
    assert table.select(learn_toxicity(table, known.limit(0))("text").alias("s")).agg(F.max("s")).first()[0] == 0
    assert empty.select(toxic("text")).count() == 0


def test_metadata_view_learns_from_documents_without_label(spark):
    # Labelled pages share one source; of the others, only the look tells that source 1 is bad and source 2 good.
    look, labels = np.array([[-1.0], [1.0]] * 20), np.array([0, 1] * 20)
    rows = [(1.0 if good else -1.0, 1 + good, 64, 128) for good in (0, 1) for _ in range(300)]
    free = spark.createDataFrame(rows, "measure double, page0 int, page1 int, page2 int")
    _, page = co_train(look, np.array([[0, 64, 128]] * 40), labels, free, [F.col("measure")])
    assert page[1 + 1] < -0.5 and page[1 + 2] > 0.5


def test_quality_takes_any_source_name_and_odd_rows(spark, empty):
    rows = [(k, prose(k, 60).upper().replace(" ", "!! ") if k % 2 else prose(k, 60), ["a\tb", "a b\n", None][k % 3]) for k in range(200)] * 2
    known = spark.createDataFrame([(k, 1 - k % 2) for k in range(120)] * 2, "doc_id long, quality int")
    table = frame(spark, [*rows, (None, None, "x"), (None, "", "x")])
    good = learn_quality(table, known)
    found = table.select("doc_id", good().alias("s")).collect()
    assert len(found) == 402 and all((r.s >= 0.5) == (r.doc_id % 2 == 0) for r in found if r.doc_id is not None)
    assert len({r.s for r in found if r.doc_id is None}) == 1
    assert empty.select(learn_quality(empty, known)()).count() == 0


def test_pipeline_cuts_passages_of_fifty_short_words(spark, tmp_path):
    passage = " ".join(random.Random(5).choices("abcdefghij", k=50))
    rows = frame(spark, [(k, f"{prose(k, 90)} {passage} {prose(100 + k, 90)} {passage[: 40 * k]}", "a") for k in range(1, 3)]).select("doc_id", "text", "lang", "source", "n_chars")
    left = corpus_pipeline.cut_repeated_passages(spark, rows, str(tmp_path)).collect()
    assert [tokens(r.text) for r in sorted(left)] == [tokens(f"{prose(k, 90)} {prose(100 + k, 90)} {passage[: 40 * k]}") for k in (1, 2)]


def test_pipeline_stages_keep_the_columns_of_documents(spark, docs, tmp_path):
    folder = str(tmp_path)
    rows = docs.select("doc_id", "text", "lang", "source", "n_chars", F.lit("own").alias("key"), F.lit(7).alias("copy"))
    rows.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k == 9)) for k in range(8, 20)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, folder)
    assert set(rows.columns) < set(mixed.columns)
    assert {(r["key"], r["copy"]) for r in mixed.collect()} == {("own", 7)} and mixed.agg(F.min("copy_1")).first()[0] == 1
    last = len(TEXTS) - 1
    assert not {r.doc_id for r in mixed.collect()} & {last - 1, last}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, rows, folder).columns == rows.columns
        assert stage(spark, rows.limit(0), folder).count() == 0


def test_pipeline_keeps_one_of_repeated_rows_and_rows_without_id(spark, tmp_path):
    folder = str(tmp_path)
    texts = [(1, prose("a", 90)), (1, prose("a", 90)), (2, prose("b", 90)), (None, prose("b", 90)), (None, prose("c", 90)), (None, prose("c", 90))]
    rows = frame(spark, [(k, t, "a") for k, t in texts]).select("doc_id", "text", "lang", "source", "n_chars")
    rows.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert {(r.doc_id, r.text) for r in corpus_pipeline.run(spark, folder).collect()} == {texts[0], texts[2], texts[4]}
    blank = frame(spark, [(1, "", "a"), (1, "", "a")]).select(*rows.columns)
    assert corpus_pipeline.keep_one_of_each_group(spark, rows.union(blank), folder).count() == 5
