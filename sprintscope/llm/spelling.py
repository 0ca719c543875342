"""Group the spelling variants of words in a corpus.

Two words are near when they differ by one inserted, deleted or replaced
letter.  Such words have nearly the same letter counts: a replaced letter
takes one count up and one down, an inserted letter takes one up.  Words are
therefore points in the space of letter counts, and those near a word lie in a
small box around it.

Counts are kept as bits ("has an e", "has a second e"), 64 for a word.  A k-d
tree halves the words of one length by one such bit at a time.  The upper part
of the tree, learned from a sample, cuts the space into cells that tasks work
on in parallel; a word visits every cell that its box reaches, so the result
does not depend on the sample.  Within a cell the tree goes on down to a few
words, and what its boxes leave is compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintscope.llm.hashing import to_bytes
from sprintscope.llm.tables import discard, saved
from sprintscope.session import work_dir

#: Letters of a word; all of them are single bytes in Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Words counted in memory before a task passes their counts on.
COUNTED_AT_ONCE = 200_000
CELL_WORDS = 20_000
SAMPLED_PER_CELL = 100
LEAF_WORDS = 64
#: Pairs compared at once, in letters.
COMPARED_AT_ONCE = 1 << 21
_ALL = np.uint64(2**64 - 1)
_BIT = np.uint64(1) << np.arange(64, dtype=np.uint64)
# a to z have a place of their own; the other letters share six.
_PLACE = np.array([c - 97 if 97 <= c <= 122 else 26 + c % 6 for c in range(256)])


def lower_ascii(text: str | None) -> str:
    """The text with only A to Z in lower case; empty for a null text."""
    return to_bytes(text).translate(_LOWER).decode("utf-8")


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = 7) -> DataFrame:
    """How often each word of ``min_letters`` letters or more occurs: columns word and n."""
    pattern = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def run(frames):
        seen = Counter()
        for frame in frames:
            for text in frame["text"]:
                seen.update(pattern.findall(lower_ascii(text)))
                if len(seen) > COUNTED_AT_ONCE:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen = Counter()
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())}).astype({"word": "object", "n": "int64"})

    return docs.select(F.col(text_col).alias("text")).mapInPandas(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_bits(words: list[bytes]) -> np.ndarray:
    """64 bits a word: for each letter place, whether the word has one such letter and whether it has two."""
    sizes = np.array([len(w) for w in words], np.int64)
    place = _PLACE[np.frombuffer(b"".join(words), np.uint8)]
    counts = np.bincount(np.repeat(np.arange(len(words)), sizes) * 32 + place, minlength=32 * len(words)).reshape(-1, 32)
    return (counts > 0) @ _BIT[:32] + (counts > 1) @ _BIT[32:]


def _halve(bits: np.ndarray) -> int | None:
    """The bit that divides the words most evenly; none when all are alike."""
    ones = np.unpackbits(bits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    best = int(np.abs(2 * ones - len(bits)).argmin())
    return best if 0 < ones[best] < len(bits) else None


def learn_cells(bits: np.ndarray, words_each: int) -> list[tuple[int, int]]:
    """Cut the space into cells of about ``words_each`` of the given words: the bits that all words of a cell have, and those they may have."""
    cells, open_cells = [], [(bits, 0, int(_ALL))]
    while open_cells:
        inside, least, most = open_cells.pop()
        bit = _halve(inside) if len(inside) > words_each else None
        if bit is None:
            cells.append((least, most))
            continue
        has = (inside & _BIT[bit]) != 0
        open_cells += [(inside[has], least | (1 << bit), most), (inside[~has], least, most & ~(1 << bit))]
    return cells


def _reaches(bits: np.ndarray, least, most, down) -> np.ndarray:
    """Whether the box around each word holds points with bits between ``least`` and ``most``: one letter more, ``down`` fewer."""
    return (np.bitwise_count(least & ~bits) <= 1) & (np.bitwise_count(bits & ~most) <= down)


def _visits(cells: dict[int, np.ndarray]):
    """Send each word to its own cell and to all others that may hold near words of equal length or one letter more."""
    whole = np.array([[0, _ALL]], np.uint64)

    def run(frames):
        for frame in frames:
            words = [w.encode("latin-1") for w in frame["word"]]
            bits, sizes = letter_bits(words), np.array([len(w) for w in words])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                for length in (size, size + 1):
                    least, most = cells.get(int(length), whole).T
                    for part in np.array_split(at, len(at) * len(least) // COMPARED_AT_ONCE + 1):
                        own = bits[part, None]
                        reached = _reaches(own, least, most, int(length == size))
                        if length == size:  # pairs across two cells are found in the later one
                            home = ((least & ~own) == 0) & ((own & ~most) == 0)
                            reached &= np.arange(len(least)) >= home.argmax(1)[:, None]
                        row, cell = np.nonzero(reached)
                        role = home[row, cell] if length == size else np.zeros(len(row), bool)
                        yield pd.DataFrame({"length": np.int32(length), "cell": cell.astype(np.int32), "resident": role, "word": frame["word"].to_numpy()[part[row]], "n": frame["n"].to_numpy()[part[row]]})

    return run


def _candidates(points: np.ndarray, visitors: np.ndarray, down: np.ndarray):
    """Pairs (point, visitor) whose letter counts allow one edit, found by descending a k-d tree over the points."""
    open_nodes = [(np.arange(len(points)), np.arange(len(visitors)))]
    while open_nodes:
        inside, near = open_nodes.pop()
        own = points[inside]
        near = near[_reaches(visitors[near], np.bitwise_and.reduce(own), np.bitwise_or.reduce(own), down[near])]
        if not len(near):
            continue
        bit = _halve(own) if len(inside) > LEAF_WORDS else None
        if bit is not None:
            has = (own & _BIT[bit]) != 0
            open_nodes += [(inside[has], near), (inside[~has], near)]
            continue
        for part in np.array_split(near, len(near) * len(inside) // COMPARED_AT_ONCE + 1):
            p, v = np.nonzero(np.bitwise_count(own[:, None] ^ visitors[part]) <= 2)
            yield inside[p], part[v]


def _one_edit(longer: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether words (a row of letters each) differ by one replaced letter, or by one letter more in ``longer``."""
    if longer.shape[1] == other.shape[1]:
        return (longer != other).sum(1) == 1
    ahead, behind = longer[:, :-1] != other, longer[:, 1:] != other
    first = np.where(ahead.any(1), ahead.argmax(1), other.shape[1])
    last = np.where(behind.any(1), other.shape[1] - 1 - behind[:, ::-1].argmax(1), -1)
    return last < first


def _letters(words: np.ndarray, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), size)


def _near_in_cell(frame: pd.DataFrame) -> pd.DataFrame:
    """Near pairs between a cell's own words and all that visit it, summed up for each word of the pairs."""
    length = int(frame["length"].iloc[0])
    frame = frame.sort_values("resident", ascending=False, ignore_index=True)  # the cell's own words come first
    words = np.array([w.encode("latin-1") for w in frame["word"]], object)
    same = np.array([len(w) == length for w in words])
    bits, residents = letter_bits(list(words)), int(frame["resident"].sum())
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if residents:
        row = np.where(same, np.cumsum(same), np.cumsum(~same)) - 1
        letters = _letters(words[same], length), _letters(words[~same], length - 1)
        for point, visitor in _candidates(bits[:residents], bits, same.astype(np.int8)):
            for kind in (True, False):
                # Two of the cell's own words meet twice; the second time counts.
                pick = np.flatnonzero((same[visitor] == kind) & (visitor > point))
                for part in np.array_split(pick, len(pick) * length // COMPARED_AT_ONCE + 1):
                    near = part[_one_edit(letters[0][row[point[part]]], letters[0 if kind else 1][row[visitor[part]]])]
                    left.append(point[near])
                    right.append(visitor[near])
    own, other = np.concatenate([*left, *right]), np.concatenate([*right, *left])
    pairs = pd.DataFrame({"own": own, "form": frame["word"].to_numpy()[other], "form_n": frame["n"].to_numpy()[other]})
    pairs = pairs.sort_values(["own", "form_n", "form"], ascending=[True, False, True])
    best = pairs.groupby("own").agg(n_near=("form", "size"), form=("form", "first"), form_n=("form_n", "first")).reset_index()
    return pd.DataFrame({"word": frame["word"].to_numpy()[best["own"]], "n_near": best["n_near"], "form": best["form"], "form_n": best["form_n"]})


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near words: their number (n_near), the most frequent one (form, ties to the first by code point) and its count (form_n).

    ``words`` has distinct words of the letters above in column word and their
    counts in n.
    """
    total = words.count()
    share = min(1.0, SAMPLED_PER_CELL / CELL_WORDS)
    sample = words.select("word").sample(share, seed=1).toPandas()["word"] if total > CELL_WORDS else []
    by_length: dict[int, list[bytes]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word.encode("latin-1"))
    cells = {size: np.array(learn_cells(letter_bits(own), SAMPLED_PER_CELL), np.uint64) for size, own in by_length.items()}
    visits = words.select("word", "n").mapInPandas(_visits(cells), "length int, cell int, resident boolean, word string, n long")
    found = visits.groupBy("length", "cell").applyInPandas(_near_in_cell, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.order")).alias("form_n"))


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """The words of a corpus with the more usual spelling that each is likely a variant of.

    Words are whole runs of letters with A to Z in lower case, of
    ``min_letters`` letters and ``min_count`` occurrences at least.  A word's
    form is its most frequent near word, if that occurs at least ``times`` as
    often.  Following forms to the last gives its root, a word without a form
    being its own.  Returns word, form, root, n (occurrences), n_near (near
    words) and form_n.  Null texts have no words; other columns don't matter;
    repeated rows count as often as they occur.
    """
    if times < 2:
        raise ValueError("times must be 2 or more")
    spark = docs.sparkSession
    folder = work_dir(spark, "spelling")
    words = saved(count_words(docs, text_col, min_letters).where(F.col("n") >= min_count), f"{folder}/words")
    known = F.col("form_n") >= times * F.col("n")
    every = saved(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(known, F.col("form")).alias("form"), F.when(known, F.col("form_n")).alias("form_n")), f"{folder}/forms")
    forms = every.where("form is not null")
    # Every step to a form multiplies the count, so there are few steps, however large the corpus.
    following = forms.select(F.col("word").alias("at"), F.col("form").alias("next"))
    roots, step = forms.select("word", F.col("form").alias("root")), 0
    while True:
        further = roots.join(following, F.col("root") == F.col("at"), "left")
        moved = saved(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"{folder}/roots-{step}")
        if step:
            discard(spark, f"{folder}/roots-{step - 1}")
        roots, step = moved.select("word", "root"), step + 1
        if moved.where("moved").isEmpty():
            break
    return every.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
