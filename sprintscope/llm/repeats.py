"""Passages that occur more than once in a corpus, found exactly and removed.

A byte is repeated when a string of ``min_bytes`` bytes covers it that also
starts at another place.  Sorting every suffix of a corpus is replaced by
three narrowing steps, each a shuffle of fixed-size keys:

1. Every window of ``min_bytes`` bytes is represented by one anchor inside
   it: the shorter string with the least hash.  Equal windows have equal
   anchors at equal offsets, so only windows whose anchor string occurs
   elsewhere can repeat.
2. Neighbouring windows share an anchor.  The bytes all of them cover are the
   anchor's context; when a whole context occurs twice, all its windows do.
3. Windows whose anchor repeats in different contexts (the ends of shared
   passages, or edits inside copies) are compared one by one, once for each
   distinct context.

Passages can also be measured in words: then words take the place of bytes
in all of this, and their case and spacing don't matter.

Copies of one text are handled once.  Equality is that of 64-bit hashes of
the byte ranges, combined with the anchor's for contexts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintscope.llm.hashing import batches, combine, prefix_sums, range_hashes, running_sums, to_bytes, tokenize
from sprintscope.llm.tables import discard, saved
from sprintscope.session import work_dir

_KEY = ["k1", "k2"]
#: Anchors lie about half this far apart; long ones are more telling, close ones cost more rows.
ANCHOR_SPACING = 150


def _text_key(text: str) -> list:
    """128 bits that stand for a whole text."""
    return [F.xxhash64(text).alias("k1"), F.xxhash64(F.lit(1), text).alias("k2")]


def _packed(first: str | Column, second: str | Column) -> Column:
    """Two numbers below 2**32 as one, since an array of plain numbers reaches Python without an object for each."""
    first, second = (F.col(c) if isinstance(c, str) else c for c in (first, second))
    return F.shiftleft(first.cast("long"), 32) + second


def _unpacked(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, from minima to both ends of fixed blocks."""
    padded = np.full(-(-len(values) // width) * width, np.uint64(2**64 - 1))
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    to_left = np.minimum.accumulate(rows, 1).ravel()
    to_right = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(to_right[: len(values) - width + 1], to_left[width - 1 : len(values)])


def _byte_sums(text: str) -> np.ndarray:
    return prefix_sums(np.frombuffer(to_bytes(text), np.uint8))


def _word_sums(text: str) -> np.ndarray:
    return running_sums(tokenize([text])[3])


def anchors(sums: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, context hash, first window start and number of windows, for each anchor of a text.

    ``sums`` are the running sums of the text's bytes or words, ``least`` is the length of a window.
    """
    length = len(sums) - 1
    if length < least:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    size = max(1, least // 2, least - ANCHOR_SPACING)
    at = np.arange(length - size + 1)
    hashes = range_hashes(sums, at, at + size)
    bits = np.uint64(max(1, length.bit_length()))
    place = (np.uint64(1) << bits) - np.uint64(1)
    chosen = (_least_in_windows((hashes & ~place) | at.astype(np.uint64), least - size + 1) & place).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    count = np.diff(np.append(first, len(chosen)))
    anchor = chosen[first]
    context = combine(range_hashes(sums, first, first + count - 1 + least), (anchor - first).astype(np.uint64))
    return hashes[anchor].view(np.int64), context.view(np.int64), first, count


def _find_anchors(sums: Callable[[str], np.ndarray], least: int):
    def run(frames):
        number = TaskContext.get().partitionId() << 40
        for frame in batches(frames, "text"):
            found = [anchors(sums(t), least) for t in frame["text"]]
            rows = np.repeat(np.arange(len(frame)), [len(f[0]) for f in found])
            yield pd.DataFrame({
                "row": number + rows, **{k: frame[k].to_numpy()[rows] for k in _KEY},
                **{name: np.concatenate([f[k] for f in found]) for k, name in enumerate(("anchor", "context", "first", "count"))},
            })
            number += len(frame)

    return run


def _window_hashes(sums: Callable[[str], np.ndarray], least: int):
    def run(frames):
        for frame in batches(frames, "text", 1 << 20):
            parts = []
            for own, text, ranges in zip(frame["row"], frame["text"], frame["ranges"], strict=True):
                starts = np.concatenate([np.arange(f, f + n) for f, n in zip(*_unpacked(ranges), strict=True)])
                hashes = range_hashes(sums(text), starts, starts + least)
                parts.append(pd.DataFrame({"row": own, "first": starts, "window": hashes.view(np.int64)}))
            yield pd.concat(parts)

    return run


def _repeated_ranges(docs: DataFrame, text_col: str, min_bytes: int, min_words: int | None) -> DataFrame:
    """k1, k2, text and ranges of each distinct text with repeats; ranges are packed (first, end), in bytes or words, and may overlap."""
    folder = work_dir(docs.sparkSession, "repeats")
    sums, least = (_word_sums, min_words) if min_words else (_byte_sums, min_bytes)
    shortest = 2 * min_words - 1 if min_words else min_bytes
    texts = docs.select(F.col(text_col).alias("text")).where(F.octet_length("text") >= shortest).select(*_text_key("text"), "text")
    found = saved(texts.mapInPandas(_find_anchors(sums, least), "row long, k1 long, k2 long, anchor long, context long, first int, count int"), f"{folder}/anchors")
    contexts = found.groupBy("anchor", "context").agg(F.count("*").alias("times"))
    # Saved first, so that adaptive execution can split the join of an anchor that very many documents share.
    repeated = saved(contexts.groupBy("anchor").agg(F.sum("times").alias("times"), F.count("*").alias("contexts")).where("times > 1").select("anchor", "contexts"), f"{folder}/repeated")
    hits = saved(found.drop(*_KEY).join(repeated, "anchor"), f"{folder}/hits")
    # Rows number the texts, as short numbers pack better than keys; copies of a text share its smallest.
    named = saved(found.select("row", *_KEY).distinct().join(hits.select("row").distinct(), "row"), f"{folder}/named")
    texts_named = saved(named.groupBy(*_KEY).agg(F.min("row").alias("text_row")), f"{folder}/firsts")
    rows = saved(named.join(texts_named, _KEY).select("text_row", "row"), f"{folder}/rows")
    affected = saved(texts.join(texts_named, _KEY).groupBy(*_KEY).agg(F.first("text_row").alias("row"), F.first("text").alias("text")), f"{folder}/texts")
    known = hits.groupBy("anchor", "context").agg(F.count("*").alias("times"), *(F.first(c).alias(c) for c in ("contexts", "row", "first", "count")))
    twice = known.where("times > 1").select("anchor", "context")

    def by_text(ranges: DataFrame) -> DataFrame:
        return ranges.join(rows, "row").select(F.col("text_row").alias("row"), "first", "count")

    whole = by_text(hits.join(twice, ["anchor", "context"], "left_semi"))
    compared = by_text(known.where("contexts > 1")).groupBy("row").agg(F.collect_set(_packed("first", "count")).alias("ranges"))
    windows = saved(affected.select("row", "text").join(compared, "row").mapInPandas(_window_hashes(sums, least), "row long, first int, window long"), f"{folder}/windows")
    again = windows.groupBy("window").count().where("count > 1").select("window")
    single = windows.join(again, "window", "left_semi").select("row", "first", F.lit(1).alias("count"))
    starts = saved(whole.unionByName(single).groupBy("row").agg(F.collect_set(_packed("first", F.col("first") + F.col("count") - 1 + least)).alias("ranges")), f"{folder}/ranges")
    discard(docs.sparkSession, *(f"{folder}/{name}" for name in ("anchors", "repeated", "hits", "named", "firsts", "rows", "windows")))
    return affected.join(starts, "row").select(*_KEY, "text", "ranges")


def _spans(text: str, ranges: np.ndarray, in_words: bool) -> list[tuple[int, int]]:
    """Byte ranges in order, where those that touch or overlap are joined."""
    first, end = _unpacked(np.sort(ranges))
    reach = np.maximum.accumulate(end)
    new = np.flatnonzero(np.append(True, first[1:] > reach[:-1]))
    first, end = first[new], reach[np.append(new[1:], len(first)) - 1]
    if in_words:
        _, starts, ends, *_ = tokenize([text])
        first, end = starts[first], ends[end - 1]
    return list(zip(first.tolist(), end.tolist(), strict=True))


def _for_repeats(docs: DataFrame, text_col: str, min_bytes: int, min_words: int | None, result: Callable[[str, list], tuple], columns: str) -> DataFrame:
    """k1, k2 and ``result`` of text and spans, for each distinct text with repeats.

    Spans are found and used in one Python step: of two in a row, each would
    hold a worker and its memory for every core.
    """
    def run(frames):
        names = [c.split()[0] for c in columns.split(", ")]
        for frame in frames:
            rows = [result(t, _spans(t, r, bool(min_words))) for t, r in zip(frame["text"], frame["ranges"], strict=True)]
            yield pd.concat([frame[_KEY], pd.DataFrame(rows, frame.index, names)], axis=1)

    return _repeated_ranges(docs, text_col, min_bytes, min_words).mapInPandas(run, f"k1 long, k2 long, {columns}")


def repeated_spans(docs: DataFrame, text_col: str = "text", min_bytes: int = 400, min_words: int | None = None) -> DataFrame:
    """Byte spans of each distinct text that are covered by repeated strings of ``min_bytes`` bytes.

    With ``min_words`` repeated runs of that many words count instead.

    Returns k1, k2 (the text's key), text and spans: an array of
    (first, end) byte offsets in order, end exclusive, neither touching nor
    overlapping.  Texts without repeated bytes do not appear; null texts
    count as empty.
    """
    def listed(text, spans):
        return text, [{"first": first, "end": end} for first, end in spans]

    return _for_repeats(docs, text_col, min_bytes, min_words, listed, "text string, spans array<struct<first:int,end:int>>")


def _cut(text: str, spans: list[tuple[int, int]], whole_characters: bool) -> bytes:
    data, kept, at = to_bytes(text), [], 0
    for first, end in spans:
        if whole_characters:  # keep a character of which only some bytes repeat
            while first < end and data[first] & 0xC0 == 0x80:
                first += 1
            while end < len(data) and end > first and data[end] & 0xC0 == 0x80:
                end -= 1
        kept.append(data[at:first])
        at = end
    return b"".join([*kept, data[at:]])


def remove_repeats(docs: DataFrame, text_col: str = "text", min_bytes: int = 400, min_words: int | None = None) -> DataFrame:
    """``docs`` with every repeated passage cut from its text, at whole characters.

    A passage has ``min_bytes`` bytes or more, or ``min_words`` words where given.
    Rows and other columns stay as they are; a text that consists of repeated
    passages becomes empty, and a null text stays null.
    """
    def rest(text, spans):
        return (_cut(text, spans, True).decode("utf-8", "replace"),)

    cut = _for_repeats(docs, text_col, min_bytes, min_words, rest, "cut_text string")
    keys = [F.xxhash64(text_col), F.xxhash64(F.lit(1), text_col)]
    columns = [F.coalesce(F.col("r.cut_text"), F.col(f"d.`{c}`")).alias(c) if c == text_col else F.col(f"d.`{c}`") for c in docs.columns]
    return docs.alias("d").join(cut.alias("r"), (keys[0] == F.col("r.k1")) & (keys[1] == F.col("r.k2")), "left").select(*columns)


def repeat_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 400) -> DataFrame:
    """Per row: bytes, removed bytes, removed spans and the SHA-256 of what remains; a null text counts as empty."""
    def digest(text, spans):
        return sum(end - first for first, end in spans), len(spans), hashlib.sha256(_cut(text, spans, False)).hexdigest()

    cut = _for_repeats(docs, text_col, min_bytes, None, digest, "n_removed long, n_spans long, sha string")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(id_col, *_text_key(text_col), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text.cast("binary"), 256).alias("whole"))
    return rows.join(cut, _KEY, "left").select(
        id_col, "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("sha", "whole").alias("kept_sha256"))


def repeated_passages(spark, folder: str) -> DataFrame:
    """What is left of each document once every string of 400 bytes that occurs twice is removed."""
    return repeat_digests(spark.read.parquet(f"{folder}/documents.parquet"))
