"""Choose documents whose wording resembles a target collection.

Words and pairs of words are counted in hashed buckets, in the documents and
in the target texts.  The mean log ratio of the two over a document's buckets
is its weight.  Adding a random number from the Gumbel distribution to each
weight and taking the highest sums draws without replacement, with chances in
proportion to the ratios.

The bucket of a feature comes from its CRC-32, which is linear: each byte
contributes a value that depends only on the byte and its distance from the
end.  All features of a batch of texts are thus hashed by looking the bytes'
contributions up in one table and combining them over the features' spans.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprintscope.llm.hashing import batches, to_bytes
from sprintscope.llm.tables import saved
from sprintscope.session import work_dir

BUCKETS = 10_000
#: Spans of more bytes are hashed in blocks of this size.
BLOCK = 64
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_ASCII = np.arange(128)
#: Digits, lower-case letters and every byte of a character beyond ASCII belong to words.
_IN_WORD = np.append(((_ASCII >= 48) & (_ASCII <= 57)) | ((_ASCII >= 97) & (_ASCII <= 122)), np.ones(128, bool))


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Contribution of each byte by its distance from the end, as one flat table, and the constant of each length."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = (one >> np.uint32(1)) ^ (np.uint32(0xEDB88320) * (one & np.uint32(1)))
    rows = [one]
    for _ in range(BLOCK - 1):
        rows.append((rows[-1] >> np.uint32(8)) ^ one[rows[-1] & np.uint32(255)])
    constants, state = [0], 0xFFFFFFFF
    for _ in range(BLOCK):
        state = (state >> 8) ^ int(one[state & 255])
        constants.append(state ^ 0xFFFFFFFF)
    return np.concatenate(rows), np.array(constants, np.uint32)


def _long_crcs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of spans longer than a block: the state after each block is folded into the next one's first bytes."""
    table, _ = _tables()
    distance = np.arange(BLOCK - 1, -1, -1) * 256
    state = np.full(len(start), 0xFFFFFFFF, np.uint32)
    at = start.copy()
    open_spans = np.arange(len(start))
    while len(open_spans):
        # The first piece takes what exceeds whole blocks, and never fewer than four bytes.
        left = end[open_spans] - at[open_spans]
        size = np.where(left % BLOCK == 0, BLOCK, np.where(left % BLOCK < 4, BLOCK // 2, left % BLOCK))
        place = np.arange(BLOCK) - (BLOCK - size)[:, None]
        block = np.where(place >= 0, data[np.maximum(at[open_spans, None] + place, 0)], 0).astype(np.uint8)
        for k in range(4):
            block[np.arange(len(size)), BLOCK - size + k] ^= ((state[open_spans] >> np.uint32(8 * k)) & np.uint32(255)).astype(np.uint8)
        state[open_spans] = np.bitwise_xor.reduce(table[distance + block], axis=1)
        at[open_spans] += size
        open_spans = open_spans[at[open_spans] < end[open_spans]]
    return state ^ np.uint32(0xFFFFFFFF)


def span_crcs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of byte spans that are in order, not empty and at least one byte apart."""
    if not len(start):
        return np.zeros(0, np.uint32)
    table, constants = _tables()
    edges = np.stack([start, end], 1).ravel()
    first, last = edges[0], edges[-1]
    distance = np.repeat(end - 1, np.diff(np.append(start, last))) - np.arange(first, last)
    parts = np.append(table[np.clip(distance, 0, BLOCK - 1) * 256 + data[first:last]], np.uint32(0))
    length = end - start
    out = np.bitwise_xor.reduceat(parts, edges - first)[::2] ^ constants[np.minimum(length, BLOCK)]
    long = np.flatnonzero(length > BLOCK)
    out[long] = _long_crcs(data, start[long], end[long])
    return out


def features(texts) -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 of every word and every two neighbouring words of each text, and the text that each belongs to."""
    raw = [to_bytes(t).translate(_LOWER) for t in texts]
    data = np.frombuffer(b"\n".join([*raw, b""]), np.uint8)
    word = _IN_WORD[data]
    kept = word | np.append(False, word[:-1])  # one byte between words, whatever stood there
    owner_ends = np.cumsum(kept, dtype=np.int64)[np.cumsum([len(r) + 1 for r in raw]) - 1] if len(raw) else np.zeros(0, np.int64)
    data, word = np.where(word[kept], data[kept], np.uint8(32)), word[kept]
    edges = np.flatnonzero(np.diff(word, prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    owner = np.searchsorted(owner_ends, start, "right")
    pair = np.flatnonzero(owner[1:] == owner[:-1])
    crcs, owners = [span_crcs(data, start, end)], [owner]
    for own in (pair[pair % 2 == 0], pair[pair % 2 == 1]):  # pairs overlap, but not those at every other word
        crcs.append(span_crcs(data, start[own], end[own + 1]))
        owners.append(owner[own])
    return np.concatenate(crcs), np.concatenate(owners)


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """How many features of all texts fall into each bucket: columns bucket and n; empty buckets have no row."""
    def run(frames):
        total = np.zeros(buckets, np.int64)
        for frame in batches(frames, "text"):
            total += np.bincount(features(frame["text"])[0] % np.uint32(buckets), minlength=buckets)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": found.astype(np.int32), "n": total[found]})

    parts = docs.select(F.col(text_col).alias("text")).mapInPandas(run, "bucket int, n long")
    return parts.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, text_col: str = "text", target_text_col: str = "text", buckets: int = BUCKETS) -> list[int]:
    """Per bucket, a thousand times the log ratio of its share in the target to its share in ``docs``, with one added to each count."""
    sums = bucket_counts(docs, text_col, buckets).withColumn("side", F.lit(0)).unionByName(bucket_counts(target, target_text_col, buckets).withColumn("side", F.lit(1)))
    own, wanted = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
    for row in sums.collect():  # at most two rows a bucket
        (wanted if row["side"] else own)[row["bucket"]] = row["n"]
    all_own, all_wanted = float(own.sum() + buckets), float(wanted.sum() + buckets)
    return [math.floor(1000 * math.log((int(t) + 1) * all_own / ((int(s) + 1) * all_wanted))) for s, t in zip(own, wanted, strict=True)]


def _weigh(gains: list[int]):
    gain = np.array(gains, np.int64)

    @F.pandas_udf("n_features long, weight long")
    def run(texts: pd.Series) -> pd.DataFrame:
        parts = [np.zeros((0, 2), np.int64)]
        for frame in batches([texts.to_frame("text")], "text"):
            crcs, owner = features(frame["text"])
            n = np.bincount(owner, minlength=len(frame))
            total = np.bincount(owner, gain[crcs % np.uint32(len(gain))], len(frame)).astype(np.int64)
            parts.append(np.stack([n, total // np.maximum(n, 1)], 1))
        return pd.DataFrame(np.concatenate(parts), columns=["n_features", "weight"])

    return run


def _chance(seed: int) -> Column:
    """A number above 0 and below 1 from a row's id, or from its text where the id is null."""
    own = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row").cast("string"), "digest", F.lit("")))
    return (F.conv(F.substring(F.sha2(own.cast("binary"), 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = BUCKETS, seed: int = 7,
                      id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, favouring those that read like ``target``.

    Returns for every row of ``docs``: ``id_col``, n_features (words and pairs
    of neighbouring words), weight (a thousand times the mean log ratio, 0
    without words), score and rank: 1, 2, 3 and so on from the highest score
    among the documents drawn, null for the rest.  Ties go to the smaller id.
    Null texts count as empty, repeated rows are drawn one by one, other
    columns don't matter, and an empty target favours rare words.
    """
    folder = work_dir(docs.sparkSession, "importance")
    gains = bucket_gains(docs, target, text_col, target_text_col, buckets)
    weighed = docs.select(
        F.col(id_col).alias("row"), F.when(F.col(id_col).isNull(), F.sha2(F.col(text_col).cast("binary"), 256)).alias("digest"),
        _weigh(gains)(F.col(text_col).cast("string")).alias("found")).select("row", "digest", "found.*")
    scored = saved(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(_chance(seed))))), f"{folder}/scores")

    able = F.col("n_features") >= 2 * min_words - 1
    # Scores are whole numbers within a narrow range, so their counts show which scores are drawn and how many ranks stand above each.
    tally = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    tally = tally.select("score", before.alias("above"), F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn")).where("above < drawn")
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("row", "digest"))
    ranked = scored.where(able).join(tally, "score").withColumn("rank", place.cast("long"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank"))).drop("above", "drawn")
    rest = scored.where(~able).unionByName(scored.where(able).join(tally, "score", "left_anti")).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(F.col("row").alias(id_col), "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they read like the benchmark."""
    return importance_sample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
