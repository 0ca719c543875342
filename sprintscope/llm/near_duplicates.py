"""Near-duplicate documents: SetSketch registers, banding, likelihood, exact check.

Each document becomes the set of its word shingles.  A SetSketch keeps, for
each of ``BANDS * WIDTH`` hash functions, the logarithm (to a base near 1) of
the smallest exponential value over the set: an exponentially spaced,
truncated minimum that can be merged by taking the larger register.

1. Documents with equal sets share one node, whatever their number.
2. Nodes that agree in every register of a band become candidates.  Within a
   band group the maximum-likelihood estimate of the joint similarity from
   all registers joins nodes into families; a family is a superset of what
   the exact check can link.
3. Inside each family similarities are computed on the full sets, made again
   from the texts of these few nodes, and linked nodes become components.  A
   large family is cut into blocks in two ways, which connects most of it.
   What is not yet in its largest component is then compared with every
   block, so no task holds a whole family and no pair is left out.

A pair at a similarity of exactly 0.85 shares no band with a probability of
about 1 in 100,000 (1 in 2,000 at 0.8).
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintscope.llm.graph import connected_components
from sprintscope.llm.hashing import batches, combine, mix, words
from sprintscope.llm.tables import discard, prepare_for_texts, saved
from sprintscope.operators.sizing import broadcast_if_small
from sprintscope.session import work_dir

BANDS, WIDTH = 24, 6
REGISTERS = BANDS * WIDTH
#: Registers are floor(1 - log_B(minimum)); limits as for 16-bit registers.
LOG_B = np.log(1.001)
RATE, TOP = 20.0, 65535
#: Family candidates may lie this far below the wanted similarity: five standard errors of the estimate.
SLACK = 0.15
GROUP_ROWS = 4096
BLOCK_NODES = 512
#: Texts looked up by a broadcast list of their keys, about 50 bytes each; more are joined.
LISTED_TEXTS = 2_000_000
_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
_OFFSETS = mix(np.arange(1001, REGISTERS + 1001, dtype=np.uint64))


def shingle_sets(texts: list, size: int) -> list[np.ndarray]:
    """Sorted distinct 48-bit hashes of each text's shingles of ``size`` words.

    A text of fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    hashes, counts = words(texts)
    ends = np.cumsum(counts)
    full = combine(*(hashes[k : len(hashes) - size + 1 + k] for k in range(size))) if len(hashes) >= size else hashes[:0]
    sets = []
    for end, n in zip(ends, counts, strict=True):
        own = full[end - n : end - size + 1] if n >= size else combine(*hashes[end - n : end].reshape(n, 1), np.array([n], np.uint64)) if n else full[:0]
        own = np.sort(own >> np.uint64(16))
        sets.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    return sets


def sketch(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set, as 16-bit integers."""
    least = np.full(REGISTERS, np.uint64(2**64 - 1))
    spread = mix(shingles)
    for at in range(0, len(spread), 256):
        np.minimum(least, (spread[at : at + 256, None] * _FACTORS + _OFFSETS).min(0), out=least)
    exponential = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64 * (1 - 1e-12)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / LOG_B), 0, TOP).astype(np.uint16)


def likely_similarity(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Maximum-likelihood similarity of one set to others, from registers and set sizes.

    A register is equal with probability J, and larger in a or in b with
    (a - bJ)/(a + b) and (b - aJ)/(a + b); the likelihood's stationary point
    solves a quadratic equation.
    """
    a, b = float(size), sizes.astype(np.float64)
    equal = (others == one).sum(1).astype(np.float64)
    above = (others < one).sum(1).astype(np.float64)
    below = REGISTERS - equal - above
    p = equal * (a * a + b * b) + above * b * b + below * a * a
    q = a * b
    root = np.sqrt(np.maximum(p * p - 4 * q * q * REGISTERS * equal, 0))
    return (p - root) / (2 * q * REGISTERS)


def _sketches(text: str, size: int):
    def run(frames):
        for frame in batches(frames, text):
            sets = shingle_sets(frame[text].tolist(), size)
            registers = [sketch(s) if len(s) else None for s in sets]
            bands = [None if r is None else combine(*r.reshape(BANDS, WIDTH).astype(np.uint64).T, np.arange(BANDS, dtype=np.uint64)).view(np.int64) for r in registers]
            yield pd.DataFrame({
                "row_id": frame["row_id"],
                "text_key": frame["text_key"],
                "n_shingles": [len(s) for s in sets],
                "node": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "registers": [None if r is None else r.tobytes() for r in registers],
                "bands": bands,
            })

    return run


def _packed_sets(size: int):
    """The shingle set of each text at six bytes a shingle, once for rows that repeat a node."""
    def run(frames):
        for frame in batches((f.drop_duplicates("node") for f in frames), "text"):
            sets = shingle_sets(frame["text"].tolist(), size)
            yield frame[["node", "family"]].assign(shingles=[s.view(np.uint8).reshape(-1, 8)[:, :6].tobytes() for s in sets])

    return run


def _families(similarity: float):
    """Within each band group, join nodes whose estimated similarity is near or above the wanted one."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["band", "part"], kind="stable")
        keys = frame[["band", "part"]].to_numpy()
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1)))
        nodes, sizes = frame["node"].to_numpy(), frame["n_shingles"].to_numpy()
        registers = np.frombuffer(b"".join(frame["registers"]), np.uint16).reshape(-1, REGISTERS)
        parts = frame["parts"].to_numpy()
        out = []
        for lo, hi in zip(starts, np.append(starts[1:], len(frame)), strict=True):
            waiting = np.arange(lo, hi)
            if parts[lo] > 1:  # all parts of a very large group stay in one family
                out.append((keys[lo, 0].item().to_bytes(16, "big", signed=True), nodes[lo]))
            while len(waiting):
                root, waiting = waiting[0], waiting[1:]
                if parts[lo] > 1:
                    out.append((nodes[lo], nodes[root]))
                front = [root]
                while front and len(waiting):
                    one = front.pop()
                    near = likely_similarity(registers[one], sizes[one], registers[waiting], sizes[waiting]) >= similarity - SLACK
                    out += [(nodes[root], nodes[x]) for x in waiting[near]]
                    front += waiting[near].tolist()
                    waiting = waiting[~near]
        return pd.DataFrame(out, columns=["a", "b"])

    return run


def _exact_links(numerator: int, denominator: int):
    """Within each group of a family's nodes, link them by exact similarity; a spanning forest is returned."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates(["node", "family", "one", "two"]).sort_values(["family", "one", "two"], kind="stable")
        keys = frame[["family", "one", "two"]].apply(tuple, axis=1).to_numpy()
        starts = [k for k in range(len(keys)) if not k or keys[k] != keys[k - 1]]
        nodes, out = frame["node"].to_numpy(), []
        for lo, hi in zip(starts, [*starts[1:], len(frame)], strict=True):
            sets = []
            for packed in frame["shingles"].iloc[lo:hi]:
                wide = np.zeros((len(packed) // 6, 8), np.uint8)
                wide[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
                sets.append(wide.view(np.uint64).ravel())
            sizes = np.array([len(s) for s in sets])
            codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
            offsets = np.append(0, np.cumsum(sizes))
            marked = np.zeros(codes.max() + 1, bool)
            waiting = np.arange(hi - lo)
            while len(waiting):
                front, waiting = [waiting[0]], waiting[1:]
                while front and len(waiting):
                    one = front.pop()
                    fits = (numerator * np.maximum(sizes[waiting], sizes[one]) <= denominator * np.minimum(sizes[waiting], sizes[one]))
                    tried = waiting[fits]
                    if not len(tried):
                        continue
                    own = codes[offsets[one] : offsets[one + 1]]
                    marked[own] = True
                    at = np.repeat(offsets[tried] - np.append(0, np.cumsum(sizes[tried])[:-1]), sizes[tried]) + np.arange(sizes[tried].sum())
                    shared = np.add.reduceat(marked[codes[at]].astype(np.int64), np.append(0, np.cumsum(sizes[tried])[:-1]))
                    marked[own] = False
                    linked = tried[denominator * shared >= numerator * (sizes[tried] + sizes[one] - shared)]
                    out += [(nodes[lo + one], nodes[lo + x]) for x in linked]
                    front += linked.tolist()
                    waiting = np.setdiff1d(waiting, linked, assume_unique=True)
        return pd.DataFrame(out, columns=["a", "b"])

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more, also through others.

    Returns one row per input row: ``id_col``, n_shingles, component_id (the
    smallest id of the group) and kept (the row's id is that smallest id).
    Documents without words link with nothing and are kept.  Rows with a null
    id join groups by their text but never name one; a group of such rows
    only has a null component_id, and kept is then true.  Rows that repeat an
    id all carry the same flag; other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_for_texts(spark)
    folder = work_dir(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).alias("row_id"), F.col(text_col).alias("text"), F.unhex(F.md5(F.col(text_col).cast("binary"))).alias("text_key"))
    rows = saved(texts.mapInPandas(
        _sketches("text", words_per_shingle),
        f"row_id {dict(docs.dtypes)[id_col]}, text_key binary, n_shingles long, node binary, registers binary, bands array<long>"), f"{folder}/rows")
    banded = rows.where("node is not null").select("node", F.explode("bands").alias("band"))
    # Only bands of two nodes or more matter; copies of a node don't count.
    mark = F.xxhash64("node")
    crowded = saved(banded.groupBy("band").agg(F.min(mark).alias("least"), F.max(mark).alias("most")).where("least < most").select("band"), f"{folder}/bands")
    members = saved(banded.join(crowded, "band").distinct(), f"{folder}/members")
    counts = members.groupBy("band").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("parts"))
    sketches = rows.join(members.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        F.first("registers").alias("registers"), F.first("n_shingles").alias("n_shingles"))
    sketched = members.join(counts, "band").join(sketches, "node").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions")) * 4
    links = saved(sketched.groupBy(F.pmod(F.xxhash64("band", "part"), F.lit(tasks))).applyInPandas(_families(percent / 100), "a binary, b binary"), f"{folder}/links")
    families = saved(connected_components(links).withColumnRenamed("component", "family"), f"{folder}/families")
    discard(spark, *(f"{folder}/{name}" for name in ("bands", "members", "links")))

    wanted = rows.join(families, "node").groupBy("node", "family").agg(F.min("text_key").alias("text_key"))
    found = texts.select("text_key", "text").join(broadcast_if_small(saved(wanted, f"{folder}/wanted"), LISTED_TEXTS), "text_key")
    sets = saved(found.select("node", "family", "text").mapInPandas(_packed_sets(words_per_shingle), "node binary, family binary, shingles binary")
                 .groupBy("node", "family").agg(F.first("shingles").alias("shingles")), f"{folder}/sets")
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_NODES).alias("blocks"))
    blocks = sets.join(sizes, "family").withColumn("one", F.pmod(F.xxhash64("node"), F.col("blocks")))

    def linked(groups: DataFrame, name: str) -> DataFrame:
        dealt = groups.select("node", "family", "shingles", "one", "two").groupBy(F.pmod(F.xxhash64("family", "one", "two"), F.lit(tasks)))
        return saved(dealt.applyInPandas(_exact_links(percent, 100), "a binary, b binary"), f"{folder}/{name}")

    again = blocks.where("blocks > 1").withColumn("one", F.pmod(F.xxhash64(F.lit(1), "node"), F.col("blocks")))
    exact = linked(blocks.withColumn("two", F.lit(-1).cast("long")).unionByName(again.withColumn("two", F.lit(-2).cast("long"))), "exact")
    components = connected_components(exact)
    large = blocks.where("blocks > 1").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    if not large.isEmpty():
        parts = saved(large.groupBy("family", "component").agg(F.count("*").alias("n")), f"{folder}/parts")
        main = parts.groupBy("family").agg(F.max(F.struct("n", "component")).alias("main"), (F.sum("n") - F.max("n")).alias("others"))
        main = main.where("others > 0").select("family", F.col("main.component").alias("main"), F.ceil(F.col("others") / BLOCK_NODES).alias("groups"))
        large = large.join(main, "family")
        others = large.where("component <> main").withColumn("two", F.pmod(F.xxhash64(F.lit(2), "node"), F.col("groups")))
        pairs = large.withColumn("two", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1))).unionByName(
            others.withColumn("one", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
        components = connected_components(exact.unionByName(linked(pairs, "rest")))
    named = rows.select("row_id", "n_shingles", "node").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.where("component is not null").groupBy("component").agg(F.min("row_id").alias("least"))
    grouped = named.join(least, "component", "left").select(
        F.col("row_id").alias(id_col), "n_shingles", F.when(F.col("component").isNull(), F.col("row_id")).otherwise(F.col("least")).alias("component_id"))
    return grouped.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.col("component_id").isNull()))


def near_duplicate_groups(spark, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words_per_shingle=3, percent=85)
