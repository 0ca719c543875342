"""Training documents that contain items of a benchmark.

Items and documents are compared as sequences of five-word shingles:

1. A document's shingles that also occur in an item propose where that item
   would start; each proposal is a window as long as the item.
2. Window and item get a 60-bit SimHash: each bit is the majority of that bit
   over the shingles.  Two SimHashes within 19 bits of each other agree, but
   for one bit at most, in one of ten blocks of six bits.  Every item is
   listed under all block values one bit away, so a join on block and value
   finds all items within that distance.
3. Exact similarity confirms each candidate: shared shingles over all
   shingles of both, each counted as often as it occurs.

An item of fewer than five words is one shingle as a whole, found where a
document has the same words in a row.

All steps are column expressions and joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintscope.llm.wording import shingle_hashes, word_list
from sprintscope.operators.sizing import broadcast_if_small, row_count_at_most

SHINGLE = 5
BLOCKS, BLOCK_BITS = 10, 6
RADIUS = 2 * BLOCKS - 1
#: Benchmarks of at most this many items are sent to every task; larger ones are joined by shuffling.
BROADCAST_ITEMS = 20_000
# Two counters of 30 bits side by side in one integer, more than an array can fill.
_LANES = 1 + (1 << 30)
_HALF = (1 << 29) - 1


def simhash(shingles: Column) -> Column:
    """60-bit SimHash of shingle hashes."""
    lanes = F.lit(_LANES).cast("long")

    def bits(shift: int) -> Column:
        counts = F.aggregate(shingles, F.lit(0).cast("long"), lambda total, h: total + F.shiftrightunsigned(h, shift).bitwiseAND(lanes))
        over_half = counts + lanes * (F.lit(_HALF) - F.floor(F.size(shingles) / 2))
        return F.shiftleft(F.shiftrightunsigned(over_half, 29).bitwiseAND(lanes), shift)

    return reduce(Column.bitwiseOR, map(bits, range(30)))


def weighted_similarity(one: Column, two: Column) -> Column:
    """Shared shingles over all shingles, each counted as often as it occurs."""
    shared = F.aggregate(F.array_distinct(one), F.lit(0), lambda total, h: total + F.least(
        F.size(F.filter(one, lambda x: x == h)), F.size(F.filter(two, lambda x: x == h))))
    return shared / (F.size(one) + F.size(two) - shared)


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents with a passage as similar to a benchmark item as ``similarity`` or more.

    Returns one row per input row and item found: ``id_col``, ``item_col``,
    first_word (where the most similar window starts, from 0; the first of
    equals) and similarity.  Items of fewer than five words are found only
    word for word; expect chance finds of very short ones.  Items without
    words, null ones included, are in no document, and a null document holds
    none.  Repeated rows are reported as often as they occur; other columns
    are ignored.
    """
    items = benchmark.select(F.col(item_col).alias("item"), shingle_hashes(word_list(F.col(item_text_col)), SHINGLE).alias("wanted")).where("size(wanted) > 0").distinct()
    sent = F.broadcast if row_count_at_most(items, BROADCAST_ITEMS) else (lambda frame: frame)
    listed = items.select(F.size("wanted").alias("length"), F.posexplode("wanted").alias("at", "shingle")).distinct()
    texts = docs.select(F.col(id_col).alias("row"), F.xxhash64(text_col).alias("k1"), F.xxhash64(F.lit(1), text_col).alias("k2"), F.col(text_col).alias("text"))
    shingles = shingle_hashes(F.col("words"), SHINGLE)
    windows = (
        texts.select("k1", "k2", word_list(F.col("text")).alias("words"))
        .select("k1", "k2", F.posexplode(shingles).alias("place", "shingle"))
        .join(sent(listed), "shingle")
        .groupBy("k1", "k2").agg(F.collect_set(F.struct("length", (F.col("place") - F.col("at")).alias("first"))).alias("windows"))
    )
    found = (
        texts.join(windows, ["k1", "k2"]).groupBy("k1", "k2").agg(F.first("text").alias("text"), F.first("windows").alias("windows"))
        .select("k1", "k2", "windows", word_list(F.col("text")).alias("words")).select("k1", "k2", "windows", shingles.alias("all"))
        .select("k1", "k2", "all", F.explode("windows").alias("w"))
        .select("k1", "k2", "all", "w.length", F.greatest(F.lit(0), F.least(F.col("w.first"), F.size("all") - F.col("w.length"))).alias("first"))
        .select("k1", "k2", "length", "first", F.slice("all", F.col("first") + 1, F.col("length")).alias("own")).distinct()
        .withColumn("fingerprint", simhash(F.col("own")))
    )
    blocks = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block")
    near = F.array(F.lit(0), *(F.lit(1 << k) for k in range(BLOCK_BITS)))
    value = F.expr(f"shiftrightunsigned(fingerprint, {BLOCK_BITS} * block) & {(1 << BLOCK_BITS) - 1}")
    index = (
        items.select("item", "wanted", F.size("wanted").alias("length"), simhash(F.col("wanted")).alias("print"))
        .select("*", F.col("print").alias("fingerprint"), blocks).select("item", "wanted", "length", "print", "block", value.alias("exact"))
        .select("item", "wanted", "length", "print", "block", F.explode(F.transform(near, lambda flip: F.col("exact").bitwiseXOR(flip))).alias("value"))
    )
    pairs = (
        found.select("*", blocks).withColumn("value", value)
        .join(sent(index), ["length", "block", "value"])
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("print"))) <= RADIUS)
        .dropDuplicates(["k1", "k2", "first", "length", "item"])
        .withColumn("similarity", weighted_similarity(F.col("own"), F.col("wanted"))).where(F.col("similarity") >= similarity)
        .groupBy("k1", "k2", "item").agg(F.max(F.struct("similarity", (-F.col("first")).alias("before"))).alias("best"))
    )
    longer = pairs.select("k1", "k2", "item", (-F.col("best.before")).alias("first_word"), "best.similarity")
    return texts.select("row", "k1", "k2").join(longer.unionByName(short_items(texts, benchmark, item_col, item_text_col)), ["k1", "k2"]).select(
        F.col("row").alias(id_col), F.col("item").alias(item_col), "first_word", "similarity")


def short_items(texts: DataFrame, benchmark: DataFrame, item_col: str, item_text_col: str) -> DataFrame:
    """Items of one to four words in texts (k1, k2, text) that have the same words in a row."""
    items = benchmark.select(F.col(item_col).alias("item"), word_list(F.col(item_text_col)).alias("own")).where(F.size("own").between(1, SHINGLE - 1))
    items = items.select("item", F.size("own").alias("length"), F.xxhash64("own").alias("phrase")).distinct()
    lengths = [r.length for r in items.select("length").distinct().collect()]  # four at most
    if not lengths:
        return texts.where("false").select("k1", "k2", F.lit(None).cast(items.schema["item"].dataType).alias("item"), F.lit(0).alias("first_word"), F.lit(1.0).alias("similarity"))

    def phrases(length: int) -> Column:
        return F.transform(shingle_hashes(F.col("words"), length), lambda phrase, at: F.struct(F.lit(length).alias("length"), phrase.alias("phrase"), at.alias("at")))

    return (
        texts.select("k1", "k2", word_list(F.col("text")).alias("words")).select("k1", "k2", F.explode(F.flatten(F.array(*map(phrases, lengths)))).alias("p")).select("k1", "k2", "p.*")
        .join(broadcast_if_small(items, BROADCAST_ITEMS), ["length", "phrase"])
        .groupBy("k1", "k2", "item").agg(F.min("at").alias("first_word")).withColumn("similarity", F.lit(1.0))
    )


def benchmark_matches(spark, folder: str) -> DataFrame:
    """Benchmark items found in the documents, with place and similarity."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
