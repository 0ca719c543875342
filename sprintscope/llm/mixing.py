"""Mixing sources to target weights by Pareto order sampling.

Every source has a target size.  A document is taken as many whole times as
its source's target holds the source, and once more with the probability that
is left.  Which documents get the extra copy is decided by order sampling:
each draws a random number from its id, documents are ranked by the odds of
that number over the odds of inclusion, and the source takes them in this
order until its target is filled.  The sample thus has a fixed size.  Where the last
document would leave a gap that matters, single documents are added or left
out until the source is near its target.

Finding where a source's target is reached needs no sorted source: sizes are
summed over narrow ranges of the rank first, and only the range that holds
the boundary is put in order, in two steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprintscope.llm.wording import SPACE
from sprintscope.operators.sizing import broadcast_if_small
from sprintscope.session import materialize

RANGES = 1024
SEED = 17
#: A source is near its target within this share of it; so many single documents may change to get there.
NEAR = 0.001
CLOSING_STEPS = 8


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")).cast("long")


def target_sizes(sources: DataFrame, max_copies: float) -> DataFrame:
    """Share the total size among sources by weight, none above ``max_copies`` times its own size.

    ``sources`` has a row per source with source_size and weight.  What a
    full source can't take is shared again among the others.  Sources fill up
    in the order of capacity over weight, so running sums in that order give
    the level at which sharing ends.  Adds the column target.
    """
    order = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(0.0)
    before = Window.orderBy("fills_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))) / F.nullif(
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)), F.lit(0.0))
    shared = sources.withColumn("capacity", F.when(F.col("weight") > 0, F.col("source_size") * F.lit(float(max_copies))).otherwise(0.0)).withColumn("fills_at", order)
    first_open = F.min(F.when(level < F.col("fills_at"), F.struct("fills_at", level.alias("level")))).over(every)
    shared = shared.withColumn("level", first_open["level"])
    return shared.withColumn("target", F.least("capacity", F.coalesce(F.col("level") * F.col("weight"), F.col("capacity")))).drop("capacity", "fills_at", "level")


def _cut(rows: DataFrame, place: Column, left: str) -> DataFrame:
    """Narrow each source to the range of ``place`` where the sizes before it stop fitting into ``left``.

    Returns source, the range's number and what is left when it begins.
    """
    sums = rows.groupBy("source_id", place.alias("range")).agg(F.sum("size").alias("size"), F.first(left).alias("left"))
    running = Window.partitionBy("source_id").orderBy("range")
    sums = sums.withColumn("until", F.sum("size").over(running)).where("until > left")
    return sums.groupBy("source_id").agg(F.min(F.struct("range", (F.col("left") - F.col("until") + F.col("size")).alias("left"))).alias("cut")).select("source_id", "cut.*")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, max_copies: int = 3, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", odds: Column | None = None) -> DataFrame:
    """How often each document is taken so that each source's words come near its target.

    ``weights`` has columns source and weight; without it sources weigh 1, 2,
    3, 1, 2, 3 and so on by name, null last.  A source missing from it weighs
    nothing.  ``odds`` may favour documents within their source (a positive
    number per row).  Returns per input row: ``id_col``, size (words),
    source_size, target, copies and taken (words taken, copies counted).  A
    document without words is never taken.  Rows with equal ids and texts are
    taken equally often; reruns agree.
    """
    rows = docs.select(
        F.col(id_col).alias("row"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size"),
        F.xxhash64(text_col).alias("tie"), (F.lit(1.0) if odds is None else odds.cast("double")).alias("favour"))
    rows = materialize(rows.withColumn("source_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))
    sources = rows.groupBy("source_id", "source").agg(F.sum("size").cast("double").alias("source_size"))
    if weights is None:
        place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
        sources = sources.withColumn("weight", (place % 3 + 1).cast("double"))
    else:
        given = weights.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_id"), F.col("weight").cast("double").alias("weight"))
        sources = sources.join(given.groupBy("source_id").agg(F.max("weight").alias("weight")), "source_id", "left").fillna(0.0, ["weight"])
    whole = F.floor(F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0.0)), F.lit(0.0)) + 1e-12)
    sources = materialize(target_sizes(sources, max_copies).drop("source").withColumn("whole", whole))
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "row", "tie"), 11) + 0.5) / float(1 << 53)
    rows = (
        rows.join(broadcast_if_small(sources), "source_id")
        .withColumn("share", F.when((F.col("size") > 0) & (F.col("source_size") > 0), F.greatest(F.lit(0.0), F.col("target") / F.nullif("source_size", F.lit(0.0)) - F.col("whole"))))
        .withColumn("drawn", drawn)
        .withColumn("rank", F.col("drawn") / (1 - F.col("drawn")) * (1 - F.col("share")) / F.nullif("share", F.lit(0.0)) / F.col("favour"))
        .withColumn("at", F.struct((F.col("rank") / (1 + F.col("rank"))).alias("place"), "row", "tie"))
        .withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))
    )
    ranked = rows.where("share > 1e-12").select("source_id", "size", "left", "at")
    coarse = F.floor(F.col("at.place") * RANGES)
    fine = F.floor((F.col("at.place") * RANGES - coarse) * RANGES)

    def within(frame: DataFrame, found: DataFrame, part: Column) -> DataFrame:
        found = broadcast_if_small(materialize(found))
        return frame.drop("left").join(found, "source_id").where(part == F.col("range")).drop("range")

    inside = within(ranked, _cut(ranked, coarse, "left"), coarse)
    inside = within(inside, _cut(inside, fine, "left"), fine)
    running = Window.partitionBy("source_id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stops = materialize(
        inside.withColumn("until", F.sum("size").over(running)).where("until > left")
        .groupBy("source_id").agg(F.min(F.struct("at", (F.col("left") - F.col("until") + F.col("size")).alias("gap"))).alias("stop"))
        .select("source_id", F.col("stop.at").alias("stop"), F.col("stop.gap").alias("gap"), F.array().cast(f"array<{dict(ranked.dtypes)['at']}>").alias("changed")))
    extra = (F.col("share") > 1e-12) & (F.col("stop").isNull() | ((F.col("at") < F.col("stop")) != F.exists("changed", lambda x: x == F.col("at"))))
    for _ in range(CLOSING_STEPS):
        if stops.join(sources, "source_id").where(F.abs("gap") > NEAR * F.col("target")).isEmpty():
            break
        left = F.col("gap") + F.when(extra, F.col("size")).otherwise(-F.col("size"))
        best = (
            rows.where("share > 1e-12").join(broadcast_if_small(stops), "source_id").where(F.abs(left) < F.abs("gap"))
            .groupBy("source_id").agg(F.min(F.struct(F.abs(left).alias("miss"), "at", left.alias("gap"))).alias("best")))
        stops = materialize(stops.join(best, "source_id", "left").select(
            "source_id", "stop", F.coalesce("best.gap", "gap").alias("gap"),
            F.when(F.col("best").isNull(), F.col("changed")).otherwise(F.concat("changed", F.array("best.at"))).alias("changed")))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce(extra, F.lit(False)).cast("int")).otherwise(0)
    return rows.join(broadcast_if_small(stops), "source_id", "left").select(
        F.col("row").alias(id_col), "size", F.col("source_size").cast("long").alias("source_size"), "target",
        copies.cast("int").alias("copies"), (copies * F.col("size")).cast("long").alias("taken"))


def source_mix(spark, folder: str) -> DataFrame:
    """Words each document contributes when sources weigh 1, 2, 3 in turn and repeat up to three times."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
