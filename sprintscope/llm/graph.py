"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintscope.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (columns a, b) to the smallest node it can reach.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then links its smaller neighbours and
    itself to the smallest.  Each step is a grouped minimum and a join over
    at most as many rows as there are edges, so a node with very many
    neighbours never has to fit one task.  Returns columns node, component;
    nodes without an edge to another node do not appear.
    """
    links = materialize(
        edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("hi > lo").distinct()
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").bitwiseAND(F.lit((1 << 31) - 1)))).first()
        if state == before:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
                links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
            )
        before = state
        both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.least(F.min("lo"), F.first("hi")).alias("least"))
        up = both.join(least, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        up = up.unionByName(least.where("least < hi").select("hi", F.col("least").alias("lo"))).distinct()
        least = up.groupBy("hi").agg(F.min("lo").alias("least"))
        down = up.join(least, "hi").where("lo > least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        links = materialize(down.unionByName(least.select("hi", F.col("least").alias("lo"))).distinct())
