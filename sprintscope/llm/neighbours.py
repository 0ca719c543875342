"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a sample of at most ``SAMPLE`` vectors, then every
vector is filed under its leaf.  A query walks the tree best bin first: a
priority queue holds the branches seen so far, and the one whose centre has
the largest inner product with the query is opened next.  How many leaves a
query visits is calibrated: for a sample of queries the true neighbours are
found by comparing all vectors, and visits widen until the wanted recall of
these is reached.  A query whose leaves hold too few vectors goes on opening more.

Leaves with many vectors are searched in parts.  Of equal vectors only as many
take part as a result can list.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprintscope.session import materialize

SAMPLE = 40_000
BRANCHES = 8
LEAF_ROWS = 400
#: A leaf holds at least this many vectors of the sample.
LEAF_SAMPLE = 24
CALIBRATION_QUERIES = 256
PART_ROWS = 4096


class Tree:
    """Nested clusters; ``children[n]`` lists a node's children, and a node without any is a leaf."""

    def __init__(self, vectors: np.ndarray, leaf_rows: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.centres, self.children = [vectors.mean(0)], [[]]
        waiting = [(0, vectors)]
        while waiting:
            node, own = waiting.pop()
            if len(own) <= leaf_rows:
                continue
            centres = own[rng.choice(len(own), BRANCHES, replace=False)]
            for _ in range(12):
                near = self._nearest(own, centres)
                centres = np.stack([own[near == k].mean(0) if (near == k).any() else centres[k] for k in range(BRANCHES)])
            near = self._nearest(own, centres)
            if np.bincount(near).max() == len(own):
                continue
            for k in range(BRANCHES):
                if (near == k).any():
                    self.children[node].append(len(self.centres))
                    waiting.append((len(self.centres), own[near == k]))
                    self.centres.append(centres[k])
                    self.children.append([])
        self.centres = np.stack(self.centres)

    @staticmethod
    def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return ((centres**2).sum(1) - 2 * rows @ centres.T).argmin(1)

    def leaf(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf each vector is filed under."""
        out = np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if not self.children[node] or not len(rows):
                out[rows] = node
                continue
            near = self._nearest(vectors[rows], self.centres[self.children[node]])
            waiting += [(child, rows[near == k]) for k, child in enumerate(self.children[node])]
        return out

    def visits(self, query: np.ndarray, limit: int | None = None, rows: dict[int, int] | None = None, least: int = 0) -> list[int]:
        """Leaves in the order in which the query opens them: ``limit``, or more until they hold ``least`` of the ``rows`` per leaf."""
        nearness = self.centres @ query
        queue, found, covered = [(-nearness[0], 0)], [], 0
        while queue and (limit is None or len(found) < limit or covered < least):
            node = heapq.heappop(queue)[1]
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-nearness[child], child))
            else:
                found.append(node)
                covered += rows.get(node, 0) if rows else 0
        return found


def _matrix(vectors) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in vectors])


def _best(query_id, query: np.ndarray, nearness: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """Ids and exact inner products of the ``k`` nearest other vectors, ties to the smaller id."""
    wanted = min(k + 1, len(ids))
    least = np.partition(nearness, -wanted)[-wanted]
    at = np.flatnonzero(nearness >= least - 1e-9 * (abs(least) + 1))
    at = at[ids[at] != query_id]
    exact = (vectors[at] * query).sum(1)
    order = np.lexsort((ids[at], -exact))[:k]
    return ids[at][order], exact[order]


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, recall: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row where ``queries`` holds.

    Returns query_id, rank (from 1), ``id_col`` and score.  Vectors that are
    null, zero, of another length than most, or hold null or non-finite
    components take no part, nor do rows with a null id.  A query never finds
    its own id.
    """
    spark = vectors.sparkSession
    kind = dict(vectors.dtypes)[id_col]
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), queries.alias("asks")).where(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return spark.createDataFrame([], f"query_id {kind}, rank int, `{id_col}` {kind}, score double")
    rows = rows.where(F.size("vector") == sizes["n"])
    copies = Window.partitionBy("vector").orderBy("id")
    listed = rows.select("id", "vector").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    asked = rows.where("asks").select("id", "vector")
    order = F.xxhash64("id")
    sample = _matrix(rows.select("vector").orderBy(order).limit(SAMPLE).toPandas()["vector"])
    tree = spark.sparkContext.broadcast(Tree(sample, max(LEAF_SAMPLE, LEAF_ROWS * len(sample) // sizes["count"])))

    def file(frames):
        for frame in frames:
            if len(frame):
                yield frame.assign(leaf=tree.value.leaf(_matrix(frame["vector"])))

    filed = materialize(listed.mapInPandas(file, f"id {kind}, vector array<double>, leaf long"))
    tested = asked.orderBy(F.xxhash64(F.lit(1), "id"), "id").limit(CALIBRATION_QUERIES).toPandas()
    visits = 1
    if len(tested):
        asks = spark.sparkContext.broadcast((tested["id"].to_numpy(), _matrix(tested["vector"])))

        def compare(frames):
            for frame in frames:
                if not len(frame):
                    continue
                own, ids, leaves = _matrix(frame["vector"]), frame["id"].to_numpy(), frame["leaf"].to_numpy()
                place = dict(zip(ids, leaves, strict=True))
                nearness = asks.value[1] @ own.T
                for n, (query_id, query) in enumerate(zip(*asks.value, strict=True)):
                    found, scores = _best(query_id, query, nearness[n], ids, own, k)
                    yield pd.DataFrame({"query": n, "id": found, "score": scores, "leaf": [place[i] for i in found]})

        first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        truth = filed.mapInPandas(compare, f"query int, id {kind}, score double, leaf long").withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).toPandas()
        opened = [{leaf: at for at, leaf in enumerate(tree.value.visits(q))} for q in asks.value[1]]
        needed = np.sort([opened[q][leaf] + 1 for q, leaf in zip(truth["query"], truth["leaf"], strict=True)])
        visits = int(needed[int(np.ceil(recall * len(needed))) - 1]) if len(needed) else 1

    held = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}

    def walk(frames):
        for frame in frames:
            yield frame.assign(leaf=[tree.value.visits(np.asarray(v, np.float64), visits, held, k + 1) for v in frame["vector"]])

    parts = filed.groupBy("leaf").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
    stored = filed.join(F.broadcast(parts), "leaf").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).drop("parts")
    walks = asked.mapInPandas(walk, f"id {kind}, vector array<double>, leaf array<long>").withColumn("leaf", F.explode("leaf"))
    walks = walks.join(F.broadcast(parts), "leaf").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame(columns=["query_id", "found", "scores"], dtype=object)
        own, ids, asks = _matrix(left["vector"]), left["id"].to_numpy(), _matrix(right["vector"])
        out = []
        for at in range(0, len(asks), 512):
            nearness = asks[at : at + 512] @ own.T
            out += [(q, *_best(q, asks[at + n], nearness[n], ids, own, k)) for n, q in enumerate(right["id"].iloc[at : at + 512])]
        return pd.DataFrame(out, columns=["query_id", "found", "scores"])

    found = stored.groupBy("leaf", "part").cogroup(walks.groupBy("leaf", "part")).applyInPandas(search, f"query_id {kind}, found array<{kind}>, scores array<double>")
    pairs = F.transform(F.arrays_zip("found", "scores"), lambda x: F.struct((-x["scores"]).alias("away"), x["found"].alias("id")))
    best = found.select("query_id", pairs.alias("pairs")).groupBy("query_id").agg(F.slice(F.sort_array(F.flatten(F.collect_list("pairs"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "b")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("b.id").alias(id_col), (-F.col("b.away")).alias("score"))


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
