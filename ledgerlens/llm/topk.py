"""Exact search for the vectors with the highest inner products.

All vectors are dealt evenly to shards, and each shard builds a KD-tree:
median splits along the widest axis, with a tight bounding box around the
vectors of every node.  A query goes through a tree best first, by the largest
inner product that a node's box allows, and stops once no box can beat its
k-th best score.  Each query first searches one shard; the k-th score found
there goes along to all others.
"""

from __future__ import annotations

import os
from heapq import heappop, heappush, heapreplace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import stored

SHARD_VECTORS = 8192
# Queries that search a shard in one task.
QUERY_BLOCK = 1024
LEAF_VECTORS = 32
FOUND = "query_id long, vec_id long, score long"


class Tree:
    """A KD-tree over integer vectors; node n has the children 2n + 1 and 2n + 2."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.low: dict[int, np.ndarray] = {}
        self.high: dict[int, np.ndarray] = {}
        self.leaves: dict[int, np.ndarray] = {}
        waiting = [(0, np.arange(len(ids)))]
        while waiting:
            node, rows = waiting.pop()
            inside = vectors[rows]
            self.low[node], self.high[node] = inside.min(axis=0), inside.max(axis=0)
            width = self.high[node] - self.low[node]
            if len(rows) <= LEAF_VECTORS or not width.any():
                self.leaves[node] = rows
                continue
            order = rows[np.argpartition(inside[:, width.argmax()], len(rows) // 2)]
            waiting += [(2 * node + 1, order[: len(rows) // 2]), (2 * node + 2, order[len(rows) // 2 :])]

    def most(self, node: int, query: np.ndarray) -> int:
        """The largest inner product with ``query`` that the node's box allows."""
        return int(np.maximum(query * self.low[node], query * self.high[node]).sum())

    def search(self, own: int, query: np.ndarray, k: int, least: int | None) -> list[tuple[int, int]]:
        """The best k (score, -id) of others than ``own`` that reach the score ``least``."""
        best: list[tuple[int, int]] = []
        waiting = [(-self.most(0, query), 0)]
        while waiting:
            bound, node = heappop(waiting)
            # An equal score may still win by its smaller id.
            if least is not None and -bound < least:
                break
            if node not in self.leaves:
                for child in (2 * node + 1, 2 * node + 2):
                    heappush(waiting, (-self.most(child, query), child))
                continue
            rows = self.leaves[node]
            for score, other in zip((self.vectors[rows] @ query).tolist(), self.ids[rows].tolist()):
                if other == own or least is not None and score < least:
                    continue
                if len(best) < k:
                    heappush(best, (score, -other))
                elif (score, -other) > best[0]:
                    heapreplace(best, (score, -other))
                if len(best) == k:
                    least = best[0][0] if least is None else max(least, best[0][0])
        return best


def _search(k: int):
    def search(shard: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(queries):
            tree = Tree(shard["vec_id"].to_numpy(np.int64), np.array(shard["vector"].tolist(), np.int64))
            for own, vector, least in zip(queries["query_id"], queries["vector"], queries["least"]):
                best = tree.search(own, np.array(vector, np.int64), k, None if pd.isna(least) else int(least))
                found += [(own, -other, score) for score, other in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return search


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both tables have ``vec_id`` and ``vector``, an array of longs of one length.
    The result has ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties
    go to the smaller ``vec_id``.  Rows with the query's own ``vec_id`` are no
    candidates.  A query with fewer candidates gets them all.  Repeated queries
    are searched once, and a repeated candidate is one candidate.  Rows without
    ``vec_id`` or ``vector`` take no part.
    """
    vectors = stored(vectors.select("vec_id", "vector").dropna().distinct(), "search_vectors")
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).cast("int"))
    asked = queries.select(F.col("vec_id").alias("query_id"), "vector").dropna().distinct()
    asked = stored(asked.withColumn("home", F.pmod(F.xxhash64("query_id"), F.lit(shards)).cast("int")), "search_queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(blocks)).cast("int"))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    copied = dealt.withColumn("block", every_block).groupBy("shard", "block")

    def found_in(places: DataFrame) -> DataFrame:
        return copied.cogroup(places.groupBy("shard", "block")).applyInPandas(_search(k), FOUND)

    first = stored(
        found_in(asked.select("query_id", "vector", F.lit(None).cast("long").alias("least"), F.col("home").alias("shard"), "block")),
        "search_found",
    )
    # Only a full k of scores proves a lower bound.
    kth = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    others = asked.join(kth, "query_id", "left").withColumn("shard", every_shard).where("shard != home")
    found = first.unionByName(found_in(others.select("query_id", "vector", "least", "shard", "block")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def scaled(vectors: DataFrame, factor: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``, the components times ``factor`` rounded down.

    Vectors that are null or hold null or non-finite components are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * factor)).alias("vector")
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for those with an id divisible by 100."""
    vectors = scaled(spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")))
    return highest_products(vectors, vectors.where("vec_id % 100 = 0"))
