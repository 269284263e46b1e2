"""Exact top-k search by inner product: one KD-tree per shard of the vectors.

Vectors are dealt to shards of bounded size. Each shard builds a tree by median
splits, with a tight box around every node. A query visits nodes best first: the
box gives the highest score any vector in it can reach, and once that is below
the k-th score found so far, the rest of the tree cannot matter. Every query
first searches the shard it belongs to; the k-th score found there goes with it
to the other shards and prunes their trees from the start.

Queries go in blocks too, so a task holds one shard and one block whatever the
size of the tables.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from votecast.session import materialize

SHARD_ROWS, BLOCK_ROWS = 25_000, 10_000
LEAF_ROWS = 128
EXACT = 2.0**53
NO_SCORE = -(2**63)
FOUND = "query_id long, vec_id long, score long"


class VectorTree:
    """KD-tree over the rows of an integer matrix, for highest inner products."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points = ids, points
        self.rows: list[np.ndarray | None] = []
        self.children: list[tuple[int, int]] = []
        low, high = [], []
        waiting = [(np.arange(len(ids)), -1, 0)]
        while waiting:
            rows, parent, side = waiting.pop()
            here = len(self.rows)
            if parent >= 0:
                pair = list(self.children[parent])
                pair[side] = here
                self.children[parent] = tuple(pair)
            own = points[rows]
            low.append(own.min(axis=0))
            high.append(own.max(axis=0))
            self.children.append((-1, -1))
            if len(rows) <= LEAF_ROWS:
                self.rows.append(rows)
                continue
            self.rows.append(None)
            order = np.argpartition(own[:, np.argmax(high[-1] - low[-1])], len(rows) // 2)
            waiting += [(rows[order[:len(rows) // 2]], here, 0), (rows[order[len(rows) // 2:]], here, 1)]
        self.low, self.high = np.array(low), np.array(high)
        largest = np.abs(points).max(initial=0)
        self.reach = float(largest) * points.shape[1]

    def search(self, query: np.ndarray, own_id: int, k: int, floor: int) -> list[tuple[int, int]]:
        """The k best (score, -id) pairs that reach ``floor``, without the vector ``own_id``."""
        exact = self.reach * float(np.abs(query).max(initial=0)) < EXACT
        vector = query.astype(np.float64)
        bound = np.maximum(vector, 0) @ self.high.T + np.minimum(vector, 0) @ self.low.T
        # Beyond 2^53 the bounds are rounded, so they get some room.
        bound += 0 if exact else np.abs(bound) * 1e-9 + self.reach * np.abs(vector).max(initial=0) * 1e-9
        best: list[tuple[int, int]] = []
        heap = [(-bound[0], 0)]
        while heap:
            ceiling, node = heapq.heappop(heap)
            if -ceiling < floor:
                break
            rows = self.rows[node]
            if rows is None:
                for child in self.children[node]:
                    if bound[child] >= floor:
                        heapq.heappush(heap, (-bound[child], child))
                continue
            own = self.points[rows]
            scores = (own @ vector).astype(np.int64) if exact else own.astype(np.int64) @ query
            for i in np.flatnonzero(scores >= floor):
                item = (int(scores[i]), -int(self.ids[rows[i]]))
                if -item[1] != own_id:
                    if len(best) < k:
                        heapq.heappush(best, item)
                    else:
                        heapq.heappushpop(best, item)
                    if len(best) == k:
                        floor = max(floor, best[0][0])
        return best


def _searcher(k: int):
    def search(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(points) and len(queries):
            tree = VectorTree(points["vec_id"].to_numpy(), np.stack(points["vector"]).astype(np.float64))
            for own_id, vector, floor in zip(queries["query_id"], queries["vector"], queries["floor"]):
                found += [(own_id, -minus_id, score) for score, minus_id in tree.search(np.asarray(vector, np.int64), own_id, k, floor)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")
    return search


def whole_numbers(vector: Column) -> Column:
    """The vector times 256, rounded down; null if a component is null or not finite, or its square sum leaves 64 bits.

    An inner product is at most the larger of both vectors' square sums, so all others fit.
    """
    # A component of 2^24 has a square of 2^64 by itself.
    usable = F.forall(vector, lambda x: F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < 2.0**24), F.lit(False)))
    whole = F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * 256)))
    squares = F.aggregate(whole, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    # The sum is rounded, so it keeps a little below the limit.
    return F.when(squares < 2.0**63 * (1 - 1e-9), whole)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k vectors with the highest integer inner products per query.

    Both tables have ``vec_id`` and ``embedding``. A query is not compared with
    the vector of its own id; ties go to the smaller id. Rows without an id, and
    vectors that are null or hold null, infinite or NaN components, take no part;
    nor do vectors whose score with themselves would leave 64 bits (a Euclidean
    length of about 11.8 million). Vectors of different lengths do not meet. Of
    query rows with one id the largest vector counts; repeated vectors are found each.
    """
    points = materialize(vectors.select(F.col("vec_id").cast("long"), whole_numbers(F.col("embedding")).alias("vector"))
                         .where("vec_id is not null and vector is not null"))
    asked = materialize(queries.select(F.col("vec_id").cast("long").alias("query_id"), whole_numbers(F.col("embedding")).alias("vector"))
                        .where("query_id is not null and vector is not null").groupBy("query_id").agg(F.max("vector").alias("vector")))
    shards, blocks = (max(1, math.ceil(df.count() / most)) for df, most in ((points, SHARD_ROWS), (asked, BLOCK_ROWS)))
    points = points.withColumns({"size": F.size("vector"), "shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")})
    asked = asked.withColumns({"size": F.size("vector"), "home": F.pmod(F.xxhash64("query_id"), F.lit(shards)).cast("int"),
                               "block": F.pmod(F.xxhash64(F.lit(1), "query_id"), F.lit(blocks)).cast("int")})
    key = ["size", "shard", "block"]
    dealt = points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy(*key)

    def search(these: DataFrame) -> DataFrame:
        return materialize(dealt.cogroup(these.groupBy(*key)).applyInPandas(_searcher(k), FOUND))

    at_home = search(asked.withColumns({"shard": F.col("home"), "floor": F.lit(NO_SCORE)}))
    floors = at_home.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("kth"))
    elsewhere = search(asked.join(floors, "query_id", "left").withColumn("floor", F.coalesce("kth", F.lit(NO_SCORE)))
                       .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (at_home.union(elsewhere).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors closest to every fiftieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
