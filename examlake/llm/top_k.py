"""Exact top-k search by inner product over KD-trees, one per shard of the rows.

A tree splits its shard at medians down to small leaves with tight bounding boxes.
No vector in a box can score higher against a query than the box's bound, so a query
visits leaves from the best bound down and stops when the next bound is below its k-th
score so far. A first search of one shard per query gives a k-th score that prunes the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlake.llm.buckets import ragged
from examlake.llm.staging import staged

LEAF = 256
#: Rows of one tree, and queries that search it together.
SHARD_ROWS = 8192
QUERY_BLOCK = 4096
NONE = np.iinfo(np.int64).min


class Tree:
    """A KD-tree of integer vectors, kept as its leaves and their boxes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, vectors = ids[order], vectors[order]
        self.leaves = []
        open_nodes = [np.arange(len(ids))]
        while open_nodes:
            rows = open_nodes.pop()
            part = vectors[rows]
            spread = part.max(0) - part.min(0)
            if len(rows) <= LEAF or not spread.any():
                self.leaves.extend(np.array_split(rows, -(-len(rows) // LEAF)))
                continue
            half = len(rows) // 2
            split = np.argpartition(part[:, spread.argmax()], half)
            open_nodes += [rows[split[:half]], rows[split[half:]]]
        self.vectors = [vectors[rows] for rows in self.leaves]
        self.low = np.stack([v.min(0) for v in self.vectors])
        self.high = np.stack([v.max(0) for v in self.vectors])

    def search(self, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """(query row, id, score) of each query's k best rows that score at least its floor.

        A row's own id is no candidate for it; equal scores rank by smaller id.
        """
        n = len(self.ids)
        # One number orders candidates by score, then by smaller id.
        least = np.where(floor == NONE, NONE, floor * n - 1)
        best = np.repeat(least[:, None], k, 1)
        bound = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        visits = np.argsort(-bound, axis=1)
        alive = np.arange(len(ids))
        for turn in range(len(self.leaves)):
            leaf = visits[alive, turn]
            kth = best[alive].min(1)
            open_ = (kth == NONE) | (bound[alive, leaf] >= kth // n)
            alive, leaf = alive[open_], leaf[open_]
            if not len(alive):
                break
            for at in np.unique(leaf):
                rows, members = alive[leaf == at], self.leaves[at]
                scores = (queries[rows] @ self.vectors[at].T).astype(np.int64)
                ranked = scores * n + (n - 1 - members)
                ranked[ids[rows][:, None] == self.ids[members]] = NONE
                both = np.concatenate([best[rows], ranked], 1)
                best[rows] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
        row, column = np.nonzero(best > least[:, None])
        found = best[row, column]
        return row, self.ids[n - 1 - found % n], found // n


def top_k(queries: DataFrame, rows: DataFrame, k: int = 20) -> DataFrame:
    """Each query's k highest inner products among all rows but itself.

    Both tables have (id bigint, vector array<bigint>) without nulls; products must fit a
    long. Returns (query_id, rank from 1, id, score); equal scores rank by smaller id, and
    fewer rows than k give fewer results. Only vectors of the same width are compared.
    """
    rows, queries = staged(rows.select("id", "vector"), "rows"), staged(queries.select("id", "vector"), "queries")
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    rows = rows.select("id", "vector", F.size("vector").alias("width"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shards)).cast("int").alias("shard"))
    queries = queries.select(
        "id", "vector", F.size("vector").alias("width"), F.pmod(F.xxhash64("id", F.lit(2)), F.lit(blocks)).cast("int").alias("block"),
        F.pmod(F.xxhash64("id", F.lit(3)), F.lit(shards)).cast("int").alias("home"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [pa.array([], pa.int64())] * 3
        if asked.num_rows and held.num_rows:
            q, v = ragged(asked["vector"], np.int64), ragged(held["vector"], np.int64)
            if float(np.abs(q).max()) * float(np.abs(v).max()) * q.shape[1] < 2**53:
                q, v = q.astype(float), v.astype(float)  # still exact, and much faster
            ids = asked["id"].to_numpy()
            floor = asked["floor"].fill_null(int(NONE)).to_numpy()
            row, near, score = Tree(held["id"].to_numpy(), v).search(ids, q, floor, k)
            found = [pa.array(ids[row]), pa.array(near), pa.array(score)]
        return pa.table(found, ["query_id", "id", "score"])

    def searched(asked: DataFrame) -> DataFrame:
        keys = ["width", "shard", "block"]
        spread = rows.withColumn("block", every(blocks))
        return asked.groupBy(*keys).cogroup(spread.groupBy(*keys)).applyInArrow(
            search, "query_id bigint, id bigint, score bigint")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    at_home = staged(searched(queries.withColumn("shard", F.col("home")).withColumn("floor", F.lit(None).cast("long"))), "top-k")
    if shards > 1:
        kth = at_home.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
        away = queries.join(kth, "id", "left").withColumn("shard", every(shards))
        at_home = at_home.union(searched(away.where("shard <> home")))
    return at_home.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def quantised(rows: DataFrame, id_col: str, vector_col: str, scale: int = 64) -> DataFrame:
    """(id, vector) with every component x as floor(scale * x); leaves out vectors that are null or empty
    or hold null or non-finite components."""
    x = F.col(vector_col).cast("array<double>")
    fine = (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return rows.where(fine & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every embedding whose id is divisible by 20, among all others."""
    rows = quantised(spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id", "embedding")
    found = top_k(rows.where("id % 20 = 0"), rows)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
