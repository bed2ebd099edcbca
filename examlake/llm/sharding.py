"""Split rows into shards of near-equal bytes by Karmarkar-Karp differencing.

Rows with equal text form a group that stays in one shard. Differencing starts
from one partial partition per group and repeatedly combines the two with the
largest spread, the heaviest part of one with the lightest of the other. It runs
in levels: tasks difference batches of groups, then batches of the resulting
partial partitions, until one partition is left. Each level shrinks the
table by a factor of thousands, so no task and no machine holds all groups.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlake.llm.staging import staged

#: Partial partitions combined by one task at a level above the first.
FAN_IN = 2000
#: Rows numbered in one window partition.
BLOCK_ROWS = 250_000


def difference(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions (rows of sums) into one.

    Returns its sums in descending order and, for every row and column given, the
    column of the result that it went to.
    """
    n, k = parts.shape
    order = np.argsort(-parts, axis=1, kind="stable")
    sums: list = list(np.take_along_axis(parts, order, axis=1))
    joins: list[tuple[int, int, np.ndarray]] = []
    heap = [(int(s[-1] - s[0]), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        b = heap[0][1]
        total = sums[a] + sums[b][::-1]
        rank = np.argsort(-total, kind="stable")
        total = total[rank]
        joins.append((a, b, rank))
        sums[a] = sums[b] = None
        sums.append(total)
        heapq.heapreplace(heap, (int(total[-1] - total[0]), len(sums) - 1))
    # From the last join down: where each column of a joined partition ended up.
    places: list = [None] * len(sums)
    places[-1] = np.arange(k)
    for node in range(len(sums) - 1, n - 1, -1):
        a, b, rank = joins[node - n]
        at = np.empty(k, np.int64)
        at[rank] = places[node]
        places[a], places[b], places[node] = at, at[::-1], None
    out = np.empty((n, k), np.int64)
    np.put_along_axis(out, order, np.stack(places[:n]), axis=1)
    return sums[-1], out


def _difference_groups(shards: int):
    """Group sizes -> the batch that differenced them and their column in its partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId() << 32
        for i, batch in enumerate(b for b in batches if len(b)):
            parts = np.zeros((len(batch), shards), np.int64)
            parts[:, 0] = batch["size"]
            yield batch.assign(part=task + i, column=difference(parts)[1][:, 0])

    return run


def _difference_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial partitions -> the batch that combined them, its sums and their columns' places in it."""
    task = TaskContext.get().partitionId() << 32
    for i, batch in enumerate(b for b in batches if len(b)):
        sums, places = difference(np.stack(batch["sums"].to_numpy()))
        yield pd.DataFrame({
            "part": batch["part"], "parent": task + i, "places": list(places),
            "sums": [sums] + [None] * (len(batch) - 1),
        })


def balanced_groups(groups: DataFrame, shards: int) -> DataFrame:
    """A shard for every group: (key, size) -> (key, shard), with near-equal total sizes."""
    first = staged(
        groups.select("key", "size").mapInPandas(
            _difference_groups(shards), "key bigint, size bigint, part bigint, column bigint"
        ), "shard-groups",
    )
    columns = first.groupBy("part", "column").agg(F.sum("size").alias("total"))
    found = columns.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("column", "total"))).alias("m"))
    parts = found.select("part", F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: F.coalesce(F.col("m")[i.cast("long")], F.lit(0).cast("long"))
    ).alias("sums"))
    parts = staged(parts, "shard-parts")
    place = parts.select("part", F.col("part").alias("top"), F.sequence(
        F.lit(0).cast("long"), F.lit(shards - 1).cast("long")).alias("places"))
    while (n := parts.count()) > 1:
        level = staged(
            parts.coalesce(-(-n // FAN_IN)).mapInPandas(
                _difference_parts, "part bigint, parent bigint, places array<bigint>, sums array<bigint>"
            ), "shard-level",
        )
        place = place.join(
            level.select(F.col("part").alias("top"), F.col("parent"), F.col("places").alias("up")), "top"
        ).select("part", F.col("parent").alias("top"), F.transform("places", lambda p: F.col("up")[p.cast("int")]).alias("places"))
        parts = level.where("sums is not null").select(F.col("parent").alias("part"), "sums")
    return first.join(place, "part").select("key", F.col("places")[F.col("column").cast("int")].cast("int").alias("shard"))


def numbered(df: DataFrame, group: str, key: list[str], out: str, rows: int) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... within each group, without a window over a whole group.

    Groups are cut into blocks by a hash of ``key``; a block's first number is the
    count of the group's rows in earlier blocks. ``rows`` is the size of ``df``.
    """
    blocks = max(1, rows // BLOCK_ROWS)
    df = df.withColumn("_block", F.pmod(F.xxhash64(*key), F.lit(blocks)))
    sizes = df.groupBy(group, "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*key))
    return df.withColumn("_i", inside).join(starts, [group, "_block"]).withColumn(
        out, F.col("_start") + F.col("_i") - 1).drop("_block", "_start", "_i")


def shard_by_bytes(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text", overhead: int = 16) -> DataFrame:
    """Every row with its ``shard`` (0 to shards - 1), ``slot`` in it, and ``size``.

    Returns id, text, size (UTF-8 bytes plus ``overhead`` a row), shard and slot (gapless
    from 0 within a shard). A null text has no bytes and goes with the empty ones. Ids
    may be null or repeated; other columns are ignored. A group larger than a fair
    shard fills one alone, the rest is spread over the others.
    """
    rows = docs.select(
        F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + overhead).cast("long").alias("size"),
        F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("key"),
    )
    groups = rows.groupBy("key").agg(F.sum("size").alias("size"))
    placed = rows.join(balanced_groups(groups, shards), "key")
    out = numbered(placed, "shard", ["_id", "key"], "slot", docs.count())
    return out.select(F.col("_id").alias(id_col), F.col("_text").alias(text_col), "size", "shard", "slot")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, with a digest of each text."""
    placed = shard_by_bytes(spark.read.parquet(f"{root}/documents.parquet"))
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
