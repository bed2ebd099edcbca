"""Compare the rows that share a hash bucket, in work units of bounded size.

A bucket larger than a tile is cut into tiles, and every pair of tiles is a unit of
its own, so even a bucket with a third of all rows spreads over the cluster. Pairs
are compared inside a task and never become rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one tile; a unit compares at most two tiles.
TILE = 512


def shared_buckets(members: DataFrame, tile: int = TILE) -> DataFrame:
    """Units of comparison for members (node, bucket); both are long.

    Returns (unit, node, bucket, side, cross): in a unit with ``cross`` true only rows
    of different sides are to be compared. Buckets with one node are dropped, and of
    buckets with the same nodes only the smallest one is kept. A pair of nodes therefore
    always meets in the smallest bucket that holds both.
    """
    sizes = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("nodes"))
    sizes = sizes.where("n > 1").groupBy("n", "nodes").agg(F.min("bucket").alias("bucket"))
    tiles = F.ceil(F.col("n") / tile)
    side = F.pmod(F.xxhash64("node", F.lit(7)), tiles)
    met = members.join(sizes.select("bucket", "n"), "bucket").withColumn("side", side)
    other = F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1))
    return met.select("node", "bucket", "side", other.alias("other")).select(
        F.xxhash64("bucket", F.least("side", "other"), F.greatest("side", "other")).alias("unit"),
        "node", "bucket", "side", (F.col("side") != F.col("other")).alias("cross"),
    )


def whole_units(batches: Iterator[pa.RecordBatch], rows: int = 4096) -> Iterator[pa.Table]:
    """Regroup batches sorted by their first column so that no unit is cut; at least ``rows`` at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        units = batch.column(0).to_numpy()
        if held and sum(b.num_rows for b in held) >= rows:
            last = held[-1].column(0)[-1].as_py()
            cut = int(np.argmax(units != last)) if (units != last).any() else len(units)
            if cut < len(units):
                held.append(batch.slice(0, cut))
                yield pa.Table.from_batches(held)
                held = [batch.slice(cut)]
                continue
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def pairs(units: np.ndarray, side: np.ndarray, cross: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index arrays of all pairs to compare, for rows sorted by unit: neighbours first, then ever wider steps."""
    first = np.arange(len(units))
    for step in range(1, len(units)):
        first = first[first + step < len(units)]
        first = first[units[first] == units[first + step]]
        if not len(first):
            return
        keep = ~cross[first] | (side[first] != side[first + step])
        yield first[keep], first[keep] + step


def first_meeting(a: np.ndarray, b: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Whether ``bucket`` is the smallest one common to each pair's bucket lists (rows of a and b)."""
    both = (a[:, :, None] == b[:, None, :]).any(2)
    return np.where(both, a, np.iinfo(np.int64).max).min(1) == bucket


def heads(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n rows, the smallest row it reaches over the links (a, b)."""
    low = np.arange(n)
    while len(a):
        least = np.minimum(low[a], low[b])
        new = low.copy()
        np.minimum.at(new, low[a], least)
        np.minimum.at(new, low[b], least)
        new = new[new]
        if (new == low).all():
            return low
        low = new
    return low


def ragged(column: pa.ChunkedArray, dtype: type | str) -> np.ndarray:
    """A list column whose rows have equal lengths, as a matrix."""
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)
