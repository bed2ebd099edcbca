"""Row positions and positional zips without a single-task window.

The landing fragments share no student key: within a course, the k-th line of
one fragment is the k-th line of every other. Aligning them needs positions,
and the obvious ``row_number().over(Window.orderBy(course))`` moves every row
through one task. One course alone can hold a large share of all students, so
even a window partitioned by course leaves one task with that share.

Positions are built instead from pieces that each stay small:

1. ``key_counts`` counts every key's rows in all tables at once (combined
   map-side), sorts the counts by key and writes them to the checkpoint folder:
   what follows reads them instead of the tables.
2. A key with more rows than ``block_rows`` is split into blocks, ranges of the
   ordering column. Where lines lie close together a range can still hold too
   many of them; it is then split again between its own first and last line.
3. ``row_number()`` runs over windows partitioned by (key, block), which do not
   depend on how large a key or the table is.
4. A row's rank in its key is that number plus the sizes of the key's earlier
   blocks; its position in the table adds the rows of all earlier keys, summed
   from the written counts: first within their partitions, then across them.

The ordering column must be numeric (it is the file position ``line_no``); the
key can be of any type that sorts. Results do not depend on partitioning or
split sizes.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest block of one key that a single window task should sort.
DEFAULT_BLOCK_ROWS = 250_000
# Tables of counts or offsets up to this many rows are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 2_000_000
# Rows of all fragments together that one task pairs: it sorts them in memory.
TASK_ROWS = 500_000

_PART, _BLK, _IN_BLK = "_pos_part", "_pos_blk", "_pos_in_blk"
_K, _B, _N, _LO, _HI = "_pos_key", "_pos_of", "_pos_n", "_pos_lo", "_pos_hi"
_BEFORE, _FIRST = "_pos_before", "_pos_first"
_HELPERS = (_BLK, _IN_BLK, _K, _B, _N, _LO, _HI, _BEFORE, _FIRST)
_EARLIER = Window.unboundedPreceding, -1


class FragmentCountMismatch(ValueError):
    """Raised when zipped tables disagree on a key's row count."""


@dataclass(frozen=True)
class KeyCounts:
    """Rows and range of the ordering column per key, for several tables."""

    table: DataFrame  # _K, _PART and for table i: _N, _LO and _HI followed by i
    keys: int
    largest: list[int]  # rows of each table's largest key
    rows: int  # of all tables together

    def of(self, i: int) -> DataFrame:
        """One table's counts."""
        return self.table.select(_K, *[F.col(f"{c}{i}").alias(c) for c in (_N, _LO, _HI)])

    def starts(self, rows: Column) -> DataFrame:
        """Per key, the sum of ``rows`` over all earlier keys (nulls first)."""
        sized = self.table.select(_K, _PART, rows.alias(_N))
        parts = sized.groupBy(_PART).agg(F.sum(_N).alias(_N))
        # One row per partition of the counts.
        parts = parts.select(_PART, _sum_before(Window.orderBy(_PART)).alias(_BEFORE))
        within = _sum_before(Window.partitionBy(_PART).orderBy(F.col(_K).asc_nulls_first()))
        sized = sized.withColumn(_FIRST, within).join(F.broadcast(parts), _PART)
        return sized.select(_K, (F.col(_BEFORE) + F.col(_FIRST)).alias(_FIRST))


def _sum_before(window: Window) -> Column:
    return F.coalesce(F.sum(_N).over(window.rowsBetween(*_EARLIER)), F.lit(0).cast("long"))


def _sized(table: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def key_counts(
    frames: Sequence[DataFrame], key: str, order: str, strict: bool = False, names: Sequence[str] | None = None
) -> KeyCounts:
    """Count every key's rows in all ``frames``, reading only their key and order columns, once.

    With ``strict``, a key whose counts differ between the tables raises
    ``FragmentCountMismatch``, which names the first such key.
    """
    tables = range(len(frames))
    tagged = [df.select(F.lit(i).alias(_PART), F.col(key).alias(_K), F.col(order).alias(_N)) for i, df in enumerate(frames)]
    sums = []
    for i in tables:
        line = F.when(F.col(_PART) == i, F.col(_N))
        sums += [F.count_if(F.col(_PART) == i).alias(f"{_N}{i}"), F.min(line).alias(f"{_LO}{i}"), F.max(line).alias(f"{_HI}{i}")]
    counts = functools.reduce(DataFrame.unionByName, tagged).groupBy(_K).agg(*sums)
    table = counts.orderBy(F.col(_K).asc_nulls_first()).withColumn(_PART, F.spark_partition_id()).checkpoint()

    k, rows = F.col(_K), [F.col(f"{_N}{i}") for i in tables]
    differ = functools.reduce(operator.or_, [n != rows[0] for n in rows], F.lit(False))
    found = table.agg(
        F.count(F.lit(1)).alias("keys"),
        F.array(*[F.coalesce(F.max(n), F.lit(0)) for n in rows]).alias("largest"),
        F.coalesce(F.sum(functools.reduce(operator.add, rows)), F.lit(0)).alias("total"),
        F.min(F.when(differ, F.struct(k.isNotNull().alias("known"), k.alias("key"), F.array(*rows).alias("rows")))).alias("bad"),
    ).first()
    if strict and found["bad"] is not None:
        labels = names or [f"table {i}" for i in tables]
        detail = ", ".join(f"{label}={n}" for label, n in zip(labels, found["bad"]["rows"]))
        raise FragmentCountMismatch(f"course {found['bad']['key']} has different row counts across fragments: {detail}")
    return KeyCounts(table, found["keys"], found["largest"], found["total"])


def check_key_counts(
    frames: Sequence[DataFrame], key: str = "co_curso", order: str = "line_no", names: Sequence[str] | None = None
) -> None:
    """Raise ``FragmentCountMismatch`` naming a key when the tables' per-key row counts differ."""
    key_counts(frames, key, order, strict=True, names=names)


def _in_blocks(df: DataFrame, key: str, order: str, counts: DataFrame, block_rows: int) -> tuple[DataFrame, DataFrame, int]:
    """Rows with their block, every block's size, and the number of blocks.

    A block is the path of the ranges that a row lies in, so blocks sort like
    their rows. Keys of up to ``block_rows`` rows keep the empty path. Rows that
    share one value of ``order`` stay together.
    """
    whole = F.array().cast("array<bigint>")
    lo, hi, line = (F.col(c).cast("double") for c in (_LO, _HI, order))
    rows = df.withColumn(_BLK, whole)
    large = counts.where((F.col(_N) > block_rows) & (hi > lo)).withColumn(_B, whole)
    blocks, total, depth = counts.limit(0).select(_K, whole.alias(_B), _N, _LO, _HI), 0, 0
    while found := large.count():
        depth += 1
        ranges = F.ceil(F.col(_N) / F.lit(block_rows))
        # Lines without a position come first.
        at = F.coalesce(F.least(F.floor((line - lo) / (hi - lo) * ranges), ranges - 1), F.lit(-1)).cast("bigint")
        rows = rows.join(_sized(large, found), F.col(key).eqNullSafe(F.col(_K)) & (F.col(_BLK) == F.col(_B)), "left")
        rows = rows.withColumn(_BLK, F.when(F.col(_B).isNull(), F.col(_BLK)).otherwise(F.concat(_BLK, F.array(at))))
        rows = rows.drop(_K, _B, _N, _LO, _HI)
        cells = rows.where(F.size(_BLK) == depth).groupBy(F.col(key).alias(_K), F.col(_BLK).alias(_B)).agg(
            F.count(F.lit(1)).alias(_N), F.min(order).alias(_LO), F.max(order).alias(_HI)
        ).checkpoint()
        crowded = F.coalesce((F.col(_N) > 2 * block_rows) & (hi > lo), F.lit(False))
        large, fitting = cells.where(crowded), cells.where(~crowded)
        total += fitting.count()
        blocks = blocks.unionByName(fitting)
    return rows, blocks, total


def _positions(
    df: DataFrame, key: str, order: str, counts: KeyCounts, i: int, block_rows: int,
    rank: str, number: str | None = None, rows_per_key: Column | None = None,
) -> DataFrame:
    """Append each row's rank in its key and, as ``number``, that rank plus ``rows_per_key`` of all earlier keys."""
    split = counts.largest[i] > block_rows
    rows, by, offsets, size = df, [key], None, 0
    if split:
        rows, blocks, size = _in_blocks(df, key, order, counts.of(i), block_rows)
        by.append(_BLK)
        offsets = blocks.select(_K, _B, _sum_before(Window.partitionBy(_K).orderBy(_B)).alias(_BEFORE))
    if number:
        starts, size = counts.starts(rows_per_key), size + counts.keys
        if split:
            # Every key as a whole, and the blocks of those that were split: a large key spreads over its blocks.
            of_key = starts.withColumnRenamed(_K, _PART)
            offsets = offsets.join(_sized(of_key, counts.keys), F.col(_K).eqNullSafe(F.col(_PART))).drop(_PART)
            undivided = starts.select(_K, F.array().cast("array<bigint>").alias(_B), F.lit(0).cast("bigint").alias(_BEFORE), _FIRST)
            offsets = offsets.unionByName(undivided)
        else:
            offsets = starts
    rows = rows.withColumn(_IN_BLK, F.row_number().over(Window.partitionBy(*by).orderBy(F.col(order).asc_nulls_first())).cast("bigint"))
    if offsets is not None:
        same = F.col(key).eqNullSafe(F.col(_K))
        rows = rows.join(_sized(offsets, size), same & (F.col(_BLK) == F.col(_B)) if split else same, "left")
    rows = rows.withColumn(rank, F.col(_IN_BLK) + F.coalesce(_BEFORE, F.lit(0)) if split else F.col(_IN_BLK))
    if number:
        rows = rows.withColumn(number, F.col(_FIRST) + F.col(rank))
    return rows.drop(*_HELPERS)


def rank_in_group(
    df: DataFrame, key: str, order: str, name: str = "rank_in_group", block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Append the 1-based rank of each row within its key, ordered by ``order``.

    Null keys form one group. Large keys are ranked in blocks, so no task sorts
    many more than ``block_rows`` rows of one key.
    """
    return _positions(df, key, order, key_counts([df], key, order), 0, block_rows, name)


def _numbered(df: DataFrame, key: str, order: str, counts: KeyCounts, i: int, name: str, block_rows: int) -> DataFrame:
    return _positions(df, key, order, counts, i, block_rows, "_pos_rank", name, F.col(f"{_N}{i}")).drop("_pos_rank")


def global_row_number(
    df: DataFrame, key: str, order: str, name: str = "row_no", block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Append positions 1..N in order of ``key`` (nulls first), then ``order``.

    Equals ``row_number().over(Window.orderBy(key.asc_nulls_first(), order))``
    without sending the table through one task.
    """
    return _numbered(df, key, order, key_counts([df], key, order), 0, name, block_rows)


def drop_shared_columns(df: DataFrame, shared: Sequence[str]) -> DataFrame:
    """Remove a later fragment's copies of the shared columns before a zip."""
    return df.drop(*shared)


def positional_zip(
    frames: Sequence[DataFrame],
    key: str = "co_curso",
    order: str = "line_no",
    shared: Sequence[str] = ("nu_ano", "co_curso"),
    name: str = "row_no",
    block_rows: int = DEFAULT_BLOCK_ROWS,
    strict: bool = False,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Pair the n-th rows of several fragments, each numbered by (key, order).

    Keys are not compared: the output is as long as the shortest fragment, and
    one missing line shifts every later pair. With ``strict``, per-key row
    counts are compared first and any difference raises
    ``FragmentCountMismatch`` naming a key (``names`` label the tables in the
    message); with equal counts, pairing by position pairs the k-th rows of each
    key, so the rows are paired by (key, rank) and only the first fragment is
    numbered. The first fragment keeps all its columns except ``order``; later
    ones also lose the ``shared`` columns. Columns keep their stored types.
    """
    counts = key_counts(frames, key, order, strict, names)
    if strict:
        out = _zip_ranked(frames, key, order, shared, counts, block_rows, name).drop(order)
        return out.select(name, *[c for c in out.columns if c != name])
    first, *rest = frames
    out = _numbered(first, key, order, counts, 0, name, block_rows).drop(order)
    out = out.select(name, *[c for c in out.columns if c != name])
    for i, frame in enumerate(rest, 1):
        numbered = _numbered(frame, key, order, counts, i, name, block_rows)
        out = out.join(drop_shared_columns(numbered, [order, *shared]), name, "inner")
    return out


def zip_within_key(
    frames: Sequence[DataFrame],
    key: str = "co_curso",
    order: str = "line_no",
    shared: Sequence[str] = ("nu_ano", "co_curso"),
    block_rows: int = DEFAULT_BLOCK_ROWS,
    number_as: str | None = None,
    rank_as: str | None = None,
) -> DataFrame:
    """Pair the k-th row of each key across fragments (nulls are one key).

    This is the student-level alignment: the first fragment keeps all its
    columns (its ``order`` included), later fragments add theirs without
    ``order`` and ``shared``. A row whose rank exceeds another fragment's count
    for its key has no partner and is dropped.

    ``number_as`` names a column of gap-free positions 1..N of the paired rows
    by (key, first fragment's ``order``), ``rank_as`` one of the k within each key.
    """
    return _zip_ranked(frames, key, order, shared, key_counts(frames, key, order), block_rows, number_as, rank_as)


def _zip_ranked(
    frames: Sequence[DataFrame], key: str, order: str, shared: Sequence[str], counts: KeyCounts, block_rows: int,
    number: str | None, rank_as: str | None = None,
) -> DataFrame:
    rank = "_zip_rank"
    # The paired rows of a key are its first ones, as many as the shortest fragment has:
    # positions follow from the counts, before any row is paired.
    rows = [F.col(f"{_N}{i}") for i in range(len(frames))]
    paired = F.least(*rows) if len(rows) > 1 else rows[0]
    if max(counts.largest) <= block_rows:
        out = _zip_keys(frames, key, order, shared, counts, number, paired, rank)
    else:
        # Few keys have so many rows.
        large = F.broadcast(counts.table.where(functools.reduce(operator.or_, [n > block_rows for n in rows])).select(_K))
        of_large = F.col(key).eqNullSafe(F.col(_K))
        out = _zip_keys([df.join(large, of_large, "left_anti") for df in frames], key, order, shared, counts, number, paired, rank)
        blocks = [df.join(large, of_large, "left_semi") for df in frames]
        out = out.union(_zip_blocks(blocks, key, order, shared, counts, block_rows, number, paired, rank).select(*out.columns))
    return out.withColumnRenamed(rank, rank_as) if rank_as else out.drop(rank)


def _zip_keys(
    frames: Sequence[DataFrame], key: str, order: str, shared: Sequence[str], counts: KeyCounts,
    number: str | None, paired: Column, rank: str,
) -> DataFrame:
    """Pair rows of keys that one task can sort: all fragments' rows of a key meet in one shuffle."""
    columns = [[c for c in df.columns if i == 0 or c not in (key, order, *shared)] for i, df in enumerate(frames)]
    kept = [[c for c in cols if c not in (key, order)] for cols in columns]
    row = [f"_zip_row{i}" for i in range(len(frames))]
    # The first field makes a row without further columns differ from a missing one.
    kinds = [df.select(F.struct(F.lit(True).alias("_zip_is"), *cols).alias("r")).schema["r"].dataType for df, cols in zip(frames, kept)]
    tagged = [
        df.select(F.col(key).alias(_K), F.col(order).alias(_LO), F.lit(i).alias(_PART), *[
            (F.struct(F.lit(True).alias("_zip_is"), *kept[i]) if i == j else F.lit(None).cast(kinds[j])).alias(name) for j, name in enumerate(row)])
        for i, df in enumerate(frames)]
    # Without a number Spark would merge partitions until their sorts no longer fit in memory.
    tasks = max(frames[0].sparkSession.sparkContext.defaultParallelism, -(-counts.rows // TASK_ROWS))
    together = functools.reduce(DataFrame.union, tagged).repartition(tasks, _K)
    place = F.row_number().over(Window.partitionBy(_K, _PART).orderBy(F.col(_LO).asc_nulls_first())).cast("bigint")
    out = together.withColumn(rank, place).groupBy(_K, rank).agg(
        F.min(F.when(F.col(_PART) == 0, F.col(_LO))).alias(_LO), *[F.first(r, ignorenulls=True).alias(r) for r in row])
    out = out.dropna(subset=row)
    if number:
        starts = counts.starts(paired).withColumnRenamed(_K, _B)
        out = out.join(_sized(starts, counts.keys), F.col(_K).eqNullSafe(F.col(_B))).withColumn(number, F.col(_FIRST) + F.col(rank))
    whole = {key: F.col(_K), order: F.col(_LO)}
    found = [(whole[c] if c in whole else F.col(r)[c]).alias(c) for r, cols in zip(row, columns) for c in cols]
    return out.select(*found, rank, *([number] if number else []))


def _zip_blocks(
    frames: Sequence[DataFrame], key: str, order: str, shared: Sequence[str], counts: KeyCounts, block_rows: int,
    number: str | None, paired: Column, rank: str,
) -> DataFrame:
    """Pair rows of keys of any size: each fragment is ranked in its own blocks, then joined by rank."""
    right_key, right_rank = "_zip_key", "_zip_rank_r"
    first, *rest = frames
    out = _positions(first, key, order, counts, 0, block_rows, rank, number, paired)
    for i, frame in enumerate(rest, 1):
        right = _positions(frame, key, order, counts, i, block_rows, right_rank)
        right = right.drop(order, *[c for c in shared if c != key]).withColumnRenamed(key, right_key)
        cond = F.col(key).eqNullSafe(F.col(right_key)) & (F.col(rank) == F.col(right_rank))
        out = out.join(right, cond, "inner").drop(right_key, right_rank)
    return out
