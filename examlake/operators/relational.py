"""Projections, filters, joins and orderings used by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The invalid state codes whose count the exam files raise a question about.
INVALID_STATE_CODES = (3201, 3202)

# Right sides up to this many rows are broadcast; larger ones are shuffled, and
# adaptive execution splits skewed partitions of the left side.
BROADCAST_JOIN_ROWS = 1_000_000


def filter_codes(df: DataFrame, column: str, codes: Sequence[int] = INVALID_STATE_CODES) -> DataFrame:
    """Keep rows whose ``column`` is one of ``codes``; nulls never match.

    Expressed as ``isin`` so the predicate reaches the Parquet scan.
    """
    return df.where(F.col(column).isin(list(codes)))


def inner_join_using(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    null_safe: bool = False,
    broadcast_rows: int = BROADCAST_JOIN_ROWS,
) -> DataFrame:
    """Inner equi-join on same-named columns, emitting each key once.

    The right side is typically a summary with few keys while the left side
    holds rows whose keys are heavily skewed; a shuffle join would send a hot
    key to one task. The right side's size is counted first and it is broadcast
    only when that count is at most ``broadcast_rows``.
    """
    on = list(on)
    small = right.count() <= broadcast_rows
    if not null_safe:
        return left.join(F.broadcast(right) if small else right, on, "inner")
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = None
    for c in on:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    joined = left.join(F.broadcast(renamed) if small else renamed, cond, "inner")
    return joined.drop(*[f"_r_{c}" for c in on])


def sort_ascending(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Total ascending sort, nulls first (Spark's range-partitioned global sort)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() if isinstance(k, str) else k for k in keys])


def sort_by_mean_desc(df: DataFrame, measure: str, tiebreak: Sequence[str]) -> DataFrame:
    """Order groups by ``measure`` descending (nulls last), then ``tiebreak`` ascending."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in tiebreak])


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows; repeatable when ``order_by`` is a unique key.

    With an ordering this plans as a per-partition top-n followed by a merge of
    at most ``n`` rows per partition, never a full sort.
    """
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.limit(n)


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank`` column.

    The limit runs as a distributed top-n; only those ``n`` rows are numbered.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
