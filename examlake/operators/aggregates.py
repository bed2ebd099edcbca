"""Grouped means, counts and distribution summaries.

Every aggregate here is decomposable (sum/count pairs, sketches, value-count
maps), so Spark combines rows map-side and only partial results cross the
shuffle, whatever the skew of the grouping key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_mean(df: DataFrame, by: Sequence[str], value: str | Column, alias: str) -> DataFrame:
    """Mean of ``value`` per group; nulls skipped, null for an all-null group."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*by).agg(F.avg(v).alias(alias))


def mean_age_by_sex(df: DataFrame, sex: str = "tp_sexo", age: str = "nu_idade") -> DataFrame:
    """Mean age per raw sex value; case and spaces matter, null is a group."""
    return group_mean(df, [sex], F.col(age).cast("double"), "mean_age")


def mean_age_by_state(df: DataFrame, state: str = "co_uf_curso", age: str = "nu_idade") -> DataFrame:
    """Mean age per state code, null and invalid codes included."""
    return group_mean(df, [state], F.col(age).cast("double"), "mean_age")


def mean_score_by_state(df: DataFrame, state: str = "co_uf_curso", score: str = "nt_ger") -> DataFrame:
    """Mean numeric score per state code."""
    return group_mean(df, [state], score, "mean_score")


def mean_score_overall(df: DataFrame, score: str = "nt_ger") -> DataFrame:
    """Ungrouped mean score: every row counts once, not a mean of group means."""
    return df.agg(F.avg(score).alias("mean_score"))


def count_by(df: DataFrame, by: Sequence[str], alias: str = "n_rows") -> DataFrame:
    """Rows per group; a value with no rows gives no row."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(alias))


def count_by_state(df: DataFrame, state: str = "co_uf_curso", codes: Sequence[int] | None = None) -> DataFrame:
    """Rows per state code, optionally only for the listed codes."""
    if codes is not None:
        df = df.where(F.col(state).isin(list(codes)))
    return count_by(df, [state])


def count_rows(df: DataFrame) -> DataFrame:
    """Row count kept as a one-row table rather than a driver-side integer."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def state_summary_frame(
    df: DataFrame, state: str = "co_uf_curso", age: str = "nu_idade", score: str = "nt_ger"
) -> DataFrame:
    """Mean age, mean score and student count per state in one aggregation."""
    return df.groupBy(state).agg(
        F.avg(F.col(age).cast("double")).alias("mean_age"),
        F.avg(score).alias("mean_score"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def exact_median(df: DataFrame, by: Sequence[str], value: str, alias: str = "median") -> DataFrame:
    """Exact median per group, the mean of the two middle values for even counts.

    ``percentile`` keeps a map of distinct values to counts per group and
    merges these maps map-side, so a hot group does not sort its rows in one
    task; the buffer grows with distinct values (one-decimal scores: at most
    1,001), not with rows.
    """
    v = F.col(value)
    return df.where(v.isNotNull()).groupBy(*by).agg(
        F.count(v).alias("n_scored"), F.percentile(v, F.lit(0.5)).alias(alias)
    )


def approx_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Approximate quantiles per group with rank error about ``n / accuracy``."""
    v = F.col(value)
    q = F.percentile_approx(v, list(probs), accuracy)
    agg = df.where(v.isNotNull()).groupBy(*by).agg(F.count(v).alias("n_scored"), q.alias("_q"))
    return agg.select(*by, "n_scored", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct(df: DataFrame, by: Sequence[str], value: str, alias: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct non-null values per group with an HLL sketch.

    The sketch keeps an exact list of values while it is small, so small
    counts come out exact; at ``lg_k`` 14 the relative standard error is under
    1%. Sketches merge map-side and could be stored for later roll-ups.
    """
    sketch = F.hll_sketch_agg(F.col(value), lg_k)
    return df.groupBy(*by).agg(F.hll_sketch_estimate(sketch).cast("long").alias(alias))
