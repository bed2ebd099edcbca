"""Shared building blocks of the named queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions import score_number
from examlake.operators.positions import zip_within_key
from examlake.sources.tables import FRAGMENT_ORDER, read_fragment

# DuckDB reading of a score text, used by the SQL statements that state what
# the queries return: trimmed digits with at most one ',' or '.' then digits.
SCORE_SQL = (
    "CASE WHEN regexp_full_match(trim({c}), '[0-9]+([.,][0-9]+)?') "
    "THEN CAST(replace(trim({c}), ',', '.') AS DOUBLE) END"
)


def score_sql(column: str) -> str:
    """SQL expression turning a score text column into a double."""
    return SCORE_SQL.format(c=column)


def ranked_sql(table: str, alias: str) -> str:
    """SQL of a fragment with each row's rank within its course by file position."""
    return (
        f"{alias} AS (SELECT *, row_number() OVER (PARTITION BY co_curso ORDER BY line_no) AS k "
        f"FROM {table})"
    )


def students(spark: SparkSession, root: str, parts: Mapping[str, Sequence[str]]) -> DataFrame:
    """Students as the zip of the listed fragments, with only the listed columns.

    Within each course (null is one course) the k-th line of each fragment is
    the same student. The first fragment keeps ``line_no`` and ``co_curso``.
    Columns are selected before the zip so scans read only what is used.
    """
    frames = [
        read_fragment(spark, root, name).select("line_no", "co_curso", *cols)
        for name, cols in sorted(parts.items(), key=lambda kv: FRAGMENT_ORDER.index(kv[0]))
    ]
    return zip_within_key(frames)


def with_score(df: DataFrame, text: str = "nt_ger", name: str = "score") -> DataFrame:
    """Add the numeric reading of a score text column."""
    return df.withColumn(name, score_number(text))


def score_counts(df: DataFrame, by: Sequence[str], score: str = "score") -> DataFrame:
    """Students, students with a numeric score and their mean score per group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(score).alias("n_scored"),
        F.avg(score).alias("mean_score"),
    )
