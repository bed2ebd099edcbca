"""Data-quality views: null counts, count audits, quarantines and code inventories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlake.functions import canonical_code, is_score_number


def null_report(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Row and null counts of every column of every table, one row per column.

    Each table is scanned once with one aggregate per column; empty strings are
    values, not nulls.
    """
    parts = []
    for name, df in frames.items():
        agg = df.agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)],
        )
        cells = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("n_null"))
                for i, c in enumerate(df.columns)
            ]
        )
        parts.append(
            agg.select(F.lit(name).alias("fragment"), "_n", F.explode(cells).alias("_c")).select(
                "fragment", "_c.column_name", F.col("_n").alias("n_rows"), "_c.n_null"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fragment_count_audit(frames: Mapping[str, DataFrame], key: str = "co_curso") -> DataFrame:
    """Rows per key in each table side by side, and whether all tables agree.

    The tables' key columns are stacked with a tag and counted in one
    aggregation, so only per-task partial counts are shuffled.
    """
    names = list(frames)
    tagged = None
    for i, name in enumerate(names):
        part = frames[name].select(F.col(key), F.lit(i).alias("_frag"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = tagged.groupBy(key).agg(
        *[F.count_if(F.col("_frag") == i).alias(f"n_{i}") for i in range(len(names))]
    )
    first = F.col("n_0")
    agree = F.lit(True)
    for i in range(1, len(names)):
        agree = agree & (F.col(f"n_{i}") == first)
    return counts.withColumn("agree", agree)


def score_text_quarantine(df: DataFrame, columns: Sequence[str] = ("nt_ger", "nt_fg", "nt_ce")) -> DataFrame:
    """Score texts that are present but not numbers, one row per row and column."""
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text")) for c in columns]
    )
    stacked = df.select("line_no", "co_curso", F.explode(cells).alias("_c")).select(
        "line_no", "co_curso", "_c.column_name", "_c.raw_text"
    )
    raw = F.col("raw_text")
    return stacked.where(raw.isNotNull() & ~is_score_number(raw))


def answer_length_quarantine(df: DataFrame, key: str = "ds_vt_gab_oce", answers: str = "ds_vt_esc_oce") -> DataFrame:
    """Answer strings whose length differs from the key's (or whose key is missing)."""
    a = F.col(answers)
    bad = a.isNotNull() & (F.col(key).isNull() | (F.length(a) != F.length(key)))
    return df.where(bad).select("line_no", "co_curso", F.length(a).cast("int").alias("answer_length"))


def code_inventory(df: DataFrame, column: str) -> DataFrame:
    """Distinct raw codes with counts and their trimmed upper-case form."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "canonical", canonical_code(column)
    )


def age_profile(df: DataFrame, by: str = "co_curso", age: str = "nu_idade") -> DataFrame:
    """Per group: rows, missing ages, minimum, maximum and mean age as stored."""
    a = F.col(age)
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(a.isNull()).alias("n_null_age"),
        F.min(a).alias("min_age"),
        F.max(a).alias("max_age"),
        F.avg(a.cast("double")).alias("mean_age"),
    )


def key_consistency(df: DataFrame, key: str = "co_curso", attr: str = "co_uf_curso") -> DataFrame:
    """Keys whose rows carry more than one ``attr`` value (null counts as a value).

    Counts per (key, value) are combined map-side; the most frequent non-null
    value (ties to the smaller) is chosen from those counts, never from rows.
    """
    pairs = df.where(F.col(key).isNotNull()).groupBy(key, attr).agg(F.count(F.lit(1)).alias("_n"))
    a = F.col(attr)
    best = F.max(F.when(a.isNotNull(), F.struct(F.col("_n"), (-a.cast("long")).alias("_neg"))))
    per_key = pairs.groupBy(key).agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_states"),
        F.coalesce(F.sum(F.when(a.isNull(), F.col("_n"))), F.lit(0)).alias("n_null_state"),
        best.alias("_best"),
    )
    return per_key.where(F.col("n_states") > 1).select(
        key,
        F.col("n_rows").cast("long"),
        F.col("n_states").cast("long"),
        F.col("n_null_state").cast("long"),
        (-F.col("_best._neg")).cast("int").alias("main_state"),
    )


def largest_groups(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` largest non-null groups with rank and share of all rows."""
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    order = [F.col("n_rows").desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        key,
        "n_rows",
        (F.col("n_rows") / total).alias("share"),
    )
