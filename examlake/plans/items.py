"""Queries over the untyped item file: typing, deduplication and booklet views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions import int_text, is_param_number, param_number
from examlake.sources import csv_scan_strings, fresh_folder, parquet_overwrite
from examlake.sources.tables import EXAM_ITEMS_SCHEMA, ITEM_COLUMNS, read_items

INT_FIELDS = ("co_posicao", "co_prova", "tp_lingua", "in_item_adaptado")
PARAM_FIELDS = ("nu_param_a", "nu_param_b", "nu_param_c")

_PARAM = "CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+([.,][0-9]+)?') THEN CAST(replace(trim({c}), ',', '.') AS DOUBLE) END"


def type_items(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split item lines into typed rows and a quarantine of unreadable lines.

    Codes become int and calibration parameters double; a line with any
    non-null numeric field that does not read goes to quarantine unchanged.
    """
    parsed = {c: int_text(c) for c in INT_FIELDS} | {c: param_number(c) for c in PARAM_FIELDS}
    bad = F.lit(False)
    for c, value in parsed.items():
        bad = bad | (F.col(c).isNotNull() & value.isNull())
    flagged = df.withColumn("_bad", bad)
    typed = flagged.where(~F.col("_bad")).select(
        *[parsed[c].alias(c) if c in parsed else F.col(c) for c in ITEM_COLUMNS]
    )
    quarantine = flagged.where(F.col("_bad")).drop("_bad")
    return typed, quarantine


ITEMS_TYPED_SQL = f"""
SELECT CAST(trim(co_posicao) AS INTEGER) AS co_posicao, sg_area, co_item, tx_gabarito,
       {_PARAM.format(c='nu_param_a')} AS nu_param_a, {_PARAM.format(c='nu_param_b')} AS nu_param_b,
       {_PARAM.format(c='nu_param_c')} AS nu_param_c, tx_cor, CAST(trim(co_prova) AS INTEGER) AS co_prova,
       CAST(trim(tp_lingua) AS INTEGER) AS tp_lingua, CAST(trim(in_item_adaptado) AS INTEGER) AS in_item_adaptado,
       tx_motivo_aban
FROM exam_items
WHERE (co_posicao IS NULL OR regexp_full_match(trim(co_posicao), '[0-9]+'))
  AND (co_prova IS NULL OR regexp_full_match(trim(co_prova), '[0-9]+'))
  AND (tp_lingua IS NULL OR regexp_full_match(trim(tp_lingua), '[0-9]+'))
  AND (in_item_adaptado IS NULL OR regexp_full_match(trim(in_item_adaptado), '[0-9]+'))
  AND (nu_param_a IS NULL OR regexp_full_match(trim(nu_param_a), '-?[0-9]+([.,][0-9]+)?'))
  AND (nu_param_b IS NULL OR regexp_full_match(trim(nu_param_b), '-?[0-9]+([.,][0-9]+)?'))
  AND (nu_param_c IS NULL OR regexp_full_match(trim(nu_param_c), '-?[0-9]+([.,][0-9]+)?'))
"""


def items_typed(spark: SparkSession, root: str, quarantine_out: str | None = None) -> DataFrame:
    """Typed item lines; unreadable lines are written to a quarantine folder."""
    typed, quarantine = type_items(read_items(spark, root))
    parquet_overwrite(quarantine, quarantine_out or fresh_folder(spark, "items_quarantine"))
    return typed


ITEMS_DEDUPE_SQL = "SELECT DISTINCT * FROM exam_items"


def items_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Item lines with exact repeats removed (nulls equal, text compared exactly)."""
    return read_items(spark, root).dropDuplicates()


ITEM_PARAMS_BY_AREA_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM exam_items)
SELECT sg_area, count(*) AS n_lines,
       count(*) FILTER (WHERE regexp_full_match(trim(nu_param_b), '-?[0-9]+([.,][0-9]+)?')) AS n_calibrated,
       avg({_PARAM.format(c='nu_param_a')}) AS mean_a, avg({_PARAM.format(c='nu_param_b')}) AS mean_b,
       avg({_PARAM.format(c='nu_param_c')}) AS mean_c
FROM d GROUP BY sg_area
"""


def item_params_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Per area: distinct item lines, calibrated lines and mean calibration parameters."""
    d = read_items(spark, root).dropDuplicates()
    return d.groupBy("sg_area").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(is_param_number("nu_param_b")).alias("n_calibrated"),
        F.avg(param_number("nu_param_a")).alias("mean_a"),
        F.avg(param_number("nu_param_b")).alias("mean_b"),
        F.avg(param_number("nu_param_c")).alias("mean_c"),
    )


ITEMS_PER_BOOKLET_SQL = """
SELECT co_prova, sg_area, count(DISTINCT co_posicao) AS n_positions,
       count(DISTINCT co_posicao) FILTER (WHERE tx_gabarito = 'X') AS n_cancelled
FROM exam_items GROUP BY co_prova, sg_area
"""


def items_per_booklet(spark: SparkSession, root: str) -> DataFrame:
    """Per booklet and area: distinct positions and distinct cancelled positions.

    Positions are deduplicated per (booklet, area, position) first, so the
    counts need no distinct aggregate.
    """
    items = read_items(spark, root)
    per_pos = items.groupBy("co_prova", "sg_area", "co_posicao").agg(
        F.max((F.col("tx_gabarito") == "X").cast("int")).alias("_x")
    )
    pos = F.col("co_posicao")
    return per_pos.groupBy("co_prova", "sg_area").agg(
        F.count(pos).alias("n_positions"), F.count_if(pos.isNotNull() & (F.col("_x") == 1)).alias("n_cancelled")
    )


ITEM_BOOKLET_USAGE_SQL = """
SELECT co_item, count(DISTINCT co_prova) AS n_booklets, count(DISTINCT (co_prova, co_posicao)) AS n_placements
FROM exam_items GROUP BY co_item
"""


def item_booklet_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per item code: booklets and (booklet, position) placements it appears in."""
    placements = read_items(spark, root).select("co_item", "co_prova", "co_posicao").dropDuplicates()
    return placements.groupBy("co_item").agg(
        F.count_distinct("co_prova").alias("n_booklets"), F.count(F.lit(1)).alias("n_placements")
    )


def csv_to_parquet(spark: SparkSession, src: str, out: str, sep: str = ";") -> DataFrame:
    """Convert delimited item text to Parquet with every column kept as text.

    Reads with the declared all-text schema (no inference: leading zeros and
    commas survive), replaces the folder ``out`` and returns the rows read back.
    """
    parquet_overwrite(csv_scan_strings(spark, src, sep, EXAM_ITEMS_SCHEMA), out)
    return spark.read.parquet(out)


BOOKLET_INFORMATION_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM exam_items),
p AS (SELECT co_prova, sg_area, {_PARAM.format(c='nu_param_a')} AS a, {_PARAM.format(c='nu_param_b')} AS b,
             {_PARAM.format(c='nu_param_c')} AS c FROM d WHERE tx_gabarito IS DISTINCT FROM 'X'),
z AS (SELECT *, a * (t - b) AS z FROM p, (SELECT CAST(unnest(range(-4, 5)) AS INTEGER) AS t)
      WHERE a > 0 AND b IS NOT NULL AND c >= 0 AND c < 1)
SELECT co_prova, sg_area, t AS ability, count(*) AS n_items, sum(c + (1 - c) / (1 + exp(-z))) AS expected_correct,
       sum(a * a * (1 - c) / ((c + exp(z)) * (1 + exp(-z)) ** 2)) AS information,
       1 / sqrt(sum(a * a * (1 - c) / ((c + exp(z)) * (1 + exp(-z)) ** 2))) AS std_error
FROM z GROUP BY co_prova, sg_area, t
"""


def booklet_information(spark: SparkSession, root: str) -> DataFrame:
    """Expected score, information and standard error of every booklet and area at abilities -4 to 4.

    Items follow the three-parameter logistic model; cancelled and uncalibrated ones are left out.
    """
    a, b, c = (F.col(p) for p in PARAM_FIELDS)
    lines = read_items(spark, root).dropDuplicates().where(~F.col("tx_gabarito").eqNullSafe("X"))
    lines = lines.select("co_prova", "sg_area", *[param_number(p).alias(p) for p in PARAM_FIELDS])
    used = lines.where((a > 0) & b.isNotNull() & (c >= 0) & (c < 1))
    used = used.withColumn("ability", F.explode(F.sequence(F.lit(-4), F.lit(4))))
    z = a * (F.col("ability") - b)
    # Written with the logistic function and its complement, which stay finite for any z.
    right, wrong = 1 / (1 + F.exp(-z)), 1 / (1 + F.exp(z))
    information = F.when(right > 0, a * a * (1 - c) * right * wrong * (right / (c * wrong + right))).otherwise(0.0)
    sums = used.groupBy("co_prova", "sg_area", "ability").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum(c + (1 - c) * right).alias("expected_correct"),
        F.sum(information).alias("information"),
    )
    return sums.withColumn("std_error", F.when(F.col("information") > 0, 1 / F.sqrt("information")))
