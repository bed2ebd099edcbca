"""Fair comparisons of courses and states, and records fit for publication.

The SQL constants beside the queries state the same results (DuckDB dialect).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions import age_band, canonical_code, score_number
from examlake.plans.common import ranked_sql, score_sql, students
from examlake.sources import fresh_folder, parquet_overwrite

PEERS = ("co_grupo", "sex", "age_band")


def _zipped_sql(*tables: str) -> str:
    first, *rest = tables
    ctes = ", ".join(ranked_sql(f"frag_{t}", t) for t in tables)
    joins = " ".join(f"JOIN {t} ON {first}.co_curso IS NOT DISTINCT FROM {t}.co_curso AND {first}.k = {t}.k" for t in rest)
    return f"WITH {ctes}, z AS (SELECT * EXCLUDE (co_curso, k), {first}.co_curso AS course FROM {first} {joins})"


COURSE_VALUE_ADDED_SQL = f"""
{_zipped_sql('course', 'scores', 'profile', 'age')},
s AS (SELECT course AS co_curso, co_grupo, upper(trim(tp_sexo)) AS sex, {score_sql('nt_ger')} AS score,
             CASE WHEN nu_idade < 25 THEN 0 WHEN nu_idade < 30 THEN 1 WHEN nu_idade < 40 THEN 2 WHEN nu_idade >= 40 THEN 3 END AS age_band
      FROM z WHERE {score_sql('nt_ger')} IS NOT NULL),
p AS (SELECT *, avg(score) OVER (PARTITION BY co_grupo, sex, age_band) AS expected FROM s)
SELECT co_curso, count(*) AS n_scored, avg(score) AS mean_score, avg(expected) AS expected_score,
       100 * avg(score) / nullif(avg(expected), 0) AS score_index
FROM p WHERE co_curso IS NOT NULL GROUP BY co_curso
"""


def course_value_added(spark: SparkSession, root: str) -> DataFrame:
    """Each course's mean score against that of its students' peers: same area, sex and age band, any course.

    An index above 100 means that the course does better than its students' profile suggests. Works on
    sums per course and kind of student.
    """
    s = students(spark, root, {"frag_course": ["co_grupo"], "frag_scores": ["nt_ger"], "frag_profile": ["tp_sexo"], "frag_age": ["nu_idade"]})
    s = s.select("co_curso", "co_grupo", canonical_code("tp_sexo").alias("sex"), age_band("nu_idade").alias("age_band"), score_number("nt_ger").alias("score"))
    sums = s.where("score is not null").groupBy("co_curso", *PEERS).agg(
        F.count("*").alias("n"), F.sum("score").alias("total")).checkpoint()
    peers = sums.groupBy(*PEERS).agg((F.sum("total") / F.sum("n")).alias("expected")).withColumnsRenamed({c: f"_{c}" for c in PEERS})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PEERS]
    out = sums.where("co_curso is not null").join(peers, same[0] & same[1] & same[2]).groupBy("co_curso").agg(
        F.sum("n").alias("n_scored"), (F.sum("total") / F.sum("n")).alias("mean_score"),
        (F.sum(F.col("n") * F.col("expected")) / F.sum("n")).alias("expected_score"))
    return out.withColumn("score_index", 100 * F.col("mean_score") / F.nullif("expected_score", F.lit(0.0)))


# Everything but the limits, which come from random draws.
STATE_SCORE_MEANS_SQL = f"""
{_zipped_sql('course', 'scores')}
SELECT co_uf_curso, count(DISTINCT course) + max(CASE WHEN course IS NULL THEN 1 ELSE 0 END) AS n_courses,
       count(*) AS n_scored, avg({score_sql('nt_ger')}) AS mean_score
FROM z WHERE {score_sql('nt_ger')} IS NOT NULL GROUP BY co_uf_curso
"""


def resampled_means(sums: DataFrame, group: str, unit: str, draws: int = 4000, level: float = 0.95, least_units: int = 20) -> DataFrame:
    """Limits of each group's mean when whole units are drawn anew: (group, low_score, high_score).

    ``sums``: one row per group and unit with n and total. Every unit enters each draw as often as a Poisson
    variate of mean 1 says, which depends on the unit and the draw alone, so units can be drawn
    wherever they lie. Null limits for groups of fewer than ``least_units``.
    """
    group_type = sums.schema[group].dataType.simpleString()

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for batch in batches:
            for key, seed, n, total in zip(*(c.to_pylist() for c in batch.columns)):
                times = np.random.default_rng(seed % (1 << 63)).poisson(1, draws)
                part = held.setdefault(key, np.zeros((2, draws)))
                part += times * np.array([[n], [total]])
        for key, part in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(key, batch.schema.field(0).type), draws), pa.array(np.arange(draws)), pa.array(part[0]), pa.array(part[1])],
                ["group", "draw", "n", "total"])

    rows = sums.select(F.col(group).alias("group"), F.xxhash64(F.lit(11), unit, F.col(unit).isNull()).alias("seed"), "n", F.col("total").cast("double"))
    means = rows.mapInArrow(drawn, f"group {group_type}, draw bigint, n double, total double").groupBy("group", "draw").agg(
        (F.sum("total") / F.nullif(F.sum("n"), F.lit(0.0))).alias("mean"))
    edge = (1 - level) / 2
    limits = means.groupBy("group").agg(F.percentile("mean", F.array(F.lit(edge), F.lit(1 - edge))).alias("limits"))
    sized = sums.groupBy(group).agg(F.count("*").alias("units"))
    enough = F.col("units") >= least_units
    return sized.join(limits, F.col(group).eqNullSafe(F.col("group"))).select(
        group, *[F.when(enough, F.col("limits")[i]).alias(name) for i, name in enumerate(("low_score", "high_score"))])


def state_score_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each state's mean score with its 95% limits under resampling of whole courses.

    Students of one course resemble each other, so the limits are wider than single students would give.
    """
    s = students(spark, root, {"frag_course": ["co_uf_curso"], "frag_scores": ["nt_ger"]}).withColumn("score", score_number("nt_ger"))
    sums = s.where("score is not null").groupBy("co_uf_curso", "co_curso").agg(F.count("*").alias("n"), F.sum("score").alias("total")).checkpoint()
    limits = resampled_means(sums, "co_uf_curso", "co_curso").withColumnRenamed("co_uf_curso", "_state")
    means = sums.groupBy("co_uf_curso").agg(
        F.count("*").alias("n_courses"), F.sum("n").alias("n_scored"), (F.sum("total") / F.sum("n")).alias("mean_score"))
    return means.join(limits, F.col("co_uf_curso").eqNullSafe(F.col("_state"))).drop("_state")


PUBLIC_RELEASE_SQL = f"""
{_zipped_sql('scores', 'profile', 'age')},
s AS (SELECT course AS co_curso, CASE WHEN upper(trim(tp_sexo)) IN ('F', 'M') THEN upper(trim(tp_sexo)) END AS sex,
             CASE WHEN nu_idade BETWEEN 15 AND 69 THEN CAST(nu_idade // 5 * 5 AS INTEGER) END AS age_from, {score_sql('nt_ger')} AS nt_ger FROM z),
a AS (SELECT *, co_curso IS NOT NULL AND sex IS NOT NULL AND age_from IS NOT NULL
             AND count(*) OVER (PARTITION BY co_curso, sex, age_from) >= 5 AS whole FROM s),
b AS (SELECT CASE WHEN whole OR count(*) OVER (PARTITION BY whole, co_curso) >= 5 THEN co_curso END AS co_curso,
             CASE WHEN whole THEN sex END AS sex, CASE WHEN whole THEN age_from END AS age_from, nt_ger FROM a)
SELECT * FROM b QUALIFY co_curso IS NOT NULL OR count(*) OVER (PARTITION BY co_curso IS NULL) >= 5
"""


def public_release_job(records: DataFrame, out: str, least: int = 5) -> DataFrame:
    """Write student records (co_curso, sex, age_from and others) in which each released combination of the
    three occurs at least ``least`` times, replacing the release at ``out``; returns it read back.

    Students whose combination has a null or is too rare lose sex and age, and also the course where too few of
    these share it; if too few then lack a course, they are left out. All is decided on counts per combination.
    """
    keys = ["co_curso", "sex", "age_from"]
    records = records.checkpoint()
    counts = records.groupBy(*keys).agg(F.count("*").alias("n"))
    whole = F.col("co_curso").isNotNull() & F.col("sex").isNotNull() & F.col("age_from").isNotNull() & (F.col("n") >= least)
    counts = counts.withColumn("whole", whole).checkpoint()
    rest = counts.where("not whole").groupBy("co_curso").agg(F.sum("n").alias("left")).checkpoint()
    named = F.col("co_curso").isNotNull() & (F.col("left") >= least)
    nameless = rest.where(~named).agg(F.sum("left")).first()[0] or 0
    rest = rest.select(F.col("co_curso").alias("_course"), F.when(named, F.col("co_curso")).alias("shown"))
    fates = counts.join(rest, ~F.col("whole") & F.col("co_curso").eqNullSafe(F.col("_course")), "left")
    fates = fates.select(*[F.col(c).alias(f"_{c}") for c in keys], "whole", F.when(F.col("whole"), F.col("co_curso")).otherwise(F.col("shown")).alias("shown"))
    if nameless < least:
        fates = fates.where("shown is not null")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
    released = records.join(fates, same[0] & same[1] & same[2]).select(
        F.col("shown").alias("co_curso"), *[F.when(F.col("whole"), F.col(c)).alias(c) for c in keys[1:]],
        *[c for c in records.columns if c not in keys])
    parquet_overwrite(released, out)
    return records.sparkSession.read.parquet(out)


def public_release(spark: SparkSession, root: str) -> DataFrame:
    """Students' scores with course, sex and five-year age band, as far as nobody can be singled out by them."""
    s = students(spark, root, {"frag_scores": ["nt_ger"], "frag_profile": ["tp_sexo"], "frag_age": ["nu_idade"]})
    sex, age = canonical_code("tp_sexo"), F.col("nu_idade")
    records = s.select(
        "co_curso", F.when(sex.isin("F", "M"), sex).alias("sex"),
        F.when(age.between(15, 69), age - age % 5).alias("age_from"), score_number("nt_ger").alias("nt_ger"))
    return public_release_job(records, fresh_folder(spark, "public_release"))
