"""A wide table that takes in a new edition of the fragments by its changed courses alone.

The table's folder holds, for every edition:

- ``rows/edition=N``: the students of the courses that edition N added or changed;
- ``courses/edition=N``: every course of the table as of N, with the edition its rows are from
  and a fingerprint of them;
- ``set_aside/edition=N``: courses that N delivered with differing row counts.

Rows once written stay as they are. The list of courses is written last, so readers of the
earlier edition see no half-finished refresh, and a refresh that stopped can be run again.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.operators.positions import BROADCAST_ROWS, rank_in_group, zip_within_key
from examlake.plans.jobs import type_scores
from examlake.sources import parquet_overwrite
from examlake.sources.tables import FRAGMENT_ORDER

COURSES = "co_curso int, since int, n_rows bigint, fingerprint decimal(38,0)"


def course_fingerprints(frames: Sequence[DataFrame]) -> DataFrame:
    """Per course (null is one): rows in each fragment, and a fingerprint of all values and their order.

    Line numbers count only by the order they give, so a course that merely moved in its file is unchanged.
    """
    marks = []
    for i, df in enumerate(frames):
        values = [c for c in df.columns if c != "line_no"]
        # A null leaves a hash as it is: its place is hashed too.
        nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in values])
        # Only hashes are sorted, not the rows.
        marks.append(df.select(F.struct("co_curso", F.lit(i).alias("part")).alias("of"), "line_no", F.xxhash64(nulls, *values).alias("mark")))
    ranked = rank_in_group(functools.reduce(DataFrame.unionByName, marks), "of", "line_no", "rank")
    return ranked.groupBy("of.co_curso").agg(
        F.array(*[F.count_if(F.col("of.part") == i) for i in range(len(frames))]).alias("counts"),
        F.sum(F.xxhash64("of.part", "rank", "mark").cast("decimal(20,0)")).cast("decimal(38,0)").alias("fingerprint"))


def _of_courses(df: DataFrame, courses: DataFrame, on: Column | None = None) -> DataFrame:
    """The rows of ``df`` whose course is in ``courses`` (one column, _course, and what ``on`` needs)."""
    same = df["co_curso"].eqNullSafe(courses["_course"])
    few = courses.count() <= BROADCAST_ROWS
    return df.join(F.broadcast(courses) if few else courses, same if on is None else same & on, "left_semi")


def refresh_courses_job(frames: Sequence[DataFrame], edition: int, table: str, previous: int | None = None) -> DataFrame:
    """Bring the table from edition ``previous`` (none: a new table) to ``edition``; returns it read back.

    Only courses whose rows differ from those in the table are zipped and written. Courses that
    ``frames`` lack leave the table. A course whose row counts differ between fragments is set
    aside: what the table holds of it stays.
    """
    spark = frames[0].sparkSession
    now = course_fingerprints(frames).withColumn("even", F.array_min("counts") == F.array_max("counts")).checkpoint()
    old = f"{table}/courses/edition={previous}"
    before = spark.read.parquet(old) if previous is not None else spark.createDataFrame([], COURSES)
    before = before.select(F.col("co_curso").alias("_course"), F.col("since").alias("_since"), F.col("n_rows").alias("_n"), F.col("fingerprint").alias("_mark"))
    both = now.join(before, F.col("co_curso").eqNullSafe(F.col("_course")) & F.col("_since").isNotNull(), "left")
    keep = ~F.col("even") | (F.col("fingerprint") == F.col("_mark"))
    keep = F.coalesce(keep & F.col("_since").isNotNull(), F.lit(False))
    courses = both.where(F.col("even") | keep).select(
        "co_curso", F.when(keep, F.col("_since")).otherwise(F.lit(edition)).alias("since"),
        F.when(keep, F.col("_n")).otherwise(F.col("counts")[0]).alias("n_rows"),
        F.when(keep, F.col("_mark")).otherwise(F.col("fingerprint")).alias("fingerprint")).checkpoint()

    changed = courses.where(F.col("since") == edition).select(F.col("co_curso").alias("_course"))
    rows = type_scores(zip_within_key([_of_courses(df, changed) for df in frames], rank_as="student_no").drop("line_no"))
    parquet_overwrite(rows, f"{table}/rows/edition={edition}")
    counts = [F.col("counts")[i].alias(name) for i, name in enumerate(FRAGMENT_ORDER[: len(frames)])]
    parquet_overwrite(now.where("not even").select("co_curso", *counts), f"{table}/set_aside/edition={edition}")
    parquet_overwrite(courses, f"{table}/courses/edition={edition}")
    return read_courses(spark, table, edition)


def read_courses(spark: SparkSession, table: str, edition: int) -> DataFrame:
    """The wide table as of an edition: its students, with the edition that last added or changed their course."""
    rows = spark.read.parquet(f"{table}/rows").where(F.col("edition") <= edition)
    courses = spark.read.parquet(f"{table}/courses/edition={edition}").select(F.col("co_curso").alias("_course"), "since")
    return _of_courses(rows, courses, rows["edition"] == courses["since"])


def read_set_aside(spark: SparkSession, table: str, edition: int) -> DataFrame:
    """Courses that an edition delivered with differing row counts, with their rows in each fragment."""
    return spark.read.parquet(f"{table}/set_aside/edition={edition}")
