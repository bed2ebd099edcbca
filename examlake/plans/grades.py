"""Course grades: each course's mean scores placed between the extremes of its area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions import score_number
from examlake.plans.common import score_sql
from examlake.sources.tables import read_fragment

# Weight of each score in the mark.
WEIGHTS = {"nt_fg": 0.25, "nt_ce": 0.75}
# The mark from which each next grade begins.
GRADE_STEPS = (0.945, 1.945, 2.945, 3.945)
# Courses further from the area's average than this many standard deviations do not set its extremes.
OUTLIER_DEVIATIONS = 3

_POINTS = "greatest(0, least(5, 5 * ({c} - low_{c}) / (high_{c} - low_{c})))"

COURSE_GRADES_SQL = f"""
WITH area AS (
  SELECT co_curso, co_grupo FROM frag_course WHERE co_curso IS NOT NULL AND co_grupo IS NOT NULL
  GROUP BY co_curso, co_grupo QUALIFY row_number() OVER (PARTITION BY co_curso ORDER BY count(*) DESC, co_grupo) = 1),
s AS (SELECT co_curso, {score_sql('nt_fg')} AS fg, {score_sql('nt_ce')} AS ce FROM frag_scores WHERE co_curso IS NOT NULL),
c AS (SELECT co_curso, any_value(co_grupo) AS co_grupo, count(fg + ce) AS n_scored,
             round(avg(CASE WHEN ce IS NOT NULL THEN fg END), 10) AS nt_fg, round(avg(CASE WHEN fg IS NOT NULL THEN ce END), 10) AS nt_ce
      FROM s LEFT JOIN area USING (co_curso) GROUP BY co_curso),
g AS (SELECT *, avg(nt_fg) OVER a AS m_fg, stddev_pop(nt_fg) OVER a AS d_fg, avg(nt_ce) OVER a AS m_ce, stddev_pop(nt_ce) OVER a AS d_ce
      FROM c WHERE co_grupo IS NOT NULL AND n_scored >= 2 WINDOW a AS (PARTITION BY co_grupo)),
e AS (SELECT co_grupo,
             min(nt_fg) FILTER (abs(nt_fg - m_fg) <= 3.000000001 * d_fg) AS low_nt_fg,
             max(nt_fg) FILTER (abs(nt_fg - m_fg) <= 3.000000001 * d_fg) AS high_nt_fg,
             min(nt_ce) FILTER (abs(nt_ce - m_ce) <= 3.000000001 * d_ce) AS low_nt_ce,
             max(nt_ce) FILTER (abs(nt_ce - m_ce) <= 3.000000001 * d_ce) AS high_nt_ce
      FROM g GROUP BY co_grupo),
p AS (SELECT co_curso, c.co_grupo, n_scored,
             CASE WHEN n_scored >= 2 AND high_nt_fg > low_nt_fg AND high_nt_ce > low_nt_ce
                  THEN 0.25 * {_POINTS.format(c='nt_fg')} + 0.75 * {_POINTS.format(c='nt_ce')} END AS mark
      FROM c LEFT JOIN e USING (co_grupo))
SELECT *, CAST(CASE WHEN mark < 0.945 THEN 1 WHEN mark < 1.945 THEN 2 WHEN mark < 2.945 THEN 3 WHEN mark < 3.945 THEN 4
                    WHEN mark IS NOT NULL THEN 5 END AS INTEGER) AS grade FROM p
"""


def _main_areas(courses: DataFrame) -> DataFrame:
    """The most frequent area of each course, the smaller code at a tie."""
    counted = courses.dropna().groupBy("co_curso", "co_grupo").agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct((-F.col("n")).alias("n"), "co_grupo"))
    return counted.groupBy("co_curso").agg(first.getField("co_grupo").alias("co_grupo"))


def _points(score: str) -> Column:
    low, high = F.col(f"low_{score}"), F.col(f"high_{score}")
    # Null where the area's courses do not differ.
    points = F.when(high > low, 5 * (F.col(score) - low) / (high - low))
    return F.when(points.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(5.0), points)))


def course_grades(spark: SparkSession, root: str, min_scored: int = 2) -> DataFrame:
    """A grade from 1 to 5 for every course, relative to the courses of its area.

    A course needs an area and ``min_scored`` students with both scores; others
    have neither mark nor grade. Students are reduced to one row per course first.
    """
    students = read_fragment(spark, root, "frag_scores").where("co_curso is not null")
    both = F.lit(True)
    for score in WEIGHTS:
        both = both & score_number(score).isNotNull()
    # Exact sums, so that equal scores in another order give equal means.
    means = [
        (F.sum(F.when(F.col("both"), score_number(s).try_cast("decimal(18,8)"))) / F.nullif(F.count_if("both"), F.lit(0)).cast("decimal(18,0)"))
        .cast("double").alias(s)
        for s in WEIGHTS
    ]
    courses = students.withColumn("both", both).groupBy("co_curso").agg(F.count_if("both").alias("n_scored"), *means)
    areas = _main_areas(read_fragment(spark, root, "frag_course").select("co_curso", "co_grupo"))
    # One row per course, written once for the spread, the extremes and the marks.
    courses = courses.join(areas, "co_curso", "left").checkpoint()

    graded = courses.where(F.col("co_grupo").isNotNull() & (F.col("n_scored") >= min_scored))
    spread = graded.groupBy("co_grupo").agg(
        *[f(s).alias(f"{n}_{s}") for s in WEIGHTS for n, f in (("mean", F.avg), ("deviation", F.stddev_pop))]
    )
    limits = []
    for s in WEIGHTS:
        # The margin keeps a course at exactly the limit whatever the rounding.
        usual = F.abs(F.col(s) - F.col(f"mean_{s}")) <= OUTLIER_DEVIATIONS * (1 + 1e-9) * F.col(f"deviation_{s}")
        limits += [F.min(F.when(usual, F.col(s))).alias(f"low_{s}"), F.max(F.when(usual, F.col(s))).alias(f"high_{s}")]
    extremes = graded.join(spread, "co_grupo").groupBy("co_grupo").agg(*limits)

    mark = sum((weight * _points(s) for s, weight in WEIGHTS.items()), F.lit(0.0))
    marked = courses.join(extremes, "co_grupo", "left").withColumn("mark", F.when(F.col("n_scored") >= min_scored, mark))
    grade = F.lit(1)
    for step in GRADE_STEPS:
        grade = grade + (F.col("mark") >= step).cast("int")
    return marked.select("co_curso", "co_grupo", "n_scored", "mark", grade.alias("grade"))
