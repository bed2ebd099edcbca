"""Student-level summaries: fragments zipped by position within course.

Each query zips only the fragments it needs. The SQL constants beside the
queries state the same results in plain SQL (DuckDB dialect, tables as views
under their names); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions import age_band, canonical_code
from examlake.operators import aggregates as agg
from examlake.operators.models import kmeans_clusters, ols_frame
from examlake.operators import relational as rel
from examlake.plans.common import ranked_sql, score_counts, score_sql, students, with_score

_C, _S, _P, _A = "frag_course", "frag_scores", "frag_profile", "frag_age"


def _zip_sql(*pairs: tuple[str, str], select: str = "*") -> str:
    """Fragments ranked within course and joined on (course, rank), as SQL."""
    ctes = ", ".join(ranked_sql(t, a) for t, a in pairs)
    first = pairs[0][1]
    joins = " ".join(
        f"JOIN {a} ON {first}.co_curso IS NOT DISTINCT FROM {a}.co_curso AND {first}.k = {a}.k"
        for _, a in pairs[1:]
    )
    return f"WITH {ctes} SELECT {select} FROM {first} {joins}"


MEAN_AGE_BY_SEX_SQL = f"""
WITH z AS ({_zip_sql((_P, 'p'), (_A, 'a'), select='p.tp_sexo, a.nu_idade')})
SELECT tp_sexo, avg(CAST(nu_idade AS DOUBLE)) AS mean_age FROM z GROUP BY tp_sexo
"""


def mean_age_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """Mean age per raw sex value over all zipped students."""
    s = students(spark, root, {_P: ["tp_sexo"], _A: ["nu_idade"]})
    return agg.mean_age_by_sex(s)


MEAN_AGE_BY_STATE_SQL = f"""
WITH z AS ({_zip_sql((_C, 'c'), (_A, 'a'), select='c.co_uf_curso, a.nu_idade')})
SELECT co_uf_curso, avg(CAST(nu_idade AS DOUBLE)) AS mean_age FROM z GROUP BY co_uf_curso
"""


def mean_age_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Mean student age per course state, null and invalid codes included."""
    s = students(spark, root, {_C: ["co_uf_curso"], _A: ["nu_idade"]})
    return agg.mean_age_by_state(s)


SORT_BY_MEAN_DESC_SQL = MEAN_AGE_BY_STATE_SQL + " ORDER BY mean_age DESC NULLS LAST, co_uf_curso NULLS FIRST"


def sort_by_mean_desc(spark: SparkSession, root: str) -> DataFrame:
    """States ordered by mean student age, largest first; the order is the result."""
    return rel.sort_by_mean_desc(mean_age_by_state(spark, root), "mean_age", ["co_uf_curso"])


MEAN_SCORE_BY_STATE_SQL = f"""
WITH z AS ({_zip_sql((_C, 'c'), (_S, 's'), select='c.co_uf_curso, ' + score_sql('s.nt_ger') + ' AS score')})
SELECT co_uf_curso, avg(score) AS mean_score FROM z GROUP BY co_uf_curso
"""


def mean_score_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Mean overall score per course state over the zipped students."""
    s = with_score(students(spark, root, {_C: ["co_uf_curso"], _S: ["nt_ger"]}), name="nt_ger")
    return agg.mean_score_by_state(s)


STATE_SEX_COUNTS_SQL = f"""
WITH z AS ({_zip_sql((_C, 'c'), (_P, 'p'), select='c.co_uf_curso, p.tp_sexo')})
SELECT co_uf_curso, tp_sexo, count(*) AS n_rows FROM z GROUP BY co_uf_curso, tp_sexo
"""


def state_sex_counts(spark: SparkSession, root: str) -> DataFrame:
    """Students per course state and raw sex value: the bridge of the two summaries."""
    s = students(spark, root, {_C: ["co_uf_curso"], _P: ["tp_sexo"]})
    return agg.count_by(s, ["co_uf_curso", "tp_sexo"])


def _score_by_sql(column: str) -> str:
    z = _zip_sql((_C, "c"), (_S, "s"), select=f"c.{column}, " + score_sql("s.nt_ger") + " AS score")
    return (
        f"WITH z AS ({z}) SELECT {column}, count(*) AS n_rows, count(score) AS n_scored, "
        f"avg(score) AS mean_score FROM z GROUP BY {column}"
    )


MEAN_SCORE_BY_INSTITUTION_SQL = _score_by_sql("co_ies")
MEAN_SCORE_BY_AREA_GROUP_SQL = _score_by_sql("co_grupo")
MEAN_SCORE_BY_MODALITY_SQL = _score_by_sql("co_modalidade")


def _score_by(spark: SparkSession, root: str, column: str) -> DataFrame:
    s = with_score(students(spark, root, {_C: [column], _S: ["nt_ger"]}))
    return score_counts(s, [column])


def mean_score_by_institution(spark: SparkSession, root: str) -> DataFrame:
    """Students, scored students and mean overall score per institution."""
    return _score_by(spark, root, "co_ies")


def mean_score_by_area_group(spark: SparkSession, root: str) -> DataFrame:
    """Students, scored students and mean overall score per area group."""
    return _score_by(spark, root, "co_grupo")


def mean_score_by_modality(spark: SparkSession, root: str) -> DataFrame:
    """Students, scored students and mean overall score, on-site versus distance."""
    return _score_by(spark, root, "co_modalidade")


MEAN_SCORE_BY_STATE_SEX_SQL = f"""
WITH z AS ({_zip_sql((_C, 'c'), (_S, 's'), (_P, 'p'), select='c.co_uf_curso, p.tp_sexo, ' + score_sql('s.nt_ger') + ' AS score')})
SELECT co_uf_curso, tp_sexo, count(score) AS n_scored, avg(score) AS mean_score FROM z GROUP BY co_uf_curso, tp_sexo
"""


def mean_score_by_state_sex(spark: SparkSession, root: str) -> DataFrame:
    """Scored students and mean overall score per course state and raw sex value."""
    s = with_score(students(spark, root, {_C: ["co_uf_curso"], _S: ["nt_ger"], _P: ["tp_sexo"]}))
    return s.groupBy("co_uf_curso", "tp_sexo").agg(
        F.count("score").alias("n_scored"), F.avg("score").alias("mean_score")
    )


AGE_BAND_SCORES_SQL = f"""
WITH z AS ({_zip_sql((_S, 's'), (_A, 'a'), select='a.nu_idade, ' + score_sql('s.nt_ger') + ' AS score')})
SELECT CASE WHEN nu_idade IS NULL THEN NULL WHEN nu_idade < 25 THEN '<25' WHEN nu_idade < 30 THEN '25-29'
            WHEN nu_idade < 40 THEN '30-39' ELSE '40+' END AS age_band,
       count(*) AS n_rows, avg(score) AS mean_score
FROM z GROUP BY 1
"""


def age_band_scores(spark: SparkSession, root: str) -> DataFrame:
    """Students and mean overall score per age band; a null age is its own band."""
    s = with_score(students(spark, root, {_S: ["nt_ger"], _A: ["nu_idade"]}))
    return s.groupBy(age_band("nu_idade").alias("age_band")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("score").alias("mean_score")
    )


INNER_JOIN_USING_SQL = f"""
WITH z AS ({_zip_sql((_C, 'c'), (_A, 'a'), select='c.co_uf_curso, c.line_no, a.nu_idade')}),
m AS (SELECT co_uf_curso, avg(CAST(nu_idade AS DOUBLE)) AS mean_age FROM z GROUP BY co_uf_curso)
SELECT co_uf_curso, z.line_no, m.mean_age FROM z JOIN m USING (co_uf_curso)
"""


def inner_join_using(spark: SparkSession, root: str) -> DataFrame:
    """Each student with the mean age of their course state, by an inner join on the state.

    The state means are materialised with ``checkpoint()`` (under the
    session's checkpoint folder) so their size is known before the join and
    the few state keys never meet a shuffle: the join broadcasts them.
    Students with a null state find no partner and are dropped.
    """
    # Written once: the means and the rows both need the zipped students.
    s = students(spark, root, {_C: ["co_uf_curso"], _A: ["nu_idade"]}).drop("co_curso").checkpoint()
    means = agg.mean_age_by_state(s).checkpoint()
    rows = s.select("co_uf_curso", "line_no")
    return rel.inner_join_using(rows, means, ["co_uf_curso"]).select("co_uf_curso", "line_no", "mean_age")


MEDIAN_SCORE_BY_STATE_SQL = f"""
WITH z AS ({_zip_sql((_C, 'c'), (_S, 's'), select='c.co_uf_curso, ' + score_sql('s.nt_ger') + ' AS score')})
SELECT co_uf_curso, count(score) AS n_scored, median(score) AS median_score FROM z GROUP BY co_uf_curso
"""


def median_score_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Exact median overall score per course state, merged from value counts."""
    s = with_score(students(spark, root, {_C: ["co_uf_curso"], _S: ["nt_ger"]}))
    groups = s.groupBy("co_uf_curso").agg(
        F.count("score").alias("n_scored"), F.percentile("score", F.lit(0.5)).alias("median_score")
    )
    return groups


def score_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th score percentiles per state (rank error n/1000)."""
    s = with_score(students(spark, root, {_C: ["co_uf_curso"], _S: ["nt_ger"]}))
    return agg.approx_quantiles(s, ["co_uf_curso"], "score", [0.1, 0.5, 0.9], ["p10", "p50", "p90"])


STATE_SUMMARY_CODES_SQL = f"""
WITH z AS ({_zip_sql((_C, 'c'), (_S, 's'), (_P, 'p'), (_A, 'a'), select='c.co_uf_curso, a.nu_idade, ' + score_sql('s.nt_ger') + ' AS score')})
SELECT co_uf_curso, avg(CAST(nu_idade AS DOUBLE)) AS mean_age, avg(score) AS mean_score, count(*) AS n_rows
FROM z WHERE co_uf_curso IN (3201, 3202) GROUP BY co_uf_curso
ORDER BY mean_age DESC NULLS LAST, co_uf_curso
"""


def state_summary_codes(spark: SparkSession, root: str, codes=rel.INVALID_STATE_CODES) -> DataFrame:
    """State summary restricted to listed state codes (default: the invalid 3201, 3202).

    The filter applies to zipped students: positions need every row of a
    course, so it cannot move below the zip.
    """
    s = with_score(
        students(spark, root, {_C: ["co_uf_curso"], _S: ["nt_ger"], _P: [], _A: ["nu_idade"]}), name="nt_ger"
    )
    picked = s.where(F.col("co_uf_curso").isin(list(codes)))
    return rel.sort_by_mean_desc(agg.state_summary_frame(picked), "mean_age", ["co_uf_curso"])


def score_model_by_profile(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of overall score on age and a male indicator.

    Students need a numeric score, an age and a sex of exactly 'F' or 'M'.
    """
    s = with_score(students(spark, root, {_S: ["nt_ger"], _P: ["tp_sexo"], _A: ["nu_idade"]}))
    used = s.where(F.col("tp_sexo").isin("F", "M")).select(
        "score", F.col("nu_idade").cast("double").alias("age"), (F.col("tp_sexo") == "M").cast("double").alias("male")
    )
    return ols_frame(spark, used, "score", ["age", "male"], ["intercept", "coef_age", "coef_male"])


def course_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Courses grouped by k-means on mean score, mean age and presence share.

    Features are per-course aggregates of the zipped students; Spark ML fits
    the clusters on standardised features. Courses missing a feature (no
    numeric score or no age) get a null cluster.
    """
    s = with_score(students(spark, root, {_S: ["tp_pres", "nt_ger"], _A: ["nu_idade"]}))
    feats = s.groupBy("co_curso").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("nu_idade").cast("double")).alias("mean_age"),
        F.avg((F.col("tp_pres") == 555).cast("double")).alias("present_share"),
    )
    # One row per course, written once for the scaling, the fit and the assignment.
    return kmeans_clusters(feats.checkpoint(), ["mean_score", "mean_age", "present_share"], k=k)


MEAN_AGE_BY_CANONICAL_SEX_SQL = f"""
WITH z AS ({_zip_sql((_P, 'p'), (_A, 'a'), select='upper(trim(p.tp_sexo)) AS sex, a.nu_idade')})
SELECT sex, count(*) AS n_rows, avg(CAST(nu_idade AS DOUBLE)) AS mean_age FROM z GROUP BY sex
"""


def mean_age_by_canonical_sex(spark: SparkSession, root: str) -> DataFrame:
    """Mean age per sex code after trimming and upper-casing, so 'f' and 'F ' join 'F'."""
    s = students(spark, root, {_P: ["tp_sexo"], _A: ["nu_idade"]})
    return s.groupBy(canonical_code("tp_sexo").alias("sex")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.col("nu_idade").cast("double")).alias("mean_age")
    )
