"""Queries over single fragments: scans, counts, orderings, scores and data quality.

SQL constants beside the queries state the same results in DuckDB SQL over
views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlake.functions import score_number
from examlake.operators import aggregates as agg
from examlake.operators import quality
from examlake.operators import relational as rel
from examlake.operators.positions import drop_shared_columns as drop_shared, global_row_number as number_rows
from examlake.operators.positions import positional_zip as zip_positions
from examlake.plans.common import score_sql
from examlake.sources import fresh_folder, parquet_overwrite, parquet_scan as scan
from examlake.sources.tables import FRAGMENT_ORDER, read_fragment, table_path

_SCORE = score_sql("nt_ger")


def _fragments(spark: SparkSession, root: str) -> list[DataFrame]:
    return [read_fragment(spark, root, name) for name in FRAGMENT_ORDER]


PARQUET_SCAN_SQL = "SELECT * FROM frag_age"


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """The age fragment's Parquet data as stored."""
    return scan(spark, table_path(root, "frag_age"))


COUNT_BY_STATE_SQL = "SELECT co_uf_curso, count(*) AS n_rows FROM frag_course GROUP BY co_uf_curso"


def count_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Rows per course state code, null and invalid codes included."""
    return agg.count_by_state(read_fragment(spark, root, "frag_course").select("co_uf_curso"))


MEAN_SCORE_OVERALL_SQL = f"SELECT avg({_SCORE}) AS mean_score FROM frag_scores"


def mean_score_overall(spark: SparkSession, root: str) -> DataFrame:
    """Mean overall score over every score row: not a mean of group means."""
    s = read_fragment(spark, root, "frag_scores").select(score_number("nt_ger").alias("nt_ger"))
    return agg.mean_score_overall(s)


GLOBAL_ROW_NUMBER_SQL = (
    "SELECT line_no, co_curso, CAST(row_number() OVER (ORDER BY co_curso NULLS FIRST, line_no) AS BIGINT) "
    "AS row_no FROM frag_course"
)


def global_row_number(spark: SparkSession, root: str) -> DataFrame:
    """Positions 1..N of the course fragment by course (null first), then file position."""
    df = read_fragment(spark, root, "frag_course").select("line_no", "co_curso")
    return number_rows(df, "co_curso", "line_no", "row_no")


SORT_ASCENDING_SQL = "SELECT line_no, co_curso, co_uf_curso FROM frag_course ORDER BY co_curso NULLS FIRST, line_no"


def sort_ascending(spark: SparkSession, root: str) -> DataFrame:
    """The course fragment sorted by course (null first), then file position."""
    df = read_fragment(spark, root, "frag_course").select("line_no", "co_curso", "co_uf_curso")
    return rel.sort_ascending(df, ["co_curso", "line_no"])


PREVIEW_SQL = "SELECT * FROM frag_scores ORDER BY line_no LIMIT 20"


def preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` score lines in file order; repeatable."""
    return rel.preview(read_fragment(spark, root, "frag_scores"), n, ["line_no"])


DROP_SHARED_COLUMNS_SQL = (
    "SELECT line_no, tp_pres, tp_pr_ger, nt_ger, nt_fg, nt_ce, ds_vt_gab_oce, ds_vt_esc_oce FROM frag_scores"
)


def drop_shared_columns(spark: SparkSession, root: str) -> DataFrame:
    """The score fragment without its copies of year and course."""
    return drop_shared(read_fragment(spark, root, "frag_scores"), ["nu_ano", "co_curso"])


FILTER_CODES_SQL = "SELECT * FROM frag_course WHERE co_uf_curso IN (3201, 3202)"


def filter_codes(spark: SparkSession, root: str, codes=rel.INVALID_STATE_CODES) -> DataFrame:
    """Course rows whose state code is listed (default: the invalid 3201 and 3202)."""
    return rel.filter_codes(read_fragment(spark, root, "frag_course"), "co_uf_curso", codes)


def _numbered_sql(table: str, alias: str) -> str:
    return (
        f"{alias} AS (SELECT *, row_number() OVER (ORDER BY co_curso NULLS FIRST, line_no) AS row_no FROM {table})"
    )


POSITIONAL_ZIP_SQL = f"""
WITH {_numbered_sql('frag_course', 'c')}, {_numbered_sql('frag_scores', 's')},
     {_numbered_sql('frag_profile', 'p')}, {_numbered_sql('frag_age', 'a')}
SELECT CAST(c.row_no AS BIGINT) AS row_no, c.nu_ano, c.co_curso, c.co_ies, c.co_categad, c.co_orgacad, c.co_grupo,
       c.co_modalidade, c.co_munic_curso, c.co_uf_curso, c.co_regiao_curso, s.tp_pres, s.tp_pr_ger, s.nt_ger,
       s.nt_fg, s.nt_ce, s.ds_vt_gab_oce, s.ds_vt_esc_oce, p.tp_sexo, a.nu_idade
FROM c JOIN s USING (row_no) JOIN p USING (row_no) JOIN a USING (row_no)
"""


def positional_zip(spark: SparkSession, root: str) -> DataFrame:
    """The n-th rows of the four fragments side by side, in course order, types as stored."""
    return zip_positions(_fragments(spark, root))


COUNT_ROWS_SQL = """
SELECT least((SELECT count(*) FROM frag_course), (SELECT count(*) FROM frag_scores),
             (SELECT count(*) FROM frag_profile), (SELECT count(*) FROM frag_age)) AS n_rows
"""


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the positional zip of the four fragments, as a one-row table.

    Each fragment's positions run 1..n without gaps, so joining on position
    keeps exactly min(n) rows. The count is therefore taken from the stacked
    course columns in a single aggregation, without building the zip.
    """
    frames = dict(zip(FRAGMENT_ORDER, _fragments(spark, root)))
    tagged = None
    for i, df in enumerate(frames.values()):
        part = df.select(F.lit(i).alias("_f"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = tagged.agg(*[F.count_if(F.col("_f") == i).alias(f"n{i}") for i in range(len(frames))])
    return counts.select(F.least(*[F.col(f"n{i}") for i in range(len(frames))]).cast("long").alias("n_rows"))


FRAGMENT_COUNT_AUDIT_SQL = """
WITH t AS (SELECT co_curso, 0 AS f FROM frag_course UNION ALL SELECT co_curso, 1 FROM frag_scores
           UNION ALL SELECT co_curso, 2 FROM frag_profile UNION ALL SELECT co_curso, 3 FROM frag_age),
g AS (SELECT co_curso, count(*) FILTER (WHERE f = 0) AS n_course, count(*) FILTER (WHERE f = 1) AS n_scores,
             count(*) FILTER (WHERE f = 2) AS n_profile, count(*) FILTER (WHERE f = 3) AS n_age
      FROM t GROUP BY co_curso)
SELECT *, n_course = n_scores AND n_course = n_profile AND n_course = n_age AS agree FROM g
"""


def fragment_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per-course row counts in each fragment and whether all four agree."""
    frames = dict(zip(FRAGMENT_ORDER, _fragments(spark, root)))
    audit = quality.fragment_count_audit(frames)
    return audit.select(
        "co_curso",
        F.col("n_0").alias("n_course"),
        F.col("n_1").alias("n_scores"),
        F.col("n_2").alias("n_profile"),
        F.col("n_3").alias("n_age"),
        "agree",
    )


MEAN_SCORE_BY_COURSE_SQL = f"""
SELECT co_curso, count(*) AS n_rows, count({_SCORE}) AS n_scored, avg({_SCORE}) AS mean_ger,
       avg({score_sql('nt_fg')}) AS mean_fg, avg({score_sql('nt_ce')}) AS mean_ce
FROM frag_scores GROUP BY co_curso
"""


def mean_score_by_course(spark: SparkSession, root: str) -> DataFrame:
    """Per course: rows, numeric overall scores and mean overall, general and specific scores."""
    s = read_fragment(spark, root, "frag_scores")
    return s.groupBy("co_curso").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(score_number("nt_ger")).alias("n_scored"),
        F.avg(score_number("nt_ger")).alias("mean_ger"),
        F.avg(score_number("nt_fg")).alias("mean_fg"),
        F.avg(score_number("nt_ce")).alias("mean_ce"),
    )


PRESENCE_BY_COURSE_SQL = """
SELECT co_curso, count(*) AS n_rows, count(*) FILTER (WHERE tp_pres = 555) AS n_present,
       count(*) FILTER (WHERE tp_pres = 222) AS n_absent, count(*) FILTER (WHERE tp_pres = 333) AS n_eliminated,
       count(*) FILTER (WHERE tp_pres = 555) / count(*) AS present_share
FROM frag_scores GROUP BY co_curso
"""


def presence_by_course(spark: SparkSession, root: str) -> DataFrame:
    """Per course: present (555), absent (222) and eliminated (333) students and the present share."""
    p = F.col("tp_pres")
    s = read_fragment(spark, root, "frag_scores").groupBy("co_curso").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(p == 555).alias("n_present"),
        F.count_if(p == 222).alias("n_absent"),
        F.count_if(p == 333).alias("n_eliminated"),
    )
    return s.withColumn("present_share", F.col("n_present") / F.col("n_rows"))


SCORE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT {_SCORE} AS score FROM frag_scores)
SELECT CAST(CASE WHEN score = 100 THEN 90 ELSE floor(score / 10) * 10 END AS INTEGER) AS bucket, count(*) AS n_rows
FROM v WHERE score IS NOT NULL GROUP BY 1
"""


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Numeric overall scores counted in ten-point buckets; 100 joins bucket 90."""
    s = read_fragment(spark, root, "frag_scores").select(score_number("nt_ger").alias("score"))
    score = F.col("score")
    bucket = F.when(score == 100, 90).otherwise(F.floor(score / 10) * 10).cast("int")
    return s.where(score.isNotNull()).groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n_rows"))


TOP_COURSES_BY_SCORE_SQL = f"""
WITH g AS (SELECT co_curso, avg({_SCORE}) AS mean_score, count({_SCORE}) AS n_scored
           FROM frag_scores WHERE co_curso IS NOT NULL GROUP BY co_curso HAVING count({_SCORE}) >= 30)
SELECT CAST(row_number() OVER (ORDER BY mean_score DESC, co_curso) AS INTEGER) AS rank, co_curso, mean_score, n_scored
FROM g ORDER BY rank LIMIT 10
"""


def top_courses_by_score(spark: SparkSession, root: str, n: int = 10, min_scored: int = 30) -> DataFrame:
    """The ``n`` courses with the highest mean score among those with enough numeric scores."""
    s = read_fragment(spark, root, "frag_scores").where(F.col("co_curso").isNotNull())
    # Exact sums: courses with the same scores in another order tie.
    score = score_number("nt_ger")
    g = s.groupBy("co_curso").agg(
        (F.sum(score.cast("decimal(18,8)")).cast("double") / F.count(score)).alias("mean_score"), F.count(score).alias("n_scored"))
    g = g.where(F.col("n_scored") >= min_scored)
    order = [F.col("mean_score").desc(), F.col("co_curso").asc()]
    return rel.top_n(g, n, order).select("rank", "co_curso", "mean_score", "n_scored")


SCORE_RANK_IN_COURSE_SQL = f"""
WITH v AS (SELECT line_no, co_curso, {_SCORE} AS score FROM frag_scores)
SELECT line_no, co_curso, score, CAST(rank() OVER (PARTITION BY co_curso ORDER BY score DESC) AS INTEGER) AS rank
FROM v WHERE co_curso IS NOT NULL AND score IS NOT NULL
"""


def score_rank_in_course(spark: SparkSession, root: str) -> DataFrame:
    """Each scored student's rank in their course, highest first, ties sharing a rank.

    A rank is 1 + the students of the course with a strictly higher score. It is
    computed from per-(course, score) counts, which are combined map-side and
    are few per course (scores have one decimal), so a large course is never
    sorted by one task; the counts join back on (course, score).
    """
    s = read_fragment(spark, root, "frag_scores").select("line_no", "co_curso", score_number("nt_ger").alias("score"))
    s = s.where(F.col("co_curso").isNotNull() & F.col("score").isNotNull())
    counts = s.groupBy("co_curso", "score").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy("co_curso").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("co_curso", "score", (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int").alias("rank"))
    return s.join(ranks, ["co_curso", "score"], "inner").select("line_no", "co_curso", "score", "rank")


DISTINCT_INSTITUTIONS_BY_STATE_SQL = """
SELECT co_uf_curso, count(DISTINCT co_ies) AS n_ies, count(DISTINCT co_curso) AS n_courses
FROM frag_course GROUP BY co_uf_curso
"""


def distinct_institutions_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct institutions and courses per course state."""
    c = read_fragment(spark, root, "frag_course")
    return c.groupBy("co_uf_curso").agg(
        F.count_distinct("co_ies").alias("n_ies"), F.count_distinct("co_curso").alias("n_courses")
    )


def distinct_courses_by_state_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct courses per course state from mergeable HLL sketches."""
    c = read_fragment(spark, root, "frag_course").select("co_uf_curso", "co_curso")
    return agg.approx_distinct(c, ["co_uf_curso"], "co_curso", "n_courses")


def fragment_null_report(spark: SparkSession, root: str) -> DataFrame:
    """Row and null counts of every column of every fragment."""
    return quality.null_report(dict(zip(FRAGMENT_ORDER, _fragments(spark, root))))


SEX_CODE_INVENTORY_SQL = """
SELECT tp_sexo, count(*) AS n_rows, upper(trim(tp_sexo)) AS canonical FROM frag_profile GROUP BY tp_sexo
"""


def sex_code_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Raw sex codes with counts and trimmed upper-case forms."""
    return quality.code_inventory(read_fragment(spark, root, "frag_profile").select("tp_sexo"), "tp_sexo")


AGE_PROFILE_BY_COURSE_SQL = """
SELECT co_curso, count(*) AS n_rows, count(*) - count(nu_idade) AS n_null_age, min(nu_idade) AS min_age,
       max(nu_idade) AS max_age, avg(CAST(nu_idade AS DOUBLE)) AS mean_age
FROM frag_age GROUP BY co_curso
"""


def age_profile_by_course(spark: SparkSession, root: str) -> DataFrame:
    """Per course: rows, missing ages, minimum, maximum and mean age as stored."""
    return quality.age_profile(read_fragment(spark, root, "frag_age"))


LARGEST_COURSES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, co_curso) AS INTEGER) AS rank, co_curso, n_rows,
       n_rows / (SELECT count(*) FROM frag_course) AS share
FROM (SELECT co_curso, count(*) AS n_rows FROM frag_course WHERE co_curso IS NOT NULL GROUP BY co_curso)
ORDER BY rank LIMIT 10
"""


def largest_courses(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` courses with the most students and their share of all rows."""
    return quality.largest_groups(read_fragment(spark, root, "frag_course").select("co_curso"), "co_curso", n)


COURSE_STATE_CONSISTENCY_SQL = """
WITH p AS (SELECT co_curso, co_uf_curso, count(*) AS n FROM frag_course WHERE co_curso IS NOT NULL GROUP BY ALL),
m AS (SELECT co_curso, co_uf_curso AS main_state FROM
        (SELECT *, row_number() OVER (PARTITION BY co_curso ORDER BY n DESC, co_uf_curso) AS r FROM p
         WHERE co_uf_curso IS NOT NULL) WHERE r = 1)
SELECT co_curso, sum(n) AS n_rows, count(*) AS n_states,
       coalesce(sum(n) FILTER (WHERE co_uf_curso IS NULL), 0) AS n_null_state, m.main_state
FROM p LEFT JOIN m USING (co_curso) GROUP BY co_curso, m.main_state HAVING count(*) > 1
"""


def course_state_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Courses whose rows carry more than one state code (null counting as a code)."""
    return quality.key_consistency(read_fragment(spark, root, "frag_course"), "co_curso", "co_uf_curso")


SCORE_TEXT_QUARANTINE_SQL = """
WITH t AS (SELECT line_no, co_curso, 'nt_ger' AS column_name, nt_ger AS raw_text FROM frag_scores
           UNION ALL SELECT line_no, co_curso, 'nt_fg', nt_fg FROM frag_scores
           UNION ALL SELECT line_no, co_curso, 'nt_ce', nt_ce FROM frag_scores)
SELECT * FROM t WHERE raw_text IS NOT NULL AND NOT regexp_full_match(trim(raw_text), '[0-9]+([.,][0-9]+)?')
"""


def score_text_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score texts that are present but not numbers, written to their own folder.

    Returns the quarantined rows read back from ``out`` (a fresh folder under
    the session's checkpoint folder when not given).
    """
    out = out or fresh_folder(spark, "score_text_quarantine")
    parquet_overwrite(quality.score_text_quarantine(read_fragment(spark, root, "frag_scores")), out)
    return spark.read.parquet(out)


ANSWER_LENGTH_QUARANTINE_SQL = """
SELECT line_no, co_curso, CAST(length(ds_vt_esc_oce) AS INTEGER) AS answer_length FROM frag_scores
WHERE ds_vt_esc_oce IS NOT NULL AND (ds_vt_gab_oce IS NULL OR length(ds_vt_esc_oce) <> length(ds_vt_gab_oce))
"""


def answer_length_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Answer strings whose length differs from the key's, written to their own folder."""
    out = out or fresh_folder(spark, "answer_length_quarantine")
    parquet_overwrite(quality.answer_length_quarantine(read_fragment(spark, root, "frag_scores")), out)
    return spark.read.parquet(out)


STATE_CODE_REPAIR_SQL = """
SELECT co_uf_curso, CAST(coalesce(co_munic_curso // 100000, co_uf_curso) AS INTEGER) AS repaired_state,
       count(*) AS n_rows
FROM frag_course GROUP BY ALL
"""


def state_code_repair(spark: SparkSession, root: str) -> DataFrame:
    """How raw state codes map to the state of the course's municipality.

    The first two digits of the 7-digit municipality code are the state, so
    invalid (3201, 3202) or missing state codes can be repaired from it. One
    row per (raw code, repaired code) pair with its row count; rows without a
    municipality keep their raw code.
    """
    c = read_fragment(spark, root, "frag_course").select("co_uf_curso", "co_munic_curso")
    repaired = F.coalesce(F.floor(F.col("co_munic_curso") / 100000).cast("int"), F.col("co_uf_curso"))
    return c.groupBy("co_uf_curso", repaired.alias("repaired_state")).agg(F.count(F.lit(1)).alias("n_rows"))
