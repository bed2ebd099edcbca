"""The batch pipeline: landing fragments to wide table, summaries, report and catalog.

Steps hand data to each other through written Parquet folders, which also
cuts lineage: a lost executor re-reads a folder instead of recomputing the zip. Every output folder is replaced wholly, and
catalog entries are dropped and recreated, so rerunning the pipeline after a
stop at any step leaves exactly what one clean run leaves.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions import score_number
from examlake.operators import relational as rel
from examlake.operators.positions import (
    FragmentCountMismatch,
    check_key_counts,
    positional_zip,
    zip_within_key,
)
from examlake.plans.common import students
from examlake.sources import catalog_register as register
from examlake.sources import fresh_folder, parquet_overwrite
from examlake.sources.catalog import read_registered
from examlake.sources.tables import FRAGMENT_ORDER, read_fragment

SCORE_COLUMNS = ("nt_ger", "nt_fg", "nt_ce")
WIDE_COLUMNS = (
    "row_no", "nu_ano", "co_curso", "co_ies", "co_categad", "co_orgacad", "co_grupo", "co_modalidade",
    "co_munic_curso", "co_uf_curso", "co_regiao_curso", "tp_pres", "tp_pr_ger", "nt_ger", "nt_fg", "nt_ce",
    "ds_vt_gab_oce", "ds_vt_esc_oce", "tp_sexo", "nu_idade",
)
REPORT_COLUMNS = (
    "co_uf_curso", "tp_sexo", "n_rows", "state_mean_age", "state_mean_score", "state_rows", "sex_mean_age",
)


def check_counts(frames: Sequence[DataFrame], names: Sequence[str] = FRAGMENT_ORDER, key: str = "co_curso") -> None:
    """Fail, naming a course, when the fragments' per-course row counts differ."""
    check_key_counts(frames, key, "line_no", names)


def type_scores(df: DataFrame) -> DataFrame:
    """Score texts as doubles (',' is the decimal point; junk becomes null)."""
    return df.withColumns({c: score_number(c) for c in SCORE_COLUMNS if c in df.columns})


def build_wide(frames: Sequence[DataFrame], strict: bool = True) -> DataFrame:
    """The typed wide table of the four fragments.

    ``strict`` first checks that per-course counts agree (an error names a
    course), then pairs rows by global position; with equal counts that is the
    same as pairing the k-th rows of each course. Without ``strict``, rows are
    paired within course and unmatched rows are dropped.
    """
    if strict:
        wide = positional_zip(frames, strict=True, names=FRAGMENT_ORDER)
    else:
        wide = zip_within_key(frames, number_as="row_no").drop("line_no")
    return type_scores(wide).select(*WIDE_COLUMNS)


def ingest_fragments_job(spark: SparkSession, landing: str, out: str, strict: bool = True) -> DataFrame:
    """Zip the landing fragments into the wide table at ``out``; returns it read back.

    With ``strict`` a count mismatch raises before anything is written.
    """
    frames = [read_fragment(spark, landing, name) for name in FRAGMENT_ORDER]
    parquet_overwrite(build_wide(frames, strict), out)
    return spark.read.parquet(out)


def load_exam_year_job(frames: Sequence[DataFrame], year: int, table: str) -> DataFrame:
    """Load one exam year into the wide table at ``table``, replacing an earlier edition of that year.

    Each year has a folder of its own, so other years stay as they are. Differing
    per-course counts raise before anything is written. Returns all years read back.
    """
    parquet_overwrite(build_wide(frames), f"{table}/exam_year={year}")
    return frames[0].sparkSession.read.parquet(table)


def pair_sums(students: DataFrame, keys: Sequence[str] = ("co_uf_curso", "tp_sexo")) -> DataFrame:
    """Per observed (state, sex): students and the sums and counts behind each mean.

    Both summaries and the report derive from this table, so the wide table is
    scanned once for all three. Null is a value of either key. Score sums are
    included when the students carry ``nt_ger``.
    """
    age = F.col("nu_idade")
    sums = [
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(age.cast("long")).alias("age_sum"),
        F.count(age).alias("age_n"),
    ]
    if "nt_ger" in students.columns:
        sums += [F.sum("nt_ger").alias("score_sum"), F.count("nt_ger").alias("score_n")]
    return students.groupBy(*keys).agg(*sums)


def pair_sums_job(students: DataFrame, out: str) -> DataFrame:
    """Write the per-(state, sex) sums to ``out`` and read them back."""
    parquet_overwrite(pair_sums(students), out)
    return students.sparkSession.read.parquet(out)


def _mean(total: str, count: str) -> F.Column:
    # Null when nothing was counted, as a mean over no values is.
    return F.when(F.sum(count) > 0, F.sum(total) / F.sum(count)).cast("double")


def sex_summary_frame(pairs: DataFrame) -> DataFrame:
    """Mean age per raw sex value from the pair sums."""
    return pairs.groupBy("tp_sexo").agg(_mean("age_sum", "age_n").alias("mean_age"))


def sex_summary_job(pairs: DataFrame, out: str) -> DataFrame:
    """Mean age per raw sex value, written to ``out`` and read back."""
    parquet_overwrite(sex_summary_frame(pairs), out)
    return pairs.sparkSession.read.parquet(out)


def _order_states(df: DataFrame) -> DataFrame:
    return rel.sort_by_mean_desc(df, "mean_age", ["co_uf_curso"])


def state_summary_from_pairs(pairs: DataFrame) -> DataFrame:
    """Mean age, mean score and students per state from the pair sums."""
    return pairs.groupBy("co_uf_curso").agg(
        _mean("age_sum", "age_n").alias("mean_age"),
        _mean("score_sum", "score_n").alias("mean_score"),
        F.sum("n_rows").cast("long").alias("n_rows"),
    )


def state_summary_job(pairs: DataFrame, out: str, codes: Sequence[int] | None = None) -> DataFrame:
    """Mean age, mean score and students per state, written in descending mean-age order.

    ``codes`` restricts the summary to the listed state codes (for instance
    the invalid 3201 and 3202). One row per state code, so the sorted summary
    is written as a single file and keeps its order; the returned read-back is
    ordered again explicitly.
    """
    if codes is not None:
        pairs = rel.filter_codes(pairs, "co_uf_curso", codes)
    summary = _order_states(state_summary_from_pairs(pairs))
    parquet_overwrite(summary.coalesce(1), out)
    return _order_states(pairs.sparkSession.read.parquet(out))


def final_report_frame(pairs: DataFrame, by_state: DataFrame, by_sex: DataFrame) -> DataFrame:
    """One row per observed (state, sex) with its count and both summaries.

    The summaries share no key; per-pair counts bridge them. Joins are
    null-safe, so the pair counts sum to the student count. The summaries hold
    one row per code and are broadcast after a size check.
    """
    state = by_state.select(
        "co_uf_curso",
        F.col("mean_age").alias("state_mean_age"),
        F.col("mean_score").alias("state_mean_score"),
        F.col("n_rows").alias("state_rows"),
    )
    sex = by_sex.select("tp_sexo", F.col("mean_age").alias("sex_mean_age"))
    out = rel.inner_join_using(pairs.select("co_uf_curso", "tp_sexo", "n_rows"), state, ["co_uf_curso"], null_safe=True)
    out = rel.inner_join_using(out, sex, ["tp_sexo"], null_safe=True)
    return out.select(*REPORT_COLUMNS)


def final_report_job(pairs: DataFrame, by_state: DataFrame, by_sex: DataFrame, out: str) -> DataFrame:
    """Write the consumer report to ``out``, replacing it, and read it back."""
    parquet_overwrite(final_report_frame(pairs, by_state, by_sex), out)
    return pairs.sparkSession.read.parquet(out)


@dataclass(frozen=True)
class LakeLayout:
    """Folders of one lake: processing zone (wide table and summaries) and consumer zone."""

    root: str

    @property
    def wide(self) -> str:
        return f"{self.root}/processing/exam_wide"

    @property
    def by_state_sex(self) -> str:
        return f"{self.root}/processing/intermediate/by_state_sex"

    @property
    def by_sex(self) -> str:
        return f"{self.root}/processing/intermediate/by_sex"

    @property
    def by_state(self) -> str:
        return f"{self.root}/processing/intermediate/by_state"

    @property
    def report(self) -> str:
        return f"{self.root}/consumer/exam_report"


def lake_refresh_job(
    spark: SparkSession,
    landing: str,
    lake: str,
    wide_name: str = "exam_wide",
    report_name: str = "exam_report",
) -> DataFrame:
    """Rebuild every output from the landing fragments and register two tables.

    Steps run in order, each after the ones it reads: wide table (a failed
    count check stops here, before any write), its catalog entry, the
    per-(state, sex) sums (the one scan of the wide table the summaries need),
    both summaries, the report, its catalog entry. Returns the report read by
    name.
    """
    paths = LakeLayout(lake)
    ingest_fragments_job(spark, landing, paths.wide, strict=True)
    wide = register(spark, wide_name, paths.wide)
    pairs = pair_sums_job(wide, paths.by_state_sex)
    by_sex = sex_summary_job(pairs, paths.by_sex)
    by_state = state_summary_job(pairs, paths.by_state)
    final_report_job(pairs, by_state, by_sex, paths.report)
    register(spark, report_name, paths.report)
    return read_registered(spark, report_name)


# ---------------------------------------------------------------------------
# Named queries over a folder of landing tables.


def ingest_fragments(spark: SparkSession, root: str) -> DataFrame:
    """The typed wide table written from the four fragments (strict count check)."""
    return ingest_fragments_job(spark, root, fresh_folder(spark, "ingest_fragments"), strict=True)


def sex_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean age per raw sex value of the zipped students, written as a summary table."""
    s = students(spark, root, {"frag_profile": ["tp_sexo"], "frag_age": ["nu_idade"]})
    return sex_summary_job(pair_sums(s, ["tp_sexo"]), fresh_folder(spark, "sex_summary"))


def state_summary(spark: SparkSession, root: str) -> DataFrame:
    """State summary of the zipped students, written in descending mean-age order."""
    parts = {"frag_course": ["co_uf_curso"], "frag_scores": ["nt_ger"], "frag_profile": [], "frag_age": ["nu_idade"]}
    s = type_scores(students(spark, root, parts))
    return state_summary_job(pair_sums(s, ["co_uf_curso"]), fresh_folder(spark, "state_summary"))


def final_report(spark: SparkSession, root: str) -> DataFrame:
    """The consumer report, built from the written wide table and both written summaries.

    The wide table here pairs rows within course without failing on count
    differences; ``lake_refresh`` is the strict pipeline.
    """
    lake = LakeLayout(fresh_folder(spark, "final_report"))
    ingest_fragments_job(spark, root, lake.wide, strict=False)
    pairs = pair_sums_job(spark.read.parquet(lake.wide), lake.by_state_sex)
    by_sex = sex_summary_job(pairs, lake.by_sex)
    by_state = state_summary_job(pairs, lake.by_state)
    return final_report_job(pairs, by_state, by_sex, lake.report)


def lake_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh into a new lake folder; the report read by its catalog name."""
    return lake_refresh_job(spark, root, fresh_folder(spark, "lake_refresh"))


def catalog_register(spark: SparkSession, root: str, name: str = "exam_students") -> DataFrame:
    """The written wide table registered by name (twice, as a refresh would) and read back."""
    out = fresh_folder(spark, "catalog_register")
    ingest_fragments_job(spark, root, out, strict=True)
    register(spark, name, out)
    register(spark, name, out)
    return read_registered(spark, name).select("row_no", "co_curso", "co_uf_curso", "nt_ger", "tp_sexo", "nu_idade")


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL over views named like the tables.


def _numbered(table: str, alias: str) -> str:
    return f"{alias} AS (SELECT *, row_number() OVER (ORDER BY co_curso NULLS FIRST, line_no) AS row_no FROM {table})"


def _ranked(table: str, alias: str) -> str:
    return f"{alias} AS (SELECT *, row_number() OVER (PARTITION BY co_curso ORDER BY line_no) AS k FROM {table})"


def _score(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[0-9]+([.,][0-9]+)?') "
        f"THEN CAST(replace(trim({c}), ',', '.') AS DOUBLE) END"
    )


INGEST_FRAGMENTS_SQL = f"""
WITH {_numbered('frag_course', 'c')}, {_numbered('frag_scores', 's')},
     {_numbered('frag_profile', 'p')}, {_numbered('frag_age', 'a')}
SELECT CAST(c.row_no AS BIGINT) AS row_no, c.nu_ano, c.co_curso, c.co_ies, c.co_categad, c.co_orgacad, c.co_grupo,
       c.co_modalidade, c.co_munic_curso, c.co_uf_curso, c.co_regiao_curso, s.tp_pres, s.tp_pr_ger,
       {_score('s.nt_ger')} AS nt_ger, {_score('s.nt_fg')} AS nt_fg, {_score('s.nt_ce')} AS nt_ce,
       s.ds_vt_gab_oce, s.ds_vt_esc_oce, p.tp_sexo, a.nu_idade
FROM c JOIN s USING (row_no) JOIN p USING (row_no) JOIN a USING (row_no)
"""

CATALOG_REGISTER_SQL = f"""
SELECT row_no, co_curso, co_uf_curso, nt_ger, tp_sexo, nu_idade FROM ({INGEST_FRAGMENTS_SQL})
"""

_STUDENTS = f"""
WITH {_ranked('frag_course', 'c')}, {_ranked('frag_scores', 's')},
     {_ranked('frag_profile', 'p')}, {_ranked('frag_age', 'a')},
z AS (SELECT c.co_uf_curso, p.tp_sexo, a.nu_idade, {_score('s.nt_ger')} AS score
      FROM c JOIN s ON c.co_curso IS NOT DISTINCT FROM s.co_curso AND c.k = s.k
             JOIN p ON c.co_curso IS NOT DISTINCT FROM p.co_curso AND c.k = p.k
             JOIN a ON c.co_curso IS NOT DISTINCT FROM a.co_curso AND c.k = a.k)
"""

STATE_SUMMARY_SQL = f"""
{_STUDENTS}
SELECT co_uf_curso, avg(CAST(nu_idade AS DOUBLE)) AS mean_age, avg(score) AS mean_score, count(*) AS n_rows
FROM z GROUP BY co_uf_curso ORDER BY mean_age DESC NULLS LAST, co_uf_curso NULLS FIRST
"""

FINAL_REPORT_SQL = f"""
{_STUDENTS},
t AS (SELECT co_uf_curso, avg(CAST(nu_idade AS DOUBLE)) AS mean_age, avg(score) AS mean_score, count(*) AS n_rows
      FROM z GROUP BY co_uf_curso),
x AS (SELECT tp_sexo, avg(CAST(nu_idade AS DOUBLE)) AS mean_age FROM z GROUP BY tp_sexo),
pc AS (SELECT co_uf_curso, tp_sexo, count(*) AS n_rows FROM z GROUP BY co_uf_curso, tp_sexo)
SELECT pc.co_uf_curso, pc.tp_sexo, pc.n_rows, t.mean_age AS state_mean_age, t.mean_score AS state_mean_score,
       t.n_rows AS state_rows, x.mean_age AS sex_mean_age
FROM pc JOIN t ON pc.co_uf_curso IS NOT DISTINCT FROM t.co_uf_curso
        JOIN x ON pc.tp_sexo IS NOT DISTINCT FROM x.tp_sexo
"""
