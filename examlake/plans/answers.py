"""Item analysis queries over the score fragment's answer strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions import canonical_code
from examlake.operators import answers as ans
from examlake.operators.calibration import calibrate_items
from examlake.plans.common import ranked_sql, students
from examlake.sources.tables import read_fragment

_WELL_FORMED = "ds_vt_esc_oce IS NOT NULL AND length(ds_vt_esc_oce) = length(ds_vt_gab_oce)"


def _answers(spark: SparkSession, root: str) -> DataFrame:
    return read_fragment(spark, root, "frag_scores").select("line_no", "co_curso", ans.KEY, ans.ANSWERS)


STUDENT_CORRECT_COUNT_SQL = f"""
SELECT line_no, co_curso,
       CAST(length(replace(ds_vt_gab_oce, 'X', '')) AS INTEGER) AS n_items,
       CAST((SELECT count(*) FROM range(1, length(ds_vt_gab_oce) + 1) r(i)
             WHERE substr(ds_vt_gab_oce, i::INTEGER, 1) <> 'X'
               AND substr(ds_vt_esc_oce, i::INTEGER, 1) = substr(ds_vt_gab_oce, i::INTEGER, 1)) AS INTEGER) AS n_correct
FROM frag_scores WHERE {_WELL_FORMED}
"""


def student_correct_count(spark: SparkSession, root: str) -> DataFrame:
    """Per well-formed answer string: scored items and items answered correctly."""
    return ans.student_correct_count(_answers(spark, root))


_CHARS = f"""
c AS (SELECT line_no, ds_vt_gab_oce, ds_vt_esc_oce, CAST(i AS INTEGER) AS item_pos,
             substr(ds_vt_gab_oce, i::INTEGER, 1) AS k, substr(ds_vt_esc_oce, i::INTEGER, 1) AS a
      FROM frag_scores, range(1, 28) r(i) WHERE {_WELL_FORMED} AND i <= length(ds_vt_gab_oce))
"""

ITEM_CORRECT_RATE_SQL = f"""
WITH {_CHARS}
SELECT ds_vt_gab_oce, item_pos, count(*) AS n_answered, count(*) FILTER (WHERE a = k) AS n_correct,
       count(*) FILTER (WHERE a = k) / count(*) AS p_correct
FROM c WHERE k <> 'X' GROUP BY ds_vt_gab_oce, item_pos
"""


def item_correct_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of students answering each non-cancelled item correctly, per answer key."""
    return ans.item_correct_rate(_answers(spark, root))


ANSWER_CHOICE_DISTRIBUTION_SQL = f"""
WITH {_CHARS}
SELECT ds_vt_gab_oce, item_pos, a AS choice, count(*) AS n_rows FROM c GROUP BY ds_vt_gab_oce, item_pos, a
"""


def answer_choice_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Students per answer key, item position and marked character."""
    return ans.answer_choice_distribution(_answers(spark, root))


ITEM_DISCRIMINATION_SQL = f"""
WITH {_CHARS},
t AS (SELECT line_no, count(*) FILTER (WHERE k <> 'X' AND a = k) AS total FROM c GROUP BY line_no),
x AS (SELECT c.ds_vt_gab_oce, c.item_pos, CASE WHEN c.a = c.k THEN 1.0 ELSE 0.0 END AS x, CAST(t.total AS DOUBLE) AS total
      FROM c JOIN t USING (line_no) WHERE c.k <> 'X')
SELECT ds_vt_gab_oce, item_pos, count(*) AS n_answered,
       CASE WHEN var_pop(x) > 0 AND var_pop(total) > 0 THEN corr(x, total) END AS r
FROM x GROUP BY ds_vt_gab_oce, item_pos
"""


def item_discrimination(spark: SparkSession, root: str) -> DataFrame:
    """Point-biserial correlation of each item with the student's total correct count."""
    return ans.item_discrimination(_answers(spark, root))


ITEM_DISCRIMINATION_CORRECTED_SQL = f"""
WITH {_CHARS},
t AS (SELECT line_no, count(*) FILTER (WHERE k <> 'X' AND a = k) AS total FROM c GROUP BY line_no),
x AS (SELECT c.ds_vt_gab_oce, c.item_pos, CASE WHEN c.a = c.k THEN 1.0 ELSE 0.0 END AS x,
             CAST(t.total AS DOUBLE) - CASE WHEN c.a = c.k THEN 1.0 ELSE 0.0 END AS rest
      FROM c JOIN t USING (line_no) WHERE c.k <> 'X')
SELECT ds_vt_gab_oce, item_pos, count(*) AS n_answered,
       CASE WHEN var_pop(x) > 0 AND var_pop(rest) > 0 THEN corr(x, rest) END AS r
FROM x GROUP BY ds_vt_gab_oce, item_pos
"""


def item_discrimination_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each item with the total of the other items (item-rest correlation)."""
    return ans.item_discrimination(_answers(spark, root), corrected=True)


def rasch_item_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Rasch item difficulties per answer key, fitted from score-group tables."""
    return ans.rasch_item_difficulty(_answers(spark, root))


def rasch_student_ability(spark: SparkSession, root: str, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Each well-formed student's Rasch ability, looked up by key and raw score.

    The ability table has at most (items + 1) rows per answer key. It is
    materialised with ``checkpoint()`` (so the fit runs once), counted, and
    broadcast to the students only below ``broadcast_rows``.
    """
    raw = _answers(spark, root)
    n_pos = ans.key_length(raw)
    rows = ans.well_formed(raw).withColumn("raw_score", ans.correct_count(n_pos=n_pos).cast("int"))
    abilities = ans.rasch_score_ability(raw).drop("n_students").checkpoint()
    side = F.broadcast(abilities) if abilities.count() <= broadcast_rows else abilities
    return rows.join(side, [ans.KEY, "raw_score"], "left").select("line_no", "co_curso", ans.KEY, "raw_score", "ability")


def item_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Discrimination, difficulty and guessing of every specific item, per answer key."""
    return calibrate_items(_answers(spark, root))


ITEM_BIAS_BY_SEX_SQL = f"""
WITH {ranked_sql('frag_scores', 's')}, {ranked_sql('frag_profile', 'p')},
u AS (SELECT s.line_no, s.ds_vt_gab_oce, s.ds_vt_esc_oce, upper(trim(p.tp_sexo)) AS sex
      FROM s JOIN p ON s.co_curso IS NOT DISTINCT FROM p.co_curso AND s.k = p.k
      WHERE {_WELL_FORMED} AND upper(trim(p.tp_sexo)) IN ('F', 'M')),
v AS (SELECT *, row_number() OVER () AS student FROM u),
c AS (SELECT student, sex, ds_vt_gab_oce, CAST(i AS INTEGER) AS item_pos,
             CAST(substr(ds_vt_gab_oce, i::INTEGER, 1) = substr(ds_vt_esc_oce, i::INTEGER, 1) AS INTEGER) AS x
      FROM v, range(1, 28) r(i) WHERE i <= length(ds_vt_gab_oce) AND substr(ds_vt_gab_oce, i::INTEGER, 1) <> 'X'),
t AS (SELECT *, sum(x) OVER (PARTITION BY student) AS total FROM c),
g AS (SELECT ds_vt_gab_oce, item_pos, total, count(*) AS n, count(*) FILTER (sex = 'F') AS f, count(*) FILTER (sex = 'M') AS m,
             count(*) FILTER (sex = 'F' AND x = 1) AS fx, count(*) FILTER (sex = 'M' AND x = 1) AS mx
      FROM t GROUP BY ALL)
SELECT ds_vt_gab_oce, item_pos, CAST(sum(f) AS BIGINT) AS n_female, CAST(sum(m) AS BIGINT) AS n_male,
       CASE WHEN sum((m - mx) * fx / n) > 0 THEN sum(mx * (f - fx) / n) / sum((m - mx) * fx / n) END AS odds_ratio
FROM g GROUP BY ds_vt_gab_oce, item_pos
"""


def item_bias_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """How much each item favours men over women of equal total score (odds ratio)."""
    s = students(spark, root, {"frag_scores": [ans.KEY, ans.ANSWERS], "frag_profile": ["tp_sexo"]})
    s = s.select(ans.KEY, ans.ANSWERS, canonical_code("tp_sexo").alias("sex"))
    return ans.item_bias(s, "sex", reference="M", focal="F").withColumnsRenamed({"n_focal": "n_female", "n_ref": "n_male"})
