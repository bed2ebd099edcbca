"""Queries without an exact SQL statement, checked against brute force."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from examlake.operators.models import ols_fit
from examlake.plans import answers, fragments, students
from tests.oracle import connect


def test_quantiles_within_rank_error(spark, sf001):
    got = students.score_quantiles_approx(spark, sf001).toPandas()
    con = connect(sf001)
    z = con.execute(students.MEDIAN_SCORE_BY_STATE_SQL.split("SELECT co_uf_curso, count(score)")[0] + "SELECT * FROM z").df()
    for row in got.itertuples():
        s = np.sort(z[(z.co_uf_curso == row.co_uf_curso) if not pd.isna(row.co_uf_curso) else z.co_uf_curso.isna()].score.dropna().to_numpy())
        n = len(s)
        assert n == row.n_scored
        assert row.p10 <= row.p50 <= row.p90
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            exact = math.ceil(q * n)
            ranks = np.nonzero(s == v)[0] + 1
            assert ranks.size and min(abs(ranks - exact)) <= 0.01 * n + 1


def test_distinct_courses_within_five_percent(spark, sf001):
    got = {r.co_uf_curso: r.n_courses for r in fragments.distinct_courses_by_state_approx(spark, sf001).collect()}
    exact = connect(sf001).execute(
        "SELECT co_uf_curso, count(DISTINCT co_curso) AS n FROM frag_course GROUP BY co_uf_curso"
    ).df()
    assert len(got) == len(exact)
    for r in exact.itertuples():
        key = None if pd.isna(r.co_uf_curso) else int(r.co_uf_curso)
        if r.n < 20:
            assert got[key] == r.n
        else:
            assert abs(got[key] - r.n) <= 0.05 * r.n


def test_null_report_matches_pandas(spark, odd):
    got = {(r.fragment, r.column_name): (r.n_rows, r.n_null) for r in fragments.fragment_null_report(spark, odd).collect()}
    for t in ("frag_course", "frag_scores", "frag_profile", "frag_age"):
        pdf = pd.read_parquet(f"{odd}/{t}.parquet")
        for c in pdf.columns:
            assert got[(t, c)] == (len(pdf), int(pdf[c].isna().sum()))


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x1 = rng.integers(18, 60, 500).astype(float)
    x2 = rng.integers(0, 2, 500).astype(float)
    y = 40 + 0.3 * x1 - 2.0 * x2 + rng.normal(0, 5, 500)
    df = spark.createDataFrame(pd.DataFrame({"y": y, "a": x1, "m": x2}))
    n, beta = ols_fit(df, "y", ["a", "m"])
    want, *_ = np.linalg.lstsq(np.column_stack([np.ones(500), x1, x2]), y, rcond=None)
    assert n == 500 and np.allclose(beta, want)


def test_score_model_matches_least_squares_on_the_zipped_students(spark, odd):
    row = students.score_model_by_profile(spark, odd).first()
    sql = students._zip_sql(
        ("frag_scores", "s"), ("frag_profile", "p"), ("frag_age", "a"),
        select="p.tp_sexo, a.nu_idade, " + students.score_sql("s.nt_ger") + " AS score",
    )
    z = connect(odd).execute(sql).df()
    z = z[z.score.notna() & z.nu_idade.notna() & z.tp_sexo.isin(["F", "M"])]
    x = np.column_stack([np.ones(len(z)), z.nu_idade.astype(float), (z.tp_sexo == "M").astype(float)])
    want, *_ = np.linalg.lstsq(x, z.score.astype(float).to_numpy(), rcond=None)
    assert row.n_rows == len(z)
    assert np.allclose([row.intercept, row.coef_age, row.coef_male], want, rtol=1e-7, atol=1e-9)


def test_rasch_on_tables_gives_one_row_per_scored_item(spark, sf001):
    items = answers.rasch_item_difficulty(spark, sf001)
    rate = answers.item_correct_rate(spark, sf001)
    assert items.count() == rate.count()
    assert items.where(F.col("difficulty").isNotNull()).count() > 0


def test_course_clusters_assign_every_course_with_features(spark, sf001):
    got = students.course_clusters(spark, sf001).toPandas()
    feats = ["mean_score", "mean_age", "present_share"]
    full = got.dropna(subset=feats)
    assert full.cluster.notna().all() and full.cluster.nunique() <= 4
    assert got[got[feats].isna().any(axis=1)].cluster.isna().all()
    # Converged k-means: every course is nearest to the centre of its own cluster
    # in the standardised feature space.
    x = full[feats].to_numpy(dtype=float)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = full.cluster.to_numpy(dtype=int)
    centres = {c: z[labels == c].mean(axis=0) for c in np.unique(labels)}
    dist = np.column_stack([((z - centres[c]) ** 2).sum(axis=1) for c in centres])
    own = np.array([list(centres).index(c) for c in labels])
    assert (dist[np.arange(len(z)), own] <= dist.min(axis=1) + 1e-6).mean() > 0.99
    assert len(got) == connect(sf001).execute("SELECT count(DISTINCT co_curso) + 1 FROM frag_scores").fetchone()[0]


def test_student_abilities_follow_raw_scores(spark, sf001):
    got = answers.rasch_student_ability(spark, sf001).toPandas()
    counts = answers.student_correct_count(spark, sf001).toPandas()
    assert len(got) == len(counts)
    per = got.groupby(["ds_vt_gab_oce", "raw_score"]).ability.agg(["nunique", "first", "size"]).reset_index()
    assert (per["nunique"] <= 1).all()
    for _, grp in per.dropna(subset=["first"]).groupby("ds_vt_gab_oce"):
        ordered = grp.sort_values("raw_score")["first"].to_numpy()
        assert (np.diff(ordered) > 0).all()
    assert got[got.raw_score == 0].ability.isna().all()
