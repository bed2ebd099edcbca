"""Comparisons of courses and states, public records and pairs with like answers."""

from __future__ import annotations

import numpy as np
import pytest
from examlake.plans import comparisons
from tests.oracle import assert_same, connect


@pytest.mark.parametrize("table", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["course_value_added", "public_release"])
def test_queries_match_sql(spark, request, table, name):
    root = request.getfixturevalue(table)
    got = getattr(comparisons, name)(spark, root).toPandas()
    assert_same(got, connect(root).execute(getattr(comparisons, f"{name.upper()}_SQL")).df())


def test_rare_students_cannot_be_singled_out(spark, tmp_path):
    # Records made up for this test.
    rows = [(1, "F", 20)] * 5 + [(1, "M", 20)] * 4 + [(1, None, 25)] + [(2, "F", 20)] * 3 + [(None, "M", 30)]
    df = spark.createDataFrame(rows, "co_curso int, sex string, age_from int")
    got = comparisons.public_release_job(df, f"{tmp_path}/a").groupBy("co_curso", "sex", "age_from").count().collect()
    assert sorted(map(tuple, got), key=str) == [(1, "F", 20, 5), (1, None, None, 5)]
    more = df.union(df.where("co_curso = 2").limit(1))
    got = comparisons.public_release_job(more, f"{tmp_path}/a").groupBy("co_curso", "sex", "age_from").count().collect()
    assert sorted(map(tuple, got), key=str) == [(1, "F", 20, 5), (1, None, None, 5), (None, None, None, 5)]
    assert comparisons.public_release_job(df.limit(0), f"{tmp_path}/b").isEmpty()


def test_state_intervals(spark, sf001):
    got = comparisons.state_score_intervals(spark, sf001).toPandas()
    assert_same(got.iloc[:, :4], connect(sf001).execute(comparisons.STATE_SCORE_MEANS_SQL).df())
    few = got["n_courses"] < 20
    assert got.loc[few, ["low_score", "high_score"]].isna().all(None) and got.loc[~few, ["low_score", "high_score"]].notna().all(None)


def test_limits_match_drawing_whole_units(spark):
    random = np.random.default_rng(3)
    sizes = random.integers(1, 200, (2, 25)) * np.array([[1], [3]])
    totals = sizes * random.normal(50, 8, sizes.shape)
    rows = [(g, u, int(sizes[g, u]), float(totals[g, u])) for g in (0, 1) for u in range(25)] + [(2, 0, 5, 5.0)]
    sums = spark.createDataFrame(rows, "g int, u int, n long, total double").repartition(3)
    got = {r["g"]: r for r in comparisons.resampled_means(sums, "g", "u").collect()}
    for g in (0, 1):
        drawn = random.integers(0, 25, (40_000, 25))
        low, high = np.percentile(totals[g][drawn].sum(1) / sizes[g][drawn].sum(1), [2.5, 97.5])
        assert abs(got[g]["low_score"] - low) < 0.1 * (high - low) > abs(got[g]["high_score"] - high)
    assert got[2]["low_score"] is None
