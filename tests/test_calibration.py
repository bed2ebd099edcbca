"""The three-parameter item model against likelihoods worked out without the operator's code."""

from __future__ import annotations

import numpy as np
import pytest

from examlake.operators.calibration import HIGH, LOW, calibrate_items
from examlake.plans import answers
from tests.oracle import connect

SCHEMA = "ds_vt_gab_oce string, ds_vt_esc_oce string"


def log_likelihood(right: np.ndarray, items: np.ndarray) -> float:
    """Mean over students; abilities summed over a grid finer than the operator's."""
    levels = np.linspace(-7, 7, 281)
    density = np.exp(-(levels**2) / 2)
    a, b, c = items.T
    p = c + (1 - c) / (1 + np.exp(-a * (levels[:, None] - b)))
    chance = np.ones((len(right), len(levels)))
    for i in range(len(items)):
        chance *= np.where(right[:, [i]], p[:, i], 1 - p[:, i])
    return float(np.log(chance @ density / density.sum()).mean())


def simulated(students: int, key: str, seed: int) -> tuple[list[tuple[str, str]], np.ndarray, np.ndarray]:
    """Made-up answers to ``key`` with known item values; wrong answers are blank."""
    rng = np.random.default_rng(seed)
    scored = [i for i, c in enumerate(key) if c != "X"]
    true = np.column_stack([rng.uniform(0.6, 2, len(scored)), rng.normal(0, 1, len(scored)), rng.uniform(0, 0.3, len(scored))])
    a, b, c = true.T
    p = c + (1 - c) / (1 + np.exp(-a * (rng.normal(size=(students, 1)) - b)))
    right = rng.random(p.shape) < p
    marks = np.full((students, len(key)), ".")
    marks[:, scored] = np.where(right, np.array(list(key))[scored], ".")
    return [(key, "".join(m)) for m in marks], right, true


@pytest.mark.parametrize("task_students", [50_000, 700])
def test_no_other_items_fit_the_answers_better(spark, task_students):
    key = "ABXCDEABCDE"
    rows, right, true = simulated(3000, key, 3)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = calibrate_items(df, task_students=task_students).toPandas().sort_values("item_pos")
    assert got.item_pos.tolist() == [1, 2, 4, 5, 6, 7, 8, 9, 10, 11] and set(got.n_answered) == {3000}
    items = got[["param_a", "param_b", "param_c"]].to_numpy()
    assert (items >= LOW).all() and (items <= HIGH).all()
    best = log_likelihood(right, items)
    assert best > log_likelihood(right, true)
    rng = np.random.default_rng(4)
    for size in (0.02, 0.1, 0.3):
        for _ in range(8):
            other = np.clip(items + rng.normal(0, size, items.shape) * [1, 1, 0.3], LOW, HIGH)
            assert log_likelihood(right, other) < best + 0.0005


def test_small_and_unusual_keys(spark):
    # Made-up rows: a small key, one with every item cancelled, an empty one, nulls, a wrong length, and equal answers.
    few, _, _ = simulated(499, "AB", 1)
    rows = few + [("XX", "AB"), ("", ""), (None, "AB"), ("AB", None), ("AB", "A")] + [("CÉ", "CB")] * 600
    got = calibrate_items(spark.createDataFrame(rows, SCHEMA)).toPandas().sort_values(["ds_vt_gab_oce", "item_pos"])
    assert got[["ds_vt_gab_oce", "item_pos", "n_answered"]].values.tolist() == [
        ["AB", 1, 499], ["AB", 2, 499], ["CÉ", 1, 600], ["CÉ", 2, 600]]
    assert got.param_a.isna().tolist() == [True, True, False, False]
    assert got.param_b.iloc[2] < got.param_b.iloc[3]
    assert calibrate_items(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_scored_item_of_the_tables_has_a_row(spark, odd):
    got = answers.item_calibration(spark, odd).toPandas()
    want = connect(odd).execute(
        f"SELECT ds_vt_gab_oce, item_pos, n_answered FROM ({answers.ITEM_CORRECT_RATE_SQL})").fetchall()
    assert sorted(want) == sorted(got[["ds_vt_gab_oce", "item_pos", "n_answered"]].itertuples(index=False, name=None))
    assert (got.param_a.notna() == (got.n_answered >= 500)).all()
