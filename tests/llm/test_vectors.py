from __future__ import annotations

import math

import numpy as np
import pytest

from examlake.llm import top_k as search
from examlake.llm.buckets import heads, pairs
from examlake.llm.near_vectors import link_vectors, rotate
from examlake.llm.top_k import quantised, top_k


def rows_of(n: int, width: int = 16, seed: int = 0) -> list[tuple]:
    """Made-up vectors: close pairs, exact copies and unusable ones among random vectors."""
    random = np.random.default_rng(seed)
    vectors = random.normal(size=(n, width))
    vectors[1::3] = vectors[::3][: len(vectors[1::3])] + random.normal(size=(len(vectors[1::3]), width)) * 0.03
    vectors[2] = vectors[0]
    rows = [(i, [float(x) for x in np.float32(v)], i % 2 if i > 5 else 1, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * width, [math.nan] * width, [None, *[1.0] * (width - 1)], [math.inf, *[1.0] * (width - 1)]]
    return rows + [(n + i, v, 1, "x") for i, v in enumerate(odd)] + [(n + 9, rows[0][1], None, "x")]


SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def usable(v) -> bool:
    return bool(v) and all(x is not None and math.isfinite(x) for x in v)


def test_links_equal_brute_force(spark):
    rows = rows_of(120)
    got = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    fine = [(i, np.array(v, float) / np.linalg.norm(np.array(v, float)), lab) for i, v, lab, _ in rows if usable(v) and any(v) and lab is not None]
    near = {i: {i} for i, *_ in rows}
    for i, v, a in fine:
        near[i] |= {j for j, w, b in fine if a == b and v @ w >= 0.98}
    assert {i: r["n_links"] for i, r in got.items()} == {i: len(x) - 1 for i, x in near.items()}
    for _ in rows:
        near = {i: set().union(*(near[j] for j in x)) for i, x in near.items()}
    assert {i: r["component_id"] for i, r in got.items()} == {i: min(x) for i, x in near.items()}
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())


@pytest.mark.parametrize("shard_rows", [8192, 40])
def test_top_k_equals_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(search, "LEAF", 8)
    rows = rows_of(150) + [(500 + i, [1.0] * 16, 0, "") for i in range(20)]
    table = quantised(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding")
    got: dict[int, list] = {}
    for r in top_k(table.where("id % 10 = 0"), table, 7).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    fine = {i: np.floor(np.array(v, float) * 64).astype(int) for i, v, *_ in rows if usable(v)}
    for q in [i for i in fine if i % 10 == 0]:
        want = sorted((-int(fine[q] @ v), i) for i, v in fine.items() if i != q)[:7]
        assert got.pop(q) == [(i, -s) for s, i in want]
    assert not got


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert link_vectors(empty).count() == 0
    table = quantised(empty, "vec_id", "embedding")
    assert top_k(table, table).count() == 0


def test_rotation_keeps_lengths():
    v = np.random.default_rng(1).normal(size=(5, 8))
    turned = rotate(v, np.ones((3, 8))) / 8**1.5
    assert np.allclose((turned**2).sum(1), (v**2).sum(1))


def test_pairs_and_heads():
    units = np.array([1, 1, 1, 2, 2])
    side, cross = np.array([0, 1, 1, 0, 0]), np.array([True, True, True, False, False])
    found = {(int(i), int(j)) for a, b in pairs(units, side, cross) for i, j in zip(a, b)}
    assert found == {(0, 1), (0, 2), (3, 4)}
    assert heads(6, np.array([5, 1, 3]), np.array([3, 2, 1])).tolist() == [0, 1, 1, 1, 4, 1]
