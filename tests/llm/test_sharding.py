from __future__ import annotations

import numpy as np

from examlake.llm import sharding
from examlake.llm.sharding import difference, shard_by_bytes


def test_difference_places_every_part():
    parts = np.random.default_rng(0).integers(0, 1000, (50, 4))
    sums, places = difference(parts)
    total = np.zeros(4, int)
    np.add.at(total, places.ravel(), parts.ravel())
    assert total.tolist() == sums.tolist() and sums.max() - sums.min() < 60
    assert all(sorted(p) == [0, 1, 2, 3] for p in places.tolist())


def test_shards_are_even_and_keep_groups_together(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 20)
    # Made-up texts: many copies of one, nulls, empty and repeated rows.
    texts = ["hot"] * 100 + [None, None, "", "é"] + ["w" * (7 * i % 211) for i in range(400)]
    rows = [(i if i % 50 else None, t, 1) for i, t in enumerate(texts)] + [(7, "again", 1)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(5)
    got = shard_by_bytes(docs, 6).toPandas()
    assert len(got) == len(rows)
    assert got.fillna({"text": ""}).groupby("text")["shard"].nunique().max() == 1
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 6 and sizes.max() - sizes.min() < 250
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_empty_table(spark):
    assert shard_by_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
