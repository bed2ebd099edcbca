"""The corpus pipeline on a small table with odd rows. All texts are made up."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_texts import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, key string"


def tables(spark, folder: str) -> str:
    passage = prose(900, 60) + "."
    rows = [(i, prose(i, 150) + ".", "en") for i in range(60)]
    rows += [(100, rows[3][1], "en"), (101, rows[3][1].split(" ", 1)[1], "en")]  # copies
    rows += [(102, f"{prose(70, 150)}. {passage} End.", "en"), (103, f"{prose(71, 150)}. {passage} Other end.", "en")]
    rows += [(104, "| ### " * 200, "en"), (105, None, None), (106, "", "xx"), (107, "two words", None)]
    docs = spark.createDataFrame([(*r, "s", len(r[1]) if r[1] else None, "k") for r in rows], SCHEMA).repartition(3)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages(spark, tmp_path):
    folder = tables(spark, str(tmp_path))
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        columns = docs.columns
        docs = corpus_pipeline.staged(stage(spark, docs, folder), "test")
        assert docs.columns == columns
        kept.append({r["doc_id"]: r for r in docs.collect()})
    good, single, cut = kept
    assert 104 not in good and {100, 101, 102, 103, 105, 106, 107} <= good.keys() and len(good) >= 64
    assert good.keys() - single.keys() == {100, 101}
    assert len(cut[103]["text"]) < len(single[103]["text"]) - 200 and cut[103]["n_chars"] == len(cut[103]["text"])
    assert all(cut[i] == single[i] for i in cut.keys() - {103})
    packed = corpus_pipeline.STAGES[3][1](spark, docs, folder)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == cut.keys()


def test_an_empty_table(spark, tmp_path):
    folder = tables(spark, str(tmp_path))
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).isEmpty()
