import os

import pytest
from pyspark.sql import functions as F

from examlake.plans import jobs
from examlake.plans.items import csv_to_parquet
from examlake.sources import read_fragment
from examlake.streaming.jobs import (
    scores_stream_by_course_job,
    scores_stream_quarantine_job,
)
from examlake.streaming.jobs import SCORES_STREAM_BY_COURSE_SQL, SCORES_STREAM_QUARANTINE_SQL
from tests.oracle import assert_same, connect


def _land_scores(spark, src, folder, part):
    # Stage part of the score fragment as new files of a landing folder.
    df = read_fragment(spark, src, "frag_scores")
    df.where(F.col("line_no") % 2 == part).repartition(2).write.mode("append").parquet(f"{folder}/frag_scores.parquet")


def _drop_last_commit(checkpoint):
    commits = sorted(int(f) for f in os.listdir(f"{checkpoint}/commits") if f.isdigit())
    for name in (f"{commits[-1]}", f".{commits[-1]}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


def test_score_stream_restarts_without_double_counting(spark, sf0001, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land_scores(spark, sf0001, landing, 0)
    scores_stream_by_course_job(spark, landing, out, ck, max_files_per_trigger=1)
    _land_scores(spark, sf0001, landing, 1)
    scores_stream_by_course_job(spark, landing, out, ck, max_files_per_trigger=1)
    # A stop after the last batch wrote its output but before it was committed.
    _drop_last_commit(ck)
    got = scores_stream_by_course_job(spark, landing, out, ck, max_files_per_trigger=1)
    assert_same(got.toPandas(), connect(sf0001).execute(SCORES_STREAM_BY_COURSE_SQL).df())


def test_quarantine_stream_lands_each_row_once(spark, sf0001, tmp_path):
    landing, out, q, ck = (str(tmp_path / n) for n in ("landing", "out", "q", "ck"))
    _land_scores(spark, sf0001, landing, 0)
    scores_stream_quarantine_job(spark, landing, out, q, ck, max_files_per_trigger=1)
    _land_scores(spark, sf0001, landing, 1)
    _drop_last_commit(ck)
    got = scores_stream_quarantine_job(spark, landing, out, q, ck, max_files_per_trigger=1)
    assert_same(got.toPandas(), connect(sf0001).execute(SCORES_STREAM_QUARANTINE_SQL).df())
    quarantined = spark.read.parquet(q).drop("batch_id")
    total = read_fragment(spark, sf0001, "frag_scores").count()
    assert got.count() + quarantined.count() == total
    assert quarantined.select("line_no").distinct().count() == quarantined.count()


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_twice_and_after_a_stop_gives_the_same_tables(spark, sf0001, tmp_path):
    lake = str(tmp_path / "lake")
    first = _rows(jobs.lake_refresh_job(spark, sf0001, lake))
    wide_first = _rows(spark.read.parquet(jobs.LakeLayout(lake).wide))
    # Stop after the wide table: a stale report with an extra column is left behind.
    paths = jobs.LakeLayout(lake)
    spark.read.parquet(paths.wide).limit(3).withColumn("stale", F.lit(1)).write.mode("overwrite").parquet(paths.report)
    again = jobs.lake_refresh_job(spark, sf0001, lake)
    assert "stale" not in again.columns
    assert _rows(again) == first
    assert _rows(spark.read.parquet(paths.wide)) == wide_first
    assert _rows(spark.table("exam_wide")) == wide_first


def test_refresh_recovers_from_a_stop_after_any_step(spark, sf0001, tmp_path, monkeypatch):
    want = _rows(jobs.lake_refresh_job(spark, sf0001, str(tmp_path / "clean")))
    lake = str(tmp_path / "lake")
    for step in ("ingest_fragments_job", "pair_sums_job", "sex_summary_job", "state_summary_job", "final_report_job"):
        done = getattr(jobs, step)

        def stop(*args, done=done, **kwargs):
            done(*args, **kwargs)
            raise InterruptedError

        with monkeypatch.context() as patch:
            patch.setattr(jobs, step, stop)
            with pytest.raises(InterruptedError):
                jobs.lake_refresh_job(spark, sf0001, lake)
        assert _rows(jobs.lake_refresh_job(spark, sf0001, lake)) == want


def test_fragment_streams_zip_like_the_batch_ingest(spark, sf0001, tmp_path):
    from examlake.plans.jobs import INGEST_FRAGMENTS_SQL
    from examlake.sources.tables import FRAGMENT_ORDER
    from examlake.streaming.fragments import fragments_stream_ingest_job

    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    # Each fragment lands in two files, one of them with its later lines first; the
    # first files of only two fragments have arrived when the stream first runs.
    halves = {}
    for name in FRAGMENT_ORDER:
        df = read_fragment(spark, sf0001, name)
        cut = df.approxQuantile("line_no", [0.5], 0.0)[0]
        halves[name] = (df.where(F.col("line_no") <= cut), df.where(F.col("line_no") > cut))
    halves["frag_age"] = halves["frag_age"][::-1]
    for name in FRAGMENT_ORDER[:2]:
        halves[name][0].coalesce(1).write.mode("append").parquet(f"{landing}/{name}.parquet")
    for name in FRAGMENT_ORDER[2:]:
        halves[name][0].limit(0).write.mode("append").parquet(f"{landing}/{name}.parquet")
    first = fragments_stream_ingest_job(spark, landing, out, ck, max_files_per_trigger=1)
    assert first.count() == 0
    for name in FRAGMENT_ORDER[2:]:
        halves[name][0].coalesce(1).write.mode("append").parquet(f"{landing}/{name}.parquet")
    part = fragments_stream_ingest_job(spark, landing, out, ck, max_files_per_trigger=1).count()
    assert 0 < part < read_fragment(spark, sf0001, "frag_course").count()
    for name in FRAGMENT_ORDER:
        halves[name][1].coalesce(1).write.mode("append").parquet(f"{landing}/{name}.parquet")
    streamed = fragments_stream_ingest_job(spark, landing, out, ck, max_files_per_trigger=1)
    assert_same(streamed.toPandas(), connect(sf0001).execute(INGEST_FRAGMENTS_SQL).df())


def test_command_line_writes_a_named_query(spark, sf0001, tmp_path):
    from examlake.__main__ import main

    out = str(tmp_path / "inventory")
    main(["query", "sex_code_inventory", sf0001, out])
    assert spark.read.parquet(out).count() == read_fragment(spark, sf0001, "frag_profile").select("tp_sexo").distinct().count()
