"""Hand-worked fragments: four slices of six invented students, courses listed in
a different order in each slice."""

import pytest
from pyspark.sql import functions as F

from examlake.operators import aggregates as agg
from examlake.operators.positions import positional_zip
from examlake.plans.jobs import (
    FragmentCountMismatch,
    check_counts,
    final_report_frame,
    pair_sums,
    sex_summary_frame,
    state_summary_from_pairs,
    type_scores,
)
from examlake.sources import catalog_register, parquet_overwrite, read_registered

COURSE = [(2017, 20, 35), (2017, 10, 33), (2017, 30, 35), (2017, 10, 33), (2017, 20, 35), (2017, 40, 53)]
SCORES = [(2017, 10, "50,0"), (2017, 10, None), (2017, 20, "59.0"), (2017, 20, "40,5"), (2017, 30, "80,5"), (2017, 40, None)]
PROFILE = [(2017, 40, None), (2017, 30, "F"), (2017, 20, "M"), (2017, 20, "F"), (2017, 10, "F"), (2017, 10, "M")]
AGE = [(2017, 10, 20), (2017, 20, 26), (2017, 10, 24), (2017, 30, 42), (2017, 20, 22), (2017, 40, 22)]

WIDE = [
    (1, 10, 33, 50.0, "F", 20),
    (2, 10, 33, None, "M", 24),
    (3, 20, 35, 59.0, "M", 26),
    (4, 20, 35, 40.5, "F", 22),
    (5, 30, 35, 80.5, "F", 42),
    (6, 40, 53, None, None, 22),
]


def _frag(spark, rows, col, dtype):
    numbered = [(i + 2, *r) for i, r in enumerate(rows)]  # line 1 is the header
    return spark.createDataFrame(numbered, f"line_no long, nu_ano int, co_curso int, {col} {dtype}")


@pytest.fixture()
def frames(spark):
    return [
        _frag(spark, COURSE, "co_uf_curso", "int"),
        _frag(spark, SCORES, "nt_ger", "string"),
        _frag(spark, PROFILE, "tp_sexo", "string"),
        _frag(spark, AGE, "nu_idade", "int"),
    ]


def _wide(frames):
    return type_scores(positional_zip(frames)).select("row_no", "co_curso", "co_uf_curso", "nt_ger", "tp_sexo", "nu_idade")


def test_wide_table(frames):
    got = [tuple(r) for r in _wide(frames).orderBy("row_no").collect()]
    assert got == WIDE
    assert dict(_wide(frames).dtypes)["row_no"] == "bigint"


def test_summaries_and_report(frames):
    wide = _wide(frames)
    by_sex = agg.mean_age_by_sex(wide)
    assert sorted(by_sex.collect(), key=lambda r: str(r.tp_sexo)) == sorted(
        [("F", 28.0), ("M", 25.0), (None, 22.0)], key=lambda r: str(r[0])
    )
    by_state = agg.state_summary_frame(wide).orderBy(F.col("mean_age").desc_nulls_last(), "co_uf_curso")
    assert [tuple(r) for r in by_state.collect()] == [(35, 30.0, 60.0, 3), (33, 22.0, 50.0, 2), (53, 22.0, None, 1)]
    whole = wide.agg(F.avg("nt_ger").alias("m"), F.count(F.lit(1)).alias("n")).first()
    assert (whole.m, whole.n) == (57.5, 6)
    pairs = pair_sums(wide)
    assert sorted(map(tuple, sex_summary_frame(pairs).collect()), key=repr) == sorted(map(tuple, by_sex.collect()), key=repr)
    from_pairs = state_summary_from_pairs(pairs).orderBy(F.col("mean_age").desc_nulls_last(), "co_uf_curso")
    assert [tuple(r) for r in from_pairs.collect()] == [(35, 30.0, 60.0, 3), (33, 22.0, 50.0, 2), (53, 22.0, None, 1)]
    report = final_report_frame(pairs, state_summary_from_pairs(pairs), sex_summary_frame(pairs))
    assert sorted(tuple(r) for r in report.collect()) == sorted(
        [
            (33, "F", 1, 22.0, 50.0, 2, 28.0),
            (33, "M", 1, 22.0, 50.0, 2, 25.0),
            (35, "F", 2, 30.0, 60.0, 3, 28.0),
            (35, "M", 1, 30.0, 60.0, 3, 25.0),
            (53, None, 1, 22.0, None, 1, 22.0),
        ],
        key=str,
    )


def test_missing_first_line_shifts_pairs_and_strict_check_names_course(frames):
    frames[1] = frames[1].where(F.col("line_no") != 2)
    got = [tuple(r) for r in _wide(frames).orderBy("row_no").collect()]
    assert len(got) == 5 and got[1][1] == 10 and got[1][3] == 59.0
    with pytest.raises(FragmentCountMismatch, match="course 10"):
        check_counts(frames)
    with pytest.raises(FragmentCountMismatch, match="course 10"):
        positional_zip(frames, strict=True)


def test_null_course_takes_first_position(spark):
    fr = [
        _frag(spark, COURSE + [(2017, None, 11)], "co_uf_curso", "int"),
        _frag(spark, SCORES + [(2017, None, "1")], "nt_ger", "string"),
        _frag(spark, PROFILE + [(2017, None, "F")], "tp_sexo", "string"),
        _frag(spark, AGE + [(2017, None, 30)], "nu_idade", "int"),
    ]
    check_counts(fr)
    first = _wide(fr).orderBy("row_no").first()
    assert first.row_no == 1 and first.co_curso is None and first.co_uf_curso == 11 and first.nu_idade == 30


def test_empty_fragment_gives_no_rows(spark, frames):
    frames[3] = frames[3].limit(0)
    assert _wide(frames).count() == 0


def test_count_for_listed_codes(frames):
    got = agg.count_by_state(_wide(frames), codes=[33, 99]).collect()
    assert [tuple(r) for r in got] == [(33, 2)]


def test_split_size_and_partitions_do_not_change_the_wide_table(spark, frames):
    base = sorted(_wide(frames).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(_wide([f.repartition(4) for f in frames]).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again


def test_reregistering_an_overwritten_folder(spark, frames, tmp_path):
    path = str(tmp_path / "wide")
    wide = _wide(frames)
    parquet_overwrite(wide, path)
    catalog_register(spark, "golden_wide", path)
    parquet_overwrite(wide.where(F.col("row_no") <= 2).withColumn("extra", F.lit("x")), path)
    catalog_register(spark, "golden_wide", path)
    got = read_registered(spark, "golden_wide")
    assert got.count() == 2 and "extra" in got.columns


def test_state_summary_job_keeps_listed_codes_in_order(spark, frames, tmp_path):
    from examlake.plans.jobs import state_summary_job

    pairs = pair_sums(_wide(frames))
    got = state_summary_job(pairs, str(tmp_path / "all"))
    assert [r.co_uf_curso for r in got.collect()] == [35, 33, 53]
    picked = state_summary_job(pairs, str(tmp_path / "picked"), codes=[33, 99])
    assert [tuple(r) for r in picked.collect()] == [(33, 22.0, 50.0, 2)]
