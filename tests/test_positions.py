import pandas as pd
import pytest
from pyspark.sql import functions as F

from examlake.operators import positions
from examlake.operators.positions import (
    _in_blocks,
    global_row_number,
    key_counts,
    positional_zip,
    rank_in_group,
    zip_within_key,
)
from examlake.sources.tables import FRAGMENT_ORDER, read_fragment


def _expected_numbers(pdf: pd.DataFrame) -> pd.DataFrame:
    ordered = pdf.assign(_null=pdf.co_curso.isna()).sort_values(["_null", "co_curso", "line_no"], ascending=[False, True, True])
    ordered["row_no"] = range(1, len(ordered) + 1)
    ordered["rank"] = ordered.groupby(ordered.co_curso.fillna(-1)).cumcount() + 1
    return ordered[["line_no", "row_no", "rank"]]


@pytest.mark.parametrize("block_rows", [250_000, 500, 3])
def test_numbering_matches_brute_force(spark, odd, block_rows):
    df = read_fragment(spark, odd, "frag_course").select("line_no", "co_curso")
    expected = _expected_numbers(df.toPandas())
    got = global_row_number(df, "co_curso", "line_no", "row_no", block_rows).toPandas()
    ranks = rank_in_group(df, "co_curso", "line_no", "rank", block_rows).toPandas()
    merged = expected.merge(got, on="line_no", suffixes=("", "_got")).merge(ranks, on="line_no", suffixes=("", "_got"))
    assert len(merged) == len(expected) == len(got)
    assert (merged.row_no == merged.row_no_got).all()
    assert (merged["rank"] == merged.rank_got).all()
    assert sorted(got.row_no) == list(range(1, len(got) + 1))


def test_numbering_ignores_partitioning(spark, odd):
    df = read_fragment(spark, odd, "frag_age").select("line_no", "co_curso")
    base = global_row_number(df, "co_curso", "line_no", "row_no", 200).toPandas().sort_values("line_no")
    for n in (1, 7, 33):
        again = global_row_number(df.repartition(n), "co_curso", "line_no", "row_no", 200).toPandas().sort_values("line_no")
        assert base.row_no.tolist() == again.row_no.tolist()


def test_zip_restores_a_table_split_by_columns(spark, sf0001):
    course = read_fragment(spark, sf0001, "frag_course")
    a = course.select("line_no", "nu_ano", "co_curso", "co_ies", "co_uf_curso")
    b = course.select("line_no", "nu_ano", "co_curso", "co_grupo").repartition(5)
    zipped = positional_zip([a, b], block_rows=50)
    want = global_row_number(course, "co_curso", "line_no").select("row_no", "co_ies", "co_uf_curso", "co_grupo")
    assert sorted(zipped.select("row_no", "co_ies", "co_uf_curso", "co_grupo").collect()) == sorted(want.collect())


def test_zip_within_key_pairs_kth_rows_and_drops_extras(spark):
    # Made-up fragments: course 10 has one more line in the left fragment; null is one course.
    left = spark.createDataFrame([(1, 10, "a"), (5, 10, "b"), (7, 10, "c"), (2, None, "n"), (3, 20, "d")], "line_no long, co_curso int, x string")
    right = spark.createDataFrame([(9, 20, 1), (4, 10, 2), (8, 10, 3), (6, None, 4)], "line_no long, co_curso int, y int")
    got = sorted((r.x, r.y) for r in zip_within_key([left, right]).collect())
    assert got == [("a", 2), ("b", 3), ("d", 1), ("n", 4)]


def test_truncated_zip_shifts_later_pairs(spark, sf0001):
    frames = [read_fragment(spark, sf0001, n) for n in FRAGMENT_ORDER]
    first = frames[1].agg(F.min("line_no")).first()[0]
    frames[1] = frames[1].where(F.col("line_no") != first).withColumnRenamed("co_curso", "score_course")
    frames[1] = frames[1].withColumn("co_curso", F.col("score_course"))
    zipped = positional_zip(frames)
    n = frames[0].count()
    assert zipped.count() == n - 1
    assert zipped.where(F.col("co_curso").eqNullSafe(F.col("score_course"))).count() < n - 1


@pytest.mark.parametrize("block_rows", [1, 40])
def test_numbering_in_tiny_blocks(spark, odd, block_rows):
    df = read_fragment(spark, odd, "frag_scores").select("line_no", "co_curso")
    expected = _expected_numbers(df.toPandas())
    got = global_row_number(df, "co_curso", "line_no", "row_no", block_rows=block_rows).toPandas()
    merged = expected.merge(got, on="line_no", suffixes=("", "_got"))
    assert len(merged) == len(expected) == len(got)
    assert (merged.row_no == merged.row_no_got).all()


def test_hot_course_split_at_larger_scale(spark, data_dir):
    df = read_fragment(spark, f"{data_dir}/sf0.1", "frag_course").select("line_no", "co_curso")
    expected = _expected_numbers(df.toPandas())
    got = global_row_number(df, "co_curso", "line_no", "row_no", block_rows=5000).toPandas()
    merged = expected.merge(got, on="line_no", suffixes=("", "_got"))
    assert len(merged) == len(expected) and (merged.row_no == merged.row_no_got).all()


def test_numbered_zip_within_key_is_gap_free_on_disagreeing_fragments(spark, odd):
    frames = [read_fragment(spark, odd, n).select("line_no", "co_curso") for n in ("frag_course", "frag_age")]
    got = zip_within_key(frames, number_as="row_no", block_rows=400).toPandas()
    assert sorted(got.row_no) == list(range(1, len(got) + 1))
    expected = _expected_numbers(got[["line_no", "co_curso"]])
    merged = expected.merge(got, on="line_no", suffixes=("", "_got"))
    assert (merged.row_no == merged.row_no_got).all()


def test_a_key_holding_a_third_of_the_rows_is_numbered_in_blocks(spark):
    # Derived rows: key 7 holds a third of them; line numbers are unique with gaps.
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 400).cast("int").alias("k"),
        (F.col("id") * 3 + 1).alias("t"),
    )
    rows, _, _ = _in_blocks(df, "k", "t", key_counts([df], "k", "t").of(0), 1_000)
    hot_blocks = rows.where(F.col("k") == 7).groupBy("_pos_blk").count()
    assert hot_blocks.count() >= 10
    assert hot_blocks.agg(F.max("count")).first()[0] <= 2_000
    got = global_row_number(df, "k", "t", "row_no", 1_000).toPandas()
    ranks = rank_in_group(df, "k", "t", "rk", 1_000).toPandas()
    pdf = df.toPandas().sort_values(["k", "t"])
    want_no = dict(zip(pdf.t, range(1, len(pdf) + 1)))
    want_rk = dict(zip(pdf.t, pdf.groupby("k").cumcount() + 1))
    assert dict(zip(got.t, got.row_no)) == want_no
    assert dict(zip(ranks.t, ranks.rk)) == want_rk


def test_keys_over_the_whole_int_range(spark):
    rows = [(k, i) for k in (-2_000_000_000, -5, 0, 7, 2_000_000_000) for i in range(4)]
    df = spark.createDataFrame(rows, "k int, i long")
    got = global_row_number(df, "k", "i", block_rows=1).orderBy("row_no").collect()
    assert [(r["k"], r["i"], r["row_no"]) for r in got] == [(*r, n + 1) for n, r in enumerate(rows)]


def test_blocks_follow_where_the_lines_lie(spark):
    # One key with 20,000 adjacent lines, some far away and one at the end of the number range.
    near, far = spark.range(20_000), spark.range(1 << 40, (1 << 40) + 5_000)
    last = spark.range(1).select(F.lit((1 << 63) - 1).alias("id"))
    df = near.union(far).union(last).select(F.lit("x").alias("k"), F.col("id").alias("t"))
    rows, blocks, n = _in_blocks(df, "k", "t", key_counts([df], "k", "t").of(0), 1_000)
    assert rows.groupBy("_pos_blk").count().agg(F.max("count")).first()[0] <= 2_000
    assert n == blocks.count() <= 60
    got = [r.row_no for r in global_row_number(df, "k", "t", block_rows=1_000).orderBy("t").collect()]
    assert got == list(range(1, 25_002))


def test_numbering_an_empty_table(spark):
    df = spark.createDataFrame([], "k int, t long")
    assert global_row_number(df, "k", "t").count() == rank_in_group(df, "k", "t").count() == 0


def test_rows_of_small_keys_are_paired_by_one_shuffle(spark, capsys):
    frames = [spark.range(20).selectExpr("id as line_no", "id % 3 as co_curso", f"id as v{i}") for i in range(4)]
    zipped = zip_within_key(frames)
    zipped.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert zipped.columns == ["line_no", "co_curso", "v0", "v1", "v2", "v3"]
    assert zipped.where("v0 = v1 and v1 = v2 and v2 = v3 and v0 = line_no").count() == 20


def test_tasks_that_pair_rows_do_not_grow_with_the_tables(spark, monkeypatch):
    monkeypatch.setattr(positions, "TASK_ROWS", 500)
    frame = spark.range(4_000).selectExpr("id as line_no", "2017 as nu_ano", "int(id % 400) as co_curso")
    pairs = positions.zip_within_key([frame, frame.withColumn("x", F.col("line_no"))])
    sizes = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4_000 and max(sizes) <= 1_000
