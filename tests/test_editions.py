"""Refreshing the wide table by changed courses. All students are made up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from examlake.plans.editions import course_fingerprints, read_courses, read_set_aside, refresh_courses_job

COURSES = {None: 3, 10: 4, 20: 2, 30: 5}


def fragments(spark, courses=COURSES, shift=0, ages=lambda course, k: 20 + k, short=-1):
    """Four small fragments; course ``short`` lacks a line of the last one."""
    rows = [(course, k) for course, n in courses.items() for k in range(n)]
    line = {r: shift + 7 * i for i, r in enumerate(rows)}
    course = [(line[r], 2017, r[0], 5, 35) for r in rows]
    scores = [(line[r], 2017, r[0], f"{r[1]},5") for r in rows]
    sex = [(line[r], None, r[0], "FM"[r[1] % 2]) for r in rows]
    age = [(line[r], None, r[0], ages(*r)) for r in rows if r != (short, 0)]
    head = "line_no long, nu_ano int, co_curso int"
    return [spark.createDataFrame(x, f"{head}, {c}") for x, c in (
        (course, "co_grupo int, co_uf_curso int"), (scores, "nt_ger string"), (sex, "tp_sexo string"), (age, "nu_idade int"))]


def held(df) -> dict:
    out = {}
    for r in df.orderBy("co_curso", "student_no").collect():
        out.setdefault((r["co_curso"], r["edition"]), []).append((r["student_no"], r["nt_ger"], r["nu_idade"]))
    return out


def course(n: int, age: int = 20) -> list[tuple]:
    return [(k + 1, k + 0.5, age + k) for k in range(n)]


def files(folder: str) -> dict[str, float]:
    return {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names}


def test_only_changed_courses_are_written(spark, tmp_path):
    table = str(tmp_path)
    first = refresh_courses_job(fragments(spark), 1, table)
    assert held(first) == {(None, 1): course(3), (10, 1): course(4), (20, 1): course(2), (30, 1): course(5)}
    before = files(f"{table}/rows/edition=1")

    # Other line numbers change nothing; course 10 is older, 20 gone, 40 new, 30 delivered without a line.
    new = fragments(spark, {None: 3, 10: 4, 30: 5, 40: 1}, 1000, lambda c, k: 20 + k + (c == 10), short=30)
    second = refresh_courses_job(new, 2, table, previous=1)
    want = {(None, 1): course(3), (10, 2): course(4, 21), (30, 1): course(5), (40, 2): course(1)}
    assert held(second) == want
    assert files(f"{table}/rows/edition=1") == before
    assert {r["co_curso"] for r in spark.read.parquet(f"{table}/rows/edition=2").collect()} == {10, 40}
    assert [tuple(r) for r in read_set_aside(spark, table, 2).collect()] == [(30, 5, 5, 5, 4)]

    # The earlier edition can still be read, and a refresh run twice gives the same.
    assert held(read_courses(spark, table, 1)) == held(first)
    assert held(refresh_courses_job(new, 2, table, previous=1)) == want
    # Nothing changes: nothing is written.
    assert held(refresh_courses_job(new, 3, table, previous=2)) == want
    assert spark.read.parquet(f"{table}/rows/edition=3").isEmpty()


def test_order_within_a_course_counts(spark, tmp_path):
    frames = fragments(spark, {10: 3})
    refresh_courses_job(frames, 1, str(tmp_path))
    frames[3] = frames[3].withColumn("line_no", -F.col("line_no"))
    got = refresh_courses_job(frames, 2, str(tmp_path), previous=1)
    assert held(got) == {(10, 2): [(1, 0.5, 22), (2, 1.5, 21), (3, 2.5, 20)]}


def test_fingerprints_rank_hashes_of_all_fragments_at_once(spark, capsys):
    course_fingerprints(fragments(spark)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Window [") == 1 and "tp_sexo" not in plan[plan.index("Window ["):plan.index("Exchange", plan.index("Window ["))]
