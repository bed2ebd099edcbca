from pyspark.sql import functions as F

from examlake.functions import age_band, canonical_code, int_text, param_number, score_number


def test_score_texts(spark):
    # Made-up score texts covering the formats and junk seen in landing files.
    rows = [
        ("45,3", 45.3), ("45.3", 45.3), (" 45,3 ", 45.3), ("45", 45.0), ("100", 100.0), ("0,0", 0.0),
        ("-", None), ("NA", None), ("*", None), ("...", None), ("45,,2", None), ("nan", None),
        (",5", None), ("5,", None), ("-4,5", None), ("4 5", None), ("", None), (None, None), ("\t45", None),
    ]
    df = spark.createDataFrame(rows, "t string, want double")
    got = df.select("want", score_number("t").alias("got")).collect()
    for r in got:
        assert r.got == r.want


def test_param_and_int_texts(spark):
    df = spark.createDataFrame(
        [("-0,12345", " 007 ", -0.12345, 7), ("2.5", "12a", 2.5, None), ("x", None, None, None), (" 3 ", "99999999999", 3.0, None)],
        "p string, i string, wp double, wi int",
    )
    for r in df.select("wp", "wi", param_number("p").alias("gp"), int_text("i").alias("gi")).collect():
        assert r.gp == r.wp and r.gi == r.wi


def test_age_band_and_canonical(spark):
    df = spark.createDataFrame([(0, "f"), (24, "F "), (25, " M"), (29, "m"), (30, None), (39, "M"), (40, "F"), (None, "x")], "a int, s string")
    got = df.select(age_band("a").alias("b"), canonical_code("s").alias("c")).collect()
    assert [r.b for r in got] == ["<25", "<25", "25-29", "25-29", "30-39", "30-39", "40+", None]
    assert [r.c for r in got] == ["F", "F", "M", "M", None, "M", "F", "X"]
    assert df.select(F.count(age_band("a"))).first()[0] == 7


def test_line_breaks_are_junk(spark):
    rows = spark.createDataFrame([("45\n",), ("45,3\r\n",), ("45,3",)], "s string")
    assert [r[0] for r in rows.select(score_number("s")).collect()] == [None, None, 45.3]
