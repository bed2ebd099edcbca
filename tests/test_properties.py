"""Property tests: generated inputs against plain-Python statements of the rules."""

import re

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from examlake.functions import score_number
from examlake.operators.positions import global_row_number, rank_in_group

SCORE = re.compile(r"[0-9]+([.,][0-9]+)?")

# Generated score texts: digits, separators, spaces and a few junk characters.
texts = st.lists(st.one_of(st.none(), st.text(alphabet="0123456789,. -aN*", max_size=8)), min_size=1, max_size=40)


def _parse(t):
    if t is None:
        return None
    s = t.strip(" ")
    return float(s.replace(",", ".")) if SCORE.fullmatch(s) else None


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_score_parsing_follows_the_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = {r.i: r.s for r in df.select("i", score_number("t").alias("s")).collect()}
    for i, v in enumerate(values):
        want = _parse(v)
        assert (got[i] is None and want is None) or abs(got[i] - want) < 1e-9


rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.integers(0, 10_000)), min_size=1, max_size=60, unique_by=lambda r: r[1])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, block_rows=st.integers(1, 30))
def test_positions_match_a_sort(spark, data, block_rows):
    df = spark.createDataFrame([(k, t) for k, t in data], "k int, t long")
    pdf = pd.DataFrame(data, columns=["k", "t"]).astype({"k": "float64"})
    pdf["null"] = pdf.k.isna()
    pdf = pdf.sort_values(["null", "k", "t"], ascending=[False, True, True])
    want_no = dict(zip(pdf.t, range(1, len(pdf) + 1)))
    want_rank = dict(zip(pdf.t, pdf.groupby(pdf.k.fillna(-1)).cumcount() + 1))
    got = {r.t: r.row_no for r in global_row_number(df, "k", "t", "row_no", block_rows).collect()}
    ranks = {r.t: r.rk for r in rank_in_group(df, "k", "t", "rk", block_rows).collect()}
    assert got == want_no and ranks == want_rank
