"""Comparison of query results with SQL statements run by DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("frag_course", "frag_scores", "frag_profile", "frag_age", "exam_items")


def connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _cell(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float)):
        return (1, float(v))
    return (2, str(v))


def rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_cell(None if (not isinstance(x, str) and pd.isna(x)) else x) for x in rec))
    return out


def assert_same(got: pd.DataFrame, want: pd.DataFrame, ordered: bool = False, rel: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns)
    g, w = rows(got), rows(want)
    if not ordered:
        g, w = sorted(g), sorted(w)
    assert len(g) == len(w)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if x[0] == 1 and y[0] == 1:
                assert abs(x[1] - y[1]) <= rel * max(1.0, abs(y[1])), (a, b)
            else:
                assert x == y, (a, b)
