"""Divergences of sources against a count in plain Python, with exact integers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from examlake.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(docs: list[tuple]) -> set[tuple]:
    """Of (lang, source, text): lang, source, part, item, value, rank."""
    docs = [tuple(x or "" for x in d) for d in docs]
    counts, spread = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = TERM.findall(text.translate(LOWER))
        counts[lang, source].update(terms)
        spread[lang].update(set(terms))
    out = set()
    for lang in {d[0] for d in docs}:
        kept = [t for t, n in spread[lang].items() if n >= 10]
        sources = [s for (k, s) in counts if k == lang]

        def shares(found: Counter) -> dict:
            total = sum(found[t] for t in kept)
            return {t: 1 + 10**9 * (found[t] + 2) // (total + 2 * len(kept)) for t in kept}

        f = lambda p, q: (p - q) ** 2 // (p + q)
        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pair = [(sum(f(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            term = [(f(p[s][t], q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pair, None), ("term", term, 10)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, v, i) for i, (v, item) in enumerate(found[:most], 1)}
    return out


def test_divergences_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SHARD_TERMS", 7)
    monkeypatch.setattr(divergence, "CELLS", 20)
    random = np.random.default_rng(2)
    words = ["Wort", "wort", "ÉTÉ", "été", "naïve", "a", "b2b", "日本", "don't", "x_y", "K", "K", "tail", "\U0001f600"] + [f"w{c}" for c in "abcdefghijk"]
    docs = [(
        [None, "", "de", "fr"][random.integers(4)], [None, "", "s1", "s2", "s3", "é"][random.integers(6)],
        " ".join(random.choice(words, random.integers(0, 30), p=None))) for _ in range(400)]
    docs += [("one", "alone", "word"), ("none", "a", None), ("none", "b", ""), ("none", "c", "...")]
    docs += [("de", "long", "wort, " * 50_000), ("de", "s1", docs[0][2])] * 2
    df = spark.createDataFrame(docs, "lang string, source string, text string").repartition(6).selectExpr("*", "1 as term", "2 as n")
    got = divergence.divergences(df)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(docs)


def test_an_empty_table_has_no_divergences(spark):
    assert divergence.divergences(spark.createDataFrame([], "lang string, source string, text string")).isEmpty()


def test_shares_stay_exact_for_very_large_counts(spark):
    n, total, terms = 40_000_000_000, 90_000_000_007, 12
    row = spark.sql(f"select bigint({n}) n, bigint({total}) total, bigint({terms}) terms")
    got = row.select(divergence.share(*[row[c] for c in ("n", "total", "terms")])).first()[0]
    assert got == 1 + 10**9 * (n + 2) // (total + 2 * terms)
