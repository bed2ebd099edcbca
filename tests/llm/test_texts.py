from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from examlake.llm import near_texts
from examlake.llm.near_texts import near_duplicates, without_near_duplicates
from examlake.llm.pieces import decoder, encoder, piece_model_file
from examlake.llm.quality import judged, trusted_ids
from examlake.llm.spans import BOUNDARY, drop_repeated_spans
from examlake.llm.texts import shingles


def prose(seed: int, words: int = 120) -> str:
    """Made-up sentences."""
    r = random.Random(seed)
    out = ["".join(r.choice("aeioulmnrst") for _ in range(r.randint(2, 9))) for _ in range(words)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(out))


def test_shingles():
    values, counts, starts = shingles(pa.array(["a b c d e f", "A B  c d e", "", None, "x", "y y y y y y y"]))
    assert starts.tolist() == [0, 2, 3, 3, 3, 4, 5]
    assert values[2] in values[:2] and counts.tolist() == [1, 1, 1, 1, 3]


@pytest.mark.parametrize("n", range(7))
def test_few_words_in_all(spark, n):
    assert shingles(pa.array([" ".join("abcdefg"[:n]), None]))[2][-1] == (n > 0) + max(n - 5, 0)
    docs = spark.createDataFrame([(1, " ".join("abcdefg"[:n]))], "doc_id long, text string")
    assert near_duplicates(docs).collect() == [(1, 1, True)]


def test_near_duplicates_against_all_pairs(spark):
    r = random.Random(5)
    texts = []
    for seed in range(60):
        words = prose(seed, r.randint(20, 200)).split()
        for _ in range(4):
            changed = list(words)
            for i in r.sample(range(len(words)), r.randint(0, len(words) // 12)):
                changed[i] = f"new{r.random()}"
            texts.append(" ".join(changed))
    runs = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.lower().split() for t in texts)]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()}
    pairs = {(i, j): len(a & b) / len(a | b) for i, a in enumerate(runs) for j, b in enumerate(runs[:i])}
    alike = [p for p, x in pairs.items() if x >= 0.8]
    assert sum(got[i] == got[j] for i, j in alike) >= 0.97 * len(alike) > 25
    assert not [p for p, x in pairs.items() if x < 0.3 and got[p[0]] == got[p[1]]]


def test_frequent_shingles_are_counted_exactly(spark, monkeypatch):
    monkeypatch.setattr(near_texts, "RARE", 10)
    monkeypatch.setattr(near_texts, "CELLS", 64)  # shared by many shingles
    texts = [f"a b c d e {i} {i + 1} {i + 2}" for i in range(50)] + ["a b c d e x y z"] * 4 + ["a b c d"] * 7
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    values, n = near_texts.frequent_shingles(df, len(texts))
    assert sorted(n.tolist()) == [7, 54] and values.tolist() == sorted(values.tolist())
    assert values[n.argmax()] in shingles(pa.array(["a b c d e"]))[0]


def test_near_duplicates(spark):
    near = prose(1).split()
    near[60] = "changed"
    rows = [(5, prose(1), "a"), (3, " ".join(near), "b"), (9, prose(1), "c"), (1, prose(2), "d"), (2, None, "e"),
            (4, None, "f"), (6, "", "g"), (7, "", "h"), (8, "one", "i"), (None, prose(3), "j"), (10, prose(4), "k"), (10, prose(4), "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string").repartition(3)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(docs).collect()}
    assert got == {5: 3, 3: 3, 9: 3, 1: 1, 2: 2, 4: 4, 6: 6, 7: 6, 8: 8, None: None, 10: 10}
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["node"] for r in left.collect()) == ["b", "d", "e", "f", "g", "i", "j", "k"]


def test_repeated_spans(spark):
    passage = prose(7, 63)
    rows = [(1, prose(1) + " " + passage + " " + prose(2)), (2, prose(3) + " " + passage + " " + prose(4)), (3, prose(5)),
            (4, passage), (5, None), (6, ""), (7, prose(5, 30) + "\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    got = {r["doc_id"]: r["text"] for r in drop_repeated_spans(docs).collect()}
    texts = dict(rows)
    assert {i: got[i] for i in (1, 3, 5, 6, 7)} == {i: texts[i] for i in (1, 3, 5, 6, 7)}
    # The first sentence of the passage belongs to an unfinished one before it, so it is no repeat.
    first = passage[: passage.index(".") + 1]
    assert got[4] == first and got[2] == f"{prose(3)} {first} {prose(4)}"


@pytest.mark.parametrize("clauses", [(55,), (18, 19, 18), (30, 3, 3), (2,) * 28])
def test_repeated_passages_of_any_clauses(spark, clauses):
    words = iter(prose(8, 60).replace(".", "").split())
    passage = " ".join(" ".join(next(words) for _ in range(n)) + "," for n in clauses)
    rows = [(1, f"{prose(1)}. {passage} {prose(2)}."), (2, f"{prose(3)}. {passage} {prose(4)}."), (3, passage)]
    got = {r["doc_id"]: r["text"] for r in drop_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: f"{prose(3)}. {prose(4)}.", 3: ""}


def kept_texts(rows: list[tuple], least: int = 30) -> dict[int, str]:
    """The rule in plain Python: sentences in a run of ``least`` words that an earlier place holds go."""
    places, runs_of = {}, {}
    for i, text in sorted(set(rows)):
        parts = re.split(BOUNDARY, text)
        full = [k for k, s in enumerate(parts) if s.split()]
        found = set()
        for a in range(len(full)):
            for b in range(a, len(full)):
                words = [len(parts[k].split()) for k in full[a : b + 1]]
                if sum(words) >= least and (sum(words[1:]) < least or sum(words[:-1]) < least):
                    found.add((full[a], full[b], tuple(" ".join(parts[k].split()).lower() for k in full[a : b + 1])))
        for a, b, run in sorted(found):
            places.setdefault(run, (i, a))
        runs_of[i] = parts, found
    out = {}
    for i, (parts, found) in runs_of.items():
        gone = {k for a, b, run in found if places[run] != (i, a) for k in range(a, b + 1)}
        out[i] = "".join(s for k, s in enumerate(parts) if k not in gone).lstrip() if gone else "".join(parts)
    return out


def test_repeated_spans_match_plain_python(spark):
    r = random.Random(9)
    passages = [prose(100 + i, r.randint(25, 60)) + "." for i in range(12)]
    rows = [(i, " ".join(r.choice([prose(i * 31 + k, r.randint(5, 40)) + ".", r.choice(passages), "One two, three.\n"]) for k in range(8)))
            for i in range(80)]
    rows += [(200, " ".join(passages[:2] * 3)), (201, rows[3][1]), (202, ""), (203, "short")] + [rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).selectExpr("*", "doc_id as key", "'x' as row", "1 as _key", "0 as gone")
    got = drop_repeated_spans(docs)
    assert got.columns == [*docs.columns, "dropped_sentences"]
    found = got.collect()
    assert {r["doc_id"]: r["text"] for r in found} == kept_texts(rows) and len(found) == len(rows)
    assert all(r["key"] == r["doc_id"] and r["_key"] == 1 for r in found)
    assert drop_repeated_spans(docs.limit(0)).isEmpty()


def test_quality(spark):
    good = [(i, prose(i), "en") for i in range(200)]
    poor = [(300 + i, " | ".join(prose(i, 40).upper().split()), "en") for i in range(5)]
    odd = [(400, None, "en"), (401, "", "en"), (402, prose(1), "xx"), (403, prose(2), None)]
    docs = spark.createDataFrame(good + poor + odd, "doc_id long, text string, lang string").repartition(3)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 200, 2)] + [(300, 0, 0), (1, 1, 1)], "doc_id long, quality int, toxic int")
    found = judged(docs, trusted_ids(labels)).where("not kept").join(
        docs.selectExpr("doc_id", "xxhash64(doc_id, text) as key"), "key")
    out = {r["doc_id"] for r in found.collect()}
    assert out >= {i for i, *_ in poor} and len(out) <= 15


def test_no_texts_have_no_pieces(spark):
    assert spark.createDataFrame([], "text string").select(encoder(piece_model_file())("text")).isEmpty()


# Texts made up for this test.
@pytest.mark.parametrize("long", [1, 400])
def test_pieces_equal_the_model_and_decode(spark, long):
    from sentencepiece import SentencePieceProcessor

    path = piece_model_file()
    texts = ["", None, " ", "  a  b ", "日本語 😀 x\n\ty", "theend" * long, "x " * long, "aaaa" * long, "\ufdd0 a\ufdd0\ufdd1 b", prose(3)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    got = docs.withColumn("ids", encoder(path)("text")).withColumn("back", decoder(path)("ids")).collect()
    model = SentencePieceProcessor(model_file=path)
    for r in got:
        assert r["ids"] == model.encode(r["text"] or "") and r["back"] == (r["text"] or "")
