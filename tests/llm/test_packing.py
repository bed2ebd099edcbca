from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from examlake.llm.packing import binary_lengths, pack_by_powers, packed_documents, word_encoder, word_tokenizer_file

# Texts made up for these tests.
ODD = ["", None, " ", "A", "it's  the\nEND!!", "ΣΑΣ Σ", "été İx", "a\x1cb \x1f", "x" * 5000, "naïve 12 ½ 日本語 😀",
       "<|endoftext|> a", "x<|startoftext|>Y <|endoftext|", "\ufdd0 \ufdd1a\ufdd3", "\x1c\xa0b\u3000c \x85 d"]


@functools.cache
def tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def plain(path: str, text: str | None) -> list[int]:
    return tokenizer(path).encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_tokenizers_own():
    path = word_tokenizer_file()
    ids, ends = word_encoder(path).encode(pa.array(ODD, pa.string()))
    for text, part in zip(ODD, np.split(ids, ends[:-1])):
        assert part.tolist() == plain(path, text), text


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=4))
@example([":\U0003d000"])
def test_ids_of_any_text(texts):
    path = word_tokenizer_file()
    texts = [t.encode("utf-8", "ignore").decode() for t in texts]
    ids, ends = word_encoder(path).encode(pa.array(texts, pa.string()))
    for text, part in zip(texts, np.split(ids, ends[:-1])):
        assert part.tolist() == plain(path, text)


def test_binary_lengths():
    lengths, counts = binary_lengths(np.array([1, 13, 21]), 8)
    assert lengths.tolist() == [1, 8, 4, 1, 8, 8, 4, 1] and counts.tolist() == [1, 3, 4]


def test_pieces_cover_every_document(spark):
    rows = [(i % 7, t, "clash") for i, t in enumerate(ODD * 2)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string").repartition(3)
    path = word_tokenizer_file()
    pieces = pack_by_powers(docs, path, longest=64).toPandas()
    assert pieces["sequence_id"].is_unique
    assert all(n & (n - 1) == 0 and n <= 64 for n in pieces["length"])
    pieces = pieces.sort_values("sequence_id")
    got, held = [], []
    for p in pieces.itertuples():
        assert p.start == len(held)
        held += np.frombuffer(p.ids, "<u4").tolist()
        if len(held) == p.doc_tokens:
            got.append(held)
            held = []
    assert not held
    assert sorted(got) == sorted(plain(path, t) + [2] for _, t, _ in rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_by_powers(docs, word_tokenizer_file()).count() == 0


def test_packed_documents_covers_the_table(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    pieces = packed_documents(spark, sf0001)
    total = pieces.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).toPandas()
    assert len(total) == docs.count() and (total["sum(length)"] == total["max(doc_tokens)"]).all()
