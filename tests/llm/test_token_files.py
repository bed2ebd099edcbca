"""Token files: ids equal the tokenizer's, and single documents are read without the others."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from examlake.llm import token_files
from examlake.llm.token_files import FrameWriter, byte_tokenizer_file, read_frames, read_index, read_token_files, write_token_files

BITS = ["a", "é", "语", " ", "  ", "\n", "\t", "\xa0", "　", "\x85", "\x1c", "'s", "12", "!", "<|endoftext|>", "\U0001f600", "Wort"]


def texts(n: int) -> list[str | None]:
    random = np.random.default_rng(4)
    return [None, "", " ", "x" * 40_000, "long text, " * 40_000] + ["".join(random.choice(BITS, random.integers(0, 14))) for _ in range(n)]


def tokens(text: str | None, model) -> np.ndarray:
    return np.array(model.encode(text or "", add_special_tokens=False).ids + [0], "<u4")


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(byte_tokenizer_file(tokenizer_dir))


@pytest.fixture(scope="module")
def stored(spark, tokenizer_dir, tmp_path_factory):
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts(600))]
    folder = str(tmp_path_factory.mktemp("tokens") / "new")
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7).selectExpr("*", "1 as id", "2 as start")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files for little data
    files = write_token_files(docs, byte_tokenizer_file(tokenizer_dir), folder)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return sorted(rows), files, folder


def test_documents_come_back_as_the_tokenizer_encodes_them(stored, model):
    rows, files, folder = stored
    got = sorted(read_token_files(files).collect())
    start = 0
    assert [r.id for r in got] == [i for i, _ in rows]
    for (_, text), r in zip(rows, got):
        want = tokens(text, model)
        assert (r.start, r.n_tokens, bytes(r.ids)) == (start, len(want), want.tobytes())
        start += len(want)
    assert files.count() > 1 and files.agg({"tokens": "sum"}).first()[0] == start
    assert sorted(os.listdir(folder))[-1].endswith(".zst") and not [f for f in os.listdir(folder) if f.startswith("_")]


def test_chosen_documents(stored):
    rows, files, _ = stored
    whole = {r.id: r for r in read_token_files(files).collect()}
    some = [rows[0][0], rows[300][0], rows[301][0], rows[-1][0], 5_000]
    assert {r.id: r for r in read_token_files(files, some).collect()} == {i: whole[i] for i in some[:-1]}
    assert read_token_files(files, []).isEmpty()


def test_null_and_repeated_ids_and_an_empty_table(spark, tokenizer_dir, tmp_path):
    path = byte_tokenizer_file(tokenizer_dir)
    docs = spark.createDataFrame([("b", "x"), (None, "a b"), ("b", "x"), ("b", "y"), (None, None)], "doc_id string, text string")
    got = read_token_files(write_token_files(docs, path, f"{tmp_path}/a")).collect()
    assert sorted(r.id or "" for r in got) == ["", "", "b", "b", "b"]
    starts = sorted((r.start, r.n_tokens, r.id) for r in got)
    assert [s for s, *_ in starts] == [0, *np.cumsum([n for _, n, _ in starts])[:-1]] and starts[0][2] is starts[1][2] is None
    assert read_token_files(write_token_files(docs.limit(0), path, f"{tmp_path}/b")).isEmpty()


def test_only_wanted_frames_are_read_and_damage_is_found(tmp_path):
    path = f"{tmp_path}/one.zst"
    parts = [bytes([i]) * 4 * (i + 1) for i in range(50)]
    with open(path, "wb") as out:
        writer = FrameWriter(out, pa.int64())
        writer.write(pa.array(range(50)), memoryview(b"".join(parts)), np.cumsum([len(p) for p in parts]))
        assert writer.close() == 50

    def read(rows):
        with pa.OSFile(path) as file:
            ids, entries = read_index(file)
            assert ids.to_pylist() == list(range(50))
            return [t for _, found in read_frames(file, entries, np.array(rows)) for t in found]

    assert read([3, 4, 5, 20, 49]) == [parts[i] for i in (3, 4, 5, 20, 49)]
    import zstandard

    with open(path, "rb") as file:  # any reader of the format gets the plain tokens
        assert zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read() == b"".join(parts)
    data = bytearray(open(path, "rb").read())
    data[8] ^= 255  # damaged on purpose, in the first document's frame
    open(path, "wb").write(data)
    assert read([1, 2]) == parts[1:3]
    with pytest.raises((ValueError, zstandard.ZstdError)):
        read([0])


def test_stored_documents(spark, sf0001, model):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    want, start = [], 0
    for r in sorted(docs):
        ids = tokens(r.text, model)
        want.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in token_files.stored_documents(spark, sf0001).collect()) == want
