"""Token files whose documents can be read one by one.

A file is a sequence of zstandard frames, one per document, each with a checksum of its
tokens, so decompressing the file as a whole gives the plain tokens. Two skippable frames
follow: the documents' ids as an Arrow stream, and the seek table of the public seekable
format of zstandard. A reader finds a document by them and decompresses no other.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from examlake.llm.staging import staged
from examlake.llm.texts import gathered, slices, words
from examlake.sources.workspace import fresh_folder

#: Words and tokens remembered by one Python worker.
MAX_WORDS, MAX_IDS = 1_000_000, 8_000_000
#: Compressed bytes read, and token bytes handed on, at once.
READ_BYTES = 8 << 20
# Constants of the seekable format: the first skippable frame's magic number is used for ids.
IDS_MAGIC, TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CHECKED = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
ENCODERS: dict[str, ByteEncoder] = {}


def byte_tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder`` (default: the folder in TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class ByteEncoder:
    """Ids of many texts for a byte-level tokenizer: every distinct word is tokenised once.

    Words keep the white space before them, and no token reaches over a word's end.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark gives each task one core
        from tokenizers import Tokenizer

        self._model = Tokenizer.from_file(path)
        vocabulary = self._model.get_vocab()  # one character stands for each byte
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._forget()

    def _forget(self) -> None:
        self._slots: dict[str, int] = {}
        self._ids, self._ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and each text's end among them; a null text has none."""
        parts, stops = words(pc.fill_null(texts, ""))
        parts = parts.dictionary_encode()
        distinct = parts.dictionary.to_pylist()
        if len(self._slots) > MAX_WORDS or len(self._ids) > MAX_IDS:
            self._forget()
        if new := [w for w in distinct if w not in self._slots]:
            # Rows of many words cost less than a call for each; the bytes behind the tokens tell where words end.
            rows = [new[i : i + 1000] for i in range(0, len(new), 1000)]
            found = self._model.encode_batch_fast(rows, is_pretokenized=True, add_special_tokens=False)
            ids = np.concatenate([np.asarray(e.ids, np.uint32) for e in found])
            sizes = np.cumsum(pc.binary_length(pa.array(new)).to_numpy(), dtype=np.int64)
            ends = np.searchsorted(np.cumsum(self._bytes[ids]), sizes) + 1
            self._slots.update(zip(new, range(len(self._slots), len(self._slots) + len(new))))
            self._ends = np.concatenate([self._ends, self._ends[-1] + ends])
            self._ids = np.concatenate([self._ids, ids])
        slots = np.fromiter(map(self._slots.__getitem__, distinct), np.int64, len(distinct))
        ids, ends = gathered(self._ids, self._ends, slots[parts.indices.to_numpy()])
        return ids, ends[stops]


def byte_encoder(path: str) -> ByteEncoder:
    """One encoder per Python worker: the words of earlier tasks stay known."""
    if path not in ENCODERS:
        ENCODERS[path] = ByteEncoder(path)
    return ENCODERS[path]


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path, a mounted disk or one that Arrow knows, and the file's name there."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "/", path)))


class FrameWriter:
    """Writes documents' tokens as frames; ``close`` adds their ids and the seek table."""

    def __init__(self, out: Any, id_type: pa.DataType):
        import zstandard

        self._out, self._type = out, id_type
        self._zip = zstandard.ZstdCompressor(level=3, write_checksum=True, write_content_size=True).compress
        self._entries: list[tuple[int, int, int]] = []
        self._ids: list[pa.Array] = []

    def write(self, ids: pa.Array, tokens: memoryview, ends: np.ndarray) -> None:
        """Documents with their ids; the tokens of the i-th end at byte ``ends[i]``."""
        begin = 0
        for end in ends.tolist():
            frame = self._zip(tokens[begin:end])
            # A frame ends in the checksum that the seek table repeats.
            self._entries.append((len(frame), end - begin, int.from_bytes(frame[-4:], "little")))
            self._out.write(frame)
            begin = end
        self._ids.append(ids)

    def close(self) -> int:
        """Returns the number of documents."""
        names = pa.BufferOutputStream()
        with pa.ipc.new_stream(names, pa.schema([("id", self._type)])) as stream:
            for ids in self._ids:
                stream.write_batch(pa.RecordBatch.from_arrays([ids], ["id"]))
        names = names.getvalue()
        self._out.write(struct.pack("<II", IDS_MAGIC, names.size))
        self._out.write(names)
        entries = np.array([*self._entries, (names.size + 8, 0, 0)], ENTRY)
        self._out.write(struct.pack("<II", TABLE_MAGIC, entries.nbytes + 9))
        self._out.write(entries.tobytes())
        self._out.write(struct.pack("<IBI", len(entries), CHECKED, SEEKABLE_MAGIC))
        return len(self._entries)


def read_index(file: pa.NativeFile) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Ids of a file's documents and its seek table, without the entry of the ids' own frame."""
    size = file.size()
    n, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != SEEKABLE_MAGIC or flags != CHECKED:
        raise ValueError("no token file: it does not end in a seek table with checksums")
    entries = np.frombuffer(file.read_at(n * ENTRY.itemsize, size - 9 - n * ENTRY.itemsize), ENTRY)
    names = int(entries["packed"][-1])
    begin = size - 9 - n * ENTRY.itemsize - 8 - names
    ids = pa.ipc.open_stream(file.read_at(names - 8, begin + 8)).read_all()["id"]
    return ids, entries[:-1]


def read_frames(file: pa.NativeFile, entries: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Tokens of the documents at ``rows`` (ascending); neighbours are read together, others skipped."""
    import zstandard

    unzip = zstandard.ZstdDecompressor().decompress
    stops = np.cumsum(entries["packed"].astype(np.int64))
    starts = stops - entries["packed"]
    at = 0
    while at < len(rows):
        near = np.flatnonzero((np.diff(rows[at:]) > 1) | (stops[rows[at + 1 :]] - starts[rows[at]] > READ_BYTES))
        some = rows[at : at + int(near[0]) + 1] if len(near) else rows[at:]
        block = file.read_at(int(stops[some[-1]] - starts[some[0]]), int(starts[some[0]]))
        out = []
        for row in some.tolist():
            frame = block[starts[row] - starts[some[0]] : stops[row] - starts[some[0]]]
            if int.from_bytes(frame[-4:], "little") != entries["checksum"][row]:
                raise ValueError(f"document {row} of the file does not match its seek table")
            out.append(unzip(frame))  # raises where the tokens do not match the checksum
        yield some, out
        at += len(some)


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0,
) -> DataFrame:
    """Tokenise all documents and write them in ascending order of their ids to new files in ``folder``.

    Every document ends in ``end_id``; a null text counts as an empty one. Null ids come first,
    rows with equal ids in the order of their texts' hashes; each row is a document. Other columns are
    ignored. Returns the files in order: part, file, documents, tokens, ``start`` (tokens in
    earlier files), and the first and last id. A task that runs again replaces its file by an equal one.
    """
    id_type = docs.schema[id_col].dataType

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder = TaskContext.get().partitionId(), byte_encoder(tokenizer)
        disk, name = located(f"{folder}/tokens-{part:06d}.zst")
        unfinished = f"{os.path.dirname(name)}/_{uuid.uuid4().hex}"
        batches = (b for b in batches if b.num_rows)
        if (batch := next(batches, None)) is None:
            return
        disk.create_dir(os.path.dirname(name))
        first, tokens = batch.column(0).slice(0, 1), 0
        with disk.open_output_stream(unfinished, compression=None) as out:
            writer = FrameWriter(out, batch.column(0).type)
            while batch is not None:
                for a, b in slices(batch.column(1)):
                    ids, ends = encoder.encode(batch.column(1).slice(a, b - a))
                    ids = np.insert(ids, ends, end_id).astype("<u4")
                    writer.write(batch.column(0).slice(a, b - a), memoryview(ids).cast("B"), 4 * (ends + 1 + np.arange(b - a)))
                    tokens += len(ids)
                last, batch = batch.column(0).slice(batch.num_rows - 1), next(batches, None)
            documents = writer.close()
        disk.move(unfinished, name)
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([os.path.basename(name)]), pa.array([documents]), pa.array([tokens]), first, last],
            ["part", "file", "documents", "tokens", "first", "last"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    files = staged(ordered.mapInArrow(store, StructType([
        StructField("part", IntegerType()), StructField("file", StringType()), StructField("documents", LongType()),
        StructField("tokens", LongType()), StructField("first", id_type), StructField("last", id_type)])), "token-files")
    # One row per file.
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return files.select("part", F.concat(F.lit(f"{folder}/"), "file").alias("file"), "documents", "tokens",
                        F.coalesce(before, F.lit(0)).alias("start"), "first", "last")


def read_token_files(files: DataFrame, wanted: Sequence[Any] | None = None) -> DataFrame:
    """Documents of the files that ``write_token_files`` returned: id, start, n_tokens, ids.

    ``start`` counts the tokens of all earlier documents, ``ids`` holds little-endian unsigned
    32-bit numbers. With ``wanted``, a list of ids, only files that may hold them are opened, and only their
    frames decompressed. Raises where a checksum does not match.
    """
    id_type = files.schema["first"].dataType
    if wanted is not None:
        wanted = sorted(set(wanted))
        chosen = F.array(*[F.lit(x).cast(id_type) for x in wanted]) if wanted else F.array().cast(f"array<{id_type.simpleString()}>")
        files = files.where(F.exists(chosen, lambda x: (x >= F.coalesce("first", x)) & (x <= F.col("last"))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
                disk, name = located(path)
                with disk.open_input_file(name) as file:
                    ids, entries = read_index(file)
                    sizes = entries["size"].astype(np.int64) // 4
                    starts = start + np.cumsum(sizes) - sizes
                    rows = np.arange(len(ids))
                    if wanted is not None:
                        rows = rows[pc.is_in(ids, pa.array(wanted, ids.type)).to_numpy()]
                    for some, tokens in read_frames(file, entries, rows):
                        held = np.cumsum([len(t) for t in tokens]) // READ_BYTES
                        for k in np.unique(held):
                            part = np.flatnonzero(held == k)
                            at = some[part]
                            yield pa.RecordBatch.from_arrays(
                                [ids.take(pa.array(at)).combine_chunks(), pa.array(starts[at]), pa.array(sizes[at]),
                                 pa.array([tokens[i] for i in part], pa.binary())], ["id", "start", "n_tokens", "ids"])

    spread = files.select("file", "start").repartition(max(files.count(), 1))
    return spread.mapInArrow(read, StructType([
        StructField("id", id_type), StructField("start", LongType()), StructField("n_tokens", LongType()),
        StructField("ids", BinaryType())]))


def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents written to token files and read back, with a digest of each one's tokens."""
    files = write_token_files(
        spark.read.parquet(f"{root}/documents.parquet"), byte_tokenizer_file(), fresh_folder(spark, "tokens"))
    return read_token_files(files).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
