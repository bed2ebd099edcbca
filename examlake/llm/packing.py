"""Pack tokenised documents into training sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are the powers of two
that add up to n (the largest allowed one as often as needed, each smaller one at
most once). Every piece is a sequence of its own: no sequence crosses documents,
and sequences of one length form a bucket that batches without padding.
"""

from __future__ import annotations

import itertools
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from examlake.llm.texts import gathered, slices, words

#: Distinct words remembered by one Python worker.
MAX_WORDS = 1_000_000
ENCODERS: dict[str, WordEncoder] = {}


def word_tokenizer_file(folder: str | None = None) -> str:
    """The word-end BPE file in ``folder`` (default: the folder in TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Ids of many texts for a tokenizer that drops white space.

    Such a tokenizer treats every white-space separated word by itself, so each
    distinct word is tokenised once and the ids of whole texts are gathered. A special
    token's string inside a text becomes that token.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark gives each task one core
        import regex
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        with open(path, encoding="utf-8") as f:
            split = json.load(f)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._parts = regex.compile(split).findall
        self._whole = Tokenizer.from_file(path)
        self._special = regex.compile("|".join(regex.escape(t.content) for t in self._whole.get_added_tokens_decoder().values()) or "(?!)").search
        self._model = Tokenizer.from_file(path)
        self._model.encode_special_tokens = True
        self._own_split = self._model.pre_tokenizer.pre_tokenize_str
        self._model.normalizer = normalizers.Sequence([])
        self._model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        vocabulary = self._model.get_vocab()
        self._closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self._closes[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self._slots: dict[str, int] = {}
        self._ids = np.empty(0, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        special = [w for w in words if self._special(w)]
        if special:
            words = [w for w in words if not self._special(w)]
        parts, split = [], self._parts
        for word in words:
            if not word.isascii():
                word = unicodedata.normalize("NFC", word)
                if "Σ" in word:  # whose lower case depends on its neighbours in str.lower()
                    word = "".join(map(str.lower, word))
                if max(word) > "\uffff":  # the two libraries class some of these characters differently
                    word = word.lower()
                    parts.append([word[a:b] for _, (a, b) in self._own_split(word)])
                    continue
            parts.append(split(word.lower()))
        counts = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
        flat = pa.array(itertools.chain.from_iterable(parts), pa.string(), size=int(counts[-1]) if parts else 0).dictionary_encode()
        distinct = flat.dictionary.to_pylist()
        rows = [distinct[i : i + 1000] for i in range(0, len(distinct), 1000)]
        found = self._model.encode_batch_fast(rows, is_pretokenized=True, add_special_tokens=False)
        ids = np.concatenate([np.empty(0, np.uint32), *(np.asarray(e.ids, np.uint32) for e in found)])
        # Every part ends in the one token that closes it.
        stops = np.concatenate([[0], np.flatnonzero(self._closes[ids]) + 1])
        ids, ends = gathered(ids, stops, flat.indices.to_numpy())
        self._slots.update(zip(words, range(len(self._slots), len(self._slots) + len(words))))
        self._ends = np.concatenate([self._ends, ends[counts] + self._ends[-1]])
        self._ids = np.concatenate([self._ids, ids])
        for word in special:
            ids = self._whole.encode(word, add_special_tokens=False).ids
            self._slots[word] = len(self._slots)
            self._ids = np.concatenate([self._ids, np.array(ids, np.uint32)])
            self._ends = np.append(self._ends, len(self._ids))

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and each text's end among them."""
        parts, stops = words(pc.fill_null(texts, ""))
        parts = pc.ascii_ltrim(parts, characters=" \t\n\r\v\f").dictionary_encode()
        distinct = parts.dictionary.to_pylist()
        if len(self._slots) > MAX_WORDS:
            self._forget()
        if new := [w for w in distinct if w not in self._slots]:
            self._learn(new)
        slots = np.fromiter(map(self._slots.__getitem__, distinct), np.int64, len(distinct))
        ids, ends = gathered(self._ids, self._ends, slots[parts.indices.to_numpy()])
        return ids, ends[stops]


def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker: the words of earlier tasks stay known."""
    if path not in ENCODERS:
        ENCODERS[path] = WordEncoder(path)
    return ENCODERS[path]


def binary_lengths(sizes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece lengths of each size, longest first, and the number of pieces of each."""
    powers = 1 << np.arange(longest.bit_length() - 1, -1, -1)
    counts = (sizes[:, None] & powers) > 0
    counts = counts.astype(np.int64)
    counts[:, 0] = sizes // longest
    return np.repeat(np.tile(powers, len(sizes)), counts.ravel()), counts.sum(1)


def pack_by_powers(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
    end_id: int = 2, longest: int = 4096,
) -> DataFrame:
    """Sequences of at most ``longest`` tokens (a power of two), one row each.

    Columns: the document's id (as given, also null or repeated), ``start`` (its tokens
    before the piece), ``length`` (a power of two, the sequence's bucket), ``ids``
    (little-endian unsigned 32-bit tokens, the layout of a token file), ``doc_tokens``
    (with ``end_id``, which closes every document) and ``sequence_id`` (unique). A null
    text counts as an empty one, whose only token is ``end_id``. Other columns of ``docs``
    are ignored. One pass over the text and no shuffle; memory is bounded by a few MB
    of text or the longest document.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    fields = [
        StructField("doc", docs.schema[id_col].dataType), StructField("start", LongType()),
        StructField("length", LongType()), StructField("ids", BinaryType()), StructField("doc_tokens", LongType()),
    ]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                ids, ends = encoder.encode(batch.column(1).slice(a, b - a))
                ids = np.insert(ids, ends, end_id).astype("<u4")
                sizes = np.diff(ends, prepend=0) + 1
                lengths, counts = binary_lengths(sizes, longest)
                stops = np.cumsum(lengths)
                row = np.repeat(np.arange(b - a), counts)
                starts = stops - lengths - (np.cumsum(sizes) - sizes)[row]
                offsets = np.concatenate([[0], stops * 4])
                tokens = pa.Array.from_buffers(
                    pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids)]
                ).cast(pa.binary())
                owners = batch.column(0).slice(a, b - a).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [owners, pa.array(starts), pa.array(lengths), tokens, pa.array(sizes[row])],
                    ["doc", "start", "length", "ids", "doc_tokens"],
                )

    pieces = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).mapInArrow(cut, StructType(fields))
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumnRenamed("doc", id_col)


def write_buckets(pieces: DataFrame, folder: str) -> None:
    """Write the sequences with one folder per length, so a reader batches equal lengths."""
    pieces.write.partitionBy("length").parquet(folder)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with a digest of their tokens; each piece opens its own sequence."""
    pieces = pack_by_powers(spark.read.parquet(f"{root}/documents.parquet"), word_tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )
