"""SentencePiece encoding and decoding of text columns by streaming Viterbi.

For every position of a text the encoder keeps one backpointer: the piece that ends
there on the surviving path. Later pieces can begin only within the longest piece's
length, so once the paths of all those positions meet at one boundary, the ids before
it are final and leave the window.

For a merge-based (BPE) model a path survives if the model's own merges keep every two
neighbouring pieces of it apart. Exactly one path does for each position, and
it is the model's encoding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.texts import gathered, slices

SPACE = "▁"
MAX_WORDS = 1_000_000
#: Stands for the piece before the first one.
START = -1
CODERS: dict[str, PieceCoder] = {}


def piece_model_file(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder`` (default: the folder in TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceCoder:
    """Pieces and scores of a merge-based model with byte fallback and no normalisation."""

    def __init__(self, path: str):
        from ahocorasick import Automaton
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.names = {i: model.id_to_piece(i) for i in plain}
        self.scores = {piece: model.get_score(i) for i, piece in self.names.items()}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        byte_of = {i: bytes([b]) for b, i in self.bytes.items()}
        self.texts = pa.array([byte_of.get(i, b"" if model.is_control(i) else model.id_to_piece(i).encode()) for i in ids])
        self.longest = max(map(len, self.scores))
        self.finder = Automaton()
        for i, piece in self.names.items():
            self.finder.add_word(piece, (i, len(piece)))
        self.finder.make_automaton()
        self.unknown = re.compile("([^" + re.escape("".join(p for p in self.scores if len(p) == 1)) + "]+)")
        # Words can be encoded by themselves if no piece has a space after another character.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.scores)
        self._apart: dict[tuple[int, int], bool] = {}
        self._edges: dict[int, tuple[list, list] | None] = {}
        self._forget()

    def _forget(self) -> None:
        self._slots: dict[str, int] = {"": 0}
        self._known, self._ends = np.empty(0, np.int32), np.zeros(2, np.int64)

    def edges(self, piece: str) -> tuple[list, list] | None:
        """The first and the last part of a piece while its merges run, each with the scores of the
        merge that makes it and of the one that ends it; nothing if the merges give no such piece."""
        parts, never = list(piece), -np.inf
        first, last = [[parts[0], np.inf, never]], [[parts[-1], np.inf, never]]
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, never), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == never:
                return None
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
            for seen, now in ((first, parts[0]), (last, parts[-1])):
                if seen[-1][0] != now:
                    seen[-1][2] = score
                    seen.append([now, score, never])
        return first, last

    def apart(self, left: int, right: int) -> bool:
        """Whether merging leaves these two neighbours as they are; START as the left one is no piece."""
        for piece in (left, right):
            if piece != START and piece not in self._edges:
                self._edges[piece] = self.edges(self.names[piece])
        after = self._edges[right]
        known = after is not None
        if known and left != START:
            score = self.scores.get
            # A merge across the border comes before the one that would end either part.
            for a, made_a, ends_a in self._edges[left][1]:
                for b, made_b, ends_b in after[0]:
                    s = score(a + b)
                    if s is not None and ends_a < s <= made_a and ends_b <= s <= made_b:
                        known = False
        if len(self._apart) > MAX_WORDS:
            self._apart.clear()
        self._apart[left, right] = known
        return known

    def stream(self, text: str) -> Iterator[int]:
        """The ids of a text of known characters, each as soon as it is final."""
        last, sizes = {0: START}, {0: 0}
        done, end, longest, known = 0, 0, self.longest, self._apart
        for at, (piece, size) in self.finder.iter(text):
            if at < end:  # another piece already ends here
                continue
            before = last[at + 1 - size]
            fits = known.get((before, piece))
            if fits or fits is None and self.apart(before, piece):
                end += 1
                last[end], sizes[end] = piece, size
                if end - done >= 4 * longest:
                    # Every later piece begins at one of these positions.
                    open_ = set(range(end - longest + 1, end + 1))
                    while len(open_) > 1:
                        furthest = max(open_)
                        open_.remove(furthest)
                        open_.add(furthest - sizes[furthest])
                    meet = open_.pop()
                    yield from self._path(last, sizes, done, meet)
                    for i in range(done, meet):
                        del last[i], sizes[i]
                    done = meet
        yield from self._path(last, sizes, done, end)

    @staticmethod
    def _path(last: dict[int, int], sizes: dict[int, int], done: int, end: int) -> list[int]:
        final = []
        while end > done:
            final.append(last[end])
            end -= sizes[end]
        return final[::-1]

    def encode_text(self, text: str) -> list[int]:
        """Ids of a text whose spaces are already marked; characters that no piece holds become bytes."""
        out = []
        for i, part in enumerate(self.unknown.split(text)):
            out.extend(map(self.bytes.__getitem__, part.encode()) if i % 2 else self.stream(part))
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and where each text's ids begin; repeated words are encoded once."""
        texts = pc.fill_null(texts, "")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        # Marks where words are cut: the first noncharacter that no text holds.
        cut = next(c for c in map(chr, range(0xFDD0, 0x110000)) if not pc.any(pc.match_substring(texts, c)).as_py())
        if self.by_word:
            texts = pc.replace_substring_regex(texts, f"([^ {SPACE}])([ {SPACE}])", f"\\1{cut}\\2")
        split = pc.split_pattern(texts, cut)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self._slots) > MAX_WORDS:
            self._forget()
        new = [w for w in distinct if w not in self._slots]
        found = [self.encode_text(w.replace(" ", SPACE)) for w in new]
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found))) + self._ends[-1]
        self._slots.update(zip(new, range(len(self._slots), len(self._slots) + len(new))))
        self._known = np.concatenate([self._known, np.fromiter(chain.from_iterable(found), np.int32)])
        self._ends = np.concatenate([self._ends, ends])
        slots = np.fromiter(map(self._slots.__getitem__, distinct), np.int64, len(distinct))
        ids, ends = gathered(self._known, self._ends, slots[words.indices.to_numpy()])
        offsets = split.offsets.to_numpy()
        return ids, ends[offsets - offsets[0]]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of ids; broken byte sequences give replacement characters."""
        ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(ids), 0)).to_numpy()
        offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, self.texts.take(ids.flatten())), b"")
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([x.decode("utf-8", "replace") for x in joined.to_pylist()], pa.string())
        texts = pc.replace_substring_regex(pc.replace_substring(texts, SPACE, " "), r"\A ", "")
        return pc.if_else(ids.is_valid(), texts, None)


def coder(path: str) -> PieceCoder:
    """One coder per Python worker: the words of earlier tasks stay known."""
    if path not in CODERS:
        CODERS[path] = PieceCoder(path)
    return CODERS[path]


def encoder(model: str) -> Callable[[str | Column], Column]:
    """A column function: text -> array of ids. A null or empty text has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        parts = []
        for a, b in slices(texts):
            ids, starts = coder(model).encode(texts.slice(a, b - a))
            parts.append(pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode


def decoder(model: str) -> Callable[[str | Column], Column]:
    """A column function: array of ids -> text. Null gives null."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return coder(model).decode(ids)

    return decode


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ids of every document, and whether decoding them restores its text."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = piece_model_file()
    coded = docs.withColumn("ids", encoder(model)("text")).withColumn("decoded", decoder(model)("ids"))
    return coded.select("doc_id", "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))
