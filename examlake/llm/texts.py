"""Text columns in Arrow batches: ranges of bounded size, and word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes worked on at once.
CHUNK_BYTES = 8 << 20


def slices(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding up to ``most`` bytes of text each (a longer text stands alone)."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    at, held = 0, 0
    for i, n in enumerate(sizes):
        if held and held + n > most:
            yield at, i
            at, held = i, 0
        held += int(n)
    if at < len(sizes):
        yield at, len(sizes)


def words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """The texts cut before white space that follows a visible character, and each text's end among the parts.

    The parts add up to the texts, none of which may be null. Most tokenizers put no token across such a place.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2] or pa.py_buffer(b"")
    body = np.frombuffer(data, np.uint8)[: offsets[-1]]
    cut = np.zeros(len(body) + 1, bool)
    blank = (body == 0x20) | (body >= 0x09) & (body <= 0x0D)
    cut[1:-1] = blank[1:] & (body[:-1] > 0x20)
    # Other white space has two bytes and begins with C2, or three with 80, 81 or 9A in the middle.
    after = np.flatnonzero(cut[2:-1] & (body[1:-1] >= 0x80)) + 2
    cut[after[np.isin(body[after - 2], (0xC2, 0x80, 0x81, 0x9A))]] = False
    cut[: offsets[0]] = False
    cut[offsets] = True
    ends = np.flatnonzero(cut).astype(np.int32)
    parts = pa.Array.from_buffers(pa.string(), len(ends) - 1, [None, pa.py_buffer(ends), data])
    return parts, np.searchsorted(ends, offsets[1:])


def gathered(values: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a ragged array (row i: values[ends[i]:ends[i + 1]]) in the given order, and their ends."""
    first = ends[rows]
    sizes = ends[rows + 1] - first
    out = np.zeros(len(rows) + 1, np.int64)
    np.cumsum(sizes, out=out[1:])
    at = np.repeat(first - out[:-1], sizes)
    at += np.arange(len(at))
    return values[at], out


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def shingles(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of ``width`` words of every text, as sorted 32-bit hashes.

    Words are separated by white space and compared in lower case; a text with fewer words
    has one run of them all, one without words has none. Returns the hashes of all texts in
    order, each one's number of occurrences in its text, and where each text's hashes begin
    (one more entry than texts).
    """
    split = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    offsets = split.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    words = split.flatten().dictionary_encode()
    known = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    hashes = known[words.indices.to_numpy()] if len(words) else np.empty(0, np.uint64)
    # utf8_split_whitespace gives a text without words one empty word, and keeps empty ends
    full = hashes != pd.util.hash_array(np.array([""], object), categorize=False)[0]
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))[full]
    hashes = hashes[full]
    ends = np.searchsorted(row, np.arange(len(texts) + 1))
    left = ends[1:][row] - np.arange(len(row))
    runs = np.zeros(len(row), np.uint64)
    for i in range(width):
        part = np.zeros(len(row), np.uint64)
        part[: max(len(row) - i, 0)] = hashes[i:]
        part[left <= i] = 0
        runs = mixed(runs + part)
    begins = (left >= width) | (np.arange(len(row)) == ends[:-1][row])
    keys = (row[begins].astype(np.uint64) << np.uint64(32)) | (runs[begins] >> np.uint64(32))
    keys, counts = np.unique(keys, return_counts=True)
    starts = np.searchsorted(keys, np.arange(len(texts) + 1).astype(np.uint64) << np.uint64(32))
    return keys.astype(np.uint32), counts, starts
