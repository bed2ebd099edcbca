"""Near-duplicate texts by consistent weighted sampling over TF-IDF shingles.

Improved consistent weighted sampling draws the same element from two weighted sets
with a probability equal to their weighted Jaccard similarity. Bands of samples put
similar texts into common buckets; every pair that meets there and is not yet linked
through others is checked by its exact weighted Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.buckets import first_meeting, pairs, ragged, shared_buckets, whole_units
from examlake.llm.staging import connected, staged
from examlake.llm.texts import mixed, shingles, slices

BANDS, BAND_ROWS = 14, 4
SAMPLES = BANDS * BAND_ROWS
#: Shingles that more than one text in so many has are frequent and weigh less; all others weigh the same.
RARE = 500
#: A first count of texts by shingle, in this many cells, tells which shingles can be frequent.
CELLS = 1 << 20
#: Weights are powers of e in steps of 1/32.
STEPS = 32
DRAWS = 1 << 14


class Sampler:
    """Weighted samples of shingle sets, given the frequent shingles (sorted) and how many of all texts have each."""

    def __init__(self, frequent: np.ndarray, texts_with: np.ndarray, documents: int):
        rarity = np.log(documents / texts_with) / np.log(RARE)
        # A rare shingle weighs a quarter more than one found in all texts: a wider
        # range would hide the likeness of texts that have thousands of near copies.
        self.frequent = np.append(frequent, np.uint32(0xFFFFFFFF))
        self.idf = np.append(np.log1p(np.clip(rarity, 0, 1) / 4), np.log(1.25))
        random = np.random.default_rng(3)
        self.r, self.beta = random.gamma(2, 1, DRAWS), random.random(DRAWS)
        self.log_c = np.log(random.gamma(2, 1, DRAWS))
        self.seeds = random.integers(1, 1 << 62, SAMPLES).astype(np.uint64)
        self.levels = 0

    def weigh(self, values: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The weight of each shingle, (1 + ln occurrences) x idf, as a step number."""
        at = np.searchsorted(self.frequent, values)
        idf = np.where(self.frequent[at] == values, self.idf[at], self.idf[-1])
        return np.rint(STEPS * (np.log1p(np.log(counts)) + idf)).astype(np.uint8)

    def _reach(self, level: int) -> None:
        """For every weight and draw: the sampling order and the quantised weight."""
        log_w = np.arange(level + 1)[:, None] / STEPS
        t = np.floor(log_w / self.r + self.beta)
        order = (self.log_c - self.r * (t - self.beta + 1)).astype(np.float32).view(np.int32)
        order = (order ^ ((order >> 31) & 0x7FFFFFFF)).astype(np.int64) + (1 << 31)
        self.order = (order.astype(np.uint64) << np.uint64(32)).ravel()
        self.t = (t.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF)).ravel()
        self.levels = level + 1

    def samples(self, values: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """SAMPLES samples of every set; the sets begin at ``starts`` and are not empty."""
        if len(weights) and weights.max() >= self.levels:
            self._reach(int(weights.max()))
        out = np.empty((len(starts), SAMPLES), np.uint32)
        cuts = np.unique(np.searchsorted(starts, np.arange(0, len(values), 1 << 15)))
        for a, b in zip(cuts, [*cuts[1:], len(starts)]):
            end = starts[b] if b < len(starts) else len(values)
            if a == b:
                continue
            v = values[starts[a] : end].astype(np.uint64)
            row = weights[starts[a] : end].astype(np.int64) * DRAWS
            begin = starts[a:b] - starts[a]
            for k, seed in enumerate(self.seeds):
                x = mixed(v + seed)
                at = row + (x >> np.uint64(50)).astype(np.int64)
                x &= np.uint64(0xFFFFFFFF)
                x ^= self.t[at]
                x |= self.order[at]
                out[a:b, k] = np.minimum.reduceat(x, begin).astype(np.uint32)
        return out


def band_buckets(samples: np.ndarray) -> np.ndarray:
    """A bucket number for each band of samples."""
    out = np.empty((len(samples), BANDS), np.uint64)
    for band in range(BANDS):
        x = np.full(len(samples), band, np.uint64)
        for k in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
            x = mixed(x + samples[:, k])
        out[:, band] = x
    return out.view(np.int64)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sets (sorted values, weights)."""
    at = np.searchsorted(b[0], a[0])
    at[at == len(b[0])] = 0
    both = b[0][at] == a[0]
    common = np.minimum(a[1][both], b[1][at[both]]).sum()
    return common / (a[1].sum() + b[1].sum() - common)


def cell_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of texts fall in each cell; one column of texts. The result's size is fixed."""
    width = CELLS // 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for a, b in slices(batch.column(0)):
                total += np.bincount(shingles(batch.column(0).slice(a, b - a))[0] % CELLS, minlength=CELLS)
        if total.any():
            parts = [total[i : i + width].astype("<u4").tobytes() for i in range(0, CELLS, width)]
            yield pa.RecordBatch.from_arrays([pa.array(range(64), pa.int32()), pa.array(parts)], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), "<u4" if counts.as_buffer().size == 4 * width else "<i8")
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.int32()), pa.array([s.astype("<i8").tobytes() for s in sums.values()], pa.binary())],
            ["part", "counts"])

    parts = texts.mapInArrow(count, "part int, counts binary").repartition(64, "part").mapInArrow(add, "part int, counts binary")
    total = np.zeros((64, width), np.int64)
    for part, counts in parts.collect():  # 64 rows of a fixed size
        total[part] += np.frombuffer(counts, "<i8")
    return total.ravel()


def frequent_shingles(texts: DataFrame, documents: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that more than one in RARE of the ``documents`` texts has, sorted, and how many have each.

    There are at most RARE times as many as a text has on average, whatever the number of texts.
    """
    least = documents / RARE
    crowded = texts.sparkSession.sparkContext.broadcast(cell_counts(texts) > least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0)):
                values = shingles(batch.column(0).slice(a, b - a))[0]
                values, n = np.unique(values[crowded.value[values % CELLS]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.astype(np.int64)), pa.array(n)], ["value", "n"])

    found = texts.mapInArrow(count, "value bigint, n bigint").groupBy("value").agg(F.sum("n").alias("n")).where(F.col("n") > least)
    found = found.toArrow().sort_by("value")
    return found["value"].to_numpy().astype(np.uint32), found["n"].to_numpy()


def text_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8) -> DataFrame:
    """The near-duplicate class of every distinct text: (text_key, class_key, class_id).

    Texts are linked from a weighted Jaccard similarity of ``least`` over their runs of five
    words, and classes are what links connect. ``text_key`` is xxhash64 of the text,
    ``class_id`` the smallest document id of the class. Texts equal but for case or white
    space are alike; a text without words is alike only to equal ones. Null texts have no row.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    keyed = source.withColumn("node", F.xxhash64("text"))
    documents = source.count()
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(source.select("text"), documents))

    def sampled(sampler: Sampler, batch: pa.RecordBatch, a: int, b: int):
        values, counts, starts = shingles(batch.column("text").slice(a, b - a))
        full = np.diff(starts) > 0
        weights = sampler.weigh(values, counts)
        samples = sampler.samples(values, weights, starts[:-1][full])
        return a + np.flatnonzero(full), values, weights, starts, full, samples

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(*frequent.value, documents)
        for batch in batches:
            for a, b in slices(batch.column("text")):
                rows, *_, samples = sampled(sampler, batch, a, b)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").take(pa.array(rows)), pa.array(list(band_buckets(samples)), pa.list_(pa.int64()))],
                    ["node", "buckets"])

    def detailed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(*frequent.value, documents)
        for batch in batches:
            for a, b in slices(batch.column("text")):
                rows, values, weights, starts, full, samples = sampled(sampler, batch, a, b)
                spans = list(zip(starts[:-1][full], starts[1:][full]))
                yield pa.RecordBatch.from_arrays([
                    batch.column("node").take(pa.array(rows)),
                    pa.array([values[i:j].tobytes() for i, j in spans], pa.binary()),
                    pa.array([weights[i:j].tobytes() for i, j in spans], pa.binary()),
                    pa.array([s.tobytes() for s in samples], pa.binary()),
                ], ["node", "shingles", "weights", "samples"])

    table = staged(keyed.select("node", "text").mapInArrow(hashed, "node bigint, buckets array<bigint>").groupBy("node").agg(
        F.first("buckets").alias("buckets")), "text-buckets")
    units = staged(shared_buckets(table.select("node", F.explode(F.array_distinct("buckets")).alias("bucket"))), "text-units")
    nodes = keyed.groupBy("node").agg(F.min("id").alias("least"))
    met = units.select("node").distinct().join(nodes, "node")
    texts = keyed.join(met.withColumnRenamed("node", "key"), (F.col("node") == F.col("key")) & F.col("id").eqNullSafe(F.col("least")))
    details = texts.dropDuplicates(["node"]).select("node", "text").mapInArrow(
        detailed, "node bigint, shingles binary, weights binary, samples binary")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_units(batches, 2048):
            unit, node, bucket, side = (part[c].to_numpy() for c in ("unit", "node", "bucket", "side"))
            cross, buckets = part["cross"].to_numpy().astype(bool), ragged(part["buckets"], np.int64)
            samples = np.stack([np.frombuffer(x, np.uint32) for x in part["samples"].to_pylist()])
            sets = [
                (np.frombuffer(v, np.uint32), np.exp(np.frombuffer(w, np.uint8) / STEPS))
                for v, w in zip(part["shingles"].to_pylist(), part["weights"].to_pylist())
            ]
            head = np.arange(len(node))
            for a, b in pairs(unit, side, cross):
                apart = head[a] != head[b]
                a, b = a[apart], b[apart]
                # Five standard deviations of the estimate below the least similarity.
                likely = (samples[a] == samples[b]).mean(1) >= least - 5 * np.sqrt(least * (1 - least) / SAMPLES)
                a, b = a[likely], b[likely]
                new = first_meeting(buckets[a], buckets[b], bucket[a])
                for i, j in zip(a[new], b[new]):
                    if head[i] != head[j] and similarity(sets[i], sets[j]) >= least:
                        head[head == max(head[i], head[j])] = min(head[i], head[j])
            linked = head != np.arange(len(node))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[head[linked]])], ["a", "b"])

    work = units.join(table, "node").join(details, "node")
    links = work.select("unit", "node", "bucket", "side", "cross", "buckets", "shingles", "weights", "samples")
    links = links.repartition("unit").sortWithinPartitions("unit").mapInArrow(compared, "a bigint, b bigint")
    found = nodes.join(connected(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    classes = found.groupBy("component").agg(F.min("least").alias("class_id"))
    return found.join(classes, "component").select(
        F.col("node").alias("text_key"), F.col("component").alias("class_key"), "class_id")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its class: (id, class_id, kept).

    ``class_id`` is the smallest id among the near duplicates, ``kept`` whether it is the
    document's own. A null text is alike to none: its class is its own id. Ids may be null or
    repeated; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = rows.where("text is not null").select("id", F.xxhash64("text").alias("text_key"))
    found = texts.join(text_classes(docs, id_col, text_col), "text_key").select("id", "class_id")
    found = found.unionByName(rows.where("text is null").select("id", F.col("id").alias("class_id")))
    return found.select(F.col("id").alias(id_col), "class_id", F.col("id").eqNullSafe(F.col("class_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of every near-duplicate class (the smallest id), and all with a null text."""
    classes = text_classes(docs, id_col, text_col).select("text_key", "class_key", F.col("class_id").alias("least"))
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.xxhash64(text_col).alias("text_key"), F.col(id_col).alias("id"), F.struct("*").alias("row"))
    first = texts.join(classes, "text_key").where(F.col("id").eqNullSafe(F.col("least"))).dropDuplicates(["class_key"])
    return first.select("row.*").unionByName(docs.where(F.col(text_col).isNull()))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
