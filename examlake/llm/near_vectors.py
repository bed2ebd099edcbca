"""Near-duplicate embeddings by cross-polytope hashing after fast Hadamard rotations.

A rotated vector hashes to the signed axis it lies closest to. Several rotations
form one table's bucket; vectors also probe the buckets of their next closest axes.
Every pair that shares a bucket is checked by its cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.buckets import first_meeting, heads, pairs, ragged, shared_buckets, whole_units
from examlake.llm.staging import connected, staged


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform; rows have a power-of-two width."""
    n, width = vectors.shape
    for flips in signs:
        vectors = vectors * flips
        half = 1
        while half < width:
            x = vectors.reshape(n, -1, 2, half)
            vectors = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2).reshape(n, width)
            half *= 2
    return vectors


def polytope_buckets(vectors: np.ndarray, tables: int, rotations: int, probes: int, seed: int = 5) -> np.ndarray:
    """Bucket numbers of unit vectors: for each table its own bucket and ``probes`` others."""
    width = 1 << (vectors.shape[1] - 1).bit_length()
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    random = np.random.default_rng(seed)
    rows, out = np.arange(len(vectors)), []
    for table in range(tables):
        best, second, gap = [], [], []
        for _ in range(rotations):
            turned = rotate(padded, random.choice([-1.0, 1.0], (3, width)))
            sizes = np.abs(turned)
            for found in (best, second):
                axis = sizes.argmax(1)
                found.append(2 * axis + (turned[rows, axis] < 0))
                gap.append(sizes[rows, axis].copy())
                sizes[rows, axis] = -1
        gaps = np.stack(gap[::2]) - np.stack(gap[1::2])
        order = gaps.argsort(0)
        for probe in range(probes + 1):
            key = np.full(len(vectors), table, np.int64)
            for r in range(rotations):
                other = (order[probe - 1] == r) if probe else np.zeros(len(vectors), bool)
                key = key * (2 * width) + np.where(other, second[r], best[r])
            out.append(key)
    return np.stack(out, 1)


def _finite(vector: str) -> F.Column:
    """Whether a vector has components, all of them finite numbers and not all zero."""
    return F.coalesce(
        (F.size(vector) > 0)
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    cosine: float = 0.98, tables: int = 8, rotations: int = 2, probes: int = 2,
) -> DataFrame:
    """Link vectors with equal labels and a cosine of at least ``cosine``.

    Returns one row per vector: its id, ``n_links`` (other vectors linked to it directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (whether it is that one).
    Vectors that are null, zero or hold null or non-finite components, and those without a
    label, link with nothing. Vectors of different widths are not compared. Equal vectors are
    compared once and counted as often as they occur. Other columns are ignored.
    ``probes`` is at most ``rotations``; more rotations suit larger tables (a bucket holds about
    one in (2 x width) ** rotations of unrelated vectors), more tables raise the recall.
    """
    source = rows.select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    usable = _finite("vector") & F.col("label").isNotNull()
    source = source.withColumn("node", F.when(usable, F.xxhash64("label", "vector")))
    nodes = source.where("node is not null").groupBy("node").agg(
        F.min("id").alias("least"), F.count("*").alias("copies"),
        F.first("vector").alias("vector"), F.first(F.xxhash64("label", F.size("vector"))).alias("label"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            for width in np.unique(sizes):
                part = batch.filter(pa.array(sizes == width))
                v = ragged(pa.chunked_array([part.column("vector")]), float)
                v /= np.abs(v).max(1, keepdims=True)
                v /= np.sqrt((v * v).sum(1, keepdims=True))
                found = polytope_buckets(v, tables, rotations, probes)
                # one number from label and bucket
                label = part.column("label").to_numpy()[:, None]
                found = (found ^ label) * np.int64(0x2545F4914F6CDD1D) ^ (label >> 7)
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), part.column("copies"), pa.array(list(v)), pa.array(list(found))],
                    ["node", "copies", "vector", "buckets"])

    nodes = staged(nodes, "vector-nodes")
    table = staged(nodes.select("node", "copies", "vector", "label").mapInArrow(
        hashed, "node bigint, copies bigint, vector array<double>, buckets array<bigint>"), "vector-buckets")
    units = shared_buckets(table.select("node", F.explode(F.array_distinct("buckets")).alias("bucket")))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_units(batches):
            unit, node, bucket, side, copies = (part[c].to_numpy() for c in ("unit", "node", "bucket", "side", "copies"))
            cross = part["cross"].to_numpy().astype(bool)
            widths = np.diff(part["vector"].combine_chunks().offsets.to_numpy())
            vectors = np.zeros((len(node), widths.max()))
            vectors[np.arange(widths.max()) < widths[:, None]] = part["vector"].combine_chunks().flatten().to_numpy()
            buckets = ragged(part["buckets"], np.int64)
            links, found = np.zeros(len(node), np.int64), []
            for a, b in pairs(unit, side, cross):
                near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= cosine
                a, b = a[near], b[near]
                new = first_meeting(buckets[a], buckets[b], bucket[a])
                a, b = a[new], b[new]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                found.append((a, b))
            if found:
                head = heads(len(node), *map(np.concatenate, zip(*found)))
                hit = links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[hit]), pa.array(links[hit]), pa.array(node[head[hit]])], ["node", "links", "head"])

    payload = table.withColumnRenamed("buckets", "all_buckets")
    work = units.join(payload, "node").select(
        "unit", "node", "bucket", "side", "cross", "copies", "vector", F.col("all_buckets").alias("buckets"))
    partial = staged(work.repartition("unit").sortWithinPartitions("unit").mapInArrow(
        compared, "node bigint, links bigint, head bigint"), "vector-links")
    component = connected(partial.select(F.col("node").alias("a"), F.col("head").alias("b")))
    joined = nodes.select("node", "least", "copies").join(component, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    links = partial.groupBy("node").agg(F.sum("links").alias("links"))
    facts = joined.join(least, "component").join(links, "node", "left").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return source.select("id", "node").join(facts, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all embeddings."""
    return link_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
