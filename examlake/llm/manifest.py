"""Merkle manifest of a dataset, with a proof for every document.

Every language has a tree over its documents' digests, and one more tree joins the languages.
Documents are proven in blocks: a block works out which nodes its documents' proofs need that
it cannot derive from its own leaves, fetches each of them once, derives the rest and expands
every document's proof from them.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlake.llm.staging import staged

#: Levels of a tree that one block covers, and so the leaves of one.
LEVELS = 12
BLOCK = 1 << LEVELS
#: Names the tree that joins all others; theirs are empty or begin with "=".
ABOVE = "/"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def fingerprint(columns: Sequence[str | Column]) -> Column:
    """Digest of a row: for each value its size in bytes, a colon and the value, or a dash for null."""
    parts = []
    for c in columns:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def missing_nodes(leaves: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The fewest nodes (level, index) that prove ``leaves`` of a tree of ``size``, given those leaves.

    A node is missing if it stands beside a known or derived one and is neither itself.
    """
    known, level, out = np.unique(leaves), 0, []
    while size > 1:
        beside = np.setdiff1d(known ^ 1, known)
        out += [(level, int(i)) for i in beside[beside < size]]
        known, size, level = np.unique(known >> 1), (size + 1) // 2, level + 1
    return out


def derive(nodes: dict[tuple[int, int], str], leaves: np.ndarray, height: int) -> None:
    """Add every node on the ways from ``leaves`` up to level ``height``."""
    known = np.unique(leaves)
    for level in range(height):
        known = np.unique(known >> 1)
        for i in known.tolist():
            nodes[level + 1, i] = digest(nodes[level, 2 * i] + nodes.get((level, 2 * i + 1), ""))


def levels_of(size: int) -> int:
    """How far the top of a tree of ``size`` leaves is above them."""
    return (size - 1).bit_length()


def siblings(nodes: dict[tuple[int, int], str], leaf: int, height: int) -> list[tuple[str, str]]:
    """What stands left and right of the way from a leaf to the top, level by level; empty where nothing does."""
    out = []
    for level in range(height):
        i = leaf >> level
        out.append((nodes[level, i - 1], "") if i & 1 else ("", nodes.get((level, i + 1), "")))
    return out


def fold(leaf: str, path: list[tuple[str, str]]) -> str:
    """The top of a tree as it follows from one leaf and its proof."""
    for left, right in path:
        leaf = digest(left + leaf + right)
    return leaf


def numbered(leaves: DataFrame) -> DataFrame:
    """Add ``place`` (from 0 within a tree, by id, then leaf) and ``size`` (leaves of the tree)."""
    order = ["tree", "id", "leaf", "row"]
    rows = staged(leaves.withColumn("row", F.monotonically_increasing_id()), "leaves")
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
    rows = staged(rows.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "leaves")
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return rows.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def tree_nodes(leaves: DataFrame, lowest: int = 0) -> DataFrame:
    """Nodes of all trees from level ``lowest`` (0 or LEVELS) up, and every top: (tree, level, index, node, top).

    ``leaves``: (tree, place, size, leaf). Blocks of nodes are reduced to one node each,
    those to one again, until only tops are left.
    """
    def reduced(base: int) -> Callable[[pa.Table], pa.Table]:
        def work(block: pa.Table) -> pa.Table:
            places, size = block["place"].to_numpy(), block["size"][0].as_py()
            first = int(places.min())
            nodes = {(0, i): x for i, x in zip((places - first).tolist(), block["leaf"].to_pylist())}
            # A tree of one block ends at its top, another block LEVELS above its leaves.
            done = size <= BLOCK
            height = levels_of(size) if done else LEVELS
            derive(nodes, places - first, height)
            # An upper block's leaves are the tops of lower ones, which are known already.
            kept = [(base + k, (first >> k) + i, x, k == height) for (k, i), x in nodes.items()
                    if k == height or base + k >= lowest and (k or not base)]
            level, index, node, last = zip(*kept)
            return pa.table({
                "tree": pa.repeat(block["tree"][0], len(kept)), "level": pa.array(level, pa.int32()),
                "index": pa.array(index, pa.int64()), "node": node, "top": [x and done for x in last],
                "next": [x and not done for x in last], "size": pa.repeat(pa.scalar(-(-size // BLOCK), pa.int64()), len(kept))})
        return work

    found, base = [], 0
    rows = leaves.select("tree", "place", "size", "leaf")
    while True:
        blocks = rows.groupBy("tree", F.shiftright("place", LEVELS)).applyInArrow(
            reduced(base), "tree string, level int, index bigint, node string, top boolean, next boolean, size bigint")
        blocks = staged(blocks, "nodes")
        found.append(blocks.select("tree", "level", "index", "node", "top"))
        rows = blocks.where("next").select("tree", F.col("index").alias("place"), "size", F.col("node").alias("leaf"))
        if rows.isEmpty():
            break
        base += LEVELS
    return functools.reduce(DataFrame.unionByName, found)


def prove(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``leaves`` and check every row against it.

    ``leaves``: (tree: string or null, id, leaf: digest on record, claimed: digest found now). Trees are
    joined in the order of their names' bytes, null first; leaves stand in the order of their ids,
    null first. Two neighbours at a time become the digest of both, a last one alone its own, until one is left.
    Returns id, leaf, subroot (top of the row's tree), root, proof_sha256 (digest of the nodes of its
    proof in order), folded_root (as it follows from the claimed leaf and the proof) and verified.
    An empty table gives no rows.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col("tree")), F.lit(""))  # null sorts before the empty name
    rows = staged(numbered(leaves.select(named.alias("tree"), "id", "leaf", "claimed")), "numbered")
    inner = tree_nodes(rows, LEVELS)
    tops = inner.where("top").select(F.lit(ABOVE).alias("tree"), F.col("tree").alias("id"), F.col("node").alias("leaf"))
    tops = staged(numbered(tops), "tops")
    outer = tree_nodes(tops)

    block = F.shiftright("place", LEVELS)
    sizes = rows.groupBy("tree", block.alias("block")).agg(F.max("size").alias("size"), F.count("*").alias("n"))
    sizes = sizes.join(tops.select(F.col("id").alias("tree"), F.col("place").alias("branch"), F.col("size").alias("branches")), "tree")

    # One row per block and node that it lacks, in its own tree or in the one above.
    coordinates = pa.schema([
        ("tree", pa.string()), ("block", pa.int64()), ("of", pa.string()), ("level", pa.int32()), ("index", pa.int64())])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.to_pylist():
                lacks = [(x["tree"], *c) for c in missing_nodes(np.arange(x["n"]) + x["block"] * BLOCK, x["size"])]
                lacks += [(ABOVE, *c) for c in missing_nodes(np.array([x["branch"]]), x["branches"])]
                yield pa.RecordBatch.from_pylist(
                    [{"tree": x["tree"], "block": x["block"], "of": of, "level": k, "index": i} for of, k, i in lacks], coordinates)

    asked = sizes.mapInArrow(ask, "tree string, block bigint, of string, level int, index bigint")
    store = inner.unionByName(outer).select(F.col("tree").alias("of"), "level", "index", "node")
    fetched = asked.join(store, ["of", "level", "index"]).groupBy("tree", "block").agg(
        F.collect_list(F.struct("of", "level", "index", "node")).alias("nodes"))
    context = sizes.join(fetched, ["tree", "block"], "left").withColumnsRenamed({"tree": "of", "block": "part"})
    root = outer.where("top").select("node").first()
    root = root["node"] if root else None
    id_type = leaves.schema["id"].dataType.simpleString()

    def expand(leaves: pa.Table, context: pa.Table) -> pa.Table:
        x = context.to_pylist()[0]
        places, digests = leaves["place"].to_numpy(), leaves["leaf"].to_pylist()
        own = {(0, int(i)): leaf for i, leaf in zip(places, digests)}
        top = {}
        for node in x["nodes"] or []:
            (top if node["of"] == ABOVE else own)[node["level"], node["index"]] = node["node"]
        height = levels_of(x["size"])
        derive(own, places, height)
        subroot = own[height, 0]
        top[0, x["branch"]] = subroot
        above = siblings(top, x["branch"], levels_of(x["branches"]))
        out = []
        for place, claimed in zip(places.tolist(), leaves["claimed"].to_pylist()):
            path = siblings(own, place, height) + above
            folded = fold(claimed, path)
            out.append((digest("".join(left + right for left, right in path)), folded, folded == root))
        proof, folded, verified = zip(*out)
        n = len(out)
        return pa.table({"id": leaves["id"], "leaf": digests, "subroot": [subroot] * n, "root": [root] * n,
                         "proof_sha256": proof, "folded_root": folded, "verified": verified})

    return rows.withColumn("block", block).groupBy("tree", "block").cogroup(context.groupBy("of", "part")).applyInArrow(
        expand, f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def proven_documents(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which about a seventh are altered.

    The altered ones, told by the checksums of their ids, have one character more on record.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    n_chars = F.when(altered, F.col("n_chars").cast("decimal(20,0)") + 1).otherwise(F.col("n_chars"))
    found = prove(docs.select(
        F.col("lang").alias("tree"), F.col("doc_id").alias("id"),
        fingerprint(["doc_id", "source", "lang", "n_chars", "text"]).alias("leaf"),
        fingerprint(["doc_id", "source", "lang", n_chars, "text"]).alias("claimed")))
    return found.withColumnRenamed("id", "doc_id")
