"""Intermediate tables in the cluster's shared work folder, and links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.sources.workspace import fresh_folder


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    What follows sees one fixed version of the rows, also when a task is run again,
    and survives the loss of executors. Keeps the schema of an empty table.
    """
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): every linked node with the smallest node it reaches.

    Alternates two star operations, each of which hangs a node's neighbours on the
    smallest of them, until nothing changes: a number of passes that grows with the
    logarithm of the longest path. Returns (node, component); unlinked nodes have no row.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs, seen = staged(pairs.distinct(), "links"), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pairs.select("b", "b")).distinct()
        seen = state
        both = pairs.union(pairs.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        large = both.join(low, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
        )).alias("x")).select("x.*").where("a <> b")
        pairs = staged(small.distinct(), "links")
