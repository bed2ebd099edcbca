"""Parquet scan and whole-folder overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder or file as stored; any Hadoop URI works."""
    return spark.read.parquet(path)


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace the whole folder at ``path`` with ``df``.

    The write is not atomic and must never target one of its own inputs: Spark
    deletes the folder before the new files are produced.
    """
    df.write.mode("overwrite").parquet(path)
