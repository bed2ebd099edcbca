"""Catalog registration of written folders.

A written folder becomes queryable by name as an external Parquet table. An
earlier entry of the same name is dropped first: refreshing an entry keeps its
old columns, while dropping an external table leaves its files alone. Managed
tables are never dropped, since that would delete their data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _is_external(spark: SparkSession, name: str) -> bool:
    table = spark.catalog.getTable(name)
    return (table.tableType or "").upper() == "EXTERNAL"


def catalog_register(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register the Parquet folder ``path`` as ``name``, replacing an external entry."""
    if spark.catalog.tableExists(name):
        if not _is_external(spark, name):
            raise ValueError(f"{name} is a managed table; refusing to replace it")
        quoted = ".".join(f"`{part}`" for part in name.split("."))
        spark.sql(f"DROP TABLE IF EXISTS {quoted}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def read_registered(spark: SparkSession, name: str) -> DataFrame:
    """Read a registered table by name, seeing the files currently in its folder."""
    spark.catalog.refreshTable(name)
    return spark.table(name)
