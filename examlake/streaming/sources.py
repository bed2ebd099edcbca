"""Stream readers for landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from examlake.sources.delimited import _COMMON
from examlake.sources.tables import EXAM_ITEMS_SCHEMA, FRAGMENT_SCHEMAS, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def parquet_table_stream(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``root`` with a declared schema.

    A table stored as a folder of part files is streamed from that folder; a
    table stored as one file is streamed from ``root`` with a file-name filter.
    """
    schema = schema or FRAGMENT_SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(root)


def item_text_stream(spark: SparkSession, landing: str, sep: str = ";", multiline: bool = True,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream delimited item files landing in a folder, every column as text."""
    reader = spark.readStream.schema(EXAM_ITEMS_SCHEMA).options(sep=sep, multiLine=multiline, encoding="UTF-8", **_COMMON)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(landing)
