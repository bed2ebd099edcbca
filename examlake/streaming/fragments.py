"""Streaming ingest of the four fragments into the wide table.

Fragment files land independently; a student is complete once the k-th line
of their course has arrived in all four fragments. Each fragment is streamed
on its own into a table of landed lines, exactly once and without any state.
Students are then paired from these tables as in the batch ingest, by rank in
their course. Ranks are taken when the tables are read, so files of a fragment
may land in any order; until all have landed, pairs and positions are provisional.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from examlake.plans.jobs import INGEST_FRAGMENTS_SQL, build_wide
from examlake.sources import fresh_folder
from examlake.sources.tables import FRAGMENT_ORDER, FRAGMENT_SCHEMAS
from examlake.streaming.sources import parquet_table_stream


def start_landing_stream(
    spark: SparkSession, landing: str, name: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start streaming one fragment's landed files into the table ``out``.

    The query processes what has landed and stops; restarting it with the same
    checkpoint continues where it stopped, without losing or repeating a line.
    """
    stream = parquet_table_stream(spark, landing, name, max_files_per_trigger=max_files_per_trigger)
    return (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def fragments_stream_ingest_job(
    spark: SparkSession, landing: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream each fragment's new files, then pair all landed lines into the typed wide table.

    Returns the students complete so far.
    """
    # The four fragments are independent streams: run them side by side.
    queries = [
        start_landing_stream(spark, landing, name, f"{out}/{name}", f"{checkpoint}/{name}", max_files_per_trigger)
        for name in FRAGMENT_ORDER
    ]
    for query in queries:
        _finish(query)
    frames = [spark.read.schema(FRAGMENT_SCHEMAS[name]).parquet(f"{out}/{name}") for name in FRAGMENT_ORDER]
    return build_wide(frames, strict=False)


# Once all files have landed, the streamed table equals the batch ingest's wide table.
FRAGMENTS_STREAM_INGEST_SQL = INGEST_FRAGMENTS_SQL


def fragments_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The four fragments ingested as streams into the wide table."""
    base = fresh_folder(spark, "fragments_stream_ingest")
    return fragments_stream_ingest_job(spark, root, f"{base}/students", f"{base}/checkpoint")
