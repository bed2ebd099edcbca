"""Restartable streaming jobs over the landing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions import is_score_number, score_number
from examlake.sources import fresh_folder
from examlake.streaming.sources import item_text_stream, parquet_table_stream


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def items_stream_to_parquet_job(
    spark: SparkSession, landing: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Convert item files to Parquet as they land; processes what is there and stops.

    The file sink records committed files in its own log and the checkpoint
    records consumed files, so a restart neither skips nor repeats a file.
    Returns the Parquet output read back (committed files only).
    """
    stream = item_text_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    query = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(out)


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    # A replayed batch rewrites its own folder, so sinks stay exactly-once.
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def course_score_updates(stream: DataFrame) -> DataFrame:
    """Running per-course counts and mean score of a score stream."""
    s = stream.select("co_curso", score_number("nt_ger").alias("score"))
    return s.groupBy("co_curso").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("score").alias("n_scored"), F.avg("score").alias("mean_score")
    )


def latest_per_key(updates: DataFrame, key: str, values: list[str]) -> DataFrame:
    """The most recent update of each key from per-batch update folders."""
    latest = updates.groupBy(key).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(key, *[F.col(f"_v.{v}").alias(v) for v in values])


def scores_stream_by_course_job(
    spark: SparkSession, root: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the score fragment into per-course running aggregates.

    Aggregation state lives in the checkpoint's state store; each micro-batch
    writes only the courses it changed. The final table takes each course's
    latest update and equals the batch aggregation.
    """
    stream = parquet_table_stream(spark, root, "frag_scores", max_files_per_trigger=max_files_per_trigger)
    query = (
        course_score_updates(stream)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: _write_batch(df, out, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return latest_per_key(spark.read.parquet(out), "co_curso", ["n_rows", "n_scored", "mean_score"])


def scores_stream_quarantine_job(
    spark: SparkSession, root: str, out: str, quarantine: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the score fragment into parsed scores and a quarantine of unreadable texts.

    Rows with a null or numeric overall score go to ``out`` as (line_no,
    co_curso, score); rows with other text go unchanged to ``quarantine``.
    Both sinks hold one ``batch_id=N`` folder per micro-batch, which a replayed
    batch rewrites; reading a sink folder adds ``batch_id`` as a column.
    """
    stream = parquet_table_stream(spark, root, "frag_scores", max_files_per_trigger=max_files_per_trigger)
    text = F.col("nt_ger")

    def split(batch: DataFrame, batch_id: int) -> None:
        good = text.isNull() | is_score_number(text)
        _write_batch(
            batch.where(good).select("line_no", "co_curso", score_number(text).alias("score")), out, batch_id
        )
        _write_batch(batch.where(~good), quarantine, batch_id)

    query = (
        stream.writeStream.foreachBatch(split)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(out).drop("batch_id")


# ---------------------------------------------------------------------------
# Named queries.


def scores_stream_by_course(spark: SparkSession, root: str) -> DataFrame:
    """Per-course counts and mean overall score computed as a stream."""
    base = fresh_folder(spark, "scores_stream_by_course")
    return scores_stream_by_course_job(spark, root, f"{base}/out", f"{base}/checkpoint")


def scores_stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Parsed scores of the streamed score fragment; unreadable texts go to quarantine."""
    base = fresh_folder(spark, "scores_stream_quarantine")
    return scores_stream_quarantine_job(spark, root, f"{base}/out", f"{base}/quarantine", f"{base}/checkpoint")


# The same final results stated in DuckDB SQL over views named like the tables.
_SCORE = (
    "CASE WHEN regexp_full_match(trim(nt_ger), '[0-9]+([.,][0-9]+)?') "
    "THEN CAST(replace(trim(nt_ger), ',', '.') AS DOUBLE) END"
)

SCORES_STREAM_BY_COURSE_SQL = f"""
SELECT co_curso, count(*) AS n_rows, count({_SCORE}) AS n_scored, avg({_SCORE}) AS mean_score
FROM frag_scores GROUP BY co_curso
"""

SCORES_STREAM_QUARANTINE_SQL = f"""
SELECT line_no, co_curso, {_SCORE} AS score FROM frag_scores
WHERE nt_ger IS NULL OR regexp_full_match(trim(nt_ger), '[0-9]+([.,][0-9]+)?')
"""
