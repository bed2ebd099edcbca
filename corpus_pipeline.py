"""From raw documents to packed training sequences, in four stages.

Each stage takes (spark, docs, tables): the documents its predecessor kept and the folder
of tables. All but the last return the columns of ``documents``. Between stages the documents
are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.near_texts import without_near_duplicates
from examlake.llm.packing import pack_by_powers, word_tokenizer_file
from examlake.llm.quality import good_documents
from examlake.llm.spans import drop_repeated_spans
from examlake.llm.staging import staged


def reject_poor_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that a language model of trusted ones finds improbable."""
    return good_documents(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return without_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take passages out that an earlier document holds, and documents of which nothing is left."""
    cut = drop_repeated_spans(docs).where("dropped_sentences = 0 or trim(text) <> ''")
    return cut.withColumn("n_chars", F.when(F.col("dropped_sentences") > 0, F.length("text")).otherwise(
        F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_by_powers(docs, word_tokenizer_file())


STAGES = [
    ("quality", reject_poor_text),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
