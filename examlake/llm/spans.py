"""Remove passages that repeat across documents, by sliding spans of sentences.

Runs of consecutive sentences, each just long enough to tell a repeat from chance, are hashed
and the hashes are joined over all documents. The first occurrence of a run stays; sentences
covered by any later one go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

#: After a closing mark or a comma before a space, or after a line break: long sentences
#: are cut at their clauses, so that they hide no repeat. Nothing is lost: the parts of a
#: text add up to it.
BOUNDARY = r"(?<=[.!?,;:])(?=[^\S\n])|(?<=\n)(?=[^\n])"


#: Scripts that put no spaces between words.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
#: A word; two characters count as one where there are no spaces.
WORD = rf"[{UNSPACED}]{{1,2}}|[^\s{UNSPACED}]+"


def sentences(text: Column) -> Column:
    """A text's sentences and clauses, with the white space around them."""
    return F.split(text, BOUNDARY)


def runs(hashes: np.ndarray, words: np.ndarray, starts: np.ndarray, least_words: int) -> tuple[np.ndarray, ...]:
    """The runs of sentences to compare: first sentence, last sentence, hash.

    Texts begin at ``starts``, which ends with the number of sentences. From every sentence a run
    goes on, and to every sentence one leads up, until it has ``least_words`` words. So any
    repeated passage of that length is covered from its first whole sentence to its last.
    """
    full = np.flatnonzero(words > 0)  # white space alone makes no difference
    starts = np.searchsorted(full, starts)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    place = np.concatenate([[0], np.cumsum(words[full].astype(np.int64))])
    each = np.arange(len(full))
    end = np.searchsorted(place, place[:-1] + least_words)
    begin = np.searchsorted(place, place[1:] - least_words, "right") - 1
    onward, back = end <= starts[text + 1], begin >= starts[text]
    found = np.unique(np.stack([
        np.concatenate([each[onward], begin[back]]), np.concatenate([end[onward], each[back] + 1])]), axis=1)
    # A polynomial of the sentences' hashes modulo 2^64, the same wherever the run stands.
    base = np.uint64(0x9E3779B97F4A7C17)
    power = np.cumprod(np.full(len(full), base))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes[full].view(np.uint64) * power)])
    inverse = np.cumprod(np.full(len(full), np.uint64(pow(int(base), -1, 1 << 64))))
    return full[found[0]], full[found[1] - 1], ((sums[found[1]] - sums[found[0]]) * inverse[found[0]]).view(np.int64)


def repeated_sentences(docs: DataFrame, id_col: str, text_col: str, least_words: int) -> DataFrame:
    """(key, gone): for each sentence of a document up to the last repeated one, whether it lies in a repeated run.

    ``key`` is xxhash64 of id and text.
    """
    plain = F.transform(sentences(F.col(text_col)), lambda s: F.lower(F.trim(F.regexp_replace(s, r"\s+", " "))))

    def words(s: Column) -> Column:
        spaced = F.when(s == "", 0).otherwise(F.length(s) - F.length(F.translate(s, " ", "")) + 1)
        # Characters of unspaced scripts have three bytes or more; without one, counting spaces is enough and faster.
        return F.when(F.octet_length(s) > F.length(s) + 1, F.regexp_count(s, F.lit(WORD))).otherwise(spaced)

    rows = docs.where(F.length(text_col) >= least_words).select(
        F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"),
        F.transform(plain, lambda s: F.struct(F.xxhash64(s).alias("hash"), words(s).alias("words"))).alias("s"))

    id_type = docs.schema[id_col].dataType

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.concatenate([[0], np.cumsum(batch["s"].value_lengths().to_numpy())])
            hashes, words = (x.to_numpy() for x in batch["s"].flatten().flatten())
            at, to, run = runs(hashes, words, starts, least_words)
            row = np.searchsorted(starts, at, "right") - 1
            yield pa.RecordBatch.from_arrays([
                batch["id"].take(pa.array(row)), batch["key"].take(pa.array(row)), pa.array((at - starts[row]).astype(np.int32)),
                pa.array((to - starts[row]).astype(np.int32)), pa.array(run), pa.array(later_ones(batch, row, at, run))],
                ["id", "key", "at", "to", "run", "later"])

    found = rows.mapInArrow(hashed, StructType([
        StructField("id", id_type), StructField("key", LongType()), StructField("at", IntegerType()),
        StructField("to", IntegerType()), StructField("run", LongType()), StructField("later", BooleanType())]))
    # Runs known to be repeats need no comparison: they spread over the tasks by a number of their own.
    found = found.withColumn("run", F.when(F.col("later"), F.xxhash64("key", "at", "to")).otherwise(F.col("run")))
    order = Window.partitionBy("run").orderBy("later", "id", "key", "at")
    later = found.withColumn("place", F.rank().over(order)).where("later or place > 1")
    spans = later.groupBy("key").agg(F.collect_set(F.struct("at", "to")).alias("spans"))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for spans in batch["spans"]:
                at, to = (x.to_numpy() for x in spans.values.flatten())
                steps = np.bincount(at, minlength=int(to.max()) + 2).astype(np.int64)
                rows.append(np.cumsum(steps - np.bincount(to + 1, minlength=len(steps)))[:-1] > 0)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(rows, pa.list_(pa.bool_()))], ["key", "gone"])

    return spans.mapInArrow(marked, "key bigint, gone array<boolean>")


def later_ones(batch: pa.RecordBatch, row: np.ndarray, at: np.ndarray, run: np.ndarray) -> np.ndarray:
    """Which runs of a batch have an equal one in an earlier place of it.

    So no run, however common, sends more than one row of each batch to the task that compares it
    (more only where whole documents are repeated).
    """
    if not len(run):
        return np.zeros(0, bool)
    # Documents in the order of their ids and keys; equal ones share a number.
    sorted_rows = pc.sort_indices(pa.table({"id": batch["id"], "key": batch["key"]}), [("id", "ascending"), ("key", "ascending")],
                                  null_placement="at_start").to_numpy()
    keys = batch["key"].to_numpy()[sorted_rows]
    number = np.empty(len(keys), np.int64)
    number[sorted_rows] = np.cumsum(np.append(False, keys[1:] != keys[:-1]))
    place = (number[row] << 32) + at
    order = np.argsort(run)
    begins = np.flatnonzero(np.append(True, run[order][1:] != run[order][:-1]))
    first = np.repeat(np.minimum.reduceat(place[order], begins), np.diff(begins, append=len(run)))
    later = np.empty(len(run), bool)
    later[order] = place[order] > first
    return later


def drop_repeated_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 30,
) -> DataFrame:
    """All documents, their texts without repeated passages, plus ``dropped_sentences``.

    Of equal runs of sentences with ``least_words`` words or more, however many sentences
    that takes (compared without regard to case and spacing), the one in the document with the
    smallest id stays, the earliest within it. A text whose sentences all go is empty; a null text
    stays null. Rows equal in id and text count as one document. A column named
    ``dropped_sentences`` is replaced.
    """
    found = repeated_sentences(docs, id_col, text_col, least_words)
    whole = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text"), F.struct("*").alias("row"))
    joined = whole.join(found, "key", "left")
    kept = F.array_join(F.filter(sentences(F.col("text")), lambda s, i: ~F.coalesce(F.get("gone", i), F.lit(False))), "")
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.ltrim(kept))
    dropped = F.coalesce(F.size(F.filter("gone", lambda x: x)), F.lit(0))
    return joined.select(
        *[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns if c != "dropped_sentences"],
        dropped.alias("dropped_sentences"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the passages that earlier ones hold taken out of their texts."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return drop_repeated_spans(docs).select("doc_id", "text", "dropped_sentences")
