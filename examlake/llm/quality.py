"""Text quality by the perplexity of a Kneser-Ney n-gram model of trusted documents.

The model is an interpolated modified Kneser-Ney model of characters, one per
language, so no word is unknown to it. One table holds the counts of every n-gram of
every length. Documents are dealt out to blocks; the n-grams of a block are looked up by
one join, once each, and sent back to score the block's documents. All trusted documents
train the model; when one of them is scored, its own n-grams are first taken out of the counts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.staging import staged
from examlake.llm.texts import slices

#: Characters of the longest n-gram, BITS bits each; the last one is predicted.
ORDER, BITS = 5, 12
#: Characters are told apart by their numbers modulo this: all up to U+0FFC, and most of one language beyond.
KINDS = 4093
#: Up to so many ids of trusted documents are sent to every executor; longer lists are joined by a shuffle.
BROADCAST_IDS = 5_000_000
BLOCK_BYTES = 32 << 20
#: Text bytes worked on at once.
PART_BYTES = 1 << 20


class Grams:
    """The longest n-grams of some texts: ``codes`` numbers them at every character, in order of ``distinct``.

    Starts of texts are padded with zeros. Characters beyond 16 bits count as two. ``ends`` are the texts'
    ends among the codes.
    """

    def __init__(self, texts: list[str | None]):
        pad = "\0" * (ORDER - 1)
        parts = [np.frombuffer((pad + (t or "")).encode("utf-16-le", "surrogatepass"), "<u2") for t in texts]
        chars = np.concatenate([*parts, np.zeros(0, "<u2")]) % np.uint16(KINDS)
        chars = chars.astype(np.int64)
        sizes = np.array([len(p) for p in parts], np.int64)
        grams = chars.copy()
        for i in range(1, ORDER):
            grams[i:] |= chars[: len(chars) - i] << (BITS * i)
        real = np.ones(len(chars), bool)
        for i in range(ORDER - 1):
            real[np.cumsum(sizes) - sizes + i] = False
        self.codes, self.distinct = pd.factorize(grams[real])
        self.ends = np.cumsum(sizes - ORDER + 1)


def key(gram: np.ndarray | Column, length: int) -> np.ndarray | Column:
    """The number of an n-gram's last ``length`` characters, different for every length."""
    low, mark = (1 << BITS * length) - 1, length << BITS * ORDER
    return gram.bitwiseAND(low).bitwiseOR(mark) if isinstance(gram, Column) else gram & low | mark


def context(gram: np.ndarray | Column, length: int) -> np.ndarray | Column:
    """The number of what stands before the last one of an n-gram's last ``length`` characters."""
    return key(F.shiftright(gram, BITS) if isinstance(gram, Column) else gram >> BITS, length - 1)


def discount_keys(length: int) -> np.ndarray:
    """The numbers under which the model holds what it takes off n-grams seen once, twice and more often."""
    return -3 * length - np.arange(3)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Grams]]:
    """The n-grams of (block, lang, text) by block and language, with a row of each."""
    for batch in batches:
        for a, b in slices(batch.column("text"), PART_BYTES):
            part = batch.slice(a, b - a)
            group = pd.factorize(pd.MultiIndex.from_arrays([part.column("block").to_numpy(), part.column("lang").to_pylist()]))[0]
            texts = part.column("text").to_pylist()
            for k in range(group.max() + 1):
                rows = np.flatnonzero(group == k)
                yield part.select(["block", "lang"]).slice(rows[0], 1), Grams([texts[i] for i in rows])


def _taught(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The longest n-grams with their counts."""
    for group, grams in _parts(batches):
        n = len(grams.distinct)
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(group.column("lang")[0], n), pa.array(grams.distinct), pa.array(np.bincount(grams.codes, minlength=n))], ["lang", "gram", "n"])


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The numbers of all n-grams and contexts that the model needs to know to score each block, once each.

    All texts of a block are in one task.
    """
    lengths, blocks = range(1, ORDER + 1), {}
    discounts = [discount_keys(k) for k in lengths]
    for group, grams in _parts(batches):
        keys = [f(grams.distinct, k) for k in lengths for f in (key, context)]
        block = tuple(c[0].as_py() for c in group.columns)
        blocks[block] = pd.unique(np.concatenate([blocks.get(block, np.zeros(0, np.int64)), *discounts, *keys]))
    for (block, lang), keys in blocks.items():
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(pa.scalar(block, pa.int64()), len(keys)), pa.repeat(pa.scalar(lang, pa.string()), len(keys)), pa.array(keys)],
            ["block", "lang", "gram"])


def language_model(taught: DataFrame) -> DataFrame:
    """The model of texts (block, lang, text): (lang, gram, n, total, cut).

    ``n`` counts an n-gram: the longest ones by their occurrences, shorter ones by the different characters
    before them. ``total`` sums the counts of all n-grams that continue it by one character, ``cut``
    what is taken off these counts for characters not seen there. The discounts themselves are
    the ``cut`` of ``discount_keys``.
    """
    counts = taught.mapInArrow(_taught, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    known = []
    none = F.lit(None)

    def entries(df: DataFrame, gram: Column, n: Column = none, total: Column = none, cut: Column = none) -> None:
        known.append(df.select("lang", gram.cast("long").alias("gram"), n.cast("long").alias("n"), total.cast("long").alias("total"), cut.cast("double").alias("cut")))

    for k in range(ORDER, 0, -1):
        if k < ORDER:
            counts = counts.select("lang", F.col("gram").bitwiseAND((1 << BITS * k) - 1).alias("gram")).groupBy(
                "lang", "gram").agg(F.count("*").alias("n"))
        counts = staged(counts, "ngrams")
        few = counts.groupBy("lang").agg(*[F.sum((F.col("n") == i).cast("double")).alias(f"n{i}") for i in (1, 2, 3, 4)])
        y = F.expr("n1 / nullif(n1 + 2 * n2, 0)")

        def discount(i: int) -> Column:
            cut = i - (i + 1) * y * F.col(f"n{i + 1}") / F.nullif(F.col(f"n{i}"), F.lit(0.0))
            return F.least(F.greatest(F.coalesce(cut, F.lit(0.5)), F.lit(0.1)), F.lit(i - 0.1)).alias(f"d{i}")

        few = staged(few.select("lang", *map(discount, (1, 2, 3))), "discounts")
        for i, number in enumerate(discount_keys(k), 1):
            entries(few, F.lit(int(number)), cut=F.col(f"d{i}"))
        entries(counts, key(F.col("gram"), k), n=F.col("n"))
        # One row per language.
        rows = counts.join(F.broadcast(few), "lang").select(
            "lang", context(F.col("gram"), k).alias("context"), "n",
            F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3")).alias("cut"))
        contexts = rows.groupBy("lang", "context").agg(F.sum("n").alias("total"), F.sum("cut").alias("cut"))
        entries(contexts, F.col("context"), total=F.col("total"), cut=F.col("cut"))
    entries(counts.groupBy("lang").agg(F.count("*").alias("n")), F.lit(0), n=F.col("n"))
    model = functools.reduce(DataFrame.unionByName, known)
    return staged(model.groupBy("lang", "gram").agg(*[F.max(c).alias(c) for c in ("n", "total", "cut")]), "model")


class Known:
    """What the model knows of one block's n-grams."""

    def __init__(self, table: pa.Table):
        order = np.argsort(table["gram"].to_numpy())
        self.keys = table["gram"].to_numpy()[order]
        self.columns = {c: np.append(np.nan_to_num(table[c].to_numpy()[order].astype(np.float64)), 0) for c in ("n", "total", "cut")}
        self.discounts = {k: np.append(0, self.found(discount_keys(k), "cut")[0]) for k in range(1, ORDER + 1)}

    def found(self, grams: np.ndarray, *columns: str) -> list[np.ndarray]:
        """The n-grams' values, 0 for unknown ones."""
        at = np.searchsorted(self.keys, grams)
        at[np.append(self.keys, 0)[at] != grams] = len(self.keys)
        return [self.columns[c][at] for c in columns]

    def surprise(self, grams: Grams, trusted: np.ndarray) -> np.ndarray:
        """The surprise at every character of some texts; each trusted one is left out of the counts that judge it."""
        sizes = np.diff(grams.ends, prepend=0)
        owner = np.repeat(np.where(trusted, np.arange(1, len(sizes) + 1), 0), sizes)
        kinds = len(grams.distinct)
        codes, pairs = pd.factorize(owner * kinds + grams.codes)
        # An n-gram of each owner (0: all texts that are not trusted), and how much of its count is the owner's.
        owner, gram = np.divmod(pairs, kinds)
        own = np.where(owner > 0, np.bincount(codes, minlength=len(pairs)), 0)
        place, chance, weight = np.arange(len(pairs)), np.zeros(len(pairs)), np.ones(len(pairs))
        for k in range(ORDER, 0, -1):
            before = context(grams.distinct, k)
            n, = self.found(key(grams.distinct, k), "n")
            total, cut = self.found(before, "total", "cut")
            n, total, cut = n[gram], total[gram], cut[gram]
            left = n - own
            was, now = (self.discounts[k][np.minimum(c, 3).astype(np.int64)] for c in (n, left))
            same = pd.factorize(owner * kinds + pd.factorize(before)[0][gram])[0]
            total -= np.bincount(same, own)[same]
            cut -= np.bincount(same, was - now)[same]
            seen = total > 0
            chance += weight * np.divide(left - now, total, out=np.zeros(len(n)), where=seen)[place]
            weight *= np.divide(cut, total, out=np.ones(len(n)), where=seen)[place]
            # A shorter n-gram loses the characters before it that only the owner has there.
            same, shorter = pd.factorize(owner * kinds + pd.factorize(key(grams.distinct, k - 1))[0][gram])
            own = np.bincount(same, (own > 0) & (left == 0))
            first = np.zeros(len(shorter), np.int64)
            first[same] = gram
            gram, owner, place = first, shorter // kinds, same[place]
        n, = self.found(np.zeros(1, np.int64), "n")
        chance += weight / (n - own + 1)[place]
        return -np.log(chance)[codes]


def _scored(texts: pa.Table, known: pa.Table) -> pa.Table:
    """One block's documents and what the model knows of its n-grams -> characters and total surprise of each document."""
    texts = texts if len(known) else texts.slice(0, 0)  # a language without trusted documents
    chars, total = [np.zeros(0, np.int64)], [np.zeros(0)]
    if len(texts):
        model, column, trusted = Known(known), texts["text"].combine_chunks(), texts["trusted"].to_numpy()
        for a, b in slices(column, PART_BYTES):
            grams = Grams(column.slice(a, b - a).to_pylist())
            sums = np.concatenate([[0], np.cumsum(model.surprise(grams, trusted[a:b]))])[np.append(0, grams.ends)]
            chars.append(np.diff(grams.ends, prepend=0))
            total.append(np.diff(sums))
    return pa.table({**{c: texts[c] for c in ("key", "lang", "trusted")}, "chars": np.concatenate(chars), "surprise": np.concatenate(total)})


def judged(
    docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    quantile: float = 0.99, prior_chars: int = 60,
) -> DataFrame:
    """Every document's perplexity and whether it passes: (key, perplexity, threshold, kept).

    ``trusted`` lists ids of documents known to be good. All of them train the model, and the ``quantile``
    of the perplexities of all of them is their language's threshold. A trusted document is judged by the
    counts of all others, as if the model had not seen it; only the discounts stay the same.
    Short texts say little: every text is scored as if ``prior_chars``
    characters of its language's usual surprise went before it. Documents without text or in a
    language without trusted ones have no perplexity and are kept. ``key`` is xxhash64 of id
    and text; rows equal in both are judged once.
    """
    chosen = staged(trusted.select(F.col(trusted.columns[0]).alias("id")).where("id is not null").distinct(), "trusted")
    few = chosen.count() <= BROADCAST_IDS
    chosen = chosen.withColumn("trusted", F.lit(True))
    rows = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"),
        F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"), F.col(text_col).alias("text"))
    rows = rows.where(F.length("text") > 0)
    marked = rows.join(F.broadcast(chosen) if few else chosen, "id", "left").withColumn("trusted", F.coalesce("trusted", F.lit(False)))
    model = language_model(marked.where("trusted").select(F.lit(0).cast("long").alias("block"), "lang", "text"))

    # A block has one language: its documents share most of their n-grams.
    sizes = staged(rows.groupBy("lang").agg((F.sum(F.octet_length("text")) / BLOCK_BYTES + 1).cast("long").alias("blocks")), "sizes")
    blocks = int(sizes.agg(F.sum("blocks")).first()[0] or 1)
    dealt = marked.join(F.broadcast(sizes), "lang").select(
        "key", "lang", "text", "trusted", F.xxhash64("lang", F.pmod(F.xxhash64("key"), F.col("blocks"))).alias("block")).repartition(2 * blocks, "block")
    asked = dealt.mapInArrow(_asked, "block bigint, lang string, gram bigint")
    answers = asked.join(model, ["lang", "gram"]).select("block", "gram", "n", "total", F.col("cut").cast("float"))
    scores = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _scored, "key bigint, lang string, trusted boolean, chars bigint, surprise double")
    known = staged(scores.dropDuplicates(["key"]), "scores")

    usual = known.groupBy("lang").agg((F.sum("surprise") / F.sum("chars")).alias("usual"))
    known = known.join(F.broadcast(usual), "lang").withColumn(
        "perplexity", F.exp((F.col("surprise") + prior_chars * F.col("usual")) / (F.col("chars") + prior_chars)))
    limits = known.where("trusted").groupBy("lang").agg(
        F.percentile_approx("perplexity", quantile, 10000).alias("threshold"))
    return known.join(F.broadcast(limits), "lang", "left").select(
        "key", "perplexity", "threshold", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias("kept"))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Documents labelled as good and not toxic, by every label they have."""
    return labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic")).where(
        "quality = 1 and toxic = 0").select("doc_id")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they are."""
    bad = judged(docs, trusted_ids(labels)).where("not kept").select("key")
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("row"))
    return rows.join(bad, "key", "left_anti").select("row.*")


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity and verdict of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = judged(docs, trusted_ids(spark.read.parquet(f"{root}/labels.parquet")))
    return docs.select("doc_id", "lang", F.xxhash64("doc_id", "text").alias("key")).join(found, "key", "left").select(
        "doc_id", "lang", "perplexity", "threshold", F.coalesce("kept", F.lit(True)).alias("kept"))
