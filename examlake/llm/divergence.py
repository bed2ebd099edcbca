"""How far the sources of a corpus differ in the words they use.

Arrow kernels count the terms of every source inside the tasks. The merged counts
are dealt out in shards, matrices of terms by sources, and each shard adds its part to the
divergence of every two sources. All numbers are integers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlake.llm.staging import staged
from examlake.llm.texts import slices

#: What lies between terms: every ASCII character that is no letter.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Terms of one shard, and cells of a matrix worked on at once.
SHARD_TERMS, CELLS = 1 << 14, 1 << 20
#: Shares are counted in parts of a thousand million.
WHOLE = 1_000_000_000
COUNTS = "lang string, source string, term string, n bigint, docs bigint"


def term_counts(texts: pa.Array, group: np.ndarray) -> tuple[np.ndarray, pa.Array, pa.Array, pa.Array]:
    """Group, term, occurrences and texts with the term, for every term of each group of texts."""
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BETWEEN)
    terms = split.flatten().dictionary_encode()
    table = pa.table({"text": pc.list_parent_indices(split), "term": terms.indices})
    table = table.group_by(["text", "term"]).aggregate([([], "count_all")])
    table = table.append_column("group", pa.array(group[table["text"].to_numpy()]))
    table = table.group_by(["group", "term"]).aggregate([("count_all", "sum"), ("count_all", "count")]).combine_chunks()
    names = terms.dictionary.take(table["term"].combine_chunks())
    found = pc.not_equal(names, "")  # splitting leaves empty ends
    return tuple(x.filter(found) for x in (
        table["group"], names, table["count_all_sum"], table["count_all_count"]))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, text) -> partial counts, and a row without a term for every group."""
    for batch in batches:
        for a, b in slices(batch.column(2)):
            part = batch.slice(a, b - a)
            keys = pa.table({"lang": part.column(0), "source": part.column(1), "row": np.arange(b - a)})
            firsts = keys.group_by(["lang", "source"]).aggregate([("row", "min")])
            firsts = firsts.append_column("group", pa.array(np.arange(len(firsts))))
            keys = keys.join(firsts, ["lang", "source"]).sort_by("row")
            group, term, n, docs = term_counts(part.column(2), keys["group"].to_numpy())
            groups = firsts["row_min"].take(group).combine_chunks()
            nothing = pa.array(np.zeros(len(firsts), np.int64))
            at = pa.concat_arrays([groups, firsts["row_min"].combine_chunks()])
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(at), part.column(1).take(at),
                pa.chunked_array([*_chunks(term), pa.nulls(len(firsts), pa.string())]).combine_chunks(),
                pa.chunked_array([*_chunks(n), nothing]).combine_chunks(),
                pa.chunked_array([*_chunks(docs), nothing]).combine_chunks()], ["lang", "source", "term", "n", "docs"])


def _chunks(column: pa.Array | pa.ChunkedArray) -> list[pa.Array]:
    return column.chunks if isinstance(column, pa.ChunkedArray) else [column]


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's share in parts of WHOLE, each term counted twice more than it occurs; never 0."""
    wide = (n.cast("decimal(20,0)") + 2) * F.lit(WHOLE).cast("decimal(10,0)")  # beyond 64 bits in a large corpus
    return F.call_function("div", wide, (total + 2 * terms).cast("decimal(20,0)")) + 1


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compared(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """One shard's counted terms and all sources of its language -> its part in the divergence of every two sources."""
    names = groups["source"].to_pylist()
    column = {name: i for i, name in enumerate(names)}
    size, rest = groups["size"][0].as_py(), groups["rest"].to_numpy()
    row = terms["place"].to_numpy()
    at = np.fromiter((column[x] for x in terms["source"].to_pylist()), np.int64, len(terms))
    p = terms["p"].to_numpy()
    order = np.argsort(row, kind="stable")
    row, at, p = row[order], at[order], p[order]
    total = np.zeros((len(names), len(names)), np.int64)
    step = max(1, CELLS // len(names))
    for first in range(0, size, step):
        a, b = np.searchsorted(row, [first, first + step])
        shares = np.repeat(rest[:, None], min(step, size - first), 1)
        shares[at[a:b], row[a:b] - first] = p[a:b]
        for i in range(len(names) - 1):
            others = shares[i + 1 :]
            total[i, i + 1 :] += ((others - shares[i]) ** 2 // (others + shares[i])).sum(1)
    i, j = np.triu_indices(len(names), 1)
    source = groups["source"].combine_chunks()
    return pa.table({"lang": pa.repeat(groups["lang"][0], len(i)), "a": source.take(pa.array(i)), "b": source.take(pa.array(j)),
                     "value": total[i, j]})


def divergences(
    docs: DataFrame, source_col: str = "source", lang_col: str = "lang", text_col: str = "text",
    least_docs: int = 10, top_terms: int = 10,
) -> DataFrame:
    """Every source's divergence from the others of its language, and the terms that mark it.

    A term is a run of ASCII letters, in lower case, and characters beyond ASCII, as they are. Each
    language keeps the terms that at least ``least_docs`` of its documents have. With p and q the
    shares of a term in two sources, the divergence sums (p - q)^2 / (p + q), rounded down,
    over all kept terms. Nulls in any of the three columns count as empty; other columns are ignored.

    Returns lang, source, part, item, value, rank. Part ``pair``: item is another source, value the
    divergence from it. Part ``term``: the ``top_terms`` terms that are more frequent in the source than in its
    language and add most to its divergence from that. Ranks begin at 1 with the largest value, ties by item.
    A language without kept terms has divergences of 0; an empty table gives no rows.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in (
        (lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = rows.mapInArrow(_counted, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    counts = counts.withColumns({"all": F.sum("n").over(term), "spread": F.sum("docs").over(term)})
    # Rows without a term stand for their group, which may have no other.
    counts = staged(counts.where(F.col("term").isNull() | (F.col("spread") >= least_docs)).drop("docs", "spread"), "terms")

    kept = counts.where("term is not null")
    vocabulary = kept.select("lang", "term", "all").distinct()
    langs = counts.select("lang").distinct().join(
        vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_total")), "lang", "left").select(
        "lang", F.coalesce("terms", F.lit(0)).alias("terms"), F.coalesce("lang_total", F.lit(0)).alias("lang_total"))
    groups = staged(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang"), "sources")
    shares = kept.join(groups, ["lang", "source"]).withColumns({
        "p": share(F.col("n"), F.col("total"), F.col("terms")), "q": share(F.col("all"), F.col("lang_total"), F.col("terms"))})

    def ranked(found: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    marks = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    marks = ranked(marks, "term").where(F.col("rank") <= top_terms)

    # Terms are dealt to shards by their hashes and numbered within them.
    shards = F.floor(F.col("terms") / SHARD_TERMS) + 1
    dealt = vocabulary.join(langs, "lang").select("lang", "term", F.pmod(F.xxhash64("term"), shards).alias("shard"))
    place = F.row_number().over(Window.partitionBy("lang", "shard").orderBy("term")) - 1
    dealt = staged(dealt.withColumn("place", place), "shards")
    cells = shares.select("lang", "term", "source", "p").join(dealt, ["lang", "term"]).select("lang", "shard", "source", "place", "p")
    sizes = dealt.groupBy("lang", "shard").agg(F.count("*").alias("size"))
    # Every shard needs all sources; one that does not have a term has the same share of it as of any other it lacks.
    sides = groups.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), shards - 1))).join(sizes, ["lang", "shard"], "left")
    sides = sides.select(F.col("lang").alias("lang"), F.col("shard").alias("shard"), "source", F.coalesce("size", F.lit(0)).alias("size"),
                         F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0).alias("rest"))
    parts = cells.groupBy("lang", "shard").cogroup(sides.groupBy("lang", "shard")).applyInArrow(
        _compared, "lang string, a string, b string, value bigint")
    pairs = parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = pairs.select("lang", both.alias("x"), "value").select("lang", "x.source", "x.item", "value")
    return ranked(pairs, "pair").unionByName(marks)


def source_divergences(spark: SparkSession, root: str) -> DataFrame:
    """Divergences between the sources of all documents, and the terms that mark each source."""
    return divergences(spark.read.parquet(f"{root}/documents.parquet"))
