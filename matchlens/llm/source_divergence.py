"""Audit how the sources of each language differ in their words.

Words are compared by their share of all words, smoothed and in whole
parts of a billion, so results are exact. Two questions are answered for every
source: how far it lies from each other source of its language, and which
words set it apart from the language as a whole.

The second one never looks at single words until the end. Words that occur
equally often in the source and equally often in the language have the same
value, so they are counted as one cell. Cells are valued, cells of equal
value are merged and ranked, and only those that reach the wanted ranks are
expanded into their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.llm.text import all_chunks
from matchlens.llm.tokens import LOWER, cut
from matchlens.session import new_run_dir

#: A term is a run of ASCII letters and of characters beyond ASCII.
_TERM = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
#: Counts that a task holds before it passes them on.
HELD_COUNTS = 1_000_000
#: Shares (sources times terms) that are compared in one task.
BLOCK_SHARES = 1 << 17
_KEY = ["lang", "source", "term"]
_COUNTS = "lang string, source string, term string, n long, docs long"


def _count(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of every term of a few texts, by language and source."""
    terms, row = cut(batch.column("text"), _TERM, LOWER)
    coded = terms.dictionary_encode()
    size = max(1, len(coded.dictionary))
    pair, n = np.unique(row * size + coded.indices.to_numpy(), return_counts=True)
    return pa.table(
        {
            "lang": batch.column("lang").take(pa.array(pair // size)),
            "source": batch.column("source").take(pa.array(pair // size)),
            "term": coded.dictionary.take(pa.array(pair % size)).cast(pa.string()),
            "n": n,
            "docs": np.ones(len(n), np.int64),
        }
    )


def _merge(parts: list[pa.Table]) -> pa.Table:
    summed = pa.concat_tables(parts).group_by(_KEY).aggregate([("n", "sum"), ("docs", "sum")])
    return summed.select([*_KEY, "n_sum", "docs_sum"]).rename_columns([*_KEY, "n", "docs"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a partition, merged as far as they fit in memory."""
    parts: list[pa.Table] = []
    for batch in all_chunks(batches):
        parts.append(_merge([_count(batch)]))
        if sum(p.num_rows for p in parts) > HELD_COUNTS:
            parts = [_merge(parts)]
            if parts[0].num_rows > HELD_COUNTS // 2:
                yield from parts.pop().to_batches()
    if parts:
        yield from _merge(parts).to_batches()


def _kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """lang, term, number, n and in_sources (source, n) of the terms in at least min_docs documents of a language."""
    return (
        docs.mapInArrow(_count_terms, _COUNTS)
        # Dealt by term once; both groupings below then need no further shuffle.
        .repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term")
        .agg(
            F.sum("docs").alias("docs"),
            F.sum("n").alias("n"),
            F.collect_list(F.struct("source", "n")).alias("in_sources"),
        )
        .where(F.col("docs") >= min_docs)
        .select("lang", "term", F.monotonically_increasing_id().alias("number"), "n", "in_sources")
    )


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of n in total, in parts of a billion; decimals, as counts may be large."""
    part = F.lit(1_000_000_000).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)")
    return 1 + F.call_function("div", part, F.nullif((total + 2 * terms).cast("decimal(20,0)"), F.lit(0)))


def _distance(p: Column, q: Column) -> Column:
    """Squared difference over the sum, rounded down; p and q are at most a billion and one."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _groups(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Every source of every language with its total, that of its language, and the number of kept terms."""
    totals = kept.select("lang", F.inline("in_sources")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    return (
        docs.select("lang", "source")
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"])
    )


def _typical_words(kept: DataFrame, groups: DataFrame, top: int, folder: str) -> DataFrame:
    """The top terms that each source uses more than its language, found through cells of equal counts."""
    spark = kept.sparkSession
    cell = ["lang", "source", "n", "lang_n"]
    counts = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("in_sources"))
    p = _share(F.col("n"), F.col("total"), F.col("terms"))
    q = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    cells = counts.groupBy(cell).agg(F.count("*").alias("held")).join(groups, ["lang", "source"])
    cells.select(*cell, "held", p.alias("p"), q.alias("q")).where("p > q").withColumn(
        "value", _distance(F.col("p"), F.col("q"))
    ).write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    reached = (
        cells.groupBy("lang", "source", "value")
        .agg(F.sum("held").alias("held"))
        # Each value holds a term at least, so no later value can reach the wanted ranks.
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= top)
        .withColumn("before", F.sum("held").over(best) - F.col("held"))
        .where(F.col("before") < top)
        .select("lang", "source", "value")
    )
    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term")
    return (
        counts.join(cells.join(reached, ["lang", "source", "value"]).select(*cell, "value"), cell)
        .withColumn("rank", F.row_number().over(ranks))
        .where(F.col("rank") <= top)
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    )


def _compare(shares: pa.Table, sources: pa.Table) -> pa.Table:
    """Distances between all sources of a language over one block of its terms."""
    names = sources.column("source").combine_chunks()
    terms, place = np.unique(shares.column("number").to_numpy(), return_inverse=True)
    share = np.repeat(sources.column("base").fill_null(0).to_numpy()[:, None], len(terms), axis=1)
    share[pc.index_in(shares.column("source"), value_set=names).to_numpy(), place] = shares.column("p").to_numpy()
    value = np.zeros((len(names), len(names)), np.int64)
    for i in range(len(names) - 1 if len(terms) else 0):
        apart = share[i + 1 :] - share[i]
        value[i, i + 1 :] = (apart * apart // (share[i + 1 :] + share[i])).sum(axis=1)
    value += value.T
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = pa.repeat(sources.column("lang")[0], len(one))
    return pa.table([lang, names.take(pa.array(one)), names.take(pa.array(other)), value[one, other]],
                    names=["lang", "source", "item", "value"])


def _distances(kept: DataFrame, groups: DataFrame, block_shares: int) -> DataFrame:
    """Every other source of the same language, the farthest first."""
    blocks = F.ceil(F.max("terms") * F.count("*") / block_shares)
    blocks = groups.groupBy("lang").agg(F.greatest(blocks, F.lit(1)).cast("int").alias("blocks"))
    shares = (
        kept.join(blocks, "lang")
        .select("lang", (F.col("number") % F.col("blocks")).cast("int").alias("block"), "number", F.inline("in_sources"))
        .join(groups, ["lang", "source"])
        .select("lang", "block", "number", "source", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"))
    )
    sources = groups.join(blocks, "lang").select(
        "lang",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        "source",
        _share(F.lit(0), F.col("total"), F.col("terms")).alias("base"),
    )
    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (
        shares.groupBy("lang", "block")
        .cogroup(sources.groupBy("lang", "block"))
        .applyInArrow(_compare, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ranks).alias("rank"))
    )


def divergence(
    docs: DataFrame, min_docs: int = 10, top: int = 10, block_shares: int = BLOCK_SHARES
) -> DataFrame:
    """lang, source, part, item, value and rank for every source of every language in docs.

    Rows of part "pair" give the distance to each other source of the
    language, those of part "term" the top words that the source uses more
    than its language does. Only words in at least min_docs documents of a
    language count. Null texts have no words; a null lang or source counts
    as an empty one. Every row of docs counts as a document, repeated ones
    too. Ties rank by item in byte order. A language with a single source
    has no pairs, and one without kept words has distances of 0. Other
    columns are left out, and an empty table gives no rows.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "divergence")
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    _kept_terms(docs, min_docs).write.parquet(f"{folder}/terms")
    kept = spark.read.parquet(f"{folder}/terms")
    _groups(docs, kept).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    return _distances(kept, groups, block_shares).unionByName(_typical_words(kept, groups, top, folder))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every source of the documents differs from its language and from the other sources."""
    return divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
