"""Mix documents so that each source reaches its target share of the words.

Within a source longer documents are worth more repeats than short ones: the
expected number of copies of a document grows with the binary digits of its
word count, up to a limit, and is scaled so that the source meets its target.
Its whole part gives certain copies. The rest is a sample without replacement
by Pareto order sampling: each document draws a uniform number, its odds are
divided by the odds of the document's own inclusion probability, and the
lowest ranks are taken until the source has reached its words.

The draws are hashes of the rows, so reruns agree. The rank at which a
source stops comes from a histogram of ranks, followed by an exact running
sum inside the one bucket that holds the boundary, so no source is ever
sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.session import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Ranks are compared in this many steps before the exact look at one of them.
BUCKETS = 1 << 16


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], share: float, most: float
) -> DataFrame:
    """Per source: source_size and target.

    Sources in code point order, null last, take the weights in turn. They
    split share times all words by weight; a target stops at most times the
    source's size and the excess goes to the others, again by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.get(F.array(*map(F.lit, weights)), turn).cast("double")
    limit = most * F.col("source_size")
    # Like vessels of width weight filled to one level: the lowest are full first.
    by_height = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    below = by_height.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_height.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(below), F.lit(0.0))
    width = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(below), F.lit(0.0))
    open_level = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumns({"weight": weight, "limit": limit})
        .withColumn("level", left / width)
        .withColumn("level", F.max(open_level).over(whole))
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
        .select("source", "source_size", "target")
    )


def _chances(sized: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """Per source and number of digits: certain copies and the chance of one more, beside the source's target.

    ``wanted`` is the number of words that the source's sample has to bring.
    """
    words = sized.groupBy("source", "digits").agg(F.sum("size").alias("words"))
    # Documents with the most digits reach the limit first; the others share what is left by their digits.
    longest = Window.partitionBy("source").orderBy(F.desc("digits"))
    below = longest.rowsBetween(Window.unboundedPreceding, -1)
    whole = longest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.col("target") - most * F.coalesce(F.sum("words").over(below), F.lit(0))
    width = F.sum(F.col("words") * F.col("digits")).over(longest.rowsBetween(0, Window.unboundedFollowing))
    copies = F.when(F.col("source_size") == 0, 0.0).otherwise(
        F.least(F.lit(float(most)), F.coalesce(F.col("level") * F.col("digits"), F.lit(float(most))))
    )
    certain, rest = F.floor(F.col("expected") + 1e-9), F.col("expected") - F.col("certain")
    return (
        words.join(targets.alias("t"), words["source"].eqNullSafe(F.col("t.source")))
        .select(words["source"], "digits", "words", "source_size", "target")
        .withColumn("level", F.try_divide(left, width))
        .withColumn("level", F.max(F.when(F.col("level") * F.col("digits") < most, F.col("level"))).over(whole))
        .withColumn("expected", copies)
        .withColumn("certain", certain)
        .withColumn("chance", F.when(rest > 1e-9, rest).otherwise(0.0))
        .withColumn("wanted", F.sum(F.col("chance") * F.col("words")).over(whole))
        .drop("words", "level", "expected")
    )


def _sized(docs: DataFrame, seed: int) -> dict[str, Column]:
    """Number of words of each row, the binary digits of that number, and a random number between 0 and 1."""
    drawn = F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]).bitwiseAND((1 << 52) - 1)
    words = F.coalesce(F.regexp_count(docs["text"], F.lit(WORD)), F.lit(0)).cast("long")
    return {"size": words, "digits": F.length(F.bin(words)), "draw": (drawn + 0.5) / float(1 << 52)}


def _rank(draw: Column, chance: Column) -> Column:
    """Random odds over inclusion odds, squeezed into 0 to 1 without changing the order."""
    odds = draw * (1 - chance)
    return odds / (odds + (1 - draw) * chance)


def _same_kind(sized: DataFrame, plan: DataFrame) -> Column:
    return sized["source"].eqNullSafe(plan["source"]) & (sized["digits"] == plan["digits"])


def _stops(sized: DataFrame, chances: DataFrame) -> DataFrame:
    """Where each source's sample ends: all buckets before stop_bucket and ranks up to stop_rank."""
    ranked = (
        sized.join(chances.where("chance > 0"), _same_kind(sized, chances))
        .select(sized["source"], "size", "wanted", _rank(F.col("draw"), F.col("chance")).alias("rank"))
        .withColumn("bucket", F.floor(F.col("rank") * BUCKETS))
    )
    by_bucket = Window.partitionBy("source").orderBy("bucket")
    boundary = (
        ranked.groupBy("source", "bucket", "wanted")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(by_bucket) - F.col("words"))
        .where("before < wanted and before + words >= wanted")
        .select(F.col("source").alias("at_source"), F.col("bucket").alias("at_bucket"), "before")
    )
    by_rank = Window.partitionBy("source").orderBy("rank")
    same = F.col("source").eqNullSafe(F.col("at_source")) & (F.col("bucket") == F.col("at_bucket"))
    # The last document may overshoot: it is taken if the total then ends nearer to the target.
    return (
        ranked.join(boundary, same)
        .groupBy("source", "bucket", "rank", "wanted", "before")
        .agg(F.sum("size").alias("words"))
        .withColumn("total", F.col("before") + F.sum("words").over(by_rank))
        .groupBy("source", F.col("bucket").alias("stop_bucket"))
        .agg(F.max(F.expr("if(2 * total - words <= 2 * wanted, rank, null)")).alias("stop_rank"))
    )


def _mixed(
    docs: DataFrame, weights: tuple[float, ...], share: float, most: float, seed: int
) -> DataFrame:
    """docs with one more column, _mix: size, source_size, target and copies of each row."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "source-mix")
    docs.select(F.col("source").cast("string"), *(c.alias(n) for n, c in _sized(docs, seed).items())).write.parquet(
        f"{folder}/sizes"
    )
    sized = spark.read.parquet(f"{folder}/sizes")
    targets = source_targets(sized, weights, share, most)
    _chances(sized, targets, most).write.parquet(f"{folder}/chances")
    chances = spark.read.parquet(f"{folder}/chances")
    _stops(sized, chances).write.parquet(f"{folder}/stops")
    stops = spark.read.parquet(f"{folder}/stops").alias("s")
    # A few rows per source, read from files, so Spark broadcasts them exactly if they are small.
    plan = chances.join(stops, chances["source"].eqNullSafe(F.col("s.source")), "left").select(
        chances["source"].alias("_source"), F.struct(
            "digits", "source_size", "target", "certain", "chance", "stop_bucket", "stop_rank"
        ).alias("_plan")
    )
    own, p = _sized(docs, seed), (lambda name: F.col(f"_plan.{name}"))
    rank = _rank(F.col("_own.draw"), p("chance"))
    bucket = F.floor(rank * BUCKETS)
    extra = (bucket < p("stop_bucket")) | ((bucket == p("stop_bucket")) & (rank <= p("stop_rank")))
    copies = p("certain").cast("int") + F.when((p("chance") > 0) & extra, 1).otherwise(0)
    mix = F.struct(F.col("_own.size").alias("size"), p("source_size").alias("source_size"),
                   p("target").alias("target"), copies.alias("copies"))
    return (
        docs.withColumn("_own", F.struct(*(c.alias(n) for n, c in own.items())))
        .join(plan, docs["source"].cast("string").eqNullSafe(F.col("_source")) & (F.col("_own.digits") == p("digits")))
        .select(*(docs[c] for c in docs.columns), mix.alias("_mix"))
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """The columns doc_id, size, source_size, target and copies for every row of docs.

    size counts the words of the text, 0 for null or empty ones. copies is
    how often the mix takes the row. Rows equal in doc_id and text draw the
    same number and are taken together. Empty input gives no rows; sources
    without words have target 0 and give no copies.
    """
    return _mixed(docs, weights, share, most, seed).select("doc_id", "_mix.*")


def repeat_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """The mixed collection: every row as often as the mix takes it, with the columns of docs."""
    mixed = _mixed(docs, weights, share, most, seed)
    return mixed.withColumn("_mix", F.explode(F.array_repeat(F.lit(1), F.col("_mix.copies")))).drop("_mix")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, repeats counted."""
    mixed = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.withColumn("taken", F.col("size") * F.col("copies"))
