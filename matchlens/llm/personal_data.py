"""Find and replace personal data, and the words that give it away.

Four kinds of protected entities are found by pattern: mail addresses, IP
addresses, payment cards and phone numbers. The words around them are looked
at as well. How much a word tells about an entity is estimated from
co-occurrence in the whole corpus, in which equal texts count once: most of
the texts that hold the word also hold the entity, and the two meet several
times as often as they would by chance. An entity found in a large share of
all texts therefore has no revealing words. Words that tell enough are
generalised like the entity wherever they stand, also in documents without it.

Everything is a column expression. A text is read by splitting it at the
matches, so positions are sums of lengths and count code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.session import new_run_dir

_LOCAL = r"[A-Za-z0-9._%+-]"
_NUMBER = r"\.[0-9]++"
#: Patterns by kind, in the order of results. They are possessive and start only where a
#: run of their characters begins or the last match ended, so long runs are read once.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": rf"(?:\G|(?<![0-9]))[0-9]++{_NUMBER}{_NUMBER}{_NUMBER}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Signs without which a text holds nothing of a kind, so that most texts need not be searched for it.
NEEDED = {"email": "@", "phone": "+"}
TERM = r"\p{L}+"
_NO_SPANS = "array<struct<start:int,end:int,found:string>>"
#: Matches of a text that are handled together. Arrays and texts are copied when they grow or are cut, so long ones
#: are treated in blocks of this many.
BLOCK = 256


def _is_email(found: Column) -> Column:
    return found.isNotNull()


def _is_ip(found: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


def _is_card(found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)


def _is_phone(found: Column) -> Column:
    return F.length(F.regexp_replace(found, "[^0-9]", "")).between(8, 15)


_VALID = {"email": _is_email, "ip": _is_ip, "card": _is_card, "phone": _is_phone}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    last = F.greatest(F.floor((F.size(items) - 1) / BLOCK), F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * BLOCK + 1, BLOCK))


def _running(items: Column, step: Callable[[Column, Column], Column]) -> Column:
    """0, then the results of step after each item."""

    def fill(begin: Column, block: Column) -> Column:
        done = F.aggregate(block, F.array(begin), lambda done, x: F.array_append(done, step(F.element_at(done, -1), x)))
        return F.slice(done, 2, BLOCK)

    def fill_all(items: Column) -> Column:
        return F.aggregate(
            _blocks(items),
            F.array(F.array(F.lit(0))),
            lambda done, block: F.array_append(done, fill(F.element_at(F.flatten(F.slice(done, -1, 1)), -1), block)),
        )

    return F.when(F.size(items) > 0, F.flatten(_let(items, fill_all))).otherwise(F.array(F.lit(0)))


def _cut(text: Column, pattern: str) -> Column:
    """The matches of a pattern, each with the gap before it; the last gap has no match."""
    return F.arrays_zip(
        F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")
    )


def spans(text: Column, pattern: str, valid: Callable[[Column], Column] = _is_email) -> Column:
    """Start, end (exclusive) and text of the valid matches, leftmost first, never overlapping."""

    def located(parts: Column) -> Column:
        ends = _running(parts, lambda at, p: at + F.length(p["gap"]) + F.coalesce(F.length(p["found"]), F.lit(0)))
        placed = F.zip_with(parts, F.slice(ends, 2, F.size(parts)), lambda p, end: F.struct(
            (end - F.length(p["found"])).alias("start"), end.alias("end"), p["found"].alias("found")
        ))
        return F.filter(placed, lambda s: F.coalesce(valid(s["found"]), F.lit(False)))

    none = F.array().cast(_NO_SPANS)
    return _let(_cut(text, pattern), lambda parts: F.when(F.size(parts) > 1, located(parts)).otherwise(none))


def _words_only(text: Column) -> Column:
    """text with spaces in place of mail addresses, the only entities with letters, so that words keep their positions."""
    blank = F.transform(
        _cut(text, PATTERNS["email"]),
        lambda p: F.concat(p["gap"], F.repeat(F.lit(" "), F.coalesce(F.length(p["found"]), F.lit(0)))),
    )
    return F.when(F.contains(text, F.lit("@")), F.array_join(blank, "")).otherwise(text)


def _entities(text: Column) -> Column:
    """A struct with the spans of each kind."""

    def found(kind: str, pattern: str) -> Column:
        possible = F.contains(text, F.lit(NEEDED.get(kind, "")))
        return F.when(possible, spans(text, pattern, _VALID[kind])).otherwise(F.array().cast(_NO_SPANS)).alias(kind)

    return F.struct(*(found(kind, pattern) for kind, pattern in PATTERNS.items()))


def _distinct_texts(held: DataFrame, folder: str) -> DataFrame:
    """The first row of each text; only keys are compared, so that the words of all texts need not be shuffled."""
    keys = held.select("row", "id")
    several = keys.groupBy("row").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    keys.join(several, "row").where("id > first").select("id").write.parquet(f"{folder}/copies")
    return held.join(held.sparkSession.read.parquet(f"{folder}/copies"), "id", "left_anti")


def revealing_terms(held: DataFrame, min_docs: int, threshold: float, min_lift: float) -> DataFrame:
    """Terms that reveal an entity.

    held has terms and entities of every distinct text. A term counts if
    min_docs texts or more hold it together with one entity, these are
    threshold or more of all texts that hold the term, and at least min_lift
    times as many as if the two met by chance.
    """
    texts = held.agg(F.count("*").alias("texts"))
    # A pair can't reach min_docs with a rarer entity, nor min_lift with a more common one.
    entities = (
        held.select(F.explode("entities").alias("entity"))
        .groupBy("entity")
        .agg(F.count("*").alias("entity_texts"))
        .where(F.col("entity_texts") >= min_docs)
        .join(F.broadcast(texts), F.col("entity_texts") * min_lift <= F.col("texts"))
    )
    pairs = (
        held.select("terms", F.explode("entities").alias("entity"))
        .join(entities, "entity")
        .select("entity", "entity_texts", "texts", F.explode("terms").alias("term"))
        .groupBy("term", "entity", "entity_texts", "texts")
        .agg(F.count("*").alias("together"))
        .where(F.col("together") >= min_docs)
    )
    counts = held.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    by_chance = F.col("n") * F.col("entity_texts") / F.col("texts")
    return (
        pairs.join(counts, "term")
        .where((F.col("together") >= threshold * F.col("n")) & (F.col("together") >= min_lift * by_chance))
        .select("term")
        .distinct()
    )


def _annotated(docs: DataFrame, min_docs: int, threshold: float, min_lift: float) -> DataFrame:
    """docs with one more column, _personal_data: the spans of each kind and of revealing terms."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "personal-data")
    text = F.coalesce(F.col("text"), F.lit(""))
    # Should two texts ever share a hash, one of them only stays out of the counts.
    row = F.xxhash64(text)
    words = F.array_distinct(F.regexp_extract_all(_words_only(text), F.lit(TERM), F.lit(0)))
    entities = F.concat(*(F.col(f"e.{kind}.found") for kind in PATTERNS))
    docs.select(row.alias("row"), text.alias("text"), _entities(text).alias("e")).select(
        "row",
        F.array_distinct(F.transform(words, F.lower)).alias("terms"),
        F.array_distinct(entities).alias("entities"),
        F.monotonically_increasing_id().alias("id"),
    ).write.parquet(f"{folder}/held")
    held = _distinct_texts(spark.read.parquet(f"{folder}/held"), folder)
    revealing_terms(held, min_docs, threshold, min_lift).write.parquet(f"{folder}/revealing")
    # Read from files, so Spark knows their sizes when it chooses how to join the words and texts with them.
    revealing = spark.read.parquet(f"{folder}/revealing")
    held.select(F.col("row").alias("_pd_row"), F.explode("terms").alias("term")).join(revealing, "term").groupBy(
        "_pd_row"
    ).agg(F.collect_set("term").alias("_pd_terms")).write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    marked = spans(_words_only(text), TERM, lambda word: F.array_contains(F.col("_pd_terms"), F.lower(word)))
    none = F.array().cast(_NO_SPANS)
    kinds = [F.col(f"_pd_e.{kind}").alias(kind) for kind in PATTERNS]
    term = F.when(F.col("_pd_terms").isNotNull(), marked).otherwise(none).alias("term")
    return (
        docs.withColumns({"_pd_row": row, "_pd_e": _entities(text)})
        .join(terms, "_pd_row", "left")
        .select(*(docs[c] for c in docs.columns), F.struct(*kinds, term).alias("_personal_data"))
    )


def _listed(kinds: list[str]) -> Column:
    """kind:start:end of all spans, by kind, then start, joined by commas."""

    def one(kind: str) -> Column:
        return F.transform(F.col(f"_personal_data.{kind}"), lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(one, kinds)), ",")


def find_personal_data(
    docs: DataFrame, min_docs: int = 3, threshold: float = 0.5, min_lift: float = 4.0
) -> DataFrame:
    """doc_id and _personal_data, the spans of every kind and of revealing terms, for each row of docs.

    A null or empty text has no spans. Repeated rows are each reported.
    """
    return _annotated(docs, min_docs, threshold, min_lift).select("doc_id", "_personal_data")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of personal data per document and where it stands."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    counts = [F.size(f"_personal_data.{kind}").cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_listed([*PATTERNS]), 256).alias("base_sha256"),
        _listed([*PATTERNS, "term"]).alias("spans"),
    )


def _replaced(text: Column, found: Column) -> Column:
    """text with the mark of each span in its place; spans that overlap an earlier one add no mark of their own."""

    def gaps(found: Column) -> Column:
        ends = _running(found, lambda at, s: F.greatest(at, s["end"]))
        closing = F.array(F.struct(F.length(text).alias("start"), F.length(text).alias("end"), F.lit("").alias("mark")))
        return F.zip_with(ends, F.concat(found, closing), lambda at, s: F.struct(
            at.alias("begin"), F.greatest(at, s["start"]).alias("end"), F.when(s["start"] >= at, s["mark"]).otherwise("").alias("mark")
        ))

    def joined(block: Column) -> Column:
        begin = F.get(block, F.lit(0))["begin"]
        part = F.substring(text, begin + 1, F.element_at(block, -1)["end"] - begin)
        return _let(F.struct(part.alias("part"), begin.alias("begin"), block.alias("gaps")), lambda b: F.array_join(
            F.transform(b["gaps"], lambda g: F.concat(
                F.substring(b["part"], g["begin"] - b["begin"] + 1, g["end"] - g["begin"]), g["mark"]
            )), ""
        ))

    clean = _let(_let(found, gaps), lambda gaps: F.array_join(F.transform(_blocks(gaps), joined), ""))
    return F.when(F.size(found) > 0, clean).otherwise(text)


def remove_personal_data(
    docs: DataFrame, min_docs: int = 3, threshold: float = 0.5, min_lift: float = 4.0
) -> DataFrame:
    """docs with every entity and revealing term replaced by its kind, such as [email]; null stays null."""

    def marked(kind: str) -> Column:
        mark = F.lit(f"[{kind}]").alias("mark")
        return F.transform(f"_personal_data.{kind}", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), mark))

    found = F.array_sort(F.concat(*map(marked, [*PATTERNS, "term"])))
    return (
        _annotated(docs, min_docs, threshold, min_lift)
        .withColumn("_pd_found", found)
        .withColumn("text", _replaced(F.col("text"), F.col("_pd_found")))
        .select(*docs.columns)
    )
