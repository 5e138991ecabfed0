"""Link documents whose sets of word n-grams are nearly equal.

The overlap of two documents is an entry of the product of the sparse
matrix of documents by n-grams with its transpose. Only small blocks of that
product are computed: those of documents that can reach the threshold.

Which ones can follows from their sizes. Sets of at most n n-grams with a
Jaccard similarity of t or more differ in at most d = 2n(1 - t)/(1 + t) of
them. So if the n-grams are dealt by hash into more than d parts, at least
one part is equal in both. With p parts, p - d of them are. So a document can
leave out the p - d - 1 that most others hold, such as those of widely quoted
passages, and still meets each partner in another. Documents that share none of
the parts left are never compared. The others form candidate groups; within a
group overlap counts
add up over ranges of n-grams, and a block is left as soon as no pair in it
can still reach the bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.components import components
from matchlens.llm.lookup import GROUP_BYTES, block_cuts, in_groups, pack, unpack
from matchlens.llm.text import SpanHasher, all_chunks, mix, windows, words
from matchlens.session import new_run_dir

#: Keys in a block of the index, documents in a block of the product, and n-grams counted at once.
BLOCK_KEYS = 1 << 20
BLOCK_DOCS = 500
BLOCK_GRAMS = 4096
#: Rows that common n-grams are looked for in, and in how many of them such an n-gram occurs.
SAMPLE_DOCS = 2000
COMMON = 6
#: Candidates up to this number are broadcast, at 24 bytes each; more are joined by shuffling.
BROADCAST_ROWS = 1_000_000
_LAST = (1 << 63) - 1


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text in ascending order, and where each text's begin.

    A text with fewer words than length has its whole sequence as its one n-gram.
    """
    found = words(texts, lower=True)
    n = np.diff(found.first)
    hashes, at = windows(found, length)
    short = np.flatnonzero((n > 0) & (n < length))
    whole = SpanHasher(found.hashes)(found.first[short], found.first[short + 1])
    owner = np.concatenate([np.repeat(np.arange(len(n)), n)[at], short])
    hashes = np.concatenate([hashes, whole])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.searchsorted(owner[fresh], np.arange(len(n) + 1))


def _size_classes(most: int) -> np.ndarray:
    """Where size classes begin, each about a third larger than the one before."""
    edges = [1]
    while edges[-1] <= most:
        edges.append(max(edges[-1] + 1, edges[-1] * 4 // 3))
    return np.array(edges)


def part_keys(
    hashes: np.ndarray, first: np.ndarray, percent: int, common: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the parts of every set, the set and size class of each, and how many there are to spare.

    Near sets have more than that many of a set's keys in common.

    A set is dealt into parts once for its own size class and once for each
    larger class that a partner can be in. Parts of nothing but common
    n-grams are equal in many unrelated sets, so a set leaves them out if it
    has more other parts than may differ: one of those is then equal too.
    """
    rare = ~np.isin(hashes, common)
    n = np.diff(first)
    edges = _size_classes(int(n.max(initial=0)) * 100 // percent)
    own = np.searchsorted(edges, n, "right") - 1
    top = np.searchsorted(edges, n * 100 // percent, "right") - 1
    keys, owners, classes, spares = [], [], [], []
    for c in range(len(edges) - 1):
        differ = 2 * int(edges[c + 1] - 1) * (100 - percent) // (100 + percent)
        held = np.flatnonzero((own <= c) & (c <= top) & (n > 0))
        if not differ or not len(held):
            continue
        parts = differ * 5 // 4 + 2
        owner = np.repeat(held, n[held])
        at = np.repeat(first[held] - np.cumsum(n[held]) + n[held], n[held]) + np.arange(len(owner))
        grams = hashes[at]
        part = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        start = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(part.astype(np.int64), prepend=-1))
        salt = mix(np.uint64(c << 32) + part[start] + np.uint64(1))
        special = np.logical_or.reduceat(rare[at], start)
        spare = np.bincount(owner[start][special], minlength=len(n)) - differ - 1
        used = special | (spare[owner[start]] < 0)
        keys.append(mix(np.add.reduceat(mix(grams), start) + salt)[used])
        owners.append(owner[start][used])
        classes.append(np.full(len(owners[-1]), c))
        spares.append(np.maximum(spare, 0)[owners[-1]])
        # Where even the filled parts are too few, empty ones may be all that is equal.
        filled = np.bincount(owner[start], minlength=len(n))
        for i in np.flatnonzero((filled > 0) & (filled <= differ)):
            empty = np.setdiff1d(np.arange(parts), part[start][owner[start] == i])
            keys.append(mix(mix(np.uint64(c << 32) + empty.astype(np.uint64) + np.uint64(1))))
            owners.append(np.full(len(empty), i))
            classes.append(np.full(len(empty), c))
            spares.append(np.zeros(len(empty), np.int64))
    if not keys:
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none, none, none
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(classes), np.concatenate(spares)


def rarest(keys: np.ndarray, held: np.ndarray, owner: np.ndarray, size: np.ndarray, spare: np.ndarray) -> np.ndarray:
    """Which keys are left when every set gives up the ones to spare that are held most often."""
    order = np.lexsort((keys, -held.astype(np.int64), size, owner))
    start = np.flatnonzero((np.diff(owner[order], prepend=-1) != 0) | (np.diff(size[order], prepend=-1) != 0))
    place = np.arange(len(keys)) - np.repeat(start, np.diff(start, append=len(keys)))
    left = np.zeros(len(keys), bool)
    left[order] = place >= spare[order]
    return left


def _set_hash(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each whole set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0x5BD1E995)))])
    return mix(total[first[1:]] - total[first[:-1]]).view(np.int64)


def common_shingles(docs: DataFrame, length: int) -> np.ndarray:
    """Hashes of n-grams that occur in many texts of a sample of about SAMPLE_DOCS rows.

    They only make the search for candidates faster; results do not depend on them.
    """
    share = min(1.0, SAMPLE_DOCS / max(1, docs.count()))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in all_chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingle_sets(batch.column("text"), length)[0].view(np.int64))], names=["gram"]
            )

    drawn = F.pmod(F.xxhash64(F.lit(5), "text"), F.lit(1 << 20)) < int(share * (1 << 20))
    held = docs.where(drawn).select("text").mapInArrow(grams, "gram long").groupBy("gram").count()
    found = held.where(F.col("count") >= COMMON).select("gram").toArrow()
    return np.sort(found.column("gram").to_numpy().view(np.uint64))


def _keyed(docs: pa.Table, length: int, percent: int, common: np.ndarray):
    hashes, first = shingle_sets(docs.column("text").combine_chunks(), length)
    keys, *about = part_keys(hashes, first, percent, common)
    distinct, number = np.unique(keys, return_inverse=True)
    return first, _set_hash(hashes, first), distinct, number, *about


def _questions(docs: pa.Table, blocks: int, length: int, percent: int, common: np.ndarray) -> pa.Table:
    distinct = _keyed(docs, length, percent, common)[2]
    held = block_cuts(distinct, blocks)
    return pa.table(
        {
            "block": pa.array([b for b, _, _ in held], pa.int32()),
            "group_id": pa.array([docs.column("group_id")[0].as_py()] * len(held), pa.int64()),
            "keys": pa.array([pack(distinct[i:j]) for _, i, j in held], pa.binary()),
        }
    )


def _answers(asked: pa.Table) -> pa.Table:
    """For every key asked about, in how many groups it is, 255 standing for more too."""
    keys = [unpack(k, np.uint64) for k in asked.column("keys").to_pylist()]
    _, number, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    held = np.minimum(count, 255).astype(np.uint8)[number]
    return pa.table(
        {
            "group_id": asked.column("group_id"),
            "block": asked.column("block"),
            "held": [h.tobytes() for h in np.split(held, np.cumsum([len(k) for k in keys])[:-1])],
        }
    )


def _shared_keys(
    docs: pa.Table, answers: pa.Table, length: int, percent: int, common: np.ndarray
) -> pa.Table:
    """Size and hash of each document's set, and the rarest of its keys that other sets have too."""
    first, node, distinct, number, owner, size, spare = _keyed(docs, length, percent, common)
    low, high = np.full(len(distinct), _LAST), np.full(len(distinct), -_LAST)
    np.minimum.at(low, number, node[owner])
    np.maximum.at(high, number, node[owner])
    blocks = sorted(answers.to_pylist(), key=lambda row: row["block"])
    held = np.frombuffer(b"".join(row["held"] for row in blocks), np.uint8)
    known = ((held > 1) | (low < high))[number] & rarest(distinct[number], held[number], owner, size, spare)
    order = np.argsort(owner[known], kind="stable")
    offsets = np.searchsorted(owner[known][order], np.arange(len(first)))
    keys = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), distinct[number[known][order]].view(np.int64))
    return pa.table({"doc_id": docs.column("doc_id"), "n_shingles": np.diff(first), "node": node, "keys": keys})


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of a block of sets reach the threshold, by adding up overlaps over ranges of n-grams."""
    size = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), size)
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = held[column] > 1
    column = np.unique(column[common], return_inverse=True)[1]
    row = row[common]
    # overlap * (100 + percent) >= percent * (size of one + size of the other)
    bound = percent * np.add.outer(size, size)
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    left = np.bincount(row, minlength=len(sets))
    for start in range(0, int(column.max(initial=-1)) + 1, BLOCK_GRAMS):
        if not ((overlap + np.minimum.outer(left, left)) * (100 + percent) >= bound).any():
            break
        inside = (column >= start) & (column < start + BLOCK_GRAMS)
        incidence = np.zeros((len(sets), BLOCK_GRAMS), np.float32)
        incidence[row[inside], column[inside] - start] = 1
        overlap += incidence @ incidence.T
        left -= np.bincount(row[inside], minlength=len(sets))
    return overlap.astype(np.int64) * (100 + percent) >= bound


def _compare(block: pa.Table, length: int, percent: int) -> pa.Table:
    """Links that connect what is connected within a block: each set and the first it can reach."""
    hashes, first = shingle_sets(block.column("text").combine_chunks(), length)
    node = block.column("node").to_numpy()
    # A doc_id may stand for several texts; only the one that was meant has this hash.
    meant = np.flatnonzero(_set_hash(hashes, first) == node)
    place = meant[np.unique(node[meant], return_index=True)[1]]
    if not len(place):
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    near = linked([hashes[first[i] : first[i + 1]] for i in place], percent)
    label = np.arange(len(place))
    while True:
        least = np.minimum(label, np.where(near, label, len(place)).min(axis=1))
        least = least[least]
        if (least == label).all():
            break
        label = least
    moved = label != np.arange(len(place))
    return pa.table({"a": node[place][moved], "b": node[place][label[moved]]})


def group_similar(
    docs: DataFrame,
    length: int = 5,
    percent: int = 80,
    group_bytes: int = GROUP_BYTES,
    block_keys: int = BLOCK_KEYS,
) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of docs.

    Words are lower-cased from A to Z. Two rows are linked if percent or more
    of their distinct n-grams of length words are common to both;
    component_id is the smallest doc_id that links can reach. Null, empty
    and blank texts have no n-grams and are linked with nothing. A null
    doc_id comes after all others. Other columns are left out.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "similar")
    grouped, total = in_groups(docs, group_bytes)
    blocks = math.ceil(total / 20 / block_keys) or 1
    common = spark.sparkContext.broadcast(common_shingles(docs, length))
    answers = (
        grouped.groupBy("group_id")
        .applyInArrow(
            lambda t: _questions(t, blocks, length, percent, common.value), "block int, group_id long, keys binary"
        )
        .groupBy("block")
        .applyInArrow(_answers, "group_id long, block int, held binary")
    )
    grouped.groupBy("group_id").cogroup(answers.groupBy("group_id")).applyInArrow(
        lambda t, known: _shared_keys(t, known, length, percent, common.value),
        "doc_id long, n_shingles long, node long, keys array<long>",
    ).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    # Sets that share a key are candidates; a star around the smallest keeps their links few.
    keyed = sets.select("node", F.explode("keys").alias("key"))
    star = keyed.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("most")).where("b < most")
    candidates = components(keyed.join(star, "key").select(F.col("node").alias("a"), "b"))
    order = F.coalesce("doc_id", F.lit(_LAST))
    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("n_blocks"))
    sets.groupBy(F.col("node").alias("id")).agg(F.min(order).alias("first_id")).join(candidates, "id").join(
        sizes, "component"
    ).write.parquet(f"{folder}/candidates")
    chosen = spark.read.parquet(f"{folder}/candidates")
    chosen = F.broadcast(chosen) if chosen.count() <= BROADCAST_ROWS else chosen

    # Every two blocks of a candidate group meet once.
    own, other = F.pmod(F.xxhash64("id"), "n_blocks").cast("int"), F.sequence(F.lit(0), F.col("n_blocks") - 1)
    met = (
        docs.select(order.alias("first_id"), "text")
        .join(chosen, "first_id")
        .withColumn("own", own)
        .withColumn("other", F.explode(other))
        .where("n_blocks = 1 or own != other")
        .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), F.col("id").alias("node"), "text")
    )
    links = met.groupBy("component", "i", "j").applyInArrow(
        lambda t: _compare(t, length, percent), "a long, b long"
    )
    joined = components(links).withColumnRenamed("id", "node")
    marked = sets.select("doc_id", "n_shingles", "node").join(joined, "node", "left")
    marked = marked.withColumn("component", F.coalesce("component", "node"))
    least = marked.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    component = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return marked.join(least, "component", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return group_similar(spark.read.parquet(f"{data_dir}/documents.parquet"), length=3, percent=90)


def keep_one_of_each(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """docs without the rows that are linked, directly or not, to one with a smaller doc_id.

    Of rows with the same doc_id and group all stay.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "dropped")
    first = F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("first")
    found = group_similar(docs, length, percent).groupBy(F.col("doc_id").alias("_dropped")).agg(first)
    found.where("not first").select("_dropped").write.parquet(path)
    # Read from files, so Spark knows its size when it chooses how to join the texts with it.
    dropped = spark.read.parquet(path)
    return docs.join(dropped, docs["doc_id"].cast("long").eqNullSafe(F.col("_dropped")), "left_anti")
