"""Percentile of each player against a fixed population of peers.

With ``n`` non-null peer values, ``lt`` of them below the player's value and
``eq`` equal to it, the percentile is ``(lt + (eq + 2) / 2) / (n + 1)``: the
player is ranked as if inserted alone into the peers, ties sharing the
average rank. A null value has no percentile; a player without peers gets
1.0. Players being ranked never affect each other.

Peers are grouped into cohorts (by default playlist and actual tier). The
population is small by construction (a quota per stratum), so each cohort's
sorted values are broadcast and every player is ranked where it lies, with
no shuffle of player rows. Above a size limit the exact plan switches to a
value histogram with a running sum per cohort, which has no bound at all.
The approximate variant broadcasts a fixed number of quantiles per cohort
instead of its values, so its size does not grow with the peers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.functions import nan_to_null

COHORT = ["playlist_id", "tier"]
PEER_METRICS = ["stats_core_goals", "stats_core_saves", "stats_core_assists"]
# Largest number of peer values (rows × metrics) broadcast to rank players in place.
MAX_BROADCAST_VALUES = 20_000_000
SKETCH_POINTS = 200
SKETCH_ACCURACY = 10_000


def _value(c: str) -> Column:
    return nan_to_null(F.col(c).cast("double"))


def _formula(lt: Column, eq: Column, n: Column, v: Column) -> Column:
    return F.when(v.isNotNull(), (lt + (eq + 2) / 2) / (n + 1))


def cohort_arrays(peers: DataFrame, metrics: list[str], cohort: list[str] = COHORT) -> DataFrame:
    """Per cohort: its row count ``n_peers`` and the sorted non-null values of each metric."""
    return peers.groupBy(*cohort).agg(
        F.count(F.lit(1)).alias("n_peers"),
        *[F.array_sort(F.collect_list(_value(m))).alias(f"_v{i}") for i, m in enumerate(metrics)],
    )


def _pct_from_array(arr: Column, v: Column) -> Column:
    """Percentile of ``v`` against the peer values ``arr``: one filter pass counts ``lt``;
    removing ``v`` (a native array function) gives ``eq``. Measured faster than placing
    ``v`` by sorting the cohort's values for every player."""
    lt = F.size(F.filter(arr, lambda x: x < v))
    eq = F.size(arr) - F.size(F.array_remove(arr, v))
    return _formula(lt, eq, F.size(arr), v)


def _ranked_in_place(probes: DataFrame, peers: DataFrame, metrics, cohort, names) -> DataFrame:
    arrays = cohort_arrays(peers, metrics, cohort)
    joined = probes.join(F.broadcast(arrays), cohort, "left")
    empty = F.array().cast("array<double>")
    pcts = [
        _pct_from_array(F.coalesce(F.col(f"_v{i}"), empty), _value(m)).alias(names[i])
        for i, m in enumerate(metrics)
    ]
    drop = [f"_v{i}" for i in range(len(metrics))]
    return joined.select(
        *[c for c in joined.columns if c not in drop and c != "n_peers"],
        F.coalesce(F.col("n_peers"), F.lit(0)).alias("n_peers"),
        *pcts,
    )


def _long_ranks(probes, peers, metrics, cohort, keys) -> DataFrame:
    """Exact ranks without any broadcast: one row per probe and metric with a non-null value
    (``keys``, ``metric`` index, ``value``, ``n``, ``pct``).

    Peer values are counted per (cohort, metric, value); the probes' distinct
    values join them with weight 0; a running sum per (cohort, metric) gives
    ``lt``, the partition sum ``n``; an equi-join brings the ranks back.
    """
    def long(df, with_keys):
        pairs = F.explode(F.array(*[
            F.struct(F.lit(i).alias("metric"), _value(m).alias("value")) for i, m in enumerate(metrics)
        ]))
        cols = (keys if with_keys else []) + cohort
        return df.select(*cols, pairs.alias("mv")).select(*cols, "mv.metric", "mv.value").where(
            F.col("value").isNotNull()
        )

    # As in a join on the cohort, peers without a full cohort are nobody's peers.
    peer_counts = long(peers.dropna(subset=cohort), False).groupBy(*cohort, "metric", "value").agg(
        F.count(F.lit(1)).alias("w")
    )
    probe_long = long(probes, True)
    probe_values = probe_long.select(*cohort, "metric", "value").distinct().withColumn(
        "w", F.lit(0).cast("bigint")
    )
    hist = peer_counts.unionByName(probe_values).groupBy(*cohort, "metric", "value").agg(
        F.sum("w").alias("eq")
    )
    part = Window.partitionBy(*cohort, "metric")
    before = part.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("lt", F.coalesce(F.sum("eq").over(before), F.lit(0))).withColumn(
        "n", F.sum("eq").over(part)
    )
    # A probe whose cohort has no peers joins no histogram row with n > 0: n is 0, pct 1.0.
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"h.{c}")) for c in [*cohort, "metric", "value"]]
    return probe_long.alias("p").join(hist.alias("h"), same).select(
        *[F.col(f"p.{k}") for k in keys], "p.metric", "p.value", F.col("n").cast("bigint").alias("n"),
        _formula(F.col("lt"), F.col("eq"), F.col("n"), F.col("p.value")).alias("pct"),
    )


def _ranked_by_histogram(probes, peers, metrics, cohort, names, keys) -> DataFrame:
    scored = _long_ranks(probes, peers, metrics, cohort, keys)
    wide = scored.groupBy(*keys).agg(*[
        F.max(F.when(F.col("metric") == i, F.col("pct"))).alias(names[i]) for i in range(len(metrics))
    ])
    sizes = peers.groupBy(*cohort).agg(F.count(F.lit(1)).alias("n_peers"))
    out = probes.join(sizes, cohort, "left").join(wide, keys, "left")
    return out.select(
        *[c for c in probes.columns],
        F.coalesce(F.col("n_peers"), F.lit(0)).alias("n_peers"),
        *[F.col(n) for n in names],
    )


def peer_percentiles(
    probes: DataFrame,
    peers: DataFrame,
    metrics: list[str] = PEER_METRICS,
    cohort: list[str] = COHORT,
    names: list[str] | None = None,
    keys: list[str] = ("replay_id", "slot"),
    max_broadcast_values: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Adds ``n_peers`` and one percentile column per metric to ``probes``.

    ``names`` defaults to ``pct_<leaf>`` for ``stats_<group>_<leaf>`` metrics.
    """
    names = names or [_short(m) for m in metrics]
    if peers.count() * len(metrics) <= max_broadcast_values:
        return _ranked_in_place(probes, peers, metrics, cohort, names)
    return _ranked_by_histogram(probes, peers, metrics, cohort, names, list(keys))


def _short(metric: str) -> str:
    return "pct_" + metric.split("_", 2)[-1]


def approx_peer_percentiles(
    probes: DataFrame,
    peers: DataFrame,
    metrics: list[str] = PEER_METRICS,
    cohort: list[str] = COHORT,
    names: list[str] | None = None,
    points: int = SKETCH_POINTS,
    accuracy: int = SKETCH_ACCURACY,
    max_broadcast_values: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """As ``peer_percentiles`` within about ``1 / (2 × points)``, from a quantile sketch.

    Each cohort is summarised by ``points`` evenly spaced quantiles per metric
    (a mergeable sketch built with partial aggregation); the counts below and
    at a value are read off the sketch and scaled by the exact count ``n``.
    """
    names = names or [_short(m) for m in metrics]
    qs = [(i + 0.5) / points for i in range(points)]
    sketch = peers.groupBy(*cohort).agg(
        F.count(F.lit(1)).alias("n_peers"),
        *[F.count(_value(m)).alias(f"_n{i}") for i, m in enumerate(metrics)],
        *[
            F.percentile_approx(_value(m), qs, accuracy).alias(f"_q{i}")
            for i, m in enumerate(metrics)
        ],
    )
    cohorts = peers.select(*cohort).distinct().count()
    small = cohorts * len(metrics) * points <= max_broadcast_values
    joined = probes.join(F.broadcast(sketch) if small else sketch, cohort, "left")
    empty = F.array().cast("array<double>")
    pcts = []
    for i, m in enumerate(metrics):
        v = _value(m)
        q = F.coalesce(F.col(f"_q{i}"), empty)
        n = F.coalesce(F.col(f"_n{i}"), F.lit(0))
        scale = n / F.lit(float(points))
        below = F.size(F.filter(q, lambda x: x < v)) * scale
        upto = F.size(F.filter(q, lambda x: x <= v)) * scale
        pcts.append(F.when(v.isNotNull(), ((below + upto) / 2 + 1) / (n + 1)).alias(names[i]))
    drop = {f"_q{i}" for i in range(len(metrics))} | {f"_n{i}" for i in range(len(metrics))}
    return joined.select(
        *[c for c in joined.columns if c not in drop and c != "n_peers"],
        F.coalesce(F.col("n_peers"), F.lit(0)).alias("n_peers"),
        *pcts,
    )


def peer_profile(
    probes: DataFrame,
    peers: DataFrame,
    metrics: list[str],
    cohort: list[str] = COHORT,
    keys: list[str] = ("replay_id", "slot"),
    max_broadcast_values: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Long form over many metrics: one row per probe and metric with a non-null value:
    keys, ``feature``, ``value``, ``n`` (non-null peer values) and ``pct``."""
    keys = list(keys)
    if peers.count() * len(metrics) > max_broadcast_values:
        ranks = _long_ranks(probes, peers, metrics, cohort, keys)
        names = F.array(*[F.lit(m) for m in metrics])
        return ranks.select(*keys, F.get(names, F.col("metric")).alias("feature"), "value", "n",
                            "pct")
    ranked = _placed_in_order(probes, peers, metrics, cohort, keys)
    names = F.array(*[F.lit(m) for m in metrics])
    entries = F.arrays_zip(names.alias("feature"), "value", "n", "pct")
    return ranked.select(*keys, F.inline(entries)).where(~F.isnan("value"))


def _placed_in_order(probes, peers, metrics, cohort, keys) -> DataFrame:
    """``keys`` and, as arrays over the metrics, ``value`` (NaN if null), ``n`` and ``pct``.

    The sorted peer values go to every executor once, and a binary search
    places the values of a batch of players among those of their cohort.
    """
    spark = probes.sparkSession
    lists = cohort_arrays(peers.dropna(subset=cohort), metrics, cohort)
    values = [f"_v{i}" for i in range(len(metrics))]
    sorted_values = spark.sparkContext.broadcast({
        tuple(row[c] for c in cohort): [np.array(row[v], dtype="float64") for v in values]
        for row in lists.toLocalIterator()
    })
    width = len(metrics)

    def place(batches):
        nobody = [np.empty(0)] * width
        for batch in batches:
            own = batch.column("value").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            n, pct = np.zeros(own.shape, dtype="int64"), np.empty(own.shape)
            members: dict = {}
            for i, key in enumerate(zip(*[batch.column(c).to_pylist() for c in cohort])):
                members.setdefault(key, []).append(i)
            for key, rows in members.items():
                found = own[rows]
                sizes, ranks = np.empty(width, dtype="int64"), np.empty(found.shape)
                for j, among in enumerate(sorted_values.value.get(key, nobody)):
                    lt = np.searchsorted(among, found[:, j], "left")
                    eq = np.searchsorted(among, found[:, j], "right") - lt
                    sizes[j] = len(among)
                    ranks[:, j] = (lt + (eq + 2) / 2) / (len(among) + 1)
                n[rows], pct[rows] = sizes, ranks
            ends = pa.array(np.arange(len(own) + 1, dtype="int32") * width)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(k) for k in keys], batch.column("value"),
                 pa.ListArray.from_arrays(ends, pa.array(n.ravel())),
                 pa.ListArray.from_arrays(ends, pa.array(pct.ravel()))],
                names=[*keys, "value", "n", "pct"],
            )

    value = F.array(*[F.coalesce(_value(m), F.lit(float("nan"))) for m in metrics])
    rows = probes.select(*keys, *[c for c in cohort if c not in keys], value.alias("value"))
    schema = T.StructType([
        *[rows.schema[k] for k in keys],
        T.StructField("value", T.ArrayType(T.DoubleType())),
        T.StructField("n", T.ArrayType(T.LongType())),
        T.StructField("pct", T.ArrayType(T.DoubleType())),
    ])
    return rows.mapInArrow(place, schema)
