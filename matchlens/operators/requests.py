"""Analysis requests: ``/replay`` names a match by id, ``/last`` asks for the caller's latest.

Popular matches are requested many times and ``/last`` calls cluster on a
few accounts, so lookups go through the distinct requested keys first: the
collection is searched once per distinct id or name, and only that small
result is joined back to the (skewed) request rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.operators.catalog import supported_flag
from matchlens.operators.reports import latest_first
from matchlens.schema import RANKED_PLAYLISTS

REPLAY_ROUTE, LAST_ROUTE = "/replay", "/last"


def known_tokens(accounts: DataFrame) -> DataFrame:
    return accounts.select("token_sha", F.lit(True).alias("_known")).distinct()


def resolve_replay_requests(requests: DataFrame, kept: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per ``/replay`` request: found (exact id), the match's playlist, supported, authorized."""
    rows = requests.where(F.col("route") == REPLAY_ROUTE)
    targets = rows.select("replay_id").where(F.col("replay_id").isNotNull()).distinct()
    found = kept.select(F.col("id").alias("replay_id"), "playlist_id").join(
        targets, "replay_id", "left_semi"
    ).withColumn("found", F.lit(True))
    out = rows.join(found, "replay_id", "left").join(known_tokens(accounts), "token_sha", "left")
    found_flag = F.coalesce(F.col("found"), F.lit(False))
    return out.select(
        "request_id", "replay_id", found_flag.alias("found"), "playlist_id",
        (found_flag & supported_flag()).alias("supported"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("authorized"),
        "route", "received_at", "token_sha",
    )


def latest_by_name(players: DataFrame, names: DataFrame) -> DataFrame:
    """For each wanted exact ``name``: the latest match with a player of that name (date
    instant, null or unparsable last, ties to the smaller id) and its date text."""
    rows = players.select("name", "replay_id", "date").join(names, "name", "left_semi")
    return rows.groupBy("name").agg(
        F.min_by(F.struct("replay_id", "date"), latest_first()).alias("_l")
    ).select("name", F.col("_l.replay_id").alias("replay_id"), F.col("_l.date").alias("replay_date"))


def latest_replay_by_account(
    requests: DataFrame, accounts: DataFrame, players: DataFrame
) -> DataFrame:
    """Per ``/last`` request: the caller's name and their latest stored match."""
    rows = requests.where(F.col("route") == LAST_ROUTE).drop("replay_id").join(
        accounts.select("token_sha", "name"), "token_sha", "left"
    )
    names = rows.select("name").where(F.col("name").isNotNull()).distinct()
    latest = latest_by_name(players, names)
    return rows.join(latest, "name", "left").select(
        "request_id", "name", "replay_id", "replay_date", "route", "received_at", "token_sha"
    )


def answered_requests(resolved: DataFrame, last: DataFrame, kept: DataFrame) -> DataFrame:
    """Requests that get an analysis: ``(request_id, route, replay_id)``."""
    by_id = resolved.where(F.col("found") & F.col("supported") & F.col("authorized")).select(
        "request_id", "route", "replay_id"
    )
    playlists = kept.select(F.col("id").alias("replay_id"), "playlist_id")
    by_last = last.where(F.col("replay_id").isNotNull()).join(playlists, "replay_id", "left").where(
        supported_flag()
    ).select("request_id", "route", "replay_id")
    return by_id.unionByName(by_last)


def unanswered_requests(
    requests: DataFrame, accounts: DataFrame, resolved: DataFrame, last: DataFrame,
    kept: DataFrame,
) -> DataFrame:
    """Every request without an answer, with the first reason that applies."""
    playlists = kept.select(F.col("id").alias("_target"), F.col("playlist_id").alias("_pl"))
    targets = resolved.select("request_id", F.col("found").alias("_found"),
                              F.col("replay_id").alias("_rid")).unionByName(
        last.select("request_id", F.lit(None).cast("boolean").alias("_found"),
                    F.col("replay_id").alias("_rid")))
    rows = (
        requests.join(known_tokens(accounts), "token_sha", "left")
        .join(targets, "request_id", "left")
        .join(playlists, F.col("_rid") == F.col("_target"), "left")
    )
    unsupported = ~F.coalesce(F.col("_pl").isin(*RANKED_PLAYLISTS), F.lit(False))
    reason = (
        F.when(F.col("token_sha").isNull(), F.lit("no_token"))
        .when(F.col("_known").isNull(), F.lit("unknown_token"))
        .when(~F.coalesce(F.col("route").isin(REPLAY_ROUTE, LAST_ROUTE), F.lit(False)),
              F.lit("bad_route"))
        .when((F.col("route") == REPLAY_ROUTE) & ~F.coalesce(F.col("_found"), F.lit(False)),
              F.lit("not_found"))
        .when((F.col("route") == LAST_ROUTE) & F.col("_rid").isNull(), F.lit("no_match"))
        .when(unsupported, F.lit("unsupported_playlist"))
    )
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "request_id", "route", "received_at", "reason"
    )
