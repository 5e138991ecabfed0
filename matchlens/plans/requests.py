"""Jobs answering analysis requests over the whole request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens.operators import requests as req
from matchlens.plans.context import MatchData
from matchlens.plans.models import analysis_columns, model_analysis
from matchlens.plans.sql import KEPT, PLAYERS, instant, with_ctes
from matchlens.session import new_run_dir
from matchlens.sources.tables import written


def _resolved(m: MatchData) -> DataFrame:
    kept = m.collection(["playlist_id"])
    return req.resolve_replay_requests(m.table("analysis_requests"), kept, m.table("accounts"))


def _last(m: MatchData) -> DataFrame:
    players = m.players_with(stats=[])
    return req.latest_replay_by_account(m.table("analysis_requests"), m.table("accounts"), players)


def resolve_replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request for one match by id: found, playlist, supported, authorized."""
    m = MatchData(spark, data_dir)
    return _resolved(m).select("request_id", "replay_id", "found", "playlist_id", "supported",
                           "authorized")


def latest_replay_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request for the caller's last match: the caller's name and latest stored match."""
    m = MatchData(spark, data_dir)
    return _last(m).select("request_id", "name", "replay_id", "replay_date")


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request that cannot be answered, with the first reason."""
    m = MatchData(spark, data_dir)
    requests, accounts, kept = m.table("analysis_requests"), m.table("accounts"), m.collection(["playlist_id"])
    return req.unanswered_requests(requests, accounts, _resolved(m), _last(m), kept)


def analyze_requested_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse each requested match once and give every answered request its player rows."""
    m = MatchData(spark, data_dir)
    answered = written(
        req.answered_requests(_resolved(m), _last(m), m.collection(["playlist_id"])),
        new_run_dir(spark, "answered_requests"),
    )
    targets = answered.select("replay_id").distinct()
    players = m.players.join(targets, "replay_id", "left_semi")
    analysed = model_analysis(m, players).select(*analysis_columns())
    return answered.join(analysed, "replay_id").select(
        "request_id", "route", "replay_id", "slot", "id", "team", "tier", "predict", "is_best",
        "tags", "winner", "match_tier",
    )


RESOLVE_REPLAY_REQUESTS_SQL = with_ctes(KEPT) + """
SELECT r.request_id, r.replay_id, k.id IS NOT NULL AS found, k.playlist_id,
  k.id IS NOT NULL AND coalesce(k.playlist_id IN ('ranked-duels','ranked-doubles','ranked-standard'), false)
    AS supported,
  r.token_sha IS NOT NULL AND r.token_sha IN (SELECT token_sha FROM accounts) AS authorized
FROM analysis_requests r LEFT JOIN kept k ON k.id = r.replay_id
WHERE r.route = '/replay'"""


_LAST = f""",
last_req AS (SELECT r.request_id, a.name FROM analysis_requests r
             LEFT JOIN accounts a ON a.token_sha = r.token_sha WHERE r.route = '/last'),
named AS (SELECT DISTINCT name, replay_id, date FROM players WHERE name IS NOT NULL),
best AS (SELECT name, replay_id, date, row_number() OVER (PARTITION BY name
  ORDER BY {instant('date')} DESC NULLS LAST, replay_id) AS rn FROM named),
last_hit AS (SELECT l.request_id, l.name, b.replay_id, b.date AS replay_date
             FROM last_req l LEFT JOIN best b ON b.name = l.name AND b.rn = 1)"""

LATEST_REPLAY_BY_ACCOUNT_SQL = with_ctes(KEPT, PLAYERS) + _LAST + """
SELECT * FROM last_hit"""

UNANSWERED_REQUESTS_SQL = with_ctes(KEPT, PLAYERS) + _LAST + """,
res AS (SELECT r.request_id, k.id IS NOT NULL AS found, k.playlist_id AS pl
        FROM analysis_requests r LEFT JOIN kept k ON k.id = r.replay_id WHERE r.route = '/replay'),
lst AS (SELECT h.request_id, h.replay_id AS hit, k.playlist_id AS pl
        FROM last_hit h LEFT JOIN kept k ON k.id = h.replay_id),
why AS (
  SELECT r.request_id, r.route, r.received_at,
    CASE WHEN r.token_sha IS NULL THEN 'no_token'
         WHEN r.token_sha NOT IN (SELECT token_sha FROM accounts) THEN 'unknown_token'
         WHEN r.route IS NULL OR r.route NOT IN ('/replay', '/last') THEN 'bad_route'
         WHEN r.route = '/replay' AND NOT res.found THEN 'not_found'
         WHEN r.route = '/last' AND lst.hit IS NULL THEN 'no_match'
         WHEN NOT coalesce(coalesce(res.pl, lst.pl) IN ('ranked-duels','ranked-doubles','ranked-standard'), false)
           THEN 'unsupported_playlist' END AS reason
  FROM analysis_requests r LEFT JOIN res USING (request_id) LEFT JOIN lst USING (request_id))
SELECT * FROM why WHERE reason IS NOT NULL"""
