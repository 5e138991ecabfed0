"""Expected-result SQL fragments (DuckDB dialect) shared by the jobs' SQL checks.

Each job's expected-result query states in plain SQL what the job returns, over
views named like the tables (``replays``, ``replay_feed``, ...). The tests run
them in DuckDB and compare with the Spark result.
"""


def instant(col: str) -> str:
    """ISO-8601 text as an instant, zone-less text read as UTC, unparsable as null."""
    return (
        f"try_cast(CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9:.]+$') "
        f"THEN {col} || '+00:00' ELSE {col} END AS TIMESTAMPTZ)"
    )


KEPT = f"""
kept AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {instant('created')} ASC NULLS LAST,
      status ASC NULLS LAST, visibility ASC NULLS LAST, title ASC NULLS LAST) AS rn_
    FROM replays WHERE id IS NOT NULL) WHERE rn_ = 1
)"""

PLAYERS = """
players AS (
  SELECT k.id AS replay_id, (u.pos - 1)::INT AS slot,
    k.id || '.' || u.p.id.platform || '.' || u.p.id.id AS id,
    u.p.id.platform || '.' || u.p.id.id AS player_id, u.p.name AS name,
    k.date, k.playlist_id, u.team, k.min_rank.tier AS tier, k.duration,
    u.p.start_time, u.p.end_time, coalesce(u.p.mvp, false) AS mvp,
    CASE WHEN u.team = 'blue' THEN k.blue.stats.core.goals > k.orange.stats.core.goals
         ELSE NOT (k.blue.stats.core.goals > k.orange.stats.core.goals) END AS winner,
    u.p.stats.core.goals AS stats_core_goals, u.p.stats.core.saves AS stats_core_saves,
    u.p.stats.core.assists AS stats_core_assists, u.p.stats.core.score AS stats_core_score,
    u.p.stats.core.mvp AS stats_core_mvp,
    u.p.stats.movement.avg_speed AS stats_movement_avg_speed,
    u.p.stats.boost.bpm AS stats_boost_bpm
  FROM kept k, LATERAL (
    SELECT unnest(generate_series(1, len(pl))) AS pos, unnest(pl) AS p, unnest(tm) AS team
    FROM (SELECT coalesce(k.blue.players, []) || coalesce(k.orange.players, []) AS pl,
                 list_transform(coalesce(k.blue.players, []), lambda x: 'blue')
                 || list_transform(coalesce(k.orange.players, []), lambda x: 'orange') AS tm)
  ) u
)"""

RANKS = """
ranks AS (
  SELECT (i + 1)::INT AS tier, r AS rank_id FROM (
    SELECT unnest(range(22)) AS i,
      unnest(['bronze-1','bronze-2','bronze-3','silver-1','silver-2','silver-3',
        'gold-1','gold-2','gold-3','platinum-1','platinum-2','platinum-3',
        'diamond-1','diamond-2','diamond-3','champion-1','champion-2','champion-3',
        'grand-champion-1','grand-champion-2','grand-champion-3','supersonic-legend']) AS r)
)"""

SPLITS = """
strata_rows AS (SELECT * FROM players WHERE tier IS NOT NULL AND playlist_id IS NOT NULL),
quota AS (SELECT (3000 // count(DISTINCT tier))::INT AS q FROM strata_rows),
numbered AS (
  SELECT s.*, row_number() OVER (PARTITION BY playlist_id, tier
    ORDER BY md5('42:' || id) ASC NULLS LAST, id ASC NULLS LAST, replay_id, slot) AS rn
  FROM strata_rows s),
splits AS (
  SELECT n.*, CASE WHEN rn <= q THEN 'population' WHEN rn <= 2 * q THEN 'test' ELSE 'train' END
    AS split FROM numbered n, quota)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)
