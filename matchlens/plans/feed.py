"""Jobs over the crawl feed: quarantine, collection, cell report, stale copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens.operators import feed
from matchlens.plans.context import MatchData
from matchlens.session import new_run_dir
from matchlens.sources.collection import ReplayCollection
from matchlens.sources.tables import written

REPORT_COLUMNS = ["id", "fetch_id", "fetched_at", "playlist_id", "season", "n_fetches"]


def quarantine_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that cannot become stored documents, with the first reason, written to a
    quarantine table."""
    m = MatchData(spark, data_dir)
    rejected = feed.quarantine(feed.classify_fetches(m.table("replay_feed")))
    out = written(rejected, new_run_dir(spark, "quarantine_fetches") + "/quarantine")
    return out.select("fetch_id", "fetched_at", "status_code", "reason")


REJECT_REASON_SQL = """
  CASE WHEN status_code <> 200 THEN 'http_error'
       WHEN body IS NULL OR regexp_matches(body, '^\\s*$') THEN 'no_body'
       WHEN NOT coalesce(json_valid(body), false) OR json_type(body::JSON) <> 'OBJECT' THEN 'unparseable'
       WHEN json_type(body::JSON -> 'id') IS DISTINCT FROM 'VARCHAR'
         OR regexp_matches(body::JSON ->> 'id', '^\\s*$') THEN 'no_id' END"""

QUARANTINE_FETCHES_SQL = f"""
SELECT * FROM (SELECT fetch_id, fetched_at, status_code, {REJECT_REASON_SQL} AS reason
               FROM replay_feed)
WHERE reason IS NOT NULL"""


def collect_into(collection: ReplayCollection, feed_rows: DataFrame, batch: int) -> DataFrame:
    """Append the feed's new documents to ``collection`` as part ``batch``, keep its rejected
    fetches in the collection's quarantine with their reason, and return the report of
    appended ids (computed once, before the append changes the collection)."""
    # Checking whole bodies takes most of the time, so both outputs read its result.
    classified = written(feed.classify_fetches(feed_rows), new_run_dir(feed_rows.sparkSession, "classified"))
    feed.quarantine(classified).write.mode("overwrite").parquet(
        f"{collection.folder}/quarantine/batch={batch}"
    )
    appended = feed.new_documents(feed.candidates(classified), collection.ids(except_batch=batch))
    report_path = f"{collection.folder}/reports/batch={batch}"
    report = written(appended, report_path)
    collection.append(feed.documents_of(report), batch)
    return report.select(*REPORT_COLUMNS)


def collect_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append fetched documents whose id is not yet stored to a collection over the stored
    replays (first fetch wins); returns one row per appended document."""
    m = MatchData(spark, data_dir)
    collection = ReplayCollection(spark, m.path("replays"), new_run_dir(spark, "collect_replays"))
    return collect_into(collection, m.table("replay_feed"), 0)


def crawl_cell_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested crawl cell: attempts, errors, already stored, appended and repeats."""
    m = MatchData(spark, data_dir)
    classified = feed.classify_fetches(m.table("replay_feed"))
    return feed.crawl_cell_report(classified, m.replays.select("id"))


def stale_stored_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored matches whose re-fetched document differs in title, visibility or status."""
    m = MatchData(spark, data_dir)
    classified = feed.classify_fetches(m.table("replay_feed"))
    kept = m.collection(["title", "visibility", "status"])
    return feed.stale_stored_copies(classified, kept)




CANDIDATES_SQL = """
cand AS (
  SELECT fetch_id, fetched_at, season AS req_season, playlist AS req_playlist, rank_id,
    body::JSON ->> 'id' AS id, body::JSON AS j
  FROM replay_feed
  WHERE status_code = 200 AND body IS NOT NULL AND NOT regexp_matches(body, '^\\s*$')
    AND coalesce(json_valid(body), false) AND json_type(body::JSON) = 'OBJECT'
    AND json_type(body::JSON -> 'id') = 'VARCHAR'
    AND NOT regexp_matches(body::JSON ->> 'id', '^\\s*$'))"""

COLLECT_REPLAYS_SQL = "WITH " + CANDIDATES_SQL + """,
fresh AS (SELECT * FROM cand WHERE id NOT IN (SELECT id FROM replays WHERE id IS NOT NULL))
SELECT id, min(fetch_id) AS fetch_id, arg_min(fetched_at, fetch_id) AS fetched_at,
  arg_min(CASE WHEN json_type(j -> 'playlist_id') = 'VARCHAR' THEN j ->> 'playlist_id' END, fetch_id)
    AS playlist_id,
  arg_min(CASE WHEN json_type(j -> 'season') IN ('BIGINT', 'UBIGINT') THEN (j ->> 'season')::INT END,
    fetch_id) AS season,
  count(*) AS n_fetches
FROM fresh GROUP BY id"""

CRAWL_CELL_REPORT_SQL = "WITH " + CANDIDATES_SQL + """,
cls AS (SELECT f.fetch_id, f.season, f.playlist, f.rank_id, c.id, c.fetch_id IS NOT NULL AS is_cand
        FROM replay_feed f LEFT JOIN cand c USING (fetch_id)),
st AS (SELECT DISTINCT id FROM replays WHERE id IS NOT NULL),
x AS (SELECT cls.*, is_cand AND id IN (SELECT id FROM st) AS already,
        is_cand AND id NOT IN (SELECT id FROM st) AS fresh FROM cls),
w AS (SELECT min(fetch_id) AS fid FROM x WHERE fresh GROUP BY id)
SELECT season, playlist, rank_id, count(*) AS attempts,
  count(*) FILTER (WHERE NOT is_cand) AS errors,
  count(*) FILTER (WHERE already) AS already_stored,
  count(*) FILTER (WHERE fetch_id IN (SELECT fid FROM w)) AS appended,
  count(*) FILTER (WHERE fresh AND fetch_id NOT IN (SELECT fid FROM w)) AS repeats
FROM x GROUP BY ALL"""
