"""Shared inputs of the jobs over one folder of tables.

``MatchData`` reads the tables of a folder once per job and hands out the
derived inputs most jobs start from: the deduplicated collection, the flat
player table and its stratified splits. The flat player table, the splits
and the models are written once per input (keyed by a fingerprint of its
files) and application under the workspace and read back, so later jobs
share them and a lost executor never recomputes the whole plan behind them.
"""

from __future__ import annotations

import hashlib
import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from matchlens.operators.collection import dedupe_collection, dedupe_in_place
from matchlens.operators.sampling import DEFAULT_SIZE, POPULATION, TEST, TRAIN, player_splits
from matchlens.operators.scoring import kept_features, null_rates
from matchlens.schema import RANKED_PLAYLISTS, STAT_COLUMNS

# Match columns carried on every flat player row besides the standard ones.
PLAYER_CONTEXT = ["season"]
from matchlens.operators.players import (
    array_fields,
    explode_players,
    match_columns,
    player_arrays,
)
from matchlens.session import workspace
from matchlens.sources.collection import ReplayCollection
from matchlens.sources.tables import read_replays, read_table, table_path, write_splits, written


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a completed Spark write (its success marker) is at ``path``."""
    try:
        spark.read.text(f"{path}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False


# Small derived values (fingerprints, feature lists, loaded models) per application and
# input, so the jobs of one application compute each of them once.
_MEMO: dict = {}
# Builds run one at a time, so jobs started from several threads never write the same
# cached table together; re-entrant because one build may need another (players → splits).
_BUILD = threading.RLock()


def memo(spark: SparkSession, key: tuple, make):
    full = (spark.sparkContext.applicationId, *key)
    if full not in _MEMO:
        with _BUILD:
            if full not in _MEMO:
                _MEMO[full] = make()
    return _MEMO[full]


class MatchData:
    """Inputs of one job; with ``grown``, its documents take the place of the stored replays."""

    def __init__(
        self, spark: SparkSession, data_dir: str, split_size: int = DEFAULT_SIZE,
        grown: ReplayCollection | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.split_size = split_size
        self.grown = grown
        self._fingerprints: dict[tuple[str, ...], str] = {}

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name))

    @cached_property
    def replays(self) -> DataFrame:
        """Every stored row, duplicates included."""
        if self.grown:
            return self.grown.read()
        return read_replays(self.spark, self.path("replays"))

    def collection(
        self, columns: list[str] | None = None, derived: dict | None = None
    ) -> DataFrame:
        """The deduplicated collection (kept copies), optionally narrowed to ``columns`` plus
        ``derived`` columns (name to expression over a document), computed before the dedupe
        shuffle so that only the leaves they use are read and moved."""
        if not derived:
            return dedupe_collection(self.replays, columns)
        keys = ["created", "status", "visibility", "title"]
        plain = list(columns or [])
        narrow = self.replays.select(
            "id", *dict.fromkeys(plain + keys), *[c.alias(n) for n, c in derived.items()]
        )
        return dedupe_collection(narrow, ["id", *plain, *derived])

    def unnest_players(self, stats: list[str] | None = None, context: list[str] | None = None):
        """Flat player rows of the deduplicated collection, computed from the documents.

        Matches are narrowed to the needed player leaves before they are deduplicated, so
        neither the scan nor a shuffle carries unused fields. With statistics they are still
        large, and only copies of repeated ids are moved.
        """
        keys = ["created", "status", "visibility", "title"]
        arrays = player_arrays(self.replays, stats, context, keep=keys)
        wanted = [c for c in match_columns(context, None, stats) if c != "id"]
        dedupe = dedupe_collection if stats == [] else dedupe_in_place
        kept = dedupe(arrays, ["id", *wanted]).select("id", *wanted)
        return explode_players(kept, context, array_fields(stats))

    @cached_property
    def players(self) -> DataFrame:
        """Flat player rows of the deduplicated collection, all statistics and the season.

        Written once per input as Parquet and read back: later plans start
        from a flat, column-pruned scan instead of re-unnesting documents. The
        playlist stays a column, as folder names would change empty texts.
        """
        path = self.cache_dir("players") + "/players"

        def load() -> DataFrame:
            if not self._complete(path):
                written(self.unnest_players(context=PLAYER_CONTEXT), path)
            flat = self.spark.read.parquet(path)
            cols = [c for c in flat.columns if c != "playlist_id"]
            return flat.select(*cols[:6], "playlist_id", *cols[6:])

        return memo(self.spark, ("table", path), load)

    def players_with(self, stats: list[str] | None = None, context: list[str] | None = None):
        """Player rows with only the given statistics (and context columns).

        Without statistics the documents are cheap to read, so the full player
        table is used only if an earlier job has written it.
        """
        if stats == [] and not self._complete(self.cache_dir("players") + "/players"):
            return self.unnest_players(stats, context)
        base = [c for c in self.players.columns
                if not c.startswith("stats_") and c not in PLAYER_CONTEXT]
        return self.players.select(*base, *(STAT_COLUMNS if stats is None else stats),
                                   *(context or []))

    def fingerprint(self, *names: str) -> str:
        """Identity of the files of the named tables (path, length and modification time), for
        caching derived tables; taken once per job, so a replaced table is noticed by the next."""
        if names not in self._fingerprints:
            h = hashlib.sha1()
            paths = {name: self.path(name) for name in names or ("replays",)}
            if self.grown and self.grown.appended() is not None:
                paths["appended"] = self.grown.appended_path
            for name, path in paths.items():
                files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
                rows = files.select("path", "length", "modificationTime").collect()
                h.update(repr([name, *sorted(map(tuple, rows))]).encode())
            self._fingerprints[names] = h.hexdigest()[:16]
        return self._fingerprints[names]

    def _complete(self, path: str) -> bool:
        done = memo(self.spark, ("complete",), set)
        if path in done or table_exists(self.spark, path):
            done.add(path)
            return True
        return False

    def remember(self, key: str, make):
        """A small value derived from this input, computed once per application."""
        return memo(self.spark, (key, self.fingerprint(), self.split_size), make)

    def cache_dir(self, kind: str, *names: str) -> str:
        """Folder of a derived table: per input fingerprint and per application, so jobs of
        one application share it and no two applications ever write the same folder."""
        app = self.spark.sparkContext.applicationId
        return f"{workspace(self.spark)}/cache/{app}/{kind}-{self.fingerprint(*names)}"

    @cached_property
    def player_splits(self) -> DataFrame:
        """All player rows with a tier and playlist, labelled population / test / train,
        as a table partitioned by split (written once per input)."""
        path = self.cache_dir(f"player-splits-{self.split_size}") + "/players"

        def load() -> DataFrame:
            if not self._complete(path):
                write_splits(player_splits(self.players, self.split_size), path)
            return self.spark.read.parquet(path)

        return memo(self.spark, ("table", path), load)

    def split(self, name: str) -> DataFrame:
        return self.player_splits.where(F.col("split") == name)

    @property
    def population(self) -> DataFrame:
        return self.split(POPULATION)

    @property
    def test(self) -> DataFrame:
        return self.split(TEST)

    @property
    def train(self) -> DataFrame:
        return self.split(TRAIN)

    @cached_property
    def standin_features(self) -> dict[str, list[str]]:
        """Per modelled playlist: features whose null rate over all its rows is at most 2%."""
        rows = self.players.where(F.col("playlist_id").isin(RANKED_PLAYLISTS))
        return self.remember("standin-features", lambda: kept_features(null_rates(rows)))

    @cached_property
    def manifest(self) -> dict[str, list[str]]:
        """Per modelled playlist with train rows: ordered model features (train null rates)."""
        rows = self.train.where(F.col("playlist_id").isin(RANKED_PLAYLISTS))
        return self.remember("manifest", lambda: kept_features(null_rates(rows)))
