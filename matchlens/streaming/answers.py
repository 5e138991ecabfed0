"""Answers analysis requests as they arrive, from stored matches and saved models.

Before the stream starts, two lookup tables are written: which files hold
which match, and the latest match of every player name. A batch of requests
then reads only the matches it asks for, analyses each of them once, and
writes one row for every request and one document for every answer. Outputs
are kept by batch id, so a batch repeated after a stop replaces its earlier
attempt and no answer is lost or given twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import model as tier_model
from matchlens.operators import requests as req
from matchlens.operators.collection import dedupe_collection
from matchlens.operators.features import gate_incomplete
from matchlens.operators.nesting import nest_analysis
from matchlens.operators.players import extract_players
from matchlens.operators.reports import latest_first
from matchlens.operators.scoring import analyse
from matchlens.schema import REPLAY
from matchlens.sources.keyed import IndexedCollection, KeyedTable
from matchlens.sources.tables import write_json_documents, written

ANSWERS = "request_id bigint, route string, reason string, replay_id string, winner string, match_tier int"


class RequestAnswers:
    """Answers requests from ``collection`` with the models and population saved under ``version``.

    ``out`` keeps the lookup tables and all answers; use the same folder to
    go on after a stop.
    """

    def __init__(self, collection: IndexedCollection, accounts: DataFrame, version: str, out: str):
        self.spark: SparkSession = collection.spark
        self.collection, self.accounts, self.out = collection, accounts, out.rstrip("/")
        self.models = tier_model.load_models(self.spark, f"{version}/models")
        self.population = self.spark.read.parquet(f"{version}/population")
        self.names = KeyedTable(self.spark, f"{self.out}/names", "name")

    def prepare(self, players: DataFrame) -> None:
        """Write the lookup tables; players has name, replay_id and date of every stored player row."""
        self.collection.build_index()
        latest = F.min_by(F.struct("replay_id", "date"), latest_first()).alias("latest")
        self.names.write(players.groupBy("name").agg(latest).select("name", "latest.*"), 0)

    def _latest(self, requests: DataFrame) -> DataFrame:
        """Name, replay_id and date of the latest match of every caller who asks for it."""
        callers = requests.where(F.col("route") == req.LAST_ROUTE).select("token_sha").distinct()
        found = self.names.find(self.accounts.join(callers, "token_sha", "left_semi").select("name"))
        return found.select("name", "replay_id", "date")

    def analysed(self, matches: DataFrame, players: DataFrame) -> DataFrame:
        """id, winner, predicted tier and players of each match, by the saved models."""
        features = {playlist: m.features for playlist, m in self.models.items()}
        gated = gate_incomplete(players, features)
        return nest_analysis(matches, analyse(tier_model.predict(gated, self.models), self.population))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Answer one batch of requests."""
        part = f"batch={batch_id}"
        # Read several times below, and a source may only promise its rows once.
        batch.write.mode("overwrite").parquet(f"{self.out}/requests/{part}")
        requests = self.spark.read.parquet(f"{self.out}/requests/{part}")
        self._latest(requests).write.mode("overwrite").parquet(f"{self.out}/latest/{part}")
        latest = self.spark.read.parquet(f"{self.out}/latest/{part}")
        by_id = requests.where(F.col("route") == req.REPLAY_ROUTE).select(F.col("replay_id").alias("id"))
        wanted = by_id.union(latest.select("replay_id")).where(F.col("id").isNotNull())
        dedupe_collection(self.collection.find(wanted), [f.name for f in REPLAY.fields]).write.mode(
            "overwrite"
        ).parquet(f"{self.out}/matches/{part}")
        matches = self.spark.read.schema(REPLAY).parquet(f"{self.out}/matches/{part}")

        # A playlist without a saved model counts as unknown, and so as unsupported.
        modelled = F.when(F.col("playlist_id").isin(list(self.models)), F.col("playlist_id")).alias("playlist_id")
        known = matches.select("id", modelled)
        resolved = written(req.resolve_replay_requests(requests, known, self.accounts), f"{self.out}/resolved/{part}")
        last = written(req.latest_replay_by_account(requests, self.accounts, latest), f"{self.out}/last/{part}")
        refused = req.unanswered_requests(requests, self.accounts, resolved, last, known)
        scored = matches.where(F.col("playlist_id").isin(list(self.models)))
        # Every model reads its own players, so they are taken out of the documents once.
        players = written(extract_players(scored), f"{self.out}/players/{part}")
        nested = self.analysed(scored, players)
        answers = req.answered_requests(resolved, last, known).join(nested, F.col("replay_id") == F.col("id"))
        write_json_documents(answers.drop("replay_id"), f"{self.out}/documents/{part}")
        documents = self.spark.read.schema("request_id bigint, route string, id string, winner string, predict_tier int")
        rows = documents.json(f"{self.out}/documents/{part}").select(
            "request_id", "route", F.lit(None).cast("string").alias("reason"), F.col("id").alias("replay_id"),
            "winner", F.col("predict_tier").alias("match_tier"),
        )
        rows.unionByName(refused.select("request_id", "route", "reason"), allowMissingColumns=True).write.mode(
            "overwrite"
        ).parquet(f"{self.out}/answers/{part}")

    def run(self, requests: DataFrame, checkpoint: str) -> None:
        """Answer all requests that have arrived, then stop; run again to go on from ``checkpoint``."""
        query = (
            requests.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def result(self) -> DataFrame:
        """One row for every request answered or refused so far."""
        schema = f"{ANSWERS}, batch bigint"
        self.spark.createDataFrame([], ANSWERS).write.mode("overwrite").parquet(f"{self.out}/answers/batch=-1")
        return self.spark.read.schema(schema).parquet(f"{self.out}/answers").drop("batch")
