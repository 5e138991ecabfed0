"""Jobs that train, apply and evaluate the per-playlist tier models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import importance, reports
from matchlens.operators import model as tier_model
from matchlens.operators.features import gate_incomplete
from matchlens.operators.sampling import fraction_cut, whole_cut
from matchlens.operators.scoring import analyse, kept_features, null_rates
from matchlens.plans.context import MatchData, table_exists
from matchlens.plans.scoring import write_documents
from matchlens.schema import RANKED_PLAYLISTS
from matchlens.session import new_run_dir
from matchlens.sources.tables import written

HOLDOUT = 0.25

TRAIN_REPORT = (
    "playlist_id string, features array<string>, n_rows bigint, n_holdout bigint, mae double, "
    "mse double, rmse double, r2 double, explained_variance double, max_error double, "
    "accuracy double"
)


def _gated(m: MatchData, rows: DataFrame) -> DataFrame:
    return gate_incomplete(rows, m.manifest)


def train_rows(m: MatchData) -> DataFrame:
    """Train rows of the modelled playlists with their model input; ``cut`` marks the held-out quarter."""
    train = _gated(m, m.train.where(F.col("playlist_id").isin(RANKED_PLAYLISTS))).select(
        "replay_id", "slot", "playlist_id", "tier", "model_input"
    )
    return fraction_cut(train, ["playlist_id"], ["replay_id", "slot"], HOLDOUT)


def fit_models(m: MatchData) -> tuple[dict, DataFrame]:
    """Fit one forest per modelled playlist on 75% of its train rows; report the holdout."""
    if not m.manifest:
        return {}, m.spark.createDataFrame([], TRAIN_REPORT)
    cut = written(train_rows(m), new_run_dir(m.spark, "fit_models"), ["playlist_id"])
    models = tier_model.fit_all(cut.where(~F.col("cut")), m.manifest)
    sizes = {r["playlist_id"]: r["n"] for r in cut.groupBy("playlist_id").agg(F.count("*").alias("n")).collect()}
    holdout = tier_model.predict(cut.where("cut").withColumn("scorable", F.lit(True)), models)
    metrics = {r["playlist_id"]: r for r in reports.regression_metrics(holdout).collect()}
    names = ["mae", "mse", "rmse", "r2", "explained_variance", "max_error", "accuracy"]
    rows = []
    for playlist, tm in models.items():
        found = metrics.get(playlist)
        rows.append((playlist, tm.features, sizes[playlist], found["n"] if found else 0,
                     *[found[k] if found else None for k in names]))
    return models, m.spark.createDataFrame(rows, TRAIN_REPORT)


def trained_models(m: MatchData) -> tuple[dict, DataFrame]:
    """Models and training report, fitted once per input and reloaded afterwards."""
    path = m.cache_dir(f"models-{m.split_size}")

    def build():
        if not table_exists(m.spark, f"{path}/report"):
            models, report = fit_models(m)
            tier_model.save_models(m.spark, models, path)
            report.coalesce(1).write.mode("overwrite").parquet(f"{path}/report")
        return tier_model.load_models(m.spark, path)

    models = m.remember("models", build)
    return models, m.spark.read.parquet(f"{path}/report")


def train_tier_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one tier forest per ranked playlist, save each with its features and a manifest,
    and report holdout quality."""
    _, report = trained_models(MatchData(spark, data_dir))
    return report


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which statistics each playlist's model relies on, by how its error grows when one is permuted."""
    m = MatchData(spark, data_dir)
    models, report = trained_models(m)
    held_out = written(train_rows(m).where("cut").drop("cut"), new_run_dir(spark, "feature_importance"))
    return importance.feature_importance(held_out, models, report)


def gate_incomplete_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing model features per player, the scoring gate and the filled model input."""
    m = MatchData(spark, data_dir)
    return _gated(m, m.players).select(
        "replay_id", "slot", "id", "playlist_id", "n_missing", "scorable", "model_input"
    )


def model_predictions(m: MatchData, players: DataFrame | None = None) -> DataFrame:
    """Gated player rows of the modelled playlists with ``raw`` and ``predict``."""
    models, _ = trained_models(m)
    rows = players if players is not None else m.players
    rows = rows.where(F.col("playlist_id").isin(list(models)))
    return tier_model.predict(_gated(m, rows), models)


def predict_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted tier of every player of the modelled playlists."""
    m = MatchData(spark, data_dir)
    return model_predictions(m).select("replay_id", "slot", "id", "playlist_id", "raw", "predict")


def player_rank_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's rank per playlist from all their matches, next to the rank they play at."""
    return reports.player_rank_estimates(model_predictions(MatchData(spark, data_dir)))


def backtest(m: MatchData, past: int, following: int) -> DataFrame:
    """Errors of models fitted on one season: on its held-out matches and on the season after."""
    rows = m.players.where(F.col("playlist_id").isin(RANKED_PLAYLISTS) & F.col("tier").isNotNull())
    old = rows.where(F.col("season") == past)
    features = kept_features(null_rates(old))
    matches = old.select("playlist_id", "replay_id").distinct()
    gated = gate_incomplete(rows.where(F.col("season").isin(past, following)), features).select(
        "replay_id", "playlist_id", "season", "tier", "scorable", "model_input"
    )
    # Matches of the later season are all tested.
    tested = (F.col("cut") | (F.col("season") == following)).alias("tested")
    data = written(
        whole_cut(gated, matches, ["playlist_id"], ["replay_id"], HOLDOUT).select(*gated.columns, tested),
        new_run_dir(m.spark, "season_backtest"),
    )

    models = tier_model.fit_all(data.where(~F.col("tested")), features)
    error = F.abs(F.col("raw") - F.col("tier"))
    is_past = F.col("season") == past
    errors = tier_model.predict(data.where("tested"), models).groupBy("playlist_id").agg(
        F.avg(F.when(is_past, error)).alias("mae_past"), F.avg(F.when(~is_past, error)).alias("mae_next")
    )
    counts = data.groupBy("playlist_id").agg(F.count_if(is_past).alias("n_past"), F.count_if(~is_past).alias("n_next"))
    return counts.where("n_past > 0 and n_next > 0").join(errors, "playlist_id").select(
        "playlist_id", "n_past", "n_next", "mae_past", "mae_next"
    )


def season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do models of season 14 still hold in season 15?"""
    return backtest(MatchData(spark, data_dir), 14, 15)


def analysis_columns() -> list:
    """Columns of an analysed player row, as the analysis jobs return them."""
    return ["replay_id", "slot", "id", "team", "tier", "predict", "is_best", "tags",
            F.col("winner_side").alias("winner"), "match_tier"]


def model_analysis(m: MatchData, players: DataFrame | None = None) -> DataFrame:
    """Players of modelled matches scored by the models and analysed (tags, best player,
    winner, match tier)."""
    return analyse(model_predictions(m, players), m.population)


def analyze_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored match with the playlist models and write the analysed matches as
    JSON documents; returns one row per player."""
    m = MatchData(spark, data_dir)
    analysed = written(model_analysis(m).select(
        "replay_id", "slot", "id", "name", "team", "tier", "predict", "is_best", "tags",
        "tag_structs", "winner_side", "match_tier",
    ), new_run_dir(spark, "analysed_players"))
    write_documents(spark, m, analysed, "analyze_replays")
    return analysed.select(*analysis_columns())


def _test_analysis(m: MatchData, keep_all: bool = False) -> DataFrame:
    """Analysis of the matches behind the test split, each once, kept to scored test rows
    (or every analysed row with ``keep_all``)."""
    test_keys = m.test.select("replay_id", "slot")
    matches = m.players.join(test_keys.select("replay_id").distinct(), "replay_id", "left_semi")
    analysed = model_analysis(m, matches)
    if keep_all:
        return analysed
    return analysed.join(test_keys, ["replay_id", "slot"], "left_semi").where(F.col("scorable"))


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test players by actual and predicted tier per playlist, from one analysis per match."""
    m = MatchData(spark, data_dir)
    analysed = _test_analysis(m).persist()
    run = new_run_dir(spark, "evaluate_models")
    reports.tag_frequency(analysed, ["playlist_id"]).write.mode("overwrite").parquet(
        run + "/tag_frequency"
    )
    confusion = written(reports.tier_confusion(analysed), run + "/tier_confusion")
    analysed.unpersist()
    return confusion


def evaluate_tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag frequency among the analysed test players per playlist."""
    m = MatchData(spark, data_dir)
    run = new_run_dir(spark, "evaluate_tag_frequency")
    analysed = written(_test_analysis(m, keep_all=True).select(
        "replay_id", "slot", "playlist_id", "scorable", "tags"), run + "/analysed")
    test_rows = analysed.join(m.test.select("replay_id", "slot"), ["replay_id", "slot"],
                              "left_semi").where(F.col("scorable"))
    tags = reports.tag_frequency(test_rows, ["playlist_id"]).drop("n_replays")
    matches = analysed.groupBy("playlist_id").agg(F.count_distinct("replay_id").alias("n_replays"))
    return tags.join(matches, "playlist_id").select(
        "playlist_id", "tag", "n", "share", "n_replays", "n_players"
    )
