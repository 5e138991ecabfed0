"""Putting the analysis back into match documents, and the readable scoreboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions import rank_name
from matchlens.operators.players import winner_from_goals, winner_side

NESTED_PLAYER = (
    "struct<id:string,name:string,predict:struct<tier:int,mvp:boolean,"
    "tags:array<struct<name:string,description:string>>>>"
)


def nest_analysis(matches: DataFrame, analysed: DataFrame) -> DataFrame:
    """Per match of ``matches`` (documents, or rows with ``blue_goals`` and ``orange_goals``):
    ``id``, ``winner``, ``predict_tier`` and the players of
    each side in slot order, each with its ``predict`` object (tier, best-player flag,
    tags). A side without players gives an empty array; unscored players have a null
    tier and tags. The input documents are left as they are.

    Players are gathered per match by one aggregation on ``replay_id`` and
    sorted by slot there, since gathering has no order of its own.
    """
    player = F.struct(
        F.col("id"), F.col("name"),
        F.struct(
            F.col("predict").alias("tier"), F.col("is_best").alias("mvp"),
            F.col("tag_structs").alias("tags"),
        ).alias("predict"),
    )
    per_match = analysed.groupBy("replay_id").agg(
        F.array_sort(F.collect_list(F.struct("slot", "team", player.alias("player")))).alias("_ps"),
        F.first("match_tier", ignorenulls=True).alias("predict_tier"),
    )
    empty = F.array().cast(f"array<{NESTED_PLAYER}>")

    def side(team):
        picked = F.transform(F.filter("_ps", lambda x: x["team"] == team), lambda x: x["player"])
        return F.coalesce(picked, empty).alias(f"{team}_players")

    if "blue_goals" in matches.columns:
        winner = winner_from_goals(F.col("blue_goals"), F.col("orange_goals"))
    else:
        winner = winner_side()
    docs = matches.select("id", winner.alias("winner"))
    joined = docs.join(per_match, docs["id"] == per_match["replay_id"], "left")
    return joined.select("id", "winner", "predict_tier", side("blue"), side("orange"))


def analysed_documents(matches: DataFrame, nested: DataFrame) -> DataFrame:
    """The full match documents with the analysis added: ``winner`` and ``predict`` on the
    match, a ``predict`` object on every player (by position within its side), and the
    player's composite ``key``. Nothing of the original document is changed."""
    joined = matches.join(nested.withColumnRenamed("id", "_nid"), F.col("id") == F.col("_nid"))

    def team(side):
        analysis = F.col(f"{side}_players")
        players = F.transform(
            F.col(f"{side}.players"),
            lambda p, i: p.withField("key", F.get(analysis, i)["id"]).withField(
                "predict", F.get(analysis, i)["predict"]
            ),
        )
        return F.col(side).withField("players", players).alias(side)

    others = [c for c in matches.columns if c not in ("blue", "orange")]
    return joined.select(
        *others, team("blue"), team("orange"), "winner",
        F.struct(F.col("predict_tier").alias("tier")).alias("predict"),
    )


def scoreboard(analysed: DataFrame) -> DataFrame:
    """Team, name, predicted rank and joined tag names per player, with the match's
    predicted and actual rank names."""
    return analysed.select(
        "replay_id", "slot", "team", "name",
        rank_name("predict").alias("predicted_rank"),
        F.when(F.col("scorable"), F.array_join("tags", ", ")).alias("tags"),
        rank_name("match_tier").alias("match_predicted_rank"),
        rank_name("tier").alias("match_actual_rank"),
    )
