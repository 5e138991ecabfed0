"""Pairs and trios of team mates, and whether they win more together than apart.

The sides of each match are brought together once and written. Groups and the
players' own records are then plain counts, added up before they are shuffled,
so a player with very many matches never fills one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.sources.tables import written


def match_sides(players: DataFrame) -> DataFrame:
    """Per match the known players of the winning and of the losing side, each once and in order.

    Who is listed on both sides has won, and stays in both lists.
    """
    known = players.select("replay_id", "player_id", "winner").dropna()
    won, lost = (F.when(c, F.col("player_id")) for c in (F.col("winner"), ~F.col("winner")))
    return known.groupBy("replay_id").agg(
        F.array_sort(F.collect_set(won)).alias("won"), F.array_sort(F.collect_set(lost)).alias("lost")
    )


def _groups(side: Column) -> Column:
    """Every pair and trio of a sorted side, in order. A side has a handful of players."""

    def after(members: Column, i: Column) -> Column:
        return F.slice(members, i + 2, F.size(members))

    def pairs(members: Column) -> Column:
        return F.flatten(
            F.transform(members, lambda a, i: F.transform(after(members, i), lambda b: F.array(a, b)))
        )

    trios = F.flatten(
        F.transform(side, lambda a, i: F.transform(pairs(after(side, i)), lambda rest: F.concat(F.array(a), rest)))
    )
    return F.concat(pairs(side), trios)


def winning_groups(players: DataFrame, folder: str, least: int = 2) -> DataFrame:
    """Pairs and trios with at least ``least`` matches on one side, and how often they win.

    Takes replay_id, player_id and winner of every listing; those without
    player or result are left out. ``player_c`` is null for a pair.
    ``apart_rate`` is the share won among the members' matches without the
    group, counted for each member, and null if there are none.
    """
    sides = written(match_sides(players), f"{folder}/sides")
    won, lost = _groups(F.col("won")), F.array_except(_groups(F.col("lost")), _groups(F.col("won")))
    # Members can win a match that their group lost, by being listed on the other side too.
    met = F.concat(
        F.transform(won, lambda g: F.struct(g.alias("members"), F.lit(1).alias("win"), F.size(g).alias("own_wins"))),
        F.transform(lost, lambda g: F.struct(
            g.alias("members"), F.lit(0).alias("win"), F.size(F.array_intersect(g, F.col("won"))).alias("own_wins")
        )),
    )
    together = written(
        sides.select(F.inline(met)).groupBy("members").agg(
            F.count("*").alias("n_matches"), F.sum("win").alias("n_wins"), F.sum("own_wins").alias("own_wins")
        ).where(F.col("n_matches") >= least),
        f"{folder}/groups",
    )
    own = sides.select("won", F.explode(F.array_union("won", "lost")).alias("member")).groupBy("member").agg(
        F.count("*").alias("all_matches"), F.sum(F.array_contains("won", F.col("member")).cast("int")).alias("all_wins")
    )
    apart = F.sum("all_matches") - F.size("members") * F.col("n_matches")
    return (
        together.withColumn("member", F.explode("members"))
        .join(own, "member")
        .groupBy("members", "n_matches", "n_wins", "own_wins")
        .agg(apart.alias("apart"), (F.sum("all_wins") - F.col("own_wins")).alias("apart_wins"))
        .select(
            *(F.get("members", F.lit(i)).alias(f"player_{c}") for i, c in enumerate("abc")),
            "n_matches", "n_wins", (F.col("n_wins") / F.col("n_matches")).alias("win_rate"),
            F.try_divide("apart_wins", "apart").alias("apart_rate"),
        )
    )
