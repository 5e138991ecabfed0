"""Typed layout of a stored match document and the names derived from it.

A replay is one nested document per match: match context, two teams
(``blue`` and ``orange``), each with a list of players and team statistics.
Player and team statistics are grouped (``core``, ``boost``, ...); every
leaf becomes one flat column ``stats_<group>_<leaf>`` in the player table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Statistic leaves of one player, per group, in document order.
PLAYER_STAT_LEAVES: dict[str, list[str]] = {
    "core": (
        "shots shots_against goals goals_against saves assists score mvp shooting_percentage"
    ).split(),
    "boost": (
        "bpm bcpm avg_amount amount_collected amount_stolen amount_collected_big "
        "amount_stolen_big amount_collected_small amount_stolen_small count_collected_big "
        "count_stolen_big count_collected_small count_stolen_small amount_overfill "
        "amount_overfill_stolen amount_used_while_supersonic time_zero_boost percent_zero_boost "
        "time_full_boost percent_full_boost time_boost_0_25 time_boost_25_50 time_boost_50_75 "
        "time_boost_75_100 percent_boost_0_25 percent_boost_25_50 percent_boost_50_75 "
        "percent_boost_75_100"
    ).split(),
    "movement": (
        "avg_speed total_distance time_supersonic_speed time_boost_speed time_slow_speed "
        "time_ground time_low_air time_high_air time_powerslide count_powerslide "
        "avg_powerslide_duration avg_speed_percentage percent_slow_speed percent_boost_speed "
        "percent_supersonic_speed percent_ground percent_low_air percent_high_air"
    ).split(),
    "positioning": (
        "avg_distance_to_ball avg_distance_to_ball_possession avg_distance_to_ball_no_possession "
        "avg_distance_to_mates time_defensive_third time_neutral_third time_offensive_third "
        "time_defensive_half time_offensive_half time_behind_ball time_infront_ball "
        "time_most_back time_most_forward goals_against_while_last_defender "
        "time_closest_to_ball time_farthest_from_ball percent_defensive_third "
        "percent_offensive_third percent_neutral_third percent_defensive_half "
        "percent_offensive_half percent_behind_ball percent_infront_ball percent_most_back "
        "percent_most_forward percent_closest_to_ball percent_farthest_from_ball"
    ).split(),
    "demo": "inflicted taken".split(),
}

# Team positioning keeps only the time-in-zone leaves.
TEAM_POSITIONING_LEAVES = (
    "time_defensive_third time_neutral_third time_offensive_third time_defensive_half "
    "time_offensive_half time_behind_ball time_infront_ball"
).split()

# The three ranked game modes that get a tier model.
RANKED_PLAYLISTS = ["ranked-duels", "ranked-doubles", "ranked-standard"]

# Rank names by tier: tier 1 is the first entry, tier 22 the last.
RANK_LADDER = [
    "bronze-1", "bronze-2", "bronze-3",
    "silver-1", "silver-2", "silver-3",
    "gold-1", "gold-2", "gold-3",
    "platinum-1", "platinum-2", "platinum-3",
    "diamond-1", "diamond-2", "diamond-3",
    "champion-1", "champion-2", "champion-3",
    "grand-champion-1", "grand-champion-2", "grand-champion-3",
    "supersonic-legend",
]

# Context columns that are always model features, ahead of the statistics.
CONTEXT_FEATURES = ["duration", "start_time", "end_time", "mvp", "winner"]


def leaf_type(group: str, leaf: str) -> T.DataType:
    """Type of a statistic leaf: counts are int, the in-game MVP flag is boolean, the rest double."""
    if group == "core" and leaf == "mvp":
        return T.BooleanType()
    if group == "core" and leaf != "shooting_percentage":
        return T.IntegerType()
    if group == "demo" or leaf.startswith("count_") or leaf == "goals_against_while_last_defender":
        return T.IntegerType()
    return T.DoubleType()


def _group_struct(group: str, leaves: list[str]) -> T.StructType:
    return T.StructType([T.StructField(leaf, leaf_type(group, leaf)) for leaf in leaves])


def _team_leaves() -> dict[str, list[str]]:
    p = PLAYER_STAT_LEAVES
    return {
        "ball": ["possession_time", "time_in_side"],
        "core": [leaf for leaf in p["core"] if leaf != "mvp"],
        "boost": [leaf for leaf in p["boost"] if not leaf.startswith("percent_")],
        "movement": [
            leaf for leaf in p["movement"]
            if not leaf.startswith("avg_") and not leaf.startswith("percent_")
        ],
        "positioning": TEAM_POSITIONING_LEAVES,
        "demo": p["demo"],
    }


RANK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("tier", T.IntegerType()),
    T.StructField("division", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

PLAYER_STATS = T.StructType(
    [T.StructField(g, _group_struct(g, leaves)) for g, leaves in PLAYER_STAT_LEAVES.items()]
)
TEAM_STATS = T.StructType(
    [T.StructField(g, _group_struct(g, leaves)) for g, leaves in _team_leaves().items()]
)

CAMERA = T.StructType([
    T.StructField(f, T.DoubleType())
    for f in "fov height pitch distance stiffness swivel_speed transition_speed".split()
])

PLAYER = T.StructType([
    T.StructField("start_time", T.DoubleType()),
    T.StructField("end_time", T.DoubleType()),
    T.StructField("name", T.StringType()),
    T.StructField("id", T.StructType([
        T.StructField("platform", T.StringType()), T.StructField("id", T.StringType()),
    ])),
    T.StructField("mvp", T.BooleanType()),
    T.StructField("car_id", T.IntegerType()),
    T.StructField("car_name", T.StringType()),
    T.StructField("camera", CAMERA),
    T.StructField("steering_sensitivity", T.DoubleType()),
    T.StructField("rank", RANK),
    T.StructField("stats", PLAYER_STATS),
])

TEAM = T.StructType([
    T.StructField("color", T.StringType()),
    T.StructField("players", T.ArrayType(PLAYER)),
    T.StructField("stats", TEAM_STATS),
])

REPLAY = T.StructType(
    [T.StructField(name, T.StringType()) for name in ["id", "link", "created"]]
    + [T.StructField("uploader", T.StructType([
        T.StructField(f, T.StringType()) for f in ["steam_id", "name", "profile_url", "avatar"]
    ]))]
    + [T.StructField(name, T.StringType()) for name in [
        "status", "rocket_league_id", "match_guid", "title", "map_code", "match_type"]]
    + [
        T.StructField("team_size", T.IntegerType()),
        T.StructField("playlist_id", T.StringType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("overtime", T.BooleanType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("season_type", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("date_has_timezone", T.BooleanType()),
        T.StructField("visibility", T.StringType()),
        T.StructField("min_rank", RANK),
        T.StructField("max_rank", RANK),
        T.StructField("blue", TEAM),
        T.StructField("orange", TEAM),
        T.StructField("playlist_name", T.StringType()),
    ]
)


def stat_columns(stats: T.StructType = PLAYER_STATS) -> list[tuple[str, str, T.DataType]]:
    """(group, leaf, type) of every statistic leaf, walked from the stats struct in order."""
    out = []
    for group in stats.fields:
        for leaf in group.dataType.fields:
            out.append((group.name, leaf.name, leaf.dataType))
    return out


def stat_column_name(group: str, leaf: str) -> str:
    return f"stats_{group}_{leaf}"


STAT_COLUMNS = [stat_column_name(g, leaf) for g, leaf, _ in stat_columns()]
NUMERIC_STAT_COLUMNS = [
    stat_column_name(g, leaf) for g, leaf, t in stat_columns() if not isinstance(t, T.BooleanType)
]
