"""Winner of a match and the flat player table: one row per (match, player).

Players are unnested from the per-leaf arrays of each side (``blue.players.name``,
``blue.players.stats.core.goals``, ...) zipped together. Reading leaf arrays
rather than whole player structs lets the Parquet scan read only the leaves a
query asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


from matchlens.schema import STAT_COLUMNS, stat_column_name, stat_columns

TEAMS = ["blue", "orange"]

# Player fields other than statistics, with their paths inside a player struct.
PLAYER_FIELDS = {
    "start_time": "start_time",
    "end_time": "end_time",
    "name": "name",
    "platform": "id.platform",
    "pid": "id.id",
    "mvp_flag": "mvp",
}


def team_goals(team: str) -> Column:
    return F.col(f"{team}.stats.core.goals")


def winner_side() -> Column:
    """'blue' with strictly more goals, otherwise 'orange' (a draw goes to orange); null
    when either total is null."""
    return winner_from_goals(team_goals("blue"), team_goals("orange"))


def goal_columns() -> dict[str, Column]:
    """The two goal totals, the only team leaves the winner needs."""
    return {"blue_goals": team_goals("blue"), "orange_goals": team_goals("orange")}


def winner_from_goals(blue: Column, orange: Column) -> Column:
    return F.when(blue.isNull() | orange.isNull(), F.lit(None).cast("string")).when(
        blue > orange, F.lit("blue")
    ).otherwise(F.lit("orange"))


def with_winner(replays: DataFrame) -> DataFrame:
    """Documents with a ``winner`` column added ('blue', 'orange' or null); nothing else changes."""
    return replays.withColumn("winner", winner_side())


def match_winner(replays: DataFrame) -> DataFrame:
    """Goals per side, the winning side and the overtime flag of each match; takes documents
    or rows that already carry ``blue_goals`` and ``orange_goals``."""
    if "blue_goals" not in replays.columns:
        replays = replays.select("id", "overtime", *[c.alias(n) for n, c in goal_columns().items()])
    blue, orange = F.col("blue_goals"), F.col("orange_goals")
    return replays.select(
        "id", blue.alias("blue_goals"), orange.alias("orange_goals"),
        winner_from_goals(blue, orange).alias("winner"), "overtime",
    )


def _stat_path(column: str) -> str:
    for group, leaf, _ in stat_columns():
        if stat_column_name(group, leaf) == column:
            return f"stats.{group}.{leaf}"
    raise KeyError(column)


def _field_type(schema: T.StructType, path: str) -> T.DataType:
    """Type at a dotted path inside a struct schema (walked in Python, no plan analysis)."""
    dtype: T.DataType = schema
    for part in path.split("."):
        dtype = dtype[part].dataType
    return dtype


def _leaf_array(replays: DataFrame, team: str, path: str) -> Column:
    """One leaf of every player of a side as an array; an empty array when the side has none."""
    player = _field_type(replays.schema, f"{team}.players").elementType
    dtype = T.ArrayType(_field_type(player, path))
    return F.coalesce(F.col(f"{team}.players.{path}"), F.array().cast(dtype))


def player_arrays(
    replays: DataFrame,
    stats: list[str] | None = None,
    context: list[str] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Match-level rows carrying, per player field, one array over both sides (blue first).

    This is the narrow form of a match: only the requested leaves are read,
    so deduplicating it shuffles just those. ``keep`` adds plain match
    columns (such as the dedupe sort keys) unchanged.
    """
    stats = STAT_COLUMNS if stats is None else stats
    fields = dict(PLAYER_FIELDS)
    fields.update({c: _stat_path(c) for c in stats})
    per_team = {}
    for team in TEAMS:
        arrays = [_leaf_array(replays, team, path) for path in fields.values()]
        sides = F.array_repeat(F.lit(team), F.size(arrays[0]))
        per_team[team] = [sides] + arrays
    merged = [F.concat(b, o) for b, o in zip(per_team["blue"], per_team["orange"])]
    blue_won = team_goals("blue") > team_goals("orange")
    return replays.select(
        "id", "date", "playlist_id",
        F.col("min_rank.tier").alias("tier"),
        "duration",
        blue_won.alias("_blue_won"),
        *(context or []),
        *(keep or []),
        *[m.alias(f"_p_{n}") for m, n in zip(merged, ["team"] + list(fields))],
    )


def array_fields(stats: list[str] | None = None) -> list[str]:
    """Names of the per-player arrays ``player_arrays`` produces (without the ``_p_`` prefix)."""
    stats = STAT_COLUMNS if stats is None else stats
    return ["team", *PLAYER_FIELDS, *stats]


def match_columns(context: list[str] | None = None, keep: list[str] | None = None,
                  stats: list[str] | None = None) -> list[str]:
    """Output columns of ``player_arrays``, known without analysing its plan."""
    return (["id", "date", "playlist_id", "tier", "duration", "_blue_won"] + (context or [])
            + (keep or []) + [f"_p_{n}" for n in array_fields(stats)])


def explode_players(
    arrays: DataFrame, context: list[str] | None = None, names: list[str] | None = None
) -> DataFrame:
    """One row per player from the output of ``player_arrays``."""
    if names is None:
        names = [c[3:] for c in arrays.columns if c.startswith("_p_")]
    stats = [n for n in names if n.startswith("stats_")]
    zipped = F.arrays_zip(*[F.col(f"_p_{n}").alias(n) for n in names])
    context = context or []
    base = arrays.select(
        F.col("id").alias("replay_id"), "date", "playlist_id", "tier", "duration", "_blue_won",
        *context, F.posexplode(zipped).alias("slot", "p"),
    )
    player_id = F.concat(F.col("p.platform"), F.lit("."), F.col("p.pid"))
    won = F.when(F.col("p.team") == "blue", F.col("_blue_won")).otherwise(~F.col("_blue_won"))
    return base.select(
        "replay_id",
        F.col("slot").cast("int").alias("slot"),
        F.concat(F.col("replay_id"), F.lit("."), player_id).alias("id"),
        player_id.alias("player_id"),
        F.col("p.name").alias("name"),
        "date", "playlist_id",
        F.col("p.team").alias("team"),
        "tier", "duration",
        F.col("p.start_time").alias("start_time"),
        F.col("p.end_time").alias("end_time"),
        F.coalesce(F.col("p.mvp_flag"), F.lit(False)).alias("mvp"),
        won.alias("winner"),
        *[F.col(f"p.{c}").alias(c) for c in stats],
        *context,
    )


def extract_players(
    replays: DataFrame,
    stats: list[str] | None = None,
    context: list[str] | None = None,
) -> DataFrame:
    """Unnest both sides of each match to one row per player, blue first.

    Columns: ``replay_id``, ``slot`` (0-based position, blue first), ``id``
    (replay id '.' platform '.' player id), ``player_id``, ``name``, ``date``,
    ``playlist_id``, ``team``, ``tier`` (the match's lowest rank tier),
    ``duration``, ``start_time``, ``end_time``, ``mvp`` (false when absent),
    ``winner`` (the player's side won; null without both goal totals), then
    the ``stats_<group>_<leaf>`` columns in ``stats`` (all 84 by default) and
    any ``context`` columns of the match. A side without players adds no rows.
    """
    return explode_players(player_arrays(replays, stats, context), context, array_fields(stats))


def player_names(replays: DataFrame) -> DataFrame:
    """(replay_id, name) for every named player: the narrow unnest used by name lookups.

    Takes documents, or rows already narrowed to ``_blue_names`` and ``_orange_names``."""
    if "_blue_names" in replays.columns:
        empty = F.array().cast("array<string>")
        names = F.concat(F.coalesce(F.col("_blue_names"), empty),
                         F.coalesce(F.col("_orange_names"), empty))
    else:
        names = F.concat(_leaf_array(replays, "blue", "name"), _leaf_array(replays, "orange", "name"))
    return replays.select(F.col("id").alias("replay_id"), F.explode(names).alias("name")).where(
        F.col("name").isNotNull()
    )


