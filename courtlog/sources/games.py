"""Typed current game rows: team games, player games and roster names.

Landed logs repeat rows and re-land corrected ones. "Current" rows keep, per team and
game (or player and game), the latest landing. Values are typed before the shuffle so
the exchange carries dates and 32-bit ints instead of text and longs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlog.functions.parsing import clean_float, parse_game_date, to_int32
from courtlog.operators.latest import latest_per_key
from courtlog.sources.tables import read_table

TEAM_GAME_COLUMNS = [
    "team_id", "game_id", "game_date", "season", "matchup", "wl",
    "pts", "reb", "ast", "stl", "blk", "fg_pct", "fg3_pct",
]

PLAYER_STATS_COLUMNS = [
    "player_id", "game_id", "player_name", "game_date", "season",
    "pts", "reb", "ast", "fg_pct", "stl", "blk", "tov",
]

_LATEST = [("landed_at", True)]


def type_team_rows(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Landed team rows with typed values; ``landed_at`` kept for merging."""
    ints = [to_int32(c, strict, c).alias(c) for c in ("pts", "reb", "ast", "stl", "blk")]
    return raw.select(
        "team_id", "game_id", parse_game_date("game_date").alias("game_date"),
        "season", "matchup", "wl", *ints,
        clean_float("fg_pct").alias("fg_pct"), clean_float("fg3_pct").alias("fg3_pct"),
        "landed_at",
    )


def _only(df: DataFrame, keys: list[str], columns: Sequence[str] | None) -> DataFrame:
    """Keep keys, ``landed_at`` and ``columns`` (all when None) before picking the latest.

    The latest landing is picked with a struct of every kept column, which the
    optimizer cannot prune afterwards; projecting first lets the scan read only the
    columns a query uses.
    """
    if columns is None:
        return df
    keep = keys + [c for c in df.columns if c in columns and c not in keys] + ["landed_at"]
    return df.select(*dict.fromkeys(keep))


def current_team_games(
    raw: DataFrame, strict: bool = False, columns: Sequence[str] | None = None
) -> DataFrame:
    """One typed row per (team_id, game_id): its latest landing, with ``landed_at``.

    ``columns`` limits the value columns carried (default: all).
    """
    keys = ["team_id", "game_id"]
    return latest_per_key(_only(type_team_rows(raw, strict), keys, columns), keys, _LATEST)


def load_team_games(
    spark: SparkSession, base_dir: str, strict: bool = False, columns: Sequence[str] | None = None
) -> DataFrame:
    """Current team games of the landed ``team_game_log`` in ``base_dir``."""
    return current_team_games(read_table(spark, base_dir, "team_game_log"), strict, columns)


def type_player_rows(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Landed player rows with typed values; ``landed_at`` kept for merging."""
    ints = [
        to_int32(c, strict, c).alias(c)
        for c in ("min", "pts", "reb", "ast", "stl", "blk", "tov", "pf")
    ]
    floats = [clean_float(c).alias(c) for c in ("fg_pct", "fg3_pct", "ft_pct")]
    return raw.select(
        "player_id", "game_id", "team_id", parse_game_date("game_date").alias("game_date"),
        "season", "matchup", "wl", *ints, *floats, "landed_at",
    )


def current_player_rows(
    raw: DataFrame, strict: bool = False, columns: Sequence[str] | None = None
) -> DataFrame:
    """One typed row per (player_id, game_id): its latest landing.

    ``columns`` limits the value columns carried (default: all).
    """
    keys = ["player_id", "game_id"]
    return latest_per_key(_only(type_player_rows(raw, strict), keys, columns), keys, _LATEST)


def roster_names(roster: DataFrame) -> DataFrame:
    """One name per rostered player id.

    A repeated id takes the smallest (code-point order) of its names after trimming
    surrounding white space; inner spaces and case are kept.
    """
    trimmed = F.regexp_replace("player", r"^\s+|\s+$", "")
    return roster.groupBy("player_id").agg(F.min(trimmed).alias("player_name"))


def player_stats(current_rows: DataFrame, names: DataFrame) -> DataFrame:
    """Current player rows of rostered players, tagged with the roster name.

    ``names`` holds one row per id, so the inner join never multiplies game rows. It is
    small next to the logs; Spark broadcasts it when its measured size allows (AQE)
    and falls back to a shuffle join otherwise.
    """
    return current_rows.join(names, "player_id", "inner")


def load_player_stats(
    spark: SparkSession, base_dir: str, strict: bool = False, columns: Sequence[str] | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Dashboard columns of current player rows of rostered players.

    ``columns`` limits the value columns carried and ``names`` the players (default: all). The
    log is cut to these players before the newest landing of each game is picked.
    """
    roster = roster_names(read_table(spark, base_dir, "roster"))
    log = read_table(spark, base_dir, "player_game_log")
    if names is not None:
        roster = roster.filter(F.col("player_name").isin(*names))
        log = log.join(roster, "player_id", "left_semi")
    rows = current_player_rows(log, strict, PLAYER_STATS_COLUMNS if columns is None else columns)
    stats = player_stats(rows, roster)
    return stats.select(*[c for c in PLAYER_STATS_COLUMNS if c in stats.columns])


# Current team games in DuckDB SQL over the landed ``team_game_log``: the base
# (NaN is tested on its text: DuckDB's isnan misses the sign-bit NaN of the landed files)
# statement the team queries' SQL builds on (a WITH item named current_team_games).
CURRENT_TEAM_GAMES_SQL = """
current_team_games AS (
  SELECT team_id, game_id, game_date, season, matchup, wl, pts, reb, ast, stl, blk,
         fg_pct, fg3_pct, landed_at
  FROM (
    SELECT team_id, game_id,
      CASE WHEN regexp_full_match(game_date, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
           THEN CAST(try_strptime(game_date, '%b %d, %Y') AS DATE) END AS game_date,
      season, matchup, wl,
      CASE WHEN pts BETWEEN -2147483648 AND 2147483647 THEN CAST(pts AS INTEGER) END AS pts,
      CASE WHEN reb BETWEEN -2147483648 AND 2147483647 THEN CAST(reb AS INTEGER) END AS reb,
      CASE WHEN ast BETWEEN -2147483648 AND 2147483647 THEN CAST(ast AS INTEGER) END AS ast,
      CASE WHEN stl BETWEEN -2147483648 AND 2147483647 THEN CAST(stl AS INTEGER) END AS stl,
      CASE WHEN blk BETWEEN -2147483648 AND 2147483647 THEN CAST(blk AS INTEGER) END AS blk,
      CASE WHEN lower(CAST(fg_pct AS VARCHAR)) NOT LIKE '%nan' THEN CAST(fg_pct AS FLOAT) END AS fg_pct,
      CASE WHEN lower(CAST(fg3_pct AS VARCHAR)) NOT LIKE '%nan' THEN CAST(fg3_pct AS FLOAT) END AS fg3_pct,
      landed_at,
      row_number() OVER (PARTITION BY team_id, game_id ORDER BY landed_at DESC) AS rn
    FROM team_game_log)
  WHERE rn = 1)
"""

# Current player rows and roster names in DuckDB SQL (WITH items current_player_rows,
# roster_names and player_stats).
PLAYER_STATS_SQL = """
current_player_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT player_id, game_id, team_id,
      CASE WHEN regexp_full_match(game_date, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
           THEN CAST(try_strptime(game_date, '%b %d, %Y') AS DATE) END AS game_date,
      season,
      CASE WHEN pts BETWEEN -2147483648 AND 2147483647 THEN CAST(pts AS INTEGER) END AS pts,
      CASE WHEN reb BETWEEN -2147483648 AND 2147483647 THEN CAST(reb AS INTEGER) END AS reb,
      CASE WHEN ast BETWEEN -2147483648 AND 2147483647 THEN CAST(ast AS INTEGER) END AS ast,
      CASE WHEN stl BETWEEN -2147483648 AND 2147483647 THEN CAST(stl AS INTEGER) END AS stl,
      CASE WHEN blk BETWEEN -2147483648 AND 2147483647 THEN CAST(blk AS INTEGER) END AS blk,
      CASE WHEN tov BETWEEN -2147483648 AND 2147483647 THEN CAST(tov AS INTEGER) END AS tov,
      CASE WHEN lower(CAST(fg_pct AS VARCHAR)) NOT LIKE '%nan' THEN CAST(fg_pct AS FLOAT) END AS fg_pct,
      landed_at,
      row_number() OVER (PARTITION BY player_id, game_id ORDER BY landed_at DESC) AS rn
    FROM player_game_log)
  WHERE rn = 1),
roster_names AS (
  SELECT player_id, min(regexp_replace(player, '^\\s+|\\s+$', '', 'g')) AS player_name
  FROM roster GROUP BY player_id),
player_stats AS (
  SELECT r.player_id, r.game_id, n.player_name, r.game_date, r.season, r.pts, r.reb, r.ast,
         r.fg_pct, r.stl, r.blk, r.tov, r.team_id
  FROM current_player_rows r JOIN roster_names n USING (player_id))
"""
