"""Loading landed logs into current, season-partitioned tables, and merging new batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtlog.operators.merge import compact, live_path, merged_rows, newest_rows, upsert, write_new_table
from courtlog.sources.games import (
    PLAYER_STATS_COLUMNS,
    TEAM_GAME_COLUMNS,
    current_team_games,
    type_player_rows,
    type_team_rows,
)

# Columns of the stored current-games tables (merge needs the landing time).
TEAM_TABLE_COLUMNS = TEAM_GAME_COLUMNS + ["landed_at"]
PLAYER_TABLE_COLUMNS = [
    "player_id", "game_id", "team_id", "game_date", "season", "matchup", "wl", "min", "pts",
    "reb", "ast", "stl", "blk", "tov", "pf", "fg_pct", "fg3_pct", "ft_pct", "landed_at",
]

def write_team_games(raw: DataFrame, path: str, strict: bool = False) -> None:
    """Write current team games of ``raw`` landings as a new table at ``path``, by season."""
    write_new_table(current_team_games(raw, strict).select(*TEAM_TABLE_COLUMNS), path, ["season"])


def write_player_stats(stats: DataFrame, path: str) -> None:
    """Write player stats (current rows of rostered players) as a new table, by season."""
    write_new_table(stats.select(*PLAYER_STATS_COLUMNS), path, ["season"])


def upsert_team_games(
    spark: SparkSession, path: str, batch_raw: DataFrame, strict: bool = False
) -> DataFrame:
    """Merge landed team rows into the team-games table at ``path``; see ``merge_team_games``."""
    return merge_team_games(spark, path, newest_team_games(type_team_rows(batch_raw, strict)))


def newest_team_games(typed: DataFrame) -> DataFrame:
    """The typed team rows of a batch that ``merge_team_games`` merges: the newest of each game."""
    return newest_rows(typed.select(*TEAM_TABLE_COLUMNS), ["team_id", "game_id"], "landed_at", "season")


def merge_team_games(spark: SparkSession, path: str, newest: DataFrame) -> DataFrame:
    """Merge the ``newest_team_games`` of a batch into the table at ``path``.

    Returns where each game of the batch was or is: season, date and landing time.
    """
    return upsert(spark, path, newest, ["team_id", "game_id"], "landed_at", "season", ["game_date"])


def stored_team_games(spark: SparkSession, path: str) -> DataFrame:
    """Current team games of a table that batches have been merged into."""
    return merged_rows(spark.read.parquet(live_path(spark, path)), ["season", "team_id", "game_id"], "landed_at")


def compact_team_games(spark: SparkSession, path: str) -> None:
    """Rewrite the team-games table to few files without outdated rows; see ``merge.compact``."""
    compact(spark, path, stored_team_games(spark, path), "season")


def upsert_player_games(
    spark: SparkSession, path: str, batch_raw: DataFrame, strict: bool = False
) -> DataFrame:
    """Merge landed player rows into the current player-games table at ``path``."""
    keys = ["player_id", "game_id"]
    typed = type_player_rows(batch_raw, strict).select(*PLAYER_TABLE_COLUMNS)
    return upsert(spark, path, newest_rows(typed, keys, "landed_at", "season"), keys, "landed_at", "season")


def stored_player_games(spark: SparkSession, path: str) -> DataFrame:
    """Current player games of a table that batches have been merged into."""
    return merged_rows(spark.read.parquet(live_path(spark, path)), ["season", "player_id", "game_id"], "landed_at")


def _with_team(body: str) -> str:
    from courtlog.sources.games import CURRENT_TEAM_GAMES_SQL

    return "WITH " + CURRENT_TEAM_GAMES_SQL + body


# DuckDB statements of the same results over the landed tables.
TEAM_GAMES_LOAD_SQL = _with_team("""
SELECT team_id, game_id, game_date, season, matchup, wl, pts, reb, ast, stl, blk, fg_pct, fg3_pct
FROM current_team_games
""")

TEAM_LOG_UPSERT_SQL = _with_team("""
SELECT team_id, game_id, game_date, season, wl, pts, reb, landed_at FROM current_team_games
""")

PLAYER_LOG_UPSERT_SQL = """
SELECT player_id, game_id, team_id, game_date, season, pts, reb, ast, landed_at FROM (
  SELECT player_id, game_id, team_id,
    CASE WHEN regexp_full_match(game_date, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
         THEN CAST(try_strptime(game_date, '%b %d, %Y') AS DATE) END AS game_date,
    season,
    CASE WHEN pts BETWEEN -2147483648 AND 2147483647 THEN CAST(pts AS INTEGER) END AS pts,
    CASE WHEN reb BETWEEN -2147483648 AND 2147483647 THEN CAST(reb AS INTEGER) END AS reb,
    CASE WHEN ast BETWEEN -2147483648 AND 2147483647 THEN CAST(ast AS INTEGER) END AS ast,
    landed_at,
    row_number() OVER (PARTITION BY player_id, game_id ORDER BY landed_at DESC) AS rn
  FROM player_game_log)
WHERE rn = 1
"""


def write_partitioned_player_games(rows: DataFrame, path: str) -> None:
    """Write typed current player rows (all columns) as a new table, by season."""
    write_new_table(rows.select(*PLAYER_TABLE_COLUMNS), path, ["season"])
