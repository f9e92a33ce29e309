"""Reconciling what different feeds say about the same games."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlog.plans.live import last_showings
from courtlog.plans.team import TEAM_RADAR_METRICS
from courtlog.sources.games import CURRENT_TEAM_GAMES_SQL, PLAYER_STATS_SQL

_COLUMNS = [column for _, column in TEAM_RADAR_METRICS]


def _player_totals(players: DataFrame) -> DataFrame:
    """Per team game the sum of its players' lines, null where any of them lacks the value."""
    whole = [
        F.when(F.count(c) == F.count(F.lit(1)), F.sum(F.col(c).cast("long"))).alias(f"player_{c}")
        for c in _COLUMNS
    ]
    return players.groupBy("team_id", "game_id").agg(*whole)


def box_score_audit(games: DataFrame, players: DataFrame) -> DataFrame:
    """Metrics of team games whose team total differs from the sum of its players' lines.

    ``games`` are current team games, ``players`` current player rows, rostered or not. Games
    that one feed lacks are compared with nulls; a null differs from every number.
    """
    totals = games.select("team_id", "game_id", *[F.col(c).cast("long").alias(f"team_{c}") for c in _COLUMNS])
    both = totals.join(_player_totals(players), ["team_id", "game_id"], "full_outer")
    sides = [
        F.struct(
            F.lit(label).alias("metric"),
            F.col(f"team_{c}").alias("team_value"),
            F.col(f"player_{c}").alias("player_value"),
        )
        for label, c in TEAM_RADAR_METRICS
    ]
    differing = F.filter(F.array(*sides), lambda s: ~s["team_value"].eqNullSafe(s["player_value"]))
    return both.select("team_id", "game_id", F.inline(differing))


def final_score_check(polls: DataFrame, games: DataFrame) -> DataFrame:
    """Games that ended on the scoreboard, next to the points that the team log has for both sides.

    ``status`` is 'missing' when the log lacks a side, 'agrees' when both scores are known and
    equal to the logged points, else 'differs'.
    """
    game = F.col("g.gameId")
    ended = last_showings(polls, [game.alias("game_id")], game.isNotNull() & (F.col("g.gameStatus") == "Final"))
    shown = ended.select(
        "game_id",
        *[F.col(f"last.g.{side}Team.score").alias(f"{side}_score") for side in ("home", "away")],
        *[F.col(f"last.g.{side}Team.teamId").cast("string").alias(f"{side}_id") for side in ("home", "away")],
    )
    for side in ("home", "away"):
        logged = games.select("game_id", F.col("team_id").alias(f"{side}_id"), F.col("pts").alias(f"{side}_pts"), F.lit(True).alias(f"{side}_known"))
        shown = shown.join(logged, ["game_id", f"{side}_id"], "left")
    equal = (F.col("home_score") == F.col("home_pts")) & (F.col("away_score") == F.col("away_pts"))
    status = (
        F.when(F.col("home_known").isNull() | F.col("away_known").isNull(), F.lit("missing"))
        .when(equal, F.lit("agrees"))
        .otherwise(F.lit("differs"))
    )
    return shown.select("game_id", "home_score", "away_score", "home_pts", "away_pts", status.alias("status"))


# DuckDB statements of the same results over the landed tables.
BOX_SCORE_AUDIT_SQL = "WITH " + CURRENT_TEAM_GAMES_SQL + "," + PLAYER_STATS_SQL + """
, totals AS (
  SELECT team_id, game_id,
""" + ",\n".join(
    f"         CASE WHEN count({c}) = count(*) THEN sum({c})::BIGINT END AS {c}" for c in _COLUMNS
) + """
  FROM current_player_rows GROUP BY team_id, game_id),
""" + "b AS (" + "\n  UNION ALL ".join(
    f"SELECT coalesce(t.team_id, p.team_id) AS team_id, coalesce(t.game_id, p.game_id) AS game_id, "
    f"'{label}' AS metric, t.{c}::BIGINT AS team_value, p.{c} AS player_value "
    f"FROM current_team_games t FULL JOIN totals p ON t.team_id = p.team_id AND t.game_id = p.game_id"
    for label, c in TEAM_RADAR_METRICS
) + """)
SELECT * FROM b WHERE team_value IS DISTINCT FROM player_value
"""

FINAL_SCORE_CHECK_SQL = "WITH " + CURRENT_TEAM_GAMES_SQL + """
, g AS (SELECT poll_id, polled_at, unnest(games) AS g, unnest(range(len(games))) AS pos FROM scoreboard_polls),
ended AS (
  SELECT *, row_number() OVER (PARTITION BY g.gameId ORDER BY polled_at DESC, poll_id, pos) AS rn
  FROM g WHERE g.gameId IS NOT NULL AND g.gameStatus = 'Final')
SELECT g.gameId AS game_id, g.homeTeam.score AS home_score, g.awayTeam.score AS away_score,
       h.pts AS home_pts, a.pts AS away_pts,
       CASE WHEN h.game_id IS NULL OR a.game_id IS NULL THEN 'missing'
            WHEN g.homeTeam.score = h.pts AND g.awayTeam.score = a.pts THEN 'agrees' ELSE 'differs' END AS status
FROM ended
LEFT JOIN current_team_games h ON h.game_id = g.gameId AND h.team_id = CAST(g.homeTeam.teamId AS VARCHAR)
LEFT JOIN current_team_games a ON a.game_id = g.gameId AND a.team_id = CAST(g.awayTeam.teamId AS VARCHAR)
WHERE rn = 1
"""
