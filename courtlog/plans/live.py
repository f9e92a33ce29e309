"""Live scoreboard: flattened polls, one team's live game, every team's latest game.

Scoreboard polls hold an array of game structs. Games are exploded with their array
position, which is the tie-breaker "first matching game" of the scoreboard.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _games(polls: DataFrame, as_of: datetime | Column | None) -> DataFrame:
    if as_of is not None:
        polls = polls.filter(F.col("polled_at") <= as_of)
    return polls.select("poll_id", "polled_at", F.posexplode("games").alias("pos", "g"))


def _live_fields() -> list[Column]:
    g = F.col("g")
    return [
        g.gameId.alias("game_id"),
        g.homeTeam.score.alias("home_score"),
        g.awayTeam.score.alias("away_score"),
        F.coalesce(g.period, F.lit(0)).alias("period"),
        F.coalesce(g.gameClock, F.lit("")).alias("game_clock"),
        F.coalesce(g.gameStatus, F.lit("Unknown")).alias("game_status"),
    ]


def scoreboard_games(polls: DataFrame) -> DataFrame:
    """One row per distinct poll and game position; struct fields flattened as landed."""
    once = polls.dropDuplicates(["poll_id"])
    g = F.col("g")
    return _games(once, None).select(
        "poll_id", F.col("pos").cast("int").alias("pos"), "polled_at",
        g.gameId.alias("game_id"), g.period.alias("period"), g.gameClock.alias("game_clock"),
        g.gameStatus.alias("game_status"),
        g.homeTeam.teamId.alias("home_team_id"), g.homeTeam.teamName.alias("home_team_name"),
        g.homeTeam.score.alias("home_score"),
        g.awayTeam.teamId.alias("away_team_id"), g.awayTeam.teamName.alias("away_team_name"),
        g.awayTeam.score.alias("away_score"),
    )


def live_game_status(
    polls: DataFrame, team_id: str, as_of: datetime | Column | None = None
) -> DataFrame:
    """The team's first game in its latest poll at ``as_of`` (all polls when None).

    Latest is the greatest ``polled_at``, ties by smallest ``poll_id``. Spark plans the
    ordered ``limit(1)`` as a distributed top-1, not a sort of all polls.
    """
    g = F.col("g")
    plays = (g.homeTeam.teamId.cast("string") == team_id) | (
        g.awayTeam.teamId.cast("string") == team_id
    )
    picked = _games(polls, as_of).filter(plays).orderBy(
        F.col("polled_at").desc(), F.col("poll_id").asc(), F.col("pos").asc()
    ).limit(1)
    f = _live_fields()
    return picked.select(
        f[0], g.homeTeam.teamName.alias("home_team"), g.awayTeam.teamName.alias("away_team"),
        *f[1:],
    )


def live_game_all_teams(polls: DataFrame, as_of: datetime | Column | None = None) -> DataFrame:
    """Per team seen on a scoreboard: its first game in its latest poll at ``as_of``.

    A grouped ``min`` over (-polled_at, poll_id, pos, ...) picks the row, so a team seen
    in very many polls is reduced map-side before the shuffle.
    """
    g = F.col("g")
    sides = F.array_distinct(F.array(g.homeTeam.teamId, g.awayTeam.teamId))
    rows = _games(polls, as_of).select("*", F.explode(sides).alias("team"))
    rows = rows.filter(F.col("team").isNotNull())
    order = F.struct(
        (-F.unix_micros("polled_at")).alias("o"), F.col("poll_id"), F.col("pos"), *_live_fields()
    )
    best = rows.groupBy(F.col("team").cast("string").alias("team_id")).agg(F.min(order).alias("b"))
    return best.select(
        "team_id", "b.poll_id", "b.game_id", "b.home_score", "b.away_score", "b.period",
        "b.game_clock", "b.game_status",
    )


def last_showings(polls: DataFrame, by: list[Column], where: Column) -> DataFrame:
    """Per ``by`` group of shown games, the one of the last poll that shows one.

    Last is the greatest ``polled_at``, ties by smallest ``poll_id``, then first position. A grouped
    ``min`` finds it, so games in very many polls shrink before the shuffle.
    """
    order = F.struct((-F.unix_micros("polled_at")).alias("o"), "poll_id", "pos", "polled_at", "g")
    return _games(polls, None).filter(where).groupBy(*by).agg(F.min(order).alias("last"))


def live_game_periods(polls: DataFrame) -> DataFrame:
    """Per game and period shown, the score at its last showing: the period's final score, or so far."""
    game, period = F.col("g.gameId"), F.col("g.period")
    last = last_showings(polls, [game.alias("game_id"), period.alias("period")], game.isNotNull() & (period >= 1))
    return last.select(
        "game_id", "period", F.concat(F.lit("Q"), "period").alias("label"), "last.polled_at",
        F.col("last.g.homeTeam.score").alias("home_score"), F.col("last.g.awayTeam.score").alias("away_score"),
    )


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results over the landed tables, default parameters
# (the followed club; all polls).

SCOREBOARD_GAMES_SQL = """
WITH once AS (SELECT DISTINCT ON (poll_id) poll_id, polled_at, games FROM scoreboard_polls),
g AS (SELECT poll_id, polled_at, unnest(games) AS g, unnest(range(len(games))) AS pos FROM once)
SELECT poll_id, CAST(pos AS INTEGER) AS pos, polled_at, g.gameId AS game_id, g.period AS period,
       g.gameClock AS game_clock, g.gameStatus AS game_status,
       g.homeTeam.teamId AS home_team_id, g.homeTeam.teamName AS home_team_name,
       g.homeTeam.score AS home_score, g.awayTeam.teamId AS away_team_id,
       g.awayTeam.teamName AS away_team_name, g.awayTeam.score AS away_score
FROM g
"""

_EXPLODED = """
g AS (SELECT poll_id, polled_at, unnest(games) AS g, unnest(range(len(games))) AS pos
      FROM scoreboard_polls)
"""

LIVE_GAME_STATUS_SQL = "WITH " + _EXPLODED + """
SELECT g.gameId AS game_id, g.homeTeam.teamName AS home_team, g.awayTeam.teamName AS away_team,
       g.homeTeam.score AS home_score, g.awayTeam.score AS away_score,
       coalesce(g.period, 0) AS period, coalesce(g.gameClock, '') AS game_clock,
       coalesce(g.gameStatus, 'Unknown') AS game_status
FROM g
WHERE CAST(g.homeTeam.teamId AS VARCHAR) = '7000000001'
   OR CAST(g.awayTeam.teamId AS VARCHAR) = '7000000001'
ORDER BY polled_at DESC, poll_id, pos LIMIT 1
"""

LIVE_GAME_ALL_TEAMS_SQL = "WITH " + _EXPLODED + """
, sides AS (
  SELECT CAST(g.homeTeam.teamId AS VARCHAR) AS team_id, * FROM g WHERE g.homeTeam.teamId IS NOT NULL
  UNION ALL
  SELECT CAST(g.awayTeam.teamId AS VARCHAR), * FROM g WHERE g.awayTeam.teamId IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY polled_at DESC, poll_id, pos) AS rn
  FROM sides)
SELECT team_id, poll_id, g.gameId AS game_id, g.homeTeam.score AS home_score,
       g.awayTeam.score AS away_score, coalesce(g.period, 0) AS period,
       coalesce(g.gameClock, '') AS game_clock, coalesce(g.gameStatus, 'Unknown') AS game_status
FROM ranked WHERE rn = 1
"""

LIVE_GAME_PERIODS_SQL = "WITH " + _EXPLODED + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY g.gameId, g.period ORDER BY polled_at DESC, poll_id, pos) AS rn
  FROM g WHERE g.gameId IS NOT NULL AND g.period >= 1)
SELECT g.gameId AS game_id, g.period AS period, 'Q' || g.period AS label, polled_at,
       g.homeTeam.score AS home_score, g.awayTeam.score AS away_score
FROM ranked WHERE rn = 1
"""
