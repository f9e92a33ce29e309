"""League tables: every team's season record, its margin over opponents and its rank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlog.operators.ordering import shared_rank
from courtlog.sources.games import CURRENT_TEAM_GAMES_SQL


def with_margin(games: DataFrame) -> DataFrame:
    """Add ``margin``: points minus the opponent's, null unless two teams with points met.

    The two sides of a game meet in one grouped sum of their points: the margin is twice a
    team's own points minus the game's total.
    """
    totals = games.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("_sides"),
        F.count("pts").alias("_known"),
        F.sum(F.col("pts").cast("long")).alias("_total"),
    )
    two = (F.col("_sides") == 2) & (F.col("_known") == 2)
    margin = F.when(two, 2 * F.col("pts").cast("long") - F.col("_total"))
    return games.join(totals, "game_id").withColumn("margin", margin).drop("_sides", "_known", "_total")


def league_standings(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Per season and team: wins, losses, winning share, mean margin and rank in its league.

    Teams with the same winning share share a rank; without a decided game there is none.
    Teams that ``teams`` does not know, or knows no league of, are ranked among themselves.
    """
    record = with_margin(games).groupBy("season", "team_id").agg(
        F.count_if(F.col("wl") == "W").alias("wins"),
        F.count_if(F.col("wl") == "L").alias("losses"),
        F.avg("margin").alias("avg_margin"),
    )
    decided = F.col("wins") + F.col("losses")
    record = record.withColumn("win_pct", F.when(decided > 0, F.col("wins") / decided))
    named = record.join(teams.select("team_id", "league_id", "team_name"), "team_id", "left")
    ranked = shared_rank(named, ["season", "league_id"], "win_pct", "rank")
    return ranked.select(
        "season", "league_id", "team_id", "team_name", "wins", "losses", "win_pct", "avg_margin",
        F.when(F.col("win_pct").isNotNull(), F.col("rank")).cast("int").alias("rank"),
    )


# DuckDB statement of the same result over the landed tables.
LEAGUE_STANDINGS_SQL = "WITH " + CURRENT_TEAM_GAMES_SQL + """
, margins AS (
  SELECT a.team_id, a.game_id, CAST(a.pts AS BIGINT) - b.pts AS margin
  FROM current_team_games a JOIN current_team_games b ON a.game_id = b.game_id AND a.team_id <> b.team_id
  WHERE a.game_id IN (SELECT game_id FROM current_team_games GROUP BY game_id HAVING count(*) = 2)),
record AS (
  SELECT season, team_id, count(*) FILTER (WHERE wl = 'W') AS wins,
         count(*) FILTER (WHERE wl = 'L') AS losses, avg(margin) AS avg_margin
  FROM current_team_games LEFT JOIN margins USING (team_id, game_id) GROUP BY season, team_id),
named AS (
  SELECT r.*, t.league_id, t.team_name, wins / nullif(wins + losses, 0) AS win_pct
  FROM record r LEFT JOIN teams t USING (team_id))
SELECT season, league_id, team_id, team_name, wins, losses, win_pct, avg_margin,
       CASE WHEN win_pct IS NOT NULL THEN CAST(
         rank() OVER (PARTITION BY season, league_id ORDER BY win_pct DESC NULLS LAST) AS INTEGER) END AS rank
FROM named
"""
