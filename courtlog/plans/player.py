"""Player dashboards: leaderboard, two-player comparison, picker lists, fetch work list.

Inputs are player stats (``sources.games.load_player_stats``): current player rows of
rostered players with their roster name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlog.config import SEASONS
from courtlog.operators.ordering import newest_first_chunk, ordered_position
from courtlog.operators.reshape import to_long
from courtlog.operators.rolling import rolling_means
from courtlog.sources.games import roster_names

# Comparison metrics of a player: chart label, source column and rounding digits.
PLAYER_COMPARE_METRICS = [
    ("Points", "pts", 1), ("Rebounds", "reb", 1), ("Assists", "ast", 1),
    ("FG%", "fg_pct", 3), ("Steals", "stl", 1), ("Blocks", "blk", 1),
]

# The season choice that pools all seasons.
ALL_SEASONS = "All Seasons"

# Chunk key for ranking by a 1-decimal mean descending with nulls last.
_NULLS_LAST_CHUNK = 2**62


def _mean(c: str, digits: int):
    return F.round(F.avg(F.col(c).cast("double")), digits)


def player_log_scan(stats: DataFrame, player_id: int, season: str) -> DataFrame:
    """One player's current games of one season with the roster name."""
    one = stats.filter((F.col("player_id") == player_id) & (F.col("season") == season))
    return one.select("game_id", "player_name", "season", "game_date", "pts", "reb", "ast")


def roster_enrich(current_rows: DataFrame, names: DataFrame) -> DataFrame:
    """Current player rows of rostered ids with the chosen roster name."""
    return current_rows.join(names, "player_id", "inner").select(
        "player_id", "game_id", "player_name", "team_id"
    )


def player_leaderboard(stats: DataFrame) -> DataFrame:
    """Per season and player name: rounded means, games with points and points rank."""
    board = stats.groupBy("season", "player_name").agg(
        _mean("pts", 1).alias("avg_pts"),
        _mean("reb", 1).alias("avg_reb"),
        _mean("ast", 1).alias("avg_ast"),
        _mean("fg_pct", 3).alias("fg_pct"),
        F.count("pts").alias("games_played"),
    )
    # Rank order: avg_pts descending (nulls last), then name. The 1-decimal mean times
    # ten is an exact integer, so it splits a season into point buckets.
    chunk = F.when(F.col("avg_pts").isNull(), F.lit(_NULLS_LAST_CHUNK)).otherwise(
        -F.round(F.col("avg_pts") * 10).cast("long")
    )
    ranked = ordered_position(board, ["season"], chunk, [F.col("player_name")], "rank")
    return ranked.select(
        "season", "player_name", "avg_pts", "avg_reb", "avg_ast", "fg_pct", "games_played",
        F.col("rank").cast("int").alias("rank"),
    )


def trend_chunk() -> Column:
    """Chunk key of 30 days of games, newest first, undated games before all others.

    A player has few games a day, so a count for each day would shuffle about as many rows as
    there are games. The order within a chunk must begin with the date.
    """
    return F.floor(newest_first_chunk("game_date") / 30)


def player_scoring_trend(stats: DataFrame, season: str | None = None) -> DataFrame:
    """Chart series per player and season: date, points and their 5-game mean, newest first."""
    chosen = stats if season is None else stats.filter(F.col("season") == season)
    form = rolling_means(
        chosen, ["player_id", "season"], trend_chunk(),
        [F.col("game_date").desc_nulls_first(), F.col("game_id")], {"pts_ma_5": ("pts", 5)},
    )
    return form.select("player_id", "player_name", "season", "game_id", "game_date", "pts", "pts_ma_5")


def player_compare(
    stats: DataFrame, player1: str, player2: str, season: str | None = None
) -> DataFrame:
    """Six pooled means per named player, as a long table; unknown names give no rows."""
    chosen = stats.filter(F.col("player_name").isin(player1, player2))
    if season is not None:
        chosen = chosen.filter(F.col("season") == season)
    return player_means(chosen)


def player_means(stats: DataFrame) -> DataFrame:
    """Six pooled means of every player name, as a long table: the rows of any comparison."""
    means = stats.groupBy("player_name").agg(
        *[_mean(c, d).alias(c) for _, c, d in PLAYER_COMPARE_METRICS]
    )
    return to_long(means, ["player_name"], [(lab, F.col(c)) for lab, c, _ in PLAYER_COMPARE_METRICS])


def player_radar(stats: DataFrame) -> DataFrame:
    """Six means of every player name in each of its seasons and over all of them, as a long table.

    Grouping sets give both in one pass: the season :data:`ALL_SEASONS` pools a name's games.
    """
    means = stats.groupingSets(
        [["season", "player_name"], ["player_name"]], "season", "player_name"
    ).agg(F.grouping("season").alias("pooled"), *[_mean(c, d).alias(c) for _, c, d in PLAYER_COMPARE_METRICS])
    means = means.withColumn("season", F.when(F.col("pooled") == 1, F.lit(ALL_SEASONS)).otherwise(F.col("season")))
    return to_long(means, ["season", "player_name"], [(lab, F.col(c)) for lab, c, _ in PLAYER_COMPARE_METRICS])


def distinct_players(stats: DataFrame) -> DataFrame:
    """Distinct (season, player name) pairs having games."""
    return stats.select("season", "player_name").distinct()


def distinct_players_approx(raw_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct player ids per season over all landed rows (HyperLogLog++).

    With ``rsd`` 0.01 the relative standard error is 1 %, so estimates stay well within
    5 % of the exact count; the sketch is merged map-side, never per-id state.
    """
    return raw_log.groupBy("season").agg(
        F.approx_count_distinct("player_id", rsd).cast("long").alias("players")
    )


def fetch_manifest(
    roster: DataFrame, raw_log: DataFrame, seasons: Sequence[str] = SEASONS
) -> DataFrame:
    """Every (season, rostered player) pair with the number of landed log rows."""
    names = roster_names(roster)
    season_list = F.array(*[F.lit(s) for s in seasons])
    work = names.select("player_id", "player_name", F.explode(season_list).alias("season"))
    landed = raw_log.groupBy("player_id", "season").agg(F.count(F.lit(1)).alias("landed_rows"))
    return work.join(landed, ["player_id", "season"], "left").select(
        "season", "player_id", "player_name",
        F.coalesce(F.col("landed_rows"), F.lit(0)).cast("long").alias("landed_rows"),
    )


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results over the landed tables, default parameters.

def _with(body: str) -> str:
    from courtlog.sources.games import PLAYER_STATS_SQL

    return "WITH " + PLAYER_STATS_SQL + body


def _r(expr: str, digits: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 12)), {digits}) AS DOUBLE)"


PLAYER_STATS_LOAD_SQL = _with("""
SELECT player_id, game_id, player_name, game_date, season, pts, reb, ast, fg_pct, stl, blk, tov
FROM player_stats
""")

PLAYER_SCORING_TREND_SQL = _with("""
SELECT player_id, player_name, season, game_id, game_date, pts,
       CASE WHEN count(pts) OVER w = 5 THEN avg(pts) OVER w END AS pts_ma_5
FROM player_stats
WINDOW w AS (PARTITION BY player_id, season ORDER BY game_date DESC NULLS FIRST, game_id
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
""")

# The default player of the scan: the rostered player with the most current games in
# the current season, ties by smallest id.
PLAYER_LOG_SCAN_SQL = _with("""
, chosen AS (
  SELECT player_id FROM player_stats WHERE season = '2024-25'
  GROUP BY player_id ORDER BY count(*) DESC, player_id LIMIT 1)
SELECT game_id, player_name, season, game_date, pts, reb, ast
FROM player_stats WHERE season = '2024-25' AND player_id = (SELECT player_id FROM chosen)
""")

ROSTER_ENRICH_SQL = _with("""
SELECT player_id, game_id, player_name, team_id FROM player_stats
""")

PLAYER_LEADERBOARD_SQL = _with(f"""
, board AS (
  SELECT season, player_name, {_r('avg(pts)', 1)} AS avg_pts, {_r('avg(reb)', 1)} AS avg_reb,
         {_r('avg(ast)', 1)} AS avg_ast, {_r('avg(fg_pct)', 3)} AS fg_pct,
         count(pts) AS games_played
  FROM player_stats GROUP BY season, player_name)
SELECT *, CAST(row_number() OVER (PARTITION BY season
                                  ORDER BY avg_pts DESC NULLS LAST, player_name) AS INTEGER) AS rank
FROM board
""")

# The default pair of the comparison: the two names with the most current games,
# ties by name.
PLAYER_COMPARE_SQL = _with(f"""
, pair AS (
  SELECT player_name FROM player_stats GROUP BY player_name
  ORDER BY count(*) DESC, player_name LIMIT 2),
means AS (
  SELECT player_name, {_r('avg(pts)', 1)} AS p, {_r('avg(reb)', 1)} AS r, {_r('avg(ast)', 1)} AS a,
         {_r('avg(fg_pct)', 3)} AS f, {_r('avg(stl)', 1)} AS s, {_r('avg(blk)', 1)} AS b
  FROM player_stats WHERE player_name IN (SELECT player_name FROM pair) GROUP BY player_name)
SELECT player_name, 'Points' AS metric, p AS value FROM means
UNION ALL SELECT player_name, 'Rebounds', r FROM means
UNION ALL SELECT player_name, 'Assists', a FROM means
UNION ALL SELECT player_name, 'FG%', f FROM means
UNION ALL SELECT player_name, 'Steals', s FROM means
UNION ALL SELECT player_name, 'Blocks', b FROM means
""")

PLAYER_RADAR_SQL = _with(f"""
, means AS (
  SELECT CASE WHEN grouping(season) = 1 THEN 'All Seasons' ELSE season END AS season, player_name,
         {_r('avg(pts)', 1)} AS p, {_r('avg(reb)', 1)} AS r, {_r('avg(ast)', 1)} AS a,
         {_r('avg(fg_pct)', 3)} AS f, {_r('avg(stl)', 1)} AS s, {_r('avg(blk)', 1)} AS b
  FROM player_stats GROUP BY GROUPING SETS ((season, player_name), (player_name)))
SELECT season, player_name, 'Points' AS metric, p AS value FROM means
UNION ALL SELECT season, player_name, 'Rebounds', r FROM means
UNION ALL SELECT season, player_name, 'Assists', a FROM means
UNION ALL SELECT season, player_name, 'FG%', f FROM means
UNION ALL SELECT season, player_name, 'Steals', s FROM means
UNION ALL SELECT season, player_name, 'Blocks', b FROM means
""")

DISTINCT_PLAYERS_SQL = _with("""
SELECT DISTINCT season, player_name FROM player_stats
""")

FETCH_MANIFEST_SQL = """
WITH names AS (
  SELECT player_id, min(regexp_replace(player, '^\\s+|\\s+$', '', 'g')) AS player_name
  FROM roster GROUP BY player_id),
seasons AS (
  SELECT unnest(['2018-19', '2019-20', '2020-21', '2021-22', '2022-23', '2023-24', '2024-25'])
         AS season),
landed AS (SELECT player_id, season, count(*) AS n FROM player_game_log GROUP BY ALL)
SELECT s.season, n.player_id, n.player_name, coalesce(l.n, 0) AS landed_rows
FROM names n CROSS JOIN seasons s
LEFT JOIN landed l ON l.player_id = n.player_id AND l.season = s.season
"""
