"""Team dashboards: season tables, daily summary, radar series, recent games, rolling form.

Every function takes current team games (``sources.games.current_team_games``) and
returns a lazy DataFrame. Aggregates rely on Spark's partial aggregation, so a team
holding a large share of the rows never gathers in one task; ordered work goes through
``operators.ordering`` / ``operators.rolling`` for the same reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlog.config import MODEL_WINDOW, WINDOW_BLOCK_ROWS, WINDOW_SIZES
from courtlog.functions.keys import team_games_key
from courtlog.functions.parsing import parse_game_date
from courtlog.operators.ordering import (
    newest_first_chunk,
    oldest_first_chunk,
    ordered_position,
    top_k_per_group,
)
from courtlog.operators.reshape import to_long
from courtlog.operators.rolling import rolling_means

# Newest-first frame order of a team's games: date descending with null dates first,
# then game id ascending.
def newest_first():
    return [F.col("game_date").desc_nulls_first(), F.col("game_id").asc()]

# Radar metrics of a team season: chart label and source column.
TEAM_RADAR_METRICS = [
    ("Points", "pts"), ("Rebounds", "reb"), ("Assists", "ast"), ("Steals", "stl"), ("Blocks", "blk"),
]

# Heatmap metrics of a team game: chart label and source column.
SHOOTING_METRICS = [("FG%", "fg_pct"), ("3P%", "fg3_pct")]

# The five team metrics of the rolling form.
FORM_METRICS = ["pts", "fg_pct", "fg3_pct", "reb", "ast"]


def _mean(c: str, digits: int | None = None):
    m = F.avg(F.col(c).cast("double"))
    return m if digits is None else F.round(m, digits)


def game_log_scan(games: DataFrame, team_id: str, season: str) -> DataFrame:
    """Current games of one team in one season, ranked newest first."""
    one = games.filter((F.col("team_id") == team_id) & (F.col("season") == season))
    ranked = ordered_position(one, ["team_id", "season"], newest_first_chunk("game_date"),
                              [F.col("game_id")], "rank")
    return ranked.select(
        "game_id", "game_date", "season", "matchup", "wl", "pts", "fg_pct", "fg3_pct",
        "reb", "ast", F.col("rank").cast("int").alias("rank"),
    )


def season_union(games: DataFrame, team_id: str, seasons: Sequence[str] | None = None) -> DataFrame:
    """A team's current games of the given seasons (all when None), tagged by season."""
    one = games.filter(F.col("team_id") == team_id)
    if seasons is not None:
        one = one.filter(F.col("season").isin(list(seasons)))
    return one.select("team_id", "game_id", "season", "game_date", "pts", "wl")


def season_comparison(games: DataFrame) -> DataFrame:
    """Per team and season: rounded means and the number of games with points."""
    return games.groupBy("team_id", "season").agg(
        _mean("pts", 1).alias("avg_pts"),
        _mean("fg_pct", 3).alias("avg_fg_pct"),
        _mean("fg3_pct", 3).alias("avg_fg3_pct"),
        _mean("reb", 1).alias("avg_reb"),
        _mean("ast", 1).alias("avg_ast"),
        F.count("pts").alias("games_played"),
    )


def game_summary(games: DataFrame) -> DataFrame:
    """Per game date (null dates form one row): unrounded means and games with points."""
    return games.groupBy("game_date").agg(
        _mean("pts").alias("avg_points"),
        _mean("fg_pct").alias("avg_fg_pct"),
        _mean("fg3_pct").alias("avg_fg3_pct"),
        F.count("pts").alias("games_played"),
    )


def win_loss(games: DataFrame) -> DataFrame:
    """Rows per team, season and result; a null result is its own group."""
    return games.groupBy("team_id", "season", "wl").agg(F.count(F.lit(1)).alias("count"))


def team_radar(games: DataFrame) -> DataFrame:
    """Long table of five rounded season means per team; null means stay as rows."""
    means = games.groupBy("team_id", "season").agg(
        *[_mean(c, 1).alias(c) for _, c in TEAM_RADAR_METRICS]
    )
    return to_long(means, ["team_id", "season"], [(lab, F.col(c)) for lab, c in TEAM_RADAR_METRICS])


def radar_range(games: DataFrame) -> DataFrame:
    """Per team, the largest radar value over all its seasons and metrics."""
    return team_radar(games).groupBy("team_id").agg(F.max("value").alias("max_value"))


def shooting_heatmap(games: DataFrame) -> DataFrame:
    """Two rows per team game: field-goal and three-point percentage."""
    return to_long(
        games, ["team_id", "game_id", "game_date"], [(lab, F.col(c)) for lab, c in SHOOTING_METRICS]
    )


def min_games_gate(games: DataFrame, min_games: int) -> DataFrame:
    """Team-seasons with at least ``min_games`` rows (null values included)."""
    counts = games.groupBy("team_id", "season").agg(F.count(F.lit(1)).alias("games"))
    return counts.filter(F.col("games") >= min_games)


def date_parse(raw: DataFrame) -> DataFrame:
    """Each distinct landed game-date text (null once) with its parsed date."""
    texts = raw.select("game_date").distinct()
    return texts.select("game_date", parse_game_date("game_date").alias("parsed"))


def composite_key(raw: DataFrame) -> DataFrame:
    """Cache key of ``get_team_games`` for every (team, season) landed."""
    pairs = raw.select("team_id", "season").distinct()
    return pairs.withColumn("key", team_games_key(F.col("team_id"), F.col("season")))


def recent_games(games: DataFrame, team_id: str, season: str | None = None) -> DataFrame:
    """The five newest games of one team (optionally one season)."""
    one = games.filter(F.col("team_id") == team_id)
    if season is not None:
        one = one.filter(F.col("season") == season)
    return one.orderBy(*newest_first()).limit(5).select(
        "game_id", "game_date", "season", "matchup", "wl", "pts", "fg_pct", "fg3_pct"
    )


def recent_games_per_team(games: DataFrame, k: int = 5) -> DataFrame:
    """The k newest games of every team over all seasons, ranked 1..k."""
    top = top_k_per_group(games, ["team_id"], newest_first(), k)
    return top.select(
        "team_id", F.col("rank").cast("int").alias("rank"), "game_id", "game_date", "matchup",
        "wl", "pts",
    )


def _form_windows(metrics: Sequence[str], n: int) -> dict[str, tuple[str, int]]:
    return {f"{m}_ma_{n}": (m, n) for m in metrics}


def newest_first_form(
    games: DataFrame,
    metrics: Sequence[str] = FORM_METRICS,
    sizes: Sequence[int] = (MODEL_WINDOW,),
    by: Sequence[str] = ("team_id", "season"),
    block_rows: int = WINDOW_BLOCK_ROWS,
) -> DataFrame:
    """Games with ``<metric>_ma_<n>`` in the newest-first frame order per ``by``.

    Each mean covers the game and the n-1 newer games before it in that order; ``pos``
    is the row's 1-based place in the order.
    """
    windows = {}
    for n in sizes:
        windows.update(_form_windows(metrics, n))
    return rolling_means(games, list(by), newest_first_chunk("game_date"), [F.col("game_id")],
                         windows, block_rows)


def chronological_form(
    games: DataFrame,
    metrics: Sequence[str] = FORM_METRICS,
    n: int = MODEL_WINDOW,
    block_rows: int = WINDOW_BLOCK_ROWS,
) -> DataFrame:
    """Dated games with trailing n-game means in time order per team and season."""
    dated = games.filter(F.col("game_date").isNotNull())
    return rolling_means(dated, ["team_id", "season"], oldest_first_chunk("game_date"),
                         [F.col("game_id")], _form_windows(metrics, n), block_rows)


def rolling_form(games: DataFrame, block_rows: int = WINDOW_BLOCK_ROWS) -> DataFrame:
    """Five-game means of five metrics in the newest-first frame order."""
    form = newest_first_form(games, block_rows=block_rows)
    return form.select(
        "team_id", "season", "game_id", "game_date", "pts",
        *[f"{m}_ma_5" for m in FORM_METRICS],
    )


def rolling_form_chronological(games: DataFrame, block_rows: int = WINDOW_BLOCK_ROWS) -> DataFrame:
    """Five-game trailing means of five metrics in time order."""
    form = chronological_form(games, block_rows=block_rows)
    return form.select("team_id", "season", "game_id", "game_date",
                       *[f"{m}_ma_5" for m in FORM_METRICS])


def rolling_form_sizes(
    games: DataFrame, sizes: Sequence[int] = WINDOW_SIZES, block_rows: int = WINDOW_BLOCK_ROWS
) -> DataFrame:
    """Points means over the short, medium and long windows, newest-first frame."""
    form = newest_first_form(games, ["pts"], sizes, block_rows=block_rows)
    return form.select("team_id", "game_id", *[f"pts_ma_{n}" for n in sizes])


def scoring_trend(
    games: DataFrame, season: str | None = None, block_rows: int = WINDOW_BLOCK_ROWS
) -> DataFrame:
    """Chart series per team and season: date, points and their 5-game mean."""
    chosen = games if season is None else games.filter(F.col("season") == season)
    form = newest_first_form(chosen, ["pts"], block_rows=block_rows)
    return form.select("team_id", "season", "game_id", "game_date", "pts", "pts_ma_5")


def scoring_trend_all_seasons(games: DataFrame, block_rows: int = WINDOW_BLOCK_ROWS) -> DataFrame:
    """One newest-first series per team over all seasons (dated games only)."""
    dated = games.filter(F.col("game_date").isNotNull())
    form = newest_first_form(dated, ["pts"], by=["team_id"], block_rows=block_rows)
    return form.select("team_id", "game_id", "game_date", "pts", "pts_ma_5")


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results over the landed tables (views named after them),
# for the default parameters: the followed club and the current season.

def _with(body: str) -> str:
    from courtlog.sources.games import CURRENT_TEAM_GAMES_SQL

    return "WITH " + CURRENT_TEAM_GAMES_SQL + body


def _r(expr: str, digits: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 12)), {digits}) AS DOUBLE)"


GAME_LOG_SCAN_SQL = _with("""
SELECT game_id, game_date, season, matchup, wl, pts, fg_pct, fg3_pct, reb, ast,
       CAST(row_number() OVER (ORDER BY game_date DESC NULLS FIRST, game_id) AS INTEGER) AS rank
FROM current_team_games WHERE team_id = '7000000001' AND season = '2024-25'
""")

SEASON_UNION_SQL = _with("""
SELECT team_id, game_id, season, game_date, pts, wl
FROM current_team_games WHERE team_id = '7000000001'
""")

SEASON_COMPARISON_SQL = _with(f"""
SELECT team_id, season,
       {_r('avg(pts)', 1)} AS avg_pts, {_r('avg(fg_pct)', 3)} AS avg_fg_pct,
       {_r('avg(fg3_pct)', 3)} AS avg_fg3_pct, {_r('avg(reb)', 1)} AS avg_reb,
       {_r('avg(ast)', 1)} AS avg_ast, count(pts) AS games_played
FROM current_team_games GROUP BY team_id, season
""")

GAME_SUMMARY_SQL = _with("""
SELECT game_date, avg(pts) AS avg_points, avg(CAST(fg_pct AS DOUBLE)) AS avg_fg_pct,
       avg(CAST(fg3_pct AS DOUBLE)) AS avg_fg3_pct, count(pts) AS games_played
FROM current_team_games GROUP BY game_date
""")

WIN_LOSS_SQL = _with("""
SELECT team_id, season, wl, count(*) AS count FROM current_team_games GROUP BY team_id, season, wl
""")

TEAM_RADAR_SQL = _with(f"""
, means AS (
  SELECT team_id, season, {_r('avg(pts)', 1)} AS p, {_r('avg(reb)', 1)} AS r,
         {_r('avg(ast)', 1)} AS a, {_r('avg(stl)', 1)} AS s, {_r('avg(blk)', 1)} AS b
  FROM current_team_games GROUP BY team_id, season)
SELECT team_id, season, 'Points' AS metric, p AS value FROM means
UNION ALL SELECT team_id, season, 'Rebounds', r FROM means
UNION ALL SELECT team_id, season, 'Assists', a FROM means
UNION ALL SELECT team_id, season, 'Steals', s FROM means
UNION ALL SELECT team_id, season, 'Blocks', b FROM means
""")

RADAR_RANGE_SQL = f"SELECT team_id, max(value) AS max_value FROM ({TEAM_RADAR_SQL}) GROUP BY team_id"

SHOOTING_HEATMAP_SQL = _with("""
SELECT team_id, game_id, game_date, 'FG%' AS metric, CAST(fg_pct AS DOUBLE) AS value
FROM current_team_games
UNION ALL
SELECT team_id, game_id, game_date, '3P%', CAST(fg3_pct AS DOUBLE) FROM current_team_games
""")

MIN_GAMES_GATE_SQL = _with("""
SELECT team_id, season, count(*) AS games FROM current_team_games
GROUP BY team_id, season HAVING count(*) >= 10
""")

DATE_PARSE_SQL = """
SELECT game_date,
       CASE WHEN regexp_full_match(game_date, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
            THEN CAST(try_strptime(game_date, '%b %d, %Y') AS DATE) END AS parsed
FROM (SELECT DISTINCT game_date FROM team_game_log)
"""

COMPOSITE_KEY_SQL = """
SELECT team_id, season, 'get_team_games:(''' || team_id || ''', ''' || season || '''):{}' AS key
FROM (SELECT DISTINCT team_id, season FROM team_game_log)
"""

RECENT_GAMES_SQL = _with("""
SELECT game_id, game_date, season, matchup, wl, pts, fg_pct, fg3_pct
FROM current_team_games WHERE team_id = '7000000001'
ORDER BY game_date DESC NULLS FIRST, game_id LIMIT 5
""")

RECENT_GAMES_PER_TEAM_SQL = _with("""
SELECT team_id, CAST(rank AS INTEGER) AS rank, game_id, game_date, matchup, wl, pts FROM (
  SELECT *, row_number() OVER (PARTITION BY team_id
                               ORDER BY game_date DESC NULLS FIRST, game_id) AS rank
  FROM current_team_games)
WHERE rank <= 5
""")


def _ma(col: str, n: int, w: str = "w") -> str:
    x = f"CAST({col} AS DOUBLE)"
    return f"CASE WHEN count({x}) OVER {w} = {n} THEN avg({x}) OVER {w} END"


_NEWEST = "ORDER BY game_date DESC NULLS FIRST, game_id"

ROLLING_FORM_SQL = _with(f"""
SELECT team_id, season, game_id, game_date, pts,
       {_ma('pts', 5)} AS pts_ma_5, {_ma('fg_pct', 5)} AS fg_pct_ma_5,
       {_ma('fg3_pct', 5)} AS fg3_pct_ma_5, {_ma('reb', 5)} AS reb_ma_5, {_ma('ast', 5)} AS ast_ma_5
FROM current_team_games
WINDOW w AS (PARTITION BY team_id, season {_NEWEST} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
""")

ROLLING_FORM_CHRONOLOGICAL_SQL = _with(f"""
SELECT team_id, season, game_id, game_date,
       {_ma('pts', 5)} AS pts_ma_5, {_ma('fg_pct', 5)} AS fg_pct_ma_5,
       {_ma('fg3_pct', 5)} AS fg3_pct_ma_5, {_ma('reb', 5)} AS reb_ma_5, {_ma('ast', 5)} AS ast_ma_5
FROM current_team_games WHERE game_date IS NOT NULL
WINDOW w AS (PARTITION BY team_id, season ORDER BY game_date, game_id
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
""")

ROLLING_FORM_SIZES_SQL = _with(f"""
SELECT team_id, game_id, {_ma('pts', 5, 'w5')} AS pts_ma_5, {_ma('pts', 10, 'w10')} AS pts_ma_10,
       {_ma('pts', 20, 'w20')} AS pts_ma_20
FROM current_team_games
WINDOW w5 AS (PARTITION BY team_id, season {_NEWEST} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w10 AS (PARTITION BY team_id, season {_NEWEST} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY team_id, season {_NEWEST} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
""")

SCORING_TREND_SQL = _with(f"""
SELECT team_id, season, game_id, game_date, pts, {_ma('pts', 5)} AS pts_ma_5
FROM current_team_games
WINDOW w AS (PARTITION BY team_id, season {_NEWEST} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
""")

SCORING_TREND_ALL_SEASONS_SQL = _with(f"""
SELECT team_id, game_id, game_date, pts, {_ma('pts', 5)} AS pts_ma_5
FROM current_team_games WHERE game_date IS NOT NULL
WINDOW w AS (PARTITION BY team_id {_NEWEST} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
""")
