"""Dashboard jobs: refresh every dashboard table, and serve a request through the cache.

The refresh writes current team games and player stats once, then derives every chart
table from the stored tables, so de-duplication of the landed logs runs once per
refresh and not once per chart.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlog.config import CURRENT_SEASON
from courtlog.functions.keys import cache_key
from courtlog.plans import cache, ingest, live, model, player, team
from courtlog.sources.games import load_player_stats, load_team_games
from courtlog.sources.schemas import CACHE_ACCESS
from courtlog.sources.tables import read_table
from courtlog.storage import path_exists


def refresh_tables(
    spark: SparkSession, base_dir: str, out_dir: str, model_path: str,
    season: str | None = None,
) -> DataFrame:
    """Write every dashboard table for one season (or all) below a new ``out_dir``.

    Predictions are for ``season`` or, without one, the current season. The player radar holds
    every season choice, so that any two players can be compared without another refresh.

    Returns one row per table written: name, row count and path.
    """
    games_path = f"{out_dir}/current_team_games"
    ingest.write_team_games(read_table(spark, base_dir, "team_game_log"), games_path)
    stats_path = f"{out_dir}/player_stats"
    ingest.write_player_stats(load_player_stats(spark, base_dir), stats_path)
    games = spark.read.parquet(games_path)
    every = stats = spark.read.parquet(stats_path)
    if season is not None:
        games = games.filter(F.col("season") == season)
        stats = stats.filter(F.col("season") == season)
    polls = read_table(spark, base_dir, "scoreboard_polls")
    tables = {
        "season_comparison": team.season_comparison(games),
        "game_summary": team.game_summary(games),
        "win_loss": team.win_loss(games),
        "team_radar": team.team_radar(games),
        "radar_range": team.radar_range(games),
        "shooting_heatmap": team.shooting_heatmap(games),
        "recent_games_per_team": team.recent_games_per_team(games),
        "scoring_trend": team.scoring_trend(games),
        "rolling_form": team.rolling_form(games),
        "player_leaderboard": player.player_leaderboard(stats),
        "distinct_players": player.distinct_players(stats),
        "player_means": player.player_means(stats),
        "player_radar": player.player_radar(every),
        "next_game_prediction": model.next_game_prediction(
            spark, games, model_path, season or CURRENT_SEASON
        ),
        "live_games": live.live_game_all_teams(polls),
    }
    written = []
    for name, df in tables.items():
        path = f"{out_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        written.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(written, "table string, rows bigint, path string")


def cached_team_games(
    spark: SparkSession,
    base_dir: str,
    store_path: str,
    access_path: str,
    team_id: str,
    season: str,
    as_of: datetime,
) -> DataFrame:
    """Serve ``get_team_games(team_id, season)`` through the snapshot stores at ``as_of``.

    A valid snapshot, landed or at ``store_path``, is served (a hit); otherwise the frame is
    computed from the landed log and stored at ``store_path`` with its expiry (a miss). Only the
    request's own snapshots are read. Either way one access row is appended to the access log.
    Returns the served frame as cells (``row_no``, ``column``, ``value``) with ``source`` =
    'cache' or 'computed'.
    """
    started = time.monotonic()
    key_value = f"get_team_games:('{team_id}', '{season}'):{{}}"
    store = read_table(spark, base_dir, "cache_snapshot").withColumn("first_row", F.lit(0).cast("long"))
    if path_exists(spark, store_path):
        store = store.unionByName(spark.read.parquet(store_path))
    valid = cache.latest_unexpired(store.filter(F.col("key") == key_value), as_of)
    hit = not valid.isEmpty()
    if hit:
        pages = valid
        source = "cache"
    else:
        games = load_team_games(spark, base_dir).filter(
            (F.col("team_id") == team_id) & (F.col("season") == season)
        )
        pages = cache.encode_team_games(games, as_of)
        pages = pages.select("key", "payload", "written_at", "expires_at", "first_row")
        pages.write.mode("append").parquet(store_path)
        pages = spark.read.parquet(store_path).filter(
            (F.col("key") == key_value) & (F.col("written_at") == F.lit(as_of))
        )
        source = "computed"
    cells, _ = cache.decode_payloads(pages)
    seconds = time.monotonic() - started
    fn = F.lit("get_team_games")
    access = spark.createDataFrame([(hit, seconds, as_of)], "hit boolean, seconds double, ts timestamp")
    access = access.select(
        cache_key("get_team_games", F.lit(team_id), F.lit(season)).alias("key"), fn.alias("fn"),
        "hit", "seconds", "ts",
    )
    access.select(*CACHE_ACCESS.fieldNames()).write.mode("append").parquet(access_path)
    return cells.withColumn("source", F.lit(source))
