"""Jobs: each reads the landed tables in ``base_dir`` (``<name>.parquet``) and returns the
result DataFrame of one dashboard query. Parameters default to the followed club, the
current season and "now" = the newest time found in the table read.

Jobs that write tables put them below the session's checkpoint folder unless given an
output path (see ``courtlog.storage``).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlog.config import CURRENT_SEASON, FOLLOWED_TEAM_ID, MIN_GAMES, SEASONS
from courtlog.plans import (
    audit, cache, dashboard, forecast, ingest, league, live, model, pages, player,
    sketches, team,
)
from courtlog.sources import feed
from courtlog.sources.games import (
    PLAYER_STATS_COLUMNS,
    TEAM_GAME_COLUMNS,
    current_player_rows,
    load_player_stats,
    load_team_games,
    roster_names,
)
from courtlog.sources.tables import read_table
from courtlog.storage import lasting_dir, new_work_dir, next_version, read_current


# ----------------------------------------------------------------------------- ingest

def team_games_load(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Write current team games as a table partitioned by season; return it.

    Each run writes a new version below ``out_dir``; the newest complete one counts.
    """
    out = next_version(spark, out_dir or new_work_dir(spark, "team_games"))
    ingest.write_team_games(read_table(spark, base_dir, "team_game_log"), out, strict)
    return spark.read.parquet(out).select(*TEAM_GAME_COLUMNS)


def player_stats_load(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Write rostered players' current game rows, as ``team_games_load`` does; return them."""
    out = next_version(spark, out_dir or new_work_dir(spark, "player_stats"))
    ingest.write_player_stats(load_player_stats(spark, base_dir, strict), out)
    return spark.read.parquet(out).select(*PLAYER_STATS_COLUMNS)


def feed_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate landed feed lines; one row per line with its reason (null when good).

    Below ``out_dir``, good rows are merged into the table ``team_games``; checked lines and
    quarantined lines are kept as versions. A second run over the same lines changes nothing.
    """
    out = out_dir or new_work_dir(spark, "feed")
    lines = next_version(spark, f"{out}/lines")
    feed.validate_feed(read_table(spark, base_dir, "feed_records")).write.parquet(lines)
    checked = spark.read.parquet(lines)
    good, bad = feed.quarantine_split(checked)
    ingest.merge_team_games(spark, f"{out}/team_games", ingest.newest_team_games(good))
    bad.write.parquet(next_version(spark, f"{out}/quarantine"))
    return checked.select(
        "record_id", "reason", "team_id", "game_id", F.col("pts").cast("int").alias("pts")
    )


# ----------------------------------------------------------------------------- team

# Value columns read by the radar and rolling-form queries.
_RADAR = ["season", "pts", "reb", "ast", "stl", "blk"]
_FORM = ["season", "game_date", "pts", "fg_pct", "fg3_pct", "reb", "ast"]


def game_log_scan(
    spark: SparkSession, base_dir: str, team_id: str = FOLLOWED_TEAM_ID,
    season: str = CURRENT_SEASON,
) -> DataFrame:
    return team.game_log_scan(load_team_games(spark, base_dir), team_id, season)


def season_union(
    spark: SparkSession, base_dir: str, team_id: str = FOLLOWED_TEAM_ID,
    seasons: Sequence[str] | None = None,
) -> DataFrame:
    games = load_team_games(spark, base_dir, columns=["season", "game_date", "pts", "wl"])
    return team.season_union(games, team_id, seasons)


def season_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return team.season_comparison(load_team_games(spark, base_dir, columns=["season", "pts", "fg_pct", "fg3_pct", "reb", "ast"]))


def game_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return team.game_summary(load_team_games(spark, base_dir, columns=["game_date", "pts", "fg_pct", "fg3_pct"]))


def win_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    return team.win_loss(load_team_games(spark, base_dir, columns=["season", "wl"]))


def team_radar(spark: SparkSession, base_dir: str) -> DataFrame:
    return team.team_radar(load_team_games(spark, base_dir, columns=_RADAR))


def radar_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return team.radar_range(load_team_games(spark, base_dir, columns=_RADAR))


def shooting_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return team.shooting_heatmap(load_team_games(spark, base_dir, columns=["game_date", "fg_pct", "fg3_pct"]))


def min_games_gate(spark: SparkSession, base_dir: str, min_games: int = MIN_GAMES) -> DataFrame:
    return team.min_games_gate(load_team_games(spark, base_dir, columns=["season"]), min_games)


def date_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return team.date_parse(read_table(spark, base_dir, "team_game_log"))


def composite_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return team.composite_key(read_table(spark, base_dir, "team_game_log"))


def recent_games(
    spark: SparkSession, base_dir: str, team_id: str = FOLLOWED_TEAM_ID, season: str | None = None
) -> DataFrame:
    return team.recent_games(load_team_games(spark, base_dir), team_id, season)


def recent_games_per_team(spark: SparkSession, base_dir: str) -> DataFrame:
    return team.recent_games_per_team(load_team_games(spark, base_dir, columns=["game_date", "matchup", "wl", "pts"]))


def rolling_form(spark: SparkSession, base_dir: str) -> DataFrame:
    return team.rolling_form(load_team_games(spark, base_dir, columns=_FORM))


def rolling_form_chronological(spark: SparkSession, base_dir: str) -> DataFrame:
    return team.rolling_form_chronological(load_team_games(spark, base_dir, columns=_FORM))


def rolling_form_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return team.rolling_form_sizes(load_team_games(spark, base_dir, columns=["season", "game_date", "pts"]))


def scoring_trend(spark: SparkSession, base_dir: str, season: str | None = None) -> DataFrame:
    games = load_team_games(spark, base_dir, columns=["season", "game_date", "pts"])
    return team.scoring_trend(games, season)


def scoring_trend_all_seasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return team.scoring_trend_all_seasons(load_team_games(spark, base_dir, columns=["game_date", "pts"]))


def league_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wins, losses, winning share, margin and rank of every team in its league, by season."""
    games = load_team_games(spark, base_dir, columns=["season", "wl", "pts"])
    return league.league_standings(games, read_table(spark, base_dir, "teams"))


def box_score_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team games whose totals disagree with the sum of their players' lines, or that one feed lacks."""
    metrics = [column for _, column in team.TEAM_RADAR_METRICS]
    log = read_table(spark, base_dir, "player_game_log")
    return audit.box_score_audit(
        load_team_games(spark, base_dir, columns=metrics), current_player_rows(log, columns=["team_id", *metrics])
    )


# ----------------------------------------------------------------------------- players

def _most_games(stats: DataFrame, key: str, n: int) -> list:
    """The ``n`` values of ``key`` with the most game rows (ties by value): n values only."""
    counts = stats.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return [r[0] for r in counts.orderBy(F.desc("n"), F.asc(key)).limit(n).collect()]


def player_log_scan(
    spark: SparkSession, base_dir: str, player_id: int | None = None, season: str = CURRENT_SEASON
) -> DataFrame:
    """One player's games of a season; by default the player with most games in it."""
    stats = load_player_stats(
        spark, base_dir, columns=["season", "game_date", "pts", "reb", "ast"]
    )
    if player_id is None:
        chosen = _most_games(stats.filter(F.col("season") == season), "player_id", 1)
        player_id = chosen[0] if chosen else -1
    return player.player_log_scan(stats, player_id, season)


def roster_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = current_player_rows(read_table(spark, base_dir, "player_game_log"), columns=["team_id"])
    return player.roster_enrich(rows, roster_names(read_table(spark, base_dir, "roster")))


def player_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return player.player_leaderboard(
        load_player_stats(spark, base_dir, columns=["season", "pts", "reb", "ast", "fg_pct"])
    )


def player_scoring_trend(spark: SparkSession, base_dir: str, season: str | None = None) -> DataFrame:
    return player.player_scoring_trend(
        load_player_stats(spark, base_dir, columns=["season", "game_date", "pts"]), season
    )


def player_compare(
    spark: SparkSession, base_dir: str, player1: str | None = None, player2: str | None = None,
    season: str | None = None,
) -> DataFrame:
    """Compare two players; by default the two names with the most games."""
    if player1 is None or player2 is None:
        names = _most_games(load_player_stats(spark, base_dir, columns=[]), "player_name", 2) + ["", ""]
        player1, player2 = names[0], names[1]
    metrics = [column for _, column, _ in player.PLAYER_COMPARE_METRICS]
    stats = load_player_stats(spark, base_dir, columns=["season", *metrics], names=[player1, player2])
    return player.player_compare(stats, player1, player2, season)


def player_radar(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every player's radar means by season and over all seasons; return them.

    Any two players can then be compared from the stored table. Each run writes a new version
    below ``out_dir``; the newest complete one counts.
    """
    metrics = [column for _, column, _ in player.PLAYER_COMPARE_METRICS]
    out = next_version(spark, out_dir or new_work_dir(spark, "player_radar"))
    player.player_radar(load_player_stats(spark, base_dir, columns=["season", *metrics])).write.parquet(out)
    return spark.read.parquet(out)


def distinct_players(spark: SparkSession, base_dir: str) -> DataFrame:
    return player.distinct_players(load_player_stats(spark, base_dir, columns=["season"]))


def distinct_players_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return player.distinct_players_approx(read_table(spark, base_dir, "player_game_log"))


def active_players(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Different players in the feed over the last 1, 7 and 30 days, for every landing day.

    One summary per landing day is kept in ``store_dir``; days that it has are not read again.
    """
    store = f"{store_dir or new_work_dir(spark, 'player_days')}/player_days"
    days = sketches.add_player_days(spark, store, read_table(spark, base_dir, "player_game_log"))
    return sketches.active_players(days)


def fetch_manifest(
    spark: SparkSession, base_dir: str, seasons: Sequence[str] = SEASONS
) -> DataFrame:
    return player.fetch_manifest(
        read_table(spark, base_dir, "roster"), read_table(spark, base_dir, "player_game_log"),
        seasons,
    )


# ----------------------------------------------------------------------------- live

def scoreboard_games(spark: SparkSession, base_dir: str) -> DataFrame:
    return live.scoreboard_games(read_table(spark, base_dir, "scoreboard_polls"))


def live_game_status(
    spark: SparkSession, base_dir: str, team_id: str = FOLLOWED_TEAM_ID,
    as_of: datetime | None = None,
) -> DataFrame:
    return live.live_game_status(read_table(spark, base_dir, "scoreboard_polls"), team_id, as_of)


def live_game_all_teams(
    spark: SparkSession, base_dir: str, as_of: datetime | None = None
) -> DataFrame:
    return live.live_game_all_teams(read_table(spark, base_dir, "scoreboard_polls"), as_of)


def live_game_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of every live game at the end of each of its periods."""
    return live.live_game_periods(read_table(spark, base_dir, "scoreboard_polls"))


def final_score_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games that ended on the scoreboard, checked against the landed team log."""
    games = load_team_games(spark, base_dir, columns=["pts"])
    return audit.final_score_check(read_table(spark, base_dir, "scoreboard_polls"), games)


# ----------------------------------------------------------------------------- pages

def page_language_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of crawled pages per host and language, week by week."""
    return pages.page_language_mix(read_table(spark, base_dir, "page_crawls"))


# ----------------------------------------------------------------------------- cache

def latest_unexpired(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    snaps = read_table(spark, base_dir, "cache_snapshot")
    when = as_of if as_of is not None else cache.latest_time(snaps, "written_at")
    return cache.latest_unexpired(snaps, when)


def snapshot_expire_sweep(
    spark: SparkSession, base_dir: str, as_of: datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the snapshot store without rows expired at ``as_of``; return what stays.

    The store at ``out_dir`` starts with the landed snapshots if it holds none yet.
    """
    snaps = read_table(spark, base_dir, "cache_snapshot")
    out = out_dir or new_work_dir(spark, "snapshots")
    if read_current(spark, out) is None:
        snaps.write.parquet(next_version(spark, out))
    when = as_of if as_of is not None else snaps.agg(F.max("written_at")).first()[0]
    cache.sweep_store(spark, out, when)
    return read_current(spark, out)


def snapshot_decode(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode every payload into cells; invalid payloads are written to a quarantine table."""
    cells, bad = cache.decode_payloads(read_table(spark, base_dir, "cache_snapshot"))
    out = out_dir or new_work_dir(spark, "snapshot_quarantine")
    bad.write.mode("append").parquet(out)
    return cells


def snapshot_encode(
    spark: SparkSession, base_dir: str, written_at: datetime | None = None
) -> DataFrame:
    """Snapshot rows of every team season's games; written at the newest landing by default."""
    raw = read_table(spark, base_dir, "team_game_log")
    when = written_at if written_at is not None else cache.latest_time(raw, "landed_at")
    return cache.encode_team_games(load_team_games(spark, base_dir), when)


def hit_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return cache.hit_rate(read_table(spark, base_dir, "cache_access"))


def call_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    return cache.call_latency(read_table(spark, base_dir, "cache_access"))


def stale_cache_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cached team-games answers that newer landings had outdated when they were served."""
    landed = read_table(spark, base_dir, "team_game_log")
    return cache.stale_cache_hits(read_table(spark, base_dir, "cache_access"), landed)


def latency_percentiles(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Median, 95th and 99th percentile of source-call times per cached function and day.

    One summary per function and hour is kept in ``store_dir``; hours that it has are not read again.
    """
    store = f"{store_dir or new_work_dir(spark, 'latency_hours')}/latency_hours"
    hours = sketches.add_latency_hours(spark, store, read_table(spark, base_dir, "cache_access"))
    return sketches.latency_percentiles(hours)


def snapshot_write_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return cache.snapshot_write_load(read_table(spark, base_dir, "cache_snapshot"))


def cache_stats(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    access = read_table(spark, base_dir, "cache_access")
    when = as_of if as_of is not None else cache.latest_time(access, "ts")
    return cache.cache_stats(access, read_table(spark, base_dir, "cache_snapshot"), when)


# ----------------------------------------------------------------------------- model

def model_features(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = model.model_features(load_team_games(spark, base_dir))
    return feats.select("team_id", "season", "game_id", *model.FEATURES, "target")


def ml_features_target(spark: SparkSession, base_dir: str) -> DataFrame:
    return model.ml_features_target(load_team_games(spark, base_dir))


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = model.with_split(model.model_features(load_team_games(spark, base_dir)))
    return feats.select("team_id", "game_id", "is_test")


def zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Z-scores of the five features with moments of the training rows only."""
    feats = model.with_split(model.model_features(load_team_games(spark, base_dir)))
    moments = model.fit_moments(feats.filter(~F.col("is_test")))
    scored = model.zscores(feats, moments)
    return scored.select("team_id", "game_id", "is_test", *[f"z_{c}" for c in model.FEATURES])


def r2_metric(spark: SparkSession, base_dir: str) -> DataFrame:
    return model.r2_by_season(model.model_features(load_team_games(spark, base_dir)))


def forest_train(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the points forest on training rows, save it with its scaling, report R²."""
    path = model_path or new_work_dir(spark, "points_model")
    feats = model.model_features(load_team_games(spark, base_dir))
    _, report = model.train_and_save(feats, path)
    return report


def latest_prediction(spark: SparkSession, base_dir: str, model_path: str) -> DataFrame:
    """Saved model's prediction of each team season's last newest-first feature row."""
    fitted = model.load_model(spark, model_path)
    feats = model.model_features(load_team_games(spark, base_dir))
    return model.latest_predictions(fitted, feats, ["team_id", "season"])


def delta_vs_mean(spark: SparkSession, base_dir: str, model_path: str) -> DataFrame:
    games = load_team_games(spark, base_dir)
    fitted = model.load_model(spark, model_path)
    preds = model.latest_predictions(fitted, model.model_features(games), ["team_id", "season"])
    return model.delta_vs_mean(preds, games)


def next_game_prediction(
    spark: SparkSession, base_dir: str, season: str = CURRENT_SEASON,
    model_path: str | None = None,
) -> DataFrame:
    """The prediction job: trains and saves a season's model only when there is none yet.

    Without ``model_path``, the models of the tables in ``base_dir`` are kept in the shared
    checkpoint folder, one per season, where the next run finds them.
    """
    path = model_path or f"{lasting_dir(spark, 'points_models', base_dir)}/{season}"
    return model.next_game_prediction(spark, load_team_games(spark, base_dir), path, season)


def next_game_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    columns = ["season", "game_date", *team.FORM_METRICS]
    return forecast.next_game_forecast(load_team_games(spark, base_dir, columns=columns))


def forecast_backtest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast every season's games from earlier seasons; return the forecasts.

    Below ``out_dir``, a new version of ``forecasts`` and of ``errors``, the mean absolute error
    of the model and of the five-game mean per season, is written.
    """
    out = out_dir or new_work_dir(spark, "backtest")
    columns = ["season", "game_date", *team.FORM_METRICS]
    examples = next_version(spark, f"{out}/examples")
    forecast.backtest_examples(load_team_games(spark, base_dir, columns=columns)).write.parquet(examples)
    tested = forecast.forecast_backtest(spark.read.parquet(examples))
    forecasts = next_version(spark, f"{out}/forecasts")
    tested.write.parquet(forecasts)
    stored = spark.read.parquet(forecasts)
    forecast.forecast_errors(stored).write.parquet(next_version(spark, f"{out}/errors"))
    return stored


# ----------------------------------------------------------------------------- dashboard

def dashboard_refresh(
    spark: SparkSession, base_dir: str, season: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Recompute and write every dashboard table; one row per table written.

    Each run writes all tables below a new version folder of ``out_dir``. The points model of a
    season is trained by the first run that predicts it and kept beside the versions.
    """
    root = out_dir or new_work_dir(spark, "dashboard")
    model_path = f"{root}/points_models/{season or CURRENT_SEASON}"
    return dashboard.refresh_tables(spark, base_dir, next_version(spark, root), model_path, season)


def cached_call(
    spark: SparkSession, base_dir: str, team_id: str = FOLLOWED_TEAM_ID,
    season: str = CURRENT_SEASON, as_of: datetime | None = None, store_dir: str | None = None,
) -> DataFrame:
    """Serve the team-games request through the cache: once cold, then again warm.

    What is computed is stored below ``store_dir``, as is the log of both calls. ``as_of``
    defaults to the newest access time. Returns the cells served by both calls; the second
    is served from the snapshot the first one stored.
    """
    work = store_dir or new_work_dir(spark, "cache")
    store, access = f"{work}/snapshots", f"{work}/access_log"
    if as_of is None:
        as_of = read_table(spark, base_dir, "cache_access").agg(F.max("ts")).first()[0]
    first = dashboard.cached_team_games(spark, base_dir, store, access, team_id, season, as_of)
    second = dashboard.cached_team_games(spark, base_dir, store, access, team_id, season, as_of)
    return first.withColumn("call", F.lit(1)).unionByName(second.withColumn("call", F.lit(2)))
