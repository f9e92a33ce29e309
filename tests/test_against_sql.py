"""Every query that SQL can state, compared with its DuckDB statement on landed tables."""

from __future__ import annotations

import pytest

from courtlog import jobs
from courtlog.plans import audit, cache, ingest, league, live, model, player, team
from courtlog.sources import feed
from tests.compare import diff, duckdb_over, spark_rows, sql_rows

CASES = {
    "team_games_load": (jobs.team_games_load, ingest.TEAM_GAMES_LOAD_SQL),
    "player_stats_load": (jobs.player_stats_load, player.PLAYER_STATS_LOAD_SQL),
    "game_log_scan": (jobs.game_log_scan, team.GAME_LOG_SCAN_SQL),
    "season_union": (jobs.season_union, team.SEASON_UNION_SQL),
    "season_comparison": (jobs.season_comparison, team.SEASON_COMPARISON_SQL),
    "game_summary": (jobs.game_summary, team.GAME_SUMMARY_SQL),
    "win_loss": (jobs.win_loss, team.WIN_LOSS_SQL),
    "team_radar": (jobs.team_radar, team.TEAM_RADAR_SQL),
    "radar_range": (jobs.radar_range, team.RADAR_RANGE_SQL),
    "shooting_heatmap": (jobs.shooting_heatmap, team.SHOOTING_HEATMAP_SQL),
    "min_games_gate": (jobs.min_games_gate, team.MIN_GAMES_GATE_SQL),
    "league_standings": (jobs.league_standings, league.LEAGUE_STANDINGS_SQL),
    "box_score_audit": (jobs.box_score_audit, audit.BOX_SCORE_AUDIT_SQL),
    "player_radar": (jobs.player_radar, player.PLAYER_RADAR_SQL),
    "date_parse": (jobs.date_parse, team.DATE_PARSE_SQL),
    "composite_key": (jobs.composite_key, team.COMPOSITE_KEY_SQL),
    "recent_games": (jobs.recent_games, team.RECENT_GAMES_SQL),
    "recent_games_per_team": (jobs.recent_games_per_team, team.RECENT_GAMES_PER_TEAM_SQL),
    "rolling_form": (jobs.rolling_form, team.ROLLING_FORM_SQL),
    "rolling_form_chronological": (jobs.rolling_form_chronological,
                                   team.ROLLING_FORM_CHRONOLOGICAL_SQL),
    "rolling_form_sizes": (jobs.rolling_form_sizes, team.ROLLING_FORM_SIZES_SQL),
    "scoring_trend": (jobs.scoring_trend, team.SCORING_TREND_SQL),
    "scoring_trend_all_seasons": (jobs.scoring_trend_all_seasons, team.SCORING_TREND_ALL_SEASONS_SQL),
    "player_log_scan": (jobs.player_log_scan, player.PLAYER_LOG_SCAN_SQL),
    "roster_enrich": (jobs.roster_enrich, player.ROSTER_ENRICH_SQL),
    "player_leaderboard": (jobs.player_leaderboard, player.PLAYER_LEADERBOARD_SQL),
    "player_scoring_trend": (jobs.player_scoring_trend, player.PLAYER_SCORING_TREND_SQL),
    "snapshot_write_load": (jobs.snapshot_write_load, cache.SNAPSHOT_WRITE_LOAD_SQL),
    "player_compare": (jobs.player_compare, player.PLAYER_COMPARE_SQL),
    "distinct_players": (jobs.distinct_players, player.DISTINCT_PLAYERS_SQL),
    "fetch_manifest": (jobs.fetch_manifest, player.FETCH_MANIFEST_SQL),
    "scoreboard_games": (jobs.scoreboard_games, live.SCOREBOARD_GAMES_SQL),
    "live_game_status": (jobs.live_game_status, live.LIVE_GAME_STATUS_SQL),
    "live_game_all_teams": (jobs.live_game_all_teams, live.LIVE_GAME_ALL_TEAMS_SQL),
    "live_game_periods": (jobs.live_game_periods, live.LIVE_GAME_PERIODS_SQL),
    "final_score_check": (jobs.final_score_check, audit.FINAL_SCORE_CHECK_SQL),
    "stale_cache_hits": (jobs.stale_cache_hits, cache.STALE_CACHE_HITS_SQL),
    "latest_unexpired": (jobs.latest_unexpired, cache.LATEST_UNEXPIRED_SQL),
    "snapshot_expire_sweep": (jobs.snapshot_expire_sweep, cache.SNAPSHOT_EXPIRE_SWEEP_SQL),
    "hit_rate": (jobs.hit_rate, cache.HIT_RATE_SQL),
    "call_latency": (jobs.call_latency, cache.CALL_LATENCY_SQL),
    "cache_stats": (jobs.cache_stats, cache.CACHE_STATS_SQL),
    "model_features": (jobs.model_features, model.MODEL_FEATURES_SQL),
    "ml_features_target": (jobs.ml_features_target, model.ML_FEATURES_TARGET_SQL),
    "train_test_split": (jobs.train_test_split, model.TRAIN_TEST_SPLIT_SQL),
    "zscore": (jobs.zscore, model.ZSCORE_SQL),
    "r2_metric": (jobs.r2_metric, model.R2_METRIC_SQL),
    "feed_quarantine": (jobs.feed_quarantine, feed.FEED_QUARANTINE_SQL),
}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_sql(spark, request, which, name):
    base = request.getfixturevalue(which)
    job, sql = CASES[name]
    got = spark_rows(job(spark, base))
    want = sql_rows(duckdb_over(base), sql)
    assert not diff(got, want), diff(got, want)
