"""Jobs that train, refresh or merge: what they write, and what a second run does."""

from __future__ import annotations

from pyspark.sql import functions as F

from courtlog import jobs
from courtlog.config import CURRENT_SEASON, FOLLOWED_TEAM_ID
from courtlog.plans import ingest, model, player
from courtlog.sources.games import load_player_stats, load_team_games
from courtlog.sources.tables import read_table
from courtlog.storage import new_work_dir


def test_refresh_predicts_and_keeps_its_model(spark, medium):
    out = new_work_dir(spark, "refresh")
    first = {r.table: r for r in jobs.dashboard_refresh(spark, medium, out_dir=out).collect()}
    second = {r.table: r for r in jobs.dashboard_refresh(spark, medium, out_dir=out).collect()}
    assert {n: r.rows for n, r in first.items()} == {n: r.rows for n, r in second.items()}

    def predictions(run):
        return {r.team_id: r for r in spark.read.parquet(run["next_game_prediction"].path).collect()}

    trained, loaded = predictions(first), predictions(second)
    assert trained and all(r.r2 > 0 for r in trained.values())
    assert all(r.r2 is None for r in loaded.values())
    for team_id, r in trained.items():
        assert r.delta == r.predicted_pts - r.mean_pts
        assert loaded[team_id].predicted_pts == r.predicted_pts
    means = spark.read.parquet(first["player_means"].path)
    names = [r.player_name for r in means.select("player_name").distinct().limit(2).collect()]
    wanted = player.player_compare(load_player_stats(spark, medium), *names)
    assert means.filter(means.player_name.isin(names)).exceptAll(wanted).count() == 0


def test_no_prediction_without_enough_games(spark, medium):
    games = load_team_games(spark, medium)
    path = new_work_dir(spark, "no_model")
    assert model.next_game_prediction(spark, games, path, "2024-25", min_games=10**9).count() == 0


def test_feed_rows_merge_once(spark, medium):
    out = new_work_dir(spark, "feed")
    for _ in range(2):
        lines = jobs.feed_quarantine(spark, medium, out)
        stored = spark.read.parquet(f"{out}/team_games").count()
        games = ingest.stored_team_games(spark, f"{out}/team_games")
        good = lines.filter("reason is null").select("team_id", "game_id").distinct().count()
        assert games.count() == good == games.filter("season is not null").count()
    assert stored == spark.read.parquet(f"{out}/team_games").distinct().count()


def test_a_request_is_computed_once_and_then_served(spark, medium):
    """Also another request of the same store, whose snapshot is still valid."""
    out = new_work_dir(spark, "cached")
    calls = jobs.cached_call(spark, medium, store_dir=out).collect()
    assert {(r.call, r.source) for r in calls} == {(1, "computed"), (2, "cache")}
    served = [{(r.row_no, r.column, r.value) for r in calls if r.call == k} for k in (1, 2)]
    assert served[0] == served[1]
    games = load_team_games(spark, medium).filter(f"team_id = '{FOLLOWED_TEAM_ID}' and season = '{CURRENT_SEASON}'")
    assert len({row_no for row_no, _, _ in served[0]}) == games.count()
    log = spark.read.parquet(f"{out}/access_log")
    assert sorted(r.hit for r in log.collect()) == [False, True]
    assert spark.read.parquet(f"{out}/snapshots").select("key").distinct().count() == 1

    landed = read_table(spark, medium, "cache_snapshot").filter("key like 'get_team_games%' and payload like '%}'")
    one = landed.filter("key not like '%7000000001%'").orderBy(F.desc("written_at"), "key").first()
    team_id, season = one.key.split("'")[1::2]
    again = jobs.cached_call(spark, medium, team_id, season, one.written_at, out)
    assert {r.source for r in again.select("source").distinct().collect()} == {"cache"}
