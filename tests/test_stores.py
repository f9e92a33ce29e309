"""Stores that are written more than once, and feed lines and payloads with odd content."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from courtlog import jobs
from courtlog.plans import cache, player
from courtlog.sources import feed
from courtlog.sources.games import load_team_games
from courtlog.storage import new_work_dir, read_current
from courtlog.streaming.live_stream import STATE_COLUMNS, add_states, compact_states, live_states

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)


def test_every_page_of_a_snapshot_survives_the_store(spark, small):
    games = load_team_games(spark, small).filter(F.col("season") == "2023-24")
    path = new_work_dir(spark, "pages")
    cache.upsert_snapshots(spark, path, cache.encode_team_games(games, T0, page_rows=3))
    cache.upsert_snapshots(spark, path, cache.encode_team_games(games.limit(0), T0, page_rows=3))
    cache.sweep_store(spark, path, T0)
    cells, bad = cache.decode_payloads(cache.latest_unexpired(read_current(spark, path), T0))
    assert bad.count() == 0
    assert cells.filter("column = 'GAME_ID'").count() == games.count()
    # A later, shorter write replaces all pages of the key.
    later = cache.encode_team_games(games, T0 + timedelta(seconds=5), page_rows=1000)
    cache.upsert_snapshots(spark, path, later)
    assert read_current(spark, path).count() == later.count()


def test_numbers_decode_as_written_and_text_after_the_object_is_invalid(spark):
    rows = [("a", '{"X": [43.0, 7, "1.0", 1.5, true]}', T0, T0), ("b", '{"X": [1]} junk', T0, T0),
            ("c", '{"X": [1]},{"X": [2]}', T0, T0)]  # made up for the test
    snaps = spark.createDataFrame(rows, "key string, payload string, written_at timestamp, expires_at timestamp")
    cells, bad = cache.decode_payloads(snaps)
    assert [r.value for r in cells.orderBy("row_no").collect()] == ["43.0", "7", '"1.0"', "1.5", "true"]
    assert sorted(r.key for r in bad.collect()) == ["b", "c"]


def test_feed_lines_hold_exactly_one_object(spark):
    line = '{"TEAM_ID": 7, "Game_ID": "g", "PTS": %s, "NOTE": %s}'
    lines = {  # made up for the test
        line % (1, "[NaN,NaN,NaN]"): None,
        line % ("NaN", '"a, NaN, b"'): None,
        line % (1, 1) + " trailing": "unparseable",
        (line % (1, 1)) * 2: "unparseable",
        line % (1, 1) + "," + line % (1, 1): "unparseable",
        line % ("9" * 44, 1): "out_of_range",
        line % (1.5, 1): "bad_type",
        "": "unparseable",
        "[]": "unparseable",
    }
    checked = feed.validate_feed(spark.createDataFrame([(x,) for x in lines], "body string"))
    assert {r.body: r.reason for r in checked.collect()} == lines


def test_a_second_run_gives_the_same_tables(spark, small):
    for job in (jobs.team_games_load, jobs.player_stats_load):
        out = new_work_dir(spark, "twice")
        first, second = job(spark, small, out_dir=out), job(spark, small, out_dir=out)
        assert first.count() == second.count() == first.intersect(second).count()


def test_a_failed_write_keeps_the_live_states(spark):
    path = new_work_dir(spark, "states")
    state = spark.range(2).select(
        *[F.col("id").cast("string").alias(c) if c == "game_id" else F.lit(1).alias(c) for c in STATE_COLUMNS]
    ).withColumn("polled_at", F.lit(T0))
    add_states(spark, path, state)
    spark.range(1).write.parquet(f"{path}/_temporary/0/_temporary/attempt_1")  # what a killed write leaves behind
    assert live_states(spark, path).count() == 2
    newer = state.filter("game_id = '1'").withColumn("polled_at", F.lit(T0 + timedelta(seconds=30)))
    for changed in (newer, newer, state):
        add_states(spark, path, changed)
    want = sorted(newer.union(state.filter("game_id = '0'")).collect())
    assert sorted(live_states(spark, path).select(*STATE_COLUMNS).collect()) == want
    compact_states(spark, path)
    add_states(spark, path, state)
    assert sorted(live_states(spark, path).select(*STATE_COLUMNS).collect()) == want


def test_leaderboard_takes_large_points(spark):
    stats = spark.createDataFrame(
        [("2023-24", "A", 2_000_000_000, 1, 1, 0.5), ("2023-24", "B", None, 1, 1, 0.5)],
        "season string, player_name string, pts int, reb int, ast int, fg_pct double",
    )
    assert [r.player_name for r in player.player_leaderboard(stats).orderBy("rank").collect()] == ["A", "B"]
