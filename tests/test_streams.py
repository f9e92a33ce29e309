"""Streams on small made-up landings, stopped and started again between two deliveries."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from courtlog.sources.schemas import CACHE_SNAPSHOT, TEAM_GAME_LOG
from courtlog.storage import new_work_dir
from courtlog.streaming import coverage_stream, day_stream, feed_stream


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)



def game(team, game_id, date, pts, landed, fg=0.5):
    return (team, game_id, date, "2024-25", None, "W", pts, 1, 1, 1, 1, fg, None, at(landed))


def deliver(spark, deliveries, schema, *runs):
    """Land each delivery and run the streams after it; returns the folder of their outputs."""
    work = new_work_dir(spark, "stream_test")
    for rows in deliveries:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{work}/in")
        for i, run in enumerate(runs):
            run(spark, f"{work}/in", f"{work}/out{i}", f"{work}/cp{i}").awaitTermination()
    return work


def test_days_are_published_once_when_they_close(spark):
    first = [
        game("a", "1", "Jan 1, 2025", 10, "2025-01-01 20:00"),
        game("b", "1", "JAN 01, 2025", 30, "2025-01-01 20:00"),
        game("a", "1", "Jan 1, 2025", 20, "2025-01-08 23:59:59"),  # corrected in time
        game("a", "2", "Jan 2, 2025", None, "2025-01-02 20:00", float("nan")),
        game("a", "3", "bad", 99, "2025-01-08 23:59:59.5"),
    ]
    second = [
        game("b", "1", "Jan 1, 2025", 99, "2025-01-09 00:00"),  # just too late
        game("c", "1", "Jan 1, 2025", 99, "2025-02-01 00:00"),
        game("a", "4", "Jan 24, 2025", 7, "2025-01-24 12:00"),
        game("a", "5", "Jan 25, 2025", 8, "2025-01-25 12:00"),  # still open at the end
    ]
    work = deliver(spark, [first, second], TEAM_GAME_LOG, day_stream.run_daily_close, day_stream.run_late_rows)
    days = {str(r.game_date): tuple(r)[1:] for r in spark.read.parquet(f"{work}/out0").collect()}
    assert days == {
        "2025-01-01": (25.0, 0.5, None, 2),
        "2025-01-02": (None, None, None, 0),
        "2025-01-24": (7.0, 0.5, None, 1),
    }
    late = spark.read.parquet(f"{work}/out1").collect()
    assert sorted((r.team_id, r.game_id, r.pts) for r in late) == [("b", "1", 99), ("c", "1", 99)]


def test_spans_join_where_snapshots_overlap_or_touch(spark):
    snap = lambda key, start, end, payload="{}": (key, payload, at(f"2025-01-01 {start}"), at(f"2025-01-01 {end}"))
    first = [
        snap("k", "01:00", "02:00"), snap("k", "01:30", "01:31"), snap("k", "01:30", "01:31"),
        snap("k", "01:30", "01:31", "broken"), snap("j", "01:00", "01:00"), snap("j", "01:10", "01:05"),
    ]
    second = [snap("k", "02:00", "03:00"), snap("k", "03:00:01", "04:00"), snap("j", "05:00", "06:00"), snap("k", "09:00", "10:00")]
    work = deliver(spark, [first, second], CACHE_SNAPSHOT, coverage_stream.run_coverage)
    spans = coverage_stream.read_coverage(spark, f"{work}/out0", f"{work}/cp0")
    text = spans.selectExpr("key", "date_format(valid_from, 'HH:mm:ss')", "date_format(valid_until, 'HH:mm:ss')", "writes")
    assert sorted(map(tuple, text.collect())) == [
        ("j", "05:00:00", "06:00:00", 1),
        ("k", "01:00:00", "03:00:00", 4),
        ("k", "03:00:01", "04:00:00", 1),
        ("k", "09:00:00", "10:00:00", 1),
    ]
    assert spark.read.parquet(f"{work}/out0").filter("key = 'k'").count() == 2  # the last one is still open


@pytest.mark.parametrize("broken", ['{"poll_id": 3, "polled_at": "2025-01-01T00', "[1", "word", '{"polled_at": 5}'])
def test_damaged_documents_go_to_quarantine(spark, broken):
    side = {"teamId": 7, "teamName": 'Ünder "9"\n', "score": 3}
    poll = lambda i, games: json.dumps({"poll_id": i, "polled_at": "2025-01-01T00:00:00.123456Z", "games": games}, ensure_ascii=False)
    whole = [poll(1, [None, {"gameId": "g", "homeTeam": side}, {}]), poll(1, [None, {"gameId": "g", "homeTeam": side}, {}]), poll(2, [])]
    work = new_work_dir(spark, "feed_test")
    for lines in ([whole[0], broken], [*whole[1:], ""]):
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("append").text(f"{work}/in")
        feed_stream.run_scoreboard_feed(spark, f"{work}/in", f"{work}/games", f"{work}/cp0").awaitTermination()
        feed_stream.run_feed_quarantine(spark, f"{work}/in", f"{work}/bad", f"{work}/cp1").awaitTermination()
    games = spark.read.parquet(f"{work}/games").drop("polled_at").collect()
    assert sorted(map(tuple, games), key=str) == [
        (1, 1, "g", 7, side["teamName"], 3, None, None, None, 0, "", "Unknown"),
        (1, 2, None, None, None, None, None, None, None, 0, "", "Unknown"),
    ]
    assert [r.text for r in spark.read.parquet(f"{work}/bad").collect()] == [broken]
