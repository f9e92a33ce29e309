"""Stored summaries of days and hours compared with exact counts over landed and made-up logs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtlog import jobs
from courtlog.plans import sketches
from courtlog.storage import new_work_dir
from tests.compare import duckdb_over

ACTIVE = """
WITH d AS (SELECT DISTINCT CAST(landed_at AS DATE) AS day, player_id FROM player_game_log),
days AS (SELECT DISTINCT day FROM d)
SELECT days.day, count(DISTINCT player_id) FILTER (WHERE d.day = days.day),
       count(DISTINCT player_id) FILTER (WHERE d.day > days.day - 7), count(DISTINCT player_id)
FROM days JOIN d ON d.day <= days.day AND d.day > days.day - 30 GROUP BY days.day
"""


@pytest.mark.parametrize("which", ["small", "odd"])
def test_active_players_near_exact_counts(spark, request, which):
    base = request.getfixturevalue(which)
    want = {r[0]: r[1:] for r in duckdb_over(base).execute(ACTIVE).fetchall()}
    got = {r[0]: r[1:] for r in map(tuple, jobs.active_players(spark, base).collect())}
    assert got.keys() == want.keys()
    for day, counts in got.items():
        assert all(abs(a - b) <= max(1, 0.05 * b) for a, b in zip(counts, want[day])), day


@pytest.mark.parametrize("which", ["small", "odd"])
def test_percentiles_within_a_point_of_rank(spark, request, which):
    base = request.getfixturevalue(which)
    calls = duckdb_over(base).execute(
        "SELECT fn, CAST(ts AS DATE), list(seconds) FROM (SELECT DISTINCT * FROM cache_access)"
        " WHERE NOT hit AND lower(CAST(seconds AS VARCHAR)) NOT LIKE '%nan' GROUP BY ALL"
    ).fetchall()
    got = {(r.fn, r.day): r for r in jobs.latency_percentiles(spark, base).collect()}
    assert got.keys() == {(fn, day) for fn, day, _ in calls}
    for fn, day, seconds in calls:
        r, n = got[fn, day], len(seconds)
        assert r.calls == n and min(seconds) <= r.p50 <= r.p95 <= r.p99 <= max(seconds)
        for p, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert sum(s < v for s in seconds) / n <= p + 0.01 and sum(s <= v for s in seconds) / n >= p - 0.01


def test_stored_days_stay_and_new_ones_join(spark):
    noon = lambda day: dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone.utc)
    rows = [(p, noon(day)) for day in (1, 2, 10) for p in range(day * 100)]
    log = spark.createDataFrame(rows, "player_id long, landed_at timestamp")
    path = new_work_dir(spark, "days") + "/player_days"
    sketches.add_player_days(spark, path, log.filter("landed_at < '2024-01-03'"))
    first = set(spark.read.parquet(path).inputFiles())
    days = sketches.add_player_days(spark, path, log.filter((F.col("landed_at") > "2024-01-02") | (F.col("player_id") < 5)))
    assert first < set(spark.read.parquet(path).inputFiles())
    got = {r.day.day: (r.players_1d, r.players_7d, r.players_30d) for r in sketches.active_players(days).collect()}
    for day, want in {1: (100, 100, 100), 2: (200, 200, 200), 10: (1000, 1000, 1000)}.items():
        assert got[day] == pytest.approx(want, rel=0.05)
    assert len(got) == 3


def test_one_day_of_many_calls(spark):
    hours = sketches.add_latency_hours(
        spark, new_work_dir(spark, "hours") + "/h",
        spark.range(200_000).selectExpr(
            "concat('f:', id) as key", "'f' as fn", "id % 10 = 9 as hit", "id / 1000.0D as seconds",
            "timestamp_seconds(1704067200 + id % 86400) as ts",
        ),
    )
    assert hours.count() == 24
    (r,) = sketches.latency_percentiles(hours).collect()
    assert r.calls == 180_000
    assert (r.p50, r.p95, r.p99) == pytest.approx((100, 190, 198), abs=2)


def test_a_second_run_adds_nothing(spark, small):
    store = new_work_dir(spark, "active")
    first = jobs.active_players(spark, small, store).collect()
    files = set(spark.read.parquet(f"{store}/player_days").inputFiles())
    assert sorted(jobs.active_players(spark, small, store).collect()) == sorted(first)
    rows = spark.read.parquet(f"{store}/player_days")
    assert files <= set(rows.inputFiles()) and rows.count() == len(first)
