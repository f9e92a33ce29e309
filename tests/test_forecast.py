"""Forecasts and their backtest on made-up seasons, and the models that runs keep."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from courtlog import jobs
from courtlog.plans import forecast, model
from courtlog.storage import new_work_dir

SCHEMA = "team_id string, season string, game_id string, game_date date, pts int, fg_pct double, fg3_pct double, reb int, ast int"


def made_up_games(season: str, year: int, seed: int, n: int = 12) -> list[tuple]:
    pick = random.Random(seed)
    return [
        (team, season, f"{season}-{team}-{i:02}", dt.date(year, 1, 1) + dt.timedelta(i // 2), pick.randint(60, 120), 0.4, 0.3, pick.randint(20, 50), 20)
        for team in "ab"
        for i in range(n)
    ]


@pytest.fixture
def games():
    return made_up_games("s1", 2001, 1) + made_up_games("s2", 2002, 2) + made_up_games("s3", 2003, 3)


def backtest(spark, rows):
    examples = forecast.backtest_examples(spark.createDataFrame(rows, SCHEMA)).persist()
    return {(r.team_id, r.game_id): r for r in forecast.forecast_backtest(examples, trees=4, max_depth=3).collect()}


def test_examples_are_games_after_five(spark, games):
    games[7] = (*games[7][:4], None, *games[7][5:])  # no points: no label, and no mean over it
    got = {r.game_id: r for r in forecast.backtest_examples(spark.createDataFrame(games, SCHEMA), block_rows=3).collect()}
    own = [g for g in games if g[0] == "a" and g[1] == "s1"]
    want = {g[2]: sum(x[4] for x in own[i - 5 : i]) / 5 for i, g in enumerate(own) if i >= 5 and None not in [x[4] for x in own[i - 5 : i + 1]]}
    assert {k: r.pts_ma_5 for k, r in got.items() if k.startswith("s1-a")} == pytest.approx(want)
    assert list(want) == ["s1-a-05", "s1-a-06"]
    assert len(got) == 2 + 5 * 7


def test_backtest_knows_earlier_seasons_only(spark, games):
    first = backtest(spark, games)
    assert {k[1][:2] for k in first} == {"s2", "s3"} and len(first) == 2 * 2 * 7
    labels = [g[4] for g in games if g[1] == "s1"]
    assert all(min(labels) <= r.predicted_pts <= max(labels) for k, r in first.items() if k[1][:2] == "s2")
    changed = [g if g[1] != "s3" else (*g[:4], g[4] + 500, *g[5:]) for g in games]
    again = backtest(spark, changed)
    assert {k: r for k, r in first.items() if k[1][:2] == "s2"} == {k: r for k, r in again.items() if k[1][:2] == "s2"}
    assert forecast.forecast_backtest(forecast.backtest_examples(spark.createDataFrame(games[:24], SCHEMA))) is None


def test_model_does_not_depend_on_shuffle_partitions(spark, games):
    before, seen = spark.conf.get("spark.sql.shuffle.partitions"), []
    for n in ("2", before):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        seen.append(backtest(spark, games))
    assert seen[0] == seen[1]


def test_forests_grow_in_few_partitions():
    """Each partition sends statistics of every node, so small ones cost more than their rows."""
    sizes = {10: 1, 300_000: 6, 2_000_000: 24, 12_000_000: 24, 15_000_000: 30}
    assert {rows: model.forest_partitions(rows) for rows in sizes} == sizes


def test_trees_do_not_depend_on_nodes_per_pass(spark, games):
    """With no room, each pass grows a single node; by default, many, but fewer than Spark would."""
    examples = forecast.backtest_examples(spark.createDataFrame(games, SCHEMA)).persist()
    fit = lambda **room: model.fit_forest(model.arranged(examples), "pts", trees=2, max_depth=3, **room).stages[-1]
    usual = fit()
    assert usual.getMaxMemoryInMB() < 256
    assert [t.toDebugString.split("\n", 1)[1] for t in usual.trees] == [t.toDebugString.split("\n", 1)[1] for t in fit(pass_mb=0).trees]


def test_errors_per_season(spark):
    rows = [("s", 10, 12.0, 10.0), ("s", 20, 19.0, 24.0), ("t", 5, 5.0, 6.0)]
    forecasts = spark.createDataFrame(rows, "season string, actual_pts int, predicted_pts double, baseline_pts double")
    assert sorted(map(tuple, forecast.forecast_errors(forecasts).collect())) == [("s", 2, 1.5, 2.0), ("t", 1, 0.0, 1.0)]


def test_next_game_forecast(spark, games):
    got = forecast.next_game_forecast(spark.createDataFrame(games, SCHEMA)).collect()
    assert {(r.team_id, r.season, r.last_game_id) for r in got} == {(t, s, f"{s}-{t}-11") for t in "ab" for s in ("s1", "s2", "s3")}
    assert all(60 <= r.predicted_pts <= 120 for r in got)


def test_every_season_has_a_lasting_model(spark, medium):
    seen = [
        {r.team_id: (r.predicted_pts, r.r2 is None) for r in jobs.next_game_prediction(spark, medium, season).collect()}
        for season in ("2023-24", "2022-23", "2023-24", "2022-23")
    ]
    assert all(not loaded for run in seen[:2] for _, loaded in run.values())
    for trained, loaded in zip(seen[:2], seen[2:]):
        assert trained and loaded == {team: (points, True) for team, (points, _) in trained.items()}


def test_backtest_job_reports_errors(spark, small):
    out = new_work_dir(spark, "backtest")
    tested = jobs.forecast_backtest(spark, small, out)
    errors = spark.read.parquet(f"{out}/errors/version-00000001")
    assert tested.count() == errors.agg(F.sum("games")).first()[0]
