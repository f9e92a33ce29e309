"""Hand-built cases: odd rows, hand-worked numbers and brute-force checks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtlog.functions.parsing import parse_game_date, to_int32
from courtlog.operators.latest import latest_per_key
from courtlog.operators.ordering import newest_first_chunk, ordered_position
from courtlog.plans import cache, live, model, player, team
from courtlog.sources.games import current_team_games, roster_names, type_team_rows
from courtlog.sources.schemas import SCOREBOARD_POLLS, TEAM_GAME_LOG

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def team_rows(spark, rows):
    """Landed team rows from (team, game, date text, season, pts[, landed offset days]).

    The teams, games and values are made up for the tests.
    """
    full = []
    for r in rows:
        team, game, date, season, pts = r[:5]
        landed = T0 + dt.timedelta(days=r[5] if len(r) > 5 else 0)
        full.append((team, game, date, season, "A vs. B", "W", pts, 40, 20, 5, 3, 0.45,
                     float("nan") if pts == 101 else 0.35, landed))
    return spark.createDataFrame(full, TEAM_GAME_LOG)


def test_date_parse_cases(spark):
    texts = ["APR 04, 2024", "Apr 4, 2024", "apr 4, 2024", "bad", "", "2024-04-04", "TBD", None,
             "Apr 31, 2024", " Apr 4, 2024", "Apr 004, 2024", "Apr 4, 20245"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.d for r in df.select("t", parse_game_date("t").alias("d")).collect()}
    assert got["APR 04, 2024"] == got["Apr 4, 2024"] == got["apr 4, 2024"] == dt.date(2024, 4, 4)
    assert all(got[t] is None for t in texts[3:])


def test_int32_tolerant_and_strict(spark):
    df = spark.createDataFrame([(1,), (3000000000,), (None,)], "x bigint")
    assert [r[0] for r in df.select(to_int32("x")).collect()] == [1, None, None]
    with pytest.raises(Exception, match="32-bit"):
        df.select(to_int32("x", strict=True)).collect()


def test_current_rows_keep_latest_landing(spark):
    raw = team_rows(spark, [("T1", "G1", "Jan 1, 2024", "2023-24", 100, 0),
                            ("T1", "G1", "Jan 1, 2024", "2023-24", 110, 3),
                            ("T1", "G1", "Jan 1, 2024", "2023-24", 110, 3),
                            ("T1", "G2", "Jan 2, 2024", "2023-24", 101, 0)])
    got = {r.game_id: (r.pts, r.fg3_pct) for r in current_team_games(raw).collect()}
    assert got == {"G1": (110, pytest.approx(0.35)), "G2": (101, None)}


def test_rolling_hand_worked_newest_first(spark):
    # Newest first: 100, 110, 120, 130, 140, 150 -> rows 1-4 null, row 5 = 120, row 6 = 130.
    days = [f"Jan {d}, 2024" for d in (20, 19, 18, 17, 16, 15)]
    raw = team_rows(spark, [("T", f"G{i}", d, "2023-24", 100 + 10 * i) for i, d in enumerate(days)])
    games = current_team_games(raw)
    form = team.rolling_form(games).orderBy(F.desc("game_date")).collect()
    assert [r.pts_ma_5 for r in form] == [None, None, None, None, 120.0, 130.0]


def test_null_points_and_short_seasons(spark):
    rows = [("T", f"G{i}", f"Feb {i + 1}, 2024", "2023-24", None if i == 4 else 100) for i in range(9)]
    rows += [("U", f"H{i}", f"Feb {i + 1}, 2024", "2023-24", 90) for i in range(4)]
    rows += [("V", f"K{i}", f"Mar {i + 1}, 2024", "2023-24", 90) for i in range(10)]
    games = current_team_games(team_rows(spark, rows))
    form = {r.game_id: r.pts_ma_5 for r in team.rolling_form_chronological(games).collect()}
    # The null in game 4 voids the five windows that hold it (games 4 to 8).
    assert [form[f"G{i}"] for i in range(9)] == [None] * 9
    assert all(form[f"H{i}"] is None for i in range(4))
    gate = {(r.team_id, r.games) for r in team.min_games_gate(games, 10).collect()}
    assert gate == {("V", 10)}


def _random_games(spark, n_teams=3, n_games=60, seed=7):
    rnd = random.Random(seed)
    rows = []
    for t in range(n_teams):
        for g in range(n_games):
            day = rnd.choice([None] + [f"Jan {d}, 2024" for d in range(1, 25)])
            pts = None if rnd.random() < 0.05 else rnd.randint(60, 140)
            rows.append((f"T{t}", f"G{t}-{g:03d}", day, "2023-24", pts))
    return current_team_games(team_rows(spark, rows))


@pytest.mark.parametrize("block_rows", [1, 2, 3, 7, 1000])
def test_blocked_rolling_equals_one_window(spark, block_rows):
    games = _random_games(spark)
    w = Window.partitionBy("team_id", "season").orderBy(*team.newest_first())
    frame = w.rowsBetween(-4, 0)
    plain = games.select(
        "game_id",
        F.when(F.count("pts").over(frame) == 5, F.avg("pts").over(frame)).alias("want"),
        F.row_number().over(w).alias("rn"),
    )
    blocked = team.newest_first_form(games, ["pts"], (5,), block_rows=block_rows)
    got = blocked.join(plain, "game_id").collect()
    assert len(got) == games.count()
    for r in got:
        assert r.pos == r.rn
        assert (r.pts_ma_5 is None and r.want is None) or r.pts_ma_5 == pytest.approx(r.want)


def test_position_is_independent_of_partitioning(spark):
    games = _random_games(spark)
    a = ordered_position(games.repartition(1), ["team_id"], newest_first_chunk("game_date"),
                         [F.col("game_id")])
    b = ordered_position(games.repartition(17), ["team_id"], newest_first_chunk("game_date"),
                         [F.col("game_id")])
    assert sorted(a.select("game_id", "pos").collect()) == sorted(b.select("game_id", "pos").collect())


def test_roster_duplicate_ids_get_one_name(spark):
    roster = spark.createDataFrame(
        [(1, "  Ann Lee ", "T"), (1, "ann lee", "U"), (2, "Bo  Ek", "T")],
        "player_id bigint, player string, team_id string",
    )
    got = {r.player_id: r.player_name for r in roster_names(roster).collect()}
    assert got == {1: "Ann Lee", 2: "Bo  Ek"}


def test_latest_per_key_ties_by_payload(spark):
    df = spark.createDataFrame(
        [("k", "b", T0), ("k", "a", T0), ("k", "z", T0 - dt.timedelta(hours=1))],
        "key string, payload string, written_at timestamp",
    )
    got = latest_per_key(df, ["key"], [("written_at", True), ("payload", False)]).collect()
    assert [(r.key, r.payload) for r in got] == [("k", "a")]


def test_expiry_equal_to_as_of_is_expired(spark):
    snaps = spark.createDataFrame(
        [("k1", "{}", T0, T0 + dt.timedelta(hours=1)), ("k2", "{}", T0, T0 + dt.timedelta(hours=2))],
        "key string, payload string, written_at timestamp, expires_at timestamp",
    )
    got = cache.latest_unexpired(snaps, T0 + dt.timedelta(hours=1)).collect()
    assert [r.key for r in got] == ["k2"]


def test_cache_stats_with_no_access_rows(spark):
    access = spark.createDataFrame([], "key string, fn string, hit boolean, seconds double, ts timestamp")
    snaps = spark.createDataFrame([], "key string, payload string, written_at timestamp, expires_at timestamp")
    row = cache.cache_stats(access, snaps, T0).first()
    assert (row.hits, row.misses, row.hit_rate, row.cache_size) == (0, 0, 0.0, 0)


def _poll(poll_id, minute, games):
    """A scoreboard poll made up for the tests."""
    return (poll_id, T0 + dt.timedelta(minutes=minute), T0 + dt.timedelta(minutes=minute), games)


def _game(gid, home, away, period=1):
    return {"gameId": gid, "period": period, "gameClock": None, "gameStatus": None,
            "homeTeam": {"teamId": home, "teamName": "H", "score": 10},
            "awayTeam": {"teamId": away, "teamName": "A", "score": 8}}


def test_live_game_first_match_and_defaults(spark):
    polls = spark.createDataFrame(
        [_poll(1, 0, [_game("g1", 7, 8)]),
         _poll(2, 1, [_game("g2", 9, 7, None), _game("g3", 7, 5)]),
         _poll(2, 1, [_game("g2", 9, 7, None), _game("g3", 7, 5)])],
        SCOREBOARD_POLLS,
    )
    row = live.live_game_status(polls, "7").collect()
    assert [(r.game_id, r.period, r.game_clock, r.game_status) for r in row] == [
        ("g2", 0, "", "Unknown")
    ]
    assert live.live_game_status(polls, "404").count() == 0
    teams = {r.team_id: r.game_id for r in live.live_game_all_teams(polls).collect()}
    assert teams == {"7": "g2", "9": "g2", "5": "g3", "8": "g1"}


def test_feed_reasons(spark):
    from courtlog.sources.feed import validate_feed

    # Feed lines made up for the test, one per quarantine reason.
    good = ('{"TEAM_ID": 7, "Game_ID": "g", "GAME_DATE": "Feb 1, 2025", "PTS": 100, "REB": 1, '
            '"AST": 2, "STL": 3, "BLK": 4, "FG_PCT": 0.5, "FG3_PCT": NaN, "PLUS_MINUS": 3}')
    lines = [
        (1, good), (2, ""), (3, '{"TEAM_ID": 7, "Game_ID"'), (4, "{'TEAM_ID': 7}"),
        (5, '{"Game_ID": "g", "PTS": 1}'), (6, '{"TEAM_ID": 7, "Game_ID": "g", "PTS": "twelve"}'),
        (7, '{"TEAM_ID": 7, "Game_ID": "g", "PTS": 12.5}'),
        (8, '{"TEAM_ID": 7, "Game_ID": "g", "PTS": 3000000000}'), (9, "[1, 2]"),
    ]
    df = spark.createDataFrame(lines, "record_id bigint, body string")
    got = {r.record_id: r for r in validate_feed(df).collect()}
    assert got[1].reason is None and got[1].team_id == "7" and got[1].fg3_pct is None
    assert [got[i].reason for i in range(2, 10)] == [
        "unparseable", "unparseable", "unparseable", "missing_key", "bad_type", "bad_type",
        "out_of_range", "unparseable",
    ]


def test_snapshot_round_trip(spark, small):
    from courtlog.sources.games import load_team_games

    games = load_team_games(spark, small)
    pages = cache.encode_team_games(games, T0, page_rows=7)
    cells, bad = cache.decode_payloads(pages)
    assert bad.count() == 0
    pts = cells.filter(F.col("column") == "PTS").groupBy("key").agg(F.count("*").alias("n"))
    want = games.groupBy("team_id", "season").count()
    assert sorted(r.n for r in pts.collect()) == sorted(r["count"] for r in want.collect())


def test_decode_quarantines_ragged_and_invalid(spark):
    snaps = spark.createDataFrame(
        [("a", '{"X": [1, "\\u00e9"], "Y": [null, 2.5]}', T0, T0),
         ("b", '{"X": [1], "Y": [1, 2]}', T0, T0), ("c", '{"X": [1', T0, T0)],
        "key string, payload string, written_at timestamp, expires_at timestamp",
    )
    cells, bad = cache.decode_payloads(snaps)
    got = sorted((r.row_no, r.column, r.value) for r in cells.collect())
    assert got == [(0, "X", "1"), (0, "Y", "null"), (1, "X", '"é"'), (1, "Y", "2.5")]
    assert sorted((r.key, r.reason) for r in bad.collect()) == [("b", "ragged"), ("c", "invalid_json")]


def test_split_is_a_function_of_the_key(spark, medium):
    from courtlog.sources.games import load_team_games

    feats = model.model_features(load_team_games(spark, medium))
    a = model.with_split(feats.repartition(1)).select("team_id", "game_id", "is_test")
    b = model.with_split(feats.repartition(13)).select("team_id", "game_id", "is_test")
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.filter("is_test").count() / a.count()
    assert abs(share - 0.2) < 0.05


def test_distinct_players_estimate_within_5_percent(spark, medium):
    from courtlog import jobs

    got = {r.season: r.players for r in jobs.distinct_players_approx(spark, medium).collect()}
    raw = spark.read.parquet(f"{medium}/player_game_log.parquet")
    exact = {r.season: r.n for r in raw.groupBy("season").agg(F.countDistinct("player_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


def test_model_reload_and_missing_model(spark, small, tmp_path):
    from courtlog.sources.games import load_team_games

    feats = model.model_features(load_team_games(spark, small))
    path = str(tmp_path / "model")
    fitted, report = model.train_and_save(feats, path)
    r = report.first()
    assert r.n_train + r.n_test == feats.count()
    again = model.load_model(spark, path)
    a = sorted(fitted.transform(feats).select("game_id", "prediction").collect())
    b = sorted(again.transform(feats).select("game_id", "prediction").collect())
    assert a == b
    lo, hi = feats.agg(F.min("target"), F.max("target")).first()
    preds = model.latest_predictions(again, feats, ["team_id", "season"]).collect()
    assert preds and all(lo <= p.predicted_pts <= hi for p in preds)
    with pytest.raises(model.ModelNotFound):
        model.load_model(spark, str(tmp_path / "missing"))


def test_batch_plans_stay_in_the_jvm(spark, small):
    from courtlog import jobs

    for job in (jobs.rolling_form, jobs.season_comparison, jobs.player_leaderboard,
                jobs.scoring_trend_all_seasons, jobs.feed_quarantine):
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
        assert "ArrowEvalPython" not in plan and "SinglePartition" not in plan


def test_typed_rows_keep_raw_text(spark):
    raw = team_rows(spark, [("T", "G", "bad", "2023-24", 100)])
    row = type_team_rows(raw).first()
    assert row.game_date is None and row.season == "2023-24" and row.pts == 100


def test_player_trend_numbers_many_days_together(spark):
    """Made-up games over four months, some undated, some on one day, some without points."""
    start = dt.date(2024, 1, 1)
    rows = [(p, f"P{p}", "2023-24", f"g{i:03d}", None if i % 19 == 0 else start + dt.timedelta(days=i - i % 2),
             None if i % 11 == 0 else i * p) for p in (1, 2) for i in range(120)]
    stats = spark.createDataFrame(
        rows, "player_id bigint, player_name string, season string, game_id string, game_date date, pts int")
    order = Window.partitionBy("player_id", "season").orderBy(F.col("game_date").desc_nulls_first(), "game_id")
    five = order.rowsBetween(-4, 0)
    want = stats.withColumn("pts_ma_5", F.when(F.count("pts").over(five) == 5, F.avg("pts").over(five)))
    got = player.player_scoring_trend(stats).select(want.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    chunks = stats.filter("game_date IS NOT NULL").select(player.trend_chunk()).distinct()
    assert chunks.count() <= 5
