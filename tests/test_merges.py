"""Merging batches into stored tables, and the team stream's tables after awkward batches."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from courtlog.plans import ingest, team
from courtlog.sources.games import current_team_games
from courtlog.sources.schemas import TEAM_GAME_LOG
from courtlog.storage import new_work_dir
from courtlog.streaming import team_stream

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)


def landing(spark, games):
    """Landed rows, made up for the test, from (game, date text, season, points, hour)."""
    rows = []
    for game, day, season, pts, hour in games:
        values = {"team_id": "7", "game_id": game, "game_date": day, "season": season,
                  "matchup": "ABC vs. XYZ", "wl": "W", "pts": pts, "reb": 1, "ast": 2, "stl": 3,
                  "blk": 4, "fg_pct": 0.5, "fg3_pct": 0.25, "landed_at": T0 + timedelta(hours=hour)}
        rows.append(tuple(values[name] for name in TEAM_GAME_LOG.fieldNames()))
    return spark.createDataFrame(rows, TEAM_GAME_LOG)


BATCHES = [
    [(f"g{i}", f"Jan {i + 10}, 2024", "2023-24", 100 + i, 0) for i in range(8)]
    + [("lone", "Mar 1, 2023", "2022-23", 90, 0)],
    # The only game of a season moves to another one; a game loses its date.
    [("lone", "Jan 12, 2024", "2023-24", 91, 1), ("g7", "TBD", "2023-24", 107, 1)],
    # A correction in the middle, a late older landing, and a game without a season.
    [("g3", "Jan 30, 2024", "2023-24", 70, 2), ("lone", "Mar 1, 2023", "2022-23", 5, -1),
     ("odd", "Jan 15, 2024", None, 60, 2)],
    # It moves back.
    [("lone", "Mar 2, 2023", "2022-23", 92, 3)],
]


def same(got, want):
    columns = want.columns
    assert sorted(map(repr, got.select(columns).collect())) == sorted(map(repr, want.collect()))


@pytest.mark.parametrize("replay", [False, True])
def test_stream_tables_follow_games_that_move(spark, replay):
    out, landed = new_work_dir(spark, "moves"), []
    for batch in BATCHES:
        landed += batch
        for _ in range(1 + replay):
            team_stream.apply_batch(spark, landing(spark, batch), out)
        games = current_team_games(landing(spark, landed))
        same(team_stream.read_output(spark, out, "current_team_games"), games)
        same(team_stream.read_output(spark, out, "season_comparison"), team.season_comparison(games))
        same(team_stream.read_output(spark, out, "rolling_form"), team.rolling_form_chronological(games))
        days = team_stream.daily_summary_view(team_stream.read_output(spark, out, "daily_parts"))
        same(days, team.game_summary(games))


def test_one_changed_game_rewrites_five_means(spark):
    out = new_work_dir(spark, "five")
    team_stream.apply_batch(spark, landing(spark, [(f"g{i:02}", f"Jan {i + 1}, 2024", "2023-24", 100 + i, 0) for i in range(20)]), out)
    before = spark.read.parquet(f"{out}/rolling_form").filter("present").count()
    team_stream.apply_batch(spark, landing(spark, [("g07", "Jan 8, 2024", "2023-24", 50, 1)]), out)
    assert spark.read.parquet(f"{out}/rolling_form").filter("present").count() == before + 5


def test_only_games_that_left_their_place_are_marked_as_gone(spark):
    """Made-up games: the repeated first batch marks none, the one that moves a game marks its old row."""
    out = new_work_dir(spark, "gone")
    gone = []
    for batch in (BATCHES[0] + BATCHES[0], [("lone", "Jan 12, 2024", "2023-24", 91, 1)]):
        team_stream.apply_batch(spark, landing(spark, batch), out, ["rolling"])
        gone.append([r.season for r in spark.read.parquet(f"{out}/rolling_form").filter("NOT present").collect()])
    assert gone == [[], ["2022-23"]]


def test_a_repeated_batch_adds_no_rows(spark):
    path = new_work_dir(spark, "repeat")
    ingest.write_team_games(landing(spark, BATCHES[0]), path)
    ingest.upsert_team_games(spark, path, landing(spark, BATCHES[1]))
    stored = spark.read.parquet(path).count()
    ingest.upsert_team_games(spark, path, landing(spark, BATCHES[1] + BATCHES[1]))
    assert spark.read.parquet(path).count() == stored
