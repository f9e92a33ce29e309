"""League tables, feed audit and player radar on hand-worked rows."""

from __future__ import annotations

from courtlog.plans import audit, league, player

GAMES = "team_id string, game_id string, season string, wl string, pts int"
TEAMS = "team_id string, league_id string, team_name string"



def test_standings(spark):
    games = spark.createDataFrame(
        [
            ("a", "1", "s", "W", 100), ("b", "1", "s", "L", 90),
            ("a", "2", "s", "L", 80), ("c", "2", "s", "W", 85),
            ("b", "3", "s", "W", 70), ("c", "3", "s", "L", None),  # no points, no margin
            ("d", "4", "s", None, 50),  # one side only, not decided
            ("x", "5", "s", "W", 10), ("y", "5", "s", "L", 8), ("z", "5", "s", "w", 9),  # three sides
            ("a", "6", "t", "L", 1), ("x", "6", "t", "W", 3),
        ],
        GAMES,
    )
    teams = spark.createDataFrame([("a", "L", "A"), ("b", "L", "B"), ("c", "L", "C"), ("d", "L", "D"), ("x", None, "X")], TEAMS)
    got = {(r.season, r.team_id): tuple(r)[1:2] + tuple(r)[3:] for r in league.league_standings(games, teams).collect()}
    assert got == {
        ("s", "a"): ("L", "A", 1, 1, 0.5, 2.5, 1),
        ("s", "b"): ("L", "B", 1, 1, 0.5, -10.0, 1),
        ("s", "c"): ("L", "C", 1, 1, 0.5, 5.0, 1),
        ("s", "d"): ("L", "D", 0, 0, None, None, None),
        ("s", "x"): (None, "X", 1, 0, 1.0, None, 1),
        ("s", "y"): (None, None, 0, 1, 0.0, None, 2),
        ("s", "z"): (None, None, 0, 0, None, None, None),
        ("t", "a"): ("L", "A", 0, 1, 0.0, -2.0, 1),
        ("t", "x"): (None, "X", 1, 0, 1.0, 2.0, 1),
    }


def test_shared_ranks_leave_gaps(spark):
    games = spark.createDataFrame(
        [(team, f"{team}{i}", "s", wl, 1) for team, results in {"a": "WL", "b": "LW", "c": "L", "d": "W"}.items() for i, wl in enumerate(results)],
        GAMES,
    )
    got = league.league_standings(games, spark.createDataFrame([], TEAMS)).collect()
    assert {r.team_id: r["rank"] for r in got} == {"d": 1, "a": 2, "b": 2, "c": 4}


def test_audit_lists_what_differs(spark):
    stats = "pts int, reb int, ast int, stl int, blk int"
    games = spark.createDataFrame(
        [("a", "1", 30, 5, 4, 3, None), ("b", "1", 7, 1, 1, 1, 1), ("a", "2", None, 2, 2, 2, 2)],
        f"team_id string, game_id string, {stats}",
    )
    players = spark.createDataFrame(
        [
            (1, "a", "1", 10, 2, 4, None, None), (2, "a", "1", 20, 2, 0, 3, 1),
            (3, "c", "1", 5, 5, 5, 5, None), (1, "a", "2", None, 2, 2, 2, 2),
        ],
        f"player_id long, team_id string, game_id string, {stats}",
    )
    got = sorted(map(tuple, audit.box_score_audit(games, players).collect()))
    assert got == sorted(
        [("a", "1", "Rebounds", 5, 4), ("a", "1", "Steals", 3, None)]
        + [("b", "1", m, v, None) for m, v in [("Points", 7), ("Rebounds", 1), ("Assists", 1), ("Steals", 1), ("Blocks", 1)]]
        + [("c", "1", m, None, 5) for m in ("Points", "Rebounds", "Assists", "Steals")]
    )


def test_radar_pools_games_not_seasons(spark):
    stats = spark.createDataFrame(
        [(1, "A", "s", 10, 0.5), (1, "A", "s", 20, None), (2, "A", "t", 60, 0.25), (3, "B", "t", None, None)],
        "player_id long, player_name string, season string, pts int, fg_pct float",
    ).selectExpr("*", "1 as reb", "2 as ast", "3 as stl", "4 as blk")
    radar = {(r.season, r.player_name, r.metric): r.value for r in player.player_radar(stats).collect()}
    assert len(radar) == 5 * 6
    assert [radar[s, "A", "Points"] for s in ("s", "t", "All Seasons")] == [15.0, 60.0, 30.0]
    assert [radar[s, "A", "FG%"] for s in ("s", "t", "All Seasons")] == [0.5, 0.25, 0.375]
    assert radar["t", "B", "Points"] is None and ("s", "B", "Points") not in radar
    pair = {(r.player_name, r.metric): r.value for r in player.player_compare(stats, "A", "B").collect()}
    assert pair == {(n, m): v for (s, n, m), v in radar.items() if s == "All Seasons"}
