"""As-of lookups and what is built on them, on hand-worked and random rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from courtlog.operators.asof import newest_before
from courtlog.plans import audit, cache, live, pages


def at(day: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, day, 0, minute)


@pytest.mark.parametrize("inclusive", [False, True])
def test_newest_before_equals_search(spark, inclusive):
    pick = random.Random(7)
    rows = [(i, pick.choice("ab"), at(pick.randint(1, 9), pick.randint(0, 3))) for i in range(200)]
    times = [(pick.choice("abc"), at(pick.randint(1, 9), pick.randint(0, 3)), 0) for _ in range(12)]
    got = newest_before(
        spark.createDataFrame(rows, "id int, k string, t timestamp"),
        spark.createDataFrame(times, "k string, t timestamp, id int"), ["k"], "t", "last", inclusive,
    )
    want = {i: max((x for own, x, _ in times if own == k and (x < t or inclusive and x == t)), default=None) for i, k, t in rows}
    assert {r.id: r["last"] for r in got.collect()} == want and got.columns == ["id", "k", "t", "last"]


def test_stale_hits(spark):
    one, every, odd = "get_team_games:('7', 's'):{}", "get_team_games:('7',):{}", "get_team_games:():{}"
    calls = [(one, 1, False), (one, 1, True), (one, 2, True), (one, 2, True), (one, 4, True), (one, 5, False), (one, 6, True),
             (every, 1, True), (every, 2, False), (every, 8, True), (odd, 3, True)]
    access = spark.createDataFrame([(k, "get_team_games", hit, 0.5, at(day)) for k, day, hit in calls], "key string, fn string, hit boolean, seconds double, ts timestamp")
    landed = spark.createDataFrame([("7", "s", at(4)), ("7", "t", at(8)), ("7", "t", at(6)), ("8", "s", at(6))], "team_id string, season string, landed_at timestamp")
    got = {r.key: tuple(r)[1:] for r in cache.stale_cache_hits(access, landed).collect()}
    day = 86400.0
    assert got == {one: (4, 1, 1, 3 * day), every: (2, 1, 1, 6 * day)}


def poll(poll_id, minute, *games):
    """A made-up poll of games given as (id, period, status, home score, away score)."""
    shown = [(g, p, None, s, (1, "H", h), (2, "A", a)) for g, p, s, h, a in games]
    return (poll_id, at(1, minute), at(1, minute), shown)


def test_periods_and_final_scores(spark):
    from courtlog.sources.schemas import SCOREBOARD_POLLS

    polls = spark.createDataFrame(
        [
            poll(1, 1, ("g", 1, "In Progress", 2, 3), ("x", 0, "Scheduled", 0, 0), (None, 1, "Final", 9, 9)),
            poll(3, 2, ("g", 1, "In Progress", 5, 9), ("g", 1, "In Progress", 7, 7)),
            poll(2, 2, ("g", 1, "In Progress", 5, 6), ("h", None, "Final", 1, 1)),
            poll(4, 5, ("g", 4, "Final", 90, None), ("m", 4, "Final", 3, 4)),
            poll(5, 6, ("k", 4, "Final", 8, 9)), poll(5, 6, ("k", 4, "Final", 8, 9)),
        ],
        SCOREBOARD_POLLS,
    )
    periods = {(r.game_id, r.period): tuple(r)[2:] for r in live.live_game_periods(polls).collect()}
    assert periods == {
        ("g", 1): ("Q1", at(1, 2), 5, 6), ("g", 4): ("Q4", at(1, 5), 90, None),
        ("m", 4): ("Q4", at(1, 5), 3, 4), ("k", 4): ("Q4", at(1, 6), 8, 9),
    }
    logged = [("g", "1", 90), ("g", "2", None), ("h", "1", 1), ("k", "1", 8), ("k", "2", 9), ("m", "1", 3), ("m", "2", 5)]
    games = spark.createDataFrame(logged, "game_id string, team_id string, pts int")
    status = {r.game_id: (r.home_pts, r.away_pts, r.status) for r in audit.final_score_check(polls, games).collect()}
    assert status == {"g": (90, None, "differs"), "h": (1, None, "missing"), "k": (8, 9, "agrees"), "m": (3, 5, "differs")}


def test_page_languages_by_week(spark):
    text = {
        "en": "<p>The ship was in the harbour and that is all there is to it.</p>",
        "de": "<html lang='en'><script>the the the</script><p>Das Schiff ist nicht auf dem Weg und für die See.</p>",
        "fr": "<nav>Home</nav>Le bateau est dans la baie et les gens sont pour une fête.",
        "es": "<p>El barco no est&aacute; en la costa y los peces son para una fiesta.</p>",
        "other": "<a href='/the/of/and'>Home</a><p>Το πλοίο είναι στο λιμάνι</p>",
    }
    rows = [(i, f"http://me:x@{host}/{i}", at(1), 200, None, html) for i, (host, html) in enumerate(zip(["A.example:80", "a.example"] * 3, text.values()))]
    rows += [(10, rows[0][1], at(2), 200, None, text["de"]), (11, rows[0][1], at(3), 404, None, text["fr"]), (12, rows[0][1], at(6), 200, None, ""), (13, "mailto:me", at(1), 200, None, "")]
    crawls = spark.createDataFrame(rows, "crawl_id long, url string, fetched_at timestamp, status int, location string, html string")
    got = {(str(r.week), r.language): (r.host, r.pages, r.host_pages, r.share) for r in pages.page_language_mix(crawls).collect()}
    host = "a.example"
    assert got == {
        ("2024-12-30", "de"): (host, 2, 5, 0.4), ("2024-12-30", "fr"): (host, 1, 5, 0.2),
        ("2024-12-30", "es"): (host, 1, 5, 0.2), ("2024-12-30", "other"): (host, 1, 5, 0.2),
        ("2025-01-06", "other"): (host, 1, 1, 1.0),
    }
