"""Team game-log stream: keeps the current team-games table and the dashboard tables
built on it (season comparison, daily summary, chronological rolling form) fresh.

Each micro-batch is typed and merged into the current table (newest landing per team and
game wins, so repeats and corrections are handled). Then only what it touches is recomputed:
the team seasons and days of its games, also where those games were before, and the rolling
means of a changed game and the four after it. All tables only grow by the changed rows, and
``read_output`` reads their current ones. Replaying a batch gives the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtlog.config import MODEL_WINDOW
from courtlog.operators.merge import compact, live_path, match, merged_rows, refresh_groups
from courtlog.plans import ingest, team
from courtlog.sources.games import type_team_rows
from courtlog.sources.schemas import TEAM_GAME_LOG
from courtlog.storage import path_exists
from courtlog.streaming.common import read_landing, start

OUTPUTS = ("season_agg", "daily", "rolling")

GAME_KEYS = ["team_id", "season", "game_id"]

# Keys of the stored dashboard tables.
KEYS = {
    "season_comparison": ["team_id", "season"],
    "daily_parts": ["season", "game_date"],
    "rolling_form": GAME_KEYS,
}

# Columns of the stored daily partial sums (per season and date).
DAILY_PARTS = ["season", "game_date", "sum_pts", "n_pts", "sum_fg_pct", "n_fg_pct",
               "sum_fg3_pct", "n_fg3_pct"]


def _daily_parts(games: DataFrame) -> DataFrame:
    def s(c):
        return F.sum(F.col(c).cast("double"))

    return games.groupBy("season", "game_date").agg(
        s("pts").alias("sum_pts"), F.count("pts").alias("n_pts"),
        s("fg_pct").alias("sum_fg_pct"), F.count("fg_pct").alias("n_fg_pct"),
        s("fg3_pct").alias("sum_fg3_pct"), F.count("fg3_pct").alias("n_fg3_pct"),
    )


def daily_summary_view(parts: DataFrame) -> DataFrame:
    """The daily summary from stored per-(season, date) partial sums."""
    t = parts.groupBy("game_date").agg(*[F.sum(c).alias(c) for c in DAILY_PARTS[2:]])
    return t.select(
        "game_date",
        (F.col("sum_pts") / F.col("n_pts")).alias("avg_points"),
        (F.col("sum_fg_pct") / F.col("n_fg_pct")).alias("avg_fg_pct"),
        (F.col("sum_fg3_pct") / F.col("n_fg3_pct")).alias("avg_fg3_pct"),
        F.col("n_pts").alias("games_played"),
    )


def _in_seasons(seasons: Sequence[str | None]) -> Column:
    named = F.col("season").isin([s for s in seasons if s is not None])
    return named | F.col("season").isNull() if None in seasons else named


def apply_batch(
    spark: SparkSession, batch_raw: DataFrame, out_dir: str, outputs: Sequence[str] = OUTPUTS
) -> None:
    """Merge one batch of landed rows and refresh the chosen dashboard tables."""
    batch = ingest.newest_team_games(type_team_rows(batch_raw)).persist()
    games_path = f"{out_dir}/current_team_games"
    known = ingest.merge_team_games(spark, games_path, batch)
    if outputs:
        touched = known.select(*GAME_KEYS, "game_date").distinct().persist()
        _refresh(ingest.stored_team_games(spark, games_path), touched, out_dir, outputs)
        touched.unpersist()
    batch.unpersist()


def _refresh(current: DataFrame, touched: DataFrame, out_dir: str, outputs: Sequence[str]) -> None:
    """Recompute what depends on the ``touched`` games, at their old and new places."""
    # One value per season comes back: it limits the scan to those partitions.
    seasons = [r[0] for r in touched.select("season").distinct().collect()]
    if not seasons:
        return
    current = current.filter(_in_seasons(seasons))
    series = touched.select("team_id", "season").distinct()
    scope = _in_seasons(seasons)
    if "season_agg" in outputs:
        keys = KEYS["season_comparison"]
        fresh = team.season_comparison(match(current, series, keys))
        refresh_groups(f"{out_dir}/season_comparison", fresh, touched, keys, "season", scope)
    if "rolling" in outputs:
        forms = team.chronological_form(match(current, series, ["team_id", "season"])).persist()
        places = _places(forms, touched).persist()
        fresh = _changed_forms(forms, places).select(*GAME_KEYS, "game_date", *[f"{m}_ma_5" for m in team.FORM_METRICS])
        # A game that is at its place has a fresh row.
        refresh_groups(f"{out_dir}/rolling_form", fresh, places.filter("pos IS NULL"), GAME_KEYS, "season", scope)
        places.unpersist()
        forms.unpersist()
    if "daily" in outputs:
        keys = KEYS["daily_parts"]
        fresh = _daily_parts(match(current, touched.select(*keys).distinct(), keys))
        refresh_groups(f"{out_dir}/daily_parts", fresh, touched, keys, "season", scope)


def _places(forms: DataFrame, touched: DataFrame) -> DataFrame:
    """The ``touched`` games with their position in ``forms``, null where a game is not any more."""
    return match(touched, forms.select(*GAME_KEYS, "game_date", "pos"), [*GAME_KEYS, "game_date"], "left")


def _changed_forms(forms: DataFrame, places: DataFrame) -> DataFrame:
    """The rows of ``forms`` whose trailing mean may have changed.

    A game changes its own row and the four after it. One that has left its place (it moved to
    another day or season) changes all rows of the series from there on.
    """
    by = ["team_id", "season"]
    reached = places.filter("pos IS NOT NULL").select(
        *by, F.explode(F.sequence("pos", F.col("pos") + MODEL_WINDOW - 1)).alias("pos")
    )
    since = places.filter("pos IS NULL").groupBy(*by).agg(F.min("game_date").alias("since"))
    later = match(forms, since, by, "inner").filter("game_date >= since").select(*by, "pos")
    return match(forms, reached.union(later).distinct(), [*by, "pos"])


def compact_outputs(spark: SparkSession, out_dir: str) -> None:
    """Rewrite every table of the stream to few files without outdated rows, between two batches."""
    if path_exists(spark, f"{out_dir}/current_team_games"):
        ingest.compact_team_games(spark, f"{out_dir}/current_team_games")
    for name, keys in KEYS.items():
        path = f"{out_dir}/{name}"
        if path_exists(spark, path):
            rows = merged_rows(spark.read.parquet(live_path(spark, path)), keys, "refreshed_at")
            compact(spark, path, rows, "season")


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The current rows of a table that the stream maintains (``current_team_games`` or a
    dashboard table)."""
    if name == "current_team_games":
        return ingest.stored_team_games(spark, f"{out_dir}/{name}")
    path = live_path(spark, f"{out_dir}/{name}")
    rows = merged_rows(spark.read.parquet(path), KEYS[name], "refreshed_at")
    return rows.drop("refreshed_at")


def run_team_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    outputs: Sequence[str] = OUTPUTS,
    trigger: str | None = None,
    max_files: int | None = None,
    compact_every: int = 200,
) -> StreamingQuery:
    """Start the team game-log stream over parquet files landing in ``landing_dir``.

    Tables under ``out_dir``: ``current_team_games`` and, per ``outputs``,
    ``season_comparison``, ``daily_parts`` (see ``daily_summary_view``) and
    ``rolling_form``. ``read_output`` reads them. After every ``compact_every`` batches the
    tables are rewritten without outdated rows, so their number of files stays bounded.
    """
    stream = read_landing(spark, landing_dir, TEAM_GAME_LOG, max_files)

    def run(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, out_dir, outputs)
        if (batch_id + 1) % compact_every == 0:
            compact_outputs(spark, out_dir)

    return start(stream.writeStream.foreachBatch(run), checkpoint_dir, trigger)


# ---------------------------------------------------------------------------------------
# DuckDB statements of the final tables: the batch answers over the whole landed log.

def _batch_sql():
    from courtlog.plans.team import (
        GAME_SUMMARY_SQL,
        ROLLING_FORM_CHRONOLOGICAL_SQL,
        SEASON_COMPARISON_SQL,
    )
    from courtlog.sources.games import CURRENT_TEAM_GAMES_SQL

    ingest_sql = ("WITH " + CURRENT_TEAM_GAMES_SQL + " SELECT team_id, game_id, game_date, season,"
                  " wl, pts, landed_at FROM current_team_games")
    rolling_sql = ("SELECT team_id, game_id, pts_ma_5, fg_pct_ma_5, fg3_pct_ma_5, reb_ma_5, ast_ma_5"
                   " FROM (" + ROLLING_FORM_CHRONOLOGICAL_SQL + ")")
    return ingest_sql, SEASON_COMPARISON_SQL, GAME_SUMMARY_SQL, rolling_sql


(
    TEAM_LOG_STREAM_INGEST_SQL,
    STREAM_SEASON_AGG_SQL,
    STREAM_DAILY_SUMMARY_SQL,
    STREAM_ROLLING_FORM_SQL,
) = _batch_sql()
