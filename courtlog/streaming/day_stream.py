"""Daily summaries that are published once, when their day closes.

A game day stays open for some days after it, so that late and corrected rows still count. Each
landed row opens a session from its landing to its day's close; all sessions of a game, and then
of a day, end together there. Spark keeps them until the watermark passes that time and appends
the day to the table, which is never rewritten. Rows that land after the close are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtlog.sources.games import CURRENT_TEAM_GAMES_SQL, type_team_rows
from courtlog.sources.schemas import TEAM_GAME_LOG
from courtlog.streaming.common import read_landing, session_until, start

#: Whole days that a game day stays open after its end.
DAYS_OPEN = 7

_VALUES = ["pts", "fg_pct", "fg3_pct"]


def _with_close(raw: DataFrame, days_open: int) -> DataFrame:
    """Typed rows with the UTC time at which their day closes; null without a date."""
    micros_a_day = 86_400_000_000
    closes = F.timestamp_micros((F.unix_date("game_date") + days_open + 1).cast("long") * micros_a_day)
    return type_team_rows(raw).withColumn("closes_at", closes)


def closed_days(raw: DataFrame, days_open: int = DAYS_OPEN) -> DataFrame:
    """The summary of every day that has closed, from a stream of landed rows in landing order."""
    # Late and undated rows tell the time too, so the watermark comes before the filter.
    rows = _with_close(raw, days_open).withWatermark("landed_at", "0 seconds")
    on_time = rows.filter(F.coalesce(F.col("landed_at") < F.col("closes_at"), F.lit(False)))
    open_until_close = F.session_window("landed_at", session_until("landed_at", "closes_at")).alias("open")
    games = on_time.groupBy("game_date", "team_id", "game_id", open_until_close).agg(
        F.max(F.struct("landed_at", *_VALUES)).alias("last")
    )
    mean = lambda c: F.avg(F.col(f"last.{c}").cast("double"))
    days = games.groupBy("game_date", F.window(F.window_time("open"), "1 day")).agg(
        mean("pts").alias("avg_points"),
        mean("fg_pct").alias("avg_fg_pct"),
        mean("fg3_pct").alias("avg_fg3_pct"),
        F.count("last.pts").alias("games_played"),
    )
    return days.drop("window")


def run_daily_close(
    spark: SparkSession,
    landing_dir: str,
    out_path: str,
    checkpoint_dir: str,
    days_open: int = DAYS_OPEN,
    trigger: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append each game day's summary to the table at ``out_path`` when the day closes."""
    days = closed_days(read_landing(spark, landing_dir, TEAM_GAME_LOG, max_files), days_open)
    writer = days.writeStream.format("parquet").outputMode("append").option("path", out_path)
    return start(writer, checkpoint_dir, trigger)


def run_late_rows(
    spark: SparkSession,
    landing_dir: str,
    out_path: str,
    checkpoint_dir: str,
    days_open: int = DAYS_OPEN,
    trigger: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append typed rows that landed after their day's close to the table at ``out_path``."""
    rows = _with_close(read_landing(spark, landing_dir, TEAM_GAME_LOG, max_files), days_open)
    late = rows.filter("landed_at >= closes_at")
    writer = late.writeStream.format("parquet").outputMode("append").option("path", out_path)
    return start(writer, checkpoint_dir, trigger)


# DuckDB statement of the published days over the whole landed log.
DAILY_CLOSE_SQL = "WITH " + CURRENT_TEAM_GAMES_SQL.replace(
    "PARTITION BY team_id, game_id ORDER", "PARTITION BY team_id, game_id, day ORDER"
).replace(
    "FROM team_game_log)",
    """FROM (SELECT *, CASE WHEN regexp_full_match(game_date, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
                        THEN CAST(try_strptime(game_date, '%b %d, %Y') AS DATE) END AS day
          FROM team_game_log)
    WHERE landed_at < CAST(day + 8 AS TIMESTAMP) AT TIME ZONE 'UTC')""",
) + """
SELECT game_date, avg(pts) AS avg_points, avg(CAST(fg_pct AS DOUBLE)) AS avg_fg_pct,
       avg(CAST(fg3_pct AS DOUBLE)) AS avg_fg3_pct, count(pts) AS games_played
FROM current_team_games
WHERE CAST(game_date + 8 AS TIMESTAMP) AT TIME ZONE 'UTC' <= (SELECT max(landed_at) FROM team_game_log)
GROUP BY game_date
"""
