"""Scoreboard poll streams: current state of every game, and de-duplicated polls.

Event time is ``polled_at``; polls may arrive up to the allowed lateness after newer
ones. Game state is a windowed ``min`` over (newest poll, smallest poll id, first
position) per game, so state per key is one row and is dropped once the watermark
passes its window; the sink appends the changed games, and readers take each game's newest
state by the same ordering, so a late poll never replaces a newer state and a replayed batch
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtlog.operators.latest import latest_per_key
from courtlog.operators.merge import live_path
from courtlog.sources.schemas import SCOREBOARD_POLLS
from courtlog.storage import next_version
from courtlog.streaming.common import read_landing, start

STATE_COLUMNS = ["game_id", "polled_at", "poll_id", "pos", "home_score", "away_score", "period",
                 "game_clock", "game_status"]

# Order of game states: newest poll first, then smallest poll id, then first position.
_NEWEST_STATE = [("polled_at", True), ("poll_id", False), ("pos", False)]


def _state_row() -> Column:
    g = F.col("g")
    return F.struct(
        (-F.unix_micros("polled_at")).alias("o"), F.col("poll_id"), F.col("pos"),
        F.col("polled_at"),
        g.homeTeam.score.alias("home_score"), g.awayTeam.score.alias("away_score"),
        F.coalesce(g.period, F.lit(0)).alias("period"),
        F.coalesce(g.gameClock, F.lit("")).alias("game_clock"),
        F.coalesce(g.gameStatus, F.lit("Unknown")).alias("game_status"),
    )


def add_states(spark: SparkSession, path: str, changed: DataFrame) -> None:
    """Append the newest of the changed states of each game; ``live_states`` reads the table.

    A batch writes the games it changed, not the table, and a repeated batch changes nothing.
    """
    rows = latest_per_key(changed.select(*STATE_COLUMNS), ["game_id"], _NEWEST_STATE)
    rows.write.mode("append").parquet(live_path(spark, path))


def live_states(spark: SparkSession, path: str) -> DataFrame:
    """The newest state of every game in the table at ``path``."""
    return latest_per_key(spark.read.parquet(live_path(spark, path)), ["game_id"], _NEWEST_STATE)


def compact_states(spark: SparkSession, path: str) -> None:
    """Rewrite the table of states with one row per game, between two batches."""
    live_states(spark, path).write.parquet(next_version(spark, f"{path}-compact"))


def run_live_state(
    spark: SparkSession,
    landing_dir: str,
    out_path: str,
    checkpoint_dir: str,
    lateness: str = "1 hour",
    trigger: str | None = None,
    max_files: int | None = None,
    compact_every: int = 200,
) -> StreamingQuery:
    """Stream polls into a table of the current state of every game seen; see ``live_states``."""
    polls = read_landing(spark, landing_dir, SCOREBOARD_POLLS, max_files)
    polls = polls.withWatermark("polled_at", lateness)
    games = polls.select("poll_id", "polled_at", F.posexplode("games").alias("pos", "g"))
    best = games.groupBy(F.window("polled_at", "1 hour"), F.col("g.gameId").alias("game_id")).agg(
        F.min(_state_row()).alias("s")
    )
    changed = best.select("game_id", "s.*").drop("o")

    def run(batch: DataFrame, batch_id: int) -> None:
        add_states(spark, out_path, batch)
        if (batch_id + 1) % compact_every == 0:
            compact_states(spark, out_path)

    return start(changed.writeStream.outputMode("update").foreachBatch(run), checkpoint_dir, trigger)


def run_poll_dedup(
    spark: SparkSession,
    landing_dir: str,
    out_path: str,
    checkpoint_dir: str,
    lateness: str = "1 hour",
    trigger: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Stream each poll once (repeated deliveries dropped) with its number of games.

    The de-duplication state of a poll is kept until the watermark passes its poll
    time plus ``lateness``; the parquet file sink is exactly-once.
    """
    polls = read_landing(spark, landing_dir, SCOREBOARD_POLLS, max_files)
    polls = polls.withWatermark("polled_at", lateness)
    once = polls.dropDuplicatesWithinWatermark(["poll_id"]).select(
        "poll_id", "polled_at", F.size("games").cast("int").alias("n_games")
    )
    writer = once.writeStream.format("parquet").outputMode("append").option("path", out_path)
    return start(writer, checkpoint_dir, trigger)


# ---------------------------------------------------------------------------------------
# DuckDB statements of the final tables over the whole poll log.

STREAM_LIVE_STATE_SQL = """
WITH g AS (SELECT poll_id, polled_at, unnest(games) AS g, unnest(range(len(games))) AS pos
           FROM scoreboard_polls),
r AS (SELECT *, row_number() OVER (PARTITION BY g.gameId ORDER BY polled_at DESC, poll_id, pos) AS rn
      FROM g)
SELECT g.gameId AS game_id, polled_at, g.homeTeam.score AS home_score,
       g.awayTeam.score AS away_score, coalesce(g.period, 0) AS period,
       coalesce(g.gameClock, '') AS game_clock, coalesce(g.gameStatus, 'Unknown') AS game_status
FROM r WHERE rn = 1
"""

STREAM_LIVE_DEDUP_SQL = """
SELECT DISTINCT poll_id, polled_at, CAST(len(games) AS INTEGER) AS n_games FROM scoreboard_polls
"""
