"""Spans of time in which a cached request could be served, kept from the stream of snapshots.

A snapshot opens a session from its write to its expiry, and Spark joins the sessions of a key that
overlap or touch. A span leaves the state for the table when the watermark passes its end, so
expired keys go without a sweep over the store; spans that are still open are read from the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtlog.sources.schemas import CACHE_SNAPSHOT
from courtlog.streaming.common import read_landing, session_until, start

SPANS = "key string, valid_from timestamp, valid_until timestamp, writes bigint"


def coverage_spans(snapshots: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Ended spans of a stream of snapshots; exact repeats count as one write."""
    seen = snapshots.withWatermark("written_at", lateness).filter(
        F.coalesce(F.col("expires_at") > F.col("written_at"), F.lit(False))
    )
    body = F.xxhash64("payload").alias("body")
    once = seen.select("key", "written_at", "expires_at", body).dropDuplicatesWithinWatermark(
        ["key", "written_at", "expires_at", "body"]
    )
    valid = F.session_window("written_at", session_until("written_at", "expires_at")).alias("valid")
    return once.groupBy("key", valid).agg(F.count(F.lit(1)).alias("writes")).select(
        "key", F.col("valid.start").alias("valid_from"), F.col("valid.end").alias("valid_until"), "writes"
    )


def run_coverage(
    spark: SparkSession,
    landing_dir: str,
    out_path: str,
    checkpoint_dir: str,
    lateness: str = "1 hour",
    trigger: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append every span that has ended to the table at ``out_path``; see ``read_coverage``."""
    spans = coverage_spans(read_landing(spark, landing_dir, CACHE_SNAPSHOT, max_files), lateness)
    writer = spans.writeStream.format("parquet").outputMode("append").option("path", out_path)
    return start(writer, checkpoint_dir, trigger)


def read_coverage(spark: SparkSession, out_path: str, checkpoint_dir: str) -> DataFrame:
    """All spans so far: ended ones from the table, open ones from the stream's state."""
    ended = spark.read.schema(SPANS).parquet(out_path)
    operators = spark.read.format("state-metadata").load(checkpoint_dir)
    found = operators.filter(F.col("operatorName").startswith("session")).select("operatorId").first()
    if found is None:
        return ended
    state = spark.read.format("statestore").option("operatorId", found.operatorId).load(checkpoint_dir)
    window = state.schema["value"].dataType.fieldNames()[1]
    still_open = state.select(
        "value.key", F.col(f"value.{window}.start"), F.col(f"value.{window}.end"), F.col("value.count")
    )
    return ended.union(still_open)


# DuckDB statement of all spans over the whole snapshot log.
SNAPSHOT_COVERAGE_SQL = """
WITH once AS (SELECT DISTINCT * FROM cache_snapshot WHERE expires_at > written_at),
marked AS (
  SELECT *, coalesce(written_at > max(expires_at) OVER (PARTITION BY key ORDER BY written_at, expires_at
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TRUE) AS starts
  FROM once),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY key ORDER BY written_at, expires_at
                                                 ROWS UNBOUNDED PRECEDING) AS span
  FROM marked)
SELECT key, min(written_at) AS valid_from, max(expires_at) AS valid_until, count(*) AS writes
FROM numbered GROUP BY key, span
"""
