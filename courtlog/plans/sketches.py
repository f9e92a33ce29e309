"""Small mergeable summaries that answer for any span of time without reading the log again.

Each landing day keeps a sketch of its players, and each hour one of every function's call times.
A run adds the periods that the stored table lacks and leaves the others as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlog.storage import path_exists

#: Size of the distinct-player sketches as a power of two: a standard error of 0.8 %.
PLAYER_SKETCH_BITS = 14

#: Size of the call-time sketches: ranks within half a percentage point.
LATENCY_SKETCH_SIZE = 1000


def _utc(time: str) -> Column:
    """A timestamp as the UTC wall clock shows it, whatever the session's time zone."""
    return F.to_utc_timestamp(time, F.current_timezone())


def add_periods(spark: SparkSession, path: str, log: DataFrame, period: Column, summarise, keys: Sequence[str] = ()) -> DataFrame:
    """Store ``summarise(groups)`` of ``log`` by ``keys`` and ``period``, for periods not stored yet.

    Only rows of new periods are summarised, so a period should be over when it is first added.
    Returns the whole stored table.
    """
    rows = log.withColumn("period", period)
    if path_exists(spark, path):
        rows = rows.join(spark.read.parquet(path).select("period").distinct(), "period", "left_anti")
    summarise(rows.groupBy(*keys, "period")).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def add_player_days(spark: SparkSession, path: str, log: DataFrame) -> DataFrame:
    """``period, players``: a sketch of the different players in each landing day's rows."""
    sketch = F.hll_sketch_agg("player_id", PLAYER_SKETCH_BITS).alias("players")
    return add_periods(spark, path, log.select("player_id", "landed_at"), F.to_date(_utc("landed_at")), lambda g: g.agg(sketch))


def active_players(days: DataFrame, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Per stored day, the different players over the last 1, 7 and 30 days up to it.

    Every sketch goes to the days that it counts for, at most as many as the longest span.
    """
    ahead = F.posexplode(F.sequence("period", F.date_add("period", max(spans) - 1))).alias("age", "day")
    counted = days.select("players", ahead).groupBy("day").agg(
        F.count_if(F.col("age") == 0).alias("landed"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("players")))).alias(f"players_{n}d")
            for n in spans
        ],
    )
    return counted.filter("landed > 0").drop("landed")


def add_latency_hours(spark: SparkSession, path: str, access: DataFrame) -> DataFrame:
    """``fn, period, calls, seconds``: number and sketch of the source calls' times per hour.

    Exact repeats in the log count once; hits and calls without a time do not count.
    """
    calls = access.distinct().filter(~F.col("hit") & F.col("seconds").isNotNull() & ~F.isnan("seconds"))
    sketch = F.kll_sketch_agg_double("seconds", LATENCY_SKETCH_SIZE).alias("seconds")
    return add_periods(
        spark, path, calls, F.date_trunc("hour", _utc("ts")), lambda g: g.agg(F.count(F.lit(1)).alias("calls"), sketch), ["fn"]
    )


def latency_percentiles(hours: DataFrame, shares: Sequence[float] = (0.50, 0.95, 0.99)) -> DataFrame:
    """Per function and day, the number of source calls and percentiles of their times."""
    merged = hours.groupBy("fn", F.to_date("period").alias("day")).agg(
        F.sum("calls").alias("calls"), F.kll_merge_agg_double("seconds", LATENCY_SKETCH_SIZE).alias("seconds")
    )
    return merged.select(
        "fn", "day", "calls", *[F.kll_sketch_get_quantile_double("seconds", F.lit(p)).alias(f"p{p * 100:.0f}") for p in shares]
    )
