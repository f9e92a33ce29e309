"""The live scoreboard as its feed delivers it: nested JSON documents, one a line.

A document that is damaged gives no games and stops nothing; its text goes to quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from courtlog.sources.schemas import SCOREBOARD_GAME
from courtlog.streaming.common import start

_DAMAGED = "damaged"

DOCUMENT = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("games", T.ArrayType(SCOREBOARD_GAME)),
        T.StructField(_DAMAGED, T.StringType()),
    ]
)


def read_documents(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    """Stream of ``text, doc`` from the text files below ``landing_dir``.

    ``doc`` is null in a document that is not whole, or that names no poll or time.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    doc = F.from_json("text", DOCUMENT, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _DAMAGED})
    lines = reader.text(landing_dir).withColumnRenamed("value", "text").withColumn("doc", doc)
    whole = F.col(f"doc.{_DAMAGED}").isNull() & F.col("doc.poll_id").isNotNull() & F.col("doc.polled_at").isNotNull()
    return lines.select("text", F.when(whole, F.col("doc")).alias("doc"))


def run_scoreboard_feed(
    spark: SparkSession,
    landing_dir: str,
    out_path: str,
    checkpoint_dir: str,
    lateness: str = "1 hour",
    trigger: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append the games of whole documents to the table at ``out_path``, one row per poll and position.

    A poll that is delivered again within ``lateness`` counts once.
    """
    docs = read_documents(spark, landing_dir, max_files).filter("doc is not null").select("doc.*")
    once = docs.withWatermark("polled_at", lateness).dropDuplicatesWithinWatermark(["poll_id"])
    g = F.col("g")
    games = once.select("poll_id", "polled_at", F.posexplode("games").alias("pos", "g")).filter(g.isNotNull())
    flat = games.select(
        "poll_id", "pos", "polled_at", g.gameId.alias("game_id"),
        g.homeTeam.teamId.alias("home_team_id"), g.homeTeam.teamName.alias("home_team"), g.homeTeam.score.alias("home_score"),
        g.awayTeam.teamId.alias("away_team_id"), g.awayTeam.teamName.alias("away_team"), g.awayTeam.score.alias("away_score"),
        F.coalesce(g.period, F.lit(0)).alias("period"),
        F.coalesce(g.gameClock, F.lit("")).alias("game_clock"),
        F.coalesce(g.gameStatus, F.lit("Unknown")).alias("game_status"),
    )
    writer = flat.writeStream.format("parquet").outputMode("append").option("path", out_path)
    return start(writer, checkpoint_dir, trigger)


def run_feed_quarantine(
    spark: SparkSession,
    landing_dir: str,
    out_path: str,
    checkpoint_dir: str,
    trigger: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append the text of every damaged document to the table at ``out_path``."""
    damaged = read_documents(spark, landing_dir, max_files).filter("doc is null and trim(text) <> ''").select("text")
    writer = damaged.writeStream.format("parquet").outputMode("append").option("path", out_path)
    return start(writer, checkpoint_dir, trigger)
