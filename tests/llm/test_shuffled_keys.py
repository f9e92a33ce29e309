"""Keys that a task makes from few rows are shuffled, however small Spark takes them to be."""

from __future__ import annotations

from pyspark.sql import functions as F

from courtlog.llm import simhash, spelling


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keys_of_fingerprints_are_not_broadcast(spark, scratch):
    marks = scratch.save(spark.range(100).select(F.xxhash64("id").alias("fingerprint")))
    assert "Broadcast" not in plan(simhash.near_fingerprints(marks))


def test_keys_of_words_are_not_broadcast(spark, scratch):
    words = scratch.save(spark.range(100).select(F.sha2(F.col("id").cast("string"), 256).alias("word")))
    assert "Broadcast" not in plan(spelling.matched_words(words))
