"""Rows of one very common key are spread over several tasks in the joins that bring them results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtlog.llm import components, lines, spans

#: Low limits, so that small tables count as skewed and none is broadcast.
LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def low_limits(spark):
    before = {name: spark.conf.get(name, None) for name in LIMITS}
    for name, value in LIMITS.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def common_passage(spark):
    """Documents of which each has one passage in common with all and one line of its own."""
    passage = " ".join(f"shared{i}" for i in range(60))
    own = F.concat_ws(" ", *[F.sha2(F.concat("id", F.lit(f" {i}")).cast("string"), 256) for i in range(3)])
    return spark.range(0, 20_000, 1, 8).select(F.col("id").alias("doc_id"), F.concat(own, F.lit(f"\n{passage}.")).alias("text"))


def test_a_very_common_line_is_split(low_limits, common_passage, scratch):
    assert "skew=true" in final_plan(lines.dropped_lines(common_passage, scratch))


def test_a_very_common_passage_is_split(low_limits, common_passage, scratch):
    assert "skew=true" in final_plan(spans.repeated_runs(common_passage, scratch))


def test_a_node_with_very_many_neighbours_is_split(low_limits, spark, scratch):
    edges = spark.range(1, 60_000, 1, 8).select(F.col("id").alias("a"), F.lit(0).cast("long").alias("b"))
    assert "skew=true" in final_plan(components._tie_larger(scratch.save(edges), scratch))
