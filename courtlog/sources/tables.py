"""Reading landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtlog.sources.schemas import BY_NAME
from courtlog.storage import table_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Landed table ``name`` (``<base_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(BY_NAME[name]).parquet(table_path(base_dir, name))
