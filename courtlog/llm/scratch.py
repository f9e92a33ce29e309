"""Intermediate tables in the shared checkpoint folder.

A table written there survives lost executors, tells Spark its true size and ends the
lineage of what follows. A step that loops can drop the tables it no longer needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from courtlog.storage import new_work_dir

#: Rows of a small table in one file.
ROWS_PER_FILE = 100_000


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores at its end if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


class Scratch:
    """A folder of this run's own tables below the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.folder = new_work_dir(spark, name)
        self._count = 0
        self._paths: dict[DataFrame, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as read back."""
        path = f"{self.folder}/{self._count}"
        self._count += 1
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._paths[saved] = path
        return saved

    def save_counted(self, df: DataFrame, rows: int | None = None) -> tuple[DataFrame, int, int]:
        """As :meth:`save`, with the number of rows and an order-free digest of them.

        The table gets one file per :data:`ROWS_PER_FILE` of the ``rows`` expected, or per
        core where that is unknown, so that small tables do not leave many tiny files.
        """
        cores = self.spark.sparkContext.defaultParallelism
        df = df.coalesce(cores if rows is None else rows // ROWS_PER_FILE + 1)
        seen = Observation()
        digest = F.sum(F.xxhash64(*df.columns).bitwiseAND(F.lit((1 << 31) - 1)))
        saved = self.save(df.observe(seen, F.count(F.lit(1)).alias("n"), digest.alias("digest")))
        return saved, seen.get["n"], seen.get["digest"] or 0

    def drop(self, saved: DataFrame) -> None:
        """Delete a table that this object wrote and that no later step reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(saved))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
