"""Making this package importable on executors."""

from __future__ import annotations

import shutil
import tempfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

import courtlog


@cache
def _send(context: SparkContext) -> None:
    package = Path(courtlog.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="courtlog-"), "courtlog")
    context.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))


def to_executors(spark: SparkSession) -> None:
    """Send the package to the executors of a session once, so that it need not be installed there."""
    _send(spark.sparkContext)
