"""Where jobs keep what they write: tables, models, stream checkpoints.

Everything goes below the shared folder that the cluster names in
``spark.checkpoint.dir``. That folder is read from the session; only a local-mode
session without one gets a fresh private folder, so tests and laptops work too.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output of this session."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="courtlog-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, below the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/courtlog/{name}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, name: str, base_dir: str) -> str:
    """The folder that every run over the tables in ``base_dir`` shares for ``name``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/courtlog/{name}-{hashlib.sha256(base_dir.rstrip('/').encode()).hexdigest()[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Path of a landed table ``name`` in ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    return root.getFileSystem(spark._jsc.hadoopConfiguration()).exists(root)


def _versions(spark: SparkSession, path: str) -> list[tuple[int, str, bool]]:
    """Number, path and completeness of every version written below ``path``."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    found = []
    for status in files.listStatus(root):
        own = status.getPath()
        if own.getName().startswith("version-"):
            done = files.exists(spark._jvm.org.apache.hadoop.fs.Path(own, "_SUCCESS"))
            found.append((int(own.getName()[8:]), own.toString(), done))
    return sorted(found)


def next_version(spark: SparkSession, path: str) -> str:
    """A folder below ``path`` for a new version of what is kept there.

    Runs that write the same output again neither fail nor touch what earlier runs wrote.
    """
    last = max((number for number, _, _ in _versions(spark, path)), default=0)
    return f"{path.rstrip('/')}/version-{last + 1:08d}"


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version below ``path``; none if there is none.

    A version whose write failed is passed over, so a killed job never loses the table.
    """
    complete = [own for _, own, done in _versions(spark, path) if done]
    return complete[-1] if complete else None


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table kept at ``path``; none if there is none."""
    version = current_version(spark, path)
    return spark.read.parquet(version) if version else None
