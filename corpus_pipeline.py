"""From raw documents to packed training sequences.

Each stage is written as Parquet before the next one reads it, so a stage can be repeated by
itself and no lost executor reaches back further than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlog.llm import lines, packing, quality, simhash, spans
from courtlog.llm.deploy import to_executors
from courtlog.llm.queries import BYTE_BPE, tokenizer_file
from courtlog.llm.scratch import Scratch
from courtlog.storage import table_path


def clean(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove lines that are no prose, and documents that fail or lose too much."""
    return quality.clean_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep long lines that many documents share in one of them."""
    return quality.with_lengths(lines.drop_lines(docs, Scratch(spark, "lines")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, Scratch(spark, "simhash"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and documents that have nothing else."""
    cut = spans.remove_repeats(docs, Scratch(spark, "passages"))
    emptied = (F.col("n_removed_sentences") > 0) & (F.col("text") == "")
    return quality.with_lengths(cut.where(~emptied).select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of at most 2048.

    Each piece keeps its token ids; ``packing.sequences`` puts them together for training.
    """
    cut = packing.token_pieces(docs, tokenizer_file(BYTE_BPE).decode())
    return packing.pack(cut.withColumn("ids_crc32", F.crc32("ids")), Scratch(spark, "packing"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", clean),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages, one after the other, over the ``documents`` table in ``base_dir``."""
    to_executors(spark)
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, base_dir))
    return docs
