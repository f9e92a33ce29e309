"""The operators of this subpackage applied to landed tables.

Each query is ``query(spark, base_dir) -> DataFrame`` over ``<table>.parquet`` in
``base_dir`` and covers the whole table. Texts and id lists are returned as digests, so
that results can be compared and stored cheaply; the operators themselves return them whole.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlog.llm import html_text, language, lines, packing, pieces, quality, records, simhash, spans, urls, vectors
from courtlog.llm.deploy import to_executors
from courtlog.llm.scratch import Scratch
from courtlog.storage import table_path

#: Files of public tokenizers.
BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Host, start of the path, and what to do with pages below.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file; ``folder`` defaults to the environment's ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    to_executors(spark)
    return spark.read.parquet(table_path(base_dir, name))


def passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without passages that an earlier place of the corpus holds too."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return spans.remove_repeats(docs, Scratch(spark, "passages"))


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every page, from its text, markup, address and host."""
    pages, docs = _table(spark, base_dir, "pages"), _table(spark, base_dir, "documents")
    return language.identify(pages, docs, Scratch(spark, "languages"))


def piece_round_trip(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and digest of what they decode to."""
    model = tokenizer_file(PIECE_BPE, tokenizers)
    encoded = pieces.encode_documents(_table(spark, base_dir, "documents"), model)
    return pieces.decode_documents(encoded, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def pages_judged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page allowed or blocked by :data:`URL_RULES`, directly or through an alias."""
    rules = spark.createDataFrame(URL_RULES, "rule_host string, rule_path string, action string")
    return urls.judge_pages(_table(spark, base_dir, "pages"), rules, Scratch(spark, "urls"))


def lines_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines dropped from every document because later documents hold them too."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    found = lines.dropped_lines(docs, Scratch(spark, "lines")).withColumnRenamed("doc_id", "found_id")
    own = lines.split_lines(F.col("text"))
    return docs.join(found, F.col("doc_id") == F.col("found_id"), "left").select(
        "doc_id",
        F.size(own).cast("long").alias("n_lines"),
        lines.n_dropped(F.col("dropped")).alias("n_dropped"),
        F.sha2(F.array_join(lines.without_lines(own, F.col("dropped")), "\n"), 256).alias("kept_sha256"),
    )


def documents_packed(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Place of every document's tokens in sequences of at most 2048."""
    vocabulary = tokenizer_file(BYTE_BPE, tokenizers).decode()
    cut = packing.token_pieces(_table(spark, base_dir, "documents"), vocabulary)
    narrow = cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(narrow, Scratch(spark, "packing"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(_table(spark, base_dir, "documents"), Scratch(spark, "simhash"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge_documents(_table(spark, base_dir, "documents")).drop("clean_text")


def token_records(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token ids written as binary records, read back and checked."""
    vocabulary = tokenizer_file(BYTE_BPE, tokenizers).decode()
    read = records.store_and_read(_table(spark, base_dir, "documents"), vocabulary, Scratch(spark, "records"))
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of near-duplicates of every embedding under its label, and the group it is in."""
    return vectors.near_vectors(_table(spark, base_dir, "embeddings"), Scratch(spark, "vectors"))


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_pages(_table(spark, base_dir, "pages"))
