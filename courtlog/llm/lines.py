"""Line de-duplication over a whole corpus with DataFrame functions only.

Line hashes are range-partitioned with the document as second key, so a line that fills a
third of the corpus spreads over many tasks. Each task sorts its range by hash, document and
position and streams out the first occurrence in each document; the counts of these per range
are small and meet in a second step. Lines found in many documents are stored before the hashes
are joined to them, so that Spark splits the tasks of a very common one. What comes back is a
sparse bitmap of dropped lines per document, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlog.llm.scratch import Scratch

#: White space that is stripped from both ends of a line.
SPACE = " \t\n\x0b\f\r"


def split_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _folded(line: Column) -> Column:
    """Equal for two lines if and only if they are equal with A-Z lower-cased.

    Read as Latin-1, each byte of a longer UTF-8 character is a character of its own.
    Lower-casing those is one-to-one for valid text, and far faster than ``translate``.
    """
    return F.lower(F.decode(line.cast("binary"), "ISO-8859-1"))


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, line, h1, h2``: a 128-bit hash of each line of ``min_chars`` or more."""
    at_lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(split_lines(F.col("text"))).alias("line", "raw"))
    trimmed = at_lines.select("doc_id", "line", F.btrim("raw", F.lit(SPACE)).alias("raw"))
    folded = trimmed.where(F.length("raw") >= min_chars).select("doc_id", "line", _folded(F.col("raw")).alias("key"))
    return folded.select("doc_id", "line", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def dropped_lines(
    docs: DataFrame, scratch: Scratch, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """``doc_id, dropped``: bitmap of the lines to drop, for documents that lose any.

    A line of at least ``min_chars`` characters that stands in ``min_docs`` documents or
    more is kept in the one with the largest ``doc_id`` only. ``dropped`` maps a block of
    64 lines to a 64-bit mask. Documents without an id neither count nor lose lines.
    """
    hashes = scratch.save(line_hashes(docs, min_chars))
    ranged = hashes.repartitionByRange("h1", "h2", "doc_id")
    place = F.row_number().over(Window.partitionBy("h1", "h2", "doc_id").orderBy("line"))
    shared = (
        ranged.withColumn("place", place)
        .where("place = 1")
        .groupBy("h1", "h2")
        .agg(F.count("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .select("h1", "h2", "keeper")
    )
    losing = hashes.join(scratch.save(shared), ["h1", "h2"]).where("doc_id <> keeper").select("doc_id", "line")
    bit = F.expr("shiftleft(1L, line % 64)")
    masks = (
        losing.repartition("doc_id")
        .groupBy("doc_id", F.expr("cast(line div 64 as int)").alias("block"))
        .agg(F.bit_or(bit).alias("mask"))
    )
    return masks.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("block", "mask"))).alias("dropped"))


def without_lines(lines: Column, dropped: Column) -> Column:
    """``lines`` without those set in the bitmap ``dropped``; a null bitmap drops none."""
    mask = lambda i: F.coalesce(F.element_at(dropped, F.floor(i / 64).cast("int")), F.lit(0).cast("long"))
    kept = F.filter(lines, lambda _, i: F.getbit(mask(i), i % 64) == 0)
    return F.when(dropped.isNull(), lines).otherwise(kept)


def n_dropped(dropped: Column) -> Column:
    """Number of lines set in a bitmap."""
    counts = F.transform(F.map_values(dropped), lambda m: F.bit_count(m).cast("long"))
    return F.coalesce(F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0).cast("long"))


def drop_lines(docs: DataFrame, scratch: Scratch, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``; the other columns stay."""
    found = dropped_lines(docs, scratch, min_chars, min_docs)
    joined = docs.join(found, docs["doc_id"] == found["doc_id"], "left")
    kept = F.array_join(without_lines(split_lines(docs["text"]), found["dropped"]), "\n")
    text = F.when(found["dropped"].isNull(), docs["text"]).otherwise(kept)
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])
