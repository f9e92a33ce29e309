"""Token ids as length-delimited binary records with a separate offset index.

A file starts with :data:`MAGIC` and the bytes per id. Each record is then framed as

    length of the data (8 bytes) | masked CRC-32 of those 8 bytes (4) | data | masked CRC-32 of the data (4)

in little-endian order. The index, a table, tells where each document's record starts, so
readers can fetch records in any order without scanning files. Every writing task makes a
file of its own name and only files of finished tasks enter the index, so retried and
speculative tasks do no harm.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlog.llm import byte_bpe
from courtlog.llm.batches import slices
from courtlog.llm.scratch import Scratch

MAGIC = b"TOKREC1"


def masked(data: bytes) -> int:
    """CRC-32, rotated and shifted so that a checksum of data that holds checksums stays sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    """One record."""
    size = struct.pack("<Q", len(data))
    return b"".join((size, struct.pack("<I", masked(size)), data, struct.pack("<I", masked(data))))


def unframe(record: bytes) -> bytes:
    """The data of a record; raises ``ValueError`` if a length or checksum is wrong."""
    size = record[:8]
    if len(record) < 16 or struct.unpack("<I", record[8:12])[0] != masked(size) or struct.unpack("<Q", size)[0] != len(record) - 16:
        raise ValueError("a record has a damaged length")
    data = record[12:-4]
    if struct.unpack("<I", record[-4:])[0] != masked(data):
        raise ValueError("a record has damaged data")
    return data


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder, also one named as Spark names those in S3."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", folder))


def write_records(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 2) -> DataFrame:
    """Encode ``docs(doc_id, text)`` and write the ids below ``folder`` in ascending ``doc_id`` order.

    Returns the index, which the caller has to save, as each evaluation writes the files
    anew: ``doc_id, shard, file, at, size, first, n_tokens``, where ``first`` counts the ids before
    the document in its shard. ``vocabulary`` is the content of a ``tokenizers`` JSON file
    and ``end_id`` closes each document. Null texts count as empty; documents without an
    id come first. ``folder`` must be one that all executors reach.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        shard = task.partitionId()
        store, path = _opened(folder)
        width = "<u2" if byte_bpe.encoder(vocabulary).n_vocab <= 1 << 16 and end_id < 1 << 16 else "<u4"
        name = f"{shard:08d}-{task.taskAttemptId()}.tokens"
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{name}") as out:
            out.write(MAGIC + bytes([int(width[-1])]))
            at, first = len(MAGIC) + 1, 0
            for batch in slices(batches, byte_bpe.ROWS):
                rows = []
                for own in byte_bpe.encode_batch(vocabulary, batch.column("text").to_pylist()):
                    ids = np.append(own, np.uint32(end_id))
                    record = frame(ids.astype(width).tobytes())
                    out.write(record)
                    rows.append((shard, name, at, len(record), first, len(ids)))
                    at += len(record)
                    first += len(ids)
                types = (pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
                columns = [pa.array(list(c), t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *columns], ["doc_id", "shard", "file", "at", "size", "first", "n_tokens"]
                )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(
        write, f"doc_id {kind}, shard int, file string, at long, size long, first long, n_tokens long"
    )


def with_starts(index: DataFrame) -> DataFrame:
    """``index`` with ``start``: the ids of all documents before each one, over all files.

    Only one row per file meets in one task.
    """
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = totals.select("shard", F.coalesce(before, F.lit(0)).alias("__before"))
    return index.join(shards, "shard").select(*index.columns, (F.col("__before") + F.col("first")).alias("start"))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """``index`` with ``ids``, read from the files and checked, as little-endian unsigned 32-bit integers.

    ``index`` may hold any rows of a saved index in any order.
    """
    names = index.columns

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _opened(folder)
        opened, name, width = None, None, 0
        for batch in slices(batches):
            ids = []
            for file, at, size in zip(*(batch.column(names.index(c)).to_pylist() for c in ("file", "at", "size"))):
                if file != name:
                    if opened:
                        opened.close()
                    opened, name = store.open_input_file(f"{path}/{file}"), file
                    head = opened.read_at(len(MAGIC) + 1, 0)
                    if head[:-1] != MAGIC:
                        raise ValueError(f"{file} does not hold token records")
                    width = head[-1]
                data = unframe(opened.read_at(size, at))
                ids.append(np.frombuffer(data, f"<u{width}").astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], [*names, "ids"])
        if opened:
            opened.close()

    return index.mapInArrow(read, ", ".join([*(f"`{n}` {t}" for n, t in index.dtypes), "ids binary"]))


def store_and_read(docs: DataFrame, vocabulary: str, scratch: Scratch, end_id: int = 2) -> DataFrame:
    """Write ``docs`` as records, save the index, and read every record back with its ``start``."""
    folder = f"{scratch.folder}/records"
    index = scratch.save(write_records(docs, vocabulary, folder, end_id))
    n_files = index.agg(F.count_distinct("shard")).first()[0]
    placed = with_starts(index).repartition(max(1, n_files), "file").sortWithinPartitions("file", "at")
    return read_records(placed, folder)
