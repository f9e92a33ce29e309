"""Packing tokenized documents into sequences of a fixed length.

Only the number of pieces of each length matters for the plan, and there are at most as
many lengths as a sequence has tokens, however large the corpus is. For the longest piece
left, the gap is looked up among the sums of one, two and three available lengths; a
combination that fills it exactly is used as often as its counts allow. What has no exact
complement takes the longest piece that fits. Spark then numbers the pieces of each
length and every piece finds its place from its number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from courtlog.llm import byte_bpe
from courtlog.llm.batches import per_slice
from courtlog.llm.scratch import Scratch, free_name

#: Pieces of one length that are numbered together in one task, about.
NUMBERED_TOGETHER = 4096


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids``: documents as token ids, cut where too long.

    ``vocabulary`` is the content of a ``tokenizers`` JSON file. Each document ends with
    ``end_id``; null texts count as empty. Only documents over ``capacity`` tokens are cut,
    so that all pieces but the first are full. ``ids`` holds little-endian unsigned 32-bit
    integers.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, piece, start, length, ids = [], [], [], [], []
        for row, own in enumerate(byte_bpe.encode_batch(vocabulary, batch.column("text").to_pylist())):
            tokens = np.append(own, np.uint32(end_id)).astype("<u4")
            first = (len(tokens) - 1) % capacity + 1
            for number, at in enumerate([0, *range(first, len(tokens), capacity)]):
                held = tokens[at : at + capacity] if number else tokens[:first]
                rows.append(row)
                piece.append(number)
                start.append(at)
                length.append(len(held))
                ids.append(held.tobytes())
        columns = [batch.column("doc_id").take(pa.array(rows, pa.int64()))]
        columns += [pa.array(x, t) for x, t in ((piece, pa.int32()), (start, pa.int64()), (length, pa.int64()), (ids, pa.binary()))]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        per_slice(run, byte_bpe.ROWS), f"doc_id {kind}, piece int, start long, length long, ids binary"
    )


def exact_fill(counts: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that add up to ``gap``, longest first."""
    if counts[gap]:
        return [gap]
    lengths = np.flatnonzero(counts[:gap])[::-1]

    def pair(total: int, spent: int = 0) -> list[int] | None:
        a = lengths[(lengths < total) & (2 * lengths >= total)]
        b = total - a
        need = 1 + (a == b)
        found = np.flatnonzero((counts[b] >= need + (b == spent)) & (counts[a] >= need + (a == spent)))
        return [int(a[found[0]]), int(b[found[0]])] if len(found) else None

    if two := pair(gap):
        return two
    for first in lengths[3 * lengths >= gap].tolist():
        if gap - first >= 2 and (two := pair(gap - first, first)):
            return [first, *two]
    return None


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Where pieces go: rows of length, first number, first sequence and offset.

    ``counts[n]`` is the number of pieces of length ``n``; the last index is the length of
    a sequence. Piece number ``i`` of a length belongs to the last row of that length whose
    first number is at most ``i``, in sequence ``first sequence + i - first number``.
    """
    left = counts.astype(np.int64)
    capacity = len(counts) - 1
    used = np.zeros_like(left)
    sequence, rows = 0, []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            chosen, gap = [longest], capacity - longest
            free = left.copy()
            free[longest] -= 1
            while gap:
                if fill := exact_fill(free, gap):
                    chosen += fill
                    break
                fits = np.flatnonzero(free[: gap + 1])
                if not len(fits):
                    break
                chosen.append(int(fits[-1]))
                free[fits[-1]] -= 1
                gap -= int(fits[-1])
            kinds, each = np.unique(chosen, return_counts=True)
            times = int((left[kinds] // each).min())
            offset = 0
            for length in chosen:
                rows.append((length, used[length], sequence, offset))
                used[length] += times
                offset += length
            left[kinds] -= each * times
            sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, scratch: Scratch, capacity: int = 2048, keys: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; sequences have no gaps and do not overlap.

    ``pieces`` needs ``length``, from 1 to ``capacity``, and ``keys`` that tell its rows
    apart. All its columns stay, but for any named as the two new ones. It is written and
    shuffled once.
    """
    pieces = pieces.drop("sequence_id", "offset")
    block, n, first, row = (free_name(pieces, name) for name in ("block", "n", "first", "row"))
    saved = scratch.save(pieces)
    n_blocks = saved.count() // NUMBERED_TOGETHER + 1
    blocks = saved.withColumn(block, F.pmod(F.xxhash64(*keys), F.lit(n_blocks)))
    sizes = scratch.save(blocks.groupBy("length", block).agg(F.count(F.lit(1)).alias(n)))
    counts = np.zeros(capacity + 1, np.int64)
    for length, many in sizes.groupBy("length").agg(F.sum(n)).collect():
        if length is None or not 1 <= length <= capacity:
            raise ValueError(f"a piece has length {length}; it must be between 1 and {capacity}")
        counts[length] = many
    plan = plan_sequences(counts)
    order = Window.partitionBy("length").orderBy(block)
    before = F.sum(n).over(order.rowsBetween(Window.unboundedPreceding, -1))
    firsts = sizes.select("length", block, F.coalesce(before, F.lit(0)).alias(first))
    within = F.row_number().over(Window.partitionBy("length", block).orderBy(*keys)) - 1
    numbered = blocks.withColumn(row, within).join(firsts, ["length", block])
    numbered = numbered.select(*pieces.columns, (F.col(first) + F.col(row)).alias(row))

    names = [*pieces.columns, "sequence_id", "offset"]

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        length = batch.column(batch.schema.get_field_index("length")).to_numpy(zero_copy_only=False).astype(np.int64)
        number = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
        row = np.searchsorted(plan[:, 0] << 50 | plan[:, 1], length << 50 | number, side="right") - 1
        sequence = plan[row, 2] + number - plan[row, 1]
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(plan[row, 3])], names)

    added = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    return numbered.mapInArrow(per_slice(place), StructType([*pieces.schema.fields, *added]))


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, length, ids``: the sequences that pieces with ``ids`` were packed into.

    A sequence's pieces, at most as many as it has tokens, meet in order of their offsets.
    """
    held = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    joined = F.unhex(F.array_join(F.transform(held, lambda piece: piece["ids"]), ""))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
