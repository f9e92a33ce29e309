"""Near-duplicate documents by SimHash, matched through a perfect Golay code.

A 64-bit fingerprint is cut into three segments of at most 23 bits. The (23, 12) Golay
code gives every segment one nearest codeword, and a word one bit away has its codeword
among at most six that are near. Two fingerprints that differ in up to three bits
either agree in one segment and differ by one bit or less in another, or differ by one bit
in each. Both cases share a key made of segments and codeword indices, so one equality
join finds every such pair; a bit count on the joined rows removes the rest.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlog.llm.batches import per_slice
from courtlog.llm.components import connected_components
from courtlog.llm.scratch import Scratch

#: Generator polynomial of the binary Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY_POLYNOMIAL = 0xC75

#: First bit and width of the segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

#: Largest number of differing bits for which the keys find every pair.
MAX_BITS = 3

HASH_SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash over word shingles: a bit is set if it is in more than half of their hashes."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    last = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:n].tolist(), last.tolist())), np.uint64, n
    )
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 14):
        octets = hashes[at : at + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` of every row; the 64 bits are held in a signed long.

    A-Z count as lower case and words are split at ASCII white space. Texts without a
    word, also null ones, have fingerprint zero. Other columns are ignored.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        marks = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(per_slice(run), f"doc_id {kind}, fingerprint long")


@cache
def golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tables that decode 23-bit words, built from the generator polynomial.

    In order: syndrome of the upper 12 bits, error pattern by syndrome, number of near
    codewords by syndrome, and their indices relative to the nearest one.
    """
    upper = np.arange(1 << 12, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        upper = np.where(upper >> bit & 1, upper ^ GOLAY_POLYNOMIAL << bit - 11, upper)
    syndrome = lambda word: upper[word >> 11] ^ word & 0x7FF
    errors = np.zeros(1 << 11, np.int64)
    for weight in (1, 2, 3):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)])
        errors[syndrome(patterns)] = patterns
    flipped = errors[:, None] ^ 1 << np.arange(23)
    near = np.sort((flipped ^ errors[syndrome(flipped)]) >> 11, axis=1)
    rows = [np.unique(np.append(r, 0)) for r in near]
    counts = np.array([len(r) for r in rows])
    offsets = np.zeros((len(rows), counts.max()), np.int64)
    for row, found in zip(offsets, rows):
        row[: len(found)] = found
    return upper, errors, counts, offsets


def golay_keys(marks: np.ndarray, wide: bool) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of fingerprints, and the row each belongs to.

    Two fingerprints that differ in at most three bits have a key in common if one gets
    the ``wide`` keys and the other does not.
    """
    upper, errors, counts, offsets = golay_tables()
    rows = np.arange(len(marks))
    parts, nearest, many = [], [], []
    for first, width in SEGMENTS:
        part = (marks >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
        syndrome = upper[part >> 11] ^ part & 0x7FF
        index = (part ^ errors[syndrome]) >> 11
        owner = np.repeat(rows, counts[syndrome])
        slot = np.arange(len(owner)) - np.repeat(np.cumsum(counts[syndrome]) - counts[syndrome], counts[syndrome])
        parts.append(part)
        nearest.append(index)
        many.append((owner, index[owner] ^ offsets[syndrome[owner], slot]))
    keys, owners = [], []
    for tag, (i, j) in enumerate(permutations(range(3), 2)):
        owner, index = many[j] if wide else (rows, nearest[j])
        keys.append(tag << 40 | parts[i][owner] << 12 | index)
        owners.append(owner)
    tag = 6 << 40
    if wide:  # near codewords in the outer segments, the nearest one in the middle
        owner, index = many[0]
        times = np.bincount(many[2][0], minlength=len(marks))
        starts = np.cumsum(times) - times
        both = np.repeat(np.arange(len(owner)), times[owner])
        slot = np.arange(len(both)) - np.repeat(np.cumsum(times[owner]) - times[owner], times[owner])
        owner, index = owner[both], index[both]
        last = many[2][1][starts[owner] + slot]
        keys.append(tag | index << 24 | nearest[1][owner] << 12 | last)
    else:
        owner, index = many[1]
        keys.append(tag | nearest[0][owner] << 24 | index << 12 | nearest[2][owner])
    owners.append(owner)
    return np.concatenate(keys), np.concatenate(owners)


def _keyed(marks: DataFrame, wide: bool, name: str) -> DataFrame:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = batch.column(0).to_numpy()
        keys, owners = golay_keys(own.view(np.uint64), wide)
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(own[owners])], ["key", name])

    return marks.mapInArrow(per_slice(run), f"key long, {name} long")


def near_fingerprints(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints in ``marks(fingerprint)`` at most ``max_bits`` apart.

    A pair may come more than once. A fingerprint has dozens of keys, which Spark does not count
    when it estimates sizes; the keys are always shuffled, as broadcast they would fill the driver.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    near = F.expr(f"a < b and bit_count(a ^ b) <= {max_bits}")
    return _keyed(marks, False, "a").join(_keyed(marks, True, "b").hint("merge"), "key").where(near).select("a", "b")


def near_duplicates(docs: DataFrame, scratch: Scratch, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links, null if none of the
    documents reached has an id. Exact copies share a fingerprint and meet only once.
    """
    marked = scratch.save(fingerprints(docs, shingle))
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    distinct, _, _ = scratch.save_counted(firsts)
    found = connected_components(near_fingerprints(distinct.select("fingerprint"), max_bits), scratch)
    rooted = distinct.join(found, distinct["fingerprint"] == found["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_mark = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(by_mark, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, scratch: Scratch, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document, that of the smallest ``doc_id``, left of each group.

    Rows without an id are kept.
    """
    found = near_duplicates(docs, scratch, shingle, max_bits)
    copies = found.where("doc_id <> component_id").select(F.col("doc_id").alias("__id"))
    return docs.join(copies, docs["doc_id"] == copies["__id"], "left_anti")
