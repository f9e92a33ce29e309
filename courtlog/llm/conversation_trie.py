"""Prefix trie of conversations, with what sharing their common beginnings saves.

A conversation is a path of turns, each turn a hash of its role and text. Distinct paths are
range-partitioned in order, so a first turn that a third of all conversations share spreads over
many shards. A shard holds its part of the trie as balanced parentheses: a node opens, its
subtree follows, it closes. The range minimum tree over the parentheses' excess finds where each
node closes, which delimits its subtree; ranks of leaf pairs ``()`` count leaves, and cumulative
arrays give members and savings. Only the paths along a shard's two edges (its spines) go on in
other shards; their partial sums are added up afterwards, all other nodes are finished at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlog.llm.scratch import Scratch

#: Bytes of one turn in a path: a 16-byte hash and the length of its text.
TURN_BYTES = 20

#: Turns encoded as parentheses at once; a shard with more is worked through in several parts.
TURNS_AT_ONCE = 200_000

#: Conversation ids hashed in one piece.
IDS_A_PIECE = 4096

_NO_ID = np.iinfo(np.int64).max


class RangeMinimum:
    """Minima of an integer array over aligned ranges of 1, 2, 4, ... positions."""

    def __init__(self, values: np.ndarray) -> None:
        size = 1 << max(len(values) - 1, 0).bit_length()
        level = np.full(size, _NO_ID)
        level[: len(values)] = values
        self.levels = [level]
        while len(level) > 1:
            level = np.minimum(level[::2], level[1::2])
            self.levels.append(level)

    def next_at_most(self, at: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """First position after each of ``at`` whose value is at most ``bound``; there must be one."""
        place, height = at + 1, np.zeros(len(at), int)
        rising = np.ones(len(at), bool)
        for level in self.levels:  # climb to an aligned range that holds the value
            own = np.flatnonzero(rising)
            found = level[np.minimum(place[own], len(level) - 1)] <= bound[own]
            rising[own[found]] = False
            rest = own[~found]
            place[rest] = (place[rest] + 1) >> 1
            height[rest] += 1
        for h in range(len(self.levels) - 1, 0, -1):  # and down again to its first position
            own = np.flatnonzero(height == h)
            left = place[own] * 2
            place[own] = left + (self.levels[h - 1][left] > bound[own])
            height[own] = h - 1
        return place

    def minimum(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Smallest value in each range ``[start, end)``."""
        start, end, least = start.copy(), end.copy(), np.full(len(start), _NO_ID)
        for level in self.levels:
            odd = np.flatnonzero((start < end) & (start & 1 == 1))
            least[odd] = np.minimum(least[odd], level[start[odd]])
            start[odd] += 1
            odd = np.flatnonzero((start < end) & (end & 1 == 1))
            end[odd] -= 1
            least[odd] = np.minimum(least[odd], level[end[odd]])
            start, end = start >> 1, end >> 1
        return least


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id, path``: the turns of every conversation in order, as bytes.

    A conversation's turns meet as :data:`TURN_BYTES` each, not as texts. Null turn numbers come
    first; equal ones are put in a fixed order. Null roles and texts count as empty. A row without
    role, text and turn number stands for a conversation without turns.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    empty = F.col("turn").isNull() & F.col("role").isNull() & F.col("text").isNull()
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", turn.alias("hash"))
    turns = F.array_sort(F.collect_list(F.when(~empty, place)))
    return (
        conversations.where("conv_id is not null")
        .groupBy("conv_id")
        .agg(F.unhex(F.array_join(F.transform(turns, lambda t: t["hash"]), "")).alias("path"))
    )


def _common_turns(a: bytes, b: bytes) -> int:
    """Number of turns that two paths have in common from the start."""
    n = min(len(a), len(b)) // TURN_BYTES
    x, y = (np.frombuffer(p, np.uint8, n * TURN_BYTES).reshape(n, TURN_BYTES) for p in (a, b))
    differ = (x != y).any(1)
    return int(differ.argmax()) if differ.any() else n


def _part_of_trie(
    paths: list[bytes], ends: np.ndarray, first_ids: np.ndarray, before: int, after: int
) -> dict[str, np.ndarray]:
    """The nodes on some neighbouring ``paths``, in preorder.

    ``ends`` counts the conversations that are exactly a path, ``first_ids`` holds the smallest of
    their ids. The first path has ``before`` turns in common with the path before it and the last
    one ``after`` turns with the path after it. Nodes on these have partial sums.
    """
    lengths = np.array([len(p) // TURN_BYTES for p in paths])
    common = np.array([-1, *(_common_turns(a, b) for a, b in zip(paths, paths[1:]))])
    opened = lengths - common  # nodes that a path adds, the root on the first one
    closed = np.append(lengths[:-1] - common[1:], lengths[-1] + 1)
    which = np.repeat(np.arange(len(paths)), opened)
    depth = np.arange(opened.sum()) - np.repeat(np.cumsum(opened) - opened, opened) + common[which] + 1

    runs = np.ravel([opened, closed], "F")
    bits = np.repeat(np.tile([1, -1], len(paths)), runs)
    excess = np.cumsum(bits)
    opens = np.flatnonzero(bits == 1)
    closes = RangeMinimum(excess).next_at_most(opens, excess[opens] - 1)
    last = np.cumsum(bits == 1)[closes]  # nodes opened before each node closes: its subtree's end
    start = np.arange(len(opens))

    def total(values: np.ndarray) -> np.ndarray:
        """Sum of ``values`` over each node's subtree."""
        rank = np.append(0, np.cumsum(values))
        return rank[last] - rank[start]

    at_end = np.flatnonzero(depth == lengths[which])  # one per path, in order
    own_ends = np.zeros(len(opens), np.int64)
    own_ends[at_end] = ends
    own_first = np.full(len(opens), _NO_ID)
    own_first[at_end] = first_ids
    leaf = bits[opens + 1] == -1
    leaf[-1] &= after < lengths[-1]  # the next path may go on from here
    known = (which == 0) & (depth <= before)  # opened by an earlier path

    flat = np.frombuffer(b"".join(paths), np.uint8).reshape(-1, TURN_BYTES)
    turn = (np.cumsum(lengths) - lengths)[which] + depth - 1
    sizes = np.zeros(len(opens), np.int64)
    real = depth > 0
    sizes[real] = flat[turn[real], 16:].astype(np.int64) @ (1 << np.array([24, 16, 8, 0]))
    n_convs = total(own_ends)
    order = np.lexsort((start, depth))  # a node's parent is the last one before it, a level higher
    rank = depth * len(opens) + start
    above = order[np.maximum(np.searchsorted(rank[order], rank - len(opens), "right") - 1, 0)]
    children = np.bincount(above[real & ~known], minlength=len(opens))
    return {
        "depth": depth,
        "path": which,
        "parent": np.where(real, above, -1),
        "partial": known | (last == len(opens)) & (depth <= after),
        "conv_id": RangeMinimum(own_first).minimum(start, last),
        "n_convs": n_convs,
        "n_children": children,
        "n_leaves": total(leaf),
        "saved_tokens": total(n_convs * sizes - np.where(known, 0, sizes)),
    }


def _streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of some batches, one at a time."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _id_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by path and id, the ids of each path joined in pieces."""
    schema = pa.schema({"path": pa.binary(), "first_id": pa.int64(), "n": pa.int64(), "ids": pa.string()})
    done: list[tuple] = []
    path, ids, size = None, [], 0
    for own, conv_id in _streamed(batches):
        if ids and (own != path or len(ids) == IDS_A_PIECE):
            done.append((path, ids[0], len(ids), ",".join(map(str, ids))))
            size += len(path)
            ids = []
            if len(done) == IDS_A_PIECE or size > 1 << 24:
                yield _batch(done, schema)
                done, size = [], 0
        path = own
        ids.append(conv_id)
    if ids:
        done.append((path, ids[0], len(ids), ",".join(map(str, ids))))
    yield _batch(done, schema)


def _distinct_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From pieces sorted by path and first id, one row per path with the digest of all its ids."""
    schema = pa.schema({"path": pa.binary(), "first_id": pa.int64(), "n": pa.int64(), "ends_sha256": pa.string()})
    done: list[tuple] = []
    path, first_id, n, size, digest = None, None, 0, 0, hashlib.sha256()
    for own, first, count, ids in _streamed(batches):
        if n and own != path:
            done.append((path, first_id, n, digest.hexdigest()))
            size += len(path)
            n = 0
            if len(done) == IDS_A_PIECE or size > 1 << 24:
                yield _batch(done, schema)
                done, size = [], 0
        if n:
            digest.update(b",")
        else:
            path, first_id, digest = own, first, hashlib.sha256()
        digest.update(ids.encode())
        n += count
    if n:
        done.append((path, first_id, n, digest.hexdigest()))
    yield _batch(done, schema)


def _prefix_keys(path: bytes, turns: int) -> list[bytes]:
    """A key of each of a path's first nodes, from the root to depth ``turns``."""
    state = hashlib.blake2b(digest_size=16)
    keys = [state.digest()]
    for at in range(0, turns * TURN_BYTES, TURN_BYTES):
        state.update(path[at : at + TURN_BYTES])
        keys.append(state.digest())
    return keys


_NODES = pa.schema(
    {
        "key": pa.binary(),
        "parent_key": pa.binary(),
        "parent_conv_id": pa.int64(),
        "ends_sha256": pa.string(),
        **{c: pa.int64() for c in ("depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")},
    }
)


def _nodes(rows: list[tuple], before: int, after: int) -> pa.RecordBatch:
    """The nodes on neighbouring paths; those shared with other parts have a ``key``."""
    _, paths, first_ids, ends, digests = zip(*rows)
    found = _part_of_trie(list(paths), np.array(ends), np.array(first_ids), before, after)
    depth, which, parent = found["depth"], found["path"], found["parent"]
    keys: list[bytes | None] = [None] * len(depth)
    left, right = _prefix_keys(paths[0], max(before, 0)), _prefix_keys(paths[-1], max(after, 0))
    for i in np.flatnonzero(found["partial"]):
        keys[i] = left[depth[i]] if which[i] == 0 and depth[i] <= before else right[depth[i]]
    whole = np.array([k is None for k in keys])
    parent_ids = pa.array(found["conv_id"][parent], mask=(parent < 0) | ~whole[parent])
    at_end = depth == np.array([len(p) // TURN_BYTES for p in paths])[which]
    ends_sha256 = [digests[i] if end else None for i, end in zip(which, at_end)]
    columns = {
        "key": pa.array(keys, pa.binary()),
        "parent_key": pa.array([keys[p] if p >= 0 else None for p in parent], pa.binary()),
        "parent_conv_id": parent_ids,
        "ends_sha256": pa.array(ends_sha256, pa.string()),
    }
    columns |= {c: pa.array(found[c].astype(np.int64)) for c in _NODES.names if c not in columns}
    return pa.RecordBatch.from_arrays([columns[c] for c in _NODES.names], schema=_NODES)


def _shard_edges(paths: DataFrame) -> dict[int, int]:
    """For every shard but the last, the turns that its last path shares with the next shard's first.

    Two paths per shard pass by, one shard at a time; one number of each is kept.
    """
    bounds = paths.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    edges: dict[int, int] = {}
    shard, last = None, b""
    for row in bounds.orderBy("shard").toLocalIterator():
        if shard is not None:
            edges[shard] = _common_turns(last, bytes(row["first"]))
        shard, last = row["shard"], bytes(row["last"])
    return edges


def build_trie(conversations: DataFrame, scratch: Scratch, turns_at_once: int = TURNS_AT_ONCE) -> DataFrame:
    """One row per node of the prefix trie of ``conversations(conv_id, turn, role, text)``.

    A node stands for the first ``depth`` turns that ``n_convs`` conversations have in common; the
    root has none. ``conv_id`` is the smallest of their ids, ``parent_conv_id`` that of the node
    above. ``n_children`` and ``n_leaves`` count nodes right below and childless ones in the
    subtree. ``saved_tokens`` is what storing each node's last turn once saves in the subtree, in
    bytes of text. ``ends_sha256`` is a digest of the ids, ascending and joined by commas, of the
    conversations that end at the node.

    See :func:`conversation_paths` for nulls and for conversations without turns. Rows without a
    ``conv_id`` are left out; no rows give no nodes. Other columns do not matter.
    """
    dealt = conversation_paths(conversations).select("path", F.col("conv_id").cast("long"))
    dealt = dealt.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    pieces = dealt.mapInArrow(_id_pieces, "path binary, first_id long, n long, ids string")
    pieces = scratch.save(pieces).repartitionByRange("path").sortWithinPartitions("path", "first_id")
    distinct = pieces.mapInArrow(_distinct_paths, "path binary, first_id long, n long, ends_sha256 string")
    paths = scratch.save(distinct.withColumn("shard", F.spark_partition_id()))
    edges = _shard_edges(paths)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part: list[tuple] = []
        turns, before = 0, -1
        for row in _streamed(batches):
            if not part and before < 0:
                before = edges.get(max((s for s in edges if s < row[0]), default=-1), -1)
            elif turns >= turns_at_once:
                after = _common_turns(part[-1][1], row[1])
                yield _nodes(part, before, after)
                part, turns, before = [], 0, after
            part.append(row)
            turns += len(row[1]) // TURN_BYTES + 1
        if part:
            yield _nodes(part, before, edges.get(part[-1][0], -1))

    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    kinds = {"key": "binary", "parent_key": "binary", "ends_sha256": "string"}
    schema = ", ".join(f"{c} {kinds.get(c, 'long')}" for c in _NODES.names)
    sharded = paths.select("shard", "path", "first_id", "n", "ends_sha256")
    sharded = sharded.repartitionByRange(len(edges) + 1, "shard").sortWithinPartitions("shard", "path")
    nodes = scratch.save(sharded.mapInArrow(encode, schema))
    spines = scratch.save(
        nodes.where("key is not null")
        .groupBy("key")
        .agg(
            F.max("parent_key").alias("parent_key"),
            F.max("ends_sha256").alias("ends_sha256"),
            F.max("depth").alias("depth"),
            F.min("conv_id").alias("conv_id"),
            *[F.sum(c).alias(c) for c in sums],
        )
    )
    known = spines.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("merged_id"))
    merged = spines.withColumn("parent_conv_id", F.lit(None).cast("long"))
    every = nodes.where("key is null").unionByName(merged).join(known, "parent_key", "left")
    return every.select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "merged_id").alias("parent_conv_id"),
        *sums,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
