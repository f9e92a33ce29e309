"""The conversation trie compared with one built in plain Python from made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from courtlog.llm.conversation_trie import RangeMinimum, build_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, key int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, below, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv_id, turns in conversations.items():
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                below[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[b] for b in below[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[b] for b in below[node])
    return sorted(
        (
            min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(below[node]), leaves[node],
            saved[node], hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, ids in members.items()
    )


@pytest.fixture
def conversations() -> dict[int, list[tuple[str, str]]]:
    """Made-up turns: many common beginnings, copies, empty ones, and a long conversation."""
    pick = random.Random(3)
    turn = lambda: (pick.choice(["user", "assistant"]), pick.choice(["", "a", "ä", "long text"]))
    found = {i: [turn() for _ in range(pick.randint(0, 6))] for i in range(300)}
    found |= {i: found[7] for i in range(300, 400)}
    found |= {i: [("user", "hi")] + found[i - 400] for i in range(400, 600)}
    found[600] = [("user", "on")] * 700
    found[601] = found[600][:650] + [("user", "off")]
    return found


def table(spark, conversations):
    rows = [(c, i, r, t, "x", 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rows += [(c, None, None, None, "x", 1) for c, turns in conversations.items() if not turns]
    return spark.createDataFrame(rows, SCHEMA).repartition(7)


@pytest.mark.parametrize("turns_at_once", [1, 40, 200_000])
def test_trie_equals_plain_version(spark, scratch, conversations, turns_at_once):
    got = build_trie(table(spark, conversations), scratch, turns_at_once).collect()
    assert sorted(tuple(-1 if x is None else x for x in row) for row in got) == plain_trie(conversations)


def test_null_turns_texts_and_ids(spark, scratch):
    rows = [(1, 0, "user", "b", "", 0), (1, None, None, "a", "", 0), (2, 3, "", "a", "", 0), (None, 0, "x", "x", "", 0), (2, 4, "user", None, "", 0)]
    got = build_trie(spark.createDataFrame(rows, SCHEMA), scratch).collect()
    want = plain_trie({1: [("", "a"), ("user", "b")], 2: [("", "a"), ("user", "")]})
    assert sorted(tuple(-1 if x is None else x for x in row) for row in got) == want
    assert build_trie(spark.createDataFrame([], SCHEMA), scratch).count() == 0


def test_range_minimum():
    values = np.random.default_rng(1).integers(0, 50, 77)
    tree = RangeMinimum(values)
    start, end = (x.ravel() for x in np.meshgrid(np.arange(78), np.arange(78)))
    start, end = start[start < end], end[start < end]
    assert tree.minimum(start, end).tolist() == [values[s:e].min() for s, e in zip(start, end)]
    at = np.arange(40)
    bound = np.array([values[i + 1 :].min() for i in at])
    assert tree.next_at_most(at, bound).tolist() == [i + 1 + int(np.argmax(values[i + 1 :] <= b)) for i, b in zip(at, bound)]
