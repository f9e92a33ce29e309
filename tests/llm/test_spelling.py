"""Spelling variants compared with a search over all pairs of made-up words."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from courtlog.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[same + (len(a) == len(b)) :] == long[same + 1 :]


def made_up_words(seed: int = 2) -> Counter:
    """Random words over few letters, with variants, repeated grams and a very long one."""
    pick = random.Random(seed)
    alphabet = "abé"
    words = {"".join(pick.choice(alphabet) for _ in range(pick.randint(5, 8))) for _ in range(900)}
    words |= {"a" * n for n in range(4, 12)} | {"ab" * 300, "ab" * 300 + "a", "ab" * 150 + "z" + "ab" * 150}
    return Counter({word: pick.choice([1, 4, 5, 6, 30, 31, 200, 1000]) for word in sorted(words)})


def test_variants_equal_search_over_all_pairs(spark, scratch):
    counts = made_up_words()
    known = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: [] for w in known}
    for a, b in combinations(known, 2):
        if one_edit_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(others, key=lambda x: (-known[x], x)) for w, others in near.items() if others}
    form = {w: b for w, b in best.items() if known[b] >= 5 * known[w]}

    def root(word):
        return root(form[word]) if word in form else word

    assert len(form) > 50 and any(f in form for f in form.values())
    rows = [(i, w, 1) for w, n in counts.items() for i in range(n)] + [(0, None, 1)]
    words = spark.createDataFrame(rows, "doc_id long, word string, n int").repartition(6)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(words, scratch).collect()}
    assert got == {w: (form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    assert spelling.group_variants(words.limit(0), scratch).count() == 0
    with pytest.raises(ValueError):
        spelling.group_variants(words, scratch, min_length=3)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Don't Été-X5 ÿ ŵ"), (2, None), (3, ""), (None, "A a")], "doc_id long, text string")
    got = [(r.doc_id, r.word) for r in spelling.words_of(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, "don"), (1, "t"), (1, "Été"), (1, "x"), (1, "ÿ"), (None, "a"), (None, "a")], key=str)


def test_pivots_are_the_cheapest_apart():
    costs = np.random.default_rng(4).integers(1, 9, (200, 7))
    allowed = np.argsort(np.argsort(costs, 1, "stable"), 1) < 3
    for row, own, ok in zip(spelling.pivots(costs, allowed), costs, allowed):
        apart = [(i, k) for i, k in combinations(np.flatnonzero(ok), 2) if k - i > 1]
        assert row.sum() == 2 and tuple(np.flatnonzero(row)) in apart
        assert own[row].sum() == min(own[i] + own[k] for i, k in apart)
