"""Groups of spelling variants: words one edit apart, tied to the form that is far commoner.

Words are compared through pivotal grams. A word's bigrams are ordered from rare to common, and
the three rarest are its prefix. Dynamic programming picks two of them that do not overlap, with
the fewest words behind them: the pivots. One edit leaves one pivot whole, so of two words one
edit apart, one has a pivot among the other's prefix grams. The edit lies on one side of that
gram, so the text on the other side is the same too, up to the word's end, and on the side of the
edit the half away from it. Both are part of what the words are matched by, in place of a limit on
positions alone; words that merely share a gram never meet. Matches are verified letter by letter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlog.llm.batches import per_slice
from courtlog.llm.scratch import Scratch

#: Letters that make up words, as the inside of a regular expression's class.
LETTERS = "A-Za-zÀ-ÿ"

#: Buckets that bigrams are hashed to; a shared bucket makes both grams look less rare.
GRAM_BUCKETS = 1 << 16

#: One edit is allowed, which spoils at most two neighbouring bigrams, but no two apart.
PIVOTS, PREFIX = 2, 3

#: Words matched at once in a task.
WORDS_AT_ONCE = 10_000


def _folded(word: Column) -> Column:
    """``word`` with A-Z lower-cased and nothing else."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        F.translate(word, upper, upper.lower())
    )


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: one row per word in the texts, in lower case; null texts have none."""
    found = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"([{LETTERS}]+)"), 1)).alias("word"))
    return found.select("doc_id", _folded(F.col("word")).alias("word"))


def vocabulary(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n``: words of ``min_length`` letters or more that occur ``min_count`` times or more."""
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= min_count)


def _letters(words: list[str]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length: places of the words of this length, and their code points, one row each."""
    lengths = np.array([len(w) for w in words])
    return {
        int(n): (at := np.flatnonzero(lengths == n), np.frombuffer("".join(words[i] for i in at).encode("utf-32-le"), np.uint32).reshape(-1, n))
        for n in np.unique(lengths)
    }


def _grams(letters: np.ndarray) -> np.ndarray:
    """Bucket of each bigram of each word."""
    codes = letters.astype(np.uint64)
    return ((codes[:, :-1] * np.uint64(0x9E3779B1) ^ codes[:, 1:] * np.uint64(0x85EBCA77)) >> np.uint64(7)) % np.uint64(GRAM_BUCKETS)


def gram_counts(words: DataFrame) -> np.ndarray:
    """Number of bigrams of all ``words(word)`` by bucket: :data:`GRAM_BUCKETS` numbers."""

    def count(batches):
        seen = np.zeros(GRAM_BUCKETS, np.int64)
        for batch in batches:
            for _, letters in _letters(batch.column(0).to_pylist()).values():
                seen += np.bincount(_grams(letters).ravel().astype(np.int64), minlength=GRAM_BUCKETS)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["gram", "n"])

    counts = np.zeros(GRAM_BUCKETS, np.int64)
    for gram, n in words.select("word").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n")).toLocalIterator():
        counts[gram] = n
    return counts


def pivots(costs: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Which bigrams are the pivots: :data:`PIVOTS` allowed ones that do not overlap, of least cost.

    Works on many words of one length at once, one row each. ``best[k]`` is the least cost of ``k``
    pivots among the bigrams so far; the choice is then traced back from the end.
    """
    rows, n = costs.shape
    far = np.float64(np.inf)
    priced = np.where(allowed, costs.astype(np.float64), far)
    best = np.full((PIVOTS + 1, n + 2, rows), far)
    best[0] = 0.0
    for i in range(n):
        for k in range(1, PIVOTS + 1):
            best[k, i + 2] = np.minimum(best[k, i + 1], best[k - 1, i] + priced[:, i])
    chosen = np.zeros(costs.shape, bool)
    left, free = np.full(rows, PIVOTS), np.full(rows, n)
    every = np.arange(rows)
    for i in range(n - 1, -1, -1):
        take = (left > 0) & (i < free) & (best[left, i + 2, every] < best[left, i + 1, every])
        chosen[take, i] = True
        left[take] -= 1
        free[take] = i - 1
    return chosen


def _match_keys(letters: np.ndarray, rows: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``row, key, longer`` for the bigrams at ``at`` in the words ``rows``.

    A key holds a gram with all text on one side of it and half the text on the other, where the
    edit is. Halves are taken as of the shorter of the two words to be matched: the word itself, or
    one with a letter less (``longer``). Words match by a key that at most one is longer for.
    """
    n = letters.shape[1]
    base = np.uint64(0x9E3779B97F4A7C15)
    powers = np.cumprod(np.append(np.uint64(1), np.full(n, base)), dtype=np.uint64)
    ahead = np.zeros((len(letters), n + 1), np.uint64)
    for i in range(n):
        ahead[:, i + 1] = ahead[:, i] * base + letters[:, i] + np.uint64(1)

    def part(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return ahead[rows, end] - ahead[rows, start] * powers[end - start]

    zero, whole = np.zeros_like(at), np.full_like(at, n)
    keys, fits = [], []
    for longer in (0, 1):
        for side, (size, known) in enumerate([(n - at - 2, part(zero, at + 2)), (at, part(at, whole))]):
            short = size - longer  # letters on the side of the edit
            half = np.maximum(short, 0) // 2
            first = zero if side else at + 2
            end = at if side else whole
            for far, other in enumerate([part(first, first + half), part(end - np.maximum(short - half, 0), end)]):
                mixed = (known * base ^ other) * base + (short * 8 + side * 2 + far).astype(np.uint64)
                keys.append(mixed ^ mixed >> np.uint64(32))
                fits.append(short >= 0)
    fits = np.concatenate(fits)
    longer = np.repeat([False, True], len(rows) * 4)
    return np.tile(rows, 8)[fits], np.concatenate(keys)[fits].astype(np.int64), longer[fits]


def match_rows(words: DataFrame, counts: np.ndarray, by_pivots: bool) -> DataFrame:
    """``key, longer, word``: what each of ``words(word)`` is matched by, from its pivots or its prefix."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = batch.column(0)
        found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, bool))]
        for places, letters in _letters(words.to_pylist()).values():
            grams = _grams(letters).astype(np.int64)
            costs = counts[grams]
            order = costs * GRAM_BUCKETS + grams  # the same for a gram in every word
            chosen = order <= np.partition(order, PREFIX - 1, axis=1)[:, PREFIX - 1 : PREFIX]
            row, key, longer = _match_keys(letters, *np.nonzero(pivots(costs, chosen) if by_pivots else chosen))
            found.append((places[row], key, longer))
        row, key, longer = (np.concatenate(c) for c in zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(key), pa.array(longer), words.take(pa.array(row))], ["key", "longer", "word"])

    return words.select("word").mapInArrow(per_slice(run, WORDS_AT_ONCE), "key long, longer boolean, word string")


def matched_words(words: DataFrame) -> DataFrame:
    """``word, near``: every two of the distinct ``words(word)`` that are one edit apart, one way or both.

    A pair may come more than once. A word is matched by dozens of rows, which Spark does not count
    when it estimates sizes; they are always shuffled, as broadcast they would fill the driver.
    """
    counts = gram_counts(words)
    ours = match_rows(words, counts, by_pivots=True)
    theirs = match_rows(words, counts, by_pivots=False).toDF("key", "near_longer", "near")
    close = (F.levenshtein("word", "near", 1) == 1) & ~(F.col("longer") & F.col("near_longer"))
    return ours.join(theirs.hint("merge"), "key").where(close).select("word", "near")


def near_words(words: DataFrame, scratch: Scratch) -> DataFrame:
    """``word, near``: every two of the distinct ``words(word)`` that are one edit apart, both ways.

    An edit inserts, deletes or replaces one code point. Words need four letters or more.
    """
    found = matched_words(words)
    return scratch.save(found.union(found.select("near", "word")).distinct())


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """``word, root``: the last of the forms that lead on from each word of ``forms(word, form)``.

    Every pass doubles the number of forms followed, which grows with the logarithm of a count.
    """
    found = scratch.save(forms.select("word", F.col("form").alias("root")))
    while True:
        after = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = found.join(after, "root", "left")
        if joined.where("next is not null").isEmpty():
            return found
        found = scratch.save(joined.select("word", F.coalesce("next", "root").alias("root")))


def group_variants(words: DataFrame, scratch: Scratch, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the vocabulary.

    ``words`` has one row per occurrence of a ``word`` (see :func:`words_of`); the vocabulary is as
    in :func:`vocabulary`. ``n_near`` counts the words one edit away. ``form`` is the commonest of
    them if it occurs ``ratio`` times as often or more, else null; of equally common ones the first
    in code-point order. ``root`` is where following forms ends: the word itself if it has none.
    Null words do not count, no words give no rows, other columns do not matter.
    """
    if min_length < 4:
        raise ValueError("words of fewer than four letters have too few bigrams to compare")
    known = scratch.save(vocabulary(words, min_length, min_count))
    near = near_words(known, scratch).join(known.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    often = -F.col("best.order")
    judged = known.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), often.alias("often"),
        (often >= ratio * F.col("n")).alias("is_form"), F.col("best.near").alias("near"),
    )
    judged = scratch.save(
        judged.select("word", F.expr("if(is_form, near, null)").alias("form"), "n", "n_near", F.expr("if(is_form, often, null)").alias("form_n"))
    )
    roots = _roots(judged.where("form is not null"), scratch)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
