"""Removal of passages that stand in more than one place of a corpus.

Every run of several consecutive sentences is hashed, hashes are joined over the whole
corpus, and sentences covered by a run that is not the first of its kind are removed. A
passage need not fill a line or a document, and may have other text around it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from courtlog.llm.batches import per_slice
from courtlog.llm.scratch import Scratch, free_name


@dataclass(frozen=True)
class SpanRules:
    """What counts as a run of sentences.

    A run has at least ``words`` words and starts at every sentence. Of any ``gap`` words
    in a row at least one ends a sentence: where none has a full stop, the one picked by
    its letters does. Both ends of a run thus depend on few words around them, and every
    passage of ``words + 2 * gap`` words holds a whole run, whatever text it is set in.
    """

    words: int = 25
    gap: int = 10


#: A run's hash: 96 of 128 bits, so that even a million million runs do not collide.
HASH = np.dtype([("h1", "<i8"), ("h2", "<i4"), ("rest", "<i4")])

_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\r\x0b\x0c")] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".!?")] = True


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from each on; fewer at the end."""
    values, reach = np.append(values, np.full(width - 1, np.iinfo(values.dtype).max)), 1
    while reach < width:
        step = min(reach, width - reach)
        values, reach = np.minimum(values[:-step], values[step:]), reach + step
    return values


def sentences(raw: bytes, rules: SpanRules) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte and length of each word, first word of each sentence, and last sentence of the run from there.

    The last sentence is too large a number where the text ends before the run does.
    """
    data = np.frombuffer(raw.lower(), np.uint8)
    space = np.concatenate(([True], _SPACE[data], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, starts, starts, starts
    newlines = np.concatenate(([0], np.cumsum(data == 10)))
    stop = _STOP[data[ends - 1]]
    stop[:-1] |= newlines[starts[1:]] > newlines[ends[:-1]]
    stop[-1] = True
    letters = np.add.reduceat(np.where(_SPACE[data], 0, data).astype(np.int64), starts)
    pair = letters * 31 + np.append(letters[1:], 0)  # single words repeat too often to pick by
    rank = np.where(stop, 0, (pair * 2654435761 >> 7) % (1 << 30) + 1)
    end = smallest(rank << 32 | np.arange(len(rank)), rules.gap) & 0xFFFFFFFF
    stop[end] = True
    first = np.concatenate(([0], np.flatnonzero(stop)[:-1] + 1))
    least = first + rules.words - 1
    inside = least < len(starts)
    last = np.full(len(first), len(first))
    last[inside] = (np.cumsum(stop) - 1)[end[least[inside]]]
    return starts, ends - starts, first, last


def runs(raw: bytes, rules: SpanRules) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First sentence and hash of every run, and whether the text holds the run before."""
    starts, lengths, first, last = sentences(raw, rules)
    head = np.flatnonzero(last < len(first))
    joined = b" ".join(raw.lower().split())
    word = np.concatenate(([0], np.cumsum(lengths + 1)))  # where each word starts once joined
    ends = word[np.append(first, len(starts))[last[head] + 1]] - 1
    digest = xxhash.xxh3_128_digest
    hashes = np.frombuffer(
        b"".join(digest(joined[a:b]) for a, b in zip(word[first[head]].tolist(), ends.tolist())), HASH
    )
    again = np.ones(len(head), bool)
    again[np.unique(hashes["h1"], return_index=True)[1]] = False
    return head, hashes, again


def sentence_runs(docs: DataFrame, rules: SpanRules = SpanRules()) -> DataFrame:
    """``doc_id, head, again, h1, h2``: every run of sentences of documents that have an id."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [runs((t or "").encode("utf-8", "replace"), rules) for t in batch.column("text").to_pylist()]
        rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        head, hashes, again = (np.concatenate(x) for x in zip(*found))
        columns = [pa.array(head, pa.int32()), pa.array(again), pa.array(hashes["h1"]), pa.array(hashes["h2"])]
        ids = batch.column("doc_id").take(pa.array(rows))
        return pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "head", "again", "h1", "h2"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    numbered = docs.where("doc_id is not null").select("doc_id", "text")
    return numbered.mapInArrow(per_slice(run), f"doc_id {kind}, head int, again boolean, h1 long, h2 int")


def repeated_runs(docs: DataFrame, scratch: Scratch, rules: SpanRules = SpanRules()) -> DataFrame:
    """``doc_id, repeats``: per document the first sentences of runs that stand earlier too.

    The first run of its kind is that in the smallest ``doc_id``, and there the one nearest
    the start. Documents without such runs have no row. Runs found twice or more are stored
    before the others are joined to them, so that Spark splits the tasks of a very common one.
    """
    found = sentence_runs(docs, rules)  # cheaper to compute twice than to store
    first = found.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    later = found.join(scratch.save(first.where("n > 1")), ["h1", "h2"]).where("again or doc_id <> first_id")
    return later.groupBy("doc_id").agg(F.collect_list("head").alias("repeats"))


def cut(text: str, repeats: list[int], rules: SpanRules) -> tuple[str, int]:
    """``text`` without the sentences of the runs that start at ``repeats``, and how many went."""
    raw = text.encode("utf-8", "replace")
    starts, _, first, last = sentences(raw, rules)
    steps = np.zeros(len(first) + 1, np.int64)
    np.add.at(steps, repeats, 1)
    np.add.at(steps, last[repeats] + 1, -1)
    gone = np.cumsum(steps)[:-1] > 0
    edges = np.append(starts[first], len(raw))
    edges[0] = 0
    kept = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True])))).reshape(-1, 2)
    clean = b"".join(raw[edges[a] : edges[b]] for a, b in kept.tolist()).decode("utf-8")
    return clean.rstrip() if gone[-1] else clean, int(gone.sum())


def remove_repeats(docs: DataFrame, scratch: Scratch, rules: SpanRules = SpanRules()) -> DataFrame:
    """``docs`` with later copies of repeated passages cut out of ``text``.

    Adds ``n_removed_sentences``, in place of a column of that name; all others stay, also a text that has nothing to
    remove. A document that repeats an earlier one as a whole is left with an empty text.
    Rows without an id or a text are kept unchanged. Rows that share a ``doc_id`` must
    hold the same text; they count as one document.
    """
    docs = docs.drop("n_removed_sentences")
    found = repeated_runs(docs, scratch, rules)
    repeats = found["repeats"].alias(free_name(docs, "repeats"))
    joined = docs.join(found, docs["doc_id"] == found["doc_id"], "left").select(*[docs[c] for c in docs.columns], repeats)
    texts, names = docs.columns.index("text"), [*docs.columns, "n_removed_sentences"]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        out, gone = [], []
        for text, repeats in zip(batch.column(texts).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
            text, n = cut(text, repeats, rules) if repeats else (text, 0)
            out.append(text)
            gone.append(n)
        columns = batch.columns[:-1]
        columns[texts] = pa.array(out, batch.schema.field(texts).type)
        return pa.RecordBatch.from_arrays([*columns, pa.array(gone, pa.int64())], names)

    schema = StructType([*docs.schema.fields, StructField("n_removed_sentences", LongType())])
    return joined.mapInArrow(per_slice(run), schema)
