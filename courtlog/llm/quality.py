"""Line-first quality rules for documents.

Every line is judged by itself first: lines that are menus, boilerplate, symbol noise or
shouting are removed. A document that loses too much of its text this way is rejected as
a whole, as is one that is too short or repeats itself. Lines without such faults are
left as they are, so clean documents keep their exact text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlog.llm.batches import per_slice

#: Characters that count as symbols.
SYMBOLS = b"#*$%&|<>"
_DROP_SYMBOLS = bytes(SYMBOLS)
_SPACE = b" \t\n\r\x0b\x0c"

#: Phrases of page furniture. A line of few words with one of them is boilerplate.
BOILERPLATE = re.compile(
    rb"all rights reserved|cookie policy|privacy policy|terms of (?:use|service)"
    rb"|(?:enable|requires) javascript|lorem ipsum|powered by",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are between 0 and 1."""

    max_symbol_share: float = 0.1  # symbols per character outside white space
    min_menu_items: int = 4  # separators that make a line a menu
    menu_words_per_item: float = 4.0
    max_shout_share: float = 0.5  # words that end in two or more exclamation marks
    max_boilerplate_words: int = 12
    max_lost_share: float = 0.3  # characters a document may lose before it is rejected
    min_words: int = 10
    window: int = 5  # words in a repeated window
    max_repeat_percent: int = 20


def line_fault(line: bytes, rules: LineRules) -> str | None:
    """The rule that a line breaks: ``navigation``, ``punctuation``, ``boilerplate`` or none."""
    separators = line.count(b"|") + line.count("›".encode()) + line.count("»".encode())
    shouts = line.count(b"!!")
    symbols = len(line) - len(line.translate(None, _DROP_SYMBOLS))
    if not (separators or shouts or symbols):
        few = len(line.split(None, rules.max_boilerplate_words)) <= rules.max_boilerplate_words
        return "boilerplate" if few and BOILERPLATE.search(line) else None
    words = line.split()
    letters = sum(map(len, words))
    if separators >= rules.min_menu_items and len(words) - separators <= rules.menu_words_per_item * (separators + 1):
        return "navigation"
    if symbols > rules.max_symbol_share * letters or shouts > rules.max_shout_share * len(words):
        return "punctuation"
    if len(words) <= rules.max_boilerplate_words and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def repeated_words(words: list[bytes], window: int) -> int:
    """Words inside a run of ``window`` words that occurs twice or more, first one included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    runs, top = codes[:n], len(ids)
    for k in range(1, window):
        if top * len(ids) >= 1 << 63:  # renumber, so that equal codes still mean equal words
            runs, top = np.unique(runs, return_inverse=True)[1], n
        runs, top = runs * len(ids) + codes[k : k + n], top * len(ids)
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    steps = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(twice)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + window, -1)
    return int((np.cumsum(steps) > 0).sum())


def judge(text: str | None, rules: LineRules) -> tuple:
    """Counts, verdicts and cleaned text of one document, in the order of :data:`JUDGED`."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    chars = len(raw.decode("utf-8").translate(_NO_SPACE)) if words else 0
    symbols = len(raw) - len(raw.translate(None, _DROP_SYMBOLS))
    lines = raw.split(b"\n")
    seen: set[bytes] = set()
    copies = 0
    kept, lost = [], 0
    for line in lines:
        filled = line.strip(_SPACE)
        if filled:
            if line in seen:
                copies += 1
            seen.add(line)
        if filled and line_fault(filled, rules):
            lost += len(filled)
        else:
            kept.append(line)
    repeats = repeated_words(words, rules.window)
    failed = len(words) < rules.min_words or 100 * repeats > rules.max_repeat_percent * len(words)
    total = lost + sum(len(x.strip(_SPACE)) for x in kept) if lost else 0
    keep = not failed and lost <= rules.max_lost_share * total
    clean = b"\n".join(kept).decode("utf-8") if lost else text
    return len(words), chars, symbols, copies, repeats, failed, keep, len(lines) - len(kept), clean


_NO_SPACE = dict.fromkeys(_SPACE)

#: Columns that the rules give for a document.
JUDGED = pa.schema(
    [
        ("n_words", pa.int64()),
        ("word_chars", pa.int64()),
        ("n_symbols", pa.int64()),
        ("n_dup_lines", pa.int64()),
        ("n_repeat_words", pa.int64()),
        ("base_failed", pa.bool_()),
        ("kept", pa.bool_()),
        ("n_removed_lines", pa.int64()),
        ("clean_text", pa.string()),
    ]
)


def judge_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Judge every document of ``docs(doc_id, text)``.

    Returns ``doc_id``, the counts, ``base_failed``, ``kept``, ``n_removed_lines`` and
    ``clean_text``, one row per input row. Null and empty texts have no words and fail.
    Other columns of ``docs`` are ignored. Runs without a shuffle.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [judge(t, rules) for t in batch.column("text").to_pylist()]
        columns = [pa.array(list(c), f.type) for c, f in zip(zip(*rows), JUDGED)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *JUDGED.names])

    return docs.select("doc_id", "text").mapInArrow(
        per_slice(run),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, word_chars long, n_symbols long,"
        " n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean,"
        " n_removed_lines long, clean_text string",
    )


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """``docs`` without rejected documents and without the lines that broke a rule.

    All columns stay as they are but for ``text`` and, where there is one, its length
    ``n_chars``.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [judge(t, rules) for t in batch.column("text").to_pylist()]
        keep = pa.array([r[6] for r in rows], pa.bool_())
        at = batch.schema.get_field_index("text")
        return batch.set_column(at, "text", pa.array([r[8] for r in rows], batch.schema.field(at).type)).filter(keep)

    return with_lengths(docs.mapInArrow(per_slice(run), docs.schema))


def with_lengths(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is such a column, set to the length of ``text``."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
