"""Newest row per key.

Expressed as a grouped ``max``/``min`` over a struct whose first fields are the
ordering, so Spark runs it as a partial (map-side) plus final hash aggregate: exact
repeats collapse before the shuffle, and a hot key costs one small partial row per
input partition instead of gathering its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_value(c: Column, descending: bool, dtype: str) -> Column:
    """Map an order column to one whose ascending order is the wanted order."""
    if not descending:
        return c
    if dtype == "timestamp" or dtype == "timestamp_ntz":
        return -F.unix_micros(c.cast("timestamp"))
    if dtype == "date":
        return -F.unix_date(c)
    return -c


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, bool]],
) -> DataFrame:
    """One row per ``keys``: the first row in ``order``.

    ``order`` is a list of ``(column, descending)``; string columns may only be
    ascending. Later columns break ties of earlier ones. Rows that tie on every order
    column must be copies of each other (then any of them is the answer).
    """
    types = dict(df.dtypes)
    order_cols = [c for c, _ in order]
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    fields = [
        _order_value(F.col(c), desc, types[c]).alias(f"_o{i}") for i, (c, desc) in enumerate(order)
    ]
    fields += [F.col(c) for c in order_cols] + [F.col(c) for c in rest]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in order_cols + rest]).select(
        *df.columns
    )
