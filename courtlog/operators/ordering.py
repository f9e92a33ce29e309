"""Exact row positions inside very large ordered groups, and top-k per group.

A plain ``row_number().over(Window.partitionBy(g).orderBy(o))`` sorts each group in
one task, so one team holding a third of all rows would hold a third of the job in
one task. ``ordered_position`` instead cuts each group's order into *chunks* (for game
logs: one calendar day of one team), numbers rows inside each chunk, and adds the row
count of all earlier chunks. Only the per-chunk counts (one row per team-day) are
ordered per group; no task ever holds more than one chunk of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Chunk key of rows that must come before every dated row (null dates, newest first).
FIRST_CHUNK = -(2**31)


def newest_first_chunk(date_col: str) -> Column:
    """Chunk key ordering days newest first, null dates before all others."""
    d = F.col(date_col)
    return F.when(d.isNull(), F.lit(FIRST_CHUNK)).otherwise(-F.unix_date(d))


def oldest_first_chunk(date_col: str) -> Column:
    """Chunk key ordering days oldest first (null dates must be filtered out first)."""
    return F.unix_date(F.col(date_col))


def ordered_position(
    df: DataFrame,
    by: Sequence[str],
    chunk: Column,
    within: Sequence[Column],
    name: str = "pos",
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``by`` group.

    The group order is ``chunk`` ascending (an integer that is never null), then
    ``within`` (sort expressions that make the order total inside a chunk). The result
    equals ``row_number()`` over that order.
    """
    by = list(by)
    d = df.withColumn("_chunk", chunk)
    # Offsets come from a grouped count over the same input, so Spark reuses the input's
    # exchange instead of recomputing it; the counts (one row per chunk) are small.
    counts = d.groupBy(*by, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    in_chunk = Window.partitionBy(*by, "_chunk").orderBy(*within)
    ranked = d.withColumn("_rn", F.row_number().over(in_chunk))
    return (
        ranked.join(offsets, [*by, "_chunk"], "inner")
        .withColumn(name, (F.col("_off") + F.col("_rn")).cast("long"))
        .drop("_chunk", "_rn", "_off")
    )


def shared_rank(df: DataFrame, by: Sequence[str], value: str, name: str = "rank") -> DataFrame:
    """Add ``name``: 1 plus the number of rows in the ``by`` group with a greater ``value``.

    Equal to ``rank()`` by ``value`` descending with nulls last, but only the counts of each
    distinct value are ordered, never a group's rows. Null group keys form groups too.
    """
    keys = [*by, value]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    greater = Window.partitionBy(*by).orderBy(F.col(value).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        *[F.col(k).alias(f"_key_{k}") for k in keys], (1 + F.coalesce(F.sum("_n").over(greater), F.lit(0))).alias(name)
    )
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    return df.join(ranks, same).drop(*[f"_key_{k}" for k in keys])


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, name: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k inside each ``by`` group by ``order`` (a total order).

    ``row_number() <= k`` lets Spark insert a per-partition group limit before the
    shuffle, so at most k rows per group and input partition are exchanged.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)
