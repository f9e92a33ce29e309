"""Rolling means over the last n games of long ordered series.

Windows run per *block* of consecutive positions instead of per whole group: a row at
1-based position p lies in block (p-1) div B and is also copied, as halo, into the
later blocks whose rows still reach back to it. Each window task then orders at most
B + n - 1 rows, however long a team's series is, and the result is the same as one
window over the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlog.config import WINDOW_BLOCK_ROWS
from courtlog.operators.ordering import ordered_position


def rolling_means(
    df: DataFrame,
    by: Sequence[str],
    chunk: Column,
    within: Sequence[Column],
    windows: dict[str, tuple[str, int] | tuple[str, int, int]],
    block_rows: int = WINDOW_BLOCK_ROWS,
    pos: str = "pos",
) -> DataFrame:
    """Add one column per ``windows`` entry ``out: (source, n)``.

    ``out`` is the mean of ``source`` over the row and the n-1 rows before it in the
    group order (``chunk``, then ``within``; see ``ordered_position``). It is null when
    fewer than n-1 rows precede the row or any of the n values is null. The position
    column ``pos`` is kept. An entry ``out: (source, n, k)`` leaves out the row itself and the
    k-1 before it, so with k = 1 it holds what was known before the row.
    """
    if block_rows < 1:
        raise ValueError("block_rows must be at least 1")
    by = list(by)
    spans = {out: (src, n, *(skip or [0])) for out, (src, n, *skip) in windows.items()}
    longest = max(n + skip for _, n, skip in spans.values())
    d = ordered_position(df, by, chunk, within, pos)
    p = F.col(pos)
    own = F.floor((p - 1) / block_rows)
    last = F.floor((p + longest - 2) / block_rows)
    d = d.withColumn("_own", own).withColumn("_blk", F.explode(F.sequence(own, last)))
    frame = Window.partitionBy(*by, "_blk").orderBy(pos)
    cols = {}
    for out, (src, n, skip) in spans.items():
        w = frame.rowsBetween(-(n - 1 + skip), -skip)
        x = F.col(src).cast("double")
        cols[out] = F.when(F.count(x).over(w) == n, F.avg(x).over(w))
    return d.withColumns(cols).filter(F.col("_blk") == F.col("_own")).drop("_blk", "_own")
