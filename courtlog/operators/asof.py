"""As-of lookups: the newest of some times before each row, per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def newest_before(
    rows: DataFrame, times: DataFrame, by: Sequence[str], at: str, name: str, inclusive: bool = False
) -> DataFrame:
    """Add ``name``: the greatest ``at`` of ``times`` in the row's ``by`` group before the row's ``at``.

    With ``inclusive`` an equal time counts too. Columns ``by`` and ``at`` must not be null. Each
    day of a group is a window of its own and takes over the newest time of the days before, so
    no task orders more than a day of one group.
    """
    day = F.floor(F.unix_micros(at) / 86_400_000_000)
    marks = times.select(*by, at).distinct().withColumns({"_day": day, name: F.col(at)})
    both = rows.withColumns({"_day": day, "_row": F.lit(True)}).unionByName(marks, allowMissingColumns=True)
    ties = F.col("_row").isNotNull() if inclusive else F.col("_row").isNull()
    past = Window.partitionBy(*by, "_day").orderBy(at, ties).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    looked = both.withColumn(name, F.max(name).over(past)).filter("_row")

    # The last time of each day, handed on to all later days that have rows.
    days = both.groupBy(*by, "_day").agg(F.max(name).alias("_last"))
    earlier = Window.partitionBy(*by).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(*by, "_day", F.max("_last").over(earlier).alias("_before"))
    joined = looked.join(before, [*by, "_day"], "left")
    return joined.withColumn(name, F.coalesce(name, "_before")).select(*rows.columns, name)
