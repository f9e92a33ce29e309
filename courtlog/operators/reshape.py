"""Wide-to-long reshapes for chart tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_long(
    df: DataFrame,
    ids: Sequence[str],
    labelled: Sequence[tuple[str, Column]],
    label_name: str = "metric",
    value_name: str = "value",
    value_type: str = "double",
) -> DataFrame:
    """One row per input row and ``(label, column)`` pair; null values stay as rows."""
    tmp = [f"_v{i}" for i in range(len(labelled))]
    wide = df.select(*ids, *[c.cast(value_type).alias(t) for t, (_, c) in zip(tmp, labelled)])
    long = wide.unpivot(list(ids), tmp, label_name, value_name)
    names = F.col(label_name)
    label = None
    for t, (lab, _) in zip(tmp, labelled):
        label = (F.when(names == t, F.lit(lab)) if label is None else label.when(names == t, F.lit(lab)))
    return long.withColumn(label_name, label)
