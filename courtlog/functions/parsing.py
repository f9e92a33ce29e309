"""Typing of landed values: game dates, 32-bit counts and shooting percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landed game dates look like "APR 04, 2024" or "Apr 4, 2024": a three-letter month in
# any case, a day of one or two digits, a comma and a four-digit year.
GAME_DATE_PATTERN = r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$"
GAME_DATE_FORMAT = "MMM d, yyyy"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_game_date(c: str | Column) -> Column:
    """Text date to DATE; anything not of the landed shape, or not a real day, is null."""
    c = _col(c)
    return F.when(c.rlike(GAME_DATE_PATTERN), F.try_to_date(c, GAME_DATE_FORMAT)).cast("date")


def to_int32(c: str | Column, strict: bool = False, name: str = "value") -> Column:
    """Whole number to INT. Outside the 32-bit range: null, or an error in strict mode."""
    c = _col(c)
    in_range = c.between(INT32_MIN, INT32_MAX)
    if strict:
        bad = F.raise_error(F.concat(F.lit(f"{name} outside the 32-bit range: "), c.cast("string")))
        return F.when(c.isNull(), F.lit(None).cast("int")).when(in_range, c.cast("int")).otherwise(
            bad.cast("int")
        )
    return F.when(in_range, c.cast("int"))


def clean_float(c: str | Column) -> Column:
    """Percentage to FLOAT with NaN turned into null (NaN means no attempts)."""
    c = _col(c)
    return F.when(~F.isnan(c), c.cast("float"))
