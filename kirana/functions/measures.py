"""Column expressions shared by the sales reports.

Money stays decimal until the final projection.  Means are computed as
``double(sum) / count`` and percentages are rounded half up on the exact
decimal quotient, so that a share such as 12.345 % becomes 12.35 and not
the 12.34 a binary double would give.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Integer counts are widened to this decimal before exact division.
_COUNT_DECIMAL = T.DecimalType(20, 0)


def as_decimal(col: Column | str, integral: bool = False) -> Column:
    """A column as an exact decimal; integral counts become decimal(20,0)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(_COUNT_DECIMAL) if integral else c


def mean(total: Column | str, count: Column | str) -> Column:
    """``total / count`` as a double; NULL when the count is 0."""
    t = F.col(total) if isinstance(total, str) else total
    n = F.col(count) if isinstance(count, str) else count
    return t.cast("double") / F.nullif(n, F.lit(0)).cast("double")


def ratio_round(num: Column, den: Column, places: int = 2, scale: float = 1.0, integral: bool = False) -> Column:
    """round(scale x num / den, places), halves away from zero, as a double.

    The quotient is taken in decimal arithmetic, so the rounding is exact for
    decimal money and integer counts.  NULL when ``den`` is NULL or 0.
    """
    n = as_decimal(num, integral)
    d = as_decimal(den, integral)
    if scale != 1.0:
        n = n * F.lit(int(scale))
    return F.round(n / F.nullif(d, F.lit(0)), places).cast("double")


def percent(part: Column | str, whole: Column | str, integral: bool = False) -> Column:
    """100 x part / whole rounded half up to 2 places, as a double."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return ratio_round(p, w, 2, scale=100, integral=integral)


def change_percent(value: Column | str, prev: Column | str, integral: bool = False) -> Column:
    """100 x (value - prev) / prev, 2 places with halves away from zero."""
    v = F.col(value) if isinstance(value, str) else value
    p = F.col(prev) if isinstance(prev, str) else prev
    diff = as_decimal(v, integral) - as_decimal(p, integral)
    return ratio_round(diff, as_decimal(p, integral), 2, scale=100)


def month_start(col: Column | str) -> Column:
    """The first day of the date's calendar month, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def weekday_number(col: Column | str) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.dayofweek(c) - 1).cast("int")


def weekday_name(col: Column | str) -> Column:
    """English weekday name right-padded with spaces to 9 characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rpad(F.date_format(c, "EEEE"), 9, " ")
