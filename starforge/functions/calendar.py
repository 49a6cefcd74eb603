"""Calendar arithmetic that counts boundaries rather than elapsed time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.text import as_column


def months_between_boundaries(start, end) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end``.

    ``12 * (year difference) + (month difference)``: 31 January to 1 February
    is one month, 1 January to 31 December is eleven. NULL if either is NULL.
    """
    s, e = as_column(start), as_column(end)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("int")


def years_between(start, end) -> Column:
    """Year boundaries crossed: ``year(end) - year(start)``, ignoring the day."""
    return (F.year(as_column(end)) - F.year(as_column(start))).cast("int")


def parse_yyyymmdd(col) -> Column:
    """Integer ``yyyymmdd`` to a date.

    NULL when the value is NULL, at most 0, not exactly eight digits, or not a
    real calendar day (``20210230``). No range test beyond that.

    The parts are split with integer arithmetic, which needs no string per
    row. The expression is kept short because filters repeat it for every
    use, and Java runs methods of over 8,000 bytes without compiling them.
    """
    c = as_column(col)
    year, month = F.call_function("div", c, F.lit(10_000)), F.call_function("div", c, F.lit(100)) % 100
    midnight = [F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)")]
    day = F.try_make_timestamp_ntz(year.cast("int"), month.cast("int"), (c % 100).cast("int"), *midnight)
    return F.when(c.between(10_000_000, 99_999_999), day.cast("date"))


def ntz_literal(value) -> Column:
    """A time-zone-free timestamp literal from a ``datetime`` or ISO text.

    Built from text, so the value never shifts with the session time zone.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
