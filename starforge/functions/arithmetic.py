"""Integer and rounding arithmetic with warehouse semantics.

The warehouse divides integers by truncating toward zero, averages integers
to a truncated integer, and rounds halves away from zero. Spark's ``/``
returns a double, ``avg`` returns a double and ``round`` on doubles can
disagree with other engines at binary boundaries, so these helpers spell the
intended arithmetic out explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.text import as_column


def int_div(numerator, denominator) -> Column:
    """``numerator / denominator`` truncated toward zero; NULL for a zero divisor.

    Uses Spark's integral ``div`` so large 64-bit sums stay exact.
    """
    den = as_column(denominator)
    return F.call_function("div", as_column(numerator), F.nullif(den, F.lit(0)))


def int_mean(col) -> Column:
    """Aggregate: integer mean of the non-NULL values, truncated toward zero."""
    c = as_column(col)
    return int_div(F.sum(c), F.count(c))


def round_half_away(col, places: int) -> Column:
    """Round a computed double to ``places`` decimals, halves away from zero.

    A half such as 0.55 has no exact double, and a computed mean may lie just
    below it. Values are therefore first read to nine more decimals, as a
    decimal number, and that is rounded.
    """
    exact = as_column(col).cast("double").cast(f"decimal(38,{places + 9})")
    return F.round(exact, places).cast("double")


def round_ratio(numerator, denominator, places: int) -> Column:
    """``numerator / denominator`` of whole numbers, rounded to ``places`` decimals with halves away from zero; NULL for a zero divisor.

    Computed in whole numbers, so the rounding is right however close to a half the ratio is.
    """
    n, d = as_column(numerator).cast("decimal(19,0)"), F.nullif(as_column(denominator).cast("decimal(19,0)"), F.lit(0))
    doubled = F.abs(n) * F.lit(2 * 10**places) + F.abs(d)
    steps = F.call_function("div", doubled, F.abs(d) * F.lit(2))
    return F.signum(n) * F.signum(d) * steps.cast("double") / F.lit(float(10**places))
