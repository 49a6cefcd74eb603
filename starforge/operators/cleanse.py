"""Generic cleansing operators.

Each takes and returns a DataFrame and is written with built-in expressions
only. Rules that read several raw columns are evaluated in a single
projection, so that one repair never feeds another.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import decode, int_div, is_blank, ntz_literal, parse_yyyymmdd
from starforge.functions.text import as_column, normalized_code


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``keys``."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond) if cond is not None else df


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    newest: str,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Keep one whole row per key: the largest ``newest`` value.

    A NULL ``newest`` loses to any value; remaining ties go to the row that is
    smallest in ``tiebreak`` with NULLs first, so the choice never depends on
    partitioning. Spark plans the ``row_number() = 1`` filter as a per-group
    limit that runs before the shuffle.
    """
    order = [F.col(newest).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip spaces (U+0020 only) from both ends of ``cols``; tabs stay."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs of each column by its default; other values stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def split_key(raw, head: int, tail_from: int) -> tuple[Column, Column]:
    """Split a compound key: the first ``head`` characters with ``-`` made ``_``,
    and the text from character ``tail_from`` on."""
    c = as_column(raw)
    return (
        F.translate(F.substring(c, 1, head), "-", "_"),
        F.substring(c, tail_from, 1 << 30),
    )


def validity_end(raw_key: str, start: str, tiebreak: str) -> Column:
    """End of a version's validity: the day before the next version's start
    among rows sharing ``raw_key``, ordered by start then ``tiebreak``; NULL
    for the last version."""
    w = Window.partitionBy(raw_key).orderBy(F.col(start).asc_nulls_first(), F.col(tiebreak).asc_nulls_first())
    return F.date_sub(F.lead(F.to_date(F.col(start))).over(w), 1)


def repaired_sales(amount: str, qty: str, price: str) -> Column:
    """Sales amount: ``qty * |price|`` when the amount is NULL, not positive or
    differs from it; a comparison with NULL is not a difference. A product
    that does not fit the amount's type gives NULL."""
    s, q, p = F.col(amount), F.col(qty), F.col(price)
    expected = q.cast("bigint") * F.abs(p.cast("bigint"))
    return F.when(s.isNull() | (s <= 0) | (s != expected), expected.try_cast("int")).otherwise(s)


def repaired_price(amount: str, qty: str, price: str) -> Column:
    """Unit price: raw amount / quantity truncated when the price is NULL or 0,
    its absolute value when negative, else unchanged."""
    s, q, p = F.col(amount), F.col(qty), F.col(price)
    return (
        F.when(p.isNull() | (p == 0), int_div(s, q).try_cast("int"))
        .when(p < 0, F.abs(p.cast("bigint")).try_cast("int"))
        .otherwise(p)
    )


def strip_prefix(col, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched in any letter case."""
    c = as_column(col)
    return F.when(F.upper(c).startswith(prefix.upper()), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def null_after(col, as_of) -> Column:
    """NULL for dates later than ``as_of``; earlier dates stay however old."""
    c = as_column(col)
    return F.when(c > F.lit(as_of), F.lit(None).cast("date")).otherwise(c)


def remove_chars(col, chars: str) -> Column:
    """Delete every occurrence of each character of ``chars``."""
    return F.translate(as_column(col), chars, "")


def standardize(col, aliases: Mapping[str, str], blank: str = "n/a") -> Column:
    """Map aliases (compared trimmed and upper-cased) to standard names; NULL
    or blank becomes ``blank``; other text passes through trimmed."""
    c = as_column(col)
    code = normalized_code(c)
    expr = F.when(is_blank(c), F.lit(blank))
    for key, label in aliases.items():
        expr = expr.when(code == F.lit(key.upper()), F.lit(label))
    return expr.otherwise(F.trim(c))


def parse_int_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace integer ``yyyymmdd`` columns by dates, NULL where implausible."""
    return df.withColumns({c: parse_yyyymmdd(c) for c in cols})


def stamp_load(df: DataFrame, loaded_at) -> DataFrame:
    """Add the technical ``dwh_create_date`` column."""
    return df.withColumn("dwh_create_date", ntz_literal(loaded_at))


__all__ = [
    "decode",
    "drop_null_keys",
    "fill_missing",
    "trim_columns",
    "latest_per_key",
    "null_after",
    "parse_int_dates",
    "remove_chars",
    "repaired_price",
    "repaired_sales",
    "split_key",
    "stamp_load",
    "standardize",
    "strip_prefix",
    "validity_end",
]
