"""Generic data-quality operators: each returns the offending rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import padded


def untrimmed(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` has a leading or trailing space."""
    cond = None
    for c in cols:
        cond = padded(c) if cond is None else cond | padded(c)
    return df.where(cond)


def out_of_range(df: DataFrame, col: str, lo=None, hi=None, flag_nulls: bool = False) -> DataFrame:
    """Rows whose ``col`` is below ``lo`` or above ``hi`` (or NULL with
    ``flag_nulls``)."""
    c = F.col(col)
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < F.lit(lo))
    if hi is not None:
        cond = cond | (c > F.lit(hi))
    if flag_nulls:
        cond = cond | c.isNull()
    return df.where(F.coalesce(cond, F.lit(False)))


def misordered(df: DataFrame, earlier: str, laters: Sequence[str]) -> DataFrame:
    """Rows where ``earlier`` is after any of ``laters``; NULL comparisons pass.

    The least of ``laters`` decides, so that each column is read once: they may
    be long expressions, which a filter repeats for every use.
    """
    least = F.least(*laters) if len(laters) > 1 else F.col(laters[0])
    return df.where(F.col(earlier) > least)


def inconsistent_measures(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Distinct (amount, qty, price) triples that are missing, not positive,
    or break amount = qty x price; sorted with NULLs first."""
    s, q, p = F.col(amount), F.col(qty), F.col(price)
    bad = (
        s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0) | (s != q.cast("bigint") * p)
    )
    out = df.where(bad).select(amount, qty, price).distinct()
    return out.orderBy(*[F.col(c).asc_nulls_first() for c in (amount, qty, price)])


def invalid_int_dates(df: DataFrame, col: str, lo: int = 19000101, hi: int = 20500101) -> DataFrame:
    """Integer ``yyyymmdd`` values that are not plausible: at most 0, not eight
    digits, or outside [lo, hi]. NULL passes; 0 is shown as NULL."""
    c = F.col(col)
    bad = (c <= 0) | (F.length(c.cast("string")) != 8) | (c > hi) | (c < lo)
    return df.where(F.coalesce(bad, F.lit(False))).select(F.nullif(c, F.lit(0)).alias(col))


def text_widths(tables: dict[str, DataFrame], limit: int) -> DataFrame:
    """Per string column of each table: the longest value in characters and
    the number of values longer than ``limit``. NULLs are not measured.

    One aggregate pass per table; tables are stacked with ``unionByName``.
    """
    parts = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        if not cols:
            continue
        aggs = []
        for i, c in enumerate(cols):
            n = F.char_length(F.col(c))
            aggs += [F.max(n).alias(f"w{i}"), F.count_if(n > limit).alias(f"o{i}")]
        row = df.agg(*aggs)
        pairs = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(f"w{i}").cast("int").alias("max_length"),
                F.col(f"o{i}").cast("bigint").alias("over_limit"),
            )
            for i, c in enumerate(cols)
        ]
        parts.append(row.select(F.inline(F.array(*pairs))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
