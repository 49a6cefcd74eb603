"""Generic aggregation operators: magnitudes, top-k, dense-rank cuts,
distinct lists and measure tables.

Rank cuts never rank all groups in one task: the k distinct cut values are
found with a distributed top-k (``orderBy().limit()`` plans as
``TakeOrderedAndProject``), ranked among themselves (k rows), and joined back
as a broadcast of at most k + 1 rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import materialize


def pre_aggregate(df: DataFrame, key: str, sums: Sequence[str]) -> DataFrame:
    """Sum ``sums`` per ``key`` before a join to the key's dimension.

    Sums are additive, so summing per surrogate key first and per dimension
    attribute after the join gives the same totals as joining every line,
    while the join reads one row per key instead of one per line.
    """
    return df.groupBy(key).agg(*[F.sum(c).alias(c) for c in sums])


def magnitude(df: DataFrame, by: Sequence[str], value: Column, name: str) -> DataFrame:
    """One row per ``by`` group with aggregate ``value`` as ``name``,
    sorted by it descending."""
    return df.groupBy(*by).agg(value.alias(name)).orderBy(F.col(name).desc_nulls_last())


def top_n(
    grouped: DataFrame,
    by: str,
    measure: str,
    n: int = 5,
    ascending: bool = False,
) -> DataFrame:
    """First ``n`` groups by ``measure`` (descending, NULL last; or ascending,
    NULL first), ties broken by ``by`` ascending with NULL first."""
    m = F.col(measure).asc_nulls_first() if ascending else F.col(measure).desc_nulls_last()
    return grouped.orderBy(m, F.col(by).asc_nulls_first()).limit(n)


def dense_rank_cut(
    grouped: DataFrame,
    measure: str,
    rank_name: str,
    n: int,
    ascending: bool = False,
) -> DataFrame:
    """Groups whose dense rank by ``measure`` is at most ``n``, ties kept.

    NULL measures rank after all values when descending and before them when
    ascending, as in SQL's default NULL ordering for those directions. The
    grouped input is materialized once, as both the cut and the join read it.
    """
    grouped = materialize(grouped)
    order = F.col(measure).asc_nulls_first() if ascending else F.col(measure).desc_nulls_last()
    cut = grouped.select(measure).distinct().orderBy(order).limit(n)
    ranked = cut.select(measure, F.dense_rank().over(Window.orderBy(order)).alias(rank_name))
    ranked = ranked.withColumnRenamed(measure, "_cut")
    joined = grouped.join(F.broadcast(ranked), grouped[measure].eqNullSafe(ranked["_cut"]))
    return joined.drop("_cut").orderBy(F.col(rank_name))


def distinct_values(df: DataFrame, cols: Sequence[str], sort: bool = True) -> DataFrame:
    """Distinct combinations of ``cols``, NULL a value of its own, sorted
    ascending with NULLs first when ``sort``."""
    out = df.select(*cols).distinct()
    return out.orderBy(*[F.col(c).asc_nulls_first() for c in cols]) if sort else out


def measures_table(df: DataFrame, measures: dict[str, Column], name: str, value: str) -> DataFrame:
    """Evaluate several aggregates in one pass and return them as rows
    ``(name, value)``, in the order given."""
    row = df.agg(*[expr.cast("bigint").alias(f"m{i}") for i, expr in enumerate(measures.values())])
    pairs = [F.struct(F.lit(k).alias(name), F.col(f"m{i}").alias(value)) for i, k in enumerate(measures)]
    return row.select(F.inline(F.array(*pairs)))


def key_violations(df: DataFrame, key: str, count_name: str, flag_nulls: bool = True) -> DataFrame:
    """Key values occurring more than once (and NULL when ``flag_nulls``),
    with their number of rows."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    cond = F.col(count_name) > 1
    if flag_nulls:
        cond = cond | F.col(key).isNull()
    else:
        cond = cond & F.col(key).isNotNull()
    return counted.where(cond)


def repeated_keys(df: DataFrame, key, name: str = "natural_key", count_name: str = "row_count") -> DataFrame:
    """Non-NULL key values occurring in two or more rows, with their count."""
    counted = df.select(key.alias(name) if not isinstance(key, str) else F.col(key).alias(name))
    return (
        counted.where(F.col(name).isNotNull())
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) >= 2)
    )
