"""Gapless row numbers within groups of any size, with built-in functions only.

Rows fall into buckets by a function of their own values. Counting the
buckets first gives each one its offset, so only the rows of one bucket are
ever ordered together, however large the group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 20_000


def bucket_count(rows: int) -> int:
    """Buckets that hold about ``BUCKET_ROWS`` rows each."""
    return max(1, -(-rows // BUCKET_ROWS))


def number_rows(df: DataFrame, name: str, by: Sequence[str], bucket: Column, order: Sequence[str]) -> DataFrame:
    """Add ``name``, counting the rows of each ``by`` group from 0 in (bucket, ``order``) order.

    ``df`` is read twice and must give the same rows both times; the ``by``
    columns hold no NULL. Rows equal in every ``order`` column are numbered
    in either order.
    """
    parted = df.withColumn("_bucket", bucket)
    counts = parted.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*by, "_bucket").orderBy(*order)
    return (
        parted.withColumn("_place", F.row_number().over(inside))
        .join(offsets, [*by, "_bucket"])
        .withColumn(name, F.col("_before") + F.col("_place") - 1)
        .drop("_bucket", "_place", "_before")
    )
