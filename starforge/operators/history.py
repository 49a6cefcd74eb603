"""Type-2 history and as-of lookups.

Versions are built per entity with windows partitioned by the entity id, so
work spreads across the cluster by entity. The as-of join is an equi-join on
the natural key plus a range condition on the validity dates, which Spark
runs as a (broadcast or sort-merge) equi-join with a residual filter; no
entity's lines are ever paired with more than its own few versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import trailing_key
from starforge.operators.joins import broadcast_if_small


def collapse_versions(
    df: DataFrame,
    entity: str,
    effective: str,
    attributes: Sequence[str],
    version: str = "version",
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    current: str = "is_current",
) -> DataFrame:
    """Turn dated snapshots (one per entity and date) into validity ranges.

    A snapshot whose attributes all equal the previous snapshot's (NULL equal
    to NULL) extends that version instead of starting a new one.
    """
    ordered = Window.partitionBy(entity).orderBy(effective)
    attrs = F.struct(*[F.col(a) for a in attributes])
    changed = F.lag(attrs).over(ordered).isNull() | ~F.lag(attrs).over(ordered).eqNullSafe(attrs)
    # lag() of the first row is NULL, which always starts version 1.
    flagged = df.withColumn("_new", changed.cast("int"))
    numbered = flagged.withColumn(
        version,
        F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"),
    )
    versions = numbered.groupBy(entity, version).agg(
        F.min(effective).alias(valid_from),
        *[F.first(F.col(a)).alias(a) for a in attributes],
    )
    # All snapshots of a version share attributes, so first() is exact.
    nxt = F.lead(valid_from).over(Window.partitionBy(entity).orderBy(version))
    out = versions.withColumn(valid_to, F.date_sub(nxt, 1))
    return out.withColumn(current, F.col(valid_to).isNull())


def as_of_join(
    lines: DataFrame,
    versions: DataFrame,
    line_key: str,
    version_key: str,
    at: str,
    start: str,
    end: str,
    cols: Sequence[str],
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Attach to each line every version valid at ``lines[at]``.

    Keys compare with trailing spaces ignored; ``end`` NULL means open. A line
    with no valid version (or a NULL date) keeps one row with NULL ``cols``;
    several valid versions multiply it.
    """
    right = versions.select(
        trailing_key(version_key).alias("_vkey"),
        F.col(start).alias("_vstart"),
        F.col(end).alias("_vend"),
        *[F.col(c) for c in cols],
    )
    if max_broadcast_rows is not None:
        right = broadcast_if_small(right, max_broadcast_rows)
    left = lines.withColumn("_lkey", trailing_key(line_key))
    cond: Column = (
        (left["_lkey"] == right["_vkey"])
        & (right["_vstart"] <= left[at])
        & (right["_vend"].isNull() | (left[at] <= right["_vend"]))
    )
    joined = left.join(right, cond, "left")
    return joined.drop("_lkey", "_vkey", "_vstart", "_vend")
