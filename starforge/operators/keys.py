"""Gapless surrogate keys without a single-partition window.

``row_number()`` over a global ordering moves every row into one task. For
large dimensions we instead:

1. range-partition on the total ordering and sort within partitions;
2. tag each row with its partition id and a within-partition position, and
   checkpoint, so the sampled range bounds and positions are fixed before
   they are used twice;
3. count rows per partition: one row per partition, so this table is
   bounded by the partition count, not by the data, and is brought to the
   driver to turn counts into offsets;
4. key = offset of the partition + position in the partition + 1, with the
   offsets inlined as a literal array, so no later use rescans or joins.

The result equals a global ``row_number`` under any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import checkpoint_dir


def _ordering(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def surrogate_keys(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` numbering rows 1..n without gaps in ``order_by`` order.

    String entries of ``order_by`` sort ascending with NULLs first. Rows equal
    in every ordering column receive consecutive keys in an unspecified order.
    The key column comes first in the output.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    order = _ordering(order_by)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    counts = {r["_part"]: (r["_rows"], r["_first"]) for r in per_part.collect()}
    shift, offset = [], 0
    for part in range(max(counts, default=-1) + 1):
        rows, first = counts.get(part, (0, 0))
        shift.append(offset - first + 1)
        offset += rows
    if not shift:
        return tagged.select(F.lit(None).cast("bigint").alias(name), *df.columns)
    adjust = F.element_at(F.array(*[F.lit(v).cast("bigint") for v in shift]), F.col("_part") + 1)
    return tagged.select((F.col("_pos") + adjust).alias(name), *df.columns)
