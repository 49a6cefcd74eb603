"""Per-group outlier detection with Tukey fences.

Quartiles come from ``percentile_approx``, a mergeable sketch that is
partially aggregated before the shuffle, so a group holding a third of all
rows costs one sketch rather than one task full of rows. All measures share
one aggregation and one join: the fences (one row per group) are joined back
to the lines, and a line gives a row for each of its values outside them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import broadcast_if_small


def tukey_outliers(
    df: DataFrame,
    group: str,
    measures: Mapping[str, str],
    k: float = 1.5,
    accuracy: int = 10_000,
    max_broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """Values outside [Q1 - k·IQR, Q3 + k·IQR] of their group.

    ``measures`` maps the name of each measure to its column. Every outlier
    is one row: the columns of ``df``, then ``measure``, ``value``, ``q1``,
    ``q3``, ``lower_fence`` and ``upper_fence``. NULL values and rows with a
    NULL group are neither measured nor reported.
    """
    measured = df.where(F.col(group).isNotNull())
    quartiles = [F.percentile_approx(F.col(c), [0.25, 0.75], accuracy).alias(f"_{name}") for name, c in measures.items()]
    fences = measured.groupBy(F.col(group).alias("_group")).agg(*quartiles)
    joined = measured.join(broadcast_if_small(fences, max_broadcast_rows), F.col(group) == F.col("_group"))

    candidates = []
    for name, column in measures.items():
        q1, q3 = (F.col(f"_{name}")[i].cast("double") for i in (0, 1))
        low, high, value = q1 - k * (q3 - q1), q3 + k * (q3 - q1), F.col(column).cast("bigint")
        found = F.struct(
            F.lit(name).alias("measure"),
            value.alias("value"),
            q1.alias("q1"),
            q3.alias("q3"),
            low.alias("lower_fence"),
            high.alias("upper_fence"),
        )
        candidates.append(F.when((value < low) | (value > high), found))
    return joined.select(*df.columns, F.inline(F.array_compact(F.array(*candidates))))
