"""Monthly sales as they were known at successive reporting dates.

The order lines are read for two small tables of monthly totals: all lines,
and the lines whose key has changed by some date. A date's figures are the
first less the second, plus the changed lines as known then; no date needs a
copy of the lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.changes import UPSERT_OPS, distinct_changes, last_change_per_key, split_valid
from starforge.operators.joins import broadcast_if_small
from starforge.plans.changes import SALES_KEY
from starforge.plans.silver import sales_repairs
from starforge.session import materialize
from starforge.sources.tables import Sources

REPORTING_DATES = [dt.date(2025 + m // 12, m % 12 + 1, 1) for m in range(6, 14)]
TOTALS = ("order_lines", "sales", "valued_lines")


def known_changes(changes: DataFrame, dates: Column) -> DataFrame:
    """The change that decides each order line key on each of ``dates``, as column ``known_on``.

    Of the changes that arrived before a date it is the one with the highest
    id. Changes that arrived between two dates are reduced first, so only
    their last one is repeated for later dates.
    """
    valid, _ = split_valid(distinct_changes(changes))
    after = F.filter(dates, lambda d: d.cast("timestamp_ntz") > F.col("change_ts"))
    arrived = valid.withColumn("_known", after).where(F.size("_known") > 0)
    newest = last_change_per_key(arrived, [*SALES_KEY, "_known"])
    return last_change_per_key(newest.withColumn("known_on", F.explode("_known")).drop("_known"), [*SALES_KEY, "known_on"])


def _monthly(lines: DataFrame, *by: str) -> DataFrame:
    """Totals of the cleansed, dated lines of each order month."""
    dated = sales_repairs(lines).where("sls_order_dt IS NOT NULL")
    sums = F.count(F.lit(1)), F.coalesce(F.sum("sls_sales"), F.lit(0)), F.count("sls_sales")
    return dated.groupBy(*by, F.trunc("sls_order_dt", "month").alias("order_month")).agg(*(s.alias(name) for s, name in zip(sums, TOTALS)))


def sales_as_reported(lines: DataFrame, changes: DataFrame, reporting_dates: Sequence[dt.date]) -> DataFrame:
    """Order lines and sales of every month as known on each date, and the difference from the date before.

    ``lines`` and ``changes`` are as landed. A change counts from the first
    date after its arrival on, and never undoes one with a higher id.
    """
    dates = F.array(*map(F.lit, sorted(reporting_dates)))
    known = materialize(known_changes(changes, dates))
    replaced = known.groupBy(*(F.col(k).alias(f"_{k}") for k in SALES_KEY)).agg(F.min("known_on").alias("since"))
    replaced = broadcast_if_small(materialize(replaced))
    old = lines.join(replaced, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in SALES_KEY])

    def spread(totals: DataFrame, weight: Column) -> DataFrame:
        each = totals.withColumn("day", F.explode(dates))
        return each.select("day", "order_month", *((F.col(c) * weight).alias(c) for c in TOTALS))

    day = F.col("day")
    parts = spread(_monthly(lines), F.lit(1))
    parts = parts.unionByName(spread(_monthly(old, "since"), F.when(day >= F.col("since"), -1).otherwise(0)))
    parts = parts.unionByName(spread(_monthly(known.where(F.col("op").isin(*UPSERT_OPS)), "known_on"), (day == F.col("known_on")).cast("int")))
    figures = parts.groupBy("order_month", "day").agg(*(F.sum(c).cast("bigint").alias(c) for c in TOTALS))
    before = F.lag("sales").over(Window.partitionBy("order_month").orderBy("day"))
    return figures.withColumn("restated_by", F.col("sales") - before).where("order_lines > 0").select(
        day.alias("known_on"),
        "order_month",
        "order_lines",
        F.when(F.col("valued_lines") > 0, F.col("sales")).alias("total_sales"),
        "restated_by",
    )


def sales_as_reported_query(spark, source_dir: str) -> DataFrame:
    """Monthly sales of ``source_dir`` as known on the first day of each month from July 2025 to February 2026."""
    src = Sources(spark, source_dir)
    return sales_as_reported(src.crm_sales_details, src.crm_sales_changes, REPORTING_DATES)
