"""Time-based operators over an order-line fact.

All windows here run over already aggregated rows: one row per period (a
handful of years or months) or per (period, group), partitioned by group.
No window ever sees unaggregated lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import int_div, months_between_boundaries


def period_start(col: str, grain: str) -> Column:
    """First day of the ``grain`` ('year' or 'month') containing ``col``, as a date."""
    return F.trunc(F.col(col), grain)


def sales_measures(amount: str, quantity: str, customer: str, order: str) -> list[Column]:
    """Sales, quantity, distinct customers and distinct orders, as bigints."""
    return [
        F.sum(amount).cast("bigint").alias("total_sales"),
        F.sum(quantity).cast("bigint").alias("total_quantity"),
        F.count_distinct(F.col(customer)).alias("total_customers"),
        F.count_distinct(F.col(order)).alias("total_orders"),
    ]


def sales_over_time(fact: DataFrame, label: str = "parts", grain: str = "month") -> DataFrame:
    """Monthly (or yearly) sales measures over dated lines.

    ``label`` picks the period key: ``parts`` gives ``order_year`` and
    ``order_month`` numbers, ``date`` the period's first day as a date, and
    ``text`` a label like ``2019-Mar``, sorted by the period it stands for.
    """
    dated = fact.where(F.col("order_date").isNotNull())
    measures = sales_measures("sales_amount", "quantity", "customer_key", "order_number")
    if label == "parts":
        keys = [F.year("order_date").alias("order_year")]
        if grain == "month":
            keys.append(F.month("order_date").alias("order_month"))
        agg = dated.groupBy(*keys).agg(*measures)
        return agg.orderBy(*[F.col(k) for k in agg.columns[: len(keys)]])
    agg = dated.groupBy(period_start("order_date", grain).alias("order_date")).agg(*measures)
    if label == "date":
        return agg.orderBy("order_date")
    fmt = "yyyy-MMM" if grain == "month" else "yyyy"
    ordered = agg.orderBy("order_date")
    return ordered.select(F.date_format("order_date", fmt).alias("order_date"), *agg.columns[1:])


def cumulative_sales(fact: DataFrame, grain: str = "year") -> DataFrame:
    """Per period: total sales, running total, and the expanding mean of the
    periods' truncated mean line amounts (truncated again)."""
    dated = fact.where(F.col("order_date").isNotNull())
    key = "order_year" if grain == "year" else "order_month"
    per_period = dated.groupBy(period_start("order_date", grain).alias(key)).agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        int_div(F.sum("sales_amount"), F.count("sales_amount")).alias("_mean"),
    )
    upto = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_period.select(
        key,
        "total_sales",
        F.sum("total_sales").over(upto).cast("bigint").alias("running_total_sales"),
        int_div(F.sum("_mean").over(upto), F.count("_mean").over(upto)).cast("bigint").alias("moving_average_sales"),
    ).orderBy(key)


def period_performance(lines: DataFrame, by: str, grain: str, names: dict[str, str]) -> DataFrame:
    """Each ``by`` group's period sales against its own mean period and its
    previous period with lines. Periods whose sales are all NULL have no part
    in the mean.

    ``names`` maps the roles ``period, current, orders, avg, diff_avg,
    avg_change, prev, diff_prev, prev_change`` to output column names.
    """
    dated = lines.where(F.col("order_date").isNotNull())
    if grain == "year":
        period = F.year("order_date")
    else:
        period = period_start("order_date", "month")
    per = dated.groupBy(period.alias(names["period"]), F.col(by)).agg(
        F.sum("sales_amount").cast("bigint").alias(names["current"]),
        F.count_distinct(F.col("order_number")).alias(names["orders"]),
    )
    whole = Window.partitionBy(by)
    ordered = Window.partitionBy(by).orderBy(names["period"])
    cur = F.col(names["current"])
    avg = int_div(F.sum(cur).over(whole), F.count(cur).over(whole)).cast("bigint")
    prev = F.lag(cur).over(ordered)
    step = per.select(
        names["period"], by, names["current"], names["orders"], avg.alias(names["avg"]), prev.alias(names["prev"])
    )
    diff_avg = F.col(names["current"]) - F.col(names["avg"])
    diff_prev = F.col(names["current"]) - F.col(names["prev"])
    return step.select(
        names["period"],
        by,
        names["current"],
        names["orders"],
        names["avg"],
        diff_avg.alias(names["diff_avg"]),
        F.when(diff_avg > 0, "Above Avg").when(diff_avg < 0, "Below Avg").otherwise("Avg").alias(names["avg_change"]),
        names["prev"],
        diff_prev.alias(names["diff_prev"]),
        F.when(diff_prev > 0, "Increase").when(diff_prev < 0, "Decrease").otherwise("No Change").alias(names["prev_change"]),
    ).orderBy(by, names["period"])


def lifespan_months(first: str, last: str) -> Column:
    """Months from the first to the last order, counted in calendar boundaries."""
    return months_between_boundaries(F.col(first), F.col(last))
