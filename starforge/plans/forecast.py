"""Monthly sales forecasts for each product.

A product is expected to go on at its mean monthly sales of the last three
years, or since its first sale if that is later. All products together show
how sales differ between calendar months; as three years of it are partly
chance, a forecast follows that pattern half way.

The same method is tried on a year that has passed: it then sees only the
lines ordered before that year.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.plans.gold import Warehouse
from starforge.plans.silver import AS_OF
from starforge.session import materialize

HISTORY_MONTHS = 36
AHEAD_MONTHS = 12


def product_months(fact: DataFrame) -> DataFrame:
    """(product_key, month, sales) of known products' dated lines; months without lines have no row."""
    known = fact.where("order_date IS NOT NULL AND product_key IS NOT NULL")
    sales = F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("double")
    return known.groupBy("product_key", F.trunc("order_date", "month").alias("month")).agg(sales.alias("sales"))


def forecast(months: DataFrame, known_until: dt.date) -> DataFrame:
    """Expected sales of every product sold before ``known_until``, a month's first day, for the twelve months from it."""
    until = F.lit(known_until).cast("date")
    past = months.where(F.col("month") < until)
    recent = F.col("month") >= F.add_months(until, -HISTORY_MONTHS)
    age = F.months_between(until, F.min("month"))
    level = F.coalesce(F.sum(F.when(recent, F.col("sales"))), F.lit(0.0)) / F.least(age, F.lit(HISTORY_MONTHS))
    levels = past.groupBy("product_key").agg(level.alias("level"))

    totals = past.where(recent).groupBy(F.month("month").alias("calendar_month")).agg(F.sum("sales").alias("total")).collect()
    by_month = {r["calendar_month"]: r["total"] for r in totals}  # twelve numbers at most
    mean = sum(by_month.values()) / 12
    ahead = []
    for step in range(AHEAD_MONTHS):
        month = known_until.month + step - 1
        pattern = by_month.get(month % 12 + 1, 0.0) / mean if mean > 0 else 1.0
        day = F.lit(dt.date(known_until.year + month // 12, month % 12 + 1, 1))
        ahead.append(F.struct(day.alias("month"), F.lit((1 + pattern) / 2).alias("factor")))
    spread = levels.select("product_key", "level", F.explode(F.array(*ahead)).alias("ahead"))
    expected = (F.col("level") * F.col("ahead.factor")).alias("forecast_sales")
    return spread.select(until.alias("known_until"), "product_key", F.col("ahead.month").alias("forecast_month"), expected)


def forecast_product_sales(fact: DataFrame, known_until: Sequence[dt.date]) -> DataFrame:
    """One forecast of all products for each date in ``known_until``."""
    months = materialize(product_months(fact))
    return reduce(DataFrame.unionByName, [forecast(months, day) for day in known_until])


def forecast_product_sales_query(spark, source_dir: str) -> DataFrame:
    """The forecast for the year from the reference date on, and its trial on the year before."""
    return forecast_product_sales(Warehouse(spark, source_dir).fact_sales, [AS_OF, AS_OF.replace(year=AS_OF.year - 1)])
