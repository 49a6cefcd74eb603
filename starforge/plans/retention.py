"""Which customers stay: the movement of the active customer base, and the
chance that a customer orders again.

Both work on the months in which each customer ordered, a table that one
aggregation of the order lines gives and that holds at most one row per
customer and month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.plans.changes import sales_lines
from starforge.plans.silver import AS_OF
from starforge.session import materialize
from starforge.sources.tables import Sources

ACTIVE_MONTHS = 12
TRAINING_YEARS = 3
PRIOR_CUSTOMERS = 5


def customer_months(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """(customer_id, month, orders): months with dated lines of the customers that ``customers`` has.

    ``month`` counts months since year 0.
    """
    month = (F.year("sls_order_dt") * 12 + F.month("sls_order_dt") - 1).alias("month")
    dated = lines.where("sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL")
    months = dated.groupBy(F.col("sls_cust_id").alias("customer_id"), month).agg(F.count_distinct("sls_ord_num").alias("orders"))
    return months.join(customers.select(F.col("cst_id").alias("customer_id")), "customer_id", "left_semi")


def first_day(month: str) -> Column:
    """The first day of a month that is counted since year 0."""
    return F.make_date((F.col(month) / 12).cast("int"), F.col(month) % 12 + 1, F.lit(1))


def customer_base_movement(months: DataFrame) -> DataFrame:
    """Active, new, returned and lapsed customers of every month between the first and the last one with lines.

    A customer is active for twelve months from each month with an order,
    lapses in the month after them unless it ordered again, and returns with
    its next order. Each month of orders therefore adds at most two events,
    and the active customers are their running total.
    """
    months = materialize(months.select("customer_id", "month"))
    of_customer = Window.partitionBy("customer_id").orderBy("month")
    near = months.withColumns({"before": F.lag("month").over(of_customer), "after": F.lead("month").over(of_customer)})
    end = F.col("month") + ACTIVE_MONTHS
    came = F.struct(
        F.col("month"),
        F.col("before").isNull().cast("int").alias("new"),
        F.coalesce(F.col("month") - F.col("before") > ACTIVE_MONTHS, F.lit(False)).cast("int").alias("returned"),
        F.lit(0).alias("lapsed"),
    )
    went = F.struct(end.alias("month"), F.lit(0).alias("new"), F.lit(0).alias("returned"), F.coalesce(F.col("after") > end, F.lit(True)).cast("int").alias("lapsed"))
    counts = near.select(F.inline(F.array(came, went))).groupBy("month").agg(*(F.sum(c).alias(c) for c in ("new", "returned", "lapsed")))

    calendar = months.agg(F.sequence(F.min("month"), F.max("month")).alias("all")).select(F.explode("all").alias("month"))
    full = calendar.join(counts, "month", "left").na.fill(0)
    # One row per calendar month, so a single task orders them.
    active = F.sum(F.col("new") + F.col("returned") - F.col("lapsed")).over(Window.orderBy("month"))
    return full.select(
        first_day("month").alias("order_month"),
        active.alias("active_customers"),
        F.col("new").alias("new_customers"),
        F.col("returned").alias("returned_customers"),
        F.col("lapsed").alias("lapsed_customers"),
    )


def _outlook(months: DataFrame, until: int) -> DataFrame:
    """(customer_id, band, returned) of the customers known before month ``until``.

    ``band`` is a half octave of their orders so far; ``returned`` tells
    whether they ordered in the twelve months from ``until`` on.
    """
    past = F.sum(F.when(F.col("month") < until, F.col("orders")))
    later = F.max(F.col("month").between(until, until + ACTIVE_MONTHS - 1))
    known = months.groupBy("customer_id").agg(past.alias("orders"), later.alias("returned")).where("orders IS NOT NULL")
    return known.select("customer_id", F.floor(2 * F.log2("orders")).alias("band"), "returned")


def return_probabilities(months: DataFrame, known_until: dt.date) -> DataFrame:
    """How likely each customer orders in the twelve months from ``known_until``, a month's first day.

    It is the share of customers with about as many orders who came back
    within a year, seen from one, two and three years earlier. Bands with few
    customers lean towards the share of all, so no customer is without a
    figure. Lines from ``known_until`` on play no part.
    """
    until = known_until.year * 12 + known_until.month - 1
    past = months.where(F.col("month") < until)
    seen = reduce(DataFrame.unionByName, [_outlook(past, until - 12 * year) for year in range(1, TRAINING_YEARS + 1)])
    # Half octaves of a 64-bit count: at most 127 rows.
    bands = seen.groupBy("band").agg(F.count(F.lit(1)).alias("customers"), F.count_if("returned").alias("returned")).collect()
    overall = (sum(b["returned"] for b in bands) + 1) / (sum(b["customers"] for b in bands) + 2)
    chance = F.lit(overall)
    for b in bands:
        share = (b["returned"] + PRIOR_CUSTOMERS * overall) / (b["customers"] + PRIOR_CUSTOMERS)
        chance = F.when(F.col("band") == b["band"], F.lit(share)).otherwise(chance)
    return _outlook(past, until).select(F.lit(known_until).alias("known_until"), "customer_id", chance.alias("return_probability"))


def predict_returning_customers(months: DataFrame, known_until: Sequence[dt.date]) -> DataFrame:
    """One prediction for all customers for each date in ``known_until``."""
    months = materialize(months)
    return reduce(DataFrame.unionByName, [return_probabilities(months, day) for day in known_until])


def months_of(spark, source_dir: str) -> DataFrame:
    """The order months of the customers in ``source_dir``."""
    src = Sources(spark, source_dir)
    return customer_months(sales_lines(src.crm_sales_details), src.crm_cust_info)


def customer_base_movement_query(spark, source_dir: str) -> DataFrame:
    """Monthly movement of the customer base of ``source_dir``."""
    return customer_base_movement(months_of(spark, source_dir))


def predict_returning_customers_query(spark, source_dir: str) -> DataFrame:
    """The prediction for the year from the reference date on, and its trial on the year before."""
    return predict_returning_customers(months_of(spark, source_dir), [AS_OF, AS_OF.replace(year=AS_OF.year - 1)])
