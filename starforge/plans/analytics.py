"""Trend, cumulative, performance, part-to-whole and segmentation analyses.

Each public ``*_query`` function takes ``(spark, source_dir)`` and builds the
star from the landing tables there; the underlying functions take
DataFrames so they can run over a stored star as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import months_between_boundaries, round_ratio
from starforge.operators.aggregate import pre_aggregate
from starforge.operators.joins import BROADCAST_ROWS, enrich
from starforge.operators.timeseries import cumulative_sales, period_performance, sales_over_time
from starforge.plans.gold import Warehouse

YEARLY_NAMES = {
    "period": "order_year",
    "current": "current_year_sales",
    "orders": "current_year_orders",
    "avg": "avg_sale_price",
    "diff_avg": "diff_avg_price",
    "avg_change": "avg_change",
    "prev": "prev_yr_sales",
    "diff_prev": "diff_prev_yr_price",
    "prev_change": "prev_yr_change",
}

MONTHLY_NAMES = {
    "period": "order_month",
    "current": "current_sales",
    "orders": "current_orders",
    "avg": "avg_sales",
    "diff_avg": "diff_avg",
    "avg_change": "avg_change",
    "prev": "prev_sales",
    "diff_prev": "diff_prev",
    "prev_change": "prev_change",
}

# Cost bands: (label, lowest cost, highest cost), inclusive, None = open.
COST_BANDS = (
    ("Below 100", None, 99),
    ("100-500", 100, 500),
    ("500-1000", 501, 1000),
    ("Above 1000", 1001, None),
)


def with_product(fact: DataFrame, products: DataFrame, cols: list[str]) -> DataFrame:
    """Fact lines with product attributes ``cols`` (left join on the key)."""
    return enrich(fact, products, "product_key", "product_key", cols, trailing_spaces=False,
                  max_broadcast_rows=BROADCAST_ROWS)


def with_customer(fact: DataFrame, customers: DataFrame, cols: list[str]) -> DataFrame:
    """Fact rows with customer attributes ``cols`` (left join on the key)."""
    return enrich(fact, customers, "customer_key", "customer_key", cols, trailing_spaces=False,
                  max_broadcast_rows=BROADCAST_ROWS)


def product_performance(fact: DataFrame, products: DataFrame, grain: str = "year") -> DataFrame:
    """Each product name's period sales against its mean period and previous period."""
    lines = with_product(fact.where(F.col("order_date").isNotNull()), products, ["product_name"])
    names = YEARLY_NAMES if grain == "year" else MONTHLY_NAMES
    return period_performance(lines, "product_name", grain, names)


def category_performance(fact: DataFrame, products: DataFrame, grain: str = "year") -> DataFrame:
    """Each category's period sales against its mean period and previous period;
    unknown and uncategorised products form the NULL category."""
    lines = with_product(fact.where(F.col("order_date").isNotNull()), products, ["category"])
    names = YEARLY_NAMES if grain == "year" else MONTHLY_NAMES
    return period_performance(lines, "category", grain, names)


def part_to_whole(fact: DataFrame, products: DataFrame, by: str = "category") -> DataFrame:
    """Each group's dated sales and its percentage of all dated sales.

    Lines are summed per product key first, so the join reads one row per
    product; the grand total is a window over the few group rows.
    """
    dated = fact.where(F.col("order_date").isNotNull())
    per_key = pre_aggregate(dated, "product_key", ["sales_amount"])
    groups = with_product(per_key, products, [by]).groupBy(by).agg(
        F.sum("sales_amount").cast("bigint").alias("sales_amount")
    )
    overall = F.sum("sales_amount").over(Window.partitionBy()).cast("bigint")
    step = groups.withColumn("overall_sales", overall)
    pct = round_ratio(F.col("sales_amount") * 100, "overall_sales", 2)
    return step.withColumn("percentage_of_total", pct).orderBy(F.col("percentage_of_total").desc_nulls_last())


def cost_band(cost: str, null_label: str | None = None):
    """Band label for a product cost; NULL cost gets ``null_label``."""
    c = F.col(cost)
    expr = None
    for label, lo, hi in COST_BANDS:
        cond = (c >= lo if lo is not None else F.lit(True)) & (c <= hi if hi is not None else F.lit(True))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(null_label).cast("string"))


def cost_segments(products: DataFrame, null_label: str | None = None, distinct: bool = True) -> DataFrame:
    """Products per cost band: distinct keys, or plain rows with ``distinct=False``."""
    banded = products.withColumn("cost_range", cost_band("cost", null_label))
    measure = F.count_distinct("product_key") if distinct else F.count(F.lit(1))
    return banded.groupBy("cost_range").agg(measure.cast("bigint").alias("total_products")).orderBy(
        F.col("total_products").desc()
    )


def customer_segment(spend: str, lifespan: str, months: int = 12, vip_spend: int = 5000):
    """'VIP', 'Regular' or 'NEW' from spending and lifespan in months."""
    long_enough = F.col(lifespan) >= months
    return (
        F.when(long_enough & (F.col(spend) > vip_spend), "VIP")
        .when(long_enough & (F.col(spend) <= vip_spend), "Regular")
        .otherwise("NEW")
    )


def customer_segments(fact: DataFrame, months: int = 12, vip_spend: int = 5000) -> DataFrame:
    """Customers per segment over all fact rows (NULL dates included).

    The NULL customer key is segmented like any customer but not counted.
    """
    per_customer = fact.groupBy("customer_key").agg(
        F.sum("sales_amount").alias("spending"),
        months_between_boundaries(F.min("order_date"), F.max("order_date")).alias("lifespan"),
    )
    seg = per_customer.withColumn("customer_segment", customer_segment("spending", "lifespan", months, vip_spend))
    return seg.groupBy("customer_segment").agg(
        F.count_distinct("customer_key").alias("total_customers")
    ).orderBy(F.col("total_customers").desc())


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first dated order, with how
    many of them ordered in each later month and that share of the cohort.

    Works on distinct (customer, month) pairs, so a customer with many lines
    weighs one row per active month; windows run per customer over at most
    one row per month, and per cohort over aggregated rows.
    """
    active = (
        fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_key", F.trunc("order_date", "month").alias("order_month"))
        .distinct()
    )
    first = F.min("order_month").over(Window.partitionBy("customer_key"))
    aged = active.withColumn("cohort_month", first).withColumn(
        "months_since_first", months_between_boundaries("cohort_month", "order_month")
    )
    counts = aged.groupBy("cohort_month", "months_since_first").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    out = counts.withColumn("cohort_customers", size)
    rate = round_ratio("active_customers", "cohort_customers", 4)
    return out.withColumn("retention_rate", rate).orderBy("cohort_month", "months_since_first")


def approx_monthly_activity(fact: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Monthly exact sales with approximate distinct customers and orders.

    HyperLogLog++ with a 1 % target error keeps a fixed-size sketch per month
    instead of shuffling every (month, customer) pair; the hash is seeded, so
    equal input gives equal estimates.
    """
    dated = fact.where(F.col("order_date").isNotNull())
    return dated.groupBy(
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")
    ).agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.approx_count_distinct("customer_key", relative_error).cast("double").alias("approx_customers"),
        F.approx_count_distinct("order_number", relative_error).cast("double").alias("approx_orders"),
    ).orderBy("order_year", "order_month")


# Queries over a folder of landing tables.


def monthly_sales_query(spark, source_dir: str) -> DataFrame:
    """Sales measures per calendar month, keyed by year and month numbers."""
    return sales_over_time(Warehouse(spark, source_dir).fact_sales, "parts")


def monthly_sales_by_date_query(spark, source_dir: str) -> DataFrame:
    """Sales measures per calendar month, keyed by the month's first day."""
    return sales_over_time(Warehouse(spark, source_dir).fact_sales, "date")


def monthly_sales_labelled_query(spark, source_dir: str) -> DataFrame:
    """Sales measures per calendar month, keyed by a label like 2019-Mar."""
    return sales_over_time(Warehouse(spark, source_dir).fact_sales, "text")


def yearly_cumulative_sales_query(spark, source_dir: str) -> DataFrame:
    """Yearly sales with running total and expanding mean."""
    return cumulative_sales(Warehouse(spark, source_dir).fact_sales, "year")


def monthly_cumulative_sales_query(spark, source_dir: str) -> DataFrame:
    """Monthly sales with running total and expanding mean, month over month."""
    return cumulative_sales(Warehouse(spark, source_dir).fact_sales, "month")


def product_yearly_performance_query(spark, source_dir: str) -> DataFrame:
    """Each product name's yearly sales against its mean and previous year."""
    w = Warehouse(spark, source_dir)
    return product_performance(w.fact_sales, w.dim_products, "year")


def product_monthly_performance_query(spark, source_dir: str) -> DataFrame:
    """Each product name's monthly sales against its mean and previous month."""
    w = Warehouse(spark, source_dir)
    return product_performance(w.fact_sales, w.dim_products, "month")


def category_yearly_performance_query(spark, source_dir: str) -> DataFrame:
    """Each category's yearly sales against its mean and previous year."""
    w = Warehouse(spark, source_dir)
    return category_performance(w.fact_sales, w.dim_products, "year")


def category_share_of_sales_query(spark, source_dir: str) -> DataFrame:
    """Each category's dated sales and percentage of the total."""
    w = Warehouse(spark, source_dir)
    return part_to_whole(w.fact_sales, w.dim_products, "category")


def product_cost_segments_query(spark, source_dir: str) -> DataFrame:
    """Distinct current products per cost band."""
    return cost_segments(Warehouse(spark, source_dir).dim_products)


def product_cost_band_counts_query(spark, source_dir: str) -> DataFrame:
    """Product rows per cost band, missing costs in the top band."""
    return cost_segments(Warehouse(spark, source_dir).dim_products, null_label="Above 1000", distinct=False)


def customer_segments_query(spark, source_dir: str) -> DataFrame:
    """Customers per VIP / Regular / NEW segment."""
    return customer_segments(Warehouse(spark, source_dir).fact_sales)


def customer_cohort_retention_query(spark, source_dir: str) -> DataFrame:
    """Monthly customer cohorts and their retention over later months."""
    return customer_cohort_retention(Warehouse(spark, source_dir).fact_sales)


def approx_monthly_activity_query(spark, source_dir: str) -> DataFrame:
    """Monthly sales with approximate distinct customers and orders."""
    return approx_monthly_activity(Warehouse(spark, source_dir).fact_sales)
