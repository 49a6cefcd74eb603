"""Customer and product reports: one row per customer or product with dated
sales.

Both aggregate the dated fact per surrogate key first and join the
dimension afterwards. Because dimension keys are unique and every fact key
is a dimension key or NULL, grouping by (key, attributes) after the join is
the same as grouping by the key before it, and the join then reads one row
per customer or product instead of one per line. Distinct counts stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import int_div, months_between_boundaries, round_half_away, years_between
from starforge.plans.analytics import customer_segment, with_customer, with_product
from starforge.plans.explore import customer_name
from starforge.plans.gold import Warehouse
from starforge.plans.silver import AS_OF

# Age bands: (label, youngest, oldest), inclusive; older or unknown ages fall
# in the last label.
AGE_BANDS = (("Under 20", None, 19), ("20-29", 20, 29), ("30-39", 30, 39), ("40-49", 40, 49))
OLDEST_AGE_BAND = "50 and above"

HIGH_PERFORMER_SALES = 50000
MID_RANGE_SALES = 10000


def age_group(age: str):
    c = F.col(age)
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = (c >= lo if lo is not None else F.lit(True)) & (c <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OLDEST_AGE_BAND)


def _ratio_or_zero(num: str, den: str):
    """``num / den`` truncated, 0 when either is 0."""
    return F.when((F.col(num) == 0) | (F.col(den) == 0), F.lit(0)).otherwise(int_div(num, den)).cast("bigint")


def _per_month(total: str, months: str):
    """``total / months`` truncated, ``total`` itself when months is 0."""
    return F.when(F.col(months) == 0, F.col(total)).otherwise(int_div(total, months)).cast("bigint")


def customer_report(fact: DataFrame, customers: DataFrame, as_of=AS_OF) -> DataFrame:
    """One row per customer with dated sales, plus one row for unknown customers."""
    ref = F.lit(as_of).cast("date")
    dated = fact.where(F.col("order_date").isNotNull())
    per_key = dated.groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("total_orders"),
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count_distinct("product_key").alias("total_products"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("last_order_date"),
    )
    joined = with_customer(per_key, customers, ["customer_number", "first_name", "last_name", "birthdate"])
    base = joined.select(
        "customer_key",
        "customer_number",
        customer_name().alias("customer_name"),
        years_between(F.col("birthdate"), ref).alias("age"),
        "last_order_date",
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        months_between_boundaries("_first", "last_order_date").alias("lifespan"),
        months_between_boundaries(F.col("last_order_date"), ref).alias("recency"),
    )
    return base.select(
        "customer_key",
        "customer_number",
        "customer_name",
        "age",
        age_group("age").alias("age_group"),
        customer_segment("total_sales", "lifespan").alias("customer_segment"),
        "last_order_date",
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        "lifespan",
        "recency",
        _ratio_or_zero("total_sales", "total_orders").alias("avg_order_value"),
        _per_month("total_sales", "lifespan").alias("avg_monthly_spend"),
    )


def product_report(fact: DataFrame, products: DataFrame, as_of=AS_OF) -> DataFrame:
    """One row per product with dated sales, plus one row for unknown products."""
    ref = F.lit(as_of).cast("date")
    dated = fact.where(F.col("order_date").isNotNull())
    unit = F.when(
        F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull() & (F.col("quantity") != 0),
        F.col("sales_amount").cast("double") / F.col("quantity").cast("double"),
    )
    per_key = dated.groupBy("product_key").agg(
        F.count_distinct("order_number").alias("total_orders"),
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.avg(unit).alias("_unit"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("last_order_date"),
    )
    joined = with_product(
        per_key, products, ["product_number", "category", "product_name", "subcategory", "cost"]
    ).withColumn("lifespan", months_between_boundaries("_first", "last_order_date"))
    sales = F.col("total_sales")
    segment = (
        F.when(sales > HIGH_PERFORMER_SALES, "High-Performer")
        .when(sales >= MID_RANGE_SALES, "Mid-Range")
        .otherwise("Low-Performer")
    )
    return joined.select(
        "product_key",
        "product_number",
        "category",
        "product_name",
        "subcategory",
        "cost",
        "total_orders",
        "total_sales",
        round_half_away("_unit", 1).alias("avg_selling_price"),
        "total_quantity",
        "total_customers",
        "last_order_date",
        "lifespan",
        months_between_boundaries(F.col("last_order_date"), ref).alias("recency_in_months"),
        segment.alias("product_segment"),
        F.when(F.col("total_orders") == 0, F.lit(0)).otherwise(int_div("total_sales", "total_orders")).cast("bigint").alias("avg_order_revenue"),
        _per_month("total_sales", "lifespan").alias("avg_monthly_revenue"),
    )


def customer_report_query(spark, source_dir: str) -> DataFrame:
    """Customer report over the star built from ``source_dir``."""
    w = Warehouse(spark, source_dir)
    return customer_report(w.fact_sales, w.dim_customers)


def product_report_query(spark, source_dir: str) -> DataFrame:
    """Product report over the star built from ``source_dir``."""
    w = Warehouse(spark, source_dir)
    return product_report(w.fact_sales, w.dim_products)
