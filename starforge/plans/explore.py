"""Exploration of the star: dimensions, date ranges, measures, magnitudes
and rankings.

Revenue and quantity rankings sum the fact per surrogate key before joining
the dimension, so the join reads one row per customer or product rather than
one per order line; the totals are identical because sums are additive and
dimension keys are unique.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import blank_as_empty_concat, int_mean, months_between_boundaries, years_between
from starforge.operators.aggregate import (
    dense_rank_cut,
    distinct_values,
    magnitude,
    measures_table,
    pre_aggregate,
    top_n,
)
from starforge.plans.analytics import with_customer, with_product
from starforge.plans.gold import Warehouse
from starforge.plans.silver import AS_OF
from starforge.session import run_folder
from starforge.sources.store import TableStore


def customer_name():
    """First and last name joined by one space, NULL parts read as empty."""
    return blank_as_empty_concat("first_name", F.lit(" "), "last_name")


# Headline measures of the star by name: (table role, aggregate).
MEASURES = {
    "total_sales": ("fact", lambda: F.sum("sales_amount")),
    "total_quantity": ("fact", lambda: F.sum("quantity")),
    "avg_price": ("fact", lambda: int_mean("price")),
    "total_no_of_orders": ("fact", lambda: F.count_distinct("order_number")),
    "total_no_of_products": ("products", lambda: F.count("product_key")),
    "total_no_of_customers": ("customers", lambda: F.count("customer_key")),
    "ordering_customers": ("fact", lambda: F.count_distinct("customer_key")),
}


def measure(df: DataFrame, name: str) -> DataFrame:
    """One headline measure over ``df`` (the table its role names), as one
    row with a bigint column called ``name``."""
    return df.agg(MEASURES[name][1]().cast("bigint").alias(name))


def date_bounds(df: DataFrame, col: str, first: str, last: str) -> DataFrame:
    """Smallest and largest non-NULL value of a date column."""
    return df.agg(F.min(col).alias(first), F.max(col).alias(last))


def order_date_span(fact: DataFrame) -> DataFrame:
    """First and last order dates and the months between them."""
    bounds = date_bounds(fact, "order_date", "first_order_date", "last_order_date")
    return bounds.withColumn("order_range_months", months_between_boundaries("first_order_date", "last_order_date"))


def customer_age_extremes(customers: DataFrame, as_of=AS_OF) -> DataFrame:
    """Oldest and youngest birth dates and their ages on ``as_of``."""
    ref = F.lit(as_of).cast("date")
    return customers.agg(
        F.min("birthdate").alias("oldest_birthdate"),
        F.max("birthdate").alias("youngest_birthdate"),
    ).select(
        "oldest_birthdate",
        years_between(F.col("oldest_birthdate"), ref).alias("oldest_age"),
        "youngest_birthdate",
        years_between(F.col("youngest_birthdate"), ref).alias("youngest_age"),
    )


def key_metrics(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Headline measures as ``measure_name, measure_value`` rows.

    One aggregate pass per table instead of one scan per measure.
    """
    names = ["total_sales", "total_quantity", "avg_price", "total_no_of_orders", "total_no_of_products", "total_no_of_customers"]
    tables = {"fact": fact, "products": products, "customers": customers}
    parts = []
    for role, df in tables.items():
        wanted = {n: MEASURES[n][1]() for n in names if MEASURES[n][0] == role}
        parts.append(measures_table(df, wanted, "measure_name", "measure_value"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def revenue_by_product_name(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Total revenue per product name over all lines; unknown products form NULL."""
    per_key = pre_aggregate(fact, "product_key", ["sales_amount"])
    return with_product(per_key, products, ["product_name"]).groupBy("product_name").agg(
        F.sum("sales_amount").cast("bigint").alias("total_revenue")
    )


def revenue_by_customer_name(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Total revenue per customer name; namesakes merge, unknown customers are ' '."""
    per_key = pre_aggregate(fact, "customer_key", ["sales_amount"])
    named = with_customer(per_key, customers, ["first_name", "last_name"])
    return magnitude(
        named.withColumn("customer_name", customer_name()),
        ["customer_name"],
        F.sum("sales_amount").cast("bigint"),
        "total_revenue",
    )


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Total revenue per category; unknown and uncategorised products form NULL."""
    per_key = pre_aggregate(fact, "product_key", ["sales_amount"])
    return magnitude(
        with_product(per_key, products, ["category"]), ["category"], F.sum("sales_amount").cast("bigint"), "total_revenue"
    )


def items_sold_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Units sold per customer country; unknown customers and no location form NULL."""
    per_key = pre_aggregate(fact, "customer_key", ["quantity"])
    return magnitude(
        with_customer(per_key, customers, ["country"]), ["country"], F.sum("quantity").cast("bigint"), "total_sold_items"
    )


def least_active_customers(fact: DataFrame, customers: DataFrame, n: int = 3, rank_by: str = "lines") -> DataFrame:
    """Customers in the ``n`` lowest dense ranks, showing distinct orders.

    They are ranked by their number of order lines, or by distinct orders with
    ``rank_by="orders"``.
    """
    per_key = fact.groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("total_orders"),
        F.count("order_number").alias("_lines"),
    )
    named = with_customer(per_key, customers, ["first_name", "last_name"]).withColumn("customer_name", customer_name())
    measure = {"lines": "_lines", "orders": "total_orders"}[rank_by]
    ranked = dense_rank_cut(named, measure, "rank_orders", n, ascending=True)
    return ranked.select("customer_key", "customer_name", "total_orders", "rank_orders")


def column_profile(df: DataFrame) -> DataFrame:
    """Name, position, type, NULL count and exact distinct count per column.

    Each column is counted by its own narrow aggregation, so no row is
    multiplied; pass a stored table, of which each then reads one column.
    """
    parts = []
    for i, f in enumerate(df.schema.fields):
        values = df.groupBy(F.col(f.name).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        nulls = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0))
        parts.append(
            values.agg(nulls.alias("null_count"), F.count("value").alias("distinct_count")).select(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("ordinal_position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                "null_count",
                "distinct_count",
            )
        )
    return reduce(DataFrame.unionByName, parts)


# Queries over a folder of landing tables.


def distinct_countries_query(spark, source_dir: str) -> DataFrame:
    """Distinct customer countries, NULL first."""
    return distinct_values(Warehouse(spark, source_dir).customer_rows, ["country"])


def product_hierarchy_query(spark, source_dir: str) -> DataFrame:
    """Distinct category, subcategory and product name of current products."""
    return distinct_values(Warehouse(spark, source_dir).product_rows, ["category", "subcategory", "product_name"])


def order_date_span_query(spark, source_dir: str) -> DataFrame:
    """First and last order date and the months between them."""
    lines = Warehouse(spark, source_dir).sales  # the fact has the same order dates
    return order_date_span(lines.withColumnRenamed("sls_order_dt", "order_date"))


def customer_age_extremes_query(spark, source_dir: str) -> DataFrame:
    """Oldest and youngest customers' birth dates and ages."""
    return customer_age_extremes(Warehouse(spark, source_dir).customer_rows)


def key_metrics_query(spark, source_dir: str) -> DataFrame:
    """The business's headline measures as name and value rows."""
    w = Warehouse(spark, source_dir)
    return key_metrics(w.fact_sales, w.dim_products, w.dim_customers)


def ordering_customers_query(spark, source_dir: str) -> DataFrame:
    """Number of distinct customers with at least one order line."""
    return measure(Warehouse(spark, source_dir).fact_sales, "ordering_customers").withColumnRenamed(
        "ordering_customers", "total_customers"
    )


def customers_by_country_query(spark, source_dir: str) -> DataFrame:
    """Customer dimension rows per country."""
    return magnitude(Warehouse(spark, source_dir).customer_rows, ["country"], F.count(F.lit(1)), "total_customers")


def customers_by_gender_query(spark, source_dir: str) -> DataFrame:
    """Customer dimension rows per resolved gender."""
    return magnitude(Warehouse(spark, source_dir).customer_rows, ["gender"], F.count(F.lit(1)), "total_customers")


def products_by_category_query(spark, source_dir: str) -> DataFrame:
    """Current products per category."""
    return magnitude(Warehouse(spark, source_dir).product_rows, ["category"], F.count(F.lit(1)), "total_products")


def avg_cost_by_category_query(spark, source_dir: str) -> DataFrame:
    """Truncated integer mean product cost per category."""
    return magnitude(Warehouse(spark, source_dir).product_rows, ["category"], int_mean("cost"), "avg_cost")


def revenue_by_category_query(spark, source_dir: str) -> DataFrame:
    """Total revenue per product category."""
    w = Warehouse(spark, source_dir)
    return revenue_by_category(w.fact_sales, w.dim_products)


def revenue_by_customer_name_query(spark, source_dir: str) -> DataFrame:
    """Total revenue per customer name."""
    w = Warehouse(spark, source_dir)
    return revenue_by_customer_name(w.fact_sales, w.dim_customers)


def items_sold_by_country_query(spark, source_dir: str) -> DataFrame:
    """Total units sold per customer country."""
    w = Warehouse(spark, source_dir)
    return items_sold_by_country(w.fact_sales, w.dim_customers)


def top5_products_by_revenue_query(spark, source_dir: str) -> DataFrame:
    """The five product names with the highest revenue."""
    w = Warehouse(spark, source_dir)
    return top_n(revenue_by_product_name(w.fact_sales, w.dim_products), "product_name", "total_revenue", 5)


def top_ranked_products_query(spark, source_dir: str) -> DataFrame:
    """Product names in the top five distinct revenue values, ties kept."""
    w = Warehouse(spark, source_dir)
    return dense_rank_cut(revenue_by_product_name(w.fact_sales, w.dim_products), "total_revenue", "rank_products", 5)


def bottom5_products_by_revenue_query(spark, source_dir: str) -> DataFrame:
    """The five product names with the lowest revenue among those that sold."""
    w = Warehouse(spark, source_dir)
    return top_n(revenue_by_product_name(w.fact_sales, w.dim_products), "product_name", "total_revenue", 5, ascending=True)


def least_active_customers_query(spark, source_dir: str) -> DataFrame:
    """Customers in the three lowest activity ranks."""
    w = Warehouse(spark, source_dir)
    return least_active_customers(w.fact_sales, w.dim_customers, 3)


def customers_with_fewest_orders_query(spark, source_dir: str) -> DataFrame:
    """Customers in the three lowest ranks of distinct orders."""
    w = Warehouse(spark, source_dir)
    return least_active_customers(w.fact_sales, w.dim_customers, 3, rank_by="orders")


def fact_column_profile_query(spark, source_dir: str) -> DataFrame:
    """Store the sales fact of ``source_dir`` and profile its nine columns."""
    store = TableStore(spark, run_folder(spark, "warehouse"))
    folder, _ = store.write("gold", "fact_sales", Warehouse(spark, source_dir).fact_sales, "profile")
    return column_profile(spark.read.parquet(folder))

