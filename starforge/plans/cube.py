"""Sales by year, country and category with every subtotal.

A cube repeats its input for each subset of the dimensions, and exact distinct
counts repeat it again. The sums are therefore taken per combination first. For
the counts, each order and each customer gathers the combinations it occurs in,
and says for every subtotal once that it belongs there; these statements are
counted before they are shuffled.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.plans.analytics import with_customer, with_product
from starforge.plans.gold import Warehouse
from starforge.session import materialize

DIMENSIONS = {"order_year": "all_years", "country": "all_countries", "category": "all_categories"}
MEASURES = ("total_sales", "total_quantity", "total_orders", "total_customers")


def count_in_subtotals(rows: DataFrame, what: str, name: str) -> DataFrame:
    """How many different values of ``what`` there are in every subtotal that has any."""
    held = rows.where(F.col(what).isNotNull()).groupBy(what).agg(F.collect_set(F.struct(*DIMENSIONS)).alias("held"))

    def within(summed: tuple[bool, ...]):
        def place(row):
            values = (F.when(F.lit(not out), row[d]).alias(d) for d, out in zip(DIMENSIONS, summed))
            return F.struct(*values, *(F.lit(out).alias(flag) for flag, out in zip(DIMENSIONS.values(), summed)))

        return F.array_distinct(F.transform("held", place))

    places = F.concat(*(within(summed) for summed in product((False, True), repeat=len(DIMENSIONS))))
    return held.select(F.inline(places)).groupBy(*DIMENSIONS, *DIMENSIONS.values()).agg(F.count(F.lit(1)).alias(name))


def sales_cube(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Dated sales for every subset of order year, customer country and product category.

    A dimension outside the subset is NULL and flagged; NULL without the flag
    stands for unknown values. Orders and customers are counted anew in each
    row, so they need not add up.
    """
    dated = fact.where(F.col("order_date").isNotNull())
    sums = [F.sum(c).alias(c) for c in ("sales_amount", "quantity")]
    named = with_product(dated.withColumn("order_year", F.year("order_date")), products, ["category"])
    lines = named.groupBy("order_year", "category", "customer_key", "order_number").agg(*sums)
    orders = materialize(with_customer(lines, customers, ["country"]))
    flags = [(F.grouping(d) == 1).alias(flag) for d, flag in DIMENSIONS.items()]
    totals = [F.sum(c).cast("bigint").alias(name) for c, name in (("sales_amount", "total_sales"), ("quantity", "total_quantity"))]
    found = orders.groupBy(*DIMENSIONS).agg(*sums).cube(*DIMENSIONS).agg(*flags, *totals)
    counted = [count_in_subtotals(orders, "order_number", "total_orders"), count_in_subtotals(orders, "customer_key", "total_customers")]
    # Each part has one row for a subtotal at most, so the one value that is not NULL is the measure.
    together = found.unionByName(counted[0], allowMissingColumns=True).unionByName(counted[1], allowMissingColumns=True)
    best = {m: F.max(m) for m in MEASURES}
    best |= {m: F.coalesce(best[m], F.lit(0)) for m in ("total_orders", "total_customers")}
    return together.groupBy(*DIMENSIONS, *DIMENSIONS.values()).agg(*(c.cast("bigint").alias(m) for m, c in best.items()))


def sales_cube_query(spark, source_dir: str) -> DataFrame:
    """Sales of ``source_dir`` by year, country and category with all subtotals."""
    w = Warehouse(spark, source_dir)
    return sales_cube(w.fact_sales, w.dim_customers, w.dim_products)
