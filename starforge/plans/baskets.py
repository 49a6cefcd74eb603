"""Market baskets: products that are bought in the same order.

An order's products are gathered in one row, which also counts the orders, and
meet within it. Those of very large orders meet by a join instead, which
adaptive execution can split. Pairs are counted before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import trailing_key
from starforge.operators.joins import broadcast_if_small
from starforge.plans.analytics import with_product
from starforge.plans.gold import Warehouse
from starforge.session import materialize

# Products up to which an order's pairs are formed within its row.
ROW_PRODUCTS = 1000


def bought_together(baskets: DataFrame, row_products: int = ROW_PRODUCTS) -> DataFrame:
    """Pairs of products that share an order, from (order_number, product) rows without NULLs; repeats count once.

    ``lift`` is how many times more orders hold both than if products were
    bought independently of each other.
    """
    held = materialize(baskets.groupBy("order_number").agg(F.collect_set("product").alias("products")))
    orders = held.count()
    each = materialize(held.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders")))
    large = F.size("products") > row_products
    pairs = held.where(~large).select("products", F.explode("products").alias("product_a")).select("product_a", F.explode("products").alias("product_b"))
    first, second = (held.where(large).select("order_number", F.explode("products").alias(name)) for name in ("product_a", "product_b"))
    pairs = pairs.unionByName(first.join(second, "order_number").drop("order_number")).where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    for side in "ab":
        counts = each.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
        pairs = pairs.join(broadcast_if_small(counts), f"product_{side}")
    lift = F.col("orders_together").cast("double") * F.lit(float(orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def products_bought_together(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of product numbers, trailing spaces ignored, that known orders hold together."""
    lines = with_product(fact.select("order_number", "product_key").distinct(), products, ["product_number"])
    baskets = lines.select("order_number", trailing_key("product_number").alias("product"))
    return bought_together(baskets.where("order_number IS NOT NULL AND product IS NOT NULL"))


def products_bought_together_query(spark, source_dir: str) -> DataFrame:
    """Products of ``source_dir`` that were bought in the same order."""
    w = Warehouse(spark, source_dir)
    return products_bought_together(w.fact_sales, w.dim_products)
