"""Reconciling two loads of the star: which dimension members were added,
changed or removed between an earlier and a later build.

The comparison is exact and fully distributed: rows of both builds are
counted per (natural key, attributes) and full-outer-joined on that
combination (NULL equal to NULL), so a key whose rows differ in any way
shows up with a count mismatch. No group is ever collected into one task.
Surrogate keys are left out, since they are renumbered by every build.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import broadcast_if_small
from starforge.plans.gold import Warehouse
from starforge.plans.loads import load_gold, load_silver, new_run_id, require_stored
from starforge.session import run_folder
from starforge.sources.store import TableStore
from starforge.sources.tables import read_table

CUSTOMER_KEY = ("customer_id",)
CUSTOMER_ATTRIBUTES = (
    "customer_number", "first_name", "last_name", "country", "marital_status", "gender", "birthdate", "create_date",
)
PRODUCT_KEY = ("product_number", "category_id")
PRODUCT_ATTRIBUTES = (
    "product_id", "product_name", "category", "subcategory", "cost", "product_line", "start_date", "maintenance",
)


def member_changes(
    earlier: DataFrame, later: DataFrame, key: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """One row per natural key that differs: ``key`` columns and ``change``
    ('added', 'removed' or 'changed')."""
    cols = [*key, *attributes]
    e = earlier.groupBy(*cols).agg(F.count(F.lit(1)).alias("_e"))
    later_counts = later.groupBy(*cols).agg(F.count(F.lit(1)).alias("_l"))
    renamed = later_counts.select(*[F.col(c).alias(f"_r_{c}") for c in cols], "_l")
    cond = None
    for c in cols:
        eq = e[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = eq if cond is None else cond & eq
    joined = e.join(renamed, cond, "full_outer")
    keyed = joined.select(
        *[F.coalesce(F.col(c), F.col(f"_r_{c}")).alias(c) for c in key],
        F.coalesce("_e", F.lit(0)).alias("_e"),
        F.coalesce("_l", F.lit(0)).alias("_l"),
    )
    per_key = keyed.groupBy(*key).agg(
        F.sum("_e").alias("_in_earlier"),
        F.sum("_l").alias("_in_later"),
        F.max((F.col("_e") != F.col("_l")).cast("int")).alias("_differs"),
    )
    change = (
        F.when(F.col("_in_earlier") == 0, "added")
        .when(F.col("_in_later") == 0, "removed")
        .when(F.col("_differs") == 1, "changed")
    )
    return per_key.withColumn("change", change).where(F.col("change").isNotNull()).select(*key, "change")


def dimension_changes(earlier: Warehouse, later: Warehouse) -> DataFrame:
    """Changed members of both dimensions, with their natural key as text."""
    customers = member_changes(earlier.dim_customers, later.dim_customers, CUSTOMER_KEY, CUSTOMER_ATTRIBUTES)
    products = member_changes(earlier.dim_products, later.dim_products, PRODUCT_KEY, PRODUCT_ATTRIBUTES)
    return customers.select(
        F.lit("customers").alias("dimension"), F.col("customer_id").cast("string").alias("natural_key"), "change"
    ).unionByName(
        products.select(
            F.lit("products").alias("dimension"),
            F.concat_ws("|", F.coalesce("product_number", F.lit("")), F.coalesce("category_id", F.lit(""))).alias(
                "natural_key"
            ),
            "change",
        )
    )


def dimension_change_summary(earlier: Warehouse, later: Warehouse) -> DataFrame:
    """Per dimension and kind of change, the number of natural keys."""
    return (
        dimension_changes(earlier, later)
        .groupBy("dimension", "change")
        .agg(F.count(F.lit(1)).alias("members"))
        .orderBy("dimension", "change")
    )


def reconcile_customer_revenue(sales: DataFrame, fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose order lines or revenue differ between the cleansed sales and the star.

    Wrong keys show as a customer with too few and one with too many lines,
    multiplied rows as too many. Customers that the dimension lacks form one
    group with a NULL id. Both sides are summed before they meet, and only
    customers that differ are returned.
    """
    known = customers.select("customer_id", "customer_key").where("customer_id IS NOT NULL")
    ids = broadcast_if_small(known.select("customer_id").distinct().withColumn("_id", F.col("customer_id")))

    def side(lines: DataFrame, amount: str, name: str) -> DataFrame:
        return lines.groupBy("customer_id").agg(F.sum("_lines").alias(f"{name}_lines"), F.sum(amount).cast("bigint").alias(f"{name}_sales"))

    def per(df: DataFrame, key: str, amount: str) -> DataFrame:
        return df.groupBy(key).agg(F.count(F.lit(1)).alias("_lines"), F.sum(amount).alias(amount))

    sold = per(sales, "sls_cust_id", "sls_sales").withColumnRenamed("sls_cust_id", "customer_id")
    source = side(sold.join(ids, "customer_id", "left").withColumn("customer_id", F.col("_id")), "sls_sales", "source")
    keyed = per(fact, "customer_key", "sales_amount").join(broadcast_if_small(known), "customer_key", "left")
    star = side(keyed, "sales_amount", "star").withColumnRenamed("customer_id", "star_id")
    both = source.join(star, source.customer_id.eqNullSafe(star.star_id), "full_outer")
    lines = {f"{name}_lines": F.coalesce(f"{name}_lines", F.lit(0)).cast("bigint") for name in ("source", "star")}
    found = both.withColumns({"customer_id": F.coalesce("customer_id", "star_id"), **lines})
    same = (F.col("source_lines") == F.col("star_lines")) & F.col("source_sales").eqNullSafe(F.col("star_sales"))
    return found.where(~same).select("customer_id", "source_lines", "star_lines", "source_sales", "star_sales")


def reconcile_customer_revenue_query(spark, source_dir: str) -> DataFrame:
    """Store the warehouse of ``source_dir`` and compare its star with its cleansed sales."""
    store, run = TableStore(spark, run_folder(spark, "warehouse")), new_run_id()
    require_stored(load_silver(lambda t: read_table(spark, source_dir, t), store, run))
    require_stored(load_gold(store, run))
    return reconcile_customer_revenue(
        store.read("silver", "crm_sales_details"), store.read("gold", "fact_sales"), store.read("gold", "dim_customers")
    )
