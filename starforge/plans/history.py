"""Historised dimensions: customer and product versions, and sales matched
to the product version valid on the order date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import codes, decode
from starforge.operators.cleanse import latest_per_key
from starforge.operators.history import as_of_join, collapse_versions
from starforge.operators.joins import BROADCAST_ROWS
from starforge.operators.keys import surrogate_keys
from starforge.plans.gold import Warehouse, product_rows
from starforge.plans.silver import CUSTOMER_TIEBREAK, sales_repairs
from starforge.sources.tables import Sources, conform

CUSTOMER_ATTRIBUTES = ("cst_key", "first_name", "last_name", "marital_status", "gender")

CUSTOMER_HISTORY = (
    "cst_id bigint, version int, cst_key string, first_name string, last_name string, "
    "marital_status string, gender string, valid_from date, valid_to date, is_current boolean"
)

PRODUCT_HISTORY = (
    "version_key bigint, product_id bigint, product_number string, product_name string, "
    "category_id string, category string, subcategory string, cost int, product_line string, "
    "start_date date, end_date date, maintenance string, is_current boolean"
)

SALES_AS_OF = (
    "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, "
    "sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, version_key bigint, cost int, "
    "category string"
)


def customer_history(raw: DataFrame) -> DataFrame:
    """Type-2 history of CRM customer attributes from repeated records.

    One record per (id, create date), chosen as the cleansing does; records
    with unchanged attributes extend the current version.
    """
    dated = raw.where(F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull())
    snapshots = latest_per_key(dated, ["cst_id", "cst_create_date"], "cst_create_date", CUSTOMER_TIEBREAK)
    cleansed = snapshots.select(
        "cst_id",
        "cst_create_date",
        "cst_key",
        F.trim("cst_firstname").alias("first_name"),
        F.trim("cst_lastname").alias("last_name"),
        decode("cst_marital_status", codes.MARITAL_STATUS).alias("marital_status"),
        decode("cst_gndr", codes.CRM_GENDER).alias("gender"),
    )
    history = collapse_versions(cleansed, "cst_id", "cst_create_date", CUSTOMER_ATTRIBUTES)
    return conform(history, CUSTOMER_HISTORY)


def product_history(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product version with its category and validity, keyed 1..n."""
    rows = product_rows(products, categories).withColumn("is_current", F.col("end_date").isNull())
    keyed = surrogate_keys(rows, "version_key", ["start_date", "product_number", "product_id"])
    return conform(keyed, PRODUCT_HISTORY)


def sales_product_as_of(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Each cleansed order line with the product version valid on its order date."""
    matched = as_of_join(
        sales,
        history,
        "sls_prd_key",
        "product_number",
        "sls_order_dt",
        "start_date",
        "end_date",
        ["version_key", "cost", "category"],
        max_broadcast_rows=BROADCAST_ROWS,
    )
    return conform(matched, SALES_AS_OF)


def historical_margin_by_category(matched: DataFrame) -> DataFrame:
    """Yearly sales, cost and gross margin per category of the product version
    valid on the order date.

    Cost is quantity x the version's unit cost; lines without a valid version
    form the NULL category and add no cost. Lines matching several versions
    count once per version, as the as-of match returns them.
    """
    dated = matched.where(F.col("sls_order_dt").isNotNull())
    line_cost = F.col("sls_quantity").cast("bigint") * F.col("cost").cast("bigint")
    per = dated.groupBy(F.year("sls_order_dt").alias("order_year"), "category").agg(
        F.sum("sls_sales").cast("bigint").alias("total_sales"),
        F.sum(line_cost).alias("total_cost"),
    )
    return per.withColumn("gross_margin", F.col("total_sales") - F.col("total_cost")).orderBy(
        "order_year", F.col("category").asc_nulls_first()
    )


def customer_history_query(spark, source_dir: str) -> DataFrame:
    """Customer attribute history from the landing tables in ``source_dir``."""
    return customer_history(Sources(spark, source_dir).crm_cust_info)


def product_history_query(spark, source_dir: str) -> DataFrame:
    """Every product version from the landing tables in ``source_dir``."""
    w = Warehouse(spark, source_dir)
    return product_history(w.products, w.categories)


def sales_product_as_of_query(spark, source_dir: str) -> DataFrame:
    """Order lines matched to the product version valid on the order date."""
    w = Warehouse(spark, source_dir)
    lines = sales_repairs(w.sources.crm_sales_details)
    return sales_product_as_of(lines, product_history(w.products, w.categories))


def historical_margin_by_category_query(spark, source_dir: str) -> DataFrame:
    """Yearly margin per historical category of the lines in ``source_dir``."""
    return historical_margin_by_category(sales_product_as_of_query(spark, source_dir))
