"""Cleansed layer: one function per landing table.

Each takes the landing DataFrame and returns the cleansed one, conformed to
the silver schema and stamped with the load time. Only the customer table
changes the row count (one row per customer id); the product table needs one
window per raw product key; the other four are pure projections with no
shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import codes, decode
from starforge.operators.cleanse import (
    drop_null_keys,
    fill_missing,
    latest_per_key,
    null_after,
    parse_int_dates,
    remove_chars,
    repaired_price,
    repaired_sales,
    split_key,
    stamp_load,
    standardize,
    strip_prefix,
    trim_columns,
    validity_end,
)
from starforge.sources.schemas import SILVER
from starforge.sources.tables import Sources, conform

# Default reference date for age, recency and future-date rules, and the
# default load timestamp; both are parameters so results never drift daily.
AS_OF = dt.date(2026, 1, 1)
LOADED_AT = dt.datetime(2026, 1, 1, 0, 0, 0)

CUSTOMER_TIEBREAK = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")


def clean_customers(raw: DataFrame, loaded_at=LOADED_AT) -> DataFrame:
    """One latest record per customer id, trimmed names, decoded codes."""
    latest = latest_per_key(drop_null_keys(raw, ["cst_id"]), ["cst_id"], "cst_create_date", CUSTOMER_TIEBREAK)
    out = trim_columns(latest, ["cst_firstname", "cst_lastname"]).select(
        "cst_id",
        "cst_key",
        "cst_firstname",
        "cst_lastname",
        decode("cst_marital_status", codes.MARITAL_STATUS).alias("cst_marital_status"),
        decode("cst_gndr", codes.CRM_GENDER).alias("cst_gndr"),
        "cst_create_date",
    )
    return conform(stamp_load(out, loaded_at), SILVER["crm_cust_info"])


def clean_products(raw: DataFrame, loaded_at=LOADED_AT) -> DataFrame:
    """Split the key, fill costs, decode lines and derive validity ranges.

    The end date is derived from the next version of the same raw key; the
    source end date is ignored.
    """
    cat_id, number = split_key("prd_key", 5, 7)
    out = fill_missing(raw, {"prd_cost": 0}).select(
        "prd_id",
        cat_id.alias("cat_id"),
        number.alias("prd_key"),
        "prd_nm",
        "prd_cost",
        decode("prd_line", codes.PRODUCT_LINE).alias("prd_line"),
        F.to_date("prd_start_dt").alias("prd_start_dt"),
        validity_end("prd_key", "prd_start_dt", "prd_id").alias("prd_end_dt"),
    )
    return conform(stamp_load(out, loaded_at), SILVER["crm_prd_info"])


def sales_repairs(raw: DataFrame) -> DataFrame:
    """Order lines with parsed dates and repaired amount and price, no stamp."""
    dated = parse_int_dates(raw, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"])
    return dated.withColumns(
        {
            "sls_sales": repaired_sales("sls_sales", "sls_quantity", "sls_price"),
            "sls_price": repaired_price("sls_sales", "sls_quantity", "sls_price"),
        }
    )


def clean_sales(raw: DataFrame, loaded_at=LOADED_AT) -> DataFrame:
    """Parse integer dates and repair amounts and prices; repeats stay."""
    return conform(stamp_load(sales_repairs(raw), loaded_at), SILVER["crm_sales_details"])


def clean_demographics(raw: DataFrame, as_of=AS_OF, loaded_at=LOADED_AT) -> DataFrame:
    """Strip the id prefix, drop future birth dates, standardize gender."""
    out = raw.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_after("bdate", as_of).alias("bdate"),
        decode("gen", codes.ERP_GENDER).alias("gen"),
    )
    return conform(stamp_load(out, loaded_at), SILVER["erp_cust_az12"])


def clean_locations(raw: DataFrame, loaded_at=LOADED_AT) -> DataFrame:
    """Remove dashes from ids and standardize country names."""
    out = raw.select(
        remove_chars("cid", "-").alias("cid"),
        standardize("cntry", codes.COUNTRY_ALIASES).alias("cntry"),
    )
    return conform(stamp_load(out, loaded_at), SILVER["erp_loc_a101"])


def clean_categories(raw: DataFrame, loaded_at=LOADED_AT) -> DataFrame:
    """The category lookup unchanged, with the load timestamp."""
    return conform(stamp_load(raw, loaded_at), SILVER["erp_px_cat_g1v2"])


CLEANERS = {
    "crm_cust_info": clean_customers,
    "crm_prd_info": clean_products,
    "crm_sales_details": clean_sales,
    "erp_cust_az12": clean_demographics,
    "erp_loc_a101": clean_locations,
    "erp_px_cat_g1v2": clean_categories,
}


def cleanse(name: str, raw: DataFrame, as_of=AS_OF, loaded_at=LOADED_AT) -> DataFrame:
    """Cleanse landing table ``name``."""
    if name == "erp_cust_az12":
        return clean_demographics(raw, as_of, loaded_at)
    return CLEANERS[name](raw, loaded_at)


# Queries over a folder of landing tables.


def clean_customers_query(spark, source_dir: str) -> DataFrame:
    """Cleansed CRM customers from the landing tables in ``source_dir``."""
    return clean_customers(Sources(spark, source_dir).crm_cust_info)


def clean_products_query(spark, source_dir: str) -> DataFrame:
    """Cleansed product versions from the landing tables in ``source_dir``."""
    return clean_products(Sources(spark, source_dir).crm_prd_info)


def clean_sales_query(spark, source_dir: str) -> DataFrame:
    """Cleansed order lines from the landing tables in ``source_dir``."""
    return clean_sales(Sources(spark, source_dir).crm_sales_details)


def clean_demographics_query(spark, source_dir: str) -> DataFrame:
    """Cleansed ERP demographics from the landing tables in ``source_dir``."""
    return clean_demographics(Sources(spark, source_dir).erp_cust_az12)


def clean_locations_query(spark, source_dir: str) -> DataFrame:
    """Cleansed ERP locations from the landing tables in ``source_dir``."""
    return clean_locations(Sources(spark, source_dir).erp_loc_a101)


def clean_categories_query(spark, source_dir: str) -> DataFrame:
    """Cleansed category lookup from the landing tables in ``source_dir``."""
    return clean_categories(Sources(spark, source_dir).erp_px_cat_g1v2)
