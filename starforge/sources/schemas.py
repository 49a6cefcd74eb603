"""Declared schemas of the three warehouse layers.

Schemas are fixed and declared, never inferred. Landing (bronze) tables keep
the source systems' names and types; the cleansed (silver) layer adds
``dwh_create_date``; the star (gold) uses 64-bit surrogate keys.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Landing layer: the six source extracts, typed but uncleansed.
BRONZE = {
    "crm_cust_info": (
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    ),
    "crm_prd_info": (
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
    ),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
}

# The order-line change feed that follows crm_sales_details.
SALES_CHANGES = (
    "change_id bigint, change_ts timestamp_ntz, op string, sls_ord_num string, sls_prd_key string, "
    "sls_cust_id bigint, sls_order_dt int, sls_ship_dt int, sls_due_dt int, sls_sales int, "
    "sls_quantity int, sls_price int"
)

# Cleansed layer, same table names as landing.
SILVER = {
    "crm_cust_info": (
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date, "
        "dwh_create_date timestamp_ntz"
    ),
    "crm_prd_info": (
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost decimal(18,0), "
        "prd_line string, prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz"
    ),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
        "dwh_create_date timestamp_ntz"
    ),
    "erp_cust_az12": "cid string, bdate date, gen string, dwh_create_date timestamp_ntz",
    "erp_loc_a101": "cid string, cntry string, dwh_create_date timestamp_ntz",
    "erp_px_cat_g1v2": (
        "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp_ntz"
    ),
}

# Star schema.
GOLD = {
    "dim_customers": (
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, country string, marital_status string, gender string, "
        "birthdate date, create_date date"
    ),
    "dim_products": (
        "product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, cost int, "
        "product_line string, start_date date, maintenance string"
    ),
    "fact_sales": (
        "order_number string, product_key bigint, customer_key bigint, order_date date, "
        "shipping_date date, due_date date, sales_amount int, quantity int, price int"
    ),
}

# Declared width of every text column of the extracts.
TEXT_WIDTH = 50

# Landing tables by source system, in load order.
SOURCE_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)

GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")


# Spark SQL type names used in the declared schemas.
TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "decimal(18,0)": DecimalType(18, 0),
    "double": DoubleType(),
    "boolean": BooleanType(),
}


def columns(ddl: str) -> list[tuple[str, str]]:
    """``(name, type)`` pairs of a declared ``"name type, name type"`` list."""
    return [tuple(part.split(" ", 1)) for part in ddl.split(", ")]


def struct(ddl: str) -> StructType:
    """The ``StructType`` of a declared column list; no session needed."""
    return StructType([StructField(n, TYPES[t], True) for n, t in columns(ddl)])
