"""Star schema: customer and product dimensions and the sales fact.

Dimensions get gapless surrogate keys (see ``operators.keys``), which also
checkpoints them, so every later use sees the same keys. The fact swaps
natural keys for those surrogates with left joins: a miss keeps the line with
a NULL key, several matches multiply it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import trailing_key
from starforge.operators.aggregate import repeated_keys
from starforge.operators.joins import BROADCAST_ROWS, current_versions, enrich, enrich_many, lookup_keys, prefer_source
from starforge.operators.keys import surrogate_keys
from starforge.plans import silver
from starforge.sources.schemas import GOLD
from starforge.sources.tables import Sources, conform


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Cleansed CRM customers with their ERP data, before keys are added.

    ERP rows join on the customer number with trailing spaces ignored; every
    match makes a row. Both lookups share one join key, so without broadcasts
    the customers are shuffled once for the two joins. Gender prefers the
    CRM value unless it is unknown.
    """
    joined = enrich_many(
        customers, "cst_key", [(demographics, "cid", ["bdate", "gen"]), (locations, "cid", ["cntry"])]
    )
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension: the customer rows with surrogate keys."""
    rows = customer_rows(customers, demographics, locations)
    keyed = surrogate_keys(rows, "customer_key", ["customer_id", "birthdate", "gender", "country"])
    return conform(keyed, GOLD["dim_customers"])


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product versions enriched with their category, before keys are added."""
    joined = enrich(
        products,
        categories,
        "cat_id",
        "id",
        ["cat", "subcat", "maintenance"],
        max_broadcast_rows=BROADCAST_ROWS,
    )
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("prd_cost").cast("int").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
        F.col("prd_end_dt").alias("end_date"),
        F.col("maintenance"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension: current versions only, with their category."""
    current = current_versions(products, "prd_end_dt")
    keyed = surrogate_keys(
        product_rows(current, categories), "product_key", ["start_date", "product_number", "product_id"]
    )
    return conform(keyed, GOLD["dim_products"])


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales fact at order-line grain keyed by the stored dimensions.

    Always the current product, never the version valid at the order date.
    """
    keyed = lookup_keys(sales, products, "sls_prd_key", "product_number", "product_key", trailing_spaces=True)
    keyed = lookup_keys(keyed, customers, "sls_cust_id", "customer_id", "customer_key")
    out = keyed.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )
    return conform(out, GOLD["fact_sales"])


class FanOutError(ValueError):
    """Strict mode found natural keys that would multiply star rows."""


def require_unique(df: DataFrame, key: str, what: str, sample: int = 5) -> None:
    """Raise ``FanOutError`` if ``key`` (trailing spaces ignored) repeats in ``df``."""
    repeated = repeated_keys(df, trailing_key(key)).limit(sample).collect()
    if repeated:
        shown = ", ".join(f"{r.natural_key!r} x{r.row_count}" for r in repeated)
        raise FanOutError(f"{what}: natural keys occur more than once ({shown})")


class Warehouse:
    """The cleansed layer and star built lazily from a folder of landing tables.

    Each layer is built once per instance; the dimensions are checkpointed
    when their keys are assigned, so the fact and every analysis see the same
    keys. With ``strict`` the dimensions refuse join inputs whose natural keys
    repeat, instead of multiplying rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        as_of=silver.AS_OF,
        loaded_at=silver.LOADED_AT,
        strict: bool = False,
    ):
        self.spark = spark
        self.sources = Sources(spark, source_dir)
        self.as_of = as_of
        self.loaded_at = loaded_at
        self.strict = strict

    @cached_property
    def customers(self) -> DataFrame:
        return silver.clean_customers(self.sources.crm_cust_info, self.loaded_at)

    @cached_property
    def products(self) -> DataFrame:
        return silver.clean_products(self.sources.crm_prd_info, self.loaded_at)

    @cached_property
    def sales(self) -> DataFrame:
        return silver.clean_sales(self.sources.crm_sales_details, self.loaded_at)

    @cached_property
    def demographics(self) -> DataFrame:
        return silver.clean_demographics(self.sources.erp_cust_az12, self.as_of, self.loaded_at)

    @cached_property
    def locations(self) -> DataFrame:
        return silver.clean_locations(self.sources.erp_loc_a101, self.loaded_at)

    @cached_property
    def categories(self) -> DataFrame:
        return silver.clean_categories(self.sources.erp_px_cat_g1v2, self.loaded_at)

    @cached_property
    def dim_customers(self) -> DataFrame:
        if self.strict:
            require_unique(self.demographics, "cid", "demographics")
            require_unique(self.locations, "cid", "locations")
        return dim_customers(self.customers, self.demographics, self.locations)

    @cached_property
    def dim_products(self) -> DataFrame:
        if self.strict:
            require_unique(self.products.where(F.col("prd_end_dt").isNull()), "prd_key", "current products")
            require_unique(self.categories, "id", "categories")
        return dim_products(self.products, self.categories)

    @cached_property
    def customer_rows(self) -> DataFrame:
        """The customer dimension without its keys, for questions that need none: nothing is sorted or stored."""
        return customer_rows(self.customers, self.demographics, self.locations)

    @cached_property
    def product_rows(self) -> DataFrame:
        """The product dimension without its keys."""
        return product_rows(current_versions(self.products, "prd_end_dt"), self.categories)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return fact_sales(self.sales, self.dim_products, self.dim_customers)


class StoredLayer:
    """Tables of one stored layer, read by name (as ``Sources`` reads landing)."""

    def __init__(self, store, layer: str):
        self.store = store
        self.layer = layer

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.store.read(self.layer, name)


class StoredWarehouse(Warehouse):
    """The same interface as ``Warehouse``, over tables a refresh has stored.

    Checks and analyses then read the committed cleansed and star tables
    instead of recomputing them from the landing layer.
    """

    def __init__(self, spark: SparkSession, root: str, as_of=silver.AS_OF, loaded_at=silver.LOADED_AT):
        from starforge.sources.store import TableStore

        self.spark = spark
        self.store = TableStore(spark, root)
        self.sources = StoredLayer(self.store, "bronze")
        self.as_of = as_of
        self.loaded_at = loaded_at
        self.strict = False
        silver_layer = StoredLayer(self.store, "silver")
        gold_layer = StoredLayer(self.store, "gold")
        for attr, table in (
            ("customers", "crm_cust_info"),
            ("products", "crm_prd_info"),
            ("sales", "crm_sales_details"),
            ("demographics", "erp_cust_az12"),
            ("locations", "erp_loc_a101"),
            ("categories", "erp_px_cat_g1v2"),
        ):
            self.__dict__[attr] = getattr(silver_layer, table)
        for table in ("dim_customers", "dim_products", "fact_sales"):
            self.__dict__[table] = getattr(gold_layer, table)
        self.__dict__["customer_rows"], self.__dict__["product_rows"] = self.dim_customers, self.dim_products


def dim_customers_query(spark, source_dir: str) -> DataFrame:
    """Customer dimension built from the landing tables in ``source_dir``."""
    return Warehouse(spark, source_dir).dim_customers


def dim_products_query(spark, source_dir: str) -> DataFrame:
    """Product dimension built from the landing tables in ``source_dir``."""
    return Warehouse(spark, source_dir).dim_products


def fact_sales_query(spark, source_dir: str) -> DataFrame:
    """Sales fact built from the landing tables in ``source_dir``."""
    return Warehouse(spark, source_dir).fact_sales
