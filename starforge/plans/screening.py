"""Screening raw order lines: width checks before loading, quarantine of
lines that stay unusable after cleansing, and per-product outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import parse_yyyymmdd
from starforge.operators.cleanse import repaired_price, repaired_sales
from starforge.operators.joins import flag_missing
from starforge.operators.outliers import tukey_outliers
from starforge.operators.quality import text_widths
from starforge.plans.changes import sales_lines
from starforge.plans.gold import Warehouse
from starforge.plans.loads import require_stored
from starforge.session import run_folder
from starforge.sources.schemas import SOURCE_TABLES, TEXT_WIDTH
from starforge.sources.store import LoadResult, TableStore
from starforge.sources.tables import Sources

QUARANTINE_REASONS = (
    "bad_order_date",
    "bad_ship_date",
    "bad_due_date",
    "order_after_ship_or_due",
    "inconsistent_measures",
    "unknown_product",
    "unknown_customer",
)


def check_column_widths(tables: dict[str, DataFrame], limit: int = TEXT_WIDTH) -> DataFrame:
    """Longest value and count of overlong values per text column."""
    return text_widths(tables, limit)


def quarantine_sales_lines(raw: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw order lines that stay unusable after cleansing, with reason codes.

    Reasons are evaluated on the cleansed values but the raw columns are
    returned, so the source system can find the line it sent.
    """
    order, ship, due = (parse_yyyymmdd(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"))
    s = repaired_sales("sls_sales", "sls_quantity", "sls_price")
    p = repaired_price("sls_sales", "sls_quantity", "sls_price")
    q = F.col("sls_quantity")
    checked = raw.withColumns({"_order": order, "_ship": ship, "_due": due, "_s": s, "_p": p})
    checked = flag_missing(checked, products, "sls_prd_key", "product_number", "_no_product", trailing_spaces=True)
    checked = flag_missing(checked, customers, "sls_cust_id", "customer_id", "_no_customer")
    o, sh, du, ss, pp = (F.col(c) for c in ("_order", "_ship", "_due", "_s", "_p"))
    misordered = F.coalesce(o > sh, F.lit(False)) | F.coalesce(o > du, F.lit(False))
    inconsistent = F.coalesce(
        ss.isNull() | q.isNull() | pp.isNull() | (ss <= 0) | (q <= 0) | (pp <= 0) | (ss != q.cast("bigint") * pp), F.lit(False)
    )
    conditions = [o.isNull(), sh.isNull(), du.isNull(), misordered, inconsistent, F.col("_no_product"), F.col("_no_customer")]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(r)) for c, r in zip(conditions, QUARANTINE_REASONS)]))
    out = checked.withColumn("reasons", reasons).where(F.size("reasons") > 0)
    return out.select(*raw.columns, "reasons")


def load_quarantine(store: TableStore, run_id: str, raw: DataFrame, products: DataFrame, customers: DataFrame) -> LoadResult:
    """Store the lines to set aside, with their reasons, as ``silver.quarantine_sales_lines``."""
    return store.load(run_id, "silver", "quarantine_sales_lines", lambda: quarantine_sales_lines(raw, products, customers))


def sales_outliers(lines: DataFrame, k: float = 1.5) -> DataFrame:
    """Order lines whose amount or quantity is a Tukey outlier for its product.

    One row per (line, measure) flagged: the line's identifying columns, the
    measure ('sales_amount' or 'quantity'), its value, the product's
    quartiles and fences.
    """
    keyed = lines.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales", "sls_quantity", F.rtrim("sls_prd_key").alias("product_number"))
    flagged = tukey_outliers(keyed, "product_number", {"sales_amount": "sls_sales", "quantity": "sls_quantity"}, k)
    return flagged.drop("sls_sales", "sls_quantity", "product_number")


def check_column_widths_query(spark, source_dir: str) -> DataFrame:
    """Width check over the six landing tables in ``source_dir``."""
    src = Sources(spark, source_dir)
    return check_column_widths({t: getattr(src, t) for t in SOURCE_TABLES})


def quarantine_sales_lines_query(spark, source_dir: str) -> DataFrame:
    """Store the quarantined order lines of ``source_dir`` with their reasons, and return the stored table."""
    w, store = Warehouse(spark, source_dir), TableStore(spark, run_folder(spark, "warehouse"))
    require_stored([load_quarantine(store, "load", w.sources.crm_sales_details, w.dim_products, w.dim_customers)])
    return store.read("silver", "quarantine_sales_lines")


def sales_outliers_query(spark, source_dir: str) -> DataFrame:
    """Per-product outliers among the cleansed order lines of ``source_dir``."""
    return sales_outliers(sales_lines(Sources(spark, source_dir).crm_sales_details))
