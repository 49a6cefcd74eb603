"""Privacy erasure: customers' personal data leave every stored table, their sales stay."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import trailing_key
from starforge.operators.cleanse import remove_chars, strip_prefix
from starforge.operators.joins import broadcast_if_small
from starforge.plans import silver
from starforge.plans.loads import FACT_BY_YEAR, LAYERS, by_order_year, require_stored, star_builders
from starforge.sources.store import Batch, TableStore

ERASURE = "layer string, table_name string, row_count bigint, rows_removed bigint, rows_unlinked bigint"
CUSTOMER_COLUMNS = {
    ("bronze", "crm_sales_details"): "sls_cust_id",
    ("silver", "crm_sales_details"): "sls_cust_id",
    ("gold", "fact_sales"): "customer_key",
}


def own_keys(records: DataFrame, requested: DataFrame) -> DataFrame:
    """(_key): customer numbers on records of requested customers and of no other customer, without trailing spaces.

    ``requested`` has one column, ``_id``.
    """
    marked = records.join(requested, F.col("cst_id") == F.col("_id"), "left")
    asked, other = F.col("_id").isNotNull(), F.col("cst_id").isNotNull() & F.col("_id").isNull()
    keys = marked.groupBy(trailing_key("cst_key").alias("_key")).agg(F.bool_or(asked).alias("_asked"), F.bool_or(other).alias("_other"))
    return keys.where("_key IS NOT NULL AND _asked AND NOT _other").select("_key")


def erased_landing(read: Callable[[str], DataFrame], requested: DataFrame) -> dict[str, DataFrame]:
    """The landing tables that hold customers, without the requested ones; order lines only lose the customer's id."""
    records = read("crm_cust_info")
    keys = broadcast_if_small(own_keys(records, requested))
    others = records.join(requested, F.col("cst_id") == F.col("_id"), "left_anti")

    def without(table: DataFrame, key: Column, also: Column | None = None) -> DataFrame:
        same = trailing_key(key) == F.col("_key")
        return table.join(keys, same if also is None else same & also, "left_anti")

    return {
        "crm_cust_info": without(others, F.col("cst_key"), F.col("cst_id").isNull()),
        "erp_cust_az12": without(read("erp_cust_az12"), strip_prefix("cid", "NAS")),
        "erp_loc_a101": without(read("erp_loc_a101"), remove_chars("cid", "-")),
        "crm_sales_details": unlinked(read("crm_sales_details"), requested),
    }


def unlinked(lines: DataFrame, requested: DataFrame) -> DataFrame:
    """``lines`` with NULL for the ids of requested customers."""
    found = lines.join(requested, F.col("sls_cust_id") == F.col("_id"), "left")
    kept = F.when(F.col("_id").isNull(), F.col("sls_cust_id")).alias("sls_cust_id")
    return found.select(*(kept if c == "sls_cust_id" else F.col(c) for c in lines.columns))


def _sizes(store: TableStore) -> dict[tuple[str, str], tuple[int, int]]:
    """Rows, and rows without a customer, of every table of the three layers."""
    sizes = {}
    for key in ((layer, t) for layer, tables in LAYERS for t in tables):
        customer = CUSTOMER_COLUMNS.get(key)
        missing = F.count_if(F.col(customer).isNull()) if customer else F.lit(0)
        sizes[key] = tuple(store.read(*key).agg(F.count(F.lit(1)), missing).first())
    return sizes


def erase_customers(store: TableStore, customers: DataFrame, run_id: str, as_of=silver.AS_OF, loaded_at=silver.LOADED_AT) -> DataFrame:
    """Erase the customers whose ``cst_id`` is in ``customers`` from all stored tables; return what changed in each.

    The landing tables lose their records, and the ERP rows that belong to
    them alone; the later layers are built anew from what is left. Side tables
    with order lines lose the ids, and the key register loses the customers.
    Everything is published together, so a failure changes nothing, and views
    published by this application follow.

    Superseded versions that this application wrote are then removed. Those
    of earlier applications are not its own to remove: ``store.superseded()``
    lists them, and the erasure is complete once their owner has deleted
    them. The checkpoint folder is its owner's to clear as well.
    """
    before = _sizes(store)
    requested = broadcast_if_small(customers.where("cst_id IS NOT NULL").select(F.col("cst_id").cast("bigint").alias("_id")).distinct())
    batch = Batch(store, run_id)
    landing = erased_landing(lambda t: store.read("bronze", t), requested)
    star = star_builders(batch)
    steps = [("bronze", t, lambda t=t: landing[t], ()) for t in landing]
    steps += [("silver", t, lambda t=t: silver.cleanse(t, batch.read("bronze", t), as_of, loaded_at), ()) for t in landing]
    steps += [("gold", t, star[t], ()) for t in ("dim_customers", "fact_sales")]
    for layer, table in store.tables():
        if (layer, table) in before:
            continue
        side = store.read(layer, table)
        if table == FACT_BY_YEAR:
            steps.append((layer, table, lambda: by_order_year(batch.read("gold", "fact_sales")), ["order_year"]))
        elif table == "customer_keys":
            gone = F.col("natural_key") == F.col("_id").cast("string")
            steps.append((layer, table, lambda side=side, gone=gone: side.join(requested, gone, "left_anti"), ()))
        elif "sls_cust_id" in side.columns:
            steps.append((layer, table, lambda side=side: unlinked(side, requested), ()))
    for layer, table, build, parts in steps:
        if batch.load(layer, table, build, parts).status != "ok":
            break
    require_stored(batch.results)
    batch.publish()
    store.remove_superseded()
    after = _sizes(store)
    rows = [(*key, after[key][0], before[key][0] - after[key][0], after[key][1] - before[key][1]) for key in before]
    return store.spark.createDataFrame(rows, ERASURE)
