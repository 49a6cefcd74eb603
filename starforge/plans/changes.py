"""Applying the order-line change feed to the cleansed sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import ntz_literal
from starforge.operators.changes import (
    UPSERT_OPS,
    apply_changes,
    distinct_changes,
    last_change_per_key,
    split_valid,
    unapplied,
)
from starforge.operators.joins import match_keys
from starforge.plans.gold import fact_sales
from starforge.plans.loads import load_gold, load_silver, require_stored
from starforge.plans.silver import LOADED_AT, cleanse, sales_repairs
from starforge.session import materialize, run_folder
from starforge.sources.schemas import BRONZE, SALES_CHANGES, SILVER, struct
from starforge.sources.store import Batch, LoadResult, TableStore
from starforge.sources.tables import Sources, conform

SALES_KEY = ("sls_ord_num", "sls_prd_key")
APPLIED, REJECTED = "applied_sales_changes", "rejected_sales_changes"
APPLIED_SCHEMA = "sls_ord_num string, sls_prd_key string, change_id bigint"
SALES_COLUMNS = [f.name for f in struct(BRONZE["crm_sales_details"]).fields]


def sales_lines(raw: DataFrame) -> DataFrame:
    """Cleansed order lines without the load stamp."""
    return sales_repairs(raw).select(*SALES_COLUMNS)


def latest_sales_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(last valid change per order line key, changes set aside)."""
    valid, rejected = split_valid(distinct_changes(changes))
    return last_change_per_key(valid, SALES_KEY), rejected


def _merge(lines: DataFrame, latest: DataFrame) -> DataFrame:
    upserts = sales_lines(latest.where(F.col("op").isin(*UPSERT_OPS)).select(*SALES_COLUMNS))
    return apply_changes(lines, latest, SALES_KEY, upserts)


def merge_sales_changes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Cleansed order lines after applying the change feed.

    I and U replace all rows of the key by the change cleansed like any
    line; D removes them. Keys never changed keep all their rows. The
    reduced feed is materialized once, since both the anti-join and the
    upserts read it.
    """
    return _merge(lines, materialize(latest_sales_changes(changes)[0]))


def _stored_or_empty(store: TableStore, table: str, ddl: str) -> DataFrame:
    if store.current_version("silver", table) is None:
        return store.spark.createDataFrame([], ddl)
    return store.read("silver", table)


def apply_sales_changes(store: TableStore, changes: DataFrame, run_id: str, loaded_at=LOADED_AT) -> list[LoadResult]:
    """Apply a change feed to the stored cleansed sales and, if there is one, to the stored sales fact.

    ``silver.applied_sales_changes`` keeps the last change id of every key
    that ever changed, deleted ones too, so parts of a feed may come in any
    order and more than once: a change never undoes one with a higher id.
    Changes with an unknown op gather in ``silver.rejected_sales_changes``.

    In the fact only the orders with a new change are built anew, from the
    merged lines and the stored dimensions, which stay as they are. All tables
    are published together; if one fails, none changes.
    """
    batch = Batch(store, run_id)
    feed, rejected = latest_sales_changes(changes)
    applied = _stored_or_empty(store, APPLIED, APPLIED_SCHEMA)
    latest = materialize(unapplied(feed, applied, SALES_KEY))
    positions = applied.unionByName(latest.select(*applied.columns)).groupBy(*SALES_KEY).agg(F.max("change_id").alias("change_id"))
    refused = distinct_changes(_stored_or_empty(store, REJECTED, SALES_CHANGES).unionByName(rejected))
    merged = _merge(store.read("silver", "crm_sales_details").select(*SALES_COLUMNS), latest)
    stamped = conform(merged.withColumn("dwh_create_date", ntz_literal(loaded_at)), SILVER["crm_sales_details"])

    def fact() -> DataFrame:
        orders = latest.select("sls_ord_num").distinct()
        changed = match_keys(batch.read("silver", "crm_sales_details"), orders, ["sls_ord_num"], "left_semi")
        kept = match_keys(store.read("gold", "fact_sales"), orders.withColumnRenamed("sls_ord_num", "order_number"), ["order_number"], "left_anti")
        return kept.unionByName(fact_sales(changed, store.read("gold", "dim_products"), store.read("gold", "dim_customers")))

    steps = [("silver", "crm_sales_details", lambda: stamped), ("silver", REJECTED, lambda: refused), ("silver", APPLIED, lambda: positions)]
    if store.current_version("gold", "fact_sales") is not None:
        steps.append(("gold", "fact_sales", fact))
    for layer, table, build in steps:
        if batch.load(layer, table, build).status != "ok":
            break
    batch.publish()
    return batch.results


def incremental_sales_merge_query(spark, source_dir: str) -> DataFrame:
    """Store the cleansed sales of ``source_dir``, apply its change feed and return the stored lines."""
    src, store = Sources(spark, source_dir), TableStore(spark, run_folder(spark, "warehouse"))
    landed = store.load("load", "silver", "crm_sales_details", lambda: cleanse("crm_sales_details", src.crm_sales_details))
    require_stored([landed, *apply_sales_changes(store, src.crm_sales_changes, "merge")])
    return store.read("silver", "crm_sales_details").select(*SALES_COLUMNS)


def refresh_star_after_changes_query(spark, source_dir: str) -> DataFrame:
    """Store the warehouse of ``source_dir``, apply its change feed and return the stored sales fact."""
    src, store = Sources(spark, source_dir), TableStore(spark, run_folder(spark, "warehouse"))
    require_stored(load_silver(lambda t: getattr(src, t), store, "load"))
    require_stored(load_gold(store, "load"))
    require_stored(apply_sales_changes(store, src.crm_sales_changes, "merge"))
    return store.read("gold", "fact_sales")
