"""Erased customers leave every table, and the rest equals a warehouse that never knew them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starforge.plans import erasure, key_register, loads
from starforge.sources.schemas import GOLD_TABLES, SOURCE_TABLES
from starforge.sources.store import TableStore
from starforge.sources.tables import read_table


def plain_landing(tables, asked):
    """The rows that stay, one by one."""
    owners = {}
    for r in tables["crm_cust_info"]:
        owners.setdefault(r.cst_key.rstrip(" "), set()).add(r.cst_id)
    own = {k for k, ids in owners.items() if ids & asked and not ids - asked - {None}}
    bare = lambda cid: (cid[3:] if cid.upper().startswith("NAS") else cid).rstrip(" ")
    return {
        "crm_cust_info": [r for r in tables["crm_cust_info"] if r.cst_id not in asked and not (r.cst_id is None and r.cst_key.rstrip(" ") in own)],
        "erp_cust_az12": [r for r in tables["erp_cust_az12"] if bare(r.cid) not in own],
        "erp_loc_a101": [r for r in tables["erp_loc_a101"] if r.cid.replace("-", "").rstrip(" ") not in own],
    }


def test_nothing_of_the_erased_is_left(spark, data_root, scratch):
    store = TableStore(spark, f"{scratch}/erased")
    source = os.path.join(data_root, "odd")
    for t in SOURCE_TABLES:
        store.load("load", "bronze", t, lambda t=t: read_table(spark, source, t))
    loads.require_stored([*loads.load_silver(lambda t: store.read("bronze", t), store, "load"), *loads.load_gold(store, "load")])
    records, versions = store.read("bronze", "crm_cust_info"), store.read("bronze", "crm_prd_info")
    key_register.register_keys(store, "load", records, versions)
    loads.load_fact_by_year(store, "load", store.read("gold", "fact_sales"))
    store.load("load", "silver", "quarantine_sales_lines", lambda: store.read("bronze", "crm_sales_details"))
    loads.publish_star_views(spark, store.root)
    landed = {t: store.read("bronze", t).collect() for t in SOURCE_TABLES}
    asked = {r.cst_id for r in landed["crm_cust_info"] if r.cst_id is not None and r.cst_id % 5 == 0}
    requests = spark.createDataFrame([(i,) for i in [*asked, None]], "cst_id bigint")

    with pytest.raises(loads.LoadFailed):
        erasure.erase_customers(store, requests, "fails", loaded_at="no time")
    assert sorted(store.read("bronze", "crm_cust_info").collect(), key=str) == sorted(landed["crm_cust_info"], key=str)

    old = {v for (v,) in store.log().where("published").select("version").collect()}
    report = {(r.layer, r.table_name): r for r in erasure.erase_customers(store, requests, "erase").collect()}
    assert len(report) == 15
    for t, rows in plain_landing(landed, asked).items():
        assert sorted(store.read("bronze", t).collect(), key=str) == sorted(rows, key=str)
        assert report["bronze", t].rows_removed == len(landed[t]) - len(rows) > 0
    lost = sum(r.sls_cust_id in asked for r in landed["crm_sales_details"])
    assert report["bronze", "crm_sales_details"][3:] == (0, lost) and report["gold", "fact_sales"].rows_unlinked >= lost > 0

    fresh = TableStore(spark, f"{scratch}/fresh")
    loads.require_stored([*loads.load_silver(lambda t: store.read("bronze", t), fresh, "load"), *loads.load_gold(fresh, "load")])
    for layer, tables in (("silver", SOURCE_TABLES), ("gold", GOLD_TABLES)):
        for t in tables:
            a, b = store.read(layer, t), fresh.read(layer, t)
            assert a.exceptAll(b).isEmpty() and a.count() == b.count(), t

    for t in ("crm_sales_details", "quarantine_sales_lines"):
        assert store.read("silver", t).where(F.col("sls_cust_id").isin(*asked)).isEmpty()
    assert store.read("gold", "customer_keys").where(F.col("natural_key").isin(*map(str, asked))).isEmpty()
    assert spark.table("dim_customers").where(F.col("customer_id").isin(*asked)).isEmpty()
    current = {store.current_version(*t) for t in store.tables()}
    assert old - current <= {v for (v,) in store.superseded().collect()}
    assert old - current and all(os.path.exists(v.removeprefix("file:")) == (v in current) for v in old | current)

    again = erasure.erase_customers(store, requests, "again").collect()
    assert all(r.rows_removed == r.rows_unlinked == 0 for r in again)
