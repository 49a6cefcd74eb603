"""Plan shape: no Python in the hot path, pruned scans, keys without a
single-partition window, strict mode, and the stored change merge."""

from __future__ import annotations

import os

import pytest

from starforge.plans import analytics, changes, loads, reports
from starforge.plans.gold import FanOutError, Warehouse
from starforge.sources.store import TableStore
from starforge.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def star(spark, data_root):
    return Warehouse(spark, os.path.join(data_root, "sf0.001"))


def test_no_python_and_no_single_partition_key_window(star):
    for df in (star.dim_customers, star.dim_products, star.fact_sales, reports.customer_report(star.fact_sales, star.dim_customers)):
        plan = executed(df)
        assert not any(node in plan for node in PYTHON_NODES), plan
    assert "SinglePartition" not in executed(star.dim_customers)


def test_monthly_sales_reads_only_needed_columns(star):
    plan = analytics.sales_over_time(star.fact_sales)._jdf.queryExecution().executedPlan().toString()
    sales_scan = [line for line in plan.split("\n") if "crm_sales_details" in line or "sls_ord_num" in line]
    assert sales_scan and not any("sls_ship_dt" in line for line in sales_scan), plan


def test_strict_mode_refuses_repeated_erp_ids(spark, data_root):
    strict = Warehouse(spark, os.path.join(data_root, "odd"), strict=True)
    with pytest.raises(FanOutError):
        strict.dim_customers.count()


def test_stored_merge_is_atomic_and_idempotent(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, scratch)
    assert all(r.status == "ok" for r in loads.load_silver(lambda t: read_table(spark, folder, t), store, "r1"))
    feed = read_table(spark, folder, "crm_sales_changes")
    first, rejected, _ = changes.apply_sales_changes(store, feed, "r2")
    assert first.status == "ok" and rejected.row_count == feed.where(
        "op IS NULL OR upper(trim(op)) NOT IN ('I', 'U', 'D')"
    ).dropDuplicates(["change_id"]).count()
    once = sorted(map(tuple, store.read("silver", "crm_sales_details").collect()), key=repr)
    changes.apply_sales_changes(store, feed, "r3")
    twice = sorted(map(tuple, store.read("silver", "crm_sales_details").collect()), key=repr)
    assert once == twice
    want = changes.merge_sales_changes(changes.sales_lines(read_table(spark, folder, "crm_sales_details")), feed)
    assert len(once) == want.count()


def test_large_lookups_are_not_broadcast_for_their_small_files(spark, scratch):
    from starforge.operators.joins import enrich, enrich_many

    spark.range(50).selectExpr("cast(id AS string) AS id", "id AS value").write.parquet(scratch)
    lookup, rows = spark.read.parquet(scratch), spark.createDataFrame([("7",), ("70",)], "k string")
    for limit, join in ((10, "SortMergeJoin"), (50, "BroadcastHashJoin")):
        for joined in (enrich(rows, lookup, "k", "id", ["value"], max_broadcast_rows=limit), enrich_many(rows, "k", [(lookup, "id", ["value"])], max_broadcast_rows=limit)):
            assert join in joined._jdf.queryExecution().executedPlan().toString()
            assert sorted(joined.collect()) == [("7", 7), ("70", None)]
