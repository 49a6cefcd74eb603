"""Loads that belong together change together, and late changes undo nothing.

The extracts, orders and changes are small ones invented for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from test_loads import write_extracts

from starforge.plans import changes, gold, loads
from starforge.sources.schemas import SALES_CHANGES, struct
from starforge.sources.store import TableStore
from starforge.streaming import changes as streams

ARRIVED = dt.datetime(2025, 7, 1)


def change(number, op, order, product="P1", amount=500, arrived=ARRIVED):
    return (number, arrived, op, order, product, 1, 20210801, 20210805, 20210810, amount, 1, amount)


def feed(spark, *rows):
    return spark.createDataFrame(list(rows), struct(SALES_CHANGES))


def contents(store):
    return {(layer, t): sorted(map(repr, store.read(layer, t).collect())) for layer, tables in loads.LAYERS for t in tables}


@pytest.fixture
def warehouse(spark, tmp_path, scratch):
    source = write_extracts(str(tmp_path / "extracts"))
    loads.refresh_warehouse(spark, source, scratch)
    return TableStore(spark, scratch)


def test_failed_loads_leave_every_table_unchanged(spark, tmp_path, warehouse, monkeypatch):
    before = contents(warehouse)
    bad = write_extracts(str(tmp_path / "bad"), {"crm_cust_info": ["7,CU7,New,One,M,F,2020-01-01"], "erp_loc_a101": ["CU-7,DE,extra,fields"]})
    with pytest.raises(loads.LoadFailed):
        loads.refresh_warehouse(spark, bad, warehouse.root)
    assert contents(warehouse) == before

    other = write_extracts(str(tmp_path / "other"), {"crm_cust_info": ["7,CU7,New,One,M,F,2020-01-01", "1,CU1,Ann,Lee,S,F,2020-02-01"]})
    with monkeypatch.context() as patch:
        patch.setattr(gold, "fact_sales", lambda *_: spark.range(1).select(F.raise_error(F.lit("no fact " + "x" * 3000)).alias("x")))
        with pytest.raises(loads.LoadFailed):
            loads.refresh_warehouse(spark, other, warehouse.root)
        assert [r.status for r in loads.load_gold(warehouse, "star-only")] == ["ok", "ok", "failed"]
    assert contents(warehouse) == before
    assert "x" * 3000 in warehouse.log().where("run_id = 'star-only' AND status = 'failed'").first().error

    resumed = loads.resume_refresh(spark, warehouse.root).collect()
    assert len(resumed) == 15
    assert {r.customer_id for r in warehouse.read("gold", "dim_customers").collect()} == {1, 7}
    finished = warehouse.log().where("status = 'finished'").count()
    assert len(loads.resume_refresh(spark, warehouse.root).collect()) == 15
    assert warehouse.log().where("status = 'finished'").count() == finished


def test_a_stopped_run_is_not_resumed_after_a_later_one(spark, tmp_path, scratch):
    bad = write_extracts(str(tmp_path / "bad"), {"erp_loc_a101": ["CU-7,DE,extra,fields"]})
    with pytest.raises(loads.LoadFailed):
        loads.refresh_warehouse(spark, bad, scratch)
    store = TableStore(spark, scratch)
    assert loads.unfinished_run(store) is not None
    loads.refresh_warehouse(spark, write_extracts(str(tmp_path / "good")), scratch)
    assert loads.unfinished_run(store) is None


def test_star_follows_the_change_feed_in_any_order(spark, warehouse):
    loads.publish_star_views(spark, warehouse.root)
    dimensions = contents(warehouse)[("gold", "dim_customers")], contents(warehouse)[("gold", "dim_products")]
    changes.apply_sales_changes(warehouse, feed(spark, change(10, "u", "SO1", amount=900), change(20, " D ", "SO2", "P1 "), change(21, "X", "SO1")), "first")
    amounts = lambda: sorted((r.order_number, r.sales_amount) for r in spark.sql("SELECT * FROM fact_sales").collect())
    assert amounts() == [("SO1", 900)]

    # Changes 9 and 19 arrive after the later ones of their lines, 10 comes again; only 22 and 23 are news.
    late = feed(spark, change(9, "U", "SO1", amount=1), change(19, "I", "SO2", "P1 ", amount=2), change(10, "U", "SO1", amount=900), change(22, "I", "SO3"), change(23, "I", "SO4", "none"), change(21, "X", "SO1"))
    for run in ("second", "again"):
        assert [r.status for r in changes.apply_sales_changes(warehouse, late, run)] == ["ok"] * 4
        assert amounts() == [("SO1", 900), ("SO3", 500), ("SO4", 500)]
    assert warehouse.read("silver", "rejected_sales_changes").count() == 1
    assert spark.sql("SELECT sum(total_sales) AS s FROM product_report").first().s == 1900

    updated = contents(warehouse)
    assert (updated[("gold", "dim_customers")], updated[("gold", "dim_products")]) == dimensions
    loads.load_gold(warehouse, "rebuilt")
    assert contents(warehouse) == updated


def test_failed_fact_update_keeps_the_cleansed_sales(spark, warehouse, monkeypatch):
    before = contents(warehouse)
    monkeypatch.setattr(changes, "fact_sales", lambda *_: spark.range(1))
    results = changes.apply_sales_changes(warehouse, feed(spark, change(1, "D", "SO1")), "fails")
    assert [r.status for r in results] == ["ok", "ok", "ok", "failed"]
    assert contents(warehouse) == before


def test_change_two_months_late_counts_in_its_own_day(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    later = ARRIVED + dt.timedelta(days=90)
    for part in ([change(1, "I", "A"), change(2, "U", "A")], [change(9, "D", "A", arrived=later)], [change(3, None, "A"), change(1, "I", "A"), change(9, "D", "A", arrived=later)]):
        feed(spark, *part).coalesce(1).write.mode("append").parquet(landing)
        streams.monitor_daily_changes(spark, landing, state)
    assert [tuple(r) for r in streams.daily_counts_table(spark, state).collect()] == [(ARRIVED.date(), 1, 1, 0, 1), (later.date(), 0, 0, 1, 0)]
