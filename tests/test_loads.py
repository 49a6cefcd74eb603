"""Landing loads from CSV extracts, failure handling, refresh and resume.

The extracts are small invented files written by the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starforge.plans import loads
from starforge.plans.screening import load_quarantine
from starforge.sources.store import TableStore

HEADERS = {
    "crm_cust_info": "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date",
    "crm_prd_info": "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
    "crm_sales_details": "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price",
    "erp_cust_az12": "CID,BDATE,GEN",
    "erp_loc_a101": "CID,CNTRY",
    "erp_px_cat_g1v2": "ID,CAT,SUBCAT,MAINTENANCE",
}
LINES = {
    "crm_cust_info": ["1,CU1 , Ann ,Lee, m ,F,2020-01-01", "1,CU1,Ann,Lee,S,F,2020-02-01", ",CU9,,,,,", "2,CU2,Bo,,,,2021-03-04"],
    "crm_prd_info": ["10,AA-BB-P1,Bike ,100,R ,2020-07-01 00:00:00,", "11,AA-BB-P1,Bike,,M,2021-07-01 00:00:00,2020-01-01 00:00:00"],
    "crm_sales_details": ["SO1,P1,1,20210801,20210805,20210810,200,2,100", "SO2,P1 ,2,0,20210805,20210810,,1,", "SO2,P1 ,2,0,20210805,20210810,,1,"],
    "erp_cust_az12": ["NASCU1,1980-05-05,female", "CU2,2090-01-01,  "],
    "erp_loc_a101": ["CU-1,DE", "CU-2, Peru "],
    "erp_px_cat_g1v2": ["AA_BB,Bikes, Road ,Yes"],
}


def write_extracts(folder: str, override: dict[str, list[str]] | None = None) -> str:
    os.makedirs(folder, exist_ok=True)
    for table, header in HEADERS.items():
        lines = (override or {}).get(table, LINES[table])
        with open(os.path.join(folder, f"{table}.csv"), "w", newline="") as fh:
            fh.write("\r\n".join([header, *lines]) + "\r\n")
    return folder


def test_landing_keeps_padding_and_reads_empty_as_null(spark, tmp_path, scratch):
    source = write_extracts(str(tmp_path / "extracts"))
    store = TableStore(spark, scratch)
    results = loads.load_bronze(spark, source, store, "run1")
    assert [(r.table_name, r.row_count, r.status) for r in results] == [
        ("crm_cust_info", 4, "ok"), ("crm_prd_info", 2, "ok"), ("crm_sales_details", 3, "ok"),
        ("erp_cust_az12", 2, "ok"), ("erp_loc_a101", 2, "ok"), ("erp_px_cat_g1v2", 1, "ok"),
    ]
    cust = {(r.cst_id, r.cst_create_date): r for r in store.read("bronze", "crm_cust_info").collect()}
    first = cust[(1, dt.date(2020, 1, 1))]
    assert (first.cst_key, first.cst_firstname, first.cst_marital_status) == ("CU1 ", " Ann ", " m ")
    assert cust[(None, None)].cst_firstname is None
    prd = {r.prd_id: r for r in store.read("bronze", "crm_prd_info").collect()}
    assert prd[11].prd_cost is None and prd[11].prd_end_dt == dt.datetime(2020, 1, 1)
    assert store.read("bronze", "erp_loc_a101").where(F.col("cntry") == " Peru ").count() == 1


def test_failed_file_keeps_previous_table(spark, tmp_path, scratch):
    store = TableStore(spark, scratch)
    good = write_extracts(str(tmp_path / "good"))
    loads.load_bronze(spark, good, store, "run1")
    bad = write_extracts(
        str(tmp_path / "bad"),
        {"crm_sales_details": ["SO1,P1,1,not-a-date,20210805,20210810,200,2,100"], "crm_cust_info": ["3,CU3," + "x" * 51 + ",L,M,F,2020-01-01"]},
    )
    results = {r.table_name: r for r in loads.load_bronze(spark, bad, store, "run2")}
    assert results["crm_sales_details"].status == "failed"
    assert results["crm_cust_info"].status == "failed" and "longer than 50" in results["crm_cust_info"].error
    assert results["erp_loc_a101"].status == "ok"
    assert store.read("bronze", "crm_sales_details").count() == 3
    assert store.read("bronze", "crm_cust_info").count() == 4


def test_refresh_then_resume_after_failure(spark, tmp_path, scratch):
    source = str(tmp_path / "extracts")
    write_extracts(source, {"erp_loc_a101": ["CU-1,DE", "broken,line,with,extra,fields"]})
    with pytest.raises(loads.LoadFailed):
        loads.refresh_warehouse(spark, source, scratch)
    store = TableStore(spark, scratch)
    assert store.current_version("silver", "crm_cust_info") is None
    write_extracts(source)
    audit = loads.resume_refresh(spark, scratch).collect()
    assert len(audit) == 15 and all(r.status == "ok" and r.error is None for r in audit)
    counts = {(r.layer, r.table_name): r.row_count for r in audit}
    assert counts[("silver", "crm_cust_info")] == 2
    assert counts[("gold", "fact_sales")] == 3
    inventory = {(r.layer, r.table_name): r.row_count for r in loads.table_inventory(spark, scratch).collect()}
    assert inventory == counts
    views = {r.view_name for r in loads.publish_star_views(spark, scratch).collect()}
    assert views == set(loads.STAR_VIEWS)
    assert spark.sql("SELECT count(*) AS n FROM customer_report").first().n == 1
    shared = {r.view_name for r in loads.publish_star_views(spark, scratch, global_views=True).collect()}
    assert shared == set(loads.STAR_VIEWS)
    assert spark.newSession().sql("SELECT count(*) AS n FROM global_temp.fact_sales").first().n == 3
    from starforge.plans.quality_checks import quality_suite_after_refresh

    suite = {r.check_name: r for r in quality_suite_after_refresh(spark, scratch, f"{scratch}/quality").collect()}
    assert len(suite) == 20 and suite["customer_id_violations"].status == "pass"
    assert suite["invalid_due_dates"].rows_found == 0 and suite["misordered_sales_dates"].status == "pass"
    star = [store.read("gold", t) for t in ("dim_products", "dim_customers")]
    quarantined = load_quarantine(store, "q1", store.read("bronze", "crm_sales_details"), *star)
    assert quarantined.status == "ok" and quarantined.row_count == 2


def test_command_line_refresh_merge_and_inventory(spark, tmp_path):
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    source = write_extracts(str(tmp_path / "extracts"))
    root = str(tmp_path / "warehouse")
    env = dict(os.environ, PYTHONPATH=repo)
    changes_dir = str(tmp_path / "changes")
    from starforge.sources.schemas import SALES_CHANGES, struct

    ts = dt.datetime(2025, 7, 1)
    # An invented change: an update of order line SO1.
    spark.createDataFrame(
        [(1, ts, "U", "SO1", "P1", 1, 20210801, 20210805, 20210810, 300, 3, 100)], struct(SALES_CHANGES)
    ).write.parquet(changes_dir)
    for args in (["refresh", "--source", source], ["merge", "--changes", changes_dir], ["inventory"]):
        done = subprocess.run(
            [sys.executable, "-m", "starforge", *args, "--root", root, "--local"],
            capture_output=True, text=True, env=env, cwd=repo, timeout=600,
        )
        assert done.returncode == 0, done.stderr[-2000:]
    assert "fact_sales" in done.stdout and "crm_cust_info" in done.stdout
    assert "rejected_sales_changes" not in done.stdout
