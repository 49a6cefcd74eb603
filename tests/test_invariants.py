"""Invariants: gapless keys under any partitioning, histories, the change
merge, screening and the approximate counts.

Rows built here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.operators.joins import flag_missing, match_keys, lookup_keys
from starforge.operators.keys import surrogate_keys
from starforge.plans import analytics, changes, history, screening
from starforge.plans.gold import Warehouse
from starforge.sources.schemas import BRONZE, SALES_CHANGES, struct

D = dt.date


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_surrogate_keys_equal_global_row_number(spark, partitions):
    rnd = random.Random(7)
    rows = [(rnd.choice([None, *range(40)]), rnd.choice([None, "a", "b"]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, s string, id int").repartition(5)
    keyed = surrogate_keys(df, "key", ["k", "s", "id"], partitions=partitions)
    expected = df.withColumn(
        "expected",
        F.row_number().over(Window.orderBy(F.col("k").asc_nulls_first(), F.col("s").asc_nulls_first(), "id")),
    )
    joined = keyed.join(expected, "id")
    assert joined.count() == 500
    assert joined.where(F.col("key") != F.col("expected")).count() == 0


def test_customer_history_versions(spark):
    rows = [
        (1, "CU1", "Ann", "Lee", "M", "F", D(2020, 1, 1)),
        (1, "CU1", " Ann", "Lee", "m", "f", D(2020, 6, 1)),
        (1, "CU1", "Ann", "Lee", "S", "F", D(2021, 1, 1)),
        (1, "CU1", "Ann", None, "S", "F", D(2022, 1, 1)),
        (1, "CU1", "Ann", None, "S", "F", D(2023, 1, 1)),
        (1, "CU1", "Zed", None, "S", "F", D(2023, 1, 1)),
        (1, "CU1", "Ann", "Lee", "S", "F", None),
        (None, "CU2", "Bo", "Ng", "S", "M", D(2020, 1, 1)),
    ]
    out = history.customer_history(spark.createDataFrame(rows, struct(BRONZE["crm_cust_info"]))).orderBy("version").collect()
    assert [(r.version, r.marital_status, r.last_name, r.valid_from, r.valid_to, r.is_current) for r in out] == [
        (1, "Married", "Lee", D(2020, 1, 1), D(2020, 12, 31), False),
        (2, "Single", "Lee", D(2021, 1, 1), D(2021, 12, 31), False),
        (3, "Single", None, D(2022, 1, 1), None, True),
    ]


def test_as_of_join_matches_each_valid_version(spark):
    t = dt.datetime
    products = spark.createDataFrame(
        [
            (1, "AA-BB-P1", "n", 10, "R", t(2019, 7, 1), None),
            (2, "AA-BB-P1", "n", 20, "R", t(2020, 7, 1), None),
            (3, "CC-DD-P1", "n", 30, "R", t(2020, 7, 1), None),
        ],
        struct(BRONZE["crm_prd_info"]),
    )
    cats = spark.createDataFrame([("AA_BB", "A", "a", "No")], struct(BRONZE["erp_px_cat_g1v2"]))
    from starforge.plans import silver

    hist = history.product_history(silver.clean_products(products), silver.clean_categories(cats))
    lines = spark.createDataFrame(
        [("SO1", "P1 ", 1, D(2020, 1, 1), None, None, 1, 1, 1), ("SO2", "P1", 1, D(2021, 1, 1), None, None, 1, 1, 1),
         ("SO3", "P1", 1, None, None, None, 1, 1, 1), ("SO4", "P9", 1, D(2021, 1, 1), None, None, 1, 1, 1)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, "
        "sls_due_dt date, sls_sales int, sls_quantity int, sls_price int",
    )
    got = sorted(
        (r.sls_ord_num, r.cost, r.category) for r in history.sales_product_as_of(lines, hist).collect()
    )
    assert got == [("SO1", 10, "A"), ("SO2", 20, "A"), ("SO2", 30, None), ("SO3", None, None), ("SO4", None, None)]


def test_change_merge_uses_change_order_and_is_idempotent(spark):
    base = spark.createDataFrame(
        [("O1", "P1", 1, 20200101, 20200102, 20200103, 10, 1, 10)] * 2
        + [("O2", "P1", 1, 20200101, 20200102, 20200103, 10, 1, 10), ("O3", None, 1, 20200101, 20200102, 20200103, 5, 1, 5),
           ("O4", "P1", 1, 20200101, 20200102, 20200103, 7, 1, 7)],
        struct(BRONZE["crm_sales_details"]),
    )
    ts = dt.datetime(2025, 7, 1)
    feed = spark.createDataFrame(
        [
            (5, ts, " u", "O1", "P1", 1, 20200101, 20200102, 20200103, None, 3, 4),
            (5, ts, " u", "O1", "P1", 1, 20200101, 20200102, 20200103, None, 3, 4),
            (4, ts, "D", "O1", "P1", 1, None, None, None, None, None, None),
            (6, ts, "d ", "O3", None, 1, None, None, None, None, None, None),
            (7, ts, "X", "O2", "P1", 1, None, None, None, None, None, None),
            (8, ts, None, "O4", "P1", 1, None, None, None, None, None, None),
            (9, ts, "I", "O9", "P2", 2, 20251301, 20250102, 20250103, 8, 2, 4),
            (2, ts, "D", "O9", "P2", 2, None, None, None, None, None, None),
        ],
        struct(SALES_CHANGES),
    )
    lines = changes.sales_lines(base)
    merged = changes.merge_sales_changes(lines, feed)
    got = sorted((r.sls_ord_num, r.sls_sales, r.sls_price, r.sls_order_dt) for r in merged.collect())
    assert got == [("O1", 12, 4, D(2020, 1, 1)), ("O2", 10, 10, D(2020, 1, 1)), ("O4", 7, 7, D(2020, 1, 1)), ("O9", 8, 4, None)]
    again = sorted(tuple(r) for r in changes.merge_sales_changes(merged, feed).collect())
    assert again == sorted(tuple(r) for r in merged.collect())


def test_outliers_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for p in ("A", "B", "C "):
        for i in range(60):
            q = rnd.randint(1, 10) if i else 500
            rows.append((f"O{p}{i}", p, 1, 20200101, 20200102, 20200103, q * 3, q, 3))
    raw = spark.createDataFrame(rows, struct(BRONZE["crm_sales_details"]))
    got = {(r.sls_ord_num, r.measure) for r in screening.sales_outliers(changes.sales_lines(raw)).collect()}
    frame = pd.DataFrame(rows, columns=[f.name for f in struct(BRONZE["crm_sales_details"]).fields])
    frame["product_number"] = frame["sls_prd_key"].str.rstrip()
    expected = set()
    for measure, col in (("sales_amount", "sls_sales"), ("quantity", "sls_quantity")):
        for _, g in frame.groupby("product_number"):
            vals = sorted(g[col])
            n = len(vals)
            q1 = vals[max(0, -(-n * 25 // 100) - 1)]
            q3 = vals[max(0, -(-n * 75 // 100) - 1)]
            lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            expected |= {(o, measure) for o, v in zip(g["sls_ord_num"], g[col]) if v < lo or v > hi}
    assert got == expected and ("OA0", "quantity") in got


@pytest.fixture
def shuffle_joins(spark):
    """Spark broadcasts nothing on its own, as with large tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_missing_keys_are_flagged_without_shuffling_the_rows(spark, shuffle_joins):
    rows = spark.createDataFrame([(k, i) for i, k in enumerate([1, 2, 2, 3, 9, 9, None])], "k bigint, i int")
    known = spark.createDataFrame([(1,), (2,), (2,), (3,), (4,), (None,)], "id bigint")
    flagged = flag_missing(rows, known, "k", "id", "gone", max_broadcast_rows=2)
    assert "SortMergeJoin" not in flagged._jdf.queryExecution().executedPlan().toString()
    assert [r.gone for r in flagged.orderBy("i").collect()] == [False, False, False, False, True, True, True]


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_few_keys_are_matched_among_many_rows(spark, shuffle_joins, max_broadcast_rows):
    rows = [(f"o{i % 500}" if i % 7 else None, i % 3 or None, i) for i in range(3000)]
    keys = [("o1", 1, "a"), ("o2", None, "b"), (None, 2, "c"), (None, None, "d"), ("none", 1, "e")]
    df, few = spark.createDataFrame(rows, "k string, l int, v int"), spark.createDataFrame(keys, "k string, l int, op string")
    ops = {k[:2]: k[2] for k in keys}
    want = {
        "left_semi": [r for r in rows if r[:2] in ops],
        "left_anti": [r for r in rows if r[:2] not in ops],
        "inner": [(*r, ops[r[:2]]) for r in rows if r[:2] in ops],
    }
    for how, expected in want.items():
        found = match_keys(df, few, ["k", "l"], how, max_broadcast_rows)
        assert sorted(map(tuple, found.collect()), key=lambda r: r[2]) == expected


def test_quarantine_reason_order(spark):
    raw = spark.createDataFrame(
        [
            ("O1", "NOPE", 999, 0, 20200102, 20200103, 10, 1, 10),
            ("O2", "P1", 1, 20200105, 20200102, 20200103, 10, 1, 10),
            ("O3", "P1", 1, 20200101, 20200102, 20200103, 10, 1, 10),
        ],
        struct(BRONZE["crm_sales_details"]),
    )
    products = spark.createDataFrame([("P1 ",)], "product_number string")
    customers = spark.createDataFrame([(1,)], "customer_id bigint")
    got = {r.sls_ord_num: r.reasons for r in screening.quarantine_sales_lines(raw, products, customers).collect()}
    assert got == {
        "O1": ["bad_order_date", "unknown_product", "unknown_customer"],
        "O2": ["order_after_ship_or_due"],
    }


def test_approximate_counts_within_five_percent(spark, data_root):
    w = Warehouse(spark, os.path.join(data_root, "sf0.01"))
    exact = {(r.order_year, r.order_month): r for r in analytics.sales_over_time(w.fact_sales).collect()}
    approx = analytics.approx_monthly_activity(w.fact_sales).collect()
    assert {(r.order_year, r.order_month) for r in approx} == set(exact)
    for r in approx:
        e = exact[(r.order_year, r.order_month)]
        assert r.total_sales == e.total_sales
        assert abs(r.approx_customers - e.total_customers) <= 0.05 * e.total_customers
        assert abs(r.approx_orders - e.total_orders) <= 0.05 * e.total_orders
    again = analytics.approx_monthly_activity(w.fact_sales).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, approx))


def test_width_check_counts_code_points(spark):
    t = {"crm_cust_info": spark.createDataFrame([(1, "é" * 51, " x ", None, "M", "F", D(2020, 1, 1))], struct(BRONZE["crm_cust_info"]))}
    got = {r.column_name: (r.max_length, r.over_limit) for r in screening.check_column_widths(t).collect()}
    assert got["cst_key"] == (51, 1) and got["cst_firstname"] == (3, 0) and got["cst_lastname"] == (None, 0)


def test_star_invariants(spark, data_root):
    from starforge.operators.timeseries import cumulative_sales

    w = Warehouse(spark, os.path.join(data_root, "sf0.01"))
    fact = w.fact_sales
    dated_total = fact.where(F.col("order_date").isNotNull()).agg(F.sum("sales_amount")).first()[0]
    last = cumulative_sales(fact).orderBy(F.col("order_year").desc()).first()
    assert last.running_total_sales == dated_total
    # Fact rows: one per sales line and matching dimension pair, misses kept.
    per_product = w.dim_products.groupBy(F.rtrim("product_number").alias("k")).count().withColumnRenamed("count", "np")
    per_customer = w.dim_customers.groupBy(F.col("customer_id").alias("c")).count().withColumnRenamed("count", "nc")
    lines = w.sales.withColumn("k", F.rtrim("sls_prd_key")).join(per_product, "k", "left").join(
        per_customer, F.col("sls_cust_id") == F.col("c"), "left"
    )
    expected = lines.agg(F.sum(F.coalesce("np", F.lit(1)) * F.coalesce("nc", F.lit(1)))).first()[0]
    assert fact.count() == expected
    keys = [r.customer_key for r in w.dim_customers.select("customer_key").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_product_validity_ranges_do_not_overlap(spark, data_root):
    hist = history.product_history_query(spark, os.path.join(data_root, "sf0.01")).where(
        F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))
    )
    a, b = hist.alias("a"), hist.alias("b")
    overlap = a.join(
        b,
        (F.col("a.product_id") != F.col("b.product_id"))
        & (F.col("a.category_id") == F.col("b.category_id"))
        & (F.col("a.product_number") == F.col("b.product_number"))
        & (F.col("a.start_date") < F.col("b.start_date"))
        & (F.col("a.end_date").isNull() | (F.col("a.end_date") >= F.col("b.start_date"))),
    )
    assert overlap.count() == 0


def test_reloading_writes_the_same_rows(spark, data_root, scratch):
    from starforge.plans import loads
    from starforge.sources.store import TableStore
    from starforge.sources.tables import read_table

    folder = os.path.join(data_root, "odd")
    store = TableStore(spark, scratch)
    loads.load_silver(lambda t: read_table(spark, folder, t), store, "first")
    first = {t: store.read("silver", t) for t in ("crm_cust_info", "crm_prd_info", "crm_sales_details")}
    first = {t: sorted(map(tuple, df.collect()), key=repr) for t, df in first.items()}
    loads.load_silver(lambda t: read_table(spark, folder, t), store, "second")
    for t, rows in first.items():
        assert sorted(map(tuple, store.read("silver", t).collect()), key=repr) == rows, t


def test_member_changes_with_repeated_and_null_attributes(spark):
    from starforge.plans.reconcile import member_changes

    schema = "k int, a string, b int"
    earlier = spark.createDataFrame([(1, "x", None), (1, "x", None), (2, "y", 1), (3, None, 2), (5, "q", 1)], schema)
    later = spark.createDataFrame([(1, "x", None), (2, "y", 2), (3, None, 2), (4, "z", 1), (5, "q", 1)], schema)
    got = {r.k: r.change for r in member_changes(earlier, later, ["k"], ["a", "b"]).collect()}
    assert got == {1: "changed", 2: "changed", 4: "added"}
    got = {r.k: r.change for r in member_changes(later, earlier, ["k"], ["a", "b"]).collect()}
    assert got == {1: "changed", 2: "changed", 4: "removed"}


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from starforge.plans import explore, reports

    folder = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            w = Warehouse(spark, folder)
            rows = [
                sorted(map(tuple, reports.customer_report(w.fact_sales, w.dim_customers).collect()), key=repr),
                sorted(map(tuple, explore.least_active_customers(w.fact_sales, w.dim_customers).collect()), key=repr),
                sorted(map(tuple, w.dim_products.collect()), key=repr),
            ]
            results.append(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_large_key_lookups_do_not_sort_the_fact(spark):
    fact = spark.createDataFrame([(1, 10), (2, 20), (3, None), (4, 99), (5, 30)], "line int, id bigint")
    dim = spark.createDataFrame([(100, 10), (200, 20), (300, 30), (301, 30), (400, None)], "key bigint, customer_id bigint")
    found = lookup_keys(fact, dim, "id", "customer_id", "key", max_broadcast_rows=0)
    assert sorted((r.line, r.key or 0) for r in found.collect()) == [(1, 100), (2, 200), (3, 0), (4, 0), (5, 300), (5, 301)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
