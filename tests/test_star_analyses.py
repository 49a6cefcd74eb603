"""Hand-worked cases and trials of analyses over the star; all small inputs are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from starforge.plans import baskets, cube, explore, forecast, key_register, loads, reconcile
from starforge.plans.gold import Warehouse
from starforge.sources.schemas import GOLD, struct
from starforge.sources.store import TableStore

D = dt.date


def fact(spark, rows):
    """Rows of (order, product key, customer key, order date, amount)."""
    full = [(o, p, c, d, d, d, a, 1, a) for o, p, c, d, a in rows]
    return spark.createDataFrame(full, struct(GOLD["fact_sales"]))


def test_subtotals_are_told_from_unknown_values(spark):
    lines = fact(spark, [("A", 1, 1, D(2020, 1, 1), 10), ("A", 2, 1, D(2020, 1, 1), 5), ("B", None, 2, D(2021, 1, 1), None), ("B", 1, None, D(2021, 1, 1), 7), ("C", 1, 1, None, 99)])
    customers = spark.createDataFrame([(1, "Peru"), (2, None)], "customer_key bigint, country string")
    products = spark.createDataFrame([(1, "Bikes"), (2, "Bikes")], "product_key bigint, category string")
    found = {tuple(r)[:6]: tuple(r)[6:] for r in cube.sales_cube(lines, customers, products).collect()}
    assert found[None, None, None, True, True, True] == (22, 4, 2, 2)
    assert found[2020, "Peru", "Bikes", False, False, False] == (15, 2, 1, 1)
    assert found[None, None, None, True, False, False] == (None, 1, 1, 1)
    assert found[None, None, None, True, False, True] == (7, 2, 1, 1)
    assert found[None, None, "Bikes", True, True, False] == (22, 3, 2, 1)
    for subset in itertools.product((True, False), repeat=3):
        assert sum(v[0] or 0 for k, v in found.items() if k[3:] == subset) == 22


def test_baskets_equal_brute_force(spark):
    rng = random.Random(1)
    rows = [(f"O{i}", f"P{rng.randrange(40)}") for i in range(60) for _ in range(rng.randrange(1, 9))] + [("big", f"P{i}") for i in range(40)] * 2
    held = defaultdict(set)
    for order, product in rows:
        held[order].add(product)
    each = Counter(p for products in held.values() for p in products)
    together = Counter(pair for products in held.values() for pair in itertools.combinations(sorted(products), 2))
    found = baskets.bought_together(spark.createDataFrame(rows, "order_number string, product string")).collect()
    assert len(found) == len(together) == 40 * 39 // 2
    for r in found:
        n = together[r.product_a, r.product_b]
        assert (r.orders_together, r.orders_a, r.orders_b) == (n, each[r.product_a], each[r.product_b])
        assert abs(r.lift - n * len(held) / (r.orders_a * r.orders_b)) < 1e-12


def test_large_baskets_are_joined_with_the_same_pairs(spark):
    rows = [(f"O{i}", f"P{j}") for i in range(6) for j in range(i + 1)]
    lines = spark.createDataFrame(rows + rows[:3], "order_number string, product string")
    joined = sorted(baskets.bought_together(lines, row_products=3).collect())
    assert joined == sorted(baskets.bought_together(lines).collect()) == sorted(baskets.bought_together(lines, row_products=0).collect())
    assert joined[0][:5] == ("P0", "P1", 5, 6, 5) and len(joined) == 15


def test_forecast_beats_repeating_the_last_year(spark, data_root):
    months = forecast.product_months(Warehouse(spark, os.path.join(data_root, "sf0.01")).fact_sales)
    sales = {(r.product_key, r.month): r.sales for r in months.collect()}
    trial = forecast.forecast(months, D(2025, 1, 1)).collect()
    assert len(trial) == 12 * len({p for p, m in sales if m < D(2025, 1, 1)})
    actual = lambda r, year: sales.get((r.product_key, r.forecast_month.replace(year=year)), 0.0)
    error = sum(abs(r.forecast_sales - actual(r, 2025)) for r in trial)
    assert error < 0.8 * sum(abs(actual(r, 2024) - actual(r, 2025)) for r in trial)


def test_forecast_ignores_later_lines_and_knows_ages(spark):
    early = [("A", 1, 1, D(2024, m, 3), 100) for m in (11, 12)] + [("B", 2, 1, D(2015, 1, 1), 50), ("C", None, 1, D(2024, 1, 1), 9)]
    late = [("D", 1, 1, D(2025, 1, 1), 5000), ("E", 3, 1, D(2025, 6, 1), 5)]
    before, after = (forecast.forecast(forecast.product_months(fact(spark, rows)), D(2025, 1, 1)).collect() for rows in (early, early + late))
    assert sorted(before) == sorted(after) and len(before) == 24
    assert {r.forecast_sales for r in before if r.product_key == 2} == {0.0}
    assert abs(sum(r.forecast_sales for r in before if r.product_key == 1) - 1200) < 1e-6


def test_one_year_is_read_from_one_folder(spark, scratch):
    store = TableStore(spark, scratch)
    lines = fact(spark, [("A", 1, 1, D(2020, 5, 1), 10), ("A", 1, 1, D(2020, 5, 1), 10), ("B", 1, 1, D(2021, 1, 1), 5), ("C", 1, 1, None, None)])
    for run in ("first", "again"):
        assert loads.load_fact_by_year(store, run, lines).row_count == 4
    stored = store.read("gold", loads.FACT_BY_YEAR)
    assert stored.drop("order_year").exceptAll(lines).isEmpty() and stored.count() == 4
    year = stored.where("order_year = 2020")
    assert {f.split("/")[-2] for (f,) in year.select(F.input_file_name()).distinct().collect()} == {"order_year=2020"}
    assert "PartitionFilters: [isnotnull(order_year" in year._jdf.queryExecution().toString()
    failed = loads.load_fact_by_year(store, "fails", lines.withColumn("price", F.raise_error(F.lit("no price"))))
    assert failed.status == "failed" and store.read("gold", loads.FACT_BY_YEAR).count() == 4


def test_keys_stay_and_new_ones_follow(spark, scratch):
    store = TableStore(spark, scratch)
    customers = lambda *ids: spark.createDataFrame([(i,) for i in ids], "cst_id bigint")
    versions = lambda *rows: spark.createDataFrame(rows, "prd_key string, prd_id bigint, prd_start_dt timestamp_ntz")
    at = lambda year: dt.datetime(year, 7, 1)
    key_register.register_keys(store, "1", customers(30, 10, 10, None), versions(("AA-BB-X", 1, at(2020)), ("AA-BB-Y", 2, at(2019))))
    key_register.register_keys(store, "2", customers(5, 10, 20), versions(("AA-BB-X", 3, at(2015)), ("AA-BB-Z", 4, at(2010)), ("AA-BB-z", 5, at(2010))))
    found = {(r.dimension, r.natural_key): r.surrogate_key for r in key_register.registered_keys(store).collect()}
    assert {k: v for (d, k), v in found.items() if d == "customers"} == {"10": 1, "30": 2, "5": 3, "20": 4}
    assert {k: v for (d, k), v in found.items() if d == "products"} == {"AA-BB-Y": 1, "AA-BB-X": 2, "AA-BB-Z": 3, "AA-BB-z": 4}


def test_wrong_keys_and_multiplied_lines_are_found(spark):
    sales = spark.createDataFrame([(1, 10), (1, 20), (2, 5), (3, 8), (None, 1), (9, 2)], "sls_cust_id bigint, sls_sales int")
    customers = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "customer_key bigint, customer_id bigint")
    right = [("A", 1, 1, None, 10), ("A", 1, 1, None, 20), ("B", 1, 2, None, 5), ("C", 1, 3, None, 8), ("D", 1, None, None, 1), ("E", 1, None, None, 2)]
    assert reconcile.reconcile_customer_revenue(sales, fact(spark, right), customers).isEmpty()
    wrong = fact(spark, [right[0], ("A", 1, 77, None, 20), right[2], right[2], *right[3:]])
    found = sorted(map(tuple, reconcile.reconcile_customer_revenue(sales, wrong, customers).collect()), key=str)
    assert found == [(1, 2, 1, 30, 10), (2, 1, 2, 5, 10), (None, 2, 3, 3, 23)]


def test_fewest_orders_are_not_fewest_lines(spark):
    rows = [("A", 1, 1, None, 1)] * 5 + [("B", 1, 2, None, 1), ("C", 1, 2, None, 1)]
    customers = spark.createDataFrame([(1, "Ann", None), (2, None, "Lee")], "customer_key bigint, first_name string, last_name string")
    by_orders, by_lines = ({r.customer_name: r.rank_orders for r in explore.least_active_customers(fact(spark, rows), customers, rank_by=by).collect()} for by in ("orders", "lines"))
    assert (by_orders, by_lines) == ({"Ann ": 1, " Lee": 2}, {" Lee": 1, "Ann ": 2})
