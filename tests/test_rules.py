"""Hand-worked cases for the cleansing, keying and analysis rules.

All inputs are invented; expected values were worked out from the rules by
hand, independently of the DuckDB reference SQL.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge.plans import analytics, explore, gold, reports, silver
from starforge.sources.schemas import BRONZE, GOLD, struct

D = dt.date


def bronze(spark, table, rows):
    return spark.createDataFrame(rows, struct(BRONZE[table]))


def sales_rows(spark, triples):
    rows = [(f"SO{i}", "P1", 1, 20200101, 20200102, 20200103, s, q, p) for i, (s, q, p) in enumerate(triples)]
    return bronze(spark, "crm_sales_details", rows)


REPAIRS = [
    ((50, 2, 25), (50, 2, 25)),
    ((None, 2, 25), (50, 2, 25)),
    ((0, 2, 25), (50, 2, 25)),
    ((-50, 2, 25), (50, 2, 25)),
    ((40, 2, 25), (50, 2, 25)),
    ((50, 2, -25), (50, 2, 25)),
    ((50, 2, None), (50, 2, 25)),
    ((51, 2, None), (51, 2, 25)),
    ((50, 2, 0), (0, 2, 25)),
    ((-51, 2, None), (None, 2, -25)),
    ((50, 0, None), (50, 0, None)),
    ((50, None, 25), (50, None, 25)),
    ((None, 2, None), (None, 2, None)),
]


def test_sales_repairs_read_raw_values_only(spark):
    out = silver.clean_sales(sales_rows(spark, [r[0] for r in REPAIRS])).orderBy(F.col("sls_ord_num").substr(3, 5).cast("int"))
    got = [(r.sls_sales, r.sls_quantity, r.sls_price) for r in out.collect()]
    assert got == [r[1] for r in REPAIRS]


def test_integer_dates(spark):
    values = [20200229, 0, -1, 12345, 202002290, None, 20210229, 20211301]
    rows = [(f"SO{i}", "P1", 1, v, v, v, 1, 1, 1) for i, v in enumerate(values)]
    out = silver.clean_sales(bronze(spark, "crm_sales_details", rows)).collect()
    by_order = {r.sls_ord_num: r.sls_order_dt for r in out}
    assert by_order["SO0"] == D(2020, 2, 29)
    assert all(by_order[f"SO{i}"] is None for i in range(1, len(values)))


def test_latest_customer_record_and_codes(spark):
    rows = [
        (1, "CU1", " Ann ", "Lee", " m ", "f", D(2020, 1, 1)),
        (1, "CU1", " Ann ", "Lee", "s", "Female", D(2020, 2, 1)),
        (1, "CU1", "Ann", "Lee", "S", "M", None),
        (None, "CU9", "X", "Y", "M", "M", D(2021, 1, 1)),
        (2, "CU2 ", "\tBo", "Ng", "", None, D(2020, 1, 1)),
    ]
    out = {r.cst_id: r for r in silver.clean_customers(bronze(spark, "crm_cust_info", rows)).collect()}
    assert set(out) == {1, 2}
    assert out[1].cst_create_date == D(2020, 2, 1)
    assert (out[1].cst_firstname, out[1].cst_marital_status, out[1].cst_gndr) == ("Ann", "Single", "n/a")
    assert (out[2].cst_key, out[2].cst_firstname, out[2].cst_marital_status, out[2].cst_gndr) == ("CU2 ", "\tBo", "n/a", "n/a")


def test_product_key_split_and_validity(spark):
    t = dt.datetime
    rows = [
        (1, "AA-BB-X1-42", "n", None, "m ", t(2019, 3, 1), t(2000, 1, 1)),
        (2, "AA-BB-X1-42", "n", -5, " r", t(2020, 3, 1), None),
        (3, "CC-DD-Y1", "n", 7, None, t(2020, 7, 1), None),
        (4, "CC-DD-Y1", "n", 8, "x", t(2020, 7, 1), None),
    ]
    out = {r.prd_id: r for r in silver.clean_products(bronze(spark, "crm_prd_info", rows)).collect()}
    assert (out[1].cat_id, out[1].prd_key) == ("AA_BB", "X1-42")
    assert out[1].prd_end_dt == D(2020, 2, 29) and out[2].prd_end_dt is None
    assert (int(out[1].prd_cost), int(out[2].prd_cost)) == (0, -5)
    assert (out[1].prd_line, out[2].prd_line, out[3].prd_line, out[4].prd_line) == ("Mountain", "Road", "n/a", "n/a")
    assert out[3].prd_end_dt == D(2020, 6, 30) and out[4].prd_end_dt is None


def test_erp_rules(spark):
    demo = bronze(
        spark,
        "erp_cust_az12",
        [("NASCU01", D(2026, 1, 1), " female "), ("nasCU02", D(2026, 1, 2), "F"), ("CU03", D(1916, 5, 1), " "), ("CU04", None, "MALE")],
    )
    got = [(r.cid, r.bdate, r.gen) for r in silver.clean_demographics(demo, as_of=D(2026, 1, 1)).collect()]
    assert got == [
        ("CU01", D(2026, 1, 1), "Female"),
        ("CU02", None, "Female"),
        ("CU03", D(1916, 5, 1), "n/a"),
        ("CU04", None, "Male"),
    ]
    loc = bronze(spark, "erp_loc_a101", [("CU-0-1", " de "), ("CU2", "USA"), ("CU3", "  "), ("CU4", None), ("CU5", " Peru ")])
    got = [(r.cid, r.cntry) for r in silver.clean_locations(loc).collect()]
    assert got == [("CU01", "Germany"), ("CU2", "United States"), ("CU3", "n/a"), ("CU4", "n/a"), ("CU5", "Peru")]


def test_gender_preference_and_fanout(spark):
    cust = silver.clean_customers(
        bronze(
            spark,
            "crm_cust_info",
            [(1, "CU1", "A", "B", "M", "M", D(2020, 1, 1)), (2, "CU2", "C", "D", "S", None, D(2020, 1, 1)), (3, "CU3", "E", "F", "S", "x", D(2020, 1, 1))],
        )
    )
    demo = silver.clean_demographics(
        bronze(spark, "erp_cust_az12", [("CU1", None, "F"), ("CU2 ", None, "Female"), ("CU2", D(1990, 1, 1), "M")])
    )
    loc = silver.clean_locations(bronze(spark, "erp_loc_a101", [("CU-1", "DE")]))
    dim = gold.dim_customers(cust, demo, loc).orderBy("customer_key").collect()
    assert [r.customer_key for r in dim] == [1, 2, 3, 4]
    assert [(r.customer_id, r.gender, r.country) for r in dim] == [
        (1, "Male", "Germany"),
        (2, "Female", None),
        (2, "Male", None),
        (3, "n/a", None),
    ]


def fact(spark, rows):
    return spark.createDataFrame(rows, struct(GOLD["fact_sales"]))


def test_top_five_and_ranked_ties(spark):
    revenues = [9, 9, 8, 7, 6, 5, 4]
    products = spark.createDataFrame(
        [(i + 1, i + 1, f"N{i}", f"Prod{i}", "C", "Cat", "Sub", 1, "Road", D(2020, 1, 1), "No") for i in range(7)],
        struct(GOLD["dim_products"]),
    )
    f = fact(spark, [(f"SO{i}", i + 1, 1, D(2020, 1, 1), None, None, r, 1, r) for i, r in enumerate(revenues)])
    by_name = explore.revenue_by_product_name(f, products)
    from starforge.operators.aggregate import dense_rank_cut, top_n

    assert top_n(by_name, "product_name", "total_revenue", 5).count() == 5
    ranked = dense_rank_cut(by_name, "total_revenue", "rank_products", 5).collect()
    assert len(ranked) == 6
    assert sorted(r.rank_products for r in ranked) == [1, 1, 2, 3, 4, 5]


def test_cumulative_and_performance(spark):
    f = fact(
        spark,
        [
            ("SO1", 1, 1, D(2018, 3, 1), None, None, 1, 1, 1),
            ("SO2", 1, 1, D(2018, 4, 1), None, None, 2, 1, 2),
            ("SO3", 1, 1, D(2019, 4, 1), None, None, 4, 1, 4),
        ],
    )
    got = [(r.total_sales, r.running_total_sales, r.moving_average_sales) for r in analytics.cumulative_sales(f).collect()]
    assert got == [(3, 3, 1), (4, 7, 2)]
    products = spark.createDataFrame(
        [(1, 1, "N1", "Bike", "C", "Cat", "Sub", 1, "Road", D(2020, 1, 1), "No")], struct(GOLD["dim_products"])
    )
    f2 = fact(spark, [("SO1", 1, 1, D(2018, 3, 1), None, None, 10, 1, 10), ("SO2", 1, 1, D(2020, 4, 1), None, None, 11, 1, 11)])
    perf = analytics.product_performance(f2, products, "year").orderBy("order_year").collect()
    assert [(r.avg_sale_price, r.avg_change, r.prev_yr_change) for r in perf] == [(10, "Avg", "No Change"), (10, "Above Avg", "Increase")]


@pytest.mark.parametrize("cost,band", [(99, "Below 100"), (-3, "Below 100"), (100, "100-500"), (500, "100-500"), (501, "500-1000"), (1000, "500-1000"), (1001, "Above 1000"), (None, None)])
def test_cost_bands(spark, cost, band):
    df = spark.createDataFrame([(cost,)], "cost int")
    assert df.select(analytics.cost_band("cost").alias("b")).first().b == band


def test_customer_segment_boundaries(spark):
    f = fact(
        spark,
        [
            ("SO1", 1, 1, D(2020, 1, 31), None, None, 2500, 1, 1),
            ("SO2", 1, 1, D(2021, 1, 1), None, None, 2500, 1, 1),
            ("SO3", 1, 2, D(2020, 1, 31), None, None, 2501, 1, 1),
            ("SO4", 1, 2, D(2021, 1, 1), None, None, 2500, 1, 1),
            ("SO5", 1, 3, D(2020, 1, 1), None, None, 9000, 1, 1),
            ("SO6", 1, 3, D(2020, 12, 31), None, None, 1, 1, 1),
            ("SO7", 1, None, D(2020, 1, 1), None, None, 1, 1, 1),
        ],
    )
    got = {r.customer_segment: r.total_customers for r in analytics.customer_segments(f).collect()}
    assert got == {"Regular": 1, "VIP": 1, "NEW": 1}


def test_reports_age_orphans_and_selling_price(spark):
    customers = spark.createDataFrame(
        [(1, 1, "CU1", "Ann", None, None, "n/a", "n/a", D(1982, 12, 31), D(2000, 1, 1))], struct(GOLD["dim_customers"])
    )
    f = fact(
        spark,
        [
            ("SO1", 1, 1, D(2001, 1, 1), None, None, 10, 1, 10),
            ("SO2", 1, 1, D(2001, 2, 1), None, None, 10, 4, 3),
            ("SO3", 1, 1, D(2001, 3, 1), None, None, 10, 0, 3),
            ("SO4", None, None, D(2001, 3, 1), None, None, 5, 1, 5),
        ],
    )
    rep = {r.customer_key: r for r in reports.customer_report(f, customers, as_of=D(2002, 1, 1)).collect()}
    assert rep[1].age == 20 and rep[1].age_group == "20-29" and rep[1].customer_name == "Ann "
    assert rep[None].customer_name == " " and rep[None].age_group == "50 and above"
    products = spark.createDataFrame(
        [(1, 1, "N1", "Bike", "C", "Cat", "Sub", 1, "Road", D(2000, 1, 1), "No")], struct(GOLD["dim_products"])
    )
    prod = {r.product_key: r for r in reports.product_report(f, products, as_of=D(2002, 1, 1)).collect()}
    assert prod[1].avg_selling_price == 6.3
    assert prod[1].product_segment == "Low-Performer"


def test_oversized_lines_are_reported_and_end_no_job(spark):
    """An amount beyond 32 bits is NULL after cleansing, which the checks list."""
    from starforge.operators.quality import inconsistent_measures
    from starforge.plans.screening import quarantine_sales_lines

    raw = sales_rows(spark, [(None, 100_000, 100_000), (7, 100_000, 100_000), (10, 2, 5)])
    clean = silver.clean_sales(raw)
    assert [r.sls_sales for r in clean.orderBy("sls_ord_num").collect()] == [None, None, 10]
    assert inconsistent_measures(clean, "sls_sales", "sls_quantity", "sls_price").count() == 1
    nothing = spark.createDataFrame([], "product_number string, customer_id bigint")
    found = quarantine_sales_lines(raw, nothing, nothing).orderBy("sls_ord_num").collect()
    assert ["inconsistent_measures" in r.reasons for r in found] == [True, True, False]


def test_periods_without_known_sales_have_no_part_in_the_mean(spark):
    from starforge.operators.timeseries import period_performance

    rows = [("A", "O1", D(2020, 1, 1), 100), ("A", "O2", D(2021, 1, 1), None)]
    lines = spark.createDataFrame(rows, "name string, order_number string, order_date date, sales_amount int")
    found = period_performance(lines, "name", "year", analytics.YEARLY_NAMES).collect()
    assert [r.avg_sale_price for r in found] == [100, 100]


def test_exact_halves_round_away_from_zero(spark):
    from starforge.functions import round_half_away, round_ratio

    halves = spark.createDataFrame([(201, 20_000), (-201, 20_000), (1, 0), (10**15 + 5, 10**17)], "n bigint, d bigint")
    assert [r[0] for r in halves.select(round_ratio(F.col("n") * 100, "d", 2)).collect()] == [1.01, -1.01, None, 1.0]
    prices = spark.createDataFrame([(1, 1), (1, 4), (2, 5)], "s int, q int")
    assert prices.select(round_half_away(F.avg(F.col("s") / F.col("q")), 1)).first()[0] == 0.6
