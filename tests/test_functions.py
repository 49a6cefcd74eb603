"""Expression helpers on hand-picked values (invented for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge.functions import (
    blank_as_empty_concat,
    codes,
    decode,
    int_div,
    int_mean,
    is_blank,
    months_between_boundaries,
    padded,
    trailing_key,
    years_between,
)


def one(spark, expr, schema="x int", row=(None,)):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first().v


@pytest.mark.parametrize("a,b,want", [(7, 2, 3), (-7, 2, -3), (7, -2, -3), (6, 3, 2), (5, 0, None), (None, 2, None)])
def test_int_div_truncates_toward_zero(spark, a, b, want):
    assert one(spark, int_div("a", "b"), "a int, b int", (a, b)) == want


def test_int_mean_skips_nulls(spark):
    df = spark.createDataFrame([(1,), (2,), (None,), (-9,)], "x int")
    assert df.agg(int_mean("x").alias("m")).first().m == -2


@pytest.mark.parametrize(
    "a,b,months,years",
    [
        (dt.date(2020, 1, 31), dt.date(2020, 2, 1), 1, 0),
        (dt.date(2020, 1, 1), dt.date(2020, 12, 31), 11, 0),
        (dt.date(2019, 12, 31), dt.date(2020, 1, 1), 1, 1),
        (dt.date(2021, 5, 1), dt.date(2020, 5, 1), -12, -1),
    ],
)
def test_calendar_boundaries(spark, a, b, months, years):
    schema = "a date, b date"
    assert one(spark, months_between_boundaries("a", "b"), schema, (a, b)) == months
    assert one(spark, years_between("a", "b"), schema, (a, b)) == years


@pytest.mark.parametrize("raw,want", [(" m ", "Married"), ("S", "Single"), ("Married", "n/a"), ("", "n/a"), (None, "n/a"), ("\tM", "n/a")])
def test_decode_trims_spaces_only(spark, raw, want):
    assert one(spark, decode("x", codes.MARITAL_STATUS), "x string", (raw,)) == want


@pytest.mark.parametrize("raw,blank,pad", [("  ", True, True), ("", True, False), (None, True, False), (" a", False, True), ("a ", False, True), ("a\t", False, False)])
def test_blank_and_padding(spark, raw, blank, pad):
    assert one(spark, is_blank("x"), "x string", (raw,)) == blank
    assert one(spark, padded("x"), "x string", (raw,)) == pad


def test_keys_and_names(spark):
    assert one(spark, trailing_key("x"), "x string", (" CU1  ",)) == " CU1"
    schema = "a string, b string"
    assert one(spark, blank_as_empty_concat("a", F.lit(" "), "b"), schema, (None, None)) == " "
    assert one(spark, blank_as_empty_concat("a", F.lit(" "), "b"), schema, ("Ann", None)) == "Ann "


def test_parse_yyyymmdd_matches_python_calendar(spark):
    import random

    from starforge.functions import parse_yyyymmdd

    rnd = random.Random(11)
    values = [rnd.randint(-99_999_999, 199_999_999) for _ in range(1500)]
    values += [rnd.randint(1900, 2100) * 10_000 + rnd.randint(0, 13) * 100 + rnd.randint(0, 32) for _ in range(3000)]
    values += [None, 0, 20240229, 20230229, 21000229, 20000229, 2147483647, -2147483648]

    def expected(v):
        if v is None or not 10_000_000 <= v <= 99_999_999:
            return None
        try:
            return dt.date(v // 10_000, v // 100 % 100, v % 100)
        except ValueError:
            return None

    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [r.d for r in df.select(parse_yyyymmdd("v").alias("d")).collect()]
    assert got == [expected(v) for v in values]
