"""Filters on cleansed order lines must stay short enough for Java to compile them."""

from __future__ import annotations

import re

import pytest

from starforge.plans.quality_checks import misordered_sales_dates

# Java runs longer methods (in bytes) without compiling them, about ten times slower.
LONGEST_COMPILED = 8000


def dated_sales(w):
    return w.sales.where("sls_order_dt IS NOT NULL")


@pytest.mark.parametrize("lines", [dated_sales, misordered_sales_dates])
def test_date_filters_are_compiled(spark, data_root, capsys, lines):
    from starforge.plans.gold import Warehouse

    lines(Warehouse(spark, f"{data_root}/sf0.001")).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= LONGEST_COMPILED
