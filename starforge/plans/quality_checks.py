"""The warehouse's data-quality checks and the suite that runs them.

Violation checks should return nothing after a correct load; inspection
lists return distinct values for a person to review. Inputs are the
cleansed layer unless a check says otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import trailing_key
from starforge.operators.aggregate import distinct_values, key_violations, repeated_keys
from starforge.operators.joins import flag_missing
from starforge.operators.quality import (
    inconsistent_measures,
    invalid_int_dates,
    misordered,
    out_of_range,
    untrimmed,
)
from starforge.plans.gold import Warehouse
from starforge.plans.silver import AS_OF

OLDEST_PLAUSIBLE_BIRTHDATE = "1924-01-01"


def customer_id_violations(w: Warehouse) -> DataFrame:
    return key_violations(w.customers, "cst_id", "occurrences")


def untrimmed_customer_keys(w: Warehouse) -> DataFrame:
    return untrimmed(w.customers, ["cst_key"]).select("cst_key")


def marital_status_values(w: Warehouse) -> DataFrame:
    return distinct_values(w.customers, ["cst_marital_status"])


def product_id_violations(w: Warehouse) -> DataFrame:
    return key_violations(w.products, "prd_id", "occurrences")


def untrimmed_product_names(w: Warehouse) -> DataFrame:
    return untrimmed(w.products, ["prd_nm"]).select("prd_nm")


def invalid_product_costs(w: Warehouse) -> DataFrame:
    return out_of_range(w.products, "prd_cost", lo=0, flag_nulls=True).select("prd_cost")


def product_line_values(w: Warehouse) -> DataFrame:
    return distinct_values(w.products, ["prd_line"])


def misordered_product_dates(w: Warehouse) -> DataFrame:
    return misordered(w.products, "prd_start_dt", ["prd_end_dt"])


def invalid_due_dates(w: Warehouse) -> DataFrame:
    """Checked on the landing extract, before dates are parsed."""
    return invalid_int_dates(w.sources.crm_sales_details, "sls_due_dt")


def misordered_sales_dates(w: Warehouse) -> DataFrame:
    return misordered(w.sales, "sls_order_dt", ["sls_ship_dt", "sls_due_dt"])


def inconsistent_sales_measures(w: Warehouse) -> DataFrame:
    return inconsistent_measures(w.sales, "sls_sales", "sls_quantity", "sls_price")


def out_of_range_birthdates(w: Warehouse) -> DataFrame:
    bad = out_of_range(w.demographics, "bdate", lo=OLDEST_PLAUSIBLE_BIRTHDATE, hi=w.as_of)
    return bad.select("bdate").distinct().orderBy("bdate")


def erp_gender_values(w: Warehouse) -> DataFrame:
    return distinct_values(w.demographics, ["gen"])


def country_values(w: Warehouse) -> DataFrame:
    return distinct_values(w.locations, ["cntry"])


def untrimmed_categories(w: Warehouse) -> DataFrame:
    return untrimmed(w.categories, ["cat", "subcat", "maintenance"])


def maintenance_values(w: Warehouse) -> DataFrame:
    return distinct_values(w.categories, ["maintenance"])


def dim_customer_key_duplicates(w: Warehouse) -> DataFrame:
    return key_violations(w.dim_customers, "customer_key", "duplicate_count", flag_nulls=False)


def dim_product_key_duplicates(w: Warehouse) -> DataFrame:
    return key_violations(w.dim_products, "product_key", "duplicate_count", flag_nulls=False)


def fact_orphans(w: Warehouse) -> DataFrame:
    """Fact rows whose product or customer key matches no dimension row."""
    fact = flag_missing(w.fact_sales, w.dim_products, "product_key", "product_key", "missing_product")
    fact = flag_missing(fact, w.dim_customers, "customer_key", "customer_key", "missing_customer")
    return fact.where(F.col("missing_product") | F.col("missing_customer"))


def products_without_category(w: Warehouse) -> DataFrame:
    """Current products whose category id is not in the lookup."""
    current = w.products.where(F.col("prd_end_dt").isNull())
    lookup = w.categories.select(trailing_key("id").alias("_id"))
    missing = current.join(lookup, trailing_key("cat_id") == F.col("_id"), "left_anti")
    return missing.select("prd_id", "cat_id", "prd_key")


def natural_key_fanout(w: Warehouse) -> DataFrame:
    """Natural keys occurring in two or more rows of a join input."""
    sources = {
        "demographics": w.demographics.select(F.col("cid").alias("k")),
        "locations": w.locations.select(F.col("cid").alias("k")),
        "products": w.products.where(F.col("prd_end_dt").isNull()).select(F.col("prd_key").alias("k")),
    }
    parts = []
    for name, df in sources.items():
        counted = repeated_keys(df, trailing_key("k"))
        parts.append(counted.select(F.lit(name).alias("source"), "natural_key", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Checks in the order the suite runs them; value lists end in "_values".
CHECKS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "customer_id_violations": customer_id_violations,
    "untrimmed_customer_keys": untrimmed_customer_keys,
    "marital_status_values": marital_status_values,
    "product_id_violations": product_id_violations,
    "untrimmed_product_names": untrimmed_product_names,
    "invalid_product_costs": invalid_product_costs,
    "product_line_values": product_line_values,
    "misordered_product_dates": misordered_product_dates,
    "invalid_due_dates": invalid_due_dates,
    "misordered_sales_dates": misordered_sales_dates,
    "inconsistent_sales_measures": inconsistent_sales_measures,
    "out_of_range_birthdates": out_of_range_birthdates,
    "erp_gender_values": erp_gender_values,
    "country_values": country_values,
    "untrimmed_categories": untrimmed_categories,
    "maintenance_values": maintenance_values,
    "dim_customer_key_duplicates": dim_customer_key_duplicates,
    "dim_product_key_duplicates": dim_product_key_duplicates,
    "fact_orphans": fact_orphans,
    "products_without_category": products_without_category,
}


def run_quality_suite(w: Warehouse, out_dir: str | None = None) -> DataFrame:
    """Run every check; one result row per check.

    Each check's rows are written once (to ``out_dir/<check>`` when given,
    so failing checks can be inspected) and counted during that write via an
    observation, so no check runs twice. The result table is written to
    ``out_dir/results``.
    """
    from pyspark.sql import Observation

    results = []
    for name, check in CHECKS.items():
        df = check(w)
        if out_dir is not None:
            obs = Observation(name)
            df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(f"{out_dir}/{name}")
            found = int(obs.get["rows"])
        else:
            found = df.count()
        kind = "inspect" if name.endswith("_values") else "violation"
        status = "inspect" if kind == "inspect" else ("pass" if found == 0 else "fail")
        results.append((name, kind, found, status))
    table = w.spark.createDataFrame(results, "check_name string, kind string, rows_found bigint, status string")
    if out_dir is not None:
        table.write.mode("errorifexists").parquet(f"{out_dir}/results")
    return table


def quality_suite_after_refresh(spark, root: str, out_dir: str) -> DataFrame:
    """Run every check over the tables a refresh stored under ``root``."""
    from starforge.plans.gold import StoredWarehouse

    return run_quality_suite(StoredWarehouse(spark, root), out_dir)


def _check_query(check: Callable[[Warehouse], DataFrame]) -> Callable:
    def run(spark, source_dir: str) -> DataFrame:
        return check(Warehouse(spark, source_dir))

    run.__name__ = f"{check.__name__}_query"
    run.__doc__ = f"Check ``{check.__name__}`` over the warehouse built from ``source_dir``."
    return run


customer_id_violations_query = _check_query(customer_id_violations)
untrimmed_customer_keys_query = _check_query(untrimmed_customer_keys)
marital_status_values_query = _check_query(marital_status_values)
product_id_violations_query = _check_query(product_id_violations)
untrimmed_product_names_query = _check_query(untrimmed_product_names)
invalid_product_costs_query = _check_query(invalid_product_costs)
product_line_values_query = _check_query(product_line_values)
misordered_product_dates_query = _check_query(misordered_product_dates)
invalid_due_dates_query = _check_query(invalid_due_dates)
misordered_sales_dates_query = _check_query(misordered_sales_dates)
inconsistent_sales_measures_query = _check_query(inconsistent_sales_measures)
out_of_range_birthdates_query = _check_query(out_of_range_birthdates)
erp_gender_values_query = _check_query(erp_gender_values)
country_values_query = _check_query(country_values)
untrimmed_categories_query = _check_query(untrimmed_categories)
maintenance_values_query = _check_query(maintenance_values)
dim_customer_key_duplicates_query = _check_query(dim_customer_key_duplicates)
dim_product_key_duplicates_query = _check_query(dim_product_key_duplicates)
fact_orphans_query = _check_query(fact_orphans)
products_without_category_query = _check_query(products_without_category)
natural_key_fanout_query = _check_query(natural_key_fanout)


def quality_suite_query(spark, source_dir: str) -> DataFrame:
    """Run every check over the warehouse built from ``source_dir``, keeping
    each check's rows in a new folder under the checkpoint folder."""
    from starforge.session import run_folder

    return run_quality_suite(Warehouse(spark, source_dir), run_folder(spark, "quality"))


__all__ = ["AS_OF", "CHECKS", "run_quality_suite"]
