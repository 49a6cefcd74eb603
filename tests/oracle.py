"""Compare a Spark query's result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

SOURCE_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "crm_sales_changes",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)

DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DECIMAL(18,0)": "decimal(18,0)",
    "VARCHAR[]": "array<string>",
}


def data_dir(scale: str) -> str:
    """Folder of one sample, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    types = [DUCK_TO_SPARK.get(str(d[1]), str(d[1])) for d in cur.description]
    return names, types, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_result(df):
    names = df.columns
    types = [f.dataType.simpleString() for f in df.schema.fields]
    return names, types, [tuple(r) for r in df.collect()]


def compare(df, folder: str, sql: str) -> list[str]:
    """Differences between the Spark DataFrame and the SQL result, as text."""
    s_names, s_types, s_rows = spark_result(df)
    d_names, d_types, d_rows = duckdb_result(folder, sql)
    problems = []
    if s_names != d_names:
        problems.append(f"columns differ: spark {s_names} duckdb {d_names}")
    if s_types != d_types:
        problems.append(f"types differ: spark {s_types} duckdb {d_types}")
    s_bag = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    d_bag = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    if s_bag != d_bag:
        only_s = list((s_bag - d_bag).elements())[:5]
        only_d = list((d_bag - s_bag).elements())[:5]
        problems.append(
            f"rows differ: spark {len(s_rows)} duckdb {len(d_rows)}; only spark {only_s}; only duckdb {only_d}"
        )
    return problems
