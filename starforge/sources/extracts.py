"""Reading the source systems' comma-separated extracts.

The extracts have a header row, comma separators, CRLF or LF line ends, no
quoting, ISO dates and timestamps, and an empty field for NULL. They are read
by position with the declared schema, never inferred; padding is kept. A
line that does not parse under the schema fails the read (``FAILFAST``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.sources.schemas import BRONZE, struct

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    # No quote character: every character of a field is data.
    "quote": "",
    "escape": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "enforceSchema": "true",
    "mode": "FAILFAST",
}


def extract_path(source_dir: str, table: str) -> str:
    """Where the extract of ``table`` is delivered."""
    return f"{source_dir.rstrip('/')}/{table}.csv"


def read_extract(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Typed rows of one extract (a file or a folder of part files)."""
    return spark.read.options(**CSV_OPTIONS).schema(struct(ddl)).csv(path)


def read_source_extract(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """The extract of landing table ``table`` with its declared schema."""
    return read_extract(spark, extract_path(source_dir, table), BRONZE[table])
