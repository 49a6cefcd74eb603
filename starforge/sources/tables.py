"""Reading source tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.schemas import BRONZE, SALES_CHANGES, struct


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast columns to a declared schema, in its order.

    Columns are bound by name; a missing column fails. Casting follows ANSI
    rules, so a value that does not fit raises instead of silently wrapping.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in struct(ddl).fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table, ``<folder>/<name>.parquet``, conformed to its schema."""
    ddl = SALES_CHANGES if name == "crm_sales_changes" else BRONZE[name]
    return conform(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"), ddl)


class Sources:
    """The landing tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in BRONZE or name == "crm_sales_changes":
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
