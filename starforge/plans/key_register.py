"""Surrogate keys that stay the same from load to load.

A register holds the key of every natural key that was ever loaded. Each load
reads it, keeps what it finds and numbers only what is new, from the next free
number on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.cleanse import split_key
from starforge.operators.keys import surrogate_keys
from starforge.session import materialize
from starforge.sources.store import Batch, LoadResult, TableStore

REGISTER = "natural_key string, surrogate_key bigint"
LAYER = "gold"


def extend_keys(known: DataFrame, members: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """(natural_key, surrogate_key) of ``known`` and of the new rows of ``members``.

    New members are numbered in ``order_by`` order. ``members`` has each
    natural key once; known keys that it lacks stay.
    """
    last = known.agg(F.max("surrogate_key")).first()[0] or 0
    new = surrogate_keys(materialize(members.join(known.select("natural_key"), "natural_key", "left_anti")), "_place", order_by)
    return known.unionByName(new.select("natural_key", (F.col("_place") + last).alias("surrogate_key")))


def customer_members(records: DataFrame) -> DataFrame:
    """The different customer ids, as text, with what orders them."""
    return records.where("cst_id IS NOT NULL").select(F.col("cst_id").cast("string").alias("natural_key"), "cst_id").distinct()


def product_members(versions: DataFrame) -> DataFrame:
    """The different raw product keys, with the start, number and id of their last version."""
    last = F.max(F.struct(F.to_date("prd_start_dt").alias("start_date"), F.col("prd_id").alias("product_id"))).alias("last")
    members = versions.where("prd_key IS NOT NULL").groupBy(F.col("prd_key").alias("natural_key")).agg(last)
    return members.select("natural_key", "last.start_date", split_key("natural_key", 5, 7)[1].alias("product_number"), "last.product_id")


def register_keys(store: TableStore, run_id: str, records: DataFrame, versions: DataFrame) -> list[LoadResult]:
    """Extend the stored key registers by the customers and products of a load; both change together or not at all."""
    batch = Batch(store, run_id)
    for table, members, order_by in (
        ("customer_keys", customer_members(records), ["cst_id"]),
        ("product_keys", product_members(versions), ["start_date", "product_number", "product_id"]),
    ):
        stored = store.current_version(LAYER, table) is not None
        known = store.read(LAYER, table) if stored else store.spark.createDataFrame([], REGISTER)
        batch.load(LAYER, table, lambda: extend_keys(known, members, order_by))
    batch.publish()
    return batch.results


def registered_keys(store: TableStore) -> DataFrame:
    """(dimension, natural_key, surrogate_key) of both registers."""
    tables = (("customers", "customer_keys"), ("products", "product_keys"))
    found = [store.read(LAYER, table).select(F.lit(name).alias("dimension"), "natural_key", "surrogate_key") for name, table in tables]
    return found[0].unionByName(found[1])
