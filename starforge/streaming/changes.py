"""Structured Streaming over the order-line change feed.

``stream_sales_changes`` keeps the cleansed sales table current:

* valid changes are reduced to the last change per (order, product) key by a
  streaming aggregation (``max_by`` on the change id). Spark keeps that
  reduction in its checkpointed state store, so a change that arrives after a
  later change of the same key can never override it, and redelivered copies
  are harmless;
* each micro-batch's updated keys are committed to a ``TableStore`` table as
  one new version named after the batch id; a batch replayed after a restart
  finds its commit and is skipped, so nothing is applied twice;
* changes with an unknown op go to a Parquet file sink, which is exactly-once
  by its own commit log;
* the maintained table is the base table with all committed last changes
  applied (``current_sales``); ``compact`` stores it as a new version.

``monitor_daily_changes`` keeps counts per day of arrival. The changes of each
micro-batch are filed under their day, and only the days that a batch touches
are counted again, so a change may come however late and in any number of
copies, and no state is kept in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.changes import UPSERT_OPS, VALID_OPS, apply_changes, normalized_op
from starforge.plans.changes import SALES_COLUMNS, SALES_KEY, sales_lines
from starforge.session import materialize
from starforge.sources.schemas import SALES_CHANGES, struct
from starforge.sources.store import LoadResult, TableStore

LAYER = "stream"
LATEST = "sales_change_latest"
DAILY = "daily_change_counts"
ARRIVALS = "arrived_changes"
ARRIVALS_SCHEMA = "change_id bigint, op string, change_date date"


def read_change_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The change files arriving in ``landing`` as a stream."""
    reader = spark.readStream.schema(struct(SALES_CHANGES))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def last_change_stream(changes: DataFrame) -> DataFrame:
    """Streaming reduction to the last valid change per order-line key."""
    code = normalized_op()
    valid = changes.where(F.coalesce(code.isin(*VALID_OPS), F.lit(False))).withColumn("op", code)
    others = [c for c in valid.columns if c not in SALES_KEY]
    latest = valid.groupBy(*SALES_KEY).agg(F.max_by(F.struct(*others), F.col("change_id")).alias("_last"))
    return latest.select(*SALES_KEY, "_last.*")


def rejected_change_stream(changes: DataFrame) -> DataFrame:
    """Changes whose op, trimmed and upper-cased, is not I, U or D."""
    return changes.where(~F.coalesce(normalized_op().isin(*VALID_OPS), F.lit(False)))


def _commit_batch(store: TableStore, table: str):
    """foreachBatch sink: commit each batch once, keyed by its batch id."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        run_id = f"batch-{batch_id:012d}"
        done = store.log().where(
            (F.col("run_id") == run_id) & (F.col("table_name") == table) & (F.col("status") == "ok")
        )
        if done.limit(1).count():
            return
        version, rows = store.write(LAYER, table, batch, run_id)
        store.record(run_id, [LoadResult(LAYER, table, rows, "ok", 0.0, None, version)], published=True)

    return sink


def committed_changes(store: TableStore) -> DataFrame | None:
    """Every committed batch of last changes, reduced again to one per key."""
    versions = [
        r["version"]
        for r in store.log()
        .where((F.col("table_name") == LATEST) & (F.col("status") == "ok"))
        .select("version")
        .distinct()
        .collect()
    ]
    if not versions:
        return None
    batches = store.spark.read.parquet(*versions)
    others = [c for c in batches.columns if c not in SALES_KEY]
    latest = batches.groupBy(*SALES_KEY).agg(F.max_by(F.struct(*others), F.col("change_id")).alias("_last"))
    return latest.select(*SALES_KEY, "_last.*")


def current_sales(base: DataFrame, store: TableStore) -> DataFrame:
    """The maintained sales lines: ``base`` with all committed changes applied."""
    latest = committed_changes(store)
    if latest is None:
        return base.select(*SALES_COLUMNS)
    latest = materialize(latest)
    upserts = sales_lines(latest.where(F.col("op").isin(*UPSERT_OPS)).select(*SALES_COLUMNS))
    return apply_changes(base.select(*SALES_COLUMNS), latest, SALES_KEY, upserts)


def stream_sales_changes(
    spark: SparkSession,
    landing: str,
    state_root: str,
    files_per_batch: int | None = None,
) -> None:
    """Consume every change file now in ``landing`` and stop.

    Progress lives under ``state_root`` (stream checkpoints and the commit
    log), so calling this again later resumes where the last call stopped.
    """
    store = TableStore(spark, state_root)
    changes = read_change_stream(spark, landing, files_per_batch)
    latest = (
        last_change_stream(changes)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_root}/_checkpoints/latest")
        .foreachBatch(_commit_batch(store, LATEST))
        .trigger(availableNow=True)
        .start()
    )
    rejected = (
        rejected_change_stream(changes)
        .writeStream.format("parquet")
        .option("path", f"{state_root}/rejected_changes")
        .option("checkpointLocation", f"{state_root}/_checkpoints/rejected")
        .trigger(availableNow=True)
        .start()
    )
    latest.awaitTermination()
    rejected.awaitTermination()


def compact(spark: SparkSession, base: DataFrame, state_root: str, run_id: str) -> LoadResult:
    """Store the maintained sales table as a new committed version."""
    store = TableStore(spark, state_root)
    return store.load(run_id, LAYER, "crm_sales_details", lambda: current_sales(base, store))


def count_by_day(arrivals: DataFrame) -> DataFrame:
    """Per ``change_date``: inserts, updates, deletes and unusable changes; copies of a change count once."""
    code = normalized_op()
    return (
        arrivals.dropDuplicates(["change_date", "change_id"])
        .groupBy("change_date")
        .agg(
            F.count_if(code == "I").cast("bigint").alias("inserts"),
            F.count_if(code == "U").cast("bigint").alias("updates"),
            F.count_if(code == "D").cast("bigint").alias("deletes"),
            F.count_if(~F.coalesce(code.isin(*VALID_OPS), F.lit(False))).cast("bigint").alias("rejected"),
        )
    )


def _recount_days(store: TableStore):
    """foreachBatch sink: file a batch's changes by day and count the days it touches again.

    A batch that is replayed after a stop files its changes once more, which
    changes no count.
    """
    folder = f"{store.root}/{ARRIVALS}"

    def sink(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select("change_id", "op", F.to_date("change_ts").alias("change_date"))
        arrived.repartition("change_date").write.mode("append").partitionBy("change_date").parquet(folder)
        days = [r["change_date"] for r in arrived.select("change_date").distinct().collect()]
        touched = F.col("change_date").isin(days)
        counted = count_by_day(store.spark.read.schema(ARRIVALS_SCHEMA).parquet(folder).where(touched))
        if store.current_version(LAYER, DAILY) is not None:
            counted = counted.unionByName(store.read(LAYER, DAILY).where(~touched))
        if days and store.load(f"batch-{batch_id:012d}", LAYER, DAILY, lambda: counted).status != "ok":
            raise RuntimeError(f"daily counts of batch {batch_id} could not be stored")

    return sink


def monitor_daily_changes(
    spark: SparkSession,
    landing: str,
    state_root: str,
    files_per_batch: int | None = None,
) -> None:
    """Consume every change file now in ``landing``, keeping the per-day
    counts as a committed table; resumable like ``stream_sales_changes``."""
    store = TableStore(spark, state_root)
    query = (
        read_change_stream(spark, landing, files_per_batch)
        .writeStream.option("checkpointLocation", f"{state_root}/_checkpoints/daily")
        .foreachBatch(_recount_days(store))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def daily_counts_table(spark: SparkSession, state_root: str) -> DataFrame:
    """The latest committed per-day counts."""
    return TableStore(spark, state_root).read(LAYER, DAILY).orderBy("change_date")
