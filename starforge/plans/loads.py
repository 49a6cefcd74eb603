"""Layer loads: landing (bronze), cleansed (silver) and star (gold), the
refresh that runs them in order, and its resumption after a stop.

Every table load is a full refresh into a new version of a ``TableStore``
table, recorded in the store's commit log, which serves as the load audit. The
star's three tables are published together, and so are all tables of a
refresh: if one fails, every table keeps its previous contents. A failed layer
stops the refresh before the next layer and raises ``LoadFailed`` after
recording the failure.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans import gold, silver
from starforge.plans.reports import customer_report, product_report
from starforge.session import run_folder
from starforge.sources.extracts import read_source_extract
from starforge.sources.schemas import BRONZE, GOLD_TABLES, SOURCE_TABLES, TEXT_WIDTH, columns
from starforge.sources.store import Batch, LoadResult, TableStore
from starforge.sources.tables import read_table

AUDIT = "layer string, table_name string, row_count bigint, status string"
REFRESH_AUDIT = AUDIT + ", seconds double, error string"
LAYERS = (("bronze", SOURCE_TABLES), ("silver", SOURCE_TABLES), ("gold", GOLD_TABLES))


class LoadFailed(RuntimeError):
    """A table load failed; ``results`` holds every load recorded so far."""

    def __init__(self, results: list[LoadResult]):
        failed = [f"{r.layer}.{r.table_name}: {r.error}" for r in results if r.status != "ok"]
        super().__init__("; ".join(failed))
        self.results = results


def new_run_id() -> str:
    return f"{dt.datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def width_guarded(df: DataFrame, table: str, limit: int = TEXT_WIDTH) -> DataFrame:
    """Fail the write if any text value is longer than ``limit`` characters.

    The test rides along with the write itself, so the extract is read once.
    """
    guarded = []
    for name, kind in columns(BRONZE[table]):
        col = F.col(name)
        if kind == "string":
            message = F.lit(f"{table}.{name}: value longer than {limit} characters")
            col = F.when(F.char_length(col) > limit, F.raise_error(message)).otherwise(col)
        guarded.append(col.alias(name))
    return df.select(*guarded)


def require_stored(results: list[LoadResult]) -> None:
    """Raise ``LoadFailed`` if any of the loads failed."""
    if any(r.status != "ok" for r in results):
        raise LoadFailed(results)


def load_bronze(spark: SparkSession, source_dir: str, store: TableStore, run_id: str) -> list[LoadResult]:
    """Replace the six landing tables from the extracts in ``source_dir``."""
    return [
        store.load(run_id, "bronze", t, lambda t=t: width_guarded(read_source_extract(spark, source_dir, t), t))
        for t in SOURCE_TABLES
    ]


def load_silver(
    landing: Callable[[str], DataFrame],
    store: TableStore,
    run_id: str,
    as_of=silver.AS_OF,
    loaded_at=silver.LOADED_AT,
) -> list[LoadResult]:
    """Cleanse each landing table (``landing(name)``) into the silver layer."""
    return [
        store.load(run_id, "silver", t, lambda t=t: silver.cleanse(t, landing(t), as_of, loaded_at))
        for t in SOURCE_TABLES
    ]


def star_builders(batch: Batch) -> dict[str, Callable[[], DataFrame]]:
    """How to build each star table from the batch's cleansed tables; the fact takes its keys from the written dimensions."""

    def s(t: str) -> DataFrame:
        return batch.read("silver", t)

    return {
        "dim_customers": lambda: gold.dim_customers(s("crm_cust_info"), s("erp_cust_az12"), s("erp_loc_a101")),
        "dim_products": lambda: gold.dim_products(s("crm_prd_info"), s("erp_px_cat_g1v2")),
        "fact_sales": lambda: gold.fact_sales(
            s("crm_sales_details"), batch.read("gold", "dim_products"), batch.read("gold", "dim_customers")
        ),
    }


def load_gold(store: TableStore, run_id: str) -> list[LoadResult]:
    """Store the two dimensions and the fact keyed from them, and publish the three together.

    After a failure no further table is built and the previous star stays.
    """
    batch = Batch(store, run_id)
    for table, build in star_builders(batch).items():
        if batch.load("gold", table, build).status != "ok":
            break
    batch.publish()
    return batch.results


FACT_BY_YEAR = "fact_sales_by_year"


def by_order_year(fact: DataFrame) -> DataFrame:
    """The sales fact with its order year, each year spread over as many tasks as its size needs."""
    return fact.withColumn("order_year", F.year("order_date")).hint("rebalance", "order_year")


def load_fact_by_year(store: TableStore, run_id: str, fact: DataFrame) -> LoadResult:
    """Store the sales fact with one folder for each order year and one for undated lines.

    The added column ``order_year`` names the folder, so a filter on it reads
    that year's files alone.
    """
    return store.load(run_id, "gold", FACT_BY_YEAR, lambda: by_order_year(fact), partition_by=["order_year"])


def _run_layers(spark: SparkSession, batch: Batch, source_dir: str, as_of, loaded_at) -> list[LoadResult]:
    """Load what the batch lacks of the three layers, in order, then publish all of it."""
    done = {(r.layer, r.table_name): r for r in batch.results}
    star = star_builders(batch)
    for layer, tables in LAYERS:
        for t in tables:
            if (layer, t) in done:
                continue

            def build(layer=layer, t=t) -> DataFrame:
                if layer == "bronze":
                    return width_guarded(read_source_extract(spark, source_dir, t), t)
                return silver.cleanse(t, batch.read("bronze", t), as_of, loaded_at) if layer == "silver" else star[t]()

            batch.load(layer, t, build)
            if layer == "gold" and batch.failed:
                break
        require_stored(batch.results)
    batch.publish([LoadResult("run", "refresh", None, "finished", 0.0)])
    return batch.results


def audit_frame(spark: SparkSession, results: list[LoadResult], timing: bool = True) -> DataFrame:
    """Audit rows of a list of loads."""
    if timing:
        rows = [(r.layer, r.table_name, r.row_count, r.status, r.seconds, r.error) for r in results]
        return spark.createDataFrame(rows, REFRESH_AUDIT)
    rows = [(r.layer, r.table_name, r.row_count, r.status) for r in results]
    return spark.createDataFrame(rows, AUDIT)


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    root: str,
    as_of=silver.AS_OF,
    loaded_at=silver.LOADED_AT,
) -> DataFrame:
    """Run the landing, cleansing and star loads in order; return the audit.

    The run is recorded as started before any load and as finished by the
    append that publishes its tables, so an interrupted run can be found and
    finished by ``resume_refresh``.
    """
    store = TableStore(spark, root)
    run_id = new_run_id()
    detail = json.dumps({"source_dir": source_dir, "as_of": str(as_of), "loaded_at": str(loaded_at)})
    store.record(run_id, [LoadResult("run", "refresh", None, "started", 0.0)], detail)
    return audit_frame(spark, _run_layers(spark, Batch(store, run_id), source_dir, as_of, loaded_at))


def unfinished_run(store: TableStore) -> tuple[str, dict] | None:
    """The refresh run that started last, with its parameters, unless it has finished.

    Earlier runs that were stopped are out of date by then and stay as they are.
    """
    runs = store.log().where((F.col("layer") == "run") & (F.col("table_name") == "refresh"))
    last = runs.where("status = 'started'").orderBy(F.col("sequence").desc()).limit(1).collect()
    if not last or not runs.where((F.col("run_id") == last[0]["run_id"]) & (F.col("status") == "finished")).isEmpty():
        return None
    return last[0]["run_id"], json.loads(last[0]["detail"])


def resume_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Finish the latest interrupted refresh under ``root``.

    Tables the interrupted run wrote are reused, since a refresh with the
    same inputs and parameters writes the same rows; every other table is
    loaded again into a new version. Returns the run's audit. Without an
    unfinished run, returns the audit of the latest finished run.
    """
    store = TableStore(spark, root)
    found = unfinished_run(store)
    if found is None:
        last = store.log().where(F.col("layer") == "run").orderBy(F.col("sequence").desc()).limit(1).collect()
        if not last:
            raise FileNotFoundError(f"no refresh recorded under {root}")
        records = store.run_records(last[0]["run_id"]).where(F.col("status") == "ok")
        return records.select("layer", "table_name", "row_count", "status", "seconds", "error")
    run_id, params = found
    done = {}
    for r in store.run_records(run_id).where(F.col("status") == "ok").collect():
        done[(r["layer"], r["table_name"])] = LoadResult(
            r["layer"], r["table_name"], r["row_count"], r["status"], r["seconds"], r["error"], r["version"]
        )
    as_of = dt.date.fromisoformat(params["as_of"])
    loaded_at = dt.datetime.fromisoformat(params["loaded_at"])
    batch = Batch(store, run_id, list(done.values()))
    return audit_frame(spark, _run_layers(spark, batch, params["source_dir"], as_of, loaded_at))


def table_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every stored table of the three layers with its current row count."""
    store = TableStore(spark, root)
    rows = [(layer, t, store.read(layer, t).count()) for layer, tables in LAYERS for t in tables]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


STAR_VIEWS = ("dim_customers", "dim_products", "fact_sales", "customer_report", "product_report")


def publish_star_views(spark: SparkSession, root: str, as_of=silver.AS_OF, global_views: bool = False) -> DataFrame:
    """Expose the stored star and both reports as temporary SQL views.

    The views are lazy plans over the current table versions, so each query
    on them is computed on read. Every later publication under ``root`` by
    this application replaces them, so they always show the current star;
    another application publishes views of its own. With ``global_views``
    they are registered in ``global_temp`` and visible to every session of
    the application. Returns the published views.
    """
    store = TableStore(spark, root)

    def replace() -> None:
        frames = {t: store.read("gold", t) for t in GOLD_TABLES}
        frames["customer_report"] = customer_report(frames["fact_sales"], frames["dim_customers"], as_of)
        frames["product_report"] = product_report(frames["fact_sales"], frames["dim_products"], as_of)
        for name, df in frames.items():
            if global_views:
                df.createOrReplaceGlobalTempView(name)
            else:
                df.createOrReplaceTempView(name)

    replace()
    store.follow("global star views" if global_views else "star views", replace)
    shown = spark.sql("SHOW VIEWS IN global_temp") if global_views else spark.sql("SHOW VIEWS")
    views = shown.where(F.col("viewName").isin(*STAR_VIEWS))
    return views.select(F.col("viewName").alias("view_name"), F.col("isTemporary").alias("is_temporary"))


def load_silver_query(spark, source_dir: str) -> DataFrame:
    """Cleanse the landing tables in ``source_dir`` into a new warehouse folder
    under the checkpoint folder; return the silver audit rows."""
    store = TableStore(spark, run_folder(spark, "warehouse"))
    results = load_silver(lambda t: read_table(spark, source_dir, t), store, new_run_id())
    require_stored(results)
    return audit_frame(spark, results, timing=False)


def load_gold_query(spark, source_dir: str) -> DataFrame:
    """Cleanse the landing tables in ``source_dir`` and build the star in a new
    warehouse folder; return the gold audit rows."""
    store = TableStore(spark, run_folder(spark, "warehouse"))
    run_id = new_run_id()
    require_stored(load_silver(lambda t: read_table(spark, source_dir, t), store, run_id))
    results = load_gold(store, run_id)
    require_stored(results)
    return audit_frame(spark, results, timing=False)


def store_sales_fact_by_year_query(spark, source_dir: str) -> DataFrame:
    """Store the sales fact of ``source_dir`` by order year; return rows and sales of each stored part."""
    store = TableStore(spark, run_folder(spark, "warehouse"))
    require_stored([load_fact_by_year(store, new_run_id(), gold.Warehouse(spark, source_dir).fact_sales)])
    return store.read("gold", FACT_BY_YEAR).groupBy("order_year").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("sales_amount").cast("bigint").alias("total_sales")
    )
