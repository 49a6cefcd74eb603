"""Versioned Parquet tables with an append-only commit log.

A full refresh never overwrites a table in place: each write goes to a new
folder ``<root>/<layer>/<table>/<version>``. Readers resolve a table to the
folder that the commit log ``<root>/_log`` published last, so they never see a
half-written or empty table, and a failed or interrupted load leaves the
previous version current.

Tables that belong together are loaded into a ``Batch`` and published by one
append to the log, a single file: readers get all of them or none. The log is
also the load audit: one row per table load with its row count, status,
duration and error.

Everything goes through Spark's readers and writers, so the root may be any
file system Spark can write to. Each log append is one small file committed
by Spark's output committer; files of unfinished writes sit in hidden
``_temporary`` folders that readers ignore.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = (
    "run_id string, layer string, table_name string, row_count bigint, status string, "
    "seconds double, error string, version string, detail string, committed_at timestamp_ntz, "
    "sequence bigint, published boolean"
)

# What to run after a publication, by root folder and purpose.
_followers: dict[str, dict[str, Callable[[], None]]] = {}

# Version folders that this application has written and not removed.
_written: set[str] = set()


@dataclass
class LoadResult:
    """Outcome of one table load, as recorded in the commit log."""

    layer: str
    table_name: str
    row_count: int | None
    status: str
    seconds: float
    error: str | None = None
    version: str | None = None


class TableStore:
    """Versioned tables under ``root`` plus their commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"

    # Writing.

    def write(self, layer: str, table: str, df: DataFrame, run_id: str, partition_by: Sequence[str] = ()) -> tuple[str, int]:
        """Write ``df`` to a new version folder; return (folder, rows written).

        The row count is observed during the write, so the data is read once.
        Versions are kept until their owner removes them, so they are packed tightly.
        """
        version = f"{self.root}/{layer}/{table}/{run_id}-{uuid.uuid4().hex[:12]}"
        _written.add(version)
        obs = Observation(f"{layer}.{table}.{uuid.uuid4().hex[:8]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("compression", "zstd")
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(version)
        return version, int(obs.get["rows"])

    def record(self, run_id: str, results: Sequence[LoadResult], detail: str | None = None, published: bool = False) -> None:
        """Append records to the commit log, all at once; with ``published`` their versions become current."""
        now, sequence = dt.datetime.now(), time.time_ns()
        rows = [
            (run_id, r.layer, r.table_name, r.row_count, r.status, float(r.seconds), r.error, r.version, detail, now, sequence, published)
            for r in results
        ]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        if published:
            for run in list(_followers.get(self.root, {}).values()):
                run()

    def follow(self, purpose: str, run: Callable[[], None]) -> None:
        """Call ``run`` after each later publication under this root by this application, in place of an earlier one for ``purpose``."""
        _followers.setdefault(self.root, {})[purpose] = run

    def load(self, run_id: str, layer: str, table: str, build: Callable[[], DataFrame], partition_by: Sequence[str] = ()) -> LoadResult:
        """Build, write and publish one table on its own; failures are recorded.

        ``build`` returns the DataFrame to store, or raises. A table is
        published only when its write completed; otherwise the previous
        version stays current.
        """
        result = self._attempt(run_id, layer, table, build, partition_by)
        self.record(run_id, [result], published=result.status == "ok")
        return result

    def _attempt(self, run_id: str, layer: str, table: str, build: Callable[[], DataFrame], partition_by: Sequence[str]) -> LoadResult:
        start = time.monotonic()
        try:
            version, rows = self.write(layer, table, build(), run_id, partition_by)
            return LoadResult(layer, table, rows, "ok", time.monotonic() - start, None, version)
        except Exception as exc:  # recorded in the audit; the caller decides whether to go on
            return LoadResult(layer, table, None, "failed", time.monotonic() - start, f"{type(exc).__name__}: {exc}")

    # Reading.

    def log(self) -> DataFrame:
        """The whole commit log (empty if nothing was ever committed)."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def current_version(self, layer: str, table: str) -> str | None:
        """Folder of the latest committed version, or None."""
        rows = (
            self.log()
            .where((F.col("layer") == layer) & (F.col("table_name") == table) & F.col("published"))
            .orderBy(F.col("sequence").desc())
            .select("version")
            .limit(1)
            .collect()
        )
        return rows[0]["version"] if rows else None

    def read(self, layer: str, table: str) -> DataFrame:
        """The current version of a stored table."""
        version = self.current_version(layer, table)
        if version is None:
            raise FileNotFoundError(f"no committed version of {layer}.{table} under {self.root}")
        return self.spark.read.parquet(version)

    def tables(self) -> list[tuple[str, str]]:
        """(layer, table) of everything that was ever published."""
        found = self.log().where("published AND version IS NOT NULL").select("layer", "table_name").distinct()
        return sorted(map(tuple, found.collect()))

    def superseded(self) -> DataFrame:
        """(version): folders in the log that are no table's current version, whether they still exist or not."""
        versions = self.log().where("version IS NOT NULL")
        current = versions.where("published").groupBy("layer", "table_name").agg(F.max_by("version", "sequence").alias("version"))
        return versions.select("version").distinct().join(current.select("version"), "version", "left_anti")

    def remove_superseded(self) -> None:
        """Delete the superseded versions under this root that this application wrote itself.

        DataFrames that still read them fail from then on.
        """
        current = {self.current_version(*t) for t in self.tables()}
        for folder in [v for v in _written if v.startswith(f"{self.root}/") and v not in current]:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            _written.discard(folder)

    def run_records(self, run_id: str) -> DataFrame:
        """Table loads recorded for one run, in the order they happened."""
        loads = self.log().where((F.col("run_id") == run_id) & (F.col("layer") != "run") & (F.col("status") != "published"))
        return loads.orderBy("sequence")


class Batch:
    """Tables of one run that are published together.

    ``read`` gives the version that this run has written, or else the current
    one, so later tables of the batch are built from earlier ones while other
    readers still see the old tables.
    """

    def __init__(self, store: TableStore, run_id: str, done: Sequence[LoadResult] = ()):
        self.store, self.run_id = store, run_id
        self.results = list(done)

    def load(self, layer: str, table: str, build: Callable[[], DataFrame], partition_by: Sequence[str] = ()) -> LoadResult:
        """Build and write one table without publishing it; the attempt is recorded."""
        result = self.store._attempt(self.run_id, layer, table, build, partition_by)
        self.store.record(self.run_id, [result])
        self.results.append(result)
        return result

    @property
    def failed(self) -> bool:
        return any(r.status != "ok" for r in self.results)

    def read(self, layer: str, table: str) -> DataFrame:
        for r in reversed(self.results):
            if (r.layer, r.table_name, r.status) == (layer, table, "ok"):
                return self.store.spark.read.parquet(r.version)
        return self.store.read(layer, table)

    def publish(self, also: Sequence[LoadResult] = ()) -> None:
        """Make all loaded tables current with one append to the log, unless one of them failed."""
        if self.failed:
            return
        tables = [LoadResult(r.layer, r.table_name, r.row_count, "published", 0.0, None, r.version) for r in self.results]
        self.store.record(self.run_id, [*tables, *also], published=True)
