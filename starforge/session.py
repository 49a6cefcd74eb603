"""Session helpers: the shared checkpoint folder and per-run scratch folders.

Lineage is cut with reliable ``checkpoint()`` into the folder the cluster
names in ``spark.checkpoint.dir``. Only when nothing is configured and the
session runs in local mode do we fall back to a fresh local folder; on a
cluster a missing setting is an error, because a machine-local folder is not
visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, configured if needed in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/starforge-{purpose}-{uuid.uuid4().hex}"


def local_session(app: str = "starforge", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the library expects to run.

    AQE stays on so that joins can switch to broadcast and split skewed
    partitions at run time; the session time zone is pinned so that dates and
    timestamps do not drift with the host.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and return it.

    Used where a plan reads an expensive intermediate more than once, so the
    intermediate is neither recomputed nor lost with an executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
