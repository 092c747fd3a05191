"""Session settings and the shared work folder.

Every job that stores intermediate results (streaming checkpoints, snapshots, quarantines) writes
under the folder named by ``spark.checkpoint.dir``. On a cluster that setting must name a shared
file system; the library never falls back to a machine-local folder there. Only a local session
(tests, a laptop) gets a fresh temporary folder when the setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


# Settings for a large cluster reading the full history (tens of terabytes of order lines).
CLUSTER_SETTINGS = {
    # Adaptive execution re-plans joins from real sizes, coalesces small shuffle partitions and
    # splits skewed ones (the best seller alone holds a large share of all order lines).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    # Start shuffles wide and let adaptive execution merge them to about 256 MB each, so a
    # partition always fits an executor's memory without spilling.
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Scan splits of 256 MB keep a task's input bounded on wide Parquet files.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Broadcast only sides Spark has measured to be small; larger dimensions are shuffled.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Runtime filters from the small, filtered side of a join prune the scan of the large side.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # Shop wall-clock times are stored without zone; keep the session zone fixed.
    "spark.sql.session.timeZone": "UTC",
    # Checkpoints of results no longer referenced are removed by Spark's cleaner, so a
    # long-running session does not accumulate them in the shared folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def cluster_session(app: str = "ovenbook", **overrides: str) -> SparkSession:
    """A session with ``CLUSTER_SETTINGS`` applied on top of the cluster's own configuration.

    ``spark.checkpoint.dir`` must already name a shared folder (see ``checkpoint_root``).
    """
    builder = SparkSession.builder.appName(app)
    for key, value in {**CLUSTER_SETTINGS, **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def build_local_session(cores: int = 8, partitions: int = 8, app: str = "ovenbook") -> SparkSession:
    """A local session tuned like the cluster one: AQE with skew splitting, UTC, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored results, made ready for ``checkpoint()``.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither is set,
    a local session gets a new temporary folder, which its context remembers; a cluster session
    raises, since a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs on {sc.master}")
        root = tempfile.mkdtemp(prefix="ovenbook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where a result feeds several branches of one job (so it is computed once) or where later
    steps must all see the same values (so a lost executor cannot make them differ).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A new folder's path for one run of a job, under the checkpoint root; Spark makes it on write."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
