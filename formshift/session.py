"""Session and shared-storage helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


# Settings for large inputs on a cluster. AQE re-plans joins from runtime
# sizes, merges small shuffle partitions and splits skewed ones (a centre or
# project holding a large share of rows); scans are cut into 256 MB splits so
# tasks stay well inside executor memory. Broadcasts are left to AQE's runtime
# size check, bounded by the threshold below.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(builder: SparkSession.Builder, conf: dict | None = None) -> SparkSession.Builder:
    """Apply :data:`CLUSTER_CONF` (or ``conf``) to a session builder. The
    cluster's own ``spark.checkpoint.dir`` names the shared folder for written
    tables and checkpoints; it must be set there."""
    for k, v in (conf or CLUSTER_CONF).items():
        builder = builder.config(k, v)
    return builder


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "formshift") -> SparkSession:
    """A local session for development and tests (no web UI, UTC time)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Uses ``spark.checkpoint.dir`` as the cluster names it (or the checkpoint
    folder already set on the context). Only a local session may go without
    one: it gets a fresh folder, which is also set as its checkpoint folder.
    On a cluster a machine-local folder would be lost with its executor, so a
    missing setting is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not root and jdir.isDefined():
        root = jdir.get()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder; written tables and checkpoints go there")
        root = tempfile.mkdtemp(prefix="formshift-")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared folder for one run of a job."""
    return f"{storage_root(spark)}/{name}/{uuid.uuid4().hex}"


@contextmanager
def _setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def open_folders(spark: SparkSession, count: int) -> AbstractContextManager[None]:
    """Let a task keep ``count`` folders open in a partitioned write. Otherwise it sorts
    its rows by folder first, which spills wide rows to disk."""
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", count)


def compiled_methods(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep the code of wide projections in methods that the JVM compiles. Spark makes one
    method of such a projection, but methods over 8,000 bytes are interpreted for each row."""
    return _setting(spark, "spark.sql.codegen.hugeMethodLimit", 8000)
