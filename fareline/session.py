"""Spark session settings and the shared storage folder for stored tables.

Every stored table (warehouse layers, landing and staging tables, stream
sinks and checkpoints, saved models) lives below one root folder.  On a
cluster that root is the shared folder named by ``spark.checkpoint.dir``;
the library only reads that setting.  A local session without the setting
gets a fresh temporary folder, which is acceptable only because everything
then runs on one machine.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, ANSI casts, adaptive
# execution with skew-join splitting and partition coalescing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "fareline",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on for results, and the size
    of scan tasks.  Stored trips take about ten times as much memory when they
    are sorted, and Spark's own limit of 128 MB lets tasks grow with the tables."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32m")


def storage_root(spark: SparkSession) -> str:
    """The shared folder that holds stored tables, sinks and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session may fall back to a temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="fareline-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def source_tag(source_dir: str) -> str:
    """Short stable tag of an input folder, so tables built from different
    inputs never mix."""
    return hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]


# Layout version of the stored tables, sinks, checkpoints and models; a
# change of layout gets a new folder instead of reading older state.
STORAGE_VERSION = "2"

# Optional session setting that gives a run its own set of stored tables
# below the shared folder (tests and timing runs use a fresh one).
NAMESPACE_CONF = "spark.fareline.namespace"


def table_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Folder of the stored table ``name`` built from ``source_dir``."""
    namespace = spark.conf.get(NAMESPACE_CONF, "default")
    return (f"{storage_root(spark)}/fareline/v{STORAGE_VERSION}/{namespace}/"
            f"{source_tag(source_dir)}/{name}")


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for Python data
    sources and ``mapInPandas`` functions): zip it once into the storage
    folder and add it with ``addPyFile``.  Skipped when the storage folder
    is not a local path (then install the package on the executors)."""
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = storage_root(spark)
    local = root[len("file:"):] if root.startswith("file:") else root
    if "://" in root and not root.startswith("file:"):
        return
    import shutil
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(local, "fareline", "_lib", app)
    os.makedirs(out, exist_ok=True)
    archive = shutil.make_archive(os.path.join(out, "fareline"), "zip", os.path.dirname(pkg_dir), "fareline")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
