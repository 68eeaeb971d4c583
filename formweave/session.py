"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import SparkSession

# Settings a deployment should start from; partition sizes keep one task's input within executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # File contents are decoded in Arrow batches; keep a batch of raw files small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(64 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown.stringPredicate": "true",
    # The page stream keeps one state row per file; RocksDB keeps that state on local disk
    # (checkpointed like any other) instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "formweave", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "formweave writes its tables under spark.checkpoint.dir; set it to a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{shared_dir(spark)}/formweave/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def remove_run_dir(spark: SparkSession, folder: str) -> None:
    """Remove a staging folder that the caller created with :func:`new_run_dir` in the same run.

    Only folders under the shared folder's ``formweave`` area are accepted, so a path that came
    from an argument, a setting or the data is never removed.
    """
    own = f"{shared_dir(spark)}/formweave/"
    if not folder.startswith(own):
        raise ValueError(f"{folder} is not a staging folder of this library")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def ensure_importable(spark: SparkSession) -> None:
    """Let Python workers import this package when it is only on the driver's path (local runs).

    On a cluster the package is installed on the executors or shipped with ``--py-files``; there
    the extra path entry is simply unused.
    """
    import os

    import formweave

    root = os.path.dirname(os.path.dirname(os.path.abspath(formweave.__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([root, *paths])
