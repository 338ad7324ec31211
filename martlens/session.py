"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import getpass
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the library relies on: UTC wall times, adaptive
# execution (coalescing, skew-join splitting, runtime broadcast), Arrow for
# the few pandas hand-offs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "martlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The configured folder is preferred over the per-application subfolder
    Spark checkpoints into, so that stores kept under it (managed tables,
    saved models) outlive one application.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    return configured or sc.getCheckpointDir() or None


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder.

    The shared folder comes from ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting falls back to a folder of this machine
    (stable across runs, so saved models are found again), which is then also
    made the checkpoint folder.
    """
    base = _checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = os.path.join(tempfile.gettempdir(), f"martlens-work-{getpass.getuser()}")
        os.makedirs(base, exist_ok=True)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return "/".join([base.rstrip("/"), *parts]) if parts else base


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job under the work folder."""
    return work_dir(spark, "martlens", f"{name}-{uuid.uuid4().hex[:12]}")


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_fs(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any file system; a failing file system raises instead of reading as absent."""
    if is_local_fs(path):
        return os.path.exists(local_path(path))
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(context._jsc.hadoopConfiguration()).exists(target)


def checkpoint(df):
    """Cut a DataFrame's lineage with a reliable checkpoint in the shared checkpoint folder."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
