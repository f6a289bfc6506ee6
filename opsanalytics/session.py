"""Session and storage-location helpers.

Jobs never invent machine-local folders: output tables go below the
session's warehouse directory and lineage cuts go to the cluster's
checkpoint directory, both read from the running session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on; a cluster's own settings take precedence.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "opsanalytics", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with adaptive execution on and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse directory, without a trailing slash."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the warehouse for one run of one job.

    Each run writes into its own folder, so replacing a table never deletes
    anything that an earlier run or another user left behind.
    """
    return f"{warehouse_root(spark)}/opsanalytics/{purpose}/run-{uuid.uuid4().hex[:16]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, setting one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_root(spark)}/opsanalytics/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def _on_cluster(spark: SparkSession, path: str):
    """A path and its file system, as the cluster knows them."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system."""
    p, fs = _on_cluster(spark, path)
    return fs.exists(p)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths on the cluster file system that match a pattern with ``*``, sorted."""
    p, fs = _on_cluster(spark, pattern)
    return sorted(s.getPath().toString() for s in fs.globStatus(p) or [])


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder on the cluster file system; ``target`` must not exist yet."""
    (src, fs), (dst, _) = _on_cluster(spark, source), _on_cluster(spark, target)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")
