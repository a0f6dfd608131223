"""Spark session settings and shared working folders.

Jobs that write intermediate tables or quarantine output put them below the
folder the cluster names in ``spark.checkpoint.dir``, a shared file system
visible to every executor. A session without that setting gets a fresh folder
only when it runs in local mode, as unit tests and laptops do.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution for partition coalescing,
# skew splitting and runtime broadcast choice; UTC for epoch conversions.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "adloom", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir). If neither
    is set and Spark runs in local mode, a fresh local folder is created and
    registered; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running adloom jobs")
    folder = tempfile.mkdtemp(prefix="adloom-ckpt-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return sc.getCheckpointDir().rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder, so that it is computed once and survives a lost executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared checkpoint folder for one job run."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "adloom-work", f"{name}-{uuid.uuid4().hex[:12]}")


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that :func:`work_dir` named and this run created.

    Only paths below the session's ``adloom-work`` folder are accepted, so a
    path that came from a caller or from the data is never removed.
    """
    root = checkpoint_root(spark)
    root = root[len("file:"):] if root.startswith("file:") else root
    if not path.startswith(os.path.join(root, "adloom-work") + "/"):
        raise ValueError(f"not a work folder of this session: {path}")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)
