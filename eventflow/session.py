"""Spark session defaults and shared-folder helpers.

Every job in this package is a plain ``DataFrame -> DataFrame`` transformation,
so it runs on whatever session the caller owns.  ``build_session`` only bundles
the settings the jobs are tuned for (UTC session clock, adaptive execution with
skew-join splitting, Arrow transfer for the few pandas-backed steps).
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on.  Adaptive execution re-plans joins at run time
# (broadcasting only sides that turned out small) and splits skewed shuffle
# partitions, which matters for the hot keys the event feeds carry.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "eventflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC: all text times in the feeds are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables that every executor sees.

    Taken from ``spark.checkpoint.dir``.  When a local session has none, a
    private folder is created and registered; on a cluster that is an error,
    as each executor would write to its own disk.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master", "")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="eventflow-shared-")
        spark.conf.set("spark.checkpoint.dir", current)
    try:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
    except Exception:  # Spark Connect sessions have no SparkContext
        pass
    return current


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder, for one job run."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps read the files, so a lost executor costs no recomputation and
    a table that several steps use is computed once.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    files, found = _file_system(spark, path)
    return files.exists(found)


def rename(spark: SparkSession, old: str, new: str) -> None:
    """Give a file or folder a new name that nothing has yet."""
    files, source = _file_system(spark, old)
    if path_exists(spark, new) or not files.rename(source, _file_system(spark, new)[1]):
        raise FileExistsError(f"cannot rename {old} to {new}")
