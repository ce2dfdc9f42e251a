"""Spark session settings and shared storage locations.

The jobs assume UTC, ANSI mode (the Spark 4 default) and adaptive query
execution. Intermediate stages that are read more than once are cut from their
lineage with a reliable ``checkpoint()`` into the cluster's checkpoint folder,
and job outputs are written below that same shared folder unless
``pricelens.output.dir`` names another one.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # the state of streams lives on disk, and a batch saves only what it changed
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # nothing reads the number of keys, and counting them costs a lookup for each new one
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

OUTPUT_DIR_KEY = "pricelens.output.dir"


def build_session(master: str | None = None, app_name: str = "pricelens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (time zone, ANSI, AQE)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; the jobs need a shared folder for "
            "checkpoints and written tables")
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    """Location of a written table: ``pricelens.output.dir`` or below the checkpoint folder."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None) or posixpath.join(checkpoint_root(spark), "pricelens")
    return posixpath.join(root, *parts)


def job_path(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a job keeps its table for one input folder, as the caller names that folder."""
    name = data_dir.rstrip("/")
    return output_path(spark, job, f"{posixpath.basename(name)}-{hashlib.md5(name.encode()).hexdigest()[:10]}")


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused location below the output folder (one per call)."""
    return output_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a stage that later steps read more than once.

    A reliable checkpoint writes the rows to the shared checkpoint folder, so a
    lost executor does not force the upstream scan, joins and shuffles to run
    again, and later passes (statistics, then the rows) read the stored rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
