"""Spark session helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def get_session(master: str | None = None, shuffle_partitions: int | None = None,
                driver_memory: str | None = None) -> SparkSession:
    """The active session, or a new one with settings the library relies on:
    UTC session time, AQE with partition coalescing and skew handling, and the
    Spark UI off."""
    builder = SparkSession.builder.appName("tablesleuth")
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent, the folder that the application already
    checkpoints to, or else a new one under ``/tmp`` of the session's default
    file system: shared storage on a cluster, the local disk in a local run.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not path:
            new = context._jvm.org.apache.hadoop.fs.Path(f"/tmp/tablesleuth-{uuid.uuid4().hex}")
            path = new.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(new).toString()
        context.setCheckpointDir(path)
    return path or context.getCheckpointDir()


def written(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that every reader sees the same rows."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/tablesleuth-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
