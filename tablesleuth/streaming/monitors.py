"""Structured Streaming jobs: the mailbox question stream and the purchase
arrival monitor.

Both keep state without a watermark: the data promises no bound on lateness, and
no row may be dropped for arriving late. The state (one entry per message, or per
channel and day) lives in RocksDB, so it may outgrow an executor's memory, and under
the query's checkpoint, so a restarted query resumes where it stopped. Each micro-batch
has a folder ``batch_id=<n>`` in the sink; a replayed batch replaces its earlier attempt.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from ..functions.text import utrim
from ..operators.temporal import cadence
from ..plans.questions import OWN_ADDRESS, question_line

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB; the session's own settings come back afterwards."""
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _start(writer, spark: SparkSession, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with _state_on_disk(spark):
        return writer.start()


def stream_source(spark: SparkSession, table: str, max_files: int = 64) -> DataFrame:
    """The Parquet ``table`` (one file, or a folder of parts) as a stream, at most
    ``max_files`` new files per micro-batch."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = spark.readStream.schema(spark.read.parquet(table).schema).option("maxFilesPerTrigger", max_files)
    if files.getFileStatus(path).isDirectory():
        return stream.parquet(table)
    return stream.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())


def _first_seen(key: tuple[str], deliveries: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The question of a new message, or only an earlier delivery time of a known one."""
    copies = pd.concat(deliveries)
    first = copies.loc[[copies["received"].idxmin()]] if copies["received"].notna().any() else copies.head(1)
    earliest = first["received"].iloc[0]
    if not state.exists:
        state.update((earliest,))
        yield first.assign(kind="question")
    elif pd.notna(earliest) and (state.get[0] is None or earliest < state.get[0]):
        state.update((earliest,))
        yield first.assign(kind="earlier", sender=None, question=None)


def start_mailbox_stream(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str,
                         own_address: str = OWN_ADDRESS, available_now: bool = True) -> StreamingQuery:
    """Appends the question of every message to ``sink`` once, whenever and however often it is delivered.

    Own mail is skipped. Where a repeat that comes in later was received earlier, only this
    time is appended, under ``kind=earlier``; rows under ``kind=question`` are never written again.
    """
    asked = source.select(
        "message_id", F.lower(utrim(F.col("sender"))).alias("sender"),
        F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, received_at)").alias("received"),
        question_line(F.col("body"), F.col("subject")).alias("question"),
    ).where(F.col("sender") != own_address)
    rows = "message_id string, sender string, received long, question string, kind string"
    new = asked.groupBy("message_id").applyInPandasWithState(_first_seen, rows, "received long", "append", "NoTimeout")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("kind").parquet(os.path.join(sink, f"batch_id={batch_id}"))

    return _start(new.writeStream.outputMode("append").foreachBatch(write), spark, checkpoint, available_now)


def read_mailbox_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The questions in ``sink``, each with its earliest delivery."""
    rows = spark.read.schema("message_id string, sender string, received long, question string, kind string").parquet(sink)
    earlier = rows.where("kind = 'earlier'").groupBy("message_id").agg(F.min("received").alias("earlier"))
    return rows.where("kind = 'question'").join(earlier, "message_id", "left").withColumn(
        "received", F.least("received", "earlier")).select(
        "message_id", "sender", F.expr(f"timestampadd(MICROSECOND, received, {EPOCH})").alias("received_at"), "question")


def start_arrival_monitor(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str, checks: str | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Per channel and creation day: arrivals, first and last creation time.

    After every micro-batch the cadence of each channel is measured on the sink
    and written to ``checks``, if given (see :func:`arrival_cadence`).
    """
    arrivals = source.groupBy("channel", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("purchases"), F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}"))
        if checks:
            found = arrival_cadence(read_arrival_sink(batch.sparkSession, sink))
            # repartition, not coalesce: that would measure all channels in one task, with the buffers of every partition
            found.repartition(1).write.mode("overwrite").parquet(os.path.join(checks, f"batch_id={batch_id}"))

    return _start(arrivals.writeStream.outputMode("update").foreachBatch(write), spark, checkpoint, available_now)


def read_arrival_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Latest emitted aggregate per (channel, day): update mode re-emits the
    running totals of a key, so the newest batch holds its final value."""
    df = spark.read.parquet(sink)
    latest = df.groupBy("channel", "day").agg(F.max_by(F.struct("purchases", "first_created", "last_created"),
                                                       "batch_id").alias("s"))
    return latest.select("channel", "day", "s.purchases", "s.first_created", "s.last_created")


def arrival_cadence(arrivals: DataFrame) -> DataFrame:
    """How regularly each channel has days with purchases, and whether it has stopped for longer than usual.

    ``arrivals`` has a row for each ``channel`` and ``day``. A channel has ``stopped`` when
    its newest day is further behind the newest day of all channels than 1.75 times its usual gap.
    """
    days = arrivals.where("day is not null").select("channel", F.col("day").cast("timestamp_ntz").alias("ts"), F.lit(1).alias("n"))
    newest = days.groupBy("channel").agg(F.max("ts").alias("newest_day"))
    silent = F.datediff(F.max("newest_day").over(Window.partitionBy()), "newest_day")  # one row per channel
    return (cadence(days, ("channel",)).join(newest.withColumn("silent_days", silent), "channel")
            .withColumn("stopped", F.coalesce(F.col("silent_days") > 1.75 * F.col("expected_gap_days"), F.lit(False))))


def read_arrival_cadence(spark: SparkSession, checks: str) -> DataFrame:
    """The cadence measured after the newest micro-batch."""
    found = spark.read.parquet(checks)
    newest = found.agg(F.max("batch_id")).first()[0]
    return found.where(F.col("batch_id") == newest).drop("batch_id")
