"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tablesleuth.session import checkpoint_dir

_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


#: Rows that Python workers get at once. Texts are long, and several copies of a batch are in memory at a time.
BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Steps run inside send BATCH to Python; the session's own setting comes back afterwards."""
    before = {name: spark.conf.get(name) for name in BATCH}
    try:
        for name, value in BATCH.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps read the table instead of repeating the work, and a lost
    executor costs only the tasks it was running.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tablesleuth-{uuid.uuid4().hex}"
    schema = df.schema
    with _small_batches(spark):
        df.write.parquet(path)
    made = _made.get()
    if made is not None:
        made.append(path)
    # Spark removes shuffle files once no frame refers to them and the driver has collected its garbage
    del df
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Removes the tables stored inside a ``with`` block when it ends.

    The block gets a function that stores a table that outlasts it. Frames that
    still read other tables of the block can't be used after it.
    """
    outer, own = _made.get(), []
    before = _made.set(own)

    def outlasting(df: DataFrame) -> DataFrame:
        inner = _made.set(outer)
        try:
            return stored(df)
        finally:
            _made.reset(inner)

    try:
        yield outlasting
    finally:
        _made.reset(before)
        context = spark.sparkContext
        for name in own:
            path = context._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
