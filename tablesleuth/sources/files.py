"""Small text files on the file system that a path belongs to: HDFS, an object store or a local disk."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located, located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    located, system = _located(spark, path)
    return system.exists(located)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, in ascending order."""
    located, system = _located(spark, folder)
    return sorted(status.getPath().getName() for status in system.listStatus(located))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes ``text`` to the file ``path``, in place of what it held."""
    located, system = _located(spark, path)
    stream = system.create(located, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    return "".join(row[0] for row in spark.read.text(path, wholetext=True).collect())
