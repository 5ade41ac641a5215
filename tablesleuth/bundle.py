"""A bundle of related tables and its column catalog."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The tables of the retail bundle, in their documented order.
RETAIL_TABLES = (
    "stores", "staffs", "brands", "categories", "products", "stocks",
    "customers", "purchases", "purchase_lines", "payments", "inbox_messages", "run_log",
)

CATALOG_SCHEMA = T.StructType([
    T.StructField("table", T.StringType(), False),
    T.StructField("table_order", T.IntegerType(), False),
    T.StructField("column", T.StringType(), False),
    T.StructField("position", T.IntegerType(), False),
    T.StructField("dtype", T.StringType(), False),
])


class Bundle:
    """Named DataFrames analysed together. Tables stay lazy; only schemas are
    read on the driver."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame]):
        self.spark = spark
        self.tables = dict(tables)

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str, names: Iterable[str] = RETAIL_TABLES) -> "Bundle":
        return cls(spark, {n: spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in names})

    def names(self) -> list[str]:
        return list(self.tables)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def with_table(self, name: str, df: DataFrame) -> "Bundle":
        tables = dict(self.tables)
        tables[name] = df
        return Bundle(self.spark, tables)

    def schema_rows(self) -> list[tuple[str, int, str, int, str]]:
        rows = []
        for ti, (name, df) in enumerate(self.tables.items()):
            for pi, f in enumerate(df.schema.fields):
                rows.append((name, ti + 1, f.name, pi + 1, f.dataType.simpleString()))
        return rows

    def catalog(self) -> DataFrame:
        """One row per column: table, table_order, column, position, dtype."""
        return self.spark.createDataFrame(self.schema_rows(), CATALOG_SCHEMA)

    def table_catalog(self) -> DataFrame:
        rows = [(n, i + 1, len(df.columns)) for i, (n, df) in enumerate(self.tables.items())]
        return self.spark.createDataFrame(rows, "table string, table_order int, columns int")


def broadcast_small(df: DataFrame) -> DataFrame:
    """Broadcast hint for frames whose size is bounded by the catalog or a
    fixed configuration (never by data volume)."""
    return F.broadcast(df)
