"""Completeness and typing of columns over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import value_class
from .frames import col_of
from .profile import CLASS_ORDER


def monthly_classes(table: DataFrame, name: str, time: Column) -> DataFrame:
    """``table``, ``column``, ``month`` of ``time``, value ``class`` (null for null values, ``typed`` in columns
    that aren't text) and ``n``. Counts are combined inside each task, so few rows are shuffled."""
    cells = F.array(*[F.struct(F.lit(f.name).alias("column"), F.when(
        col_of(f.name).isNotNull(), value_class(col_of(f.name)) if isinstance(f.dataType, T.StringType) else F.lit("typed")).alias("class"))
        for f in table.schema.fields])
    month = F.date_trunc("month", time).cast("timestamp_ntz").alias("month")
    return table.select(month, F.inline(cells)).groupBy("month", "column", "class").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(name).alias("table"), "column", "month", "class", "n")


def monthly_quality(classes: DataFrame) -> DataFrame:
    """Per table, column and month: rows, share of nulls, share of values outside the column's usual class, and
    the change of the share of nulls since the latest earlier month with rows. ``classes``: see :func:`monthly_classes`."""
    own = [F.sum(F.when(F.col("class") == c, F.col("n")).otherwise(0)).alias(c) for c in CLASS_ORDER]
    months = classes.groupBy("table", "column", "month").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("class").isNotNull(), F.col("n"))), F.lit(0)).alias("values"), *own)
    column = Window.partitionBy("table", "column")
    # shares are compared as type consistency does: rounded, the first class winning a tie
    shares = [F.round(F.sum(c).over(column) / F.sum("values").over(column), 4) for c in CLASS_ORDER]
    usual = F.array(*[F.col(c) for c in CLASS_ORDER])[
        F.array_position(F.array(*shares), F.greatest(*shares)).cast("int") - 1]
    text = sum((F.col(c) for c in CLASS_ORDER), F.lit(0)) > 0
    nulls = (F.col("rows") - F.col("values")) / F.col("rows") * 100
    measured = months.withColumn("off_type_percent", F.when(text, (F.col("values") - usual) / F.col("values") * 100)) \
        .withColumn("null_percent", nulls)
    earlier = F.lag("null_percent").over(Window.partitionBy("table", "column", F.col("month").isNull()).orderBy("month"))
    return measured.select("table", "column", "month", "rows", "null_percent", "off_type_percent",
                           (F.col("null_percent") - earlier).alias("null_change"))
