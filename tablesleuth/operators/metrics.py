"""Bundle-level metrics: row count, money sum and null-cell ratio."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..bundle import Bundle
from ..functions.text import parse_number, string_form
from .frames import col_of, union_all
from .semantic import _norm_text

MONEY_HINTS = ("amount", "total", "revenue", "price")


def metric_rows(row_counts: DataFrame) -> DataFrame:
    return row_counts.agg(F.sum("rows").cast("double").alias("value")).select(
        F.lit("row_count").alias("name"), F.lit("count_rows").alias("kind"), F.coalesce("value", F.lit(0.0)).alias("value"),
        F.lit("ok").alias("status"), F.lit("").alias("note"))


def metric_sum(bundle: Bundle, hints: tuple[str, ...] = MONEY_HINTS, name: str = "total_revenue") -> DataFrame:
    """Sum of readable finite values over every column whose name holds a hint."""
    parts = []
    for t, df in bundle.tables.items():
        cols = [f for f in df.schema.fields if any(h in _norm_text(f.name) for h in hints)]
        if not cols:
            continue
        aggs, structs = [], []
        for i, f in enumerate(cols):
            x = col_of(f.name).cast("double") if isinstance(f.dataType, T.NumericType) \
                else parse_number(string_form(col_of(f.name), f.dataType))
            finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
            aggs += [F.count(x).alias(f"__r{i}"),
                     F.sum(F.when(finite, x)).alias(f"__s{i}")]
            structs.append(F.struct(F.col(f"__r{i}").alias("readable"), F.col(f"__s{i}").alias("s")))
        parts.append(df.agg(*aggs).select(F.inline(F.array(*structs))))
    spark = bundle.spark
    if not parts:
        per = spark.createDataFrame([], "readable bigint, s double")
    else:
        per = union_all(parts)
    agg = per.where(F.col("readable") > 0).agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("double").alias("total"), F.count(F.lit(1)).cast("int").alias("columns"))
    ok = F.col("columns") > 0
    return agg.select(
        F.lit(name).alias("name"), F.lit("sum").alias("kind"),
        F.when(ok, F.round("total", 6)).otherwise(F.lit(0.0)).alias("value"), "columns",
        F.when(ok, "ok").otherwise("warning").alias("status"),
        F.when(ok, "").otherwise("No matching numeric columns found for metric hints.").alias("note"))


def metric_null_ratio(null_profile: DataFrame) -> DataFrame:
    agg = null_profile.agg(F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("null_cells"),
                           F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_cells"))
    ok = F.col("total_cells") > 0
    return agg.select(
        F.lit("null_ratio").alias("name"), F.lit("ratio").alias("kind"), "null_cells", "total_cells",
        F.when(ok, F.round(F.col("null_cells") / F.col("total_cells"), 6)).alias("value"),
        F.when(ok, "ok").otherwise("warning").alias("status"),
        F.when(ok, "").otherwise("Ratio metric references unsupported numerator/denominator or zero denominator.").alias("note"))


def configured_metrics(bundle: Bundle, config: dict[str, Any], row_counts: DataFrame, null_profile: DataFrame) -> DataFrame:
    """``name``, ``kind``, ``value``, ``status`` and ``note`` of every metric of the configuration."""
    found = []
    for metric in config["metrics"]:
        if metric["kind"] == "count_rows":
            rows = metric_rows(row_counts)
        elif metric["kind"] == "sum":
            rows = metric_sum(bundle, tuple(metric.get("column_hints", MONEY_HINTS)))
        else:
            rows = metric_null_ratio(null_profile)
        found.append(rows.select(F.lit(metric["name"]).alias("name"), "kind", "value", "status", "note"))
    return union_all(found) if found else bundle.spark.createDataFrame([], "name string, kind string, value double, status string, note string")
