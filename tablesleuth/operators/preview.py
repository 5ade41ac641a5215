"""Deterministic table previews as JSON rows and a storage estimate from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..bundle import Bundle
from .frames import col_of, union_all


def _json_value(c, dtype):
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None).cast("double")).otherwise(c.cast("double"))
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        frac = F.date_format(c, "SSSSSS")
        base = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
        return F.when(frac == "000000", base).otherwise(F.concat(base, F.lit("."), frac))
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c


def table_preview(bundle: Bundle, rows: int = 50) -> DataFrame:
    """First ``rows`` rows per table ordered by all columns (nulls first), as JSON.

    ``orderBy().limit()`` plans as a bounded top-k, never a full sort.
    """
    parts = []
    for name, df in bundle.tables.items():
        fields = df.schema.fields
        order = [col_of(f.name).asc_nulls_first() for f in fields]
        top = df.orderBy(*order).limit(rows)
        obj = F.struct(*[_json_value(col_of(f.name), f.dataType).alias(f.name) for f in fields])
        w = Window.orderBy(*order)
        parts.append(top.select(F.lit(name).alias("table"), F.row_number().over(w).cast("int").alias("row_number"),
                                F.to_json(obj, {"ignoreNullFields": "false"}).alias("row_json")))
    return union_all(parts)


def storage_estimate(preview: DataFrame, row_counts: DataFrame, min_row_bytes: float = 32.0) -> DataFrame:
    size = preview.groupBy("table").agg(F.avg(F.length("row_json")).alias("mean_len"))
    j = row_counts.join(size, "table", "left")
    rb = F.greatest(F.lit(min_row_bytes), F.coalesce(F.col("mean_len"), F.lit(min_row_bytes)))
    return j.select("table", "rows", rb.cast("double").alias("row_bytes"),
                    (F.col("rows") * rb).cast("double").alias("estimated_bytes"))
