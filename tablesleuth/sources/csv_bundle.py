"""CSV bundles: write tables as headed CSV files and read a folder of CSV
files back as a bundle, cleaning null words before inferring types.

Type inference is one aggregation per table over the cleaned text (all
rows, no sample): a column is bigint when every value is a signed digit
string, double when every value is a decimal number, timestamp when every
value is an ISO date with optional time, else string.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..bundle import Bundle
from ..functions.text import NULL_WORDS_CSV, timestamp_text, utrim
from ..operators.frames import col_of, union_all
from .files import names_in

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8"}

_INT_RE = r"^[+-]?[0-9]+$"
_DEC_RE = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:infinity|inf))$"
_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"


def _csv_text(c, dtype: T.DataType):
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return timestamp_text(c)
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def write_csv_bundle(bundle: Bundle, folder: str) -> list[str]:
    """Write each table as ``<folder>/<table>.csv`` (a folder of headed CSV parts)."""
    paths = []
    for name, df in bundle.tables.items():
        out = df.select(*[_csv_text(col_of(f.name), f.dataType).alias(f.name) for f in df.schema.fields])
        path = os.path.join(folder, f"{name}.csv")
        out.write.mode("overwrite").options(**CSV_OPTIONS, ignoreLeadingWhiteSpace=False,
                                            ignoreTrailingWhiteSpace=False).csv(path)
        paths.append(path)
    return paths


def clean_null_words(c):
    t = utrim(c)
    return F.when(t.isNull() | (t == "") | F.lower(t).isin(*NULL_WORDS_CSV), F.lit(None).cast("string")).otherwise(c)


def read_csv_folder(spark: SparkSession, folder: str) -> Bundle:
    """Every ``*.csv`` entry of a folder as a table named by its lower-cased stem,
    all columns as text with null words cleaned."""
    tables = {}
    for entry in names_in(spark, folder):
        if not entry.lower().endswith(".csv"):
            continue
        name = entry[:-4].lower()
        raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(os.path.join(folder, entry))
        tables[name] = raw.select(*[clean_null_words(col_of(c)).alias(c) for c in raw.columns])
    return Bundle(spark, tables)


def infer_types(bundle: Bundle) -> DataFrame:
    """Per column of a text bundle: rows, null cells and the inferred type."""
    parts = []
    for name, df in bundle.tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        structs = []
        for i, c in enumerate(df.columns):
            v = col_of(c)
            t = utrim(v)
            aggs += [
                F.count(v).alias(f"__nn{i}"),
                F.count_if(v.isNotNull() & ~t.rlike(_INT_RE)).alias(f"__ni{i}"),
                F.count_if(v.isNotNull() & ~t.rlike(_DEC_RE)).alias(f"__nd{i}"),
                F.count_if(v.isNotNull() & ~t.rlike(_TS_RE)).alias(f"__nt{i}"),
            ]
            typ = (F.when(F.col(f"__nn{i}") == 0, "string").when(F.col(f"__ni{i}") == 0, "bigint")
                   .when(F.col(f"__nd{i}") == 0, "double").when(F.col(f"__nt{i}") == 0, "timestamp").otherwise("string"))
            structs.append(F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("column_position"),
                                    (F.col("__rows") - F.col(f"__nn{i}")).alias("null_cells"), typ.alias("inferred_type")))
        parts.append(df.agg(*aggs).select(F.lit(name).alias("table"), F.col("__rows").alias("rows"), F.inline(F.array(*structs))))
    return union_all(parts).select("table", "column", F.col("column_position").cast("int"), "rows", "null_cells",
                                   "inferred_type")
