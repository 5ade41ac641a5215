"""Column and table profiles over whole tables.

Design: a sketch tells which columns have few different values. These collapse to
distinct values with their counts in the tasks that read them, and all facts about
the column (non-null, distinct, value classes) are read off this small table. Of the
other columns, nulls and value classes are counted where the rows are read, and hashes
of the values are dealt over as many tasks as they need to be told apart. So no task's
memory grows with the tables.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..bundle import Bundle
from ..functions.text import string_form, utrim, value_class_trimmed
from .frames import col_of, union_all

CLASS_ORDER = ("numeric", "datetime", "boolean", "text")


def table_row_counts(bundle: Bundle) -> DataFrame:
    """Exact rows and column count per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        for name, df in bundle.tables.items()
    ]
    return union_all(parts)


def column_null_profile(bundle: Bundle) -> DataFrame:
    """rows, non_null, nulls and null_percent per column; one pass per table
    with a global aggregate (no shuffle of data rows)."""
    parts = []
    for name, df in bundle.tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("__rows")] + [
            F.count(col_of(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)
        ]
        one = df.agg(*aggs)
        arr = F.array(*[
            F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"), F.col(f"__nn{i}").alias("non_null"))
            for i, f in enumerate(fields)
        ])
        parts.append(one.select(F.lit(name).alias("table"), F.col("__rows").alias("rows"), F.inline(arr)))
    out = union_all(parts)
    return out.select(
        "table", "column", "position", "rows", "non_null",
        (F.col("rows") - F.col("non_null")).alias("nulls"),
        F.round((F.col("rows") - F.col("non_null")) / F.greatest(F.col("rows"), F.lit(1)) * 100, 2).alias("null_percent"),
    )


def long_values(bundle: Bundle, columns: set[tuple[str, str]] | None = None) -> DataFrame:
    """Every cell (of ``columns``, if given) as ``(table, position, dtype, value)``, value in string form (NULL kept)."""
    parts = []
    for name, df in bundle.tables.items():
        cells = [
            F.struct(F.lit(i + 1).alias("position"), F.lit(f.dataType.simpleString()).alias("dtype"),
                     string_form(col_of(f.name), f.dataType).alias("value"))
            for i, f in enumerate(df.schema.fields) if columns is None or (name, f.name) in columns
        ]
        if cells:
            parts.append(df.select(F.lit(name).alias("table"), F.inline(F.array(*cells))))
    return union_all(parts) if parts else bundle.spark.createDataFrame([], "table string, position int, dtype string, value string")


def value_frequencies(bundle: Bundle, columns: set[tuple[str, str]] | None = None) -> DataFrame:
    """Distinct values per column with their row counts: ``(table, position, dtype, value, cnt)``.

    NULL is kept as its own value so row and null counts come from the same table.
    """
    return long_values(bundle, columns).groupBy("table", "position", "dtype", "value").agg(F.count(F.lit(1)).alias("cnt"))


def _class_by_type(value, dtype) -> F.Column:
    """Value class of a string form. Only text columns need the pattern tests;
    for typed columns the class follows from the type (integers 0 and 1 read
    as boolean words)."""
    d = F.lower(dtype)
    integral = d.isin("tinyint", "smallint", "int", "bigint") | d.startswith("decimal(") & d.endswith(",0)")
    numeric = d.isin("float", "double") | d.startswith("decimal(")
    temporal = d.startswith("timestamp") | (d == "date")
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(integral, F.when(value.isin("0", "1"), F.lit("boolean")).otherwise(F.lit("numeric")))
        .when(numeric, F.lit("numeric"))
        .when(temporal, F.lit("datetime"))
        .when(d == "boolean", F.lit("boolean"))
        .otherwise(value_class_trimmed(F.col("__t")))
    )


def _typed_counts(name: str, df: DataFrame, wanted: set[str]) -> DataFrame | None:
    """Counts of the columns whose type gives their value class. Whole numbers 0 and 1 read as boolean words."""
    counts, cells = [F.count(F.lit(1)).alias("__rows")], []
    for i, f in enumerate(df.schema.fields):
        c, dtype = col_of(f.name), f.dataType
        if isinstance(dtype, T.StringType) or f.name not in wanted:
            continue
        whole = isinstance(dtype, T.IntegralType) or isinstance(dtype, T.DecimalType) and dtype.scale == 0
        known = ("numeric" if isinstance(dtype, T.NumericType) else "boolean" if isinstance(dtype, T.BooleanType) else
                 "datetime" if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)) else "text")
        counts += [F.count(c).alias(f"__n{i}"), *([F.count_if(c.isin(0, 1)).alias(f"__b{i}")] if whole else [])]
        words = F.col(f"__b{i}") if whole else F.lit(0).cast("long")
        of_class = {k: F.lit(0).cast("long") for k in CLASS_ORDER} | {"boolean": words} | {
            known: F.col(f"__n{i}") - words}
        cells.append(F.struct(F.lit(i + 1).alias("position"), F.col("__rows").alias("rows"), F.col(f"__n{i}").alias("non_null"),
                              *[value.alias(f"n_{k}") for k, value in of_class.items()]))
    return df.agg(*counts).select(F.lit(name).alias("table"), F.inline(F.array(*cells))) if cells else None


def _text_counts(name: str, df: DataFrame, wanted: set[str]) -> DataFrame | None:
    """Counts of the text columns, whose values have to be read."""
    cells = [F.struct(F.lit(i + 1).alias("position"), col_of(f.name).alias("text"))
             for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, T.StringType) and f.name in wanted]
    if not cells:
        return None
    text = F.col("text")
    # most texts begin and end with a visible ASCII character, so there is nothing to trim
    bare = F.ascii(text).between(33, 126) & F.ascii(F.substring(text, -1, 1)).between(33, 126)
    classed = df.select(F.inline(F.array(*cells))).withColumn("__t", F.when(bare, text).otherwise(utrim(text))) \
        .withColumn("cls", F.when(text.isNotNull(), value_class_trimmed(F.col("__t"))))
    return classed.groupBy(F.lit(name).alias("table"), "position").agg(
        F.count(F.lit(1)).alias("rows"), F.count("text").alias("non_null"),
        *[F.count_if(F.col("cls") == c).alias(f"n_{c}") for c in CLASS_ORDER])


def _class_counts(bundle: Bundle, columns: list[tuple[str, str]]) -> DataFrame:
    """``rows``, ``non_null`` and value classes of ``columns``, of which only a row per task and column is shuffled."""
    parts = []
    for name, df in bundle.tables.items():
        wanted = {c for t, c in columns if t == name}
        parts += [part for part in (_typed_counts(name, df, wanted), _text_counts(name, df, wanted)) if part]
    return union_all(parts)


def type_counts(bundle: Bundle) -> DataFrame:
    """Rows, nulls and value classes per column."""
    found = _class_counts(bundle, [(t, c) for t, _, c, _, _ in bundle.schema_rows()])
    filled = [F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "non_null", *[f"n_{c}" for c in CLASS_ORDER])]
    return bundle.catalog().join(F.broadcast(found), ["table", "position"], "left").select(
        "table", "table_order", "column", "position", "dtype", *filled,
        F.coalesce(F.col("rows") - F.col("non_null"), F.lit(0)).alias("nulls"))


def _sizes(bundle: Bundle) -> list[Row]:
    """``table``, ``column``, ``cells`` (non-null ones) and ``estimate`` (different values, roughly) of every column."""
    parts = []
    for name, df in bundle.tables.items():
        columns = [(f.name, _hashed(col_of(f.name), f.dataType, 0)) for f in df.schema.fields]
        found = df.agg(F.array(*[F.struct(F.lit(c).alias("column"), F.count(one).alias("cells"), F.hll_sketch_estimate(
            F.hll_sketch_agg(one)).alias("estimate")) for c, one in columns]).alias("sizes"))
        parts.append(found.select(F.lit(name).alias("table"), F.inline("sizes")))
    return union_all(parts).collect()


def column_stats(bundle: Bundle) -> DataFrame:
    """Per catalog column: rows, non_null, nulls, distinct_values and the
    counts of boolean / numeric / datetime / text values."""
    cat = bundle.catalog()
    sizes = _sizes(bundle)
    typed = value_frequencies(bundle, {(r["table"], r["column"]) for r in sizes if r["estimate"] <= FEW_VALUES}) \
        .withColumn("__t", F.when(F.col("dtype") == "string", utrim(F.col("value"))))
    classed = typed.withColumn("cls", _class_by_type(F.col("value"), F.col("dtype")))
    agg = classed.groupBy("table", "position").agg(
        F.sum("cnt").alias("rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("cnt")).otherwise(F.lit(0))).alias("non_null"),
        F.count("value").alias("distinct_values"),
        *[F.sum(F.when(F.col("cls") == c, F.col("cnt")).otherwise(F.lit(0))).alias(f"n_{c}") for c in CLASS_ORDER],
    )
    rows = agg.groupBy("table").agg(F.max("rows").alias("table_rows"))
    many = [(r["table"], r["column"]) for r in sizes if r["estimate"] > FEW_VALUES]
    if many:
        distinct = distinct_counts(bundle, many, sum(r["cells"] for r in sizes if r["estimate"] > FEW_VALUES))
        agg = agg.unionByName(_class_counts(bundle, many).join(
            cat.select("table", "column", "position").join(F.broadcast(distinct), ["table", "column"]).drop("column"), ["table", "position"]))
    out = cat.join(F.broadcast(agg), ["table", "position"], "left").join(F.broadcast(rows), "table", "left")
    zero = F.lit(0).cast("bigint")
    out = out.withColumn("rows", F.coalesce("table_rows", "rows", zero))
    return out.select(
        "table", "table_order", "column", "position", "dtype", "rows",
        F.coalesce("non_null", zero).cast("bigint").alias("non_null"),
        (F.col("rows") - F.coalesce("non_null", zero)).cast("bigint").alias("nulls"),
        F.coalesce("distinct_values", zero).alias("distinct_values"),
        *[F.coalesce(f"n_{c}", zero).cast("bigint").alias(f"n_{c}") for c in CLASS_ORDER],
    )


#: Relative error of distinct estimates, and the share of distinct values from which a column is counted exactly.
ESTIMATE_ERROR, NEARLY_UNIQUE = 0.02, 0.9
#: Different values of a column that every task may hold while it reads, and cells that a task counts otherwise.
FEW_VALUES, TASK_CELLS = 50_000, 1_000_000


def _hashed(c: F.Column, dtype: T.DataType, salt: int) -> F.Column:
    """A 64-bit hash of a value, null for null. Nested values are hashed as text, as hashes pass over nulls in them."""
    value = string_form(c, dtype) if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)) else c
    return F.when(c.isNotNull(), F.xxhash64(F.lit(salt), value))


def _cells(bundle: Bundle, columns: list[tuple[str, str]]) -> DataFrame:
    """Two 64-bit hashes of every cell in ``columns``, null for null: ``id`` (place in ``columns``), ``one``, ``two``."""
    parts = []
    for table in dict.fromkeys(t for t, _ in columns):
        schema = bundle[table].schema
        cells = [F.struct(F.lit(i).alias("id"), *[_hashed(col_of(c), schema[c].dataType, salt).alias(name)
                                                  for salt, name in enumerate(("one", "two"))])
                 for i, (t, c) in enumerate(columns) if t == table]
        parts.append(bundle[table].select(F.inline(F.array(*cells))))
    return union_all(parts) if parts else bundle.spark.createDataFrame([], "id int, one long, two long")


def _named(found: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """``found`` with the ``table`` and ``column`` of each ``id``."""
    names = found.sparkSession.createDataFrame([(i, *c) for i, c in enumerate(columns)], "id int, table string, column string")
    return names.join(F.broadcast(found), "id").drop("id")


def distinct_counts(bundle: Bundle, columns: list[tuple[str, str]], cells: int = 0) -> DataFrame:
    """Exact number of different non-null values of ``columns``; hashes are shuffled instead of the values.

    Few different values collapse in the tasks that read them. Of many, these tasks would have to hold almost every
    cell: given the number of ``cells``, they are first dealt over so many tasks that each has about TASK_CELLS.
    """
    known = _cells(bundle, columns).where("one is not null")
    if cells:
        known = known.repartition(cells // TASK_CELLS + 1, "one")
    different = known.groupBy("id", "one", "two").agg(F.lit(1))
    return _named(different.groupBy("id").agg(F.count(F.lit(1)).alias("distinct_values")), columns)


def column_counts(bundle: Bundle) -> DataFrame:
    """Rows, non-null, null and distinct counts per column, for the search for keys.

    A sketch of each column estimates its distinct values without a shuffle of values. Only columns that may be
    unique are counted exactly. For the others ``distinct_values`` is the estimate, always below ``non_null``.
    """
    catalog = bundle.catalog()
    columns = [(t, c) for t, _, c, _, _ in bundle.schema_rows()]
    counted = _cells(bundle, columns).groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("one").alias("non_null"),
        F.approx_count_distinct("one", ESTIMATE_ERROR).alias("estimate"))
    rough = catalog.join(F.broadcast(_named(counted, columns)), ["table", "column"], "left").fillna(0)
    rough = bundle.spark.createDataFrame(rough.collect(), rough.schema)  # one row per column
    nearly_unique = rough.where(F.col("estimate") >= NEARLY_UNIQUE * F.col("non_null")).select("table", "column", "non_null").collect()
    exact = distinct_counts(bundle, [(r["table"], r["column"]) for r in nearly_unique], sum(r["non_null"] for r in nearly_unique))
    estimate = F.least("estimate", F.greatest(F.col("non_null") - 1, F.lit(0)))
    return rough.join(F.broadcast(exact), ["table", "column"], "left").select(
        "table", "table_order", "column", "position", "dtype", "rows", "non_null", (F.col("rows") - F.col("non_null")).alias("nulls"),
        F.coalesce("distinct_values", estimate).alias("distinct_values"))


def column_unique_profile(stats: DataFrame) -> DataFrame:
    return stats.select(
        "table", "column", "non_null", "distinct_values",
        F.when(F.col("non_null") == 0, F.lit(0.0))
        .otherwise(F.round(F.col("distinct_values") / F.col("non_null") * 100, 2)).alias("unique_percent"),
    )


def approx_unique_profile(bundle: Bundle, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct values per column.

    Cells are unpivoted and grouped by column, so each column gets its own
    fixed-size sketch; map-side partial aggregation means only one sketch
    per column and task crosses the shuffle, never the values themselves.
    """
    agg = long_values(bundle).groupBy("table", "position").agg(
        F.count("value").alias("non_null"), F.approx_count_distinct("value", rsd).cast("double").alias("distinct_estimate"))
    out = bundle.catalog().join(F.broadcast(agg), ["table", "position"], "left")
    nn = F.coalesce("non_null", F.lit(0)).cast("bigint")
    est = F.coalesce("distinct_estimate", F.lit(0.0))
    return out.select(
        "table", "column", nn.alias("non_null"), est.alias("distinct_estimate"),
        F.when(nn == 0, F.lit(0.0)).otherwise(F.round(est / nn * 100, 2)).alias("unique_percent_estimate"),
    )


def value_type_mix(stats: DataFrame) -> DataFrame:
    nn = F.col("non_null")
    shares = [
        F.when(nn > 0, F.round(F.col(f"n_{c}") / nn, 4)).alias(f"{c}_share")
        for c in ("boolean", "numeric", "datetime", "text")
    ]
    return stats.select("table", "column", *shares, (nn == 0).alias("all_null"))


def type_consistency(stats: DataFrame) -> DataFrame:
    mix = value_type_mix(stats)
    best = F.greatest(*[F.col(f"{c}_share") for c in CLASS_ORDER])
    dominant = F.lit(None).cast("string")
    for c in reversed(CLASS_ORDER):
        dominant = F.when(F.col(f"{c}_share") == best, F.lit(c)).otherwise(dominant)
    out = mix.select(
        "table", "column",
        F.when(F.col("all_null"), F.lit("unknown")).otherwise(dominant).alias("dominant_type"),
        F.when(F.col("all_null"), F.lit(1.0)).otherwise(best).alias("consistency"),
    )
    return out.withColumn("consistency_3dp", F.round("consistency", 3))


def sample_values(bundle: Bundle, k: int = 3) -> DataFrame:
    """First k distinct string forms per column in UTF-8 byte order, joined by ', '.

    Each of k passes finds the least value above the one before, so nothing is sorted or kept
    but a single value per task and column.
    """
    found: dict[tuple[str, str], list[str]] = {(t, c): [] for t, _, c, _, _ in bundle.schema_rows()}
    for done in range(k):
        parts = []
        for name, df in bundle.tables.items():
            least = []
            for f in df.schema.fields:
                known, timed = found[name, f.name], isinstance(f.dataType, T.TimestampNTZType)
                if len(known) == done:  # times stand in the order of their texts, which are slow to write
                    value = col_of(f.name) if timed else string_form(col_of(f.name), f.dataType)
                    value = F.min(F.when(value > F.lit(known[-1]).cast(f.dataType if timed else "string"), value) if known else value)
                    least.append(F.struct(F.lit(f.name).alias("column"), (string_form(value, f.dataType) if timed else value).alias("value")))
            if least:
                parts.append(df.agg(F.array(*least).alias("least")).select(F.lit(name).alias("table"), F.inline("least")))
        for table, column, value in union_all(parts).where("value is not null").collect() if parts else []:
            found[table, column].append(value)
    return bundle.spark.createDataFrame([(*key, ", ".join(values)) for key, values in found.items()],
                                        "table string, column string, sample_values string")


HISTOGRAM_SCHEMA = "table string, column string, bin int, lower double, upper double, count bigint"


def numeric_histogram(bundle: Bundle, bins: int = 12) -> DataFrame:
    """Equal-width histogram of numeric columns, empty bins included; last bin closed.

    Least and greatest values come first, from one aggregate per table. With these known every
    task counts its own bins, so only ``bins`` rows per task and column are shuffled.
    """
    grid, parts = [], []
    for table, df in bundle.tables.items():
        values = {f.name: F.nanvl(col_of(f.name).cast("double"), F.lit(None).cast("double"))
                  for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
        if not values:
            continue
        ends = df.agg(*[end(x) for x in values.values() for end in (F.min, F.max)]).first()
        binned = []
        for (column, x), low, high in zip(values.items(), ends[::2], ends[1::2]):
            if low is None or math.isinf(low) or math.isinf(high):
                continue
            low, high = (low - 0.5, high + 0.5) if low == high else (low, high)
            width = (high - low) / bins
            grid += [(table, column, k, low + k * width, high if k == bins - 1 else low + (k + 1) * width) for k in range(bins)]
            binned.append(F.struct(F.lit(column).alias("column"),
                                   F.when(x.isNotNull(), F.least(F.floor((x - low) / width), F.lit(bins - 1))).cast("int").alias("bin")))
        if binned:
            parts.append(df.select(F.lit(table).alias("table"), F.inline(F.array(*binned))))
    if not parts:
        return bundle.spark.createDataFrame([], HISTOGRAM_SCHEMA)
    counted = union_all(parts).where("bin is not null").groupBy("table", "column", "bin").agg(F.count(F.lit(1)).alias("count"))
    edges = bundle.spark.createDataFrame(grid, "table string, column string, bin int, lower double, upper double")
    return edges.join(counted, ["table", "column", "bin"], "left").fillna(0, "count")


def duplicate_rows(bundle: Bundle) -> DataFrame:
    """Exact repeated rows per table (NULL equals NULL, NaN equals NaN).

    Rows are told apart by two 64-bit hashes of all their cells, so only these are shuffled.
    """
    parts = []
    for name, df in bundle.tables.items():
        cells = [col_of(c) for c in df.columns]
        empty = F.array(*[c.isNull() for c in cells])
        hashes = [F.xxhash64(F.lit(salt), empty, *cells) for salt in (1, 2)]
        g = df.groupBy(*hashes).agg(F.count(F.lit(1)).alias("n"))
        parts.append(g.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("n") > 1).alias("groups"),
        ).select(F.lit(name).alias("table"), "rows", "distinct_rows",
                 (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "groups"))
    return union_all(parts)


# Reference SQL (DuckDB): exact row and column counts of the retail bundle.
TABLE_ROW_COUNTS_SQL = """
SELECT 'stores' AS "table", COUNT(*) AS rows, 8 AS columns FROM stores UNION ALL
SELECT 'staffs', COUNT(*), 8 FROM staffs UNION ALL
SELECT 'brands', COUNT(*), 2 FROM brands UNION ALL
SELECT 'categories', COUNT(*), 2 FROM categories UNION ALL
SELECT 'products', COUNT(*), 7 FROM products UNION ALL
SELECT 'stocks', COUNT(*), 3 FROM stocks UNION ALL
SELECT 'customers', COUNT(*), 6 FROM customers UNION ALL
SELECT 'purchases', COUNT(*), 9 FROM purchases UNION ALL
SELECT 'purchase_lines', COUNT(*), 6 FROM purchase_lines UNION ALL
SELECT 'payments', COUNT(*), 6 FROM payments UNION ALL
SELECT 'inbox_messages', COUNT(*), 5 FROM inbox_messages UNION ALL
SELECT 'run_log', COUNT(*), 2 FROM run_log
"""
