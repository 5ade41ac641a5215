"""Key discovery: normalized key texts, single and composite keys, duplicates."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..bundle import Bundle
from ..functions.names import is_id_like
from ..functions.text import is_integral_type, key_text
from .frames import col_of, union_all
from .profile import TASK_CELLS, distinct_counts


def _id_like(name: str) -> bool:
    low = name.lower()
    return low == "id" or low.endswith("_id")


def _link_like(name: str) -> bool:
    low = name.lower()
    return any(low.endswith(s) for s in ("_id", "_code", "_key", "_prefix"))


def key_text_long(bundle: Bundle, columns: list[tuple[str, str]]) -> DataFrame:
    """``(table, column, key_text)`` for every row of the chosen columns whose
    value carries a key text."""
    wanted: dict[str, list[str]] = {}
    for t, c in columns:
        wanted.setdefault(t, []).append(c)
    parts = []
    for name, cols in wanted.items():
        df = bundle[name]
        types = {f.name: f.dataType for f in df.schema.fields}
        arr = F.array(*[F.struct(F.lit(c).alias("column"), key_text(col_of(c), types[c]).alias("key_text")) for c in cols])
        parts.append(df.select(F.lit(name).alias("table"), F.inline(arr)).where(F.col("key_text").isNotNull()))
    if not parts:
        return bundle.spark.createDataFrame([], "table string, column string, key_text string")
    return union_all(parts)


def key_like_columns(bundle: Bundle) -> list[tuple[str, str]]:
    return [(t, c) for (t, _, c, _, _) in bundle.schema_rows() if _id_like(c) or _link_like(c)]


def normalized_keys(bundle: Bundle, columns: list[tuple[str, str]] | None = None) -> DataFrame:
    """Distinct key texts per id-like or link-like column with their row counts."""
    cols = columns if columns is not None else key_like_columns(bundle)
    return key_text_long(bundle, cols).groupBy("table", "column", "key_text").agg(F.count(F.lit(1)).alias("rows"))


def composite_keys(bundle: Bundle, stats: DataFrame) -> DataFrame:
    """First null-free pair of id-like columns whose key-text pairs are unique, per table.

    The per-column profile (catalog-sized) prunes the work before any data is
    touched: pairs with a NULL-holding column cannot qualify, and a pair whose
    integer column is already unique qualifies without counting. Only the
    remaining pairs are counted, all in one aggregation.
    """
    facts = {(r["table"], r["column"]): r for r in
             stats.select("table", "column", "rows", "nulls", "distinct_values").collect()}
    pair_rows = []
    parts = []
    known = []
    open_pairs = []
    for name, df in bundle.tables.items():
        fields = df.schema.fields
        ids = [(i + 1, f) for i, f in enumerate(fields) if _id_like(f.name)]
        pairs = list(combinations(ids, 2))
        arr = []
        for k, ((pa, fa), (pb, fb)) in enumerate(pairs):
            fa_s, fb_s = facts.get((name, fa.name)), facts.get((name, fb.name))
            if fa_s is None or fb_s is None or fa_s["nulls"] or fb_s["nulls"] or not fa_s["rows"]:
                continue
            pair_rows.append((name, k, fa.name, fb.name))
            unique_int = any(is_integral_type(f.dataType) and s["distinct_values"] == s["rows"]
                             for f, s in ((fa, fa_s), (fb, fb_s)))
            if unique_int:
                known.append((name, k, int(fa_s["rows"]), int(fa_s["rows"])))
                continue
            texts = [x for f in (fa, fb) for c in [key_text(col_of(f.name), f.dataType)] for x in (c.isNull(), c)]
            arr.append(F.struct(F.lit(len(open_pairs)).alias("id"), *[
                F.xxhash64(F.lit(salt), *texts).alias(h) for salt, h in enumerate(("one", "two"))]))
            open_pairs.append((len(open_pairs), name, k, int(fa_s["rows"])))
        if arr:
            parts.append(df.select(F.inline(F.array(*arr))))
    spark = bundle.spark
    schema = "table string, first_column string, second_column string, pair_rows bigint, distinct_pairs bigint"
    if not pair_rows:
        return spark.createDataFrame([], schema)
    counted = spark.createDataFrame(known, "table string, pair int, pair_rows bigint, distinct_pairs bigint")
    if parts:
        # most pairs differ, so they are dealt over as many tasks as they need before repeats are dropped
        distinct = union_all(parts).repartition(sum(rows for *_, rows in open_pairs) // TASK_CELLS + 1, "one").distinct() \
            .groupBy("id").agg(F.count(F.lit(1)).alias("distinct_pairs"))
        named = spark.createDataFrame(open_pairs, "id int, table string, pair int, pair_rows bigint")
        counted = counted.unionByName(named.join(F.broadcast(distinct), "id").drop("id"))
    counts = counted
    meta = spark.createDataFrame(pair_rows, "table string, pair int, first_column string, second_column string")
    nulls = stats.select("table", "column", "nulls", "rows")
    a = nulls.select("table", F.col("column").alias("first_column"), F.col("nulls").alias("na"), "rows")
    b = nulls.select("table", F.col("column").alias("second_column"), F.col("nulls").alias("nb"))
    j = (
        meta.join(counts, ["table", "pair"]).join(a, ["table", "first_column"]).join(b, ["table", "second_column"])
        .where((F.col("na") == 0) & (F.col("nb") == 0) & (F.col("distinct_pairs") == F.col("pair_rows")) & (F.col("rows") > 0))
    )
    w = Window.partitionBy("table").orderBy("pair")
    return j.withColumn("rn", F.row_number().over(w)).where("rn = 1").select(
        "table", "first_column", "second_column", F.col("pair_rows").cast("bigint"), "distinct_pairs")


def primary_keys(stats: DataFrame, composite: DataFrame) -> DataFrame:
    """Key columns per table: unique null-free id-like columns (up to 3), else the
    first unique id-like pair, else any unique null-free columns (up to 3), else
    a column named ``id``. Empty tables get no key."""
    q = stats.withColumn("idlike", is_id_like(F.col("column"))).withColumn(
        "qual", (F.col("nulls") == 0) & (F.col("distinct_values") == F.col("rows")) & (F.col("rows") > 0)
    )
    w = Window.partitionBy("table").orderBy("position")
    single = q.where(F.col("idlike") & F.col("qual")).withColumn("pos", F.row_number().over(w)).where("pos <= 3") \
        .select("table", "column", "pos", F.lit("single").alias("kind"), F.lit(1).alias("prio"))
    comp = composite.select("table", F.posexplode(F.array("first_column", "second_column")).alias("p", "column")) \
        .select("table", "column", (F.col("p") + 1).alias("pos"), F.lit("composite").alias("kind"), F.lit(2).alias("prio"))
    anyq = q.where(F.col("qual")).withColumn("pos", F.row_number().over(w)).where("pos <= 3") \
        .select("table", "column", "pos", F.lit("any").alias("kind"), F.lit(3).alias("prio"))
    fb = q.where((F.lower("column") == "id") & (F.col("rows") > 0)).withColumn("pos", F.row_number().over(w)) \
        .where("pos = 1").select("table", "column", "pos", F.lit("fallback").alias("kind"), F.lit(4).alias("prio"))
    allk = union_all([single, comp, anyq, fb])
    best = Window.partitionBy("table")
    return allk.withColumn("best", F.min("prio").over(best)).where(F.col("prio") == F.col("best")).select(
        "table", "column", F.col("pos").cast("int").alias("position"), "kind")


def duplicate_keys(bundle: Bundle, stats: DataFrame, pk: DataFrame) -> DataFrame:
    """Repeated values per key column (NULL counts as one value), plus the
    repeated combinations of a composite key."""
    exact = distinct_counts(bundle, [(r["table"], r["column"]) for r in pk.select("table", "column").collect()])
    s = stats.select("table", "column", "rows", "nulls").join(exact, ["table", "column"], "left").fillna(0, "distinct_values")
    single = pk.join(s, ["table", "column"]).select(
        "table", F.array("column").alias("key_columns"), F.lit("column").alias("kind"), "rows",
        (F.col("rows") - F.col("distinct_values") - F.when(F.col("nulls") > 0, 1).otherwise(0)).alias("duplicates"),
        "position",
    )
    comp_rows = [r for r in pk.where(F.col("kind") == "composite").orderBy("table", "position").collect()]
    pairs: dict[str, list[str]] = {}
    for r in comp_rows:
        pairs.setdefault(r["table"], []).append(r["column"])
    parts = [single.drop("position")]
    for t, cols in pairs.items():
        df = bundle[t]
        g = df.groupBy(*[col_of(c) for c in cols]).agg(F.count(F.lit(1)).alias("n"))
        parts.append(g.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("d")).select(
            F.lit(t).alias("table"), F.array(*[F.lit(c) for c in cols]).alias("key_columns"),
            F.lit("combination").alias("kind"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            (F.coalesce("rows", F.lit(0)) - F.col("d")).cast("bigint").alias("duplicates")))
    return union_all(parts)
