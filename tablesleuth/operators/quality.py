"""Table quality scores, the issues that lowered them, and the data dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import fmt_fixed, union_all


def table_quality(stats: DataFrame, consistency: DataFrame, temporal: DataFrame, tables: DataFrame) -> DataFrame:
    """Score per table = 50 % completeness + 50 % type consistency (x100),
    plus the mean cadence points of its time columns, clamped to 0..100."""
    per_col = stats.select("table", "column", "rows", "nulls").join(
        consistency.select("table", "column", "consistency"), ["table", "column"])
    per_col = per_col.withColumn("compl", 1 - F.col("nulls") / F.greatest(F.col("rows"), F.lit(1)))
    base = per_col.groupBy("table").agg(
        F.avg("compl").alias("completeness"), F.avg("consistency").alias("consistency"),
        F.max("rows").alias("rows"))
    tp = temporal.where(F.col("signal")).groupBy("table").agg(
        F.avg("adjustment_points").alias("pts"), F.count(F.lit(1)).alias("temporal_columns"))
    j = tables.join(base, "table", "left").join(tp, "table", "left")
    bq = F.round((0.5 * F.col("completeness") + 0.5 * F.col("consistency")) * 100, 2)
    bonus = F.round(F.coalesce("pts", F.lit(0.0)), 2)
    return j.select(
        "table", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), F.col("columns").cast("int").alias("columns"),
        F.round(F.col("completeness") * 100, 2).alias("completeness_score"),
        F.round(F.col("consistency") * 100, 2).alias("consistency_score"),
        bq.alias("base_quality_score"), bonus.alias("temporal_bonus_points"),
        F.coalesce("temporal_columns", F.lit(0)).cast("int").alias("temporal_columns"),
        F.round(F.least(F.lit(100.0), F.greatest(F.lit(0.0), bq + bonus)), 2).alias("quality_score"),
    )


def quality_issues(stats: DataFrame, roles: DataFrame, temporal: DataFrame, pk: DataFrame) -> DataFrame:
    """Every rule a column or key breaks, ordered per table by column position,
    rule order, then duplicate keys in key order."""
    s = stats.select("table", "column", "position", "rows", "nulls", "non_null", "distinct_values")
    s = s.withColumn("null_pct", F.col("nulls") / F.greatest(F.col("rows"), F.lit(1)) * 100) \
        .withColumn("uniq_pct", F.when(F.col("non_null") == 0, F.lit(0.0))
                    .otherwise(F.col("distinct_values") / F.col("non_null") * 100))
    s = s.join(roles.select("table", "column", "role"), ["table", "column"], "left") \
        .join(temporal.where(F.col("signal")).select("table", "column", "lag_ratio", "regularity"), ["table", "column"], "left")
    name = F.concat(F.col("table"), F.lit("."), F.col("column"))
    miss = s.where(F.col("null_pct") > 35).select(
        "table", "column", "position", F.lit("missingness").alias("rule"), F.lit(1).alias("r"),
        F.col("null_pct").alias("value"),
        F.concat(name, F.lit(" has high missingness ("), fmt_fixed(F.col("null_pct"), 1), F.lit("%).")).alias("message"))
    low = s.where(F.col("role").isin("business_key", "foreign_key") & (F.col("uniq_pct") < 70)).select(
        "table", "column", "position", F.lit("low_uniqueness").alias("rule"), F.lit(2).alias("r"),
        F.col("uniq_pct").alias("value"),
        F.concat(name, F.lit(" appears identifier-like but has low uniqueness ("), fmt_fixed(F.col("uniq_pct"), 1),
                 F.lit("%).")).alias("message"))
    stop = s.where(F.col("lag_ratio") >= 4).select(
        "table", "column", "position", F.lit("stoppage").alias("rule"), F.lit(3).alias("r"),
        F.col("lag_ratio").alias("value"),
        F.concat(name, F.lit(" appears to have a possible data stoppage (latest observed interval is "),
                 fmt_fixed(F.col("lag_ratio"), 1), F.lit("x longer than expected cadence).")).alias("message"))
    irr = s.where(F.col("regularity") < 0.35).select(
        "table", "column", "position", F.lit("irregular").alias("rule"), F.lit(4).alias("r"),
        F.col("regularity").alias("value"),
        F.concat(name, F.lit(" has irregular update timing (regularity score "), fmt_fixed(F.col("regularity"), 2),
                 F.lit(").")).alias("message"))
    dup_n = F.col("rows") - F.col("distinct_values") - F.when(F.col("nulls") > 0, 1).otherwise(0)
    dups = pk.select("table", "column", F.col("position").alias("kpos")).join(s, ["table", "column"]) \
        .withColumn("d", dup_n).where(F.col("d") > 0).select(
            "table", "column", (F.lit(100000) + F.col("kpos")).alias("position"), F.lit("duplicates").alias("rule"),
            F.lit(5).alias("r"), F.col("d").cast("double").alias("value"),
            F.concat(name, F.lit(" has "), F.col("d").cast("string"), F.lit(" duplicate values in analyzed sample.")).alias("message"))
    u = union_all([miss, low, stop, irr, dups])
    w = Window.partitionBy("table").orderBy("position", "r")
    return u.withColumn("ordinal", F.row_number().over(w)).select("table", "column", "rule", "value", "ordinal", "message")


def data_dictionary(stats: DataFrame, roles: DataFrame, pk: DataFrame, consistency: DataFrame,
                    samples: DataFrame) -> DataFrame:
    s = stats.select("table", "column", "position", "table_order", "dtype", "rows", "nulls", "non_null", "distinct_values")
    r = roles.select("table", "column", "role", F.col("confidence").alias("role_confidence"), "canonical_name",
                     "business_term", F.col("entity").alias("semantic_entity"), F.col("source").alias("semantic_source"))
    k = pk.select("table", "column", F.lit(True).alias("is_pk"))
    j = s.join(r, ["table", "column"], "left").join(k, ["table", "column"], "left") \
        .join(consistency.select("table", "column", "consistency"), ["table", "column"], "left") \
        .join(samples, ["table", "column"], "left")
    null_pct = F.round(F.col("nulls") / F.greatest(F.col("rows"), F.lit(1)) * 100, 2)
    uniq = F.when(F.col("non_null") == 0, F.lit(0.0)).otherwise(F.round(F.col("distinct_values") / F.col("non_null") * 100, 2))
    return j.select(
        "table", "column", F.col("dtype").alias("data_type"), "role", "role_confidence", "canonical_name", "business_term",
        "semantic_entity", "semantic_source", F.coalesce("is_pk", F.lit(False)).alias("is_primary_candidate"),
        null_pct.alias("null_percent"), uniq.alias("unique_percent"),
        F.when((null_pct < 10) & (F.col("consistency") > 0.9), F.lit("High quality"))
        .otherwise(F.lit("Review recommended")).alias("quality_note"),
        F.coalesce("sample_values", F.lit("")).alias("example_values"),
        F.concat(F.col("column"), F.lit(" is a "), F.col("role"), F.lit(" field in "), F.col("table"), F.lit(".")).alias("description"),
        "table_order", "position",
    )


def quality_report(quality: DataFrame, stats: DataFrame, pk: DataFrame, issues: DataFrame) -> DataFrame:
    """Per-table rows of the exported quality report."""
    s = stats.select("table", "column", "rows", "nulls", "distinct_values")
    d = pk.join(s, ["table", "column"]).groupBy("table").agg(
        F.sum(F.col("rows") - F.col("distinct_values") - F.when(F.col("nulls") > 0, 1).otherwise(0)).alias("dup"))
    msgs = issues.groupBy("table").agg(F.sort_array(F.collect_list(F.struct("ordinal", "message"))).alias("m"))
    j = quality.join(d, "table", "left").join(msgs, "table", "left")
    return j.select(
        "table", "quality_score", "completeness_score", "consistency_score",
        F.coalesce("dup", F.lit(0)).cast("bigint").alias("duplicate_pk_records"),
        F.coalesce(F.array_join(F.transform("m", lambda x: x["message"]), "; "), F.lit("")).alias("issues"),
    )


def confidence_bands(edges: DataFrame) -> DataFrame:
    c = F.col("confidence")
    return edges.agg(
        F.count_if(c >= 0.85).alias("high"), F.count_if((c >= 0.70) & (c < 0.85)).alias("medium"),
        F.count_if(c < 0.70).alias("low"), F.count(F.lit(1)).alias("total"))


def top_risk_tables(quality: DataFrame, issues: DataFrame, k: int = 5, per_table: int = 5, total: int = 20) -> DataFrame:
    w = Window.orderBy("quality_score", "table")
    q = quality.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    iw = Window.partitionBy("table").orderBy("ordinal")
    i = issues.withColumn("rn", F.row_number().over(iw)).where(F.col("rn") <= per_table) \
        .join(q.select("table", "rank"), "table")
    gw = Window.orderBy("rank", "ordinal")
    i = i.withColumn("g", F.row_number().over(gw)).where(F.col("g") <= total)
    m = i.groupBy("table").agg(F.sort_array(F.collect_list(F.struct("ordinal", "message"))).alias("m"))
    j = q.join(m, "table", "left")
    return j.select("rank", "table", "quality_score", "rows",
                    F.coalesce(F.transform("m", lambda x: x["message"]), F.array().cast("array<string>")).alias("top_issues"))


def bundle_summary(row_counts: DataFrame, edges: DataFrame, issues: DataFrame, quality: DataFrame) -> DataFrame:
    rc = row_counts.agg(F.count(F.lit(1)).cast("int").alias("tables"), F.sum("rows").cast("bigint").alias("total_rows"),
                        F.sum("columns").cast("bigint").alias("total_columns"))
    e = edges.agg(F.count(F.lit(1)).alias("relationships"))
    i = issues.agg(F.count(F.lit(1)).alias("issues"))
    q = quality.agg(F.round(F.avg("quality_score"), 2).alias("average_quality"))
    return rc.crossJoin(e).crossJoin(i).crossJoin(q)


def overview_kpis(row_counts: DataFrame, edges: DataFrame, issues: DataFrame, quality: DataFrame) -> DataFrame:
    rc = row_counts.agg(
        F.count(F.lit(1)).cast("int").alias("tables"), F.sum("rows").cast("bigint").alias("total_rows"),
        F.sum("columns").cast("bigint").alias("total_columns"),
        F.min_by("table", F.struct(-F.col("rows"), F.col("table"))).alias("largest_table"),
        F.max("rows").cast("bigint").alias("largest_rows"))
    e = edges.agg(F.count(F.lit(1)).alias("relationships"), F.count_if(F.col("confidence") >= 0.8).alias("strong_links"))
    i = issues.agg(F.count(F.lit(1)).alias("issues"))
    q = quality.agg(
        F.count_if(F.col("quality_score") < 85).cast("int").alias("tables_below_85"),
        F.min_by("table", F.struct("quality_score", "table")).alias("worst_table"),
        F.min("quality_score").alias("worst_score"))
    j = rc.crossJoin(e).crossJoin(i).crossJoin(q)
    return j.select("tables", "relationships", "issues", "total_rows", "total_columns", "strong_links", "tables_below_85",
                    "worst_table", "worst_score", "largest_table", "largest_rows")


def missing_audit_columns(catalog: DataFrame) -> DataFrame:
    low = F.lower(F.col("column"))
    g = catalog.groupBy("table").agg(F.bool_or(low.contains("created")).alias("has_created"),
                                     F.bool_or(low.contains("updated")).alias("has_updated"))
    return g.withColumn("missing", ~F.col("has_created") & ~F.col("has_updated"))


def orphan_tables(row_counts: DataFrame, edges: DataFrame) -> DataFrame:
    used = edges.select(F.col("child_table").alias("table")).unionByName(edges.select(F.col("parent_table").alias("table")))
    return row_counts.join(used, "table", "left_anti").select("table", "rows")


def dictionary_search(dictionary: DataFrame, table: str | None = None, q: str | None = "id") -> DataFrame:
    d = dictionary
    if table:
        d = d.where(F.col("table") == table)
    needle = (q or "").strip().lower()
    if needle:
        d = d.where(F.lower("table").contains(needle) | F.lower("column").contains(needle))
    return d.select("table", "column", "role", "null_percent", "quality_note")


TRACKED_FIELDS = ("data_type", "role", "is_primary_candidate", "quality_note", "description")


def dictionary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Field-level differences for columns present in both dictionaries."""
    def texts(d, side):
        return d.select("table", "column", F.array(*[
            F.struct(F.lit(i).alias("i"), F.lit(f).alias("field"),
                     F.coalesce(F.col(f).cast("string"), F.lit("")).alias("v")) for i, f in enumerate(TRACKED_FIELDS)
        ]).alias(side))
    j = texts(before, "b").join(texts(after, "a"), ["table", "column"])
    z = j.select("table", "column", F.explode(F.arrays_zip("b", "a")).alias("z"))
    return z.select("table", "column", F.col("z.b.field").alias("field"), F.col("z.b.v").alias("before"),
                    F.col("z.a.v").alias("after")).where(F.col("before") != F.col("after"))
