"""Semantic layer over the column catalog: entities, roles, labels, domains,
suggestions, ambiguities and override patches.

All rules come from a small configuration; they are turned into rule
DataFrames and broadcast against the catalog, so the same code serves a
twelve-table bundle or a lakehouse-wide catalog.
"""

from __future__ import annotations

import re
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import FALLBACK_TOKENS, default_config
from ..functions.names import norm

ATTRIBUTE_SCORE = 0.25


def glob_regex(pattern: str) -> str:
    """Whole-name glob ('*' = any run of characters) as an anchored regex."""
    return "^" + ".*".join(re.escape(p) for p in pattern.strip().lower().split("*")) + "$"


def _norm_text(value: str) -> str:
    s = re.sub(r"[^a-z0-9]+", "_", str(value).strip().lower())
    return s.strip("_")


def _entity_rules(spark, config) -> DataFrame:
    rows = []
    for ei, ent in enumerate(config.get("entities", [])):
        name = str(ent.get("name", "")).strip().lower()
        for ai, alias in enumerate([name] + [str(a).lower() for a in ent.get("aliases", [])]):
            a = _norm_text(alias)
            if a:
                rows.append((name or "unknown", ei, ai, a))
    return spark.createDataFrame(rows, "entity string, entity_order int, alias_order int, alias string")


def table_entities(catalog: DataFrame, config: dict[str, Any] | None = None) -> DataFrame:
    """Entity per table: 1.0 on an exact alias, 0.82 when an alias is a substring."""
    config = config or default_config()
    spark = catalog.sparkSession
    tables = catalog.select("table", "table_order").distinct().withColumn("tn", norm(F.col("table")))
    rules = F.broadcast(_entity_rules(spark, config))
    scored = tables.join(rules, how="cross").select(
        "table", "entity", "entity_order", "alias_order",
        F.when(F.col("tn") == F.col("alias"), F.lit(1.0))
        .when(F.expr("instr(tn, alias)") > 0, F.lit(0.82)).otherwise(F.lit(0.0)).alias("score"),
    ).where(F.col("score") > 0)
    w = Window.partitionBy("table").orderBy(F.desc("score"), "entity_order", "alias_order")
    best = scored.withColumn("rn", F.row_number().over(w)).where("rn = 1")
    out = tables.join(best, "table", "left").select(
        "table",
        F.coalesce("entity", F.lit("unknown")).alias("entity"),
        F.coalesce("score", F.lit(0.0)).alias("confidence"),
    )
    return out.withColumn(
        "source", F.when(F.col("confidence") >= 0.82, F.lit("semantic-entity-map")).otherwise(F.lit("heuristic"))
    )


def _pattern_rules(spark, config) -> DataFrame:
    rows = []
    for ri, (role, patterns) in enumerate((config.get("role_synonyms") or {}).items()):
        for pi, pat in enumerate(patterns if isinstance(patterns, list) else []):
            p = str(pat or "").strip().lower()
            if not p:
                continue
            if "*" in p:
                rows.append((role, ri + 1, pi, glob_regex(p), None))
            else:
                pn = _norm_text(p)
                if pn:
                    rows.append((role, ri + 1, pi, None, pn))
    return spark.createDataFrame(rows, "role string, role_order int, pat_order int, rx string, sub string")


def _overrides_frame(spark, config) -> DataFrame:
    rows = []
    for key, ov in (config.get("column_overrides") or {}).items():
        if not isinstance(ov, dict):
            continue
        rows.append((str(key), str(ov.get("role", "attribute")), ov.get("canonical_name"), ov.get("business_term"),
                     ov.get("entity"), float(ov["confidence"]) if ov.get("confidence") is not None else None,
                     ov.get("source")))
    return spark.createDataFrame(
        rows, "target string, ov_role string, ov_canonical string, ov_term string, ov_entity string, "
              "ov_confidence double, ov_source string")


def _fallback_expr(n):
    expr = None
    for role, score, toks in FALLBACK_TOKENS:
        cond = None
        for t in toks:
            c = F.instr(n, F.lit(t)) > 0
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.struct(F.lit(role).alias("role"), F.lit(score).alias("score"))) if expr is None \
            else expr.when(cond, F.struct(F.lit(role).alias("role"), F.lit(score).alias("score")))
    return expr


def role_scores(catalog: DataFrame, config: dict[str, Any] | None = None) -> DataFrame:
    """Per (table, column): pattern scores per role and the chosen role before overrides.

    Returns table, column, dtype, n, pattern_scores (array of role, role_order, score),
    role, confidence, source.
    """
    config = config or default_config()
    spark = catalog.sparkSession
    cols = catalog.select("table", "table_order", "column", "position", "dtype").withColumn("n", norm(F.col("column")))
    rules = F.broadcast(_pattern_rules(spark, config))
    hit = F.when(F.col("rx").isNotNull(), F.expr("n rlike rx")).otherwise(F.expr("instr(n, sub)") > 0)
    matched = cols.select("table", "column", "n").join(rules, how="cross").where(hit).select(
        "table", "column", "role", "role_order",
        F.when(F.col("sub").isNotNull() & (F.col("n") == F.col("sub")), F.lit(0.9)).otherwise(F.lit(0.78)).alias("score"),
    )
    per_role = matched.groupBy("table", "column", "role", "role_order").agg(F.max("score").alias("score"))
    packed = per_role.groupBy("table", "column").agg(
        F.sort_array(F.collect_list(F.struct("role_order", "role", "score"))).alias("pattern_scores")
    )
    base = cols.join(packed, ["table", "column"], "left")
    best = F.aggregate(
        F.coalesce("pattern_scores", F.array().cast("array<struct<role_order:int,role:string,score:double>>")),
        F.struct(F.lit("attribute").alias("role"), F.lit(ATTRIBUTE_SCORE).alias("score")),
        lambda acc, x: F.when(x["score"] > acc["score"], F.struct(x["role"].alias("role"), x["score"].alias("score"))).otherwise(acc),
    )
    base = base.withColumn("best", best)
    fb = _fallback_expr(F.col("n"))
    chosen = F.when(F.col("best.role") != "attribute", F.col("best")).otherwise(
        F.coalesce(fb, F.col("best"))
    )
    base = base.withColumn("chosen", chosen).withColumn(
        "fallback", F.when((F.col("best.role") == "attribute") & fb.isNotNull(), fb)
    )
    dt = F.lower(F.col("dtype"))
    numeric = dt.rlike("int|double|float|decimal")
    temporal = dt.rlike("date|timestamp")
    conf = (
        F.when((F.col("chosen.role") == "measure") & numeric, F.least(F.lit(1.0), F.col("chosen.score") + 0.05))
        .when((F.col("chosen.role") == "event_time") & temporal, F.least(F.lit(1.0), F.col("chosen.score") + 0.06))
        .otherwise(F.col("chosen.score"))
    )
    src = F.when(F.col("best.role") != "attribute", F.lit("semantic-synonym")).otherwise(F.lit("heuristic"))
    return base.select(
        "table", "table_order", "column", "position", "dtype", "n", "pattern_scores", "fallback",
        F.col("chosen.role").alias("role"), conf.alias("confidence"), src.alias("source"),
    )


def column_roles(catalog: DataFrame, config: dict[str, Any] | None = None, with_candidates: bool = False) -> DataFrame:
    """Semantic role of every column with confidence, source and business names."""
    config = config or default_config()
    spark = catalog.sparkSession
    scores = role_scores(catalog, config)
    ents = table_entities(catalog, config).select("table", F.col("entity").alias("table_entity"))
    ov = F.broadcast(_overrides_frame(spark, config))
    j = (
        scores.withColumn("target", F.concat(norm(F.col("table")), F.lit("."), F.col("n")))
        .join(F.broadcast(ents), "table", "left")
        .join(ov, "target", "left")
    )
    is_ov = F.col("ov_role").isNotNull()
    out = j.select(
        "table", "table_order", "column", "position", "dtype",
        F.when(is_ov, F.col("ov_role")).otherwise(F.col("role")).alias("role"),
        F.when(is_ov, F.lit(1.0)).otherwise(F.round("confidence", 3)).alias("confidence"),
        F.when(is_ov, F.lit("override")).otherwise(F.col("source")).alias("source"),
        F.when(is_ov, F.coalesce("ov_canonical", "n")).otherwise(F.col("n")).alias("canonical_name"),
        F.when(is_ov, F.coalesce("ov_term", "column")).otherwise(
            F.initcap(F.trim(F.regexp_replace("column", "_", " ")))).alias("business_term"),
        F.when(is_ov, F.coalesce("ov_entity", "table_entity")).otherwise(F.col("table_entity")).alias("entity"),
        is_ov.alias("overridden"),
        "pattern_scores", "fallback", F.col("confidence").alias("raw_confidence"), F.col("role").alias("raw_role"),
    )
    if with_candidates:
        return out
    return out.select("table", "column", "role", "confidence", "source", "canonical_name", "business_term", "entity")


def _candidates(roles: DataFrame, config: dict[str, Any]) -> DataFrame:
    """Top three scored roles per column (attribute always scores 0.25); ties
    go to attribute first, then to roles in configuration order."""
    order = {role: i + 1 for i, role in enumerate(config.get("role_synonyms") or {})}
    empty = F.array().cast("array<struct<role_order:int,role:string,score:double>>")
    attr = F.array(F.struct(F.lit(0).alias("role_order"), F.lit("attribute").alias("role"), F.lit(ATTRIBUTE_SCORE).alias("score")))
    fb_order = F.lit(len(order) + 1)
    for role, _score, _tokens in FALLBACK_TOKENS:
        fb_order = F.when(F.col("fallback.role") == role, F.lit(order.get(role, len(order) + 1))).otherwise(fb_order)
    fb = F.when(F.col("fallback").isNotNull(),
                F.array(F.struct(fb_order.alias("role_order"), F.col("fallback.role").alias("role"),
                                 F.col("fallback.score").alias("score")))).otherwise(empty)
    allc = F.concat(attr, F.coalesce("pattern_scores", empty), fb)
    bumped = F.transform(allc, lambda x: F.struct(
        x["role_order"].alias("role_order"), x["role"].alias("role"),
        F.when(x["role"] == F.col("raw_role"), F.greatest(x["score"], F.col("raw_confidence"))).otherwise(x["score"]).alias("score"),
    ))
    ordered = F.sort_array(F.transform(bumped, lambda x: F.struct(
        (-x["score"]).alias("neg"), x["role_order"].alias("o"), x["role"].alias("role"), x["score"].alias("score"))))
    top = F.transform(F.slice(ordered, 1, 3), lambda x: F.struct(x["role"].alias("role"), F.round(x["score"], 3).alias("score")))
    single = F.array(F.struct(F.col("role").alias("role"), F.lit(1.0).alias("score")))
    return roles.withColumn("candidates", F.when(F.col("overridden"), single).otherwise(top))


def role_suggestions(catalog: DataFrame, config: dict[str, Any] | None = None) -> DataFrame:
    config = config or default_config()
    roles = _candidates(column_roles(catalog, config, with_candidates=True), config)
    w = Window.orderBy(F.desc("confidence"), "table", "column")
    tot = Window.partitionBy()
    return roles.select(
        "table", "column", F.col("role").alias("suggested_role"), "confidence", "source", "candidates",
        F.row_number().over(w).alias("rank"),
        F.round(F.avg("confidence").over(tot), 4).alias("average_confidence"),
        F.count(F.lit(1)).over(tot).alias("total_columns"),
    )


def role_ambiguities(suggestions: DataFrame, gap: float = 0.08) -> DataFrame:
    s1 = F.col("candidates")[0]["score"]
    s2 = F.col("candidates")[1]["score"]
    return suggestions.where((F.size("candidates") >= 2) & (F.abs(s1 - s2) <= gap + 1e-12)).select(
        "table", "column",
        F.col("candidates")[0]["role"].alias("primary_role"),
        F.col("candidates")[1]["role"].alias("secondary_role"),
        F.round(s1 - s2, 3).alias("confidence_gap"),
    )


def role_distribution(roles: DataFrame, top: int = 12) -> DataFrame:
    counts = roles.groupBy("role").agg(F.count(F.lit(1)).alias("columns"))
    w = Window.orderBy(F.desc("columns"), "role")
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)


def column_labels(catalog: DataFrame) -> DataFrame:
    """Plain label of a column from its lower-cased name; first rule that fits."""
    n = F.lower(F.col("column"))

    def has(*words):
        out = F.lit(False)
        for w in words:
            out = out | (F.instr(n, F.lit(w)) > 0)
        return out

    label = (
        F.when((n == "id") | n.endswith("_id"), "identifier")
        .when(has("date", "time", "timestamp", "created", "updated"), "time dimension")
        .when(has("name", "title", "desc", "comment", "review", "text"), "descriptive text")
        .when(has("amount", "price", "cost", "revenue", "total", "value"), "financial metric")
        .when(has("status", "state", "type", "category", "segment"), "categorical attribute")
        .when(has("lat", "lng", "longitude", "latitude", "geo"), "geospatial attribute")
        .otherwise("general attribute")
    )
    return catalog.select("table", "column", label.alias("label"))


def table_domains(catalog: DataFrame) -> DataFrame:
    t = F.lower(F.col("table"))

    def has(*words):
        out = F.lit(False)
        for w in words:
            out = out | (F.instr(t, F.lit(w)) > 0)
        return out

    dom = (
        F.when(has("product", "category", "brand", "stock", "inventory", "supplier", "warehouse"), "production")
        .when(has("order", "customer", "store", "staff", "payment", "invoice", "shipment"), "sales")
        .otherwise("core")
    )
    return catalog.select("table").distinct().select("table", dom.alias("domain"))


def override_patch(suggestions: DataFrame, roles: DataFrame, min_confidence: float = 0.9, max_items: int = 200,
                   include_tables: list[str] | None = None, exclude_roles: list[str] | None = None) -> DataFrame:
    """Override proposals from confident suggestions, walked in rank order."""
    s = suggestions.where(F.col("confidence") >= min_confidence)
    inc = [t.strip().lower() for t in (include_tables or []) if t.strip()]
    if inc:
        s = s.where(F.lower(F.trim("table")).isin(*inc))
    if exclude_roles:
        s = s.where(~F.col("suggested_role").isin(*exclude_roles))
    w = Window.orderBy("rank")
    kept = s.withColumn("k", F.row_number().over(w)).where(F.col("k") <= max_items)
    r = roles.select("table", "column", "role", "entity", "canonical_name", "business_term")
    return kept.join(r, ["table", "column"]).select(
        F.concat(norm(F.col("table")), F.lit("."), norm(F.col("column"))).alias("target"),
        "role", "entity", "canonical_name", "business_term",
        F.round("confidence", 3).alias("confidence"), F.lit("auto-suggestion").alias("source"),
    )


def existing_overrides(spark, config: dict[str, Any] | None = None) -> DataFrame:
    config = config or default_config()
    rows = [(k, v.get("role"), float(v.get("confidence", 1.0)), v.get("source"), v.get("entity"),
             v.get("canonical_name"), v.get("business_term"))
            for k, v in (config.get("column_overrides") or {}).items()]
    return spark.createDataFrame(rows, "target string, role string, confidence double, source string, entity string, "
                                       "canonical_name string, business_term string")


def apply_overrides(existing: DataFrame, patch: DataFrame, overwrite_existing: bool = False) -> DataFrame:
    """Merge a patch into existing overrides; outcome per target and run counts."""
    e = existing.select("target", *[F.col(c).alias("e_" + c) for c in ("role", "confidence", "source")])
    p = patch.select("target", *[F.col(c).alias("p_" + c) for c in ("role", "confidence", "source")])
    j = e.join(p, "target", "full")
    in_e = F.col("e_role").isNotNull() | F.col("e_source").isNotNull() | F.col("e_confidence").isNotNull()
    in_p = F.col("p_role").isNotNull() | F.col("p_source").isNotNull() | F.col("p_confidence").isNotNull()
    outcome = (
        F.when(in_e & ~in_p, "existing")
        .when(in_e & in_p, F.lit("replaced" if overwrite_existing else "kept"))
        .otherwise("applied")
    )
    use_patch = F.col("outcome").isin("applied", "replaced")
    j = j.withColumn("outcome", outcome)
    tot = Window.partitionBy()
    return j.select(
        "target", "outcome",
        F.when(use_patch, F.col("p_role")).otherwise(F.col("e_role")).alias("role"),
        F.when(use_patch, F.col("p_confidence")).otherwise(F.col("e_confidence")).alias("confidence"),
        F.when(use_patch, F.col("p_source")).otherwise(F.col("e_source")).alias("source"),
        F.count_if(use_patch).over(tot).alias("applied"),
        F.count_if(F.col("outcome") == "kept").over(tot).alias("skipped_existing"),
        F.count_if(in_p).over(tot).alias("proposed"),
    )
