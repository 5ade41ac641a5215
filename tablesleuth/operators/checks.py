"""Semantic constraints: role presence, role null limits, allowed values,
regular expressions and numeric ranges.

All checks of a table are compiled into one aggregate, so it is read once
however many columns and constraints apply.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..bundle import Bundle
from ..config import default_config
from ..functions.text import parse_number, string_form
from .frames import col_of, fmt_fixed, union_all
from .semantic import _norm_text, glob_regex

CHECK_SCHEMA = "table string, column string, {metric} double, violated boolean, severity string, message string"


def matching_columns(bundle: Bundle, table_pattern: str, column_pattern: str) -> list[tuple[str, str]]:
    """Columns whose normalized table and column names match the globs."""
    trx = re.compile(glob_regex(table_pattern or "*"))
    crx = re.compile(glob_regex(column_pattern or "*"))
    return [(t, c) for (t, _, c, _, _) in bundle.schema_rows()
            if trx.match(_norm_text(t)) and crx.match(_norm_text(c))]


@dataclass
class Measure:
    """A share of a column's values that a constraint limits: ``part`` of ``whole`` in percent, at most ``limit``.

    A violation reads "table.column ``before`` share ``after``".
    """

    constraint: str
    columns: list[tuple[str, str]]
    counts: Callable[[Column, T.DataType], tuple[Column, Column]]
    limit: float
    before: str
    after: str
    order: int = 0


def measure_columns(bundle: Bundle, measures: list[Measure]) -> DataFrame:
    """``order``, ``constraint``, ``table``, ``column``, ``share``, ``violated`` and ``message`` for every column that
    a measure names and that has values. All measures of a table come from one aggregate, so it is read once."""
    by_table: dict[str, list[tuple[int, str]]] = {}
    for k, measure in enumerate(measures):
        for table, column in measure.columns:
            by_table.setdefault(table, []).append((k, column))
    parts = []
    for table, wanted in by_table.items():
        df = bundle[table]
        counts = [measures[k].counts(col_of(c), df.schema[c].dataType) for k, c in wanted]
        found = df.agg(*[x.alias(f"{side}{i}") for i, pair in enumerate(counts) for side, x in zip(("whole", "part"), pair)])
        parts.append(found.select(F.lit(table).alias("table"), F.inline(F.array(*[
            F.struct(F.lit(k).alias("measure"), F.lit(c).alias("column"), F.col(f"whole{i}").alias("whole"), F.col(f"part{i}").alias("part"))
            for i, (k, c) in enumerate(wanted)]))))
    told = bundle.spark.createDataFrame([(k, m.order, m.constraint, m.limit, m.before, m.after) for k, m in enumerate(measures)],
                                        "measure int, order int, constraint string, limit double, before string, after string")
    if not parts:
        return told.select("order", "constraint", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("table", "string"), ("column", "string"), ("share", "double"), ("violated", "boolean"), ("message", "string"))]).limit(0)
    shares = union_all(parts).where("whole > 0").withColumn("share", F.col("part") / F.col("whole") * 100)
    message = F.concat("table", F.lit("."), "column", F.lit(" "), "before", F.lit(" "), fmt_fixed(F.col("share"), 2), "after")
    violated = F.col("share") > F.col("limit")
    return shares.join(F.broadcast(told), "measure").select(
        "order", "constraint", "table", "column", "share", violated.alias("violated"), F.when(violated, message).alias("message"))


def _value_measure(bundle: Bundle, rule: dict[str, Any], order: int = 0) -> Measure:
    """The measure of a constraint on the values of columns."""
    columns = matching_columns(bundle, rule.get("table_pattern", "*"), rule.get("column_pattern", "*"))
    kind, name = rule["type"], rule.get("name", "")
    if kind == "column_range":
        low, high, limit = float(rule["min"]), float(rule["max"]), float(rule.get("max_out_of_range_percent", 0.0))

        def outside(c: Column, dtype: T.DataType) -> tuple[Column, Column]:
            x = c.cast("double") if isinstance(dtype, T.NumericType) else parse_number(string_form(c, dtype))
            return F.count(x), F.count_if(x.isNotNull() & ~F.isnan(x) & ((x < low) | (x > high)))

        return Measure(name, columns, outside, limit, "out-of-range ratio", f"% exceeds allowed {limit:.2f}%", order)
    if kind == "column_regex":
        fits, limit, text = (lambda s: s.rlike(f"(?U)^(?:{rule['regex']})")), rule.get("max_mismatch_percent", 0.0), "regex mismatch"
    else:
        allowed = [str(v) for v in rule.get("values", [])]
        fits, limit, text = (lambda s: s.isin(*allowed)), rule.get("max_invalid_percent", 0.0), "invalid value ratio"
    return Measure(name, columns, lambda c, dtype: (F.count(c), F.count_if(~fits(string_form(c, dtype)))), float(limit), text,
                   f"% exceeds allowed {float(limit):.2f}%.", order)


def _checked(bundle: Bundle, rule: dict[str, Any], kind: str, metric: str) -> DataFrame:
    found = measure_columns(bundle, [_value_measure(bundle, rule | {"type": kind})])
    return found.select("table", "column", F.col("share").alias(metric), "violated", F.lit("high").alias("severity"), "message")


def check_allowed_values(bundle: Bundle, rule: dict[str, Any]) -> DataFrame:
    return _checked(bundle, rule, "allowed_values", "invalid_percent")


def _broken_regex(rule: dict[str, Any]) -> str | None:
    """What is wrong with the pattern of ``rule``, if anything."""
    try:
        re.compile(str(rule.get("regex", "")))
    except re.error:
        return f"Invalid regex in semantic constraint: {rule['regex']}"
    return None


def check_regex(bundle: Bundle, rule: dict[str, Any]) -> DataFrame:
    broken = _broken_regex(rule)
    if broken:
        return bundle.spark.createDataFrame([(None, None, None, True, "warning", broken)], CHECK_SCHEMA.format(metric="mismatch_percent"))
    return _checked(bundle, rule | {"regex": str(rule.get("regex", ""))}, "column_regex", "mismatch_percent")


def check_range(bundle: Bundle, rule: dict[str, Any]) -> DataFrame:
    return _checked(bundle, rule, "column_range", "out_percent")


def check_role_nulls(roles: DataFrame, null_profile: DataFrame, role: str = "business_key",
                     max_null_percent: float = 5.0) -> DataFrame:
    j = roles.where(F.col("role") == role).select("table", "column").join(
        null_profile.select("table", "column", "null_percent"), ["table", "column"])
    violated = F.col("null_percent") > max_null_percent
    msg = F.concat(F.col("table"), F.lit("."), F.col("column"), F.lit(" has "), fmt_fixed(F.col("null_percent"), 2),
                   F.lit(f"% nulls for role '{role}' (max {max_null_percent:.2f}%)."))
    return j.select("table", "column", "null_percent", violated.alias("violated"), F.lit("high").alias("severity"),
                    F.when(violated, msg).alias("message"))


def check_role_presence(roles: DataFrame, role: str = "event_time", min_columns: int = 1,
                        name: str = "event_time_should_exist") -> DataFrame:
    n = roles.agg(F.count_if(F.col("role") == role).alias("columns_with_role"))
    violated = F.col("columns_with_role") < min_columns
    msg = F.concat(F.lit(f"Role '{role}' appears in "), F.col("columns_with_role").cast("string"),
                   F.lit(f" columns, below required minimum {min_columns}."))
    return n.select(F.lit(name).alias("constraint"), F.lit(role).alias("role"), "columns_with_role",
                    F.lit(min_columns).cast("int").alias("min_columns"), violated.alias("violated"),
                    F.lit("warning").alias("severity"), F.when(violated, msg).alias("message"))


VIOLATIONS = "constraint string, table string, column string, severity string, message string"


def constraint_violations(bundle: Bundle, roles: DataFrame, config: dict[str, Any] | None = None) -> DataFrame:
    """Violated rows of every configured constraint, in configuration order.

    The constraints are compiled into measures first, so each table is read once, however many
    constraints and columns there are. Null limits of a role apply to the columns in that role.
    """
    config = config or default_config()
    in_role: dict[str, list[tuple[str, str]]] = {}
    for r in roles.collect():  # one row per column
        in_role.setdefault(r["role"], []).append((r["table"], r["column"]))
    measures, told = [], []
    for k, rule in enumerate(config.get("constraints", [])):
        kind, name, role = rule.get("type"), rule["name"], rule.get("role")
        if kind == "role_null_threshold":
            limit = float(rule.get("max_null_percent", 0.0))
            nulls = lambda c, dtype: (F.count(F.lit(1)), F.count_if(c.isNull()))
            measures.append(Measure(name, in_role.get(role, []), nulls, limit, "has", f"% nulls for role '{role}' (max {limit:.2f}%).", k))
        elif kind == "role_presence":
            found, least = len(in_role.get(role, [])), int(rule.get("min_columns", 1))
            if found < least:
                told.append((k, name, None, None, "warning", f"Role '{role}' appears in {found} columns, below required minimum {least}."))
        elif kind == "column_regex" and _broken_regex(rule):
            told.append((k, name, None, None, "warning", _broken_regex(rule)))
        elif kind in ("column_regex", "allowed_values", "column_range"):
            measures.append(_value_measure(bundle, rule, k))
    violated = measure_columns(bundle, measures).where("violated").select(
        "order", "constraint", "table", "column", F.lit("high").alias("severity"), "message")
    known = bundle.spark.createDataFrame(told, f"order int, {VIOLATIONS}")
    return violated.union(known).orderBy("order", "table", "column").drop("order")
