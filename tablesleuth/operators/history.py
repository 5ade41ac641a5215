"""Run history: parse the JSON-lines run log, tail it, compare runs, and
append this run's summary.

Lines are parsed with ``try_parse_json`` into VARIANT values, so torn lines,
blank lines and non-object lines are recognised per row without a Python
round trip; field kinds are checked on the variant (a text where a number
belongs reads as NULL).

A history of one's own is a folder of text files with one JSON object a line.
Runs are told apart by their time, so appending needs no count of what is there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import parse_datetime
from ..sources.files import exists

NUMERIC_KINDS = ("BIGINT", "INT", "DOUBLE", "FLOAT", "DECIMAL")


def _kind(v) -> F.Column:
    return F.upper(F.schema_of_variant(v))


def _field(name: str):
    return F.expr(f"variant_get(v, '$.{name}')")


def _as_double(name: str) -> F.Column:
    f = _field(name)
    k = _kind(f)
    num = k.startswith("BIGINT") | k.startswith("INT") | k.startswith("DOUBLE") | k.startswith("FLOAT") | k.startswith("DECIMAL")
    return F.when(f.isNotNull() & num, F.expr(f"try_variant_get(v, '$.{name}', 'double')"))


def _as_int(name: str) -> F.Column:
    f = _field(name)
    k = _kind(f)
    integral = k.startswith("BIGINT") | k.startswith("INT") | k.startswith("SMALLINT") | k.startswith("TINYINT") \
        | (k.startswith("DECIMAL") & k.endswith(",0)"))
    return F.when(f.isNotNull() & integral, F.expr(f"try_variant_get(v, '$.{name}', 'bigint')"))


def _as_text(name: str) -> F.Column:
    f = _field(name)
    return F.when(f.isNotNull() & (_kind(f) == "STRING"), F.expr(f"try_variant_get(v, '$.{name}', 'string')"))


def valid_runs(run_log: DataFrame) -> DataFrame:
    """Run-log lines that parse as JSON objects, with typed fields."""
    # The parser ignores what follows a value; inside a list and inside an object, such a rest is an error.
    listed, named = F.expr("try_parse_json('[' || line || ']')"), F.expr("try_parse_json('{\"line\":' || line || '}')")
    alone = named.isNotNull() & F.expr("variant_get(listed, '$[1]')").isNull()
    v = run_log.select("seq", "line", listed.alias("listed")).where(alone) \
        .select("seq", F.expr("variant_get(listed, '$[0]')").alias("v"))
    v = v.where(F.col("v").isNotNull() & _kind(F.col("v")).startswith("OBJECT"))
    rd = F.expr("try_variant_get(v, '$.role_distribution', 'map<string,variant>')")
    role_map = F.transform_values(rd, lambda k, x: F.when(
        _kind(x).startswith("BIGINT") | _kind(x).startswith("INT") | (_kind(x).startswith("DECIMAL") & _kind(x).endswith(",0)")),
        x.try_cast("bigint")).otherwise(F.lit(0).cast("bigint")))
    time = F.coalesce(_as_text("timestamp"), _as_text("run_timestamp"))
    return v.select(
        "seq",
        time.alias("timestamp_text"),
        parse_datetime(time).alias("run_timestamp"),
        _as_text("config_version").alias("config_version"),
        _as_double("avg_role_confidence").alias("avg_role_confidence"),
        _as_int("constraint_violations").alias("constraint_violations"),
        _as_int("ambiguities").alias("ambiguities"),
        _as_int("total_suggestions").alias("total_suggestions"),
        role_map.alias("role_distribution"),
        _as_text("source").alias("source"),
    )


def history_tail(run_log: DataFrame, n: int = 100) -> DataFrame:
    n = max(1, int(n))
    runs = valid_runs(run_log).orderBy(F.desc("seq")).limit(n)
    return runs.select("seq", "run_timestamp", "config_version", "avg_role_confidence", "constraint_violations",
                       "ambiguities", "total_suggestions",
                       F.coalesce(F.size("role_distribution"), F.lit(0)).cast("int").alias("role_count"), "source")


def _without_events(run_log: DataFrame) -> DataFrame:
    """Lines without an ``event`` field: those of runs, not of changed configurations."""
    return run_log.where(F.get_json_object("line", "$.event").isNull())


def run_drift(run_log: DataFrame) -> DataFrame:
    """Latest valid run against the one before it."""
    last2 = valid_runs(_without_events(run_log)).orderBy(F.desc("seq")).limit(2)
    w = Window.orderBy(F.desc("seq"))
    r = last2.withColumn("i", F.row_number().over(w))
    cur = r.where("i = 1").select(*[F.col(c).alias("c_" + c) for c in r.columns])
    prev = r.where("i = 2").select(*[F.col(c).alias("p_" + c) for c in r.columns])
    j = cur.join(prev, how="left")
    has = F.col("p_seq").isNotNull()
    z = F.lit(0)
    keys = F.array_sort(F.array_distinct(F.concat(
        F.coalesce(F.map_keys("c_role_distribution"), F.array().cast("array<string>")),
        F.coalesce(F.map_keys("p_role_distribution"), F.array().cast("array<string>")))))
    role_delta = F.transform(keys, lambda k: F.struct(
        k.alias("role"),
        (F.coalesce(F.element_at(F.coalesce("c_role_distribution", F.create_map().cast("map<string,bigint>")), k), z)
         - F.coalesce(F.element_at(F.coalesce("p_role_distribution", F.create_map().cast("map<string,bigint>")), k), z)
         ).cast("bigint").alias("delta")))
    return j.select(
        F.col("c_seq").alias("current_seq"), F.col("p_seq").alias("previous_seq"), has.alias("has_previous"),
        F.col("p_timestamp_text").alias("previous_timestamp"),
        F.when(has, F.round(F.coalesce("c_avg_role_confidence", F.lit(0.0)) - F.coalesce("p_avg_role_confidence", F.lit(0.0)), 4))
        .alias("delta_avg_role_confidence"),
        F.when(has, F.coalesce("c_constraint_violations", z) - F.coalesce("p_constraint_violations", z)).cast("bigint")
        .alias("delta_constraint_violations"),
        F.when(has, F.coalesce("c_ambiguities", z) - F.coalesce("p_ambiguities", z)).cast("bigint").alias("delta_ambiguities"),
        F.when(has, role_delta).otherwise(F.array().cast("array<struct<role:string,delta:bigint>>")).alias("role_delta"),
    )


def role_distribution_drift(roles: DataFrame, run_log: DataFrame) -> DataFrame:
    cur = roles.groupBy("role").agg(F.count(F.lit(1)).alias("current_columns"))
    last = valid_runs(_without_events(run_log)).orderBy(F.desc("seq")).limit(1)
    prev = last.select(F.explode("role_distribution").alias("role", "previous_columns"))
    j = cur.join(prev, "role", "full")
    z = F.lit(0).cast("bigint")
    return j.select("role", F.coalesce("current_columns", z).alias("current_columns"),
                    F.coalesce("previous_columns", z).cast("bigint").alias("previous_columns"),
                    (F.coalesce("current_columns", z) - F.coalesce("previous_columns", z)).cast("bigint").alias("delta"))


def run_summary(roles: DataFrame, violations: DataFrame, ambiguities: DataFrame, version: str = "1.0.0",
                source: str = "analysis", now: dt.datetime | None = None) -> DataFrame:
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    dist = roles.groupBy("role").agg(F.count(F.lit(1)).alias("columns")) \
        .agg(F.array_sort(F.collect_list(F.struct("role", "columns"))).alias("role_distribution"))
    base = roles.agg(F.round(F.avg("confidence"), 4).alias("avg_role_confidence"), F.count(F.lit(1)).alias("total_suggestions"))
    v = violations.agg(F.count(F.lit(1)).alias("constraint_violations"))
    a = ambiguities.agg(F.count(F.lit(1)).alias("ambiguities"))
    return base.crossJoin(v).crossJoin(a).crossJoin(dist).select(
        F.lit(now).cast("timestamp_ntz").alias("run_timestamp"), F.lit(version).alias("config_version"),
        "avg_role_confidence", "constraint_violations", "ambiguities", "total_suggestions", "role_distribution",
        F.lit(source).alias("source"))


ISO_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"


def summary_lines(summary: DataFrame) -> DataFrame:
    """The summary as a ``line`` of JSON for each run, with the role counts as an object."""
    return summary.select(F.to_json(F.struct(
        F.date_format("run_timestamp", ISO_TIME).alias("run_timestamp"),
        "config_version", "avg_role_confidence", "constraint_violations", "ambiguities", "total_suggestions",
        F.map_from_entries("role_distribution").alias("role_distribution"), "source")).alias("line"))


def _numbered(lines: DataFrame) -> DataFrame:
    """A run log ``(seq, line)`` in which the microsecond of a run is its number."""
    time = parse_datetime(F.get_json_object("line", "$.run_timestamp"))
    return lines.select(F.unix_micros(time.cast("timestamp")).alias("seq"), "line")


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Appended history as a run log ``(seq, line)``; empty when nothing was written."""
    if not exists(spark, folder):
        return spark.createDataFrame([], "seq bigint, line string")
    return _numbered(spark.read.text(folder).withColumnRenamed("value", "line"))


def append_history(lines: DataFrame, folder: str) -> None:
    """Adds each ``line`` to the history; files written earlier stay as they are."""
    lines.select("line").coalesce(1).write.mode("append").text(folder)


def append_run(summary: DataFrame, folder: str, run_log: DataFrame) -> DataFrame:
    """Appends a run to the history and returns its drift against the run before it.

    The run before is the latest of the history, or of ``run_log`` while the history has none.
    """
    spark = summary.sparkSession
    lines = spark.createDataFrame(summary_lines(summary).collect(), "line string")
    known = run_log.select("seq", "line").unionByName(read_history(spark, folder)).unionByName(_numbered(lines))
    drift = run_drift(known)
    drift = spark.createDataFrame(drift.collect(), drift.schema)
    append_history(lines, folder)
    return drift
