"""Runnable jobs: one function per query, each taking ``(spark, path)`` where
``path`` is a folder holding the bundle's Parquet tables (``<table>.parquet``).

Jobs that write artifacts (exports, run history, audit ledger, override
configuration, streaming sinks) write under :func:`output_root`: the
``spark.tablesleuth.outputDir`` setting when given, else a folder inside the
shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..bundle import RETAIL_TABLES, Bundle
from ..config import QUANTITY_RANGE_CONSTRAINT, default_config, load_config, merged_config, save_config, validate_config
from ..functions.text import parse_datetime
from ..operators import audit as AU
from ..operators import business as B
from ..operators import checks as C
from ..operators import faults as FT
from ..operators import history as H
from ..operators import keys as K
from ..operators import metrics as M
from ..operators import preview as PV
from ..operators import profile as P
from ..operators import publishing as PB
from ..operators import quality as Q
from ..operators import relations as R
from ..operators import semantic as S
from ..operators import temporal as TM
from ..operators import trend as TR
from ..operators.frames import union_all
from ..session import checkpoint_dir, written
from ..sources import jdbc as JD
from ..streaming import monitors as ST
from . import mailbox as MB
from . import questions as QS
from .analysis import BundleAnalysis


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.tablesleuth.outputDir", None)
    return root or os.path.join(checkpoint_dir(spark), "tablesleuth-output")


def _bundle(spark: SparkSession, path: str) -> Bundle:
    return Bundle.from_parquet(spark, path)


def _analysis(spark: SparkSession, path: str, persist_large: bool = False, full: bool = False) -> BundleAnalysis:
    """An analysis run; ``full`` when the job needs the complete column profile
    (value classes, samples) besides keys, so the profile is built once."""
    return BundleAnalysis(_bundle(spark, path), persist_large=persist_large, full_profile=full or persist_large)


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(path, f"{name}.parquet"))


# -- profile -----------------------------------------------------------------

def table_row_counts(spark, path):
    return P.table_row_counts(_bundle(spark, path))


def column_null_profile(spark, path):
    return P.column_null_profile(_bundle(spark, path))


def column_unique_profile(spark, path):
    b = _bundle(spark, path)
    return P.column_unique_profile(P.column_stats(b))


def approx_unique_profile(spark, path):
    return P.approx_unique_profile(_bundle(spark, path))


def value_type_mix(spark, path):
    return P.value_type_mix(P.type_counts(_bundle(spark, path)))


def type_consistency(spark, path):
    return P.type_consistency(P.type_counts(_bundle(spark, path)))


def sample_values(spark, path):
    return P.sample_values(_bundle(spark, path))


def numeric_histogram(spark, path):
    return P.numeric_histogram(_bundle(spark, path))


def duplicate_rows(spark, path):
    return P.duplicate_rows(_bundle(spark, path))


def table_preview(spark, path):
    return PV.table_preview(_bundle(spark, path))


def storage_estimate(spark, path):
    b = _bundle(spark, path)
    return PV.storage_estimate(PV.table_preview(b), P.table_row_counts(b))


# -- names and semantics -------------------------------------------------------

def table_aliases(spark, path):
    return R.table_alias_frame(_bundle(spark, path).catalog())


def name_tokens(spark, path):
    return R.name_tokens(_bundle(spark, path).catalog())


def column_labels(spark, path):
    return S.column_labels(_bundle(spark, path).catalog())


def table_domains(spark, path):
    return S.table_domains(_bundle(spark, path).catalog())


def table_entities(spark, path):
    return S.table_entities(_bundle(spark, path).catalog())


def column_roles(spark, path):
    return S.column_roles(_bundle(spark, path).catalog())


def role_suggestions(spark, path):
    return S.role_suggestions(_bundle(spark, path).catalog())


def role_ambiguities(spark, path):
    return S.role_ambiguities(S.role_suggestions(_bundle(spark, path).catalog()))


def role_distribution(spark, path):
    return S.role_distribution(S.column_roles(_bundle(spark, path).catalog()))


def override_patch(spark, path):
    cat = _bundle(spark, path).catalog()
    return S.override_patch(S.role_suggestions(cat), S.column_roles(cat))


def apply_overrides(spark, path):
    cat = _bundle(spark, path).catalog()
    patch = S.override_patch(S.role_suggestions(cat), S.column_roles(cat))
    return S.apply_overrides(S.existing_overrides(spark), patch)


def semantic_override_cycle(spark, path, overwrite_existing: bool = False):
    """Suggest, patch, apply, validate and save the configuration, log the
    cycle, then resolve roles again with the new overrides."""
    cat = _bundle(spark, path).catalog()
    config = default_config()
    before = S.column_roles(cat, config)
    patch = S.override_patch(S.role_suggestions(cat, config), before)
    applied = S.apply_overrides(S.existing_overrides(spark, config), patch, overwrite_existing)
    patch_rows = {r["target"]: r.asDict() for r in patch.collect()}
    new_config = default_config()
    outcomes = applied.collect()
    for r in outcomes:
        if r["outcome"] in ("applied", "replaced"):
            p = patch_rows[r["target"]]
            new_config["column_overrides"][r["target"]] = {
                "role": p["role"], "entity": p["entity"], "canonical_name": p["canonical_name"],
                "business_term": p["business_term"], "confidence": p["confidence"], "source": p["source"]}
    errors = validate_config(new_config)
    if errors:
        raise ValueError("; ".join(errors))
    root = output_root(spark)
    save_config(spark, new_config, os.path.join(root, "semantic_layer.json"))
    line = {"event": "override_apply", "run_timestamp": dt.datetime.now(dt.timezone.utc).isoformat(),
            "applied": sum(1 for r in outcomes if r["outcome"] in ("applied", "replaced")),
            "skipped_existing": sum(1 for r in outcomes if r["outcome"] == "kept"), "proposed": len(patch_rows)}
    H.append_history(spark.createDataFrame([(json.dumps(line),)], "line string"), os.path.join(root, "semantic_history"))
    after = S.column_roles(cat, new_config)
    j = before.select("table", "column", F.col("role").alias("role_before")).join(
        after.select("table", "column", F.col("role").alias("role_after"), F.col("confidence").alias("confidence_after"),
                     F.col("source").alias("source_after")), ["table", "column"])
    return j.withColumn("changed", F.col("role_before") != F.col("role_after"))


def column_picks(spark, path):
    return B.column_picks(_bundle(spark, path).catalog())


def table_keyword_rank(spark, path):
    return B.table_keyword_rank(_bundle(spark, path).catalog())


def missing_audit_columns(spark, path):
    return Q.missing_audit_columns(_bundle(spark, path).catalog())


# -- keys and relationships ------------------------------------------------------

def normalized_keys(spark, path):
    return K.normalized_keys(_bundle(spark, path))


def composite_keys(spark, path):
    a = _analysis(spark, path)
    return a.composite


def primary_keys(spark, path):
    return _analysis(spark, path).pk


def duplicate_keys(spark, path):
    a = _analysis(spark, path)
    return K.duplicate_keys(a.bundle, a.counts, a.pk)


def fk_overlap(spark, path):
    return _analysis(spark, path).overlap


def sampled_overlap(spark, path):
    a = _analysis(spark, path)
    return R.sampled_overlap(a.bundle, a.pk_rows)


def foreign_keys(spark, path):
    return _analysis(spark, path).foreign_keys


def semantic_foreign_keys(spark, path):
    return _analysis(spark, path).semantic_foreign_keys


def fk_uplift(spark, path):
    a = _analysis(spark, path)
    return R.fk_uplift(a.foreign_keys, a.semantic_foreign_keys)


def merged_relationships(spark, path, declared: list[tuple[str, str, str, str]] | None = None):
    a = _analysis(spark, path)
    declared = declared or [("purchases", "customer_id", "customers", "customer_id")]
    d = spark.createDataFrame(declared, "child_table string, child_column string, parent_table string, parent_column string")
    return R.merged_relationships(d, a.semantic_foreign_keys)


def declared_fk_edges(spark, path):
    """The foreign keys of the catalog table ``declared_foreign_keys`` as edges; ``parent_known`` tells
    whether the bundle has the parent table."""
    edges = JD.declared_fk_edges(_table(spark, path, "declared_foreign_keys"))
    return edges.withColumn("parent_known", F.col("parent_table").isin(*RETAIL_TABLES))


def many_to_many_links(spark, path):
    a = _analysis(spark, path)
    return R.many_to_many_links(a.bundle, a.semantic_foreign_keys)


def edge_layers(spark, path):
    a = _analysis(spark, path)
    edges = [(r["parent_table"], r["child_table"]) for r in
             a.semantic_foreign_keys.select("parent_table", "child_table").distinct().collect()]
    rows = R.edge_layers(a.bundle.names(), edges)
    return spark.createDataFrame(rows, "table string, layer int, settled boolean")


def orphan_references(spark, path):
    a = _analysis(spark, path)
    return R.orphan_references(a.bundle, a.semantic_foreign_keys, a.key_texts)


def orphan_tables(spark, path):
    a = _analysis(spark, path)
    return Q.orphan_tables(a.row_counts, a.semantic_foreign_keys)


def confidence_bands(spark, path):
    return Q.confidence_bands(_analysis(spark, path).semantic_foreign_keys)


# -- time ----------------------------------------------------------------------

def temporal_adjustment(spark, path):
    return _analysis(spark, path).temporal


def event_gaps(spark, path):
    b = _bundle(spark, path)
    cols = [("customers", "created_at"), ("purchases", "created_at"), ("purchases", "updated_at")]
    return TM.event_gaps(TM.distinct_times(TM.time_values(b, cols)))


def late_arrivals(spark, path):
    return TM.late_arrivals(_table(spark, path, "purchases"))


# -- quality --------------------------------------------------------------------

def table_quality(spark, path):
    return _analysis(spark, path).quality


def quality_issues(spark, path):
    return _analysis(spark, path, full=True).issues


def data_dictionary(spark, path):
    return _analysis(spark, path, full=True).dictionary_columns


def dictionary_search(spark, path, table: str | None = None, q: str | None = "id"):
    return Q.dictionary_search(_analysis(spark, path, full=True).dictionary_columns, table, q)


def bundle_summary(spark, path):
    a = _analysis(spark, path, full=True)
    return Q.bundle_summary(a.row_counts, a.semantic_foreign_keys, a.issues, a.quality)


def overview_kpis(spark, path):
    a = _analysis(spark, path, full=True)
    return Q.overview_kpis(a.row_counts, a.semantic_foreign_keys, a.issues, a.quality)


def top_risk_tables(spark, path, k: int = 5):
    a = _analysis(spark, path, full=True)
    return Q.top_risk_tables(a.quality, a.issues, k)


# -- checks and metrics ------------------------------------------------------------

def check_role_presence(spark, path):
    return C.check_role_presence(S.column_roles(_bundle(spark, path).catalog()))


def check_role_nulls(spark, path):
    b = _bundle(spark, path)
    return C.check_role_nulls(S.column_roles(b.catalog()), P.column_null_profile(b))


def check_allowed_values(spark, path):
    return C.check_allowed_values(_bundle(spark, path), default_config()["constraints"][3])


def check_regex(spark, path):
    return C.check_regex(_bundle(spark, path), default_config()["constraints"][2])


def check_range(spark, path):
    return C.check_range(_bundle(spark, path), QUANTITY_RANGE_CONSTRAINT)


def constraint_violations(spark, path):
    b = _bundle(spark, path)
    return C.constraint_violations(b, S.column_roles(b.catalog()))


def metric_rows(spark, path):
    return M.metric_rows(P.table_row_counts(_bundle(spark, path)))


def metric_sum(spark, path):
    return M.metric_sum(_bundle(spark, path))


def metric_null_ratio(spark, path):
    return M.metric_null_ratio(P.column_null_profile(_bundle(spark, path)))


# -- history and audit -------------------------------------------------------------

def _fixed(df: DataFrame) -> DataFrame:
    """A result of a few rows, computed once."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def history_tail(spark, path, n: int = 100):
    return H.history_tail(_table(spark, path, "run_log"), n)


def run_drift(spark, path):
    return H.run_drift(_table(spark, path, "run_log"))


def role_distribution_drift(spark, path):
    b = _bundle(spark, path)
    return H.role_distribution_drift(S.column_roles(b.catalog()), b["run_log"])


def current_run_summary(spark, path) -> DataFrame:
    b = _bundle(spark, path)
    cat = b.catalog()
    roles = S.column_roles(cat)
    viol = C.constraint_violations(b, roles)
    amb = S.role_ambiguities(S.role_suggestions(cat))
    return H.run_summary(roles, viol, amb)


def run_summary_append(spark, path):
    """Append this run's summary line to the history, and write its drift against the run before it."""
    root = output_root(spark)
    summary = _fixed(current_run_summary(spark, path))
    drift = H.append_run(summary, os.path.join(root, "semantic_history"), _table(spark, path, "run_log"))
    drift.coalesce(1).write.mode("append").json(os.path.join(root, "run_drift"))
    return summary


def audit_fingerprint(spark, path):
    return AU.audit_fingerprint(_bundle(spark, path))


def audit_commit(spark, path, actor: str = "Team"):
    a = _analysis(spark, path)
    entry = _fixed(AU.audit_entry(AU.audit_fingerprint(a.bundle), a.semantic_foreign_keys, actor))
    AU.append_ledger(entry, os.path.join(output_root(spark), "audit_ledger"))
    return entry


# -- business queries ----------------------------------------------------------------

def coerce_numeric(spark, path):
    return B.coerce_numeric(_table(spark, path, "purchases"))


def coerce_datetime(spark, path):
    return B.coerce_datetime([("customers", "created_at", _table(spark, path, "customers")),
                              ("payments", "paid_at", _table(spark, path, "payments"))])


def finite_or_null(spark, path):
    return B.finite_or_null(_table(spark, path, "payments"))


def entity_count(spark, path):
    return B.entity_count(_bundle(spark, path))


def distinct_entity_count(spark, path):
    return B.distinct_entity_count(_bundle(spark, path))


def entity_names(spark, path):
    return B.entity_names(_bundle(spark, path))


def entity_lookup(spark, path, entity_id: int = 100001):
    return B.entity_lookup(_table(spark, path, "customers"), entity_id)


def sales_summary(spark, path):
    return B.sales_summary(_table(spark, path, "purchase_lines"), _table(spark, path, "purchases"))


def sales_last_month(spark, path, as_of: dt.datetime = dt.datetime(2025, 12, 15)):
    return B.sales_last_month(_table(spark, path, "purchases"), as_of)


def revenue_by_month(spark, path):
    return B.revenue_by_month(_table(spark, path, "purchases"))


def top_products_by_revenue(spark, path, n: int = 5):
    return B.top_products_by_revenue(_table(spark, path, "purchase_lines"), _table(spark, path, "products"), n)


def top_products_net_revenue(spark, path, n: int = 5):
    return B.top_products_net_revenue(_table(spark, path, "purchase_lines"), _table(spark, path, "products"), n)


def aov_per_customer(spark, path):
    return B.aov_per_customer(_table(spark, path, "purchases"))


def aov_per_customer_items(spark, path):
    return B.aov_per_customer_items(_table(spark, path, "purchases"), _table(spark, path, "purchase_lines"))


def payment_coverage(spark, path):
    return B.payment_coverage(_table(spark, path, "purchases"), _table(spark, path, "payments"))


def customers_over_n_orders(spark, path, n: int = 5, op: str = ">"):
    return B.customers_over_n_orders(_table(spark, path, "purchases"), _table(spark, path, "customers"), n, op)


DEFAULT_SELECT = "SELECT store_id, COUNT(*) AS purchases FROM purchases GROUP BY store_id ORDER BY purchases DESC, store_id"


def guarded_select(spark, path, sql: str = DEFAULT_SELECT):
    res = QS.guarded_select(_bundle(spark, path), sql)
    if res.rows is None:
        return spark.createDataFrame([(res.error,)], "error string")
    return res.rows


# -- damaged copies --------------------------------------------------------------------

def inject_quality_faults(spark, path, seed: int = 42):
    """Write copies of customers, purchases and payments with missing, stale, unreadable and repeated
    values, and return the list of faults."""
    out, listed = _run_dir(spark, "quality_faults"), []
    for name in ("customers", "purchases", "payments"):
        table, repeated = _table(spark, path, name), FT.REPEATED_SHARE.get(name, 0.0)
        FT.damage_cells(table, name, seed, repeated=repeated).write.parquet(os.path.join(out, f"{name}.parquet"))
        listed.append(FT.list_faults(table, name, seed, repeated=repeated))
    return union_all(listed)


def inject_schema_faults(spark, path, seed: int = 42):
    """Write copies with broken structure (purchases of unknown customers, payments with a renamed join
    key, sessions without a key), and return the purchases that changed."""
    out = _run_dir(spark, "schema_faults")
    customers = _table(spark, path, "customers")
    purchases = FT.orphan_purchases(_table(spark, path, "purchases"), customers, seed)
    copies = {"customers": customers,
              "purchases": purchases.withColumn("customer_id", F.coalesce("customer_after", "customer_id")).drop("customer_after"),
              "payments": _table(spark, path, "payments").withColumnRenamed("purchase_id", "purchase_ref"),
              "sessions": FT.keyless_sessions(customers, seed)}
    for name, copy in copies.items():
        copy.write.parquet(os.path.join(out, f"{name}.parquet"))
    return purchases.where(F.col("customer_after").isNotNull()).select(
        "purchase_id", F.col("customer_id").alias("customer_before"), "customer_after").dropDuplicates(["purchase_id"])


def redacted_export(spark, path, also_hide=PB.PEOPLE):
    """Write a copy of every table without personal data, and return what was hidden in each column."""
    bundle, out = _bundle(spark, path), _run_dir(spark, "redacted")
    personal = column_roles(spark, path).where("role = 'pii'").select("table", "column").collect()
    hidden = {(r["table"], r["column"]) for r in personal} | set(also_hide)
    reports = []
    for name, table in bundle.tables.items():
        own = {column for of, column in hidden if of == name}
        PB.redacted(table, own).write.parquet(os.path.join(out, f"{name}.parquet"))
        reports.append(PB.redaction_report(table, name, own))
    return union_all(reports)


def publish_clean_bundle(spark, path):
    """Write every table typed and without repeats and null words, and the values that couldn't be read as
    ``quarantine.parquet``. Returns what changed in each column."""
    bundle, out = _bundle(spark, path), _run_dir(spark, "clean_bundle")
    unread, reports = [], []
    for name, table in bundle.tables.items():
        clean = written(PB.cleaned(table, name))
        PB.clean_values(clean).write.parquet(os.path.join(out, f"{name}.parquet"))
        unread.append(PB.quarantine(clean, name))
        reports.append(PB.cleaning_report(clean, name))
    union_all(unread).write.parquet(os.path.join(out, "quarantine.parquet"))
    return union_all(reports)


def monthly_quality_trend(spark, path):
    """How complete and how well typed each column of the growing tables is, month by month. Purchase lines
    take the month of their purchase; rows without a readable time have none."""
    customers, purchases, lines, payments, inbox = (
        _table(spark, path, t) for t in ("customers", "purchases", "purchase_lines", "payments", "inbox_messages"))
    ordered = purchases.groupBy("purchase_id").agg(F.min("created_at").alias("time"))
    of_lines = lines.select(F.struct(*lines.columns).alias("line"), "purchase_id").join(ordered, "purchase_id", "left")
    return TR.monthly_quality(union_all([
        TR.monthly_classes(customers, "customers", parse_datetime(F.col("created_at"))),
        TR.monthly_classes(purchases, "purchases", F.col("created_at")),
        TR.monthly_classes(of_lines.select("line.*", "time"), "purchase_lines", F.col("time")).where("column != 'time'"),
        TR.monthly_classes(payments, "payments", parse_datetime(F.col("paid_at"))),
        TR.monthly_classes(inbox, "inbox_messages", F.col("received_at"))]))


# -- questions and streams -------------------------------------------------------------

def _messages(spark, path):
    return QS.mailbox_questions(_table(spark, path, "inbox_messages"))


def question_intents(spark, path):
    b = _bundle(spark, path)
    return QS.question_intents(QS.mailbox_questions(b["inbox_messages"]), b.names())


def question_parameters(spark, path):
    return QS.question_parameters(_messages(spark, path))


def answer_mailbox_questions(spark, path):
    return MB.answer_mailbox(_bundle(spark, path), _messages(spark, path))


def answer_record_lookups(spark, path):
    return QS.record_lookups(_bundle(spark, path), _messages(spark, path))


DEFAULT_QUESTION = "What are the top 5 products by revenue?"


def answer_question(spark, path, question: str = DEFAULT_QUESTION):
    return QS.answer_question(_bundle(spark, path), question)


def _run_dir(spark, name: str) -> str:
    return os.path.join(output_root(spark), name, uuid.uuid4().hex)


def mailbox_question_stream(spark, path):
    run = _run_dir(spark, "mailbox_stream")
    src = ST.stream_source(spark, f"{path}/inbox_messages.parquet")
    q = ST.start_mailbox_stream(spark, src, os.path.join(run, "sink"), os.path.join(run, "checkpoint"))
    q.awaitTermination()
    return ST.read_mailbox_sink(spark, os.path.join(run, "sink"))


def purchase_arrival_monitor(spark, path):
    run = _run_dir(spark, "arrival_monitor")
    src = ST.stream_source(spark, f"{path}/purchases.parquet")
    q = ST.start_arrival_monitor(spark, src, os.path.join(run, "sink"), os.path.join(run, "checkpoint"), os.path.join(run, "cadence"))
    q.awaitTermination()
    return ST.read_arrival_sink(spark, os.path.join(run, "sink"))


# -- another configuration ---------------------------------------------------------------

#: What an analyst may save: two more time columns, and limits for quantities besides the usual constraints.
EXAMPLE_CONFIG = {
    "column_overrides": {"inbox_messages.received_at": {"role": "event_time"}, "payments.paid_at": {"role": "event_time"}},
    "constraints": [*default_config()["constraints"], QUANTITY_RANGE_CONSTRAINT],
}


def reanalyze_with_configuration(spark, path, configuration: str | None = None):
    """What the overrides and constraints of a saved configuration change for every table.

    ``configuration`` is a JSON file whose parts go on top of the default configuration; without one,
    EXAMPLE_CONFIG is saved and used. The metrics it names are written to the output folder. If it has
    faults, these are written instead, and there are no rows.
    """
    out = _run_dir(spark, "reanalysis")
    if configuration is None:
        configuration = os.path.join(out, "configuration.json")
        save_config(spark, EXAMPLE_CONFIG, configuration)
    saved = load_config(spark, configuration)
    errors = validate_config(merged_config(saved) if isinstance(saved, dict) else saved)
    figures = ("event_time_columns", "quality_score", "issues", "violations")
    if errors:
        spark.createDataFrame([(e,) for e in errors], "error string").coalesce(1).write.json(os.path.join(out, "errors"))
        kinds = ", ".join(f"{f}_{when} {'double' if f == 'quality_score' else 'bigint'}" for f in figures for when in ("before", "after"))
        return spark.createDataFrame([], f"table string, {kinds}")
    before = _analysis(spark, path, full=True)
    after = before.under(merged_config(saved))
    nulls = before.stats.select("nulls", "rows")
    M.configured_metrics(after.bundle, after.config, after.row_counts, nulls).coalesce(1).write.json(os.path.join(out, "metrics"))
    rows = before.tables.select("table")
    for when, a in (("before", before), ("after", after)):
        for name, found in (("event_time_columns", a.roles.where("role = 'event_time'")), ("issues", a.issues), ("violations", a.violations)):
            rows = rows.join(found.groupBy("table").agg(F.count(F.lit(1)).alias(f"{name}_{when}")), "table", "left")
        rows = rows.join(a.quality.select("table", F.col("quality_score").alias(f"quality_score_{when}")), "table")
    return rows.fillna(0).select("table", *[f"{f}_{when}" for f in figures for when in ("before", "after")])


# -- whole runs ---------------------------------------------------------------------

def _export(a: BundleAnalysis, out: str) -> DataFrame:
    report = _fixed(Q.quality_report(a.quality, a.stats, a.pk, a.issues))
    a.stats.join(a.consistency, ["table", "column"]).join(a.samples, ["table", "column"]).write.mode("overwrite").json(os.path.join(out, "column_profiles"))
    for name, rows in (("data_dictionary", a.dictionary_columns), ("relationships", a.semantic_foreign_keys),
                       ("quality_report", report)):
        rows.coalesce(1).write.mode("overwrite").options(header=True, quote='"', escape='"').csv(os.path.join(out, name))
    return report


def export_analysis_outputs(spark, path, out_dir: str | None = None):
    """Write column profiles (JSON), dictionary, relationships and quality report
    (CSV), replacing the previous run's files; return the quality report."""
    a = _analysis(spark, path, persist_large=True)
    try:
        return _export(a, out_dir or os.path.join(output_root(spark), "analysis_outputs"))
    finally:
        a.release()


def analyze_bundle(spark, path, actor: str = "Team"):
    """Full run: profiles, keys, relationships, quality, dictionary, roles,
    checks, metrics, drift against the previous run, history append, audit entry,
    and exported artifacts. Returns the per-table quality report."""
    a = _analysis(spark, path, persist_large=True)
    root = output_root(spark)
    out = os.path.join(root, "analysis_outputs")
    try:
        report = _export(a, out)
        share = F.round(F.col("nulls") / F.greatest("rows", F.lit(1)) * 100, 2)
        nulls = a.stats.select("table", "column", "position", "rows", "non_null", "nulls", share.alias("null_percent"))
        violations = _fixed(C.constraint_violations(a.bundle, a.roles))
        metrics = [M.metric_rows(a.row_counts), M.metric_sum(a.bundle), M.metric_null_ratio(nulls)]
        summary = _fixed(H.run_summary(a.roles, violations, a.ambiguities))
        drift = H.append_run(summary, os.path.join(root, "semantic_history"), a.bundle["run_log"])
        for name, rows in (("roles", a.roles), ("checks", violations), ("drift", drift),
                           ("metrics", union_all([m.select("name", "kind", "value", "status", "note") for m in metrics]))):
            rows.coalesce(1).write.mode("overwrite").json(os.path.join(out, name))
        AU.append_ledger(AU.audit_entry(AU.audit_fingerprint(a.bundle), a.semantic_foreign_keys, actor),
                         os.path.join(root, "audit_ledger"))
        return report
    finally:
        a.release()
