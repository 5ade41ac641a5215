import json

from tablesleuth.bundle import Bundle
from tablesleuth.operators import audit as AU
from tablesleuth.operators import history as H
from tablesleuth.plans import jobs


def _log(spark):
    # Made-up run-log lines for the test: valid, torn, blank, array, missing field.
    lines = [
        json.dumps({"timestamp": "2024-01-01T10:00:00+02:00", "config_version": "1.0.0", "avg_role_confidence": 0.7,
                    "constraint_violations": 3, "ambiguities": 2, "total_suggestions": 60,
                    "role_distribution": {"measure": 5, "pii": 2}, "source": "analysis"}),
        '{"timestamp": "2024-01-0',
        "",
        "[1, 2]",
        json.dumps({"timestamp": "2024-02-01T00:00:00+00:00", "config_version": "1.0.1", "avg_role_confidence": 0.75,
                    "constraint_violations": 5, "total_suggestions": "many",
                    "role_distribution": {"measure": 7, "status": 1}, "source": "analysis"}),
    ]
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "seq bigint, line string")


def test_history_tail_and_drift(spark):
    log = _log(spark)
    tail = {r["seq"]: r for r in H.history_tail(log, 10).collect()}
    assert set(tail) == {1, 5}
    assert str(tail[1]["run_timestamp"]) == "2024-01-01 08:00:00"
    assert tail[5]["ambiguities"] is None and tail[5]["total_suggestions"] is None and tail[5]["role_count"] == 2
    d = H.run_drift(log).collect()[0]
    assert d["current_seq"] == 5 and d["previous_seq"] == 1 and d["has_previous"]
    assert d["delta_avg_role_confidence"] == 0.05 and d["delta_constraint_violations"] == 2
    assert d["delta_ambiguities"] == -2
    assert [(x["role"], x["delta"]) for x in d["role_delta"]] == [("measure", 2), ("pii", -2), ("status", 1)]


def test_fingerprint_laws(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", 1.5), (3, None, 2.0)], "k int, s string, x double")
    base = AU.audit_fingerprint(Bundle(spark, {"t": df})).collect()[0]["fingerprint"]
    shuffled = df.orderBy("k", ascending=False).repartition(3)
    assert AU.audit_fingerprint(Bundle(spark, {"t": shuffled})).collect()[0]["fingerprint"] == base
    variants = [
        df.union(df.limit(1)),
        df.where("k < 3"),
        spark.createDataFrame([(1, "A", None), (2, "b", 1.5), (3, None, 2.0)], "k int, s string, x double"),
        spark.createDataFrame([(1, "a", None), (2, "b ", 1.5), (3, None, 2.0)], "k int, s string, x double"),
        spark.createDataFrame([(1, None, None), (2, "b", 1.5), (3, None, 2.0)], "k int, s string, x double"),
    ]
    for v in variants:
        assert AU.audit_fingerprint(Bundle(spark, {"t": v})).collect()[0]["fingerprint"] != base


def test_what_follows_an_object_makes_a_line_invalid(spark):
    lines = ['{"source": "a"}', ' {"source": "b"} ', '{"source": "c"} junk', '{"source": "d"}]', '{"source": "e"}}',
             '{"source": "f"},{"source": "g"}', '{"source": "h"},"x":1', "null", "3"]
    log = spark.createDataFrame(list(enumerate(lines)), "seq bigint, line string")
    assert {r["source"] for r in H.history_tail(log).collect()} == {"a", "b"}


def test_analysis_writes_every_artifact_and_keeps_nothing_cached(spark, sf_small, tmp_path):
    spark.conf.set("spark.tablesleuth.outputDir", str(tmp_path))
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    try:
        report = jobs.analyze_bundle(spark, sf_small).collect()
    finally:
        spark.conf.unset("spark.tablesleuth.outputDir")
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached
    out = str(tmp_path / "analysis_outputs")
    assert len(report) == 12 == spark.read.csv(f"{out}/quality_report", header=True).count()
    for name, query in (("roles", jobs.column_roles), ("checks", jobs.constraint_violations)):
        written, expected = spark.read.json(f"{out}/{name}"), query(spark, sf_small)
        assert written.count() == expected.count(), name
    metrics = {r["name"]: r["value"] for r in spark.read.json(f"{out}/metrics").collect()}
    for query in (jobs.metric_rows, jobs.metric_sum, jobs.metric_null_ratio):
        [row] = query(spark, sf_small).collect()
        assert abs(metrics[row["name"]] - row["value"]) < 1e-3
    assert spark.read.json(f"{out}/drift").collect()[0]["has_previous"]
    assert spark.read.json(str(tmp_path / "audit_ledger")).count() == 1
