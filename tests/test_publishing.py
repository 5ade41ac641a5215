"""Clean and redacted copies and the monthly trend. All names, addresses and numbers are made up for the tests."""

import os

import pytest

from pyspark.sql import functions as F

from tablesleuth.operators import publishing, trend
from tablesleuth.plans import jobs


@pytest.fixture
def output(spark, tmp_path):
    spark.conf.set("spark.tablesleuth.outputDir", str(tmp_path))
    yield tmp_path
    spark.conf.unset("spark.tablesleuth.outputDir")


def test_contacts_are_hidden_and_the_rest_stays(spark):
    cases = {
        "write to jörg.m+x@büro.example.org, now": "write to [REDACTED], now",
        "a@b.com-x@c.de": "[REDACTED][REDACTED]",
        "call (555) 123-4567 or 555-123-4567.": "call [REDACTED] or [REDACTED].",
        "ssn 123-45-6789, card 1234 5678-9012 3456": "ssn [REDACTED], card [REDACTED]",
        "1555-123-4567 555-123-45678 a@b x@y.c 555-1234": "1555-123-4567 555-123-45678 a@b x@y.c 555-1234",
        "x" * 200_000: "x" * 200_000,
        "": "", None: None}
    rows = spark.createDataFrame([(k,) for k in cases], "text string").select("text", publishing.without_contacts(F.col("text")))
    assert {r[0]: r[1] for r in rows.collect()} == cases


def test_redacted_tables_keep_ids(spark):
    table = spark.createDataFrame([(1, "a@b.com", "Ann", "mail a@b.com", 5), (2, None, None, "none", None)],
                                  "n int, mail_id string, name string, note string, age int")
    assert [tuple(r) for r in publishing.redacted(table, {"name", "age", "mail_id"}).collect()] == [
        (1, "a@b.com", "[REDACTED]", "mail [REDACTED]", "[REDACTED]"), (2, None, None, "none", None)]
    report = {r["column"]: (r["sensitive"], r["values"], r["redacted"])
              for r in publishing.redaction_report(table, "t", {"name", "age", "mail_id"}).collect()}
    assert report == {"n": (False, 2, 0), "mail_id": (False, 1, 0), "name": (True, 1, 1), "note": (True, 2, 1), "age": (True, 1, 1)}


def test_cleaned_purchases(spark):
    rows = [(1, "$1,200.50", " Open "), (1, "$1,200.50", " Open "), (2, "n/a", " "), (3, "twelve", "NULL"),
            (4, "inf", "a  b"), (5, None, None), (6, "$$3", "x")]
    clean = publishing.cleaned(spark.createDataFrame(rows, "purchase_id long, amount string, order_status string"), "purchases")
    assert sorted(map(tuple, publishing.clean_values(clean).collect())) == [
        (1, 1200.5, "Open"), (2, None, None), (3, None, None), (4, None, "a  b"), (5, None, None), (6, None, "x")]
    assert {tuple(r) for r in publishing.quarantine(clean, "purchases").collect()} == {
        ("purchases", "3", "amount", "twelve"), ("purchases", "6", "amount", "$$3")}
    report = {r["column"]: tuple(r)[2:] for r in publishing.cleaning_report(clean, "purchases").collect()}
    assert report == {"purchase_id": ("bigint", 6, 0, 0, 0), "amount": ("double", 6, 5, 2, 2), "order_status": ("string", 6, 3, 2, 0)}


def test_copies_of_the_bundle_are_written(spark, sf_small, output):
    hidden = {(r["table"], r["column"]): r for r in jobs.redacted_export(spark, sf_small).collect()}
    [copy] = (output / "redacted").iterdir()
    customers = spark.read.parquet(f"{copy}/customers.parquet")
    assert hidden["customers", "email"]["sensitive"] and not hidden["purchases", "purchase_id"]["sensitive"]
    assert customers.where("email != '[REDACTED]' or customer_name != '[REDACTED]'").count() == 0
    report = {(r["table"], r["column"]): r for r in jobs.publish_clean_bundle(spark, sf_small).collect()}
    [copy] = (output / "clean_bundle").iterdir()
    kept = {r["table"]: r["distinct_rows"] for r in jobs.duplicate_rows(spark, sf_small).collect()}
    for name, rows in kept.items():
        table = spark.read.parquet(f"{copy}/{name}.parquet")
        assert table.count() == rows == report[name, table.columns[0]]["rows"]
    assert spark.read.parquet(f"{copy}/quarantine.parquet").count() == sum(r["quarantined"] for r in report.values())


def test_monthly_quality(spark):
    rows = [("2024-01-05", "12", 1), ("2024-01-06", None, 1), ("2024-03-01", "7.5", None), ("2024-03-02", "word", 2), (None, None, 3)]
    table = spark.createDataFrame(rows, "day string, price string, n int")
    found = {(r["column"], str(r["month"])[:7]): tuple(r)[3:] for r in trend.monthly_quality(
        trend.monthly_classes(table, "t", F.to_timestamp_ntz("day"))).collect()}
    assert found["price", "2024-01"] == (2, 50.0, 0.0, None)
    assert found["price", "2024-03"] == (2, 0.0, 50.0, -50.0)
    assert found["price", "None"] == (1, 100.0, None, None)
    assert found["n", "2024-03"] == (2, 50.0, None, 50.0)


def test_monthly_trend_counts_every_row(spark, sf_small):
    rows = {}
    for r in jobs.monthly_quality_trend(spark, sf_small).collect():
        rows[r["table"], r["column"]] = rows.get((r["table"], r["column"]), 0) + r["rows"]
    for name in ("customers", "purchases", "purchase_lines", "payments", "inbox_messages"):
        table = spark.read.parquet(os.path.join(sf_small, f"{name}.parquet"))
        assert {rows[name, c] for c in table.columns} == {table.count()}
    assert len({t for t, _ in rows}) == 5 and ("purchase_lines", "time") not in rows
