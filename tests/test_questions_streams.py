import datetime as dt
import os

from pyspark import TaskContext
from pyspark.sql import functions as F

from tablesleuth.plans import jobs
from tablesleuth.streaming import monitors as ST


def _mail(spark):
    # Made-up mail for the test: a repeated delivery, the mailbox's own address, CRLF bodies.
    rows = [
        ("m1", "Ann@Example.com ", "hi", "Hello\r\n  How many stores do we have?  \r\nThanks", "2024-01-02 10:00:00"),
        ("m1", "ann@example.com", "hi", "Hello\r\n  How many stores do we have?  \r\nThanks", "2024-01-03 10:00:00"),
        ("m2", "agent@corp.example", "loop", "auto reply", "2024-01-02 11:00:00"),
        ("m3", "bob@example.com", "Top sellers", "\n\nshow top 7 products by revenue\nbye", "2024-01-01 09:00:00"),
        ("m4", "eve@example.com", None, "   ", "2024-01-04 09:00:00"),
        ("m5", "eve@example.com", "x", "Customer id: 100001 details please", "2024-01-05 09:00:00"),
        ("m6", "eve@example.com", "x", "Which customers have more than 12 orders?", "2024-01-05 09:00:00"),
    ]
    return spark.createDataFrame(rows, "message_id string, sender string, subject string, body string, received_at string") \
        .withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))


def test_arrival_monitor_equals_batch(spark, sf_small, tmp_path):
    purchases = spark.read.parquet(os.path.join(sf_small, "purchases.parquet"))
    purchases.repartition(4).write.parquet(str(tmp_path / "p"))
    q = ST.start_arrival_monitor(spark, ST.stream_source(spark, str(tmp_path / "p")), str(tmp_path / "s"),
                                 str(tmp_path / "c"))
    q.awaitTermination()
    got = sorted(tuple(r) for r in ST.read_arrival_sink(spark, str(tmp_path / "s")).collect())
    exp = sorted(tuple(r) for r in purchases.groupBy("channel", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)), F.min("created_at"), F.max("created_at")).collect())
    assert got == exp


def test_mailbox_sink_holds_every_message_once(spark, tmp_path):
    # made-up mail: repeats within a batch, in a later batch and after a restart
    at = lambda day: dt.datetime(2025, 3, day)
    batches = [[("a", "X@y.z ", "one?", at(5)), ("a", "x@y.z", "one?", at(4)), ("b", "x@y.z", "two?", at(5)), ("me", "agent@corp.example", "own", at(1))],
               [("b", "x@y.z", "two?", at(2)), ("c", "x@y.z", "three?", at(9)), ("a", "x@y.z", "one?", at(8))],
               [("a", "x@y.z", "one?", at(3)), ("b", "x@y.z", "two?", at(7))]]
    sink, source = str(tmp_path / "sink"), tmp_path / "in"
    schema = "message_id string, sender string, body string, received_at timestamp_ntz, subject string"
    for rows in batches:
        spark.createDataFrame([(*r, None) for r in rows], schema).coalesce(1).write.mode("append").parquet(str(source))
        ST.start_mailbox_stream(spark, ST.stream_source(spark, str(source)), sink, str(tmp_path / "c")).awaitTermination()
    written = [r["message_id"] for r in spark.read.parquet(sink).where("kind = 'question'").collect()]
    assert sorted(written) == ["a", "b", "c"]
    found = {r["message_id"]: (r["sender"], r["received_at"], r["question"]) for r in ST.read_mailbox_sink(spark, sink).collect()}
    assert found == {"a": ("x@y.z", at(3), "one?"), "b": ("x@y.z", at(2), "two?"), "c": ("x@y.z", at(9), "three?")}


def test_arrival_cadence_follows_the_sink(spark, tmp_path):
    at = lambda day: dt.datetime(2025, 3, day, 12)
    web, shop = [1, 3, 5, 7, 7, 30], [1, 2, 4]
    rows = [("web", at(d)) for d in web] + [("shop", at(d)) for d in shop] + [("phone", at(1))]
    spark.createDataFrame(rows, "channel string, created_at timestamp_ntz").repartition(3).write.parquet(str(tmp_path / "in"))
    source = ST.stream_source(spark, str(tmp_path / "in"), max_files=1)
    ST.start_arrival_monitor(spark, source, str(tmp_path / "s"), str(tmp_path / "c"), str(tmp_path / "checks")).awaitTermination()
    found = {r["channel"]: r for r in ST.read_arrival_cadence(spark, str(tmp_path / "checks")).collect()}
    assert (found["web"]["inferred_gap_days"], found["web"]["lag_days"], found["web"]["stopped"]) == (2.0, 23.0, False)
    assert (found["shop"]["inferred_gap_days"], found["shop"]["silent_days"], found["shop"]["stopped"]) == (1.5, 26, True)
    assert not found["phone"]["signal"] and not found["phone"]["stopped"]


def test_arrival_cadence_is_spread_over_tasks(spark, tmp_path, monkeypatch):
    measured = ST.arrival_cadence
    task = F.udf(lambda channel: TaskContext.get().taskAttemptId(), "long")
    monkeypatch.setattr(ST, "arrival_cadence", lambda arrivals: measured(arrivals).withColumn("task", task("channel")))
    rows = [(f"channel {i}", dt.datetime(2025, 3, day)) for i in range(12) for day in (1, 2, 4)]
    spark.createDataFrame(rows, "channel string, created_at timestamp_ntz").write.parquet(str(tmp_path / "in"))
    checks = str(tmp_path / "checks")
    ST.start_arrival_monitor(spark, ST.stream_source(spark, str(tmp_path / "in")), str(tmp_path / "s"), str(tmp_path / "c"), checks).awaitTermination()
    found = ST.read_arrival_cadence(spark, checks).collect()
    assert len(found) == 12 and len({r["task"] for r in found}) > 1


def test_mailbox_stream_reads_a_folder_of_parts(spark, sf_small, tmp_path):
    table = spark.read.parquet(f"{sf_small}/inbox_messages.parquet")
    table.repartition(3).write.parquet(str(tmp_path / "inbox_messages.parquet"))
    whole = {tuple(r) for r in jobs.mailbox_question_stream(spark, sf_small).collect()}
    assert {tuple(r) for r in jobs.mailbox_question_stream(spark, str(tmp_path)).collect()} == whole


def test_payment_coverage_counts_every_payment(spark, sf_small):
    rows = jobs.payment_coverage(spark, sf_small).collect()
    assert sum(r["payment_rows"] for r in rows) == spark.read.parquet(f"{sf_small}/payments.parquet").count()
