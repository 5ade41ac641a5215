"""Gaps, medians, cadence and global ranks against plain Python."""

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tablesleuth.bundle import Bundle
from tablesleuth.operators import frames, temporal

START = dt.datetime(2024, 1, 1)


def times(rng, n):
    found = [START + dt.timedelta(seconds=rng.randrange(10**7), microseconds=rng.choice([0, 250_000])) for _ in range(n)]
    return found + found[:n // 5] + [dt.datetime(1970, 1, 1), dt.datetime(9998, 5, 5)]


@pytest.fixture(params=[1_000_000, 3])
def small_ranges(request, monkeypatch):
    monkeypatch.setattr(frames, "RANGE_ROWS", request.param)


def measures(values, expected=None):
    """The cadence measures as they are defined, over all values in memory."""
    values = sorted(values)
    gaps = [(b - a) / dt.timedelta(days=1) for a, b in zip(values, values[1:]) if b > a]
    if len(values) < 3 or not gaps:
        return (False, len(values), *[None] * 5, 0.0)
    usual = statistics.median(gaps)
    wanted = expected or usual
    regularity = max(0, 1 - min(statistics.pstdev(gaps) / max(statistics.fmean(gaps), 1e-6), 2) / 2)
    lag = (values[-1] - values[-2]) / dt.timedelta(days=1)
    ratio = lag / max(wanted, 1e-6)
    points = max(-10, min(10, (regularity - 0.5) * 10 - min(8, max(0, ratio - 1.75) * 1.5)))
    return (True, len(values), usual, wanted, regularity, lag, ratio, points)


@pytest.mark.parametrize("expected", [None, 7.0])
def test_cadence_of_every_column(spark, small_ranges, expected):
    rng = random.Random(3)
    columns = {"a": times(rng, 301), "b": times(rng, 40)[:-2], "c": [START, START + dt.timedelta(days=1)], "d": [],
               "e": [START] * 5, "f": [START + dt.timedelta(days=k) for k in range(9)] + [START + dt.timedelta(days=8)]}
    bundle = Bundle(spark, {name: spark.createDataFrame([(v,) for v in values], "ts timestamp_ntz") for name, values in columns.items()})
    found = temporal.temporal_adjustment(bundle, [(name, "ts") for name in columns], expected).collect()
    assert len(found) == len(columns)
    for row in found:
        numbers = [[math.nan if x is None else x for x in line] for line in (tuple(row)[2:], measures(columns[row["table"]], expected))]
        assert numbers[0] == pytest.approx(numbers[1], rel=1e-7, abs=1e-7, nan_ok=True), row["table"]


def test_gaps_across_ranges(spark, small_ranges):
    values = times(random.Random(9), 200)
    rows = spark.createDataFrame([("t", "c", v, 1) for v in set(values)], "table string, column string, ts timestamp_ntz, n int")
    found = {r["ts"]: (r["previous_ts"], r["gap_days"]) for r in temporal.event_gaps(rows).collect()}
    ordered = sorted(set(values))
    assert found == {b: (a, pytest.approx((b - a) / dt.timedelta(days=1))) for a, b in zip(ordered, ordered[1:])}


def test_late_arrivals_with_far_off_ids(spark, small_ranges):
    rng = random.Random(1)
    rows = [(k, START + dt.timedelta(hours=k % 10**6 * 5 - rng.choice([0, 0, 0, 90]))) for k in [*range(120), 10**15]]
    found = {r["purchase_id"]: r["high_water"] for r in temporal.late_arrivals(
        spark.createDataFrame(rows, "purchase_id long, created_at timestamp_ntz")).collect()}
    expected, newest = {}, None
    for k, at in rows:
        if newest and newest - at > dt.timedelta(hours=24):
            expected[k] = newest
        newest = max(newest or at, at)
    assert found == expected and expected


def test_global_rank_spreads_equal_keys(spark):
    rows = spark.range(5000).select(F.col("id"), F.lit(1.5).alias("score")).union(spark.createDataFrame([(-1, 2.0), (-2, None)], "id long, score double"))
    found = {r["id"]: r["rank"] for r in frames.global_rank(rows.repartition(7), [F.desc("score"), F.asc("id")]).collect()}
    assert found == {-1: 1, -2: 5002} | {k: k + 2 for k in range(5000)}


def test_cadence_reads_the_tables_once(spark, capsys):
    table = spark.range(5).selectExpr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(cast(id as int)) as created_at")
    found = temporal.temporal_adjustment(Bundle(spark, {"t": table}), [("t", "created_at")])
    assert found.first()["inferred_gap_days"] == 1.0
    found.explain()
    assert "Range (" not in capsys.readouterr().out
