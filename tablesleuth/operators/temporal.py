"""Timestamp cadence: gaps between event times, regularity, lag of the newest
value, quality points, and late arrivals.

Nothing is ordered in a single task: values are cut into ranges whose width follows
the data (:func:`.frames.with_ranges`), each range is ordered on its own, and only one
row per range is ordered to carry the end of each range into the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..bundle import Bundle
from ..functions.text import to_timestamp_value
from ..session import written
from .frames import col_of, union_all, with_ranges

MICROS_PER_DAY = 86_400_000_000.0

# Expected cadence units in days.
CADENCE_UNITS_DAYS = {
    "second": 1 / 86400, "minute": 1 / 1440, "hour": 1 / 24, "half-day": 0.5, "day": 1.0,
    "week": 7.0, "month": 30.4375, "quarter": 91.3125, "year": 365.25,
}


def expected_gap_days(value: float, unit: str) -> float:
    return float(value) * CADENCE_UNITS_DAYS[unit]


def time_values(bundle: Bundle, columns: list[tuple[str, str]]) -> DataFrame:
    """``(table, column, ts)`` for every row whose value reads as a time."""
    parts = []
    for t, c in columns:
        df = bundle[t]
        ts = to_timestamp_value(col_of(c), df.schema[c].dataType)
        if ts is None:
            continue
        parts.append(df.select(F.lit(t).alias("table"), F.lit(c).alias("column"), ts.alias("ts")).where(F.col("ts").isNotNull()))
    if not parts:
        return bundle.spark.createDataFrame([], "table string, column string, ts timestamp_ntz")
    return union_all(parts)


def distinct_times(values: DataFrame) -> DataFrame:
    return values.groupBy("table", "column", "ts").agg(F.count(F.lit(1)).alias("n"))


def event_gaps(distinct: DataFrame, keys: tuple[str, ...] = ("table", "column")) -> DataFrame:
    """Gap in days from each distinct time ``ts`` of ``keys`` to the previous one."""
    d = with_ranges(distinct.select(*keys, "ts"), keys, _micros("ts"))
    within = d.withColumn("prev", F.lag("ts").over(Window.partitionBy(*keys, "range").orderBy("ts")))
    last = d.groupBy(*keys, "range").agg(F.max("ts").alias("last"))
    carried = last.select(*keys, "range", F.lag("last").over(Window.partitionBy(*keys).orderBy("range")).alias("before"))
    out = within.join(carried, [*keys, "range"]).select(*keys, "ts", F.coalesce("prev", "before").alias("previous_ts"))
    return out.where(F.col("previous_ts").isNotNull()).withColumn(
        "gap_days", F.expr("timestampdiff(MICROSECOND, previous_ts, ts)") / F.lit(MICROS_PER_DAY))


def _micros(column: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {column})")


def median_gaps(lengths: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Exact median of ``gap_days`` (each ``f`` times) per ``keys``, by selection of the middle ranks.

    Lengths are counted in ranges of about one percent; only the ranges that hold a middle
    rank are ordered. All gaps together are no longer than the time they span, so a range has few different
    lengths, however many rows there are.
    """
    ranged = lengths.withColumn("range", F.floor(F.log2("gap_days") * 64))
    own = Window.partitionBy(*keys)
    up_to = own.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    counted = ranged.groupBy(*keys, "range").agg(F.sum("f").alias("n")).select(
        *keys, "range", (F.sum("n").over(up_to) - F.col("n")).alias("before"), F.sum("n").over(up_to).alias("after"),
        F.floor((F.sum("n").over(own) - 1) / 2).alias("low"), F.floor(F.sum("n").over(own) / 2).alias("high"))
    middle = counted.where((F.col("before") <= F.col("high")) & (F.col("after") > F.col("low")))
    inside = Window.partitionBy(*keys, "range").orderBy("gap_days").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.join(F.broadcast(middle), [*keys, "range"]).withColumn("end", F.col("before") + F.sum("f").over(inside))
    at = lambda rank: F.min(F.when(F.col("end") > F.col(rank), F.col("gap_days")))
    return placed.groupBy(*keys).agg(((at("low") + at("high")) / 2).alias("median_gap"))


def cadence(distinct: DataFrame, keys: tuple[str, ...] = ("table", "column"), expected_gap: float | None = None) -> DataFrame:
    """Cadence of the times ``ts`` (each ``n`` times) of every ``keys``: how many there are, median gap,
    regularity, lag of the newest one and the points they earn. ``signal`` is false with under three values or no gap."""
    counts = distinct.groupBy(*keys).agg(
        F.sum("n").alias("values"), F.max("ts").alias("newest"), F.max_by("n", "ts").alias("newest_n"))
    # read by three steps below
    lengths = written(event_gaps(distinct, keys).groupBy(*keys, "gap_days").agg(F.count(F.lit(1)).alias("f"), F.max("ts").alias("mts")))
    total = lambda value: F.sum(value * F.col("f")) / F.sum("f")
    gap = F.col("gap_days")
    j = counts.join(lengths.groupBy(*keys).agg(
        F.sum("f").alias("n_gaps"), total(gap).alias("mean_gap"), total(gap * gap).alias("mean_sq"),
        F.max_by("gap_days", "mts").alias("last_gap")), list(keys), "left").join(median_gaps(lengths, keys), list(keys), "left")
    sd_gap = F.sqrt(F.greatest(F.lit(0.0), F.col("mean_sq") - F.col("mean_gap") ** 2))
    regularity = F.greatest(F.lit(0.0), 1 - F.least(sd_gap / F.greatest(F.col("mean_gap"), F.lit(1e-6)), F.lit(2.0)) / 2)
    lag = F.when(F.col("newest_n") >= 2, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), F.coalesce("last_gap", F.lit(0.0))))
    expected = F.lit(float(expected_gap)) if expected_gap and expected_gap > 0 else F.col("median_gap")
    measures = j.select(
        *keys, ((F.col("values") >= 3) & F.col("n_gaps").isNotNull()).alias("signal"), F.col("values").cast("bigint").alias("values"),
        F.col("median_gap").alias("inferred_gap_days"), expected.alias("expected_gap_days"), regularity.alias("regularity"),
        lag.alias("lag_days")).withColumn("lag_ratio", F.col("lag_days") / F.greatest("expected_gap_days", F.lit(1e-6)))
    points = (F.col("regularity") - 0.5) * 10 - F.least(F.lit(8.0), F.greatest(F.lit(0.0), F.col("lag_ratio") - 1.75) * 1.5)
    signal = F.col("signal")
    return measures.select(
        *keys, signal, "values", *[F.when(signal, F.col(c)).alias(c) for c in
                                   ("inferred_gap_days", "expected_gap_days", "regularity", "lag_days", "lag_ratio")],
        F.when(signal, F.least(F.lit(10.0), F.greatest(F.lit(-10.0), points))).otherwise(0.0).alias("adjustment_points"))


def temporal_adjustment(bundle: Bundle, columns: list[tuple[str, str]], expected_gap: float | None = None) -> DataFrame:
    """Cadence of every time column; one without readable times has no signal.

    Times are read from the tables once, as texts are slow to read.
    """
    meta = bundle.spark.createDataFrame(columns or [], "table string, column string")
    distinct = written(distinct_times(time_values(bundle, columns)))
    found = meta.join(cadence(distinct, expected_gap=expected_gap), ["table", "column"], "left")
    return found.fillna({"signal": False, "values": 0, "adjustment_points": 0.0})


def late_arrivals(purchases: DataFrame, id_col: str = "purchase_id", ts_col: str = "created_at",
                  threshold_hours: float = 24.0) -> DataFrame:
    """Rows created more than ``threshold_hours`` before the newest creation time
    among rows registered earlier (smaller id).

    Each range of ids has its own running maximum; the maxima of all earlier ranges are carried in.
    """
    p = with_ranges(purchases.groupBy(id_col).agg(F.max(ts_col).alias(ts_col)), (), F.col(id_col))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    newest = p.groupBy("range").agg(F.max(ts_col).alias("newest"))
    carried = newest.select("range", F.max("newest").over(earlier(Window.orderBy("range"))).alias("before"))
    high_water = F.greatest(F.max(ts_col).over(earlier(Window.partitionBy("range").orderBy(id_col))), F.col("before"))
    hours = F.expr(f"timestampdiff(MICROSECOND, {ts_col}, high_water)") / F.lit(3_600_000_000.0)
    return (p.join(carried, "range").withColumn("high_water", high_water)
            .select(id_col, ts_col, "high_water", hours.alias("lateness_hours")).where(F.col("lateness_hours") > threshold_hours))


# Reference SQL (DuckDB): late arrivals with a global running maximum.
LATE_ARRIVALS_SQL = """
WITH p AS (SELECT purchase_id, MAX(created_at) AS created_at FROM purchases GROUP BY purchase_id),
h AS (SELECT purchase_id, created_at,
             MAX(created_at) OVER (ORDER BY purchase_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
      FROM p)
SELECT purchase_id, created_at, high_water,
       date_diff('microsecond', created_at, high_water) / 3600000000.0 AS lateness_hours
FROM h WHERE date_diff('microsecond', created_at, high_water) / 3600000000.0 > 24
"""

# Reference SQL (DuckDB): gaps between distinct purchase times by a global lag.
PURCHASE_EVENT_GAPS_SQL = """
WITH d AS (
  SELECT 'purchases' AS "table", 'created_at' AS "column", created_at AS ts FROM purchases WHERE created_at IS NOT NULL
  UNION SELECT 'purchases', 'updated_at', updated_at FROM purchases WHERE updated_at IS NOT NULL
), g AS (SELECT "table", "column", ts, LAG(ts) OVER (PARTITION BY "table", "column" ORDER BY ts) AS previous_ts FROM d)
SELECT "table", "column", ts, previous_ts, date_diff('microsecond', previous_ts, ts) / 86400000000.0 AS gap_days
FROM g WHERE previous_ts IS NOT NULL
"""
