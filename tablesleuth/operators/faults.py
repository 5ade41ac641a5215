"""Damaged copies of tables, to see whether quality checks and link inference notice.

Every key draws a number from a seeded hash, so the same seed and rows give the
same faults in any order, all copies of a row fare alike, and each task decides
on its own rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import col_of, union_all

DRAWS = 1_000_000


class CellFault(NamedTuple):
    """Sets ``column`` of ``table`` to ``value`` where the key's draw for that column is in [low, high)."""
    name: str
    table: str
    column: str
    value: str | None
    low: float
    high: float


# Faults of one column share its draw, so those with separate ranges never meet in a cell.
QUALITY_FAULTS = (
    CellFault("null_name", "customers", "customer_name", None, 0.0, 0.25),
    CellFault("stale_date", "customers", "created_at", "2014-01-01 00:00:00", 0.0, 0.10),
    CellFault("null_amount", "purchases", "amount", None, 0.0, 0.30),
    CellFault("bad_amount", "purchases", "amount", "unknown", 0.30, 0.36),
    CellFault("bad_date", "payments", "paid_at", "not-a-date", 0.0, 0.05),
)
REPEATED_SHARE = {"purchases": 0.04}
ORPHAN_SHARE = 0.08
FAULT_SCHEMA = ("table", "fault", "row_id", "column", "before", "after")


def draw(key: Column, purpose: str, seed: int) -> Column:
    """A number in [0, 1) for each key; null for a null key."""
    return F.when(key.isNotNull(), F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), key), F.lit(DRAWS)) / DRAWS)


def _hit(fault: CellFault, key: Column, seed: int) -> Column:
    number = draw(key, f"{fault.table}.{fault.column}", seed)
    return (number >= fault.low) & (number < fault.high)


def damage_cells(df: DataFrame, table: str, seed: int = 42, faults: Iterable[CellFault] = QUALITY_FAULTS,
                 repeated: float = 0.0) -> DataFrame:
    """``df`` with the faults of ``table``; a ``repeated`` share of its keys (first column) gets one more row."""
    key, out = col_of(df.columns[0]), df
    for fault in (f for f in faults if f.table == table):
        out = out.withColumn(fault.column, F.when(_hit(fault, key, seed), F.lit(fault.value)).otherwise(col_of(fault.column)))
    if not repeated:
        return out
    return out.unionByName(out.where(draw(key, f"{table} repeat", seed) < repeated).dropDuplicates([df.columns[0]]))


def list_faults(df: DataFrame, table: str, seed: int = 42, faults: Iterable[CellFault] = QUALITY_FAULTS,
                repeated: float = 0.0) -> DataFrame:
    """What :func:`damage_cells` does to ``df``: one row for each fault and key, with the cell before and after."""
    key = col_of(df.columns[0])
    parts = [df.where(_hit(f, key, seed)).groupBy(key.cast("bigint").alias("row_id"))
             .agg(F.min(col_of(f.column).cast("string")).alias("before"))
             .select(F.lit(table).alias("table"), F.lit(f.name).alias("fault"), "row_id", F.lit(f.column).alias("column"),
                     "before", F.lit(f.value).cast("string").alias("after"))
             for f in faults if f.table == table]
    if repeated:
        none = F.lit(None).cast("string")
        parts.append(df.where(draw(key, f"{table} repeat", seed) < repeated).select(key.cast("bigint").alias("row_id")).distinct()
                     .select(F.lit(table).alias("table"), F.lit("repeat").alias("fault"), "row_id", none.alias("column"),
                             none.alias("before"), none.alias("after")))
    return union_all(parts)


def orphan_purchases(purchases: DataFrame, customers: DataFrame, seed: int = 42, share: float = ORPHAN_SHARE) -> DataFrame:
    """``purchases`` with ``customer_after``: for a ``share`` of those with a customer, an id above all
    that either table uses; null for the others."""
    used = customers.select("customer_id").unionByName(purchases.select("customer_id")) \
        .agg(F.coalesce(F.max("customer_id"), F.lit(0)).cast("bigint").alias("__last"))
    chosen = F.col("customer_id").isNotNull() & (draw(F.col("purchase_id"), "orphan", seed) < share)
    new_id = F.col("__last") + 1 + F.pmod(F.xxhash64(F.lit(seed), F.col("purchase_id")), F.lit(DRAWS))
    return purchases.crossJoin(F.broadcast(used)).withColumn("customer_after", F.when(chosen, new_id)).drop("__last")


def keyless_sessions(customers: DataFrame, seed: int = 42) -> DataFrame:
    """A table of noise with a row for each customer and few different values, so that no column is a key."""
    def number(purpose: str, below: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), F.col("customer_id")), F.lit(below))
    hours = F.make_dt_interval(hours=number("time", 240).cast("int"))
    return customers.select(
        F.substring(F.lit("ABCD"), (number("session", 4) + 1).cast("int"), F.lit(1)).alias("session"),
        (number("metric", 100) / 10).alias("metric"),
        F.date_format(F.lit("2024-01-01 00:00:00").cast("timestamp_ntz") + hours, "yyyy-MM-dd HH:mm:ss").alias("event_time"))
