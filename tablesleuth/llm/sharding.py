"""Weighted rendezvous hashing of records over shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesleuth.llm.running import with_running_total


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) that wins ``key``.

    Each shard draws an exponential waiting time from a hash of (key, shard),
    at a rate equal to its weight; the shortest wait wins. A shard's expected
    share is its share of all weights. Another shard only takes over the keys
    for which its own wait is the shortest, so no record moves between the old
    ones. Null keys are one key. Weights must be above zero.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("shards need weights above zero")

    def draw(weight: Column, shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / weight).alias("wait"), shard.alias("shard"))

    return F.array_min(F.transform(F.array(*[F.lit(float(w)) for w in weights]), draw))["shard"].cast("int")


def assign_shards(records: DataFrame, key: str, weights: Sequence[float], order: Sequence[str] = (),
                  position: str | None = None) -> DataFrame:
    """``records`` with their ``shard`` and a gapless ``slot`` in it, from 0.

    ``order`` names further columns that tell records with one key apart; equal
    rows share a run of slots. Columns named ``shard`` or ``slot`` are replaced.
    An empty table stays empty. With ``position``, a column from 0 to 1, the slots
    of every shard follow it; records without a position come last.
    """
    placed = records.withColumn("shard", rendezvous_shard(F.col(key), weights))
    if position is None:
        return with_running_total(placed.drop("slot"), ["shard"], [key, *order], F.lit(1), "slot")
    placed = placed.withColumn("__unplaced", F.col(position).isNull())
    placed = with_running_total(placed.drop("slot"), ["shard"], ["__unplaced", position, key, *order], F.lit(1), "slot",
                              ranges=F.coalesce(F.floor(F.col(position) * 256), F.lit(257)))
    return placed.drop("__unplaced")
