"""Running totals over groups that may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(df: DataFrame, groups: list[str], order: list[str], value: Column, name: str,
                       buckets: int = 256, ranges: Column | None = None) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows before this one in its group.

    The order inside a group is a fixed pseudo-random one (a hash of ``order``,
    ties by ``order`` itself), so it does not depend on partitions. Each group is
    cut into ``buckets`` ranges of that order; only ranges are sorted, and their
    offsets come from one small sum per range, so no group has to fit into a task.
    Null groups are groups of their own. ``ranges`` gives the number of each row's
    range when the rows have to follow ``order`` itself; it must rise with ``order``.
    """
    value = F.coalesce(value.cast("long"), F.lit(0))
    ranges = F.pmod(F.xxhash64(*order), F.lit(buckets)) if ranges is None else ranges
    ranged = df.withColumn("__range", ranges.cast("int"))
    sums = ranged.groupBy(*groups, "__range").agg(F.sum(value).alias("__sum"))
    before = Window.partitionBy(*groups).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*[F.col(g).alias(f"__key{i}") for i, g in enumerate(groups)],
                         F.col("__range").alias("__start_range"),
                         F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__start"))
    same = F.col("__range") == F.col("__start_range")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"__key{i}"))
    inside = (Window.partitionBy(*groups, "__range").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.join(starts, same)
            .withColumn(name, F.col("__start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("__range", "__start_range", "__start", *[f"__key{i}" for i in range(len(groups))]))
