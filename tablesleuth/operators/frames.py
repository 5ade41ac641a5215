"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import written


def col_of(name: str) -> Column:
    """Column reference that tolerates dots and blanks in names."""
    return F.col("`" + name.replace("`", "``") + "`")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def fmt_fixed(c: Column, digits: int) -> Column:
    """Fixed-point text with half-to-even rounding and no thousands separator."""
    return F.format_string(f"%.{digits}f", F.bround(c.cast("decimal(38,18)"), digits).cast("double"))


#: Widths that ranges may have, in bits, and the mean number of rows that a range should not exceed.
RANGE_BITS = tuple(range(8, 61, 4))
RANGE_ROWS = 1_000_000


def with_ranges(df: DataFrame, keys: tuple[str, ...], value: Column) -> DataFrame:
    """Adds ``range``, a whole number that rises with the whole number ``value``.

    For every ``keys`` the ranges are as wide as possible while those in use hold RANGE_ROWS rows on
    average, so their number follows the data, and a few far-off values don't make the others share one.
    """
    used = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), *[
        F.approx_count_distinct(F.shiftright(value, bits)).alias(f"__{bits}") for bits in RANGE_BITS])
    fits = [F.when(F.col("__n") <= RANGE_ROWS * F.col(f"__{bits}"), bits) for bits in reversed(RANGE_BITS)]
    widths = F.broadcast(used.select(*keys, F.coalesce(*fits, F.lit(RANGE_BITS[0])).alias("__bits")))  # one row per key
    placed = df.withColumn("__value", value)
    placed = placed.join(widths, list(keys)) if keys else placed.join(widths)
    return placed.withColumn("range", F.expr("shiftright(__value, __bits)")).drop("__value", "__bits")


def global_rank(df: DataFrame, order: list[Column]) -> DataFrame:
    """Adds ``rank``: the place of each row, from 1, when all are sorted by ``order``.

    Spark cuts the rows into ranges of the whole order, so equal first keys spread over several
    tasks. The sorted rows are written once; each range starts after the rows of those before it.
    """
    placed = written(df.orderBy(*order).withColumn("__at", F.monotonically_increasing_id()))
    task = F.shiftright("__at", 33)  # the lower bits count the rows of a task
    sizes = placed.groupBy(task.alias("__task")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__task", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    at = F.col("__at") - F.shiftleft("__task", 33)
    return (placed.withColumn("__task", task).join(F.broadcast(starts), "__task")
            .withColumn("rank", (F.col("__start") + at + 1).cast("int")).drop("__at", "__task", "__start"))
