"""Mixing of sources to target weights along a curriculum that changes over time.

Everything here is DataFrame operations. Each source has a weight that fixes its
share of the mix and a slope that fixes when it is used: its rate at training
time t (0 to 1) is ``1 + slope * (2t - 1)`` times its average. Integrating the
rate gives the words used up to t; solving that for t gives every document the
position at which it is due.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesleuth.llm.running import with_running_total

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], slopes: Sequence[float],
                   max_repeats: int) -> DataFrame:
    """Words that the mix takes from each source.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in
    code point order, null last, take ``weights`` and ``slopes`` in turn. No
    target exceeds ``max_repeats`` times the source; what that leaves over goes
    to the other sources by weight. The sources are looked at in the order in
    which a rising level of words per weight fills them up.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]),
                                       (turn % len(values) + 1).cast("int"))
    most = F.lit(max_repeats) * F.col("source_size")
    filling = Window.orderBy(F.col("__most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("__most").over(earlier), F.lit(0)))
             / F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    leveled = (sizes.withColumn("weight", pick(weights)).withColumn("slope", pick(slopes))
               .withColumn("__most", most).withColumn("__level", level))
    reached = F.max(F.when(F.col("__level") * F.col("weight") <= F.col("__most"), F.col("__level"))).over(everything)
    return (leveled.withColumn("target", F.least(F.col("__most").cast("double"), F.col("weight") * reached))
            .select("source", "source_size", "weight", "slope", "target"))


def due_at(share: Column, slope: Column) -> Column:
    """Training time at which a source has used ``share`` of its words."""
    return 2 * share / ((1 - slope) + F.sqrt((1 - slope) * (1 - slope) + 4 * slope * share))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), slopes: Sequence[float] = (-0.5, 0.0, 0.5),
             max_repeats: int = 3, order: Sequence[str] = ("doc_id", "size")) -> DataFrame:
    """What the mix takes from every document, in no order.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words); other columns stay.
    Adds ``source_size``, ``target`` (both of its source), ``taken`` (words used,
    repeats counted) and ``position`` (0 to 1, of the first use; null when it is
    not used). A source passes over its documents in a fixed pseudo-random order
    until its target is met, so at most one document of a source is used in part.
    Slopes lie between -1 and 1. Documents without words take nothing. Equal
    rows are separate documents. Null sources are one source.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, slopes, max_repeats).withColumnRenamed("source", "__source")
    started = with_running_total(docs, ["source"], list(order), F.col("size"), "__before")
    joined = started.join(targets, F.col("source").eqNullSafe(F.col("__source")))
    goal = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0)
    part = F.least(F.greatest(goal - rounds * F.col("source_size") - F.col("__before"), F.lit(0)), F.col("size"))
    taken = (rounds * F.col("size") + part).cast("long")
    share = F.when(F.col("taken") > 0, F.least(F.col("__before") / F.col("target"), F.lit(1.0)))
    return (joined.withColumn("taken", taken).withColumn("position", due_at(share, F.col("slope")))
            .drop("__source", "__before", "weight"))


def mix_sources(docs: DataFrame, order: Sequence[str] = ("doc_id", "size"), **plan) -> DataFrame:
    """The rows of :func:`plan_mix` in training order, unused ones last."""
    return plan_mix(docs, order=order, **plan).orderBy(F.col("position").asc_nulls_last(), *order)


def training_copies(mixed: DataFrame) -> DataFrame:
    """One row per use of a document in ``mixed`` (see :func:`plan_mix`), sorted by the position at which it is due.

    A document used in part counts as a use from half of its words on.
    """
    uses = F.round(F.col("taken") / F.col("size")).cast("int")
    again = mixed.where((F.col("size") > 0) & (uses > 0)).withColumn(
        "__use", F.explode(F.sequence(F.lit(0), uses - 1)))
    # share of the source's words used when this use begins: its first share plus whole passes
    first = F.col("position") * ((1 - F.col("slope")) + F.col("slope") * F.col("position"))
    share = F.least(first + F.col("__use") * F.col("source_size") / F.col("target"), F.lit(1.0))
    return (again.withColumn("position", due_at(share, F.col("slope"))).drop("__use")
            .orderBy("position", "doc_id"))
