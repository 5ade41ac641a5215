"""Groups of documents linked by the Jaccard similarity of their word shingles.

No link is lost and no group is spelled out pair by pair:

1. Two sets with similarity t share t of the larger one, so the first
   (1 - t + EXTRA) of each, in the order of their hashes, share at least EXTRA of
   the smaller one. Only these beginnings are shuffled; texts that have too little
   of theirs in common with all others are done.
2. The sets of the rest are sorted with rare shingles first. Only as many stay as
   are needed for one common shingle (prefix filter).
3. Documents are compared with a few others that share a rare shingle, and
   linked ones merge. Once this stops reducing the pairs from different groups, all
   that are left are compared. Sizes, positions and parity sketches rule most out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesleuth.llm.components import connected_components
from tablesleuth.llm.language import pieces
from tablesleuth.llm.shingles import GRAM_BITS, shingle_sets, signatures
from tablesleuth.llm.storage import scratch_tables, stored

PERCENT = 75  # least similarity
EXTRA = 10  # percent of a set that its beginning must share beyond the first common shingle
BITS = 512  # of a set's parity sketch
HUBS, TRIES, MOST_ROUNDS = 3, 2, 12
CELL = 2000  # sets of one shingle that a task compares with as many others


def _part(size: Column | np.ndarray, percent: int):
    """``percent`` of ``size``, rounded up, in whole numbers."""
    return (size * percent + 99) // 100 if isinstance(size, np.ndarray) else F.floor((size * percent + 99) / 100)


def _beginnings(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n`` (size of its set), ``sig`` (equal for equal sets),
    ``odd`` (which of BITS slots hold an odd number of its shingles) and ``start`` (the first shingles)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in pieces(batch["text"]):
                grams, n = shingle_sets(texts)
                owner = np.repeat(np.arange(len(n)), n)
                ends = np.cumsum(n)
                slot = owner * BITS + (grams % np.uint64(BITS)).astype(np.int64)
                odd = np.packbits(np.bincount(slot, minlength=len(n) * BITS) & 1).view(np.int64)
                taken = np.where(n > 0, n - _part(n, PERCENT) + _part(n, EXTRA), 0)
                first = grams[np.arange(len(grams)) - np.repeat(ends - n, n) < taken[owner]].view(np.int64)
                yield pa.record_batch([
                    batch["doc_id"][done:done + len(n)], pa.array(n), pa.array(signatures(grams, n)),
                    pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * (BITS // 64), pa.array(odd)),
                    pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(taken)]).astype(np.int32), pa.array(first)),
                ], ["doc_id", "n", "sig", "odd", "start"])
                done += len(n)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        hashed, "doc_id long, n long, sig long, odd array<long>, start array<long>")


def _candidates(begun: DataFrame) -> DataFrame:
    """The sets (``sig``, ``n``, ``odd``, ``doc_id`` of one text) whose beginning has enough
    shingles of other texts."""
    counted = (begun.select("doc_id", F.explode("start").alias("gram"))
               .withColumn("often", F.count("*").over(Window.partitionBy("gram"))).where("often > 1")
               .groupBy("doc_id").agg(F.count("*").alias("shared")))
    needed = _part(_part(F.col("n"), PERCENT), EXTRA)  # common with any partner, however small
    return (begun.select("doc_id", "n", "sig", "odd").join(counted, "doc_id").where(F.col("shared") >= needed)
            .groupBy("sig", "n").agg(F.min("doc_id").alias("doc_id"), F.any_value("odd").alias("odd")))


def _rare_prefixes(sets: DataFrame) -> DataFrame:
    """``gram``, ``sig``, ``n`` and ``left`` (shingles of the set from this one on, rare ones first)."""
    counted = (sets.select("sig", "n", F.explode("grams").alias("gram"))
               .withColumn("often", F.count("*").over(Window.partitionBy("gram"))).where("often > 1"))
    own = Window.partitionBy("sig")
    return (counted.withColumn("left", F.count("*").over(own) + 1 - F.row_number().over(own.orderBy("often", "gram")))
            .where(F.col("left") >= _part(F.col("n"), PERCENT)).select("gram", "sig", "n", "left"))


def _may_link(one: str, other: str, bits: int) -> Column:
    """Length, position and suffix filter for two sets that have a shingle as their first common one.

    Similar sets differ in at most (1 - t) / (1 + t) of their joint size; slots in
    which their parity sketches differ hold at least one shingle of only one set.
    """
    n, m, left, right = (F.col(p + c) for c in ("n", "left") for p in (one, other))
    apart = sum((F.bit_count(F.col(one + "odd")[k].bitwiseXOR(F.col(other + "odd")[k])) for k in range(bits // 64)), F.lit(0))
    return ((100 * F.least(n, m) >= PERCENT * F.greatest(n, m))
            & ((100 + PERCENT) * F.least(left, right) >= PERCENT * (n + m))
            & ((100 + PERCENT) * apart <= (100 - PERCENT) * (n + m)))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sets reach the similarity. ``sets`` has their ``grams``."""
    full = sets.select("sig", "grams")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for one, other in zip(batch["grams"], batch["other"], strict=True):
                x, y = one.values.to_numpy(), other.values.to_numpy()
                at = np.searchsorted(x, y)
                common = int((x[np.minimum(at, len(x) - 1)] == y).sum())
                kept.append(100 * common >= PERCENT * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return (pairs.join(full.withColumnRenamed("sig", "a"), "a")
            .join(full.select(F.col("sig").alias("b"), F.col("grams").alias("other")), "b")
            .mapInArrow(verify, "a long, b long"))


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Whole sets (``grams``) of the ``wanted`` ones, once each."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in pieces(batch["text"]):
                grams, n = shingle_sets(texts)
                ends = np.concatenate([[0], np.cumsum(n)]).astype(np.int32)
                packed = pa.ListArray.from_arrays(ends, pa.array(grams.view(np.int64)))
                part = batch.slice(done, len(n))
                sets = pa.record_batch([part["sig"], part["n"], part["odd"], packed], ["sig", "n", "odd", "grams"])
                # a repeated doc_id may have brought another text along
                yield sets.filter(pa.array(part["sig"].to_numpy() == signatures(grams, n)))
                done += len(n)

    return (docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").select("sig", "n", "odd", "text")
            .mapInArrow(hashed, "sig long, n long, odd array<long>, grams array<long>"))


def _merge(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``sig``, ``part``) with parts joined by ``links`` (``a``, ``b``) made one."""
    of = lambda end: groups.select(F.col("sig").alias(end), F.col("part").alias(f"part_{end}"))
    bridges = links.join(of("a"), "a").join(of("b"), "b").select(F.col("part_a").alias("a"), F.col("part_b").alias("b"))
    joined = connected_components(bridges).select(F.col("node").alias("part"), "component")
    return stored(groups.join(joined, "part", "left").select("sig", F.coalesce("component", "part").alias("part")))


def merged_groups(prefixes: DataFrame, sets: DataFrame, linked: Callable[[DataFrame, DataFrame], DataFrame],
                  bits: int = BITS) -> DataFrame:
    """``sig`` of all sets in ``prefixes``, and ``part``, the same for all that links join.

    Sets are compared when they share a ``gram`` of ``prefixes`` (see :func:`_rare_prefixes`).
    ``sets`` has their ``sig``, their sketches of ``bits`` and what ``linked`` needs to tell which pairs are similar.
    """
    groups = stored(prefixes.select("sig", F.col("sig").alias("part")).distinct())
    before = float("inf")
    for turn in range(MOST_ROUNDS + 1):
        rows = prefixes.join(groups, "sig")
        parts = rows.groupBy("gram", "part").agg(F.count("*").alias("k"))
        open_grams = stored(parts.groupBy("gram").agg(
            F.sum("k").alias("all"), F.sum(F.col("k") * F.col("k")).alias("same"), F.count("*").alias("parts"))
            .where("parts > 1").select("gram", F.ceil(F.col("all") / CELL).cast("int").alias("cells"), ((F.col("all") * F.col("all") - F.col("same")) / 2).alias("pairs")))
        pairs = open_grams.agg(F.coalesce(F.sum("pairs"), F.lit(0))).first()[0]
        if not pairs:
            break
        rows = rows.join(open_grams.select("gram", "cells"), "gram").join(sets.select("sig", "odd"), "sig")
        other = ["sig", "n", "left", "part", "odd"]
        # what merging no longer reduces are mostly pairs of different texts
        last = pairs > 0.7 * before or turn == MOST_ROUNDS
        before = pairs
        if last:
            # a shingle's sets are cut into cells, and every two cells meet in a place of their own
            own, every = F.pmod(F.xxhash64("sig"), "cells").cast("int"), F.explode(F.sequence(F.lit(0), F.col("cells") - 1))
            partner = rows.select("gram", every.alias("cell"), own.alias("o_cell"), *[F.col(c).alias(f"o_{c}") for c in other])
            met = (rows.select("gram", own.alias("cell"), every.alias("o_cell"), *other)
                   .join(partner, ["gram", "cell", "o_cell"]).where("sig < o_sig"))
        else:
            # a few members of each shingle's documents, drawn anew in every round
            hubs = rows.groupBy("gram").agg(F.array_distinct(F.array(*[
                F.min(F.struct(F.xxhash64("sig", F.lit(turn * HUBS + k)).alias("draw"), *other)) for k in range(HUBS)])).alias("hubs"))
            met = rows.join(hubs, "gram").withColumn("hub", F.explode("hubs")).select(
                "gram", *other, *[F.col(f"hub.{c}").alias(f"o_{c}") for c in other])
        met = met.where((F.col("part") != F.col("o_part")) & _may_link("", "o_", bits))
        if last:
            chosen = met.select(F.col("sig").alias("a"), F.col("o_sig").alias("b")).distinct()
        else:
            best = F.slice(F.sort_array(F.collect_list(F.struct("k", "o_sig")), False), 1, TRIES)
            chosen = (met.groupBy("sig", "o_sig").agg(F.count("*").alias("k")).groupBy("sig").agg(best.alias("best"))
                      .select(F.col("sig").alias("a"), F.explode("best.o_sig").alias("b")))
        groups = _merge(groups, stored(linked(chosen, sets)))
        if last:
            break
    return groups


def linked_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of five-word shingles have a Jaccard
    similarity of at least 0.75; ``component_id`` is the smallest ``doc_id``
    reachable by links. Texts that are null or have no word are linked with nothing.
    """
    with scratch_tables(docs.sparkSession) as result:
        with scratch_tables(docs.sparkSession) as needed:
            begun = stored(_beginnings(docs))
            candidates = needed(_candidates(begun))
            named = needed(begun.select("doc_id", "n", "sig"))
        # a repeated doc_id brings a text along more than once
        unique = named.groupBy("doc_id").count().where("count > 1").isEmpty()
        sets = stored(_sets(docs, candidates) if unique else _sets(docs, candidates).dropDuplicates(["sig"]))
        groups = merged_groups(stored(_rare_prefixes(sets)), sets, _linked)
        named = named.join(groups, "sig", "left").withColumn("part", F.coalesce("part", "sig"))
        least = named.where("n > 0").groupBy("part").agg(F.min("doc_id").alias("component_id"))
        return result(named.withColumn("part", F.when(F.col("n") > 0, F.col("part"))).join(least, "part", "left")
                      .select("doc_id", F.col("n").alias("n_shingles"),
                              F.coalesce("component_id", "doc_id").alias("component_id")))


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each linked group, that with the smallest ``doc_id``.

    Rows that repeat this ``doc_id`` stay as they are, and so do rows without an id.
    """
    with scratch_tables(docs.sparkSession) as result:
        groups = linked_groups(docs.select("doc_id", "text"))
        extra = result(groups.where("doc_id != component_id").select("doc_id").distinct())
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
