"""Removal of lines that nearly repeat other lines of the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesleuth.llm.automaton import FOLD
from tablesleuth.llm.jaccard_join import merged_groups
from tablesleuth.llm.shingles import mixed
from tablesleuth.llm.storage import scratch_tables, stored

FOLD_LINES = FOLD[:10] + b"\n" + FOLD[11:]  # line ends stay
SHINGLE = 8  # bytes
LEAST_BYTES = 20  # shorter lines only repeat equal ones
PERCENT = 75  # least similarity
BANDS, ROWS = 14, 6  # finds 93 % of pairs at the least similarity, more above it, and few of those far below
BITS = 1024  # of a line's parity sketch: enough to tell lines of 1,500 bytes apart
COMPARED = 500  # lines or pairs of lines looked at together, few enough for a processor's cache
REMEMBERED = 200_000  # lines of a task whose repeats need no bands of their own
SHARE = 2_000_000  # bands that a task looks through for equal ones


def _shingles(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shingles of all ``lines`` (each of at least SHINGLE bytes), and the line of each."""
    data = b"".join(lines)
    size = np.fromiter(map(len, lines), np.int64, len(lines))
    grams = np.ndarray(len(data) - SHINGLE + 1, "<u8", data, strides=(1,))  # the SHINGLE bytes from each one on
    inside = np.ones(len(data), bool)
    inside[np.cumsum(size)[:, None] - np.arange(1, SHINGLE)] = False
    return mixed(grams[inside[:len(grams)]]), np.repeat(np.arange(len(lines)), size - SHINGLE + 1)


def _bands(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each line's shingles, and its BANDS band hashes.

    One hash per shingle serves all MinHash rows: it picks a row and competes for
    the least value there. Empty rows take the value of the next filled one.
    """
    rows = BANDS * ROWS
    hashes, owner = _shingles(lines)
    least = np.full(len(lines) * rows, np.iinfo(np.uint64).max, np.uint64)
    slot = owner * rows + (hashes % np.uint64(rows)).astype(np.int64)
    np.minimum.at(least, slot, hashes)
    least = least.reshape(-1, rows)
    place = np.arange(2 * rows)
    filled = np.where(np.tile(least != np.iinfo(np.uint64).max, 2), place, 2 * rows)
    following = np.minimum.accumulate(filled[:, ::-1], axis=1)[:, ::-1][:, :rows] % rows
    least = np.take_along_axis(least, following, axis=1)
    banded = least.reshape(-1, BANDS, ROWS)
    keys = np.zeros(banded.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = mixed(keys * np.uint64(31) + banded[:, :, k])
    ends = np.cumsum([len(line) - SHINGLE + 1 for line in lines])
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes)])
    sizes = np.diff(np.concatenate([[0], ends])).astype(np.uint64)
    return mixed(sums[ends] - sums[ends - sizes.astype(np.int64)] + sizes).view(np.int64), keys.view(np.int64)


def _folded_lines(text: bytes | None) -> Iterator[tuple[int, bytes]]:
    """Number and folded form (words with single blanks) of the lines with a word."""
    for k, line in enumerate((text or b"").translate(FOLD_LINES).split(b"\n")):
        line = b" ".join(line.split())
        if line:
            yield k, line


def _hashed_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line``, ``key`` (equal for equal folded lines) and ``bands`` of all lines with a word.

    Short lines have no bands, nor have most lines that a task has seen before.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                found = [(doc, k, line) for doc, text in zip(part["doc_id"].to_pylist(),
                                                             part["text"].cast(pa.binary()).to_pylist(), strict=True)
                         for k, line in _folded_lines(text)]
                if not found:
                    continue
                docs_, numbers, lines = zip(*found, strict=True)
                # null bytes, which no folded line has, give short lines shingles up to their ends
                keys, bands = _bands([line if len(line) >= LEAST_BYTES else line + b"\0" * SHINGLE for line in lines])
                new = np.zeros(len(keys), bool)
                for at, key in enumerate(keys.tolist()):
                    if len(lines[at]) >= LEAST_BYTES and key not in seen:
                        seen.add(key)
                        new[at] = True
                if len(seen) > REMEMBERED:
                    seen.clear()
                ends = np.concatenate([[0], np.cumsum(new * BANDS)]).astype(np.int32)
                yield pa.record_batch([pa.array(docs_, pa.int64()), pa.array(numbers, pa.int32()), pa.array(keys),
                                       pa.ListArray.from_arrays(ends, pa.array(bands[new].ravel()))],
                                      ["doc_id", "line", "key", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        hashed, "doc_id long, line int, key long, bands array<long>")


def _shared_bands(hashed: DataFrame) -> DataFrame:
    """``band`` and ``key`` of all bands that lines with different keys have, each pair once.

    Almost every band belongs to a single line. So they travel in packs, dealt by their hash over as many
    groups as keep each at about SHARE bands, and only equal ones become rows.
    """
    groups = hashed.count() * BANDS // SHARE + 1

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def packs() -> pa.RecordBatch:
            bands, keys = (np.concatenate(part) for part in zip(*waiting, strict=True))
            group = (bands.view(np.uint64) % np.uint64(groups)).astype(np.int32)
            order = np.argsort(group, kind="stable")
            numbers, starts = np.unique(group[order], return_index=True)
            ends = np.append(starts, len(order)).astype(np.int32)
            return pa.record_batch([pa.array(numbers), *[pa.ListArray.from_arrays(ends, pa.array(part[order])) for part in (bands, keys)]],
                                   ["group", "bands", "keys"])

        for batch in batches:
            bands = batch["bands"]
            waiting.append((bands.flatten().to_numpy(), np.repeat(batch["key"].to_numpy(), bands.value_lengths().to_numpy())))
            size += len(waiting[-1][0])
            if size > SHARE // 4:
                yield packs()
                waiting, size = [], 0
        if size:
            yield packs()

    def equal(packs: pa.Table) -> pa.Table:
        bands, keys = (packs[name].combine_chunks().flatten().to_numpy() for name in ("bands", "keys"))
        for order in (lambda: np.argsort(bands), lambda: np.lexsort((keys, bands))):
            at = order()
            bands, keys = bands[at], keys[at]
            # the first order leaves few bands, of which the second finds repeated keys
            new = np.append(True, (bands[1:] != bands[:-1]) | (keys[1:] != keys[:-1]))
            bands, keys = bands[new], keys[new]
            same = bands[1:] == bands[:-1]
            shared = np.append(same, False) | np.append(False, same)
            bands, keys = bands[shared], keys[shared]
        return pa.table({"band": bands, "key": keys})

    return (hashed.where(F.size("bands") > 0).select("key", "bands").mapInArrow(packed, "group int, bands array<long>, keys array<long>")
            .groupBy("group").applyInArrow(equal, "band long, key long"))


def _sketches(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """How many different shingles each line has, and which of BITS slots hold an odd number of them."""
    sizes, odd = [], []
    for start in range(0, len(lines), COMPARED):
        part = lines[start:start + COMPARED]
        shingles = _numbered_shingles(part)
        owner = (shingles >> np.uint64(48)).astype(np.int64)
        slot = owner * BITS + (shingles % np.uint64(BITS)).astype(np.int64)
        sizes.append(np.bincount(owner, minlength=len(part)))
        odd.append(np.packbits((np.bincount(slot, minlength=len(part) * BITS) & 1).astype(bool)).view(np.int64))
    return np.concatenate(sizes), np.concatenate(odd)


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``sig``, ``n``, ``odd`` (see :func:`_sketches`) and folded ``text`` of the ``wanted`` lines (``key``, ``doc_id``, ``line``)."""
    places = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("line", "key")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                keys, lines = [], []
                for text, own in zip(part["text"].cast(pa.binary()).to_pylist(), part["places"].to_pylist(), strict=True):
                    folded = dict(_folded_lines(text))
                    for place in own:
                        if place["line"] in folded:
                            keys.append(place["key"])
                            lines.append(folded[place["line"]])
                if not lines:
                    continue
                n, odd = _sketches(lines)
                ends = np.arange(len(lines) + 1, dtype=np.int32) * (BITS // 64)
                yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(n), pa.ListArray.from_arrays(ends, pa.array(odd)),
                                       pa.array(lines, pa.binary())], ["sig", "n", "odd", "text"])

    return docs.select(F.col("doc_id").cast("long"), "text").join(places, "doc_id").select("text", "places").mapInArrow(
        cut, "sig long, n long, odd array<long>, text binary")


def _numbered_shingles(lines: list[bytes]) -> np.ndarray:
    """The different shingles of all ``lines``, as hashes of 48 bits below the number of their line, ascending."""
    hashes, owner = _shingles(lines)
    numbered = hashes >> np.uint64(16) | owner.astype(np.uint64) << np.uint64(48)
    numbered.sort()
    return numbered[np.append(True, numbered[1:] != numbered[:-1])]


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of lines whose shingles reach the similarity."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), COMPARED):
                part = batch.slice(start, COMPARED)
                one, other = (_numbered_shingles(part[name].to_pylist()) for name in ("text", "other"))
                n, m, common = (np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=len(part))
                                for keys in (one, other, np.intersect1d(one, other, True)))
                yield part.select(["a", "b"]).filter(pa.array(100 * common >= PERCENT * (n + m - common)))

    return (pairs.join(sets.select(F.col("sig").alias("a"), "text"), "a")
            .join(sets.select(F.col("sig").alias("b"), F.col("text").alias("other")), "b")
            .mapInArrow(verify, "a long, b long"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``line`` (number from 0) of all lines that repeat another one.

    Lines are linked when their character shingles have a Jaccard similarity of
    at least 0.75, case, punctuation and blanks aside. Of each linked group the
    first line of the smallest ``doc_id`` is not listed. Lines under LEAST_BYTES
    are linked when they are equal. Lines without a word are never listed; null
    texts have none.
    """
    with scratch_tables(docs.sparkSession) as result:
        with scratch_tables(docs.sparkSession) as needed:
            hashed = stored(_hashed_lines(docs))
            bands = needed(_shared_bands(hashed))
            lines = needed(hashed.select("doc_id", "line", "key"))
        wanted = lines.join(bands.select("key").distinct(), "key").groupBy("key").agg(
            F.min(F.struct("doc_id", "line")).alias("first")).select("key", "first.*")
        sets = stored(_sets(docs, wanted).dropDuplicates(["sig"]))
        # bands have no order in a line, so all of its shingles may follow a common one
        prefixes = stored(bands.withColumnsRenamed({"band": "gram", "key": "sig"}).join(sets.select("sig", "n"), "sig")
                          .select("gram", "sig", "n", F.col("n").alias("left")))
        groups = merged_groups(prefixes, sets, _similar, BITS).select(F.col("sig").alias("key"), "part")
        placed = (lines.join(groups, "key", "left")
                  .select("doc_id", "line", F.coalesce("part", "key").alias("group")))
        kept = placed.groupBy("group").agg(F.min(F.struct("doc_id", "line")).alias("kept"))
        return result(placed.join(kept, "group").where(F.struct("doc_id", "line") != F.col("kept")).select("doc_id", "line"))


def without_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` with the ``repeated`` lines cut from their texts; other columns stay."""
    cut = repeated.groupBy("doc_id").agg(F.collect_set("line").alias("__cut"))
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("__cut", i))
    return docs.join(cut, "doc_id", "left").withColumn(
        "text", F.when(F.col("__cut").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))).select(docs.columns)
