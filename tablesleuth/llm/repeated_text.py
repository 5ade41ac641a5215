"""Removal of passages that also stand earlier in the corpus, by sorted suffixes.

A passage of LENGTH bytes counts as repeated when the same bytes start earlier:
in a document with a smaller ``doc_id`` or further up in the same one. Every
byte of a repeated passage goes. Sorting all suffixes would multiply the corpus by
the length of a suffix, so only one in about thirty is sorted:

1. Every window of LENGTH bytes has an anchor, the GRAM bytes in it with the least
   hash. Equal windows have equal anchors. Successive windows with one anchor form a
   run; a run is told apart by hashes of its anchor and of all its bytes.
2. Anchors that occur once have no repeated window. Where all runs of an anchor are
   equal, the first one stays and the others are repeated.
3. The different runs of the remaining anchors are compared byte by byte. Sampled
   splitters deal their suffixes, which begin with the anchor, over buckets. Each
   bucket sorts by multikey quicksort and finds the first place of every window.
   Anchors at the borders of a bucket are compared once more across buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesleuth.llm.language import PIECE_BYTES, pieces
from tablesleuth.llm.shingles import BASE, BASE_INVERSE, _powers, mixed
from tablesleuth.llm.storage import scratch_tables, stored

LENGTH = 100  # bytes of the shortest repeated passage
GRAM = 40  # bytes of an anchor
BUCKET_ROWS = 50_000  # runs that one bucket sorts
SORTED_WINDOWS = 200_000  # windows in memory at once
SMALL = 2048  # suffixes that are sorted without another pivot

BYTE = np.random.default_rng(7719).integers(1, 1 << 63, 256, np.uint64)
RUNS = "key long, anchor long, run long, start long, size long, lead long, again boolean"
SPANS = "key long, first long, last long"


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts`` and where each begins; null is empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0]:starts[-1]]
    return data, starts - starts[0]


def window_runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: hash of the anchor, hash of the run, place, number of windows,
    bytes before the anchor. Windows never reach from one text into the next."""
    count = len(data) - LENGTH + 1
    if count <= 0:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE[data] * _powers(BASE, len(data)))])
    inverse = _powers(BASE_INVERSE, len(data))
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * inverse[:len(data) - GRAM + 1])
    bits = np.uint64(len(data).bit_length())
    # the place in the low bits makes the first of equal anchors the least
    least, span = grams >> bits << bits | np.arange(len(grams), dtype=np.uint64), 1
    wanted = LENGTH - GRAM + 1
    while span * 2 <= wanted:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if span < wanted:
        least = np.minimum(least[:count], least[wanted - span:][:count])
    at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    whole = np.zeros(count + 1, bool)
    for begin, end in zip(starts[:-1], starts[1:], strict=True):
        whole[begin:max(begin, end - LENGTH + 1)] = True
    new = whole[:-1].copy()
    new[1:] &= (at[1:] != at[:-1]) | ~whole[:-2]
    first = np.flatnonzero(new)
    stop = np.flatnonzero(whole[:-1] & np.append(new[1:] | ~whole[1:-1], True)) + 1
    lead = at[first] - first
    runs = mixed((sums[stop - 1 + LENGTH] - sums[first]) * inverse[first] + mixed(lead.astype(np.uint64) + np.uint64(1)))
    return grams[at[first]], runs, first, stop - first, lead


def _runs(docs: DataFrame) -> DataFrame:
    """The runs of every text (see RUNS); ``again`` marks those that stand further up in their own text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in pieces(batch["text"]):
                data, starts = _bytes_of(texts)
                # a long text is hashed in parts that overlap; runs that are cut there are compared byte by byte
                parts = [window_runs(data, starts)] if len(data) <= 4 * PIECE_BYTES else [
                    (a, r, f + k, n, lead) for k in range(0, len(data), PIECE_BYTES)
                    for part in [data[k:k + PIECE_BYTES + LENGTH - 1]]
                    for a, r, f, n, lead in [window_runs(part, np.array([0, len(part)]))]]
                anchor, run, first, size, lead = (np.concatenate(x) for x in zip(*parts, strict=True))
                owner = np.searchsorted(starts, first, "right") - 1
                again = np.ones(len(run), bool)
                again[np.unique(run ^ mixed(owner.astype(np.uint64)), return_index=True)[1]] = False
                # neighbours that repeat something above them are one
                joined = np.append(False, again[1:] & again[:-1] & (first[1:] == first[:-1] + size[:-1]))
                heads = np.flatnonzero(~joined)
                if len(heads):
                    size = np.add.reduceat(size, heads)
                keys = batch["key"].to_numpy()[done:done + len(texts)][owner[heads]]
                yield pa.record_batch([keys, anchor[heads].view(np.int64), run[heads].view(np.int64),
                                       first[heads] - starts[owner[heads]], size, lead[heads], again[heads]],
                                      ["key", "anchor", "run", "start", "size", "lead", "again"])
                done += len(texts)

    return docs.select("key", "text").mapInArrow(find, RUNS)


def multikey_order(rows: np.ndarray) -> np.ndarray:
    """Order of ``rows`` (equally long byte strings, one per row) by multikey quicksort on words of 8 bytes."""
    width = -(-rows.shape[1] // 8)
    padded = np.zeros((len(rows), width * 8), np.uint8)
    padded[:, :rows.shape[1]] = rows
    words, strings = padded.view(">u8").astype(np.uint64), padded.view(f"S{width * 8}")[:, 0]
    order = np.arange(len(rows))
    todo = [(0, len(rows), 0)]
    while todo:
        low, high, depth = todo.pop()
        part = order[low:high]
        if depth == width or high - low < 2:
            continue
        if high - low <= SMALL:
            order[low:high] = part[np.argsort(strings[part], kind="stable")]
            continue
        column = words[part, depth]
        pivot = np.partition(column[:: max(1, len(column) // 99)], 49)[49]
        less, more = column < pivot, column > pivot
        order[low:high] = np.concatenate([part[less], part[~less & ~more], part[more]])
        below, above = low + int(less.sum()), high - int(more.sum())
        todo += [(low, below, depth), (below, above, depth + 1), (above, high, depth)]
    return order


def _first_places(windows: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which of the ``windows`` equal one with a smaller ``place``."""
    order = multikey_order(windows)
    new = np.append(True, (windows[order[1:]] != windows[order[:-1]]).any(axis=1))
    heads = np.flatnonzero(new)
    least = np.minimum.reduceat(place[order], heads)
    repeated = np.zeros(len(order), bool)
    repeated[order] = place[order] > np.repeat(least, np.diff(np.append(heads, len(order))))
    return repeated


def _compare_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of one bucket, as spans, and with their text those
    that repeat nothing here, but whose anchor may stand in other buckets too."""
    table = pa.Table.from_batches(batches, pa.schema([("suffix", pa.binary()), ("before", pa.binary()),
                                                      ("key", pa.int64()), ("start", pa.int64())]))
    if not len(table):
        return
    suffixes, before = table["suffix"].to_pylist(), table["before"].to_pylist()
    key, start = table["key"].to_numpy(), table["start"].to_numpy()
    heads_of = np.frombuffer(b"".join(s[:LENGTH].ljust(LENGTH, b"\0") for s in suffixes), np.uint8).reshape(-1, LENGTH)
    order = multikey_order(heads_of)
    differ = heads_of[order[1:]] != heads_of[order[:-1]]
    heads = np.flatnonzero(np.append(True, differ[:, :GRAM].any(axis=1)))
    ends = np.append(heads[1:], len(order))
    # no suffix has more in common with another one than with its neighbours; those of the first and last stand in other buckets
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), LENGTH)
    common = np.maximum(np.append(LENGTH, common), np.append(common, LENGTH))
    lead = np.array([len(x) for x in before])
    length = lead + np.array([len(s) for s in suffixes])
    # so later windows, which need more of the suffix, can't be repeated
    sizes = np.clip(lead[order] + common - LENGTH + 1, 0, length[order] - LENGTH + 1)
    total = np.concatenate([[0], np.cumsum(sizes)])
    # groups are taken together up to SORTED_WINDOWS; a larger one is cut, and then open like those at the borders
    parts: list[tuple[int, int, bool]] = []
    for low, high in zip(heads, ends, strict=True):
        cut = total[high] - total[low] > SORTED_WINDOWS
        border = low == 0 or high == len(order)
        if cut:
            steps = np.searchsorted(total, np.arange(total[low], total[high], SORTED_WINDOWS))
            edges = np.unique(np.clip(np.append(steps, high), low, high))
            parts += [(a, b, True) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        elif border or not parts or parts[-1][2] or total[high] - total[parts[-1][0]] > SORTED_WINDOWS:
            parts.append((low, high, border))
        else:
            parts[-1] = (parts[-1][0], high, False)
    for low, high, is_open in parts:
        own, n = order[low:high], sizes[low:high]
        if not n.any() or len(own) == 1 and not is_open:
            continue
        text = np.frombuffer(b"".join(before[k] + suffixes[k] for k in own), np.uint8)
        inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = np.repeat(np.cumsum(length[own]) - length[own], n) + inner
        windows = np.lib.stride_tricks.sliding_window_view(text, LENGTH)[at]
        keys, places = np.repeat(key[own], n), np.repeat(start[own], n) + inner
        rank = np.empty(len(at), np.int64)
        rank[np.lexsort([places, keys])] = np.arange(len(at))
        repeated = _first_places(windows, rank)
        for wanted in (True, False) if is_open else (True,):
            inside = repeated == wanted
            opens = np.flatnonzero(inside & ~np.append(False, inside[:-1] & (inner[1:] > 0)))
            closes = np.flatnonzero(inside & ~np.append(inside[1:] & (inner[1:] > 0), False))
            content = [None] * len(opens) if wanted else [
                text[a:b + LENGTH].tobytes() for a, b in zip(at[opens], at[closes], strict=True)]
            yield pa.record_batch([keys[opens], places[opens], places[closes], pa.array(content, pa.binary())],
                                  ["key", "first", "last", "text"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of every window in the spans that buckets left open."""
    for batch in batches:
        found = [(key, first + k, blake2b(text[k:k + LENGTH], digest_size=16).digest())
                 for key, first, text in zip(*(batch[c].to_pylist() for c in ("key", "first", "text")), strict=True)
                 for k in range(len(text) - LENGTH + 1)]
        for k in range(0, len(found), SORTED_WINDOWS):
            columns = zip(*found[k:k + SORTED_WINDOWS], strict=True)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()), strict=True)],
                                  ["key", "first", "window"])


def _differing_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Repeated windows (SPANS) among ``runs``, which differ but share anchors."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in pieces(batch["text"]):
                data, begins = _bytes_of(texts)
                part = batch.slice(done, len(texts))
                owner = part["runs"].value_parent_indices().to_numpy()
                start, size, lead = (x.to_numpy() for x in part["runs"].flatten().flatten())
                first = begins[owner] + start
                anchor, end = first + lead, first + size - 1 + LENGTH
                yield pa.record_batch([
                    pa.array([data[a:b].tobytes() for a, b in zip(anchor, end, strict=True)], pa.binary()),
                    pa.array([data[a:b].tobytes() for a, b in zip(first, anchor, strict=True)], pa.binary()),
                    part["key"].take(pa.array(owner)), pa.array(start)], ["suffix", "before", "key", "start"])
                done += len(texts)

    lists = runs.groupBy("key").agg(F.collect_list(F.struct("start", "size", "lead")).alias("runs"))
    suffixes = stored(docs.select("key", "text").join(lists, "key")
                      .mapInArrow(cut, "suffix binary, before binary, key long, start long"))
    buckets = suffixes.count() // BUCKET_ROWS + 1
    compared = stored(suffixes.repartitionByRange(buckets, "suffix", "key", "start")
                      .mapInArrow(_compare_bucket, f"{SPANS}, text binary"))
    windows = (compared.where("text is not null").select("key", "first", "text").repartition("key", "first")
               .mapInArrow(_digests, "key long, first long, window binary"))
    least = windows.groupBy("window").agg(F.min(F.struct("key", "first")).alias("least"), F.count("*").alias("n")).where("n > 1")
    late = windows.join(least, "window").where(F.struct("key", "first") > F.col("least"))
    return compared.where("text is null").drop("text").union(late.select("key", "first", F.col("first").alias("last")))


def _repeated_windows(docs: DataFrame) -> DataFrame:
    """First bytes of all repeated windows of ``docs`` (``key``, ``text``), as spans (SPANS)."""
    anchors = stored(_runs(docs).where("not again").groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("key").alias("first_key"), F.min("run").alias("low"), F.max("run").alias("high"))
        .where("n > 1").select("anchor", "first_key", (F.col("low") == F.col("high")).alias("equal")))
    found = stored(_runs(docs).join(anchors, "anchor", "left")
                   .where("again or key > first_key or not equal")
                   .withColumn("sure", F.col("again") | F.col("equal")))
    span = [F.col("key"), F.col("start").alias("first"), (F.col("start") + F.col("size") - 1).alias("last")]
    mixed_runs = found.where("not sure")
    firsts = mixed_runs.groupBy("anchor", "run").agg(F.min("key").alias("earliest"))
    told = stored(mixed_runs.drop("first_key").join(firsts, ["anchor", "run"]))
    differing = _differing_runs(docs, told.where("key = earliest"))
    return found.where("sure").select(span).union(told.where("key > earliest").select(span)).union(differing)


def _joined(windows: pa.Scalar) -> list[dict[str, int]]:
    """Bytes covered by the repeated ``windows`` of a text, as separate spans in ascending order."""
    if not windows.is_valid:
        return []
    first, last = (x.to_numpy() for x in windows.values.flatten())
    reach = np.maximum.accumulate(last + LENGTH)
    heads = np.flatnonzero(np.append(True, first[1:] > reach[:-1]))
    return [{"start": a, "end": b} for a, b in
            zip(first[heads].tolist(), reach[np.append(heads[1:], len(first)) - 1].tolist(), strict=True)]


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the repeated windows out of every text."""
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        done = 0
        for texts in pieces(batch["text"]):
            data, begins = _bytes_of(texts)
            part = batch.slice(done, len(texts))
            removed = [_joined(windows) for windows in part["windows"]]
            kept = []
            for begin, end, gone in zip(begins[:-1], begins[1:], removed, strict=True):
                edges = [0, *(x for span in gone for x in span.values()), end - begin]
                kept.append(b"".join(data[begin + a:begin + b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.record_batch([part["doc_id"], pa.array(np.diff(begins)), pa.array(removed, spans),
                                   pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])
            done += len(texts)


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, the removed ``spans`` (``start``, ``end`` in
    bytes of the UTF-8 text) and ``kept``, the bytes that are left.

    Null texts are empty, and texts under LENGTH bytes stay whole. Where ids repeat or
    are missing, every row is a document of its own: those with one id follow a hash
    of their texts, those without id come last. A cut may split a character, so
    ``kept`` is binary. Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    with scratch_tables(docs.sparkSession) as result:
        if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
            docs = docs.withColumn("key", F.col("doc_id"))
        else:
            docs = stored(docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
                          .withColumn("key", F.monotonically_increasing_id()))
        spans = stored(_repeated_windows(docs).groupBy("key").agg(
            F.sort_array(F.collect_list(F.struct("first", "last"))).alias("windows")))

        return result(docs.join(spans, "key", "left").select("doc_id", "text", "windows").mapInArrow(
            _without_spans, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"))
