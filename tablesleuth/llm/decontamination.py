"""Removal of benchmark passages from training texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesleuth.llm.automaton import FOLD, WORD, PhraseAutomaton, words_of
from tablesleuth.llm.storage import stored

WINDOW = 10
#: Words of benchmark items in one automaton; a larger benchmark is searched for in blocks.
BLOCK_WORDS = 100_000


def _blocks(benchmark: DataFrame, window: int) -> Iterator[PhraseAutomaton]:
    """Automata that together hold every item, each over about BLOCK_WORDS words."""
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // (5 * BLOCK_WORDS) + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield PhraseAutomaton(((r["item_id"], words_of(r["text"].encode())) for r in rows), window)


def _spans(automaton: PhraseAutomaton, words: list[bytes]) -> tuple[list[list[int]], set]:
    """Merged [start, end) spans of words in windows, and the items that have these windows."""
    spans: list[list[int]] = []
    items: set = set()
    for start, end, names in sorted(automaton.find(words), key=lambda x: x[:2]):
        items |= names
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(end, spans[-1][1])
        else:
            spans.append([start, end])
    return spans, items


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any window of ``window`` successive words of an item) and ``items`` (their ids).

    Items shorter than a window count as one window; items and texts that are null
    or have no word never match. Items without an id match, but are not listed.
    """
    schema = "doc_id long, text string, n_words long, spans array<array<int>>, items array<string>"
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.lit(0).cast("long").alias("n_words"),
                       F.array().cast("array<array<int>>").alias("spans"),
                       F.array().cast("array<string>").alias("items"))
    blocks = list(_blocks(benchmark, window))
    for k, automaton in enumerate(blocks):
        last = k == len(blocks) - 1

        def search(batches: Iterator[pa.RecordBatch], automaton=automaton, last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, spans, items = [], [], []
                for text, old, ids in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist(),
                                          batch["items"].to_pylist(), strict=True):
                    words = words_of(text)
                    new, names = _spans(automaton, words)
                    counts.append(len(words))
                    spans.append(old + new)
                    items.append(ids + [x for x in names if x is not None])
                text = pa.nulls(len(counts), pa.string()) if last else batch["text"]
                yield pa.record_batch([batch["doc_id"], text, pa.array(counts, pa.int64()),
                                       pa.array(spans, pa.list_(pa.list_(pa.int32()))),
                                       pa.array(items, pa.list_(pa.string()))],
                                      ["doc_id", "text", "n_words", "spans", "items"])

        rows = rows.mapInArrow(search, schema)
        if not last:
            rows = stored(rows)
    # words in spans, counting those in spans of several blocks once
    zero = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))
    hit = F.aggregate(F.sort_array("spans"), zero, lambda s, x: F.struct(
        (s["words"] + F.greatest(x[1] - F.greatest(x[0], s["end"]), F.lit(0))).cast("long").alias("words"),
        F.greatest(x[1], s["end"]).alias("end")), lambda s: s["words"])
    return rows.select("doc_id", "n_words", hit.alias("n_hit"), F.sort_array(F.array_distinct("items")).alias("items"))


def _without_spans(automaton: PhraseAutomaton, text: bytes, max_coverage: float) -> bytes | None:
    """``text`` without benchmark spans, or None when they cover too much of it."""
    total, removed = None, 0
    while True:
        words = words_of(text)
        total = total or len(words)
        spans, _ = _spans(automaton, words)
        if not spans:
            return text
        removed += sum(end - start for start, end in spans)
        if removed > max_coverage * total:
            return None
        places = [m.span() for m in WORD.finditer(text.translate(FOLD))]
        for start, end in reversed(spans):
            text = text[:places[start][0]] + text[places[end - 1][1]:]


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                     max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without the spans that they share with benchmark items.

    Texts are searched again after a cut until no window is left. Documents of
    which more than ``max_coverage`` would go are dropped whole. Other columns
    stay, but ``n_chars``, where there is one, follows a changed text. Null texts stay.
    """
    schema = docs.schema
    for automaton in _blocks(benchmark, window):

        def clean(batches: Iterator[pa.RecordBatch], automaton=automaton) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch["text"].cast(pa.binary()).to_pylist()
                new = [t and _without_spans(automaton, t, max_coverage) for t in texts]
                at = batch.schema.get_field_index("text")
                column = pa.array(new, pa.binary()).cast(batch.schema.field(at).type)
                kept = pa.array([t is None or n is not None for t, n in zip(texts, new, strict=True)])
                yield batch.set_column(at, batch.schema.field(at), column).filter(kept)

        docs = docs.mapInArrow(clean, schema)
    return docs.withColumn("n_chars", F.length("text").cast(schema["n_chars"].dataType)) if "n_chars" in schema.names else docs
