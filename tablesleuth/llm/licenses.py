"""Licence notices in documents: known phrases and longer notices quoted in part."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesleuth.llm.automaton import PhraseAutomaton, words_of

#: Phrases that name a licence wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Short notices that stand for a licence, with their labels.
NOTICES = {
    "agpl-3.0": "under the terms of the GNU Affero General Public License as published by the Free Software "
                "Foundation, either version 3 of the License",
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "mit-short": "Released under the MIT License",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

#: Whole licence texts, one file for each label.
TEXTS = Path(__file__).parent / "license_texts"

#: Words that a match needs to count, and words that may lie between two matches of one span.
LEAST_MATCH, MOST_BETWEEN = 3, 8
#: Words to find of a template (of short ones LEAST_COVER), and the share of a span's words that must match.
LEAST_WORDS, LEAST_COVER, LEAST_DENSE = 20, 0.8, 0.7


def license_texts() -> list[tuple[str, str]]:
    """(label, text) of the short notices and of the whole licences that the library knows."""
    return [*NOTICES.items(), *((path.stem, path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt")))]


class Span(NamedTuple):
    """Words ``start`` to ``end`` (exclusive) of a text that follow a template; ``covered`` of them are the same."""

    start: int
    end: int
    covered: int
    reached: int  # in the template


class NoticeScanner:
    """Finds ``phrases`` as they stand and parts of ``templates`` (label, text) by chained long matches."""

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]]):
        self.labels = phrases
        self.phrases = PhraseAutomaton((p, words_of(p.encode())) for p in phrases)
        self.names = [label for label, _ in templates]
        texts = [words_of(text.encode()) for _, text in templates]
        self.templates = PhraseAutomaton(enumerate(texts))
        self.needed = [min(LEAST_WORDS, LEAST_COVER * len(words)) for words in texts]
        #: For each state, where its runs of words end in the templates.
        self.ends: dict[int, list[tuple[int, int]]] = {}
        for template, words in enumerate(texts):
            for end, _, state in self.templates.read(words, LEAST_MATCH):
                while state > 0 and self.templates.size[state] >= LEAST_MATCH:
                    self.ends.setdefault(state, []).append((template, end + 1))
                    state = self.templates.link[state]

    def places(self, words: list[bytes]) -> list[tuple[int, str]]:
        """(first word, label) of every phrase."""
        return [(start, self.labels[p]) for start, _, names in self.phrases.find(words) for p in names]

    def spans(self, words: list[bytes]) -> tuple[list[tuple[str, int, int, int]], float]:
        """(label, start, end, words covered) of all passages that follow a template, and the largest share
        of the words needed that any template reaches. Where passages overlap, the one with most words covered
        stays, with those of other labels that are equal to it."""
        open_spans: dict[int, list[Span]] = {}
        found: dict[tuple[str, int, int], int] = {}
        best = 0.0
        matches = self.templates.read(words, LEAST_MATCH)
        match = next(matches, None)
        while match:
            i, length, state = match
            match = next(matches, None)
            if match and match[:2] == (i + 1, length + 1):
                continue  # goes on
            end = i + 1
            for template, reached in self.ends[state]:
                near = [s for s in open_spans.get(template, ()) if end - length - s.end <= MOST_BETWEEN]
                longest = Span(end - length, end, length, reached)
                for s in near:
                    # words that two matches share count once
                    fresh = min(length, end - s.end, reached - s.reached)
                    if fresh > 0 and reached - length - s.reached <= MOST_BETWEEN and s.covered + fresh > longest.covered:
                        longest = Span(s.start, end, s.covered + fresh, reached)
                open_spans[template] = [*near, longest]
                if longest.covered >= LEAST_DENSE * (end - longest.start):
                    best = max(best, longest.covered / self.needed[template])
                    if longest.covered >= self.needed[template]:
                        key = (self.names[template], longest.start, end)
                        found[key] = max(found.get(key, 0), longest.covered)
        kept: list[tuple[str, int, int, int]] = []
        starts: list[tuple[int, int]] = []  # of the passages kept, ascending; they don't overlap
        for (label, start, end), covered in sorted(found.items(), key=lambda x: (-x[1], x[0][1:], x[0][0])):
            at = bisect_left(starts, (end, 0))
            if not at or starts[at - 1][1] <= start:
                starts.insert(at, (start, end))
            elif starts[at - 1] != (start, end):
                continue
            kept.append((label, start, end, covered))
        return sorted(kept, key=lambda x: (x[1], x[0])), min(best, 1.0)


def license_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                    templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``starts`` (first words of all
    phrases found), ``phrase_labels``, ``labels`` (with those of the licences found),
    ``spans`` (``label``, ``start``, ``end`` and ``covered`` of every passage that follows a
    licence text, in words, end exclusive) and ``score``: 1 with a phrase or a passage, else
    how much of the words needed for a passage was found.

    Any part of a licence is recognised from LEAST_WORDS words on. ``templates`` are
    (label, text) pairs, by default :func:`license_texts`; they are held in memory.
    Case and punctuation don't matter. Null texts have no words. Arrays are sorted; labels are distinct.
    """
    scanner = NoticeScanner(phrases, license_texts() if templates is None else templates)
    kinds = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                words = words_of(text)
                places = scanner.places(words)
                spans, score = scanner.spans(words)
                own = {label for _, label in places}
                rows.append((len(words), sorted(start for start, _ in places), sorted(own),
                             sorted(own | {span[0] for span in spans}),
                             [dict(zip(("label", "start", "end", "covered"), span, strict=True)) for span in spans],
                             1.0 if own else score))
            counts, starts, owns, labels, spans, scores = zip(*rows, strict=True) if rows else ([],) * 6
            strings = pa.list_(pa.string())
            yield pa.record_batch([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(starts, pa.list_(pa.int64())),
                                   pa.array(owns, strings), pa.array(labels, strings), pa.array(spans, kinds),
                                   pa.array(scores, pa.float64())],
                                  ["doc_id", "n_words", "starts", "phrase_labels", "labels", "spans", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_words long, starts array<long>, phrase_labels array<string>, labels array<string>, "
              "spans array<struct<label: string, start: long, end: long, covered: long>>, score double")
