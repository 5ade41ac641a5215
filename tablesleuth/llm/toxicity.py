"""Toxicity scores from a weighted lexicon.

Texts are folded first, so that look-alike letters and digits read as the letters
they stand for. An Aho-Corasick automaton then finds all lexicon entries in one
pass. Entries are beginnings of words, which also covers inflected forms.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cyrillic and Greek letters, digits and signs, and the Latin letters they are used for.
FOLD = str.maketrans("авеікмнорстухјѕԁԛԝαβεικνορτυχ" "0134578@$", "abeikmhopctyxjsdqwabeikvoptux" "oieastbas")
WORD = re.compile(r"\w+")
#: Harmless phrases that hold a word which is often an insult.
HARMLESS = ("clown fish", "garbage truck", "trash bag", "trash bin", "trash can")
SHORTEST, LONGEST = 4, 12  # letters of a lexicon entry


def fold(text: str | None) -> str:
    return (text or "").lower().translate(FOLD)


class ToxicLexicon:
    """``weights``: word beginnings and their weights. ``harmless``: phrases in which they don't count."""

    def __init__(self, weights: dict[str, float], harmless: Iterable[str] = HARMLESS):
        self.weights = weights
        self.curve = np.array([-3.0, 1.0, 1.0])
        self.found = ahocorasick.Automaton()
        for phrase in harmless:
            self.found.add_word(fold(phrase), (len(phrase), 0.0))
        for entry, weight in weights.items():
            self.found.add_word(entry, (len(entry), weight))
        self.found.make_automaton()

    def hits(self, folded: str) -> dict[int, float]:
        """Weights of entries by where their word starts, without those in harmless phrases."""
        hits: dict[int, float] = {}
        safe: list[tuple[int, int]] = []
        if len(self.found):
            for end, (length, weight) in self.found.iter(folded):
                start = end + 1 - length
                if start and folded[start - 1].isalnum():
                    continue
                if weight:
                    hits[start] = max(weight, hits.get(start, 0.0))
                else:
                    safe.append((start, end))
        for start, end in safe:
            for at in [at for at in hits if start <= at <= end]:
                del hits[at]
        return hits

    def measures(self, text: str | None) -> tuple[float, float, float]:
        """1, the weight of all hits, and that weight per hundred words, the last two as logarithms."""
        folded = fold(text)
        total = sum(self.hits(folded).values())
        return 1.0, math.log1p(total), math.log1p(100 * total / (folded.count(" ") + folded.count("\n") + 1))

    def scores(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(measures.reshape(-1, 3) @ self.curve, -30, 30)))

    def fit_curve(self, texts: list[str], toxic: np.ndarray) -> None:
        """Logistic regression of the labels on the measures, by Newton's method."""
        x = np.array([self.measures(t) for t in texts]).reshape(-1, 3)
        if len(set(toxic)) < 2:
            return
        self.curve = np.zeros(3)
        prior = np.diag([0.01, 0.1, 0.1])
        for _ in range(25):
            p = self.scores(x)
            self.curve = self.curve + np.linalg.solve((x.T * (p * (1 - p))) @ x + prior,
                                                      x.T @ (toxic - p) - prior @ self.curve)


def _entries(texts: Iterable[str]) -> Counter:
    """In how many texts words begin with each run of SHORTEST to LONGEST letters."""
    found: Counter = Counter()
    for text in texts:
        found.update({w[:k] for w in set(WORD.findall(fold(text)))
                      for k in range(SHORTEST, min(len(w), LONGEST) + 1)})
    return found


def _weights(toxic: list[str], other: list[str]) -> dict[str, float]:
    """Log-odds of word beginnings that are typical of toxic texts."""
    least = max(4, len(toxic) // 50)
    mine = {e: n for e, n in _entries(toxic).items() if n >= least}
    theirs: Counter = Counter()
    for text in other:
        theirs.update({w[:k] for w in set(WORD.findall(fold(text)))
                       for k in range(SHORTEST, min(len(w), LONGEST) + 1) if w[:k] in mine})
    odds = {e: math.log((n + 0.5) / (len(toxic) + 1) / ((theirs[e] + 0.5) / (len(other) + 1)))
            for e, n in mine.items()}
    longer: dict[str, int] = {}
    for e, n in mine.items():
        longer[e[:-1]] = max(n, longer.get(e[:-1], 0))
    # the longest form stands for all that it is a part of: "idiot" for "idio"
    return {e: w for e, w in odds.items() if w > 2.5 and longer.get(e, 0) < 0.9 * mine[e]}


def learn_toxicity(labels: DataFrame, docs: DataFrame, max_docs: int = 8000, max_chars: int = 50_000) -> ToxicLexicon:
    """A lexicon learned from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts of ``docs``.

    About ``max_docs`` labels, chosen by a hash of ``doc_id``, and their texts come
    to the driver, texts above ``max_chars`` left aside. Half of them give the
    entries and their weights, the other half the curve that turns hits into a
    probability and the phrases in which entries are harmless. Rows without text
    or label are ignored.
    """
    labels = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).distinct()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    share = max_docs / max(labels.count(), 1)
    chosen = labels.where(draw < share * 1_000_000).select("doc_id", "toxic", (draw % 2).alias("half"))
    # the choice is bounded, so the texts stay where they are
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .where(F.length("text") <= max_chars).select("text", "toxic", "half").collect())
    part = {(h, x): sorted({r["text"] for r in rows if r["half"] == h and r["toxic"] == x}) for h in (0, 1) for x in (0, 1)}
    weights = _weights(part[0, 1], part[0, 0])
    lexicon = ToxicLexicon(weights)
    phrases: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for x in (0, 1):
        for folded in map(fold, part[1, x]):
            for start in lexicon.hits(folded):
                phrases[x].update(re.findall(r"\w+ \w+", folded[start:start + 60])[:1])
    lexicon = ToxicLexicon(weights, [*HARMLESS, *(p for p, n in phrases[0].items() if n >= 3 and not phrases[1][p])])
    lexicon.fit_curve(part[1, 0] + part[1, 1], np.array([0.0] * len(part[1, 0]) + [1.0] * len(part[1, 1])))
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: ToxicLexicon) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``; null counts as an empty text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measures = np.array([lexicon.measures(text.as_py()) for text in batch["text"]])
            yield pa.record_batch([batch["doc_id"], pa.array(lexicon.scores(measures), pa.float64())],
                                  ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
