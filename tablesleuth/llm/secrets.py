"""Secrets in documents: known patterns and spans tagged by a conditional random field."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesleuth.llm.credentials import examples
from tablesleuth.llm.crf import ChainField

#: Kinds of known secrets in the order in which equal starts are listed: pattern, group and its least length.
KNOWN = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
TAGGED = "tagged"

#: Tokens that may belong to a secret wherever they stand: of 8 characters with a digit, in mixed case, or of 16 characters.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])(?:(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{8,}"
                   r"|(?=[A-Z0-9+/_=-]*[a-z][a-z0-9+/_=-]*[A-Z])[A-Za-z0-9+/_=-]+|[A-Za-z0-9+/_=-]{16,})")
#: Any token; those that start up to NEAR characters after a cue word may belong to a secret, too.
ANY = re.compile(r"[A-Za-z0-9+/_=-]+")
NEAR = 24
PART = re.compile(r"[A-Za-z0-9](?:.*[A-Za-z0-9+/_=-])?", re.DOTALL)
CUE = re.compile(r"passw|pwd|secret|token|key|auth|credential|bearer|private", re.IGNORECASE | re.ASCII)
#: A cue word and the signs that lead to its value.
DIRECT = re.compile(r"(?:passw|pwd|secret|token|key|auth|credential|bearer|private)[a-z_]*[\"']?(?:\s|is\b|=>|[:=])*[\"']?$",
                    re.IGNORECASE | re.ASCII)
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
FEATURES = 30


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all known secrets, by start, then in the order of KNOWN."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(KNOWN.items()):
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text)
                  if m.end(group) - m.start(group) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _tokens(text: str) -> list[tuple[int, int]]:
    """All tokens that may belong to a secret. Others are outside by definition."""
    found = {m.span() for m in TOKEN.finditer(text)}
    reached = 0
    for cue in CUE.finditer(text):
        at = reached
        if cue.start() >= reached:
            at, start = ANY.match(text, cue.start()).end(), cue.start()
            while start > reached and ANY.match(text, start - 1, start):
                start -= 1
            if "=" in text[cue.end():at].rstrip("="):  # the cue's own token has a value
                found.add((start, at))
        while (m := ANY.search(text, at, at + 4096)) and m.start() <= cue.end() + NEAR:
            m = ANY.match(text, m.start())
            found.add(m.span())
            at = m.end()
        reached = at
    return sorted(found)


def _runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Neighbouring tokens, at most two characters apart."""
    run: list[tuple[int, int]] = []
    for start, end in _tokens(text):
        if run and start - run[-1][1] > 2:
            yield run
            run = []
        run.append((start, end))
    if run:
        yield run


class Letters:
    """How usual the successions of characters in a token are among the words of some texts, case aside."""

    def __init__(self, texts: list[str]):
        seen = np.full(128 * 128, 0.1)
        for text in texts:
            data = np.frombuffer(" ".join(ANY.findall(text)).lower().encode(), np.uint8).astype(int)
            seen += np.bincount(data[:-1] * 128 + data[1:], minlength=128 * 128)
        seen = seen.reshape(128, 128)
        seen[32], seen[:, 32] = 0.1, 0.1  # only successions inside words count
        cost = -np.log(seen / seen.sum(axis=1, keepdims=True))
        share = seen / seen.sum()
        mean = (share * cost).sum()
        #: For each succession, how far it is above the usual surprise, in standard deviations.
        self.strange = (cost - mean) / max(np.sqrt((share * (cost - mean) ** 2).sum()), 0.1)

    def strangeness(self, token: str) -> tuple[float, float]:
        """Mean over a token, and how unlikely so high a mean is in a word of its length."""
        data = np.frombuffer(token.lower().encode(), np.uint8)
        if len(data) < 2:
            return 0.0, 0.0
        mean = float(self.strange[data[:-1], data[1:]].mean())
        return mean, mean * math.sqrt(len(data) - 1)


def _features(text: str, run: list[tuple[int, int]], cued: bool, letters: Letters) -> np.ndarray:
    """Shape of each token, words before it and what the whole file looks like."""
    rows = []
    for start, end in run:
        token = text[start:end]
        n = len(token)
        before = text[max(0, start - NEAR):start]
        digits = sum(c.isdigit() for c in token)
        kinds = [2 if c.isdigit() else c.isupper() for c in token]
        changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
        entropy = -sum(k / n * math.log2(k / n) for k in map(token.count, set(token)))
        mean, unlikely = letters.strangeness(token)
        mixed = not (token.isupper() or token.islower())
        close = bool(CUE.search(before))
        direct = bool(DIRECT.search(before))
        rows.append((1, n >= 7, n >= 16, n >= 20, n >= 32, digits == n, digits < n and digits > n / 5, changes >= 4, changes > n / 3,
                     token.isupper(), token.islower(), mixed and digits < n, entropy > 3.0, entropy > 3.6,
                     min(mean, 4.0), unlikely > 2, unlikely > 4, unlikely > 8, direct and unlikely > 2, direct and unlikely > 4,
                     not any(c.isalpha() for c in token), close, direct, before.rstrip(" \"'")[-1:] in ("=", ":"),
                     text[end:end + 1] in ("@", "."), "-" in token or "/" in token, "_" in token, bool(CUE.search(token)),
                     "//" in before or "www." in before, cued))
    return np.array(rows, float)


class SecretTagger:
    """Tags tokens as begin, inside or outside of a secret."""

    def __init__(self) -> None:
        self.field = ChainField(FEATURES, 3)
        self.letters: Letters | None = None

    def fit(self, texts: list[str], longest: int = 6, planted: int = 3000) -> None:
        """Learns from the known secrets in ``texts`` and from ``planted`` excerpts of them that hold
        made-up credentials or harmless look-alikes. Digits alone are no example of a secret."""
        texts = [text for text in texts if text]
        if not texts:
            return
        self.letters = Letters(texts)
        sequences = []

        def learn(text: str, secret: list[tuple[int, int]]) -> None:
            cued = bool(CUE.search(text))
            for run in _runs(text):
                run = run[:longest]
                labels = np.array([BEGIN if not text[a:b].isdigit() and any(s < b and a < e for s, e in secret)
                                   else OUTSIDE for a, b in run])
                labels[1:][(labels[1:] == BEGIN) & (labels[:-1] == BEGIN)] = INSIDE
                sequences.append((_features(text, run, cued, self.letters), labels))

        for text in texts:
            learn(text, [m.span(group) for pattern, group, least in KNOWN.values() for m in pattern.finditer(text)
                         if m.end(group) - m.start(group) >= least])
        for text, secret in examples(texts, planted):
            learn(text, [secret])
        self.field.fit(sequences)

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Spans tagged as secrets. Tokens that can't be in one split a text into
        runs that are decoded on their own, with the same result as the whole."""
        found: list[tuple[int, int]] = []
        cued = None
        for run in _runs(text) if self.letters else ():
            cued = bool(CUE.search(text)) if cued is None else cued
            for (start, end), label in zip(run, self.field.decode(_features(text, run, cued, self.letters)), strict=True):
                if label == BEGIN:
                    found.append((start, end))
                elif label == INSIDE:
                    found[-1:] = [(found[-1][0], end)] if found and found[-1][1] >= start - 2 else [(start, end)]
        return found


def learn_tagger(docs: DataFrame, max_docs: int = 6000, max_chars: int = 50_000) -> SecretTagger:
    """A tagger learned from about ``max_docs`` texts of ``docs``, chosen by a hash of
    ``doc_id``, those above ``max_chars`` left aside. They are read on the driver."""
    share = max_docs / max(docs.select("doc_id").count(), 1)
    rows = docs.where((F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
                      & (F.length("text") <= max_chars)).select("text").distinct().collect()
    tagger = SecretTagger()
    tagger.fit(sorted(r["text"] for r in rows))
    return tagger


def _besides(text: str, span: tuple[int, int], known: list[tuple[int, int, str]]) -> Iterator[tuple[int, int]]:
    """The parts of ``span`` that no ``known`` secret covers, without the marks around them."""
    at, end = span
    for start, stop, _ in [*known, (end, end, "")]:
        if at < min(start, end) and stop > at and (part := PART.search(text, at, min(start, end))):
            yield part.span()
        at = max(at, stop) if start < end else end


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans`` (``kind``, ``start``, ``end`` in code points, end exclusive).

    All known secrets are listed, and what tagged spans hold besides them. Null texts have none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py() or ""
                known = known_spans(text)
                more = [(a, b, TAGGED) for span in tagger.spans(text) for a, b in _besides(text, span, known)]
                rows.append([{"kind": kind, "start": a, "end": b} for a, b, kind in
                             sorted(known + more, key=lambda x: x[0])])
            kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([batch["doc_id"], pa.array(rows, kinds)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")
