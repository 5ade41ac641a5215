"""Language identification with a bit-sliced Bloom filter of n-grams.

One table holds the filters of all languages: position p has one bit per
language, and the bitwise "and" of the positions that an n-gram hashes to is the
set of all languages that contain it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NGRAM = 4  # bytes
TABLE_BITS = 20
PIECE_BYTES = 1 << 19  # of text looked at together; the arrays needed for it are some forty times as large
UNKNOWN = "und"

#: Bytes as n-grams see them: letters and non-ASCII as they are, everything else a blank.
SEEN = np.array([b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint8)
#: Two odd multipliers that spread an n-gram over the table.
SPREAD = np.array([0x9E3779B1, 0x85EBCA77], np.uint32)


def pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in runs of about PIECE_BYTES, at least one text each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + PIECE_BYTES, "right")))
        yield texts[start:end]
        start = end


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of lower-cased texts, and how many each text has. Blanks inside of an n-gram rule it out."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(pc.fill_null(texts, "")), "  ", "")
    padded = padded.cast(pa.large_string())
    starts = np.frombuffer(padded.buffers()[1], np.int64)[padded.offset:padded.offset + len(padded) + 1]
    seen = SEEN[np.frombuffer(padded.buffers()[2], np.uint8)[starts[0]:starts[-1]]]
    starts = starts - starts[0]
    size = len(seen) - NGRAM + 1
    grams = np.zeros(size, np.uint32)
    for k in range(NGRAM):
        grams |= seen[k:k + size].astype(np.uint32) << np.uint32(8 * k)
    inner = (seen[1:1 + size] != 32) & (seen[2:2 + size] != 32) | (seen[:size] != 32) & (seen[1:1 + size] != 32)
    for k in range(1, NGRAM):  # none may reach into the next text
        inner[starts[1:-1] - k] = False
    before = np.concatenate([[0], np.cumsum(inner)])
    return grams[inner], np.diff(before[np.minimum(starts, size)])


class LanguageFilter:
    """``grams``: for each language, its n-grams and how often each occurs in its texts."""

    def __init__(self, grams: dict[str, tuple[np.ndarray, np.ndarray]], usual: str | None):
        self.languages = sorted(grams)
        self.usual = usual
        rates = {lang: counts / counts.sum() for lang, (_, counts) in grams.items()}
        every, highest = np.zeros(0, np.uint32), np.zeros(0)
        if grams:
            every, where = np.unique(np.concatenate([g for g, _ in grams.values()]), return_inverse=True)
            highest = np.zeros(len(every))
            np.maximum.at(highest, where, np.concatenate([rates[lang] for lang in grams]))
        # one slice of 64 languages each
        self.slices = np.zeros((len(self.languages) // 64 + 1, 1 << TABLE_BITS), np.uint64)
        for k, lang in enumerate(self.languages):
            own, counts = grams[lang]
            # an n-gram counts as contained unless it is rare here and much more usual elsewhere
            typical = (rates[lang] >= 0.25 * highest[np.searchsorted(every, own)]) & (counts >= min(3, counts.max()))
            for at in self._positions(own[typical]):
                self.slices[k // 64][at] |= np.uint64(1 << k % 64)
        # share of n-grams that a filter reports without holding them
        self.false = np.array([np.mean(self.slices[k // 64] >> np.uint64(k % 64) & np.uint64(1)) ** len(SPREAD)
                               for k in range(len(self.languages))])

    @staticmethod
    def _positions(grams: np.ndarray) -> list[np.ndarray]:
        return [grams * m >> np.uint32(32 - TABLE_BITS) for m in SPREAD]

    def identify(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """Language of each text and the share of its n-grams that this language contains.

        Texts that are null or have no letter are UNKNOWN with score 0. Texts in
        which no language stands out get the one with most training texts.
        """
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        grams, sizes = ngrams(texts)
        first, second = self._positions(grams)
        ends = np.cumsum(sizes)
        shares = np.zeros((len(self.languages), len(texts)))
        for k in range(len(self.languages)):
            if k % 64 == 0:
                holders = self.slices[k // 64][first] & self.slices[k // 64][second]
            hits = np.concatenate([[0], np.cumsum(holders >> np.uint64(k % 64) & np.uint64(1), dtype=np.int64)])
            found = hits[ends] - hits[ends - sizes]
            shares[k] = (found / np.maximum(sizes, 1) - self.false[k]) / (1 - self.false[k] + 1e-9)
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        best = shares.argmax(axis=0)
        score = np.clip(shares.max(axis=0), 0, 1)
        names = [(self.languages[b] if s > 0 else self.usual) if letter else UNKNOWN
                 for b, s, letter in zip(best, score, lettered, strict=True)]
        return names, (score * lettered).tolist()


def learn_languages(docs: DataFrame, docs_per_language: int = 5000) -> LanguageFilter:
    """A filter learned from the ``text`` and ``lang`` of ``docs``.

    At most about ``docs_per_language`` texts of each language are read, chosen
    by a hash of ``doc_id``. Rows without text or language teach nothing.
    """
    docs = docs.select("doc_id", "text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    spark = docs.sparkSession
    shares = spark.createDataFrame([(lang, docs_per_language / n) for lang, n in counts.items()],
                                   "lang string, share double")
    chosen = docs.join(F.broadcast(shares), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(list)
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                for piece in pieces(batch["text"].filter(pc.equal(batch["lang"], lang))):
                    found[lang].append(np.unique(ngrams(piece)[0], return_counts=True))
        for lang, parts in found.items():
            grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            n = np.bincount(where, np.concatenate([c for _, c in parts])).astype(np.int64)
            yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)),
                                   pa.array(n)], ["lang", "gram", "n"])

    rows = (chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("gram", "n"))).alias("all"))
            .select("lang", "all.gram", "all.n").toArrow())
    grams = {lang: (g.values.to_numpy().astype(np.uint32), n.values.to_numpy())
             for lang, g, n in zip(rows["lang"].to_pylist(), rows["gram"], rows["n"], strict=True)}
    return LanguageFilter(grams, max(sorted(grams), key=counts.get, default=None))


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs``; only ``text`` is looked at."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.identify(piece) for piece in pieces(batch["text"])]
            yield pa.record_batch([batch["doc_id"], pa.array([x for names, _ in found for x in names], pa.string()),
                                   pa.array([x for _, scores in found for x in scores], pa.float64())],
                                  ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, model: LanguageFilter, least_score: float = 0.3) -> DataFrame:
    """Rows of ``docs`` whose text has letters and at least ``least_score`` of its n-grams in one language.

    Chance moves the share of a text of n bytes by about 1 / sqrt(n), so the bound is lower by as much: a few
    words pass with a single known n-gram. When ``model`` knows no language, as when no
    document names its own, all texts with letters stay.
    """

    if not model.languages:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for piece in pieces(batch["text"]):
                kept += [name != UNKNOWN and score >= least_score - (size or 1) ** -0.5 for name, score, size
                         in zip(*model.identify(piece), pc.binary_length(piece).to_pylist(), strict=True)]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
