"""Removal of repeated passages against a plain search for every window; all texts are made up."""

import random

import numpy as np
import pytest

from tablesleuth.llm import repeated_text
from tablesleuth.llm.repeated_text import LENGTH, multikey_order, remove_repeated_text


def brute(rows):
    """Spans of every text in the order of ids."""
    seen, found = set(), {}
    for key, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - LENGTH + 1):
            window = data[k:k + LENGTH]
            if window in seen:
                gone[k:k + LENGTH] = True
            seen.add(window)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
        found[key] = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
    return found


def corpus(rng):
    words = [("é" if rng.random() < 0.1 else "") + "".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = [prose(n) for n in (15, 20, 40, 200)]
    texts = [None, "", "x" * 99, "x" * 100, "x" * 700, "ab" * 300, prose(3000)]
    for _ in range(60):
        text = prose(rng.randrange(60))
        for _ in range(rng.randrange(4)):
            part = rng.choice(shared)
            if rng.random() < 0.5:  # a copy with a changed place
                k = rng.randrange(len(part))
                part = part[:k] + "#" + part[k + 1:]
            text += part + prose(rng.randrange(30))
        texts.append(text)
    return texts + rng.choices(texts, k=20)


@pytest.mark.parametrize("bucket, windows", [(50_000, 200_000), (7, 150)])
def test_equals_a_search_for_every_window(spark, monkeypatch, bucket, windows):
    monkeypatch.setattr(repeated_text, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(repeated_text, "SORTED_WINDOWS", windows)
    texts = corpus(random.Random(4))
    random.Random(5).shuffle(texts)
    rows = list(enumerate(texts, -9))
    expected = brute(rows)
    docs = spark.createDataFrame([(*r, "a", 1) for r in rows], "doc_id long, text string, key string, start int").repartition(5)
    found = remove_repeated_text(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        text = (dict(rows)[r["doc_id"]] or "").encode()
        spans = [tuple(s) for s in r["spans"]]
        assert spans == expected[r["doc_id"]], r["doc_id"]
        edges = [0, *(x for s in spans for x in s), len(text)]
        assert bytes(r["kept"]) == b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
        assert r["n_bytes"] == len(text)


def test_long_texts_are_hashed_in_parts(spark, monkeypatch):
    rng = random.Random(8)
    passage = "".join(rng.choices("abcd ", k=900))
    texts = ["".join(rng.choices("abcd ", k=30_000)) + passage, passage[5:] + "end", "".join(rng.choices("xyz", k=9000)) * 2]
    monkeypatch.setattr(repeated_text, "PIECE_BYTES", 1000)
    found = remove_repeated_text(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in found} == brute(list(enumerate(texts)))


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"word{k}" for k in range(40))
    rows = [(None, text), (3, text), (3, text), (2, None)]
    found = remove_repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((str(r["doc_id"]), len(r["kept"])) for r in found)
    assert kept == [("2", 0), ("3", 0), ("3", len(text)), ("None", 0)]
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_text(none).count() == 0


def test_multikey_quicksort_orders_bytes():
    rows = np.random.default_rng(2).integers(0, 3, (9000, 19), np.uint8)
    rows[:5000, :9] = 1
    order = multikey_order(rows)
    assert [bytes(r) for r in rows[order]] == sorted(map(bytes, rows))
