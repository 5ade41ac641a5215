"""Operators whose results can be stated exactly, against plain Python on small made-up rows."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tablesleuth.llm import decontamination, jaccard_join, licenses, line_dedup, mixing, quality, sharding
from tablesleuth.llm.automaton import PhraseAutomaton, words_of
from tablesleuth.llm.components import connected_components


def words(rng, n):
    return [rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(40))
            for _ in range(n)]


def test_shards_move_only_into_a_new_one(spark):
    rows = spark.range(3000).select(F.col("id").alias("key"), F.lit("x").alias("shard"))
    old = {r["key"]: r for r in sharding.assign_shards(rows, "key", [1, 1, 2]).collect()}
    new = {r["key"]: r for r in sharding.assign_shards(rows, "key", [1, 1, 2, 1]).collect()}
    counts = Counter(r["shard"] for r in old.values())
    assert 0.4 < counts[2] / 3000 < 0.6
    assert all(new[k]["shard"] in (3, old[k]["shard"]) for k in old)
    for shard, n in counts.items():
        assert sorted(r["slot"] for r in old.values() if r["shard"] == shard) == list(range(n))


def test_shards_of_null_repeated_and_no_keys(spark):
    rows = spark.createDataFrame([(None,), (None,), (5,), (5,)], "key long")
    found = sharding.assign_shards(rows, "key", [1.0] * 4).collect()
    assert len({r["shard"] for r in found if r["key"] is None}) == 1
    assert len({(r["shard"], r["slot"]) for r in found}) == 4
    assert sharding.assign_shards(rows.limit(0), "key", [1.0]).count() == 0


def test_records_without_a_position_come_last(spark):
    rows = spark.createDataFrame([(k, k / 40 if k % 4 else None) for k in range(40)], "key long, due double")
    found = sharding.assign_shards(rows, "key", [1.0] * 3, position="due").collect()
    assert len(found) == 40
    for shard in range(3):
        own = sorted((r for r in found if r["shard"] == shard), key=lambda r: r["slot"])
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert [r["due"] for r in own] == sorted((r["due"] for r in own), key=lambda d: (d is None, d))


def test_mix_meets_targets(spark):
    sizes = {"a": [10, 20, 5], "b": [400, 7, 0], "c": [3], None: [50, 50]}
    rows = [(k, s, n) for s, ns in sizes.items() for k, n in enumerate(ns)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    total, target = sum(n for _, _, n in rows), {}
    weight = dict(zip(["a", "b", "c", None], [1, 2, 3, 1]))
    while len(target) < 4:  # share by weight, stop at three times the source, share the rest again
        rest, left = total - sum(target.values()), sum(w for s, w in weight.items() if s not in target)
        over = {s: 3 * sum(sizes[s]) for s in weight if s not in target and rest * weight[s] / left > 3 * sum(sizes[s])}
        target |= over or {s: rest * w / left for s, w in weight.items() if s not in target}
    for source, goal in target.items():
        own = [r for r in found if r["source"] == source]
        assert abs(own[0]["target"] - goal) < 1e-6
        assert abs(sum(r["taken"] for r in own) - goal) <= 1
        assert all(r["taken"] <= 3 * r["size"] for r in own)
    positions = [r["position"] for r in found if r["position"] is not None]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] <= 1


def test_mix_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mixing.mix_sources(none).count() == 0
    blank = spark.createDataFrame([(1, "a", 0)], "doc_id long, source string, size long")
    assert mixing.mix_sources(blank).first()["taken"] == 0
    assert mixing.training_copies(mixing.mix_sources(blank)).count() == 0


def test_automaton_finds_every_window():
    rng = random.Random(3)
    items = [(k, [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(9))]) for k in range(12)]
    text = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(300)]
    expected = {(i, i + n, k) for k, item in items if item for n in [min(4, len(item))]
                for j in range(len(item) - n + 1) for i in range(len(text) - n + 1) if text[i:i + n] == item[j:j + n]}
    found = {(a, b, k) for a, b, names in PhraseAutomaton(items, 4).find(text) for k in names}
    assert found == expected


def test_benchmark_passages_are_found_and_cut(spark, documents):
    item = " ".join(f"Word{k}" for k in range(14))
    bench = spark.createDataFrame([(1, item), (2, "tiny item"), (3, None), (4, "!")], "item_id long, text string")
    docs = documents([f"before, {item.upper()}! " + "after " * 40, "a TINY... item here", "clean", None, "", item])
    found = {r["doc_id"]: r for r in decontamination.benchmark_overlap(docs, bench).collect()}
    assert [found[k]["n_hit"] for k in range(6)] == [14, 2, 0, 0, 0, 14]
    assert found[0]["items"] == ["1"] and found[1]["items"] == ["2"]
    cut = decontamination.remove_benchmark(docs, bench)
    assert cut.columns == docs.columns
    left = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert left[0].split() == ["before,", "!", *["after"] * 40]
    assert left[2] == "clean" and left[3] is None and 5 not in left


def test_license_phrases_and_notices(documents):
    docs = documents(["CC-BY and all rights reserved", None, "",
                      "Licensed under the Apache License; Version 2.0", "the version of the license"])
    found = {r["doc_id"]: r for r in licenses.license_notices(docs).collect()}
    assert found[0]["starts"] == [0, 3] and found[0]["labels"] == ["cc-by", "reserved"]
    assert found[3]["labels"] == ["apache-2.0"] and found[3]["phrase_labels"] == []
    assert found[1]["n_words"] == 0 and found[4]["labels"] == [] and found[4]["score"] < 0.8


def test_parts_of_licenses_are_spans(documents):
    texts = dict(licenses.license_texts())
    middle = words_of(texts["bsl-1.0"].encode())[60:100]
    changed = middle[:15] + [b"indeed"] + middle[16:]
    join = lambda *parts: b" ".join(w for part in parts for w in part).decode()
    plain = [b"sun", b"rain"] * 20
    docs = documents([join(plain, middle, plain), join(plain, changed, plain), join(middle[:15]), join(plain * 5000, middle),
                      texts["mit"] + "\n\n" + texts["zlib"], join(*zip(plain, middle, strict=True))])
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in licenses.license_notices(docs).collect()}
    assert found[0] == [("bsl-1.0", 40, 80, 40)]
    assert found[1] == [("bsl-1.0", 40, 80, 39)]
    assert found[2] == [] and found[5] == []
    assert found[3] == [("bsl-1.0", 200_000, 200_040, 40)]
    assert [s[0] for s in found[4]] == ["mit", "zlib"] and found[4][0][2] == found[4][1][1]
    assert licenses.license_notices(docs.limit(0)).count() == 0


def test_license_phrases_equal_a_plain_search(spark, sf_small):
    """Places of the phrases, found by comparing every run of words."""
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    found = {r["doc_id"]: r for r in licenses.license_notices(docs).collect()}
    for doc in docs.collect():
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), doc["text"] or ""))
        starts = sorted(k for phrase in licenses.PHRASES for k in range(len(own))
                        if own[k:k + len(phrase.split())] == phrase.split())
        assert (found[doc["doc_id"]]["n_words"], found[doc["doc_id"]]["starts"]) == (len(own), starts)


def test_quality_measures(documents):
    repeated = "one two three four five six seven eight"
    docs = documents([f"{repeated} x {repeated} y", "a b\na b\n \n \nc", None, "", " \t ", "# $ a"])
    found = {r["doc_id"]: r for r in quality.judge(docs).collect()}
    assert (found[0]["n_words"], found[0]["n_repeat_words"], found[0]["base_failed"]) == (18, 16, True)
    assert (found[1]["n_dup_lines"], found[1]["word_chars"]) == (1, 5)
    assert all(found[k]["n_words"] == 0 and not found[k]["kept"] for k in (2, 3, 4))
    assert found[5]["n_symbols"] == 2


def test_junk_does_not_raise_its_own_cutoff(documents):
    """A third of one source and most of another are made-up junk full of symbols."""
    rng = random.Random(8)
    rows = []
    for k in range(1500):
        source, junk = ("good", False) if k % 5 < 3 else ("mixed", k % 3 == 0) if k % 5 == 3 else ("bad", k % 3 > 0)
        text = " ".join(words(rng, 40))
        rows.append((k, text.replace("a ", "a# ").replace("1 ", "1 ## $$ ").replace("2 ", "2 %% || ") if junk else text,
                     "en", source, junk))
    found = {r["doc_id"]: r["kept"] for r in quality.judge(documents([r[:4] for r in rows])).collect()}
    assert sum(found[r[0]] for r in rows if r[4]) < 0.05 * sum(r[4] for r in rows)
    assert all(found[r[0]] for r in rows if not r[4])


def test_components(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, 101), (101, 100), (7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(31)}, 100: 100, 101: 100}


def test_similar_documents_match_all_pairs(documents):
    rng = random.Random(11)
    texts = [None, "", "one two", "One  TWO", "one two three"]
    for _ in range(12):
        base = words(rng, rng.choice([6, 30, 120]))
        for _ in range(rng.randrange(1, 8)):
            own = list(base)
            for _ in range(rng.randrange(4)):
                own[rng.randrange(len(own))] = "changed"
            texts.append(" ".join(own))
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = documents(texts)
    found = {r["doc_id"]: r for r in jaccard_join.linked_groups(docs).collect()}
    assert [found[k]["component_id"] for k in range(len(texts))] == group
    assert [found[k]["n_shingles"] for k in range(len(texts))] == [len(s) for s in sets]
    assert jaccard_join.one_per_group(docs).count() == len(set(group))


def test_repeated_lines(documents):
    line = "The quick brown fox jumps over the lazy dog near the river bank today"
    docs = documents([f"{line}\nshort\nshort", f"something else entirely stands here\n{line.upper()}!", None, "",
                      line.replace("today", "tonight")])
    repeated = line_dedup.repeated_lines(docs)
    assert {(r["doc_id"], r["line"]) for r in repeated.collect()} == {(0, 2), (1, 1), (4, 0)}
    left = {r["doc_id"]: r["text"] for r in line_dedup.without_lines(docs, repeated).collect()}
    assert left[1] == "something else entirely stands here" and left[2] is None and left[0] == f"{line}\nshort"


def test_short_lines_repeat_equal_ones(documents):
    docs = documents(["Read more\n版权所有\n\n--", "read more!\nRead me\n\n--", "版权所有\n版权声明\nx", "X\nRead more 2"])
    assert {(r["doc_id"], r["line"]) for r in line_dedup.repeated_lines(docs).collect()} == {(1, 0), (2, 0), (3, 0)}


def test_similar_lines_meet_among_dissimilar_ones(documents):
    """Every band that two similar lines share also holds a line like neither of them, with a smaller key."""
    rng = random.Random(4)
    pool = [f"{' '.join(words(rng, 4))} was brought to our office in the north of the town" for _ in range(3000)]
    shingles = lambda s: {s[k:k + 8] for k in range(len(s) - 7)}
    alike = lambda a, b: len(shingles(a) & shingles(b)) >= 0.75 * len(shingles(a) | shingles(b))
    others, rows = line_dedup._bands([line.encode() for line in pool])

    def crowd(one, other):
        keys, bands = line_dedup._bands([one.encode(), other.encode()])
        found = []
        for band in set(bands[0]) & set(bands[1]):
            fits = [pool[k] for k in (rows == band).any(axis=1).nonzero()[0] if others[k] < keys.min()
                    and not any(alike(pool[k], line) for line in [one, other, *found] if line != pool[k])]
            if not fits:
                return []
            found += [line for line in fits[:1] if line not in found]
        return found

    pairs = ((line, f"{line} by the end of march") for line in pool)
    pair, between = next((p, found) for p in pairs if alike(*p) and (found := crowd(*p)))
    repeated = line_dedup.repeated_lines(documents([*pair, *between]))
    assert [(r["doc_id"], r["line"]) for r in repeated.collect()] == [(1, 0)]


def test_long_dissimilar_lines_are_told_apart_without_their_texts():
    rng = random.Random(6)
    shared = " ".join(words(rng, 60))
    lines = [f"{shared} {' '.join(words(rng, 60))}".encode() for _ in range(2)]
    n, odd = line_dedup._sketches(lines)
    apart = sum(int(a ^ b).bit_count() for a, b in zip(*odd.view("uint64").reshape(2, -1), strict=True))
    assert min(map(len, lines)) > 500 and 175 * apart > 25 * n.sum()


def test_shared_bands_equal_a_plain_search(spark):
    rows = [(k % 40, [band * 7919 - 10**6 for band in {k * k % 97, k % 13, k + 1000}]) for k in range(60)]
    rows += [(500, [5, 6]), (500, [5, 6]), (501, []), (502, [6])]
    keys = {}
    for key, bands in rows:
        for band in bands:
            keys.setdefault(band, set()).add(key)
    found = line_dedup._shared_bands(spark.createDataFrame(rows, "key long, bands array<long>").repartition(3))
    assert sorted(map(tuple, found.collect())) == sorted((b, k) for b, own in keys.items() if len(own) > 1 for k in own)


def test_words_keep_other_alphabets():
    assert words_of("Ünï-Code 42, ЖA".encode()) == ["Ünï".encode(), b"code", b"42", "Жa".encode()]
