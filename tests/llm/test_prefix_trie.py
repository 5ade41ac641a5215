"""Prefix trie of made-up chats against a dictionary of all prefixes."""

import hashlib
import random
from collections import defaultdict

import pytest

from tablesleuth.llm import prefix_trie
from tablesleuth.llm.prefix_trie import conversation_trie, fattest, gather_turns

TURNS = "conv_id long, turns array<struct<role: string, text: string>>"


def plain(chats):
    """Expected rows by sequence of turns."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in chats:
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted((min(members[n]), len(n), min(members[n[:-1]]) if n else -1, len(members[n]), children[n], leaves[n],
                   saved[n], digest(ends[n])) for n in members)


def rows(found):
    return sorted((r["conv_id"], r["depth"], -1 if r["parent_conv_id"] is None else r["parent_conv_id"], r["n_convs"],
                   r["n_children"], r["n_leaves"], r["saved_tokens"], r["ends_sha256"]) for r in found.collect())


@pytest.mark.parametrize("sampled, turns, per_task", [(1000, 400, 50_000), (5, 3, 10), (0, 1, 7)])
def test_equals_all_prefixes(spark, monkeypatch, sampled, turns, per_task):
    monkeypatch.setattr(prefix_trie, "SAMPLED", sampled)
    monkeypatch.setattr(prefix_trie, "SAMPLED_TURNS", turns)
    monkeypatch.setattr(prefix_trie, "PER_TASK", per_task)
    rng = random.Random(6)
    said = [("user", "hi"), ("user", ""), ("assistant", "hi"), ("assistant", "héllo" * 3), ("", "")]
    chats = [(k, [rng.choice(said[:rng.randrange(1, 6)]) for _ in range(rng.choice([0, 1, 2, 3, 5, 9, 40]))]) for k in range(0, 900, 3)]
    chats += [(10_000 + k, chats[7][1]) for k in range(0, 9000, 40)]
    found = conversation_trie(spark.createDataFrame(chats, TURNS).repartition(5))
    assert rows(found) == plain(chats)


def test_turns_are_gathered_in_order(spark):
    raw = spark.createDataFrame([(1, 2, "b", "x"), (1, None, None, None), (1, 1, "a", "y"), (1, 1, "a", "x"), (None, 1, "a", "x"),
                                 (2, 1, "a", "x"), (2, 1, "a", "x")], "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in gather_turns(raw).collect()}
    assert found == {1: [("", ""), ("a", "x"), ("a", "y"), ("b", "x")], 2: [("a", "x")] * 2}
    assert rows(conversation_trie(gather_turns(raw))) == plain(found.items())
    assert conversation_trie(gather_turns(raw.limit(0))).count() == 0


def test_fattest():
    for low in range(40):
        for high in range(low + 1, 41):
            assert fattest(low, high) == max(range(low + 1, high + 1), key=lambda k: k & -k)
