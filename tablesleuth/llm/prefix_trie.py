"""Prefix trie of conversations: which of them begin with the same turns.

Each task builds a z-fast trie of its conversations. A compacted node covers the
depths between its parent's end and its own; it is found in a hash table by the turns
up to its handle, the depth among these that is divisible by the largest power of two. So a
fat binary search over depths finds where a conversation leaves the trie, without
walking down turn by turn. Conversations are dealt over tasks by the first turn that
leaves a small trie of sampled ones: everything below that turn is complete in one task,
and only nodes of the sampled trie are put together from several.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesleuth.llm.shingles import mixed
from tablesleuth.llm.storage import stored

SAMPLED, SAMPLED_TURNS = 1000, 400  # conversations of the shared trie, and turns looked at in each
PER_TASK = 50_000  # different conversations in one task's trie
IDS_PER_PIECE = 4096  # range of ids that is written out at once

Prefix = tuple[int, int]  # two hashes of all turns up to a depth
ROOT: Prefix = (0, 0)
NODES = ("one long, two long, up_one long, up_two long, depth long, conv_id long, up_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, chars long, shared boolean")


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` (``role``, ``text``) in order of ``turn``.

    A null ``turn`` comes first, equal ones are ordered by role and text. Null roles and
    texts are empty. Rows without ``conv_id`` belong to no conversation and are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def fattest(low: int, high: int) -> int:
    """The number above ``low``, up to ``high``, that is divisible by the largest power of two."""
    return high & -1 << (low ^ high).bit_length() - 1


class Node:
    """Depths ``low`` + 1 to ``high`` of a conversation given by its prefixes and the characters of its turns."""

    __slots__ = ("low", "high", "path", "chars", "parent", "children", "n", "least")

    def __init__(self, low: int, high: int, path: list[Prefix], chars: list[int], parent: Node | None):
        self.low, self.high, self.path, self.chars, self.parent = low, high, path, chars, parent
        self.children: dict[Prefix, Node] = {}
        self.n, self.least = 0, None


class ZFastTrie:
    """Compacted trie with a hash table of handles. ``path[d]`` stands for the first d turns, ``path[0]`` is ROOT."""

    def __init__(self):
        self.root = Node(-1, 0, [ROOT], [0], None)
        self.handles: dict[Prefix, Node] = {}

    def leave(self, path: list[Prefix]) -> tuple[Node, int]:
        """The node in which ``path`` leaves the trie, and the depth up to which they agree."""
        low, high, node = 0, len(path) - 1, self.root
        while low < high:
            at = fattest(low, high)
            found = self.handles.get(path[at])
            if found is None:
                high = at - 1
            else:
                node, low = found, found.high
        end = len(path) - 1
        if node.high < end and path[node.high] == node.path[node.high]:
            node = node.children.get(path[node.high + 1], node)
        low, high = max(node.low, 0), min(node.high, end)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if path[middle] == node.path[middle] else (low, middle - 1)
        return node, low

    def insert(self, batch: Iterable[tuple[list[Prefix], list[int], int, int]]) -> None:
        """Adds conversations: prefixes, characters of each turn, number of equal ones and smallest id."""
        for path, chars, n, least in batch:
            node, depth = self.leave(path)
            if depth < node.high:  # cut the edge in two
                upper = Node(node.low, depth, node.path, node.chars, node.parent)
                del self.handles[node.path[fattest(node.low, node.high)]]
                node.parent.children[node.path[node.low + 1]] = upper
                upper.children[node.path[depth + 1]] = node
                node.low, node.parent = depth, upper
                for part in (node, upper):
                    self.handles[part.path[fattest(part.low, part.high)]] = part
                node = upper
            if depth < len(path) - 1:
                leaf = Node(depth, len(path) - 1, path, chars, node)
                node.children[path[depth + 1]] = leaf
                self.handles[path[fattest(depth, leaf.high)]] = leaf
                node = leaf
            node.n += n
            node.least = least if node.least is None else min(node.least, least)

    def expanded(self, shared: set[Prefix]) -> Iterator[tuple]:
        """A row of NODES for every depth of every edge. Counts of a node in ``shared`` leave out other such nodes and what hangs on them."""
        nodes = [self.root]
        for node in nodes:
            nodes += node.children.values()
        for node in reversed(nodes[1:]):
            node.parent.n += node.n
            node.parent.least = node.least if node.parent.least is None else min(node.parent.least, node.least)
        below = defaultdict(lambda: (0, 0, 0))  # children, leaves and saved characters
        for node in reversed(nodes):
            children, leaves, saved = below.pop(id(node), (0, 0, 0))
            leaves += not node.children and node.path[node.high] not in shared
            for depth in range(node.high, node.low, -1):
                own = node.path[depth]
                up, above = (node.path[depth - 1], node if depth > node.low + 1 else node.parent) if depth else (ROOT, node)
                is_shared = own in shared
                saved += 0 if is_shared else (node.n - 1) * node.chars[depth]
                yield (*own, *up, depth, node.least, above.least, node.n, children, leaves, saved, node.chars[depth], is_shared)
                children, leaves, saved = (0, 0, 0) if is_shared else (1, leaves, saved)
            if node.parent:
                below[id(node.parent)] = tuple(a + b for a, b in zip(below[id(node.parent)], (children, leaves, saved), strict=True))


def _prefixes(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and, for every depth from 1, both hashes of all turns so far and the characters of the last one."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["one"].value_lengths().to_numpy()
            ends = np.cumsum(sizes)
            place = mixed((np.arange(sizes.sum()) - np.repeat(ends - sizes, sizes) + 1).astype(np.uint64))
            lists = []
            for name in ("one", "two"):
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(batch[name].flatten().to_numpy().view(np.uint64) ^ place))])
                sums = sums[1:] - np.repeat(sums[ends - sizes], sizes)
                lists.append(pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), pa.array(sums.view(np.int64))))
            yield pa.record_batch([batch["conv_id"], *lists, batch["chars"]], ["conv_id", "one", "two", "chars"])

    of = lambda turn: F.transform("turns", turn)
    return conversations.select(
        F.col("conv_id").cast("long"), of(lambda t: F.xxhash64(t["role"], t["text"])).alias("one"),
        of(lambda t: F.xxhash64(t["text"], F.lit(1), t["role"])).alias("two"),
        of(lambda t: F.char_length(t["text"]).cast("long")).alias("chars"),
    ).mapInArrow(add_up, "conv_id long, one array<long>, two array<long>, chars array<long>")


def _last(name: str) -> Column:
    return F.coalesce(F.get(name, F.size(name) - 1), F.lit(0)).cast("long").alias(name)


def _finish_shared(rows: list) -> list[tuple]:
    """Adds up the nodes of the sampled trie from the leaves to the root; each row has what hangs on it besides them."""
    total = {(r["one"], r["two"]): [r["n_children"], r["n_leaves"], r["saved"]] for r in rows}
    least = {(r["one"], r["two"]): r["conv_id"] for r in rows}
    finished = []
    for r in sorted(rows, key=lambda r: -r["depth"]):
        own, up = (r["one"], r["two"]), (r["up_one"], r["up_two"])
        children, leaves, saved = total[own]
        leaves += not children
        saved += (r["n_convs"] - 1) * r["chars"]
        finished.append((*own, r["depth"], r["conv_id"], least[up] if r["depth"] else None, r["n_convs"], children, leaves, saved))
        if r["depth"]:
            for k, more in enumerate((1, leaves, saved)):
                total[up][k] += more
    return finished


def _digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` for each ``one`` and ``two`` of ``ends``: SHA-256 of all their ``conv_id`` in ascending order.

    Ids are written out in pieces first, so that the task that hashes a large group reads few rows, one after the other.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            found = []
            for one, two, text in zip(*(batch[c].to_pylist() for c in ("one", "two", "text")), strict=True):
                if (one, two) == last:
                    state.update(b"," + text.encode())
                else:
                    found += [(*last, state.hexdigest())] if last else []
                    last, state = (one, two), hashlib.sha256(text.encode())
            yield from _record(found)
        yield from _record([(*last, state.hexdigest())] if last else [])

    def _record(found: list[tuple]) -> Iterator[pa.RecordBatch]:
        if found:
            yield pa.record_batch([pa.array(c) for c in zip(*found, strict=True)], ["one", "two", "ends_sha256"])

    pieces = ends.groupBy("one", "two", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("text"))
    return (pieces.repartition("one", "two").sortWithinPartitions("one", "two", "piece").select("one", "two", "text")
            .mapInArrow(digest, "one long, two long, ends_sha256 string"))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row for every different sequence of first turns among ``conversations`` (``conv_id``, ``turns``).

    ``conv_id`` is the smallest one that begins so, ``depth`` the number of turns, ``parent_conv_id``
    the ``conv_id`` of the sequence without its last turn, ``n_convs`` how many begin
    so, ``n_children`` how many different turns follow, ``n_leaves`` the number of sequences
    below (or this one) that nothing follows, ``saved_tokens`` the characters of repeated turns from here on,
    and ``ends_sha256`` a digest of the conversations that end here. Conversations without
    turns end at the root. An empty table has no root. Sequences are told apart by
    two 64-bit hashes. Hashes of one conversation, 24 bytes a turn, have to fit into a task.
    """
    paths = stored(_prefixes(conversations))
    distinct = stored(paths.groupBy("one", "two", "chars").agg(F.count("*").alias("n"), F.min("conv_id").alias("least")))
    sample = distinct.select(*[F.slice(c, 1, SAMPLED_TURNS).alias(c) for c in ("one", "two")]).orderBy(
        F.xxhash64("one"), "one", "two").limit(SAMPLED).collect()
    shared = {ROOT} | {prefix for r in sample for prefix in zip(r["one"], r["two"], strict=True)}

    def with_exit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ZFastTrie()
        known.insert(([ROOT, *zip(r["one"], r["two"], strict=True)], [0] * (len(r["one"]) + 1), 1, 0) for r in sample)
        for batch in batches:
            exits = []
            for one, two in zip(batch["one"].to_pylist(), batch["two"].to_pylist(), strict=True):
                depth = known.leave([ROOT, *zip(one, two, strict=True)])[1]
                exits.append(one[min(depth, len(one) - 1)] if one else 0)
            yield batch.append_column("exit", pa.array(exits, pa.int64()))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, empty = ZFastTrie(), True
        for batch in batches:
            one, two, chars, n, least = (batch[c].to_pylist() for c in ("one", "two", "chars", "n", "least"))
            trie.insert(([ROOT, *zip(a, b, strict=True)], [0, *c], k, m) for a, b, c, k, m in zip(one, two, chars, n, least, strict=True))
            empty = empty and not len(batch)
        rows, names = [], [part.split()[0] for part in NODES.split(", ")]
        for row in () if empty else trie.expanded(shared):
            rows.append(row)
            if len(rows) == 10_000:
                yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], names)
                rows = []
        if rows:
            kinds = [pa.bool_() if name == "shared" else pa.int64() for name in names]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    tasks = distinct.count() // PER_TASK + 1
    routed = distinct.mapInArrow(with_exit, "one array<long>, two array<long>, chars array<long>, n long, least long, exit long")
    nodes = stored(routed.repartition(max(tasks, 8), "exit").drop("exit").mapInArrow(build, NODES))
    parts = nodes.where("shared").groupBy("one", "two").agg(
        *[F.any_value(c).alias(c) for c in ("up_one", "up_two", "depth", "chars")], F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves")], F.sum("saved_tokens").alias("saved"))
    columns = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    upper = conversations.sparkSession.createDataFrame(
        _finish_shared(parts.collect()), "one long, two long, " + ", ".join(f"{c} long" for c in columns))
    # at most SAMPLED * SAMPLED_TURNS rows
    above = F.broadcast(upper.select(F.col("one").alias("up_one"), F.col("two").alias("up_two"), F.col("conv_id").alias("above")))
    lower = nodes.where("not shared").join(above, ["up_one", "up_two"], "left").withColumn(
        "parent_conv_id", F.coalesce("above", "up_conv_id"))
    ends = _digests(paths.select("conv_id", _last("one"), _last("two")))
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return lower.select("one", "two", *columns).union(upper).join(ends, ["one", "two"], "left").select(
        "conv_id", *[c for c in columns if c != "conv_id"], F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
