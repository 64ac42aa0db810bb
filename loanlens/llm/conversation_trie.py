"""A prefix trie of all conversations, with what each shared beginning saves.

Every task inserts its conversations into a z-fast trie: a compacted trie
whose nodes are found by hashing. A node stands in a hash table under its
handle, the prefix whose length within the node's edge has the most trailing
zero bits. A conversation finds the node at which it leaves the trie by a
binary search over its own prefixes, so that a long one takes few look-ups.
The edges are then expanded to one row for each prefix, and Spark adds up the
rows that tasks have for the same prefix. A beginning that most conversations
share leaves each task as a single row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.tables import written

ROOT = b""
#: A task passes its trie on and begins a new one when the trie holds this many turns.
TRIE_TURNS = 500_000

PARTIAL_NODES = """node binary, parent binary, depth long, words_before long, n_convs long,
                   first struct<conv_id: long, shared_words: long>, longest long, shared_words long, n_leaves long"""


class _Node:
    """The end of an edge, with the figures of the conversations that pass it."""

    __slots__ = ("parent", "depth", "path", "before", "figures")

    def __init__(self, parent: _Node | None, depth: int, path: list[bytes], before: list[int]):
        self.parent, self.depth, self.path, self.before, self.figures = parent, depth, path, before, None

    def add(self, figures: tuple) -> None:
        self.figures = _merged(self.figures, figures)


def _merged(left: tuple | None, right: tuple | None) -> tuple | None:
    """Figures are the number of conversations, the first of them, the longest, shared words and leaves."""
    if left is None or right is None:
        return left or right
    return left[0] + right[0], min(left[1], right[1]), max(left[2], right[2]), left[3] + right[3], left[4] + right[4]


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` with the most trailing zero bits."""
    return high >> (low ^ high).bit_length() - 1 << (low ^ high).bit_length() - 1


class ZFastTrie:
    """Paths are lists of prefix keys, from the root's on; equal prefixes have equal keys."""

    def __init__(self):
        self.root = _Node(None, 0, [ROOT], [0])
        self.nodes, self.turns = [self.root], 0
        self.handles: dict[bytes, _Node] = {}
        self.below: dict[bytes, _Node] = {}  # by the first key of the edge

    def exit_node(self, path: list[bytes]) -> _Node:
        """The deepest node whose whole path ``path`` begins with."""
        node, high = self.root, len(path) - 1
        while node.depth < high:
            at = two_fattest(node.depth, high)
            found = self.handles.get(path[at])
            if found is None:
                high = at - 1
            elif found.depth < len(path) and found.path[found.depth] == path[found.depth]:
                node = found
            else:  # the path leaves within this edge
                high = found.parent.depth
        return node

    def _hang(self, node: _Node, parent: _Node) -> None:
        node.parent = parent
        self.below[node.path[parent.depth + 1]] = node
        self.handles[node.path[two_fattest(parent.depth, node.depth)]] = node

    def insert(self, path: list[bytes], before: list[int], figures: tuple) -> None:
        node = self.exit_node(path)
        if node.depth < len(path) - 1:
            other = self.below.get(path[node.depth + 1])
            if other is not None:  # split its edge where the paths part
                low, high = node.depth + 1, min(other.depth, len(path) - 1)
                while low < high:
                    middle = (low + high + 1) // 2
                    low, high = (middle, high) if other.path[middle] == path[middle] else (low, middle - 1)
                del self.handles[other.path[two_fattest(node.depth, other.depth)]]
                fork = _Node(node, low, other.path, other.before)
                self._hang(fork, node)
                self._hang(other, fork)
                self.nodes.append(fork)
                node = fork
        if node.depth < len(path) - 1:
            leaf = _Node(node, len(path) - 1, path, before)
            self._hang(leaf, node)
            self.nodes.append(leaf)
            self.turns += len(path)
            node = leaf
        node.add(figures)

    def expanded(self) -> Iterator[tuple]:
        """One row of ``PARTIAL_NODES`` for every prefix."""
        for node in sorted(self.nodes, key=lambda x: -x.depth):
            count, first, longest, shared, leaves = node.figures
            first = {"conv_id": first[0], "shared_words": first[1]}
            if node.parent is None:
                yield ROOT, None, 0, 0, count, first, longest, shared, leaves
                return
            node.parent.add(node.figures)
            for depth in range(node.parent.depth + 1, node.depth + 1):
                yield node.path[depth], node.path[depth - 1], depth, node.before[depth - 1], count, first, longest, shared, leaves


def _nodes(paths: DataFrame) -> DataFrame:
    """One row for each prefix of ``paths``, added up over all conversations that begin with it."""

    def insert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = ZFastTrie()
        columns = [column.split()[0] for column in PARTIAL_NODES.replace("struct<conv_id: long, shared_words: long>", "x").split(",")]

        def rows() -> Iterator[pd.DataFrame]:
            found = trie.expanded() if trie.root.figures or len(trie.nodes) > 1 else iter(())
            while chunk := [row for row, _ in zip(found, range(50_000))]:
                yield pd.DataFrame(chunk, columns=columns)

        for frame in frames:
            batch = {}  # copies of a conversation are inserted as one
            for conv_id, path, words, shared, leaf in frame.itertuples(index=False):
                end = path[-1] if len(path) else ROOT
                figures = (1, (conv_id, shared), len(path), shared, leaf)
                batch[end] = (path, words, _merged(batch[end][2] if end in batch else None, figures))
            for path, words, figures in batch.values():
                before = [0]
                for n in words:
                    before.append(before[-1] + int(n))
                trie.insert([ROOT, *path], before, figures)
            if trie.turns > TRIE_TURNS:
                yield from rows()
                trie = ZFastTrie()
        yield from rows()

    partial = paths.select("conv_id", "path", "words", "shared_words", "is_leaf").mapInPandas(insert, PARTIAL_NODES)
    return partial.groupBy("node").agg(
        F.first("parent").alias("parent"),
        F.first("depth").alias("depth"),
        F.first("words_before").alias("words_before"),
        F.sum("n_convs").alias("n_convs"),
        F.min("first").alias("first"),
        F.max("longest").alias("longest"),
        F.sum("shared_words").alias("shared_words"),
        F.sum("n_leaves").alias("n_leaves"),
    )


def _prefix_keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turns the digests of single turns into keys of all prefixes."""
    for frame in frames:
        paths = []
        for turns in frame["path"]:
            key, path = ROOT, []
            for turn in turns:
                key = hashlib.blake2b(key + turn, digest_size=16).digest()
                path.append(key)
            paths.append(path)
        yield frame.assign(path=paths)


def _end_digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the ids that end at each node, from rows sorted by node and id; ids are read as a stream."""
    node, digest = None, None
    for frame in frames:
        done = []
        for key, ids in frame.groupby("node", sort=False)["conv_id"]:
            text = ",".join(map(str, ids)).encode()
            if key == node:
                digest.update(b"," + text)
                continue
            if digest:
                done.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(text)
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the prefix trie of ``conversations``: one row for each distinct beginning.

    ``conversations`` has one row for each conversation: ``conv_id`` and its
    ``turns``, an array of structs with ``role`` and ``text``. Null roles and
    texts count as empty, null ``turns`` as none; further columns are ignored. The root (depth 0) has all
    conversations as members, also those without turns. Without any
    conversation there are no nodes.

    ``conv_id`` is the smallest member. ``saved_tokens`` counts the words that
    need not be stored or computed again below the node, because the last text
    of each node is needed once and not for each member. ``ends_sha256`` is the
    digest of the ids whose conversation ends at the node, in ascending order.

    A conversation's turns travel as digests of 16 bytes, which one task must hold for it.
    """
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    digest = F.transform("turns", lambda t: F.unhex(F.md5(F.concat_ws(":", F.length(role(t)), role(t), text(t)))))
    words = F.transform("turns", lambda t: F.regexp_count(text(t), F.lit(r"[^\x20\x09-\x0D]+")).cast("long"))
    none = F.array().cast("array<binary>"), F.array().cast("array<long>")
    paths = conversations.select(
        F.col("conv_id").cast("long"), F.coalesce(digest, none[0]).alias("path"), F.coalesce(words, none[1]).alias("words")
    )
    paths = written(paths.mapInPandas(_prefix_keys, "conv_id long, path array<binary>, words array<long>"), "conversation-paths")

    # Each node belongs to its smallest member. A conversation owns the nodes
    # from some depth on; the words above are those that it shares with a smaller one.
    plain = _nodes(paths.withColumns({"shared_words": F.lit(0).cast("long"), "is_leaf": F.lit(0).cast("long")}))
    owned = plain.groupBy(F.col("first.conv_id").alias("conv_id")).agg(
        F.min("depth").alias("top"), F.max((F.col("depth") == F.col("longest")).cast("long")).alias("is_leaf")
    )
    shared = F.slice("words", F.lit(1), F.greatest(F.coalesce(F.col("top") - 1, F.size("words")), F.lit(0)).cast("int"))
    marked = paths.join(owned, "conv_id", "left").select(
        "conv_id",
        "path",
        "words",
        F.aggregate(shared, F.lit(0).cast("long"), lambda x, y: x + y).alias("shared_words"),
        F.coalesce("is_leaf", F.lit(0).cast("long")).alias("is_leaf"),
    )
    nodes = written(_nodes(marked), "trie-nodes")

    ends = paths.select(F.coalesce(F.try_element_at("path", F.lit(-1)), F.lit(ROOT)).alias("node"), "conv_id")
    ends = ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInPandas(_end_digests, "node binary, ends_sha256 string")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("first.conv_id").alias("parent_conv_id"))
    whole = nodes.join(parents, "parent", "left").join(children, "node", "left").join(ends, "node", "left")
    return whole.select(
        "first.conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves",
        (F.col("shared_words") - F.col("first.shared_words") - (F.col("n_convs") - 1) * F.col("words_before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
