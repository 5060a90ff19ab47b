"""The trie of conversations by common first turns, with figures for every prefix.

A prefix is named by a digest that goes on from turn to turn, so equal names mean equal turns from the
start. Every task puts its conversations into a z-fast trie, batch by batch: a compacted node is kept in a hash table
under the prefix at the two-fattest depth of its edge, and a fat binary search over these handles finds
where a conversation leaves the trie in a logarithm of its turns. The edges are then expanded to one
row per prefix, with the conversations below already counted, so that a start shared by very many conversations
leaves a task as a single row. Spark adds up the rows of all tasks.

Sums over subtrees need no walk over levels. Each prefix belongs to its smallest conversation, and
what a conversation owns is the end of its path. It hands the sum of what it owns to every prefix
above, which takes as many rows as it has turns.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROOT = bytes(16)
TRIE_TURNS = 1_000_000
CHUNK = 1 << 16

_NODE = "key binary, parent binary, depth long, size long, conversation long, members long"


class Node:
    """A compacted node: the prefixes of ``keys`` deeper than ``low`` and not deeper than ``depth``."""

    __slots__ = ("keys", "sizes", "parent", "low", "depth", "members", "smallest")

    def __init__(self, keys: Sequence[bytes], sizes: Sequence[int], parent: "Node | None", low: int, depth: int):
        self.keys, self.sizes, self.parent, self.low, self.depth = keys, sizes, parent, low, depth
        self.members, self.smallest = 0, None


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the largest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class ZFastTrie:
    """A compacted trie over sequences of prefix digests; ``keys[d]`` stands for the first ``d`` turns."""

    def __init__(self):
        self.root = Node([ROOT], [0], None, -1, 0)
        self.nodes = [self.root]
        self.handles: dict[bytes, Node] = {}
        self.children: dict[bytes, Node] = {}
        self.turns = 0

    def exit_node(self, keys: Sequence[bytes]) -> Node:
        """The deepest node whose prefixes all lie on the path ``keys``, by fat binary search."""
        node, low, high = self.root, 0, len(keys) - 1
        while low < high:
            depth = two_fattest(low, high)
            found = self.handles.get(keys[depth])
            if found is not None and found.depth < len(keys) and found.keys[found.depth] == keys[found.depth]:
                node, low = found, found.depth
            elif found is not None:
                # The path leaves this node's edge below the handle; no deeper node can lie on it.
                return found.parent
            else:
                high = depth - 1
        return node

    def _hang(self, node: Node) -> None:
        """Enter a node under its handle and under the first prefix of its edge."""
        self.handles[node.keys[two_fattest(node.low, node.depth)]] = node
        self.children[node.keys[node.low + 1]] = node

    def _split(self, node: Node, depth: int) -> Node:
        """Cut a node's edge at ``depth`` and return the new upper part."""
        upper = Node(node.keys, node.sizes, node.parent, node.low, depth)
        del self.handles[node.keys[two_fattest(node.low, node.depth)]]
        node.parent, node.low = upper, depth
        self.nodes.append(upper)
        self._hang(upper)
        self._hang(node)
        return upper

    def insert(self, keys: Sequence[bytes], sizes: Sequence[int], conversation: int, members: int) -> None:
        """Add ``members`` conversations of the same turns, the smallest of them ``conversation``."""
        node, last = self.exit_node(keys), len(keys) - 1
        if node.depth < last and (below := self.children.get(keys[node.depth + 1])) is not None:
            same, differ = node.depth + 1, min(last, below.depth) + 1
            while differ - same > 1:
                middle = (same + differ) // 2
                same, differ = (middle, differ) if keys[middle] == below.keys[middle] else (same, middle)
            node = below if same == below.depth else self._split(below, same)
        if node.depth < last:
            node = Node(keys, sizes, node, node.depth, last)
            self.nodes.append(node)
            self._hang(node)
            self.turns += last - node.low
        node.members += members
        node.smallest = conversation if node.smallest is None else min(node.smallest, conversation)

    def expand(self) -> Iterator[tuple]:
        """One row ``key, parent, depth, size, conversation, members`` for every prefix."""
        for node in sorted(self.nodes, key=lambda n: n.depth, reverse=True):
            above = node.parent
            if above is not None:
                above.members += node.members
                above.smallest = node.smallest if above.smallest is None else min(above.smallest, node.smallest)
            for depth in range(node.low + 1, node.depth + 1):
                parent = node.keys[depth - 1] if depth else None
                yield node.keys[depth], parent, depth, node.sizes[depth], node.smallest, node.members


def _paths(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From the turns of each conversation to the digests of its prefixes, the empty one first."""
    for frame in frames:
        paths = []
        for turns in frame["turns"]:
            keys = [ROOT]
            for turn in turns:
                keys.append(hashlib.blake2b(keys[-1] + turn, digest_size=16).digest())
            paths.append(keys)
        sizes = [[0, *map(int, own)] for own in frame["sizes"]]
        yield pd.DataFrame({"conversation": frame["conversation"], "keys": paths, "sizes": sizes})


def _tries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The prefixes of a task's conversations. A trie that has grown to ``TRIE_TURNS`` is given out and begun anew."""
    columns = [part.split()[0] for part in _NODE.split(", ")]
    trie = ZFastTrie()
    for frame in frames:
        last = [keys[-1] for keys in frame["keys"]]
        times = Counter(last)
        order = np.argsort(frame["conversation"].to_numpy(np.int64), kind="stable")
        for row in order.tolist():
            # Conversations of the same turns go in once, with the smallest id.
            if members := times.pop(last[row], 0):
                trie.insert(frame["keys"][row], frame["sizes"][row], int(frame["conversation"][row]), members)
        if trie.turns >= TRIE_TURNS:
            yield pd.DataFrame(trie.expand(), columns=columns)
            trie = ZFastTrie()
    if trie.root.members or len(trie.nodes) > 1:
        yield pd.DataFrame(trie.expand(), columns=columns)


def _hand_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every prefix on a conversation's path, the sums of what the conversation owns from there on."""
    for frame in frames:
        keys, saved, leaves = [], [], []
        for path, first, own_saved, own_leaves in zip(frame["keys"], frame["first"], frame["saved"], frame["leaves"]):
            for own, out in ((own_saved, saved), (own_leaves, leaves)):
                sums = np.cumsum(np.asarray(own, np.int64)[::-1])[::-1]
                out.append(np.concatenate([np.full(first, sums[0]), sums]))
            keys += list(path)
        if keys:
            yield pd.DataFrame({"key": keys, "saved": np.concatenate(saved), "leaves": np.concatenate(leaves)})


def _list_digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The digest of each key's chunks of ids, which come sorted; a key's chunks are never held together."""
    key, digest = None, None
    for frame in frames:
        done = []
        for own, ids in zip(frame["key"], frame["ids"]):
            if own != key:
                if digest is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = own, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=["key", "ends_sha256"])
    if digest is not None:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "ends_sha256"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conversation, keys, sizes`` for every conversation, from rows ``conv_id, turn, role, text``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conversation"),
        F.struct("turn", role.alias("role"), digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("turn"),
    )
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conversation"))
        rows = rows.unionByName(ids, allowMissingColumns=True)
    # Nulls come first in sorted arrays, and missing turns are not collected.
    whole = rows.groupBy("conversation").agg(F.sort_array(F.collect_list("turn")).alias("turn"))
    return whole.select("conversation", F.col("turn.digest").alias("turns"), F.col("turn.size").alias("sizes")).mapInPandas(
        _paths, "conversation long, keys array<binary>, sizes array<long>"
    )


def _ends(paths: DataFrame) -> DataFrame:
    """``key, ends_sha256``: the digest of the ascending ids of the conversations that end at a prefix."""
    chunks = (
        paths.groupBy(F.element_at("keys", -1).alias("key"), F.floor(F.col("conversation") / CHUNK).alias("chunk"))
        .agg(F.concat_ws(",", F.array_sort(F.collect_list("conversation")).cast("array<string>")).alias("ids"))
    )
    return chunks.repartition("key").sortWithinPartitions("key", "chunk").select("key", "ids").mapInPandas(
        _list_digests, "key binary, ends_sha256 string"
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns (conv_id, turn, role, text)``.

    Returns ``conv_id`` (the smallest conversation that starts with the prefix), ``depth`` (its turns),
    ``parent_conv_id`` (the same of the prefix without its last turn), ``n_convs``, ``n_children``,
    ``n_leaves`` (prefixes in the subtree that nothing goes on from), ``saved_tokens`` (bytes of last turns
    in the subtree that need not be processed again, once for each conversation but the first) and ``ends_sha256``
    (digest of the comma-joined ids of the conversations that end here).

    Turns are ordered by ``turn`` with nulls first, then by role and content; repeated rows are turns of their own. A null role
    or text counts as empty. Rows without ``conv_id`` are left out. ``conversations`` may list ids that have no
    turns; they end at the root. An empty table gives an empty result; other columns are ignored. A task holds one conversation's digests,
    never its texts.
    """
    paths = conversation_paths(turns, conversations).checkpoint()
    nodes = paths.mapInPandas(_tries, _NODE).groupBy("key").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("size").alias("size"),
        F.min("conversation").alias("conversation"), F.sum("members").alias("members"),
    ).checkpoint()
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("children"))
    nodes = nodes.join(children, "key", "left").withColumn("children", F.coalesce("children", F.lit(0)))

    saved = (F.col("members") - 1) * F.col("size")
    leaf = (F.col("children") == 0).cast("long")
    owned = nodes.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("depth", saved.alias("saved"), leaf.alias("leaf")))).alias("own"))
    # What a conversation owns goes on to the end of its path without a gap.
    owned = owned.join(paths, "conversation").select(
        "keys", F.col("own")[0]["depth"].alias("first"), F.col("own.saved").alias("saved"), F.col("own.leaf").alias("leaves")
    )
    sums = owned.mapInPandas(_hand_up, "key binary, saved long, leaves long").groupBy("key").agg(
        F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves")
    )
    parents = nodes.select(F.col("key").alias("parent"), F.col("conversation").alias("parent_conv_id"))
    found = nodes.join(sums, "key").join(_ends(paths), "key", "left").join(parents, "parent", "left")
    return found.select(
        F.col("conversation").alias("conv_id"), "depth", "parent_conv_id", F.col("members").alias("n_convs"),
        F.col("children").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
