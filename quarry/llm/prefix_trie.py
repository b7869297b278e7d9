"""Shared beginnings of conversations: the prefix trie of their turns.

Turns are dictionary-encoded, so a conversation becomes a short array of ids.
The distinct arrays are sorted and cut into range shards; each shard holds its
part of the trie as a ternary search tree in flat arrays, balanced by
inserting medians first.  One pass over the tree adds up members, leaves and
savings.  A node whose members lie in several shards is completed by adding up
its parts: every shard knows how far its first sequence agrees with the one
before it, and counts only what no earlier shard has.

A conversation is one row of ids and lengths, 16 bytes a turn.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.streamed import fold_in_order, record_batches
from quarry.session import cut_lineage

# Conversation ids joined into one text before the texts are hashed in order.
IDS_PER_TEXT = 4096

# A turn that makes up more than this share of all turns is looked up by broadcast; at most 1 / share turns can.
FREQUENT_SHARE = 0.001

# Turns in one shard of the trie, which a task holds in memory.
TURNS_PER_SHARD = 500_000

NODE_FIELDS = {
    "origin": "long", "depth": "long", "parent_origin": "long", "conv_id": "long", "parent_conv_id": "long",
    "n_convs": "long", "n_children": "long", "n_leaves": "long", "member_chars": "long", "node_chars": "long",
    "ends_sha256": "string",
}


class TernaryTree:
    """A ternary search tree over sequences of integers, in flat arrays.

    Node 0 is the root.  ``below`` leads to the search tree of a node's
    children, ``less`` and ``more`` through that search tree.
    """

    def __init__(self) -> None:
        self.key, self.less, self.more, self.below = (array("q", [0]) for _ in range(4))
        self.parent, self.depth, self.chars = (array("q", [0]) for _ in range(3))

    def _add(self, key: int, parent: int, chars: int) -> int:
        for column, value in ((self.key, key), (self.less, 0), (self.more, 0), (self.below, 0), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.chars, chars)):
            column.append(value)
        return len(self.key) - 1

    def insert(self, keys: list[int], chars: list[int]) -> int:
        """Add a sequence and return the node where it ends."""
        node = 0
        for key, size in zip(keys, chars):
            links, at = self.below, node
            while child := links[at]:
                if key == self.key[child]:
                    break
                links, at = (self.less if key < self.key[child] else self.more), child
            if not child:
                child = links[at] = self._add(key, node, size)
            node = child
        return node

    def path(self, node: int) -> list[int]:
        """The nodes from the root to ``node``, indexed by depth."""
        nodes = [node]
        while node:
            node = self.parent[node]
            nodes.append(node)
        return nodes[::-1]


def medians_first(n: int) -> Iterator[int]:
    """The numbers below ``n``, every range's middle before its halves."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(middle + 1, high), (low, middle)]


def shard_nodes(rows: list[tuple], shard: int, before: int, after: int, origins: list[int]) -> Iterator[tuple]:
    """The trie nodes of one shard's sorted sequences.

    ``rows`` begins with (ids, chars, members, least member, digest of members).  The first sequence shares its first
    ``before`` turns with the sequence before the shard, the last one its first ``after`` turns with the next.
    ``origins[d]`` is the first shard that holds the first sequence's node of depth ``d``, up to ``before``.
    A node that reaches into another shard has its first shard as origin; others have none.
    """
    tree = TernaryTree()
    ends = {}
    for i in medians_first(len(rows)):
        ends[tree.insert(rows[i][0], rows[i][1])] = i
    n = len(tree.key)
    members, children, leaves, member_chars, node_chars = (array("q", bytes(8 * n)) for _ in range(5))
    least = [None] * n
    origin = array("q", [-1]) * n
    node_of = {i: node for node, i in ends.items()}
    for node in tree.path(node_of[len(rows) - 1])[: after + 1]:
        origin[node] = shard
    seen = tree.path(node_of[0])[: before + 1]
    for depth, node in enumerate(seen):
        origin[node] = origins[depth]
    seen = set(seen)
    last = node_of[len(rows) - 1]
    # A node is always added after its parent, so counting down visits every subtree before its top.
    for node in range(n - 1, -1, -1):
        if node in ends:
            _, _, count, first, *_ = rows[ends[node]]
            members[node] += count
            least[node] = first if least[node] is None else min(first, least[node])
        if not tree.below[node] and not (node == last and after >= tree.depth[node]):
            leaves[node] += 1
        member_chars[node] += members[node] * tree.chars[node]
        if node not in seen:
            node_chars[node] += tree.chars[node]
        if node:
            up = tree.parent[node]
            members[up] += members[node]
            leaves[up] += leaves[node]
            member_chars[up] += member_chars[node]
            node_chars[up] += node_chars[node]
            children[up] += node not in seen
            least[up] = least[node] if least[up] is None else min(least[node], least[up])
    for node in range(n):
        up = tree.parent[node]
        yield (origin[node] if origin[node] >= 0 else None, tree.depth[node],
               origin[up] if node and origin[up] >= 0 else None, least[node], least[up] if node else None,
               members[node], children[node], leaves[node], member_chars[node], node_chars[node],
               rows[ends[node]][4] if node in ends else None)


def encode_turns(turns: DataFrame) -> tuple[DataFrame, int]:
    """Turns with ``id``, a number that equal turns (role and text) share, in place of their text; and how many there are."""
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    keyed = turns.select("conv_id", "turn", F.length(text).cast("long").alias("chars"),
                         F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"))
    counted = keyed.groupBy("digest").agg(F.count(F.lit(1)).alias("n"))
    dictionary = cut_lineage(counted.withColumn("id", F.monotonically_increasing_id()))
    total = dictionary.agg(F.sum("n")).first()[0] or 0
    frequent = F.broadcast(dictionary.where(F.col("n") > FREQUENT_SHARE * total).select("digest", "id"))
    rare = dictionary.where(F.col("n") <= FREQUENT_SHARE * total).select("digest", "id")
    return keyed.join(frequent, "digest").unionByName(keyed.join(frequent, "digest", "left_anti").join(rare, "digest")), total


def distinct_sequences(encoded: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each distinct sequence of turns once, with its number of conversations, the least of them and their digest."""
    ordered = F.array_sort(F.collect_list(F.struct("turn", "digest", "id", "chars")))
    paths = encoded.groupBy("conv_id").agg(ordered.alias("t")).select("conv_id", F.col("t.id").alias("ids"), F.col("t.chars").alias("chars"))
    none = F.array().cast("array<bigint>")
    paths = conversations.join(paths, "conv_id", "left").select(
        "conv_id", F.coalesce("ids", none).alias("ids"), F.coalesce("chars", none).alias("chars"))
    # Copies of one conversation may be very many: their ids are joined in parts, which are then hashed in order.
    members = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    parts = paths.groupBy("ids", F.floor(F.col("conv_id") / IDS_PER_TEXT).alias("part")).agg(
        F.first("chars").alias("chars"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"),
        F.concat_ws(",", members).alias("members"))

    def add_up(ids: list[int], rows: Iterator[tuple]) -> Iterator[tuple]:
        _, _, chars, count, least, text = next(rows)
        digest = sha256(text.encode())
        for *_, n, _, text in rows:
            count += n
            digest.update(f",{text}".encode())
        yield ids, chars, count, least, digest.hexdigest()

    return fold_in_order(parts, "ids", ["part"], add_up, ids="array<long>", chars="array<long>", n="long", least="long", digest="string")


def shared_length(a: Column, b: Column) -> Column:
    """How many leading elements two different arrays share."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    unequal = F.array_position(same, F.lit(False))
    return F.when(unequal == 0, F.size(a)).otherwise(unequal - 1).cast("int")


def first_shards(edges: list[tuple[int, int, int]], at: int) -> list[int]:
    """By depth, the first shard with each node that the ``at``-th shard shares with the one before it.

    ``edges`` holds (shard, turns that its first sequence shares with the sequence before, turns that its first and
    last sequence share) in order.
    """
    reach = edges[at][1]
    shards = [0] * (reach + 1)
    while reach >= 0:
        at -= 1
        shard, before, within = edges[at]
        further = min(reach, before, within)
        shards[further + 1:reach + 1] = [shard] * (reach - further)
        reach = further
    return shards


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, from the empty one down, with what sharing it saves.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns go by ``turn``, nulls
    first, and those of equal number in a fixed order; a null role or text counts as empty, and repeated rows are turns
    of their own.  ``conversations`` may list further ``conv_id``, of conversations without turns.  Rows without a
    ``conv_id`` are left out.  Without any conversation there is no node.

    One row per node: ``conv_id``, the least conversation that begins so; ``depth`` in turns; ``parent_conv_id``;
    ``n_convs`` that begin so; ``n_children``; ``n_leaves`` at or below it; ``saved_chars``, the characters that needn't
    be stored again at or below it; ``ends_sha256``, a digest of the conversations that end here.
    """
    turns = turns.where("conv_id is not null")
    known = turns.select("conv_id")
    if conversations is not None:
        known = known.union(conversations.select("conv_id").where("conv_id is not null"))
    encoded, total = encode_turns(turns)
    shards = total // TURNS_PER_SHARD + 1
    sequences = distinct_sequences(encoded, known.distinct())
    sequences = cut_lineage(sequences.repartitionByRange(shards, "ids").sortWithinPartitions("ids").withColumn("shard", F.spark_partition_id()))

    in_order = Window.orderBy("shard")  # one row per shard
    ends = sequences.groupBy("shard").agg(F.min("ids").alias("low"), F.max("ids").alias("high"))
    before = F.coalesce(shared_length(F.lag("high").over(in_order), F.col("low")), F.lit(-1))
    edges = [tuple(row) for row in ends.select("shard", before, shared_length(F.col("low"), F.col("high"))).orderBy("shard").collect()]
    position = {shard: i for i, (shard, _, _) in enumerate(edges)}

    def of_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))]
        if rows:
            at = position[rows[0][-1]]
            after = edges[at + 1][1] if at + 1 < len(edges) else -1
            yield from record_batches(shard_nodes(rows, edges[at][0], edges[at][1], after, first_shards(edges, at)), NODE_FIELDS)

    nodes = cut_lineage(sequences.mapInArrow(of_shard, ", ".join(f"{name} {kind}" for name, kind in NODE_FIELDS.items())))
    return _completed(nodes)


def _completed(nodes: DataFrame) -> DataFrame:
    """The nodes of all shards, those that several shards share added up, each with its parent's conversation."""
    sums = ["n_convs", "n_children", "n_leaves", "member_chars", "node_chars"]
    spread = nodes.where("origin is not null").groupBy("origin", "depth").agg(
        F.min("parent_origin").alias("parent_origin"), F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in sums], F.max("ends_sha256").alias("ends_sha256"))
    tops = spread.select(F.col("origin").alias("parent_origin"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("top"))
    inner = nodes.where("origin is null")
    below = inner.where("parent_origin is not null").unionByName(spread).join(tops, ["parent_origin", "depth"], "left")
    complete = below.withColumn("parent_conv_id", F.col("top")).drop("top").unionByName(inner.where("parent_origin is null"))
    return complete.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("member_chars") - F.col("node_chars")).alias("saved_chars"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
