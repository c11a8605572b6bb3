"""Shared openings of conversations, as a tree whose nodes are sequences of turns.

A model that keeps what it computed for a conversation's opening can reuse it for
every conversation that opens alike; the tree tells how much that saves.

Distinct conversations are sorted by their turns and cut into ranges.  Each range
numbers its turns and inserts its conversations into a ternary search tree, the
median first, which keeps the tree balanced.  One pass over the nodes, children
before parents, adds up members, leaves and savings.  Only openings of a range's
first and last conversation can go on in another range; these edge nodes are merged
afterwards, with running totals in place of another tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from countlab.llm.staging import broadcast_if_small, staged

TURNS_PER_RANGE = 200_000
DIGEST = 32                 # characters that stand for a turn
IDS_PER_PIECE = 10_000
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
SUBTREE = SUMS[2:]          # those that take in a node's whole subtree
NODES = ("depth int, conv_id long, words long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends string, parent_conv_id long, parent_edge string, edge string, range int, at int, last int")
NODE_TYPES = pa.schema(
    [("depth", pa.int32())] + [(c, pa.int64()) for c in ("conv_id", "words", *SUMS)] + [("ends", pa.string()),
     ("parent_conv_id", pa.int64()), ("parent_edge", pa.string()), ("edge", pa.string())]
    + [(c, pa.int32()) for c in ("range", "at", "last")])


class TurnTree:
    """Ternary search tree of turn numbers; a node's ``equal`` branch holds the turns that follow it."""

    def __init__(self) -> None:
        self.turn, self.lower, self.equal, self.higher = [-1], [0], [0], [0]
        self.parent, self.depth, self.words = [-1], [0], [0]
        self.members, self.smallest, self.ends = [0], [None], [None]

    def _add(self, turn: int, words: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.lower, 0), (self.equal, 0), (self.higher, 0),
                              (self.parent, parent), (self.depth, self.depth[parent] + 1), (self.words, words),
                              (self.members, 0), (self.smallest, None), (self.ends, None)):
            column.append(value)
        return len(self.turn) - 1

    def _follow(self, parent: int, turn: int, words: int) -> int:
        """The node of ``turn`` after ``parent``, added if it is new; 0 stands for no branch."""
        branches, at = self.equal, parent
        while branches[at]:
            at = branches[at]
            if turn == self.turn[at]:
                return at
            branches = self.lower if turn < self.turn[at] else self.higher
        branches[at] = node = self._add(turn, words, parent)
        return node

    def insert(self, turns: list[int], words: list[int], members: int, conv_id: int, ends: str) -> list[int]:
        """Adds a conversation and returns its nodes, the root first."""
        node, path = 0, [0]
        for turn, count in zip(turns, words):
            node = self._follow(node, turn, count)
            path.append(node)
        for node in path:
            self.members[node] += members
            known = self.smallest[node]
            self.smallest[node] = conv_id if known is None else min(known, conv_id)
        self.ends[node] = ends
        return path


def medians_first(count: int) -> Iterator[int]:
    """0 to ``count`` - 1, each range's median before its halves."""
    parts = [(0, count)]
    for low, high in parts:
        if low < high:
            middle = (low + high) // 2
            yield middle
            parts += [(low, middle), (middle + 1, high)]


def _prefix_keys(path: str) -> list[str]:
    """One key for each opening of a conversation, the empty one first."""
    digest, keys = hashlib.sha256(), []
    for start in range(0, len(path) + 1, DIGEST):
        keys.append(digest.hexdigest()[:DIGEST])
        digest.update(path[start:start + DIGEST].encode())
    return keys


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = list(chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches))
    if not rows:
        return
    tree, numbers, paths = TurnTree(), {}, {}
    for k in medians_first(len(rows)):
        path, words, members, conv_id, ends = rows[k]
        turns = [numbers.setdefault(path[s:s + DIGEST], len(numbers)) for s in range(0, len(path), DIGEST)]
        nodes = tree.insert(turns, words, members, conv_id, ends)
        if k in (0, len(rows) - 1):
            paths[k] = nodes
    # Edge nodes in tree order: the first conversation's, then what the last one adds.
    first, last = paths[0], paths[len(rows) - 1]
    order = first + [n for n in last if n not in set(first)]
    keys = dict(zip(first, _prefix_keys(rows[0][0]))) | dict(zip(last, _prefix_keys(rows[-1][0])))
    through = set(last)
    size = len(tree.turn)
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):
        if node not in keys:
            leaves[node] += children[node] == 0
            saved[node] += (tree.members[node] - 1) * tree.words[node]
            parent = tree.parent[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    place = {node: (at, len(order) - 1 if node in through else len(first) - 1) for at, node in enumerate(order)}
    number = TaskContext.get().partitionId()
    for start in range(0, size, 10_000):
        found = []
        for node in range(start, min(start + 10_000, size)):
            parent = tree.parent[node]
            edge = parent in keys
            found.append((tree.depth[node], tree.smallest[node], tree.words[node], tree.members[node], children[node],
                          leaves[node], saved[node], tree.ends[node],
                          None if edge or parent < 0 else tree.smallest[parent], keys.get(parent), keys.get(node),
                          number, *place.get(node, (None, None))))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), NODE_TYPES.types)],
                                         schema=NODE_TYPES)


def _merge_edges(edges: DataFrame) -> DataFrame:
    """Whole figures of the nodes that several ranges may share."""
    merged = edges.groupBy("edge").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("words").alias("words"),
        F.max("ends").alias("ends"), F.max("parent_edge").alias("parent_edge"), *[F.sum(c).alias(c) for c in SUMS],
        F.min(F.struct("range", "at")).alias("first"), F.max(F.struct("range", "last")).alias("last"))
    below = merged.where(F.col("parent_edge").isNotNull()).groupBy(F.col("parent_edge").alias("edge")).agg(
        F.count(F.lit(1)).alias("below"))
    merged = staged(
        merged.join(below, "edge", "left").withColumn("n_children", F.col("n_children") + F.coalesce("below", F.lit(0)))
        .withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long"))
        .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")), "edge-nodes")
    # In tree order, a node's subtree is one run, from its first place to its last: totals up to both give its sums.
    own = merged.select("first.*", *SUBTREE)
    places = edges.select("range", "at").join(own, ["range", "at"], "left").fillna(0, SUBTREE)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = places.groupBy("range").agg(*[F.sum(c).alias(c) for c in SUBTREE]).select(
        "range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in SUBTREE])
    upto = Window.partitionBy("range").orderBy("at")
    totals = places.join(before, "range").select(
        F.struct("range", "at").alias("place"),
        *[(F.col(f"{c}_before") + F.sum(c).over(upto)).alias(f"{c}_upto") for c in SUBTREE])
    start = totals.toDF("first", *[f"{c}_start" for c in SUBTREE])
    end = totals.toDF("last", *[f"{c}_end" for c in SUBTREE])
    merged = merged.withColumn("last", F.struct(F.col("last.range"), F.col("last.last").alias("at")))
    return merged.join(start, "first").join(end, "last").select(
        *[c for c in merged.columns if c not in SUBTREE],
        *[(F.col(f"{c}_end") - F.col(f"{c}_start") + F.col(c)).alias(c) for c in SUBTREE])


def _id_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the sorted ids of each group into pieces of bounded length."""
    group, ids = None, []

    def piece() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"ends": [group], "from_id": pa.array([ids[0]], pa.int64()),
                                           "ids": [",".join(map(str, ids))]})

    for batch in batches:
        for ends, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
            if ids and (ends != group or len(ids) == IDS_PER_PIECE):
                yield piece()
                ids = []
            group = ends
            ids.append(conv_id)
    if ids:
        yield piece()


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group, digest = None, None
    for batch in batches:
        found = []
        for ends, ids in zip(*(batch.column(c).to_pylist() for c in ("ends", "ids"))):
            if digest and ends == group:
                digest.update(b",")
            else:
                if digest:
                    found.append((group, digest.hexdigest()))
                group, digest = ends, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pydict({"ends": pa.array([e for e, _ in found], pa.string()),
                                          "ends_sha256": pa.array([d for _, d in found], pa.string())})
    if digest:
        yield pa.RecordBatch.from_pydict({"ends": [group], "ends_sha256": [digest.hexdigest()]})


def _conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, the digests of its turns in order as one string, their words, and a key of both."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.concat(F.length(role).cast("string"), F.lit(" "), role, text)
    turns = turns.select("conv_id", F.struct(
        F.col("turn").alias("turn"), F.substring(F.sha2(content, 256), 1, DIGEST).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")).alias("turn"))
    paths = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        paths = conversations.select("conv_id").distinct().join(paths, "conv_id", "left")
    path = F.coalesce(F.array_join("turns.digest", ""), F.lit(""))
    return paths.select(F.col("conv_id").cast("long"), path.alias("path"),
                        F.coalesce("turns.words", F.array().cast("array<long>")).alias("words"),
                        F.sha2(path, 256).alias("ends"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct opening (the first ``depth`` turns) that conversations share.

    ``turns`` has ``conv_id, turn, role, text``.  ``conversations`` may name further
    conversations, those without turns.  Columns: ``conv_id``, the smallest among the
    ``n_convs`` that open so; ``depth``; ``parent_conv_id``, that of the opening one turn
    shorter; ``n_children``; ``n_leaves``, openings below (or this one) that no
    conversation goes on from; ``saved_tokens``, the words that need not be computed
    again in this opening and those below; ``ends_sha256``, a hash of the ids of the
    conversations that end here, in ascending order and joined by commas.

    Turns are ordered by ``turn``, null first; equal numbers by content.  Null roles and
    texts read as empty.  Repeated rows are repeated turns.  Rows with a null ``conv_id``
    are left out.  Other columns are ignored; an empty table gives none.  A conversation's
    turns (32 characters each, whatever their length) are held by one task.
    """
    paths = _conversation_paths(turns.where("conv_id is not null"), conversations)
    paths = staged(paths, "conversation-paths")
    distinct = paths.groupBy("path", "words", "ends").agg(
        F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("conv_id"))
    size = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    ranges = distinct.select("path", "words", "members", "conv_id", "ends").repartitionByRange(
        size // TURNS_PER_RANGE + 1, "path").sortWithinPartitions("path")
    nodes = staged(ranges.mapInArrow(_nodes, NODES), "tree-nodes")

    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends"]
    edges = staged(_merge_edges(nodes.where("edge is not null")), "edge-nodes")
    parents = edges.select(F.col("edge").alias("parent_edge"), F.col("conv_id").alias("parent"))
    whole = nodes.where("edge is null").select(*columns, "parent_edge").unionByName(
        edges.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns, "parent_edge"))
    whole = whole.join(broadcast_if_small(parents), "parent_edge", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "parent"))

    ids = (paths.select("ends", "conv_id").repartitionByRange("ends", "conv_id").sortWithinPartitions("ends", "conv_id")
           .mapInArrow(_id_pieces, "ends string, from_id long, ids string"))
    hashes = (ids.repartition("ends").sortWithinPartitions("ends", "from_id")
              .mapInArrow(_hash_pieces, "ends string, ends_sha256 string"))
    ended = whole.where("ends is not null").join(hashes, "ends")
    passed = whole.where("ends is null").withColumn("ends_sha256", F.lit(hashlib.sha256().hexdigest()))
    result = [c for c in columns if c != "ends"] + ["ends_sha256"]
    return ended.select(*result).unionByName(passed.select(*result)).withColumn("depth", F.col("depth").cast("long"))
