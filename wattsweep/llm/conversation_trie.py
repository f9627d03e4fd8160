"""Prefix trie of conversations: which openings they share, and how many words sharing them saves.

A conversation becomes a path of fixed-width turn codes.  Splitters sampled from the paths deal them by range to
sorted shards.  A node can have members in more than one shard only if it lies on a splitter's path; these nodes are
the skeleton.  A shard finishes all other nodes by itself in one pass over its rows, and gives partial sums for
nodes of the skeleton, which are then added up.  Splitters tell copies of a conversation apart by id, so that even
a conversation that occurs very often spreads over many shards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattsweep.llm.repeats import written
from wattsweep.session import broadcast_small

HASH_DIGITS = 32
CODE = HASH_DIGITS + 8  # A turn's code: hash of role and text, then the number of words, both in hexadecimal digits.
SHARD_CHARS = 1 << 26
SAMPLES_PER_SHARD = 20
SPLITTER_TURNS = 256  # Longer splitters are cut; copies of a conversation longer than that share a shard.
ENDS_PER_ROW = 50_000
BATCH_ROWS = 10_000
NOTHING = hashlib.sha256(b"").hexdigest()

NODES = ("skeleton string, parent string, shard int, conv_id long, depth int, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, ends string")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path``: the codes of a conversation's turns in order, without separators."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    code = F.concat(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, HASH_DIGITS),
                    F.lpad(F.hex(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))), CODE - HASH_DIGITS, "0"))
    rows = turns.select("conv_id", F.struct("turn", code.alias("code")).alias("turn")).filter("conv_id is not null")
    paths = rows.groupBy("conv_id").agg(F.array_join(F.sort_array(F.collect_list("turn"))["code"], "").alias("path"))
    if conversations is not None:
        paths = (conversations.select("conv_id").filter("conv_id is not null").distinct()
                 .join(paths, "conv_id", "left").withColumn("path", F.coalesce("path", F.lit(""))))
    return paths.select(F.col("conv_id").cast("long").alias("conv_id"), "path")


def _splitters(paths: DataFrame) -> list[tuple[str, int]]:
    """Places that cut the sorted paths into shards of about equal numbers of conversations."""
    n, chars = paths.agg(F.count("*"), F.coalesce(F.sum(F.length("path")), F.lit(0))).first()
    shards = max(int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")), chars // SHARD_CHARS)
    every = max(1, n // (shards * SAMPLES_PER_SHARD))
    sample = sorted((r.path, r.conv_id) for r in paths.filter(F.pmod(F.xxhash64("conv_id"), F.lit(every)) == 0)
                    .select(F.substring("path", 1, SPLITTER_TURNS * CODE).alias("path"), "conv_id").toLocalIterator())
    return sorted({sample[k * len(sample) // shards] for k in range(1, shards)}) if sample else []


def _shared_turns(a: str, b: str) -> int:
    """Turns at the beginning that two paths have in common."""
    if a == b:
        return len(a) // CODE
    k = 0
    while k + CODE <= len(a) and a[k:k + CODE] == b[k:k + CODE]:
        k += CODE
    return k // CODE


class _Node:
    """A node on the path of the current row."""

    __slots__ = ("in_skeleton", "words", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends", "waiting")

    def __init__(self, in_skeleton: bool, words: int) -> None:
        self.in_skeleton, self.words = in_skeleton, words
        self.conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved = None, 0, 0, 0, 0
        self.ends = None      # Digest of the ids of conversations that end here; in the skeleton, the ids themselves.
        self.waiting = []     # Finished children, which lack nothing but the least id of this node.

    def add_members(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs


class _Shard:
    """Builds the nodes of one shard from its sorted paths and keeps only those on the current path open."""

    def __init__(self, shard: int, splitters: list[tuple[str, int]]) -> None:
        self.shard = shard
        self.borders = [path for path, _ in splitters[max(0, shard - 1):shard + 1]]
        self.path, self.open, self.rows = "", [_Node(True, 0)], []

    def add(self, path: str, conv_id: int) -> None:
        if path != self.path:
            self._close(_shared_turns(self.path, path))
            common = max((_shared_turns(border, path) for border in self.borders), default=0)
            for depth in range(len(self.open), len(path) // CODE + 1):
                self.open.append(_Node(depth <= common, int(path[depth * CODE - 8:depth * CODE], 16)))
            self.path = path
        node = self.open[-1]
        node.add_members(conv_id, 1)
        if node.in_skeleton:
            node.ends = node.ends or []
            node.ends.append(str(conv_id))
            if len(node.ends) == ENDS_PER_ROW:
                self._give_ends(node, len(self.open) - 1)
        elif node.ends is None:
            node.ends = hashlib.sha256(str(conv_id).encode())
        else:
            node.ends.update(f",{conv_id}".encode())

    def _give_ends(self, node: _Node, depth: int) -> None:
        self.rows.append((self.path[:depth * CODE], None, self.shard, int(node.ends[0]), depth, None, 0, 0, 0, 0, ",".join(node.ends)))
        node.ends = None

    def _close(self, depth: int) -> None:
        """Finish the open nodes below ``depth``."""
        while len(self.open) > depth + 1:
            node, parent, at = self.open.pop(), self.open[-1], len(self.open)
            parent.add_members(node.conv_id, node.n_convs)
            if node.in_skeleton:
                self._give_sums(node, at)
                continue
            self.rows += [(None, None, None, *row[:2], node.conv_id, *row[2:]) for row in node.waiting]
            n_leaves, saved = node.n_leaves or 1, node.saved + (node.n_convs - 1) * node.words
            parent.n_children += 1
            parent.n_leaves += n_leaves
            parent.saved += saved
            row = (node.conv_id, at, node.n_convs, node.n_children, n_leaves, saved,
                   node.ends.hexdigest() if node.ends else NOTHING)
            if parent.in_skeleton:
                self.rows.append((None, self.path[:(at - 1) * CODE], None, *row[:2], None, *row[2:]))
            else:
                parent.waiting.append(row)

    def _give_sums(self, node: _Node, depth: int) -> None:
        if node.ends:
            self._give_ends(node, depth)
        self.rows.append((self.path[:depth * CODE], None, self.shard, node.conv_id, depth, None, node.n_convs,
                          node.n_children, node.n_leaves, node.saved, None))

    def finish(self) -> None:
        self._close(0)
        self._give_sums(self.open[0], 0)


def _shard_nodes(paths: DataFrame, splitters: list[tuple[str, int]]) -> DataFrame:
    """Finished nodes (``skeleton`` null) and partial sums and ends of nodes of the skeleton."""
    schema = pa.schema([(c.split()[0], {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}[c.split()[1]])
                        for c in NODES.split(", ")])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            shard = pa.array([bisect_right(splitters, key) for key in keys], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, shard], names=["conv_id", "path", "shard"])

    def given(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for conv_id, path, number in zip(*(c.to_pylist() for c in batch.columns)):
                if shard is None or shard.shard != number:
                    if shard:
                        shard.finish()
                        yield given(shard.rows)
                    shard = _Shard(number, splitters)
                shard.add(path, conv_id)
                if len(shard.rows) >= BATCH_ROWS:
                    yield given(shard.rows)
                    shard.rows = []
        if shard:
            shard.finish()
            yield given(shard.rows)

    return (paths.mapInArrow(deal, "conv_id long, path string, shard int")
            .repartitionById(len(splitters) + 1, "shard").sortWithinPartitions("shard", "path", "conv_id")
            .mapInArrow(build, NODES))


def _digests(ends: DataFrame) -> DataFrame:
    """Digest of the ids of each node, whose parts stream past in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        done = lambda: pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "sha"])
        for batch in batches:
            for other, part in zip(batch.column("skeleton").to_pylist(), batch.column("ends").to_pylist()):
                if digest and other == node:
                    digest.update(b",")
                else:
                    if digest:
                        yield done()
                    node, digest = other, hashlib.sha256()
                digest.update(part.encode())
        if digest:
            yield done()

    return (ends.repartition("skeleton").sortWithinPartitions("skeleton", "shard", "conv_id").select("skeleton", "ends")
            .mapInArrow(run, "node string, sha string"))


def _skeleton_nodes(rows: DataFrame) -> DataFrame:
    """Add up the partial sums of the skeleton and carry leaves and savings to all nodes above.

    The skeleton holds no more nodes than the splitters have turns, however many conversations there are."""
    above = F.when(F.col("depth") > 0, F.expr(f"substring(node, 1, (depth - 1) * {CODE})"))
    words = F.when(F.col("depth") > 0, F.conv(F.substring("node", -8, 8), 16, 10).cast("long")).otherwise(F.lit(0))
    sums = written(rows.groupBy(F.col("skeleton").alias("node"), "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
        .withColumn("above", above), "skeleton-sums")
    branches = sums.groupBy(F.col("above").alias("node")).agg(F.count("*").alias("branches"))
    own = (sums.join(branches, "node", "left")
           .withColumn("n_children", F.col("n_children") + F.coalesce("branches", F.lit(0)))
           .withColumn("n_leaves", F.when(F.col("n_children") == 0, F.lit(1)).otherwise(F.col("n_leaves")))
           .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * words))
    own = written(own, "skeleton-nodes")
    carried = (own.withColumn("up", F.explode(F.sequence(F.lit(0), "depth")))
               .groupBy(F.expr(f"substring(node, 1, up * {CODE})").alias("node"))
               .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    parents = own.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return (own.drop("n_leaves", "saved_tokens").join(carried, "node").join(parents, "above", "left")
            .join(_digests(rows.filter("ends is not null")), "node", "left")
            .withColumn("ends_sha256", F.coalesce("sha", F.lit(NOTHING))))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations (a node of their trie), the empty one (the root) included.

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by ``turn``, null first, and equal ones by a hash of
    what they say.  Null roles and texts count as empty, repeated rows as further turns.  Turns without a
    ``conv_id`` are left out, other columns are not read, and an empty table gives no rows.  ``conversations`` may list
    more ids (``conv_id``) of conversations that have no turn and end at the root.

    Returns ``conv_id`` (least member), ``depth`` (turns), ``parent_conv_id`` (least member of the node above),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children below or at the node),
    ``saved_tokens`` (words that are stored once instead of once per member, from this node's last turn on downwards)
    and ``ends_sha256`` (digest of the ids, in order and joined by commas, of conversations that end here).
    """
    paths = written(conversation_paths(turns, conversations), "conversation-paths")
    rows = written(_shard_nodes(paths, _splitters(paths)), "trie-nodes")
    skeleton = written(_skeleton_nodes(rows.filter("skeleton is not null")), "skeleton")
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    finished = rows.filter("skeleton is null").withColumnRenamed("ends", "ends_sha256")
    tops = skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("top_id"))
    below = (finished.filter("parent is not null").drop("parent_conv_id").join(broadcast_small(tops), "parent")
             .withColumnRenamed("top_id", "parent_conv_id"))
    whole = finished.filter("parent is null").select(names).union(below.select(names)).union(skeleton.select(names))
    return whole.withColumn("depth", F.col("depth").cast("long"))
