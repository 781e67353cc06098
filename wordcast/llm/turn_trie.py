"""The trie of conversation prefixes, and what processing each shared prefix once would save.

A conversation is a path of turn digests. Paths are dealt to shards by ranges of their order, so all conversations
below a node lie in one shard, unless the node is a prefix of a border between shards. Those prefixes are the skeleton,
a small trie that every task knows. A shard reads its paths in order and finishes all other nodes by itself. Of the
skeleton it gives partial sums, which are added up and finished last.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.llm.mixing import word_count
from wordcast.session import stored

#: Bytes of a turn's digest in a path.
STEP = 16
#: The ids of conversations with one path are joined in ranges of 2 ** ID_RANGE before they are hashed in order.
ID_RANGE = 10
#: Paths looked at to place one border between shards, and the turns of a path that count for it.
PROBES, PROBED_TURNS = 16, 128
NO_IDS = hashlib.sha256().hexdigest()

COUNTS = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
NODES = f"{COUNTS}, ends_sha256 string"
#: A finished node below the skeleton has its parent's path; a part of a skeleton node has its own path and its words.
SHARD_ROWS = f"{NODES}, parent_path binary, path binary, words long"


def conversation_paths(turns: DataFrame, words: Column, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path, words)``: the digests and sizes of each conversation's turns, in order.

    Digests cover role and text and the length of the role, so that no two different turns are equal."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary"))
    turn = F.struct("turn", role.alias("role"), digest.alias("digest"), words.alias("words"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    listed = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return listed.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join("turns.digest", "")).alias("path"),
        F.col("turns.words").alias("words"),
    )


def _common(one: bytes, two: bytes) -> int:
    """Turns with which both paths begin."""
    most = min(len(one), len(two)) // STEP
    if one[: most * STEP] == two[: most * STEP]:
        return most
    return next(i for i in range(most) if one[i * STEP : i * STEP + STEP] != two[i * STEP : i * STEP + STEP])


class _Node:
    """A node whose conversations are still being read; ``below`` are its finished children."""

    def __init__(self, depth: int, words: int, shared: bool):
        self.depth, self.words, self.shared = depth, words, shared
        self.first, self.ids, self.below = None, None, []
        self.members = self.children = self.leaves = self.saved = 0

    def add(self, members: int, first: int) -> None:
        self.members += members
        self.first = first if self.first is None else min(first, self.first)

    def row(self) -> tuple:
        ends = self.ids.hexdigest() if self.ids else None if self.shared else NO_IDS
        return self.first, self.depth, None, self.members, self.children, self.leaves, self.saved, ends


def _close(open_nodes: list[_Node], path: bytes) -> Iterator[tuple]:
    node = open_nodes.pop()
    parent = open_nodes[-1] if open_nodes else None
    if parent:
        parent.add(node.members, node.first)
    if node.shared:
        yield (*node.row(), None, path[: node.depth * STEP], node.words)
        return
    node.leaves = node.leaves or 1
    node.saved += (node.members - 1) * node.words
    for child in node.below:
        yield (*child[:2], node.first, *child[3:], None, None, None)
    parent.children += 1
    parent.leaves += node.leaves
    parent.saved += node.saved
    if parent.shared:
        yield (*node.row(), path[: parent.depth * STEP], None, None)
    else:
        parent.below.append(node.row())


def shard_nodes(pieces: Iterable[tuple], borders: list[bytes]) -> Iterator[tuple]:
    """SHARD_ROWS of ``(path, words, members, first, ids)``, which come in order of path and ids.

    Parts of a skeleton node count all their conversations, but no skeleton nodes below them."""
    open_nodes: list[_Node] = []
    before = b""
    for path, words, members, first, ids in pieces:
        if not open_nodes or path != before:
            same = _common(path, before)
            while len(open_nodes) > same + 1:
                yield from _close(open_nodes, before)
            at = bisect_right(borders, path)
            skeleton = max((_common(path, border) for border in borders[max(at - 1, 0) : at + 1]), default=0)
            for depth in range(len(open_nodes), len(path) // STEP + 1):
                open_nodes.append(_Node(depth, words[depth - 1] if depth else 0, depth <= skeleton))
            before = path
        end = open_nodes[-1]
        end.add(members, first)
        if end.ids:
            end.ids.update(b",")
        else:
            end.ids = hashlib.sha256()
        end.ids.update(ids.encode())
    while open_nodes:
        yield from _close(open_nodes, before)


def _in_shards(borders: list[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = pa.array([bisect_right(borders, path.as_py()) for path in batch["path"]], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, shard], [*batch.schema.names, "shard"])

    return run


def _read_shards(borders: list[bytes], names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("path", "words", "members", "first", "ids")
        rows = shard_nodes((row for b in batches for row in zip(*(b[c].to_pylist() for c in columns))), borders)
        kinds = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.binary(), pa.int64()]
        while some := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*some), kinds)], names)

    return run


def _finish_skeleton(table: pa.Table) -> pa.Table:
    """Add every skeleton node to its parent, the deepest first."""
    nodes = {row["path"]: row for row in table.to_pylist()}
    for path in sorted(nodes, key=len, reverse=True):
        node = nodes[path]
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        node["ends_sha256"] = node["ends_sha256"] or NO_IDS
        if path:
            parent = nodes[path[:-STEP]]
            node["parent_conv_id"] = parent["conv_id"]
            parent["n_children"] += 1
            for summed in ("n_leaves", "saved_tokens"):
                parent[summed] += node[summed]
    return pa.Table.from_pylist(list(nodes.values()), table.schema)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, words: Column | None = None) -> DataFrame:
    """One row for each different sequence of first turns in ``turns (conv_id, turn, role, text)``.

    Returns ``(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256)``: the smallest
    conversation that begins with it, its turns, the parent's smallest conversation, how many conversations begin with
    it, its children, the childless nodes below it (itself if it is one), the words saved below it if every node is
    processed once, and a digest of the ids of conversations that end there.

    Turns go by number, null first; where numbers are equal, by role and digest. Null roles and texts are empty. Rows
    without a conv_id are ignored. ``conversations (conv_id)`` may name further ones without turns. The root has depth 0;
    without any conversation there is none. ``words`` sizes a turn, in words by default."""
    spark = turns.sparkSession
    paths = conversation_paths(turns, word_count() if words is None else words, conversations)
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = stored(
        paths.groupBy("path", F.shiftright("conv_id", ID_RANGE).alias("range")).agg(
            F.first("words").alias("words"), F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("first"), ids.alias("ids")
        ).drop("range"),
        "conversation-paths",
    )
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    head = F.substring("path", 1, PROBED_TURNS * STEP).alias("path")
    probes = pieces.orderBy(F.xxhash64("path", "first")).limit(shards * PROBES).select(head).collect()
    borders = sorted({bytes(row["path"]) for row in sorted(probes)[PROBES::PROBES]})
    dealt = pieces.mapInArrow(
        _in_shards(borders), "path binary, words array<long>, members long, first long, ids string, shard int"
    )
    names = [part.split()[0] for part in SHARD_ROWS.split(", ")]
    ordered = dealt.repartition("shard").sortWithinPartitions("path", "first")
    rows = stored(ordered.mapInArrow(_read_shards(borders, names), SHARD_ROWS), "conversation-nodes")
    summed = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    kept = [F.max(c).alias(c) for c in ("ends_sha256", "words")]
    no_parent = F.lit(None).cast("long").alias("parent_conv_id")
    parts = rows.where("path is not null").groupBy("path", "depth").agg(F.min("conv_id").alias("conv_id"), no_parent, *summed, *kept)
    skeleton = stored(
        parts.groupBy(F.lit(0).alias("all")).applyInArrow(_finish_skeleton, parts.schema), "conversation-skeleton"
    )
    columns = [part.split()[0] for part in NODES.split(", ")]
    above = skeleton.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("above"))
    finished = rows.where("path is null").join(above, "parent_path", "left")
    return finished.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(columns).unionByName(
        skeleton.select(columns)
    )
