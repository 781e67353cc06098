"""Groups of texts whose sets of word shingles are nearly equal, found with count vectors in R-trees.

Two sets link when their Jaccard similarity reaches 9/10, that is when they differ in at most a 19th of their summed
sizes. Tokens are hashed into groups, one more than that number. So at least one group of two linked sets is equal,
and equal groups bring candidates together into clusters; no pair is formed yet. In a cluster every set is a point:
its counts per group. The overlap of two sets is at most the sum of their smaller counts, and that of a set with all
sets of a box at most the sum over the box's upper corner. An R-tree over the points leaves few pairs, which are then
compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.llm.components import components
from wordcast.session import stored

SHINGLE = 3
#: Sets link when LINK[1] * overlap >= LINK[0] * (sum of both sizes); 9/19 is a Jaccard similarity of 9/10.
LINK = (9, 19)
#: Groups with fewer shingles say little; a few of them may be left out as keys.
SMALL = 4
#: Coordinates of a point in the R-tree, and entries of one of its nodes.
GROUPS = 48
FANOUT = 32
#: Shingles of a block. Larger clusters are cut into blocks, of which any two meet in a task.
BLOCK = 4_000_000
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; of the whole sequence if it has fewer words; else none."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    plain, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    spans = zip(starts, ends[min(size, len(words)) - 1 :].tolist())
    return np.unique(np.fromiter((xxhash.xxh3_64_intdigest(plain[a:b]) for a, b in spans), np.uint64))


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text.as_py()) for text in batch["text"]]
        nodes = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
        sizes, keys = pa.array([len(s) for s in sets], pa.int64()), pa.array(map(group_keys, sets), pa.list_(pa.int64()))
        columns = [batch["doc_id"], batch["print"], sizes, pa.array(nodes), keys]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "print", "n_shingles", "node", "keys"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([shingles(text.as_py()).tobytes() for text in batch["text"]], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["node"], sets], ["node", "shingles"])


@cache
def size_levels(most: int) -> list[int]:
    """Bounds of size classes so that linked sets lie in one class or in neighbouring ones; the last is above ``most``."""
    less, total = LINK
    bounds = [1]
    while bounds[-1] <= most:
        bounds.append(max(bounds[-1] + 1, (bounds[-1] - 1) * (total - less) // less + 1))
    return bounds


def group_keys(tokens: np.ndarray) -> np.ndarray:
    """One key for each group of a set, in its own size class and the next; different linked sets share one at least.

    ``spare`` small groups may go without a key. As each of two sets may leave out that many, there are twice as
    many further groups."""
    bounds = size_levels(32 << len(tokens).bit_length())
    own = int(np.searchsorted(bounds, len(tokens), "right")) - 1
    less, total = LINK
    found = []
    for level in (own, own + 1):
        differing = 2 * (bounds[level + 1] - 1) * (total - 2 * less) // total
        if not differing:
            continue  # so small that only equal sets link
        spare = differing // 8 + 1
        groups = differing + 1 + 2 * spare
        mixed = tokens * np.uint64(0x9E3779B97F4A7C15)
        group = ((mixed >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)
        sizes, sums = np.bincount(group, minlength=groups), np.zeros(groups, np.uint64)
        np.add.at(sums, group, mixed ^ mixed >> np.uint64(29))
        kept = np.ones(groups, bool)
        smallest = np.argsort(sizes, kind="stable")[:spare]
        kept[smallest[sizes[smallest] < SMALL]] = False
        at = np.flatnonzero(kept).astype(np.uint64)
        found.append((sums[kept] + at * np.uint64(0xC2B2AE3D27D4EB4F)) * np.uint64(2 * level + 1))
    return np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)


def _emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(key, node)``; of equal sets in a batch one is enough."""
    for batch in batches:
        batch = batch.take(pa.array(np.unique(batch["node"].to_numpy(), return_index=True)[1]))
        nodes = np.repeat(batch["node"].to_numpy(), np.diff(batch["keys"].offsets.to_numpy()))
        yield pa.RecordBatch.from_arrays([batch["keys"].flatten(), pa.array(nodes)], ["key", "node"])


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads keys in order and ties the sets of each key to its first one."""
    last_key, first = None, None
    for batch in batches:
        if not len(batch):
            continue
        key, node = batch["key"].to_numpy(), batch["node"].to_numpy()
        starts = np.r_[True, key[1:] != key[:-1]]
        starts[0] = key[0] != last_key
        at = np.maximum.accumulate(np.where(starts, np.arange(len(key)), -1))
        firsts = np.where(at >= 0, node[at], first)
        last_key, first = key[-1], firsts[-1]
        more = ~starts
        yield pa.RecordBatch.from_arrays([pa.array(firsts[more].astype(np.int64)), pa.array(node[more])], ["a", "b"])


class CountTree:
    """A packed R-tree over count vectors; ``near`` finds the sets that may overlap enough with a given one."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((*counts.T[:4], sizes))
        upper, smallest = counts[self.order], sizes[self.order]
        self.levels = [(upper, smallest)]
        while len(upper) > FANOUT:
            starts = np.arange(0, len(upper), FANOUT)
            upper, smallest = np.maximum.reduceat(upper, starts), np.minimum.reduceat(smallest, starts)
            self.levels.append((upper, smallest))
        self.alive = np.ones(len(counts), bool)

    def near(self, counts: np.ndarray, size: int) -> np.ndarray:
        """Positions of the remaining points whose bound on the overlap suffices."""
        less, total = LINK
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            upper, smallest = self.levels[depth]
            if not depth:
                nodes = nodes[self.alive[self.order[nodes]]]
            bound = np.minimum(upper[nodes], counts).sum(1, dtype=np.int64)
            nodes = nodes[total * bound >= less * (smallest[nodes] + size)]
            if depth:
                below = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = below[below < len(self.levels[depth - 1][0])]
        return self.order[nodes]


def linked(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect exactly the sets that are connected: each one leads on to what is near it and still alone."""
    less, total = LINK
    sizes = np.array([len(s) for s in sets])
    counts = np.stack([np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS) for s in sets])
    tree = CountTree(counts.astype(np.int32), sizes)
    for start in range(len(sets)):
        if not tree.alive[start]:
            continue
        tree.alive[start] = False
        waiting = [start]
        while waiting:
            one = waiting.pop()
            near = tree.near(counts[one], sizes[one])
            if not len(near):
                continue
            tokens, ends = np.concatenate([sets[i] for i in near]), np.cumsum(sizes[near])
            at = np.minimum(np.searchsorted(sets[one], tokens), len(sets[one]) - 1)
            overlap = np.add.reduceat((sets[one][at] == tokens).astype(np.int64), np.r_[0, ends[:-1]])
            for other in near[total * overlap >= less * (sizes[near] + sizes[one])].tolist():
                tree.alive[other] = False
                waiting.append(other)
                yield one, other


def _cluster_links(table: pa.Table) -> pa.Table:
    nodes = table["node"].to_numpy()
    pairs = list(linked([np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"]]))
    a, b = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.table({"a": nodes[a], "b": nodes[b]})


def set_clusters(rows: DataFrame) -> DataFrame:
    """``(node, component)`` of the different sets in ``rows (node, keys)`` that have an equal group with another."""
    keyed = rows.select("node", "keys").mapInArrow(_emit_keys, "key long, node long")
    stars = keyed.repartition("key").sortWithinPartitions("key", "node").mapInArrow(_stars, "a long, b long")
    return components(stars.where("a <> b").distinct())


def cluster_links(sets: DataFrame) -> DataFrame:
    """``(a, b)`` from ``sets (node, component, n_shingles, shingles)``: links that connect exactly the linked sets.

    A component is searched in one task, or in blocks of bounded size."""
    blocks = F.ceil(F.sum("n_shingles") / F.lit(BLOCK)).cast("int").alias("blocks")
    blocked = stored(sets.groupBy("component").agg(blocks), "shingle-blocks")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != own) | (F.col("blocks") == 1))
    dealt = sets.join(blocked, "component").select("node", "component", "shingles", own.alias("own"), F.explode(others).alias("other"))
    low, high = F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    return dealt.groupBy("component", low, high).applyInArrow(_cluster_links, "a long, b long")


def near_equal_texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs (doc_id, text)``.

    A component is named by its smallest doc_id; null ids don't name one. Texts without a word have an empty set and
    link with nothing, not even each other. Texts with fewer words than a shingle are one shingle. Repeated rows are
    each returned; extra columns are ignored. Sets and texts with equal 64-bit hashes count as equal."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, print long, n_shingles long, node long, keys array<long>"
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("print"))
    rows = stored(texts.mapInArrow(_keyed, schema), "shingle-keys")
    some = rows.where("n_shingles > 0")
    row = F.min(F.struct("doc_id", "print")).alias("row")
    one = some.groupBy("node").agg(F.min("doc_id").alias("least"), row, F.first("n_shingles").alias("n_shingles"))
    names = stored(one, "distinct-shingle-sets")
    members = stored(set_clusters(some).join(names, "node").drop("least"), "shingle-clusters")
    # Only sets that share a group with another are made again, from one row each. That is a fixed share of the texts,
    # too much to broadcast.
    of_row = (F.col("print") == F.col("row.print")) & F.col("doc_id").eqNullSafe(F.col("row.doc_id"))
    again = texts.join(members.select("node", "row").hint("merge"), of_row).dropDuplicates(["node"])
    sets = again.select("node", "text").mapInArrow(_sets, "node long, shingles binary")
    found = components(cluster_links(stored(members.join(sets, "node"), "clustered-sets")))
    named = stored(names.join(found, "node", "left").withColumn("component", F.coalesce("component", "node")), "named-sets")
    least = stored(named.groupBy("component").agg(F.min("least").alias("component_id")), "set-components")
    of_set = stored(named.join(least, "component").select("node", "component_id"), "component-of-set")
    joined = rows.select("doc_id", "n_shingles", "node").join(of_set, "node", "left")
    name = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return joined.select("doc_id", "n_shingles", name.alias("component_id"))


def document_shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size of every document's shingle set and the group of near-equal sets it belongs to."""
    return near_equal_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
