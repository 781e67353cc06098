"""Near-duplicate texts by SimHash, with Golay codes as fuzzy hashes of the fingerprints.

A fingerprint has 64 bits, cut into three segments. Of at most four differing bits, either one segment has none, or
two segments have one each. The perfect Golay code maps every 23-bit word to one codeword, and a word together with
its neighbours at one bit to a few. So a segment without errors is a key as it is, and two segments with one error
each share a key made of one side's codeword and the other side's neighbouring codewords. Fingerprints that share a
key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.llm.components import components
from wordcast.session import stored

SHINGLE = 4
MOST_BITS = 4
SEED = 42
#: Bits of the segments, from the lowest.
SEGMENTS = (22, 21, 21)
#: Generator polynomial of the binary Golay code of length 23: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
#: Keys with more fingerprints than this are searched from one fingerprint to the next instead of pair by pair.
CROWDED = 32
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, size: int = SHINGLE) -> int:
    """The SimHash of a whole text as a signed 64-bit number; 0 without a word."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    plain, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(size, len(words)) - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), 65536):
        spans = zip(starts[at : at + 65536], ends[at : at + 65536])
        hashes = np.array([xxhash.xxh64_intdigest(plain[a:b], SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(ends)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, print, fingerprint)`` of every row of ``docs``; ``print`` is a hash of the unchanged text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array([fingerprint(text.as_py()) for text in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["print"], made], ["doc_id", "print", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("print"))
    return hashed.mapInArrow(run, f"doc_id {kind}, print long, fingerprint long")


@cache
def golay_decoder() -> np.ndarray:
    """The index of the codeword within three bits of each 23-bit word; there is exactly one."""
    index = np.arange(4096, dtype=np.uint32)
    words = np.zeros(4096, np.uint32)
    for bit in range(12):
        words ^= np.where(index >> bit & 1, np.uint32(GENERATOR << bit), np.uint32(0))
    errors = [sum(1 << b for b in flips) for n in range(4) for flips in combinations(range(23), n)]
    table = np.empty(1 << 23, np.uint16)
    for error in errors:
        table[words ^ np.uint32(error)] = index
    return table


def keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)``: the keys of each fingerprint. Any two within MOST_BITS of each other share one."""
    whole, table = prints.view(np.uint64), golay_decoder()
    rows, made, shift = [], [], 0
    own, near = [], []
    everyone = np.arange(len(prints))
    for kind, bits in enumerate(SEGMENTS):
        segment = (whole >> np.uint64(shift) & np.uint64((1 << bits) - 1)).astype(np.uint32)
        shift += bits
        rows.append(everyone)
        made.append(np.int64(kind) << 32 | segment.astype(np.int64))
        own.append(table[segment].astype(np.int64))
        flips = np.array([0, *(1 << b for b in range(bits))], np.uint32)
        around = np.sort(table[segment[:, None] ^ flips], axis=1).astype(np.int64)
        new = np.ones(around.shape, bool)
        new[:, 1:] = around[:, 1:] != around[:, :-1]
        near.append((np.nonzero(new)[0], around[new]))
    for kind, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2), len(SEGMENTS)):
        row, code = near[j]
        rows.append(row)
        made.append(np.int64(kind) << 32 | own[i][row] << 12 | code)
        row, code = near[i]
        other = code != own[i][row]  # the pair of own codewords is there already
        rows.append(row[other])
        made.append(np.int64(kind) << 32 | code[other] << 12 | own[j][row[other]])
    return np.concatenate(rows), np.concatenate(made)


def _crowd_links(prints: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all that are connected in one crowded key, one less than its fingerprints at most."""
    left = prints
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            one = waiting.pop()
            close = np.bitwise_count(left ^ one) <= most
            if close.any():
                found, left = left[close], left[~close]
                waiting.extend(found)
                yield np.full(len(found), one), found


def key_links(key: np.ndarray, prints: np.ndarray, most: int = MOST_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints within ``most`` bits that connect all such pairs of each key; ``key`` is sorted."""
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[starts, len(key)])
    found = [(prints[:0], prints[:0])]
    for start, size in zip(starts[sizes > CROWDED].tolist(), sizes[sizes > CROWDED].tolist()):
        found += _crowd_links(prints[start : start + size], most)
    room = np.repeat(starts + sizes, sizes)
    at = np.flatnonzero(np.repeat(sizes <= CROWDED, sizes))
    for step in range(1, CROWDED):
        at = at[at + step < room[at]]
        a, b = prints[at], prints[at + step]
        close = np.bitwise_count(a ^ b) <= most
        found.append((a[close], b[close]))
    a, b = map(np.concatenate, zip(*found))
    return a, b


def _emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch["fingerprint"].to_numpy()
        for start in range(0, len(prints), 20_000):
            part = prints[start : start + 20_000]
            row, key = keys(part)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(part[row])], ["key", "fingerprint"])


def _emit_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads keys in order; the last key of a batch waits for the next batch."""
    key, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in chain(batches, [None]):
        cut = len(key)
        if batch is not None:
            key = np.concatenate([key, batch["key"].to_numpy()])
            prints = np.concatenate([prints, batch["fingerprint"].to_numpy().view(np.uint64)])
            cut = np.searchsorted(key, key[-1]) if len(key) else 0
        if cut:
            a, b = key_links(key[:cut], prints[:cut])
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1).view(np.int64), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
            key, prints = key[cut:], prints[cut:]


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """``(a, b)``: links between different fingerprints that connect exactly those connected by MOST_BITS or fewer.

    A crowd of close fingerprints gives a chain of links, not all its pairs."""
    keyed = distinct.select("fingerprint").mapInArrow(_emit_keys, "key long, fingerprint long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_emit_links, "a long, b long")


def _grouped(docs: DataFrame) -> DataFrame:
    """``(doc_id, print, fingerprint, first)`` for every row; ``first`` is the first row of its component, by id and
    text, where null ids come last."""
    rows = stored(fingerprints(docs), "fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "print")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min(place).alias("first")), "distinct-fingerprints")
    linked = components(fingerprint_links(distinct)).withColumnRenamed("node", "fingerprint")
    linked = stored(linked.join(distinct, "fingerprint"), "linked-fingerprints")
    names = stored(linked.groupBy("component").agg(F.min("first").alias("name")), "component-names")
    named = linked.join(names, "component").select("fingerprint", "name")
    every = distinct.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("name", "first").alias("first")
    )
    return rows.join(stored(every, "fingerprint-components"), "fingerprint").select(
        "doc_id", "print", "fingerprint", "first"
    )


def near_copies(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs (doc_id, text)``.

    Texts with equal or linked fingerprints are one component, named by its smallest doc_id; null ids don't name
    one. Null, empty and blank texts have fingerprint 0 and link like any other."""
    return _grouped(docs).select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each component, columns unchanged: the one with the smallest doc_id.

    Rows are told apart by id and text, as ids may be null or repeat. Where the same id and text come several times,
    one of those rows stays."""
    first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("print") == F.col("first.print"))
    rows = _grouped(docs).groupBy(F.col("doc_id").alias("of"), F.col("print").alias("of_print"), first.alias("stays"))
    listed = stored(rows.agg(F.count(F.lit(1)).alias("n")).where("not stays or n > 1"), "near-copies")

    def same(other: DataFrame):
        return (F.xxhash64(docs["text"]) == other["of_print"]) & docs["doc_id"].eqNullSafe(other["of"])

    repeated = listed.where("stays")
    once = docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(listed, same(listed), "left_anti").unionByName(once)


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    found = near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
