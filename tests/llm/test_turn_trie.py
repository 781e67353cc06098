"""The trie of conversation prefixes against a plain dictionary of prefixes, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from wordcast.llm.turn_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, path string"


def brute_force(conversations):
    """``conversations``: id to list of (role, text)."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        parents = {other[:-1] for other in members if other}
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        saved = sum((len(members[o]) - 1) * len(o[-1][1].split()) for o in below if o)
        rows.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(o) == len(node) + 1 for o in below), sum(o not in parents for o in below), saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def table(spark, conversations):
    rows = [(c, i, r, t, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return spark.createDataFrame(rows, TURNS).repartition(5), ids


@pytest.mark.parametrize("partitions", ["1", "8", "40"])
def test_nodes_equal_a_dictionary_of_prefixes(spark, partitions):
    rng, conversations = random.Random(7), {-3: [], 5000: [], 2: [("", "")]}
    for conv in range(10, 400):
        depth = rng.choice([1, 2, 2, 3, 5, 9])
        conversations[conv * 7] = [(("user", "assistant")[i % 2], f"t{rng.randrange(3)} and so on"[: rng.choice([3, 9])]) for i in range(depth)]
    for conv in range(9000, 9300):
        conversations[conv] = [("user", "hello there")] * (1 + conv % 2)  # two much repeated conversations
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = [tuple(r) for r in conversation_trie(*table(spark, conversations)).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(got) == len(set(got)) and set(got) == brute_force(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "user", "a b", "x"), (1, 0, None, None, "x"), (None, 0, "user", "lost", "x"), (4, 3, "user", "a b", "x")]
    rows += [(6, 0, "user", "w " * 200_000, "x")] * 2
    got = {tuple(r) for r in conversation_trie(spark.createDataFrame(rows, TURNS)).collect()}
    long = ("user", "w " * 200_000)
    assert got == brute_force({1: [("user", "a b"), ("", "")], 4: [("user", "a b")], 6: [long, long]})
    assert conversation_trie(spark.createDataFrame([], TURNS)).collect() == []
