"""SimHash groups against a direct comparison of all fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from wordcast.llm.components import components
from wordcast.llm.simhash import drop_near_copies, fingerprint, key_links, keys, near_copies


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c", "A b C d", "É Ü a b  c\td\x0be ß x\xa0y", "ab cd " * 70_000])
def test_fingerprint_is_the_majority_of_hashed_shingles(text):
    assert fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_close_fingerprints_share_a_key():
    draw = random.Random(4)
    for _ in range(300):
        a = draw.getrandbits(64)
        b = a ^ sum(1 << i for i in draw.sample(range(64), draw.randint(0, 4)))
        row, key = keys(np.array([a, b], np.uint64).view(np.int64))
        assert set(key[row == 0]) & set(key[row == 1])


def test_links_connect_crowded_and_small_keys():
    draw = random.Random(9)
    key, prints = [], []
    for k, n in enumerate([1, 2, 5, 40, 32, 33, 300]):
        centre = draw.getrandbits(64)
        for _ in range(n):
            centre ^= sum(1 << i for i in draw.sample(range(64), draw.choice([1, 3, 5])))
            key.append(k)
            prints.append(centre)
    a, b = key_links(np.array(key), np.array(prints, np.uint64))
    close = [(i, j) for i in range(len(key)) for j in range(i) if key[i] == key[j] and (prints[i] ^ prints[j]).bit_count() <= 4]
    want = groups([(prints[i], prints[j]) for i, j in close], set(prints))
    assert groups(zip(a.tolist(), b.tolist()), set(prints)) == want
    assert all((x ^ y).bit_count() <= 4 for x, y in zip(a.tolist(), b.tolist()))


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 180)] + [(200, 200), (None, 1), (300, 299)]
    links += [(41 + i, 60) for i in range(10)] + [(300, 299)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    known = [p for p in links if p[0] is not None]
    assert got == groups(known, {n for p in known for n in p})
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_equal_brute_force(documents):
    draw = random.Random(6)
    base = [[f"w{draw.randrange(500)}" for _ in range(n)] for n in (300, 200, 80, 9, 3)]
    rows = []
    for i in range(150):
        words = list(draw.choice(base))
        for _ in range(draw.randrange(3)):
            words[draw.randrange(len(words))] = "changed"
        rows.append((i + 5, " ".join(words)))
    rows += [(1000, None), (1001, ""), (1002, " "), (1003, "a b"), (1004, "A  b"), (2, "a b"), (2, "a b"), (None, "zz")]
    prints = [plain_fingerprint(t) for _, t in rows]
    pairs = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    where = groups(pairs, range(len(rows)))
    smallest = {}
    for i, r in where.items():
        smallest[r] = min((x for x in (smallest.get(r), rows[i][0]) if x is not None), default=None)
    docs = documents(rows, extra="component_id")
    got = sorted((str(r.doc_id), r.fingerprint % (1 << 64), str(r.component_id)) for r in near_copies(docs).collect())
    assert got == sorted((str(rows[i][0]), prints[i], str(smallest[where[i]])) for i in range(len(rows)))
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, smallest.values()))


def test_one_row_of_each_component_stays_where_ids_repeat_or_are_null(documents):
    one, other, third = (" ".join(f"{w}{i}" for i in range(300)) for w in "abc")
    rows = [(1, one), (7, one + " more"), (7, other), (None, third), (None, third + " more"), (9, "same"), (9, "same")]
    kept = sorted((str(r.doc_id), r.text[:2]) for r in drop_near_copies(documents(rows)).collect())
    assert kept == [("1", "a0"), ("7", "b0"), ("9", "sa"), ("None", "c0")]


def test_empty_table(documents):
    assert near_copies(documents([(1, "a")]).where("false")).count() == 0
