"""Groups of near-equal shingle sets against all pairs of small texts made up for the test."""

from __future__ import annotations

import random

import pytest

from wordcast.llm import shingle_sets
from wordcast.llm.shingle_sets import group_keys, near_equal_texts, shingles


def shingle_set(text):
    for upper in "ABCDEFGHIJKLMNOPQRSTUVWXYZ":
        text = (text or "").replace(upper, upper.lower())
    words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def brute_force(rows):
    """Components over all pairs, named by the smallest id."""
    sets, name = [shingle_set(r[1]) for r in rows], list(range(len(rows)))

    def root(i):
        while name[i] != i:
            i = name[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                name[root(i)] = root(j)
    least = {}
    for i, row in enumerate(rows):
        least[root(i)] = min(least.get(root(i), row[0]), row[0])
    return sorted((row[0], len(sets[i]), least[root(i)]) for i, row in enumerate(rows))


def edited_texts(seed=5):
    """Texts of many lengths, each with copies that differ in one to a tenth of their words."""
    rng, rows = random.Random(seed), []
    for length in (1, 2, 3, 9, 11, 12, 20, 21, 40, 80, 81, 200, 700):
        words = [f"w{rng.randrange(5000)}" for _ in range(length)]
        for copy in range(14):
            changed = list(words)
            for _ in range(rng.randrange(0, 1 + length // 25 + (length > 20))):
                changed[rng.randrange(length)] = f"x{rng.randrange(50)}"
            if copy % 5 == 4:
                changed += words[: length // 15]
            rows.append(" ".join(changed))
    odd = ["", None, "  \n", "A b", "a  B", "a b c", "A B\tC", "a b c a b c a b c", " ", "same " * 900, "same " * 20]
    return [(i * 3 + 1, text) for i, text in enumerate(rng.sample(rows, len(rows)) + odd)]


@pytest.mark.parametrize("block", [4_000_000, 400])
def test_components_equal_those_over_all_pairs(spark, documents, monkeypatch, block):
    monkeypatch.setattr(shingle_sets, "BLOCK", block)
    rows = edited_texts()
    got = near_equal_texts(documents(rows, extra="component_id"))
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_linked_sets_share_a_key():
    rng = random.Random(1)
    for _ in range(1500):
        size = rng.randrange(8, 400)
        one = [str(rng.random()) for _ in range(size)]
        two = one[rng.randrange(0, size // 10 + 1) :] + [str(rng.random()) for _ in range(rng.randrange(0, size // 10 + 1))]
        a, b = (shingles(" ".join(words), 1) for words in (one, two))
        both = len(set(a.tolist()) & set(b.tolist()))
        if 19 * both >= 9 * (len(a) + len(b)) and a.tolist() != b.tolist():
            assert set(group_keys(a).tolist()) & set(group_keys(b).tolist()), (len(a), len(b), both)


def test_empty_table_and_repeated_rows(documents):
    assert near_equal_texts(documents([(1, "a")]).where("doc_id > 1")).collect() == []
    rows = [(2, "one two three four"), (2, "one two three four"), (7, "one two three four"), (None, "one two three four"), (9, None)]
    got = sorted(map(tuple, near_equal_texts(documents(rows)).collect()), key=str)
    assert got == sorted([(2, 2, 2), (2, 2, 2), (7, 2, 2), (None, 2, 2), (9, 0, 9)], key=str)
