"""Removal of repeated strings against a dictionary of all windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from wordcast.llm import repeated_strings
from wordcast.llm.repeated_strings import WINDOW, common_prefixes, remove_repeats, shards, suffix_array, _cut_pieces, _merge


def brute(texts):
    """(kept bytes, runs) of each text, by counting every window of the corpus."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + WINDOW] for d in data for i in range(len(d) - WINDOW + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - WINDOW + 1):
            if seen[d[i : i + WINDOW]] > 1:
                gone[i : i + WINDOW] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((kept, int(np.count_nonzero(gone[:-1] & ~np.r_[False, gone[:-2]])) if len(d) else 0))
    return out


def words(draw, n):
    return " ".join(draw.choice(["lorem", "ipsum", "dolor", "é", "sit", str(draw.randrange(9999))]) for _ in range(n))


@pytest.mark.parametrize("text", [b"a", b"banana", b"aaaaaaaaaaaaaaaaaaaaaaaa", b"\0\0a\0\0\0", b"abcdefgh" * 9, b"mississippi" * 30])
def test_suffix_array_and_common_prefixes(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    suffixes = sorted(range(len(text)), key=lambda i: text[i:])
    assert order.tolist() == suffixes
    shared = [0]
    for a, b in zip(suffixes, suffixes[1:]):
        shared.append(next((n for n, (x, y) in enumerate(zip(text[a:], text[b:])) if x != y), min(len(text) - a, len(text) - b)))
    assert common_prefixes(data, order).tolist() == shared


def corpus(seed):
    draw = random.Random(seed)
    shared = [words(draw, n) for n in (60, 90, 200, 75)]
    texts = [None, "", "short", "x" * 399, "y" * 400, "z" * 401, "ab" * 700, "y" * 1000, " " * 450]
    for i in range(40):
        parts = [words(draw, draw.randrange(5, 150)) for _ in range(3)]
        parts.insert(draw.randrange(4), draw.choice(shared))
        texts.append(" ".join(parts))
    texts += [texts[12], texts[13] + "!", texts[14][7:], shared[2] + shared[1]]
    return texts


@pytest.mark.parametrize("crowded", [256, 2])
def test_removal_equals_brute_force(documents, monkeypatch, crowded):
    monkeypatch.setattr(repeated_strings, "CROWDED", crowded)
    texts = corpus(crowded)
    docs = documents(list(enumerate(texts)), extra="spans")
    got = {r.doc_id: (bytes(r.kept), r.n_runs, r.n_bytes) for r in remove_repeats(docs).collect()}
    want = {i: (*w, len((t or "").encode())) for i, (t, w) in enumerate(zip(texts, brute(texts)))}
    assert got == want


def test_a_ruler_in_a_piece_gives_few_smaller_pieces():
    piece = b"one title" + b"=-" * 2000 + b"and its text"
    batch = pa.record_batch({"doc_id": [1], "print": [2], "start": [50], "data": pa.array([piece], pa.binary())})
    rows = [row for made in _cut_pieces(iter([batch]), WINDOW) for row in made.to_pylist()]
    assert [(r["start"], r["end"]) for r in rows if r["data"] is None] == [(50 + 9, 50 + 9 + 4000)]
    windows = [r["data"] for r in rows if r["data"] is not None]
    assert sorted(windows) == sorted({piece[i : i + WINDOW] for i in range(len(piece) - WINDOW + 1)})
    assert all(piece[r["start"] - 50 : r["end"] - 50] == r["data"] for r in rows if r["data"] is not None)


def test_rulers_in_many_texts_equal_brute_force(documents, monkeypatch):
    monkeypatch.setattr(repeated_strings, "CROWDED", 2)
    draw = random.Random(6)
    rulers = ["=-" * 230, "=-" * 300 + "=", "-=" * 199 + "-", "* - " * 130, "a longer line that comes again\n" * 18]
    texts = [words(draw, draw.randrange(5, 80)) + draw.choice(rulers) + words(draw, 40) for _ in range(40)]
    got = {r.doc_id: (bytes(r.kept), r.n_runs) for r in remove_repeats(documents(list(enumerate(texts)))).collect()}
    assert got == dict(enumerate(brute(texts)))


def test_repeated_rows_and_null_ids(documents):
    text = words(random.Random(1), 200)
    docs = documents([(1, text), (1, text), (None, text + "?"), (None, "own " * 3), (2, words(random.Random(2), 200))])
    rows = remove_repeats(docs).collect()
    assert sorted(len(r.kept) for r in rows)[:2] == [0, 0]
    assert {bytes(r.kept) for r in rows if r.doc_id == 2} == {words(random.Random(2), 200).encode()}


def test_a_key_over_several_shards_is_merged(monkeypatch):
    monkeypatch.setattr(repeated_strings, "SHARD_BYTES", 1500)
    draw = random.Random(3)
    shared = words(draw, 90).encode()
    data = [words(draw, 30).encode() + (shared if i in (0, 29) else b"") + words(draw, 90).encode() for i in range(30)]
    batch = pa.record_batch({"key": pa.array([0] + [7] * 28 + [7]), "data": pa.array(data, pa.binary())})
    batch = batch.set_column(0, "key", pa.array([7] * 30))
    found = []
    for together in shards(iter([batch.slice(0, 11), batch.slice(11)])):
        assert len(together) > 1
        _merge(together)
        for table, shard in together:
            piece, start, end = shard.spans()
            found += [table["data"][int(p)].as_py()[s:e] for p, s, e in zip(piece, start, end)]
    assert len(found) == 2 and found[0] == found[1] and shared in found[0]


def test_empty_table(documents):
    assert remove_repeats(documents([(1, "a")]).where("false")).count() == 0
