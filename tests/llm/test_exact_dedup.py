"""Exact deduplication against a plain dictionary over the same rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from wordcast.llm.exact_dedup import drop_copies, label_copies

ROWS = [(i, f"text {i % 7}") for i in range(1, 60)] + [(100, None), (101, ""), (102, " "), (103, "É"), (104, "É")]


def brute(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return {
        d: (max(g), len(g), d == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for d in g
    }


def test_decisions_equal_brute_force(documents):
    got = {r.doc_id: tuple(r)[1:] for r in label_copies(documents(ROWS)).collect()}
    assert got == brute(ROWS)


def test_only_winners_stay_with_all_columns(documents):
    docs = documents(ROWS, extra="keep")
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, x in brute(ROWS).items() if x[2])


def test_repeated_and_null_ids_keep_one_row(documents):
    docs = documents([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")])
    assert sorted((str(r.doc_id), r.text) for r in drop_copies(docs).collect()) == [("1", "a"), ("None", "b")]
    assert sum(r.kept for r in label_copies(docs).collect()) == 2


def test_empty_table(documents, spark):
    docs = documents([(1, "a")]).where("false")
    assert label_copies(docs).count() == 0
    assert drop_copies(docs).count() == 0
