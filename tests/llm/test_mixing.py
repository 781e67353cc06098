"""Source mixing: targets against an iterative re-sharing, copies within their bounds."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from wordcast.llm.mixing import mix_sources, repetitions, source_targets


def reshared(sizes):
    """Share by weight, stop at three times the size, share the excess again until nobody is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, open_ = {}, set(order)
    while open_:
        rest = sum(sizes.values()) - sum(target.values())
        level = rest / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] for s in over} if over else {s: weight[s] * level for s in open_}
        open_ = open_ - over if over else set()
    return target


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 100, "b": 100, "c": 100},
        {"a": 1000, "b": 1, "c": 2, "d": 30, None: 5},
        {"a": 0, "b": 10},
        {"b": 0},
        {"é": 7, "z": 900, "Z": 3, "": 40, "b": 41, "c": 42, "d": 1},
    ],
)
def test_targets_equal_iterative_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table).collect()}
    assert got == pytest.approx(reshared(sizes))


def test_documents_are_repeated_within_their_rate(documents):
    rows = [(i, "one two\tthree x " * (i % 5), "en", "big" if i % 3 else None) for i in range(300)]
    rows += [(1000, None, "en", "small"), (1001, "word", "en", "small")]
    docs = documents(rows, extra="mix")
    planned = repetitions(docs).select("doc.doc_id", "doc.text", "mix.*").collect()
    assert len(planned) == len(rows)
    for r in planned:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        rate = r.target / r.source_size
        assert int(rate) <= r.copies <= int(rate) + 1
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in planned if r.copies})


def test_taken_words_come_near_the_targets(documents):
    docs = documents([(i, "w " * 10, "en", f"s{i % 4 if i % 2 else 0}") for i in range(6000)])
    rows = repetitions(docs).select("doc.source", "mix.*").groupBy("source").agg({"target": "max", "source_size": "max"})
    target = {r.source: r["max(target)"] for r in rows.collect()}
    taken = Counter(r.source for r in mix_sources(docs).collect())
    for source, words in target.items():
        assert taken[source] * 10 == pytest.approx(words, rel=0.1)


def test_empty_table(documents):
    assert mix_sources(documents([(1, "a")]).where("false")).count() == 0


def test_small_sources_come_near_their_targets(documents):
    """Fifty documents of very different lengths leave a single coin far from most targets."""
    rng = random.Random(9)
    rows = [(i, "w " * int(rng.lognormvariate(4, 1)), "en", f"s{i % 12}") for i in range(600)]
    planned = repetitions(documents(rows)).select("doc.source", "mix.*").collect()
    for source in {r.source for r in planned}:
        own = [r for r in planned if r.source == source]
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, rel=0.05)
