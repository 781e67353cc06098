"""Language identification: held-out accuracy on the tables, and defined answers for odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from wordcast.llm.language_id import codewords, decode, document_languages, fit_languages, identify, keep_identified

WORDS = {"en": "the and of with this house water", "de": "der und die mit diesem haus wasser", "fr": "le et la avec cette maison eau"}


def rows(n=60):
    """Texts made up for the test: shuffled words of one language."""
    draw = np.random.default_rng(2)
    langs = list(WORDS)
    return [(i, " ".join(draw.permutation(WORDS[langs[i % 3]].split())), langs[i % 3]) for i in range(n)]


def test_held_out_accuracy(spark, sf01):
    found = document_languages(spark, sf01)
    langs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    unseen = found.where("held_out").join(langs, "doc_id")
    right, n = unseen.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 250 and right / n > 0.98
    assert found.where("score < 0 or score > 1 or score is null").count() == 0
    assert found.count() == langs.count()


def test_codewords_are_apart():
    for n in (2, 3, 4, 7, 12, 60):
        codes = codewords(n)
        assert len(codes) == n and set(np.unique(codes)) == {-1, 1}
        apart = [np.count_nonzero(codes[i] != codes[j]) for i in range(n) for j in range(i)]
        assert min(apart) >= (1 if n < 3 else 2)


def test_many_languages_decode(documents):
    """Each invented language uses letters of its own."""
    texts = [(i, chr(97 + i % 20) * 3 + " " + chr(97 + i % 20) * 5, f"l{i % 20:02}") for i in range(200)]
    model = fit_languages(documents(texts))
    assert all(decode(model, text)[0] == lang for _, text, lang in texts)


def test_odd_rows_have_defined_answers(documents):
    odd = [(100, None), (101, ""), (102, "12 ... !"), (103, "the house " * 50_000), (None, "le et la avec"), (104, "ÉTÉ")]
    model = fit_languages(documents(rows()))
    docs = documents(odd, extra="score")
    found = {r.row.text: r for r in identify(docs, model).collect()}
    assert [found[t].lang_pred for t in (None, "", "12 ... !")] == ["und"] * 3
    assert found["the house " * 50_000].lang_pred == "en" and found["le et la avec"].lang_pred == "fr"
    kept = keep_identified(documents(rows() + [(d, t, None) for d, t in odd], extra="score"))
    assert kept.columns == docs.columns
    assert {r.text for r in kept.collect()} >= {t for _, t, _ in rows()}
    assert not {r.text for r in kept.collect()} & {None, "", "12 ... !"}


def test_without_labels_nothing_is_determined(documents):
    docs = documents([(1, "the house", None)])
    assert [r.lang_pred for r in identify(docs, fit_languages(docs)).collect()] == ["und"]
    assert identify(docs.where("false"), fit_languages(docs.where("false"))).count() == 0
