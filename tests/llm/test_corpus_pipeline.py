"""The corpus pipeline over the small tables: what each stage must keep and drop."""

from __future__ import annotations

import sentencepiece

import corpus_pipeline
from wordcast.llm.piece_encoding import model_file


def test_each_stage_keeps_the_columns_and_does_its_work(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stage(spark, docs, sf001).cache()
        texts[name] = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
        assert docs.columns == columns or (name == "encode texts" and docs.columns == [*columns, "tokens"])
    known = texts["identify languages"]
    assert len(known) >= 0.97 * spark.read.parquet(f"{sf001}/documents.parquet").count()
    unique = texts["drop exact copies"]
    assert {t for _, t in unique} == {t for _, t in known} and len({t for _, t in unique}) == len(unique)
    assert set(texts["drop near copies"]) <= set(unique) and len(texts["drop near copies"]) > 0.5 * len(unique)
    assert set(texts["mix sources"]) <= set(texts["drop near copies"])
    library = sentencepiece.SentencePieceProcessor(model_proto=model_file())
    assert all(r.tokens == library.encode(r.text) for r in docs.limit(50).collect())
