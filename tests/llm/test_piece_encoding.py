"""Piece encoding against the sentencepiece library, text by text."""

from __future__ import annotations

import random

import pytest
import sentencepiece

from wordcast.llm.piece_encoding import PieceTable, decode_pieces, encode_pieces, model_file

#: Odd texts, made up for the test.
FIXED = [
    None, "", " ", "   ", "a", "  two  spaces ", "line\nbreak\ttab", "é é ß 中文 😀👍🏽 \x00", "▁ ▁a", "²." * 9,
    "</s><0x0A><unk>", "a" * 5000, "ab" * 30000, " " * 3000, "don't 'll 12,345.67 x²", "​ x", "=-=-" * 500,
]


@pytest.fixture(scope="module")
def model():
    return model_file()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def test_spark_columns_equal_the_library(documents, model, library):
    docs = documents(list(enumerate(FIXED)), extra="tokens")
    rows = decode_pieces(encode_pieces(docs, model), model).collect()
    assert len(rows) == len(FIXED)
    for r in rows:
        ids = library.encode(r.text or "")
        assert r.tokens == ids
        assert r.decoded == library.decode(ids)
        assert r.source == "a"


def test_random_joins_of_pieces(model, library):
    table, rng = PieceTable(model), random.Random(5)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, len(library))] + ["é", "中", "\n", "😀"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 6)))
        ids = library.encode(text)
        assert list(table.encode(text)) == ids, text
        assert table.decode(ids) == library.decode(ids), text


def test_broken_bytes_decode_like_the_library(model, library):
    table = PieceTable(model)
    byte = {b: i for b, i in table.bytes.items()}
    for ids in ([byte[0xE4]], [byte[0xE4], byte[0xB8]], [byte[0xFF], byte[0x41]], [byte[0xC3], byte[0xA9]]):
        assert table.decode(ids) == library.decode(ids)


def test_empty_table(documents, model):
    assert encode_pieces(documents([(1, "a")]).where("false"), model).count() == 0
