"""Language identification with error-correcting output codes.

Every language has a codeword. One binary classifier for each bit, over hashed n-grams of three bytes, tells the
languages with a 1 from those with a 0. A text gets the language whose codeword has the least loss over all bits,
each weighted by how well it separates the languages; a close second marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Training texts of each language, at most about so many. They are drawn by a hash of the id.
PER_LANGUAGE = 2000
#: Hash buckets of the n-grams.
BUCKETS = 1 << 14
#: With more languages than this, codewords are drawn at random rather than listed in full.
LISTED = 7
#: A text is ambiguous when the second-best codeword's loss is within this share of the best one's.
CLOSE = 0.01
#: Letters in lower case stay; other ASCII characters separate words.
PLAIN = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits, 1 or -1
    weights: np.ndarray  # buckets x bits
    trust: np.ndarray  # weight of each bit in the loss


def n_grams(text: str) -> np.ndarray:
    """Hash buckets of all n-grams of three bytes; a text counts as having a space at both ends."""
    data = np.frombuffer(b" " + text.lower().encode().translate(PLAIN) + b" ", np.uint8).astype(np.uint32)
    whole = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    whole = whole[whole != 0x202020]
    return whole * np.uint32(2654435761) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def codewords(languages: int) -> np.ndarray:
    """A codeword for each language with every pair far apart: all different splits if there are few languages,
    else the best of some random sets with a fixed seed."""
    if languages <= LISTED:
        splits = range(1, 1 << max(languages - 1, 0))
        return np.array([[1 if s >> i & 1 else -1 for s in splits] for i in range(languages)]).reshape(languages, -1)
    draw, bits = np.random.default_rng(0), int(np.ceil(10 * np.log2(languages)))
    sets = [draw.choice([-1, 1], (languages, bits)) for _ in range(50)]
    best = max(sets, key=lambda c: min(np.count_nonzero(a != b) for a, b in combinations(c, 2)))
    return best[:, np.abs(best.sum(axis=0)) < languages]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, bucket, weight)``: the n-gram counts of each batch's texts, longer texts counting less a gram."""
    for batch in batches:
        counts: dict[str, np.ndarray] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            grams = n_grams(text)
            if len(grams):
                own = counts.setdefault(lang, np.zeros(BUCKETS))
                own += np.bincount(grams, minlength=BUCKETS) / len(grams) ** 0.5
        for lang, own in counts.items():
            bucket = np.flatnonzero(own)
            columns = [pa.array([lang] * len(bucket)), pa.array(bucket.astype(np.int32)), pa.array(own[bucket])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "weight"])


def fit_languages(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from ``labelled (doc_id, text, lang)``; rows with a null text or lang teach nothing.

    About ``per_language`` texts of each language are used, all if it has fewer. Their n-gram counts are
    added up by Spark; one vector for each language is all that reaches the driver."""
    known = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((BUCKETS, 0)), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    coin = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = known.where(coin < share[F.col("lang")]).select("lang", "text")
    summed = sample.mapInArrow(_counts, "lang string, bucket int, weight double").groupBy("lang", "bucket").agg(F.sum("weight").alias("weight"))
    counts: dict[str, np.ndarray] = {}
    for lang, own in summed.toPandas().groupby("lang", sort=True):
        counts[lang] = np.bincount(own["bucket"], own["weight"], BUCKETS)
    codes = codewords(len(counts))
    rates = np.array([(c + 0.5) / (c + 0.5).sum() for c in counts.values()]).reshape(-1, BUCKETS)
    ones, zeros = codes == 1, codes == -1
    weights = np.log((rates.T @ ones) / ones.sum(0)) - np.log((rates.T @ zeros) / zeros.sum(0))
    margins = codes * (rates @ weights)  # what each classifier says of an average text of each language
    scale = margins.mean(0)
    return LanguageModel(list(counts), codes, (weights / scale).astype(np.float32), np.clip(margins.min(0) / scale, 0.05, 1))


def decode(model: LanguageModel, text: str | None) -> tuple[str, float, bool]:
    """``(language, score, ambiguous)`` of one text. Without a letter it is undetermined, with score 0."""
    if not model.languages or not text or next(filter(str.isalpha, text), None) is None:
        return UNDETERMINED, 0.0, True
    if len(model.languages) == 1:
        return model.languages[0], 1.0, False
    grams = n_grams(text)
    if len(grams) < 4 * BUCKETS // 10:
        said = model.weights[grams].mean(0)
    else:
        said = np.bincount(grams, minlength=BUCKETS) @ model.weights / len(grams)
    losses = np.exp(-np.clip(model.codes * said, -5, 5)) @ model.trust
    first, second = np.argpartition(losses, 1)[:2]
    score = 1 - losses[first] / losses[second]
    return model.languages[first], float(score), bool(score < CLOSE)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(row, lang_pred, score, ambiguous)``: each row of ``docs`` as a struct with the language of its whole text.

    ``score`` runs from 0, where two languages fit equally well, towards 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*(decode(model, text.as_py()) for text in batch["read"]))) or [[], [], []]
            kinds = (pa.string(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch["row"], *map(pa.array, found, kinds)], ["row", "lang_pred", "score", "ambiguous"]
            )

    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").alias("read"))
    schema = packed.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    return packed.mapInArrow(run, schema.schema)


def held_out(doc_id: str = "doc_id"):
    """The third of the documents that a model never learns from, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language is clear, columns unchanged; the labels in ``lang`` serve for learning."""
    model = fit_languages(docs.where(~held_out()))
    return identify(docs, model).where("not ambiguous").select("row.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones; the others measure it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_languages(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score", "ambiguous"
    )
