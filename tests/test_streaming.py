"""Incremental and streaming maintenance equals the batch jobs over everything delivered.

The posts and publications below are made up for the test: late posts, a copy collected months later that changes the
text, a post dated far ahead, an undated row and revisions that arrive out of order.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wordcast.operators import text
from wordcast.operators.terms import term_totals
from wordcast.sources import schemas
from wordcast.sources.ingest import clean_daily_cases, clean_posts, clean_term_counts
from wordcast.streaming import forecast
from wordcast.streaming.series import SeriesRevisions, read_publications_stream, start_series_stream

T = dt.datetime


def post(pid, date, body, fetched):
    return (pid, "u", None, 1, False, date, body, None, None, False, fetched)


BATCHES = [
    [
        post(1, "2024-03-01 10:00:00", "Flu cases rise in the city", T(2024, 3, 1, 12)),
        post(2, "2024-03-01 11:00:00", "masks masks and more masks", T(2024, 3, 1, 13)),
        post(3, None, "undated text here", T(2024, 3, 1, 14)),
        post(8, "2094-01-01 00:00:00", "greetings from the future", T(2024, 3, 1, 15)),
    ],
    [
        post(2, "2024-03-01 11:00:00", "masks masks and more masks", T(2024, 3, 2, 9)),
        post(4, "2024-03-02 08:00:00", "cases fall, masks stay", T(2024, 3, 2, 10)),
        post(5, "2024-03-02 09:30:00", None, T(2024, 3, 2, 11)),
    ],
    [
        post(6, "2024-03-01T23:59:59Z", "late flu report", T(2024, 3, 21, 8)),
        post(7, "2024-03-03 07:00:00", "İstanbul cases", T(2024, 3, 21, 9)),
        post(1, "2024-03-01 10:00:00", "Flu cases rise in the city", T(2024, 7, 1, 10)),
    ],
]
#: A copy that moves its post to another day with another text, one that loses its text, and one older than both.
CHANGED = [
    post(2, "2024-03-04 11:00:00", "masks off", T(2024, 7, 2)),
    post(4, "2024-03-02 08:00:00", None, T(2024, 7, 3)),
    post(4, "2024-03-02 08:00:00", "older words", T(2024, 3, 1)),
]


@pytest.fixture()
def stops(spark):
    return spark.createDataFrame([(w,) for w in ("the", "in", "and", "more")], "term string")


def counts_of(spark, rows, stops):
    return rows_of(text.daily_word_counts(clean_posts(spark.createDataFrame(rows, schemas.POSTS)).clean, stops, 2))


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))
    return str(folder)


def case(date, state, value, modified):
    return (date, state, 100, value, 10, 1, 5, modified)


PUBLICATIONS = [
    [case(20240301, "US", 10, T(2024, 3, 2)), case(20240302, "US", 20, T(2024, 3, 3))],
    [case(20240301, "US", 11, T(2024, 3, 5)), case(20240303, "US", 30, T(2024, 3, 4)), case(20240231, "US", 1, T(2024, 3, 4))],
    [case(20240301, "US", 9, T(2024, 3, 4)), case(20240302, "US", 21, T(2024, 3, 6)), case(20240302, "US", 21, T(2024, 3, 6))],
]


def test_series_keeps_the_latest_publication_in_batches_and_streams(spark, tmp_path):
    want = rows_of(clean_daily_cases(spark.createDataFrame(sum(PUBLICATIONS, []), schemas.DAILY_CASES)).clean)
    job = SeriesRevisions(spark, f"{tmp_path}/batches")
    for i in (0, 1, 1, 2):
        job.merge(spark.createDataFrame(PUBLICATIONS[i], schemas.DAILY_CASES), i)
    assert rows_of(job.table()) == want
    for batch in PUBLICATIONS:
        landing = land(spark, batch, schemas.DAILY_CASES, f"{tmp_path}/in")
        start_series_stream(read_publications_stream(spark, landing), f"{tmp_path}/out", f"{tmp_path}/cp",
                            available_now=True).awaitTermination()
    assert rows_of(SeriesRevisions(spark, f"{tmp_path}/out").table()) == want


FILES = [
    [("flu", "3", "2024-03-01T00:00:00Z", 1), ("cases", " 7 ", "2024-03-01T00:00:00Z", 1), ("bad", "x1", "2024-03-01", 1)],
    [("flu", "2", "2024-03-02", 2), ("cases", "1", "2024-03-02", 2), ("flu", "2", "2024-03-02", 2), ("nl", "3\n", "2024-03-02", 2)],
]


def test_the_post_model_is_fitted_on_counts_of_listed_words_only(spark, monkeypatch):
    counted, vectors = [], forecast.terms.daily_vectors
    monkeypatch.setattr(forecast.terms, "daily_vectors", lambda counts, *rest: counted.append(counts) or vectors(counts, *rest))
    days = [dt.date(2024, 5, 1) + dt.timedelta(i) for i in range(12)]
    posts = spark.createDataFrame([(day, "mask " * (i % 4 + 1) + "other words") for i, day in enumerate(days)], "day date, text string")
    stops = spark.createDataFrame([("the",)], "term string")
    words = spark.createDataFrame([(0, "mask"), (1, "unused")], "idx int, term string")
    national = spark.createDataFrame([(day, 10 + i * i % 7) for i, day in enumerate(days)], "day date, value long")
    assert len(forecast.fit_post_model(posts, stops, words, national, k=2).first()["coef"]) == 3
    assert {r.term: r.n for r in counted[0].groupBy("term").agg({"n": "sum"}).withColumnRenamed("sum(n)", "n").collect()} == {"mask": 30}
