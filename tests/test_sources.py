"""Reading CSV exports and writing ingested tables. The rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from wordcast.plans import ingest
from wordcast.sources import schemas
from wordcast.sources.readers import daily_cases_csv, posts_csv, read_csv, term_counts_csv


def save(folder, name, text):
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(text.encode())
    return str(folder)


def test_columns_are_found_by_their_header(spark, tmp_path):
    save(tmp_path / "c", "a.csv", 'word1,n,date,batch_id\nflu,3,2024-03-01,1\n"a,""b""",,2024-03-01,1\n')
    path = save(tmp_path / "c", "b.csv", 'date,extra,batch_id,n,word1\r\n2024-03-02,x,2," 7 ",""\r\n2024-03-02,x,no,1,w\r\n')
    found = term_counts_csv(spark, path)
    rows = [("flu", "3", "2024-03-01", 1), ('a,"b"', None, "2024-03-01", 1), ("", " 7 ", "2024-03-02", 2)]
    assert sorted(map(tuple, found.rows.collect())) == sorted(rows)
    assert [tuple(r) for r in found.rejected.collect()] == [("w", "1", "2024-03-02", "no", "batch_id")]
    assert found.rows.schema == schemas.TERM_COUNTS


def test_posts_come_back_byte_for_byte(spark, tmp_path):
    text = ' "quoted", two\r\nlines\n and spaces '
    head = ",".join(reversed(schemas.POSTS.fieldNames()))
    quoted = text.replace('"', '""')
    path = save(tmp_path / "p", "p.csv", f'{head}\n2024-03-01 10:00:00.123456,false,,"","{quoted}",,true,5,,é,1\n')
    row = posts_csv(spark, path).rows.first()
    assert (row.post_id, row.user_name, row.text, row.hashtags, row.source) == (1, "é", text, "", None)
    assert row.fetched_at == dt.datetime(2024, 3, 1, 10, 0, 0, 123456)


def test_a_missing_column_is_an_error(spark, tmp_path):
    with pytest.raises(ValueError, match="lastModified"):
        daily_cases_csv(spark, save(tmp_path / "d", "d.csv", "date,state\n20240301,ALL\n"))
    with pytest.raises(ValueError, match="no CSV"):
        read_csv(spark, str(tmp_path / "none"), schemas.POSTS)


@pytest.mark.parametrize("job", [ingest.ingest_posts, ingest.ingest_term_counts, ingest.ingest_daily_series])
def test_a_rerun_replaces_what_it_wrote(spark, odd, tmp_path, job):
    first = job(spark, odd, str(tmp_path)).collect()
    again = job(spark, odd, str(tmp_path))
    assert len(first) == again.count() > 0
    aside = spark.read.parquet(f"{tmp_path}/quarantine")
    assert aside.where("reason is null").count() == 0


def test_line_breaks_after_counts_and_dates_are_invalid(spark):
    from wordcast.sources.ingest import clean_posts, clean_term_counts

    counts = spark.createDataFrame([("a", "3\n", "2024-03-01", 1), ("b", "3", "2024-03-01", 1)], schemas.TERM_COUNTS)
    assert [r.term for r in clean_term_counts(counts).clean.collect()] == ["b"]
    dates = ["2024-03-01 10:00:00\n", "2024-03-01 10:00:00"]
    posts = [(i, None, None, 1, False, d, "x", None, None, False, dt.datetime(2024, 3, 2)) for i, d in enumerate(dates)]
    assert [r.post_id for r in clean_posts(spark.createDataFrame(posts, schemas.POSTS)).clean.collect()] == [1]
