"""Row-set comparison of a Spark DataFrame with a DuckDB result, ignoring order."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("posts", "term_counts", "daily_cases", "term_lists", "stop_words")


def duck_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalised(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 9) -> None:
    expected_rel = con.sql(sql)
    assert list(spark_df.columns) == list(expected_rel.columns), (spark_df.columns, expected_rel.columns)
    got = normalised([tuple(r) for r in spark_df.collect()], digits)
    want = normalised(expected_rel.fetchall(), digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
