"""Every exactly-defined job equals its DuckDB reference statement on the sf0.01 tables."""

import pytest

from compare import assert_same_rows, duck_over
from wordcast.plans import counts, forecasts, ingest, reference_sql, series, words

JOBS = {}
for module in (ingest, words, counts, series, forecasts):
    for name in reference_sql.BY_QUERY:
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


@pytest.fixture(scope="module")
def duck(sf01):
    return duck_over(sf01)


@pytest.fixture(scope="module")
def odd_duck(odd):
    return duck_over(odd)


@pytest.mark.parametrize("name", sorted(reference_sql.BY_QUERY))
def test_job_matches_reference_sql(spark, sf01, duck, name):
    assert name in JOBS, f"no job named {name}"
    assert_same_rows(JOBS[name](spark, sf01), duck, reference_sql.BY_QUERY[name])


@pytest.mark.parametrize("name", sorted(reference_sql.BY_QUERY))
def test_job_matches_reference_sql_on_dirty_tables(spark, odd, odd_duck, name):
    """The small copy with extra nulls, repeated rows and repeated keys."""
    assert_same_rows(JOBS[name](spark, odd), odd_duck, reference_sql.BY_QUERY[name])
