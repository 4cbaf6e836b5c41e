"""Test every named query against its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall.plans.catalog import QUERIES
from tests.support import assert_same_table, connect_duckdb

# The tiny dataset has too few users for any item to surge, and empty results would prove nothing.
FIXTURE_OVERRIDES = {"item_surges": "small_tables"}

CASES = [
    (name, tables)
    for name, query in QUERIES.items()
    if query.sql
    for tables in (FIXTURE_OVERRIDES.get(name, "tiny_tables"), "odd_tables")
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures keyed by selected case. Small queries are mostly idle, so run them concurrently."""

    def run_query(name, data_dir):
        return QUERIES[name].run(spark.newSession(), data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(run_query, name, request.getfixturevalue(tables))
        for name, tables in ((case["name"], case["tables"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


def compute_expected_table(request, name, tables):
    return (
        connect_duckdb(request.getfixturevalue(tables))
        .sql(QUERIES[name].sql)
        .to_arrow_table()
    )


@pytest.mark.parametrize("name, tables", CASES)
def test_query_matches_reference_sql(results, request, name, tables):
    expected = compute_expected_table(request, name, tables)
    assert expected.num_rows > 0
    assert_same_table(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty_tables"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(results, request, name, tables):
    actual = results[name, tables].result()
    if QUERIES[name].sql:
        assert_same_table(actual, compute_expected_table(request, name, tables))
    else:
        assert actual.num_rows == 0
