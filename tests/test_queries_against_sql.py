"""Test that every query with an exact result matches its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pyarrow as pa
import pytest

from kiosklens.queries.catalog import discover_queries, get_reference_sql
from kiosklens.queries.summaries import DAILY_SUMMARY_SQL, daily_report
from tests.comparing import assert_same_report, assert_same_rows, run_sql

EXACT_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}
TABLE_FIXTURES = ("sample_tables", "awkward_tables", "empty_tables")


@pytest.fixture(scope="module", params=EXACT_QUERIES)
def query(request):
    return EXACT_QUERIES[request.param]


@pytest.fixture(scope="module")
def runs(spark, request, query):
    """Return a query result future per dataset. The tables are tiny, so runs are concurrent."""

    def run_query(tables):
        return query(spark, tables).toArrow()

    with ThreadPoolExecutor() as pool:
        return {
            folder: pool.submit(run_query, request.getfixturevalue(folder))
            for folder in TABLE_FIXTURES
        }


@pytest.mark.parametrize("folder", TABLE_FIXTURES)
def test_query_matches_reference_sql(request, query, runs, folder):
    tables = request.getfixturevalue(folder)
    expected = run_sql(tables, get_reference_sql(query))
    assert expected.num_rows > 0 or folder == "empty_tables"
    if query is daily_report:
        assert_same_report(
            runs[folder].result(), expected, run_sql(tables, DAILY_SUMMARY_SQL)
        )
    else:
        assert_same_rows(runs[folder].result(), expected)


@pytest.mark.parametrize(
    ("value", "cell", "accepted"),
    [
        (1066496.675, "1066496.67", True),
        (1066496.675, "1066496.68", True),
        (1066496.675, "1066496.66", False),
        (1066496.675, "1066496.680", False),
        (1066496.675, "1,066,496.68", False),
        (1066496.674999, "1066496.68", False),
        (1066496.67, "1066496.68", False),
    ],
)
def test_report_comparison_allows_either_rounding_only_for_ties(value, cell, accepted):
    tables = [
        pa.table({"date": ["d"], "mean": [mean]})
        for mean in (cell, "1066496.67", value)
    ]
    with nullcontext() if accepted else pytest.raises(AssertionError):
        assert_same_report(*tables)
