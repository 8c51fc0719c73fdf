"""Schema drift tests against hand-computed results and DuckDB's JSON traversal of the sample tables.

The malformed and drifted responses in this file are synthetic.
"""

from __future__ import annotations

from datetime import datetime

from kiosklens.queries.responses import feed_schema_drift
from tests.building import make_response_row, parse_utc, make_page_row, write_tables
from tests.comparing import assert_same_rows, index_by_key, run_sql

FIRST = datetime(2024, 11, 8, 12)
LAST = datetime(2024, 11, 20)
DRIFTED_JSON = r"""{"appStates": [null, 5, [{"id": 1}], {
    "id": 5, "id": null, "ID": true, "payment": {"amount": "free", "a/b~": {"": [{"x": 1}]}},
    "progress": {"error": "jam", "odd": {"deep": 1e400}}}]}"""
RESPONSES = [
    make_response_row(
        1,
        1,
        {"appStates": [{"id": "A", "payment": {"amount": 1}}] * 2 + [{}], "took": 3},
    ),
    {**make_response_row(2, 1, DRIFTED_JSON), "fetched_at": parse_utc("2024-11-20")},
    make_response_row(3, 1, {"appStates": [{"failed": 1}]}, status=500),
    make_response_row(4, 1, '{"appStates": [{"cut": 1}]'),
    make_response_row(5, 1, {"appStates": {"not": "a list"}}),
    make_response_row(6, 1, None),
]


def test_schema_drift_matches_hand_computed_results(spark, tmp_path):
    pages = [make_page_row(1, 1, None, None, [{"bytes": 1.5}])]
    tables = write_tables(tmp_path, session_responses=RESPONSES, image_pages=pages)
    drift = index_by_key(feed_schema_drift(spark, tables), "feed", "path", "json_type")
    assert {key: tuple(row.values())[3:] for key, row in drift.items()} == {
        ("sessions", "/id", "string"): ("string", 2, 0.5, FIRST, FIRST),
        ("sessions", "/id", "null"): ("string", 1, 0.25, LAST, LAST),
        ("sessions", "/ID", "boolean"): (None, 1, 0.25, LAST, LAST),
        ("sessions", "/payment", "object"): ("object", 3, 0.75, FIRST, LAST),
        ("sessions", "/payment/amount", "number"): ("number", 2, 0.5, FIRST, FIRST),
        ("sessions", "/payment/amount", "string"): ("number", 1, 0.25, LAST, LAST),
        ("sessions", "/payment/a~1b~0", "object"): (None, 1, 0.25, LAST, LAST),
        ("sessions", "/payment/a~1b~0/", "array"): (None, 1, 0.25, LAST, LAST),
        ("sessions", "/progress", "object"): ("object", 1, 0.25, LAST, LAST),
        ("sessions", "/progress/error", "string"): ("string", 1, 0.25, LAST, LAST),
        ("sessions", "/progress/odd", "object"): ("string", 1, 0.25, LAST, LAST),
        ("sessions", "/progress/odd/deep", "number"): (None, 1, 0.25, LAST, LAST),
        ("images", "/bytes", "number"): ("number", 1, 1.0, FIRST, FIRST),
    }


def test_top_level_image_field_counts_match_duckdb(spark, sample_tables):
    expected_sql = """
        SELECT '/' || key AS path, count(*) AS records FROM (
            SELECT unnest(json_keys(record)) AS key FROM (
                SELECT unnest(if(json_valid(body), body, '{}') -> '$.resources[*]') AS record
                FROM image_pages WHERE status_code = 200
            )
        ) GROUP BY key"""
    drift = feed_schema_drift(spark, sample_tables)
    drift = drift.where("feed = 'images' AND path NOT LIKE '/%/%'")
    totals = drift.groupBy("path").sum("records").toDF("path", "records")
    assert_same_rows(totals, run_sql(sample_tables, expected_sql))


def test_empty_tables(spark, empty_tables):
    assert feed_schema_drift(spark, empty_tables).isEmpty()
