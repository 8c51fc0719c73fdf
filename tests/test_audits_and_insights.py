"""Test the data quality audits and business views against hand-computed results.

8 November 2024 is a Friday. Each image has 1000 pixels unless otherwise specified.
"""

from __future__ import annotations

from datetime import date, datetime

import pyarrow as pa
import pytest

from kiosklens.queries import insights, quality
from tests.building import make_image_row, make_session_row, write_tables
from tests.comparing import assert_same_rows

FRI = date(2024, 11, 8)
SAT = date(2024, 11, 9)
NEXT_FRI = date(2024, 11, 15)
LANDED_AT = datetime(2024, 11, 8, 12)


def listing(*asset_ids):
    return {
        "uploadedImageUrls": [
            a and f"https://example.invalid/{a}.jpg" for a in asset_ids
        ]
    }


FIRST_SESSION = make_session_row(
    "a",
    "AAA111",
    end="2024-11-08T10:01:00Z",
    amount=100,
    result=listing("a1", "a1", "gone", None),
)
REFUNDED_SESSION_FIELDS = {
    "start": "2024-11-08T10:30:00Z",
    "end": "2024-11-08T10:35:00Z",
    "amount": 50,
}
PRINTER_JAM_FIELDS = {
    "startTime": "2024-11-08T11:00:00Z",
    "printError": "jam",
    "error": None,
}
SESSIONS = [
    FIRST_SESSION,
    FIRST_SESSION,
    make_session_row("b", "BBB222", **REFUNDED_SESSION_FIELDS),
    make_session_row(
        "b",
        "BBB222",
        **REFUNDED_SESSION_FIELDS,
        paid=False,
        landed="2024-11-10T00:00:00",
    ),
    make_session_row(
        "c",
        "AAA111",
        "2024-11-15T10:00:00Z",
        amount=None,
        options=dict(
            lang="en", filterFn="none", copies=3, useRetryMode=True, retryCount=2
        ),
        result=listing("a1", "a2"),
        landed="2024-11-17T00:00:00",
    ),
    make_session_row(
        "d", "DDD444", amount=70, page="Capture", progress=PRINTER_JAM_FIELDS
    ),
    make_session_row(
        "e", "EEE55", "2024-11-09T23:00:00Z", "2024-11-09T22:59:40Z", amount=150
    ),
]
IMAGES = [
    make_image_row("a1", "AAA111_1", 10),
    make_image_row(
        "a2", "AAA111_2", None, "2024-11-09T00:00:00Z", landed="2024-11-09T01:00:00"
    ),
    make_image_row(
        "a2", "AAA111_2", 30, "2024-11-09T00:00:00Z", landed="2024-11-12T01:00:00"
    ),
    make_image_row("b1", "old/BBB222_1", 5, landed="2024-11-11T00:00:00"),
    make_image_row("d1", "DDD444_1", 8, width=4, height=4, pixels=0),
    make_image_row("x", "x", None, "soon", width=None),
]

EXPECTED = {
    quality.join_rule_differences: [("BBB222", 0, 1, 0, 5)],
    quality.upload_reconciliation: [("a", "AAA111", 2, 1, 1)],
    quality.session_code_collisions: [("AAA111", 2, 2, 3, 3)],
    quality.repeat_inflation: [
        (FRI, 3, 250, 1, 100, 150),
        (SAT, 1, 150, 1, 150, 0),
        (NEXT_FRI, 1, 0, 1, 0, 0),
    ],
    quality.day_window_missed_images: [
        (FRI, 3, 2, 6, 4, 60),
        (SAT, 1, 0, 0, 0, 0),
        (NEXT_FRI, 1, 1, 3, 3, 40),
    ],
    quality.late_arrival_profile: [
        ("sessions", -1, 1, 0.2),
        ("sessions", 0, 3, 0.8),
        ("sessions", 2, 1, 1.0),
        ("images", 0, 3, 0.75),
        ("images", 3, 1, 1.0),
    ],
    quality.validate_sessions: [
        ("c", datetime(2024, 11, 17), "bad_end"),
        ("c", datetime(2024, 11, 17), "no_amount"),
        ("e", LANDED_AT, "bad_code"),
        ("e", LANDED_AT, "negative_duration"),
    ],
    quality.validate_images: [
        ("a2", datetime(2024, 11, 9, 1), "no_bytes"),
        ("x", LANDED_AT, "short_public_id"),
        ("x", LANDED_AT, "no_bytes"),
        ("x", LANDED_AT, "bad_created_at"),
    ],
    insights.session_funnel: [
        (FRI, "paid_finished", 1, 100, 1 / 3),
        (FRI, "unpaid_finished", 1, 50, 1 / 3),
        (FRI, "paid_unfinished", 1, 70, 1 / 3),
        (SAT, "paid_finished", 1, 150, 1.0),
        (NEXT_FRI, "paid_finished", 1, 0, 1.0),
    ],
    insights.session_error_rates: [(FRI, "printError", 1, 1, 70, 1 / 3)],
    insights.revenue_by_weekday_hour: [
        (4, 10, 250, 3, 2, 125.0, 0.625),
        (5, 23, 150, 1, 1, 150.0, 0.375),
    ],
    # The durations without retakes are -20, 60, 60 and 300 seconds.
    insights.duration_by_retries: [
        (False, 0, 4, 4, 100.0, 60.0, 228.0),
        (True, 2, 1, 0, None, None, None),
    ],
    insights.option_sales_breakdown: [
        ("lang_filter", "id", "none", 4, 400, 0, 4, 6.0, 80.0, 100.0),
        ("lang_filter", "en", "none", 1, 0, 0, 3, 3.0, 40.0, None),
        ("lang", "id", None, 4, 400, 0, 4, 6.0, 80.0, 100.0),
        ("lang", "en", None, 1, 0, 0, 3, 3.0, 40.0, None),
        ("filter", None, "none", 5, 400, 0, 7, 9.0, 120.0, 100.0),
        ("all", None, None, 5, 400, 0, 7, 9.0, 120.0, 100.0),
    ],
    insights.image_resolution_stats: [
        ("image", 50, 20, 3, 45, 15.0, 30, 0.015),
        ("image", 4, 4, 1, 8, 8.0, 8, None),
    ],
    insights.image_storage_by_owner: [
        ("paid", FRI, 1, 10, 10),
        ("paid", SAT, 1, 30, 40),
        ("other", FRI, 1, 8, 8),
        ("orphan", FRI, 1, 5, 5),
    ],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"), app_states=SESSIONS, image_assets=IMAGES
    )


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, tables, query):
    result = query(spark, tables)
    assert_same_rows(
        result, pa.table(list(zip(*EXPECTED[query])), names=result.columns)
    )
