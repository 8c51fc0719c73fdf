"""Tests against hand-computed results for eight sessions and six images."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from kiosklens.operators import reports, series, star, summaries
from kiosklens.operators.feeds import Feeds
from kiosklens.operators.prefix_join import build_joined_sessions
from kiosklens.operators.sessions import flatten_paid_sessions, explode_progress_entries
from tests.building import make_df, make_image_row, make_session_row
from tests.comparing import assert_same_rows, index_by_key, rows_of

SESSIONS = [
    make_session_row(
        "o1",
        "AAA111",
        payment={
            "paid": True,
            "amount": 30000,
            "orderId": "r1",
            "discount": 5000,
            "expiryTime": "2024-11-04T10:15:00.000Z",
        },
        progress={
            "appStartTime": "2024-11-04T09:59:00.000Z",
            "startTime": "2024-11-04T10:00:00.000Z",
            "endTime": "2024-11-04T10:02:30.500Z",
            "error": "x",
            "printError": "y",
        },
        options={"lang": "id", "copies": 2, "useRetryMode": True, "retryCount": 2},
        result={"uploadedImageUrls": ["u/1.jpg", "u/2.jpg"]},
    ),
    make_session_row(
        "o2",
        "BBB222",
        "2024-11-04T11:00:00.000Z",
        "2024-11-04T11:01:40.000Z",
        options={"lang": "en", "copies": 1, "useRetryMode": False, "retryCount": 3},
    ),
    make_session_row("o3", "CCC333", paid=False),
    make_session_row("o4", "DDD444", page="Payment"),
    make_session_row("o5", "EEE555", "bad", "2024-11-05T08:00:00.000Z", amount=10000),
    make_session_row(
        "o6",
        "FFF666",
        "2024-11-09T12:00:00.000Z",
        amount=None,
        options={"copies": 1, "useRetryMode": True},
    ),
    make_session_row("o7", "GGG777", payment={}),
    make_session_row(
        "o8",
        "HHH888",
        "2024-11-17T23:59:30.000Z",
        "2024-11-18T00:01:00.000Z",
        amount=20000,
        options={"copies": 3},
    ),
]
IMAGES = [
    make_image_row("a1", "AAA111_1", 100, pixels=1000),
    make_image_row("a2", "AAA111_2", 300, pixels=3000),
    make_image_row("a3", "AAA111_3", None, pixels=2000),
    make_image_row("a4", "x/BBB222_BBB222", 500, pixels=5000),
    make_image_row("a5", "HHH888_1", None, pixels=400),
    make_image_row("a6", "ZZZ", 700, pixels=7000),
]
MONDAY = date(2024, 11, 4)
SATURDAY = date(2024, 11, 9)
SUNDAY = date(2024, 11, 17)


@pytest.fixture
def feeds(spark):
    return Feeds(
        make_df(spark, "app_states", SESSIONS), make_df(spark, "image_assets", IMAGES)
    )


def values(df, key, columns):
    return {
        k: tuple(row[c] for c in columns.split())
        for k, row in index_by_key(df, key).items()
    }


def test_joined_session_metrics(feeds):
    columns = (
        "duration discount retry_attempts total_images total_bytes avg_bytes total_pixels"
        " avg_pixels"
    )
    assert values(build_joined_sessions(*feeds), "session_id", columns) == {
        "AAA111": (150.5, 5000, 2, 3, 400, 200, 6000, 2000),
        "BBB222": (100, 0, 0, 0, 0, 0, 0, 0),
        "EEE555": (None, 0, 0, 0, 0, 0, 0, 0),
        "FFF666": (None, 0, 0, 0, 0, 0, 0, 0),
        "HHH888": (90, 0, 0, 1, 0, 0, 400, 400),
    }


def test_url_lists_serialize_to_json_and_default_to_empty(feeds):
    rows = index_by_key(build_joined_sessions(*feeds), "id")
    assert json.loads(rows["o1"]["uploaded_images"]) == ["u/1.jpg", "u/2.jpg"]
    assert json.loads(rows["o2"]["uploaded_images"]) == []


def test_zero_fill_bytes_counts_null_sizes_as_zero(feeds):
    rows = index_by_key(
        build_joined_sessions(*feeds, zero_fill_bytes=True), "session_id"
    )
    assert rows["AAA111"]["avg_bytes"] == pytest.approx(400 / 3)


def test_substring_join_matches_folder_prefixed_names_and_preserves_nulls(feeds):
    nested_df = star.build_sessions_with_nested_images(*feeds)
    assert values(
        nested_df, "session_id", "total_bytes avg_bytes total_pixels use_retry"
    ) == {
        "AAA111": (400, 200, 6000, True),
        "BBB222": (500, 500, 5000, False),
        "EEE555": (0, 0, 0, None),
        "FFF666": (0, 0, 0, True),
        "HHH888": (0, None, 400, None),
    }


def test_dim_sessions_parses_all_timestamps(feeds):
    row = index_by_key(star.dim_sessions(*feeds), "session_id")["AAA111"]
    assert row["app_start_time"] == datetime(2024, 11, 4, 9, 59)
    assert row["expiry_time"] == datetime(2024, 11, 4, 10, 15)
    assert [image["asset_id"] for image in row["uploaded_images"]] == ["a1", "a2", "a3"]


def test_only_lower_case_error_keys_are_dropped(feeds):
    entries = rows_of(explode_progress_entries(feeds.sessions).where("id = 'o1'"))
    entry_keys = {entry["entry_key"] for entry in entries}
    assert entry_keys == {"appStartTime", "startTime", "endTime", "printError"}


def test_daily_summary(feeds):
    summary = summaries.build_daily_summary(build_joined_sessions(*feeds))
    assert values(summary, "date", " ".join(summary.columns[1:])) == {
        MONDAY: (55000, 5000, 2, 250.5, 125.25, 3, 1.5, 400, 100, 6000, 1000),
        SATURDAY: (0, 0, 0, 0, None, 1, 1, 0, 0, 0, 0),
        SUNDAY: (20000, 0, 1, 90, 90, 3, 3, 0, 0, 400, 400),
    }


def test_combined_summaries_match_single_pass_summary(feeds):
    paid_sessions = flatten_paid_sessions(feeds.sessions)
    facts = star.build_fact_sessions(*feeds)
    combined = summaries.combine_summaries(
        summaries.build_sales_summary(paid_sessions),
        summaries.build_behavior_summary(paid_sessions),
        summaries.build_operations_summary(facts),
    )
    assert_same_rows(combined, summaries.build_daily_summary(facts))


def test_rolling_means_use_row_based_window_across_date_gaps(feeds):
    columns = (
        "daily_revenue avg_transaction_amount total_sessions daily_images avg_bytes_per_session"
        " day_of_week is_weekend daily_revenue_7day_avg"
    )
    assert values(series.build_training_table(*feeds), "date", columns) == {
        MONDAY: (55000, 27500, 2, 3, 200, 0, 0, 55000),
        SATURDAY: (0, None, 0, 0, 0, 5, 1, 27500),
        SUNDAY: (20000, 20000, 1, 1, 0, 6, 1, 25000),
    }


def test_null_average_is_imputed_with_column_mean(feeds):
    imputed_df = series.impute_means(
        series.build_training_table(*feeds), ["avg_transaction_amount"]
    )
    assert values(imputed_df, "date", "avg_transaction_amount filled_cells")[
        SATURDAY
    ] == (23750, 1)


def test_daily_report_formatting(feeds):
    report = reports.format_daily_report(
        summaries.build_daily_summary(build_joined_sessions(*feeds))
    )
    assert values(
        report, "date", "report_date transaction_amount avg_duration total_pixels"
    ) == {
        "2024-11-04": ("2024-11-04", "55000", "125.25", "6000.00"),
        "2024-11-09": ("2024-11-04", "0", "", "0.00"),
        "2024-11-17": ("2024-11-04", "20000", "90.00", "400.00"),
    }


def test_performance_report_formatting(feeds):
    report = reports.performance_report(
        series.last_week_totals(series.build_training_table(*feeds))
    )
    assert values(report, "position", "metric total_text average_text") == {
        1: ("Revenue", "Rp 75,000.00", "Rp 25,000.00"),
        2: ("Transactions", "3.00", "1.00"),
        3: ("Images Generated", "4.00", "1.33"),
        4: ("Session Duration", "340.50 seconds", "113.50 seconds"),
        5: ("Discounts Given", "Rp 5,000.00", "Rp 1,666.67"),
    }


def test_performance_report_rounds_half_to_even_and_skips_missing_metrics(spark):
    daily_df = spark.sql("""SELECT * FROM
        VALUES (DATE '2024-11-04', 2.675D, -1234567L), (DATE '2024-11-05', 2.675D, 0)
        AS days(date, total_duration, daily_revenue)""")
    report = reports.performance_report(series.period_totals(daily_df))
    assert values(report, "metric", "total_text average_text") == {
        "Revenue": ("Rp -1,234,567.00", "Rp -617,283.50"),
        "Session Duration": ("5.35 seconds", "2.68 seconds"),
    }
