"""Tests for timestamp parsing, UTC dates and date ranges."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from kiosklens.functions.text import literal
from kiosklens.functions.times import (
    parse_utc_date,
    is_timestamp_in_range,
    parse_timestamp,
    utc_hour,
)
from kiosklens.periods import DayRange
from tests.comparing import index_by_key

TIMESTAMP_PARSE_CASES = {
    "2024-11-08T10:00:00Z": datetime(2024, 11, 8, 10),
    "2024-11-08T10:00:00": datetime(2024, 11, 8, 10),
    "2024-11-08T01:00:00+07:00": datetime(2024, 11, 7, 18),
    "2024-11-07T23:30:00-00:45": datetime(2024, 11, 8, 0, 15),
    "2024-11-09T13:59:59+14:00": datetime(2024, 11, 8, 23, 59, 59),
    "2024-11-08T23:59:59.9999999Z": datetime(2024, 11, 8, 23, 59, 59, 999999),
    "2024-02-29T00:00:00.5": datetime(2024, 2, 29, 0, 0, 0, 500000),
    "1969-12-31T23:59:59.5Z": datetime(1969, 12, 31, 23, 59, 59, 500000),
    "0001-01-01T00:00:00+00:00": datetime(1, 1, 1),
    "0001-01-01T00:00:00+07:00": None,
    "9999-12-31T23:59:59-01:00": None,
    "0000-01-01T00:00:00Z": None,
    "2023-02-29T00:00:00Z": None,
    "2024-11-08T10:00:60Z": None,
    "2024-11-08T10:00:00.Z": None,
    "2024-11-08t10:00:00z": None,
    "2024-11-08T10:00:00+0700": None,
    "2024-11-08T10:00:00 UTC": None,
    "２０２４-11-08T10:00:00Z": None,
    "2024-11-08": None,
    "it's \\ now": None,
    "": None,
}


@pytest.fixture
def texts(spark):
    return spark.sql(
        f"SELECT explode(array({', '.join(map(literal, TIMESTAMP_PARSE_CASES))})) AS text"
    )


def test_parses_only_iso_timestamps_and_normalizes_to_utc(texts):
    timestamp_expr = parse_timestamp("text")
    parsed_df = texts.selectExpr(
        "text",
        f"{timestamp_expr} AS instant",
        f"{parse_utc_date('text')} AS day",
        f"{utc_hour(timestamp_expr)} AS hour",
    )
    assert index_by_key(parsed_df, "text") == {
        text: {
            "text": text,
            "instant": ts,
            "day": ts and ts.date(),
            "hour": ts and ts.hour,
        }
        for text, ts in TIMESTAMP_PARSE_CASES.items()
    }


@pytest.mark.parametrize(
    "days",
    [DayRange(date(2024, 11, 8), date(2024, 11, 8)), DayRange(date.min, date.max)],
)
def test_range_filter_uses_utc_date(texts, days):
    expected = {
        text
        for text, ts in TIMESTAMP_PARSE_CASES.items()
        if ts and days.start <= ts.date() <= days.end
    }
    assert (
        set(index_by_key(texts.where(is_timestamp_in_range("text", days)), "text"))
        == expected
    )


def test_scheduled_date_ranges():
    monday = date(2024, 11, 18)
    assert DayRange.lagged_day(monday) == DayRange(date(2024, 11, 8), date(2024, 11, 8))
    assert DayRange.before(monday) == DayRange(date(2024, 11, 4), date(2024, 11, 17))
    with pytest.raises(ValueError, match="before its start"):
        DayRange(monday, date(2024, 11, 17))
