"""Date and timestamp SQL expressions. Dates are in UTC regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from kiosklens.periods import DayRange

# Accepted ISO 8601 formats. Spark's cast would also accept "2024", "12:30" or padded strings.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"T\d\d:\d\d:\d\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"

# Sentinel timestamps on the minimum or maximum date whose UTC offset could put them out of range.
_OUT_OF_RANGE_PATTERN = r"(0001-01-01T.*\+|9999-12-31T.*-)(?!00:00)"

_SECONDS_PER_DAY = 86400


def parse_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; null if invalid."""
    return rf"""try_cast(CASE
        WHEN {text} RLIKE r'^(?!{_OUT_OF_RANGE_PATTERN}){_DATE_PATTERN}{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z' THEN {text}
        WHEN {text} RLIKE r'^{_DATE_PATTERN}{_TIME_PATTERN}\z' THEN {text} || 'Z'
    END AS TIMESTAMP_LTZ)"""


def parse_date(text: str) -> str:
    """Parse a ``YYYY-MM-DD`` string as a date; null if invalid."""
    return rf"try_cast(IF({text} RLIKE r'^{_DATE_PATTERN}\z', {text}, NULL) AS DATE)"


def duration_seconds(start: str, end: str) -> str:
    """Compute signed fractional seconds from ``start`` to ``end``; null if either is null."""
    return f"((unix_micros({end}) - unix_micros({start})) / 1e6)"


def utc_date(timestamp: str) -> str:
    """Extract the UTC date from ``timestamp``."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"


def utc_hour(timestamp: str) -> str:
    """Extract the UTC hour (0-23) from ``timestamp``."""
    return f"int(pmod(unix_seconds({timestamp}), {_SECONDS_PER_DAY}) DIV 3600)"


def parse_utc_date(text: str) -> str:
    """Parse a timestamp string and extract its UTC date; null if missing or invalid."""
    return utc_date(parse_timestamp(text))


def is_timestamp_in_range(text: str, date_range: DayRange) -> str:
    """Check whether the timestamp string ``text`` falls within ``date_range``.

    UTC offsets are less than a day, so it is safe to prefilter on string bounds padded by one day.
    This avoids parsing most rows and lets Parquet skip row groups using min/max statistics.
    """
    one_day = timedelta(days=1)
    lower_bound = max(date_range.start, date.min + one_day) - one_day
    upper_bound = min(date_range.end, date.max - one_day) + one_day
    # Use a single comparison because BETWEEN would parse the string once per bound.
    in_range = f"floor(datediff({parse_utc_date(text)}, DATE '{date_range.start}') / {len(date_range)}) = 0"
    return f"({text} >= '{lower_bound}' AND {text} < '{upper_bound}T24' AND {in_range})"


def is_date_in_range(date_expr: str, date_range: DayRange) -> str:
    """Check whether ``date_expr`` falls within ``date_range``, inclusive."""
    return (
        f"({date_expr} BETWEEN DATE '{date_range.start}' AND DATE '{date_range.end}')"
    )


def is_date_in_list(date_expr: str, dates: Collection[date]) -> str:
    """Check whether ``date_expr`` is in ``dates``. Supports partition and row group pruning."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return f"({date_expr} IN ({date_literals}))" if dates else "false"


def shift_date(date_expr: str, days: int | str) -> str:
    """Add ``days`` days to ``date_expr``; a negative value subtracts them."""
    return f"date_add({date_expr}, int({days}))"


def calendar_features(date_expr: str) -> list[str]:
    """Build four aliased calendar features for ``date_expr``. Weekdays start at 0 for Monday."""
    return [
        f"weekday({date_expr}) AS day_of_week",
        f"month({date_expr}) AS month",
        f"dayofmonth({date_expr}) AS day",
        f"int(weekday({date_expr}) >= 5) AS is_weekend",
    ]
