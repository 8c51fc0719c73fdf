"""Event-time expressions and time-based filters for the raw session and image feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from kiosklens.functions.times import parse_utc_date, is_timestamp_in_range
from kiosklens.periods import HISTORY_DAYS, DayRange

START_TEXT = "progress['startTime']"
END_TEXT = "progress['endTime']"
UPLOAD_TEXT = "created_at"

START_DAY = parse_utc_date(START_TEXT)
UPLOAD_DAY = parse_utc_date(UPLOAD_TEXT)


class Feeds(NamedTuple):
    """Session documents and their associated image records."""

    sessions: DataFrame
    images: DataFrame

    def named(self) -> list[tuple[str, DataFrame]]:
        """Return a ``(name, DataFrame)`` pair for each feed."""
        return list(zip(self._fields, self))

    def where(self, condition: str) -> Feeds:
        """Filter both feeds by ``condition``."""
        return Feeds(self.sessions.where(condition), self.images.where(condition))

    def landed_before(self, day: date) -> Feeds:
        """Return the rows that landed before the start of ``day`` (UTC)."""
        return self.where(f"fetched_at < TIMESTAMP '{day}T00:00:00Z'")

    def landed_since(self, day: date) -> Feeds:
        """Return the rows that landed on or after ``day`` (UTC)."""
        return self.where(f"fetched_at >= TIMESTAMP '{day}T00:00:00Z'")


def filter_date_window(
    sessions: DataFrame, images: DataFrame, date_range: DayRange
) -> Feeds:
    """Return sessions started and images created in ``date_range``, regardless of landing time."""
    return Feeds(
        sessions.where(is_timestamp_in_range(START_TEXT, date_range)),
        images.where(is_timestamp_in_range(UPLOAD_TEXT, date_range)),
    )


def with_dates(sessions: DataFrame, images: DataFrame) -> Feeds:
    """Add an event ``date`` column to both feeds, null where the timestamp cannot be parsed."""
    return Feeds(
        sessions.selectExpr("*", f"{START_DAY} AS date"),
        images.selectExpr("*", f"{UPLOAD_DAY} AS date"),
    )


def collect_distinct_dates(df: DataFrame, date_col: str = "date") -> list[date]:
    """Collect the sorted, distinct non-null dates. One value per day keeps the result small."""
    return df.selectExpr(f"sort_array(collect_set({date_col}))").first()[0]


def explode_weekly_runs(sessions: DataFrame, images: DataFrame) -> Feeds:
    """Emit each row once per Monday (``run_date``) whose weekly lookback window includes it.

    With ``run_date`` as a key, all past runs are replayed in one pass over the feeds.
    """
    day_offsets = ", ".join(str(days) for days in range(0, HISTORY_DAYS, 7))

    def assign_run_dates(df: DataFrame, date_expr: str) -> DataFrame:
        return (
            df.selectExpr("*", f"next_day({date_expr}, 'Monday') AS _monday")
            .selectExpr("*", f"explode(array({day_offsets})) AS _ahead")
            .selectExpr("* EXCEPT (_monday, _ahead)", "_monday + _ahead AS run_date")
            .where("run_date IS NOT NULL")
        )

    return Feeds(
        assign_run_dates(sessions, START_DAY), assign_run_dates(images, UPLOAD_DAY)
    )


def build_landing_time_filters(
    tables: Sequence[DataFrame], num_intervals: int, timestamp_col: str = "fetched_at"
) -> list[str]:
    """Build SQL predicates that split ``tables`` into equal landing-time intervals, oldest first.

    Every row matches exactly one predicate.
    """
    timestamps = reduce(
        DataFrame.union, [df.selectExpr(f"{timestamp_col} AS at") for df in tables]
    )
    min_micros, max_micros = timestamps.selectExpr(
        "unix_micros(min(at))", "unix_micros(max(at))"
    ).first()
    min_micros, max_micros = min_micros or 0, max_micros or 0
    boundaries = [
        min_micros + (max_micros + 1 - min_micros) * i // num_intervals
        for i in range(num_intervals + 1)
    ]
    return [
        f"{timestamp_col} >= timestamp_micros({start}) AND {timestamp_col} < timestamp_micros({end})"
        for start, end in pairwise(boundaries)
    ]
