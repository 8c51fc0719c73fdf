"""Jobs over envelope files. Envelopes are processed independently within a single query plan.

Every job quarantines invalid envelopes to ``unsound`` under its output folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from kiosklens.forecasting.horizon import build_future_frame
from kiosklens.forecasting.per_series import forecast_each_series
from kiosklens.functions.times import shift_date
from kiosklens.operators.prefix_join import build_joined_sessions
from kiosklens.operators.series import build_training_table
from kiosklens.operators.summaries import build_daily_summary
from kiosklens.plans.landing import with_feed_totals, write_feeds
from kiosklens.runtime import cached, run_concurrently
from kiosklens.sources.envelopes import (
    DAILY,
    RANGE_COLUMNS,
    WEEKLY,
    extract_envelope_feeds,
    parse_envelopes,
    get_invalid_envelopes,
)
from kiosklens.sources.json_records import write_json_records
from kiosklens.sources.tables import write_sparse_table, write_table

_KEYS = ("snapshot_id",)


def build_daily_envelope_rows(parsed: DataFrame) -> DataFrame:
    """Build warehouse rows from parsed ``DAILY`` envelopes, with ``snapshot_id`` first."""
    return build_joined_sessions(*extract_envelope_feeds(parsed, _KEYS), _KEYS)


def build_weekly_training_tables(parsed: DataFrame) -> DataFrame:
    """Build a training table per parsed ``WEEKLY`` envelope, with ``snapshot_id`` first."""
    return build_training_table(*extract_envelope_feeds(parsed, _KEYS), _KEYS)


def split_snapshots(snapshots: DataFrame, output: str) -> DataFrame:
    """Write the envelopes' ``sessions`` and ``images`` as tables, tagged with their date range.

    Returns one row per envelope with the row counts and totals of the data written.
    """
    with _parse_and_quarantine_envelopes(snapshots, output) as parsed:
        manifest = parsed.selectExpr(*_KEYS, "fault IS NULL AS sound", *RANGE_COLUMNS)
        written_manifest, feeds = run_concurrently(
            snapshots.sparkSession,
            partial(write_table, manifest, f"{output}/envelopes"),
            partial(
                write_feeds,
                extract_envelope_feeds(parsed, [*_KEYS, *RANGE_COLUMNS]),
                output,
            ),
        )
    return with_feed_totals(written_manifest, feeds, "snapshot_id", "sound")


def transform_daily_snapshots(snapshots: DataFrame, output: str) -> DataFrame:
    """Write each single-day envelope's ``joined`` rows and ``summary``, and return the summary."""
    with _parse_and_quarantine_envelopes(snapshots, output, DAILY) as parsed:
        joined = write_json_records(
            build_daily_envelope_rows(parsed), f"{output}/joined"
        )
    return write_json_records(build_daily_summary(joined, _KEYS), f"{output}/summary")


def transform_weekly_snapshots(snapshots: DataFrame, output: str) -> DataFrame:
    """Write and return the daily ``metrics`` of each date-range envelope."""
    with _parse_and_quarantine_envelopes(snapshots, output, WEEKLY) as parsed:
        return write_json_records(
            build_weekly_training_tables(parsed), f"{output}/metrics"
        )


def forecast_weekly_snapshots(snapshots: DataFrame, output: str) -> DataFrame:
    """Write and return a ``forecast`` for the week after each envelope's date range.

    Each forecast uses only the data in its own envelope.
    """
    with _parse_and_quarantine_envelopes(snapshots, output, WEEKLY) as parsed:
        with_end_date = parsed.where("content.date_range.end IS NOT NULL")
        run_dates = with_end_date.selectExpr(
            *_KEYS, f"{shift_date('content.date_range.end', 1)} AS run_date"
        )
        forecast = forecast_each_series(
            build_weekly_training_tables(with_end_date),
            build_future_frame(run_dates),
            _KEYS,
        )
        return write_table(forecast, f"{output}/forecast")


@contextmanager
def _parse_and_quarantine_envelopes(
    snapshots: DataFrame, output: str, kind: str | None = None
) -> Iterator[DataFrame]:
    """Parse and cache the envelopes, and quarantine the invalid ones."""
    with cached(parse_envelopes(snapshots, kind)) as parsed:
        write_sparse_table(get_invalid_envelopes(parsed), f"{output}/unsound")
        yield parsed
