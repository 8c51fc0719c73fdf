"""Backfill the daily load for every day and the weekly report for every Monday."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from kiosklens import schemas
from kiosklens.functions.measures import total
from kiosklens.functions.times import is_date_in_range, is_date_in_list
from kiosklens.operators.feeds import (
    filter_date_window,
    collect_distinct_dates,
    with_dates,
    explode_weekly_runs,
)
from kiosklens.operators.prefix_join import build_joined_sessions
from kiosklens.operators.series import last_week_totals
from kiosklens.operators.sessions import paid_sessions
from kiosklens.operators.summaries import SUMMARY_AGGS, aggregate_by_day, daily_metrics
from kiosklens.periods import DayRange
from kiosklens.sources.batch_tables import BatchTable
from kiosklens.sources.tables import create_empty_df, replace_days

DAYS_PER_BATCH = 92

_DATED_ROW_SCHEMA = schemas.build_struct(schemas.WAREHOUSE_ROW, date=schemas.DATE)
_LOAD_SUMMARY_SCHEMA = schemas.build_struct(
    schemas.DAILY_SUMMARY, loaded_rows=schemas.LONG, total_images=schemas.DOUBLE
)


def summarise_loaded_rows(warehouse_df: DataFrame) -> DataFrame:
    """Build the daily summary of warehouse rows, adding ``loaded_rows`` and ``total_images``."""
    count_exprs = (
        "count(*) AS loaded_rows",
        f"{total('total_images')} AS total_images",
    )
    return aggregate_by_day(warehouse_df, [], *SUMMARY_AGGS, *count_exprs)


class DailyBackfill:
    """Resumable backfill of the daily job into a date-partitioned warehouse.

    Days are loaded in batches, with the date as a join key. A day is committed once its summary
    is published, after its rows are written. Uncommitted days are hidden from readers, and the
    next run overwrites any partial output from an interrupted run.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.warehouse_path = f"{folder}/warehouse"
        self.summaries = BatchTable(
            spark, f"{folder}/finished_days", _LOAD_SUMMARY_SCHEMA
        )

    def finished_days(self) -> list[date]:
        """Return the dates that are fully loaded and committed."""
        return collect_distinct_dates(self.summaries.read())

    def run(
        self,
        sessions: DataFrame,
        images: DataFrame,
        date_range: DayRange | None = None,
        *,
        max_days: int | None = None,
        days_per_batch: int = DAYS_PER_BATCH,
    ) -> list[date]:
        """Load the pending dates that have a paid session, oldest first, and return them.

        ``date_range`` filters the input and ``max_days`` caps the number of days loaded.
        ``days_per_batch`` limits how much work is lost on failure.
        """
        if date_range is not None:
            sessions, images = filter_date_window(sessions, images, date_range)
        sales_dates = collect_distinct_dates(
            with_dates(paid_sessions(sessions), images).sessions
        )
        committed_dates = set(self.finished_days())
        pending_dates = [day for day in sales_dates if day not in committed_dates][
            :max_days
        ]
        for batch_dates in batched(pending_dates, days_per_batch):
            self._load(
                sessions,
                images,
                DayRange(batch_dates[0], batch_dates[-1]),
                committed_dates,
            )
        return pending_dates

    def warehouse(self) -> DataFrame:
        """Read all committed partitions, including the ``date`` column."""
        committed_dates = self.finished_days()
        if not committed_dates:
            return create_empty_df(self.spark, _DATED_ROW_SCHEMA)
        warehouse_df = self.spark.read.schema(_DATED_ROW_SCHEMA).parquet(
            self.warehouse_path
        )
        return warehouse_df.where(is_date_in_list("date", committed_dates))

    def _load(
        self,
        sessions: DataFrame,
        images: DataFrame,
        date_range: DayRange,
        committed_dates: Collection[date],
    ) -> None:
        is_pending = f"NOT {is_date_in_list('date', [day for day in committed_dates if day in date_range])}"
        feeds = with_dates(*filter_date_window(sessions, images, date_range)).where(
            is_pending
        )
        warehouse_df = replace_days(
            build_joined_sessions(*feeds, ["date"]), self.warehouse_path
        )
        loaded_df = warehouse_df.where(
            f"{is_date_in_range('date', date_range)} AND {is_pending}"
        )
        self.summaries.append(summarise_loaded_rows(loaded_df))


def backfill_weekly_reports(
    sessions: DataFrame,
    images: DataFrame,
    table_path: str,
    run_dates: Collection[date] = (),
) -> DataFrame:
    """Write the weekly job's last-week totals for each Monday run date and return the table.

    If ``run_dates`` is empty, the full history is rebuilt. Other partitions are left unchanged.
    """
    if any(run_date.weekday() != 0 for run_date in run_dates):
        raise ValueError("weekly reports are run on Mondays")
    keys = ["run_date"]
    if run_dates:
        lookback_range = DayRange(
            DayRange.before(min(run_dates)).start, DayRange.before(max(run_dates)).end
        )
        feeds = explode_weekly_runs(
            *filter_date_window(sessions, images, lookback_range)
        )
        feeds = feeds.where(is_date_in_list("run_date", run_dates))
    else:
        feeds = explode_weekly_runs(sessions, images)
    daily_df = daily_metrics(build_joined_sessions(*feeds, keys), keys)
    return replace_days(last_week_totals(daily_df, keys), table_path, "run_date")
