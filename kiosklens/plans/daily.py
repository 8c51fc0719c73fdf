"""Daily job: load one lagged day of both feeds into the warehouse, with a summary and a report."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from kiosklens.operators.prefix_join import build_joined_sessions
from kiosklens.operators.reports import format_daily_report
from kiosklens.operators.summaries import build_daily_summary
from kiosklens.periods import LAG_DAYS, DayRange
from kiosklens.plans.landing import write_snapshot
from kiosklens.runtime import make_unique_path, run_concurrently
from kiosklens.sources.json_records import write_json_records
from kiosklens.sources.warehouse import Warehouse


class DailyRunResult(NamedTuple):
    """A daily run's output folder, summary and report, and the full warehouse after the load."""

    folder: str
    summary: DataFrame
    report: DataFrame
    warehouse: DataFrame


def run_daily(
    sessions: DataFrame,
    images: DataFrame,
    run_date: date,
    warehouse_path: str,
    output: str,
    lag_days: int = LAG_DAYS,
) -> DailyRunResult:
    """Load the data for the date ``lag_days`` before ``run_date``.

    Writes the raw ``snapshot`` to the run folder, plus the ``joined`` rows, ``summary`` and
    ``report`` cells as JSON Lines. Only images created on that date are included. The load is
    append-only, so rerunning a date duplicates its rows. The report is written even if the load
    fails.
    """
    spark = sessions.sparkSession
    day = DayRange.lagged_day(run_date, lag_days)
    folder = make_unique_path(output, f"daily-{day.start}")
    warehouse = Warehouse(spark, warehouse_path)

    snapshot = write_snapshot(sessions, images, day, f"{folder}/snapshot")
    joined = write_json_records(build_joined_sessions(*snapshot), f"{folder}/joined")

    def write_summary_and_report() -> tuple[DataFrame, DataFrame]:
        summary = write_json_records(build_daily_summary(joined), f"{folder}/summary")
        return summary, write_json_records(
            format_daily_report(summary), f"{folder}/report"
        )

    _, (summary, report) = run_concurrently(
        spark, lambda: warehouse.load(joined), write_summary_and_report
    )
    return DailyRunResult(folder, summary, report, warehouse.sessions())
