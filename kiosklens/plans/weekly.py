"""Weekly job: build daily metrics, models, a forecast and two reports from two weeks of feeds."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from functools import partial, reduce
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession

from kiosklens.forecasting.forests import ForestBundle, train_forests
from kiosklens.forecasting.horizon import forecast_week
from kiosklens.operators.feeds import Feeds
from kiosklens.operators.prefix_join import (
    image_stats,
    join_image_stats,
    with_zero_filled_bytes,
)
from kiosklens.operators.profiling import null_profile
from kiosklens.operators.reports import forecast_report, performance_report
from kiosklens.operators.series import last_week_totals, with_features
from kiosklens.operators.sessions import flatten_paid_sessions
from kiosklens.operators.summaries import daily_metrics
from kiosklens.periods import DayRange
from kiosklens.plans.landing import write_snapshot
from kiosklens.runtime import cached, checkpoint, make_unique_path, run_concurrently
from kiosklens.sources.json_records import write_json_records

Output = TypeVar("Output")

_log = logging.getLogger(__name__)


class WeeklyRunResult(NamedTuple):
    """A weekly run's output folder, model path and output tables."""

    folder: str
    models: str
    training_table: DataFrame
    forecast: DataFrame
    performance_report: DataFrame
    forecast_report: DataFrame


def run_weekly(
    sessions: DataFrame, images: DataFrame, run_date: date, output: str
) -> WeeklyRunResult:
    """Train on the 14 days before ``run_date`` and forecast the week that starts on it.

    Each stage reads only the persisted output of earlier stages, so a failed stage is retried once
    without rerunning them. The retry writes to a separate folder with a ``-retry`` suffix.
    """
    spark = sessions.sparkSession
    folder = make_unique_path(output, f"weekly-{run_date}")

    def run_stage(
        name: str, write_fn: Callable[..., Output], *inputs: object
    ) -> Output:
        try:
            return write_fn(*inputs, f"{folder}/{name}")
        except Exception:
            _log.exception("stage %s of %s failed and is tried once more", name, folder)
            return write_fn(*inputs, f"{folder}/{name}-retry")

    snapshot = run_stage(
        "snapshot", write_snapshot, sessions, images, DayRange.before(run_date)
    )
    training_table = run_stage("metrics", write_training_table, snapshot)
    models_path = run_stage("models", train_and_save, training_table)
    forecast = run_stage("forecast", write_forecast, spark, models_path, run_date)
    reports = run_stage("reports", write_reports, training_table, forecast)
    return WeeklyRunResult(folder, models_path, training_table, forecast, *reports)


def write_training_table(feeds: Feeds, output: str) -> DataFrame:
    """Write the ``training_table``, ``row_counts`` and ``null_profile`` for ``feeds``."""
    with _transform_stages(*feeds) as stages:
        tables = {
            "training_table": with_features(stages["daily_metrics"]),
            "row_counts": _count_stage_rows(stages),
            "null_profile": _profile_nulls(stages),
        }
        write_tasks = [
            partial(write_json_records, tables[name], f"{output}/{name}")
            for name in tables
        ]
        return run_concurrently(feeds.sessions.sparkSession, *write_tasks)[0]


def train_and_save(table: DataFrame, path: str) -> str:
    """Train the five random forests on ``table``, save them and return their ``path``."""
    train_forests(table).save(table.sparkSession, path)
    return path


def write_forecast(
    spark: SparkSession, models: str, run_date: date, path: str
) -> DataFrame:
    """Forecast the week from ``run_date`` using only the saved ``models``, and write JSON Lines."""
    bundle = ForestBundle.load(spark, models)
    return write_json_records(forecast_week(spark, bundle, run_date), path)


def write_reports(
    table: DataFrame, forecast: DataFrame, output: str
) -> list[DataFrame]:
    """Write the ``performance`` and ``forecast`` report tables and return them in that order."""
    performance = performance_report(last_week_totals(table))
    return run_concurrently(
        table.sparkSession,
        partial(write_json_records, performance, f"{output}/performance"),
        partial(write_json_records, forecast_report(forecast), f"{output}/forecast"),
    )


def profile_stage_nulls(sessions: DataFrame, images: DataFrame) -> DataFrame:
    """Count nulls per column in both feeds, the joined sessions and the daily metrics."""
    with _transform_stages(sessions, images) as stages:
        return checkpoint(_profile_nulls(stages))


@contextmanager
def _transform_stages(
    sessions: DataFrame, images: DataFrame
) -> Iterator[dict[str, DataFrame]]:
    """Yield each stage of the daily metrics transform. The join is cached inside the block."""
    with (
        cached(with_zero_filled_bytes(image_stats(images))) as stats,
        cached(join_image_stats(flatten_paid_sessions(sessions), stats)) as joined,
    ):
        yield {
            "app_states": sessions,
            "image_assets": images,
            "image_prefixes": stats,
            "joined": joined,
            "daily_metrics": daily_metrics(joined),
        }


def _count_stage_rows(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts for both feeds, the paid sessions and the image prefixes."""
    datasets = {**stages, "paid_sessions": stages["joined"]}
    counts = [
        datasets[name].selectExpr(f"'{name}' AS dataset", "count(*) AS row_count")
        for name in ("app_states", "image_assets", "paid_sessions", "image_prefixes")
    ]
    return reduce(DataFrame.union, counts)


def _profile_nulls(stages: Mapping[str, DataFrame]) -> DataFrame:
    return null_profile(
        {name: df for name, df in stages.items() if name != "image_prefixes"}
    )
