"""Queries for the weekly job, random forest training and alternative forecasting methods."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from kiosklens.forecasting import evaluation, forests, horizon
from kiosklens.operators import reports
from kiosklens.operators.feeds import filter_date_window
from kiosklens.operators.series import build_training_table
from kiosklens.periods import DayRange
from kiosklens.plans import weekly
from kiosklens.plans.forecasts import (
    forecast_segments,
    run_backtest,
    select_segment_model,
)
from kiosklens.plans.landing import write_snapshot
from kiosklens.plans.snapshots import forecast_weekly_snapshots
from kiosklens.queries import DEFAULT_RUN_DATE
from kiosklens.queries import sql_parts as sql
from kiosklens.runtime import checkpoint, make_scratch_path
from kiosklens.sources.json_records import write_json_records
from kiosklens.sources.tables import read_feeds, read_table


def _build_full_training_table(spark: SparkSession, tables: str) -> DataFrame:
    return checkpoint(build_training_table(*read_feeds(spark, tables)))


def weekly_training_table(
    spark: SparkSession, tables: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write and return the training table for the last 14 days, with row and null counts."""
    output_path = make_scratch_path(spark, "training-table")
    history_range = DayRange.before(run_date)
    snapshot = write_snapshot(
        *read_feeds(spark, tables), history_range, f"{output_path}/snapshot"
    )
    return weekly.write_training_table(snapshot, output_path)


WEEKLY_TRAINING_TABLE_SQL = f"SELECT * FROM {sql.training_table_sql(sql.warehouse_rows_sql(*sql.TWO_WEEK_FEEDS))}"


def weekly_analytics_run(
    spark: SparkSession, tables: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the weekly job end to end and return its seven-day forecast."""
    output_path = make_scratch_path(spark, "weekly")
    return weekly.run_weekly(*read_feeds(spark, tables), run_date, output_path).forecast


def forecast_report(
    spark: SparkSession, tables: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write the weekly forecast as the report attachment and format its prediction table."""
    feeds = filter_date_window(*read_feeds(spark, tables), DayRange.before(run_date))
    forecast = horizon.forecast_week(
        spark, forests.train_forests(build_training_table(*feeds)), run_date
    )
    return reports.forecast_report(
        write_json_records(forecast, make_scratch_path(spark, "forecast"))
    )


def train_forests(spark: SparkSession, tables: str) -> DataFrame:
    """Train the five random forests on the full history, save them and return fitted values."""
    training_df = _build_full_training_table(spark, tables)
    models = forests.train_forests(training_df)
    models.save(spark, make_scratch_path(spark, "models"))
    return evaluation.compute_fitted_values(models, training_df)


def feature_importances(spark: SparkSession, tables: str) -> DataFrame:
    """Return the feature importances of each model, flagging the top three."""
    return forests.train_forests(
        build_training_table(*read_feeds(spark, tables))
    ).importances(spark)


def forecast_from_saved_models(spark: SparkSession, tables: str) -> DataFrame:
    """Compare forecasts from reloaded and in-memory models for the week after the history."""
    training_df = _build_full_training_table(spark, tables)
    models = forests.train_forests(training_df)
    output_path = make_scratch_path(spark, "saved-forecast")
    models.save(spark, f"{output_path}/models")

    run_date = training_df.selectExpr("max(date)").first()[0] + timedelta(days=1)
    saved_forecast = weekly.write_forecast(
        spark, f"{output_path}/models", run_date, f"{output_path}/forecast"
    )
    return evaluation.compare_saved_forecast(models, saved_forecast)


def forecast_recursive(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast seven days recursively, using each day's predictions in the next day's features."""
    training_df = _build_full_training_table(spark, tables)
    return horizon.forecast_recursively(forests.train_forests(training_df), training_df)


def segment_forecast(
    spark: SparkSession, tables: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Forecast the week per language and photo filter using global models shared by all series."""
    output_path = make_scratch_path(spark, "segment-forecast")
    return forecast_segments(*read_feeds(spark, tables), run_date, output_path)


def forecast_model_selection(
    spark: SparkSession, tables: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Tune the global revenue model's hyperparameters on the last two weeks and save the best."""
    validation_weeks = [run_date - timedelta(weeks=weeks_ago) for weeks_ago in (2, 1)]
    output_path = make_scratch_path(spark, "model-selection")
    return select_segment_model(
        *read_feeds(spark, tables), validation_weeks, output_path
    )


def weekly_forecast_per_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Train separate models on each venue's 14-day snapshot and forecast the following week."""
    snapshots_df = read_table(spark, tables, "feed_snapshots")
    return forecast_weekly_snapshots(
        snapshots_df, make_scratch_path(spark, "venue-forecasts")
    )


def forecast_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest the weekly forecast on past Mondays and write the model and baseline errors."""
    return run_backtest(
        *read_feeds(spark, tables), make_scratch_path(spark, "backtest")
    ).forecasts
