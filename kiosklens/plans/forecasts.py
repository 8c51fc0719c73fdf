"""Forecasting jobs outside the weekly run: segment forecasts, model selection and backtesting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType

from kiosklens import schemas
from kiosklens.forecasting.evaluation import backtest, mean_absolute_errors
from kiosklens.forecasting.forests import ForestSettings
from kiosklens.forecasting.horizon import HORIZON_DAYS, unpivot_targets
from kiosklens.forecasting.segments import POOLED_SETTINGS, SegmentHistory
from kiosklens.operators.relational import aggregate
from kiosklens.operators.series import SEGMENT_KEYS, build_segment_training_table
from kiosklens.runtime import checkpoint, run_concurrently
from kiosklens.schemas import DATE, DOUBLE, STRING
from kiosklens.sources.json_records import write_json_records
from kiosklens.sources.tables import create_empty_df, write_table


class BacktestResult(NamedTuple):
    """Backtest predictions and the mean absolute errors per target."""

    forecasts: DataFrame
    errors: DataFrame


class Candidate(NamedTuple):
    """Tree hyperparameters for the pooled random forests."""

    max_depth: int
    min_leaf_rows: int


PARAM_GRID = (Candidate(30, 1), Candidate(30, 20), Candidate(5, 1))

_TRIAL_SCHEMA = schemas.build_struct(
    **dict.fromkeys(Candidate._fields, IntegerType()),
    week_start=DATE,
    **dict.fromkeys(SEGMENT_KEYS, STRING),
    date=DATE,
    actual=DOUBLE,
    baseline=DOUBLE,
    predicted=DOUBLE,
)


def forecast_segments(
    sessions: DataFrame,
    images: DataFrame,
    run_date: date,
    output: str,
    settings: ForestSettings = POOLED_SETTINGS,
) -> DataFrame:
    """Write ``models`` pooled across all language and filter segments, and their ``forecast``.

    Training uses only dates before ``run_date``. Returns the forecast.
    """
    spark = sessions.sparkSession
    history = SegmentHistory(
        checkpoint(build_segment_training_table(sessions, images)), run_date
    )
    bundle = history.train(settings)
    forecast = unpivot_targets(
        history.forecast(bundle),
        [*SEGMENT_KEYS, "date"],
        actual="{}",
        predicted="predicted_{}",
    )
    written_forecast, _ = run_concurrently(
        spark,
        partial(write_table, forecast, f"{output}/forecast"),
        partial(bundle.save, spark, f"{output}/models"),
    )
    return written_forecast


def select_segment_model(
    sessions: DataFrame,
    images: DataFrame,
    weeks: Sequence[date],
    output: str,
    target: str = "daily_revenue",
    candidates: Sequence[Candidate] = PARAM_GRID,
) -> DataFrame:
    """Tune the pooled forest's hyperparameters with walk-forward validation over ``weeks``.

    Each week is forecast from earlier dates only, with their mean as the ``baseline``. Writes the
    ``trials`` and each candidate's ``errors``. The candidate with the lowest mean absolute error
    is selected, with ties broken by list order. It is refit on all data through the last week, if
    there is any, and saved as ``model``. Returns the trials with ``candidate_mae`` and ``chosen``.
    """
    if not weeks or not candidates:
        raise ValueError("give at least one validation week and one candidate")
    spark, candidates = sessions.sparkSession, list(
        dict.fromkeys(map(Candidate._make, candidates))
    )
    training_table = checkpoint(build_segment_training_table(sessions, images))
    first_day = (
        training_table.where(f"{target} IS NOT NULL").selectExpr("min(date)").first()[0]
        or date.max
    )

    def build_settings(candidate: Candidate) -> ForestSettings:
        return replace(POOLED_SETTINGS, **candidate._asdict())

    histories = [
        SegmentHistory(training_table, week)
        for week in sorted(set(weeks))
        if week > first_day
    ]
    trial_tasks = [
        partial(_run_trial, history, target, build_settings(c))
        for c in candidates
        for history in histories
    ]
    trials = reduce(
        DataFrame.union,
        run_concurrently(spark, *trial_tasks),
        create_empty_df(spark, _TRIAL_SCHEMA),
    )
    trials = write_table(trials, f"{output}/trials")
    mae_expr = f"{_deterministic_mean_sql('abs(predicted - actual)')} AS candidate_mae"
    errors = write_json_records(
        aggregate(trials, Candidate._fields, mae_expr), f"{output}/errors"
    )

    mae_by_params = {Candidate(*params): mae for *params, mae in errors.collect()}
    best_params = min(
        candidates, key=lambda candidate: mae_by_params.get(candidate) or 0
    )
    full_history = SegmentHistory(
        training_table, max(weeks) + timedelta(days=HORIZON_DAYS)
    )
    if full_history.run_date > first_day:
        full_history.train(build_settings(best_params), [target]).save(
            spark, f"{output}/model"
        )
    return trials.join(errors, list(Candidate._fields)).selectExpr(
        "*", f"(max_depth, min_leaf_rows) = {tuple(best_params)} AS chosen"
    )


def run_backtest(sessions: DataFrame, images: DataFrame, output: str) -> BacktestResult:
    """Write weekly ``forecasts`` for past Mondays, along with model and baseline ``errors``."""
    forecasts = write_table(backtest(sessions, images), f"{output}/forecasts")
    errors = write_json_records(mean_absolute_errors(forecasts), f"{output}/errors")
    return BacktestResult(forecasts, errors)


def _run_trial(
    history: SegmentHistory, target: str, settings: ForestSettings
) -> DataFrame:
    baseline = history.past().selectExpr(_deterministic_mean_sql(target)).first()[0]
    return history.forecast(history.train(settings, [target]), "inner").selectExpr(
        f"{settings.max_depth} AS max_depth",
        f"{settings.min_leaf_rows} AS min_leaf_rows",
        "run_date AS week_start",
        *SEGMENT_KEYS,
        "date",
        f"double({target}) AS actual",
        f"{baseline!r}D AS baseline",
        f"predicted_{target} AS predicted",
    )


def _deterministic_mean_sql(expr: str) -> str:
    """Return SQL for a mean that is independent of row order, so equal errors tie exactly."""
    return f"try_divide(double(sum(CAST({expr} AS DECIMAL(38, 12)))), count({expr}))"
