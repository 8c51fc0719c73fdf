"""Evaluate forecasts against actual values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kiosklens.forecasting.forests import ForestBundle
from kiosklens.forecasting.horizon import unpivot_targets, build_future_frame
from kiosklens.forecasting.per_series import forecast_each_series
from kiosklens.operators.feeds import explode_weekly_runs
from kiosklens.operators.prefix_join import build_joined_sessions
from kiosklens.operators.relational import aggregate
from kiosklens.operators.series import (
    CALENDAR_FEATURES,
    TARGETS,
    DAYS_PER_WEEK,
    impute_means,
    series_window,
    build_training_table,
)
from kiosklens.operators.summaries import daily_metrics
from kiosklens.runtime import checkpoint


def compute_fitted_values(bundle: ForestBundle, train_df: DataFrame) -> DataFrame:
    """Return the mean-imputed ``actual`` and the ``fitted`` value per training ``date`` and target."""
    scored = bundle.predict(impute_means(train_df, TARGETS))
    return unpivot_targets(scored, ["date"], actual="{}", fitted="predicted_{}")


def compare_saved_forecast(bundle: ForestBundle, forecast: DataFrame) -> DataFrame:
    """Compare a ``forecast`` from a saved copy of ``bundle`` with the original's predictions.

    Returns one row per ``date`` and ``target`` with the calendar features, the training range, the
    forecast value as ``predicted`` and the original's prediction as ``predicted_before_save``.
    """
    saved_forecast = forecast.selectExpr("date AS run_date", "struct(*) AS given")
    range_exprs = [
        f"struct({forest.low!r}D AS low, {forest.high!r}D AS high) AS {target}"
        for target, forest in bundle.forests.items()
    ]
    return unpivot_targets(
        bundle.predict(build_future_frame(saved_forecast, days=1)).selectExpr(
            "*", *range_exprs
        ),
        ["date", *CALENDAR_FEATURES],
        train_min="{}.low",
        train_max="{}.high",
        predicted="given.predicted_{}",
        predicted_before_save="predicted_{}",
    ).selectExpr("date", "target", "* EXCEPT (date, target)")


def backtest(
    sessions: DataFrame, images: DataFrame, min_training_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Backtest the weekly forecast on every Monday with enough history.

    Returns one row per ``run_date``, ``date`` and ``target`` that has an ``actual`` value, along
    with ``baseline`` (the value a week earlier), ``predicted`` and ``abs_error``.
    """
    keys = ["run_date"]
    train_df = checkpoint(
        build_training_table(*explode_weekly_runs(sessions, images), keys)
    )
    runs = aggregate(train_df, keys, "count(*) AS days").where(
        f"days >= {min_training_days}"
    )
    forecasts = forecast_each_series(train_df, build_future_frame(runs), keys)

    window = series_window(["target"], "unix_date(date)")
    week_lag_window = f"{window} RANGE BETWEEN {DAYS_PER_WEEK} PRECEDING AND {DAYS_PER_WEEK} PRECEDING"
    actuals = (
        unpivot_targets(
            daily_metrics(build_joined_sessions(sessions, images)),
            ["date"],
            actual="{}",
        )
        .where("actual IS NOT NULL")
        .selectExpr("*", f"max(actual) OVER ({week_lag_window}) AS baseline")
    )
    return forecasts.join(actuals, ["date", "target"]).selectExpr(
        "run_date",
        "date",
        "target",
        "actual",
        "baseline",
        "predicted",
        "abs(predicted - actual) AS abs_error",
    )


def mean_absolute_errors(backtest_df: DataFrame) -> DataFrame:
    """Compute forecast and baseline MAE per target, plus forecast MAE on days with a baseline."""
    return aggregate(
        backtest_df,
        ["target"],
        "count(*) AS days",
        "avg(abs_error) AS forecast_mae",
        "count(baseline) AS baseline_days",
        "avg(abs(baseline - actual)) AS baseline_mae",
        "avg(abs_error) FILTER (WHERE baseline IS NOT NULL) AS forecast_mae_on_baseline_days",
    )
