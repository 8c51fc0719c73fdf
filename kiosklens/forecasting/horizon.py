"""Build the forecast horizon, with three strategies for filling its unknown rolling features.

The weekly job sets them to 0, which biases its forecast towards the lowest-activity training days.
Forward-filling the latest rolling means, or updating them recursively from predictions, avoids this.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kiosklens.forecasting.forests import ForestBundle
from kiosklens.functions.times import calendar_features, shift_date
from kiosklens.operators.relational import aggregate, get_latest_records
from kiosklens.operators.series import (
    CALENDAR_FEATURES,
    ROLLING_METRICS,
    ROLLING_FEATURES,
    TARGETS,
    DAYS_PER_WEEK,
    select_latest_days,
)

HORIZON_DAYS = 7


def build_future_frame(origins: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Explode each row into one row per ``date`` starting at ``run_date``, with all eight features.

    Rolling features missing from ``origins`` default to 0.
    """
    zero_fill_exprs = [
        f"0D AS {name}" for name in ROLLING_FEATURES if name not in origins.columns
    ]
    dates = ", ".join(shift_date("run_date", offset) for offset in range(days))
    return origins.selectExpr("*", f"explode(array({dates})) AS date").selectExpr(
        "*", *calendar_features("date"), *zero_fill_exprs
    )


def build_next_week_frame(spark: SparkSession, run_date: date) -> DataFrame:
    """Build the future frame for a single series, with rolling features set to 0."""
    return build_future_frame(spark.sql(f"SELECT DATE '{run_date}' AS run_date"))


def forecast_week(
    spark: SparkSession, bundle: ForestBundle, run_date: date
) -> DataFrame:
    """Return the weekly job's forecast: ``date`` and one ``predicted_<target>`` column per target."""
    scored = bundle.predict(build_next_week_frame(spark, run_date))
    return scored.selectExpr(
        "date", *[f"predicted_{target}" for target in bundle.forests]
    )


def forecast_from_latest(
    bundle: ForestBundle, history: DataFrame, keys: Sequence[str], run_date: date
) -> DataFrame:
    """Forecast the week from ``run_date`` for every series, forward-filling non-calendar features."""
    static_features = [
        name for name in bundle.features if name not in CALENDAR_FEATURES
    ]
    latest_df = get_latest_records(
        history.selectExpr(*keys, "date", *static_features), keys, "date"
    )
    origins = latest_df.selectExpr("* EXCEPT (date)", f"DATE '{run_date}' AS run_date")
    return bundle.predict(build_future_frame(origins))


def forecast_recursively(
    bundle: ForestBundle,
    daily_metrics: DataFrame,
    keys: Sequence[str] = (),
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast one day at a time, feeding each day's predictions into the next day's rolling means.

    Each series is one row holding its last seven values, so all steps form a single projection
    with no shuffle between them, regardless of the number of series.
    """
    observed_fields = ", ".join(
        f"double({metric}) AS {metric}" for metric in ROLLING_METRICS
    )
    predicted_fields = ", ".join(
        f"predicted_{metric} AS {metric}" for metric in ROLLING_METRICS
    )
    rolling_means = [
        f"aggregate(recent.{metric}, 0D, (sum, value) -> sum + value) / size(recent) AS {feature}"
        for metric, feature in zip(ROLLING_METRICS, ROLLING_FEATURES)
    ]
    output_fields = ", ".join(
        [*ROLLING_FEATURES, *(f"predicted_{target}" for target in bundle.forests)]
    )

    state = aggregate(
        select_latest_days(daily_metrics, keys),
        keys,
        "max(date) AS date",
        f"sort_array(collect_list(struct(date, {observed_fields}))) AS recent",
        "array() AS steps",
    ).where("date IS NOT NULL")
    for step in range(1, days + 1):
        next_date = shift_date("date", 1)
        features = state.selectExpr(
            *keys,
            "recent",
            "steps",
            f"{next_date} AS date",
            *calendar_features(next_date),
            *rolling_means,
        )
        state = bundle.predict(features).selectExpr(
            *keys,
            "date",
            f"slice(recent, -least(size(recent), {DAYS_PER_WEEK - 1}), {DAYS_PER_WEEK - 1})"
            f" || array(struct(date, {predicted_fields})) AS recent",
            f"steps || array(struct({step} AS step, date, {output_fields})) AS steps",
        )
    # With plain ``inline``, Spark infers a filter on ``steps``. Predicate pushdown would then copy
    # each step's expression into the next, and query planning would never finish.
    return state.selectExpr(*keys, "inline_outer(steps)")


def unpivot_targets(
    df: DataFrame, id_columns: Sequence[str], **patterns: str
) -> DataFrame:
    """Unpivot to one row per ``target``, with a double column per pattern, e.g. ``"predicted_{}"``."""
    stack_args = ", ".join(
        f"'{target}', "
        + ", ".join(
            f"double({pattern.format(target)})" for pattern in patterns.values()
        )
        for target in TARGETS
    )
    aliases = ", ".join(["target", *patterns])
    return df.selectExpr(
        *id_columns, f"stack({len(TARGETS)}, {stack_args}) AS ({aliases})"
    )
