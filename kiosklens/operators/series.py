"""Daily time series transformations: forecast features, last-week totals and week-over-week trends.

The input has one row per ``keys`` and ``date``, so a window partition holds at most one row per
calendar day regardless of session volume. "Seven days" always means seven observed rows: missing
dates are neither imputed nor counted as zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kiosklens.functions.measures import mean_seconds, total
from kiosklens.functions.times import calendar_features
from kiosklens.operators.prefix_join import build_joined_sessions
from kiosklens.operators.relational import aggregate, stack_columns
from kiosklens.operators.summaries import aggregate_by_day, daily_metrics

DAYS_PER_WEEK = 7
SEGMENT_KEYS = ("lang", "filter_fn")

# Metrics used for rolling means and for the weekly report totals.
ROLLING_METRICS = (
    "daily_revenue",
    "total_transactions",
    "total_duration",
    "daily_images",
)
REPORT_METRICS = (
    "daily_revenue",
    "total_transactions",
    "daily_images",
    "total_duration",
    "total_discounts",
)

# Feature columns (in input order) and target columns for the random forest models.
CALENDAR_FEATURES = ("day_of_week", "month", "day", "is_weekend")
ROLLING_FEATURES = tuple(
    f"{metric}_{DAYS_PER_WEEK}day_avg" for metric in ROLLING_METRICS
)
FEATURES = (*CALENDAR_FEATURES, *ROLLING_FEATURES)
TARGETS = (
    "daily_revenue",
    "total_transactions",
    "total_duration",
    "daily_images",
    "avg_transaction_amount",
)

# Lossless for all report metrics, which are integers or have microsecond precision.
METRIC_DECIMAL_TYPE = "DECIMAL(26, 6)"


def series_window(keys: Sequence[str], order_by: str = "date") -> str:
    """Return the PARTITION BY and ORDER BY clauses of a SQL window over each series."""
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"{partition_clause}ORDER BY {order_by}"


def with_rolling_means(
    daily_df: DataFrame,
    keys: Sequence[str] = (),
    metrics: Sequence[str] = ROLLING_METRICS,
    days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Add ``<metric>_<days>day_avg``, the mean over ``days`` rows ending at the current row."""
    window = f"{series_window(keys)} ROWS {days - 1} PRECEDING"
    mean_exprs = [
        f"avg({metric}) OVER ({window}) AS {metric}_{days}day_avg" for metric in metrics
    ]
    return daily_df.selectExpr("*", *mean_exprs)


def with_features(daily_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add the four calendar features and four rolling features."""
    return with_rolling_means(
        daily_df.selectExpr("*", *calendar_features("date")), keys
    )


def build_training_table(
    sessions: DataFrame, images: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Build the 25-column daily training table from the raw feeds."""
    joined_df = build_joined_sessions(sessions, images, keys, zero_fill_bytes=True)
    return with_features(daily_metrics(joined_df, keys), keys)


def filter_known_segments(flat_sessions: DataFrame) -> DataFrame:
    """Return sessions with a non-null language and photo filter."""
    return flat_sessions.where(
        " AND ".join(f"{column} IS NOT NULL" for column in SEGMENT_KEYS)
    )


def build_segment_training_table(sessions: DataFrame, images: DataFrame) -> DataFrame:
    """Build the training table with one series per language and photo filter."""
    joined_df = filter_known_segments(
        build_joined_sessions(sessions, images, zero_fill_bytes=True)
    )
    return with_features(daily_metrics(joined_df, SEGMENT_KEYS), SEGMENT_KEYS)


def impute_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls in ``columns`` with the column mean and count them in ``filled_cells``.

    The columns become doubles. An all-null column has no mean and stays null.
    """
    means_sql = ", ".join(f"avg({column}) AS {column}" for column in columns)
    imputed_flags = [
        f"int({column} IS NULL AND _means.{column} IS NOT NULL)" for column in columns
    ]
    return df.withColumn(
        "_means", df.selectExpr(f"struct({means_sql})").scalar()
    ).selectExpr(
        *[
            (
                f"coalesce({column}, _means.{column}) AS {column}"
                if column in columns
                else column
            )
            for column in df.columns
        ],
        f"{' + '.join(imputed_flags)} AS filled_cells",
    )


def impute_segment_means(flat_sessions: DataFrame) -> DataFrame:
    """Compute the three nullable daily segment metrics and impute nulls with their global means."""
    mean_exprs = {
        "avg_transaction_amount": "avg(transaction_amount)",
        "avg_duration": mean_seconds("duration"),
        "avg_copies": "avg(copies)",
    }
    agg_exprs = [f"{expr} AS {name}" for name, expr in mean_exprs.items()]
    return impute_means(
        aggregate_by_day(
            filter_known_segments(flat_sessions), SEGMENT_KEYS, *agg_exprs
        ),
        list(mean_exprs),
    )


def select_latest_days(
    daily_df: DataFrame, keys: Sequence[str] = (), days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Return the rows for the latest ``days`` dates of each series."""
    rank_expr = f"row_number() OVER ({series_window(keys, 'date DESC')}) AS _recency"
    return (
        daily_df.selectExpr("*", rank_expr)
        .where(f"_recency <= {days}")
        .drop("_recency")
    )


def period_totals(daily_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute date coverage, ``total`` and ``daily_average`` per series and report metric.

    Metrics missing from ``daily_df`` are skipped.
    """
    metrics = [metric for metric in REPORT_METRICS if metric in daily_df.columns]
    sum_exprs = [
        f"{total(f'CAST({metric} AS {METRIC_DECIMAL_TYPE})')} AS {metric}"
        for metric in metrics
    ]
    coverage_exprs = (
        "int(count(*)) AS days",
        "min(date) AS first_date",
        "max(date) AS last_date",
    )
    totals = aggregate(daily_df, keys, *coverage_exprs, *sum_exprs)
    id_columns = [*keys, "days", "first_date", "last_date"]
    return stack_columns(totals, id_columns, metrics, "metric", "total").selectExpr(
        *keys,
        "metric",
        "days",
        "first_date",
        "last_date",
        "total",
        "try_divide(total, days) AS daily_average",
    )


def last_week_totals(daily_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``period_totals`` over the latest seven observed days of each series."""
    return period_totals(select_latest_days(daily_df, keys), keys)


def weekly_trends(daily_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compare each calendar week's totals with the previous week's. Weeks start on Monday."""
    with_week_df = daily_df.selectExpr(
        "*", "date_sub(date, weekday(date)) AS week_start"
    )
    window = series_window([*keys, "metric"], "unix_date(week_start)")
    previous_week_window = f"{window} RANGE BETWEEN {DAYS_PER_WEEK} PRECEDING AND {DAYS_PER_WEEK} PRECEDING"
    return (
        period_totals(with_week_df, [*keys, "week_start"])
        .selectExpr(*keys, "week_start", "metric", "days", "total")
        .selectExpr("*", f"max(total) OVER ({previous_week_window}) AS previous_total")
        .selectExpr("*", "try_divide(total, previous_total) AS ratio")
    )


def revenue_alerts(
    daily_df: DataFrame, keys: Sequence[str] = (), deviations: float = 3
) -> DataFrame:
    """Flag days whose ``revenue`` is over ``deviations`` standard deviations from its baseline.

    The baseline is the seven preceding rows. Days with less history have no baseline or alert.
    """
    window = f"OVER ({series_window(keys)} ROWS BETWEEN {DAYS_PER_WEEK} PRECEDING AND 1 PRECEDING)"
    has_baseline = f"count(*) {window} = {DAYS_PER_WEEK}"
    return daily_df.selectExpr(
        "*",
        f"IF({has_baseline}, avg(revenue) {window}, NULL) AS baseline_mean",
        f"IF({has_baseline}, stddev_samp(revenue) {window}, NULL) AS baseline_std",
    ).selectExpr(
        "*",
        f"(abs(revenue - baseline_mean) > {deviations} * baseline_std) IS TRUE AS alert",
    )
