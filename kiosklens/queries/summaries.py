"""Daily summaries, derived time series and report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiosklens.operators import reports, series, summaries
from kiosklens.operators.series import SEGMENT_KEYS
from kiosklens.queries import sql_parts as sql
from kiosklens.queries.sessions import paid_sessions_flat, sessions_with_image_stats
from kiosklens.queries.star import fact_sessions
from kiosklens.sources.tables import read_feeds


def daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate revenue, discounts, session duration, printed copies and image volume by day."""
    return summaries.build_daily_summary(sessions_with_image_stats(spark, tables))


DAILY_SUMMARY_SQL = f"SELECT * FROM {sql.aggregate_by_day_sql(sql.warehouse_rows_sql(), sql.SUMMARY_AGGS)}"


def sales_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate revenue, discounts and transactions by day."""
    return summaries.build_sales_summary(paid_sessions_flat(spark, tables))


SALES_SUMMARY_SQL = (
    f"SELECT * FROM {sql.aggregate_by_day_sql(sql.flat(), sql.SALES_AGGS)}"
)


def behavior_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate session duration and printed copies by day."""
    return summaries.build_behavior_summary(paid_sessions_flat(spark, tables))


BEHAVIOR_SUMMARY_SQL = (
    f"SELECT * FROM {sql.aggregate_by_day_sql(sql.flat(), sql.BEHAVIOR_AGGS)}"
)


def operations_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate bytes and pixels by day for images matched to sessions by substring."""
    return summaries.build_operations_summary(fact_sessions(spark, tables))


OPERATIONS_SUMMARY_SQL = f"SELECT * FROM {sql.aggregate_by_day_sql(sql.nested_images_sql(), sql.OPERATIONS_AGGS)}"


def combined_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the sales, behavior and operations summaries in one pass over the fact table."""
    return summaries.build_daily_summary(fact_sessions(spark, tables))


COMBINED_SUMMARY_SQL = f"""
    SELECT * FROM ({SALES_SUMMARY_SQL})
    FULL JOIN ({BEHAVIOR_SUMMARY_SQL}) USING (date)
    FULL JOIN ({OPERATIONS_SUMMARY_SQL}) USING (date)
"""


def daily_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the weekly job's 16 daily metrics over the full history."""
    return summaries.daily_metrics(sessions_with_image_stats(spark, tables))


DAILY_METRICS_SQL = f"SELECT * FROM {sql.aggregate_by_day_sql(sql.warehouse_rows_sql(), sql.METRIC_AGGS)}"


def daily_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the forecast's eight calendar and rolling-window features for each day."""
    return series.with_features(daily_metrics(spark, tables)).selectExpr(
        "date", *series.FEATURES
    )


DAILY_FEATURES_SQL = f"""
    SELECT date, day_of_week, month, day, is_weekend, COLUMNS('_7day_avg$')
    FROM {sql.training_table_sql(sql.warehouse_rows_sql())}
"""


def daily_report(spark: SparkSession, tables: str) -> DataFrame:
    """Format the daily summary as strings for the daily report."""
    return reports.format_daily_report(daily_summary(spark, tables))


DAILY_REPORT_SQL = f"""
    SELECT (min(date) OVER ())::VARCHAR AS report_date, date::VARCHAR AS date,
        transaction_amount::VARCHAR AS transaction_amount,
        total_discount::VARCHAR AS total_discount,
        total_transactions::VARCHAR AS total_transactions,
        printf('%.2f', total_duration) AS total_duration,
        coalesce(printf('%.2f', avg_duration), '') AS avg_duration,
        total_copies::VARCHAR AS total_copies,
        coalesce(printf('%.2f', avg_copies), '') AS avg_copies,
        printf('%.2f', total_bytes) AS total_bytes, printf('%.2f', avg_bytes) AS avg_bytes,
        printf('%.2f', total_pixels) AS total_pixels, printf('%.2f', avg_pixels) AS avg_pixels
    FROM ({DAILY_SUMMARY_SQL})
"""


def performance_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compute and format totals and daily averages of five metrics over the latest seven days."""
    return reports.performance_report(
        series.last_week_totals(daily_metrics(spark, tables))
    )


def _format_cell_sql(divisor: str) -> str:
    """Build SQL to format ``micros / divisor`` to two decimals, with integer half-even rounding."""
    denominator = f"(10000 * {divisor})"
    cents = f"((2 * abs(micros) + {denominator} - 1 + abs(micros) // {denominator} % 2) // (2 * {denominator}))"
    formatted = (
        f"format('{{:,}}.{{:02}}', ({cents} // 100)::BIGINT, ({cents} % 100)::BIGINT)"
    )
    return (
        f"coalesce(prefix || if(micros < 0, '-', '') || {formatted} || suffix, 'N/A')"
    )


PERFORMANCE_REPORT_SQL = f"""
    SELECT position, label AS metric, coalesce(total, 0) AS total, daily_average,
        {_format_cell_sql("1")} AS total_text, {_format_cell_sql("days")} AS average_text
    FROM (
        SELECT *, round(coalesce(total, 0) * 1e6)::HUGEINT AS micros
        FROM (VALUES
            (1, 'daily_revenue', 'Revenue', 'Rp ', ''),
            (2, 'total_transactions', 'Transactions', '', ''),
            (3, 'daily_images', 'Images Generated', '', ''),
            (4, 'total_duration', 'Session Duration', '', ' seconds'),
            (5, 'total_discounts', 'Discounts Given', 'Rp ', '')
        ) lines(position, metric, label, prefix, suffix)
        LEFT JOIN {sql.last_week_totals_sql(f"({DAILY_METRICS_SQL})")} USING (metric)
    )
"""


def weekly_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the five report metrics week over week, by calendar week."""
    return series.weekly_trends(daily_metrics(spark, tables))


WEEKLY_TRENDS_SQL = f"""
    WITH weeks AS (
        SELECT date_trunc('week', date)::DATE AS week_start, metric, count(*)::INT AS days,
            sum(value) AS total
        FROM {sql.unpivot_metrics_sql(f"({DAILY_METRICS_SQL})")} GROUP BY ALL
    )
    SELECT w.*, p.total AS previous_total, w.total / nullif(p.total, 0) AS ratio
    FROM weeks w LEFT JOIN weeks p ON p.metric = w.metric AND p.week_start = w.week_start - 7
"""


def segment_daily_features(spark: SparkSession, tables: str) -> DataFrame:
    """Build the 25-column training table, with one time series per language and photo filter."""
    return series.build_segment_training_table(*read_feeds(spark, tables))


SEGMENT_DAILY_FEATURES_SQL = f"""
    SELECT * FROM {sql.training_table_sql(sql.warehouse_rows_sql(), "lang, filter_fn,")}
    WHERE lang IS NOT NULL AND filter_fn IS NOT NULL
"""


def segment_last_week_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the five report metrics over each segment's latest seven observed days."""
    sessions_df = series.filter_known_segments(sessions_with_image_stats(spark, tables))
    return series.last_week_totals(
        summaries.daily_metrics(sessions_df, SEGMENT_KEYS), SEGMENT_KEYS
    )


SEGMENT_LAST_WEEK_TOTALS_SQL = f"""
    SELECT * FROM {sql.last_week_totals_sql(f"({SEGMENT_DAILY_FEATURES_SQL})", "lang, filter_fn,")}
"""


def segment_imputed_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing values in the three nullable segment metrics with column means."""
    return series.impute_segment_means(paid_sessions_flat(spark, tables))


SEGMENT_IMPUTED_METRICS_SQL = f"""
    SELECT lang, filter_fn, date, amount AS avg_transaction_amount, duration AS avg_duration,
        copies AS avg_copies, (list_count([amount, duration, copies]) - known)::INT AS filled_cells
    FROM (
        SELECT lang, filter_fn, date,
            list_count([avg_transaction_amount, avg_duration, avg_copies]) AS known,
            coalesce(avg_transaction_amount, avg(avg_transaction_amount) OVER ()) AS amount,
            coalesce(avg_duration, avg(avg_duration) OVER ()) AS duration,
            coalesce(avg_copies, avg(avg_copies) OVER ()) AS copies
        FROM ({SEGMENT_DAILY_FEATURES_SQL})
    )
"""
