"""Exact and approximate business metrics for sessions and image storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiosklens.operators import insights, sketches
from kiosklens.queries import sql_parts as sql
from kiosklens.queries.sessions import paid_sessions_flat, sessions_with_image_stats
from kiosklens.sources.tables import read_feeds, read_table


def session_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Return daily session counts and amounts by payment and completion status."""
    return insights.session_funnel(read_table(spark, tables, "app_states"))


SESSION_FUNNEL_SQL = f"""
    SELECT *, sessions / sum(sessions) OVER (PARTITION BY date) AS day_share FROM (
        SELECT {sql.START_TIMESTAMP}::DATE AS date,
            if(payment.paid, 'paid', 'unpaid') || if(page = 'Result', '_finished', '_unfinished')
                AS outcome,
            count(*) AS sessions, {sql.total("payment.amount")} AS amount
        FROM {sql.latest_records_sql("app_states", "_id")} WHERE date IS NOT NULL GROUP BY ALL
    )
"""


def session_error_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each kiosk error's daily rate and the amount paid for its unfinished sessions."""
    return insights.session_error_rates(read_table(spark, tables, "app_states"))


SESSION_ERROR_RATES_SQL = f"""
    SELECT date, entry.key AS error_key, count(*) AS sessions,
        count(*) FILTER (stranded) AS stranded_sessions,
        {sql.total("if(stranded, payment.amount, 0)")} AS stranded_amount,
        count(*) / any_value(day_sessions) AS day_share
    FROM (
        SELECT *, {sql.START_TIMESTAMP}::DATE AS date, count(*) OVER (PARTITION BY date) AS day_sessions,
            payment.paid AND page IS DISTINCT FROM 'Result' AS stranded
        FROM {sql.latest_records_sql("app_states", "_id")}
    ), unnest(map_entries(progress)) entries(entry)
    WHERE date IS NOT NULL AND entry.key ILIKE '%error%' AND entry.value IS NOT NULL
    GROUP BY ALL
"""


def revenue_by_weekday_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate revenue by day of week and hour of day."""
    return insights.revenue_by_weekday_hour(paid_sessions_flat(spark, tables))


REVENUE_BY_WEEKDAY_HOUR_SQL = f"""
    SELECT *, revenue / active_days AS avg_revenue,
        revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share
    FROM (
        SELECT (isodow(start_time) - 1)::INT AS day_of_week, hour(start_time)::INT AS hour,
            {sql.total("transaction_amount")} AS revenue, count(transaction_amount) AS transactions,
            count(DISTINCT start_time::DATE) AS active_days
        FROM {sql.flat()} WHERE start_time IS NOT NULL GROUP BY ALL
    )
"""


def duration_by_retries(spark: SparkSession, tables: str) -> DataFrame:
    """Return session duration statistics by retake mode and retake count."""
    return insights.duration_by_retries(paid_sessions_flat(spark, tables))


DURATION_BY_RETRIES_SQL = f"""
    SELECT use_retry, retry_attempts, count(*) AS sessions, count(duration) AS timed_sessions,
        avg(duration) AS avg_duration, quantile_cont(duration, 0.5) AS median_duration,
        quantile_cont(duration, 0.9) AS p90_duration
    FROM {sql.flat()} GROUP BY ALL
"""


def option_sales_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate revenue, prints and image volume over a cube of language and photo filter."""
    return insights.option_sales_breakdown(sessions_with_image_stats(spark, tables))


OPTION_SALES_BREAKDOWN_SQL = f"""
    SELECT ['lang_filter', 'lang', 'filter', 'all'][grouping(lang, filter_fn) + 1] AS level,
        lang, filter_fn, count(*) AS sessions, {sql.total("transaction_amount")} AS revenue,
        {sql.total("discount")} AS total_discount, {sql.total("copies")} AS total_copies,
        sum(total_images) AS total_images, sum(total_bytes) AS total_bytes,
        avg(duration) AS avg_duration
    FROM {sql.warehouse_rows_sql()} GROUP BY CUBE (lang, filter_fn) HAVING sessions > 0
"""


def image_resolution_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Return asset counts and sizes by resource type and resolution."""
    return insights.image_resolution_stats(read_table(spark, tables, "image_assets"))


IMAGE_RESOLUTION_STATS_SQL = f"""
    SELECT resource_type, width, height, count(*) AS assets, {sql.total("bytes")} AS total_bytes,
        avg(bytes) AS avg_bytes, max(bytes) AS max_bytes,
        sum(bytes) FILTER (pixels > 0) / sum(pixels) FILTER (pixels > 0 AND bytes IS NOT NULL)
            AS bytes_per_pixel
    FROM {sql.latest_records_sql("image_assets", "asset_id")}
    WHERE resource_type IS NOT NULL AND width IS NOT NULL AND height IS NOT NULL GROUP BY ALL
"""


def image_storage_by_owner(spark: SparkSession, tables: str) -> DataFrame:
    """How storage grows for the images of paid sessions, other sessions and no session."""
    return insights.image_storage_by_owner(*read_feeds(spark, tables))


IMAGE_STORAGE_BY_OWNER_SQL = f"""
    SELECT *, (sum(total_bytes) OVER (PARTITION BY owner ORDER BY date))::BIGINT AS cumulative_bytes
    FROM (
        SELECT CASE
                WHEN left(public_id, 6) IN (SELECT id FROM app_states WHERE {sql.IS_COMPLETED}) THEN 'paid'
                WHEN left(public_id, 6) IN (SELECT id FROM app_states) THEN 'other'
                ELSE 'orphan'
            END AS owner,
            {sql.CREATED_TIMESTAMP}::DATE AS date, count(*) AS assets, {sql.total("bytes")} AS total_bytes
        FROM {sql.latest_records_sql("image_assets", "asset_id")} WHERE date IS NOT NULL GROUP BY 1, 2
    )
"""


def daily_quartiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate daily quartiles of session duration, amount and image volume."""
    return sketches.estimate_daily_quartiles(sessions_with_image_stats(spark, tables))


def distinct_uploads_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct assets and session codes per upload date and over the trailing week."""
    return sketches.estimate_distinct_uploads(read_table(spark, tables, "image_assets"))


def heavy_upload_prefixes(spark: SparkSession, tables: str) -> DataFrame:
    """Find the name prefixes that account for a large share of image records (heavy hitters)."""
    return sketches.find_frequent_prefixes(read_table(spark, tables, "image_assets"))
