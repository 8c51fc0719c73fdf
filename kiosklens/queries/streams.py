"""Replay stored tables through each streaming job, with stops and restarts, and read its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiosklens.queries import sql_parts as sql
from kiosklens.queries.snapshots import build_envelope_rows_sql
from kiosklens.runtime import make_scratch_path
from kiosklens.sources.tables import read_table
from kiosklens.streaming.images import ImageStatsStream, SessionImagesStream
from kiosklens.streaming.job import StreamJob
from kiosklens.streaming.sales import RevenueAlertsStream, SalesWithCutoffStream
from kiosklens.streaming.sessions import PaidSessionsStream, SessionStateStream
from kiosklens.streaming.snapshots import SnapshotLoadsStream
from kiosklens.streaming.summary import DailySummaryStream


def _replay_stream(job: type[StreamJob], spark: SparkSession, tables: str) -> DataFrame:
    input_dfs = [read_table(spark, tables, name) for name in job.inputs]
    return job(spark, make_scratch_path(spark, "stream")).replay(input_dfs)


def stream_paid_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten paid sessions as they arrive, dropping exact redeliveries."""
    return _replay_stream(PaidSessionsStream, spark, tables)


STREAM_PAID_SESSIONS_SQL = f"""
    SELECT DISTINCT * EXCLUDE (fetched_at), fetched_at FROM {sql.flat(keys="fetched_at,")}
"""


def stream_latest_session_state(spark: SparkSession, tables: str) -> DataFrame:
    """Track each session's latest page and payment state, handling out-of-order records."""
    return _replay_stream(SessionStateStream, spark, tables)


STREAM_LATEST_SESSION_STATE_SQL = f"""
    SELECT _id AS id, newest.id AS session_id, page, payment.paid, payment.amount,
        first_seen, fetched_at AS last_seen, deliveries, ever_completed
    FROM {sql.latest_records_sql("app_states", "_id")} newest
    JOIN (
        SELECT _id, min(fetched_at) AS first_seen, count(DISTINCT fetched_at) AS deliveries,
            count(*) FILTER ({sql.IS_COMPLETED}) > 0 AS ever_completed
        FROM app_states GROUP BY _id
    ) USING (_id)
"""


def stream_snapshot_loads(spark: SparkSession, tables: str) -> DataFrame:
    """Load each daily envelope into the warehouse as it arrives, exactly once."""
    return _replay_stream(SnapshotLoadsStream, spark, tables)


STREAM_SNAPSHOT_LOADS_SQL = f"SELECT * FROM {build_envelope_rows_sql('date')}"


def stream_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Update the daily summary incrementally, whether a session or its images arrive first."""
    return _replay_stream(DailySummaryStream, spark, tables)


STREAM_DAILY_SUMMARY_SQL = f"SELECT * FROM {sql.aggregate_by_day_sql(sql.warehouse_rows_sql(), sql.SUMMARY_AGGS)}"


def stream_sales_with_cutoff(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate daily sales, with separate totals for rows arriving past the daily job's cutoff."""
    return _replay_stream(SalesWithCutoffStream, spark, tables)


STREAM_SALES_WITH_CUTOFF_SQL = f"""
    SELECT date, {sql.total("if(late, 0, transaction_amount)")} AS revenue,
        count(transaction_amount) FILTER (NOT late) AS transactions,
        count(*) FILTER (late) AS late_rows,
        {sql.total("if(late, transaction_amount, 0)")} AS late_revenue
    FROM (
        SELECT *, start_time::DATE AS date, {sql.to_utc_sql("fetched_at")} >= date + 10 AS late
        FROM {sql.flat(keys="fetched_at,")} WHERE start_time IS NOT NULL
    )
    GROUP BY date
"""


def stream_revenue_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Flag daily revenue outliers against the preceding week, updating as late data arrives."""
    return _replay_stream(RevenueAlertsStream, spark, tables)


STREAM_REVENUE_ALERTS_SQL = f"""
    SELECT date, revenue,
        if(count(*) OVER earlier = 7, avg(revenue) OVER earlier, NULL) AS baseline_mean,
        if(count(*) OVER earlier = 7, stddev_samp(revenue) OVER earlier, NULL) AS baseline_std,
        coalesce(abs(revenue - baseline_mean) > 3 * baseline_std, false) AS alert
    FROM {sql.aggregate_by_day_sql(sql.flat(), sql.total("transaction_amount") + " AS revenue")}
    WINDOW earlier AS (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""


def stream_image_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain image statistics per session ID, handling redelivered and renamed records."""
    return _replay_stream(ImageStatsStream, spark, tables)


STREAM_IMAGE_STATS_SQL = f"""
    SELECT left(public_id, 6) AS session_id, count(*) AS total_images,
        {sql.total("bytes")} AS total_bytes, avg(bytes) AS avg_bytes,
        {sql.total("pixels")} AS total_pixels, avg(pixels) AS avg_pixels
    FROM {sql.latest_records_sql("image_assets", "asset_id")} WHERE public_id IS NOT NULL GROUP BY ALL
"""


def stream_session_images(spark: SparkSession, tables: str) -> DataFrame:
    """Pair arriving paid sessions with their day's images, and list the sessions that get none."""
    return _replay_stream(SessionImagesStream, spark, tables)


STREAM_SESSION_IMAGES_SQL = f"""
    SELECT id, session_id, start_time::DATE AS date, asset_id, bytes,
        (epoch_us(created) - epoch_us(start_time)) / 1e6 AS seconds_after_start
    FROM {sql.flat()}
    LEFT JOIN (SELECT *, {sql.CREATED_TIMESTAMP} AS created FROM image_assets)
        ON left(public_id, 6) = session_id AND created::DATE = start_time::DATE
    WHERE start_time IS NOT NULL
"""
