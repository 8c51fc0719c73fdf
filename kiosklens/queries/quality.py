"""Data quality queries: profiling, row-level validation and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiosklens.operators import audits
from kiosklens.operators.profiling import describe_numeric
from kiosklens.operators.validation import IMAGE_CHECKS, SESSION_CHECKS
from kiosklens.plans.quarantine import validate_feed
from kiosklens.plans.weekly import profile_stage_nulls
from kiosklens.queries import sql_parts as sql
from kiosklens.queries.sessions import sessions_with_image_stats
from kiosklens.runtime import make_scratch_path
from kiosklens.sources.tables import read_feeds, read_table


def null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows and nulls per column in both feeds, the joined sessions and the daily metrics."""
    return profile_stage_nulls(*read_feeds(spark, tables))


def describe_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact descriptive statistics for each numeric column of the warehouse rows."""
    return describe_numeric(sessions_with_image_stats(spark, tables))


_NUMERIC_COLUMNS = (
    "duration",
    "copies",
    "transaction_amount",
    "discount",
    "retry_attempts",
    "total_images",
    "total_bytes",
    "avg_bytes",
    "total_pixels",
    "avg_pixels",
)
DESCRIBE_SESSIONS_SQL = f"WITH joined AS {sql.warehouse_rows_sql()}" + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(v) AS value_count, avg(v) AS mean,
        stddev_samp(v) AS std, min(v) AS min_value, quantile_cont(v, 0.25) AS p25,
        quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
    FROM (SELECT {column}::DOUBLE AS v FROM joined)
    """ for column in _NUMERIC_COLUMNS
)


def validate_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Split sessions into clean and quarantine tables and return one row per failed check."""
    sessions = read_table(spark, tables, "app_states")
    result = validate_feed(
        sessions, SESSION_CHECKS, make_scratch_path(spark, "checked-sessions")
    )
    return result.failing.selectExpr(
        "_id AS id", "fetched_at", "explode(reasons) AS reason"
    )


VALIDATE_SESSIONS_SQL = f"""
    SELECT _id AS id, fetched_at, 'no_payment' AS reason FROM app_states WHERE payment IS NULL
    UNION ALL
    FROM (
        SELECT _id, fetched_at, unnest([
            if(progress IS NULL OR options IS NULL OR result IS NULL, 'no_section', NULL),
            if(id IS NULL OR length(id) <> 6, 'bad_code', NULL),
            if({sql.START_TIMESTAMP} IS NULL, 'bad_start', NULL),
            if({sql.END_TIMESTAMP} IS NULL, 'bad_end', NULL),
            if({sql.END_TIMESTAMP} < {sql.START_TIMESTAMP}, 'negative_duration', NULL),
            if(payment.amount IS NULL, 'no_amount', NULL)
        ]) AS reason
        FROM app_states WHERE {sql.IS_COMPLETED}
    ) WHERE reason IS NOT NULL
"""


def validate_images(spark: SparkSession, tables: str) -> DataFrame:
    """Split images into clean and quarantine tables and return one row per failed check."""
    images = read_table(spark, tables, "image_assets")
    result = validate_feed(
        images, IMAGE_CHECKS, make_scratch_path(spark, "checked-images")
    )
    return result.failing.selectExpr(
        "asset_id", "fetched_at", "explode(reasons) AS reason"
    )


VALIDATE_IMAGES_SQL = f"""
    SELECT * FROM (
        SELECT asset_id, fetched_at, unnest([
            if(public_id IS NULL, 'no_public_id', NULL),
            if(length(public_id) < 6, 'short_public_id', NULL),
            if(bytes IS NULL, 'no_bytes', NULL),
            if(pixels IS NULL, 'no_pixels', NULL),
            if({sql.CREATED_TIMESTAMP} IS NULL, 'bad_created_at', NULL)
        ]) AS reason
        FROM image_assets
    ) WHERE reason IS NOT NULL
"""


def join_rule_differences(spark: SparkSession, tables: str) -> DataFrame:
    """Find session codes for which the prefix and substring joins match different images."""
    return audits.join_rule_differences(*read_feeds(spark, tables))


JOIN_RULE_DIFFERENCES_SQL = f"""
    SELECT session_id, count(*) FILTER (left(public_id, 6) = session_id) AS prefix_images,
        count(*) AS substring_images,
        {sql.total("if(left(public_id, 6) = session_id, bytes, 0)")} AS prefix_bytes,
        {sql.total("bytes")} AS substring_bytes
    FROM (SELECT DISTINCT session_id FROM {sql.flat()} WHERE session_id <> '')
    JOIN image_assets ON contains(public_id, session_id)
    GROUP BY session_id HAVING prefix_images <> substring_images
"""


def upload_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Find paid sessions whose uploaded URLs do not match the image host's records."""
    return audits.upload_reconciliation(*read_feeds(spark, tables))


UPLOAD_RECONCILIATION_SQL = f"""
    SELECT * FROM (
        SELECT id, session_id, len(list_distinct(uploaded_images)) AS listed_urls,
            (SELECT count(DISTINCT url) FROM unnest(uploaded_images) listed(url)
                ANTI JOIN image_assets ON secure_url = url) AS missing_urls,
            (SELECT count(DISTINCT secure_url) FROM image_assets
                WHERE left(public_id, 6) = session_id
                AND NOT list_contains(uploaded_images, secure_url)) AS unlisted_urls
        FROM {sql.flat(sql.latest_records_sql("app_states", "_id"))}
    ) WHERE missing_urls > 0 OR unlisted_urls > 0
"""


def session_code_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Find session codes shared by multiple documents and the resulting image overcount."""
    return audits.session_code_collisions(*read_feeds(spark, tables))


SESSION_CODE_COLLISIONS_SQL = f"""
    SELECT *, image_rows * greatest(paid_documents - 1, 0) AS overcounted_images FROM (
        SELECT id AS session_id, count(DISTINCT _id) AS documents,
            count(DISTINCT _id) FILTER ({sql.IS_COMPLETED}) AS paid_documents,
            (SELECT count(*) FROM image_assets WHERE left(public_id, 6) = id) AS image_rows
        FROM app_states WHERE id IS NOT NULL GROUP BY id HAVING documents > 1
    )
"""


def repeat_inflation(spark: SparkSession, tables: str) -> DataFrame:
    """Compare reported and current daily revenue to quantify duplicates, corrections and refunds."""
    return audits.repeat_inflation(read_table(spark, tables, "app_states"))


_TAKINGS = f"count(*) AS sessions, {sql.total('transaction_amount')} AS revenue"
REPEAT_INFLATION_SQL = f"""
    SELECT date, a.sessions AS reported_rows, a.revenue AS reported_revenue,
        coalesce(b.sessions, 0) AS current_sessions, coalesce(b.revenue, 0) AS current_revenue,
        reported_revenue - current_revenue AS excess_revenue
    FROM {sql.aggregate_by_day_sql(sql.flat(), _TAKINGS)} a
    LEFT JOIN {sql.aggregate_by_day_sql(sql.flat(sql.latest_records_sql("app_states", "_id")), _TAKINGS)} b USING (date)
"""


def day_window_missed_images(spark: SparkSession, tables: str) -> DataFrame:
    """Count, per day, the images the daily job misses because they were created on another day."""
    return audits.day_window_missed_images(*read_feeds(spark, tables))


DAY_WINDOW_MISSED_IMAGES_SQL = f"""
    SELECT start_time::DATE AS date, count(DISTINCT row_id) AS sessions,
        count(DISTINCT row_id) FILTER (missed) AS affected_sessions,
        count(public_id) AS matched_images, count(*) FILTER (missed) AS missed_images,
        {sql.total("if(missed, bytes, 0)")} AS missed_bytes
    FROM (
        SELECT *, public_id IS NOT NULL
            AND {sql.CREATED_TIMESTAMP}::DATE IS DISTINCT FROM start_time::DATE AS missed
        FROM (SELECT *, row_number() OVER () AS row_id FROM {sql.flat()})
        LEFT JOIN image_assets ON left(public_id, 6) = session_id
    )
    WHERE start_time IS NOT NULL GROUP BY 1
"""


def late_arrival_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distribution of ingestion delays in days, to evaluate the daily job's lag."""
    return audits.late_arrival_profile(*read_feeds(spark, tables))


LATE_ARRIVAL_PROFILE_SQL = f"""
    SELECT *, sum(records) OVER (PARTITION BY feed ORDER BY lag_days)
        / sum(records) OVER (PARTITION BY feed) AS cumulative_share
    FROM (
        SELECT feed, ({sql.to_utc_sql("fetched_at")}::DATE - happened::DATE)::INT AS lag_days,
            count(*) AS records
        FROM (
            FROM (
                SELECT 'sessions' AS feed, _id, fetched_at, {sql.START_TIMESTAMP} AS happened FROM app_states
                UNION ALL SELECT 'images', asset_id, fetched_at, {sql.CREATED_TIMESTAMP} FROM image_assets
            )
            QUALIFY row_number() OVER (PARTITION BY feed, _id ORDER BY fetched_at) = 1
        )
        WHERE happened IS NOT NULL GROUP BY ALL
    )
"""
