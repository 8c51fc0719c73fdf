"""DuckDB SQL fragments shared by the ``*_SQL`` statements. ``TIMESTAMP`` values are in UTC.

A relation is a table name or a parenthesised query. ``keys`` is a column list ending in a comma.
"""

from __future__ import annotations

IS_COMPLETED = "page = 'Result' AND payment.paid"
IMAGE_FIELDS = (
    "asset_id, public_id, resource_type, secure_url, bytes, width, height, aspect_ratio, pixels,"
    " created_at"
)
REPORT_METRICS = (
    "daily_revenue, total_transactions, daily_images, total_duration, total_discounts"
)

_LOCAL_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"


def to_utc_sql(expr: str) -> str:
    """Convert a ``TIMESTAMPTZ`` expression to a UTC ``TIMESTAMP``."""
    return f"make_timestamp(epoch_us({expr}))"


def parse_timestamp_sql(expr: str) -> str:
    """Parse an ISO 8601 string expression to a UTC timestamp, or null if it is invalid."""
    with_offset = rf"""CASE
        WHEN regexp_full_match({expr}, '{_LOCAL_TIMESTAMP_PATTERN}') THEN {expr} || 'Z'
        WHEN regexp_full_match({expr}, '{_LOCAL_TIMESTAMP_PATTERN}(Z|[+-]\d\d:\d\d)') THEN {expr}
    END"""
    return to_utc_sql(f"try_cast({with_offset} AS TIMESTAMPTZ)")


START_TIMESTAMP = parse_timestamp_sql("progress['startTime']")
END_TIMESTAMP = parse_timestamp_sql("progress['endTime']")
CREATED_TIMESTAMP = parse_timestamp_sql("created_at")


def total(expr: str, type_name: str = "BIGINT") -> str:
    """Sum ``expr``, defaulting to 0 when there are no non-null values."""
    return f"coalesce(sum({expr}), 0)::{type_name}"


def latest_records_sql(relation: str, key: str) -> str:
    """Deduplicate by ``key``, keeping the row with the latest ``fetched_at``."""
    row_number = f"row_number() OVER (PARTITION BY {key} ORDER BY fetched_at DESC)"
    return f"(SELECT * FROM {relation} QUALIFY {row_number} = 1)"


def feeds_in_range_sql(start_date: str, end_date: str) -> tuple[str, str]:
    """Filter both feeds to the range from ``start_date`` to ``end_date``, inclusive."""
    date_filter = f"::DATE BETWEEN '{start_date}' AND '{end_date}'"
    return (
        f"(SELECT * FROM app_states WHERE {START_TIMESTAMP}{date_filter})",
        f"(SELECT * FROM image_assets WHERE {CREATED_TIMESTAMP}{date_filter})",
    )


TWO_WEEK_FEEDS = feeds_in_range_sql("2024-11-04", "2024-11-17")


def flat(sessions: str = "app_states", keys: str = "") -> str:
    """The flattened paid sessions."""
    return f"""(
        SELECT {keys} s._id AS id, s.id AS session_id, progress['appStartTime'] AS app_start_time,
            {START_TIMESTAMP} AS start_time, {END_TIMESTAMP} AS end_time,
            (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration,
            options.lang, options.copies, options.filterFn AS filter_fn,
            payment.amount AS transaction_amount, payment.orderId AS order_id,
            coalesce(payment.discount, 0) AS discount, payment.expiryTime AS expiry_time,
            coalesce(options.useRetryMode, false) AS use_retry,
            CASE WHEN use_retry THEN coalesce(options.retryCount, 0) ELSE 0 END AS retry_attempts,
            coalesce(result.uploadedImageUrls, []) AS uploaded_images
        FROM {sessions} s WHERE {IS_COMPLETED}
    )"""


def warehouse_rows_sql(
    sessions: str = "app_states", images: str = "image_assets", keys: str = ""
) -> str:
    """Build the warehouse rows by left-joining paid sessions with image statistics."""
    return f"""(
        SELECT f.* REPLACE (to_json(uploaded_images)::VARCHAR AS uploaded_images),
            coalesce(i.images, 0)::DOUBLE AS total_images,
            coalesce(i.bytes, 0)::DOUBLE AS total_bytes, coalesce(i.mean_bytes, 0) AS avg_bytes,
            coalesce(i.pixels, 0)::DOUBLE AS total_pixels, coalesce(i.mean_pixels, 0) AS avg_pixels
        FROM {flat(sessions, keys)} f
        LEFT JOIN (
            SELECT {keys} left(public_id, 6) AS session_id, count(*) AS images,
                avg(bytes) AS mean_bytes, avg(pixels) AS mean_pixels,
                sum(bytes) AS bytes, sum(pixels) AS pixels
            FROM {images} GROUP BY ALL
        ) i USING ({keys} session_id)
    )"""


def nested_images_sql(
    sessions: str = "app_states", images: str = "image_assets"
) -> str:
    """Nest under each paid session the images whose ``public_id`` contains its session code."""
    order_by = ", ".join(f"{field} NULLS FIRST" for field in IMAGE_FIELDS.split(", "))
    return f"""(
        SELECT f.* EXCLUDE (retry_mode) REPLACE (
                retry_mode AS use_retry, coalesce(m.images, []) AS uploaded_images),
            coalesce(m.all_bytes, 0)::DOUBLE AS total_bytes,
            CASE WHEN m.images IS NULL THEN 0 ELSE m.mean_bytes END AS avg_bytes,
            coalesce(m.all_pixels, 0)::DOUBLE AS total_pixels,
            CASE WHEN m.images IS NULL THEN 0 ELSE m.mean_pixels END AS avg_pixels
        FROM {flat(sessions, "options.useRetryMode AS retry_mode,")} f
        LEFT JOIN (
            SELECT code, list(struct_pack({IMAGE_FIELDS}) ORDER BY {order_by}) AS images,
                sum(bytes) AS all_bytes, avg(bytes) AS mean_bytes,
                sum(pixels) AS all_pixels, avg(pixels) AS mean_pixels
            FROM (SELECT DISTINCT id AS code FROM {sessions} WHERE {IS_COMPLETED} AND id <> '')
            JOIN {images} ON contains(public_id, code)
            GROUP BY code
        ) m ON m.code = f.session_id
    )"""


SALES_AGGS = f"""{total("r.transaction_amount")} AS transaction_amount,
    {total("discount")} AS total_discount, count(r.transaction_amount) AS total_transactions"""
BEHAVIOR_AGGS = f"""{total("duration::DECIMAL(20, 6)", "DOUBLE")} AS total_duration,
    total_duration / nullif(count(duration), 0) AS avg_duration,
    {total("copies")} AS total_copies, avg(copies) AS avg_copies"""
OPERATIONS_AGGS = """sum(r.total_bytes) AS total_bytes, avg(r.avg_bytes) AS avg_bytes,
    sum(r.total_pixels) AS total_pixels, avg(r.avg_pixels) AS avg_pixels"""
SUMMARY_AGGS = f"{SALES_AGGS}, {BEHAVIOR_AGGS}, {OPERATIONS_AGGS}"
METRIC_AGGS = f"""{total("transaction_amount")} AS daily_revenue,
    count(transaction_amount) AS total_transactions,
    avg(transaction_amount) AS avg_transaction_amount,
    {total("duration::DECIMAL(20, 6)", "DOUBLE")} AS total_duration,
    avg(duration) AS avg_duration, count(duration) AS total_sessions,
    {total("copies")} AS total_copies, avg(copies) AS avg_copies,
    sum(total_images) AS daily_images, avg(total_images) AS avg_images_per_session,
    sum(total_bytes) AS daily_bytes, avg(total_bytes) AS avg_bytes_per_session,
    sum(total_pixels) AS daily_pixels, avg(total_pixels) AS avg_pixels_per_session,
    {total("discount")} AS total_discounts, avg(discount) AS avg_discount"""


def aggregate_by_day_sql(relation: str, agg_exprs: str, keys: str = "") -> str:
    """Compute ``agg_exprs`` grouped by ``keys`` and the date of ``start_time``."""
    return f"""(
        SELECT {keys} start_time::DATE AS date, {agg_exprs}
        FROM {relation} r WHERE start_time IS NOT NULL GROUP BY {keys} start_time::DATE
    )"""


def series_window_sql(keys: str, order_by: str = "date") -> str:
    """Build a window specification with one partition per daily time series."""
    return f"PARTITION BY {keys} true ORDER BY {order_by}"


def training_table_sql(relation: str, keys: str = "") -> str:
    """Aggregate warehouse rows into daily metrics and add the eight model features."""
    return f"""(
        SELECT *, (isodow(date) - 1)::INT AS day_of_week, month(date)::INT AS month,
            day(date)::INT AS day, (isodow(date) > 5)::INT AS is_weekend,
            avg(daily_revenue) OVER week AS daily_revenue_7day_avg,
            avg(total_transactions) OVER week AS total_transactions_7day_avg,
            avg(total_duration) OVER week AS total_duration_7day_avg,
            avg(daily_images) OVER week AS daily_images_7day_avg
        FROM {aggregate_by_day_sql(relation, METRIC_AGGS, keys)}
        WINDOW week AS ({series_window_sql(keys)} ROWS 6 PRECEDING)
    )"""


def unpivot_metrics_sql(daily_metrics: str, keys: str = "") -> str:
    """Unpivot the report metrics into one row per date and metric, with its ``value``."""
    cast_exprs = ", ".join(
        f"{name}::DOUBLE AS {name}" for name in REPORT_METRICS.split(", ")
    )
    return f"""(
        SELECT * FROM (SELECT {keys} date, {cast_exprs} FROM {daily_metrics})
        UNPIVOT (value FOR metric IN ({REPORT_METRICS}))
    )"""


def last_week_totals_sql(daily_metrics: str, keys: str = "") -> str:
    """Aggregate each report metric over the latest seven rows of each series."""
    latest_rows = f"(FROM {daily_metrics} QUALIFY row_number() OVER ({series_window_sql(keys, 'date DESC')}) <= 7)"
    return f"""(
        SELECT {keys} metric, count(*)::INT AS days, min(date) AS first_date,
            max(date) AS last_date, sum(value) AS total, avg(value) AS daily_average
        FROM {unpivot_metrics_sql(latest_rows, keys)} GROUP BY ALL
    )"""
