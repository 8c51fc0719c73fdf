"""Queries for paid sessions, image statistics and the joined warehouse rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kiosklens.operators import prefix_join
from kiosklens.operators.sessions import flatten_paid_sessions, explode_progress_entries
from kiosklens.queries import sql_parts as sql
from kiosklens.runtime import run_concurrently, make_scratch_path
from kiosklens.sources.json_records import write_json_records
from kiosklens.sources.tables import read_feeds, read_table


def paid_sessions_flat(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten paid, finished sessions into 16 typed columns."""
    return flatten_paid_sessions(read_table(spark, tables, "app_states"))


PAID_SESSIONS_FLAT_SQL = f"SELECT * FROM {sql.flat()}"


def progress_without_errors(spark: SparkSession, tables: str) -> DataFrame:
    """The progress entries of paid sessions, without those that report an error."""
    return explode_progress_entries(read_table(spark, tables, "app_states"))


PROGRESS_WITHOUT_ERRORS_SQL = f"""
    SELECT _id AS id, fetched_at, entry.key AS entry_key, entry.value AS entry_value
    FROM (SELECT *, unnest(map_entries(progress)) AS entry FROM app_states WHERE {sql.IS_COMPLETED})
    WHERE NOT contains(entry.key, 'error')
"""


def image_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate image counts and sizes by session code."""
    return prefix_join.image_stats(read_table(spark, tables, "image_assets"))


IMAGE_STATS_SQL = f"""
    SELECT left(public_id, 6) AS session_id, count(*) AS total_images,
        {sql.total("bytes")} AS total_bytes, avg(bytes) AS avg_bytes,
        avg(coalesce(bytes, 0)) AS avg_bytes_zero_filled,
        {sql.total("pixels")} AS total_pixels, avg(pixels) AS avg_pixels
    FROM image_assets WHERE public_id IS NOT NULL GROUP BY ALL
"""


def sessions_with_image_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Join paid sessions with image statistics to build the 21-column warehouse rows."""
    return prefix_join.build_joined_sessions(*read_feeds(spark, tables))


SESSIONS_WITH_IMAGE_STATS_SQL = f"SELECT * FROM {sql.warehouse_rows_sql()}"


def sessions_with_zero_filled_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Build the warehouse rows with null image sizes filled with 0, as in the weekly job."""
    return prefix_join.build_joined_sessions(
        *read_feeds(spark, tables), zero_fill_bytes=True
    )


_ZERO_FILLED = "(SELECT * REPLACE (coalesce(bytes, 0) AS bytes) FROM image_assets)"
SESSIONS_WITH_ZERO_FILLED_SIZES_SQL = (
    f"SELECT * FROM {sql.warehouse_rows_sql(images=_ZERO_FILLED)}"
)


def session_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Return the five earliest warehouse rows for inspecting a run."""
    return prefix_join.preview_joined_sessions(*read_feeds(spark, tables)).selectExpr(
        "position",
        "id",
        "session_id",
        "start_time",
        "duration",
        "transaction_amount",
        "total_images",
        "total_bytes",
    )


SESSION_PREVIEW_SQL = f"""
    SELECT position, id, session_id, start_time, duration, transaction_amount,
        count(public_id)::DOUBLE AS total_images, {sql.total("bytes", "DOUBLE")} AS total_bytes
    FROM (
        SELECT *, (row_number() OVER (ORDER BY start_time NULLS LAST, id, fetched_at))::INT position
        FROM {sql.flat(keys="fetched_at,")} QUALIFY position <= 5
    )
    LEFT JOIN image_assets ON left(public_id, 6) = session_id
    GROUP BY ALL
"""


def json_records_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the warehouse rows as JSON Lines and as JSON arrays, then read both back."""
    joined = sessions_with_image_stats(spark, tables)
    output_path = make_scratch_path(spark, "json-records")

    def round_trip(json_format: str) -> DataFrame:
        reloaded_df = write_json_records(
            joined, f"{output_path}/{json_format}", lines=json_format == "lines"
        )
        return reloaded_df.selectExpr(f"'{json_format}' AS form", "*")

    lines_df, array_df = run_concurrently(
        spark, partial(round_trip, "lines"), partial(round_trip, "array")
    )
    return lines_df.union(array_df)


JSON_RECORDS_ROUND_TRIP_SQL = (
    f"SELECT unnest(['lines', 'array']) AS form, * FROM {sql.warehouse_rows_sql()}"
)
