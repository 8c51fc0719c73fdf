"""Substring joins between sessions and images, and the star schema built on them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kiosklens.operators import star, substring_join
from kiosklens.periods import DayRange
from kiosklens.plans.star import build_star_schema
from kiosklens.queries import DEFAULT_RUN_DATE
from kiosklens.queries import sql_parts as sql
from kiosklens.runtime import make_scratch_path
from kiosklens.sources.tables import read_feeds


def match_images_by_substring(spark: SparkSession, tables: str) -> DataFrame:
    """Left join each paid session to every image whose ``public_id`` contains its session ID."""
    return substring_join.match_images(*read_feeds(spark, tables))


MATCH_IMAGES_BY_SUBSTRING_SQL = f"""
    SELECT id, session_id, asset_id, public_id, bytes, pixels
    FROM {sql.flat()} LEFT JOIN image_assets ON contains(public_id, nullif(session_id, ''))
"""


def referenced_images(spark: SparkSession, tables: str) -> DataFrame:
    """Return the image records that match at least one paid session by substring."""
    return substring_join.filter_referenced_images(*read_feeds(spark, tables))


REFERENCED_IMAGES_SQL = f"""
    SELECT {sql.IMAGE_FIELDS}
    FROM image_assets SEMI JOIN {sql.flat()} ON contains(public_id, nullif(session_id, ''))
"""


def sessions_with_nested_images(spark: SparkSession, tables: str) -> DataFrame:
    """Return paid sessions with their matched images as nested records, plus image size stats."""
    return star.build_sessions_with_nested_images(*read_feeds(spark, tables))


SESSIONS_WITH_NESTED_IMAGES_SQL = f"SELECT * FROM {sql.nested_images_sql()}"


def fact_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Build the fact table of session measures over the full history."""
    return star.build_fact_sessions(*read_feeds(spark, tables))


FACT_SESSIONS_SQL = f"""
    SELECT session_id, start_time, duration, transaction_amount, discount, retry_attempts, copies,
        total_bytes, avg_bytes, total_pixels, avg_pixels
    FROM {sql.nested_images_sql()}
"""


def dim_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Build the dimension table of session attributes over the full history."""
    return star.dim_sessions(*read_feeds(spark, tables))


DIM_SESSIONS_SQL = f"""
    SELECT session_id, {sql.parse_timestamp_sql("app_start_time")} AS app_start_time, start_time, end_time,
        use_retry, lang, filter_fn, order_id, {sql.parse_timestamp_sql("expiry_time")} AS expiry_time,
        uploaded_images
    FROM {sql.nested_images_sql()}
"""


def star_schema_build(
    spark: SparkSession, tables: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write the star schema for the last 14 days and return its combined daily summary."""
    output_path = make_scratch_path(spark, "star-schema")
    return build_star_schema(
        *read_feeds(spark, tables), DayRange.before(run_date), output_path
    ).summary


STAR_SCHEMA_BUILD_SQL = f"SELECT * FROM {sql.aggregate_by_day_sql(sql.nested_images_sql(*sql.TWO_WEEK_FEEDS), sql.SUMMARY_AGGS)}"
