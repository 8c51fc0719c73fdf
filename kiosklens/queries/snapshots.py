"""Queries that turn snapshot envelopes into feed tables, daily summaries and training tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiosklens import schemas
from kiosklens.plans import snapshots
from kiosklens.queries import sql_json
from kiosklens.queries import sql_parts as sql
from kiosklens.runtime import make_scratch_path
from kiosklens.sources.tables import read_table

_ENVELOPES = sql_json.parse_json_sql("feed_snapshots", "body", schemas.ENVELOPE_BODY)


def build_envelope_rows_sql(kind: str) -> str:
    """Build SQL for the warehouse rows of valid envelopes where field ``kind`` is not null."""
    valid_envelopes = f"(FROM {_ENVELOPES} WHERE content.{kind} IS NOT NULL)"
    return sql.warehouse_rows_sql(
        sql_json.elements(
            valid_envelopes, "content.mongodb_data.appStates", "snapshot_id,"
        ),
        sql_json.elements(valid_envelopes, "content.cloudinary_data", "snapshot_id,"),
        "snapshot_id,",
    )


def split_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Split snapshots into session and image tables and return one summary row per snapshot."""
    snapshots_df = read_table(spark, tables, "feed_snapshots")
    return snapshots.split_snapshots(
        snapshots_df, make_scratch_path(spark, "split-snapshots")
    )


SPLIT_SNAPSHOTS_SQL = f"""
    SELECT snapshot_id, fault IS NULL AS sound,
        coalesce(content.date, content.date_range.start) AS range_start,
        coalesce(content.date, content.date_range.end) AS range_end,
        if(sound, coalesce(len(documents), 0), NULL) AS session_rows,
        if(sound, coalesce(list_sum([d.payment.amount FOR d IN documents]), 0), NULL)::BIGINT
            AS total_amount,
        if(sound, coalesce(len(records), 0), NULL) AS image_rows,
        if(sound, coalesce(list_sum([r.bytes FOR r IN records]), 0), NULL)::BIGINT AS total_bytes
    FROM (
        SELECT *, content.mongodb_data.appStates AS documents, content.cloudinary_data AS records
        FROM {_ENVELOPES}
    )
"""


def transform_daily_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Write each single-day snapshot's joined sessions and return its daily summary."""
    snapshots_df = read_table(spark, tables, "feed_snapshots")
    return snapshots.transform_daily_snapshots(
        snapshots_df, make_scratch_path(spark, "daily-snapshots")
    )


TRANSFORM_DAILY_SNAPSHOTS_SQL = f"""
    SELECT * FROM {sql.aggregate_by_day_sql(build_envelope_rows_sql("date"), sql.SUMMARY_AGGS, "snapshot_id,")}
"""


def transform_weekly_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Build one training table per 14-day snapshot."""
    snapshots_df = read_table(spark, tables, "feed_snapshots")
    return snapshots.transform_weekly_snapshots(
        snapshots_df, make_scratch_path(spark, "weekly-tables")
    )


TRANSFORM_WEEKLY_SNAPSHOTS_SQL = f"""
    SELECT * FROM {sql.training_table_sql(build_envelope_rows_sql("date_range"), "snapshot_id,")}
"""
