"""Envelope files: one venue's sessions and images for a day or a date range in one JSON object."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kiosklens import schemas
from kiosklens.operators.feeds import Feeds
from kiosklens.sources.json_bodies import parse_json_column, read_json_files

# The discriminator field for each envelope kind.
DAILY, WEEKLY = "date", "date_range"
RANGE_COLUMNS = (
    "coalesce(content.date, content.date_range.start) AS range_start",
    "coalesce(content.date, content.date_range.end) AS range_end",
)
INVALID_ENVELOPE_SCHEMA = schemas.build_struct(
    schemas.TABLES["feed_snapshots"], reason=schemas.STRING
)


def parse_envelopes(snapshots_df: DataFrame, kind: str | None = None) -> DataFrame:
    """Add ``fault`` to every envelope, and typed ``content`` to those of ``kind`` (default all)."""
    return parse_json_column(
        snapshots_df, "body", schemas.ENVELOPE_BODY, read=kind or True
    )


def extract_envelope_feeds(
    parsed_df: DataFrame, extra_exprs: Sequence[str] = ()
) -> Feeds:
    """Explode valid envelopes into sessions and images, with ``extra_exprs`` as leading columns."""
    return Feeds(
        parsed_df.selectExpr(*extra_exprs, "inline(content.mongodb_data.appStates)"),
        parsed_df.selectExpr(*extra_exprs, "inline(content.cloudinary_data)"),
    )


def get_invalid_envelopes(parsed_df: DataFrame) -> DataFrame:
    """Return invalid envelopes with their ``body`` and rejection ``reason``."""
    invalid_df = parsed_df.where("fault IS NOT NULL")
    return invalid_df.selectExpr("snapshot_id", "written_at", "body", "fault AS reason")


def read_snapshot(spark: SparkSession, path: str) -> Feeds:
    """Read both feeds and their date range from envelope files. An invalid file fails the read."""
    return extract_envelope_feeds(
        read_json_files(spark, path, schemas.ENVELOPE_BODY), RANGE_COLUMNS
    )
