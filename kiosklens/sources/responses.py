"""Parse session API responses and image search pages from raw tables or files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kiosklens import schemas
from kiosklens.operators.relational import aggregate, skew_safe_join
from kiosklens.sources.json_bodies import parse_json_column, read_json_files


def parse_responses(
    responses_df: DataFrame, body_schema: StructType, *, read: bool = True
) -> DataFrame:
    """Add each response's parsed ``content``, or its ``fault`` (``http_error`` or a body error)."""
    http_error_expr = "IF(status_code = 200, NULL, 'http_error')"
    return parse_json_column(
        responses_df, "body", body_schema, known_fault=http_error_expr, read=read
    )


def parse_session_responses(responses_df: DataFrame) -> DataFrame:
    """Add typed ``content`` to valid session responses and a ``fault`` to invalid ones."""
    return parse_responses(responses_df, schemas.SESSION_BODY)


def parse_image_pages(pages_df: DataFrame) -> DataFrame:
    """Add ``content`` and ``next_cursor`` to valid image pages and a ``fault`` to invalid ones."""
    return parse_responses(pages_df, schemas.PAGE_BODY).selectExpr(
        "*", "content.next_cursor"
    )


def explode_session_documents(
    parsed_df: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode valid responses into one row per document, with its ``position`` in the response."""
    return _explode_items(parsed_df, keep_cols, "content.appStates")


def explode_image_records(
    parsed_df: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode valid pages into one row per record, with its ``position`` on the page."""
    return _explode_items(parsed_df, keep_cols, "content.resources")


def get_invalid_responses(
    parsed_df: DataFrame, feed: str, request_cols: Sequence[str]
) -> DataFrame:
    """Return the invalid responses with their ``reason`` and ``body``.

    A response is ``recovered`` if a valid response matches it on ``request_cols`` (null-safe).
    """
    responses_df = parsed_df.selectExpr(
        "*", f"struct({', '.join(request_cols)}) AS request"
    )
    successful_requests_df = aggregate(
        responses_df.where("fault IS NULL"), ["request"], "true AS answered"
    )
    invalid_df = skew_safe_join(
        responses_df.where("fault IS NOT NULL"),
        successful_requests_df,
        ["request"],
        "left",
    )
    return invalid_df.selectExpr(
        f"'{feed}' AS feed",
        "response_id",
        "pull_id",
        "status_code",
        "fault AS reason",
        "answered IS TRUE AS recovered",
        "body",
    )


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read session documents from files of one response each. An invalid file fails the read."""
    return explode_session_documents(
        read_json_files(spark, path, schemas.SESSION_BODY)
    ).drop("position")


def read_images(spark: SparkSession, path: str) -> DataFrame:
    """Read image records from files of one page each. An invalid file fails the read."""
    return explode_image_records(read_json_files(spark, path, schemas.PAGE_BODY)).drop(
        "position"
    )


def union_pages(*page_dfs: DataFrame) -> DataFrame:
    """Union pages by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), page_dfs
    )


def _explode_items(
    parsed_df: DataFrame, keep_cols: Sequence[str], array_col: str
) -> DataFrame:
    exploded_df = parsed_df.selectExpr(
        *keep_cols, f"posexplode({array_col}) AS (position, item)"
    )
    return exploded_df.selectExpr("* EXCEPT (item)", "item.*")
