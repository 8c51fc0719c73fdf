"""Star schema with one fact and one dimension row per paid session; images match by substring."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kiosklens import schemas
from kiosklens.functions.times import parse_timestamp
from kiosklens.operators.prefix_join import IMAGE_AGGREGATES
from kiosklens.operators.relational import aggregate, skew_safe_join
from kiosklens.operators.sessions import flatten_sessions, paid_sessions
from kiosklens.operators.substring_join import (
    match_images_to_codes,
    aggregate_matched_image_stats,
    get_paid_codes,
)

SIZE_MEASURES = ("total_bytes", "avg_bytes", "total_pixels", "avg_pixels")

# Zero-fill sessions without images. If a session's images all have null sizes, its mean stays null.
_ZERO_FILLED_SIZE_EXPRS = [
    f"double(nvl2(total_images, {name}, 0)) AS {name}" for name in SIZE_MEASURES
]


def nest_images(image_links: DataFrame) -> DataFrame:
    """Collect matched image records into a sorted array per session code, with their statistics.

    Each array is a single value and must fit in memory. Only paid session codes are collected;
    if even those have millions of images, use ``build_image_links`` to get the same records as
    flat rows.
    """
    image_struct = f"struct({', '.join(schemas.IMAGE_RECORD.names)})"
    collect_expr = f"sort_array(collect_list({image_struct})) AS matched_images"
    return aggregate(image_links, ["session_id"], collect_expr, *IMAGE_AGGREGATES)


def join_image_summary(sessions: DataFrame, image_summary: DataFrame) -> DataFrame:
    """Flattened paid sessions, each with the row that ``summary`` has for its code, if any."""
    flat_sessions = flatten_sessions(paid_sessions(sessions), default_retry_mode=False)
    return skew_safe_join(flat_sessions, image_summary, ["session_id"], "left")


def build_image_links(sessions: DataFrame, images: DataFrame) -> DataFrame:
    """Build a bridge table with one row per image record and paid session code in its name."""
    matched_images = match_images_to_codes(images, get_paid_codes(sessions))
    return matched_images.selectExpr("session_id", *schemas.IMAGE_RECORD.names)


def build_sessions_with_nested_images(
    sessions: DataFrame, images: DataFrame
) -> DataFrame:
    """Return one row per paid session with its image records nested in ``uploaded_images``."""
    return _with_nested_images(sessions, build_image_links(sessions, images))


def build_fact_sessions(sessions: DataFrame, images: DataFrame) -> DataFrame:
    """Build the paid session fact table, aggregating image sizes without collecting records."""
    return _build_facts(
        sessions, aggregate_matched_image_stats(images, get_paid_codes(sessions))
    )


def dim_sessions(sessions: DataFrame, images: DataFrame) -> DataFrame:
    """Build the paid session dimension table, with all four timestamps parsed and images nested."""
    return build_dim_sessions_from_links(sessions, build_image_links(sessions, images))


def build_fact_sessions_from_links(
    sessions: DataFrame, image_links: DataFrame
) -> DataFrame:
    """Build the fact table from stored ``image_links``, skipping the substring join."""
    return _build_facts(
        sessions, aggregate(image_links, ["session_id"], *IMAGE_AGGREGATES)
    )


def build_dim_sessions_from_links(
    sessions: DataFrame, image_links: DataFrame
) -> DataFrame:
    """Build the dimension table from stored ``image_links``, skipping the substring join."""
    return _with_nested_images(sessions, image_links).selectExpr(
        "session_id",
        f"{parse_timestamp('app_start_time')} AS app_start_time",
        "start_time",
        "end_time",
        "use_retry",
        "lang",
        "filter_fn",
        "order_id",
        f"{parse_timestamp('expiry_time')} AS expiry_time",
        "uploaded_images",
    )


def _with_nested_images(sessions: DataFrame, image_links: DataFrame) -> DataFrame:
    return join_image_summary(sessions, nest_images(image_links)).selectExpr(
        *schemas.SESSION_ATTRIBUTES.names,
        "coalesce(matched_images, array()) AS uploaded_images",
        *_ZERO_FILLED_SIZE_EXPRS,
    )


def _build_facts(sessions: DataFrame, image_stats: DataFrame) -> DataFrame:
    return join_image_summary(sessions, image_stats).selectExpr(
        "session_id",
        "start_time",
        "duration",
        "transaction_amount",
        "discount",
        "retry_attempts",
        "copies",
        *_ZERO_FILLED_SIZE_EXPRS,
    )
