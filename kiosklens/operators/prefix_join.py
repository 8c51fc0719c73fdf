"""The warehouse row: paid sessions with the images whose name starts with their code.

Images are reduced to one row per prefix before they meet the sessions, so neither a busy prefix
nor a shared code ever multiplies rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from kiosklens import schemas
from kiosklens.functions.measures import total
from kiosklens.functions.text import session_key, urls_to_json
from kiosklens.operators.profiling import preview
from kiosklens.operators.relational import aggregate, skew_safe_join
from kiosklens.operators.sessions import flatten_paid_sessions
from kiosklens.runtime import checkpoint

PREFIX = session_key("public_id")
IMAGE_MEASURES = (
    "total_images",
    "total_bytes",
    "avg_bytes",
    "total_pixels",
    "avg_pixels",
)
IMAGE_AGGREGATES = (
    "count(*) AS total_images",
    f"{total('bytes')} AS total_bytes",
    "try_divide(sum(bytes), count(bytes)) AS avg_bytes",
    f"{total('pixels')} AS total_pixels",
    "try_divide(sum(pixels), count(pixels)) AS avg_pixels",
)


def aggregate_by_prefix(
    images: DataFrame, keys: Sequence[str], *measures: str
) -> DataFrame:
    """Aggregate images with a ``public_id`` by ``keys`` and name prefix, aliased ``session_id``."""
    named_images = images.where("public_id IS NOT NULL")
    return aggregate(named_images, [*keys, f"{PREFIX} AS session_id"], *measures)


def image_stats(images: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute image counts and size statistics for each prefix.

    ``avg_bytes`` ignores null sizes, as the daily job does; ``avg_bytes_zero_filled`` treats them
    as 0, as the weekly job does.
    """
    return aggregate_by_prefix(images, keys, *IMAGE_AGGREGATES).selectExpr(
        "* EXCEPT (total_pixels, avg_pixels)",
        "total_bytes / total_images AS avg_bytes_zero_filled",
        "total_pixels",
        "avg_pixels",
    )


def with_zero_filled_bytes(stats: DataFrame) -> DataFrame:
    """Replace ``avg_bytes`` in ``image_stats`` with the average that treats null sizes as 0."""
    return stats.drop("avg_bytes").withColumnRenamed(
        "avg_bytes_zero_filled", "avg_bytes"
    )


def join_image_stats(
    flat_sessions: DataFrame, stats: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Left-join flattened sessions to ``stats``, filling missing measures with 0.

    Extra columns in ``flat_sessions``, such as the ``keys``, precede the 21 warehouse columns.
    """
    extra_columns = [
        column
        for column in flat_sessions.columns
        if column not in schemas.FLAT_SESSION.names
    ]
    return skew_safe_join(
        flat_sessions, stats, [*keys, "session_id"], "left"
    ).selectExpr(
        *extra_columns,
        *schemas.SESSION_ATTRIBUTES.names,
        f"{urls_to_json('uploaded_images')} AS uploaded_images",
        *[f"double(coalesce({measure}, 0)) AS {measure}" for measure in IMAGE_MEASURES],
    )


def build_joined_sessions(
    sessions: DataFrame,
    images: DataFrame,
    keys: Sequence[str] = (),
    *,
    zero_fill_bytes: bool = False,
) -> DataFrame:
    """Build one warehouse row per paid session, using ``keys`` as additional join keys."""
    stats = image_stats(images, keys)
    if zero_fill_bytes:
        stats = with_zero_filled_bytes(stats)
    return join_image_stats(flatten_paid_sessions(sessions, keys), stats, keys)


def preview_joined_sessions(
    sessions: DataFrame, images: DataFrame, num_rows: int = 5
) -> DataFrame:
    """Return the earliest ``num_rows`` warehouse rows, numbered by ``position``.

    The limit is applied to the sessions first, so only their matching images are aggregated.
    """
    flat_sessions = flatten_paid_sessions(sessions, ["fetched_at"])
    earliest_sessions = checkpoint(
        preview(flat_sessions, ["start_time", "id", "fetched_at"], num_rows)
    )
    session_codes = broadcast(earliest_sessions.select("session_id"))
    matched_images = images.join(
        session_codes, expr(f"{PREFIX} = session_id"), "left_semi"
    )
    return join_image_stats(earliest_sessions, image_stats(matched_images))
