"""Filter paid sessions and flatten their nested documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kiosklens.functions.text import drop_error_keys
from kiosklens.functions.times import duration_seconds, parse_timestamp
from kiosklens.operators.feeds import END_TEXT, START_TEXT

IS_ON_RESULT_PAGE = "page <=> 'Result'"
IS_PAID = "payment.paid <=> true"
IS_COMPLETED = f"({IS_ON_RESULT_PAGE} AND {IS_PAID})"


def paid_sessions(sessions: DataFrame) -> DataFrame:
    """Return paid sessions that reached the result page, without deduplicating."""
    return sessions.where(IS_COMPLETED)


def flatten_sessions(
    sessions: DataFrame,
    extra_exprs: Sequence[str] = (),
    *,
    default_retry_mode: bool = True,
) -> DataFrame:
    """Flatten each session document into 16 typed columns, followed by ``extra_exprs``.

    A null discount defaults to 0 and a null URL list to an empty array. Retries count only in retry
    mode. A null retry mode defaults to false, or stays null if ``default_retry_mode`` is disabled.
    """
    retry_mode = "options.useRetryMode"
    # Select all nested fields in the first projection, or Spark would read the entire structs.
    flat_sessions = sessions.selectExpr(
        "_id AS id",
        "id AS session_id",
        "progress['appStartTime'] AS app_start_time",
        f"{parse_timestamp(START_TEXT)} AS start_time",
        f"{parse_timestamp(END_TEXT)} AS end_time",
        "options.lang",
        "options.copies",
        "options.filterFn AS filter_fn",
        "payment.amount AS transaction_amount",
        "payment.orderId AS order_id",
        "coalesce(payment.discount, 0) AS discount",
        "payment.expiryTime AS expiry_time",
        f"{retry_mode}{' IS TRUE' if default_retry_mode else ''} AS use_retry",
        f"IF({retry_mode}, coalesce(options.retryCount, 0), 0) AS retry_attempts",
        "coalesce(result.uploadedImageUrls, array()) AS uploaded_images",
        *extra_exprs,
    )
    leading_columns = ("id", "session_id", "app_start_time", "start_time", "end_time")
    duration_expr = f"{duration_seconds('start_time', 'end_time')} AS duration"
    return flat_sessions.selectExpr(
        *leading_columns, duration_expr, f"* EXCEPT ({', '.join(leading_columns)})"
    )


def flatten_paid_sessions(
    sessions: DataFrame, extra_exprs: Sequence[str] = ()
) -> DataFrame:
    """Filter to paid, completed sessions and flatten them."""
    return flatten_sessions(paid_sessions(sessions), extra_exprs)


def explode_progress_entries(sessions: DataFrame) -> DataFrame:
    """Explode each paid session's progress map into one row per entry, excluding error entries."""
    return paid_sessions(sessions).selectExpr(
        "_id AS id",
        "fetched_at",
        f"explode({drop_error_keys('progress')}) AS (entry_key, entry_value)",
    )
