"""Aggregate sessions by UTC start date.

Sums and means ignore nulls and include negative values. Discounts are not subtracted from revenue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kiosklens.functions.measures import mean_seconds, total, total_seconds
from kiosklens.functions.times import utc_date
from kiosklens.operators.relational import aggregate

SALES_AGGS = (
    f"{total('transaction_amount')} AS transaction_amount",
    f"{total('discount')} AS total_discount",
    "count(transaction_amount) AS total_transactions",
)
_DURATION_AGGS = (
    f"{total_seconds('duration')} AS total_duration",
    f"{mean_seconds('duration')} AS avg_duration",
)
_PRINT_AGGS = (f"{total('copies')} AS total_copies", "avg(copies) AS avg_copies")
BEHAVIOR_AGGS = (*_DURATION_AGGS, *_PRINT_AGGS)

# Both means are unweighted averages of the per-session averages.
OPERATIONS_AGGS = (
    f"{total('total_bytes')} AS total_bytes",
    "avg(avg_bytes) AS avg_bytes",
    f"{total('total_pixels')} AS total_pixels",
    "avg(avg_pixels) AS avg_pixels",
)
SUMMARY_AGGS = (*SALES_AGGS, *BEHAVIOR_AGGS, *OPERATIONS_AGGS)

# total_transactions counts non-null amounts; total_sessions counts non-null durations.
METRIC_AGGS = (
    f"{total('transaction_amount')} AS daily_revenue",
    "count(transaction_amount) AS total_transactions",
    "avg(transaction_amount) AS avg_transaction_amount",
    *_DURATION_AGGS,
    "count(duration) AS total_sessions",
    *_PRINT_AGGS,
    f"{total('total_images')} AS daily_images",
    "avg(total_images) AS avg_images_per_session",
    f"{total('total_bytes')} AS daily_bytes",
    "avg(total_bytes) AS avg_bytes_per_session",
    f"{total('total_pixels')} AS daily_pixels",
    "avg(total_pixels) AS avg_pixels_per_session",
    f"{total('discount')} AS total_discounts",
    "avg(discount) AS avg_discount",
)


def aggregate_by_day(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Aggregate by ``keys`` and the ``date`` of ``start_time``, excluding null start times.

    The null-date group is filtered by its count. Spark would push a predicate on the date itself
    below the aggregation and parse every start time twice.
    """
    group_exprs = [*keys, f"{utc_date('start_time')} AS date"]
    daily_df = aggregate(df, group_exprs, *agg_exprs, "count(start_time) AS _dated")
    return daily_df.where("_dated > 0").drop("_dated")


def build_daily_summary(joined_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the 11 daily report metrics from warehouse or fact rows."""
    return aggregate_by_day(joined_df, keys, *SUMMARY_AGGS)


def build_sales_summary(
    flat_sessions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate revenue, discounts and transaction counts by day."""
    return aggregate_by_day(flat_sessions, keys, *SALES_AGGS)


def build_behavior_summary(
    flat_sessions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate duration and print counts, attributing each session entirely to its start date."""
    return aggregate_by_day(flat_sessions, keys, *BEHAVIOR_AGGS)


def build_operations_summary(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate session image bytes and pixels by day."""
    return aggregate_by_day(facts, keys, *OPERATIONS_AGGS)


def combine_summaries(
    sales: DataFrame,
    behavior: DataFrame,
    operations: DataFrame,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Full outer join the three summaries on ``keys`` and ``date``.

    When all three share the same input, ``build_daily_summary`` gives this result in one pass.
    """
    join_keys = [*keys, "date"]
    return sales.join(behavior, join_keys, "full").join(operations, join_keys, "full")


def daily_metrics(joined_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the 16 daily metrics for the weekly job. Days without sessions are omitted."""
    return aggregate_by_day(joined_df, keys, *METRIC_AGGS)
