"""Business metrics from the feeds: revenue patterns, guest preferences and storage usage.

Every window function here runs over rows that are already aggregated by day or hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kiosklens.functions.measures import total, seconds_to_micros
from kiosklens.functions.times import utc_hour
from kiosklens.operators.distributions import describe_distribution
from kiosklens.operators.feeds import START_DAY, UPLOAD_DAY
from kiosklens.operators.prefix_join import PREFIX
from kiosklens.operators.relational import aggregate, get_latest_records, skew_safe_join
from kiosklens.operators.sessions import IS_COMPLETED, IS_ON_RESULT_PAGE, IS_PAID
from kiosklens.operators.summaries import aggregate_by_day


def session_funnel(sessions: DataFrame) -> DataFrame:
    """Aggregate daily session counts and amounts by latest payment and completion status."""
    session_states = sessions.selectExpr(
        "_id",
        "fetched_at",
        f"{START_DAY} AS date",
        f"{IS_PAID} AS paid",
        f"{IS_ON_RESULT_PAGE} AS finished",
        "payment.amount",
    )
    outcome = "IF(paid, 'paid_', 'unpaid_') || IF(finished, 'finished', 'unfinished')"
    return aggregate(
        get_latest_records(session_states, ["_id"]).where("date IS NOT NULL"),
        ["date", f"{outcome} AS outcome"],
        "count(*) AS sessions",
        f"{total('amount')} AS amount",
    ).selectExpr("*", "sessions / sum(sessions) OVER (PARTITION BY date) AS day_share")


def session_error_rates(sessions: DataFrame) -> DataFrame:
    """Compute the daily rate and cost of each error type from each session's latest record.

    An error is a progress entry with a non-null message and a key containing ``error``
    (case-insensitive). ``stranded_sessions`` counts paid sessions that never reached the result
    page, and ``stranded_amount`` is the sum of their payments.
    """
    is_error = (
        "(name, message) -> contains(lower(name), 'error') AND message IS NOT NULL"
    )
    session_states = sessions.selectExpr(
        "_id",
        "fetched_at",
        f"{START_DAY} AS date",
        f"coalesce(map_keys(map_filter(progress, {is_error})), array()) AS errors",
        f"{IS_PAID} AND NOT {IS_ON_RESULT_PAGE} AS stranded",
        "payment.amount",
    )
    # Also count every document under a null key to get the daily total in the same pass.
    exploded = get_latest_records(session_states, ["_id"]).selectExpr(
        "*", "explode(errors || array(NULL)) AS error_key"
    )
    daily_total = "max(IF(error_key IS NULL, sessions, NULL)) OVER (PARTITION BY date)"
    counts = aggregate(
        exploded.where("date IS NOT NULL"),
        ["date", "error_key"],
        "count(*) AS sessions",
        "count_if(stranded) AS stranded_sessions",
        f"{total('amount', where='stranded')} AS stranded_amount",
    )
    rates = counts.selectExpr("*", f"sessions / {daily_total} AS day_share")
    return rates.where("error_key IS NOT NULL")


def revenue_by_weekday_hour(flat_sessions: DataFrame) -> DataFrame:
    """Compute total revenue, average per active day and revenue share by UTC weekday and hour."""
    hourly_totals = aggregate_by_day(
        flat_sessions,
        [f"{utc_hour('start_time')} AS hour"],
        f"{total('transaction_amount')} AS revenue",
        "count(transaction_amount) AS transactions",
    )
    return aggregate(
        hourly_totals,
        ["weekday(date) AS day_of_week", "hour"],
        "sum(revenue) AS revenue",
        "sum(transactions) AS transactions",
        "count(*) AS active_days",
    ).selectExpr(
        "*",
        "revenue / active_days AS avg_revenue",
        "try_divide(revenue, sum(revenue) OVER ()) AS revenue_share",
    )


def duration_by_retries(flat_sessions: DataFrame) -> DataFrame:
    """Compute the mean, exact median and p90 of session duration by retry mode and count."""
    keys = ["use_retry", "retry_attempts"]
    quantiles = {"median_duration": 0.5, "p90_duration": 0.9}
    return describe_distribution(flat_sessions, keys, "duration", quantiles).selectExpr(
        *keys,
        "row_count AS sessions",
        "value_count AS timed_sessions",
        "mean AS avg_duration",
        *quantiles,
    )


def option_sales_breakdown(joined_sessions: DataFrame) -> DataFrame:
    """Aggregate sales by language and photo filter, with subtotals for each and a grand total.

    The cube runs over pre-aggregated totals, so each session is aggregated once, not four times.
    """
    measures = {
        "sessions": "count(*)",
        "revenue": total("transaction_amount"),
        "total_discount": total("discount"),
        "total_copies": total("copies"),
        "total_images": total("total_images"),
        "total_bytes": total("total_bytes"),
    }
    option_totals = aggregate(
        joined_sessions,
        ["lang", "filter_fn"],
        *[f"{measure} AS {name}" for name, measure in measures.items()],
        f"sum({seconds_to_micros('duration')}) AS micros",
        "count(duration) AS timed",
    )
    sales_cube = option_totals.cube("lang", "filter_fn").agg(
        expr(
            "elt(int(grouping_id()) + 1, 'lang_filter', 'lang', 'filter', 'all') AS level"
        ),
        *[expr(f"sum({name}) AS {name}") for name in measures],
        expr("try_divide(sum(micros) / 1e6, sum(timed)) AS avg_duration"),
    )
    return sales_cube.where("sessions > 0").selectExpr("level", "* EXCEPT (level)")


def image_resolution_stats(images: DataFrame) -> DataFrame:
    """Compute counts and sizes by resource type and resolution from each asset's latest record."""
    keys = ["resource_type", "width", "height"]
    records = images.selectExpr("asset_id", "fetched_at", *keys, "bytes", "pixels")
    valid_size_filter = "FILTER (WHERE bytes IS NOT NULL AND pixels > 0)"
    return aggregate(
        get_latest_records(records, ["asset_id"]).dropna(subset=keys),
        keys,
        "count(*) AS assets",
        f"{total('bytes')} AS total_bytes",
        "avg(bytes) AS avg_bytes",
        "max(bytes) AS max_bytes",
        f"sum(double(bytes)) {valid_size_filter} / sum(double(pixels)) {valid_size_filter} AS bytes_per_pixel",
    )


def image_storage_by_owner(sessions: DataFrame, images: DataFrame) -> DataFrame:
    """Daily and cumulative storage of images of paid sessions, other sessions and no session."""
    records = images.selectExpr(
        "asset_id",
        "fetched_at",
        f"{PREFIX} AS session_id",
        f"{UPLOAD_DAY} AS date",
        "bytes",
    )
    daily_storage = aggregate(
        get_latest_records(records, ["asset_id"]).where("date IS NOT NULL"),
        ["session_id", "date"],
        "count(*) AS assets",
        f"{total('bytes')} AS bytes",
    )
    session_codes = aggregate(
        sessions, ["id AS session_id"], f"bool_or({IS_COMPLETED}) AS paid"
    )
    owner = "CASE paid WHEN true THEN 'paid' WHEN false THEN 'other' ELSE 'orphan' END"
    running_total = "sum(total_bytes) OVER (PARTITION BY owner ORDER BY date)"
    return aggregate(
        skew_safe_join(daily_storage, session_codes, ["session_id"], "left"),
        [f"{owner} AS owner", "date"],
        "sum(assets) AS assets",
        "sum(bytes) AS total_bytes",
    ).selectExpr("*", f"{running_total} AS cumulative_bytes")
