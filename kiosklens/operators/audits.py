"""Data quality audits that quantify the error introduced by the jobs' simplifications.

The jobs count duplicate deliveries, match images by name, and process one day at a time. Each
audit measures the impact of one of these simplifications. Both feeds are aggregated to one row per
session code or URL before they are compared, which avoids many-to-many joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kiosklens.functions.measures import total
from kiosklens.functions.times import utc_date
from kiosklens.operators.feeds import START_DAY, UPLOAD_DAY
from kiosklens.operators.prefix_join import PREFIX, aggregate_by_prefix
from kiosklens.operators.relational import aggregate, get_latest_records, skew_safe_join
from kiosklens.operators.sessions import IS_COMPLETED, flatten_paid_sessions
from kiosklens.operators.substring_join import generate_candidate_codes, get_paid_codes
from kiosklens.operators.summaries import aggregate_by_day


def join_rule_differences(sessions: DataFrame, images: DataFrame) -> DataFrame:
    """Return the paid session codes that match more images by substring than by prefix.

    Every prefix match is also a substring match, so one search yields both counts.
    """
    paid_codes = get_paid_codes(sessions)
    is_prefix = f"{PREFIX} = session_id"
    counts = aggregate(
        generate_candidate_codes(images.selectExpr("public_id", "bytes"), paid_codes),
        ["session_id"],
        f"count_if({is_prefix}) AS prefix_images",
        "count(*) AS substring_images",
        f"{total('bytes', where=is_prefix)} AS prefix_bytes",
        f"{total('bytes')} AS substring_bytes",
    )
    mismatches = counts.where("substring_images > prefix_images")
    return skew_safe_join(mismatches, paid_codes, ["session_id"], "left_semi")


def upload_reconciliation(sessions: DataFrame, images: DataFrame) -> DataFrame:
    """Currently paid sessions whose URL list disagrees with the image host.

    ``missing_urls`` are listed but not hosted under any name. ``unlisted_urls`` are hosted under
    the session's code but not listed. All counts are of distinct URLs.
    """
    session_states = sessions.selectExpr(
        "_id AS id",
        "id AS session_id",
        "result.uploadedImageUrls AS urls",
        f"{IS_COMPLETED} AS completed",
        "fetched_at",
    )
    listed_urls = (
        get_latest_records(session_states, ["id"])
        .where("completed")
        .selectExpr(
            "id", "session_id", "explode_outer(array_distinct(urls)) AS secure_url"
        )
    )
    hosted_images = images.where("secure_url IS NOT NULL")
    hosted_urls = aggregate(hosted_images, ["secure_url"], "true AS is_hosted")
    urls_by_code = aggregate_by_prefix(hosted_images, ["secure_url"], "true AS is_own")
    url_counts_by_code = aggregate(urls_by_code, ["session_id"], "count(*) AS own_urls")

    joined = skew_safe_join(listed_urls, hosted_urls, ["secure_url"], "left")
    joined = skew_safe_join(joined, urls_by_code, ["secure_url", "session_id"], "left")
    counts = aggregate(
        joined,
        ["id", "session_id"],
        "count(secure_url) AS listed_urls",
        "count(secure_url) - count(is_hosted) AS missing_urls",
        "count(is_own) AS listed_own_urls",
    )
    return (
        skew_safe_join(counts, url_counts_by_code, ["session_id"], "left")
        .selectExpr(
            "id",
            "session_id",
            "listed_urls",
            "missing_urls",
            "coalesce(own_urls, 0) - listed_own_urls AS unlisted_urls",
        )
        .where("missing_urls > 0 OR unlisted_urls > 0")
    )


def session_code_collisions(sessions: DataFrame, images: DataFrame) -> DataFrame:
    """Return session codes shared by multiple documents, with the resulting image overcount."""
    documents = aggregate(
        sessions.where("id IS NOT NULL"),
        ["id AS session_id", "_id"],
        f"bool_or({IS_COMPLETED}) AS ever_paid",
    )
    collisions = aggregate(
        documents,
        ["session_id"],
        "count(*) AS documents",
        "count_if(ever_paid) AS paid_documents",
    ).where("documents > 1")
    image_counts = aggregate_by_prefix(images, [], "count(*) AS images")
    return skew_safe_join(collisions, image_counts, ["session_id"], "left").selectExpr(
        "* EXCEPT (images)",
        "coalesce(images, 0) AS image_rows",
        "coalesce(images, 0) * greatest(paid_documents - 1, 0) AS overcounted_images",
    )


def repeat_inflation(sessions: DataFrame) -> DataFrame:
    """Compare daily revenue before and after deduplicating to each document's latest record."""
    deliveries = sessions.selectExpr(
        "_id",
        "fetched_at",
        f"IF({IS_COMPLETED}, {START_DAY}, NULL) AS date",
        "payment.amount",
    )
    reported = deliveries.selectExpr("date", "amount", "false AS is_current")
    current = get_latest_records(deliveries, ["_id"]).selectExpr(
        "date", "amount", "true AS is_current"
    )
    return aggregate(
        reported.union(current).where("date IS NOT NULL"),
        ["date"],
        "count_if(NOT is_current) AS reported_rows",
        f"{total('amount', where='NOT is_current')} AS reported_revenue",
        "count_if(is_current) AS current_sessions",
        f"{total('amount', where='is_current')} AS current_revenue",
    ).selectExpr("*", "reported_revenue - current_revenue AS excess_revenue")


def day_window_missed_images(sessions: DataFrame, images: DataFrame) -> DataFrame:
    """Count, per day, the images a one-day run misses because they were created on another day."""
    daily_sessions = aggregate_by_day(
        flatten_paid_sessions(sessions), ["session_id"], "count(*) AS sessions"
    )
    daily_uploads = aggregate_by_prefix(
        images,
        [f"{UPLOAD_DAY} AS date"],
        "count(*) AS images",
        f"{total('bytes')} AS bytes",
    )
    # A session code has at most two rows per day here, so the window partitions stay small.
    code_window = "OVER (PARTITION BY session_id)"
    code_day_window = "OVER (PARTITION BY session_id, date)"
    comparison = daily_sessions.unionByName(
        daily_uploads, allowMissingColumns=True
    ).selectExpr(
        "date",
        "sessions",
        f"coalesce(sum(images) {code_window}, 0) AS all_images",
        f"coalesce(sum(bytes) {code_window}, 0) AS all_bytes",
        f"coalesce(sum(images) {code_day_window}, 0) AS day_images",
        f"coalesce(sum(bytes) {code_day_window}, 0) AS day_bytes",
    )
    return aggregate(
        comparison.where("sessions IS NOT NULL"),
        ["date"],
        "sum(sessions) AS sessions",
        f"{total('sessions', where='all_images > day_images')} AS affected_sessions",
        "sum(sessions * all_images) AS matched_images",
        "sum(sessions * (all_images - day_images)) AS missed_images",
        "sum(sessions * (all_bytes - day_bytes)) AS missed_bytes",
    )


def late_arrival_profile(sessions: DataFrame, images: DataFrame) -> DataFrame:
    """Return each feed's distribution of first-arrival lag in days, with cumulative shares."""

    def get_first_arrival_lags(
        feed: str, df: DataFrame, key: str, date_expr: str
    ) -> DataFrame:
        lag_expr = f"datediff({utc_date('fetched_at')}, {date_expr}) AS lag_days"
        deliveries = df.selectExpr(key, "fetched_at", lag_expr)
        first_arrivals = aggregate(
            deliveries, [key], "min_by(lag_days, fetched_at) AS lag_days"
        )
        return first_arrivals.where("lag_days IS NOT NULL").selectExpr(
            f"'{feed}' AS feed", "lag_days"
        )

    lags = get_first_arrival_lags("sessions", sessions, "_id", START_DAY).union(
        get_first_arrival_lags("images", images, "asset_id", UPLOAD_DAY)
    )
    running_total = "sum(records) OVER (PARTITION BY feed ORDER BY lag_days)"
    return aggregate(lags, ["feed", "lag_days"], "count(*) AS records").selectExpr(
        "*",
        f"{running_total} / sum(records) OVER (PARTITION BY feed) AS cumulative_share",
    )
