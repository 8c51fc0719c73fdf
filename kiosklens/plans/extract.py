"""Extract raw snapshots and warehouse rows from stored API responses, for all pulls at once.

A pull is one extract of one venue. It succeeds (outcome ``landed``) only if the session service
returned a valid response and image pagination is complete. A failed pull never affects another.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame

from kiosklens.functions.measures import total
from kiosklens.operators.cursors import walk_cursors, summarize_pagination
from kiosklens.operators.feeds import Feeds
from kiosklens.operators.prefix_join import build_joined_sessions
from kiosklens.operators.relational import aggregate, get_latest_records, skew_safe_join
from kiosklens.operators.summaries import build_daily_summary
from kiosklens.plans.landing import with_feed_totals, write_feeds
from kiosklens.runtime import cached, checkpoint
from kiosklens.sources.json_records import write_json_records
from kiosklens.sources.responses import (
    explode_image_records,
    parse_image_pages,
    parse_session_responses,
    explode_session_documents,
)
from kiosklens.sources.tables import write_table
from kiosklens.sources.warehouse import Warehouse

_PULL_COLUMNS = ("pull_id", "start_date", "end_date")


class _PullResults(NamedTuple):
    """The outcome of every pull, and the feeds of the successful pulls."""

    outcomes: DataFrame
    feeds: Feeds


def follow_cursors(pages: DataFrame, path: str) -> DataFrame:
    """Write the records in each pull's cursor chain and return a pagination summary per pull.

    If a chain is broken or cyclic, the records read up to that point are kept.
    """
    with cached(parse_image_pages(pages)) as parsed:
        cursor_chains = _resolve_cursor_chains(parsed)
        visited_pages = parsed.join(
            cursor_chains.select("response_id", "page_number"), "response_id"
        )
        records = write_table(
            explode_image_records(
                visited_pages, ["pull_id", "page_number", "response_id"]
            ),
            path,
        )
    pull_totals = aggregate(
        records, ["pull_id"], "count(*) AS records", f"{total('bytes')} AS bytes"
    )
    pagination_summary = summarize_pagination(pages, cursor_chains)
    return pagination_summary.join(pull_totals, "pull_id", "left").selectExpr(
        "pull_id",
        "ending",
        "pages_read",
        "coalesce(records, 0) AS records",
        "coalesce(bytes, 0) AS total_bytes",
        "last_response_id",
    )


def extract_snapshots(responses: DataFrame, pages: DataFrame, output: str) -> DataFrame:
    """Write the ``sessions`` and ``images`` of every successful pull, tagged with its date range.

    Returns each pull's ``outcome``, plus the date range and row counts for successful pulls.
    """
    with _parse_pulls(responses, pages) as pulls:
        written_feeds = write_feeds(pulls.feeds, output)
    pull_totals = with_feed_totals(
        pulls.outcomes, written_feeds, "pull_id", "outcome = 'landed'"
    )
    return pull_totals.selectExpr(
        "pull_id", "outcome", "start_date", "end_date", "session_rows", "image_rows"
    )


def load_daily_pulls(
    responses: DataFrame, pages: DataFrame, warehouse_path: str, output: str
) -> DataFrame:
    """Append the paid sessions of every landed one-day pull and return the whole warehouse.

    A session gets only the images of its own pull. ``output`` receives the ``failed_pulls`` and
    each pull's daily ``summary``.
    """
    keys = ["pull_id"]
    warehouse = Warehouse(responses.sparkSession, warehouse_path)
    with _parse_pulls(responses, pages) as pulls:
        failed_pulls = pulls.outcomes.where("outcome <> 'landed'").select(
            "pull_id", "outcome"
        )
        write_json_records(failed_pulls, f"{output}/failed_pulls")
        batch_id = warehouse.load(
            build_joined_sessions(*pulls.feeds.where("start_date = end_date"), keys)
        )
    write_json_records(
        build_daily_summary(warehouse.added_since(batch_id), keys), f"{output}/summary"
    )
    return warehouse.sessions(*keys)


def _resolve_cursor_chains(parsed_pages: DataFrame) -> DataFrame:
    valid_pages = parsed_pages.where("fault IS NULL")
    return walk_cursors(
        valid_pages.selectExpr(
            "pull_id", "response_id", "request_cursor", "next_cursor"
        )
    )


@contextmanager
def _parse_pulls(responses: DataFrame, pages: DataFrame) -> Iterator[_PullResults]:
    """Parse each response body once. Write the feeds inside the block to reuse the cache."""
    with (
        cached(parse_session_responses(responses)) as parsed_responses,
        cached(parse_image_pages(pages)) as parsed_pages,
    ):
        valid_responses = parsed_responses.where("fault IS NULL").selectExpr(
            "response_id", *_PULL_COLUMNS
        )
        latest_responses = get_latest_records(
            valid_responses, ["pull_id"], "response_id"
        )
        cursor_chains = _resolve_cursor_chains(parsed_pages)
        pull_ids = responses.select("pull_id").union(pages.select("pull_id"))
        outcome_expr = """CASE
            WHEN response_id IS NULL THEN 'sessions_failed'
            WHEN ending <> 'complete' THEN 'images_failed'
            ELSE 'landed'
        END"""
        pulls = summarize_pagination(pull_ids, cursor_chains).join(
            latest_responses, "pull_id", "left"
        )
        outcomes = checkpoint(
            pulls.selectExpr(
                "pull_id",
                "response_id",
                f"{outcome_expr} AS outcome",
                "IF(outcome = 'landed', start_date, NULL) AS start_date",
                "IF(outcome = 'landed', end_date, NULL) AS end_date",
            )
        )
        landed_pulls = outcomes.where("outcome = 'landed'")
        landed_pages = skew_safe_join(
            cursor_chains, landed_pulls.drop("response_id"), ["pull_id"], "inner"
        )

        def join_content(parsed: DataFrame, selected_responses: DataFrame) -> DataFrame:
            return parsed.select("response_id", "content").join(
                selected_responses, "response_id"
            )

        yield _PullResults(
            outcomes,
            Feeds(
                explode_session_documents(
                    join_content(parsed_responses, landed_pulls), _PULL_COLUMNS
                ),
                explode_image_records(
                    join_content(parsed_pages, landed_pages),
                    [*_PULL_COLUMNS, "page_number"],
                ),
            ),
        )
