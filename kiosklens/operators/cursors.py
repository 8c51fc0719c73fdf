"""Traverse the pagination cursor chains of landed image-search pages.

The traversal uses only page ids and links, never the records. Nearly all pulls are short and are
traversed within a single row. Longer pulls use pointer doubling, which needs about ``log2(n)``
joins for a chain of ``n`` pages and never collects a whole pull into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kiosklens.operators.relational import aggregate, get_latest_records, skew_safe_join
from kiosklens.runtime import checkpoint

SHORT_PULL_PAGES = 256


def walk_cursors(
    pages: DataFrame, short_pull_pages: int = SHORT_PULL_PAGES
) -> DataFrame:
    """Return the pages of each pull that are reachable from the null cursor.

    ``pages`` holds only usable pages, with ``pull_id``, ``response_id``, ``request_cursor`` and
    ``next_cursor``. Each cursor resolves to its latest page. The result has ``pull_id``,
    ``response_id``, a 1-based ``page_number`` and ``ending``, the status if the traversal stops on
    that page: ``complete``, ``broken`` or ``loop``. ``short_pull_pages`` only selects the
    algorithm and does not affect the result.
    """
    links = checkpoint(_link_pages(pages))
    visited = _traverse_in_row(links.where(f"pull_pages <= {short_pull_pages}"))
    long_pulls = links.where(f"pull_pages > {short_pull_pages}")
    return (
        visited
        if long_pulls.isEmpty()
        else visited.unionByName(_traverse_by_pointer_doubling(long_pulls))
    )


def summarize_pagination(pages: DataFrame, visited: DataFrame) -> DataFrame:
    """Return ``ending``, ``pages_read`` and ``last_response_id`` for each pull in ``pages``."""
    default_rows = pages.selectExpr("pull_id", "0 AS page_number", "'broken' AS ending")
    return aggregate(
        visited.unionByName(default_rows, allowMissingColumns=True),
        ["pull_id"],
        "max_by(ending, page_number) AS ending",
        "max(page_number) AS pages_read",
        "max_by(response_id, page_number) AS last_response_id",
    )


def _link_pages(pages: DataFrame) -> DataFrame:
    """Return the latest response for each cursor, linked to its successor by ``next_id``."""
    # An empty cursor ends pagination and is never requested, so '' is a safe sentinel for null.
    requests = pages.where("request_cursor IS DISTINCT FROM ''").selectExpr(
        "pull_id",
        "coalesce(request_cursor, '') AS cursor",
        "response_id",
        "nullif(next_cursor, '') AS next_cursor",
    )
    responses = get_latest_records(requests, ["pull_id", "cursor"], "response_id")
    successors = responses.selectExpr(
        "pull_id", "cursor AS next_cursor", "response_id AS next_id"
    )
    linked = skew_safe_join(responses, successors, ["pull_id", "next_cursor"], "left")
    page_counts = aggregate(requests, ["pull_id"], "count(*) AS pull_pages")
    return skew_safe_join(linked, page_counts, ["pull_id"], "inner").selectExpr(
        "pull_id",
        "pull_pages",
        "response_id",
        "next_id",
        "cursor = '' AS is_first",
        """CASE
            WHEN next_cursor IS NULL THEN 'complete'
            WHEN next_id IS NULL THEN 'broken'
            ELSE 'loop'
        END AS ending""",
    )


def _traverse_in_row(links: DataFrame) -> DataFrame:
    """Traverse each pull in a single row, one step per page, then drop null and duplicate ids."""
    pulls = aggregate(
        links,
        ["pull_id"],
        "max(response_id) FILTER (WHERE is_first) AS first_id",
        "map_from_entries(collect_list(struct(response_id, struct(next_id, ending)))) AS links",
    )
    step_lambda = "(path, _) -> path || array(links[element_at(path, -1)].next_id)"
    path_expr = f"array_distinct(array_compact(aggregate(map_keys(links), array(first_id), {step_lambda})))"
    page_lambda = (
        "(id, at) -> struct(id AS response_id, at + 1 AS page_number, links[id].ending)"
    )
    return pulls.selectExpr("pull_id", f"inline(transform({path_expr}, {page_lambda}))")


def _traverse_by_pointer_doubling(links: DataFrame) -> DataFrame:
    """Double the traversal depth each iteration until no page is found at the maximum depth."""
    visited = links.where("is_first").selectExpr("response_id", "1 AS page_number")
    pointers = links.where("next_id IS NOT NULL").select("response_id", "next_id")
    stride = 1
    while True:
        next_pages = visited.join(pointers, "response_id").selectExpr(
            "next_id", f"page_number + {stride}"
        )
        visited = checkpoint(
            aggregate(
                visited.union(next_pages),
                ["response_id"],
                "min(page_number) AS page_number",
            )
        )
        stride *= 2
        if visited.where(f"page_number = {stride}").isEmpty():
            return visited.join(
                links.select("response_id", "pull_id", "ending"), "response_id"
            )
        next_hops = pointers.toDF("next_id", "further_id")
        doubled = skew_safe_join(pointers, next_hops, ["next_id"], "inner")
        pointers = checkpoint(
            doubled.selectExpr("response_id", "further_id AS next_id")
        )
