"""Test both cursor traversal strategies against a sequential reference implementation."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from kiosklens.operators.cursors import (
    SHORT_PULL_PAGES,
    walk_cursors,
    summarize_pagination,
)
from tests.comparing import index_by_key

COLUMNS = ("response_id", "pull_id", "request_cursor", "next_cursor")


def make_pages(links, rng):
    rng.shuffle(links)
    return [
        dict(zip(COLUMNS, (response_id, *link)))
        for response_id, link in enumerate(links)
    ]


def make_cursor_chain(pull_id, length, last_cursor):
    cursors = [None, *map(str, range(1, length)), last_cursor]
    return [
        (pull_id, cursor, next_cursor)
        for cursor, next_cursor in zip(cursors, cursors[1:])
    ]


def follow_cursors_sequentially(pages):
    pages_by_cursor = {page["request_cursor"]: page for page in pages}
    visited, cursor = [], None
    while cursor in pages_by_cursor and pages_by_cursor[cursor] not in visited:
        visited.append(pages_by_cursor[cursor])
        cursor = pages_by_cursor[cursor]["next_cursor"]
        if not cursor:
            return visited, "complete"
    return visited, "loop" if cursor in pages_by_cursor else "broken"


def assert_matches_sequential_traversal(spark, pages, short_pull_pages):
    pages_df = spark.createDataFrame(pa.Table.from_pylist(pages))
    visited_df = walk_cursors(pages_df, short_pull_pages)
    visits = index_by_key(visited_df, "pull_id", "page_number")
    summaries = index_by_key(summarize_pagination(pages_df, visited_df), "pull_id")
    expected_visits = {}
    for pull_id in {page["pull_id"] for page in pages}:
        visited, status = follow_cursors_sequentially(
            [page for page in pages if page["pull_id"] == pull_id]
        )
        expected_visits |= {
            (pull_id, n): page["response_id"] for n, page in enumerate(visited, 1)
        }
        assert summaries[pull_id] == {
            "pull_id": pull_id,
            "ending": status,
            "pages_read": len(visited),
            "last_response_id": visited[-1]["response_id"] if visited else None,
        }
    assert {key: row["response_id"] for key, row in visits.items()} == expected_visits


@pytest.mark.parametrize("short_pull_pages", [0, 6, 100])
def test_traverses_random_cursor_graphs(spark, short_pull_pages):
    rng = random.Random(2)
    cursors = [None, "", *"abcde"]
    links = [
        (pull_id, rng.choice(cursors), rng.choice(cursors + [*"abcde"]))
        for pull_id in range(150)
        for _ in range(rng.randint(1, 14))
    ]
    assert_matches_sequential_traversal(spark, make_pages(links, rng), short_pull_pages)


def test_traverses_chains_exceeding_short_pull_threshold(spark):
    links = (
        make_cursor_chain(1, 512, None)
        + make_cursor_chain(2, 700, "123")
        + make_cursor_chain(3, 300, "gone")
        + make_cursor_chain(4, 256, "")
    )
    assert_matches_sequential_traversal(
        spark, make_pages(links, random.Random(3)), SHORT_PULL_PAGES
    )
