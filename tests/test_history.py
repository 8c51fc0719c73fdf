"""Test the SCD Type 2 session history with hand-computed cases and out-of-order batches."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from kiosklens.plans.history import SessionHistory
from kiosklens.queries.warehouse import SESSION_STATE_HISTORY_SQL
from tests.building import parse_utc, make_df, make_session_row, write_tables
from tests.comparing import assert_same_rows, index_by_key, run_sql
from tests.crashing import crash_when_publishing


def make_session_landed_at(time_of_day, **fields):
    return make_session_row("a", "AAA111", landed=f"2024-11-08T{time_of_day}", **fields)


def make_timestamp(time_of_day):
    return datetime.fromisoformat(f"2024-11-08T{time_of_day}")


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Build a history where a late-arriving 11:30 refund splits the paid version from 10:00."""
    history = SessionHistory(spark, str(tmp_path_factory.mktemp("history")))
    same_start_with_offset = make_session_landed_at(
        "11:15", start="2024-11-08T17:00:00+07:00"
    )
    for batch in [
        [
            make_session_landed_at("09:00", payment=None),
            make_session_landed_at("10:00"),
            same_start_with_offset,
            make_session_landed_at("14:00"),
        ],
        [
            make_session_landed_at("11:30", paid=False),
            make_session_landed_at("10:00"),
            make_session_landed_at("09:10", payment={}),
        ],
    ]:
        history.apply(make_df(spark, "app_states", batch))
    return history


def test_late_arriving_record_splits_version(history):
    versions_df = history.read().select(
        "version", "paid", "valid_from", "valid_to", "deliveries"
    )
    assert {
        n: tuple(row.values())[1:]
        for n, row in index_by_key(versions_df, "version").items()
    } == {
        1: (None, make_timestamp("09:00"), make_timestamp("10:00"), 2),
        2: (True, make_timestamp("10:00"), make_timestamp("11:30"), 2),
        3: (False, make_timestamp("11:30"), make_timestamp("14:00"), 1),
        4: (True, make_timestamp("14:00"), None, 1),
    }


@pytest.mark.parametrize(
    ("instant", "versions"),
    [
        (make_timestamp("08:59:59.999999"), []),
        (make_timestamp("11:29:59.999999"), [2]),
        (make_timestamp("11:30"), [3]),
        (make_timestamp("18:30+07:00"), [3]),
        (parse_utc("2030-01-01"), [4]),
    ],
)
def test_as_of_returns_version_valid_at_timestamp(history, instant, versions):
    assert list(index_by_key(history.as_of(instant), "version")) == versions


def test_history_matches_sql_after_out_of_order_batches_and_crash(spark, tmp_path):
    rng = random.Random(9)
    rows = [
        make_session_row(
            session_id,
            "AAA111",
            amount=rng.choice([1, 1, 1, None]),
            landed=f"2024-11-08T{time_of_day}",
        )
        for session_id in "abc"
        for time_of_day in (
            f"{m // 60:02}:{m % 60:02}" for m in rng.sample(range(24 * 60), 60)
        )
    ]
    history = SessionHistory(spark, f"{tmp_path}/history", compact_after=2)
    history.apply(make_df(spark, "app_states", rows[::3]))
    with crash_when_publishing(just_after=True):
        history.apply(make_df(spark, "app_states", rows[1::3]))
    history.apply(make_df(spark, "app_states", rows[2:30:3]))
    history.apply(make_df(spark, "app_states", rows[2::3]))
    tables = write_tables(tmp_path / "tables", app_states=rows)
    assert_same_rows(history.read(), run_sql(tables, SESSION_STATE_HISTORY_SQL))
