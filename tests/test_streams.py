"""Tests that streaming results do not depend on arrival order, batch sizes or crashes."""

from __future__ import annotations

import os
import random
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from kiosklens.plans.loading import deduplicate_warehouse
from kiosklens.queries import streams
from kiosklens.streaming.images import ImageStatsStream, SessionImagesStream
from kiosklens.streaming.job import read_inbox_stream
from kiosklens.streaming.sales import RevenueAlertsStream, SalesWithCutoffStream
from kiosklens.streaming.sessions import PaidSessionsStream, SessionStateStream
from kiosklens.streaming.snapshots import SnapshotLoadsStream
from kiosklens.streaming.summary import DailySummaryStream
from tests import awkward
from tests.building import (
    make_arrow_table,
    make_session_document,
    make_snapshot_row,
    make_image_row,
    make_session_row,
)
from tests.comparing import assert_same_rows, index_by_key, rows_of, run_sql
from tests.crashing import crash_when_publishing

JOBS = {
    "paid sessions": (PaidSessionsStream, streams.STREAM_PAID_SESSIONS_SQL),
    "session state": (SessionStateStream, streams.STREAM_LATEST_SESSION_STATE_SQL),
    "snapshot loads": (SnapshotLoadsStream, streams.STREAM_SNAPSHOT_LOADS_SQL),
    "summary": (
        partial(DailySummaryStream, compact_after=2),
        streams.STREAM_DAILY_SUMMARY_SQL,
    ),
    "sales": (SalesWithCutoffStream, streams.STREAM_SALES_WITH_CUTOFF_SQL),
    "alerts": (RevenueAlertsStream, streams.STREAM_REVENUE_ALERTS_SQL),
    "image stats": (ImageStatsStream, streams.STREAM_IMAGE_STATS_SQL),
    "session images": (
        partial(SessionImagesStream, compact_after=2),
        streams.STREAM_SESSION_IMAGES_SQL,
    ),
}


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


def write_input_files(inbox, **tables):
    for name, rows in tables.items():
        table_dir = inbox / name
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"{len(os.listdir(table_dir))}.parquet",
        )


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_with_out_of_order_input_and_crashes(
    spark, awkward_tables, tmp_path, inbox, name
):
    job_type, expected_sql = JOBS[name]
    make_job = partial(job_type, spark, f"{tmp_path}/job")
    rng = random.Random(name)
    tables = {table: awkward.TABLES[table] for table in make_job().inputs}
    shuffled = {table: rng.sample(rows, len(rows)) for table, rows in tables.items()}

    for batch_index in range(3):
        write_input_files(
            inbox, **{table: rows[batch_index::3] for table, rows in shuffled.items()}
        )
        if batch_index < 2:
            with crash_when_publishing(just_after=batch_index == 1):
                make_job().follow(str(inbox))
        make_job().follow(str(inbox))
    assert_same_rows(make_job().result(), run_sql(awkward_tables, expected_sql))


@pytest.mark.parametrize("job_type", [PaidSessionsStream, SessionStateStream])
def test_deduplicates_within_and_across_batches(spark, tmp_path, inbox, job_type):
    job = job_type(spark, f"{tmp_path}/job")
    results = []
    for _ in range(2):
        write_input_files(inbox, app_states=[make_session_row("a", "AAA111")] * 2)
        job.follow(str(inbox))
        results.append(rows_of(job.result()))
    assert len(results[0]) == 1
    assert results[1] == results[0]


def test_late_session_retracts_alert_despite_old_file_mtime(spark, tmp_path, inbox):
    def make_sale(day, amount):
        return make_session_row(
            f"{day}-{amount}", "AAA111", f"2024-11-0{day}T10:00:00Z", amount=amount
        )

    def run_and_get_alert_dates():
        job.follow(str(inbox))
        return list(index_by_key(job.result().where("alert"), "date"))

    job = RevenueAlertsStream(spark, f"{tmp_path}/job")
    write_input_files(
        inbox,
        app_states=[
            *(make_sale(day, 1000 + day) for day in range(1, 8)),
            make_sale(8, 4),
        ],
    )
    assert run_and_get_alert_dates() == [date(2024, 11, 8)]
    write_input_files(inbox, app_states=[make_sale(8, 1000)])
    os.utime(inbox / "app_states" / "1.parquet", (1, 1))
    assert run_and_get_alert_dates() == []


def test_snapshot_loads_resume_after_external_warehouse_rewrite(spark, tmp_path, inbox):
    job = SnapshotLoadsStream(spark, f"{tmp_path}/job")
    for snapshot_id, record_id in enumerate("ab"):
        body = {
            "mongodb_data": {
                "appStates": [make_session_document(record_id, "AAA111")] * 2
            },
            "date": "2024-11-08",
        }
        write_input_files(
            inbox,
            feed_snapshots=[
                make_snapshot_row(snapshot_id, body),
                make_snapshot_row(10 + snapshot_id, "{"),
            ],
        )
        with crash_when_publishing(2, just_after=True):
            job.follow(str(inbox))
        deduplicate_warehouse(spark, job.table.path)
        job.follow(str(inbox))
    assert index_by_key(job.result(), "id").keys() == {"a", "b"}
    assert index_by_key(job.unsound.read(), "snapshot_id").keys() == {10, 11}


def test_running_stream_picks_up_new_files(spark, tmp_path, inbox):
    job = PaidSessionsStream(spark, f"{tmp_path}/job")
    write_input_files(inbox, app_states=[make_session_row("a", "AAA111")])
    write_input_files(
        tmp_path / "on-its-way", app_states=[make_session_row("b", "BBB222")]
    )
    query = job.start(
        read_inbox_stream(spark, str(inbox), "app_states"), interval="1 second"
    )
    try:
        query.processAllAvailable()
        assert index_by_key(job.result(), "id").keys() == {"a"}
        (tmp_path / "on-its-way" / "app_states").rename(inbox / "app_states" / "later")
        query.processAllAvailable()
        assert index_by_key(job.result(), "id").keys() == {"a", "b"}
    finally:
        query.stop()


def test_late_rows_are_routed_to_side_table(spark, tmp_path, inbox):
    job = SalesWithCutoffStream(spark, f"{tmp_path}/job")
    on_time_row = make_session_row(
        "in-time", "AAA111", landed="2024-11-17T23:59:59.999999"
    )
    write_input_files(
        inbox,
        app_states=[
            on_time_row,
            make_session_row("late", "BBB222", landed="2024-11-18T00:00:00"),
        ],
    )
    job.follow(str(inbox))
    assert list(index_by_key(job.late_rows.read(), "_id")) == ["late"]


def test_unmatched_session_is_updated_when_its_image_arrives(spark, tmp_path, inbox):
    job = SessionImagesStream(spark, f"{tmp_path}/job")
    write_input_files(
        inbox, app_states=[make_session_row("a", "AAA111")], image_assets=[]
    )
    job.follow(str(inbox))
    assert index_by_key(job.result(), "id")["a"]["asset_id"] is None
    write_input_files(inbox, image_assets=[make_image_row("first", "AAA111_1")])
    job.follow(str(inbox))
    assert index_by_key(job.result(), "id")["a"]["seconds_after_start"] == 120


def test_asset_rename_updates_prefix_and_stale_record_is_ignored(
    spark, tmp_path, inbox
):
    job = ImageStatsStream(spark, f"{tmp_path}/job")
    prefixes = []
    for name, day in [("AAA111_1", 10), ("BBB222_1", 12), ("CCC333_1", 11)]:
        write_input_files(
            inbox, image_assets=[make_image_row("asset", name, landed=f"2024-11-{day}")]
        )
        job.follow(str(inbox))
        prefixes.append(list(index_by_key(job.result(), "session_id")))
    assert prefixes == [["AAA111"], ["BBB222"], ["BBB222"]]
