"""Test the parallel cursor-paginated reader against an in-memory search API."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

import pyarrow as pa
import pytest

from kiosklens.periods import DayRange
from kiosklens.sources.paged import Page, read_paged
from tests.building import parse_utc, make_image_record
from tests.comparing import rows_of

DAYS = DayRange(date(2024, 11, 4), date(2024, 11, 6))
RECORDS = 2 * [
    make_image_record(
        f"{hour:03}",
        "AAA111_1",
        None,
        (parse_utc("2024-11-03") + timedelta(hours=hour)).isoformat(),
    )
    for hour in range(5 * 24)
]
RECORDS_IN_RANGE = [
    row for row in RECORDS if "2024-11-04" <= row["created_at"] < "2024-11-07"
]

read_by_day = partial(read_paged, slices_per_day=1)


def search(inject_fault=lambda request: None):
    """Return a page fetcher over ``RECORDS``. ``inject_fault`` may raise or override the page."""

    def fetch(request):
        matches = [
            row
            for row in RECORDS
            if request.start <= datetime.fromisoformat(row["created_at"]) < request.end
        ]
        start = int(request.cursor or 0)
        end = start + request.page_size
        return inject_fault(request) or Page(
            matches[start:end], str(end) if end < len(matches) else ""
        )

    return fetch


def sort_by_asset_id(rows):
    return sorted(rows, key=lambda row: row["asset_id"])


def make_search_failing_on_second_page():
    def fail_on_second_page(request):
        if request.start.day == 5 and request.cursor == "10":
            raise ConnectionError("the search is down")

    return search(fail_on_second_page)


@pytest.mark.parametrize(("page_size", "slices_per_day"), [(50, 1), (1, 1), (5, 7)])
def test_result_is_independent_of_page_size_and_slicing(
    spark, page_size, slices_per_day
):
    df = read_paged(
        spark, search(), DAYS, page_size=page_size, slices_per_day=slices_per_day
    )
    assert df.rdd.getNumPartitions() == 3 * slices_per_day
    assert sort_by_asset_id(rows_of(df)) == sort_by_asset_id(RECORDS_IN_RANGE)


def test_single_day_is_distributed_across_all_partitions(spark, set_conf):
    set_conf({"spark.sql.shuffle.partitions": "12"})
    df = read_paged(spark, search(), DayRange(DAYS.start, DAYS.start), page_size=3)
    partition_counts = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert [row["count"] for row in rows_of(partition_counts)] == [4] * 12
    assert sort_by_asset_id(rows_of(df)) == sort_by_asset_id(RECORDS_IN_RANGE)[:48]


def test_accepts_arrow_batches_with_extra_columns(spark):
    fetch_rows = search()

    def fetch(request):
        page = fetch_rows(request)
        batch = pa.RecordBatch.from_pylist([{"etag": 1, **row} for row in page.records])
        return page._replace(records=batch)

    assert sort_by_asset_id(
        rows_of(read_by_day(spark, fetch, DAYS, page_size=7))
    ) == sort_by_asset_id(RECORDS_IN_RANGE)


def test_request_error_fails_read(spark):
    with pytest.raises(Exception, match="the search is down"):
        read_by_day(
            spark, make_search_failing_on_second_page(), DAYS, page_size=10
        ).collect()


def test_stop_mode_keeps_pages_already_read(spark):
    df = read_by_day(
        spark, make_search_failing_on_second_page(), DAYS, page_size=10, on_error="stop"
    )
    assert df.count() == 48 + 10 + 48


def test_repeated_cursor_terminates_slice(spark):
    looping_fetcher = search(lambda request: Page(RECORDS[:1], "1"))
    assert read_by_day(spark, looping_fetcher, DAYS, on_error="stop").count() == 3 * 2
    with pytest.raises(Exception, match="came again"):
        read_by_day(spark, looping_fetcher, DAYS).collect()


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    failure_marker = tmp_path / "failed-once"

    def fail_once(request):
        if (
            request.start.day == 5
            and request.cursor == "20"
            and not failure_marker.exists()
        ):
            failure_marker.touch()
            raise ConnectionError("the search is down")

    read_by_day(spark, search(fail_once), DAYS, page_size=10).write.parquet(
        f"{tmp_path}/records"
    )
    assert failure_marker.exists()
    assert sort_by_asset_id(
        rows_of(spark.read.parquet(f"{tmp_path}/records"))
    ) == sort_by_asset_id(RECORDS_IN_RANGE)


def test_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="on_error"):
        read_paged(spark, search(), DAYS, on_error="ignore")
    with pytest.raises(ValueError, match="at least 1"):
        read_paged(spark, search(), DAYS, page_size=0)
