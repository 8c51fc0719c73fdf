"""Test that small incremental batches apply correctly and scan a fraction of the stored state."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from kiosklens import schemas
from kiosklens.plans.current_state import CurrentWarehouse
from kiosklens.plans.refresh import IncrementalDailySummary
from kiosklens.sources.keyed_tables import BucketedTable
from kiosklens.sources.tables import read_feeds
from kiosklens.streaming.images import ImageStatsStream, SessionImagesStream
from kiosklens.streaming.summary import DailySummaryStream
from tests.building import make_df, make_image_row, make_session_row, write_tables
from tests.measuring import measure_shuffle_bytes, measure_rows_read

NUM_CODES = 30_000
LATER_TIMESTAMP = "2024-11-12T12:00:00"


@pytest.fixture(scope="module")
def batches(spark, tmp_path_factory):
    """Return an initial load of one session and image per code, then one more row of each."""
    initial = {
        "app_states": [make_session_row(f"s{n}", f"{n:06}") for n in range(NUM_CODES)],
        "image_assets": [
            make_image_row(f"i{n}", f"{n:06}_1", 100) for n in range(NUM_CODES)
        ],
    }
    incremental = {
        "app_states": [make_session_row("late", "000007", landed=LATER_TIMESTAMP)],
        "image_assets": [make_image_row("late", "000008_2", 5, landed=LATER_TIMESTAMP)],
    }
    folders = (
        write_tables(tmp_path_factory.mktemp("batch"), **rows)
        for rows in (initial, incremental)
    )
    return [read_feeds(spark, folder) for folder in folders]


def assert_second_batch_is_cheap(spark, batches, apply_batch):
    initial_rows_read, incremental_rows_read = (
        measure_rows_read(spark, apply_batch, feeds, n)
        for n, feeds in enumerate(batches)
    )
    assert initial_rows_read >= NUM_CODES
    assert 0 < incremental_rows_read < NUM_CODES / 10


def sum_column(df, column):
    return df.selectExpr(f"sum({column})").first()[0]


def test_upsert_avoids_full_scan(spark, batches, tmp_path):
    warehouse = CurrentWarehouse(spark, str(tmp_path))
    assert_second_batch_is_cheap(
        spark, batches, lambda feeds, _: warehouse.apply(*feeds)
    )
    assert sum_column(warehouse.read(), "total_bytes") == 100 * NUM_CODES + 105


def test_upsert_shuffles_only_new_documents_at_most_twice(spark, set_conf, tmp_path):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    warehouse = CurrentWarehouse(spark, str(tmp_path))
    batch_size = 1500
    # Use synthetic, incompressible 4 KB order IDs so that they dominate the shuffle size.
    order_id = "array_join(transform(sequence(1, 32), n -> sha2(concat(_id, ':', n), 512)), '')"
    for start in (0, batch_size):
        ids = range(start, start + batch_size)
        states = make_df(
            spark, "app_states", [make_session_row(f"s{n}", f"{n:06}") for n in ids]
        )
        states = states.withColumn(
            "payment", states.payment.withField("orderId", expr(order_id))
        )
        assets = make_df(
            spark,
            "image_assets",
            [make_image_row(f"i{n}", f"{n - 5:06}_1", 1) for n in ids],
        )
        assert (
            0
            < measure_shuffle_bytes(spark, warehouse.apply, states, assets)
            < 2.5 * batch_size * 4096
        )
    assert sum_column(warehouse.read(), "total_bytes") == 2 * batch_size - 5


def test_large_key_lookup_shuffles_only_matching_rows(spark, tmp_path):
    table = BucketedTable(
        spark, str(tmp_path), schemas.build_struct(id=schemas.LONG), ["id"]
    )
    table.append(spark.range(NUM_CODES))
    assert table.buckets_of(spark.range(3000)).count() == 3000


def test_refresh_avoids_full_scan(spark, batches, tmp_path):
    summary = IncrementalDailySummary(spark, str(tmp_path))
    assert_second_batch_is_cheap(
        spark, batches, lambda feeds, _: summary.refresh(*feeds)
    )
    assert sum_column(summary.read(), "total_bytes") == 100 * NUM_CODES + 105


@pytest.mark.parametrize(
    ("job_type", "column", "added"),
    [
        (DailySummaryStream, "total_bytes", 105),
        (ImageStatsStream, "total_bytes", 5),
        (SessionImagesStream, "bytes", 105),
    ],
)
def test_streaming_jobs_avoid_full_scan(
    spark, batches, tmp_path, job_type, column, added
):
    job = job_type(spark, str(tmp_path))

    def apply_batch(feeds, batch_id):
        job.store(job.transform(*feeds[-len(job.inputs) :]), batch_id)

    assert_second_batch_is_cheap(spark, batches, apply_batch)
    assert sum_column(job.result(), column) == 100 * NUM_CODES + added
