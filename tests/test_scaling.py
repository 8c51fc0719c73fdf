"""Tests that physical plans scale to large and skewed inputs."""

from __future__ import annotations

import re
from datetime import date

import pytest

from kiosklens.operators.feeds import filter_date_window
from kiosklens.operators.prefix_join import build_joined_sessions
from kiosklens.operators.substring_join import (
    match_images,
    match_names_to_codes,
    get_paid_codes,
)
from kiosklens.operators.summaries import build_daily_summary
from kiosklens.periods import DayRange
from kiosklens.queries import (
    forecasts,
    insights,
    quality,
    responses,
    sessions,
    star,
    summaries,
)
from kiosklens.sources.tables import read_feeds
from tests.building import make_df, make_image_row, make_session_row, write_tables
from tests.comparing import assert_same_rows
from tests.measuring import capture_physical_plans, measure_rows_read

READ_ONLY_QUERIES = [
    sessions.sessions_with_image_stats,
    star.match_images_by_substring,
    star.referenced_images,
    star.fact_sessions,
    star.dim_sessions,
    summaries.daily_report,
    summaries.segment_daily_features,
    summaries.segment_imputed_metrics,
    quality.join_rule_differences,
    quality.upload_reconciliation,
    quality.day_window_missed_images,
    insights.image_storage_by_owner,
    insights.distinct_uploads_approx,
    insights.heavy_upload_prefixes,
]


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def large_cluster(set_conf):
    """Disable auto-broadcast and lower AQE thresholds so small inputs are planned like large ones."""
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "200",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )


def make_skewed_feeds(spark, hot_sessions):
    """Build feeds where a third of either the sessions or the images share the hot key HOT000."""

    def make_code(index, skewed):
        return "HOT000" if index == 0 or (skewed and index % 3 == 0) else f"{index:06}"

    indices = range(18_000)
    session_rows = [
        make_session_row(f"s{n}", make_code(n, hot_sessions), amount=n * 7919)
        for n in indices
    ]
    image_rows = [
        make_image_row(f"i{n}", f"{make_code(n, not hot_sessions)}_{n}", n * 7919)
        for n in indices
    ]
    return make_df(spark, "app_states", session_rows), make_df(
        spark, "image_assets", image_rows
    )


@pytest.mark.parametrize("query", READ_ONLY_QUERIES, ids=lambda query: query.__name__)
def test_plans_avoid_quadratic_joins_and_python_udfs(
    spark, awkward_tables, plan_of, large_cluster, query
):
    final_plans = []
    plan = capture_physical_plans(
        spark, lambda: final_plans.append(plan_of(query(spark, awkward_tables)))
    )
    plan += final_plans.pop()
    assert not re.search("NestedLoop|Cartesian|EvalPython|InPandas|InArrow", plan)


def test_hot_key_in_sessions_triggers_skew_join(spark, plan_of, large_cluster):
    summary = build_daily_summary(
        build_joined_sessions(*make_skewed_feeds(spark, hot_sessions=True))
    )
    (row,) = summary.collect()
    assert row.total_pixels == 18_000 * 1000
    assert "skew=true" in plan_of(summary)


def test_hot_key_in_image_names_triggers_skew_join(spark, plan_of, large_cluster):
    sessions_df, images_df = make_skewed_feeds(spark, hot_sessions=False)
    joins = {
        "_anchor": match_names_to_codes(images_df, get_paid_codes(sessions_df)),
        "session_id": match_images(sessions_df, images_df),
    }
    for join_key, joined_df in joins.items():
        assert sum(row.session_id == "HOT000" for row in joined_df.collect()) == 6000
        assert re.search(
            rf"skew=true\) \[_key_hash#\w+, {join_key}#.*Inner", plan_of(joined_df)
        )


@pytest.mark.parametrize(
    "query", [star.match_images_by_substring, star.star_schema_build]
)
def test_image_names_are_exploded_into_substrings_once(
    spark, awkward_tables, set_conf, query
):
    set_conf(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    plans = capture_physical_plans(
        spark, lambda: query(spark, awkward_tables).collect()
    )
    assert plans.count("explode(sequence(") == 1


def test_weekly_tables_share_one_join(spark, tmp_path):
    row_count = 2000
    tables = write_tables(
        tmp_path,
        app_states=[make_session_row(f"s{n}", f"{n:06}") for n in range(row_count)],
        image_assets=[make_image_row(f"i{n}", f"{n:06}_1") for n in range(row_count)],
    )
    # Each feed is read for the snapshot, the join, its row count and its null counts.
    assert (
        measure_rows_read(spark, forecasts.weekly_training_table, spark, tables)
        < 8.1 * row_count
    )


@pytest.mark.parametrize(
    "query", [quality.describe_sessions, responses.follow_image_cursors]
)
def test_checkpointed_results_survive_executor_loss(spark, awkward_tables, query):
    result = query(spark, awkward_tables)
    expected = result.toArrow()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    block_manager = spark_env.blockManager()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        block_manager.blockManagerId().host()
    )
    for rdd_id in spark._jsc.getPersistentRDDs():
        block_manager.master().removeRdd(rdd_id, True)
    assert_same_rows(result, expected)


def test_scans_prune_columns_and_push_down_filters(spark, awkward_tables, plan_of):
    plan = plan_of(summaries.daily_summary(spark, awkward_tables))
    assert "ReadSchema: struct<public_id:string,bytes:bigint,pixels:bigint>" in plan
    assert "options:struct<copies:bigint>" in plan
    assert "uploadedImageUrls" not in plan
    assert re.search(r"PushedFilters: .*\(page,Result\).*\(payment.paid,true\)", plan)


def test_date_filter_is_pushed_down_to_parquet_scan(spark, awkward_tables, plan_of):
    filtered_feeds = filter_date_window(
        *read_feeds(spark, awkward_tables), DayRange.lagged_day(date(2024, 11, 18))
    )
    assert "GreaterThanOrEqual(created_at,2024-11-07)" in plan_of(filtered_feeds.images)


def test_filters_do_not_reparse_json_or_timestamps(spark, awkward_tables, plan_of):
    pages_plan = plan_of(responses.read_image_pages(spark, awkward_tables))
    assert list(
        map(pages_plan.count, ["parseJson", "from_json", "ArrowEvalPython"])
    ) == [1, 0, 1]
    assert not re.search("Join|BatchEvalPython", pages_plan)
    assert (
        plan_of(summaries.sales_summary(spark, awkward_tables)).count("try_cast") == 1
    )
