"""Tests for exact distributions, null profiles and sketch error bounds."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kiosklens.operators.distributions import describe_distribution
from kiosklens.operators.profiling import QUARTILES, null_profile
from kiosklens.operators.sketches import (
    estimate_daily_quartiles,
    estimate_distinct_uploads,
    find_frequent_prefixes,
)
from kiosklens.queries import insights, quality, sql_parts
from kiosklens.queries.sessions import SESSIONS_WITH_IMAGE_STATS_SQL
from kiosklens.queries.summaries import DAILY_METRICS_SQL
from tests.comparing import index_by_key, rows_of, run_sql


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_quartiles_within_one_percent(row, values):
    assert row["value_count"] == len(values)
    if not values:
        assert {row[name] for name in ("min_value", *QUARTILES, "max_value")} == {None}
        return
    assert (row["min_value"], row["max_value"]) == (values[0], values[-1])
    for name, fraction in QUARTILES.items():
        lower_rank = bisect_left(values, row[name])
        upper_rank = bisect_right(values, row[name])
        assert lower_rank < upper_rank
        assert lower_rank <= (fraction + 0.01) * len(values)
        assert upper_rank >= (fraction - 0.01) * len(values)


def test_quantiles_are_exact_when_groups_span_many_partitions(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(4)
    groups = {
        "spread": [rng.gauss(1e9, 3) for _ in range(3001)],
        "mostly one value": [5.0] * 2000 + [rng.uniform(-9, 9) for _ in range(1000)],
        "pair": [1.0, 4.0],
        None: [1.0, 2.0, 3.0, 4.0],
    }
    rows = [
        {"name": name, "x": x} for name in groups for x in [*groups[name], None, np.nan]
    ]
    quantiles = {"p0": 0, **QUARTILES, "p90": 0.9, "p100": 1}
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    stats = index_by_key(describe_distribution(df, ["name"], "x", quantiles), "name")
    for name, values in groups.items():
        row = stats[name]
        assert (row["row_count"], row["value_count"]) == (len(values) + 2, len(values))
        assert row["mean"] == pytest.approx(np.mean(values), rel=1e-12)
        assert row["std"] == pytest.approx(np.std(values, ddof=1), rel=1e-9)
        for column, fraction in quantiles.items():
            assert row[column] == pytest.approx(
                np.quantile(values, fraction), rel=1e-14
            )


def test_null_profile_covers_every_stage(spark, tables):
    stages = {
        "app_states": "FROM app_states",
        "image_assets": "FROM image_assets",
        "joined": SESSIONS_WITH_IMAGE_STATS_SQL,
        "daily_metrics": DAILY_METRICS_SQL,
    }
    datasets = {name: run_sql(tables, sql) for name, sql in stages.items()}
    profile = index_by_key(
        quality.null_profile(spark, tables), "dataset", "column_name"
    )
    assert {
        key: (row["null_count"], row["row_count"]) for key, row in profile.items()
    } == {
        (name, column): (table[column].null_count, len(table))
        for name, table in datasets.items()
        for column in table.column_names
    }


def test_nan_counts_as_null_but_empty_values_do_not(spark):
    df = spark.sql(
        "SELECT double('NaN') AS `a.b`, '' AS text, named_struct('x', NULL) AS hollow"
    )
    profile = index_by_key(null_profile({"it's": df}), "column_name")
    null_counts = {name: row["null_count"] for name, row in profile.items()}
    assert null_counts == {"a.b": 1, "text": 0, "hollow": 0}


def test_approx_daily_quartiles_are_within_error_bound(spark, tables):
    values = {}
    sessions_sql = f"{SESSIONS_WITH_IMAGE_STATS_SQL} WHERE start_time IS NOT NULL"
    for row in rows_of(run_sql(tables, sessions_sql)):
        for column in ("duration", "transaction_amount", "total_bytes"):
            values.setdefault((row["start_time"].date(), column), []).append(
                row[column]
            )
    estimates = index_by_key(
        insights.daily_quartiles_approx(spark, tables), "date", "column_name"
    )
    assert estimates.keys() == values.keys()
    for key, row in estimates.items():
        assert_quartiles_within_one_percent(
            row, sorted(v for v in values[key] if v is not None)
        )


def test_approx_daily_quartiles_stay_accurate_beyond_sketch_capacity(spark):
    df = spark.range(200_000).selectExpr(
        "timestamp_seconds(0) AS start_time", "id * id AS x"
    )
    (row,) = rows_of(estimate_daily_quartiles(df, ("x",)))
    assert_quartiles_within_one_percent(row, [float(x * x) for x in range(200_000)])


def test_approx_distinct_uploads_are_within_error_bound(spark, tables):
    exact_sql = f"""
        WITH dated AS (
            SELECT {sql_parts.CREATED_TIMESTAMP}::DATE AS day, asset_id, left(public_id, 6) AS prefix
            FROM image_assets
        )
        SELECT date, count(*) FILTER (day = date) AS image_rows,
            count(DISTINCT asset_id) FILTER (day = date) AS assets,
            count(DISTINCT prefix) FILTER (day = date) AS prefixes,
            count(DISTINCT asset_id) AS assets_7day, count(DISTINCT prefix) AS prefixes_7day
        FROM (SELECT DISTINCT day AS date FROM dated) JOIN dated ON day BETWEEN date - 6 AND date
        GROUP BY date
    """
    exact_counts = index_by_key(run_sql(tables, exact_sql), "date")
    estimates = index_by_key(insights.distinct_uploads_approx(spark, tables), "date")
    assert estimates.keys() == exact_counts.keys()
    for day, row in estimates.items():
        assert row["image_rows"] == exact_counts[day]["image_rows"]
        for name in ("assets", "prefixes", "assets_7day", "prefixes_7day"):
            assert row[name] == pytest.approx(exact_counts[day][name], rel=0.05)


def test_approx_distinct_uploads_stay_accurate_beyond_sketch_capacity(spark):
    images = spark.range(600_000).selectExpr(
        "string(id % 400000) AS asset_id",
        "IF(id < 300000, NULL, '') AS public_id",
        "IF(id < 300000, '2024-11-01', '2024-11-07') || 'T10:00:00Z' AS created_at",
    )
    first, last = rows_of(estimate_distinct_uploads(images).orderBy("date"))
    assert (first["prefixes"], last["prefixes"]) == (0, 1)
    assert last["assets"] == pytest.approx(300_000, rel=0.05)
    assert last["assets_7day"] == pytest.approx(400_000, rel=0.05)


def assert_heavy_prefixes(estimates, exact_counts):
    total_rows = sum(exact_counts.values())
    assert {
        prefix for prefix in exact_counts if exact_counts[prefix] >= 0.002 * total_rows
    } <= estimates.keys()
    for prefix, row in estimates.items():
        assert exact_counts[prefix] >= 0.001 * total_rows
        assert abs(row["estimated_rows"] - exact_counts[prefix]) <= 0.001 * total_rows
        assert row["total_rows"] == total_rows


def test_frequent_prefixes_are_within_error_bound(spark, tables):
    names = run_sql(tables, "FROM image_assets WHERE public_id IS NOT NULL")[
        "public_id"
    ]
    exact_counts = Counter(name[:6] for name in names.to_pylist())
    assert_heavy_prefixes(
        index_by_key(insights.heavy_upload_prefixes(spark, tables), "prefix"),
        exact_counts,
    )


def test_frequent_prefixes_stay_accurate_beyond_sketch_capacity(spark):
    public_id_expr = """CASE
        WHEN id % 3 = 0 THEN 'DEMO00'
        WHEN id % 1500 IN (1, 2, 4) THEN 'enough'
        WHEN id % 1500 = 5 THEN 'rare'
        ELSE string(id)
    END"""
    images = spark.range(600_000, numPartitions=20).selectExpr(
        f"{public_id_expr} AS public_id"
    )
    exact_counts = Counter(row["public_id"] for row in rows_of(images))
    estimates = index_by_key(find_frequent_prefixes(images), "prefix")
    assert estimates.keys() == {"DEMO00", "enough"}
    assert_heavy_prefixes(estimates, exact_counts)
