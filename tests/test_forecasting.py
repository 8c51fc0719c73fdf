"""Test random forest invariants that hold regardless of the exact predictions."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from statistics import fmean

import numpy as np
import pytest

from kiosklens.forecasting import evaluation, horizon
from kiosklens.forecasting.forests import (
    MIN_ROWS_FOR_BAGGING,
    ForestSettings,
    train_forests,
)
from kiosklens.forecasting.per_series import fit_predict_forest
from kiosklens.operators.series import (
    FEATURES,
    ROLLING_METRICS,
    TARGETS,
    build_training_table,
)
from kiosklens.plans import weekly
from kiosklens.plans.snapshots import forecast_weekly_snapshots
from kiosklens.queries import forecasts, sql_parts
from kiosklens.queries.snapshots import TRANSFORM_WEEKLY_SNAPSHOTS_SQL
from kiosklens.queries.summaries import DAILY_METRICS_SQL, SEGMENT_DAILY_FEATURES_SQL
from kiosklens.runtime import checkpoint, run_concurrently
from kiosklens.sources.tables import read_feeds, read_table
from tests import awkward
from tests.building import make_image_row, make_session_row, write_tables
from tests.comparing import assert_same_rows, index_by_key, rows_of, run_sql

RUN_DATE = date(2024, 11, 18)


def get_week_dates(start_date):
    return [start_date + timedelta(days=offset) for offset in range(7)]


def get_non_null_values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def assert_in_training_range(predicted, training, target):
    assert (
        min(get_non_null_values(training, target))
        <= predicted
        <= max(get_non_null_values(training, target))
    )


@pytest.fixture(scope="module")
def table(spark, sample_tables):
    return checkpoint(build_training_table(*read_feeds(spark, sample_tables)))


@pytest.fixture(scope="module")
def history(table):
    return rows_of(table.orderBy("date"))


@pytest.fixture(scope="module")
def bundle(table):
    return train_forests(table)


def test_forests_fit_better_than_mean_baseline(bundle, table, history):
    assert [forest.model.getNumTrees for forest in bundle.forests.values()] == [100] * 5
    fitted_rows = index_by_key(
        evaluation.compute_fitted_values(bundle, table), "date", "target"
    )
    for target in TARGETS:
        actual = np.array(get_non_null_values(history, target))
        assert [fitted_rows[row["date"], target]["actual"] for row in history] == list(
            actual
        )
        fitted = np.array(
            [fitted_rows[row["date"], target]["fitted"] for row in history]
        )
        assert actual.min() <= fitted.min() and fitted.max() <= actual.max()
        assert np.mean((fitted - actual) ** 2) <= actual.var() / 2


def test_training_is_independent_of_partitioning(spark, bundle, table):
    retrained = train_forests(table.repartition(5), targets=TARGETS[:1])
    expected, actual = (
        index_by_key(model.predict(table), "date") for model in (bundle, retrained)
    )
    column = f"predicted_{TARGETS[0]}"
    assert all(actual[day][column] == row[column] for day, row in expected.items())


def test_feature_importances_are_ranked_and_normalized(spark, bundle):
    importances = rows_of(bundle.importances(spark))
    for target in TARGETS:
        rows = [row for row in importances if row["target"] == target]
        rows.sort(key=lambda row: (-row["importance"], row["position"]))
        assert [FEATURES[row["position"] - 1] for row in rows] == [
            row["feature"] for row in rows
        ]
        assert [row["importance_rank"] for row in rows] == list(range(1, 9))
        assert [row["is_top"] for row in rows] == [True] * 3 + [False] * 5
        assert sum(row["importance"] for row in rows) == pytest.approx(1)
        assert rows[-1]["importance"] >= 0


def test_constant_columns_have_zero_importance_and_nulls_are_mean_imputed(spark):
    df = spark.range(20).selectExpr(
        "IF(id = 3, NULL, id) AS x",
        "1 AS still",
        "0.1D AS flat",
        "IF(id < 5, NULL, id) AS rising",
    )
    bundle = train_forests(
        df, ["x", "still"], ["flat", "rising"], ForestSettings(trees=20)
    )
    importances = index_by_key(bundle.importances(spark), "target", "feature")
    assert {key for key, row in importances.items() if row["importance"]} == {
        ("rising", "x")
    }
    fitted = index_by_key(bundle.predict(df.where("x IS NOT NULL")), "x")
    assert {row["predicted_flat"] for row in fitted.values()} == {0.1}
    assert fitted[0]["predicted_rising"] == pytest.approx(12, abs=1)


def test_single_training_day_produces_constant_forecast(spark, table, history):
    bundle = train_forests(table.orderBy("date").limit(1))
    for row in rows_of(horizon.forecast_week(spark, bundle, RUN_DATE)):
        assert all(
            row[f"predicted_{target}"] == history[0][target] for target in TARGETS
        )


@pytest.mark.parametrize("rows", [2, MIN_ROWS_FOR_BAGGING - 1, MIN_ROWS_FOR_BAGGING])
def test_empty_bootstrap_samples_do_not_bias_predictions(spark, rows):
    df = spark.range(rows).selectExpr("id AS x", "1000 + id % 2 AS y")
    predicted = get_non_null_values(
        rows_of(train_forests(df, ["x"], ["y"]).predict(df)), "predicted_y"
    )
    assert 1000 <= min(predicted) and max(predicted) <= 1001


def test_only_rounding_errors_are_clamped_to_training_range(bundle, table):
    target = TARGETS[0]
    narrowed = replace(
        bundle, forests={target: replace(bundle.forests[target], low=0.0, high=1.0)}
    )
    predictions = [
        model.predict(table).select(f"predicted_{target}")
        for model in (narrowed, bundle)
    ]
    assert_same_rows(*predictions)


def test_next_week_frame_has_calendar_and_zeroed_rolling_features(spark):
    future_rows = rows_of(
        horizon.build_next_week_frame(spark, date(2024, 11, 29)).orderBy("date")
    )
    calendar = [(4, 11, 29, 0), (5, 11, 30, 1), (6, 12, 1, 1)]
    calendar += [(weekday, 12, weekday + 2, 0) for weekday in range(4)]
    assert [tuple(row[name] for name in FEATURES) for row in future_rows] == [
        (*day, 0, 0, 0, 0) for day in calendar
    ]


def test_full_history_queries_match_trained_bundle(spark, sample_tables, bundle, table):
    expected = {
        forecasts.train_forests: evaluation.compute_fitted_values(bundle, table),
        forecasts.feature_importances: bundle.importances(spark),
        forecasts.forecast_recursive: horizon.forecast_recursively(bundle, table),
    }
    results = run_concurrently(
        spark, *(partial(query, spark, sample_tables) for query in expected)
    )
    for actual_df, expected_df in zip(results, expected.values()):
        assert_same_rows(actual_df, expected_df)


def test_forecast_ignores_rows_outside_14_day_window(spark, awkward_tables, tmp_path):
    def write_tables_with_extra_rows(name, *timestamps):
        sessions = [
            make_session_row(ts, "AAA111", ts, amount=9_000_000) for ts in timestamps
        ]
        images = [
            make_image_row(f"{ts} {n}", "AAA111_9", 5, ts)
            for ts in timestamps
            for n in range(50)
        ]
        return write_tables(
            tmp_path / name,
            app_states=[*awkward.TABLES["app_states"], *sessions],
            image_assets=[*awkward.TABLES["image_assets"], *images],
        )

    folders = [
        awkward_tables,
        write_tables_with_extra_rows(
            "outside", "2024-11-03T23:59:59.999Z", "2024-11-18T00:00:00Z"
        ),
        write_tables_with_extra_rows(
            "inside", "2024-11-04T00:00:00Z", "2024-11-17T23:59:59.999Z"
        ),
    ]
    jobs = [
        partial(forecasts.weekly_analytics_run, spark, folder) for folder in folders
    ]
    results = run_concurrently(spark, *jobs)
    baseline, outside, inside = (index_by_key(forecast, "date") for forecast in results)
    assert baseline == outside != inside


def test_invalid_input_raises_descriptive_error(bundle, table):
    with pytest.raises(ValueError, match="lacks the columns month, daily_images"):
        train_forests(table.drop("month", "daily_images"))
    with pytest.raises(ValueError, match="has no rows"):
        train_forests(table.limit(0))
    with pytest.raises(ValueError, match="only nulls in daily_images"):
        train_forests(
            table.selectExpr("* EXCEPT (daily_images)", "NULL AS daily_images")
        )
    with pytest.raises(ValueError, match="scoring input lacks the columns is_weekend"):
        bundle.predict(table.drop("is_weekend"))


@pytest.mark.parametrize("observed_days", [3, 30])
def test_recursive_forecast_uses_predictions_in_rolling_features(
    bundle, table, history, observed_days
):
    observed = history[:observed_days]
    daily_df = table.where(f"date <= DATE '{observed[-1]['date']}'")
    steps = rows_of(horizon.forecast_recursively(bundle, daily_df).orderBy("step"))
    assert [row["date"] for row in steps] == get_week_dates(
        observed[-1]["date"] + timedelta(days=1)
    )
    for metric in ROLLING_METRICS:
        series = get_non_null_values(observed, metric)
        for row in steps:
            assert row[f"{metric}_7day_avg"] == pytest.approx(fmean(series[-7:]))
            assert_in_training_range(row[f"predicted_{metric}"], history, metric)
            series.append(row[f"predicted_{metric}"])


def test_recursive_forecasts_are_independent_per_series(bundle, table):
    venues_df = table.selectExpr("*", "month AS venue")
    forecast_df = horizon.forecast_recursively(bundle, venues_df, ["venue"])
    rows = index_by_key(forecast_df, "venue", "step")
    assert rows.keys() == {
        (venue, step) for venue in (9, 10, 11) for step in range(1, 8)
    }
    for row in rows_of(horizon.forecast_recursively(bundle, table.where("month = 10"))):
        assert rows[10, row["step"]] == {"venue": 10, **row}


def test_saved_models_reproduce_original_predictions(
    spark, sample_tables, bundle, history
):
    rows = index_by_key(
        forecasts.forecast_from_saved_models(spark, sample_tables), "date", "target"
    )
    week = get_week_dates(history[-1]["date"] + timedelta(days=1))
    expected = index_by_key(horizon.forecast_week(spark, bundle, week[0]), "date")
    assert rows.keys() == {(day, target) for day in week for target in TARGETS}
    for (day, target), row in rows.items():
        calendar = (day.weekday(), day.month, day.day, int(day.weekday() > 4))
        assert (
            row["day_of_week"],
            row["month"],
            row["day"],
            row["is_weekend"],
        ) == calendar
        assert (
            row["predicted"]
            == row["predicted_before_save"]
            == expected[day][f"predicted_{target}"]
        )
        values = get_non_null_values(history, target)
        assert (row["train_min"], row["train_max"]) == (min(values), max(values))
        assert_in_training_range(row["predicted"], history, target)


def test_weekly_job_retries_failed_stage_from_persisted_outputs(
    spark, awkward_tables, tmp_path, monkeypatch
):
    write_forecast = weekly.write_forecast
    attempts = []

    def fail_once(*args):
        attempts.append(args[-1])
        if len(attempts) == 1:
            raise OSError("the machine was lost")
        return write_forecast(*args)

    monkeypatch.setattr(weekly, "write_forecast", fail_once)
    run = weekly.run_weekly(*read_feeds(spark, awkward_tables), RUN_DATE, str(tmp_path))
    stages = {stage.name for stage in tmp_path.glob("weekly-2024-11-18-*/*")}
    assert stages == {"snapshot", "metrics", "models", "forecast-retry", "reports"}

    training = rows_of(run_sql(awkward_tables, forecasts.WEEKLY_TRAINING_TABLE_SQL))
    forecast = index_by_key(run.forecast, "date")
    assert sorted(forecast) == get_week_dates(RUN_DATE)
    for row in forecast.values():
        for target in TARGETS:
            assert_in_training_range(row[f"predicted_{target}"], training, target)

    counts = index_by_key(
        spark.read.json(f"{run.folder}/metrics/row_counts"), "dataset"
    )
    paid_sessions = run_sql(
        awkward_tables, f"FROM {sql_parts.flat(sql_parts.TWO_WEEK_FEEDS[0])}"
    )
    assert counts.keys() == {
        "app_states",
        "image_assets",
        "paid_sessions",
        "image_prefixes",
    }
    assert counts["paid_sessions"]["row_count"] == len(paid_sessions)
    assert spark.read.parquet(f"{run.models}/importances").count() == 40
    assert run.performance_report.count() == 5

    report = index_by_key(forecasts.forecast_report(spark, awkward_tables), "date")
    assert report == index_by_key(run.forecast_report, "date")
    for row in report.values():
        assert row["revenue_text"] == f"Rp {row['predicted_daily_revenue']:,.2f}"
        assert row["images_text"] == f"{row['predicted_daily_images']:,.2f}"


def test_segment_forecast_beats_global_mean_on_holdout_week(spark, sample_tables):
    key_cols = ("lang", "filter_fn", "date")
    daily_features = index_by_key(
        run_sql(sample_tables, SEGMENT_DAILY_FEATURES_SQL), *key_cols
    )
    training = [row for row in daily_features.values() if row["date"] < RUN_DATE]
    rows = index_by_key(
        forecasts.segment_forecast(spark, sample_tables), *key_cols, "target"
    )
    assert rows.keys() == {
        (row["lang"], row["filter_fn"], day, target)
        for row in training
        for day in get_week_dates(RUN_DATE)
        for target in TARGETS
    }
    sorted_labels = {
        target: sorted(get_non_null_values(training, target)) for target in TARGETS
    }
    for (*key, target), row in rows.items():
        assert row["actual"] == pytest.approx(
            daily_features.get(tuple(key), {}).get(target)
        )
        assert sorted_labels[target][0] <= row["predicted"] <= sorted_labels[target][-1]

    revenue_rows = [row for row in rows.values() if row["target"] == "daily_revenue"]
    revenue_rows = [row for row in revenue_rows if row["actual"] is not None]
    mae = fmean(abs(row["predicted"] - row["actual"]) for row in revenue_rows)
    assert mae < fmean(
        abs(fmean(sorted_labels["daily_revenue"]) - row["actual"])
        for row in revenue_rows
    )


@pytest.mark.parametrize("folder", ["sample_tables", "awkward_tables"])
def test_forecasts_are_independent_per_snapshot(spark, request, tmp_path, folder):
    tables = request.getfixturevalue(folder)
    key_cols = ("snapshot_id", "date", "target")
    range_end = "try_cast(body ->> '$.date_range.end' AS DATE)"
    training = rows_of(
        run_sql(
            tables,
            f"""FROM ({TRANSFORM_WEEKLY_SNAPSHOTS_SQL}) JOIN (
                SELECT snapshot_id, if(json_valid(body), {range_end}, NULL) + 1 AS run_date
                FROM feed_snapshots WHERE run_date IS NOT NULL
            ) USING (snapshot_id)""",
        )
    )
    rows = index_by_key(
        forecasts.weekly_forecast_per_snapshot(spark, tables), *key_cols
    )
    assert rows.keys() == {
        (row["snapshot_id"], day, target)
        for row in training
        for day in get_week_dates(row["run_date"])
        for target in TARGETS
        if row[target] is not None
    }
    for (snapshot_id, _, target), row in rows.items():
        snapshot_rows = [
            record for record in training if record["snapshot_id"] == snapshot_id
        ]
        assert row["training_days"] == len(snapshot_rows)
        assert row["train_min"] == pytest.approx(
            min(get_non_null_values(snapshot_rows, target))
        )
        assert row["train_max"] == pytest.approx(
            max(get_non_null_values(snapshot_rows, target))
        )
        assert row["train_min"] <= row["predicted"] <= row["train_max"]

    selected_id = training[0]["snapshot_id"]
    snapshot_df = read_table(spark, tables, "feed_snapshots").where(
        f"snapshot_id = {selected_id}"
    )
    assert index_by_key(
        forecast_weekly_snapshots(snapshot_df, str(tmp_path)), *key_cols
    ) == {key: row for key, row in rows.items() if key[0] == selected_id}


@pytest.mark.parametrize("folder", ["sample_tables", "awkward_tables", "empty_tables"])
def test_backtest_covers_every_monday_with_a_week_of_history(spark, request, folder):
    tables = request.getfixturevalue(folder)
    daily_metrics = index_by_key(run_sql(tables, DAILY_METRICS_SQL), "date")
    rows = index_by_key(
        forecasts.forecast_backtest(spark, tables), "run_date", "date", "target"
    )
    expected_keys = set()
    for monday in {day - timedelta(days=day.weekday()) for day in daily_metrics}:
        feeds = sql_parts.feeds_in_range_sql(
            monday - timedelta(days=14), monday - timedelta(days=1)
        )
        training_sql = (
            f"FROM {sql_parts.training_table_sql(sql_parts.warehouse_rows_sql(*feeds))}"
        )
        training = rows_of(run_sql(tables, training_sql))
        for day in get_week_dates(monday) if len(training) >= 7 else []:
            for target in (
                name
                for name in TARGETS
                if daily_metrics.get(day, {}).get(name) is not None
            ):
                expected_keys.add((monday, day, target))
                row = rows[monday, day, target]
                prior_week_row = daily_metrics.get(day - timedelta(days=7), {})
                assert row["actual"] == pytest.approx(daily_metrics[day][target])
                assert row["baseline"] == pytest.approx(prior_week_row.get(target))
                assert row["abs_error"] == abs(row["predicted"] - row["actual"])
                assert_in_training_range(row["predicted"], training, target)
    assert rows.keys() == expected_keys


def test_backtest_matches_weekly_forecast_within_sampling_noise(spark, sample_tables):
    weekly_forecast = index_by_key(
        forecasts.weekly_analytics_run(spark, sample_tables), "date"
    )
    backtest_df = forecasts.forecast_backtest(spark, sample_tables).where(
        f"run_date = '{RUN_DATE}'"
    )
    rows = index_by_key(backtest_df, "date", "target")
    assert rows.keys() == {
        (day, target) for day in weekly_forecast for target in TARGETS
    }
    for (day, target), row in rows.items():
        assert row["predicted"] == pytest.approx(
            weekly_forecast[day][f"predicted_{target}"], rel=0.08
        )


def test_mean_absolute_errors_match_hand_computed_values(spark):
    backtest_df = spark.createDataFrame(
        [
            ("a", 10.0, 18.0, 1.0),
            ("a", 20.0, 18.0, 2.0),
            ("a", 30.0, None, 9.0),
            ("b", 5.0, None, 7.0),
        ],
        "target string, actual double, baseline double, abs_error double",
    )
    errors = index_by_key(evaluation.mean_absolute_errors(backtest_df), "target")
    assert errors["a"] == {
        "target": "a",
        "days": 3,
        "forecast_mae": 4,
        "baseline_days": 2,
        "baseline_mae": 5,
        "forecast_mae_on_baseline_days": 1.5,
    }
    assert list(errors["b"].values()) == ["b", 1, 7, 0, None, None]


def predict_with_reference_tree(xs, labels, thresholds, x):
    """Predict ``x`` with a single-feature regression tree that may split at ``thresholds``."""
    candidates = [
        threshold for threshold in thresholds if xs.min() < threshold < xs.max()
    ]
    if not candidates:
        return labels.mean()

    def squared_error(threshold):
        return sum(
            side.var() * len(side)
            for side in (labels[xs <= threshold], labels[xs > threshold])
        )

    best_threshold = min(candidates, key=squared_error)
    branch_mask = (xs <= best_threshold) == (x <= best_threshold)
    return predict_with_reference_tree(
        xs[branch_mask], labels[branch_mask], candidates, x
    )


@pytest.mark.parametrize("rows", [1, 2, 14, 90])
def test_per_series_forest_matches_reference_trees_on_same_samples(rows):
    rng = np.random.default_rng(rows)
    xs = rng.integers(0, rows, rows).astype(float)
    labels = rng.normal(50, 9, rows)
    test_xs = np.linspace(-1, rows + 1, 9)
    samples = np.random.default_rng(7).multinomial(
        rows, np.full(rows, 1 / rows), size=60
    )
    thresholds = (np.unique(xs)[1:] + np.unique(xs)[:-1]) / 2
    expected = [
        fmean(
            predict_with_reference_tree(
                xs.repeat(counts), labels.repeat(counts), thresholds, x
            )
            for counts in samples
        )
        for x in test_xs
    ]

    def add_constant_feature(values):
        return np.column_stack([np.ones_like(values), values])

    predicted = fit_predict_forest(
        add_constant_feature(xs), labels, add_constant_feature(test_xs), 60, 7
    )
    assert predicted == pytest.approx(expected)


def test_per_series_forest_generalizes_feature_interaction():
    rng = np.random.default_rng(5)
    features = rng.uniform(0, 1, (260, 4))
    labels = 100 * (features[:, 1] > 0.5) * (1 + (features[:, 3] > 0.5)) + rng.normal(
        0, 2, 260
    )
    predicted = fit_predict_forest(
        features[:200], labels[:200], features[200:], 100, 42
    )
    assert np.mean((predicted - labels[200:]) ** 2) < 0.1 * labels.var()
