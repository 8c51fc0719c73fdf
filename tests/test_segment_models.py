"""Tests for random forests pooled across segments: small-sample accuracy and hyperparameter tuning."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from functools import partial
from statistics import fmean

import pytest

from kiosklens.forecasting.forests import ForestBundle, ForestSettings, train_forests
from kiosklens.forecasting.segments import POOLED_SETTINGS, SegmentHistory
from kiosklens.operators.series import FEATURES, build_segment_training_table
from kiosklens.plans.forecasts import PARAM_GRID, select_segment_model
from kiosklens.queries.forecasts import forecast_model_selection
from kiosklens.queries.summaries import SEGMENT_DAILY_FEATURES_SQL
from kiosklens.runtime import checkpoint, run_concurrently
from kiosklens.sources.tables import read_feeds
from tests.building import make_df, make_session_row
from tests.comparing import index_by_key, rows_of, run_sql

RUN_DATE = date(2024, 11, 18)
WEEKS = [date(2024, 11, 4), date(2024, 11, 11)]
DAY_KEY = ("lang", "filter_fn", "date")


def test_revenue_forecast_beats_mean_baseline_on_small_subsamples(spark, sample_tables):
    sessions, images = read_feeds(spark, sample_tables)

    def compute_relative_mae(seed, percent):
        sample = sessions.where(f"pmod(xxhash64(_id, {seed}), 100) < {percent}")
        history = SegmentHistory(
            checkpoint(build_segment_training_table(sample, images)), RUN_DATE
        )
        row_count, mean = (
            history.past().selectExpr("count(*)", "avg(daily_revenue)").first()
        )
        assert 500 <= row_count <= 700
        forecast = history.forecast(
            history.train(POOLED_SETTINGS, ["daily_revenue"]), "inner"
        )
        mae_exprs = [
            f"avg(abs({prediction} - daily_revenue))"
            for prediction in ("predicted_daily_revenue", mean)
        ]
        return forecast.selectExpr(" / ".join(mae_exprs)).first()[0]

    sample_params = [(1, 38), (3, 38), *((seed, 42) for seed in range(4, 16))]
    assert (
        max(
            run_concurrently(
                spark,
                *(partial(compute_relative_mae, *params) for params in sample_params),
            )
        )
        < 1
    )


@pytest.mark.parametrize("rows", [10, 400])
def test_row_weights_apply_with_and_without_bagging(spark, rows):
    df = spark.range(rows).selectExpr("id % 4 div 2 AS day", "id % 2 * 9 AS sales")
    settings = ForestSettings(max_depth=0, row_weight="1 / (1 + sales)")
    predictions = train_forests(df, ["day"], ["sales"], settings).predict(df)
    assert predictions.first()["predicted_sales"] == pytest.approx(0.9 / 1.1, rel=0.05)


def test_segment_level_shrinks_to_global_mean_and_excludes_future_dates(spark):
    daily_rows = [("id", 1, 10), ("id", 2, 20), ("en", 2, 60), ("en", 18, 9999)]
    df = spark.createDataFrame(
        [
            (lang, "none", date(2024, 11, day), revenue)
            for lang, day, revenue in daily_rows
        ],
        "lang string, filter_fn string, date date, daily_revenue long",
    )
    training_rows = rows_of(SegmentHistory(df, RUN_DATE).past())
    levels = {row["lang"]: row["segment_level"] for row in training_rows}
    assert levels == pytest.approx({"id": (30 + 5 * 30) / 7, "en": (60 + 5 * 30) / 6})


def test_model_selection_validates_all_candidates_and_picks_lowest_mae(
    spark, sample_tables
):
    daily_features = index_by_key(
        run_sql(sample_tables, SEGMENT_DAILY_FEATURES_SQL), *DAY_KEY
    )
    result = forecast_model_selection(spark, sample_tables)
    rows = index_by_key(result, "max_depth", "min_leaf_rows", *DAY_KEY)
    trials = defaultdict(list)
    for week in WEEKS:
        training = {
            key: row["daily_revenue"]
            for key, row in daily_features.items()
            if row["date"] < week
        }
        segments = {key[:2] for key in training}
        revenues = sorted(training.values())
        for key, daily_row in daily_features.items():
            if (
                week <= daily_row["date"] < week + timedelta(days=7)
                and key[:2] in segments
            ):
                for candidate in PARAM_GRID:
                    row = rows.pop((*candidate, *key))
                    assert (row["week_start"], row["actual"]) == (
                        week,
                        daily_row["daily_revenue"],
                    )
                    assert row["baseline"] == pytest.approx(fmean(revenues))
                    assert revenues[0] <= row["predicted"] <= revenues[-1]
                    trials[candidate].append(row)
    assert not rows

    def compute_mae(trial_rows, column):
        return fmean(abs(row[column] - row["actual"]) for row in trial_rows)

    best_params = min(
        PARAM_GRID, key=lambda candidate: compute_mae(trials[candidate], "predicted")
    )
    for candidate, trial_rows in trials.items():
        ((mae, chosen),) = {(row["candidate_mae"], row["chosen"]) for row in trial_rows}
        assert (mae, chosen) == (
            pytest.approx(compute_mae(trial_rows, "predicted")),
            candidate == best_params,
        )
    assert compute_mae(trials[best_params], "predicted") < compute_mae(
        trials[best_params], "baseline"
    )


def test_model_selection_saves_first_candidate_and_its_settings_on_tie(spark, tmp_path):
    amounts = {1: 100, 2: 100, 3: 100, 4: 130, 10: 170, 11: 9999}
    paid_sessions = [
        make_session_row(
            str(day), "AAA111", f"2024-11-{day:02}T10:00:00Z", amount=amount
        )
        for day, amount in amounts.items()
    ]
    feeds = make_df(spark, "app_states", paid_sessions), make_df(
        spark, "image_assets", []
    )
    weeks = [date(2024, 10, 28), WEEKS[0]]
    target = "avg_transaction_amount"
    trials = rows_of(
        select_segment_model(*feeds, weeks, str(tmp_path), target, [(4, 2), (3, 1)])
    )

    columns = ("max_depth", "predicted", "candidate_mae", "chosen")
    outcomes = {tuple(row[name] for name in columns) for row in trials}
    assert outcomes == {(4, 100, 50, True), (3, 100, 50, False)}
    assert spark.read.json(f"{tmp_path}/errors").count() == 2
    saved = ForestBundle.load(spark, f"{tmp_path}/model")
    assert (saved.settings.max_depth, saved.settings.min_leaf_rows) == (4, 2)
    assert saved.features == (*FEATURES, "segment_level")
    assert {name: forest.high for name, forest in saved.forests.items()} == {
        target: 170
    }


def test_model_selection_is_empty_for_empty_input(spark, empty_tables):
    assert forecast_model_selection(spark, empty_tables).isEmpty()
