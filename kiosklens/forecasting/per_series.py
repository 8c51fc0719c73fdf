"""Train separate random forests for each of many short time series.

An MLlib fit runs about a dozen cluster-wide jobs, too much overhead for two weeks of one venue's data.
Instead, Spark distributes the series across executors, which fit and score each one locally. A series
has at most one row per calendar day, so it stays small regardless of feed size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from kiosklens.forecasting.forests import ROUNDING_ERROR, ForestSettings
from kiosklens.operators.relational import aggregate
from kiosklens.operators.series import FEATURES, TARGETS
from kiosklens.runtime import get_parallelism

_TREE_ROWS_PER_PASS = 4096


def forecast_each_series(
    train_df: DataFrame,
    future_df: DataFrame,
    keys: Sequence[str],
    num_trees: int = ForestSettings.trees,
    seed: int = ForestSettings.seed,
) -> DataFrame:
    """Train on each series in ``train_df`` separately and score its rows in ``future_df``.

    Returns one row per ``keys``, ``date`` and ``target``, with ``training_days``, ``train_min``,
    ``train_max`` and ``predicted``. Null target values are imputed with the series mean, and an
    all-null target produces no rows. Series are fully independent of each other.
    """

    @pandas_udf("array<double>")
    def fit_and_score(
        x_train: pd.Series, y_train: pd.Series, x_future: pd.Series
    ) -> pd.Series:
        fit_args = zip(x_train.map(np.stack), y_train, x_future.map(np.stack))
        return pd.Series(
            [fit_predict_forest(*args, num_trees, seed) for args in fit_args]
        )

    features = f"array({', '.join(f'double({name})' for name in FEATURES)}) AS features"
    labels = ", ".join(f"double({target}) AS {target}" for target in TARGETS)
    history = aggregate(
        train_df, keys, f"{_collect_sorted_by_date(features, labels)} AS past"
    )
    horizon = aggregate(
        future_df, keys, f"{_collect_sorted_by_date(features)} AS ahead"
    )
    target_entries = ", ".join(f"'{target}', past.{target}" for target in TARGETS)
    fit_inputs = history.join(horizon, list(keys)).selectExpr(
        *keys,
        "ahead",
        "past.features",
        f"explode(map({target_entries})) AS (target, labels)",
    )
    # Fitting is CPU-heavy on little data, so repartition explicitly rather than by input size.
    return (
        fit_inputs.where("array_max(labels) IS NOT NULL")
        .repartition(get_parallelism(train_df.sparkSession), *keys, "target")
        .withColumn(
            "predictions", fit_and_score("features", "labels", "ahead.features")
        )
        .selectExpr("*", "posexplode(ahead.date) AS (at, date)")
        .selectExpr(
            *keys,
            "date",
            "target",
            "size(labels) AS training_days",
            "array_min(labels) AS train_min",
            "array_max(labels) AS train_max",
            "predictions[at] AS predicted",
        )
    )


def fit_predict_forest(
    x_train: np.ndarray,
    y_train: np.ndarray,
    x_future: np.ndarray,
    num_trees: int,
    seed: int,
) -> np.ndarray:
    """Fit a forest of fully grown, bagged regression trees and return predictions for ``x_future``."""
    y_min = np.nanmin(y_train)
    y_max = np.nanmax(y_train)
    if y_min == y_max:
        return np.full(len(x_future), y_min)
    y_mean = np.nanmean(y_train)
    y_centred = np.nan_to_num(y_train - y_mean)
    num_rows = len(y_train)
    weights = np.random.default_rng(seed).multinomial(
        num_rows, np.full(num_rows, 1 / num_rows), size=num_trees
    )
    batches = np.array_split(
        weights, min(num_trees, 1 + num_trees * num_rows // _TREE_ROWS_PER_PASS)
    )
    prediction_sums = sum(
        _sum_tree_predictions(x_train, y_centred, x_future, batch.astype(float))
        for batch in batches
    )
    predicted = y_mean + prediction_sums / num_trees
    clipped = np.clip(predicted, y_min, y_max)
    tolerance = ROUNDING_ERROR * max(abs(y_min), abs(y_max))
    return np.where(np.abs(predicted - clipped) <= tolerance, clipped, predicted)


def _collect_sorted_by_date(*columns: str) -> str:
    return f"sort_array(collect_list(struct(date, {', '.join(columns)})))"


def _sum_tree_predictions(
    x_train: np.ndarray, y_train: np.ndarray, x_future: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit one tree per row of bootstrap ``weights`` and sum their predictions.

    All trees grow together, level by level, expanding only nodes reached by a row of ``x_future``.
    For each active node, ``weights`` tracks its training rows and ``future_mask`` its rows to score.
    As in MLlib, thresholds are midpoints between distinct feature values and ties go to the first split.
    """
    sort_indices = np.argsort(x_train, axis=0, kind="stable").T
    sorted_values = np.take_along_axis(x_train.T, sort_indices, axis=1)
    thresholds = (sorted_values[:, :-1] + sorted_values[:, 1:]) / 2
    is_valid_split = thresholds < sorted_values[:, 1:]
    future_mask = np.ones((len(weights), len(x_future)), dtype=bool)
    prediction_sums = np.zeros(len(x_future))
    while len(weights):
        # Axes: node, feature, and the index in that feature's sort order after which to split.
        sorted_weights = weights[:, sort_indices]
        counts = sorted_weights.cumsum(axis=2)
        sums = (sorted_weights * y_train[sort_indices]).cumsum(axis=2)
        count_product = counts[..., :-1] * (counts[..., -1:] - counts[..., :-1])
        scaled_mean_diff = (
            sums[..., :-1] * counts[..., -1:] - sums[..., -1:] * counts[..., :-1]
        )
        gain = np.where(
            is_valid_split & (count_product > 0),
            scaled_mean_diff**2 / np.maximum(count_product, 1),
            -1.0,
        )
        gain = gain.reshape(len(weights), -1)
        best_gain = gain.max(axis=1, keepdims=True)

        is_leaf = best_gain[:, 0] < 0
        prediction_sums += (future_mask * sums[:, 0, -1:] / counts[:, 0, -1:])[
            is_leaf
        ].sum(axis=0)

        best_split = (gain >= best_gain * (1 - 1e-9)).argmax(axis=1)[~is_leaf]
        feature = best_split // thresholds.shape[1]
        threshold = thresholds.flat[best_split]
        train_left = (x_train[:, feature] <= threshold).T
        future_left = (x_future[:, feature] <= threshold).T
        weights = weights[~is_leaf]
        future_mask = future_mask[~is_leaf]
        weights = np.concatenate([weights * train_left, weights * ~train_left])
        future_mask = np.concatenate(
            [future_mask & future_left, future_mask & ~future_left]
        )
        is_active = future_mask.any(axis=1)
        weights = weights[is_active]
        future_mask = future_mask[is_active]
    return prediction_sums
