"""A generalised additive model with pairwise interactions for binary classification.

The log-odds are a sum of lookup table entries: one table per binned feature, plus one for each of a
few feature pairs with coarser bins. Cyclic boosting updates each table with a shallow tree fitted
only on that table's features, so each table is interpretable as the effect of those features.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np

_L2_REGULARIZATION = 1.0
_MAX_STEP = 4.0


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for binning and boosting."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 8
    cycles: int = 60
    pair_cycles: int = 20
    learning_rate: float = 0.05


@dataclass(frozen=True)
class Term:
    """A main effect or pairwise interaction, stored as a lookup table with one axis per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(e, samples[:, f]) for f, e in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: tuple[Term, ...] = ()

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of the feature matrix."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _logistic(log_odds)


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    Labels must be between 0 and 1. If all labels are equal, the model predicts that constant. If
    there are no labels, it predicts 1.
    """
    prior = np.clip(labels.mean() if len(labels) else 1, 1e-6, 1 - 1e-6)
    intercept = float(np.log(prior / (1 - prior)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept)
    log_odds = np.full(len(samples), intercept)

    main_effects = _init_terms(samples, settings.bins, 1)
    _boost(
        main_effects, samples, labels, log_odds, settings.cycles, settings.learning_rate
    )

    grad_hess = _compute_gradients_and_hessians(labels, log_odds)
    interactions = _init_terms(samples, settings.pair_bins, 2)
    interactions.sort(
        key=lambda term: -_fit_shallow_tree(
            _build_histogram(term, term.cells(samples), grad_hess)
        )[0]
    )
    interactions = interactions[: settings.pairs]
    _boost(
        interactions,
        samples,
        labels,
        log_odds,
        settings.pair_cycles,
        settings.learning_rate,
    )
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -40, 40)))


def _init_terms(
    samples: np.ndarray, num_bins: int, features_per_term: int
) -> list[Term]:
    """Create a zero-initialised term over quantile bins for each combination of features."""
    edges = [
        np.unique(np.quantile(column, np.arange(1, num_bins) / num_bins))
        for column in samples.T
    ]
    return [
        Term(
            features,
            tuple(edges[f] for f in features),
            np.zeros([len(edges[f]) + 1 for f in features]),
        )
        for features in itertools.combinations(range(len(edges)), features_per_term)
    ]


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
    learning_rate: float,
) -> None:
    """Fit one tree per term in each cycle, updating the tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(samples) for term in terms]
    for _ in range(cycles):
        for term, cells in zip(terms, cells_by_term):
            _, tree = _fit_shallow_tree(
                _build_histogram(
                    term, cells, _compute_gradients_and_hessians(labels, log_odds)
                )
            )
            term.table[...] += learning_rate * tree
            log_odds += learning_rate * tree.ravel()[cells]


def _compute_gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of each sample's log loss."""
    probabilities = _logistic(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _build_histogram(
    term: Term, cells: np.ndarray, grad_hess: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Sum the gradients and Hessians per cell and stack the two along the last axis."""
    sums = [np.bincount(cells, weights, term.table.size) for weights in grad_hess]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _fit_shallow_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and per-cell values of the best depth-two tree.

    The root splits on one axis and each child splits on the other. A single-feature histogram is
    expanded to a diagonal matrix so that both levels split on that feature.
    """
    if histogram.ndim == 2:
        gain, values = _split_rows_then_columns(
            np.eye(len(histogram))[..., None] * histogram
        )
        return gain, values.diagonal()
    gain, values = _split_rows_then_columns(histogram)
    transposed_gain, transposed_values = _split_rows_then_columns(
        histogram.swapaxes(0, 1)
    )
    return (
        (gain, values)
        if gain >= transposed_gain
        else (transposed_gain, transposed_values.T)
    )


def _split_rows_then_columns(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    prefix_sums = histogram.cumsum(axis=0).cumsum(axis=1)
    left = np.stack([prefix_sums, prefix_sums[-1:] - prefix_sums])
    # Axes: column split side, row split side, row split index, column split index.
    gradient, hessian = np.moveaxis(np.stack([left, left[:, :, -1:] - left]), -1, 0)
    leaf_values = gradient / (hessian + _L2_REGULARIZATION)
    gains = (gradient * leaf_values).sum(axis=0)
    row_gains = gains.max(axis=2).sum(axis=0)
    row = int(row_gains.argmax())
    values = np.empty(histogram.shape[:2])
    for side, child in enumerate([values[: row + 1], values[row + 1 :]]):
        column = int(gains[side, row].argmax())
        child[:, : column + 1], child[:, column + 1 :] = leaf_values[
            :, side, row, column
        ]
    return float(row_gains[row]), np.clip(values, -_MAX_STEP, _MAX_STEP)
