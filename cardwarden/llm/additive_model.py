"""A generalised additive model with pairwise interactions, trained by cyclic boosting.

Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions" (2013). Each tree is fitted
on one feature or feature pair and immediately added to that term's lookup table, so no trees are stored.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from cardwarden.llm.arrays import sigmoid

FEATURE_BINS = 64
PAIR_BINS = 16
TREE_DEPTH = 2
LEARNING_RATE = 0.1

# Added to each leaf's Hessian sum to shrink the values of leaves with few rows.
L2_PENALTY = 2.0

Features = dict[str, np.ndarray]


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table for one or two features, with one axis per feature, binned by ``edges``."""

    edges: dict[str, np.ndarray]
    table: np.ndarray

    @classmethod
    def blank(cls, features: Features, names: tuple[str, ...], num_bins: int) -> "Term":
        """Create a zero-initialised term with about ``num_bins`` quantile bins for each named feature."""
        edges = {name: _bin_edges(features[name], num_bins) for name in names}
        return cls(
            edges, np.zeros([len(bin_edges) + 1 for bin_edges in edges.values()])
        )

    def cells(self, features: Features) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bin_indices = [
            np.searchsorted(bin_edges, features[name])
            for name, bin_edges in self.edges.items()
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)

    def totals(self, cells: np.ndarray, *values: np.ndarray) -> np.ndarray:
        """Sum each array in ``values`` by table cell."""
        return np.stack(
            [
                np.bincount(cells, value, self.table.size).reshape(self.table.shape)
                for value in values
            ]
        )


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log odds are the ``intercept`` plus one table entry per term."""

    intercept: float
    terms: list[Term]

    def probabilities(self, features: Features) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        logits = np.full(len(next(iter(features.values()))), self.intercept)
        for term in self.terms:
            logits += term.table.ravel()[term.cells(features)]
        return sigmoid(logits)


def fit_additive_model(
    features: Features,
    labels: np.ndarray,
    weights: np.ndarray,
    intercept: float,
    num_rounds: int,
    num_pairs: int,
) -> AdditiveModel:
    """Fit a main effect for each feature, then the ``num_pairs`` interactions that best explain the residuals."""
    if not len(labels):
        return AdditiveModel(intercept, [])
    logits = np.full(len(labels), intercept)

    def compute_gradient_and_hessian() -> tuple[np.ndarray, np.ndarray]:
        predicted = sigmoid(logits)
        return weights * (labels - predicted), weights * predicted * (1 - predicted)

    def boost(terms: list[Term]) -> list[Term]:
        cell_indices = [term.cells(features) for term in terms]
        for _ in range(num_rounds):
            for term, cells in zip(terms, cell_indices):
                totals = term.totals(cells, *compute_gradient_and_hessian())
                step = LEARNING_RATE * (
                    _fit_tree(totals, TREE_DEPTH)
                    if term.table.ndim == 1
                    else _fit_pair_tree(totals)[1]
                )
                term.table[...] += step
                logits[:] += step.ravel()[cells]
        return terms

    main_effects = boost(
        [Term.blank(features, (name,), FEATURE_BINS) for name in features]
    )
    residual_stats = compute_gradient_and_hessian()
    candidates = [
        Term.blank(features, names, PAIR_BINS) for names in combinations(features, 2)
    ]
    candidates.sort(
        key=lambda term: -_fit_pair_tree(
            term.totals(term.cells(features), *residual_stats)
        )[0]
    )
    return AdditiveModel(intercept, main_effects + boost(candidates[:num_pairs]))


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute quantile bin edges, each shifted halfway to the next distinct value so none equals a training value."""
    distinct = np.unique(values)
    indices = np.searchsorted(
        distinct, np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    )
    indices = (
        np.unique(np.minimum(indices, len(distinct) - 2))
        if len(distinct) > 1
        else indices[:0]
    )
    return (distinct[indices] + distinct[indices + 1]) / 2


def _leaf_value(totals: np.ndarray) -> np.ndarray:
    return totals[0] / (totals[1] + L2_PENALTY)


def _gain(totals: np.ndarray) -> np.ndarray:
    return totals[0] * _leaf_value(totals)


def _fit_tree(totals: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value (a Newton step) for each bin."""
    node_totals = totals.sum(axis=1, keepdims=True)
    if depth == 0 or totals.shape[1] == 1:
        return np.repeat(_leaf_value(node_totals), totals.shape[1])
    left_totals = totals.cumsum(axis=1)[:, :-1]
    split = np.argmax(_gain(left_totals) + _gain(node_totals - left_totals)) + 1
    return np.concatenate(
        [
            _fit_tree(child, depth - 1)
            for child in (totals[:, :split], totals[:, split:])
        ]
    )


def _fit_pair_tree(totals: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split on each of two features, and return its gain and per-cell values."""
    top_left = totals.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    node_totals = top_left[:, -1:, -1:]
    quadrants = [
        top_left,
        top - top_left,
        left - top_left,
        node_totals - top - left + top_left,
    ]
    gains = sum(map(_gain, quadrants))
    row, column = np.unravel_index(np.argmax(gains), gains.shape)
    leaf_values = np.array(
        [_leaf_value(quadrant[:, row, column]) for quadrant in quadrants]
    )
    rows, columns = np.indices(gains.shape)
    return float(gains[row, column]), leaf_values[2 * (rows > row) + (columns > column)]
