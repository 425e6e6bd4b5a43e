"""Quality rules: two fixed thresholds on exact counts, and one on the output of a calibrated n-gram classifier."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardwarden.llm.arrays import sigmoid, struct_array
from cardwarden.llm.bags import NUM_BUCKETS, HashedNgramMatrix
from cardwarden.llm.lbfgs import minimize
from cardwarden.llm.surface import COUNTS_SCHEMA, surface_counts
from cardwarden.llm.texts import (
    TokenizedTexts,
    apply_text_kernel,
    sanitize_text,
    with_struct_fields,
)
from cardwarden.llm.training import Sample, draw_sample

CHAR_NGRAMS = range(1, 4)

BATCH_BYTES = 1 << 20
L2_PENALTY = 0.1

# Every fifth row of the sample is held out from training and used for calibration.
CALIBRATION_STRIDE = 5
CALIBRATION_STEPS = 100


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class NgramRegression:
    """Calibrated quality log odds: an intercept (``offset``) plus hashed n-gram weights, normalised by word count."""

    weights: np.ndarray
    offset: float


def train_ngram_regression(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 12 << 20,
    steps: int = 25,
) -> NgramRegression:
    """Train on documents that have a ``label`` in ``labels`` (1 for good, 0 for bad).

    Collects up to ``max_rows`` full texts totalling at most ``max_bytes``; fitting needs about ten times their size
    in memory. With no usable labels, every probability is 0.5, so only the count-based rules reject documents.
    """
    return fit_ngram_regression(
        draw_sample(docs, labels, sanitize_text(), max_rows, max_bytes), steps
    )


def apply_quality_rules(
    docs: DataFrame,
    model: NgramRegression,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Evaluate the quality rules on each text in a single pass, without a shuffle.

    Adds the counts from ``surface.surface_counts``, the model's ``probability``, ``base_failed`` (too few words or
    too many repeated words) and ``kept`` (passes both the base rules and the probability threshold). Thresholds are
    inclusive. Null or empty text has zero counts and fails. Results depend only on the text, which is never truncated,
    so duplicates get the same result. Existing columns with these names are replaced; empty input gives empty output.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        probability = sigmoid(
            _build_ngram_matrix(words).times(model.weights) + model.offset
        )
        return struct_array(
            {**surface_counts(texts, words), "probability": probability}
        )

    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    fails_base_rules = (n_words < thresholds.min_words) | (
        100 * n_repeated > thresholds.max_repeat_percent * n_words
    )
    passes_all_rules = ~fails_base_rules & (
        col("probability") >= thresholds.min_probability
    )
    docs_with_metrics = with_struct_fields(
        docs, apply_text_kernel(compute_metrics, f"{COUNTS_SCHEMA}, probability double")
    )
    return docs_with_metrics.withColumns(
        {"base_failed": fails_base_rules, "kept": passes_all_rules}
    )


def fit_ngram_regression(sample: Sample, steps: int) -> NgramRegression:
    """Fit an L2-regularised logistic regression, then calibrate it with Platt scaling on the held-out rows."""
    ngram_matrices = [
        _build_ngram_matrix(TokenizedTexts(batch.values))
        for batch in sample.batches(BATCH_BYTES)
    ]
    if not ngram_matrices:
        return NgramRegression(np.zeros(NUM_BUCKETS, np.float32), 0.0)
    batch_starts = np.cumsum(
        [len(batch.labels) for batch in sample.batches(BATCH_BYTES)]
    )[:-1]
    is_holdout = np.arange(1, len(sample.labels) + 1) % CALIBRATION_STRIDE == 0

    def compute_margins(params: np.ndarray) -> np.ndarray:
        return (
            np.concatenate([matrix.times(params[:-1]) for matrix in ngram_matrices])
            + params[-1]
        )

    def penalised_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = _log_loss(
            compute_margins(params), sample.labels, sample.weights * ~is_holdout
        )
        gradient = L2_PENALTY * params
        gradient[:-1] += sum(
            map(
                HashedNgramMatrix.transposed_times,
                ngram_matrices,
                np.split(residuals, batch_starts),
            )
        )
        gradient[-1] += residuals.sum()
        return loss + L2_PENALTY * float(params @ params) / 2, gradient

    params = minimize(penalised_loss, np.zeros(NUM_BUCKETS + 1, np.float32), steps)
    slope, intercept = fit_platt_scaling(
        compute_margins(params)[is_holdout],
        sample.labels[is_holdout],
        sample.weights[is_holdout],
    )
    return NgramRegression(slope * params[:-1], slope * float(params[-1]) + intercept)


def fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept mapping ``margins`` to log odds (Platt, 1999). Return (1, 0) if a class is absent."""
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    if not n_positive or not n_negative:
        return 1.0, 0.0
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])

    def calibration_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = _log_loss(design_matrix @ params, targets, weights)
        return loss, residuals @ design_matrix

    return tuple(minimize(calibration_loss, np.zeros(2), CALIBRATION_STEPS).tolist())


def _log_loss(
    margins: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the weighted cross-entropy loss and its gradient with respect to the margins."""
    return weights @ (np.logaddexp(0, margins) - targets * margins), weights * (
        sigmoid(margins) - targets
    )


def _build_ngram_matrix(words: TokenizedTexts) -> HashedNgramMatrix:
    return HashedNgramMatrix(words, CHAR_NGRAMS, word_pairs=True)
