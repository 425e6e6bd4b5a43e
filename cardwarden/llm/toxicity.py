"""Toxicity classifier that jointly trains averaged subword embeddings and a linear softmax layer.

See Joulin, Grave, Bojanowski and Mikolov, "Bag of tricks for efficient text classification" (2017). A word's embedding
is the sum of its character n-gram vectors, so an unseen misspelling is embedded close to the original word.
"""

from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardwarden.llm.arrays import sigmoid
from cardwarden.llm.bags import NUM_BUCKETS, HashedNgramMatrix
from cardwarden.llm.texts import (
    WHITESPACE,
    TokenizedTexts,
    apply_text_kernel,
    sanitize_text,
)
from cardwarden.llm.training import CLASSES, Sample, draw_sample

CHAR_NGRAMS = range(3, 6)

# These characters replace letters in obfuscated spellings, so they are not treated as separators.
OBFUSCATION_CHARS = "$*@"
SEPARATORS = (
    WHITESPACE
    + "".join(char for char in punctuation if char not in OBFUSCATION_CHARS).encode()
)

BATCH_BYTES = 1 << 19
MIN_STEPS = 60
EMBEDDING_LEARNING_RATE = 60.0
OUTPUT_LEARNING_RATE = 0.1

MIN_LEARNING_RATE_SCALE = 0.0005
WORD_PSEUDOCOUNT = 20
TEXT_PSEUDOCOUNT = 5
MAX_LOG_RATIO = 3.0


@dataclass(frozen=True)
class SubwordClassifier:
    """Model parameters: an embedding per n-gram bucket, plus ``output`` weights and ``bias`` for (non-toxic, toxic)."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def folded(self) -> tuple[np.ndarray, float]:
        """Return equivalent per-bucket weights and an intercept. A binary softmax needs only the logit difference."""
        return self.embeddings @ (self.output[1] - self.output[0]), float(
            self.bias[1] - self.bias[0]
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 16 << 20,
    dimensions: int = 8,
    epochs: int = 8,
) -> SubwordClassifier:
    """Train on the documents that have a ``label`` in ``labels``: 1 for toxic, 0 for non-toxic.

    Collects at most ``max_rows`` untruncated texts totalling at most ``max_bytes``. Fitting uses about seven times
    their size in memory. If there are no valid labels, the model scores every text 0.5.
    """
    return fit_subword_classifier(
        draw_sample(docs, labels, sanitize_text(), max_rows, max_bytes),
        dimensions,
        epochs,
    )


def score_toxicity(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, without a shuffle.

    The score depends only on the text, which is never truncated, so duplicates score the same. Null texts and texts
    with no tokens are scored from the bias alone. An existing ``score`` is replaced. Empty input gives empty output.
    """
    weights, intercept = model.folded()
    return docs.withColumn(
        "score",
        apply_text_kernel(
            lambda texts: sigmoid(
                _build_ngram_matrix(texts).times(weights) + intercept
            ),
            "double",
        ),
    )


def fit_subword_classifier(
    sample: Sample, dimensions: int, epochs: int
) -> SubwordClassifier:
    """Jointly fit the embeddings, output weights and bias by minimising cross-entropy with mini-batch AdaGrad."""
    rng = np.random.default_rng(0)
    output = rng.normal(
        scale=dimensions**-0.5, size=(len(CLASSES), dimensions)
    ).astype(np.float32)
    bias = np.array([0, sample.prior_logit()])
    model = SubwordClassifier(
        np.zeros((NUM_BUCKETS, dimensions), np.float32), output, bias
    )
    batches = [
        (_build_ngram_matrix(batch.values), batch)
        for batch in sample.batches(BATCH_BYTES)
    ]
    if not batches:
        return model
    learning_rates = EMBEDDING_LEARNING_RATE * _learning_rate_scales(batches)
    embedding_sq_grad_sum = np.full(NUM_BUCKETS, 1e-6, np.float32)
    output_sq_grad_sum = 1e-6
    bias_sq_grad_sum = 1e-6
    for step in range(max(epochs * len(batches), MIN_STEPS)):
        features, batch = batches[step % len(batches)]
        weights, intercept = model.folded()
        errors = batch.weights * (
            sigmoid(features.times(weights) + intercept) - batch.labels
        )

        # The two classes have opposite errors, so one sparse product gives the gradients for both.
        bucket_grad = features.transposed_times(errors)
        active_buckets = np.flatnonzero(bucket_grad)
        signs = np.array([-1, 1], np.float32)
        output_grad = np.outer(
            signs, bucket_grad[active_buckets] @ model.embeddings[active_buckets]
        )
        bias_grad = signs * errors.sum()
        embedding_grad = np.outer(bucket_grad[active_buckets], signs @ output)

        embedding_sq_grad_sum[active_buckets] += np.square(embedding_grad).sum(axis=1)
        output_sq_grad_sum += np.square(output_grad).sum()
        bias_sq_grad_sum += np.square(bias_grad).sum()
        model.embeddings[active_buckets] -= (
            embedding_grad
            * (
                learning_rates[active_buckets]
                / np.sqrt(embedding_sq_grad_sum[active_buckets])
            )[:, None]
        )
        output -= OUTPUT_LEARNING_RATE * output_grad / np.sqrt(output_sq_grad_sum)
        bias -= OUTPUT_LEARNING_RATE * bias_grad / np.sqrt(bias_sq_grad_sum)
    return model


def _learning_rate_scales(
    batches: list[tuple[HashedNgramMatrix, Sample]],
) -> np.ndarray:
    """Return per-bucket learning rate multipliers based on how strongly term and document frequency indicate toxicity.

    Only a few words make a text toxic. With a uniform learning rate, the model would overfit to the other words.
    """
    term_counts, doc_counts = np.zeros((2, len(CLASSES), NUM_BUCKETS), np.float32)
    for features, batch in batches:
        for buckets, label in zip(features.buckets_by_text(), batch.labels.astype(int)):
            np.add.at(term_counts[label], buckets, np.float32(1))
            doc_counts[label, buckets] += 1
    return (
        np.square(
            _scaled_log_ratio(term_counts, WORD_PSEUDOCOUNT)
            * _scaled_log_ratio(doc_counts, TEXT_PSEUDOCOUNT)
        )
        + MIN_LEARNING_RATE_SCALE
    )


def _scaled_log_ratio(counts: np.ndarray, pseudocount: int) -> np.ndarray:
    """Return each bucket's toxic to non-toxic log ratio, smoothed by ``pseudocount``, scaled and clipped to [0, 1]."""
    class_proportions = (counts.sum(axis=1, keepdims=True) + 1) / (
        counts.sum() + len(CLASSES)
    )
    non_toxic, toxic = counts / class_proportions + pseudocount
    return np.clip(np.log(toxic / non_toxic) / MAX_LOG_RATIO, 0, 1)


def _build_ngram_matrix(texts: pa.Array) -> HashedNgramMatrix:
    return HashedNgramMatrix(TokenizedTexts(texts, SEPARATORS, lower=True), CHAR_NGRAMS)
