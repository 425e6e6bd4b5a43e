"""Interpretable quality scoring with an additive model over surface features of the full text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardwarden.llm.additive_model import AdditiveModel, fit_additive_model
from cardwarden.llm.arrays import struct_array
from cardwarden.llm.surface import surface_features
from cardwarden.llm.texts import apply_text_kernel
from cardwarden.llm.training import draw_sample


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    cycles: int = 80,
    pairs: int = 8,
) -> AdditiveModel:
    """Train on up to ``max_rows`` documents that have a ``label`` in ``labels`` (1 for good, 0 for bad).

    Features are computed on the executors, so no text is collected. Boosting makes ``cycles`` passes over the features,
    then over the ``pairs`` strongest interactions. With no usable labels, the model scores every document 0.5.
    """
    feature_names = surface_features(pa.array([""]))
    feature_schema = ", ".join(f"{name} double" for name in feature_names)
    sample = draw_sample(
        docs,
        labels,
        apply_text_kernel(
            lambda texts: struct_array(surface_features(texts)), feature_schema
        ),
        max_rows,
    )
    features = {name: sample.values.field(name).to_numpy() for name in feature_names}
    return fit_additive_model(
        features, sample.labels, sample.weights, sample.prior_logit(), cycles, pairs
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a ``score`` column with the probability that the text is good quality. Requires no shuffle.

    The score depends only on the text, which is never truncated, so duplicates get the same score. Null text is treated
    as empty, an existing ``score`` column is replaced, and empty input produces empty output.
    """

    def predict_probabilities(texts: pa.Array) -> np.ndarray:
        return model.probabilities(surface_features(texts))

    return docs.withColumn("score", apply_text_kernel(predict_probabilities, "double"))
