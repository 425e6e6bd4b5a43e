"""Size-limited, stratified sampling of labelled texts for classifier training."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from cardwarden.llm.texts import byte_lengths, slice_by_size, sanitize_text
from cardwarden.storage.scratch import materialize, tidy

CLASSES = (0, 1)

# Oversample each class by this factor in Spark, then truncate to the exact row and byte limits.
OVERSAMPLING_FACTOR = 2.0


class Sample(NamedTuple):
    """Labelled ``values``, deterministically shuffled. ``weights`` have mean 1 and restore the class distribution."""

    values: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    def part(self, row_slice: slice) -> "Sample":
        """Return a contiguous slice of the sample."""
        return Sample(
            self.values[row_slice], self.labels[row_slice], self.weights[row_slice]
        )

    def batches(self, batch_bytes: int) -> Iterator["Sample"]:
        """Split a sample of texts into batches of about ``batch_bytes`` bytes."""
        return map(self.part, slice_by_size(byte_lengths(self.values), batch_bytes))

    def prior_logit(self) -> float:
        """Return the log odds of label 1, smoothed to stay finite, or 0 for an empty sample."""
        return float(
            np.log(
                (self.weights @ self.labels + 0.5)
                / (self.weights @ (1 - self.labels) + 0.5)
            )
        )


def deterministic_uniform(salt: str, *columns: str | Column) -> Column:
    """Hash ``salt`` and ``columns`` to a uniform value in [0, 1) for reproducible sampling."""
    return shiftrightunsigned(xxhash64(lit(salt), *columns), 11) / float(1 << 53)


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    value: Column,
    max_rows: int,
    max_bytes: float = float("inf"),
) -> Sample:
    """Collect ``value`` for at most ``max_rows`` labelled documents whose full texts total at most ``max_bytes``.

    ``labels`` has columns ``doc_id`` and ``label``. Each class gets half of each limit, so the minority class is well
    represented. Labels other than 0 and 1, null ids and ids with conflicting labels are ignored, and rows are
    deduplicated. The sample does not depend on how the inputs are partitioned.
    """
    spark = docs.sparkSession
    valid_labels = labels.select("doc_id", col("label").cast("int")).where(
        col("label").isin(*CLASSES)
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .where(col("label").isin(*CLASSES))
    )
    doc_sizes = docs.groupBy("doc_id").agg(
        F.max(octet_length(sanitize_text())).alias("size")
    )
    max_class_rows = max_rows // len(CLASSES)
    max_class_bytes = max_bytes / len(CLASSES)
    with tidy(spark):
        candidates = consistent_labels.join(doc_sizes, "doc_id").where(
            col("size") <= max_class_bytes
        )
        candidates = materialize(
            candidates.withColumn("draw", deterministic_uniform("training", "doc_id"))
        )
        class_stats = (
            candidates.groupBy("label").agg(count("*"), F.sum("size")).collect()
        )
        class_samples = [
            _sample_class(candidates, *stats, max_class_rows, max_class_bytes)
            for stats in class_stats
        ]
    if not class_samples:
        return Sample(
            docs.limit(0).select(value).toArrow()[0].combine_chunks(),
            np.zeros(0),
            np.zeros(0),
        )
    sampled_labels = broadcast(spark.createDataFrame(pa.concat_tables(class_samples)))
    sampled_docs = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .withColumn("value", value)
        .drop("text")
    )
    table = sampled_docs.dropDuplicates(["doc_id"]).toArrow().sort_by("draw")
    weights = table["weight"].to_numpy()
    return Sample(
        table["value"].combine_chunks(),
        table["label"].to_numpy(),
        weights / weights.mean(),
    )


def _sample_class(
    candidates: DataFrame,
    label: float,
    n_rows: int,
    n_bytes: int,
    max_rows: int,
    max_bytes: float,
) -> pa.Table:
    """Sample one class by taking rows in ascending ``draw`` order, up to the row and byte limits."""
    expected_rows = min(max_rows, n_rows * max_bytes / max(n_bytes, 1))
    oversampled = candidates.where(
        (col("label") == label)
        & (col("draw") < OVERSAMPLING_FACTOR * (expected_rows + 10) / n_rows)
    )
    sample = oversampled.orderBy("draw").limit(max_rows).toArrow()
    sample = sample.filter(
        np.cumsum(sample["size"].to_numpy(), dtype=np.int64) <= max_bytes
    )
    return sample.drop_columns("size").append_column(
        "weight", pa.array(np.full(len(sample), n_rows / len(sample)))
    )
