"""Materialize narrow intermediate tables, such as ids and edges, when shuffle partitions are sized for full texts."""

from pyspark.sql import DataFrame

from cardwarden.operators.joins import (
    coalesce_to_input_size,
    estimate_partitions_from_size,
)
from cardwarden.storage.scratch import materialize


def materialize_aggregate(aggregated_df: DataFrame) -> DataFrame:
    """Coalesce an aggregation result, which has no remaining key skew, based on its input size and materialize it."""
    return materialize(coalesce_to_input_size(aggregated_df))


def materialize_compacted(df: DataFrame) -> DataFrame:
    """Compute ``df`` at full parallelism, then repartition its small output and materialize it as a few files."""
    return materialize(df.repartition(estimate_partitions_from_size(df)))
