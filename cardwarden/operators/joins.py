"""Join a large, possibly skewed fact table to a dimension table of any size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from cardwarden.storage.files import (
    has_shuffle,
    estimate_input_bytes,
    preserves_file_order,
    find_source_relation,
)
from cardwarden.storage.scratch import is_within_broadcast_threshold, materialize

# Hot keys are detected from a sample. Sampling affects only the partitioning, never which rows are returned.
SAMPLE_FRACTION = 0.01
MIN_SAMPLE_ROWS = 10
MAX_HOT_KEYS = 256

# Salts are hash-partitioned, so an even load needs many more salt buckets than a small cluster has tasks.
MIN_SALT_BUCKETS = 128

BYTES_PER_TASK = 16 * 1024 * 1024

# A broadcast uses about 100 bytes per row, regardless of file compression. Tiny inputs skip the row count.
MAX_BROADCAST_ROWS = 400_000
SKIP_COUNT_MAX_BYTES = 2 * 1024 * 1024

SALT = "_salt"
BROADCAST = "broadcast"


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of a join or window key, with methods to salt each into ``salts`` buckets."""

    is_hot: Column
    salts: int

    def spread(self, facts: DataFrame) -> DataFrame:
        """Distribute rows with hot keys across the salt buckets, and assign salt 0 to all other rows.

        A retried task must partition its rows the same way, so the salt is never random. Rows read directly from
        files are salted round-robin. Other rows have no stable order, so they are salted by a hash of their
        values and input partition id, which also splits up exact duplicates.
        """
        salt_source = (
            monotonically_increasing_id()
            if preserves_file_order(facts)
            else F.hash(spark_partition_id(), "*")
        )
        salt = pmod(salt_source, lit(self.salts)).cast("int")
        return facts.withColumn(SALT, when(self.is_hot, salt).otherwise(0))

    def repeat(self, dimension: DataFrame) -> DataFrame:
        """Replicate rows with hot keys once per salt bucket so that they match all the salted fact rows."""
        max_salt = when(self.is_hot, self.salts - 1).otherwise(0)
        return dimension.withColumn(SALT, explode(sequence(lit(0), max_salt)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the most frequent values of ``keys``, including null, or None if there are no hot keys.

    Any undetected value is rare or accounts for under 1/256 of the rows, and is left to adaptive query execution.
    """
    hash_expr = "xxhash64({})".format(", ".join(f"`{key}`" for key in keys))
    key_counts = (
        df.select(*keys)
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy(expr(hash_expr))
        .count()
    )
    top_keys = (
        coalesce_to_input_size(key_counts)
        .where(col("count") >= MIN_SAMPLE_ROWS)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not top_keys:
        return None
    hot_hashes = ", ".join(f"{row[0]}L" for row in top_keys)
    return HotKeys(
        expr(f"{hash_expr} IN ({hot_hashes})"),
        max(get_shuffle_partitions(df), MIN_SALT_BUCKETS),
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(df: DataFrame) -> int:
    """Return the shuffle partition count, capped at the number of cores for small inputs."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        min(get_shuffle_partitions(df), cores)
        if is_within_broadcast_threshold(df)
        else get_shuffle_partitions(df)
    )


def estimate_partitions_from_size(df: DataFrame) -> int:
    """Estimate one partition per ``BYTES_PER_TASK`` read: at least one per core, up to the shuffle partition count."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return min(
        max(estimate_input_bytes(df) // BYTES_PER_TASK, cores),
        get_shuffle_partitions(df),
    )


def coalesce_to_input_size(aggregated_df: DataFrame) -> DataFrame:
    """Coalesce an aggregation to suit its input size, however many shuffle partitions are configured."""
    return aggregated_df.coalesce(estimate_partitions_from_size(aggregated_df))


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has one or a few rows per value of the join keys ``on``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``, and ``where`` is an additional join condition.
    Hot keys are detected in ``facts``, or in ``probe``, an optional superset that is cheaper to read.

    Uses a broadcast join if the dimension has few enough rows and is within the session's broadcast threshold,
    based on either its input size or its materialized size. Otherwise both sides are shuffled, and hot keys
    are salted to spread their rows across all partitions.
    """
    if _fits_broadcast(dimension):
        return _join(facts, broadcast(dimension), on, how, where)
    if not is_within_broadcast_threshold(dimension) and _fits_broadcast(facts):
        return _join(facts, dimension, on, how, where)
    materialized_dim = materialize(dimension)
    strategy = choose_join_strategy(materialized_dim)
    facts, hot_keys = (
        (facts, None) if strategy == BROADCAST else _probe_hot_keys(facts, on, probe)
    )
    if hot_keys is None:
        return _join(facts, materialized_dim.hint(strategy), on, how, where)
    return _join(
        hot_keys.spread(facts),
        hot_keys.repeat(materialized_dim).hint(strategy),
        [*on, SALT],
        how,
        where,
    ).drop(SALT)


def choose_join_strategy(materialized_dim: DataFrame) -> str:
    """Return the hint for the cheapest join strategy that fits in memory, given a materialized dimension's size.

    A shuffle hash join avoids sorting the facts. It is used when each partition is within the broadcast threshold.
    """
    if _fits_broadcast(materialized_dim):
        return BROADCAST
    return (
        "shuffle_hash"
        if is_within_broadcast_threshold(
            materialized_dim, shares=get_shuffle_partitions(materialized_dim)
        )
        else "merge"
    )


def _fits_broadcast(df: DataFrame) -> bool:
    return is_within_broadcast_threshold(df) and (
        estimate_input_bytes(df) <= SKIP_COUNT_MAX_BYTES
        or df.count() <= MAX_BROADCAST_ROWS
    )


def _probe_hot_keys(
    facts: DataFrame, on: Sequence[str], probe: DataFrame | None
) -> tuple[DataFrame, HotKeys | None]:
    """Find hot keys without recomputing a shuffle, by sampling the source relation or else the materialized facts."""
    keys_df = (facts if probe is None else probe).select(*on)
    if has_shuffle(keys_df) and (keys_df := find_source_relation(keys_df)) is None:
        keys_df = facts = materialize(facts)
    return facts, find_hot_keys(keys_df, on)


def _join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    key_aliases = {key: f"_partner_{key}" for key in on}
    keys_match = expr(
        " AND ".join(f"`{key}` = `{alias}`" for key, alias in key_aliases.items())
    )
    condition = keys_match if where is None else keys_match & where
    return facts.join(dimension.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
