"""Iterative mean propagation over a bipartite graph, without reshuffling the edges on each iteration.

Edges are split into blocks of bounded size, and each side's nodes into the same number of partitions (the ``home``
columns). In each step, edge blocks compute partial sums and node partitions aggregate them, so only one array is
shuffled per (edge block, node partition) pair.
"""

from collections.abc import Callable
from functools import partial
from math import ceil

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from cardwarden.operators import bipartite_tasks as tasks
from cardwarden.operators.bipartite_tasks import (
    EDGE_BLOCKS_SCHEMA,
    NODE_PARTITIONS_SCHEMA,
    MESSAGES_SCHEMA,
    VALUES_SCHEMA,
)
from cardwarden.operators.joins import find_hot_keys
from cardwarden.session import run_concurrently
from cardwarden.storage.scratch import materialize, tidy

# Blocks shrink from the maximum size so that every core gets one, but not below the minimum.
MAX_EDGES_PER_BLOCK = 1_500_000
MIN_EDGES_PER_BLOCK = 100_000

# Checkpoint the sums at this interval to limit recomputation after an executor failure.
ITERATIONS_PER_CHECKPOINT = 3

# Pickle the task functions by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(tasks)


def propagate_means(
    pairs: DataFrame,
    seeds: DataFrame,
    iterations: int,
    seed_weight: float,
    edges_per_block: int = MAX_EDGES_PER_BLOCK,
) -> DataFrame:
    """Return the ``degree`` and final ``value`` of each right ``node`` in ``pairs`` (two non-null string columns).

    A left node starts at 1 if it is in the single-column ``seeds``, otherwise at 0. Each iteration sets right nodes
    to their neighbour mean, then left nodes to ``seed_weight * initial value + (1 - seed_weight) * neighbour mean``.
    Duplicate pairs and seeds count once.
    """
    spark = pairs.sparkSession
    with tidy(spark) as keep:
        edges = materialize(pairs.toDF("node_0", "node_1").distinct())
        parts = _choose_num_partitions(edges, edges_per_block)
        blocks = _build_edge_blocks(edges, parts)
        left, right = run_concurrently(
            spark,
            partial(_build_node_partitions, blocks, 0, seeds, parts),
            partial(_build_node_partitions, blocks, 1, seeds.limit(0), parts),
        )
        static_dfs = (
            left.drop("nodes"),
            right.drop("nodes"),
            _orient_edge_blocks(blocks, 0, parts),
            _orient_edge_blocks(blocks, 1, parts),
        )
        left_partitions, right_partitions, edges_to_left, edges_to_right = (
            cached_dfs
        ) = [_repartition_by_id(df, parts).persist() for df in static_dfs]
        cogroup = partial(_cogroup_partitions, parts)
        try:
            values = (
                _repartition_by_id(left.drop("nodes"), parts)
                .groupBy("part")
                .applyInArrow(tasks.send_seeds, MESSAGES_SCHEMA)
            )
            sums = cogroup(edges_to_right, values, tasks.send_sums)
            for iteration in range(1, iterations):
                values = cogroup(right_partitions, sums, partial(tasks.send_means, 0.0))
                sums = cogroup(edges_to_left, values, tasks.send_sums)
                values = cogroup(
                    left_partitions, sums, partial(tasks.send_means, seed_weight)
                )
                sums = cogroup(edges_to_right, values, tasks.send_sums)
                if (
                    iteration % ITERATIONS_PER_CHECKPOINT == 0
                    and iteration < iterations - 1
                ):
                    sums = materialize(sums)
            return keep(
                cogroup(
                    _repartition_by_id(right, parts),
                    sums,
                    tasks.list_means,
                    VALUES_SCHEMA,
                )
            )
        finally:
            for df in cached_dfs:
                df.unpersist()


def _choose_num_partitions(edges: DataFrame, edges_per_block: int) -> int:
    """Return enough partitions to bound the block size, rounded up so the last wave of tasks uses every core."""
    num_edges = edges.count()
    cores = edges.sparkSession.sparkContext.defaultParallelism
    min_partitions = max(ceil(num_edges / edges_per_block), 1)
    return max(
        min_partitions,
        min(num_edges // MIN_EDGES_PER_BLOCK, ceil(min_partitions / cores) * cores),
    )


def _build_edge_blocks(edges: DataFrame, parts: int) -> DataFrame:
    """Partition edges by left node to keep messages small. Edges of hot nodes are spread across all blocks."""
    hot_keys = find_hot_keys(edges, ["node_0"]) if parts > 1 else None
    partition_columns = {
        f"home_{side}": _partition_id(f"node_{side}", parts) for side in (0, 1)
    }
    block_id = (
        when(hot_keys.is_hot, col("home_1")).otherwise(col("home_0"))
        if hot_keys
        else col("home_0")
    )
    partitioned_edges = _repartition_by_id(
        edges.withColumns(partition_columns).withColumn("block", block_id),
        parts,
        "block",
    )
    return materialize(
        partitioned_edges.groupBy("block").applyInArrow(
            tasks.pack_block, EDGE_BLOCKS_SCHEMA
        )
    )


def _build_node_partitions(
    blocks: DataFrame, side: int, seeds: DataFrame, parts: int
) -> DataFrame:
    block_nodes = blocks.where(f"side = {side} AND home IS NOT NULL").selectExpr(
        "home AS part", "block", "nodes", "degrees"
    )
    keyed_seeds = seeds.toDF("node").withColumn("part", _partition_id("node", parts))
    return materialize(
        _cogroup_partitions(
            parts,
            _repartition_by_id(block_nodes, parts),
            keyed_seeds,
            tasks.pack_home,
            NODE_PARTITIONS_SCHEMA,
        )
    )


def _orient_edge_blocks(blocks: DataFrame, side: int, parts: int) -> DataFrame:
    """Direct each block's edges towards ``side``, from the node indices in ``sources`` to those in ``slots``."""
    endpoints = _repartition_by_id(
        blocks.where("home IS NULL").selectExpr(
            "block AS part", "side", "slots", "counts"
        ),
        parts,
    )
    target_columns = (
        expr(f"first({name}) FILTER (WHERE side = {side}) AS {name}")
        for name in ("slots", "counts")
    )
    return endpoints.groupBy("part").agg(
        expr(f"first(slots) FILTER (WHERE side != {side}) AS sources"), *target_columns
    )


def _cogroup_partitions(
    parts: int,
    placed: DataFrame,
    sent: DataFrame,
    task: Callable,
    schema: str = MESSAGES_SCHEMA,
) -> DataFrame:
    """Repartition ``sent`` to match ``placed``, cogroup them by ``part`` and apply ``task`` to each group."""
    cogrouped = placed.groupBy("part").cogroup(
        _repartition_by_id(sent, parts).groupBy("part")
    )
    return cogrouped.applyInArrow(lambda local, received: task(local, received), schema)


def _repartition_by_id(df: DataFrame, parts: int, id_column: str = "part") -> DataFrame:
    return df.repartitionById(parts, col(id_column))


def _partition_id(node_column: str, parts: int) -> Column:
    return pmod(xxhash64(node_column), lit(parts)).cast("int")
