"""Connected components over integer node ids, with each component labeled by its smallest id.

Duplicate clusters have a small diameter, so contracting the edges within each task converges in two or three
iterations. A long chain needs a number of iterations logarithmic in its length. Each iteration is materialized to
shared storage, so losing an executor costs only one iteration.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

from cardwarden.llm.storing import materialize_aggregate, materialize_compacted
from cardwarden.operators.joins import join_dimension

FOREST_SCHEMA = "node long, parent long"

# Number of Arrow batches of edges that a task contracts at a time.
BATCHES_PER_MERGE = 100


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of an in-memory edge list and the smallest id in each node's component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[parents]


def components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the two-column ``edges``, omitting component roots."""
    forest = edges.toDF("node", "parent").mapInArrow(_contract_edges, FOREST_SCHEMA)
    for iteration in count():
        # Partition edges by their larger endpoint to avoid skew: each contraction emits at most one edge per node,
        # and none for the root of a large component.
        partitioned = forest.repartition(
            xxhash64("node", lit(iteration))
        ).sortWithinPartitions("node", "parent")
        forest = materialize_compacted(
            partitioned.mapInArrow(_contract_edges, FOREST_SCHEMA)
        )
        endpoints = forest.selectExpr(
            "stack(2, node, parent, false, parent, NULL, true) AS (node, parent, has_child)"
        )
        is_unconverged = expr(
            "min(parent) < max(parent) OR (count(parent) > 0 AND any(has_child)) AS is_unsettled"
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("parent").alias("component"), is_unconverged
        )
        nodes = materialize_aggregate(nodes.where("component IS NOT NULL"))
        unconverged = nodes.where("is_unsettled").selectExpr(
            "node AS parent", "component"
        )
        if unconverged.isEmpty():
            return nodes.drop("is_unsettled")
        with_grandparents = join_dimension(forest, unconverged, ["parent"], "left")
        forest = with_grandparents.selectExpr(
            "node", "coalesce(component, parent) AS parent"
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of edges with one edge from every non-root node to the smallest id in its local component."""
    while chunk := list(islice(batches, BATCHES_PER_MERGE)):
        nodes, roots = find_component_roots(
            *(column.to_numpy() for column in pa.Table.from_batches(chunk).columns)
        )
        yield pa.record_batch({"node": nodes, "parent": roots}).filter(nodes != roots)
