"""Connected components and multi-source shortest paths on an undirected ``node``, ``neighbour`` edge list.

Each iteration is written to the shared checkpoint directory, which truncates the lineage and limits recomputation
after an executor failure to one iteration.
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from cardwarden.operators.joins import join_dimension
from cardwarden.session import run_concurrently
from cardwarden.storage.scratch import materialize, materialize_if_large

# Path doubling might never terminate on a cycle. This limit is high enough to span any real chain.
MAX_DOUBLINGS = 40


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its connected ``component``.

    Uses randomised contraction: each node picks the minimum of itself and its neighbours, under a per-iteration hash,
    as its representative, and nodes with the same representative merge. Even a chain shrinks by a constant factor, so
    the iteration count is logarithmic in the component size and the edge count never grows (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    contractions = []
    edges = materialize(_deduplicate_edges(edges))
    while not edges.isEmpty():
        node_rank, neighbour_rank = (
            f"struct(xxhash64({len(contractions)}, {endpoint}), {endpoint} AS name)"
            for endpoint in ("node", "neighbour")
        )
        representatives = materialize_if_large(
            _symmetrize_edges(edges)
            .groupBy("node")
            .agg(expr(f"min(least({node_rank}, {neighbour_rank})).name AS leader"))
        )
        contractions.append(representatives)
        partly_relabelled = join_dimension(edges, representatives, ["node"]).selectExpr(
            "neighbour AS node", "leader AS neighbour"
        )
        edges = materialize(
            _deduplicate_edges(
                join_dimension(partly_relabelled, representatives, ["node"]).selectExpr(
                    "leader AS node", "neighbour"
                )
            )
        )

    labels = edges.toDF("node", "component")
    for representatives in reversed(contractions):
        joined = join_dimension(
            representatives,
            labels.withColumnRenamed("node", "leader"),
            ["leader"],
            "left",
        )
        labels = joined.selectExpr("node", "coalesce(component, leader) AS component")
    return labels


def find_nearest_sources(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``seeds``, its minimum ``hops`` and the smallest ``source`` at that distance.

    ``seeds`` maps a ``node`` to a ``source`` label. In each iteration, nodes whose best path just improved propagate
    it to their neighbours. Shortcut edges are added concurrently by path doubling, so the number of iterations
    needed to traverse a chain is logarithmic in its length.
    """
    links = materialize(
        _symmetrize_edges(_deduplicate_edges(edges)).selectExpr("*", "1L AS length")
    )
    shortcuts = links
    best_paths = _select_best_per_node(
        seeds.selectExpr("node", "0L AS hops", "source", "true AS is_improved")
    )
    for iteration in count():
        candidates = join_dimension(
            links, best_paths.where("is_improved"), ["node"]
        ).selectExpr(
            "neighbour AS node", "hops + length AS hops", "source", "is_improved"
        )
        best_paths, shortcuts = run_concurrently(
            edges.sparkSession,
            partial(
                materialize,
                _select_best_per_node(
                    best_paths.withColumn("is_improved", lit(False)).unionByName(
                        candidates
                    )
                ),
            ),
            partial(
                _build_shortcut_edges, shortcuts if iteration < MAX_DOUBLINGS else None
            ),
        )
        if best_paths.where("is_improved").isEmpty():
            return best_paths.drop("is_improved")
        if shortcuts is not None:
            links = links.unionByName(shortcuts)


def _select_best_per_node(candidates: DataFrame) -> DataFrame:
    """Select the best path for each node. Ties keep the existing path, so it is not propagated again."""
    best = F.min(struct("hops", "source", "is_improved")).alias("best")
    return candidates.groupBy("node").agg(best).select("node", "best.*")


def _build_shortcut_edges(links: DataFrame | None) -> DataFrame | None:
    """Return shortcuts that bypass the degree-2 nodes in ``links`` (at most one each), or None if there are none."""
    if links is None:
        return None
    endpoint = struct("neighbour", "length")
    adjacency = links.groupBy("node").agg(
        F.count("*").alias("degree"),
        F.min(endpoint).alias("a"),
        F.max(endpoint).alias("b"),
    )
    shortcuts = materialize(
        adjacency.where("degree = 2 AND a.neighbour != b.neighbour").selectExpr(
            "stack(2, a.neighbour, b.neighbour, b.neighbour, a.neighbour) AS (node, neighbour)",
            "a.length + b.length AS length",
        )
    )
    return None if shortcuts.isEmpty() else shortcuts


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.selectExpr(
        "least(node, neighbour)", "greatest(node, neighbour)"
    ).toDF("node", "neighbour")
    return canonical_edges.where("node != neighbour").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, neighbour, neighbour, node)").toDF(
        "node", "neighbour"
    )
