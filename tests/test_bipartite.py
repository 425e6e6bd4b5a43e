"""Tests for block-wise mean propagation over a bipartite graph, against an edge-by-edge reference implementation."""

from collections import defaultdict
from statistics import fmean

import pytest

from cardwarden.operators import bipartite
from cardwarden.storage.scratch import materialize
from tests.support.frames import create_df

EDGE_SCHEMA = "node_0 string, node_1 string"


def test_blockwise_propagation_matches_reference(spark):
    edges = {(f"C{n % 301}", f"T{n * n % 97}") for n in range(900)} | {
        ("hot", f"T{n}") for n in range(5000)
    }
    seeds = ["hot", "C1", "C1", "C7", "unused"]
    cards_by_terminal = defaultdict(list)
    terminals_by_card = defaultdict(list)
    for card, terminal in edges:
        cards_by_terminal[terminal].append(card)
        terminals_by_card[card].append(terminal)
    card_scores = {card: float(card in seeds) for card in terminals_by_card}
    for _ in range(5):
        expected = {
            terminal: fmean(map(card_scores.get, neighbors))
            for terminal, neighbors in cards_by_terminal.items()
        }
        card_scores = {
            card: 0.2 * (card in seeds) + 0.8 * fmean(map(expected.get, neighbors))
            for card, neighbors in terminals_by_card.items()
        }

    edges_df = create_df(spark, EDGE_SCHEMA, sorted(edges) * 2)
    seeds_df = create_df(spark, "card string", zip(seeds))
    actual = bipartite.propagate_means(
        edges_df, seeds_df, iterations=5, seed_weight=0.2, edges_per_block=2000
    ).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (terminal, len(neighbors)) for terminal, neighbors in cards_by_terminal.items()
    )
    assert {row.node: row.value for row in actual} == pytest.approx(expected, abs=1e-12)


def test_hot_node_edges_are_distributed_across_blocks(spark):
    edges_df = materialize(
        spark.range(8000).selectExpr("'hot' AS node_0", "string(id) AS node_1")
    )
    block_sizes = (
        bipartite._build_edge_blocks(edges_df, 4)
        .where("side = 0 AND home IS NULL")
        .selectExpr("length(slots) / 4")
        .collect()
    )
    assert len(block_sizes) == 4 and all(1500 < size < 2500 for (size,) in block_sizes)


def test_empty_graph_returns_empty_result(spark):
    assert bipartite.propagate_means(
        create_df(spark, EDGE_SCHEMA, []),
        create_df(spark, "card string", [("C1",)]),
        2,
        0.2,
    ).isEmpty()
