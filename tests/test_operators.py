"""Tests for the generic operators, including inputs with heavily skewed keys."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id
from cardwarden.operators.constraints import (
    find_duplicate_keys,
    find_orphan_keys,
    find_type_violations,
    find_width_violations,
)
from cardwarden.operators.graph import connected_components, find_nearest_sources
from cardwarden.operators.joins import (
    find_hot_keys,
    choose_join_strategy,
    join_dimension,
)
from cardwarden.operators.sequences import (
    assign_ids,
    compute_rolling_sums,
    with_preceding_max,
)
from cardwarden.operators.shaping import conform_to_schema, with_defaults
from cardwarden.schemas import AMOUNT, DAY, TIME, build_schema
from cardwarden.storage import files
from cardwarden.storage.scratch import materialize
from tests.support.frames import (
    at,
    to_multiset,
    day,
    create_df,
    get_physical_plan,
    settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN NULL ELSE id % 5000 END AS key"
    return spark.range(30_000, numPartitions=8).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, skewed, how):
    dimension_df = spark.range(0, 4000, 2).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS label"
    )
    expected_df = skewed.join(dimension_df, "key", how)
    assert to_multiset(
        join_dimension(skewed, dimension_df, ["key"], how), *expected_df.columns
    ) == to_multiset(expected_df)


@pytest.mark.parametrize("in_one_file", [False, True])
def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, as_if_large, skewed, in_one_file
):
    duplicates_df = (
        materialize(skewed.coalesce(1)).select("key")
        if in_one_file
        else skewed.select("key")
    )
    dimension_df = spark.range(5000).selectExpr("id AS key", "-id AS label")
    with settings(spark, {**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": "32"}):
        joined_df = join_dimension(duplicates_df, dimension_df, ["key"], "left")
        rows_per_partition = Counter(
            partition_id
            for partition_id, _ in joined_df.select(
                spark_partition_id(), "label"
            ).collect()
        )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert sum(rows_per_partition.values()) == 30_000
    assert max(rows_per_partition.values()) < 30_000 / 6


def test_uniform_distribution_has_no_hot_keys(spark):
    assert find_hot_keys(spark.range(30_000), ["id"]) is None


def test_join_strategy_depends_on_estimated_size(spark):
    materialized_df = materialize(spark.range(20_000))
    size_bytes = files.estimate_input_bytes(materialized_df)
    for threshold, strategy in (
        (size_bytes, "broadcast"),
        (size_bytes - 1, "shuffle_hash"),
        (size_bytes // 9, "merge"),
        (-1, "merge"),
    ):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}):
            assert choose_join_strategy(materialized_df) == strategy


def test_ids_are_consecutive_across_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = assign_ids(
            spark.range(5000).selectExpr("(id * 7919) % 5000 AS place"),
            ["place"],
            start=101,
        )
    assert to_multiset(numbered_df) == to_multiset(
        (position, position + 101) for position in range(5000)
    )


def test_preceding_max_carries_across_partition_boundaries(as_if_large, skewed):
    df = skewed.where("key IS NOT NULL").selectExpr(
        "key", "id", "id + hash(id) % 9000 AS value"
    )
    max_by_key, expected = {}, []
    for key, row_id, value in sorted(to_multiset(df)):
        expected.append((row_id, max_by_key.get(key)))
        max_by_key[key] = max(value, max_by_key.get(key, value))
    assert to_multiset(
        with_preceding_max(df, ["key"], ["id"], {"best": col("value")}), "id", "best"
    ) == to_multiset(expected)


def test_rolling_sum_bounds_are_inclusive_at_microsecond_precision(spark):
    start = at("1969-12-31 23:00:00")
    timestamps = sorted(
        {
            start + timedelta(seconds=30 * n, microseconds=us)
            for n in range(250)
            for us in (0, n % 3 - 1)
        }
    )
    expected = [
        (
            "k",
            window_end,
            sum(
                window_end - timedelta(seconds=60) <= ts <= window_end
                for ts in timestamps
            ),
        )
        for window_end in timestamps
    ]
    events_df = create_df(
        spark,
        "key string, time timestamp_ntz, n long",
        [("k", ts, 1) for ts in timestamps],
    )
    assert to_multiset(
        compute_rolling_sums(events_df, ["key"], "time", 60, ["n"])
    ) == to_multiset(expected)


@pytest.fixture
def graph(spark):
    """Return the edges of a test graph as a list and as a DataFrame.

    The graph has a 600-node chain with a 41-node cycle attached to its midpoint, a star with
    300 leaves and an isolated pair. It includes a duplicate edge and a self-loop.
    """
    chain = [(n, n + 1) for n in range(599)]
    cycle = [(1000 + n, 1000 + (n + 1) % 41) for n in range(41)] + [(300, 1000)]
    star = [(2000, 2001 + n) for n in range(300)]
    edges = chain + cycle + star + [(3000, 3001), (3001, 3000), (5, 5)]
    return edges, create_df(spark, "node long, neighbour long", edges)


def test_connected_components_of_long_chains_and_stars(graph):
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(graph[1]).collect():
        nodes_by_component[component].add(node)
    expected = [{3000, 3001}, set(range(2000, 2301)), {*range(600), *range(1000, 1041)}]
    assert sorted(nodes_by_component.values(), key=len) == expected


def test_nearest_sources_match_breadth_first_search_on_long_chains(spark, graph):
    edges, edges_df = graph
    seeds = [(0, "b"), (0, "c"), (100, "a"), (2007, "s"), (9999, "alone")]
    nearest_by_node, frontier = {}, [(0, source, node) for node, source in seeds]
    while frontier:
        reached = {
            node: (hops, source)
            for hops, source, node in sorted(frontier, reverse=True)
            if node not in nearest_by_node
        }
        nearest_by_node |= reached
        bidirectional_edges = (pair for edge in edges for pair in (edge, edge[::-1]))
        frontier = [
            (reached[src][0] + 1, reached[src][1], dst)
            for src, dst in bidirectional_edges
            if src in reached
        ]
    result_df = find_nearest_sources(
        edges_df, create_df(spark, "node long, source string", seeds)
    )
    assert to_multiset(result_df) == to_multiset(
        (node, *nearest) for node, nearest in nearest_by_node.items()
    )


def test_constraint_checks_report_violating_values(spark):
    df = create_df(
        spark,
        "key string, amt string",
        [("a", "1"), ("a", "1"), ("a", "x"), ("ёёё", None), (None, "1e99")],
    )
    parent_df = create_df(spark, "name string", [("ёёё",), (None,)])
    assert to_multiset(find_duplicate_keys(df, ["key"])) == to_multiset([("a", 3, 2)])
    assert to_multiset(find_orphan_keys(df, "key", parent_df, "name")) == to_multiset(
        [("a", 3)]
    )
    assert to_multiset(find_width_violations(df, 3)) == to_multiset(
        [("amt", "1e99", 4, 3, 1)]
    )
    assert to_multiset(
        find_type_violations(df, build_schema(amt=AMOUNT))
    ) == to_multiset([("amt", "x", 1), ("amt", "1e99", 1)])


def test_type_violations_report_values_that_load_as_null(spark):
    df = create_df(
        spark,
        "amt string, at string",
        [("1046,40", "2024-03"), (" 1", "2024-03-01 10:00:00"), (None, None)],
    )
    assert to_multiset(
        find_type_violations(df, build_schema(amt=AMOUNT, at=TIME))
    ) == to_multiset([("amt", " 1", 1), ("at", "2024-03", 1)])


def test_conforms_by_position_and_applies_defaults_to_missing_columns(spark):
    df = create_df(spark, "a string, b string", [("2024-01-02", None)])
    conformed_df = conform_to_schema(
        df, build_schema(since=DAY, amt=AMOUNT), by_position=True
    )
    assert to_multiset(
        with_defaults(conformed_df, {"amt": lit(1), "flag": lit(0)})
    ) == to_multiset([(day("2024-01-02"), None, 0)])
