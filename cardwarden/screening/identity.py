"""Identity resolution for client records that share a passport or phone.

Clients are never joined pairwise. The graph's nodes are the passports and phones shared by multiple clients, and a
client whose passport and phone are both shared is the edge between the two. A phone that appears in a million
records is therefore a single node, and the graph contains only the few clients that connect one group to another.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
)

from cardwarden.operators.graph import connected_components, find_nearest_sources
from cardwarden.operators.joins import join_dimension
from cardwarden.operators.shaping import drop_null_rows
from cardwarden.screening.blacklist import with_blacklist_status
from cardwarden.storage.scratch import materialize

_IDENTIFIER_COLUMNS = ("passport_num", "phone")


def find_identity_clusters(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return each client's cluster ID (the smallest client ID), cluster size and count of blacklisted members."""
    client_identifiers = _with_shared_identifiers(clients, blacklist)
    client_nodes = client_identifiers.withColumn(
        "node", coalesce(*_IDENTIFIER_COLUMNS, concat(lit("client:"), "client_id"))
    )
    members = materialize(
        join_dimension(
            client_nodes,
            connected_components(_build_identifier_edges(client_identifiers)),
            ["node"],
            "left",
        ).selectExpr("client_id", "is_listed", "coalesce(component, node) AS component")
    )
    clusters = members.groupBy("component").agg(
        F.min("client_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        count_if("is_listed").alias("listed_clients"),
    )
    return join_dimension(members, clusters, ["component"]).drop(
        "component", "is_listed"
    )


def compute_blacklist_link_distance(
    clients: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Return blacklisted clients and those linked to them, with the ``hops`` to the nearest blacklisted client."""
    client_identifiers = _with_shared_identifiers(clients, blacklist)
    blacklisted = client_identifiers.where("is_listed")
    non_blacklisted = client_identifiers.where("NOT is_listed")
    reachable_nodes = find_nearest_sources(
        _build_identifier_edges(client_identifiers),
        _map_clients_to_nodes(blacklisted).withColumnRenamed("client_id", "source"),
    )
    nearest_sources = (
        join_dimension(
            _map_clients_to_nodes(non_blacklisted), reachable_nodes, ["node"]
        )
        .groupBy("client_id")
        .agg(
            expr(
                "min(struct(int(hops + 1) AS hops, source AS source_client_id)) AS nearest"
            )
        )
    )
    zero_hop_clients = blacklisted.selectExpr(
        "client_id", "0 AS hops", "client_id AS source_client_id"
    )
    return zero_hop_clients.unionByName(
        nearest_sources.select("client_id", "nearest.*")
    )


def _with_shared_identifiers(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return clients with ``is_listed``, replacing shared identifiers with node names and all others with null."""
    client_identifiers = with_blacklist_status(
        clients.select("client_id", *_IDENTIFIER_COLUMNS), blacklist
    )
    for column in _IDENTIFIER_COLUMNS:
        shared_values = (
            clients.where(f"{column} != ''").groupBy(column).count().where("count > 1")
        )
        nodes = shared_values.selectExpr(
            column, f"concat('{column}:', {column}) AS node"
        )
        client_identifiers = (
            join_dimension(client_identifiers, nodes, [column], "left")
            .drop(column)
            .withColumnRenamed("node", column)
        )
    return materialize(
        client_identifiers.select("client_id", "is_listed", *_IDENTIFIER_COLUMNS)
    )


def _map_clients_to_nodes(client_identifiers: DataFrame) -> DataFrame:
    return drop_null_rows(
        client_identifiers.select(
            "client_id", explode(array(*_IDENTIFIER_COLUMNS)).alias("node")
        ),
        "node",
    )


def _build_identifier_edges(client_identifiers: DataFrame) -> DataFrame:
    return (
        drop_null_rows(client_identifiers, *_IDENTIFIER_COLUMNS)
        .select(*_IDENTIFIER_COLUMNS)
        .toDF("node", "neighbour")
    )
