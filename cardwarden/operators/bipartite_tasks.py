"""Executor-side functions that process one edge block or one node partition (``home``) of a bipartite graph.

The order of the nodes shared by a block and a partition is fixed up front, so messages carry values without node ids.
This module imports nothing from the package because it is pickled by value and sent to the executors.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

EDGE_BLOCKS_SCHEMA = "side int, block int, home int, nodes array<string>, degrees binary, slots binary, counts binary"
NODE_PARTITIONS_SCHEMA = "part int, nodes array<string>, degrees binary, seeds binary, slots binary, counts binary"
MESSAGES_SCHEMA = "part int, sender int, amounts binary"
VALUES_SCHEMA = "node string, degree long, value double"

_ARROW_TYPES = {
    "int": pa.int32(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}


def pack_block(edges: pa.Table) -> pa.Table:
    """Encode an edge block. Each side gets a row of its edges' local node indices and a row of nodes per partition."""
    rows = []
    for side in (0, 1):
        nodes, codes = _dictionary_encode(edges[f"node_{side}"])
        partition_ids = np.empty(len(nodes), np.int32)
        partition_ids[codes] = edges[f"home_{side}"].to_numpy()
        order, counts = np.argsort(partition_ids, kind="stable"), np.bincount(
            partition_ids
        )
        node_indices = np.argsort(order)[codes]
        nodes, degrees = nodes.take(order), np.bincount(node_indices)
        block_key = {"side": side, "block": edges["block"][0].as_py()}
        rows.append(
            block_key
            | {"slots": _pack_int32(node_indices), "counts": _pack_int32(counts)}
        )
        rows += (
            block_key
            | {
                "home": part,
                "nodes": nodes[span],
                "degrees": _pack_int32(degrees[span]),
            }
            for part, span in _partition_slices(counts)
        )
    return _to_arrow_table(rows, EDGE_BLOCKS_SCHEMA)


def pack_home(shares: pa.Table, seeds: pa.Table) -> pa.Table:
    """Encode a node partition: its nodes, their degrees and seed flags, and the local indices of each block's nodes."""
    if not len(shares):
        return _to_arrow_table([], NODE_PARTITIONS_SCHEMA)
    shares = shares.sort_by("block")
    nodes, node_indices = _dictionary_encode(pc.list_flatten(shares["nodes"]))
    arrays = {
        "degrees": np.bincount(node_indices, _unpack_array(shares["degrees"])),
        "seeds": pc.is_in(nodes, seeds["node"].combine_chunks()).to_numpy(
            zero_copy_only=False
        ),
        "slots": node_indices,
        "counts": np.bincount(
            shares["block"].to_numpy(), pc.list_value_length(shares["nodes"]).to_numpy()
        ),
    }
    packed = {name: _pack_int32(array) for name, array in arrays.items()}
    return _to_arrow_table(
        [{"part": shares["part"][0].as_py(), "nodes": nodes, **packed}],
        NODE_PARTITIONS_SCHEMA,
    )


def send_seeds(home: pa.Table) -> pa.Table:
    """Send each edge block the seed flags of its nodes."""
    return _build_messages(
        home, _unpack_array(home["seeds"]).astype(float)[_unpack_array(home["slots"])]
    )


def send_sums(block: pa.Table, values: pa.Table) -> pa.Table:
    """Sum the source ``values`` by target node within a block and send the partial sums to the target partitions."""
    return _build_messages(
        block,
        np.bincount(
            _unpack_array(block["slots"]),
            _unpack_messages(values)[_unpack_array(block["sources"])],
        ),
    )


def send_means(seed_weight: float, home: pa.Table, sums: pa.Table) -> pa.Table:
    """Send each edge block its updated node values: ``seed_weight * seed flag + (1 - seed_weight) * mean``."""
    values = seed_weight * _unpack_array(home["seeds"]) + (
        1 - seed_weight
    ) * _compute_means(home, sums)
    return _build_messages(home, values[_unpack_array(home["slots"])])


def list_means(home: pa.Table, sums: pa.Table) -> pa.Table:
    """Return the degree and neighbour mean of each node in a partition, as ``VALUES_SCHEMA`` rows."""
    degrees = _unpack_array(home["degrees"]).astype(np.int64)
    return pa.table(
        {
            "node": pc.list_flatten(home["nodes"]),
            "degree": degrees,
            "value": _compute_means(home, sums),
        }
    )


def _compute_means(home: pa.Table, sums: pa.Table) -> np.ndarray:
    return np.bincount(
        _unpack_array(home["slots"]), _unpack_messages(sums)
    ) / _unpack_array(home["degrees"])


def _build_messages(sender: pa.Table, amounts: np.ndarray) -> pa.Table:
    sender_id = sender["part"][0].as_py()
    slices = _partition_slices(_unpack_array(sender["counts"]))
    return _to_arrow_table(
        [
            {"part": part, "sender": sender_id, "amounts": amounts[span].tobytes()}
            for part, span in slices
        ],
        MESSAGES_SCHEMA,
    )


def _unpack_messages(messages: pa.Table) -> np.ndarray:
    return _unpack_array(messages.sort_by("sender")["amounts"], np.float64)


def _partition_slices(counts: np.ndarray) -> list[tuple[int, slice]]:
    ends = np.cumsum(counts)
    return [
        (int(part), slice(int(ends[part] - counts[part]), int(ends[part])))
        for part in np.flatnonzero(counts)
    ]


def _dictionary_encode(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    encoded = column.combine_chunks().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def _pack_int32(array: np.ndarray) -> bytes:
    return array.astype(np.int32).tobytes()


def _unpack_array(column: pa.ChunkedArray, kind: type = np.int32) -> np.ndarray:
    return np.concatenate([np.frombuffer(cell.as_buffer(), kind) for cell in column])


def _to_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    fields = (field.split() for field in schema.split(", "))
    return pa.table(
        {
            name: _to_arrow_array(
                [row.get(name) for row in rows], _ARROW_TYPES[type_name]
            )
            for name, type_name in fields
        }
    )


def _to_arrow_array(cells: list, kind: pa.DataType) -> pa.Array:
    """Build an Arrow array. List cells are concatenated because ``pa.array`` would convert them element by element."""
    if not cells or not pa.types.is_list(kind):
        return pa.array(cells, kind)
    lists = [pa.array([], kind.value_type) if cell is None else cell for cell in cells]
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, lists)], dtype=np.int32), pa.concat_arrays(lists)
    )
