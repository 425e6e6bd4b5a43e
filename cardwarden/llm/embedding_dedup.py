"""Embedding deduplication using an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

Unit vectors with a cosine similarity of at least ``t`` lie within ``epsilon = sqrt(2 - 2t)`` of each other, and an
orthogonal projection never increases that distance. Vectors are sorted by their cell in a grid of width epsilon on
the leading principal axes, then self-joined: intervals are split recursively, and a pair of intervals is pruned once
their bounding boxes are more than epsilon apart. Spark splits down to blocks, and each task recurses from there.

The join is exact, but the effectiveness of pruning depends on the data. Unless a few axes explain most of the
variance, little is pruned and the cost approaches quadratic in the number of distinct vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    floor,
    sequence,
    size,
    transform,
)

from cardwarden.llm.arrays import flatten_lists, matrix_to_list_array
from cardwarden.llm.components import components, find_component_roots
from cardwarden.llm.sieve import prefilter_by_keys
from cardwarden.llm.storing import materialize_aggregate, materialize_compacted
from cardwarden.operators.joins import (
    join_dimension,
    coalesce_to_input_size,
    choose_partition_count,
)
from cardwarden.operators.sequences import assign_ids

LINKED_VECTORS_SCHEMA = "original long, n_links long, root long"
PAIR_SIDES = ("first", "second")

NUM_GRID_AXES = 8
FANOUT = 16
LEAF_ROWS = 256

# Added to epsilon so that rounding errors in the projection cannot prune a true match.
FLOAT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Grid:
    """Grid parameters: orthonormal projection ``axes`` (one per column) and the cosine similarity ``threshold``."""

    axes: np.ndarray
    threshold: float

    @property
    def epsilon(self) -> float:
        """The maximum distance between matching unit vectors, also used as the cell width."""
        return float(np.sqrt(2 - 2 * self.threshold)) + FLOAT_TOLERANCE

    @property
    def rough_error(self) -> float:
        """The error bound of a float32 cosine similarity, which is precise enough to reject most pairs."""
        return (len(self.axes) + 2) * float(np.finfo(np.float32).eps)


class Interval(NamedTuple):
    """A contiguous range of vectors in grid order. ``places`` holds their task-local indices."""

    places: np.ndarray
    lengths: np.ndarray
    units: np.ndarray
    rough_units: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, embeddings: pa.Array, grid: Grid) -> "Interval":
        """Build an interval from all ``embeddings``, preserving their order."""
        unit_vectors = _normalize_vectors(embeddings, len(grid.axes))
        lengths = embeddings.value_lengths().to_numpy()
        positions = np.asfortranarray(unit_vectors @ grid.axes)
        return cls(
            np.arange(len(unit_vectors)),
            lengths,
            unit_vectors,
            unit_vectors.astype(np.float32),
            positions,
        )

    def halves(self) -> tuple["Interval", "Interval"]:
        """Split the interval at its midpoint."""
        return self.cut(len(self.places) // 2)

    def cut(self, index: int) -> tuple["Interval", "Interval"]:
        """Split the interval into the first ``index`` vectors and the rest."""
        return Interval(*(column[:index] for column in self)), Interval(
            *(column[index:] for column in self)
        )


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, block_rows: int = 4096
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

    Two vectors match if their double-precision cosine similarity is at least ``threshold``. ``n_links`` counts the
    other ids that match directly. ``component_id`` is the smallest id in the connected component, and that vector is
    marked ``kept``. Other columns are ignored. Duplicate rows count once and get the same result. A vector never
    matches if it is null, empty or zero, contains a null or non-finite value, or has a null id. Vectors of different
    dimensions never match each other. Empty input produces empty output.

    Identical vectors are collapsed into one weighted vector. Matches are counted and reduced to a spanning forest
    within each pair of blocks of ``block_rows`` vectors, so the pairs of a large cluster are never materialized.
    """
    rows = vectors.select(col("vec_id").cast("long"), "embedding")
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    valid_rows = rows.where(f"vec_id IS NOT NULL AND {is_valid}")
    weight = count_distinct("vec_id").alias("weight")
    distinct_vectors = materialize_aggregate(
        valid_rows.groupBy("embedding").agg(F.min("vec_id").alias("original"), weight)
    )
    matches = materialize_compacted(
        _grid_order_join(
            distinct_vectors,
            Grid(_principal_axes(distinct_vectors), threshold),
            block_rows,
        )
    )

    duplicate_vectors = distinct_vectors.where("weight > 1")
    duplicate_rows = join_dimension(
        prefilter_by_keys(valid_rows, duplicate_vectors, "embedding"),
        duplicate_vectors,
        ["embedding"],
    ).drop("embedding")
    result = join_dimension(
        rows.select("vec_id"),
        materialize_aggregate(duplicate_rows.dropDuplicates(["vec_id"])),
        ["vec_id"],
        "left",
    )
    clusters = components(matches.select("original", "root")).withColumnRenamed(
        "node", "original"
    )
    match_counts = (
        matches.groupBy("original")
        .agg(F.sum("n_links").alias("n_links"))
        .join(clusters, "original", "left")
    )
    result = join_dimension(
        result.withColumn("original", coalesce("original", "vec_id")),
        match_counts,
        ["original"],
        "left",
    )
    return result.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + coalesce(weight - 1, 0) AS n_links",
        "coalesce(component, original) AS component_id",
        "vec_id <=> coalesce(component, original) AS kept",
    )


def find_candidate_block_pairs(
    boxes: DataFrame, n_blocks: int, grid: Grid
) -> DataFrame:
    """Return block pairs ``first <= second`` whose bounding boxes (corners ``low``, ``high``) are within epsilon."""
    span = 1
    while span < n_blocks:
        span *= FANOUT
    pairs = boxes.sparkSession.range(1).selectExpr("id AS first", "id AS second")
    axes = range(grid.axes.shape[1])
    gaps = (
        f"greatest(first_low[{i}] - second_high[{i}], second_low[{i}] - first_high[{i}], 0)"
        for i in axes
    )
    is_within_epsilon = (
        expr(" + ".join(f"pow({gap}, 2)" for gap in gaps)) <= grid.epsilon**2
    )
    while span > 1:
        span //= FANOUT
        intervals = _merge_bounding_boxes(boxes, span, grid)
        for side in PAIR_SIDES:
            child_ids = explode(
                sequence(col(side) * FANOUT, col(side) * FANOUT + FANOUT - 1)
            )
            pairs = pairs.withColumn(side, child_ids).join(
                intervals.toDF(side, f"{side}_low", f"{side}_high"), side
            )
        pairs = materialize_compacted(
            pairs.where((col("first") <= col("second")) & is_within_epsilon).select(
                "first", "second"
            )
        )
    return pairs


def _grid_order_join(
    distinct_vectors: DataFrame, grid: Grid, block_rows: int
) -> DataFrame:
    def project(embeddings: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            _normalize_vectors(embeddings, len(grid.axes)) @ grid.axes
        )

    projected = distinct_vectors.withColumn(
        "position", arrow_udf(project, "array<double>")("embedding")
    )
    cell = transform("position", lambda coordinate: floor(coordinate / grid.epsilon))
    ordered = assign_ids(
        projected.withColumn("cell", cell),
        ["cell", "position", "original"],
        start=0,
        name="place",
    )
    boxes = _merge_bounding_boxes(
        ordered.selectExpr("place AS block", "position AS low", "position AS high"),
        block_rows,
        grid,
    )
    pairs = find_candidate_block_pairs(
        materialize_aggregate(boxes), -(-distinct_vectors.count() // block_rows), grid
    )

    members = ordered.selectExpr(
        f"place DIV {block_rows} AS block", "place", "original", "weight", "embedding"
    )
    blocks = materialize_compacted(
        members.groupBy("block").applyInArrow(
            _serialize_block, "block long, packed binary"
        )
    )
    for side in PAIR_SIDES:
        # Each pair is only a few bytes but takes seconds to process, so AQE must not coalesce these partitions.
        repartitioned = pairs.repartition(
            choose_partition_count(distinct_vectors), side
        )
        pairs = repartitioned.join(
            blocks.toDF(side, f"{side}_block").hint("merge"), side
        )
    return pairs.mapInArrow(partial(_join_blocks, grid), LINKED_VECTORS_SCHEMA)


def _merge_bounding_boxes(boxes: DataFrame, span: int, grid: Grid) -> DataFrame:
    """Merge every ``span`` consecutive bounding boxes into one."""
    axes = range(grid.axes.shape[1])
    low, high = (
        array(*(agg_fn(col(corner)[i]) for i in axes))
        for agg_fn, corner in ((F.min, "low"), (F.max, "high"))
    )
    return boxes.groupBy(expr(f"block DIV {span} AS block")).agg(
        low.alias("low"), high.alias("high")
    )


def _principal_axes(distinct_vectors: DataFrame) -> np.ndarray:
    """Compute the leading principal axes of all normalized vectors by aggregating per-partition moments."""
    width = distinct_vectors.agg(F.max(size("embedding"))).first()[0] or 1
    partial_moments = distinct_vectors.select("embedding").mapInArrow(
        partial(_compute_moments, width), "entry long, moment double"
    )
    sums = coalesce_to_input_size(
        partial_moments.groupBy("entry").agg(F.sum("moment").alias("moment"))
    ).toArrow()
    moments = np.zeros((width + 1, width + 1))
    moments.flat[sums["entry"].to_numpy()] = sums["moment"].to_numpy()
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / max(
        moments[0, 0], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :NUM_GRID_AXES].copy()


def _compute_moments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the count, sums and sums of products as the Gram matrix of the unit vectors with a 1 prepended."""
    moments = np.zeros((width + 1, width + 1))
    for batch in batches:
        augmented = np.column_stack(
            [np.ones(len(batch)), _normalize_vectors(batch["embedding"], width)]
        )
        moments += augmented.T @ augmented
    yield pa.record_batch({"entry": np.arange(moments.size), "moment": moments.ravel()})


def _normalize_vectors(embeddings: pa.Array, width: int) -> np.ndarray:
    """Return one L2-normalized, zero-padded row per vector. Rows are rescaled first so squaring cannot overflow."""
    values, offsets = flatten_lists(embeddings)
    matrix = np.zeros((len(embeddings), width))
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values.to_numpy()
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _serialize_block(members: pa.Table) -> pa.Table:
    """Serialize a block to one binary value that the JVM can join to many block pairs without deserializing it."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, members.schema) as writer:
        writer.write_table(members.sort_by("place"))
    return pa.table(
        {"block": members["block"][:1], "packed": [sink.getvalue().to_pybytes()]}
    )


def _join_blocks(
    grid: Grid, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the matched vectors of each block pair with their weighted match counts and local component roots."""
    for pair in (pair for batch in batches for pair in batch.to_struct_array()):
        first, second = (
            pa.ipc.open_stream(pair[f"{side}_block"].as_buffer()).read_all()
            for side in PAIR_SIDES
        )
        is_self_join = pair["first"] == pair["second"]
        members = first if is_self_join else pa.concat_tables([first, second])
        ids = members["original"].to_numpy()
        weights = members["weight"].to_numpy()
        interval = Interval.of(members["embedding"].combine_chunks(), grid)

        n_links = np.zeros(len(ids), np.int64)
        forest = [(ids[:0], ids[:0])]
        for src, dst in _find_similar_pairs(
            grid, *((interval, interval) if is_self_join else interval.cut(len(first)))
        ):
            np.add.at(n_links, src, weights[dst])
            np.add.at(n_links, dst, weights[src])
            forest.append(find_component_roots(src, dst))
        indices, roots = find_component_roots(*map(np.concatenate, zip(*forest)))
        yield pa.record_batch(
            {"original": ids[indices], "n_links": n_links[indices], "root": ids[roots]}
        )


def _find_similar_pairs(
    grid: Grid, first: Interval, second: Interval
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matching pairs whose lower index is in ``first`` and higher index is in ``second``."""
    low = first.positions.min(axis=0)
    high = first.positions.max(axis=0)
    gaps = np.maximum(
        np.maximum(
            low - second.positions.max(axis=0), second.positions.min(axis=0) - high
        ),
        0,
    )
    if first.places[0] >= second.places[-1] or gaps @ gaps > grid.epsilon**2:
        return
    if len(first.places) > max(len(second.places), LEAF_ROWS):
        for half in first.halves():
            yield from _find_similar_pairs(grid, half, second)
    elif len(second.places) > LEAF_ROWS:
        for half in second.halves():
            yield from _find_similar_pairs(grid, first, half)
    elif (
        first.rough_units @ second.rough_units.T
    ).max() >= grid.threshold - grid.rough_error:
        rows, columns = np.divmod(
            np.flatnonzero(first.units @ second.units.T >= grid.threshold),
            len(second.places),
        )
        is_match = (first.places[rows] < second.places[columns]) & (
            first.lengths[rows] == second.lengths[columns]
        )
        if is_match.any():
            yield first.places[rows[is_match]], second.places[columns[is_match]]
