"""Word segmentation on a relational lattice, using only built-in Spark functions.

Every substring up to a maximum length is joined to the piece table. The matches form the edges of the word's lattice,
and a higher-order aggregate runs the Viterbi recurrence over them: the best path to a position is found by extending
the best path to the start of each incoming edge and taking the cheapest result.

The scores of a byte-pair encoding (BPE) model are merge ranks, and summing them does not reproduce its segmentation.
Costs use the lexicographic semiring instead. A piece's cost is the list of merges that produce it, a path's cost is
the sorted union of its pieces' lists, and the smallest list is selected. That path applies the earliest merges, so it
matches greedy merging exactly.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    element_at,
    expr,
    get,
    least,
    lit,
    octet_length,
    sequence,
    shiftleft,
    sort_array,
    substring,
    transform,
)

from cardwarden.llm.piece_model import PieceModel

# A cost is a list of bit-packed entries (the ``marks`` column). From high to low bits: rank, end position, payload.
POSITION_SHIFT = 24
RANK_SHIFT = 40

# A piece has one entry per merge (payload: merged length), then a token entry with this flag (payload: token id).
# Token entries sort last and by position, so a path's cost ends with its token sequence.
CHOSEN_FLAG = 1 << 62
ID_BITS = 22


def build_piece_table(spark: SparkSession, model: PieceModel) -> DataFrame:
    """Return each ``piece`` reachable by merging, with its cost entries (``marks``) at the start of a word."""
    pieces, costs = [], []
    for piece, merges in model.derivations():
        merge_entries = [
            merge.rank << RANK_SHIFT | merge.end << POSITION_SHIFT | merge.length
            for merge in merges
        ]
        pieces.append(piece)
        costs.append(
            [
                *merge_entries,
                CHOSEN_FLAG | len(piece) << POSITION_SHIFT | model.ids[piece],
            ]
        )
    return spark.createDataFrame(pa.table({"piece": pieces, "marks": costs}))


def segment(
    words: DataFrame, keys: Sequence[str], pieces: DataFrame, model: PieceModel
) -> DataFrame:
    """Segment each ``word`` and return its identifying ``keys`` and token ``ids``. Runtime is quadratic in word length.

    Edges are not shuffled if ``words`` is partitioned by a subset of the keys. ``pieces`` is bounded by the model size.
    """
    max_piece_length = max(map(len, model.ids))
    starts = words.selectExpr(
        *keys, "word AS whole", "explode(sequence(0, length(word) - 1)) AS start"
    )
    suffixes = starts.selectExpr(
        *keys, "start", f"substring(whole, start + 1, {max_piece_length}) AS rest"
    )
    spans = suffixes.selectExpr("*", "explode(sequence(1, length(rest))) AS length")
    matched = spans.withColumn("piece", expr("substring(rest, 1, length)")).join(
        broadcast(pieces), "piece", "left"
    )

    # An out-of-vocabulary character still forms an edge. Keep the character for byte fallback.
    edge = expr(
        "struct(start + length AS end, start, marks, IF(marks IS NULL, piece, NULL) AS unknown)"
    )
    edges = matched.where("marks IS NOT NULL OR length = 1").select(
        *keys, edge.alias("edge")
    )
    lattices = edges.groupBy(*keys).agg(sort_array(collect_list("edge")).alias("edges"))
    return lattices.select(*keys, _viterbi(col("edges"), model).alias("ids"))


def _viterbi(edges: Column, model: PieceModel) -> Column:
    """Return the token ids on the lowest-cost path through ``edges``, which must be sorted by end position."""

    def relax_edge(best_costs: Column, edge: Column) -> Column:
        position_offset = shiftleft(edge["start"].cast("long"), POSITION_SHIFT)
        edge_cost = transform(
            coalesce(edge["marks"], _byte_fallback_marks(edge["unknown"], model)),
            lambda entry: entry + position_offset,
        )
        path_cost = sort_array(concat(best_costs[edge["start"]], edge_cost))
        return concat(
            F.slice(best_costs, 1, edge["end"]),
            array(least(get(best_costs, edge["end"]), path_cost)),
        )

    def extract_token_ids(best_costs: Column) -> Column:
        token_entries = F.filter(
            element_at(best_costs, -1), lambda entry: entry >= CHOSEN_FLAG
        )
        return transform(
            token_entries, lambda entry: (entry % (1 << ID_BITS)).cast("int")
        )

    return aggregate(
        edges,
        expr("CAST(array(array()) AS array<array<long>>)"),
        relax_edge,
        extract_token_ids,
    )


def _byte_fallback_marks(character: Column, model: PieceModel) -> Column:
    """Return one cost entry per byte of a character. The byte index is packed above the token id to preserve order."""

    def pack_entry(byte_index: Column) -> Column:
        byte = conv(substring(F.hex(character), 2 * byte_index + 1, 2), 16, 10).cast(
            "int"
        )
        return (
            lit(CHOSEN_FLAG | 1 << POSITION_SHIFT)
            + shiftleft(byte_index, ID_BITS)
            + lit(model.byte_ids)[byte]
        )

    return transform(sequence(lit(0), octet_length(character) - 1), pack_entry)
