"""Near-duplicate clustering using fast similarity sketches, LSH banding and exact verification of every match.

Texts that share a band hash to the same bucket. Only the connected components are needed, so the full set of pairs
in a bucket is never materialized:

1. Exact duplicates are removed up front and assigned to their canonical document's component at the end.
2. Each bucket member is compared with the member that has the smallest id. This resolves a cluster of any size in
   linear time.
3. If a bucket still spans several components, members outside the largest one are checked against all members in
   tiles of bounded size, using a similarity bound with no false negatives. Each returns its top few candidates.
   While a bucket has more candidates and still spans several components, this repeats with a larger quota.
"""

from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    sha2,
    unhex,
)

from cardwarden.llm.arrays import flatten_lists
from cardwarden.llm.components import components
from cardwarden.llm.sieve import left_join_with_prefilter, prefilter_by_keys
from cardwarden.llm.sketches import SimilarityConfig, are_similar, summarize
from cardwarden.llm.storing import materialize_aggregate, materialize_compacted
from cardwarden.llm.texts import apply_text_kernel, sanitize_text, unique_column_name
from cardwarden.operators.joins import SALT, find_hot_keys, join_dimension
from cardwarden.storage.scratch import materialize, tidy

SUMMARY_SCHEMA = "n_shingles long, buckets array<long>, parity array<long>"
CANDIDATE_PAIRS_SCHEMA = "bucket long, doc_id long, partner long, has_more boolean"
PAIR_KEYS = ["doc_id", "partner"]
TILE_KEYS = ["bucket", "tile_row", "tile_column"]

INITIAL_QUOTA = 4
QUOTA_GROWTH_FACTOR = 16


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_side: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row, ignoring other columns.

    ``component_id`` is the smallest id in a connected component of near duplicates, and that document is marked
    ``kept``. Texts are compared without truncation, and the threshold is inclusive. Texts that are null or have no
    words never match. Rows with a null id never match either, and are kept with a null component. Duplicate rows get
    the same result. Empty input produces empty output.

    On average, a task compares at most ``tile_side`` documents against ``tile_side`` others at a time.
    """
    summary = apply_text_kernel(partial(summarize, similarity), SUMMARY_SCHEMA).alias(
        "summary"
    )
    digest = unhex(sha2(sanitize_text(), 256)).alias("digest")
    summaries = docs.select(col("doc_id").cast("long"), digest, summary)
    summaries = materialize(summaries.select("doc_id", "digest", "summary.*"))

    valid_docs = summaries.where("doc_id IS NOT NULL AND n_shingles > 0")
    exact_duplicates = _find_duplicates_by_key(
        valid_docs.select("digest", "doc_id"), "digest"
    )
    exact_duplicates = materialize_aggregate(
        exact_duplicates.groupBy("doc_id").agg(F.min("partner").alias("partner"))
    )
    canonical_docs = join_dimension(
        valid_docs.select("doc_id", "buckets"),
        exact_duplicates.select("doc_id"),
        ["doc_id"],
        "left_anti",
    )
    members = materialize_compacted(
        _find_duplicates_by_key(
            canonical_docs.select(explode("buckets").alias("bucket"), "doc_id"),
            "bucket",
        )
    )
    clusters = _find_components(docs, summaries, members, similarity, tile_side)

    rows = join_dimension(
        summaries.select("doc_id", "n_shingles"), exact_duplicates, ["doc_id"], "left"
    )
    rows = join_dimension(
        rows.withColumn("node", coalesce("partner", "doc_id")),
        clusters,
        ["node"],
        "left",
    )
    labeled = rows.select(
        "doc_id", "n_shingles", coalesce("component", "node").alias("component_id")
    )
    return labeled.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the unmodified rows of ``docs`` that ``near_duplicate_groups`` keeps: the smallest id per cluster."""
    is_duplicate_col = unique_column_name(docs, "is_copy")
    with tidy(docs.sparkSession) as keep:
        duplicates = near_duplicate_groups(docs, similarity).where("NOT kept")
        duplicates = keep(
            duplicates.select("doc_id", lit(True).alias(is_duplicate_col))
        )
    return (
        left_join_with_prefilter(docs, duplicates, "doc_id")
        .where(col(is_duplicate_col).isNull())
        .drop(is_duplicate_col)
    )


def _find_duplicates_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Return rows that share their ``key`` with a smaller ``doc_id``, with the key's smallest id as ``partner``."""
    id_ranges = rows.groupBy(key).agg(
        F.min("doc_id").alias("partner"), F.max("doc_id").alias("last")
    )
    duplicate_keys = materialize_aggregate(
        id_ranges.where("partner < last").drop("last")
    )
    return join_dimension(
        prefilter_by_keys(rows, duplicate_keys, key), duplicate_keys, [key]
    ).where("doc_id > partner")


def _find_components(
    docs: DataFrame,
    summaries: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    tile_side: int,
) -> DataFrame:
    """Compute the connected components that would result from verifying every pair in every bucket."""
    checked_pairs = materialize_aggregate(members.select(*PAIR_KEYS).distinct())
    clusters = components(_verified(checked_pairs, docs, similarity))
    members, quota = members.drop("partner"), INITIAL_QUOTA
    while True:
        labeled = join_dimension(
            members, clusters.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
        )
        labeled = labeled.withColumn("component", coalesce("component", "doc_id"))
        unresolved_buckets = materialize_aggregate(
            _find_multi_component_buckets(labeled, tile_side)
        )
        if unresolved_buckets.isEmpty():
            return clusters
        tiles = _assign_tiles(
            join_dimension(labeled, unresolved_buckets, ["bucket"]), summaries, quota
        ).groupBy(*TILE_KEYS)
        candidate_pairs = materialize_compacted(
            tiles.applyInArrow(
                lambda tile: _generate_candidate_pairs(similarity, quota, tile),
                CANDIDATE_PAIRS_SCHEMA,
            )
        )
        new_pairs = materialize_aggregate(
            candidate_pairs.select(*PAIR_KEYS)
            .join(checked_pairs, PAIR_KEYS, "left_anti")
            .distinct()
        )
        matches = _verified(new_pairs, docs, similarity)
        if not matches.isEmpty():
            clusters = components(clusters.union(matches))

        oversized_buckets = unresolved_buckets.where(col("n_rows") > quota).select(
            "bucket"
        )
        truncated_buckets = (
            candidate_pairs.where("has_more").select("bucket").union(oversized_buckets)
        )
        if truncated_buckets.isEmpty():
            return clusters
        members = materialize_compacted(
            join_dimension(
                members, truncated_buckets.distinct(), ["bucket"], "left_semi"
            )
        )
        checked_pairs, quota = (
            checked_pairs.union(new_pairs),
            quota * QUOTA_GROWTH_FACTOR,
        )


def _verified(
    pairs: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter materialized ``pairs`` by exact set similarity. Only their texts are shuffled, and hot keys are salted."""
    joined = pairs
    for id_col, text_col in zip(PAIR_KEYS, ("text", "partner_text")):
        texts = docs.select(
            col("doc_id").cast("long").alias(id_col), col("text").alias(text_col)
        )
        texts = prefilter_by_keys(texts, pairs, id_col).dropDuplicates([id_col])
        hot_keys = find_hot_keys(pairs, [id_col])
        joined = (
            hot_keys.spread(joined)
            .join(hot_keys.repeat(texts), [id_col, SALT])
            .drop(SALT)
            if hot_keys
            else joined.join(texts, id_col)
        )
    is_match = apply_text_kernel(
        partial(are_similar, similarity), "boolean", sanitize_text("partner_text")
    )
    return materialize_compacted(joined.where(is_match).select(*PAIR_KEYS))


def _find_multi_component_buckets(labeled: DataFrame, tile_side: int) -> DataFrame:
    """Return buckets that span several components, with their ``largest`` component and tile grid dimensions.

    The grid is sized to compare members outside the largest component against all members.
    """
    sizes = labeled.groupBy("bucket", "component").agg(count("*").alias("size"))
    buckets = sizes.groupBy("bucket").agg(
        max_by("component", "size").alias("largest"),
        ceil((F.sum("size") - F.max("size")) / tile_side).alias("n_rows"),
        ceil(F.sum("size") / tile_side).alias("n_columns"),
    )
    return buckets.where("n_rows > 0")


def _assign_tiles(members: DataFrame, summaries: DataFrame, quota: int) -> DataFrame:
    """Replicate each member across its tile column, and each query member across its tile row as well.

    Query members are those outside the largest component. Only the first ``quota`` tile rows are generated.
    """
    bitmaps = summaries.select("doc_id", "n_shingles", "parity")
    with_tile_rows = members.join(bitmaps, "doc_id").selectExpr(
        "*",
        "IF(component = largest, NULL, pmod(xxhash64(doc_id), n_rows)) AS own_row",
        "pmod(xxhash64(doc_id), n_columns) AS own_column",
        f"explode(sequence(0L, least(n_rows, {quota}) - 1)) AS tile_row",
    )
    tile_column_expr = "explode(IF(tile_row = own_row, sequence(0L, n_columns - 1), array(own_column))) AS tile_column"
    return with_tile_rows.selectExpr("*", tile_column_expr).selectExpr(
        *TILE_KEYS,
        "component",
        *bitmaps.columns,
        "tile_row <=> own_row AS asks",
        "tile_column = own_column AS answers",
    )


def _generate_candidate_pairs(
    similarity: SimilarityConfig, quota: int, tile: pa.Table
) -> pa.Table:
    """For each query member, return up to ``quota`` candidates from other components that pass the bitmap filter."""
    # Sort so that a retried task generates the same candidates regardless of input order.
    tile = tile.sort_by("doc_id")
    ids, component_ids, sizes, is_query, is_target = (
        tile[name].to_numpy()
        for name in ("doc_id", "component", "n_shingles", "asks", "answers")
    )
    parity_words, offsets = flatten_lists(tile["parity"].combine_chunks())
    parity_words, widths = parity_words.to_numpy().view(np.uint64), np.diff(offsets)

    @cache
    def xor_fold_bitmaps(width: int) -> np.ndarray:
        bitmaps = np.zeros((len(tile), width), np.uint64)
        for member in np.flatnonzero(widths >= width):
            bitmaps[member] = np.bitwise_xor.reduce(
                parity_words[offsets[member] : offsets[member + 1]].reshape(-1, width)
            )
        return bitmaps

    candidate_pairs = []
    for query in np.flatnonzero(is_query):
        size_sums = sizes + sizes[query]
        passes_size_filter = similarity.is_reached(
            np.minimum(sizes, sizes[query]), size_sums
        )
        targets = np.flatnonzero(
            is_target & passes_size_filter & (component_ids != component_ids[query])
        )
        if len(targets):
            bitmaps = xor_fold_bitmaps(min(widths[query], widths[targets].min()))
            hamming_distances = np.bitwise_count(bitmaps[targets] ^ bitmaps[query]).sum(
                axis=1, dtype=np.int64
            )
            passes_bitmap_filter = similarity.is_reached(
                (size_sums[targets] - hamming_distances) // 2, size_sums[targets]
            )
            candidate_ids = ids[
                targets[passes_bitmap_filter][
                    np.argsort(hamming_distances[passes_bitmap_filter])
                ]
            ]
            candidate_pairs += [
                (ids[query], candidate_id, len(candidate_ids) > quota)
                for candidate_id in candidate_ids[:quota]
            ]

    query_ids, candidate_ids, has_more = (
        np.array(candidate_pairs, np.int64).reshape(-1, 3).T
    )
    pair_columns = {
        "doc_id": np.maximum(query_ids, candidate_ids),
        "partner": np.minimum(query_ids, candidate_ids),
    }
    return pa.table(
        {
            "bucket": pa.repeat(tile["bucket"][0], len(query_ids)),
            **pair_columns,
            "has_more": has_more > 0,
        }
    )
