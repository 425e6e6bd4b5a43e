"""Exact substring deduplication: remove passages that occur in an earlier document, using suffix automata.

A window is a fixed number of consecutive words. It is a duplicate if it also occurs in a document with a smaller id.
Matching every document against every corpus shard would be quadratic, so each window is routed to a single shard:

1. A window's anchor is its minimizer: the shorter word n-gram with the lowest hash. An anchor's owner is the first
   document that has it as an anchor. Equal windows have the same anchor, so an owner's windows are not duplicates.
2. The owners' passages form the reference. They are partitioned into shards of bounded size, with one automaton each.
3. Other passages are streamed through their owner's automaton. A match that covers a full window is a duplicate.

A window missing from its owner may still occur in another earlier document, where it also failed to match. These few
windows are retried with the full window as the anchor until none remain. Hashes are used only for routing; matching
compares the actual words.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    expr,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
)

from cardwarden.llm.arrays import (
    interval_mask,
    flatten_lists,
    reduce_windows,
    list_array,
    lengths_to_offsets,
    row_indices,
    row_sums,
    run_offsets,
    struct_array,
    window_hashes,
    window_starts,
)
from cardwarden.llm.sieve import left_join_with_prefilter, prefilter_by_keys
from cardwarden.llm.storing import materialize_aggregate
from cardwarden.llm.suffix_automaton import SuffixAutomaton
from cardwarden.llm.texts import (
    TokenizedTexts,
    chunks,
    map_chunks,
    apply_text_kernel,
    string_array,
    unique_column_name,
    with_struct_fields,
)
from cardwarden.operators.joins import (
    choose_join_strategy,
    join_dimension,
    coalesce_to_input_size,
    choose_partition_count,
)
from cardwarden.storage.scratch import materialize, tidy

# A document segment (a row of ``stretches``) is keyed by doc_id and base, its word offset in the document. The variant
# is a hash of the full text and distinguishes different texts that share an id.
SEGMENT_KEYS = ["doc_id", "variant", "base"]
ANCHORS_SCHEMA = (
    "doc_id long, variant int, base int, first int, n_windows int, anchor long"
)
PASSAGES_SCHEMA = "doc_id long, variant int, base int, n_words int, site long, is_reference boolean, text string"
MATCH_RUNS_SCHEMA = (
    "doc_id long, variant int, base int, n_words int, is_repeat boolean, text string"
)
RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"

# Long owner documents are split across shards in parts (sites) of this many words.
SITE_WORDS = 8192

# A shard's candidate passages are salted into lanes, each holding this many shards' worth of words.
SHARDS_PER_LANE = 5

# Maximum number of automata to broadcast. Above this, each automaton is sent only to the lanes of its own shard.
MAX_BROADCAST_SHARDS = 8


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_words: int = 100_000
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are compared exactly, ignoring the whitespace between them, against the original input rather than the
    deduplicated text. Adds ``n_words``, ``n_removed`` and ``removed_spans`` (maximal ranges of removed word indices,
    end exclusive), replacing input columns with those names. Repeats within a single document are kept. Null text
    becomes an empty string, rows with a null id are excluded from matching and keep their text, and duplicate rows get
    identical results. Texts are never truncated, and empty input gives empty output.

    Each task holds one automaton of about ``shard_words`` words, or at most ``MAX_BROADCAST_SHARDS`` serialized ones.
    """
    key_col = unique_column_name(docs, "row_key")
    repeats_col = unique_column_name(docs, "repeats")
    key_fields = [
        col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("variant"),
    ]
    segments = docs.select(*key_fields, lit(0).alias("base"), "text").where(
        "doc_id IS NOT NULL"
    )
    with tidy(docs.sparkSession) as keep:
        spans = _find_repeated_spans(segments, window, shard_words).groupBy(
            struct("doc_id", "variant").alias(key_col)
        )
        spans = keep(
            coalesce_to_input_size(
                spans.agg(collect_set(struct("base", "n_words")).alias(repeats_col))
            )
        )
    joined = left_join_with_prefilter(
        docs.withColumn(key_col, struct(*key_fields)), spans, key_col
    )
    return with_struct_fields(
        joined,
        apply_text_kernel(_remove_repeated_spans, RESULT_SCHEMA, col(repeats_col)),
    ).drop(key_col, repeats_col)


def _find_repeated_spans(
    stretches: DataFrame, window: int, shard_words: int
) -> DataFrame:
    anchor_words, span_dfs = (window + 1) // 2, []
    while not span_dfs or not stretches.isEmpty():
        with tidy(stretches.sparkSession) as keep:
            match_runs = keep(
                _match_passages(
                    _route_passages(stretches, window, anchor_words),
                    window,
                    shard_words,
                )
            )
        span_dfs.append(match_runs.where("is_repeat"))
        stretches = match_runs.where("NOT is_repeat").select(*SEGMENT_KEYS, "text")
        anchor_words = window
    return reduce(DataFrame.union, span_dfs)


def _route_passages(stretches: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Group windows whose anchor occurs in multiple documents into passages, each routed to one owner ``site``."""
    with tidy(stretches.sparkSession) as keep:
        anchors = materialize(
            map_chunks(
                stretches,
                partial(_find_anchor_runs, window, anchor_words),
                ANCHORS_SCHEMA,
            )
        )
        owners = anchors.groupBy("anchor").agg(
            F.min("doc_id").alias("owner"),
            F.max("doc_id").alias("last"),
            min_by(expr(f"first DIV {SITE_WORDS}"), "doc_id").alias("part"),
        )
        shared_anchors = materialize_aggregate(
            owners.where("owner < last").drop("last")
        )
        run = expr(
            "struct(first, n_windows, xxhash64(owner, part) AS site, doc_id = owner AS is_reference)"
        )
        runs = join_dimension(
            prefilter_by_keys(anchors, shared_anchors, "anchor"),
            shared_anchors,
            ["anchor"],
        )
        runs = keep(
            coalesce_to_input_size(
                runs.groupBy(*SEGMENT_KEYS).agg(
                    sort_array(collect_set(run)).alias("runs")
                )
            )
        )
    joined = prefilter_by_keys(stretches, runs, "doc_id").join(
        runs.hint(choose_join_strategy(runs)), SEGMENT_KEYS
    )
    return materialize(
        map_chunks(joined, partial(_build_passages, window), PASSAGES_SCHEMA)
    )


def _match_passages(passages: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Build suffix automata from the reference passages and match the remaining passages against them."""
    reference_words = (
        passages.where("is_reference").agg(F.sum("n_words")).first()[0] or 0
    )
    n_shards = reference_words // shard_words + 1
    sharded = passages.withColumn("shard", pmod("site", lit(n_shards)))
    reference = sharded.where("is_reference")
    candidates = sharded.where("NOT is_reference")
    shards = (
        reference.select("shard", "text")
        .repartition(choose_partition_count(reference), "shard")
        .groupBy("shard")
    )
    automata = shards.applyInArrow(_build, "shard long, automaton binary")

    if n_shards <= MAX_BROADCAST_SHARDS:
        broadcast_automata = passages.sparkSession.sparkContext.broadcast(
            dict(automata.collect())
        )
        sorted_candidates = candidates.select(
            "shard", *SEGMENT_KEYS, "text"
        ).sortWithinPartitions("shard")
        return sorted_candidates.mapInArrow(
            partial(_match_by_shard, window, broadcast_automata), MATCH_RUNS_SCHEMA
        )

    n_lanes = ceil(F.sum("n_words") / (SHARDS_PER_LANE * shard_words)).alias("n_lanes")
    skewed_shards = materialize_aggregate(
        candidates.groupBy("shard").agg(n_lanes).where("n_lanes > 1")
    )
    replicas = join_dimension(automata, skewed_shards, ["shard"], "left").selectExpr(
        "shard AS copied_shard",
        "explode(sequence(0L, coalesce(n_lanes, 1) - 1)) AS lane",
        "automaton",
    )
    salted_candidates = join_dimension(
        candidates, skewed_shards, ["shard"], "left"
    ).selectExpr(
        "shard",
        "pmod(xxhash64(doc_id, base), coalesce(n_lanes, 1)) AS lane",
        *SEGMENT_KEYS,
        "text",
    )
    cogrouped = salted_candidates.groupBy("shard", "lane").cogroup(
        replicas.groupBy("copied_shard", "lane")
    )
    return cogrouped.applyInArrow(
        lambda lane, replica: _match_lane(window, lane, replica), MATCH_RUNS_SCHEMA
    )


def _find_anchor_runs(
    window: int, anchor_words: int, stretches: pa.RecordBatch
) -> dict:
    """Find runs of consecutive windows that share an anchor."""
    words = TokenizedTexts(stretches["text"])
    starts = window_starts(words.offsets, window)
    anchors = reduce_windows(
        window_hashes(words.hashes(), anchor_words),
        window - anchor_words + 1,
        np.minimum,
    )[starts]
    rows = words.rows()[starts]
    run_bounds = run_offsets(anchors, rows)
    run_starts = run_bounds[:-1]
    return {
        **{name: stretches[name].take(rows[run_starts]) for name in SEGMENT_KEYS},
        "first": (starts[run_starts] - words.offsets[rows[run_starts]]).astype(
            np.int32
        ),
        "n_windows": np.diff(run_bounds).astype(np.int32),
        "anchor": anchors[run_starts].view(np.int64),
    }


def _build_passages(window: int, stretches: pa.RecordBatch) -> dict:
    """Merge adjacent runs with the same ``site`` and ``is_reference`` values, and extract their text."""
    runs, offsets = flatten_lists(stretches["runs"])
    word_offsets, n_windows, sites, is_reference = (
        np.asarray(field) for field in runs.flatten()
    )
    rows = row_indices(np.diff(offsets))
    window_offsets = lengths_to_offsets(n_windows)
    merged_bounds = run_offsets(
        rows, sites, is_reference, word_offsets - window_offsets[:-1]
    )
    starts = merged_bounds[:-1]
    n_words = np.diff(window_offsets[merged_bounds]) + window - 1
    spans, texts = _extract_excerpts(
        stretches,
        TokenizedTexts(stretches["text"]),
        rows[starts],
        word_offsets[starts],
        n_words,
    )
    return {
        **spans,
        "site": sites[starts],
        "is_reference": is_reference[starts],
        "text": pa.array(texts, pa.string()),
    }


def _extract_excerpts(
    stretches: pa.RecordBatch,
    words: TokenizedTexts,
    rows: np.ndarray,
    word_offsets: np.ndarray,
    n_words: np.ndarray,
) -> tuple[dict, list[bytes]]:
    """Return the document positions and text of the given word spans."""
    spans = {
        "doc_id": stretches["doc_id"].take(rows),
        "variant": stretches["variant"].take(rows),
        "base": (stretches["base"].to_numpy()[rows] + word_offsets).astype(np.int32),
        "n_words": n_words.astype(np.int32),
    }
    starts = words.offsets[rows] + word_offsets
    return spans, [
        words.data[start:end]
        for start, end in zip(words.starts[starts], words.ends[starts + n_words - 1])
    ]


def _build(shard: pa.Table) -> pa.Table:
    automaton = SuffixAutomaton.of(TokenizedTexts(shard["text"].combine_chunks()))
    return pa.table({"shard": shard["shard"][:1], "automaton": [automaton.pack()]})


def _match_by_shard(
    window: int, automata: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        for start, end in pairwise(run_offsets(shard_ids)):
            yield from _find_match_runs(
                window, automata.value[shard_ids[start]], batch[start:end]
            )


def _match_lane(window: int, lane: pa.Table, replica: pa.Table) -> pa.Table:
    serialized = replica["automaton"][0].as_py()
    results = [
        runs
        for batch in lane.combine_chunks().to_batches()
        for runs in _find_match_runs(window, serialized, batch)
    ]
    return pa.Table.from_batches(results) if results else pa.table({})


def _find_match_runs(
    window: int, serialized: bytes, passages: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Split passages into maximal runs of matched or unmatched windows. Only unmatched runs retain their text."""
    automaton = SuffixAutomaton.unpack(serialized)
    for chunk in chunks(passages.columns):
        words = TokenizedTexts(passages["text"][chunk])
        starts = window_starts(words.offsets, window)
        is_repeat = automaton.matching_statistics(words)[starts + window - 1] >= window
        rows = words.rows()[starts]
        run_bounds = run_offsets(is_repeat, rows)
        run_starts = run_bounds[:-1]
        word_offsets = starts[run_starts] - words.offsets[rows[run_starts]]
        n_words = np.diff(run_bounds) + window - 1
        spans, texts = _extract_excerpts(
            passages[chunk], words, rows[run_starts], word_offsets, n_words
        )
        texts = pa.array(texts, pa.string(), mask=is_repeat[run_starts])
        yield pa.record_batch(
            {**spans, "is_repeat": is_repeat[run_starts], "text": texts}
        )


def _remove_repeated_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Remove the words in the repeated spans, along with their trailing whitespace."""
    words = TokenizedTexts(texts)
    spans, offsets = flatten_lists(repeats)
    span_rows = row_indices(np.diff(offsets))
    starts = words.offsets[span_rows] + spans.field("base").to_numpy()
    is_removed = interval_mask(
        starts, starts + spans.field("n_words").to_numpy(), len(words.ids)
    )

    run_bounds = run_offsets(is_removed, words.rows())
    starts = run_bounds[:-1][is_removed[run_bounds[:-1]]]
    ends = run_bounds[1:][is_removed[run_bounds[:-1]]]
    rows = np.searchsorted(words.offsets, starts, side="right") - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.bounds[rows + 1]
    )
    output_ranges = zip(
        np.append(0, byte_ends), np.append(words.starts[starts], len(words.data))
    )
    span_offsets = np.searchsorted(starts, words.offsets)
    output_bounds = (
        words.bounds
        - lengths_to_offsets(byte_ends - words.starts[starts])[span_offsets]
    )
    removed_spans = struct_array(
        {"start": starts - words.offsets[rows], "end": ends - words.offsets[rows]}
    )
    return struct_array(
        {
            "text": string_array(
                b"".join(words.data[start:end] for start, end in output_ranges),
                output_bounds,
            ),
            "n_words": words.counts,
            "n_removed": row_sums(ends - starts, span_offsets),
            "removed_spans": list_array(removed_spans, span_offsets),
        }
    )
