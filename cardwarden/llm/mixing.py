"""Corpus sampling to match target mixture weights.

Targets are specified separately for each dimension, such as source, language and topic, although the dimensions
overlap. Raking (iterative proportional fitting) finds a sampling probability for each combination of their values
so that all targets are met at once.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, struct

from cardwarden.llm.arrays import struct_array
from cardwarden.llm.raking import (
    Targets,
    compute_rates_in_memory,
    compute_rates_distributed,
)
from cardwarden.llm.texts import (
    TokenizedTexts,
    hash_strings,
    apply_text_kernel,
    unique_column_name,
    with_struct_fields,
)
from cardwarden.llm.training import deterministic_uniform
from cardwarden.operators.joins import join_dimension

MIN_KEYWORD_LENGTH = 5


def sample_to_targets(
    docs: DataFrame,
    targets: Targets,
    token_share: float,
    seed: int = 0,
    tolerance: float = 1e-7,
    cells_in_memory: int = 1_000_000,
) -> DataFrame:
    """Add ``probability`` and ``kept`` to mark a sample of ``token_share`` of all ``n_tokens`` that meets ``targets``.

    ``targets`` has one entry per column to balance, with null treated as a regular value. Sampling is without
    replacement, so a value with too few tokens is included in full and the other values cover the shortfall.
    Conflicting targets are resolved in favor of the first column. Null and negative token counts are treated as 0.

    The random draw depends only on ``doc_id`` and ``seed``, so reruns and duplicate rows get the same result, and a
    document's own length does not affect its chance of selection. A value with no tokens is never sampled. Existing
    columns with the output names are replaced. Empty input produces empty output.

    With at most ``cells_in_memory`` value combinations, rates are computed on the driver and broadcast, so documents
    are not shuffled. Otherwise raking is distributed, with the same result. Raking stops once the relative change in
    every rate is below ``tolerance``.
    """
    cell = struct(*targets)
    token_count = F.sum(greatest("n_tokens", lit(0))).cast("double")
    join_key = unique_column_name(docs, "cell")
    rate_col = unique_column_name(docs, "rate")
    cells = docs.groupBy(cell).agg(token_count).toDF("cell", "tokens")
    collected = cells.limit(cells_in_memory + 1).toArrow()
    if len(collected) <= cells_in_memory:
        rates = docs.sparkSession.createDataFrame(
            compute_rates_in_memory(collected, targets, token_share, tolerance)
        )
        docs_with_rates = docs.withColumn(join_key, cell).join(
            broadcast(rates.toDF(join_key, rate_col)), join_key
        )
    else:
        rates = compute_rates_distributed(cells, targets, token_share, tolerance)
        docs_with_rates = join_dimension(
            docs.withColumn(join_key, cell), rates.toDF(join_key, rate_col), [join_key]
        )
    is_sampled = deterministic_uniform(f"mixing {seed}", "doc_id") < col(rate_col)
    return docs_with_rates.withColumns(
        {"probability": col(rate_col), "kept": is_sampled}
    ).drop(join_key, rate_col)


def with_tokens_and_topic(docs: DataFrame, topics: int = 8) -> DataFrame:
    """Add ``n_tokens`` (the word count) and ``topic`` to a corpus that lacks them.

    The topic is the hash bucket of the text's most frequent word of at least ``MIN_KEYWORD_LENGTH`` characters, so
    texts with the same keyword share a topic. It is null if the text has no such word. Existing columns with these
    names are replaced.
    """
    return with_struct_fields(
        docs,
        apply_text_kernel(
            partial(_compute_tokens_and_topic, topics), "n_tokens long, topic int"
        ),
    )


def _compute_tokens_and_topic(topics: int, texts: pa.Array) -> pa.Array:
    tokens = TokenizedTexts(texts, lower=True)
    rows, word_ids, counts = tokens.tally()
    meets_min_length = (
        pc.utf8_length(tokens.vocabulary).to_numpy() >= MIN_KEYWORD_LENGTH
    )
    hashes = (hash_strings(tokens.vocabulary) >> np.uint64(32)).astype(np.int64)
    packed_keywords = np.zeros(len(texts), np.int64)
    np.maximum.at(
        packed_keywords,
        rows,
        (counts << 32 | hashes[word_ids]) * meets_min_length[word_ids],
    )
    topic = pa.array(
        (packed_keywords & 0xFFFFFFFF) % topics, pa.int32(), mask=packed_keywords == 0
    )
    return struct_array({"n_tokens": tokens.counts, "topic": topic})
