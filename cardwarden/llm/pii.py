"""PII detection and redaction using bootstrapped contextual extraction (based on Agichtein and Gravano, 2000).

Addresses and numbers in known formats are the seeds. Their surrounding words, such as "reach me at", are patterns,
which form a bipartite graph with the values they match. A pattern is trusted if most of its values are. Its confidence
then propagates to its other values, which may cause more patterns to be trusted. This discovers identifiers with no
predefined format. The graph is built from all documents and scored in Spark.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    greatest,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cardwarden.llm.pii_formats import PII_KINDS, Span
from cardwarden.llm.pii_mentions import (
    IDENTIFIER_KIND,
    MENTIONS_SCHEMA,
    count_cues,
    find_mentions,
)
from cardwarden.llm.sieve import left_join_with_prefilter
from cardwarden.llm.storing import materialize_aggregate, materialize_compacted
from cardwarden.llm.texts import (
    aggregate_chunks,
    map_chunks,
    apply_text_kernel,
    unique_column_name,
)
from cardwarden.operators.joins import join_dimension, coalesce_to_input_size
from cardwarden.storage.scratch import materialize, tidy

# Size of the fixed hash filter for cues. Only cues that hash to a set slot are counted; collisions are harmless.
CUE_SLOTS = 1 << 22


@dataclass(frozen=True)
class BootstrapSettings:
    """Bootstrapping thresholds, and the seeds to use in addition to known-format spans.

    A pattern needs ``min_values`` distinct values with a mean confidence of at least ``min_confidence``. At least
    ``min_specificity`` of its words' occurrences must be adjacent to a candidate, which excludes "the _". Seed
    patterns are trusted from the start and default to common credential labels and the cloud access key id format.
    """

    seed_values: tuple[str, ...] = ()
    seed_patterns: tuple[str, ...] = (
        "password _",
        "passwd _",
        "token _",
        "api key _",
        "secret key _",
        "AKIA/20",
    )
    min_values: int = 3
    min_confidence: float = 0.6
    min_specificity: float = 0.05
    iterations: int = 4


def detect_pii(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Add ``pii_spans`` with the ``kind``, ``start`` and ``end`` (in code points) of all PII in the full text.

    Spans are sorted by start, then kind. Known-format spans are always included and may overlap; discovered spans
    have the kind ``identifier``. Null or empty text has no spans. Rows with a null or duplicate id are processed
    normally, and duplicate values count once. Runtime is linear in text length. An existing ``pii_spans`` column is
    replaced, and empty input produces empty output.
    """
    key_col = unique_column_name(docs, "row_key")
    spans_col = unique_column_name(docs, "found")
    with tidy(docs.sparkSession) as keep:
        mentions = _extract_mentions(docs, settings)
        trusted_patterns = _learn_trusted_patterns(docs, mentions, settings)
        candidates = _explode_patterns(mentions).where("NOT is_seed")
        discovered_mentions = join_dimension(
            candidates, trusted_patterns, ["pattern"], "left_semi"
        )
        kind_rank = array_position(lit([*PII_KINDS, IDENTIFIER_KIND]), col("kind"))
        sorted_spans = sort_array(
            collect_set(struct("start", kind_rank, "kind", "end"))
        )
        spans = transform(
            sorted_spans,
            lambda span: struct(*(span[name].alias(name) for name in Span._fields)),
        )
        accepted_mentions = mentions.where("is_seed").unionByName(
            discovered_mentions, allowMissingColumns=True
        )
        spans_by_row = keep(
            coalesce_to_input_size(
                accepted_mentions.groupBy(col("row_key").alias(key_col)).agg(
                    spans.alias(spans_col)
                )
            )
        )
    docs_with_spans = left_join_with_prefilter(
        docs.withColumn(key_col, _row_key()), spans_by_row, key_col
    )
    return docs_with_spans.withColumn("pii_spans", coalesce(spans_col, array())).drop(
        key_col, spans_col
    )


def learn_patterns(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return each ``pattern`` that ``detect_pii`` trusts and its ``confidence``, for review before redaction."""
    return _learn_trusted_patterns(docs, _extract_mentions(docs, settings), settings)


def redact_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Run ``detect_pii`` and replace each span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans share one placeholder. Offsets refer to the original text, and texts without spans are unchanged.
    """
    redacted = apply_text_kernel(_redact, "string", col("pii_spans"))
    return detect_pii(docs, settings).withColumn("text", coalesce(redacted, "text"))


def _row_key() -> Column:
    return concat_ws(":", "doc_id", xxhash64("text"))


def _extract_mentions(docs: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """Extract and materialize all mentions, replacing each value with its hash."""
    mentions = map_chunks(
        docs.select(_row_key().alias("row_key"), "text"), find_mentions, MENTIONS_SCHEMA
    )
    is_seed = (col("kind") != IDENTIFIER_KIND) | col("value").isin(
        *settings.seed_values
    )
    return materialize(
        mentions.withColumns({"is_seed": is_seed, "value": xxhash64("value")})
    )


def _explode_patterns(mentions: DataFrame) -> DataFrame:
    return mentions.select("*", inline("patterns")).drop("patterns")


def _learn_trusted_patterns(
    docs: DataFrame, mentions: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Propagate confidence between values and patterns until no new pattern is trusted, up to the iteration limit."""
    graph = _build_pattern_value_graph(docs, mentions, settings)
    trusted_patterns = materialize_aggregate(
        graph.where("is_given")
        .select("pattern", lit(1.0).alias("confidence"))
        .distinct()
    )

    # Smooth by adding one to the denominator, so a pattern with few values cannot reach full confidence.
    pattern_confidence = (
        when(bool_or("is_given"), 1.0)
        .otherwise(F.sum("belief") / (count("*") + 1))
        .alias("confidence")
    )
    value_confidence = F.max(
        greatest(col("is_seed").cast("double"), "confidence")
    ).alias("belief")
    n_trusted = trusted_patterns.count()
    for _ in range(settings.iterations):
        value_scores = (
            join_dimension(graph, trusted_patterns, ["pattern"], "left")
            .groupBy("value")
            .agg(value_confidence)
        )
        pattern_scores = (
            join_dimension(graph, coalesce_to_input_size(value_scores), ["value"])
            .groupBy("pattern")
            .agg(pattern_confidence)
        )
        trusted_patterns = materialize_aggregate(
            pattern_scores.where(col("confidence") >= settings.min_confidence)
        )
        prev_n_trusted = n_trusted
        n_trusted = trusted_patterns.count()
        if n_trusted == prev_n_trusted:
            break
    return trusted_patterns


def _build_pattern_value_graph(
    docs: DataFrame, mentions: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Build an edge from each eligible ``pattern`` to each distinct ``value`` it matches."""
    edges = _explode_patterns(mentions).groupBy("pattern", "cue", "value")
    edges = materialize_aggregate(
        edges.agg(bool_or("is_seed").alias("is_seed"), count("*").alias("mentions"))
    )
    patterns = edges.groupBy("pattern", "cue").agg(
        count("*").alias("n_values"), F.sum("mentions").alias("mentions")
    )
    patterns = patterns.withColumn(
        "is_given", col("pattern").isin(*settings.seed_patterns)
    )
    patterns = materialize_aggregate(
        patterns.where(col("is_given") | (col("n_values") >= settings.min_values))
    )

    slots = (
        patterns.select(pmod("cue", lit(CUE_SLOTS))).dropna().distinct().toArrow()[0]
    )
    slot_mask = np.bincount(slots.to_numpy(), minlength=CUE_SLOTS) > 0
    cue_counts = aggregate_chunks(
        docs.select("text"), partial(count_cues, slot_mask), "cue long, uses long"
    )
    pattern_stats = patterns.where("cue IS NOT NULL").join(
        cue_counts.groupBy("cue").agg(F.sum("uses").alias("uses")), "cue"
    )
    specific_patterns = pattern_stats.where(
        ~col("is_given") & (col("mentions") >= settings.min_specificity * col("uses"))
    )
    eligible_patterns = patterns.where("is_given OR cue IS NULL").unionByName(
        specific_patterns.drop("uses")
    )
    return materialize_compacted(
        join_dimension(
            edges, eligible_patterns.select("pattern", "is_given"), ["pattern"]
        )
    )


def _redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return the redacted texts, with null for texts without spans to avoid serializing them back to the JVM."""
    redacted: list[str | None] = [None] * len(texts)
    for row_index in np.flatnonzero(pc.list_value_length(spans)):
        text = texts[row_index].as_py()
        parts = []
        cursor = 0
        for span in spans[row_index].as_py():
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
            cursor = max(cursor, span["end"])
        redacted[row_index] = "".join(parts) + text[cursor:]
    return pa.array(redacted, pa.string())
