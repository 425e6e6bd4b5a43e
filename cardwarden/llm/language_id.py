"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language geometry using random indexing" (2016). Each letter has a random +1/-1
vector. A trigram vector is the element-wise product of its letter vectors, each rotated by its position, and a text
vector is the weighted sum of its trigram vectors. Letter vectors are derived by hashing code points, so no alphabet
needs to be stored and any script is supported.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from cardwarden.llm.arrays import matrix_to_list_array, mix64, row_indices, struct_array
from cardwarden.llm.texts import (
    code_points,
    map_chunks,
    apply_text_kernel,
    with_struct_fields,
)

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 2048

# All non-letter characters are normalized to this symbol.
WORD_BOUNDARY = " "

# Maximum number of trigram vectors held in memory at a time.
SLAB_SIZE = 512


@dataclass(frozen=True)
class LanguageProfiles:
    """The learned ``languages`` in sorted order, with one row of ``prototypes`` per language."""

    languages: list[str]
    prototypes: np.ndarray


class Trigrams(NamedTuple):
    """The distinct trigrams of each row and their weights. Codes are three-digit numbers in base ``len(alphabet)``."""

    alphabet: np.ndarray
    rows: np.ndarray
    codes: np.ndarray
    weights: np.ndarray


def learn_language_profiles(
    docs: DataFrame, dimensions: int = 2048
) -> LanguageProfiles:
    """Sum the text vectors of each non-null ``lang`` into a prototype, skipping languages with no letters.

    Each task pre-aggregates its texts, so only one vector per language is shuffled regardless of language skew.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labeled = docs.select(col("lang").cast("string"), "text").where("lang IS NOT NULL")
    partial_sums = map_chunks(
        labeled,
        partial(_sum_vectors_by_language, dimensions),
        "lang string, bundle array<double>",
    )
    sums = (
        partial_sums.select("lang", posexplode("bundle"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
    )
    vectors = sums.groupBy("lang").agg(
        sort_array(collect_list(struct("pos", "total")))["total"].alias("vector")
    )
    collected = (
        vectors.where("exists(vector, total -> total != 0)")
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(collected) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    prototypes = (
        collected["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, dimensions)
    )
    return LanguageProfiles(collected["lang"].to_pylist(), prototypes)


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, the language with the nearest prototype, and ``score``, the cosine similarity to it.

    Negative similarities are clipped to 0, and ties go to the language that sorts first. Texts that are null or have
    no letters get ``und`` and 0, as do all texts if no language was learned. The prediction depends only on the text,
    which is never truncated, so duplicate rows get the same result. Existing columns with these names are replaced.
    Empty input produces empty output. No shuffle is required.
    """
    return with_struct_fields(
        docs,
        apply_text_kernel(
            partial(_predict_language, profiles), "lang_pred string, score double"
        ),
    )


def _predict_language(profiles: LanguageProfiles, texts: pa.Array) -> pa.Array:
    predictions = np.full(len(texts), len(profiles.languages))
    scores = np.zeros(len(texts))
    if profiles.languages:
        trigrams = _extract_trigrams(texts)
        rows_with_letters = np.flatnonzero(np.bincount(trigrams.rows))
        vectors = _sum_trigram_vectors(
            trigrams, len(texts), profiles.prototypes.shape[1]
        )[rows_with_letters]
        norms = np.outer(
            np.linalg.norm(vectors, axis=1), np.linalg.norm(profiles.prototypes, axis=1)
        )
        similarities = vectors @ profiles.prototypes.T / np.maximum(norms, 1)
        predictions[rows_with_letters], scores[rows_with_letters] = similarities.argmax(
            axis=1
        ), similarities.max(axis=1).clip(0, 1)
    return struct_array(
        {
            "lang_pred": pa.array([*profiles.languages, UNDETERMINED_LANGUAGE]).take(
                predictions
            ),
            "score": scores,
        }
    )


def _sum_vectors_by_language(dimensions: int, batch: pa.RecordBatch) -> dict:
    languages = batch["lang"].dictionary_encode()
    trigrams = _extract_trigrams(batch["text"])
    trigrams_by_language = trigrams._replace(
        rows=languages.indices.to_numpy()[trigrams.rows]
    )
    sums = _sum_trigram_vectors(
        trigrams_by_language, len(languages.dictionary), dimensions
    )
    return {"lang": languages.dictionary, "bundle": matrix_to_list_array(sums)}


def _extract_trigrams(texts: pa.Array) -> Trigrams:
    """Extract the lowercase trigram centered on each letter, weighted by rounded sqrt(count) to dampen repetition."""
    chars, lengths = code_points(
        [f"{WORD_BOUNDARY}{text}{WORD_BOUNDARY}" for text in texts.to_pylist()]
    )
    distinct_chars = np.flatnonzero(np.bincount(chars))
    normalized_chars = [
        ord(char.lower()[0] if char.isalpha() else WORD_BOUNDARY)
        for char in map(chr, distinct_chars)
    ]
    char_to_symbol = np.zeros(distinct_chars[-1] + 1, np.int64)
    alphabet, char_to_symbol[distinct_chars] = np.unique(
        normalized_chars, return_inverse=True
    )
    symbols = char_to_symbol[chars]
    base = len(alphabet)
    keys = (
        (row_indices(lengths)[1:-1] * base + symbols[:-2]) * base + symbols[1:-1]
    ) * base + symbols[2:]

    # WORD_BOUNDARY sorts before every letter, so it is symbol 0.
    keys, counts = np.unique(keys[symbols[1:-1] != 0], return_counts=True)
    return Trigrams(alphabet, *np.divmod(keys, base**3), np.rint(np.sqrt(counts)))


def _sum_trigram_vectors(
    trigrams: Trigrams, n_rows: int, dimensions: int
) -> np.ndarray:
    """Compute each row's weighted sum of trigram vectors. All terms are small integers, so the sums are exact."""
    seeds = trigrams.alphabet.astype(np.uint64)[:, None] << np.uint64(32)
    random_bits = mix64(seeds + np.arange(dimensions // 64 + 1, dtype=np.uint64)).view(
        np.uint8
    )
    letter_vectors = np.unpackbits(random_bits, axis=1, count=dimensions)
    rotated = [
        np.packbits(np.roll(letter_vectors, shift, axis=1), axis=1)
        for shift in (2, 1, 0)
    ]

    encoded = pa.array(trigrams.codes).dictionary_encode()
    slab_ids, columns = np.divmod(encoded.indices.to_numpy(), SLAB_SIZE)
    trigram_symbols = np.unravel_index(
        encoded.dictionary.to_numpy(), [len(trigrams.alphabet)] * 3
    )
    sums = np.zeros((n_rows, dimensions), np.float32)
    for start in range(0, len(encoded.dictionary), SLAB_SIZE):
        # A set bit encodes -1, so element-wise multiplication is an XOR.
        first, second, third = (
            bits[symbols[start : start + SLAB_SIZE]]
            for bits, symbols in zip(rotated, trigram_symbols)
        )
        is_negative = np.unpackbits(
            first ^ second ^ third, axis=1, count=dimensions
        ).astype(np.float32)
        indices = np.flatnonzero(slab_ids == start // SLAB_SIZE)
        weights = np.bincount(
            trigrams.rows[indices] * SLAB_SIZE + columns[indices],
            trigrams.weights[indices],
            n_rows * SLAB_SIZE,
        )
        weights = weights.reshape(n_rows, SLAB_SIZE)[:, : len(is_negative)].astype(
            np.float32
        )
        sums += weights.sum(axis=1, keepdims=True) - 2 * weights @ is_negative
    return sums.astype(np.float64)
