"""Hashed bag-of-n-grams features for classifiers that average a weight or an embedding over a text's n-grams."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardwarden.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    window_hashes,
    window_starts,
)
from cardwarden.llm.texts import TokenizedTexts, hash_strings, to_utf8_buffer

BUCKET_BITS = 20
NUM_BUCKETS = 1 << BUCKET_BITS


class HashedNgramMatrix:
    """Sparse text-by-bucket matrix of hashed n-gram counts, normalized by each text's word count.

    The features are words, their character n-grams of ``char_lengths`` (including word boundary markers), and
    optionally word bigrams. The matrix is stored as the product of a text-by-word and a word-by-n-gram matrix, so
    each word's character n-grams are computed only once per chunk.
    """

    def __init__(
        self, tokens: TokenizedTexts, char_lengths: range, word_pairs: bool = False
    ):
        rows, word_ids, counts = tokens.tally()
        self._scale = (1 / np.maximum(tokens.counts, 1)).astype(np.float32)
        self._ids = word_ids.astype(np.int32)
        self._uses = counts.astype(np.float32)
        self._text_offsets = np.searchsorted(rows, np.arange(len(tokens.offsets)))
        self._grams, self._word_offsets = _subword_buckets(
            tokens.vocabulary, char_lengths
        )
        bigram_starts = (
            window_starts(tokens.offsets, 2) if word_pairs else np.zeros(0, np.int64)
        )
        self._pairs = (
            _hash_to_bucket(window_hashes(tokens.hashes(), 2)[bigram_starts])
            if word_pairs
            else bigram_starts
        )
        self._pair_offsets = np.searchsorted(bigram_starts, tokens.offsets)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector of per-bucket weights. Texts with no words yield 0."""
        word_sums = row_sums(weights[self._grams], self._word_offsets)
        text_sums = row_sums(
            word_sums[self._ids].astype(np.float64) * self._uses, self._text_offsets
        )
        return (
            text_sums + row_sums(weights[self._pairs], self._pair_offsets)
        ) * self._scale

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector of per-text values."""
        scaled = values * self._scale
        contributions = np.repeat(scaled, np.diff(self._text_offsets)) * self._uses
        word_sums = np.bincount(self._ids, contributions, len(self._word_offsets) - 1)
        bucket_sums = np.zeros(NUM_BUCKETS, np.float32)
        np.add.at(
            bucket_sums,
            self._grams,
            np.repeat(word_sums.astype(np.float32), np.diff(self._word_offsets)),
        )
        np.add.at(
            bucket_sums,
            self._pairs,
            np.repeat(scaled.astype(np.float32), np.diff(self._pair_offsets)),
        )
        return bucket_sums

    def buckets_by_text(self) -> Iterator[np.ndarray]:
        """Yield the word and character n-gram buckets of each text. Buckets may repeat."""
        buckets_per_word = np.diff(self._word_offsets)
        for word_ids in np.split(self._ids, self._text_offsets[1:-1]):
            yield self._grams[
                concat_ranges(self._word_offsets[word_ids], buckets_per_word[word_ids])
            ]


def _subword_buckets(
    vocabulary: pa.Array, char_lengths: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word and its character n-grams as a ragged array (values, offsets)."""
    delimited_words = pc.binary_join_element_wise("<", vocabulary, ">", "")
    lengths = pc.utf8_length(delimited_words).to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(lengths)
    n_chars = offsets[-1]
    padded = to_utf8_buffer(delimited_words)[0].decode() + " " * char_lengths.stop
    chars = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(n_chars)

    # One row per character, holding the n-grams that start there. The last column holds the whole-word bucket,
    # which is set only at the word's first character.
    buckets = np.empty((n_chars, len(char_lengths) + 1), np.int32)
    is_valid = np.zeros(buckets.shape, bool)
    running_hashes = np.zeros(n_chars, np.uint64)
    for length in range(1, char_lengths.stop):
        running_hashes = (
            running_hashes * GOLDEN_RATIO_64 + chars[length - 1 : length - 1 + n_chars]
        )
        if length in char_lengths:
            column = char_lengths.index(length)
            buckets[:, column], is_valid[:, column] = (
                _hash_to_bucket(mix64(running_hashes)),
                remaining_chars >= length,
            )
    buckets[offsets[:-1], -1], is_valid[offsets[:-1], -1] = (
        _hash_to_bucket(hash_strings(vocabulary)),
        True,
    )
    return buckets[is_valid], lengths_to_offsets(
        1 + sum(np.maximum(lengths - length + 1, 0) for length in char_lengths)
    )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
