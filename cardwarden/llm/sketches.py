"""Word shingling, similarity sketches and Jaccard checks that run within a task for near-duplicate detection."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from cardwarden.llm.arrays import (
    GOLDEN_RATIO_64,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    struct_array,
    window_hashes,
    window_ids,
    window_starts,
)
from cardwarden.llm.texts import TokenizedTexts, hash_strings

# A sketch value holds its round number in the high bits, followed by this many random bits.
VALUE_BITS = 48
EMPTY_SLOT = np.iinfo(np.uint64).max

PARITY_BITS_PER_SHINGLE = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match when the Jaccard similarity of their shingles is at least ``threshold``.

    Shingles are ``shingle_words`` words long. The sketch has enough LSH bands of ``band_rows`` values that a pair
    exactly at the threshold shares no band with probability at most ``miss_chance``. This false negative rate drops
    sharply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_chance: float = 1e-6

    @property
    def bands(self) -> int:
        """Number of LSH bands in the sketch."""
        band_miss_prob = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_chance) / math.log(band_miss_prob))
            if band_miss_prob
            else 1
        )

    def is_reached(self, n_shared: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold from intersection sizes and summed set sizes, using exact integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator()
        return (
            n_shared * threshold.denominator
            >= (size_sums - n_shared) * threshold.numerator
        )


class Shingles:
    """All ``length``-word shingles in a chunk of texts, ASCII-lowercased. A shorter text yields a single shingle."""

    def __init__(self, texts: pa.Array, length: int):
        words = TokenizedTexts(texts, lower=True)
        padded_counts = np.where(words.counts > 0, np.maximum(words.counts, length), 0)
        offsets = lengths_to_offsets(padded_counts)

        # Pad short texts with the empty string, which can never be a real word.
        self._vocabulary = pa.concat_arrays([words.vocabulary, pa.array([""])])
        self._ids = np.full(offsets[-1], len(words.vocabulary))
        self._ids[concat_ranges(offsets[:-1], words.counts)] = words.ids
        self._length = length
        self._starts = window_starts(offsets, length)
        self.rows = row_indices(padded_counts)[self._starts]

    def ids(self, within: np.ndarray) -> np.ndarray:
        """Return an id per shingle. Ids are equal if and only if the shingles and their ``within`` values are equal."""
        return window_ids(self._ids, self._starts, self._length, within)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per shingle that is stable across chunks."""
        return window_hashes(hash_strings(self._vocabulary)[self._ids], self._length)[
            self._starts
        ]


def summarize(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Compute each text's distinct shingle count (``n_shingles``), LSH band ``buckets`` and ``parity`` bitmap."""
    shingles = Shingles(texts, similarity.shingle_words)
    ids = shingles.ids(within=shingles.rows)
    distinct_idx = np.zeros(ids.max(initial=-1) + 1, np.int64)
    distinct_idx[ids] = np.arange(len(ids))
    elements = shingles.hashes()[distinct_idx]
    sizes = np.bincount(shingles.rows[distinct_idx], minlength=len(texts))

    sketches = compute_similarity_sketches(
        elements, sizes, similarity.bands * similarity.band_rows
    )
    buckets = np.arange(similarity.bands, dtype=np.uint64)
    for band_row in np.split(sketches, similarity.band_rows, axis=1):
        buckets = mix64(buckets * GOLDEN_RATIO_64 + band_row)
    buckets = list_array(
        buckets[sizes > 0].ravel().view(np.int64),
        lengths_to_offsets((sizes > 0) * similarity.bands),
    )
    return struct_array(
        {
            "n_shingles": sizes,
            "buckets": buckets,
            "parity": _parity_bitmaps(elements, sizes),
        }
    )


def compute_similarity_sketches(
    elements: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Sketch each set into ``width`` bins. Two sets agree on a bin with probability equal to their Jaccard similarity.

    See Dahlgaard, Knudsen and Thorup, "Fast similarity sketching" (2017). Each round hashes every element to one bin,
    which keeps the minimum value from its earliest round. A set is finished once all its bins are filled. After
    ``width`` rounds, each round targets one bin in turn, which guarantees that a non-empty set fills every bin.
    """
    sketches = np.full((len(sizes), width), EMPTY_SLOT)
    offsets = lengths_to_offsets(sizes)
    pending, next_round = np.flatnonzero(sizes), 0
    while len(pending):
        # Later rounds never overwrite earlier ones, so it is safe to batch several rounds.
        rounds = np.arange(
            next_round,
            min(next_round + next_round // 2 + 1, 2 * width),
            dtype=np.uint64,
        )[:, None]
        hashes = mix64(
            elements[concat_ranges(offsets[pending], sizes[pending])]
            + rounds * GOLDEN_RATIO_64
        )
        bins = (
            (hashes & np.uint64(0xFFFFFFFF)) * np.uint64(width) >> np.uint64(32)
        ).view(np.int64)
        is_targeted = rounds[:, 0] >= width
        bins[is_targeted] = rounds[is_targeted] - np.uint64(width)
        values = rounds << np.uint64(VALUE_BITS) | hashes >> np.uint64(64 - VALUE_BITS)
        flat_idx = bins + np.repeat(pending * width, sizes[pending])
        np.minimum.at(sketches.reshape(-1), flat_idx.ravel(), values.ravel())
        pending = pending[(sketches[pending] == EMPTY_SLOT).any(axis=1)]
        next_round = next_round + len(rounds)
    return sketches


def are_similar(
    similarity: SimilarityConfig, texts: pa.Array, other_texts: pa.Array
) -> np.ndarray:
    """Check each pair of texts against the Jaccard threshold, comparing full shingle sets rather than hashes."""
    shingles = Shingles(
        pa.concat_arrays([texts, other_texts]), similarity.shingle_words
    )
    sides, pairs = np.divmod(shingles.rows, len(texts))
    ids = shingles.ids(within=pairs)
    pair_by_id = np.zeros(len(ids), np.int64)
    is_on_side = np.zeros((2, len(ids)), bool)
    pair_by_id[ids], is_on_side[sides, ids] = pairs, True
    n_left, n_right, n_shared = (
        np.bincount(pair_by_id[mask], minlength=len(texts))
        for mask in (*is_on_side, is_on_side.all(axis=0))
    )
    return similarity.is_reached(n_shared, n_left + n_right) & (n_shared > 0)


def _parity_bitmaps(elements: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a bitmap per set in which each element flips one bit. Its length in 64-bit words is a power of two.

    Shared elements flip the same bits, so the Hamming distance between two bitmaps is a lower bound on the size of the
    sets' symmetric difference. This still holds after XOR-folding the longer bitmap to the length of the shorter.
    """
    widths = 1 << np.ceil(
        np.log2(np.maximum(sizes * PARITY_BITS_PER_SHINGLE, 64))
    ).astype(np.int64)
    offsets = lengths_to_offsets(widths)
    bit_positions = np.repeat(offsets[:-1], sizes) + (
        elements.view(np.int64) & np.repeat(widths - 1, sizes)
    )
    bits = np.bincount(bit_positions, minlength=offsets[-1]).astype(np.uint8) & 1
    return list_array(np.packbits(bits).view(np.int64), offsets // 64)
