"""Pre-tokenization: split texts into words that can be encoded independently because no merge crosses a split point.

Splitting on spaces alone is correct, but leaves a long tail of distinct words, and whole sentences in scripts without
spaces. The model allows many more split points: any position whose surrounding bytes match no merge boundary. Also,
two bytes that merge before either can join its other neighbour always pair up, ruling out merges of either byte alone.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardwarden.llm.piece_model import PieceModel
from cardwarden.llm.texts import string_array, to_utf8_buffer

# Merge boundary contexts are hashed into 2**SLOT_BITS slots. At worst, a collision causes a missed split point.
SLOT_BITS = 22
SLOT_MULTIPLIER = np.uint32(0x9E3779B1)

# Ruling out merges forces more bytes to pair up, which rules out more merges on the next pass.
MERGE_PASSES = 2


@dataclass(frozen=True)
class WordCutter:
    """Pre-tokenizer that looks up merge priority (higher is earlier, 0 is no merge) by the bytes around a boundary.

    ``of_pair`` is an exact lookup for merges of two single bytes. ``of_slot`` holds the highest priority of the other
    merges, keyed by a hash of two bytes on each side, with single-byte symbols zero-padded on the outside.
    """

    of_pair: np.ndarray
    of_slot: np.ndarray

    @classmethod
    def of(cls, model: PieceModel) -> "WordCutter":
        """Build the priority tables from a model's merges."""
        boundary_bytes, priorities = [], []
        for piece, merges in model.derivations():
            if merges:
                left = piece[: merges[-1].seam].encode()
                right = piece[merges[-1].seam :].encode()
                boundary_bytes.append(
                    left[-2:].rjust(2, b"\0") + right[:2].ljust(2, b"\0")
                )
                priorities.append(len(model.ids) - merges[-1].rank)
        contexts = np.frombuffer(b"".join(boundary_bytes), "<u4")
        priorities = np.array(priorities)
        pair_priorities, slot_priorities = (
            np.zeros(1 << bits, np.min_scalar_type(len(model.ids)))
            for bits in (16, SLOT_BITS)
        )
        is_pair = contexts & 0xFF0000FF == 0
        pair_priorities[contexts[is_pair] >> 8] = priorities[is_pair]
        np.maximum.at(
            slot_priorities, _hash_to_slots(contexts[~is_pair]), priorities[~is_pair]
        )
        return cls(pair_priorities, slot_priorities)

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Prepend a space to each non-empty text and split it into words. Return the words and per-text offsets."""
        data, text_offsets = to_utf8_buffer(
            pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
            )
        )
        contexts = np.ndarray(
            len(data) + 1, "<u4", b"\0\0" + data + b"\0\0", strides=1
        ).copy()

        # Merge priorities at each position: for two single bytes, and for a multi-byte symbol left, right or both.
        pair = self.of_pair.take(contexts >> 8 & 0xFFFF)
        left, right, both = (
            self.of_slot.take(_hash_to_slots(contexts & mask))
            for mask in (0x00FFFFFF, 0xFFFFFF00, 0xFFFFFFFF)
        )
        pair[text_offsets] = 0
        max_priority = np.maximum.reduce([pair, left, right, both])
        is_separable = np.ones(len(contexts) + 2, bool)
        for _ in range(MERGE_PASSES):
            is_separable[2:-2] = pair[1:-1] <= np.maximum(
                max_priority[:-2], max_priority[2:]
            )
            prev_separable = is_separable[:-2]
            next_separable = is_separable[2:]
            max_priority = np.maximum.reduce(
                [
                    pair * (prev_separable & next_separable),
                    left * next_separable,
                    right * prev_separable,
                    both,
                ]
            )

        is_char_start = contexts & 0xC00000 != 0x800000
        is_split_point = (max_priority == 0) & is_char_start
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        return string_array(data, split_points).dictionary_encode(), np.searchsorted(
            split_points, text_offsets
        )


def _hash_to_slots(contexts: np.ndarray) -> np.ndarray:
    return contexts * SLOT_MULTIPLIER >> 32 - SLOT_BITS
