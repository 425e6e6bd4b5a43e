"""A SentencePiece model as lookup tables. The ``sentencepiece`` library is used only to load and validate the model."""

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"

# The character that represents a space in a model file.
SPACE_MARKER = "▁"

# A model is accepted only if its lookup tables encode this text exactly as ``sentencepiece`` does.
PROBE_TEXT = " Ｔhe ﬁrst  naïve, unhappiest reader's\n\t1024 tokenizations 🜚 "


class Merge(NamedTuple):
    """A merge of two symbols at position ``seam`` into a piece of ``length`` characters. Merges apply in sort order."""

    rank: int
    end: int
    length: int
    seam: int


@dataclass(frozen=True)
class PieceModel:
    """A BPE model with byte fallback that prepends a space to the text and applies no other normalisation.

    ``ids`` and ``ranks`` are keyed by piece, written with literal spaces; lower ranks are merged first. ``surfaces``
    holds the decoded bytes of each token id.
    """

    ids: dict[str, int]
    ranks: dict[str, int]
    byte_ids: list[int]
    surfaces: pa.Array

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file on the driver. Defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""
        processor = SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        ids, byte_ids, surfaces = {}, {}, []
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id).replace(SPACE_MARKER, " ")
            surface = b""
            if processor.is_byte(token_id):
                surface = bytes.fromhex(piece[3:-1])
                byte_ids[surface] = token_id
            elif not (
                processor.is_control(token_id)
                or processor.is_unknown(token_id)
                or processor.is_unused(token_id)
            ):
                ids[piece], surface = token_id, piece.encode()
            surfaces.append(surface)
        _, ranks = np.unique(
            [-processor.get_score(token_id) for token_id in ids.values()],
            return_inverse=True,
        )
        ordered_byte_ids = [token_id for _, token_id in sorted(byte_ids.items())]
        model = cls(
            ids, dict(zip(ids, ranks.tolist())), ordered_byte_ids, pa.array(surfaces)
        )
        if len(byte_ids) < 256 or model.encode_word(
            f" {PROBE_TEXT}"
        ) != processor.encode(PROBE_TEXT):
            raise ValueError(
                "only byte-pair models with byte fallback and without normalisation are supported"
            )
        return model

    def derivations(self) -> Iterator[tuple[str, list[Merge]]]:
        """Yield each piece reachable by merging with its merge sequence, which is independent of context."""
        for piece in self.ids:
            merges, symbols = self.merge(piece)
            if merges != sorted(merges):
                raise ValueError(
                    f"the piece {piece!r} ranks before one of its own parts"
                )
            if symbols == [piece]:
                yield piece, merges

    def merge(self, word: str) -> tuple[list[Merge], list[str]]:
        """Apply BPE merges to ``word``, lowest rank first and then leftmost. Return the merges and final symbols."""
        end_by_start = {i: i + 1 for i in range(len(word))}
        start_by_end = {i + 1: i for i in range(len(word))}
        heap, merges = [], []

        def push_candidate(boundary: int) -> None:
            if boundary in start_by_end and boundary in end_by_start:
                start = start_by_end[boundary]
                end = end_by_start[boundary]
                if word[start:end] in self.ranks:
                    heapq.heappush(
                        heap, (self.ranks[word[start:end]], start, boundary, end)
                    )

        for boundary in range(1, len(word)):
            push_candidate(boundary)
        while heap:
            rank, start, boundary, end = heapq.heappop(heap)
            if start_by_end.get(boundary) == start and end_by_start[boundary] == end:
                del start_by_end[boundary], end_by_start[boundary]
                end_by_start[start], start_by_end[end] = end, start
                merges.append(Merge(rank, end, end - start, boundary))
                push_candidate(start)
                push_candidate(end)
        return merges, [word[start:end] for start, end in end_by_start.items()]

    def encode_word(self, word: str) -> list[int]:
        """Encode one word into token ids by BPE merging, using byte fallback for out-of-vocabulary characters."""
        ids_per_symbol = (
            (
                [self.ids[symbol]]
                if symbol in self.ids
                else [self.byte_ids[byte] for byte in symbol.encode()]
            )
            for symbol in self.merge(word)[1]
        )
        return [token_id for token_ids in ids_per_symbol for token_id in token_ids]
