"""Extract mentions of candidate identifiers from text, along with the lexical patterns each one matches."""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardwarden.llm.arrays import window_hashes, window_starts
from cardwarden.llm.pii_formats import Span, find_formatted_spans
from cardwarden.llm.texts import TokenizedTexts

IDENTIFIER_KIND = "identifier"

# A candidate is 6+ letters, digits, hyphens or underscores including at least one digit, or 16+ uppercase letters.
IDENTIFIER_CANDIDATE_PATTERN = re.compile(
    r"(?<![\w-])(?:(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{6,}+|[A-Z]{16,}+)(?![\w-])"
)
MENTION_PREFILTER_PATTERN = "[0-9@]|[A-Z]{16}"

# Patterns are built from terms: ASCII-lowercased alphanumeric runs within CONTEXT_CHARACTERS of a mention.
TERM_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
SEPARATORS_TO_SPACES = bytes.maketrans(TERM_SEPARATORS, b" " * len(TERM_SEPARATORS))
CONTEXT_CHARACTERS = 80
PREFIX_LENGTH = 4

PATTERN_TYPE = pa.struct({"pattern": pa.string(), "cue": pa.string()})
MENTION_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "value": pa.string(),
        "patterns": pa.list_(PATTERN_TYPE),
    }
)
MENTIONS_SCHEMA = "row_key string, kind string, start int, end int, value string, patterns array<struct<pattern: string, cue: long>>"


def find_mentions(rows: pa.RecordBatch) -> dict:
    """Return a batch's known-format spans and the candidates that overlap none of them, as ``MENTIONS_SCHEMA`` columns.

    A pattern is either a context such as ``"passport no _"``, or the candidate's prefix and length, such as
    ``"AKIA/20"``. The ``cue`` is a hash of the context terms, used to count their occurrences elsewhere.
    """
    row_indices = np.flatnonzero(
        pc.match_substring_regex(rows["text"], MENTION_PREFILTER_PATTERN)
    )
    mentions = pa.array(
        [
            list(_find_mentions(text))
            for text in rows["text"].take(row_indices).to_pylist()
        ],
        pa.list_(MENTION_TYPE),
    )
    *fields, patterns = mentions.flatten().flatten()
    pattern_strings, cues = patterns.flatten().flatten()
    hashed_patterns = pa.StructArray.from_arrays(
        [pattern_strings, _hash_cues(cues)], ["pattern", "cue"]
    )
    return {
        "row_key": rows["row_key"]
        .take(row_indices)
        .take(mentions.value_parent_indices()),
        **dict(zip(MENTION_TYPE.names, fields)),
        "patterns": pa.ListArray.from_arrays(patterns.offsets, hashed_patterns),
    }


def count_cues(
    is_wanted: np.ndarray, chunks: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Count the unigrams and bigrams in a partition whose hash slot is set in the ``is_wanted`` mask."""
    cue_counts = Counter()
    for batch in chunks:
        terms = TokenizedTexts(batch["text"], TERM_SEPARATORS, lower=True)
        unigram_hashes = terms.hashes()
        cues = np.concatenate(
            [
                unigram_hashes,
                window_hashes(unigram_hashes, 2)[window_starts(terms.offsets, 2)],
            ]
        ).view(np.int64)
        cues, counts = np.unique(
            cues[is_wanted[cues & (len(is_wanted) - 1)]], return_counts=True
        )
        cue_counts.update(dict(zip(cues.tolist(), counts.tolist())))
    yield {
        "cue": pa.array(cue_counts.keys(), pa.int64()),
        "uses": pa.array(cue_counts.values(), pa.int64()),
    }


def _find_mentions(text: str) -> Iterator[tuple]:
    formatted_spans = find_formatted_spans(text)
    starts = [span.start for span in formatted_spans]
    max_ends = [0, *accumulate((span.end for span in formatted_spans), max)]
    candidates = (
        Span(IDENTIFIER_KIND, *match.span())
        for match in IDENTIFIER_CANDIDATE_PATTERN.finditer(text)
    )
    for span in formatted_spans + [
        span
        for span in candidates
        if max_ends[bisect_left(starts, span.end)] <= span.start
    ]:
        yield *span, text[span.start : span.end], list(_extract_patterns(text, span))


def _extract_patterns(text: str, span: Span) -> Iterator[tuple[str, str]]:
    left_terms = _tokenize_context(
        text[max(span.start - CONTEXT_CHARACTERS, 0) : span.start]
    )
    right_terms = _tokenize_context(text[span.end : span.end + CONTEXT_CHARACTERS])
    for cue in (
        " ".join(left_terms[-n_terms:])
        for n_terms in (1, 2)
        if n_terms <= len(left_terms)
    ):
        yield f"{cue} _", cue
    if right_terms:
        yield f"_ {right_terms[0]}", right_terms[0]
    prefix = text[span.start : span.start + PREFIX_LENGTH]
    if span.kind == IDENTIFIER_KIND and not any(map(str.isdigit, prefix)):
        yield f"{prefix}/{span.end - span.start}", ""


def _tokenize_context(context: str) -> list[str]:
    return [
        term.decode()
        for term in context.encode().lower().translate(SEPARATORS_TO_SPACES).split()
    ]


def _hash_cues(cues: pa.Array) -> pa.Array:
    """Hash each unigram or bigram cue the same way as ``count_cues``. Empty cues map to null."""
    terms = TokenizedTexts(cues, TERM_SEPARATORS)
    unigram_hashes = np.append(terms.hashes(), np.zeros(2, np.uint64))
    starts = terms.offsets[:-1]
    hashes = np.where(
        terms.counts == 2,
        window_hashes(unigram_hashes, 2)[starts],
        unigram_hashes[starts],
    )
    return pa.array(hashes.view(np.int64), mask=terms.counts == 0)
