"""Language-independent surface features of text, as counts and ratios."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardwarden.llm.arrays import interval_mask, row_sums, window_ids, window_starts
from cardwarden.llm.texts import TokenizedTexts, byte_membership_mask

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
SHORT_WORD_LENGTH = 3
LONG_WORD_LENGTH = 20

COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def surface_counts(texts: pa.Array, words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute the exact counts in ``COUNTS_SCHEMA`` for each text.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` counts words covered by a word trigram that occurs more than once in the text.
    """
    return {
        "n_words": words.counts,
        "word_chars": words.total(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        ),
        "n_symbols": _count_bytes(words, SYMBOLS),
        "n_dup_lines": _count_duplicate_lines(
            TokenizedTexts(texts, separators=b"\n"), words
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


def surface_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute numeric features for each text, keyed by name. All features are 0 for a text with no words."""
    words = TokenizedTexts(texts)
    counts = surface_counts(texts, words)
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    n_lines = _count_bytes(words, b"\n") + 1
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()

    def word_fraction(vocabulary_mask: np.ndarray | pa.Array) -> np.ndarray:
        return words.total(np.asarray(vocabulary_mask)[words.ids]) / n_words

    rows, _, term_counts = words.tally()
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, rows, term_counts)
    is_adjacent_repeat = np.zeros(len(words.ids), bool)
    bigram_starts = window_starts(words.offsets, 2)
    is_adjacent_repeat[bigram_starts] = (
        words.ids[bigram_starts] == words.ids[bigram_starts + 1]
    )
    return {
        "log_words": np.log1p(words.counts),
        "words_per_line": words.counts / n_lines,
        "word_length": counts["word_chars"] / n_words,
        "short_words": word_fraction(word_lengths <= SHORT_WORD_LENGTH),
        "long_words": word_fraction(word_lengths >= LONG_WORD_LENGTH),
        "upper_case_words": word_fraction(pc.utf8_is_upper(words.vocabulary)),
        "words_with_letters": word_fraction(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "distinct_words": np.bincount(rows, minlength=len(texts)) / n_words,
        "commonest_word": max_term_counts / n_words,
        "stutters": words.total(is_adjacent_repeat) / n_words,
        "repeated_words": counts["n_repeat_words"] / n_words,
        "duplicate_lines": counts["n_dup_lines"] / n_lines,
        "symbols": counts["n_symbols"] / n_chars,
        "digits": _count_bytes(words, b"0123456789") / n_chars,
        "exclamations": _count_bytes(words, b"!?") / n_chars,
        "stops_and_commas": _count_bytes(words, b".,") / n_words,
    }


def _count_bytes(words: TokenizedTexts, byte_set: bytes) -> np.ndarray:
    return np.diff(
        np.searchsorted(
            np.flatnonzero(byte_membership_mask(words.data, byte_set)), words.bounds
        )
    )


def _count_duplicate_lines(lines: TokenizedTexts, words: TokenizedTexts) -> np.ndarray:
    has_word = np.zeros(len(lines.vocabulary), bool)
    has_word[lines.ids] = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    rows, line_ids, line_counts = lines.tally()
    return row_sums(
        (line_counts - 1) * has_word[line_ids],
        np.searchsorted(rows, np.arange(len(lines.offsets))),
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts = window_starts(words.offsets, REPEAT_WINDOW)
    ngram_ids = window_ids(
        words.ids, starts, REPEAT_WINDOW, within=words.rows()[starts]
    )
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    return words.total(
        interval_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words.ids))
    )
