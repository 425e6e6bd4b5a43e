"""Brute-force reference implementations of the exact operators. Texts are passed as a dict keyed by ID."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words, window_size):
    return [
        tuple(words[start : start + window_size])
        for start in range(len(words) - window_size + 1)
    ]


def connected_components(ids, edges):
    component_ids = {node: node for node in ids}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def count_surface_features(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(sliding_windows(words, 3))
    repeated = {
        i + offset
        for i, window in enumerate(sliding_windows(words, 3))
        if trigram_counts[window] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def shingle_set(text, shingle_size):
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return (
        set(sliding_windows(words, min(shingle_size, len(words)))) if words else set()
    )


def near_copy_groups(texts, shingle_size, threshold):
    """Group texts by Jaccard similarity and return (ID, shingle count, component ID, kept) rows."""
    shingles = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    min_jaccard = Fraction(str(threshold))
    overlaps = {
        (a, b): len(shingles[a] & shingles[b]) for a, b in combinations(shingles, 2)
    }
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n and Fraction(n, len(shingles[a]) + len(shingles[b]) - n) >= min_jaccard
    ]
    return [
        (doc_id, len(shingles[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in connected_components(shingles, edges).items()
    ]


def group_similar_vectors(vectors, threshold):
    """Group vectors by cosine similarity and return (ID, degree, component ID, kept) rows."""
    arrays = {
        vec_id: np.array(vector or [], float) for vec_id, vector in vectors.items()
    }
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in arrays.items()
        if np.isfinite(vector).all() and vector.any()
    }
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(valid_vectors.items(), 2)
        if len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= threshold
    ]
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (vec_id, degrees[vec_id], min_id, vec_id == min_id)
        for vec_id, min_id in connected_components(vectors, edges).items()
    ]


def words_left(texts, window_size):
    """Map each ID to the words remaining after removing windows that also occur in a document with a lower ID."""
    seen, remaining = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        windows = sliding_windows(words, window_size)
        removed = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        remaining[doc_id] = [word for i, word in enumerate(words) if i not in removed]
        seen.update(windows)
    return remaining


def formatted_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match):
        doubled = "".join(
            str(digit * (1 + i % 2))
            for i, digit in enumerate(reversed(extract_digits(match)))
        )
        return (
            14 <= len(extract_digits(match)) <= 19
            and sum(extract_digits(doubled)) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])
