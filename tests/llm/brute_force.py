"""Brute-force reference implementations of the text and vector operators."""

from __future__ import annotations

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

Rows = list[tuple[int, str | None]]

_SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def get_shingles(text: str | None, width: int = 5) -> frozenset:
    words = split_words(text, lower=True)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(
    rows: Rows, width: int = 5, threshold: float = 0.8
) -> dict[tuple[int, int], float]:
    shingle_sets = sorted(
        (doc_id, shingles)
        for doc_id, text in rows
        if (shingles := get_shingles(text, width))
    )
    min_similarity = Fraction(str(threshold))
    pairs = {}
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        overlap = len(left_set & right_set)
        if (
            overlap
            and (
                similarity := Fraction(
                    overlap, len(left_set) + len(right_set) - overlap
                )
            )
            >= min_similarity
        ):
            pairs[left_id, right_id] = float(similarity)
    return pairs


def components(nodes: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def find_flagged_spans(flags: list[bool]) -> list[tuple[int, int]]:
    return [
        match.span()
        for match in re.finditer("1+", "".join("01"[flag] for flag in flags))
    ]


def flag_repeated_words(rows: Rows, width: int = 13) -> dict[int, list[bool]]:
    seen, duplicate_flags = set(), {}
    for doc_id, text in sorted(rows):
        words = split_words(text)
        ngrams = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        duplicate_flags[doc_id] = [False] * len(words)
        for start, ngram in enumerate(ngrams):
            if ngram in seen:
                duplicate_flags[doc_id][start : start + width] = [True] * width
        seen.update(ngrams)
    return duplicate_flags


def flag_repeated_bytes(rows: Rows, width: int = 100) -> dict[int, list[bool]]:
    seen, duplicate_flags = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_flags[doc_id] = [False] * len(data)
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                duplicate_flags[doc_id][start : start + width] = [True] * width
            seen.add(data[start : start + width])
    return duplicate_flags


def drop_flagged(items: list | bytes, flags: list[bool]) -> list:
    return [item for item, flag in zip(items, flags, strict=True) if not flag]


def known_secrets(text: str | None, whole: bool = False) -> list[tuple[str, int, int]]:
    secrets = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in _SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def score_with_add_one_smoothing(
    training_texts: list[str | None], texts: list[str | None]
) -> list[tuple[int, int, float]]:
    """Return (token count, in-vocabulary token count, log10 probability) for each text.

    Uses a unigram model with add-one smoothing. ``None`` is the end-of-text token.
    """
    counts = Counter(
        token
        for text in training_texts
        for token in (*split_words(text, lower=True), None)
    )
    denominator = counts.total() + len(counts) + 1
    freqs_per_text = [
        [counts[token] for token in (*split_words(text, lower=True), None)]
        for text in texts
    ]
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 1) / denominator) for count in freqs),
        )
        for freqs in freqs_per_text
    ]


def top_k_matches(queries: list[tuple], vectors: list[tuple], k: int) -> list[tuple]:
    def dot_product(left_vector: list, right_vector: list) -> float:
        total = 0
        for left, right in zip(left_vector, right_vector, strict=True):
            total += left * right
        return total

    matches = []
    for query_id, query in sorted(queries):
        ranked = sorted(
            (-dot_product(query, vector), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return matches
