"""Language-agnostic, document-level text statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareline.llm.arrays import to_byte_buffer, offsets_to_row_indices, run_starts
from fareline.llm.hashing import rolling_hash
from fareline.llm.words import TokenizedTexts

_BYTE_CLASSES = {
    "lower_share": string.ascii_lowercase.encode(),
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": b" \t",
    "line_break_share": b"\n",
    "full_stop_share": b".",
    "pause_share": b",;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+<=>@\\^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}
STATISTICS = (
    "bytes",
    "byte_entropy",
    *_BYTE_CLASSES,
    "words",
    "mean_word_bytes",
    "word_bytes_spread",
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "upper_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_trigram_share",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. Null or empty texts yield all zeros."""
    stats = _byte_statistics(texts) | _word_statistics(TokenizedTexts(texts))
    return np.column_stack([stats[name] for name in STATISTICS]).astype(np.float64)


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    lengths = np.diff(offsets)
    counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    probabilities = counts / lengths.clip(1)[:, None]
    return {
        "bytes": lengths,
        "byte_entropy": -(
            probabilities * np.log2(np.where(counts > 0, probabilities, 1))
        ).sum(axis=1),
        **{
            name: counts[:, list(members)].sum(axis=1) / lengths.clip(1)
            for name, members in _BYTE_CLASSES.items()
        },
    }


def _word_statistics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    rows = offsets_to_row_indices(words.bounds)
    n_texts = len(words.counts)
    divisor = words.counts.clip(1)

    def mean_per_text(vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        prefix_sums = np.append(
            0, np.cumsum(np.asarray(vocab_values).take(words.codes), dtype=np.int64)
        )
        return np.diff(prefix_sums[words.bounds]) / divisor

    def share_per_text(row_indices: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, minlength=n_texts) / divisor

    def count_values(
        row_indices: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and frequency of each distinct value per text. Values must fit in 40 bits."""
        keys = np.sort(row_indices << 40 | values)
        starts = run_starts(keys)
        return keys[starts] >> 40, np.diff(starts, append=len(keys))

    lengths = pc.binary_length(words.vocabulary).to_numpy().astype(np.int64)
    mean_length = mean_per_text(lengths)
    word_rows, frequencies = count_values(rows, words.codes)
    max_frequency = np.zeros(n_texts, np.int64)
    np.maximum.at(max_frequency, word_rows, frequencies)
    same_text = rows[:-2] == rows[2:]
    trigram_rows, _ = count_values(
        rows[2:][same_text],
        (rolling_hash(words.hashes(), 3)[same_text] >> 24).view(np.int64),
    )
    return {
        "words": words.counts,
        "mean_word_bytes": mean_length,
        "word_bytes_spread": np.sqrt(
            (mean_per_text(lengths**2) - mean_length**2).clip(0)
        ),
        "short_word_share": mean_per_text(lengths <= 3),
        "long_word_share": mean_per_text(lengths >= 15),
        "letterless_word_share": mean_per_text(
            pc.invert(pc.match_substring_regex(words.vocabulary, r"\pL"))
        ),
        "upper_word_share": mean_per_text(pc.utf8_is_upper(words.vocabulary)),
        "distinct_word_share": share_per_text(word_rows),
        "top_word_share": max_frequency / divisor,
        "stutter_share": share_per_text(
            rows[1:][(words.codes[1:] == words.codes[:-1]) & (rows[1:] == rows[:-1])]
        ),
        "distinct_trigram_share": np.bincount(trigram_rows, minlength=n_texts)
        / (words.counts - 2).clip(1),
    }
