"""Whitespace tokenization for batches of texts. Words are delimited by space, tab, line feed, vertical tab, form feed
and carriage return."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareline.llm.hashing import fingerprints

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class TokenizedTexts:
    """Dictionary-encoded words in order: ``codes`` index the batch's ``vocabulary`` and ``bounds`` are text offsets.

    A null text has no words.
    """

    def __init__(self, texts: pa.Array) -> None:
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = np.delete(codes, empty_indices)
        self.bounds: np.ndarray = offsets - np.searchsorted(empty_indices, offsets)
        self.counts: np.ndarray = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike dictionary codes, hashes are stable across batches."""
        return fingerprints(
            self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        )[self.codes]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each word in a buffer of concatenated texts."""
    is_space = _IS_SPACE[data]
    follows_boundary = np.concatenate(([True], is_space))
    follows_boundary[offsets] = True
    return np.flatnonzero(follows_boundary[:-1] & ~is_space)
