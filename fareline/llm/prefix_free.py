"""Suffix sorting by prefix-free parsing (Boucher et al., 2019).

A rolling hash selects trigger windows. Each phrase runs from one trigger to the end of the next, so no phrase suffix
longer than a trigger is a proper prefix of another. Text suffixes can therefore be ordered by their phrase suffixes,
with ties broken by the parse suffixes that follow. Only the dictionary of distinct phrases and the parse need to be
suffix-sorted, and both are small if the text is repetitive.
"""

from __future__ import annotations

import numpy as np

from fareline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    expand_ranges,
    run_starts,
)
from fareline.llm.hashing import find_trigger_positions


def sorted_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    depth: int,
    trigger_bytes: int = 4,
    phrase_bytes: int = 16,
) -> np.ndarray:
    """Return ``starts`` sorted by suffix. Suffixes that share their first ``depth`` bytes may appear in any order."""
    triggers = find_trigger_positions(text[1:], trigger_bytes, phrase_bytes) + 1
    phrase_starts = np.append(0, triggers)
    lengths = np.append(triggers + trigger_bytes, len(text)) - phrase_starts
    encoded = to_binary_array(
        text[expand_ranges(phrase_starts, lengths)], lengths_to_offsets(lengths)
    ).dictionary_encode()
    parse = encoded.indices.to_numpy()
    dictionary, entry_offsets = to_byte_buffer(encoded.dictionary)

    dictionary_ranks = suffix_ranks(dictionary, entry_offsets, depth)
    phrase_ranks = dictionary_ranks[entry_offsets[parse]]
    parse_ranks = np.append(
        suffix_ranks(phrase_ranks, np.array([0, len(parse)]), depth), 0
    )

    phrase_idx = np.searchsorted(phrase_starts, starts, "right") - 1
    phrase_suffix_ranks = dictionary_ranks[
        entry_offsets[parse[phrase_idx]] + starts - phrase_starts[phrase_idx]
    ]
    return starts[np.argsort(phrase_suffix_ranks << 32 | parse_ranks[phrase_idx + 1])]


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    """Compute the inverse suffix array of concatenated strings, comparing at least ``depth`` symbols.

    Uses prefix doubling, packing as many ranks into each sort key as fit in 63 bits. Tied suffixes share a rank: the
    1-based position of the first in their group. A rank is final once its suffix is unique or has been read to the
    end, so each pass sorts only the unresolved suffixes (Larsson and Sadakane, 2007).
    """
    tied = np.arange(len(symbols), dtype=np.int32)
    positions = tied + 1
    remaining = np.repeat(offsets[1:].astype(np.int32), np.diff(offsets)) - tied
    ranks = symbols.astype(np.int32) + 1
    prefix_length = 1
    while len(tied) and prefix_length < depth:
        rank_bits = int(ranks.max()).bit_length()
        keys = ranks.take(tied).astype(np.int64)
        for lookahead in range(
            prefix_length, prefix_length * (63 // rank_bits), prefix_length
        ):
            keys <<= rank_bits
            keys |= ranks.take(tied + lookahead, mode="clip") * (remaining > lookahead)
        prefix_length *= 63 // rank_bits
        order = np.argsort(keys)
        tied = tied[order]
        remaining = remaining[order]
        group_starts = run_starts(keys[order])
        group_sizes = np.diff(group_starts, append=len(tied))
        ranks[tied] = np.repeat(positions[group_starts], group_sizes)
        still_tied = np.flatnonzero(
            np.repeat(group_sizes > 1, group_sizes) & (remaining >= prefix_length)
        )
        tied = tied[still_tied]
        positions = positions[still_tied]
        remaining = remaining[still_tied]
    return ranks.astype(np.int64)
