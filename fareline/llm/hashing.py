"""Rolling hashes and minimizers for co-locating equal windows without shuffling a hash for every window."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import xxhash

from fareline.llm.arrays import run_starts, split_ranges

# The constants of the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))

_CACHE_CHUNK_SIZE = 1 << 15
_MAX_RUN_WINDOWS = 256


def fingerprints(items: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixing function, which is a bijection on 64-bit values for each seed."""
    bits = values.astype(np.uint64) + np.uint64(_HASH_BASE * (seed + 1) % 2**64)
    for shift, factor in _SPLITMIX_STEPS:
        bits ^= bits >> shift
        bits *= np.uint64(factor)
    return bits ^ (bits >> 31)


def rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """Return the polynomial hash of every window of ``width`` values. Only the high bits are well mixed."""
    hashes = terms = values * np.uint64(_HASH_BASE)
    span = 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-span] * np.uint64(pow(_HASH_BASE, span, 2**64)) + hashes[span:]
        )
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_BASE) + terms[span:]
            span += 1
    return hashes


def find_trigger_positions(values: np.ndarray, width: int, spacing: int) -> np.ndarray:
    """Return the start positions of a content-defined sample of about one in every ``spacing`` windows."""
    threshold = np.uint64((2**64 - 1) // spacing)
    positions = [
        start + np.flatnonzero(rolling_hash(chunk, width) <= threshold)
        for start, chunk in _iter_overlapping_chunks(values, width)
    ]
    return np.concatenate(positions)


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows, each with a start position, window count and shared anchor (minimizer).

    ``anchor_returns`` flags runs whose anchor recurs after the first window. Only those can contain two equal windows.
    """

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    anchor_returns: np.ndarray


def find_minimizer_runs(
    values: np.ndarray, offsets: np.ndarray, width: int, anchor_width: int
) -> MinimizerRuns:
    """Group all windows of ``width`` values that lie within a row into runs with the same anchor.

    A window's anchor is its minimizer: the smallest hash of its subwindows. Equal windows have equal anchors
    and adjacent windows usually do, so a run whose anchor occurs nowhere else contains no duplicate windows.
    """
    change_positions = []
    min_hashes = []
    ends_with_anchor = []
    for start, chunk in _iter_overlapping_chunks(values, width):
        hashes = rolling_hash(chunk, anchor_width)
        window_minima = _sliding_minimum(hashes, width - anchor_width + 1)
        chunk_run_starts = run_starts(window_minima)
        change_positions.append(start + chunk_run_starts)
        min_hashes.append(window_minima[chunk_run_starts])
        ends_with_anchor.append(hashes[width - anchor_width :] == window_minima)
    run_indices = run_starts(np.concatenate(min_hashes))
    change_positions = np.concatenate(change_positions)[run_indices]
    min_hashes = np.concatenate(min_hashes)[run_indices]

    # A duplicate start position produces an empty run, which split_ranges drops.
    starts = np.sort(
        np.concatenate((change_positions, offsets[:-1][np.diff(offsets) > 0]))
    )
    row_ends = offsets[np.searchsorted(offsets, starts, "right")]
    window_counts = np.minimum(
        np.diff(starts, append=len(values)), row_ends - width + 1 - starts
    ).clip(0)
    starts, window_counts, _ = split_ranges(starts, window_counts, _MAX_RUN_WINDOWS)
    anchors = mix64(min_hashes[np.searchsorted(change_positions, starts, "right") - 1])
    ends_with_anchor = np.concatenate(ends_with_anchor)
    ends_with_anchor[starts] = False
    return MinimizerRuns(
        starts, window_counts, anchors, np.logical_or.reduceat(ends_with_anchor, starts)
    )


def _iter_overlapping_chunks(
    values: np.ndarray, width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield overlapping chunks that fit the CPU cache, with their offsets. Each window is in exactly one chunk."""
    for start in range(0, len(values) + 1, _CACHE_CHUNK_SIZE):
        yield start, values[start : start + _CACHE_CHUNK_SIZE + width - 1]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values
