"""Exact substring deduplication using suffix arrays built by prefix-free parsing.

Suffixes that start with the same window of bytes share a minimizer (anchor), so the suffix array can be sharded by
minimizer. Each shard needs only its own runs: the text covered by consecutive windows that share a minimizer.

1. Count the minimizers in each block. A run whose minimizer occurs only once has no duplicates and is not shuffled.
2. Shuffle the other runs to their shards, sending identical bytes once per block. The result is highly repetitive.
3. Deduplicate the runs in each shard, keeping the earliest. Skip runs whose minimizer is now unique.
4. Sort each shard's suffixes, group those that share their first ``min_bytes`` bytes, and keep the earliest per group.
5. Send the offsets of the duplicates back to the blocks, which remove them.

Hashes are used only for routing. Every removal is verified by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.arrays import to_byte_buffer, expand_ranges, run_starts
from fareline.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from fareline.llm.frames import Columns, arrow_schema, to_arrow_table
from fareline.llm.hashing import MinimizerRuns, fingerprints, mix64, find_minimizer_runs
from fareline.llm.prefix_free import sorted_suffixes
from fareline.llm.spans import SPANS_TYPE, Spans
from fareline.llm.tally import MESSAGE_SCHEMA, BlockAggregator, prefilter_key_bits

_MINIMIZER_RUNS_SCHEMA = (
    "shard long, stretch binary, doc_id long, start long, windows long"
)
_DUPLICATES_SCHEMA = "doc_id long, start long, windows long"
_SHARDS_PER_BLOCK = 8
_COMPARE_BATCH_SIZE = 1 << 15
# A minimizer with roughly 2**HOT_BITS or more distinct runs is a hot key, too large for a single shard.
HOT_BITS = 12


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 100, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also starts earlier in the corpus.

    An earlier occurrence is in a document with a smaller id, or at a smaller offset in the same document (overlaps
    included). Substrings are matched against the original input and never cross documents. Adds or replaces the
    columns ``n_bytes``, ``n_removed``, ``removed_spans`` (byte offsets, end exclusive) and ``kept_bytes``. ``text``
    is set to the remaining bytes, with partially removed characters replaced by U+FFFD.

    Null, empty and short texts are unchanged, and an oversized text forms a single block of its own size. Rows with a
    null ``doc_id`` are dropped, and rows that share one are ordered by text. Empty input returns an empty DataFrame.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    blocks = BlockedCorpus(docs, block_bytes)
    schema = arrow_schema(_DUPLICATES_SCHEMA)

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for duplicates in _iter_duplicate_windows(batches, min_bytes):
            yield from to_arrow_table(duplicates, schema).to_batches()

    def remove_duplicates(block: Block, duplicates: pa.Table) -> Columns:
        _, offsets = to_byte_buffer(block.texts)
        starts = duplicates["start"].to_numpy()
        removed_spans = Spans(
            starts, starts + duplicates["windows"].to_numpy() + min_bytes - 1, offsets
        )
        return {
            "text": removed_spans.cut_from(block.texts),
            "n_bytes": np.diff(offsets),
            "n_removed": removed_spans.covered(),
            "removed_spans": removed_spans.per_row(),
        }

    duplicates_df = (
        _find_candidate_runs(blocks, min_bytes)
        .groupBy("shard")
        .applyInArrow(find_duplicates, _DUPLICATES_SCHEMA)
    )
    deduplicated = blocks.rewrite(
        duplicates_df.select(
            blocks.block_of("doc_id").alias("block"), "start", "windows"
        ),
        remove_duplicates,
        f"text binary, n_bytes long, n_removed long, removed_spans {SPANS_TYPE}",
    )
    return deduplicated.withColumns(
        {
            "kept_bytes": F.col("text"),
            "text": F.make_valid_utf8(F.col("text").cast("string")),
        }
    )


def _find_candidate_runs(blocks: BlockedCorpus, width: int) -> DataFrame:
    """Return the runs that may contain duplicates. Runs already seen in the same block have a null ``stretch``."""
    num_shards = blocks.count * _SHARDS_PER_BLOCK
    aggregator = BlockAggregator(
        blocks.count,
        _reduce_sum_and_max,
        prefilter_key_bits(blocks.total_bytes // _anchor_width(width)),
    )

    def count_minimizers(block: Block) -> Columns:
        text, runs, counts = _compute_runs_and_counts(block.texts, width)
        # The maximum number of leading zeros in the hashes estimates the number of distinct runs, as in HyperLogLog.
        hashes = fingerprints(
            _extract_substrings(text, runs.starts, runs.windows + width - 1)
        )
        hash_ranks = 64 - np.log2(hashes | 1).astype(np.int64)
        return aggregator.parcels(
            block.number,
            runs.anchors,
            counts,
            np.where(hash_ranks >= HOT_BITS - 1, 1, 0),
        )

    def assign_shards(block: Block, responses: pa.Table) -> Columns:
        text, runs, counts = _compute_runs_and_counts(block.texts, width)
        # A minimizer with no response occurs only in this block, so its count alone decides whether it is a hot key.
        counts, high_cardinality = aggregator.totals(
            responses, runs.anchors, counts, np.ones_like(counts)
        )
        columns = (
            runs.starts,
            runs.windows,
            runs.anchors,
            (counts >> HOT_BITS) * high_cardinality > 0,
        )
        starts, windows, keys, is_hot = (column[counts > 1] for column in columns)
        substrings = _nullify_duplicates(
            _extract_substrings(text, starts, windows + width - 1)
        )
        # Avoid skew by splitting the runs of a hot minimizer into single windows, each sharded by its own hash.
        is_hot &= substrings.is_valid().to_numpy(zero_copy_only=False)
        hot_window_starts = expand_ranges(starts[is_hot], windows[is_hot])
        hot_windows = _extract_substrings(text, hot_window_starts, width)
        starts = np.concatenate((starts[~is_hot], hot_window_starts))
        substrings = pa.concat_arrays(
            [substrings.filter(~is_hot), _nullify_duplicates(hot_windows)]
        )
        keys = np.concatenate((keys[~is_hot], fingerprints(hot_windows)))
        random_keys = mix64(starts, seed=block.number)
        return {
            "shard": np.where(substrings.is_valid(), keys, random_keys)
            % np.uint64(num_shards),
            "stretch": substrings,
            "doc_id": block.doc_ids[
                np.searchsorted(to_byte_buffer(block.texts)[1], starts, "right") - 1
            ],
            "start": starts,
            "windows": np.concatenate(
                (windows[~is_hot], np.ones_like(hot_window_starts))
            ),
        }

    return blocks.apply_with(
        aggregator.answers(blocks.apply(count_minimizers, MESSAGE_SCHEMA)),
        assign_shards,
        _MINIMIZER_RUNS_SCHEMA,
    )


def _anchor_width(width: int) -> int:
    return max(1, width // 3)


def _compute_runs_and_counts(
    texts: pa.Array, width: int
) -> tuple[bytes, MinimizerRuns, np.ndarray]:
    """Return the concatenated texts, their minimizer runs, and each run's contribution to its minimizer's count."""
    data, offsets = to_byte_buffer(texts)
    text = data.tobytes()
    runs = find_minimizer_runs(data, offsets, width, _anchor_width(width))
    # Periodic text can have the same minimizer throughout, so a single run can contain duplicate windows.
    counts = np.ones_like(runs.starts)
    periodic = runs.anchor_returns
    counts[periodic] += _may_have_internal_duplicates(
        text, runs.starts[periodic], runs.windows[periodic], width
    )
    return text, runs, counts


def _reduce_sum_and_max(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.vstack(
        (np.add.reduceat(values[0], starts), np.maximum.reduceat(values[1], starts))
    )


def _may_have_internal_duplicates(
    text: bytes, starts: np.ndarray, windows: np.ndarray, width: int
) -> np.ndarray:
    """Flag runs that may contain duplicate windows. In such a run, the bytes shared by all windows occur again."""
    last_starts = (starts + windows - 1).tolist()
    has_repeat = [
        text.find(text[last : first + width], last + 1, last + width) >= 0
        for first, last in zip(starts.tolist(), last_starts, strict=True)
    ]
    return np.array(has_repeat, bool)


def _extract_substrings(
    text: bytes, starts: np.ndarray, lengths: np.ndarray | int
) -> list[bytes]:
    return [
        text[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
    ]


def _nullify_duplicates(substrings: list[bytes]) -> pa.Array:
    """Replace all but the first occurrence of each substring with null."""
    array = pa.array(substrings, pa.binary())
    return pc.if_else(_is_first_occurrence(array), array, None)


def _is_first_occurrence(substrings: pa.Array) -> np.ndarray:
    """Return a mask that marks the first occurrence of each non-null substring."""
    codes = substrings.dictionary_encode(null_encoding="encode").indices.to_numpy()
    is_first = np.zeros(len(substrings), bool)
    is_first[np.unique(codes, return_index=True)[1]] = True
    return is_first & substrings.is_valid().to_numpy(zero_copy_only=False)


def _iter_duplicate_windows(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    """Yield a shard's duplicate windows. Duplicate runs are emitted per batch, so only distinct runs stay in memory."""
    distinct_runs = None
    for batch in batches:
        rows = (
            batch
            if distinct_runs is None
            else pa.concat_batches([distinct_runs, batch])
        )
        rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        is_first = _is_first_occurrence(rows["stretch"])
        distinct_runs = rows.filter(is_first)
        yield rows.drop_columns("stretch").filter(~is_first)

    _, runs, counts = _compute_runs_and_counts(distinct_runs["stretch"], width)
    group_ids = np.unique(runs.anchors, return_inverse=True)[1]
    # If a minimizer has only single-window runs, as hot keys do, all its duplicates were already emitted above.
    may_repeat = (
        (np.bincount(group_ids, counts) > 1)
        & (np.bincount(group_ids, runs.windows > 1) > 0)
    )[group_ids]
    if may_repeat.any():
        yield _find_duplicates_in_distinct_runs(distinct_runs.filter(may_repeat), width)


def _find_duplicates_in_distinct_runs(shard: pa.RecordBatch, width: int) -> Columns:
    """Return ranges of windows that duplicate an earlier window. Input runs must be distinct and in corpus order."""
    text, offsets = to_byte_buffer(shard["stretch"])
    suffixes = sorted_suffixes(
        text, expand_ranges(offsets[:-1], shard["windows"].to_numpy()), width
    )

    windows = sliding_window_view(text, width)
    is_group_start = np.ones(len(suffixes), bool)
    for i in range(1, len(suffixes), _COMPARE_BATCH_SIZE):
        sorted_windows = windows[suffixes[i - 1 : i + _COMPARE_BATCH_SIZE]]
        is_group_start[i : i + _COMPARE_BATCH_SIZE] = (
            sorted_windows[1:] != sorted_windows[:-1]
        ).any(axis=1)
    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[suffixes] = True
    is_duplicate[np.minimum.reduceat(suffixes, np.flatnonzero(is_group_start))] = False

    positions = np.flatnonzero(is_duplicate)
    rows = np.searchsorted(offsets, positions, "right") - 1
    range_starts = run_starts(rows, positions - np.arange(len(positions)))
    rows = rows[range_starts]
    return {
        "doc_id": shard["doc_id"].to_numpy()[rows],
        "start": shard["start"].to_numpy()[rows]
        + positions[range_starts]
        - offsets[rows],
        "windows": np.diff(range_starts, append=len(positions)),
    }
