"""Deduplicate passages across documents with Aho-Corasick automata, keeping the earliest document's copy.

Hashes are only used to find candidates. Each candidate's text is fetched from the earlier document, and the automata
find every exact occurrence of its words, so a hash collision never causes a removal.

1. Count minimizers across blocks to filter out most windows.
2. Find the earliest document containing each remaining window.
3. Merge windows that are consecutive in that document into a passage, and fetch its text.
4. In each block, compile the passages into automata of bounded size and scan all of the block's documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.arrays import (
    to_byte_buffer,
    expand_ranges,
    offsets_to_row_indices,
    run_starts,
    split_ranges,
)
from fareline.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from fareline.llm.frames import Columns
from fareline.llm.hashing import mix64, rolling_hash, find_minimizer_runs
from fareline.llm.spans import SPANS_TYPE, Spans
from fareline.llm.tally import MESSAGE_SCHEMA, BlockAggregator, prefilter_key_bits
from fareline.llm.words import TokenizedTexts, word_starts

_PASSAGE_LOCATION_COLUMNS = ["source_id", "start", "length"]
_WINDOWS_PER_PASSAGE = 1024
_WORDS_PER_AUTOMATON = 200_000
_LETTERS_PER_WORD = 3
_MATCHES_AT_ONCE = 100_000
_BYTES_PER_ANCHOR = 16


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every window of ``window_words`` consecutive words that also occurs in a document with a smaller id.

    Windows are matched against the original input, without normalising words. Returns the documents with deduplicated
    ``text`` plus ``n_words``, ``n_removed`` and ``removed_spans`` (word positions, end exclusive), overwriting any
    columns with those names. Words are removed with their trailing whitespace; all other whitespace is preserved.

    Null, empty and short texts are unchanged, and an oversized text forms a single block. Rows with a null ``doc_id``
    are dropped. Rows with the same id are not deduplicated against each other. Empty input returns an empty DataFrame.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    blocks = BlockedCorpus(docs, block_bytes)
    # Both consumers of the candidates read all columns of this shuffle, so Spark computes it only once.
    candidates = _find_candidate_passages(blocks, window_words).repartition("block")
    locations = candidates.groupBy(*_PASSAGE_LOCATION_COLUMNS).agg(
        F.count("block").alias("blocks_asking")
    )
    source_passages = blocks.apply_with(
        locations.withColumn("block", blocks.block_of("source_id")),
        _extract_passages,
        "source_id long, start long, length long, passage string",
    )
    return blocks.rewrite(
        candidates.join(source_passages, _PASSAGE_LOCATION_COLUMNS, "left").select(
            "block", "source_id", "passage"
        ),
        _remove_passages,
        f"text string, n_words long, n_removed long, removed_spans {SPANS_TYPE}",
    )


def _find_candidate_passages(blocks: BlockedCorpus, window_words: int) -> DataFrame:
    """Return each ``block``'s candidate duplicate passages as word ranges in their earlier source documents."""
    anchor_width = max(1, window_words // 2)
    anchor_counts = BlockAggregator(
        blocks.count,
        key_bits=prefilter_key_bits(blocks.total_bytes // _BYTES_PER_ANCHOR),
    )
    first_occurrences = BlockAggregator(blocks.count, _reduce_first_occurrence)

    def emit_anchor_counts(block: Block) -> Columns:
        words = TokenizedTexts(block.texts)
        runs = find_minimizer_runs(
            words.hashes(), words.bounds, window_words, anchor_width
        )
        return anchor_counts.parcels(
            block.number, runs.anchors, np.ones_like(runs.starts)
        )

    def emit_candidate_windows(block: Block, responses: pa.Table) -> Columns:
        words = TokenizedTexts(block.texts)
        hashes = words.hashes()
        runs = find_minimizer_runs(hashes, words.bounds, window_words, anchor_width)
        is_repeated = (
            anchor_counts.totals(responses, runs.anchors, np.ones_like(runs.starts))[0]
            > 1
        )
        starts = expand_ranges(runs.starts[is_repeated], runs.windows[is_repeated])
        keys = mix64(rolling_hash(hashes, window_words)[starts])
        return first_occurrences.parcels(
            block.number, keys, *_to_document_positions(block, words, starts)
        )

    def merge_duplicate_windows(block: Block, responses: pa.Table) -> Columns:
        words = TokenizedTexts(block.texts)
        starts = expand_ranges(
            words.bounds[:-1], (words.counts - window_words + 1).clip(0)
        )
        doc_ids, doc_positions = _to_document_positions(block, words, starts)
        keys = mix64(rolling_hash(words.hashes(), window_words)[starts])
        source_ids, source_positions = first_occurrences.totals(
            responses, keys, doc_ids, doc_positions
        )
        duplicates = np.flatnonzero(source_ids < doc_ids)
        starts = starts[duplicates]
        doc_ids = doc_ids[duplicates]
        source_ids = source_ids[duplicates]
        source_positions = source_positions[duplicates]
        run_offsets = run_starts(
            doc_ids,
            source_ids,
            source_positions - starts,
            starts - np.arange(len(starts)),
        )
        source_positions, window_counts, run_idx = split_ranges(
            source_positions[run_offsets],
            np.diff(run_offsets, append=len(starts)),
            _WINDOWS_PER_PASSAGE,
        )
        candidates = np.unique(
            np.column_stack(
                (
                    source_ids[run_offsets][run_idx],
                    source_positions,
                    window_counts + window_words - 1,
                )
            ),
            axis=0,
        )
        return {
            "block": np.full(len(candidates), block.number),
            **dict(zip(_PASSAGE_LOCATION_COLUMNS, candidates.T, strict=True)),
        }

    candidate_windows = blocks.apply_with(
        anchor_counts.answers(blocks.apply(emit_anchor_counts, MESSAGE_SCHEMA)),
        emit_candidate_windows,
        MESSAGE_SCHEMA,
    )
    schema = "block long, source_id long, start long, length long"
    return blocks.apply_with(
        first_occurrences.answers(candidate_windows), merge_duplicate_windows, schema
    )


def _to_document_positions(
    block: Block, words: TokenizedTexts, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map word offsets in a block to document ids and positions. Rows with the same id are treated as one text."""
    rows = offsets_to_row_indices(words.bounds)[starts]
    first_rows = np.searchsorted(block.doc_ids, block.doc_ids)
    return block.doc_ids[rows], starts - words.bounds[first_rows][rows]


def _reduce_first_occurrence(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the smallest document id for each key, and the key's first position in that document."""
    doc_ids, positions = values
    first_ids = np.minimum.reduceat(doc_ids, starts)
    in_first_doc = doc_ids == np.repeat(first_ids, np.diff(starts, append=len(doc_ids)))
    return np.vstack(
        (
            first_ids,
            np.minimum.reduceat(
                np.where(in_first_doc, positions, np.iinfo(np.int64).max), starts
            ),
        )
    )


def _to_byte_ranges(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert word ranges to byte ranges, including trailing whitespace within the same text."""
    data, offsets = to_byte_buffer(texts)
    word_offsets = np.append(word_starts(data, offsets), len(data))
    text_ends = offsets[np.searchsorted(offsets, word_offsets[starts], "right")]
    return word_offsets[starts], np.minimum(word_offsets[ends], text_ends)


def _extract_passages(block: Block, places: pa.Table) -> Columns:
    data, offsets = to_byte_buffer(block.texts)
    source_starts = offsets[
        np.searchsorted(block.doc_ids, places["source_id"].to_numpy())
    ]
    first_word_idx = (
        np.searchsorted(word_starts(data, offsets), source_starts)
        + places["start"].to_numpy()
    )
    starts, ends = _to_byte_ranges(
        block.texts, first_word_idx, first_word_idx + places["length"].to_numpy()
    )
    text = data.tobytes()
    passages = [
        text[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    return {
        **{name: places[name] for name in _PASSAGE_LOCATION_COLUMNS},
        "passage": passages,
    }


def _remove_passages(block: Block, passages: pa.Table) -> Columns:
    words = TokenizedTexts(block.texts)
    passage_words = TokenizedTexts(passages["passage"].combine_chunks())
    source_ids = passages["source_id"].to_numpy()
    rows = offsets_to_row_indices(words.bounds)
    max_ends = np.zeros(len(words.codes), np.int64)
    for ends, passage_idx in _find_occurrences(words, passage_words):
        starts = ends - passage_words.counts[passage_idx]
        is_duplicate = (rows[starts] == rows[ends - 1]) & (
            source_ids[passage_idx] < block.doc_ids[rows[starts]]
        )
        np.maximum.at(max_ends, starts[is_duplicate], ends[is_duplicate])
    starts = np.flatnonzero(max_ends)
    removed_words = Spans(starts, max_ends[starts], words.bounds)
    removed_bytes = Spans(
        *_to_byte_ranges(block.texts, removed_words.starts, removed_words.ends),
        to_byte_buffer(block.texts)[1],
    )
    return {
        "text": removed_bytes.cut_from(block.texts),
        "n_words": words.counts,
        "n_removed": removed_words.covered(),
        "removed_spans": removed_words.per_row(),
    }


def _find_occurrences(
    words: TokenizedTexts, passages: TokenizedTexts
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all matches in batches of (exclusive end word positions, passage indices)."""
    unknown_code = len(words.vocabulary)
    codes = (
        pc.index_in(passages.vocabulary, words.vocabulary)
        .fill_null(unknown_code)
        .to_numpy()[passages.codes]
    )
    encoded_text = _spelled(words.codes, unknown_code)
    patterns = _spelled(codes, unknown_code)
    offsets = (passages.bounds * _LETTERS_PER_WORD).tolist()
    shard_starts = run_starts(passages.bounds[:-1] // _WORDS_PER_AUTOMATON)
    for shard in np.split(np.arange(len(passages.counts)), shard_starts)[1:]:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_idx in shard.tolist():
            automaton.add_word(
                patterns[offsets[passage_idx] : offsets[passage_idx + 1]], passage_idx
            )
        automaton.make_automaton()
        matches = chain.from_iterable(automaton.iter(encoded_text))
        while len(
            batch := np.fromiter(islice(matches, 2 * _MATCHES_AT_ONCE), np.int64)
        ):
            yield batch[::2] // _LETTERS_PER_WORD + 1, batch[1::2]


def _spelled(codes: np.ndarray, highest: int) -> str:
    """Encode each word code as a fixed-width string, using a disjoint alphabet for each character position.

    This aligns matches to word boundaries, keeps the branching factor low, and stops long words from deepening the
    automaton.
    """
    base = math.floor(highest ** (1 / _LETTERS_PER_WORD)) + 2
    all_codes = np.arange(highest + 1, dtype=np.uint32)[:, None]
    positions = np.arange(_LETTERS_PER_WORD)
    char_table = (all_codes // base**positions % base + positions * base + 1).astype(
        "<u2"
    )
    return char_table.take(codes, axis=0).tobytes().decode("utf-16-le")
