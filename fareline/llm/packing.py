"""Pack documents into training sequences in ``doc_id`` order, using minimum-cost cut points.

The corpus is range-partitioned by id into shards of equal byte size. Each shard is tokenized and packed by one task,
so the texts are shuffled once, and the only overhead of sharding is one partially filled sequence per shard.
"""

from __future__ import annotations

import math
from collections import deque
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    iter_slices,
    split_ranges,
)
from fareline.llm.blocks import estimate_row_bytes
from fareline.llm.bpe import TOKEN_DTYPE, Codec, read_tokenizer, unpack_token_ids
from fareline.llm.frames import Columns, arrow_schema, to_arrow_table
from fareline.sources.scratch import reliable_checkpoint

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, padding long, token_ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: long' for name in _PIECE_FIELDS)}>>"
)
_SENTENCE_END_PATTERN = r"""[.!?]["')\]]*(</w>)?$"""
_MAX_SHARDS = 1 << 24
_ENCODE_BATCH_BYTES = 5 << 20
_FALLBACK_CUTS_PER_SEQUENCE = 16


@dataclass(frozen=True)
class CutCosts:
    """Penalties for cutting inside a document, in padding tokens. Cuts at document boundaries have no penalty."""

    after_sentence: int = 32
    within_sentence: int = 128


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = 2048,
    eos_id: int = 1,
    costs: CutCosts = CutCosts(),
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and pack them in order into sequences of at most ``max_tokens``.

    Each row has ``sequence_id`` (increasing in corpus order, with gaps), ``n_tokens``, ``token_ids`` (little-endian
    uint32), ``pieces`` (see ``explode_sequence_pieces``), and the ``padding`` needed to reach ``max_tokens``, which is
    0 if the length is a power of two. Cuts minimise unused capacity plus their ``costs``. They fall at document or
    sentence boundaries, or at regular intervals within sentences longer than 1/16 of ``max_tokens``.

    A null or empty text yields only ``eos_id``, and a long text spans multiple sequences. Rows with a null ``doc_id``
    are dropped. Rows with duplicate ids are all packed, ordered by text. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    docs = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).filter("doc_id IS NOT NULL")
    shard_boundaries = _compute_shard_boundaries(docs, shard_bytes)
    packer = _SequencePacker(read_tokenizer(tokenizer_file), max_tokens, eos_id, costs)
    schema = arrow_schema(_SEQUENCES_SCHEMA)

    @F.arrow_udf("long")
    def assign_shard(doc_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(shard_boundaries[1:], doc_ids.to_numpy(), "right")
        )

    shards = docs.withColumn("shard", assign_shard("doc_id")).groupBy("shard")
    return shards.applyInArrow(
        lambda shard: to_arrow_table(packer.packed(shard), schema), _SEQUENCES_SCHEMA
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per document piece, each with its own slice of ``token_ids``.

    ``start`` is the piece's token position in the document and ``offset`` is its position in the sequence.
    ``doc_tokens`` is the document's total token count.
    """
    pieces = sequences.select("sequence_id", "token_ids", F.inline("pieces"))
    piece_token_ids = F.substring(
        "token_ids",
        F.col("offset") * TOKEN_DTYPE.itemsize + 1,
        F.col("length") * TOKEN_DTYPE.itemsize,
    )
    return pieces.withColumn("token_ids", piece_token_ids)


def find_optimal_cuts(
    positions: list[int], penalties: list[int], max_tokens: int
) -> list[int]:
    """Select the cuts from ascending ``positions`` that minimise unused capacity plus penalties.

    The first and last positions are always selected. A sequence from j to i costs
    ``max_tokens - positions[i] + positions[j]``, so the best j minimises ``cost[j] + positions[j]`` over a sliding
    window. A monotonic queue provides that minimum in amortised constant time.
    """
    queue = deque([(positions[0], positions[0], 0)])
    predecessors = [0] * len(positions)
    for i in range(1, len(positions)):
        position = positions[i]
        while queue[0][1] < position - max_tokens:
            queue.popleft()
        value, _, predecessors[i] = queue[0]
        value += max_tokens + penalties[i]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position, i))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[i] for i in reversed(cut_indices)]


def _compute_shard_boundaries(docs: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the first ``doc_id`` of each shard, based on an exact running total of bytes.

    The shard size is increased if needed to keep the shard count within ``_MAX_SHARDS``.
    """
    doc_sizes = docs.groupBy("doc_id").agg(F.sum(estimate_row_bytes()).alias("bytes"))
    partitioned_sizes = reliable_checkpoint(
        doc_sizes.repartitionByRange("doc_id").withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    partition_bytes = dict(partitioned_sizes.groupBy("range_no").sum("bytes").collect())
    partition_offsets = lengths_to_offsets(
        [partition_bytes.get(i, 0) for i in range(max(partition_bytes, default=0) + 1)]
    ).tolist()
    shard_bytes = max(shard_bytes, math.ceil(partition_offsets[-1] / _MAX_SHARDS))
    local_offset = F.sum("bytes").over(
        Window.partitionBy("range_no").orderBy("doc_id")
    ) - F.col("bytes")
    global_offset = (
        F.expr(
            f"array({', '.join(f'{offset}L' for offset in partition_offsets)})[range_no]"
        )
        + local_offset
    )
    shards = partitioned_sizes.select(
        "doc_id", F.floor(global_offset / shard_bytes).alias("shard")
    )
    return np.sort(
        shards.groupBy("shard")
        .agg(F.min("doc_id").alias("doc_id"))
        .toArrow()["doc_id"]
        .to_numpy()
    )


@dataclass
class _SequencePacker:
    """Tokenizes and packs shards one at a time within a task."""

    definition: str
    max_tokens: int
    end_id: int
    costs: CutCosts

    @cached_property
    def _codec(self) -> Codec:
        return Codec(self.definition)

    def packed(self, shard: pa.Table) -> Columns:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = shard["text"].combine_chunks()
        encoded = pa.concat_arrays(
            [
                self._codec.encode(texts[batch_slice])
                for batch_slice in iter_slices(texts, _ENCODE_BATCH_BYTES)
            ]
        )
        token_ids, doc_offsets = unpack_token_ids(
            pc.binary_join_element_wise(
                encoded, TOKEN_DTYPE.type(self.end_id).tobytes(), b""
            )
        )
        cuts = np.array(
            find_optimal_cuts(
                *self._possible_cuts(token_ids, doc_offsets), self.max_tokens
            )
        )

        piece_offsets = np.union1d(cuts, doc_offsets)
        starts = piece_offsets[:-1]
        doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
        sequence_idx = np.searchsorted(cuts, starts, "right") - 1
        doc_ids = shard["doc_id"].to_numpy()[doc_idx]
        doc_tokens = np.diff(doc_offsets)[doc_idx]
        fields = [
            doc_ids,
            starts - doc_offsets[doc_idx],
            np.diff(piece_offsets),
            doc_tokens,
            starts - cuts[sequence_idx],
        ]
        lengths = np.diff(cuts)
        return {
            "sequence_id": shard["shard"][0].as_py() << 32 | np.arange(len(lengths)),
            "n_tokens": lengths,
            "padding": np.where(lengths & (lengths - 1), self.max_tokens - lengths, 0),
            "token_ids": to_binary_array(token_ids, cuts),
            "pieces": to_list_array(
                pa.StructArray.from_arrays(fields, _PIECE_FIELDS),
                np.searchsorted(piece_offsets, cuts),
            ),
        }

    def _possible_cuts(
        self, token_ids: np.ndarray, doc_offsets: np.ndarray
    ) -> tuple[list[int], list[int]]:
        is_sentence_end = pc.match_substring_regex(
            self._codec.tokens, _SENTENCE_END_PATTERN
        ).to_numpy(zero_copy_only=False)
        # Cut type per position: 0 = none, 1 = mid-sentence, 2 = sentence boundary, 3 = document boundary.
        cut_types = np.zeros(len(token_ids) + 1, np.int8)
        cut_types[1:][is_sentence_end.take(token_ids, mode="clip")] = 2
        cut_types[doc_offsets] = 3
        sentence_offsets = np.flatnonzero(cut_types)
        step = max(1, self.max_tokens // _FALLBACK_CUTS_PER_SEQUENCE)
        fallback_cuts, _, _ = split_ranges(
            sentence_offsets[:-1], np.diff(sentence_offsets), step
        )
        cut_types[fallback_cuts] = cut_types[fallback_cuts].clip(1)
        positions = np.flatnonzero(cut_types)
        penalties = np.array(
            [0, self.costs.within_sentence, self.costs.after_sentence, 0]
        )[cut_types[positions]]
        return positions.tolist(), penalties.tolist()
