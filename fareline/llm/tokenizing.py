"""BPE encoding and decoding, with token ids cached per content-defined chunk.

A rolling hash splits texts into chunks, so a passage yields the same chunks regardless of its position. The most
frequent chunks in the corpus are encoded once and sent to every task. Other chunks are encoded and cached per task,
which is cheaper than shuffling them. Texts and token ids are never shuffled.

Chunk boundaries can fall inside words, so the ids of adjacent chunks cannot simply be concatenated. The words around
each boundary are re-encoded as one window (a seam), which is widened until its ends match the ids of both chunks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.arrays import to_byte_buffer, iter_slices
from fareline.llm.bpe import TOKEN_DTYPE, Codec, read_tokenizer
from fareline.llm.frames import Columns, map_batches, split_text_batches
from fareline.llm.hashing import fingerprints, find_trigger_positions

_TRIGGER_BYTES = 8
_MAX_SHARED_CHUNK_BYTES = 2048
_CACHE_BYTES = 32 << 20


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    chunk_bytes: int = 512,
    shared_chunks: int = 8192,
    decode: bool = False,
) -> DataFrame:
    """Add or replace the ``token_ids`` (little-endian uint32) and ``n_tokens`` columns.

    The ids match the ``tokenizers`` library's output for the full text, without truncation, padding or added special
    tokens. Only ``text`` is read, and null text yields no ids. At most ``shared_chunks`` chunks of up to 2 KiB are sent
    to all tasks; 0 skips the two scans that find them. Neither ``shared_chunks`` nor ``chunk_bytes`` affects the ids.
    ``decode`` also adds the output of ``decode_documents``, avoiding a second Python process per task.
    Duplicate rows are preserved, and empty input yields empty output.
    """
    definition = read_tokenizer(tokenizer_file)
    text = F.col("text").cast("string")
    shared = (
        _encode_most_frequent_chunks(
            docs.select(text), definition, chunk_bytes, shared_chunks
        )
        if shared_chunks
        else {}
    )
    field_names = ["token_ids", "decoded"] if decode else ["token_ids"]

    @F.arrow_udf("token_ids binary, decoded string" if decode else "token_ids binary")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in batches:
            encoder = encoder or ChunkEncoder(Codec(definition), shared)
            for row_slice in iter_slices(texts):
                ids = pa.array(
                    encoder.encode(chunk_texts(texts[row_slice], chunk_bytes)),
                    pa.binary(),
                )
                yield pa.StructArray.from_arrays(
                    [ids, encoder.codec.decode(ids)] if decode else [ids], field_names
                )

    struct_df = docs.withColumn("token_ids", encode_batches(text))
    encoded_df = struct_df.withColumns(
        {name: F.col("token_ids")[name] for name in field_names}
    )
    return encoded_df.withColumn(
        "n_tokens", F.expr(f"octet_length(token_ids) div {TOKEN_DTYPE.itemsize}")
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, keeping special tokens. Null decodes to an empty string."""
    definition = read_tokenizer(tokenizer_file)

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = None
        for batch in batches:
            codec = codec or Codec(definition)
            for row_slice in iter_slices(batch):
                yield codec.decode(batch[row_slice])

    return encoded_df.withColumn("decoded", decode_batches("token_ids"))


def chunk_texts(texts: pa.Array, chunk_bytes: int) -> list[list[bytes]]:
    """Split each text at UTF-8 character boundaries into chunks averaging about ``chunk_bytes`` bytes."""
    data, offsets = to_byte_buffer(texts)
    boundaries = find_trigger_positions(data, _TRIGGER_BYTES, chunk_bytes)
    boundaries = boundaries[data[boundaries] & 0xC0 != 0x80]
    boundaries = np.union1d(
        boundaries[np.diff(boundaries, prepend=-chunk_bytes) >= chunk_bytes // 8],
        offsets,
    )
    buffer = data.tobytes()
    chunks = [buffer[start:end] for start, end in pairwise(boundaries.tolist())]
    return [
        chunks[start:end]
        for start, end in pairwise(np.searchsorted(boundaries, offsets).tolist())
    ]


class _ChunkLayout(NamedTuple):
    """A text as alternating boundary windows (``seams``) and chunks, overlapping at each chunk's head and tail."""

    seams: list[bytes]
    chunks: list[bytes]
    heads: list[bytes]
    tails: list[bytes]


class ChunkEncoder:
    """Per-task encoder for chunked texts, with a bounded local cache on top of the ``shared`` chunks."""

    def __init__(self, codec: Codec, shared: dict[bytes, bytes]) -> None:
        self.codec = codec
        self._shared = shared
        self._known = dict(shared)
        self._cached_bytes = 0

    def encode(self, texts: list[list[bytes]]) -> list[bytes]:
        """Return the token ids of each full text."""
        if self._cached_bytes > _CACHE_BYTES:
            self._known, self._cached_bytes = dict(self._shared), 0
        new_entries = self._encoded(
            chunk for chunk in chain.from_iterable(texts) if chunk not in self._known
        )
        self._known |= new_entries
        self._cached_bytes += sum(map(len, chain(new_entries, new_entries.values())))
        return self._joined(texts, margin_words=2)

    def _encoded(self, segments: Iterable[bytes]) -> dict[bytes, bytes]:
        unique_segments = list(set(segments))
        ids = self.codec.encode(
            pa.array(unique_segments, pa.binary()).view(pa.string())
        )
        return dict(
            zip(unique_segments, ids.to_numpy(zero_copy_only=False), strict=True)
        )

    def _joined(self, texts: list[list[bytes]], margin_words: int) -> list[bytes]:
        """Merge chunk token ids, doubling the margin on mismatch. At worst, recursion ends when a text is one seam."""
        layouts = [_build_chunk_layout(chunks, margin_words) for chunks in texts]
        ids = self._encoded(
            segment
            for layout in layouts
            for segment in chain(layout.seams, layout.heads, layout.tails)
        )
        results = [self._spliced(layout, ids) for layout in layouts]
        mismatched_texts = [
            chunks
            for chunks, result in zip(texts, results, strict=True)
            if result is None
        ]
        retry_results = iter(
            self._joined(mismatched_texts, 2 * margin_words) if mismatched_texts else ()
        )
        return [next(retry_results) if result is None else result for result in results]

    def _spliced(self, layout: _ChunkLayout, ids: dict[bytes, bytes]) -> bytes | None:
        """Concatenate the token ids of the seams and chunk interiors, or return None on any boundary mismatch."""
        parts = [ids[layout.seams[0]]]
        for seam, chunk, head, tail in zip(layout.seams[1:], *layout[1:], strict=True):
            chunk_ids = self._known[chunk]
            head_ids = ids[head]
            tail_ids = ids[tail]
            seam_ids = ids[seam]
            margins_match = chunk_ids.startswith(head_ids) and chunk_ids.endswith(
                tail_ids, len(head_ids)
            )
            seams_match = parts[-1].endswith(
                head_ids[-TOKEN_DTYPE.itemsize :]
            ) and seam_ids.startswith(tail_ids[: TOKEN_DTYPE.itemsize])
            if not (margins_match and seams_match):
                return None
            parts += (
                chunk_ids[len(head_ids) : len(chunk_ids) - len(tail_ids)],
                seam_ids,
            )
        return b"".join(parts)


def _build_chunk_layout(chunks: list[bytes], margin_words: int) -> _ChunkLayout:
    layout = _ChunkLayout([], [], [], [])
    seam_parts = []
    for chunk in chunks:
        head_end = len(chunk) - len(chunk.split(b" ", margin_words)[-1]) - 1
        tail_start = len(chunk.rsplit(b" ", margin_words)[0])
        if not 0 <= head_end < tail_start:
            seam_parts.append(chunk)
            continue
        head, tail = chunk[:head_end], chunk[tail_start:]
        layout.seams.append(b"".join((*seam_parts, head)))
        layout.chunks.append(chunk)
        layout.heads.append(head)
        layout.tails.append(tail)
        seam_parts = [tail]
    layout.seams.append(b"".join(seam_parts))
    return layout


def _encode_most_frequent_chunks(
    texts: DataFrame, definition: str, chunk_bytes: int, max_chunks: int
) -> dict[bytes, bytes]:
    """Return the token ids of the ``max_chunks`` most frequent chunks in the corpus, counting by hash only."""

    def iter_hashed_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list[bytes], np.ndarray]]:
        for batch in split_text_batches(batches):
            chunks = chain.from_iterable(chunk_texts(batch["text"], chunk_bytes))
            eligible_chunks = [
                chunk for chunk in chunks if len(chunk) <= _MAX_SHARED_CHUNK_BYTES
            ]
            yield eligible_chunks, fingerprints(eligible_chunks).view(np.int64)

    hashes_df = map_batches(
        texts,
        lambda batches: ({"hash": hashes} for _, hashes in iter_hashed_chunks(batches)),
        "hash long",
    )
    top_df = (
        hashes_df.groupBy("hash")
        .count()
        .filter("count > 1")
        .orderBy(F.desc("count"), "hash")
        .limit(max_chunks)
    )
    top_hashes = top_df.toArrow()["hash"].to_numpy()

    def select_frequent_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunks, hashes in iter_hashed_chunks(batches):
            yield {
                "chunk": [
                    chunks[index]
                    for index in np.flatnonzero(np.isin(hashes, top_hashes))
                ]
            }

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "chunk": batch["chunk"],
                "ids": Codec(definition).encode(batch["chunk"].cast(pa.string())),
            }

    chunks_df = (
        map_batches(texts, select_frequent_chunks, "chunk binary")
        .distinct()
        .limit(max_chunks)
    )
    table = map_batches(chunks_df, encode_chunks, "chunk binary, ids binary").toArrow()
    return dict(zip(table["chunk"].to_pylist(), table["ids"].to_pylist(), strict=True))
