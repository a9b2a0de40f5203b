"""Spans to remove from a block's texts during deduplication."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareline.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    to_byte_buffer,
)

SPANS_TYPE = "array<struct<start: long, end: long>>"


class Spans:
    """Disjoint spans formed by merging overlapping or adjacent ranges within each row.

    Positions are offsets into the concatenated rows. Input ranges must not cross a row boundary.
    """

    def __init__(
        self, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
    ) -> None:
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        rows = np.searchsorted(offsets, starts, "right") - 1
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
        self.starts = starts[is_boundary[:-1]]
        self.ends = max_ends[is_boundary[1:]]
        self.rows = rows[is_boundary[:-1]]
        self._bounds = offsets

    def covered(self) -> np.ndarray:
        """Return the total span length for each row."""
        return np.bincount(
            self.rows, self.ends - self.starts, len(self._bounds) - 1
        ).astype(np.int64)

    def per_row(self) -> pa.Array:
        """Return each row's spans, with offsets relative to the start of the row."""
        row_starts = self._bounds[self.rows]
        spans = pa.StructArray.from_arrays(
            [self.starts - row_starts, self.ends - row_starts], ["start", "end"]
        )
        return to_list_array(
            spans, np.searchsorted(self.rows, np.arange(len(self._bounds)))
        )

    def cut_from(self, texts: pa.Array) -> pa.Array:
        """Return the bytes of each text with the spans removed. Nulls are preserved."""
        data, offsets = to_byte_buffer(texts)
        boundaries = np.concatenate(
            ([0], np.column_stack((self.starts, self.ends)).ravel(), [len(data)])
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        remaining_bytes = to_binary_array(
            data[keep_mask], offsets - lengths_to_offsets(self.covered())
        )
        return pc.if_else(texts.is_valid(), remaining_bytes, None)
