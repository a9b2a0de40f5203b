"""Corpus-wide aggregation by hashed key, with the totals returned to the blocks that contain each key.

This is equivalent to a group-by followed by a join back, for roughly as many keys as the corpus has words. One row
per key would shuffle several times the size of the corpus. Instead, each block pre-aggregates its keys and sends one
sorted, compressed message per key range. Responses include only keys whose totals were changed by other blocks.

No task sends or receives more than ``MAX_FAN_OUT`` messages. With more blocks than that, messages take extra hops and
are re-aggregated at each one, so even a key that occurs in every block causes no skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from fareline.llm.arrays import lengths_to_offsets, offsets_to_row_indices, run_starts
from fareline.llm.frames import Columns, arrow_schema, to_arrow_table

MESSAGE_SCHEMA = "block long, sender long, entries binary"
_RESPONSE_SCHEMA = "block long, entries binary"
_EXTRA_KEY_BITS = 9
MAX_FAN_OUT = 4096

Reducer = Callable[[np.ndarray, np.ndarray], np.ndarray]


def summed(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum the values for each key. This is the default reducer."""
    return np.add.reduceat(values, starts, axis=1)


def prefilter_key_bits(max_keys: int) -> int:
    """Return a key width in bits that makes collisions rare, for totals that are used only as a prefilter."""
    return min(62, max_keys.bit_length() + _EXTRA_KEY_BITS)


class BlockAggregator:
    """Aggregates values by key across ``num_blocks`` blocks. Keys are compared on their top ``key_bits`` bits only.

    ``reducer`` receives one row per value column, sorted by key, and the start index of each key's group. It must
    accept its own output as input. Entries are a matrix with the keys in the first row and the value columns below.
    """

    def __init__(
        self, num_blocks: int, reducer: Reducer = summed, key_bits: int = 62
    ) -> None:
        self._reduce = reducer
        self._key_bits = key_bits
        self._hops = max(1, math.ceil(math.log(num_blocks, MAX_FAN_OUT)))
        self._fan_out = next(
            size for size in range(1, num_blocks + 1) if size**self._hops >= num_blocks
        )
        self._parcel_schema = arrow_schema(MESSAGE_SCHEMA)
        self._answer_schema = arrow_schema(_RESPONSE_SCHEMA)

    def parcels(self, block: int, keys: np.ndarray, *values: np.ndarray) -> Columns:
        """Pre-aggregate a block's keys, which may contain duplicates, into outgoing messages. Runs on an executor."""
        totals, _ = self._totals(self._entries(keys, values))
        return self._addressed(block, totals, hop=0)

    def answers(self, messages: DataFrame, hop: int = 0) -> DataFrame:
        """Aggregate the messages and return the responses addressed to their senders."""
        if hop == self._hops - 1:
            return messages.groupBy("block").applyInArrow(
                lambda group: self._answered(group, None), _RESPONSE_SCHEMA
            )
        forwarded = messages.groupBy("block").applyInArrow(
            lambda group: self._passed_on(group, hop + 1), MESSAGE_SCHEMA
        )
        cogrouped = (
            messages.toDF(*messages.columns)
            .groupBy("block")
            .cogroup(self.answers(forwarded, hop + 1).groupBy("block"))
        )
        return cogrouped.applyInArrow(
            lambda group, responses: self._answered(group, responses), _RESPONSE_SCHEMA
        )

    def totals(
        self, responses: pa.Table, keys: np.ndarray, *values: np.ndarray
    ) -> np.ndarray:
        """Return the corpus-wide totals for each of a block's keys, one row per value column. Runs on an executor."""
        totals, group_ids = self._totals(self._entries(keys, values))
        _update_partial_totals(totals, responses)
        return totals[1:].take(group_ids, axis=1)

    def _entries(self, keys: np.ndarray, values: tuple[np.ndarray, ...]) -> np.ndarray:
        return np.vstack(((keys >> (64 - self._key_bits)).view(np.int64), *values))

    def _totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Reduce entries by key, returning the totals in key order and each input entry's index into them."""
        order = np.argsort(entries[0])
        entries = entries.take(order, axis=1)
        starts = run_starts(entries[0])
        group_ids = np.empty_like(order)
        group_ids[order] = offsets_to_row_indices(np.append(starts, len(order)))
        return (
            np.vstack((entries[0, starts], self._reduce(entries[1:], starts))),
            group_ids,
        )

    def _addressed(self, sender: int, totals: np.ndarray, hop: int) -> Columns:
        """Route totals by key range. Each hop replaces one digit of the sender's number with the key's next digit."""
        fan_out = self._fan_out
        stride = self._fan_out**hop
        leaf_range_size = -(-(1 << self._key_bits) // fan_out**self._hops)
        digits = (
            totals[0] // (leaf_range_size * fan_out ** (self._hops - 1 - hop)) % fan_out
        )
        starts = run_starts(digits)
        return {
            "block": sender + (digits[starts] - sender // stride % fan_out) * stride,
            "sender": np.full(len(starts), sender),
            "entries": [
                _pack_entries(partition)
                for partition in np.split(totals, starts, axis=1)[1:]
            ],
        }

    def _passed_on(self, messages: pa.Table, hop: int) -> pa.Table:
        totals, _ = self._totals(np.hstack(_unpack_entries(messages)))
        return to_arrow_table(
            self._addressed(messages["block"][0].as_py(), totals, hop),
            self._parcel_schema,
        )

    def _answered(
        self, messages: pa.Table, downstream_responses: pa.Table | None
    ) -> pa.Table:
        received = _unpack_entries(messages)
        totals, group_ids = self._totals(np.hstack(received))
        if downstream_responses is not None:
            _update_partial_totals(totals, downstream_responses)
        groups_by_sender = np.split(
            group_ids,
            lengths_to_offsets([entries.shape[1] for entries in received])[1:-1],
        )
        responses = []
        for partial_totals, sender_groups in zip(
            received, groups_by_sender, strict=True
        ):
            final_totals = totals.take(sender_groups, axis=1)
            responses.append(
                _pack_entries(
                    final_totals.compress(
                        (final_totals != partial_totals).any(axis=0), axis=1
                    )
                )
            )
        return to_arrow_table(
            {"block": messages["sender"], "entries": responses}, self._answer_schema
        )


def _update_partial_totals(totals: np.ndarray, responses: pa.Table) -> None:
    """Overwrite partial totals in place with the final totals from the responses."""
    updates = np.hstack([totals[:, :0], *_unpack_entries(responses)])
    totals[:, np.searchsorted(totals[0], updates[0])] = updates


def _pack_entries(entries: np.ndarray) -> bytes:
    """Compress entries with zstd, after delta-encoding the keys and byte-shuffling to produce long runs of zeros."""
    encoded = np.vstack((np.diff(entries[0], prepend=0), entries[1:])).astype(
        "<i8", order="C", copy=False
    )
    byte_planes = encoded.view(np.uint8).reshape(-1, 8).T
    return bytes([len(entries)]) + zstandard.compress(byte_planes.tobytes(), 1)


def _unpack_entries(messages: pa.Table) -> list[np.ndarray]:
    def unpack(packed: bytes) -> np.ndarray:
        byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
            8, -1
        )
        entries = np.column_stack(tuple(byte_planes)).view("<i8").reshape(packed[0], -1)
        entries[0] = np.cumsum(entries[0])
        return entries

    return [unpack(packed) for packed in messages["entries"].to_pylist()]
