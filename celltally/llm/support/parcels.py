"""Pack billions of small integer records for shuffling, as one binary message per destination.

A Spark row costs about forty bytes and a microsecond, however small it is. A message amortizes that
overhead over all records that a batch sends to one destination, and encodes them as varints.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from celltally.llm.support.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    lengths_to_offsets,
    run_starts,
    stable_argsort,
)

SCHEMA = "to long, sender long, payload binary"
# Records to encode or decode at a time, so that the working arrays fit in the CPU cache.
_CHUNK_SIZE = 8192


def pack(
    destinations: np.ndarray, columns: Sequence[np.ndarray], sender: int = 0
) -> dict:
    """Pack records of 64-bit integers by destination and return the columns of `SCHEMA`.

    Record order is preserved. The first column is delta-encoded, so it compresses best when sorted.
    """
    order = stable_argsort(destinations)
    destinations = destinations[order].astype(np.int64)
    group_starts = run_starts(destinations)
    first_column = columns[0][order].astype(np.uint64)
    deltas = np.diff(first_column, prepend=np.uint64(0))
    deltas[group_starts] = first_column[group_starts]
    buffers = [np.empty(0, np.uint8)]
    record_sizes = np.empty(len(destinations), np.int64)
    for start in range(0, len(destinations), _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        other_columns = (
            column[order[chunk]].astype(np.uint64) for column in columns[1:]
        )
        data, offsets = _encode_varints(
            np.stack([deltas[chunk], *other_columns], axis=1).ravel()
        )
        buffers.append(data)
        record_sizes[chunk] = np.diff(offsets[:: len(columns)])
    payloads = from_byte_buffer(
        np.concatenate(buffers),
        lengths_to_offsets(record_sizes)[np.append(group_starts, len(destinations))],
    )
    return {
        "to": destinations[group_starts],
        "sender": np.full(len(group_starts), sender),
        "payload": payloads,
    }


def unpack(
    messages: pa.Table | pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode messages into `width` unsigned columns and the sender of each record."""
    data, offsets = to_byte_buffer(messages["payload"])
    end_positions = np.flatnonzero(data < 0x80)
    columns = np.empty((width, len(end_positions) // width), np.uint64)
    for start in range(0, columns.shape[1], _CHUNK_SIZE):
        values = _decode_varints(
            data, end_positions[start * width : (start + _CHUNK_SIZE) * width]
        )
        columns[:, start : start + _CHUNK_SIZE] = values.reshape(-1, width).T
    bounds = np.searchsorted(end_positions, offsets) // width
    prefix_sums = np.cumulative_sum(columns[0], include_initial=True)
    columns[0] = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
    return columns, np.repeat(messages["sender"].to_numpy(), np.diff(bounds))


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode as LEB128: seven bits per byte, lowest first, high bit set on all but the last."""
    lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= np.uint64(1 << bits)
    offsets = lengths_to_offsets(lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = (values.astype(np.uint8) & 0x7F) | (
            has_more.view(np.uint8) << 7
        )
        pending = np.flatnonzero(has_more)
        positions = positions[pending] + 1
        values = values[pending] >> 7
    return data, offsets


def _decode_varints(data: np.ndarray, end_positions: np.ndarray) -> np.ndarray:
    values = data[end_positions].astype(np.uint64)
    pending = np.flatnonzero(data[end_positions - 1] > 0x7F)
    positions = end_positions[pending] - 1
    while len(pending):
        values[pending] = (values[pending] << 7) | (data[positions] & 0x7F)
        still_pending = np.flatnonzero(data[positions - 1] > 0x7F)
        pending = pending[still_pending]
        positions = positions[still_pending] - 1
    return values
