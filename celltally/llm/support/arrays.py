"""NumPy and Arrow idioms for work inside a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOW_32_BITS = np.uint64(0xFFFFFFFF)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges `[start, start + length)`, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable argsort by the keys' low 32 bits, several times faster than NumPy's own."""
    tagged = (keys.astype(np.uint64) << 32) | np.arange(len(keys), dtype=np.uint64)
    tagged.sort()
    return (tagged & LOW_32_BITS).view(np.int64)


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct pairs of two arrays of positions, sorted, and how often each pair occurs."""
    pairs = (first.astype(np.int64) << 32) | second
    pairs.sort()
    starts = run_starts(pairs)
    return (
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
    )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and distinct values, such that `distinct[codes]` gives `values` back."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def dense_rank(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each unsigned value's rank among the distinct ones, and for each rank its first position.

    Where most values are distinct, this is much faster than `factorize`. The values' leading bits
    are sorted together with their positions, which leaves next to nothing for the exact sort.
    """
    position_bits = len(values).bit_length()
    dropped = max(0, int(values.max(initial=0)).bit_length() + position_bits - 64)
    tagged = values.view(np.uint64) >> dropped << position_bits
    tagged |= np.arange(len(values), dtype=np.uint64)
    tagged.sort()
    order = tagged.view(np.int64) & ((1 << position_bits) - 1)
    ordered = values[order]
    if (ordered[1:] < ordered[:-1]).any():
        exact = np.argsort(ordered, kind="stable")
        order, ordered = order[exact], ordered[exact]
    starts = run_starts(ordered)
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(values))
    )
    return ranks, order[starts]


def representative_indices(codes: np.ndarray, count: int) -> np.ndarray:
    """For each of `count` codes, one position at which it occurs."""
    examples = np.empty(count, np.int64)
    examples[codes] = np.arange(len(codes))
    return examples


def index_in(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each value's position in `table`, or -1."""
    return pc.index_in(pa.array(values), pa.array(table)).fill_null(-1).to_numpy()


def sum_by_code(codes: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """The total of `values` under each of `count` codes."""
    sums = np.zeros(count, np.float64 if values.dtype.kind == "f" else np.int64)
    np.add.at(sums, codes, values.astype(sums.dtype, copy=False))
    return sums


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries end to end, and their offsets. Nulls are empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `bytes_of`; the data is not copied."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def build_struct_lists(rows: np.ndarray, row_count: int, **fields: object) -> pa.Array:
    """One list of structs for each row. `rows` is sorted and names the row of each struct."""
    offsets = np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32)
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, structs)
