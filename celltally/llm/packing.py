"""Pack documents into training sequences using online Sum-of-Squares bin packing.

Documents are hash-partitioned into streams of bounded size, which are packed in parallel. A
histogram counts the open sequences at each fill level, and each document is assigned to the level
that minimises the sum of squared counts (Csirik et al., 2006). This keeps gaps of every size
available, so most sequences are filled exactly without splitting a document.
"""

from collections import defaultdict, deque
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from celltally.llm.support import arrays, tasks
from celltally.llm.support.token_ids import ID_TYPE, encoder_for
from celltally.llm.support.vocabularies import read_vocabulary

STREAM_BYTES = 12 * 1024**2

_PIECES_SCHEMA = """doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    padding long, token_ids binary"""


class Piece(NamedTuple):
    """A slice of `length` tokens at offset `start` in the document at index `row`."""

    row: int
    start: int
    length: int


def pack(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    max_gap: int = 8,
    stream_bytes: int = STREAM_BYTES,
) -> DataFrame:
    """Tokenize the documents, append `end_id` to each, and pack them into sequences.

    Returns one row per piece: `doc_id`, its `start` and `length` within the document's `doc_tokens`
    tokens, its `sequence_id` and `offset` in that sequence, the sequence's `padding`, and the
    `token_ids` as little-endian unsigned 32-bit integers. A sequence is padded to `capacity` unless
    its length is a power of two.

    A document is split if it exceeds `capacity`, or to fill a sequence that still has a gap larger
    than `max_gap` at the end of its stream. The layout is deterministic and independent of row
    order, the cluster and task retries. A null or empty text is encoded as just `end_id`.
    Every row is packed, including rows with null or duplicate ids.
    """
    if capacity < 1 or max_gap < 0:
        raise ValueError("capacity must be positive and max_gap not negative")
    texts_df = tasks.select_texts(documents)
    streams = 1 + tasks.estimate_text_bytes(texts_df) // stream_bytes
    definition = read_vocabulary(tokenizer_file)
    pack_stream = partial(_pack_stream, definition, end_id, capacity, max_gap, streams)
    partitioned_df = texts_df.withColumn(
        "stream", tasks.hash_partition_id(tasks.whole_row_key(), streams)
    )
    return tasks.map_groups(partitioned_df, "stream", pack_stream, _PIECES_SCHEMA)


class SumOfSquaresPacker:
    """Online bin packer that places documents one at a time and only moves them in `finish`."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        # Number of open sequences at each fill level, excluding empty and full sequences.
        self.levels = np.zeros(capacity + 1, np.int32)
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)
        self.closed: list[list[Piece]] = []

    def add(self, row: int, length: int) -> None:
        num_full, remainder = divmod(length, self.capacity)
        self.closed += (
            [Piece(row, n * self.capacity, self.capacity)] for n in range(num_full)
        )
        if not remainder:
            return
        level = self.best_level(remainder)
        sequence = []
        if level:
            sequence = self.open[level].pop()
            self.levels[level] -= 1
        sequence.append(Piece(row, length - remainder, remainder))
        if level + remainder == self.capacity:
            self.closed.append(sequence)
        else:
            self.open[level + remainder].append(sequence)
            self.levels[level + remainder] += 1

    def best_level(self, size: int) -> int:
        """Return the fill level at which adding `size` tokens minimises the sum of squares.

        Ties are broken in favour of the higher level.
        """
        max_level = self.capacity - size
        source_counts = self.levels[: max_level + 1]
        target_counts = self.levels[size:]
        # Incrementing a count n adds 2n + 1 to the sum; decrementing it subtracts 2n - 1.
        deltas = 2 * (target_counts - source_counts) + 2
        deltas[0] -= 1
        deltas[max_level] -= 1
        deltas[1:][source_counts[1:] == 0] = np.iinfo(deltas.dtype).max
        return max_level - int(deltas[::-1].argmin())

    def finish(self, max_gap: int) -> list[list[Piece]]:
        """Fill gaps over `max_gap` from the emptiest open sequences, then return all sequences."""
        pending = deque(
            sequence for level in sorted(self.open) for sequence in self.open[level]
        )
        while pending:
            fullest = pending.pop()
            gap = self.capacity - sum(piece.length for piece in fullest)
            while gap > max_gap and pending:
                row, start, length = pending[0].pop()
                num_moved = min(length, gap)
                fullest.append(Piece(row, start, num_moved))
                gap -= num_moved
                if num_moved < length:
                    pending[0].append(Piece(row, start + num_moved, length - num_moved))
                elif not pending[0]:
                    pending.popleft()
            self.closed.append(fullest)
        return self.closed


def _pack_stream(
    definition: str,
    end_id: int,
    capacity: int,
    max_gap: int,
    streams: int,
    documents: pa.Table,
) -> dict:
    documents = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    ids, offsets = encoder_for(definition).encode(documents["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    doc_tokens = np.diff(offsets) + 1

    packer = SumOfSquaresPacker(capacity)
    for row, length in enumerate(doc_tokens.tolist()):
        packer.add(row, length)
    sequences = packer.finish(max_gap)

    pieces = [
        (*piece, seq_id)
        for seq_id, sequence in enumerate(sequences)
        for piece in sequence
    ]
    rows, starts, lengths, seq_ids = np.array(pieces).T
    seq_lengths = arrays.sum_by_code(seq_ids, lengths, len(sequences))
    piece_offsets = (
        arrays.lengths_to_offsets(lengths)[:-1]
        - arrays.lengths_to_offsets(seq_lengths)[seq_ids]
    )
    paddings = np.where(np.bitwise_count(seq_lengths) == 1, 0, capacity - seq_lengths)
    order = np.lexsort((starts, rows))
    byte_offsets = arrays.lengths_to_offsets(lengths[order]) * ID_TYPE.itemsize
    return {
        "doc_id": documents["doc_id"].take(rows[order]),
        "start": starts[order],
        "length": lengths[order],
        "doc_tokens": doc_tokens[rows[order]],
        "sequence_id": seq_ids[order] * streams + documents["stream"][0].as_py(),
        "offset": piece_offsets[order],
        "padding": paddings[seq_ids[order]],
        "token_ids": arrays.from_byte_buffer(ids.view(np.uint8), byte_offsets),
    }
