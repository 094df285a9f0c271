"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file."""

import base64
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from celltally.functions.sizes import repartition_if_small
from celltally.llm.support import arrays, tasks
from celltally.llm.support.vocabularies import read_vocabulary, find_safe_split_points

# The pre-tokenization pattern that byte-level rank files assume.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_BYTES = 32 * 1024

# A whitespace match of SPLIT_PATTERN long enough to risk overflowing tiktoken's regex stack.
_LONG_WHITESPACE_PATTERN = regex.compile(
    r"(?<!\p{White_Space})(\p{White_Space}{1024,})(?!\P{White_Space})"
)


def encode(
    documents: DataFrame,
    rank_file: str,
    carry: Sequence[str] = (),
    part_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `token_ids` and the columns in `carry`.

    Every row is encoded regardless of its id. Special token strings are treated as ordinary text,
    and null or empty text yields an empty list. Long texts are encoded in chunks of about
    `part_bytes`, split only at positions that leave the token ids unchanged.
    """
    rank_lines = read_vocabulary(rank_file)
    texts_df = tasks.select_texts(repartition_if_small(documents), carry)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        codec = _get_codec(rank_lines)
        ids = [
            codec.encode(text or "", part_bytes) for text in batch["text"].to_pylist()
        ]
        offsets = arrays.lengths_to_offsets([len(row) for row in ids]).astype(np.int32)
        token_ids = pa.ListArray.from_arrays(
            offsets, np.concatenate(ids).view(np.int32)
        )
        return {"doc_id": batch["doc_id"], "token_ids": token_ids} | {
            n: batch[n] for n in carry
        }

    schema = tasks.build_output_schema(
        "doc_id long, token_ids array<int>", texts_df, carry
    )
    return tasks.map_texts(texts_df, encode_batch, schema)


def decode(
    encoded_df: DataFrame, rank_file: str, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's `token_ids` to raw bytes, returning `decoded` and the columns in `carry`.

    A token sequence may start or end mid-character, so the bytes may not be valid UTF-8. The
    result is null if the list is null, or contains a null or an id missing from the rank file.
    """
    rank_lines = read_vocabulary(rank_file)

    def decode_batches(batches) -> Iterator[pa.RecordBatch]:
        codec = _get_codec(rank_lines)
        for batch in batches:
            decoded = pa.array(
                [codec.decode(row.values) for row in batch["token_ids"]], pa.binary()
            )
            yield pa.record_batch(
                {"decoded": decoded} | {name: batch[name] for name in carry}
            )

    schema = tasks.build_output_schema("decoded binary", encoded_df, carry)
    input_df = encoded_df.select(*dict.fromkeys(["token_ids", *carry]))
    return tasks.map_batches(input_df, decode_batches, schema)


class _Codec:
    def __init__(self, rank_lines: str):
        entries = (line.split() for line in rank_lines.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.splitting, self.unsplit = (
            tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            for pattern in (SPLIT_PATTERN, r"[\s\S]+")
        )

    def encode(self, text: str, part_bytes: int) -> np.ndarray:
        if len(text) <= part_bytes:
            return self.splitting.encode_to_numpy(text, disallowed_special=())
        ids = []
        for i, segment in enumerate(_LONG_WHITESPACE_PATTERN.split(text)):
            encoding = self.unsplit if i % 2 else self.splitting
            chunks = _split_text(segment, part_bytes)
            ids += [
                encoding.encode_to_numpy(chunk, disallowed_special=())
                for chunk in chunks
            ]
        return np.concatenate(ids)

    def decode(self, ids: pa.Array | None) -> bytes | None:
        if ids is None or ids.null_count:
            return None
        try:
            return self.splitting.decode_bytes(ids.to_numpy().tolist())
        except (KeyError, OverflowError):
            return None


@lru_cache(maxsize=2)
def _get_codec(rank_lines: str) -> _Codec:
    return _Codec(rank_lines)


def _split_text(text: str, part_bytes: int) -> Iterator[str]:
    data = text.encode()
    offsets = find_safe_split_points(np.frombuffer(data, np.uint8))
    offsets = [0, *offsets[np.diff(offsets // part_bytes, prepend=0) > 0], len(data)]
    return (data[start:end].decode() for start, end in zip(offsets, offsets[1:]))
