"""Byte-level BPE encoding and decoding, implemented as a binary tree reduction.

Encodings form a monoid: ``encode(a + b) == join(encode(a), encode(b))``, where ``join`` re-encodes
a window around the boundary, doubling it until nothing outside the window can change. This applies
at two levels: to the pieces produced by pre-tokenization and to the tokens within a long piece.
Each document is a single row, so the whole reduction runs in one task without a shuffle.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Sequence
from heapq import heappop, heappush
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from heliospark.llm.arrays import lengths_to_offsets
from heliospark.llm.corpus import batch_function, text_bytes
from heliospark.llm.memo import MemoCache

Value = TypeVar("Value")

# Pre-tokenization pattern used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Appending text can change at most this many trailing pieces, e.g. "e" merges "'" and "r".
_OPEN_PIECES = 2
_LONG_PIECE_THRESHOLD = 256
_NO_TOKEN = 1 << 32


def encode(docs: DataFrame, ranks_path: str, *, leaf_size: int = 1024) -> DataFrame:
    """Tokenize the full text into ``token_ids`` using the ranks in a ``.tiktoken`` file.

    No special tokens are used. Null or empty text yields an empty array, and invalid UTF-8 is read
    as U+FFFD. Rows are encoded independently, regardless of their other columns, and an existing
    ``token_ids`` column is replaced. ``leaf_size``, in characters, only affects performance.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    encode_udf = batch_function(
        spark, lambda: TreeEncoder(ranks.value, leaf_size).encode_batch, "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(text_bytes()))


def decode(df: DataFrame, ranks_path: str, *, leaf_size: int = 1024) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing it if it exists.

    The result is null if the array is null or contains an out-of-vocabulary ID.
    """
    spark = df.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    decode_udf = batch_function(
        spark, lambda: _build_decoder(ranks.value, leaf_size), "binary"
    )
    return df.withColumn("decoded", decode_udf(col("token_ids")))


def round_trip(docs: DataFrame, ranks_path: str, *, leaf_size: int = 1024) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two."""
    spark = docs.sparkSession
    field_names = ["token_ids", "decoded"]
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    def build_kernel() -> Callable[[pa.Array], pa.Array]:
        encoder = TreeEncoder(ranks.value, leaf_size)
        decode_batch = _build_decoder(ranks.value, leaf_size)

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            token_ids = encoder.encode_batch(texts)
            return pa.StructArray.from_arrays(
                [token_ids, decode_batch(token_ids)], field_names
            )

        return round_trip_batch

    round_trip_udf = batch_function(
        spark, build_kernel, "struct<token_ids: array<int>, decoded: binary>"
    )
    df = docs.withColumn("decoded", round_trip_udf(text_bytes()))
    return df.withColumns({name: col("decoded")[name] for name in field_names})


def read_ranks(path: str) -> dict[bytes, int]:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def tree_reduce(
    items: Sequence,
    leaf_size: int,
    leaf_fn: Callable[[Sequence], Value],
    combine_fn: Callable[[Value, Value], Value],
) -> Value:
    if len(items) <= leaf_size:
        return leaf_fn(items)
    # Split at a power of two so that runs of a repeated character align across the boundary.
    middle = 1 << (len(items) - 1).bit_length() - 1
    left = tree_reduce(items[:middle], leaf_size, leaf_fn, combine_fn)
    return combine_fn(left, tree_reduce(items[middle:], leaf_size, leaf_fn, combine_fn))


class EncodedText(NamedTuple):
    """The pieces of a text and their token IDs, packed as little-endian 32-bit integers.

    A long piece may grow at every join, so its encoding is deferred until it is complete.
    """

    pieces: list[str]
    codes: list[bytes | None]


class TreeEncoder:
    def __init__(
        self, ranks: dict[bytes, int], leaf_size: int, piece_leaf_size: int = 48
    ):
        self._ranks = ranks
        self._leaf_size = leaf_size
        self._piece_leaf_size = piece_leaf_size
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._codes = MemoCache(self._encode_unless_long)

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        codes = [
            self.encode(text.decode(errors="replace")) for text in texts.to_pylist()
        ]
        offsets = lengths_to_offsets([len(code) // 4 for code in codes]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(codes), "<i4"))

    def encode(self, text: str) -> bytes:
        pieces, codes = tree_reduce(
            text, self._leaf_size, self._encode_leaf, self._join
        )
        if not all(codes):
            codes = [
                code or self._encode_piece(piece) for piece, code in zip(pieces, codes)
            ]
        return b"".join(codes)

    def _encode_leaf(self, text: str) -> EncodedText:
        pieces = self._split(text)
        return EncodedText(pieces, list(map(self._codes.__getitem__, pieces)))

    def _join(self, left: EncodedText, right: EncodedText) -> EncodedText:
        """Join two encodings, re-splitting until a stable piece boundary matches one in ``right``.

        The pattern has no lookbehind, so both splits are identical after a shared boundary.
        """
        tail = "".join(left.pieces[-_OPEN_PIECES:])
        width = 2 * _OPEN_PIECES
        while True:
            window = right.pieces[:width]
            new_pieces = self._split(tail + "".join(window))
            if width < len(right.pieces):
                del new_pieces[-_OPEN_PIECES:]
            if boundary := _find_first_shared_boundary(new_pieces, window, len(tail)):
                break
            width *= 2
        new_pieces, num_replaced = new_pieces[: boundary[0]], boundary[1]
        codes = [self._codes[piece] for piece in new_pieces]
        return EncodedText(
            left.pieces[:-_OPEN_PIECES] + new_pieces + right.pieces[num_replaced:],
            left.codes[:-_OPEN_PIECES] + codes + right.codes[num_replaced:],
        )

    def _encode_unless_long(self, piece: str) -> bytes | None:
        return (
            self._encode_piece(piece) if len(piece) <= _LONG_PIECE_THRESHOLD else None
        )

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        if data in self._ranks:
            tokens = [data]
        else:
            tokens = tree_reduce(
                data, self._piece_leaf_size, self._merge, self._join_tokens
            )
        return struct.pack(f"<{len(tokens)}I", *map(self._ranks.__getitem__, tokens))

    def _join_tokens(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """Re-merge a growing window at the boundary until its first and last tokens are unchanged.

        A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is.
        With both ends unchanged, every pair comes from a valid encoding: left, window or right.
        """
        width = 2
        while True:
            left_tail = left[-width:]
            right_head = right[:width]
            merged = self._merge(b"".join(left_tail + right_head))
            left_stable = width >= len(left) or merged[0] == left_tail[0]
            right_stable = width >= len(right) or merged[-1] == right_head[-1]
            if left_stable and right_stable:
                return left[:-width] + merged + right[width:]
            width *= 2

    def _merge(self, data: bytes) -> list[bytes]:
        """Merge the lowest-ranked adjacent pair, leftmost on ties, until no merges remain."""
        if len(data) > _LONG_PIECE_THRESHOLD:
            return self._merge_on_heap(data)
        get_rank = self._ranks.get
        tokens = [data[i : i + 1] for i in range(len(data))]
        ranks = [
            get_rank(first + second, _NO_TOKEN) for first, second in pairwise(tokens)
        ]
        while ranks and (min_rank := min(ranks)) != _NO_TOKEN:
            i = ranks.index(min_rank)
            merged = tokens[i] = tokens[i] + tokens.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank(tokens[i - 1] + merged, _NO_TOKEN)
            if i < len(ranks):
                ranks[i] = get_rank(merged + tokens[i + 1], _NO_TOKEN)
        return tokens

    def _merge_on_heap(self, data: bytes) -> list[bytes]:
        """Apply the same merges as ``_merge``, using a heap to avoid rescanning wide windows."""
        size, heap = len(data), []
        end_by_start = {start: start + 1 for start in range(size)}
        prev_start = list(range(-1, size))

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := end_by_start[start]) < size:
                if (
                    rank := self._ranks.get(data[start : end_by_start[middle]])
                ) is not None:
                    heappush(heap, (rank, start, middle, end_by_start[middle]))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, middle, end = heappop(heap)
            if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
                end_by_start[start], prev_start[end] = end_by_start.pop(middle), start
                push_candidate(prev_start[start])
                push_candidate(start)
        return [data[start:end] for start, end in end_by_start.items()]


def _build_decoder(
    ranks: dict[bytes, int], leaf_size: int
) -> Callable[[pa.Array], pa.Array]:
    token_by_id = {rank: token for token, rank in ranks.items()}

    def decode_leaf(ids: np.ndarray) -> bytes:
        return b"".join(map(token_by_id.__getitem__, ids.tolist()))

    def decode_row(row: pa.ListScalar) -> bytes | None:
        if not row.is_valid or row.values.null_count:
            return None
        try:
            return tree_reduce(
                row.values.to_numpy(), leaf_size, decode_leaf, bytes.__add__
            )
        except KeyError:
            return None

    return lambda batch: pa.array(map(decode_row, batch), pa.binary())


def _find_first_shared_boundary(
    pieces: list[str], window: list[str], offset: int
) -> tuple[int, int] | None:
    """Return the number of pieces in each list before their first shared boundary, or None.

    ``window`` starts ``offset`` characters after the start of ``pieces``.
    """
    boundaries, end = {offset: 0}, offset
    for count, piece in enumerate(window, 1):
        end += len(piece)
        boundaries[end] = count
    end = 0
    for count, piece in enumerate(pieces, 1):
        end += len(piece)
        if end in boundaries:
            return count, boundaries[end]
    return None
