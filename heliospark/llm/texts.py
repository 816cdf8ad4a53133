"""Many texts in one buffer, as tasks hold them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from heliospark.llm.arrays import (
    splitmix64,
    pack_uint64_windows,
    lengths_to_offsets,
    concat_ranges,
)

WHITE_SPACE = b"\t\n\x0b\x0c\r "

# The arrays made from a slice of this many bytes stay in the processor's cache.
_SLICE_BYTES = 1 << 16


@dataclass(frozen=True)
class TextUnits:
    """The words or the bytes of several texts. Text ``i`` has units ``offsets[i:i + 2]``."""

    symbols: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray
    offsets: np.ndarray

    def window_counts(self, width: int) -> np.ndarray:
        """How many windows of ``width`` consecutive units each text has."""
        return np.maximum(np.diff(self.offsets) - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """The first unit of every window that lies inside one text."""
        return concat_ranges(self.offsets[:-1], self.window_counts(width))

    def text_of(self, units: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, units, side="right") - 1

    def cut(self, first: int, end: int) -> TextUnits:
        """The same texts with only the units from ``first`` to before ``end``."""
        symbols = self.symbols[first:end].astype(np.uint64, copy=False)
        offsets = (self.offsets - first).clip(0, len(symbols))
        return TextUnits(
            symbols, self.byte_starts[first:end], self.byte_ends[first:end], offsets
        )


@dataclass(frozen=True)
class TextBatch:
    """Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[bytes]) -> TextBatch:
        texts = list(texts)
        return cls(b"".join(texts), lengths_to_offsets([len(text) for text in texts]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def slices(self, size: int = _SLICE_BYTES) -> Iterator[tuple[int, TextBatch]]:
        """Runs of whole texts with about ``size`` bytes, each after the index of its first."""
        first = 0
        while first < len(self):
            fitting = (
                np.searchsorted(self.offsets, self.offsets[first] + size, side="right")
                - 1
            )
            end = max(int(fitting), first + 1)
            offsets = self.offsets[first : end + 1]
            yield first, TextBatch(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            first = end

    def single_bytes(self) -> TextUnits:
        places = np.arange(len(self.data) + 1)
        return TextUnits(
            np.frombuffer(self.data, np.uint8), places[:-1], places[1:], self.offsets
        )

    def words(self, separators: bytes = WHITE_SPACE) -> TextUnits:
        """The runs of bytes between ``separators``, each with a 64-bit hash as its symbol."""
        in_word = bytearray([True] * 256)
        for separator in separators:
            in_word[separator] = False
        inside = np.frombuffer(self.data.translate(in_word), bool)
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[:-1] & inside[1:]
        joined[self.offsets] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        ends = np.flatnonzero(inside & ~joined[1:]) + 1
        offsets = np.searchsorted(starts, self.offsets)
        return TextUnits(self._hashes(starts, ends), starts, ends, offsets)

    def _hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash non-empty spans eight bytes at a time, salting each with the bytes left to go."""
        counts = (ends - starts + 7) // 8
        places = np.repeat(starts, counts) + 8 * concat_ranges(0, counts)
        left = (np.repeat(ends, counts) - places).astype(np.uint64)
        chunks = pack_uint64_windows(self.data)[places] >> (
            64 - 8 * np.minimum(left, 8)
        )
        return np.add.reduceat(
            splitmix64(chunks + splitmix64(left)), lengths_to_offsets(counts)[:-1]
        )
