"""The two ways in which the language models read texts inside a task: as tokens and as grams.

Both lower-case A to Z, and give every text at least one key, its end. Both work through small
slices of text with tables of a fixed size, so a task's memory does not depend on its input.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa

from heliospark.llm.arrays import pack_uint64_windows, lengths_to_offsets, concat_ranges
from heliospark.llm.texts import TextBatch

# Lower-cased texts have no capitals, so two of them can stand for the start and the end.
START, END = b"S", b"E"

_HELD_TOKENS = 500_000
_HELD_GRAMS = 1_000_000
_GRAMS_AT_ONCE = 1 << 17
_EMPTY_SLOT = -1


class TokenKeys:
    """The words of a text, followed by ``END``."""

    kind = "binary"

    def read(self, texts: TextBatch) -> tuple[list[bytes], np.ndarray]:
        """All keys, and the offsets of each text's."""
        tokens, offsets = [], [0]
        for text in texts:
            tokens += text.lower().split()
            tokens.append(END)
            offsets.append(len(tokens))
        return tokens, np.array(offsets)

    def tally(
        self, slices: Iterable[tuple[TextBatch, bool]]
    ) -> Iterator[pa.RecordBatch]:
        """Partial counts: how often each ``key`` is ``seen``, and ``learned`` in marked slices."""
        seen, held_out = Counter(), Counter()

        def counts() -> pa.RecordBatch:
            times = np.fromiter(seen.values(), np.int64)
            learned = times - np.fromiter(map(held_out.get, seen, repeat(0)), np.int64)
            keys = pa.array(list(seen), pa.binary())
            return pa.record_batch({"key": keys, "seen": times, "learned": learned})

        for texts, trains in slices:
            tokens, _ = self.read(texts)
            seen.update(tokens)
            held_out.update(() if trains else tokens)
            if len(seen) >= _HELD_TOKENS:
                yield counts()
                seen, held_out = Counter(), Counter()
        yield counts()

    def index(self, known: pa.Array) -> Callable[[list[bytes]], np.ndarray]:
        """A function that gives the places of keys among the ``known`` ones, and -1 for others."""
        places = {token: place for place, token in enumerate(known.to_pylist())}
        return lambda keys: np.fromiter(
            map(places.get, keys, repeat(-1)), np.int64, len(keys)
        )

    def pick(self, tokens: list[bytes], places: np.ndarray) -> pa.Array:
        return pa.array([tokens[place] for place in places.tolist()], pa.binary())


@dataclass(frozen=True)
class NgramKeys:
    """Each byte with the ``order`` bytes before it, as a number. The methods are as in ``Tokens``.

    The bytes are those of a text's words, joined by spaces and followed by ``END``.
    """

    order: int
    kind = "long"

    def read(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        order = self.order
        framed = TextBatch.of(
            START * order + b" ".join(text.lower().split()) + END for text in texts
        )
        starts_gram = np.ones(len(framed.data), bool)
        starts_gram[
            concat_ranges(framed.offsets[1:] - order, np.full(len(framed), order))
        ] = False
        grams = (pack_uint64_windows(framed.data) >> 8 * (7 - order))[starts_gram].view(
            np.int64
        )
        return grams, lengths_to_offsets(np.diff(framed.offsets) - order)

    def tally(
        self, slices: Iterable[tuple[TextBatch, bool]]
    ) -> Iterator[pa.RecordBatch]:
        table = LinearProbingTable(_HELD_GRAMS)
        times = np.zeros((2, len(table.keys)), np.int64)

        def counts() -> pa.RecordBatch:
            used = np.flatnonzero(table.keys != _EMPTY_SLOT)
            held_out, learned = times[:, used]
            columns = {
                "key": table.keys[used],
                "seen": held_out + learned,
                "learned": learned,
            }
            return pa.record_batch(columns)

        for texts, trains in slices:
            grams, _ = self.read(texts)
            for first in range(0, len(grams), _GRAMS_AT_ONCE):
                if table.size + _GRAMS_AT_ONCE > _HELD_GRAMS:
                    yield counts()
                    table, times[:] = LinearProbingTable(_HELD_GRAMS), 0
                slots = table.find(grams[first : first + _GRAMS_AT_ONCE], insert=True)
                np.add.at(times[int(trains)], slots, 1)
        yield counts()

    def index(self, known: pa.Array) -> Callable[[np.ndarray], np.ndarray]:
        table = LinearProbingTable(len(known))
        grams = known.to_numpy()
        places = np.full(len(table.keys), -1, np.int32)
        # The most frequent come first, and so get the slots that are found at the first try.
        for some in np.array_split(np.arange(len(grams)), 16):
            places[table.find(grams[some], insert=True)] = some
        return lambda wanted: places[table.find(wanted)]

    def pick(self, grams: np.ndarray, places: np.ndarray) -> pa.Array:
        return pa.array(grams[places])


class LinearProbingTable:
    """A hash table with linear probing, for up to ``capacity`` numbers that are not negative."""

    def __init__(self, capacity: int):
        self._bits = (2 * capacity + 1).bit_length()
        self.keys = np.full(1 << self._bits, _EMPTY_SLOT)
        self.size = 0

    def find(self, keys: np.ndarray, insert: bool = False) -> np.ndarray:
        """Each key's slot. A key that is absent gets a free one, and with ``insert`` takes it."""
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        slots = (mixed >> 64 - self._bits).view(np.int64)
        seeking = np.flatnonzero(self.keys[slots] != keys)
        while len(seeking):
            tried, wanted = slots[seeking], keys[seeking]
            if insert:
                is_free = self.keys[tried] == _EMPTY_SLOT
                self.keys[tried[is_free]] = wanted[is_free]
                self.size += len(set(tried[is_free].tolist()))
            held = self.keys[tried]
            seeking = seeking[(held != wanted) & (held != _EMPTY_SLOT)]
            slots[seeking] = (slots[seeking] + 1) & len(self.keys) - 1
        return slots
