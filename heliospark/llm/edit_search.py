"""Search for passages within a small word-level edit distance of any indexed item.

Uses the CGK embedding (Chakraborty, Goldenberg and Koucký, 2016), a random walk that emits the
current word at each step and advances based on a random bit for that step and word. Two walks
resynchronize after an edit, so a small edit distance maps to a small Hamming distance. LSH keys
sample a few coordinates of the embedding, as in Zhang and Zhang, "EmbedJoin", 2017.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from heliospark.llm.arrays import (
    find,
    ngram_hashes,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
)
from heliospark.llm.texts import WHITE_SPACE, TextBatch, TextUnits

_MATCH_TYPE = pa.struct(
    {"item_id": pa.int64(), "edits": pa.int64(), "end_word": pa.int64()}
)
_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
# Window sizes in words. Each item uses the largest size that does not exceed its length.
_WINDOW_SIZES = np.array([1, 2, 3, 4, 6, 8, 11, 14, 19, 26, 35, 47, 64])
_SAMPLED_STEPS = 3
_WALK_BATCH_SIZE = 1 << 16
_FILTER_BITS = 24
_TRIALS = 400


def tokenize_words(texts: Sequence[bytes]) -> TextUnits:
    """Case-fold the texts and split them into words on whitespace and ASCII punctuation."""
    casefolded = TextBatch.of(
        text.decode(errors="replace").casefold().encode() for text in texts
    )
    return casefolded.words(_SEPARATORS)


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for approximate matching.

    ``edit_share`` is the maximum edit distance as a fraction of the item's word count.
    ``recall`` is the target recall for passages at that distance.
    """

    edit_share: float = 0.2
    recall: float = 0.99

    def __post_init__(self) -> None:
        if not 0 <= self.edit_share <= 0.25 or not 0 < self.recall < 1:
            raise ValueError(
                "the edit share must be from 0 to 0.25, and the recall below 1"
            )

    def edits(self, num_words):
        numerator, denominator = Fraction(str(self.edit_share)).as_integer_ratio()
        return num_words * numerator // denominator


@dataclass(frozen=True)
class RandomWalkEmbedding:
    """Independent repetitions of the CGK embedding for windows of ``size`` words.

    ``coins`` holds hash multipliers: the top bit of the product with a word decides whether the
    walk advances. ``weights`` is zero except at sampled steps. Both are indexed by step and
    repetition.
    """

    size: int
    coins: np.ndarray
    weights: np.ndarray

    @classmethod
    def random(
        cls, size: int, repetitions: int, rng: np.random.Generator
    ) -> RandomWalkEmbedding:
        # A walk advances every other step on average. Sample one step from each third of the walk.
        stratum_size = math.ceil(1.7 * size / _SAMPLED_STEPS)
        shape = 2, stratum_size * _SAMPLED_STEPS, repetitions
        multipliers, weights = rng.integers(1 << 64, size=shape, dtype=np.uint64) | 1
        sample_offsets = rng.integers(
            stratum_size, size=(_SAMPLED_STEPS, 1, repetitions)
        )
        is_sampled = (sample_offsets == np.arange(stratum_size)[:, None]).reshape(
            shape[1:]
        )
        return cls(size, multipliers, weights * is_sampled)

    @classmethod
    def calibrated(cls, size: int, edits: int, recall: float) -> RandomWalkEmbedding:
        """Build enough repetitions to reach ``recall`` on passages with ``edits`` random edits."""
        rng = np.random.default_rng(size)
        items = rng.integers(1 << 64, size=(_TRIALS, size), dtype=np.uint64)
        texts = np.stack([_apply_random_edits(item, edits, rng) for item in items])
        shifts = 2 * edits + 1
        starts = concat_ranges(
            np.arange(_TRIALS) * texts.shape[1], np.full(_TRIALS, shifts)
        )
        # Allow only half the target miss rate to leave a margin for sampling error.
        missed, parts = np.arange(_TRIALS), []
        while len(missed) > _TRIALS * (1 - recall) / 2:
            parts.append(cls.random(size, 8 if edits else 1, rng))
            item_keys = parts[-1].keys(items.ravel(), missed * size)
            text_keys = parts[-1].keys(
                texts.ravel(), starts.reshape(_TRIALS, shifts)[missed].ravel()
            )
            is_found = (
                text_keys.reshape(*item_keys.shape, shifts) == item_keys[..., None]
            ).any(axis=(0, 2))
            missed = missed[~is_found]
        multipliers, weights = zip(*((part.coins, part.weights) for part in parts))
        return cls(size, np.hstack(multipliers), np.hstack(weights))

    @property
    def repetitions(self) -> int:
        return self.coins.shape[1]

    def keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute an LSH key per repetition and window, clamping walks to the last word."""
        positions = np.tile(starts, (self.repetitions, 1))
        keys = np.zeros(positions.shape, np.uint64)
        last_positions = starts + self.size - 1
        for step, (multipliers, weights) in enumerate(zip(self.coins, self.weights)):
            if step >= self.size:
                np.minimum(positions, last_positions, out=positions)
            words = symbols[positions]
            sampled = np.flatnonzero(weights)
            keys[sampled] += words[sampled] * weights[sampled, None]
            words *= multipliers[:, None]
            words >>= 63
            positions += words.view(np.int64)
        return keys


@dataclass(frozen=True)
class _WindowKeyTable:
    """Sorted lookup table from LSH keys to items, for a single window size."""

    walks: RandomWalkEmbedding
    edits: int
    keys: np.ndarray
    items: np.ndarray

    def hits(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the distinct (window start, item) pairs that share a key."""
        hits = [np.empty((0, 2), np.int64)]
        batch_size = _WALK_BATCH_SIZE // self.walks.repetitions + 1
        for offset in range(0, len(starts), batch_size):
            batch_starts = starts[offset : offset + batch_size]
            keys = self.walks.keys(symbols, batch_starts).ravel()
            query_indices, positions = find(self.keys, keys)
            hit_counts = (
                np.searchsorted(self.keys, keys[query_indices], side="right")
                - positions
            )
            hit_starts = np.repeat(
                batch_starts[query_indices % len(batch_starts)], hit_counts
            )
            pairs = np.unique(
                hit_starts << 32 | self.items[concat_ranges(positions, hit_counts)]
            )
            hits.append(np.column_stack(np.divmod(pairs, 1 << 32)))
        return np.concatenate(hits)


class ItemIndex:
    """LSH index over a block of items, each split into windows that cover all of its words."""

    def __init__(
        self, item_ids: Sequence[int], texts: Sequence[bytes], tolerance: MatchTolerance
    ):
        words = tokenize_words(texts)
        self._item_ids = item_ids
        self._tolerance = tolerance
        self._symbols = words.symbols
        self._offsets = words.offsets
        self._pairs = _bigram_buckets(words.symbols)[words.window_starts(2)]
        lengths = np.diff(words.offsets)
        size_bins = np.searchsorted(_WINDOW_SIZES, lengths, side="right")
        self._tables = [
            self._table(
                int(_WINDOW_SIZES[size_bin - 1]), np.flatnonzero(size_bins == size_bin)
            )
            for size_bin in np.unique(size_bins[size_bins > 0])
        ]

    def _table(self, size: int, items: np.ndarray) -> _WindowKeyTable:
        lengths = np.diff(self._offsets)[items]
        window_counts = -(-lengths // size)
        # At least one of an item's non-overlapping windows has at most the mean number of edits.
        edits = int((self._tolerance.edits(lengths) // (lengths // size)).max())
        embedding = RandomWalkEmbedding.calibrated(size, edits, self._tolerance.recall)
        item_indices = np.repeat(items, window_counts)
        starts = self._offsets[item_indices] + size * concat_ranges(0, window_counts)
        starts = np.minimum(starts, self._offsets[item_indices + 1] - size)
        keys = embedding.keys(self._symbols, starts).ravel()
        order = np.argsort(keys)
        return _WindowKeyTable(
            embedding,
            edits,
            keys[order],
            item_indices[order % len(item_indices)].astype(np.int32),
        )

    @cached_property
    def _has_pair(self) -> np.ndarray:
        table = np.zeros(1 << _FILTER_BITS, bool)
        table[self._pairs] = True
        return table

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the items found in each text, with the closest passage for each item."""
        words = tokenize_words(texts.to_pylist())
        starts, items = self._hits(words.symbols).T
        lengths = np.diff(self._offsets)[items]
        max_lengths = lengths + self._tolerance.edits(lengths)
        # Merge candidate spans per item. They are split at text boundaries only for verification.
        stride = len(words.symbols) + 1
        bounds = (
            np.clip(starts + factor * max_lengths, 0, stride - 1) + items * stride
            for factor in (-1, 2)
        )

        best_matches = [{} for _ in range(len(texts))]
        for start, end in zip(*merge_spans(*bounds)):
            item = start // stride
            start = start % stride
            end = end % stride
            item_words = self._symbols[
                self._offsets[item] : self._offsets[item + 1]
            ].tolist()
            for text_idx in range(words.text_of(start), words.text_of(end - 1) + 1):
                passage_start = max(start, words.offsets[text_idx])
                passage = words.symbols[
                    passage_start : min(end, words.offsets[text_idx + 1])
                ]
                edits, match_end = find_closest_passage(item_words, passage.tolist())
                if edits <= self._tolerance.edits(len(item_words)):
                    match = (
                        self._item_ids[item],
                        edits,
                        passage_start + match_end - words.offsets[text_idx],
                    )
                    best_matches[text_idx][item] = min(
                        match, best_matches[text_idx].get(item, match)
                    )
        return pa.array(
            [list(matches.values()) for matches in best_matches], pa.list_(_MATCH_TYPE)
        )

    def _hits(self, symbols: np.ndarray) -> np.ndarray:
        """Find candidate matches, skipping windows that share too few bigrams with the items.

        An edit changes at most two bigrams, so this prefilter has no false negatives.
        """
        padded = np.append(symbols, np.zeros(2 * _WINDOW_SIZES[-1], np.uint64))
        prefix_sums = lengths_to_offsets(
            self._has_pair[_bigram_buckets(padded)]
        ).astype(np.int32)
        hits = [np.empty((0, 2), np.int64)]
        for table in self._tables:
            size, edits = table.walks.size, table.edits
            bigram_counts = (
                prefix_sums[size + edits - 1 :][: len(symbols)]
                - prefix_sums[: len(symbols)]
            )
            hits.append(
                table.hits(
                    padded, np.flatnonzero(bigram_counts >= size - 1 - 2 * edits)
                )
            )
        return np.concatenate(hits)


def find_closest_passage(item: list[int], words: list[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match for ``item`` in ``words``.

    Uses Myers' algorithm (1999), which stores the edit matrix's vertical deltas as bit vectors.
    """
    word_masks: dict[int, int] = {}
    for position, word in enumerate(item):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    column_mask = (1 << len(item)) - 1
    last_row_bit = 1 << len(item) - 1
    vert_pos = column_mask
    vert_neg = 0
    edits = len(item)
    best = edits, 0
    for end, word in enumerate(words, 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_row_bit:
            edits += 1
        elif horiz_neg & last_row_bit:
            edits -= 1
            best = min(best, (edits, end))
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & column_mask
        vert_neg = horiz_pos << 1 & diag_zero & column_mask
    return best


def _bigram_buckets(symbols: np.ndarray) -> np.ndarray:
    return (ngram_hashes(symbols, 2) >> 64 - _FILTER_BITS).view(np.int64)


def _apply_random_edits(
    item: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random substitutions, insertions and deletions, then pad with random words."""
    random_words = rng.integers(1 << 64, size=5 * edits, dtype=np.uint64).tolist()
    words = item.tolist()
    for position in sorted(rng.choice(len(item), edits, replace=False), reverse=True):
        word = random_words.pop()
        words[position : position + 1] = ([word], [word, words[position]], [])[
            rng.integers(3)
        ]
    padded = random_words[:edits] + words + random_words[edits:]
    return np.array(padded[: len(item) + 2 * edits], np.uint64)
