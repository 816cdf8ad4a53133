"""Task-local representation of one shard of the word-level De Bruijn graph."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from heliospark.llm.arrays import (
    mark_run_starts,
    find,
    ngram_hashes,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from heliospark.llm.texts import TextBatch

# A global position is the shard id followed by this many bits for the word offset in the shard.
POSITION_BITS = 32


class ShardGraph:
    """Graph of a shard's text segments, in which each word window's hash identifies an edge."""

    def __init__(self, segments: pa.Table, window: int, hash_bits: int):
        self._stretches = segments.sort_by(
            [("doc_id", "ascending"), ("start", "ascending")]
        )
        self._number = segments["shard"][0].as_py()
        self._is_split = segments["is_split"][0].as_py()
        self._window = window
        self._texts = TextBatch.of(self._stretches["text"].to_pylist())
        self._words = self._texts.words()
        self._places = self._words.window_starts(window)
        hashes = ngram_hashes(self._words.symbols, window)[self._places]
        self._edges = (hashes >> (64 - hash_bits)).view(np.int64)

    def edges(self) -> pa.Table:
        """Return one row for each repeated ``edge``.

        ``visits`` is its occurrence count, ``at`` is the global position of its first occurrence,
        and ``forks`` is true if it has multiple successors or ends a segment. A split shard also
        returns the edges that occur once, and populates each edge's ``next`` edge.
        """
        next_edges = np.roll(self._edges, -1)
        is_last = np.zeros(len(self._edges), bool)
        is_last[lengths_to_offsets(self._words.window_counts(self._window))[1:] - 1] = (
            True
        )
        order = np.argsort(self._edges)
        run_starts, counts = find_runs(mark_run_starts(self._edges[order]))
        first_indices = np.minimum.reduceat(order, run_starts)
        diverges = is_last[order] | (
            next_edges[order] != np.repeat(next_edges[first_indices], counts)
        )
        forks = np.logical_or.reduceat(diverges, run_starts)

        selected = np.flatnonzero((counts > 1) | self._is_split)
        selected = selected[np.argsort(first_indices[selected])]
        first_indices = first_indices[selected]
        is_split = np.full(len(selected), self._is_split)
        return pa.table(
            {
                "edge": self._edges[first_indices],
                "visits": counts[selected],
                "at": self._places[first_indices] + (self._number << POSITION_BITS),
                "forks": forks[selected],
                "next": pa.array(next_edges[first_indices], mask=~is_split),
                "is_split": is_split,
            }
        )

    def verify(self, paths: pa.Table) -> pa.Table:
        """Read the text at every occurrence of ``paths`` to check for hash collisions.

        The result has three kinds of rows:

        - The merged spans covered by occurrences of paths not flagged ``is_doubtful``.
        - For flagged paths, each window's span, with the SHA-256 of its text in ``words``.
        - The SHA-256 of each text variant of a path, keyed by ``edge``. These are omitted if this
          shard holds all of the path's occurrences and their text is identical.
        """
        paths = paths.sort_by("edge")
        window_idx, path_idx = find(paths["edge"].to_numpy(), self._edges)
        positions = self._places[window_idx]
        lengths = paths["length"].to_numpy()[path_idx]
        is_doubtful = paths["is_doubtful"].to_numpy()[path_idx]

        # Offset positions by segment index so runs of windows never merge across segments.
        merge_keys = positions + self._words.text_of(positions)
        starts, ends = merge_spans(
            merge_keys[~is_doubtful], (merge_keys + lengths)[~is_doubtful]
        )
        merged_spans = self._spans(
            positions[np.searchsorted(merge_keys, starts)], ends - starts
        )
        window_starts = concat_ranges(positions[is_doubtful], lengths[is_doubtful])
        window_spans = self._spans(window_starts, 1).append_column(
            "words", _hash_texts(self._read(window_starts, 1))
        )

        variants = set(
            zip(self._edges[window_idx].tolist(), self._read(positions, lengths))
        )
        variant_counts = Counter(edge for edge, _ in variants)
        reported_variants = [
            variant
            for variant in variants
            if self._is_split or variant_counts[variant[0]] > 1
        ]
        edges = pa.array([edge for edge, _ in reported_variants], pa.int64())
        variant_hashes = pa.table(
            {
                "edge": edges,
                "words": _hash_texts(words for _, words in reported_variants),
            }
        )
        return pa.concat_tables(
            [merged_spans, variant_hashes, window_spans], promote_options="default"
        )

    def _spans(self, positions: np.ndarray, lengths: np.ndarray | int) -> pa.Table:
        """Convert runs of ``lengths`` windows starting at ``positions`` to document spans."""
        segment_idx = self._words.text_of(positions)
        doc_ids, segment_starts = (
            self._stretches[name].to_numpy() for name in ("doc_id", "start")
        )
        starts = (
            segment_starts[segment_idx] + positions - self._words.offsets[segment_idx]
        )
        ends = starts + lengths + self._window - 1
        return pa.table({"doc_id": doc_ids[segment_idx], "start": starts, "end": ends})

    def _read(
        self, positions: np.ndarray, lengths: np.ndarray | int
    ) -> Iterator[bytes]:
        """Yield the text of each run of ``lengths`` windows, with one space after every word."""
        if len(positions):
            normalised = b" ".join(b" ".join(self._texts).split()) + b" "
            byte_offsets = lengths_to_offsets(
                self._words.byte_ends - self._words.byte_starts + 1
            )
            ends = byte_offsets[positions + lengths + self._window - 1]
            yield from (
                normalised[a:b]
                for a, b in zip(byte_offsets[positions].tolist(), ends.tolist())
            )


def _hash_texts(texts: Iterable[bytes]) -> pa.Array:
    return pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary())
