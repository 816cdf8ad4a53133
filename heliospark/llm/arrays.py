"""NumPy helpers for ragged arrays and the hashes that tasks compute over them."""

from __future__ import annotations

import numpy as np


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return each row's start offset in the flattened array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every row."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > max_ends[:-1]
    run_starts, lengths = find_runs(is_run_start)
    return starts[run_starts], max_ends[run_starts + lengths - 1]


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of ``keys`` found in ``sorted_keys`` and their first match positions."""
    positions = np.searchsorted(sorted_keys, keys)
    in_bounds = np.flatnonzero(positions < len(sorted_keys))
    matched = in_bounds[sorted_keys[positions[in_bounds]] == keys[in_bounds]]
    return matched, positions[matched]


def pack_uint64_windows(data: bytes, padding: int = 0) -> np.ndarray:
    """Return the 8-byte sliding window at each offset as a big-endian uint64.

    The data is zero-padded, and the result includes ``padding`` extra offsets past its end.
    """
    return np.ndarray(
        len(data) + padding, ">u8", data + bytes(padding + 8), strides=(1,)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values bijectively with one step of the SplitMix64 generator."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def fold_windows(values: np.ndarray, window_size: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values by combining windows of doubling size.

    The two windows passed to ``combine`` may overlap.
    """
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def ngram_hashes(symbols: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram in ``symbols``."""
    return splitmix64(
        fold_windows(symbols, n, lambda left, right: splitmix64(left) + right)
    )
