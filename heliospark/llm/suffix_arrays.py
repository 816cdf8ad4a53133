"""Depth-limited suffix array construction using two-stage sorting.

Based on Itoh and Tanaka, "An efficient method for in memory construction of suffix arrays", 1999,
with the S/L suffix types of Ko and Aluru, 2003. The text is treated as zero-padded at the end.
"""

from __future__ import annotations

import numpy as np

from heliospark.llm.arrays import (
    mark_run_starts,
    pack_uint64_windows,
    concat_ranges,
    find_runs,
)

_BYTE_VALUES = 256


def build_suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by their first ``depth`` bytes."""
    text = np.frombuffer(data, np.uint8)
    run_starts, run_lengths = find_runs(mark_run_starts(text))
    # A suffix is S-type (smaller than its successor) if the next differing byte is larger.
    is_s_type = np.zeros(len(run_starts), bool)
    is_s_type[:-1] = text[run_starts[1:]] > text[run_starts[:-1]]
    s_suffixes = _sort_directly(
        data, np.flatnonzero(np.repeat(is_s_type, run_lengths)), depth
    )
    return _induced_sort(text, s_suffixes, run_so_far=concat_ranges(1, run_lengths))


def build_lcp_array(data: bytes, suffix_array: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, up to ``depth``."""
    packed = pack_uint64_windows(data, depth).astype(np.uint64)
    thresholds = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    lcp = np.full(len(suffix_array), depth)
    lcp[:1] = 0
    indices = np.arange(1, len(suffix_array))
    current = suffix_array[1:]
    previous = suffix_array[:-1]
    for offset in range(0, depth, 8):
        diff_bits = packed[offset:][current] ^ packed[offset:][previous]
        mismatches = np.flatnonzero(diff_bits)
        unmatched_bytes = np.searchsorted(
            thresholds, diff_bits[mismatches], side="right"
        )
        lcp[indices[mismatches]] = offset + 8 - unmatched_bytes
        is_equal = diff_bits == 0
        indices = indices[is_equal]
        current = current[is_equal]
        previous = previous[is_equal]
    lcp[1:] = np.minimum(
        lcp[1:], len(data) - np.maximum(suffix_array[1:], suffix_array[:-1])
    )
    return np.minimum(lcp, depth)


def _sort_directly(data: bytes, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes a few bytes per pass, refining only the groups that are still tied."""
    step = (64 - len(starts).bit_length()) // 8
    prefixes = pack_uint64_windows(data, depth) >> (64 - 8 * step)
    order = starts.copy()
    indices = np.arange(len(starts))
    groups = np.zeros(len(starts), np.uint64)
    for offset in range(0, depth, step):
        keys = groups << 8 * step | prefixes[offset:][starts]
        # Most groups are already sorted in later passes, which the stable sort takes advantage of.
        key_order = np.argsort(keys, stable=offset > step)
        order[indices] = starts = starts[key_order]
        is_group_start = mark_run_starts(keys[key_order])
        tied = ~(is_group_start & np.append(is_group_start[1:], True))
        indices = indices[tied]
        starts = starts[tied]
        groups = np.cumsum(is_group_start, dtype=np.uint64)[tied]
    return order


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, run_so_far: np.ndarray
) -> np.ndarray:
    """Scan the first-byte buckets in order, inducing the position of each L-type predecessor.

    Within a bucket, the induced L-type suffixes precede the sorted S-type ones. Suffixes induced
    from the same bucket start with a run of its byte and are ordered by run length.
    """
    pending = [[np.empty(0, np.int64)] for _ in range(_BYTE_VALUES)]
    if len(text):
        pending[text[-1]].append(np.array([len(text) - 1]))
    bounds = np.searchsorted(text[s_suffixes], np.arange(_BYTE_VALUES + 1))
    buckets = []
    for byte in range(_BYTE_VALUES):
        run_ends = np.concatenate(pending[byte])
        distances = concat_ranges(0, run_so_far[run_ends])
        induced = (np.repeat(run_ends, run_so_far[run_ends]) - distances)[
            np.argsort(distances, stable=True)
        ]
        bucket = np.concatenate([induced, s_suffixes[bounds[byte] : bounds[byte + 1]]])
        buckets.append(bucket)

        predecessors = bucket[bucket > 0] - 1
        l_suffixes = predecessors[text[predecessors] > byte]
        l_suffixes = l_suffixes[np.argsort(text[l_suffixes], stable=True)]
        for start, count in zip(*find_runs(mark_run_starts(text[l_suffixes]))):
            pending[text[l_suffixes[start]]].append(l_suffixes[start : start + count])
    return np.concatenate(buckets)
