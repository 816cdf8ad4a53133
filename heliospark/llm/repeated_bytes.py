"""Deduplicate byte substrings across documents using suffix arrays.

Segments that may contain duplicates are partitioned so that equal substrings land in the same
shard. Each shard sorts its suffixes and groups adjacent ones with a long enough common prefix.
Only the occurrences in each group's earliest document are kept. When a heavily duplicated source
has to be split across shards, each shard's first occurrences are compared byte for byte in a
second pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from heliospark.folders import materialize
from heliospark.llm.arrays import (
    mark_run_starts,
    ngram_hashes,
    concat_ranges,
    find_runs,
)
from heliospark.llm.corpus import Workspace, hash_bucket
from heliospark.llm.removal import remove_spans
from heliospark.llm.stretches import CorpusBlocks, AnchoredWindows, find_shared_segments
from heliospark.llm.suffix_arrays import build_lcp_array, build_suffix_array
from heliospark.llm.texts import TextBatch

_SPANS_SCHEMA = "doc_id long, start long, end long"
# Plain substrings use far less memory than suffix arrays, so a task can compare more of them.
_SHARDS_PER_BLOCK = 8


def remove_repeated_bytes(
    docs: DataFrame, length: int = 50, *, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Substrings are matched against the original input and never cross document boundaries. Repeats
    within a single document are kept, as are null, empty and short texts. Rows with a null id are
    dropped, and duplicate ids resolve to the text that sorts first. Other columns are ignored, and
    empty input returns no rows. ``shard_bytes`` controls task size and does not affect the result.

    Returns:
        One row per document with ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (the merged
        spans) and ``kept`` (the remaining bytes, which may contain partial characters).
    """
    windows = AnchoredWindows(length, anchor=(2 * length + 2) // 3, of_words=False)
    blocks = CorpusBlocks.of(docs)
    with Workspace(docs.sparkSession) as workspace:
        shards = find_shared_segments(blocks, windows, shard_bytes, workspace).groupBy(
            "shard"
        )
        shard_spans = workspace.save(
            shards.applyInArrow(
                lambda shard: _search_shard(shard, length),
                "doc_id long, start long, end long, undecided binary",
            )
        )
        local_repeats = shard_spans.where(col("undecided").isNull()).drop("undecided")
        unresolved = shard_spans.where(col("undecided").isNotNull())
        cross_shard_repeats = _find_cross_shard_repeats(
            unresolved, length, _SHARDS_PER_BLOCK * shard_bytes
        )
        spans = materialize(local_repeats.unionByName(cross_shard_repeats))
    return remove_spans(blocks, spans, of_words=False).withColumnRenamed(
        "n_units", "n_bytes"
    )


def _search_shard(shard: pa.Table, length: int) -> pa.Table:
    """Return the shard's duplicate spans, plus the spans and bytes to check across shards."""
    texts = TextBatch.of(shard["text"].to_pylist())
    sizes = np.diff(texts.offsets)
    byte_to_segment = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    is_valid_start = np.zeros(len(texts.data), bool)
    is_valid_start[concat_ranges(texts.offsets[:-1], sizes - length + 1)] = True

    suffixes = build_suffix_array(texts.data, length)
    group_ids = np.cumsum(build_lcp_array(texts.data, suffixes, length) < length)
    valid = is_valid_start[suffixes]
    suffixes, (run_starts, group_sizes) = suffixes[valid], find_runs(
        mark_run_starts(group_ids[valid])
    )
    doc_ids = shard["doc_id"].to_numpy()
    suffix_doc_ids = doc_ids[byte_to_segment[suffixes]]
    repeated = np.zeros_like(is_valid_start)
    repeated[suffixes] = suffix_doc_ids > np.repeat(
        np.minimum.reduceat(suffix_doc_ids, run_starts), group_sizes
    )
    unresolved = (
        is_valid_start & ~repeated & np.repeat(shard["is_split"].to_numpy(), sizes)
    )

    # No substring starts in a segment's trailing bytes unless length is 1, so runs must also be
    # split at segment boundaries to cover that case.
    run_starts, run_lengths = find_runs(
        mark_run_starts(repeated, unresolved, byte_to_segment)
    )
    flagged = (repeated | unresolved)[run_starts]
    run_starts, span_lengths = run_starts[flagged], run_lengths[flagged] + length - 1
    segments = byte_to_segment[run_starts]
    starts = shard["start"].to_numpy()[segments] + run_starts - texts.offsets[segments]
    unresolved_bytes = [
        texts.data[offset : offset + size] if is_unresolved else None
        for offset, size, is_unresolved in zip(
            run_starts.tolist(), span_lengths.tolist(), unresolved[run_starts]
        )
    ]
    return pa.table(
        {
            "doc_id": doc_ids[segments],
            "start": starts,
            "end": starts + span_lengths,
            "undecided": pa.array(unresolved_bytes, pa.binary()),
        }
    )


def _find_cross_shard_repeats(
    spans: DataFrame, length: int, block_bytes: int
) -> DataFrame:
    """Find the parts of the unresolved ``spans`` that also occur in an earlier document's spans.

    Spans are hash-partitioned into blocks. Each block emits its distinct substrings with their
    minimum document ids, and these candidates are shuffled by hash to an ``owner`` partition. That
    partition compares the bytes and reports which candidates occur in an earlier document. Each
    block then merges its duplicate substrings back into spans.
    """
    n_substrings = (
        spans.agg(F.sum(col("end") - col("start") - length + 1)).first()[0] or 0
    )
    n_blocks = n_substrings * length // block_bytes + 1
    blocks = spans.withColumn(
        "block", hash_bucket(n_blocks, "doc_id", "start")
    ).groupBy("block")
    candidates = blocks.applyInArrow(
        lambda block: _BlockStrings(block, length).offers(n_blocks),
        "block long, owner long, offers binary",
    )
    duplicates = candidates.groupBy("owner").applyInArrow(
        lambda partition: _find_duplicate_candidates(partition, length),
        "block long, beaten binary",
    )
    return blocks.cogroup(duplicates.groupBy("block")).applyInArrow(
        lambda block, matches: _BlockStrings(block, length).later_spans(matches),
        _SPANS_SCHEMA,
    )


class _BlockStrings:
    """Fixed-length substrings of a block of spans, with distinct values indexed in byte order."""

    def __init__(self, block: pa.Table, length: int):
        self._block, self._length = block, length
        self._texts = TextBatch.of(block["undecided"].to_pylist())
        data = self._texts.data
        offsets = self._texts.offsets
        counts = np.diff(offsets) - length + 1
        self._places = concat_ranges(offsets[:-1], counts)
        self._spans = np.repeat(np.arange(len(counts)), counts)
        self._holders = block["doc_id"].to_numpy()[self._spans]
        substrings = np.ndarray(
            len(data) - length + 1, f"V{length}", data, strides=(1,)
        )[self._places]
        self._distinct, self._numbers, self._earliest = _find_first_occurrences(
            substrings, self._holders
        )

    def offers(self, n_partitions: int) -> pa.Table:
        candidates = np.empty(len(self._distinct), _candidate_dtype(self._length))
        candidates["string"], candidates["holder"] = self._distinct, self._earliest
        candidates["number"] = np.arange(len(candidates))
        symbols = np.frombuffer(self._texts.data, np.uint8).astype(np.uint64)
        partition_ids = np.empty(len(candidates), np.int64)
        partition_ids[self._numbers] = ngram_hashes(symbols, self._length)[
            self._places
        ] % np.uint64(n_partitions)
        order = np.argsort(partition_ids, stable=True)
        run_starts, _ = find_runs(mark_run_starts(partition_ids[order]))
        return pa.table(
            {
                "block": np.full(len(run_starts), self._block["block"][0].as_py()),
                "owner": partition_ids[order[run_starts]],
                "offers": [
                    chunk.tobytes()
                    for chunk in np.split(candidates[order], run_starts[1:])
                ],
            }
        )

    def later_spans(self, matches: pa.Table) -> pa.Table:
        has_earlier_match = np.zeros(len(self._distinct), bool)
        has_earlier_match[
            np.frombuffer(b"".join(matches["beaten"].to_pylist()), np.uint32)
        ] = True
        repeated = has_earlier_match[self._numbers] | (
            self._holders > self._earliest[self._numbers]
        )
        run_starts, run_lengths = find_runs(mark_run_starts(repeated, self._spans))
        run_starts, run_lengths = (
            run_starts[repeated[run_starts]],
            run_lengths[repeated[run_starts]],
        )
        shifts = self._block["start"].to_numpy() - self._texts.offsets[:-1]
        starts = self._places[run_starts] + shifts[self._spans[run_starts]]
        ends = starts + run_lengths + self._length - 1
        return pa.table(
            {"doc_id": self._holders[run_starts], "start": starts, "end": ends}
        )


def _find_duplicate_candidates(partition: pa.Table, length: int) -> pa.Table:
    """Return, per block, the indices of substrings another block has in an earlier document."""
    payloads = TextBatch.of(partition["offers"].to_pylist())
    candidates = np.frombuffer(payloads.data, _candidate_dtype(length))
    _, inverse, min_doc_ids = _find_first_occurrences(
        candidates["string"], candidates["holder"]
    )
    duplicates = np.flatnonzero(candidates["holder"] > min_doc_ids[inverse])
    bounds = np.searchsorted(duplicates, payloads.offsets // candidates.itemsize)
    packed_indices = [
        chunk.tobytes()
        for chunk in np.split(candidates["number"][duplicates], bounds[1:-1])
    ]
    return pa.table({"block": partition["block"], "beaten": packed_indices}).filter(
        np.diff(bounds) > 0
    )


def _find_first_occurrences(
    substrings: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct substrings, inverse indices and minimum document id per substring."""
    distinct, inverse = np.unique(substrings, return_inverse=True)
    min_doc_ids = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, inverse, doc_ids)
    return distinct, inverse, min_doc_ids


def _candidate_dtype(length: int) -> np.dtype:
    return np.dtype(
        [("string", f"V{length}"), ("holder", np.int64), ("number", np.uint32)]
    )
