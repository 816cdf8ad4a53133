"""Find text segments that may contain a repeated window, and shard them to co-locate duplicates.

A window's anchor is its minimiser: the lowest hash among its shorter n-grams. Identical windows
have the same anchor, so a window whose anchor occurs once is unique, and checking this only
requires shuffling anchors. Each shared anchor is then assigned a leader: a chunk of one of the
documents that contain it. Identical windows have the same leader, as do consecutive windows of a
repeated passage, so repeats are shuffled as long segments. Hash collisions can cause false
positives but never false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, when

from heliospark.llm.arrays import (
    mark_run_starts,
    find,
    fold_windows,
    ngram_hashes,
    splitmix64,
    lengths_to_offsets,
    find_runs,
)
from heliospark.llm.corpus import (
    Workspace,
    hash_bucket,
    compute_num_groups,
    join_by_size,
    select_doc_texts,
)
from heliospark.llm.texts import TextBatch, TextUnits

_BLOCK_BYTES = 4 << 20
_MAX_SEGMENT_LENGTH = 1 << 16
# Leader size in window lengths. Limits the amount of distinct text in a shard of its duplicates.
_LEADER_WINDOWS = 32
_MESSAGE_SCHEMA = "block long, owner long, keys binary, leaders binary"


@dataclass(frozen=True)
class AnchoredWindows:
    """Sliding windows of ``length`` words or bytes, anchored by n-grams of ``anchor`` units."""

    length: int
    anchor: int
    of_words: bool

    def __post_init__(self) -> None:
        if not 0 < self.anchor <= self.length:
            raise ValueError(
                "a window must be at least one unit long, and hold its anchor"
            )

    def units(self, texts: TextBatch) -> TextUnits:
        return texts.words() if self.of_words else texts.single_bytes()


@dataclass(frozen=True)
class CorpusBlocks:
    """Corpus ``rows`` (``block``, ``doc_id``, ``text``) hashed into blocks of a few megabytes."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame) -> CorpusBlocks:
        texts = select_doc_texts(docs)
        total_bytes = texts.agg(F.sum(F.length("text") + 16)).first()[0]
        num_blocks = compute_num_groups(docs.sparkSession, total_bytes, _BLOCK_BYTES)
        return cls(
            texts.withColumn("block", hash_bucket(num_blocks, "doc_id")), num_blocks
        )

    def meet(self, other_df: DataFrame):
        """Cogroup each block with the rows of ``other_df`` whose ``doc_id`` hashes to it."""
        other_df = other_df.withColumn("block", hash_bucket(self.count, "doc_id"))
        return self.rows.groupBy("block").cogroup(other_df.groupBy("block"))


def get_block_documents(block: pa.Table) -> tuple[np.ndarray, TextBatch]:
    """Return a block's sorted, deduplicated ids and, for each id, the text that sorts first."""
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    block = block.filter(mark_run_starts(block["doc_id"].to_numpy()))
    return block["doc_id"].to_numpy(), TextBatch.of(block["text"].to_pylist())


def find_shared_segments(
    blocks: CorpusBlocks,
    windows: AnchoredWindows,
    shard_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    """Return segments as ``shard``, ``is_split``, ``doc_id``, ``start`` (in units) and ``text``.

    Every occurrence of a repeated window is in exactly one segment. Identical windows go to the
    same shard unless their leader's segments exceed ``shard_bytes``. The segments of such skewed
    leaders are salted across several dedicated shards and flagged with ``is_split``.
    """
    exchange = _AnchorExchange(windows, blocks.count)
    by_block = blocks.rows.groupBy("block")
    requests = by_block.applyInArrow(
        lambda block: exchange.send(block), _MESSAGE_SCHEMA
    )
    responses = requests.groupBy("owner").applyInArrow(
        lambda group: _find_repeated_anchors(group), _MESSAGE_SCHEMA
    )
    segments = workspace.save(
        by_block.cogroup(responses.groupBy("block")).applyInArrow(
            lambda block, block_responses: exchange.cut(block, block_responses),
            "leader long, doc_id long, start long, text binary",
        )
    )

    sizes = segments.groupBy("leader").agg(F.sum(F.length("text")).alias("size"))
    sizes = workspace.save(sizes.withColumn("parts", ceil(col("size") / shard_bytes)))
    num_shards = compute_num_groups(
        sizes.sparkSession, sizes.agg(F.sum("size")).first()[0], shard_bytes
    )
    skewed_leaders = sizes.where(col("parts") > 1).select("leader", "parts")
    is_split = col("parts").isNotNull()
    salted_shard = num_shards + hash_bucket(
        1 << 30, "leader", hash_bucket(col("parts"), "doc_id", "start")
    )
    return join_by_size(segments, skewed_leaders, "leader", "left").select(
        when(is_split, salted_shard)
        .otherwise(hash_bucket(num_shards, "leader"))
        .alias("shard"),
        is_split.alias("is_split"),
        "doc_id",
        "start",
        "text",
    )


@dataclass(frozen=True)
class _AnchorExchange:
    """Shuffles anchors to their owner partitions to find those that repeat.

    An anchor's key is its owner id followed by 32 hash bits, so the key space grows with the corpus.
    """

    windows: AnchoredWindows
    owners: int

    def send(self, block: pa.Table) -> pa.Table:
        """Emit each anchor and a candidate leader to its owner, twice if it repeats in the block."""
        doc_ids, texts = get_block_documents(block)
        runs = self._anchored_runs(texts)
        order = np.argsort(runs["key"])
        group_starts, counts = find_runs(mark_run_starts(runs["key"][order]))
        first_occurrences = np.minimum.reduceat(order, group_starts)
        run_indices = np.concatenate([first_occurrences, first_occurrences[counts > 1]])
        # Sort by owner, then by text position so that the leaders compress well.
        run_indices = np.sort(runs["key"][run_indices] >> 32 << 32 | run_indices)
        owners = run_indices >> 32
        run_indices = run_indices & 0xFFFFFFFF
        keys = runs["key"][run_indices].astype(np.uint32)
        chunk_ids = runs["start"][run_indices] // (
            _LEADER_WINDOWS * self.windows.length
        )
        doc_hashes = splitmix64(doc_ids.view(np.uint64))[runs["text"][run_indices]]
        leaders = splitmix64(doc_hashes + chunk_ids.view(np.uint64)).astype(np.uint32)
        group_starts, sizes = find_runs(mark_run_starts(owners))
        block_ids = np.full(len(group_starts), block["block"][0].as_py())
        return _pack_messages(block_ids, owners[group_starts], keys, leaders, sizes)

    def cut(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Extract segments of consecutive windows that have shared anchors and the same leader."""
        doc_ids, texts = get_block_documents(block)
        keys, leaders, sizes = _unpack_messages(responses)
        keys = np.repeat(responses["owner"].to_numpy(), sizes) << 32 | keys
        order = np.argsort(keys)
        runs = self._anchored_runs(texts)
        run_indices, key_indices = find(keys[order], runs["key"])
        shared_runs = {name: column[run_indices] for name, column in runs.items()}
        run_leaders = leaders[order][key_indices].astype(np.int64)

        num_skipped = run_indices - np.arange(len(run_indices))
        chunk_ids = shared_runs["start"] // _MAX_SEGMENT_LENGTH
        first_runs, lengths = find_runs(
            mark_run_starts(shared_runs["text"], run_leaders, num_skipped, chunk_ids)
        )
        ends = shared_runs["byte_end"][first_runs + lengths - 1]
        spans = zip(shared_runs["byte_start"][first_runs].tolist(), ends.tolist())
        return pa.table(
            {
                "leader": run_leaders[first_runs],
                "doc_id": doc_ids[shared_runs["text"][first_runs]],
                "start": shared_runs["start"][first_runs],
                "text": pa.array(
                    [texts.data[start:end] for start, end in spans], pa.binary()
                ),
            }
        )

    def _anchored_runs(self, texts: TextBatch) -> dict[str, np.ndarray]:
        """Return the runs of consecutive windows with the same anchor, in text order."""
        names = "key", "text", "start", "byte_start", "byte_end"
        parts = [np.empty((len(names), 0), np.int64)]
        for text_offset, batch in texts.slices():
            units = self.windows.units(batch)
            byte_offset = texts.offsets[text_offset]
            for start in range(0, len(units.symbols), _MAX_SEGMENT_LENGTH):
                end = start + _MAX_SEGMENT_LENGTH + self.windows.length - 1
                keys, first_units, last_units = self._runs_in(units.cut(start, end))
                first_units = start + first_units
                last_units = start + last_units
                text_indices = units.text_of(first_units)
                spans = (
                    byte_offset + units.byte_starts[first_units],
                    byte_offset + units.byte_ends[last_units],
                )
                parts.append(
                    [
                        keys,
                        text_offset + text_indices,
                        first_units - units.offsets[text_indices],
                        *spans,
                    ]
                )
        return dict(zip(names, np.hstack(parts)))

    def _runs_in(self, units: TextUnits) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each run's anchor key and the indices of the first and last units it covers."""
        window_length = self.windows.length
        ngram_length = self.windows.anchor
        hashes = ngram_hashes(units.symbols, ngram_length)
        starts = units.window_starts(window_length)
        anchors = fold_windows(hashes, window_length - ngram_length + 1, np.minimum)[
            starts
        ]

        is_run_start = mark_run_starts(anchors)
        counts = units.window_counts(window_length)
        is_run_start[lengths_to_offsets(counts)[:-1][counts > 0]] = True
        # A run ends when its n-gram leaves the window. An unchanged anchor is then a new occurrence.
        is_run_start[1:] |= hashes[starts[:-1]] == anchors[:-1]
        run_starts, run_lengths = find_runs(is_run_start)
        keys = splitmix64(anchors[run_starts]) % np.uint64(self.owners << 32)
        return (
            keys.view(np.int64),
            starts[run_starts],
            starts[run_starts] + run_lengths + window_length - 2,
        )


def _find_repeated_anchors(requests: pa.Table) -> pa.Table:
    """Return each block's anchors that were received more than once, with their minimum leader."""
    keys, leaders, sizes = _unpack_messages(requests)
    order = np.argsort(keys.astype(np.uint64) << 32 | leaders)
    group_starts, counts = find_runs(mark_run_starts(keys[order]))
    min_leaders = np.empty_like(leaders)
    is_shared = np.empty(len(keys), bool)
    min_leaders[order] = np.repeat(leaders[order[group_starts]], counts)
    is_shared[order] = np.repeat(counts > 1, counts)
    sizes = np.diff(lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)])
    responses = _pack_messages(
        requests["block"],
        requests["owner"],
        keys[is_shared],
        min_leaders[is_shared],
        sizes,
    )
    return responses.filter(sizes > 0)


def _pack_messages(
    block_ids, owners, keys: np.ndarray, leaders: np.ndarray, sizes: np.ndarray
) -> pa.Table:
    offsets = pa.py_buffer(lengths_to_offsets(4 * sizes).astype(np.int32))
    keys, leaders = (
        pa.Array.from_buffers(
            pa.binary(), len(sizes), [None, offsets, pa.py_buffer(values)]
        )
        for values in (keys, leaders)
    )
    return pa.table(
        {"block": block_ids, "owner": owners, "keys": keys, "leaders": leaders}
    )


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened keys and leaders, and the number of entries in each message."""
    keys, leaders = (
        TextBatch.of(messages[name].to_pylist()) for name in ("keys", "leaders")
    )
    sizes = np.diff(keys.offsets) // 4
    return (
        np.frombuffer(keys.data, np.uint32),
        np.frombuffer(leaders.data, np.uint32),
        sizes,
    )
