"""Exact deduplication using an exchange of Golomb-coded fingerprints.

Based on Sanders, Schlag and Müller, "Communication efficient algorithms for fundamental big data
problems", 2013. Each partition batches its document digests and sends short fingerprints, sorted
and encoded, to the owner of each fingerprint range. The owner returns a bitmap marking those that
also occur in another batch. Only the texts of candidate duplicates (``suspect`` rows) are
shuffled, and they are verified by comparing their bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    unhex,
)

from heliospark.folders import ScratchSpace, materialize
from heliospark.llm import golomb
from heliospark.llm.arrays import mark_run_starts, lengths_to_offsets, find_runs
from heliospark.llm.corpus import (
    hash_bucket,
    compute_num_groups,
    join_by_size,
    select_doc_texts,
    text_bytes,
    exclude_ids,
)
from heliospark.operators.joins import join_without_broadcast

_DIGEST_BATCH_ROWS = 200_000
_ROWS_PER_OWNER = 4_000_000
_IDS_PER_LIST = 100_000
_DIGEST_BYTES = 32

# Matches any whitespace run except a single space, which is already normalized.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def find_exact_duplicates(
    docs: DataFrame, *, false_suspects: float = 0.001
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared after collapsing whitespace runs to one space, treating null as empty. Each
    duplicate group keeps the row with the smallest ID, or one copy of it if that row is repeated.
    Rows with a null ID are excluded, other columns are not read, and empty input yields no rows.
    ``false_suspects`` is the false positive rate: the fraction of unique texts shuffled needlessly.
    """
    spark = docs.sparkSession
    texts = select_doc_texts(docs)
    with ScratchSpace(spark) as scratch:
        digests = texts.select(
            "doc_id", unhex(sha2(_normalised_text(), 256)).alias("digest")
        )
        digest_batches = digests.mapInArrow(
            _build_digest_batches, "doc_ids array<long>, digests binary"
        )
        digest_batches = scratch.save(
            digest_batches.withColumn("sender", monotonically_increasing_id())
        )
        num_rows = digest_batches.agg(F.sum(F.size("doc_ids"))).first()[0] or 1
        num_owners = compute_num_groups(spark, num_rows, _ROWS_PER_OWNER)
        exchange = _FingerprintExchange(
            num_owners, span=math.ceil(num_rows / num_owners / false_suspects)
        )
        flagged = materialize(exchange.mark_suspects(digest_batches))

    candidate_ids = flagged.where("suspect").select("doc_id")
    unique_docs = join_by_size(flagged, candidate_ids, "doc_id", "left_anti").select(
        "doc_id",
        col("doc_id").alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
        lit(True).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )
    candidates = join_by_size(texts, candidate_ids, "doc_id", "left_semi")
    return unique_docs.unionByName(
        _group_by_bytes(candidates, math.ceil(num_rows / _IDS_PER_LIST))
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate with ``find_exact_duplicates``, keeping all columns and rows with a null ID."""
    results = materialize(
        find_exact_duplicates(docs).select("doc_id", "kept", "text_sha256")
    )
    dropped_ids = results.where(~col("kept")).select("doc_id")
    # IDs may not be unique, so the same ID can belong to both a kept row and a dropped row.
    id_conflicts = join_by_size(
        results.where("kept"), dropped_ids, "doc_id", "left_semi"
    )
    if id_conflicts.isEmpty():
        return exclude_ids(docs, dropped_ids)
    join_keys = ["doc_id", "text_sha256"]
    keyed_docs = docs.select(
        "doc_id",
        sha2(_normalised_text(), 256).alias("text_sha256"),
        struct("*").alias("row"),
    )
    retained = (
        keyed_docs.join(id_conflicts, join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .select("row.*")
    )
    return exclude_ids(docs, dropped_ids).union(retained)


def _normalised_text() -> Column:
    return regexp_replace(text_bytes().cast("string"), _WHITESPACE_PATTERN, " ")


def _group_by_bytes(candidates: DataFrame, num_salts: int) -> DataFrame:
    """Group candidates by normalized text, salting to bound the ID lists of large groups.

    Only per-list summaries are aggregated across salts; the results are joined back to each list.
    """
    id_lists = candidates.groupBy(
        _normalised_text().alias("text"), hash_bucket(num_salts, "doc_id").alias("salt")
    ).agg(sort_array(collect_list("doc_id")).alias("ids"))
    id_lists = materialize(id_lists.withColumn("list", monotonically_increasing_id()))
    summaries = id_lists.selectExpr(
        "list", "text", "ids[0] AS first", "size(ids) AS members"
    )
    text_window = Window.partitionBy("text")
    group_stats = summaries.select(
        "list",
        F.min("first").over(text_window).alias("keep_id"),
        F.sum("members").over(text_window).alias("group_size"),
        sha2("text", 256).alias("text_sha256"),
    )
    groups = join_without_broadcast(
        id_lists.select("list", "ids"), group_stats, ["list"]
    )
    members = groups.select("*", posexplode("ids").alias("place", "doc_id"))
    is_kept = (col("doc_id") == col("keep_id")) & (col("place") == 0)
    return members.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def _build_digest_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    ids, digests = [], []
    for batch in batches:
        ids += batch["doc_id"].to_pylist()
        digests += batch["digest"].to_pylist()
        if len(ids) >= _DIGEST_BATCH_ROWS:
            yield pa.record_batch({"doc_ids": [ids], "digests": [b"".join(digests)]})
            ids, digests = [], []
    if ids:
        yield pa.record_batch({"doc_ids": [ids], "digests": [b"".join(digests)]})


@dataclass(frozen=True)
class _FingerprintExchange:
    """Range-partitions fingerprints into ``owners`` ranges of ``span`` values each."""

    owners: int
    span: int

    def mark_suspects(self, digest_batches: DataFrame) -> DataFrame:
        messages = digest_batches.select("sender", "digests").mapInArrow(
            self._send, "sender long, owner long, code binary"
        )
        bitmaps = messages.groupBy("owner").applyInArrow(
            lambda group: _find_shared_fingerprints(group),
            "sender long, owner long, bitmap binary",
        )
        responses = bitmaps.groupBy("sender").agg(
            sort_array(collect_list(struct("owner", "bitmap")))["bitmap"].alias(
                "bitmaps"
            )
        )
        return digest_batches.join(responses, "sender").mapInArrow(
            self._receive, "doc_id long, digest binary, suspect boolean"
        )

    def _fingerprints(self, digests: bytes) -> np.ndarray:
        prefixes = np.frombuffer(digests, "<i8")[:: _DIGEST_BYTES // 8]
        return prefixes % (self.owners * self.span)

    def _send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for digest_batch in (row for batch in batches for row in batch.to_pylist()):
            owners, offsets = np.divmod(
                np.unique(self._fingerprints(digest_batch["digests"])), self.span
            )
            run_starts, _ = find_runs(mark_run_starts(owners))
            yield pa.record_batch(
                {
                    "sender": np.full(len(run_starts), digest_batch["sender"]),
                    "owner": owners[run_starts],
                    "code": [
                        golomb.encode(part)
                        for part in np.split(offsets, run_starts[1:])
                    ],
                }
            )

    def _receive(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for digest_batch in (row for batch in batches for row in batch.to_pylist()):
            digests = digest_batch["digests"]
            fingerprints, inverse, local_counts = np.unique(
                self._fingerprints(digests), return_inverse=True, return_counts=True
            )
            _, sizes = find_runs(mark_run_starts(fingerprints // self.span))
            in_other_batch = [
                np.unpackbits(np.frombuffer(bitmap, np.uint8), count=size)
                for bitmap, size in zip(digest_batch["bitmaps"], sizes, strict=True)
            ]
            starts = range(0, len(digests), _DIGEST_BYTES)
            yield pa.record_batch(
                {
                    "doc_id": digest_batch["doc_ids"],
                    "digest": [
                        digests[start : start + _DIGEST_BYTES] for start in starts
                    ],
                    "suspect": (np.concatenate(in_other_batch) + local_counts > 1)[
                        inverse
                    ],
                }
            )


def _find_shared_fingerprints(messages: pa.Table) -> pa.Table:
    """Return a bitmap per sender marking the fingerprints it shares with another sender."""
    fingerprint_sets = [
        golomb.decode(encoded) for encoded in messages["code"].to_pylist()
    ]
    _, inverse, counts = np.unique(
        np.concatenate(fingerprint_sets), return_inverse=True, return_counts=True
    )
    shared_masks = np.split(
        counts[inverse] > 1,
        lengths_to_offsets([len(values) for values in fingerprint_sets])[1:-1],
    )
    bitmaps = pa.array(
        [np.packbits(mask).tobytes() for mask in shared_masks], pa.binary()
    )
    return messages.select(["sender", "owner"]).append_column("bitmap", bitmaps)
