"""Remove word or byte spans from documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from heliospark.llm.arrays import merge_spans
from heliospark.llm.stretches import CorpusBlocks, get_block_documents

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_units": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)


def remove_spans(
    blocks: CorpusBlocks, spans: DataFrame, *, of_words: bool
) -> DataFrame:
    """Remove the given word or byte spans from each document.

    ``spans`` has columns ``doc_id``, ``start`` and ``end``; spans are half-open and may overlap.
    With ``of_words``, the remaining words are joined by single spaces.

    Returns:
        One row per document with ``doc_id``, ``n_units``, ``n_removed``, ``removed`` (the merged
        spans) and ``kept`` (the remaining bytes).
    """

    def remove_block_spans(block: pa.Table, block_spans: pa.Table) -> pa.Table:
        doc_ids, texts = get_block_documents(block)
        block_spans = block_spans.sort_by("doc_id")
        span_doc_ids, starts, ends = (
            block_spans[name].to_numpy() for name in ("doc_id", "start", "end")
        )
        bounds = zip(
            np.searchsorted(span_doc_ids, doc_ids),
            np.searchsorted(span_doc_ids, doc_ids, "right"),
        )
        rows = [
            {
                "doc_id": doc_id,
                **_remove_text_spans(text, starts[lo:hi], ends[lo:hi], of_words),
            }
            for doc_id, text, (lo, hi) in zip(doc_ids.tolist(), texts, bounds)
        ]
        return pa.Table.from_pylist(rows, _RESULT_SCHEMA)

    return blocks.meet(spans.select("doc_id", "start", "end")).applyInArrow(
        remove_block_spans,
        "doc_id long, n_units long, n_removed long, "
        "removed array<struct<start: long, end: long>>, kept binary",
    )


def _remove_text_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray, of_words: bool
) -> dict:
    units = text.split() if of_words else text
    if len(starts) > 1:
        starts, ends = merge_spans(starts, ends)
    starts, ends = starts.tolist(), ends.tolist()
    remaining = [
        units[start:end] for start, end in zip([0, *ends], [*starts, len(units)])
    ]
    return {
        "n_units": len(units),
        "n_removed": sum(ends) - sum(starts),
        "removed": list(zip(starts, ends)),
        "kept": (
            b" ".join(map(b" ".join, filter(None, remaining)))
            if of_words
            else b"".join(remaining)
        ),
    }
