"""Count byte-pair encoding (BPE) tokens using a heap and a linked list.

A word's token count is its byte count minus the number of merges applied, so the output token ids
are never materialized. Words are split by the tokenizer's own normaliser and pre-tokenizer, so
the same Unicode tables apply.
"""

from __future__ import annotations

import json
import re
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from heliospark.llm.corpus import batch_function, text_bytes
from heliospark.llm.memo import MemoCache

_TOMBSTONE = -1


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``n_tokens``, the number of tokens in each row's full text.

    The file must define a BPE tokenizer that uses an end-of-word suffix and drops whitespace.
    Special tokens in the text count as one token each, and none are added. Null and empty texts
    have zero tokens, and invalid UTF-8 is decoded as U+FFFD. Rows are counted independently,
    ignoring other columns, and no shuffle is needed.
    """
    spark = docs.sparkSession
    config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    if config["model"]["type"] != "BPE" or not config["model"].get(
        "end_of_word_suffix"
    ):
        raise ValueError(f"{tokenizer_path} is not a BPE tokenizer with word ends")
    broadcast_config = spark.sparkContext.broadcast(config)
    count_udf = batch_function(
        spark, lambda: TokenCounter(broadcast_config.value).count_batch, "long"
    )
    return docs.withColumn("n_tokens", count_udf(text_bytes()))


class TokenCounter:
    def __init__(self, config: dict):
        model = config["model"]
        self._symbols: dict[str, int] = model["vocab"]
        self._word_end: str = model["end_of_word_suffix"]
        # The last entry stays empty: it is indexed by _TOMBSTONE, which marks merged-away symbols.
        self._ranks: list[dict[int, int]] = [
            {} for _ in range(max(self._symbols.values()) + 2)
        ]
        self._merges: list[tuple[int, int, int]] = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            merge = (
                self._symbols[left],
                self._symbols[right],
                self._symbols[left + right],
            )
            self._ranks[merge[0]][merge[1]] = rank
            self._merges.append(merge)

        empty_model_config = {
            **config,
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        preprocessor = Tokenizer.from_str(
            json.dumps({**empty_model_config, "added_tokens": []})
        )
        self._normalise = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), reverse=True
        )
        self._between_specials = re.compile(
            "|".join(map(re.escape, special_tokens)) or "(?!)"
        ).split
        self._run_counts = MemoCache(self._count_run)
        self._word_counts = MemoCache(self._count_word)

    def count_batch(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self.count, texts.to_pylist()), pa.int64())

    def count(self, text: bytes) -> int:
        return sum(map(self._run_counts.__getitem__, text.split()))

    def _count_run(self, run: bytes) -> int:
        """Count the tokens in a run of non-whitespace bytes. No tokenizer step crosses whitespace."""
        parts = self._between_specials(run.decode(errors="replace"))
        count = len(parts) - 1
        for part in parts:
            for word, _ in self._split(self._normalise(part)):
                count += self._word_counts[word]
        return count

    def _count_word(self, word: str) -> int:
        vocab_ids = map(self._symbols.get, [*word[:-1], word[-1] + self._word_end])
        symbols = [symbol for symbol in vocab_ids if symbol is not None]
        return len(symbols) - self._count_merges(symbols)

    def _count_merges(self, initial_symbols: list[int]) -> int:
        """Apply merges lowest rank first, skipping stale heap entries, and return the merge count."""
        ranks, merges = self._ranks, self._merges
        symbols = [*initial_symbols, _TOMBSTONE]
        prev_pos = list(range(-1, len(initial_symbols)))
        next_pos = list(range(1, len(initial_symbols) + 2))
        heap = [
            (rank, pos)
            for pos, symbol in enumerate(initial_symbols)
            if (rank := ranks[symbol].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        num_merges = 0
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = merges[rank]
            right_pos = next_pos[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            num_merges += 1
            symbols[pos], symbols[right_pos] = merged, _TOMBSTONE
            successor = next_pos[pos] = next_pos[right_pos]
            prev_pos[successor] = pos
            if (rank := ranks[symbols[prev_pos[pos]]].get(merged)) is not None:
                heappush(heap, (rank, prev_pos[pos]))
            if (rank := ranks[merged].get(symbols[successor])) is not None:
                heappush(heap, (rank, pos))
        return num_merges
