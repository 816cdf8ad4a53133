"""Test the distributed language models against a pure-Python, trie-based reference."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from heliospark.llm import queries, text_keys
from heliospark.llm.language_model import ALPHABET_SIZE, score_documents
from heliospark.llm.text_keys import END, START, NgramKeys, TokenKeys
from heliospark.llm.texts import TextBatch
from tests.llm.corpora import (
    index_documents_by_id,
    create_documents_df,
    generate_rows_with_duplicates,
)


class ReferenceLanguageModel:
    def __init__(self, texts: list[bytes], order: int):
        self.order = order
        self.trie = defaultdict(Counter)
        for text in texts:
            for context, byte in self.steps(text):
                for offset in range(order + 1):
                    self.trie[context[offset:]][byte] += 1

    def steps(self, text: bytes) -> list[tuple[bytes, int]]:
        padded = START * self.order + b" ".join(text.lower().split()) + END
        return [
            (padded[i - self.order : i], padded[i])
            for i in range(self.order, len(padded))
        ]

    def chance(self, context: bytes, byte: int) -> float:
        probability, excluded = 1.0, set()
        for offset in range(self.order + 1):
            counts = self.trie.get(context[offset:], {})
            candidates = {
                symbol: count
                for symbol, count in counts.items()
                if symbol not in excluded
            }
            denominator = sum(candidates.values()) + len(candidates)
            if byte in candidates:
                return probability * candidates[byte] / denominator
            probability *= len(candidates) / denominator if candidates else 1
            excluded.update(candidates)
        return probability / (ALPHABET_SIZE - len(excluded))

    def score(self, text: bytes) -> float:
        return sum(math.log10(self.chance(*step)) for step in self.steps(text))


def reference_scores(
    rows: list[tuple[int | None, bool, bytes]], order: int
) -> list[tuple]:
    train_texts = [text for _, is_train, text in rows if is_train]
    model = ReferenceLanguageModel(train_texts, order)
    counts = Counter(
        token for text in train_texts for token in [*text.lower().split(), None]
    )
    total, scores = counts.total(), []
    for doc_id, is_train, text in rows:
        token_counts = [counts[token] for token in [*text.lower().split(), None]]
        unigram_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        num_known = len(token_counts) - token_counts.count(0)
        scores.append(
            (
                doc_id,
                is_train,
                len(token_counts),
                num_known,
                total,
                unigram_score,
                model.score(text),
            )
        )
    return scores


def assert_close(result, expected: list[tuple]) -> None:
    actual, expected = (
        sorted(rows, key=lambda row: str(row[:3])) for rows in (result, expected)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5:] for row in actual] == [
        pytest.approx(row[5:], rel=1e-9) for row in expected
    ]


@pytest.mark.parametrize(("order", "head_size"), [(5, 1_000_000), (6, 50), (0, 0)])
def test_scores_match_reference_models(spark, order, head_size):
    rows = generate_rows_with_duplicates()
    reference_rows = [
        (i, i is not None and i % 3 == 0, (text or "").encode()) for i, text in rows
    ]
    is_train = col("doc_id") % 3 == 0
    result_df = score_documents(
        create_documents_df(spark, rows), is_train, order, head_size=head_size
    )
    assert_close(result_df.collect(), reference_scores(reference_rows, order))


@pytest.mark.parametrize("keys", [TokenKeys(), NgramKeys(5)], ids=["tokens", "grams"])
def test_full_buffer_flushes_without_losing_counts(monkeypatch, keys):
    for limit_name, value in {
        "_HELD_TOKENS": 100,
        "_HELD_GRAMS": 500,
        "_GRAMS_AT_ONCE": 200,
    }.items():
        monkeypatch.setattr(text_keys, limit_name, value)
    texts = TextBatch.of(
        index_documents_by_id(generate_rows_with_duplicates()).values()
    )
    batches = list(keys.tally([(texts, True), (texts, False)]))
    totals = pa.Table.from_batches(batches).to_pandas().groupby("key").sum()
    assert len(batches) > 2 and totals.learned.to_dict() == Counter(keys.read(texts)[0])
    assert (totals.seen == 2 * totals.learned).all()


def test_untrained_model_assigns_uniform_byte_probabilities(spark):
    rows = score_documents(
        create_documents_df(spark, [(1, "ab")]), lit(False)
    ).collect()
    assert_close(rows, [(1, False, 2, 0, 0, 0.0, -3 * math.log10(ALPHABET_SIZE))])


def test_conditional_probabilities_sum_to_one():
    model = ReferenceLanguageModel([b"abracadabra", b"a bar"], order=3)
    alphabet = {*b" ".join(bytes(range(256)).lower().split()), *END}
    assert len(alphabet) == ALPHABET_SIZE
    for context in b"bra", b"xra", b"xyz", START * 3:
        assert sum(model.chance(context, byte) for byte in alphabet) == pytest.approx(1)


def test_query_holds_out_one_seventh_with_low_bits_per_byte(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    rows = (
        queries.lm_scores(spark, sample_dir).join(docs_df, "doc_id", "full").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    held_out = [row for row in rows if row.held_out]
    total_bits = -sum(row.score for row in held_out) / math.log10(2)
    assert total_bits / sum(len(row.text.encode()) for row in held_out) < 3
