"""Toxicity classifier that feeds mean subword embeddings into a linear softmax layer.

Based on Joulin et al., "Bag of tricks for efficient text classification", 2017. Each word is a bag
of n-grams, so an unseen spelling shares most of its embeddings with known spellings. The embeddings
and softmax layer are trained jointly on a bounded sample. Scoring runs on the executors and uses
the full text of every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from heliospark.folders import ScratchSpace
from heliospark.llm.arrays import (
    mark_run_starts,
    ngram_hashes,
    pack_uint64_windows,
    lengths_to_offsets,
    find_runs,
)
from heliospark.llm.corpus import (
    batch_function,
    join_by_size,
    select_doc_texts,
    text_bytes,
)
from heliospark.llm.texts import WHITE_SPACE, TextBatch

# Other punctuation stays part of the word, since it is used to obfuscate letters.
_SEPARATORS = WHITE_SPACE + b'.,;:?"()[]{}'
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_NGRAM_LENGTHS = range(3, 8)
_BUCKET_BITS = 23
_MAX_VOTES_PER_TEXT = 5
_SHINGLE_WORDS = 5
_SKETCH_SIZE = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Each class contributes at most half of ``sample_rows`` and half of ``sample_bytes``. Only
    subwords associated with the toxic class, with a chi-squared of at least ``significance``, get
    an embedding, up to a limit of ``vocabulary``. All others count as zero vectors in the mean,
    which keeps noise from dominating the score of a short clean text.
    """

    sample_rows: int = 20_000
    sample_bytes: int = 32 << 20
    vocabulary: int = 4096
    significance: float = 25.0
    dimensions: int = 16
    steps: int = 300
    learning_rate: float = 0.05
    weight_decay: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class SubwordBags:
    """Sparse matrix of the scaled frequency (``share``) of each vocabulary ``row`` per ``text``."""

    text: np.ndarray
    row: np.ndarray
    share: np.ndarray
    size: int

    def mean(self, vectors: np.ndarray) -> np.ndarray:
        """Return the mean subword vector for each text."""
        sums = [
            np.bincount(self.text, self.share * dim[self.row], self.size)
            for dim in vectors.T
        ]
        return np.stack(sums, axis=1)

    def spread(self, gradients: np.ndarray, vocab_size: int) -> np.ndarray:
        """Backpropagate gradients from the per-text means to the subword vectors."""
        sums = [
            np.bincount(self.row, self.share * dim[self.text], vocab_size)
            for dim in gradients.T
        ]
        return np.stack(sums, axis=1)


@dataclass(frozen=True)
class Vocabulary:
    """The hash buckets of the subwords that have an embedding."""

    buckets: np.ndarray

    # Number of zero vectors each text is padded with, and the scale factor for frequencies.
    PADDING = 1000

    @cached_property
    def _row_after(self) -> np.ndarray:
        lookup = np.zeros(1 << _BUCKET_BITS, np.min_scalar_type(len(self.buckets)))
        lookup[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return lookup

    def bags(self, texts: list[bytes]) -> SubwordBags:
        totals = np.full(len(texts), self.PADDING)
        pairs = [np.empty(0, np.int64)]
        for batch_start, batch in _normalise_and_pad(texts).slices():
            for offsets, buckets in _iter_subword_buckets(batch):
                totals[batch_start : batch_start + len(batch)] += np.diff(offsets)
                rows = self._row_after[buckets]
                in_vocab = np.flatnonzero(rows != 0)
                text_idx = (
                    batch_start + np.searchsorted(offsets, in_vocab, side="right") - 1
                )
                pairs.append(text_idx << _BUCKET_BITS | rows[in_vocab] - 1)
        pairs = np.sort(np.concatenate(pairs))
        run_starts, counts = find_runs(mark_run_starts(pairs))
        text_idx, row_idx = np.divmod(pairs[run_starts], 1 << _BUCKET_BITS)
        return SubwordBags(
            text_idx, row_idx, counts * self.PADDING / totals[text_idx], len(texts)
        )


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, bags: SubwordBags) -> np.ndarray:
        """Return the softmax probabilities of the clean and toxic classes.

        Pooling and projection are both linear, so the mean can be taken after projecting.
        """
        logits = bags.mean(self.embeddings @ self.weights) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def score_batch(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.probabilities(self.vocabulary.bags(texts.to_pylist()))[:, 1]
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Rows with a null id or any other label are ignored, and an id with conflicting labels is treated
    as toxic. Exact and near duplicates count once. If the input is empty or has no toxic rows, the
    model classifies everything as clean.
    """
    sample = _sample_training_data(docs, labels, config)
    return fit(sample["text"].to_pylist(), sample["toxic"].to_numpy(), config)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column, the probability that the text is toxic.

    A null or empty text is scored by the bias alone. Each row's score depends only on its text.
    """
    return docs.withColumn("score", _score_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.where(_score_column(docs, model) < threshold)


def fit(
    texts: list[bytes], labels: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer with Adam to minimise cross-entropy."""
    distinct_indices = _find_distinct_text_indices(texts)
    texts, labels = [texts[i] for i in distinct_indices], labels[distinct_indices]
    vocabulary = _select_vocabulary(texts, labels, config)
    vocab_size = len(vocabulary.buckets)
    rng = np.random.default_rng(config.seed)
    model = ToxicityModel(
        vocabulary,
        embeddings=rng.normal(0, 0.01, (vocab_size, config.dimensions)),
        weights=rng.normal(0, 0.1, (config.dimensions, 2)),
        bias=np.array([1.0, -1.0]),
    )
    if not vocab_size:
        return model
    bags = vocabulary.bags(texts)
    targets = np.eye(2)[labels]
    parameters = model.embeddings, model.weights, model.bias
    first_moments, second_moments = (
        [np.zeros_like(p) for p in parameters] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        logit_grads = (model.probabilities(bags) - targets) / len(texts)
        subword_grads = bags.spread(logit_grads, vocab_size)
        # Penalise each embedding's unsquared L2 norm (group lasso) so uninformative ones reach zero.
        norms = np.linalg.norm(model.embeddings, axis=1, keepdims=True) + 1e-6
        gradients = (
            subword_grads @ model.weights.T
            + config.weight_decay * model.embeddings / norms,
            model.embeddings.T @ subword_grads + config.weight_decay * model.weights,
            logit_grads.sum(axis=0),
        )
        lr = config.learning_rate * (1 - (step - 1) / config.steps)
        for parameter, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            parameter -= (
                lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return model


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    # Use a new Vocabulary so the cached lookup table is not serialised; each task rebuilds it.
    uncached_model = replace(model, vocabulary=Vocabulary(model.vocabulary.buckets))
    return batch_function(
        docs.sparkSession, lambda: uncached_model.score_batch, "double"
    )(text_bytes())


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample untruncated labelled texts in hash order, up to each class's row and byte limits."""
    valid_labels = labels.where(col("toxic").cast("int").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    texts = select_doc_texts(docs).withColumn("draw", xxhash64("text"))
    candidates = texts.select("doc_id", "draw", F.length("text").alias("size")).join(
        valid_labels, "doc_id"
    )
    candidates = candidates.where(col("size") <= config.sample_bytes // 2)
    with ScratchSpace(docs.sparkSession) as scratch:
        deduplicated = candidates.groupBy("draw", "size", "toxic").agg(
            F.min("doc_id").alias("doc_id")
        )
        deduplicated = scratch.save(deduplicated)
        clean, toxic = (
            deduplicated.where(col("toxic") == label)
            .orderBy("draw")
            .limit(config.sample_rows // 2)
            for label in (0, 1)
        )
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("toxic").orderBy("draw")
        )
        selected = clean.union(toxic).withColumn("used", cumulative_bytes)
        selected = selected.where(col("used") <= config.sample_bytes // 2)
        selected = scratch.save(
            selected.select("doc_id", col("draw").alias("drawn"), "toxic")
        )
        sample = join_by_size(texts, selected, "doc_id", "inner").where("draw = drawn")
        sample = sample.select("draw", "toxic", "text").distinct().toArrow()
    return sample.sort_by([("draw", "ascending"), ("toxic", "ascending")])


def _find_distinct_text_indices(texts: list[bytes]) -> list[int]:
    """Return the indices of the texts that are not near duplicates of earlier ones.

    A text is a near duplicate if most of its smallest shingle hashes (a bottom-k sketch) have been
    seen before. A large group of near duplicates would make all of its words look predictive.
    """
    seen, distinct_indices = set(), []
    for batch_start, batch in TextBatch.of(texts).slices():
        words = batch.words()
        shingles = ngram_hashes(words.symbols, _SHINGLE_WORDS)[
            words.window_starts(_SHINGLE_WORDS)
        ]
        bounds = lengths_to_offsets(words.window_counts(_SHINGLE_WORDS))[1:-1]
        for text_idx, text_shingles in enumerate(
            np.split(shingles, bounds), batch_start
        ):
            sketch = set(np.sort(text_shingles)[:_SKETCH_SIZE].tolist())
            if 2 * len(sketch & seen) <= len(sketch):
                distinct_indices.append(text_idx)
            seen |= sketch
    return distinct_indices


def _select_vocabulary(
    texts: list[bytes], labels: np.ndarray, config: TrainingConfig
) -> Vocabulary:
    clean_votes, toxic_votes = (
        _count_bucket_votes(
            [text for text, label in zip(texts, labels) if label == class_id]
        )
        for class_id in (0, 1)
    )
    toxic_fraction = (toxic_votes.sum() + 1) / (
        toxic_votes.sum() + clean_votes.sum() + 2
    )
    buckets = np.flatnonzero(toxic_votes)
    expected = toxic_fraction * (clean_votes[buckets] + toxic_votes[buckets])
    deviation = toxic_votes[buckets] - expected
    chi_squared = deviation * np.abs(deviation) / (expected * (1 - toxic_fraction))
    top_indices = np.argsort(-chi_squared, stable=True)[: config.vocabulary]
    return Vocabulary(
        buckets[top_indices[chi_squared[top_indices] >= config.significance]]
    )


def _count_bucket_votes(texts: list[bytes]) -> np.ndarray:
    """Count one vote per distinct word containing a bucket's subword, capped per text.

    This lets a stem with many spellings stand out even if only one or two texts use it.
    """
    votes = np.zeros(1 << _BUCKET_BITS, np.int32)
    distinct_words = [
        b" ".join(set(text.split())) for text in _normalise_and_pad(texts)
    ]
    for _, batch in _normalise_and_pad(distinct_words).slices():
        text_prefixes = np.arange(len(batch)) << _BUCKET_BITS
        pairs = [
            np.repeat(text_prefixes, np.diff(offsets)) | buckets
            for offsets, buckets in _iter_subword_buckets(batch)
        ]
        pairs = np.sort(np.concatenate(pairs))
        run_starts, counts = find_runs(mark_run_starts(pairs))
        capped_counts = np.minimum(counts, _MAX_VOTES_PER_TEXT).astype(np.int32)
        np.add.at(votes, pairs[run_starts] % (1 << _BUCKET_BITS), capped_counts)
    return votes


def _normalise_and_pad(texts: list[bytes]) -> TextBatch:
    return TextBatch.of(b" %b " % text.lower().translate(_TO_SPACES) for text in texts)


def _iter_subword_buckets(padded: TextBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text offsets and the hash buckets of within-word n-grams for each n-gram length.

    An n-gram may begin or end with the space that delimits its word.
    """
    in_word = np.frombuffer(padded.data + b" " * _NGRAM_LENGTHS.stop, np.uint8) != ord(
        " "
    )
    byte_windows = pack_uint64_windows(padded.data).astype(np.uint64)
    is_valid_start = np.ones(len(byte_windows), bool)
    for length in _NGRAM_LENGTHS:
        is_valid_start &= in_word[length - 2 :][: len(byte_windows)]
        starts = np.flatnonzero(is_valid_start)
        hashes = (byte_windows[starts] >> 64 - 8 * length) * np.uint64(
            0x9E3779B97F4A7C15
        )
        yield np.searchsorted(starts, padded.offsets), (
            hashes >> 64 - _BUCKET_BITS
        ).view(np.int64)
