"""Score documents with a byte-level PPM language model and a unigram word baseline.

Implements prediction by partial matching (Cleary and Witten, 1984) with escape method C (Moffat,
1990). The context trie is stored as a table: a node's key is a sentinel 1 followed by its bytes,
so shifting the key right by one byte gives its context.

After training, a byte's log probability depends only on the n-gram that ends in it. It is computed
once per distinct n-gram, including escapes and exclusions, and then summed per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    log10,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    when,
    zeroifnull,
)

from heliospark.folders import materialize
from heliospark.llm.corpus import Workspace, text_bytes
from heliospark.llm.lookups import WeightTable, count_keys, sum_frequent_key_weights
from heliospark.llm.text_keys import NgramKeys, TokenKeys
from heliospark.operators.joins import join_aggregate

# One token uses as much task memory as this many n-grams.
_NGRAMS_PER_TOKEN = 4
# The end-of-text symbol plus every byte except A-Z and whitespace other than a space.
ALPHABET_SIZE = 1 + 256 - 26 - 5


def score_documents(
    docs: DataFrame, trains: Column, order: int = 5, *, head_size: int = 1_000_000
) -> DataFrame:
    """Train on the rows where ``trains`` is true, then score every row.

    Each text is split into words, ASCII-lowercased and terminated with an end-of-text symbol. A
    null or empty text consists of that symbol alone. Rows are counted and scored independently,
    even if their ids are null or duplicated. With no training rows, all bytes are equally likely.
    Other columns are ignored, and empty input returns no rows. ``head_size`` limits the size of
    the broadcasts, not of the models.

    Returns:
        One row per input row with ``doc_id``, ``trains``, ``n_tokens``, ``n_known`` (tokens seen
        in training), ``train_tokens``, ``base_score`` (unigram log10 probability with add-one
        smoothing) and ``score`` (log10 probability of the bytes of the space-joined words, using
        contexts of up to ``order`` bytes).
    """
    if not 0 <= order <= 6:
        raise ValueError("the order must be from 0 to 6, for a gram to fit in a number")
    trains = coalesce(trains, lit(False))
    texts = docs.select("doc_id", trains.alias("trains"), text_bytes().alias("text"))
    token_keys = TokenKeys()
    ngram_keys = NgramKeys(order)
    with Workspace(docs.sparkSession) as workspace:
        token_counts = workspace.save(count_keys(texts, token_keys))
        is_known = col("learned") > 0
        totals = token_counts.agg(zeroifnull(F.sum("learned")), count_if(is_known))
        train_tokens, vocab_size = totals.first()
        token_weights = {
            "n_tokens": lit(1),
            "n_known": is_known.cast("int"),
            "base_score": log10((col("learned") + 1) / (train_tokens + vocab_size + 1)),
        }
        weighted = token_counts.withColumns(token_weights)
        baseline = WeightTable(
            token_keys, weighted, tuple(token_weights), head_size // _NGRAMS_PER_TOKEN
        )
        ngram_counts = workspace.save(count_keys(texts, ngram_keys))
        model = WeightTable(
            ngram_keys,
            score_ngrams(ngram_counts, order, workspace),
            ("score",),
            head_size,
        )

        head_sums = sum_frequent_key_weights(
            col("text"), {"tokens": baseline, "grams": model}
        )
        partials = texts.select("doc_id", "trains", head_sums.alias("heads"))
        partials = workspace.save(
            partials.withColumn("row", monotonically_increasing_id())
        )
        terms = baseline.terms(partials, "row", "heads.tokens").unionByName(
            model.terms(partials, "row", "heads.grams"), allowMissingColumns=True
        )
        row_totals = terms.groupBy("row").agg(
            *(F.sum(name).alias(name) for name in baseline.names + model.names)
        )
        scores = partials.join(row_totals, "row").select(
            "doc_id",
            "trains",
            col("n_tokens").cast("long"),
            col("n_known").cast("long"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        )
        return materialize(scores)


def score_ngrams(counts: DataFrame, order: int, workspace: Workspace) -> DataFrame:
    """Save and return each n-gram's ``key``, ``seen`` and ``score``: log10 P(byte | context)."""
    ngram = col("key")
    known = counts.where("learned > 0")
    unknown = counts.where("learned = 0")
    # A context has at most one row per byte value, so window partitions stay small.
    context_window = Window.partitionBy(_context(ngram))
    log_prob = log10(col("learned") / F.sum(col("learned") + 1).over(context_window))
    known_scores = known.select("key", "seen", log_prob.alias("score"))

    nodes = known.select(explode(_suffixes(ngram, order)).alias("node"), "learned")
    trie = workspace.save(nodes.groupBy("node").agg(F.sum("learned").alias("count")))
    return workspace.save(
        known_scores.unionByName(_compute_backoff_scores(unknown, trie, order))
    )


def _compute_backoff_scores(
    ngrams: DataFrame, trie: DataFrame, order: int
) -> DataFrame:
    """Score n-grams by backing off to shorter contexts until one predicts their last byte.

    Bytes predicted by a longer context are excluded from the shorter one. They are always a subset
    of the shorter context's bytes, so only the next longer context needs to be considered.
    """
    steps = ngrams.select("key", "seen", posexplode(_suffixes(col("key"), order)))
    steps = steps.toDF("key", "seen", "order", "node").join(trie, "node", "left")
    steps = steps.withColumn("context", _context(col("node")))
    steps = join_aggregate(
        steps, _compute_context_stats(trie, order), ["context"], "left"
    ).fillna(0)

    def get_higher_order(name: str) -> Column:
        return lead(name, default=0).over(Window.partitionBy("key").orderBy("order"))

    escape_count = col("choices") - get_higher_order("choices")
    denominator = col("total") - get_higher_order("excludes") + escape_count
    is_hit = col("count") > 0
    step_prob = (
        when((get_higher_order("count") > 0) | (escape_count == 0), 1.0)
        .when(is_hit, col("count") / denominator)
        .otherwise(escape_count / denominator)
    )
    is_unknown = (col("order") == 0) & ~is_hit
    fallback_prob = when(is_unknown, 1 / (ALPHABET_SIZE - col("choices"))).otherwise(
        1.0
    )
    steps = steps.withColumn("score", log10(step_prob * fallback_prob))
    return steps.groupBy("key", "seen").agg(F.sum("score").alias("score"))


def _compute_context_stats(trie: DataFrame, order: int) -> DataFrame:
    """Compute each context's ``total`` count, distinct next bytes (``choices``) and ``excludes``.

    ``excludes`` is the total count of those bytes in the context that is one byte shorter.
    """
    node = col("node")
    suffix_key = lit(None).cast("long")
    for length in range(2, order + 2):
        has_length = shiftright(node, 8 * length) == 1
        suffix_key = when(has_length, _suffix(node, length - 1)).otherwise(suffix_key)
    suffix_counts = trie.where(node < 1 << 8 * (order + 1)).toDF(
        "shorter", "count_below"
    )
    joined = trie.withColumn("shorter", suffix_key).join(
        suffix_counts, "shorter", "left"
    )
    return joined.groupBy(_context(node).alias("context")).agg(
        F.sum("count").alias("total"),
        count("*").alias("choices"),
        F.sum("count_below").alias("excludes"),
    )


def _context(node: Column) -> Column:
    return shiftright(node, 8)


def _suffix(ngram: Column, length: int) -> Column:
    """Return the trie node key for the n-gram's last ``length`` bytes."""
    sentinel = 1 << 8 * length
    return ngram.bitwiseAND(sentinel - 1) + sentinel


def _suffixes(ngram: Column, order: int) -> Column:
    return array(*(_suffix(ngram, length) for length in range(1, order + 2)))
