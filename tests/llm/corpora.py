"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block shard slot row key class digest start end score words draw size rows range curve copy "
    "kept matches n_tokens token_ids decoded trains text_sha256 axis_0 before toxic"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "it's we'll I'M you're '' 'r e",
    "nul\x00inside and \x1c\x1f\x85\xa0 　 odd​ spaces",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße é é ǅ ﬁ",
    "日本語のテキスト。" * 30,
    "👩‍👩‍👧 🙂🙂 ½ ²³ 12345678901234567890",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|>",
    "a" * 3000,
    "ab " * 700,
    "\n" * 300 + " x",
]


def create_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to test name collisions."""
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").repartition(
        3, "doc_id"
    )
    return docs_df.withColumns(
        {name: lit(None).cast("date") for name in CONFLICTING_COLUMN_NAMES}
    )


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions to ``text``."""
    words = text.split()
    for position in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        new_word = generate_text(rng, 1)
        words[position : position + 1] = rng.choice(
            [[new_word], [new_word, words[position]], []]
        )
    return " ".join(words)


def generate_rows_with_duplicates(seed: int = 0) -> Rows:
    """Generate rows with edge-case texts, a long text, and exact and near duplicates.

    About a third of the rows share a common passage.
    """
    rng = random.Random(seed)
    passage = generate_text(rng, 60)
    base_text = generate_text(rng, 300)
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 5),
        base_text,
        base_text,
    ]
    texts += [
        apply_random_edits(rng, base_text, rng.randrange(1, 30)) for _ in range(25)
    ]
    texts += [
        f"{generate_text(rng, n % 9)} {passage}\n{generate_text(rng, n % 7)}"
        for n in range(45)
    ]
    texts += [generate_text(rng, rng.randrange(120), vocabulary=2) for _ in range(15)]
    texts += [generate_text(rng, rng.randrange(200)) for _ in range(15)]
    texts += [
        base_text.replace(" ", "\t \n"),
        " and ".join([generate_text(rng, 50)] * 2),
    ]
    doc_ids = rng.sample(range(-500, 500), len(texts) - 2) + [-(2**63), 2**63 - 1]
    rows = list(zip(doc_ids, texts))
    return [*rows, rows[-1], rows[32], (None, base_text), (None, None)]


def index_documents_by_id(rows: Rows) -> dict[int, bytes]:
    """Map each non-null document ID to its UTF-8 encoded text, sorted by ID."""
    return dict(
        sorted(
            (doc_id, (text or "").encode())
            for doc_id, text in rows
            if doc_id is not None
        )
    )


def _make_word(word_id: int) -> str:
    syllables = "ba ko mi ru te sa lo ni vé zu".split()
    return "".join(syllables[int(digit)] for digit in str(word_id))
