"""MinHash LSH with tensored banding: signatures, candidate generation and verification.

Based on Christiani, "Fast locality-sensitive hashing frameworks for approximate near neighbor
search", 2019. A signature holds ``m`` left and ``m`` right half bands, and each left-right pair is
the key of one hash table, so ``m * m`` tables need only ``2 * m`` half bands.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from heliospark.llm.arrays import mark_run_starts, ngram_hashes, splitmix64
from heliospark.llm.texts import TextBatch

_HASHES_PER_HALF = 3
HALF_BYTES = 2 * _HASHES_PER_HALF
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH tuned for a false negative rate of ``miss_rate`` at similarity ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 2e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "shingles need a word, and threshold and miss rate must be shares"
            )

    @cached_property
    def halves(self) -> int:
        """Number of half bands per side. A candidate pair must match at least one on each side."""
        mismatch_prob = max(1 - self.threshold**_HASHES_PER_HALF, self.miss_rate)
        return math.ceil(math.log(0.45 * self.miss_rate, mismatch_prob))

    @cached_property
    def hashes(self) -> int:
        return 2 * self.halves * _HASHES_PER_HALF

    @cached_property
    def _least_agreement(self) -> int:
        """Minimum number of matching hashes, using at most a tenth of the miss rate budget."""
        n, p = self.hashes, self.threshold
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= 0.1 * self.miss_rate for cdf in accumulate(binomial_pmf))

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute each text's ``n_shingles`` and MinHash ``signature`` (16 bits per hash)."""
        multipliers = (
            splitmix64(np.arange(self.hashes, dtype=np.uint64)).astype(np.uint32) | 1
        )[:, None]
        sizes, signatures = [], []
        for _, chunk in TextBatch.of(
            text.lower() for text in texts.to_pylist()
        ).slices():
            words = chunk.words()
            ngrams = ngram_hashes(words.symbols, self.shingle_words)
            for start, end in pairwise(words.offsets.tolist()):
                if end - start >= self.shingle_words:
                    shingles = np.sort(ngrams[start : end - self.shingle_words + 1])
                else:
                    shingles = ngram_hashes(words.symbols[start:end], end - start)
                shingles = shingles[mark_run_starts(shingles)].astype(np.uint32)
                min_hashes = np.full(self.hashes, np.iinfo(np.uint32).max, np.uint32)
                for offset in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                    hashed = (
                        multipliers * shingles[offset : offset + _SHINGLE_BATCH_SIZE]
                    )
                    np.minimum(min_hashes, hashed.min(axis=1), out=min_hashes)
                sizes.append(len(shingles))
                signatures.append(min_hashes.astype(np.uint16).tobytes())
        columns = pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary())
        return pa.StructArray.from_arrays(columns, ["n_shingles", "signature"])

    def screen(self, tile: list[dict]) -> list[tuple]:
        """Return ``(doc_id, class, partners)`` for each document in a candidate pair.

        All documents in the tile share a left half band. Two are candidates if they are in
        different classes, also share a right half band, match on no earlier left half band, and
        have sizes and full signatures consistent with the threshold. Each pair is listed once,
        under the document visited first.
        """
        doc_ids, classes, sizes, row_mask, column_mask = (
            np.array([member[name] for member in tile])
            for name in ("doc_id", "class", "n_shingles", "is_row", "is_column")
        )
        signatures = np.frombuffer(
            b"".join(member["signature"] for member in tile), np.uint16
        )
        signatures = signatures.reshape(len(tile), -1)
        partners = {}
        has_candidate = np.zeros(len(tile), bool)
        for row in np.flatnonzero(row_mask):
            column_mask[row] = False
            size_ratio = np.minimum(sizes, sizes[row]) / np.maximum(sizes, sizes[row])
            is_eligible = (
                column_mask & (classes != classes[row]) & (size_ratio >= self.threshold)
            )
            if len(candidates := np.flatnonzero(is_eligible)):
                matches = signatures[candidates] == signatures[row]
                if len(
                    candidates := candidates[
                        self._are_candidates(matches, tile[row]["place"])
                    ]
                ):
                    partners[row] = doc_ids[candidates]
                    has_candidate[row] = has_candidate[candidates] = True
        rows = np.flatnonzero(has_candidate)
        return [(doc_ids[row], classes[row], partners.get(row, [])) for row in rows]

    def _are_candidates(self, matches: np.ndarray, band_index: int) -> np.ndarray:
        similar = np.flatnonzero(matches.sum(axis=1) >= self._least_agreement)
        halves = (
            matches[similar]
            .reshape(len(similar), 2 * self.halves, _HASHES_PER_HALF)
            .all(axis=2)
        )
        return similar[
            ~halves[:, :band_index].any(axis=1) & halves[:, self.halves :].any(axis=1)
        ]

    def confirm(self, cell: list[dict]) -> list[tuple[int, int]]:
        """Verify candidates by exact Jaccard similarity and return edges between matched classes.

        Pairs whose classes are already connected within this cell are skipped.
        """
        members = {member["doc_id"]: member for member in cell}
        components = {member["class"]: {member["class"]} for member in cell}
        get_shingles = cache(lambda doc_id: self.shingles(members[doc_id]["text"]))
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        edges = []
        for doc_id, member in members.items():
            for partner in member["partners"]:
                component_a = components[member["class"]]
                component_b = components[members[partner]["class"]]
                if component_a is component_b:
                    continue
                shingles_a = get_shingles(doc_id)
                shingles_b = get_shingles(partner)
                overlap = len(shingles_a & shingles_b)
                if denominator * overlap >= numerator * (
                    len(shingles_a) + len(shingles_b) - overlap
                ):
                    edges.append((member["class"], members[partner]["class"]))
                    smaller, larger = sorted((component_a, component_b), key=len)
                    larger |= smaller
                    components.update(dict.fromkeys(smaller, larger))
        return edges

    def shingles(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(width)))))
