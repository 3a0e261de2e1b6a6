"""Shingle sets, b-bit MinHash signatures, and join keys for a multi-index Hamming join.

A signature is a sequence of symbols, each a b-bit MinHash value (Li and König, 2010). The
probability that two sets differ in a symbol is approximately their Jaccard distance. Signatures are
split into ``chunks`` chunks. By the pigeonhole principle, two signatures that differ in fewer than
``chunks * (chunk_errors + 1)`` symbols have a chunk with at most ``chunk_errors`` mismatches
(Norouzi et al., 2012). One key is generated for each way of masking that many symbols in a chunk,
so such signatures are guaranteed to share a key.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.hashing import mix64
from tillflow.llm.tasks import run_offsets
from tillflow.llm.words import WHITESPACE_TRANSLATION, Words

_CHUNK_BITS = 63
_MAX_BATCH_ELEMENTS = 2**20


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Texts with too few words form one shingle."""
    words = Words.of(texts, WHITESPACE_TRANSLATION)
    hashes = words.hashes()
    words_left = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(
        len(hashes)
    )
    shingles = hashes
    for offset in range(1, shingle_words):
        shingles = np.where(
            words_left > offset, mix64(shingles) + np.roll(hashes, -offset), shingles
        )
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        doc_shingles = np.sort(
            shingles[start : max(end - shingle_words + 1, min(start + 1, end))]
        )
        sets.append(doc_shingles[run_offsets(doc_shingles)[:-1]])
    return sets


@dataclass(frozen=True)
class SignatureLayout:
    """Layout of a MinHash signature, stored as one packed integer per chunk."""

    chunks: int
    chunk_symbols: int
    chunk_errors: int
    bits: int

    @classmethod
    def for_threshold(
        cls,
        threshold: Fraction,
        miss_rate: float,
        chunk_errors: int = 1,
        bits: int = 10,
    ) -> "SignatureLayout":
        """Return the shortest layout that misses at most ``miss_rate`` of pairs at the threshold.

        Longer chunks give more selective keys, so chunks are as long as possible while the radius
        still allows twice the expected number of mismatches for such a pair.
        """
        target_symbols = (
            (chunk_errors + 1) // (2 * (1 - threshold))
            if threshold < 1
            else _CHUNK_BITS
        )
        chunk_symbols = min(max(target_symbols, chunk_errors + 1), _CHUNK_BITS // bits)
        layouts = (
            cls(chunks, chunk_symbols, chunk_errors, bits) for chunks in count(1)
        )
        return next(
            layout
            for layout in layouts
            if layout.miss_rate(float(threshold)) <= miss_rate
        )

    @property
    def radius(self) -> int:
        """Maximum Hamming distance, in symbols, at which two signatures always share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity is outside the radius."""
        num_symbols = self.chunks * self.chunk_symbols
        p_mismatch = (1 - similarity) * (1 - 2**-self.bits)
        return sum(
            math.comb(num_symbols, errors)
            * p_mismatch**errors
            * (1 - p_mismatch) ** (num_symbols - errors)
            for errors in range(self.radius + 1, num_symbols + 1)
        )

    def sign(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures, one row per shingle set."""
        factors = self._factors[:, None]
        batch_size = _MAX_BATCH_ELEMENTS // len(factors)
        min_hashes = np.full(
            (len(sets), len(factors)), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(min_hashes, sets):
            odd_hashes = shingles.astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), batch_size):
                np.minimum(
                    row,
                    (factors * odd_hashes[start : start + batch_size]).min(axis=1),
                    out=row,
                )
        symbols = (mix64(min_hashes) >> (64 - self.bits)).view(np.int64)
        return (symbols.reshape(len(sets), self.chunks, -1) << self._shifts).sum(axis=2)

    def within_radius(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the (left, right) signature pairs within the radius."""
        left, right = self._symbols(left), self._symbols(right)
        batch_size = _MAX_BATCH_ELEMENTS // right.size + 1
        batches = (
            left[start : start + batch_size, None]
            for start in range(0, len(left), batch_size)
        )
        distances = [(batch != right).sum(axis=2, dtype=np.uint16) for batch in batches]
        return np.concatenate(distances) <= self.radius

    def keys(self, signatures: DataFrame) -> DataFrame:
        """Explode each ``signature`` into one (``doc_id``, ``key``) row per join key."""
        symbol_masks = [(2**self.bits - 1) << shift for shift in self._shifts.tolist()]
        wildcard_masks = [
            sum(masks) for masks in combinations(symbol_masks, self.chunk_errors)
        ]
        chunks = signatures.select(
            "doc_id", F.posexplode("signature").alias("number", "chunk")
        )
        chunk = F.col("chunk")
        keys = [
            F.xxhash64("number", F.lit(mask), chunk.bitwiseOR(mask))
            for mask in wildcard_masks
        ]
        return chunks.select("doc_id", F.explode(F.array(*keys)).alias("key"))

    @cached_property
    def _factors(self) -> np.ndarray:
        """Hash multipliers, forced to be odd so that each permutes the 32-bit integers."""
        return (
            mix64(np.arange(self.chunks * self.chunk_symbols) + 1).astype(np.uint32) | 1
        )

    @cached_property
    def _shifts(self) -> np.ndarray:
        return np.arange(self.chunk_symbols) * self.bits

    def _symbols(self, signatures: np.ndarray) -> np.ndarray:
        symbols = (signatures[:, :, None] >> self._shifts) & (2**self.bits - 1)
        return symbols.reshape(len(signatures), -1).astype(
            np.min_scalar_type(2**self.bits - 1)
        )
