"""Vectorized tokenization into lowercase words, without allocating a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillflow.llm.arrays import from_binary
from tillflow.llm.hashing import compute_fingerprints


def _build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


# Split on ASCII whitespace or on any non-alphanumeric ASCII character, respectively.
WHITESPACE_TRANSLATION = _build_translation_table(rb"[\x20\x09-\x0D]")
PUNCTUATION_TRANSLATION = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Tokenize texts using one of the translation tables above. Texts must not be null."""
        raw, text_offsets = from_binary(texts)
        data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
        is_word_byte = data != ord(" ")
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            data, text_offsets[:-1], starts, ends, np.searchsorted(starts, text_offsets)
        )

    def hashes(self) -> np.ndarray:
        """Return a fingerprint for each word."""
        return compute_fingerprints(self.data, self.starts, self.ends)

    def texts_at(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def byte_range(self, text_index: int, start: int, end: int) -> tuple[int, int]:
        """Return the UTF-8 byte range of words ``[start, end)``, relative to their text."""
        text_start = self.text_starts[text_index]
        return int(self.starts[start] - text_start), int(
            self.ends[end - 1] - text_start
        )
