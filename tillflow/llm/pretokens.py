r"""Pre-tokenization for byte-level BPE, with a cache of encoded pre-tokens.

Pre-tokens are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

computed here with vectorized comparisons of adjacent characters' classes.
"""

import re
import sys
from collections.abc import Callable, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from tillflow.llm.arrays import from_binary, concat_ranges, to_binary

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _WHITE: r"\s"}

# English contraction suffixes, each split off together with its apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_MAX_CACHED_LENGTH = 64
_SURROGATES = range(0xD800, 0xE000)


class PretokenCache(dict):
    """Per-worker cache of results keyed by pre-token. Long pre-tokens aren't cached.

    When full, it evicts the newest half of its entries, since frequent pre-tokens appear early.
    """

    def __init__(self, compute: Callable[[bytes], object], capacity: int):
        super().__init__()
        self._compute = compute
        self._capacity = capacity

    def __missing__(self, pretoken: bytes) -> object:
        result = self._compute(pretoken)
        if len(self) >= self._capacity:
            for _ in range(len(self) - self._capacity // 2):
                self.popitem()
        if len(pretoken) <= _MAX_CACHED_LENGTH:
            self[pretoken] = result
        return result


def split(
    texts: pa.Array, special_tokens: Sequence[str] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat binary array of pre-tokens and each text's offsets into that array.

    Each special token is a single pre-token, and the segments between them are split independently.
    """
    data, text_offsets = from_binary(texts)
    raw = data.tobytes()
    code_points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    special_starts, special_ends = np.searchsorted(
        char_offsets, _find(special_tokens, raw, text_offsets)
    )
    is_boundary = np.zeros(len(char_offsets), bool)
    for boundaries in (
        np.searchsorted(char_offsets, text_offsets),
        special_starts,
        special_ends,
    ):
        is_boundary[boundaries] = True
    is_start = _pretoken_start_mask(code_points, is_boundary)
    is_start[concat_ranges(special_starts + 1, special_ends)] = False
    pretoken_offsets = char_offsets[is_start]
    return to_binary(data, pretoken_offsets), np.searchsorted(
        pretoken_offsets, text_offsets
    )


def _find(
    special_tokens: Sequence[str], raw: bytes, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the start and end byte offsets of special tokens, using leftmost-longest matching."""
    present_tokens = [
        encoded for token in special_tokens if (encoded := token.encode()) in raw
    ]
    spans = []
    if present_tokens:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(present_tokens, key=len, reverse=True)))
        )
        for start, end in pairwise(text_offsets):
            spans += [match.span() for match in pattern.finditer(raw, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _pretoken_start_mask(
    code_points: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token starts and the end position. No pre-token crosses a boundary."""
    classes = _char_class_table().take(code_points)
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run; if it is a space, it prefixes the next token.
    is_whitespace = classes == _WHITE
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    is_start[:-2] |= is_last_whitespace
    is_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


@cache
def _char_class_table() -> np.ndarray:
    """Map each code point to its character class, using the tokenizer libraries' Unicode version."""
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for code_points in np.array_split(
        np.delete(np.arange(len(classes), dtype="<u4"), _SURROGATES), 16
    ):
        chars = code_points.tobytes().decode("utf-32-le")
        for class_id, pattern in _CHAR_CLASS_PATTERNS.items():
            class_chars = normalizers.Replace(
                Regex(f"[^{pattern}]+"), ""
            ).normalize_str(chars)
            classes[np.frombuffer(class_chars.encode("utf-32-le"), "<u4")] = class_id
    return classes
