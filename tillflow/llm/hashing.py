"""Vectorized 64-bit fingerprints of short byte strings, and a compact hash table keyed by them."""

import numpy as np
import xxhash

# The multipliers of the SplitMix64 finaliser.
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORIZED_LENGTH = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix in which each output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def compute_fingerprints(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a fingerprint of each byte range [start, end), hashing eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        mix64(lengths) ^ (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORIZED_LENGTH, 8):
        remaining_bytes = lengths[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes


class HashTable:
    """A linear-probing hash table in two flat arrays, keyed by fingerprint; key 0 marks an empty slot."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        capacity = 1 << (2 * len(keys)).bit_length()
        self._keys = np.zeros(capacity, np.uint64)
        self._values = np.full(capacity, default, values.dtype)
        slots = self._first_slots(keys)
        while len(keys):
            is_empty = self._keys[slots] == 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) % capacity

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or the default if the key is missing."""
        slots = self._first_slots(keys)
        stored_keys = self._keys[slots]
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys != 0))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self._keys)
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys != 0)]
        return self._values[slots]

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys & (len(self._keys) - 1)).view(np.int64)
