"""p-stable LSH for Euclidean distance (Datar et al., 2004) with multi-probe (Lv et al., 2007).

Each hash function projects a vector onto a Gaussian direction and quantizes the result into
fixed-width slots. A table's bucket key combines the slots of several functions. A neighbour outside
the query's bucket most likely lies across the slot boundaries closest to the query, so those
buckets are probed next.
"""

from dataclasses import dataclass

import numpy as np

from tillflow.llm.hashing import mix64

_PROBE_OFFSETS = np.array([0, -1, 1])
_MAX_SLOT_INDEX = 2.0**62
_MAX_BATCH_CANDIDATES = 2**18


@dataclass(frozen=True)
class HashTables:
    """Projection directions (scaled to unit slot width) and offsets, per table and hash function."""

    directions: np.ndarray
    offsets: np.ndarray

    @classmethod
    def random(
        cls, dimensions: int, width: float, num_tables: int, num_functions: int
    ) -> "HashTables":
        """Generate tables with the given slot width, using a fixed seed for reproducibility."""
        rng = np.random.default_rng(0)
        directions = rng.normal(size=(dimensions, num_tables, num_functions)) / width
        return cls(directions, rng.random((num_tables, num_functions)))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table. Keys are distinct across tables."""
        return self._keys(np.floor(self._positions(vectors)))

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` most likely bucket keys per vector and table, best first."""
        batch_size = (
            _MAX_BATCH_CANDIDATES
            // (len(self.offsets) * num_probes * len(_PROBE_OFFSETS))
            + 1
        )
        batches = (
            vectors[start : start + batch_size]
            for start in range(0, len(vectors), batch_size)
        )
        return np.concatenate([self._probes(batch, num_probes) for batch in batches])

    def _probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        # A bucket's hit probability falls with the sum of squared distances to the boundaries crossed.
        # The cost is additive, so pruning after each hash function preserves the best probes overall.
        projections = self._positions(vectors)
        slots = np.floor(projections)
        residuals = projections - slots
        step_costs = np.stack(
            [np.zeros_like(residuals), residuals**2, (1 - residuals) ** 2], axis=-1
        )
        key_deltas = self._factors()[:, :, None] * _PROBE_OFFSETS
        keys = self._keys(slots)[:, :, None]
        costs = np.zeros(keys.shape)
        flat_shape = (*keys.shape[:2], -1)
        for hash_index in range(projections.shape[2]):
            costs = (step_costs[:, :, hash_index, :, None] + costs[:, :, None]).reshape(
                flat_shape
            )
            keys = (key_deltas[:, hash_index, :, None] + keys[:, :, None]).reshape(
                flat_shape
            )
            top_indices = np.argsort(costs, axis=2, kind="stable")[:, :, :num_probes]
            costs = np.take_along_axis(costs, top_indices, 2)
            keys = np.take_along_axis(keys, top_indices, 2)
        return keys

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        projections = np.tensordot(vectors, self.directions, axes=1) + self.offsets
        return projections.clip(-_MAX_SLOT_INDEX, _MAX_SLOT_INDEX)

    def _factors(self) -> np.ndarray:
        return (
            mix64(np.arange(self.offsets.size) + 1)
            .view(np.int64)
            .reshape(self.offsets.shape)
        )

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        """Combine slots linearly into keys, so incrementing a slot adds its hash function's factor."""
        return (slots.astype(np.int64) * self._factors()).sum(axis=2) + np.arange(
            len(self.offsets)
        )
