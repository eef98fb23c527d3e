"""Cross-polytope LSH (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

A unit vector is pseudo-randomly rotated by three rounds of sign flips and fast Hadamard transforms.
Its hash is the nearest signed axis after rotation. Each table's key combines several such hashes.
Multi-probe lookup also checks the next-closest buckets, which greatly reduces the number of tables.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

_MIN_PADDED_DIMENSIONS = 64
_TRIAL_PAIRS = 2000
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


@dataclass(frozen=True)
class CrossPolytopeLsh:
    """A family of LSH tables. Rotations are derived from the seed, so only scalars are serialised."""

    dimensions: int
    hashes: int
    tables: int
    probes: int = 4
    seed: int = 42

    @classmethod
    def tuned(
        cls, dimensions: int, num_rows: int, cosine: float, recall: float
    ) -> CrossPolytopeLsh:
        """Choose the number of hashes and tables for a corpus.

        Keys are made long enough that unrelated vectors rarely collide. The table count is chosen
        so that a pair at exactly ``cosine`` collides with probability ``recall``, as estimated by
        simulating random pairs. More similar pairs have higher recall.
        """
        num_hashes = math.ceil(
            math.log(
                2 * cls.probes * max(num_rows, 1), 2 * _padded_dimensions(dimensions)
            )
        )
        trial_lsh = cls(_padded_dimensions(dimensions), num_hashes, tables=1)
        left, orthogonal = np.random.default_rng(0).normal(
            size=(2, _TRIAL_PAIRS, trial_lsh.dimensions)
        )
        left /= np.linalg.norm(left, axis=1, keepdims=True)
        orthogonal -= left * (left * orthogonal).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        num_collisions = has_common_key(
            trial_lsh.keys(left)[:, 0], trial_lsh.keys(right)[:, 0]
        ).sum()
        miss_probability = 1 - (num_collisions + 1) / (_TRIAL_PAIRS + 2)
        num_tables = math.ceil(math.log(1 - recall, miss_probability))
        return replace(trial_lsh, dimensions=dimensions, tables=num_tables)

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys with shape (vectors, tables, probes). Probe 0 is the primary bucket."""
        columns = np.zeros(
            (_padded_dimensions(self.dimensions), len(unit_vectors)), np.float32
        )
        columns[: self.dimensions] = unit_vectors.T
        return np.stack(
            [self._probe(columns, table) for table in range(self.tables)], axis=1
        )

    def _probe(self, columns: np.ndarray, table: int) -> np.ndarray:
        """Find one table's probe keys by beam search. A probe's cost is its sum of squared margins."""
        dimensions, num_vectors = columns.shape
        rng = np.random.default_rng([self.seed, table])
        keys, costs = np.full((num_vectors, 1), table + 1), np.zeros(
            (num_vectors, 1), np.float32
        )
        for signs in rng.choice(np.float32([-1, 1]), (self.hashes, 3, dimensions, 1)):
            vertices, margins = _nearest_vertices(rotate(columns, signs).T, self.probes)
            shape = num_vectors, keys.shape[1] * self.probes
            keys = (keys[:, :, None] * _HASH_MULTIPLIER + vertices[:, None]).reshape(
                shape
            )
            costs = (costs[:, :, None] + np.square(margins)[:, None]).reshape(shape)
            best_idx = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys, costs = (
                np.take_along_axis(x, best_idx, axis=1) for x in (keys, costs)
            )
        return keys


def rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate each column: flip its signs and apply the Hadamard transform, once per sign vector."""
    dimensions, num_vectors = columns.shape
    for sign_vector in signs:
        columns = columns * (sign_vector / math.sqrt(dimensions))
        for level in range(dimensions.bit_length() - 1):
            pairs = columns.reshape(dimensions >> level + 1, 2, num_vectors << level)
            difference = pairs[:, 0] - pairs[:, 1]
            pairs[:, 0] += pairs[:, 1]
            pairs[:, 1] = difference
    return columns


def has_common_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows where ``left`` and ``right`` share a key."""
    return (left[:, :, None] == right[:, None]).any(axis=(1, 2))


def _nearest_vertices(rotated: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's ``k`` nearest signed axes and their margins relative to the nearest."""
    magnitudes = np.abs(rotated, order="C")
    row_idx = np.arange(len(rotated))
    axes = np.empty((len(rotated), k), np.int64)
    for rank in range(k):
        axes[:, rank] = magnitudes.argmax(axis=1)
        magnitudes[row_idx, axes[:, rank]] = -1
    values = np.take_along_axis(rotated, axes, axis=1)
    return 2 * axes + (values < 0), np.abs(values[:, :1]) - np.abs(values)


def _padded_dimensions(dimensions: int) -> int:
    return max(_MIN_PADDED_DIMENSIONS, 1 << (dimensions - 1).bit_length())
