"""Permutation index in which a vector's signature is the ordered list of its nearest reference points (pivots).

Similar vectors rank the pivots in a similar order (Chavez, Figueroa and Navarro, 2008), so they share several of
their nearest pivots, while unrelated vectors rarely do.

Embeddings often share a common direction or form a few clusters. To handle this, pivots are selected by
farthest-first traversal, distances are measured relative to their centroid, and the signature length is calibrated
on a sample.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod, xxhash64

from demandcast.llm.arrays import distinct, to_list_array
from demandcast.llm.tasks import make_sliced_udf

_PIVOTS_PER_SQRT_ROWS = 8
_SAMPLES_PER_PIVOT = 2
_MAX_PIVOT_ELEMENTS = 2**23
_ELEMENTS_PER_BATCH = 2**21
_CALIBRATION_PAIRS = 256
_CALIBRATION_NEIGHBOUR_RANK = 8
_TARGET_RECALL = 0.98


@dataclass(frozen=True)
class Pivots:
    """Pivot ``points`` as unit vectors relative to ``centre``, and the number of pivots per signature (``depth``)."""

    points: np.ndarray
    centre: np.ndarray
    depth: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_pivots: int,
        threshold: float,
        depth: int,
        min_shared: int,
    ) -> Pivots:
        """Select up to ``n_pivots`` pivots from a sample of unit vectors and calibrate a depth of at least ``depth``."""
        selected = sample[_farthest_first_traversal(sample, n_pivots, threshold)]
        centre = selected.mean(axis=0)
        points = _center_and_normalize(centre, selected)
        pairs = _make_pairs_at_cosine(threshold, sample)
        left_ranks, right_ranks = (
            (-_center_and_normalize(centre, side) @ points.T).argsort().argsort()
            for side in pairs
        )
        required_depths = (
            1
            + np.sort(np.maximum(left_ranks, right_ranks))[
                :, min(min_shared, len(points)) - 1
            ]
        )
        return cls(
            points,
            centre,
            max(depth, math.ceil(np.quantile(required_depths, _TARGET_RECALL))),
        )


def fit_pivots(
    vectors: DataFrame, threshold: float, max_pivots: int, depth: int, min_shared: int
) -> Pivots:
    """Fit pivots on a hash-based sample of the non-zero ``vector`` column, sampling two rows per pivot.

    The number of pivots grows with the square root of the row count, capped at ``max_pivots`` and at 32 MB.
    """
    most_common_size = (
        vectors.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    if most_common_size is None:
        return Pivots(np.ones((1, 1), np.float32), np.zeros(1, np.float32), depth)
    size, n_rows = most_common_size
    n_pivots = max(
        1,
        min(
            _PIVOTS_PER_SQRT_ROWS * math.isqrt(n_rows),
            max_pivots,
            _MAX_PIVOT_ELEMENTS // size,
        ),
    )
    n_samples = _SAMPLES_PER_PIVOT * n_pivots
    hash_bucket = pmod(xxhash64("vector"), lit(n_rows))
    candidates = vectors.filter(
        (F.size("vector") == size) & (hash_bucket < 2 * n_samples + 100)
    )
    sample_table = (
        candidates.orderBy(xxhash64("vector"))
        .limit(n_samples)
        .select("vector")
        .toArrow()
    )
    sample = normalize_rows(sample_table["vector"].combine_chunks()).astype(np.float32)
    return Pivots.fit(sample, n_pivots, threshold, depth, min_shared)


def nearest_pivots(
    vector: Column | str,
    pivots: np.ndarray,
    depth: int,
    centre: np.ndarray | float = 0.0,
) -> Column:
    """Return the indices of a non-zero vector's ``depth`` nearest pivots by angle around ``centre``, nearest first.

    If the vector has a different dimension, the pivot components are truncated or repeated to match.
    """
    broadcast_pivots = SparkSession.active().sparkContext.broadcast(pivots)
    depth = min(depth, len(pivots))

    def compute_signatures(vectors: pa.ListArray) -> pa.ListArray:
        sizes = pc.list_value_length(vectors).to_numpy()
        nearest = np.empty((len(vectors), depth), np.int32)
        for size in distinct(sizes):
            points = broadcast_pivots.value.take(np.arange(size), axis=1, mode="wrap")
            rows = np.flatnonzero(sizes == size)
            for batch in np.array_split(
                rows, math.ceil(len(rows) / max(1, _ELEMENTS_PER_BATCH // len(points)))
            ):
                distances = (
                    np.resize(centre, size) - normalize_rows(vectors.take(batch))
                ).astype(np.float32) @ points.T
                closest = np.argpartition(distances, depth - 1)[:, :depth]
                nearest[batch] = np.take_along_axis(
                    closest, np.take_along_axis(distances, closest).argsort()
                )
        return to_list_array(nearest.ravel(), depth * np.arange(len(vectors) + 1))

    return make_sliced_udf(compute_signatures, "array<int>")(vector)


def normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize non-zero vectors of equal dimension in double precision, avoiding overflow."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _farthest_first_traversal(
    sample: np.ndarray, n_pivots: int, threshold: float
) -> list[int]:
    """Return row indices by repeatedly selecting the row farthest from those already selected (Gonzalez, 1985).

    No two selected rows reach the similarity ``threshold``, so a cluster of duplicates gets a single pivot.
    """
    selected, max_similarity = [0], sample @ sample[0]
    while len(selected) < n_pivots and max_similarity.min() < threshold:
        selected.append(int(max_similarity.argmin()))
        np.maximum(max_similarity, sample @ sample[selected[-1]], out=max_similarity)
        max_similarity[selected[0]] = max_similarity[selected[-1]] = np.inf
    return selected


def _make_pairs_at_cosine(
    cosine: float, sample: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sample rows with copies rotated to the given cosine similarity.

    Each row is rotated towards a neighbour whose similarity is below ``cosine``, so the copy stays in its cluster.
    """
    rows = sample[-_CALIBRATION_PAIRS:]
    cosines = rows @ sample.T
    neighbours = sample[
        np.where(cosines < cosine, cosines, -np.inf).argsort()[
            :, -min(_CALIBRATION_NEIGHBOUR_RANK, len(sample))
        ]
    ]
    orthogonal = _center_and_normalize(
        rows * (neighbours * rows).sum(axis=1, keepdims=True), neighbours
    )
    return rows, cosine * rows + math.sqrt(1 - cosine**2) * orthogonal


def _center_and_normalize(centre: np.ndarray, rows: np.ndarray) -> np.ndarray:
    offsets = rows - centre
    return offsets / np.linalg.norm(offsets, axis=1, keepdims=True).clip(
        np.finfo(offsets.dtype).tiny
    )
