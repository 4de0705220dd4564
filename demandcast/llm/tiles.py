"""Jaccard comparison of one tile's shingle sets, sorted by ascending size and labelled with their component's ``root``.

A set's signature is a bitmap with a power-of-two word count, in which each shingle toggles the bit that it hashes to.
XOR-folding a bitmap in half therefore gives the set's signature at half the width, so signatures can be computed
before it is known which sets will be compared.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa

from demandcast.llm.arrays import from_binary, lengths_to_offsets, owners, to_binary

_BITS_PER_SHINGLE = 2


def build_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, all at the width that the largest set needs."""
    n_words = _bitmap_word_counts(np.diff(offsets)).max()
    return _build_bitmaps(shingles, offsets, np.full(len(offsets) - 1, n_words))[
        0
    ].reshape(-1, n_words)


def build_packed_signatures(packed_sets: pa.Array) -> pa.BinaryArray:
    """Build one bitmap per packed set, each sized for its own set."""
    shingles, offsets = from_binary(packed_sets, np.uint64)
    return to_binary(
        *_build_bitmaps(shingles, offsets, _bitmap_word_counts(np.diff(offsets)))
    )


def fold_signatures(bitmaps: pa.Array) -> np.ndarray:
    """XOR-fold the bitmaps from ``build_packed_signatures`` to the width of the narrowest."""
    words, offsets = from_binary(bitmaps, np.uint64)
    n_words = np.diff(offsets).min()
    return np.bitwise_xor.reduceat(words.reshape(-1, n_words), offsets[:-1] // n_words)


def overlap_upper_bounds(
    bitmap: np.ndarray, other_bitmaps: np.ndarray, summed_sizes: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the size of one set's intersection with each of the others."""
    return (
        summed_sizes
        - np.bitwise_count(other_bitmaps ^ bitmap).sum(axis=1, dtype=np.int64)
    ) // 2


def links_in_tile(tile: pa.RecordBatch, ratio: Fraction) -> np.ndarray:
    """Return a minimal set of edges between roots that connects all similar sets, using their sorted ``shingles``."""
    shingles, offsets = from_binary(tile["shingles"], np.uint64)
    shingle_sets = np.split(shingles, offsets[1:-1])

    def has_min_overlap(left_index: int, right_index: int, min_overlap: int) -> bool:
        left = shingle_sets[left_index]
        right = shingle_sets[right_index]
        return (
            np.count_nonzero(
                left.take(np.searchsorted(left, right), mode="clip") == right
            )
            >= min_overlap
        )

    return _link_similar_sets(
        tile, build_signatures(shingles, offsets), ratio, has_min_overlap
    )


def possible_links_in_tile(tile: pa.RecordBatch, ratio: Fraction) -> np.ndarray:
    """Return a minimal set of edges between roots that connects all candidate pairs, using only each ``bitmap``."""
    return _link_similar_sets(
        tile, fold_signatures(tile["bitmap"]), ratio, lambda *_: True
    )


def ceil_fraction(values: np.ndarray, ratio: Fraction) -> np.ndarray:
    """Compute ``ceil(values * ratio)`` in exact integer arithmetic."""
    return -(-values * ratio.numerator // ratio.denominator)


def _link_similar_sets(
    tile: pa.RecordBatch,
    bitmaps: np.ndarray,
    ratio: Fraction,
    has_min_overlap: Callable[[int, int, int], bool],
) -> np.ndarray:
    """Link sets in different components that pass the bitmap filter and ``has_min_overlap``, likeliest pairs first."""
    sizes = tile["n_shingles"].to_numpy()
    roots = tile["root"].to_numpy().copy()
    min_overlap_ratio = ratio / (1 + ratio)
    edges = []
    for current, first_candidate in enumerate(
        np.searchsorted(sizes, ceil_fraction(sizes, ratio))
    ):
        candidates = first_candidate + np.flatnonzero(
            roots[first_candidate:current] != roots[current]
        )
        if not len(candidates):
            continue
        summed_sizes = sizes[candidates] + sizes[current]
        slack = overlap_upper_bounds(
            bitmaps[current], bitmaps[candidates], summed_sizes
        ) - ceil_fraction(summed_sizes, min_overlap_ratio)
        candidates = candidates[slack >= 0][np.argsort(-slack[slack >= 0])]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if has_min_overlap(
                current,
                candidate,
                ceil_fraction(sizes[current] + sizes[candidate], min_overlap_ratio),
            ):
                edges.append((roots[candidate], roots[current]))
                roots[roots == roots[current]] = roots[candidate]
                candidates = candidates[roots[candidates] != roots[current]]
    return np.array(edges, np.int64).reshape(-1, 2).T


def _bitmap_word_counts(sizes: np.ndarray) -> np.ndarray:
    _, bit_lengths = np.frexp(sizes * _BITS_PER_SHINGLE // 64)
    return 1 << bit_lengths.astype(np.int64)


def _build_bitmaps(
    shingles: np.ndarray, offsets: np.ndarray, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    word_offsets = lengths_to_offsets(n_words)
    set_indices = owners(offsets)
    words = np.zeros(word_offsets[-1], np.uint64)
    word_indices = (shingles >> 6).view(np.int64) & (n_words - 1)[set_indices]
    np.bitwise_xor.at(
        words, word_offsets[set_indices] + word_indices, np.uint64(1) << (shingles & 63)
    )
    return words, word_offsets
