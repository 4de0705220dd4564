"""Hilbert curve indexing using the transpose algorithm from Skilling, "Programming the Hilbert curve" (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates below ``2**bits``.

    Consecutive indices correspond to adjacent cells.
    """
    axes = points.T.astype(np.int64)
    if len(axes) * bits > 63:
        raise ValueError("a key must fit 63 bits")
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            should_invert = (axis >> level) & 1 == 1
            swap_mask = np.where(should_invert, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(should_invert, low_bits_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits are now the Gray code of the Hilbert index.
    keys = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys
