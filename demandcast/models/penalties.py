"""Regularised leaf values and split scores, computed from per-leaf sums.

``sums`` is an array whose first axis holds the weighted residual sum, the row count, and the weight sum, which is
the Hessian of the loss. When every weight is 1 the last entry is omitted and the row count serves as the Hessian.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from demandcast.functions.sql import double

RESIDUAL, ROWS, CURVATURE = 0, 1, -1

# Gains within this tolerance are treated as equal, and a gain at or below it as zero.
GAIN_TOLERANCE = 1e-9
# Gives an empty leaf the value 0 even without an L2 penalty.
_MIN_HESSIAN = 1e-12


@dataclass(frozen=True)
class Regularization:
    """Leaf regularisation: the residual sum is soft-thresholded by ``l1``, then divided by the Hessian plus ``l2``.

    ``min_leaf_rows`` applies only to leaf-wise trees, because a symmetric tree uses the same split for all its leaves.
    """

    l2: float = 0.0
    l1: float = 0.0
    min_leaf_rows: int = 1

    def __post_init__(self) -> None:
        if min(self.l1, self.l2) < 0 or self.min_leaf_rows < 1:
            raise ValueError("penalties cannot be negative, and a leaf needs a row")

    def value(self, sums: np.ndarray) -> np.ndarray:
        """Return the leaf value: the Newton step that minimises the regularised loss."""
        return self._shrunk(sums) / self._damped(sums)

    def score(self, sums: np.ndarray) -> np.ndarray:
        """Return the loss reduction from the Newton step. Split gain is the children's scores minus the parent's."""
        return np.square(self._shrunk(sums)) / self._damped(sums)

    def score_sql(self, residual_expr: str, hessian_expr: str) -> str:
        thresholded_expr = f"greatest(abs({residual_expr}) - {double(self.l1)}, 0D)"
        return f"({thresholded_expr} * {thresholded_expr} / ({hessian_expr} + {double(self.l2 or _MIN_HESSIAN)}))"

    def _shrunk(self, sums: np.ndarray) -> np.ndarray:
        residual = sums[RESIDUAL]
        return (
            residual - np.minimum(np.maximum(residual, -self.l1), self.l1)
            if self.l1
            else residual
        )

    def _damped(self, sums: np.ndarray) -> np.ndarray:
        return sums[CURVATURE] + (self.l2 or _MIN_HESSIAN)


NO_REGULARIZATION = Regularization()
