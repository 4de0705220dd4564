"""Demand bins, sample weights, loss functions and R-squared."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from demandcast.functions.sql import double

# The lower edges of demand bins 1 to 5, and the threshold at which demand counts as saturated.
DEMAND_EDGES = (0.05, 0.15, 0.35, 0.65, 0.9)
EXTREME_DEMAND = 0.99


def demand_bin(label: str = "demand", edges: Sequence[float] = DEMAND_EDGES) -> str:
    """Return the bin index: the number of edges at or below the label. A label on an edge falls in the higher bin."""
    return f"({' + '.join(f'int({label} >= {double(edge)})' for edge in edges)})"


def is_extreme(value: str) -> str:
    return f"({value} >= {double(EXTREME_DEMAND)})"


def squared_error(prediction: str = "prediction", label: str = "demand") -> str:
    return f"pow({prediction} - {label}, 2)"


def r2(
    prediction: str = "prediction", label: str = "demand", *, min_rows: int = 2
) -> str:
    """Compute ``1 - SSE/SST`` over the labelled rows, or NULL if there are fewer than ``min_rows``.

    Constant labels have zero variance, so the score is 1 if every prediction is exact and 0 otherwise.
    Spark's ``regr_r2`` is the squared correlation, which would not penalise a biased forecast.
    """
    mse = f"avg({squared_error(prediction, label)})"
    return (
        f"CASE WHEN count({label}) < {min_rows} THEN NULL"
        f" WHEN min({label}) = max({label}) THEN double({mse} = 0)"
        f" ELSE 1 - try_divide({mse}, var_pop({label})) END"
    )


@dataclass(frozen=True)
class TailWeights:
    """Sample weights that upweight peaks. The two boosts multiply, giving the top tier a default weight of 12.5."""

    high: float = 0.85
    high_boost: float = 2.5
    extreme: float = 0.98
    extreme_boost: float = 5.0

    def weight(self, label: str = "demand") -> str:
        return (
            f"(if({label} >= {double(self.high)}, {double(self.high_boost)}, 1D)"
            f" * if({label} >= {double(self.extreme)}, {double(self.extreme_boost)}, 1D))"
        )

    def of(self, labels: np.ndarray) -> np.ndarray:
        """NumPy equivalent of ``weight``, for use inside a Spark task."""
        is_high = labels >= self.high
        is_top_tier = labels >= self.extreme
        return np.where(is_high, self.high_boost, 1.0) * np.where(
            is_top_tier, self.extreme_boost, 1.0
        )


@dataclass(frozen=True)
class AsymmetricLoss:
    """Squared error, multiplied by ``penalty`` where a label of ``peak`` or more is under-predicted."""

    penalty: float = 3.0
    peak: float = 0.8

    def missed_peak(self, prediction: str = "prediction", label: str = "demand") -> str:
        return f"({label} >= {double(self.peak)} AND {prediction} < {label})"

    def weight(self, prediction: str = "prediction", label: str = "demand") -> str:
        return f"if({self.missed_peak(prediction, label)}, {double(self.penalty)}, 1D)"

    def weights_of(self, labels: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        """NumPy equivalent of ``weight``, for use inside a Spark task. Residuals are ``label - prediction``."""
        return np.where((labels >= self.peak) & (residuals > 0), self.penalty, 1.0)

    def cost(self, prediction: str = "prediction", label: str = "demand") -> str:
        return (
            f"({self.weight(prediction, label)} * {squared_error(prediction, label)})"
        )


TAIL_WEIGHTS = TailWeights()
ASYMMETRIC_LOSS = AsymmetricLoss()
