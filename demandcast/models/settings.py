"""Model hyperparameters, objectives and size presets."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from demandcast.functions.losses import (
    ASYMMETRIC_LOSS,
    TAIL_WEIGHTS,
    AsymmetricLoss,
    TailWeights,
)
from demandcast.models.penalties import NO_REGULARIZATION, Regularization


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters of a boosted model: symmetric trees of a given ``depth``, or leaf-wise trees of up to ``leaves``.

    Tree 0 predicts the mean label; each of the ``trees`` after it is scaled by the learning ``rate``. With ``patience``
    set, training stops early once that many consecutive trees have not lowered the validation loss, and the model is
    truncated to its best iteration. ``weights`` apply to training rows only. ``loss`` replaces plain squared error.
    Each tree samples its own ``row_share`` of the rows and ``feature_share`` of the features. An ``ordered`` model uses
    ordered boosting: splits are chosen on residuals fitted only to earlier rows of a random permutation.
    """

    trees: int
    rate: float
    depth: int | None = None
    leaves: int | None = None
    penalties: Regularization = NO_REGULARIZATION
    seed: int = 2026
    patience: int | None = None
    row_share: float = 1.0
    feature_share: float = 1.0
    bins: int = 255
    weights: TailWeights | None = None
    loss: AsymmetricLoss | None = None
    ordered: bool = False

    def __post_init__(self) -> None:
        if bool(self.depth) == bool(self.leaves):
            raise ValueError("trees have either a depth or a number of leaves")
        if self.ordered and self.leaves:
            raise ValueError("only symmetric trees can be ordered")
        if not (
            0 < self.row_share <= 1 and 0 < self.feature_share <= 1 and self.bins > 1
        ):
            raise ValueError(
                "shares lie above 0 and up to 1, and a feature needs two bins"
            )

    @property
    def least_peak(self) -> float | None:
        """The demand threshold below which every row has weight 1, or ``None`` if all rows do."""
        thresholds = [self.weights.high, self.weights.extreme] if self.weights else []
        return min(
            [*thresholds, self.loss.peak] if self.loss else thresholds, default=None
        )

    def for_fold(self, fold: int) -> BoostingParams:
        return replace(self, seed=self.seed + fold)


@dataclass(frozen=True)
class ModelSet:
    """Parameters for every model the jobs train. The two ``_check`` models validate the early-window ones before refitting."""

    stopped: BoostingParams
    sampled: BoostingParams
    weighted: BoostingParams
    specialist: BoostingParams
    early_check: BoostingParams
    early: BoostingParams
    rich_check: BoostingParams
    rich: BoostingParams
    categories: BoostingParams

    def resized(
        self,
        *,
        trees: int,
        depth: int,
        rate: float,
        patience: int,
        bins: int,
        limit: int | None = None,
    ) -> ModelSet:
        """Return a copy with every model resized. Leaf-wise models get ``2**depth - 1`` leaves.

        Early-stopping models keep their maximum number of trees unless ``limit`` is given; the others get ``trees``.
        """

        def resize(params: BoostingParams) -> BoostingParams:
            iteration_overrides = (
                {"trees": limit or params.trees, "patience": patience}
                if params.patience
                else {"trees": trees}
            )
            size_overrides = (
                {"leaves": 2**depth - 1} if params.leaves else {"depth": depth}
            )
            return replace(
                params, rate=rate, bins=bins, **size_overrides, **iteration_overrides
            )

        return ModelSet(
            **{field.name: resize(getattr(self, field.name)) for field in fields(self)}
        )


# Production model sizes and regularisation.
_EARLY_STOPPING_PARAMS = BoostingParams(
    2200, 0.035, depth=8, penalties=Regularization(l2=5), patience=100, ordered=True
)
_LEAFWISE_PARAMS = BoostingParams(
    2000, 0.03, leaves=127, penalties=Regularization(l2=1), seed=4051
)
_EARLY_WINDOW_PARAMS = BoostingParams(
    1800, 0.04, depth=8, penalties=Regularization(l2=6)
)
_EARLY_WINDOW_RICH_PARAMS = BoostingParams(
    2400, 0.035, depth=9, penalties=Regularization(l2=6)
)
FULL = ModelSet(
    stopped=_EARLY_STOPPING_PARAMS,
    sampled=replace(
        _LEAFWISE_PARAMS,
        penalties=Regularization(l2=1, l1=0.5, min_leaf_rows=15),
        row_share=0.85,
        feature_share=0.8,
    ),
    weighted=replace(_EARLY_STOPPING_PARAMS, weights=TAIL_WEIGHTS),
    specialist=replace(
        _LEAFWISE_PARAMS,
        trees=2500,
        rate=0.025,
        penalties=Regularization(l2=1, min_leaf_rows=10),
        patience=100,
        feature_share=0.8,
        loss=ASYMMETRIC_LOSS,
    ),
    early_check=replace(_EARLY_WINDOW_PARAMS, trees=1500),
    early=_EARLY_WINDOW_PARAMS,
    rich_check=replace(_EARLY_WINDOW_RICH_PARAMS, trees=2000),
    rich=_EARLY_WINDOW_RICH_PARAMS,
    # Row subsampling breaks the symmetry that would hide categories which matter only in interaction with another feature.
    categories=replace(_LEAFWISE_PARAMS, row_share=0.85),
)

# Each level of each tree is a pass over the data, so these presets train far faster with fewer trees and a higher learning rate.
MEDIUM = FULL.resized(trees=100, depth=6, rate=0.15, patience=10, bins=64)
QUICK = FULL.resized(trees=10, depth=6, rate=0.7, patience=2, bins=32)

MODEL_SETS = {"quick": QUICK, "medium": MEDIUM, "full": FULL}
