"""Bounded-size blocks of binned training rows, and the partial aggregates that a task computes from each block.

Residuals and weights are quantized to fixed point, so double-precision sums are exact up to about two million.
Training is therefore bit-for-bit reproducible, regardless of how rows are split into blocks or of task completion
order.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from demandcast.models import leafwise, symmetric
from demandcast.models.binning import HistogramLayout
from demandcast.models.histograms import BinCodes, HistogramAccumulator, GradientTerms
from demandcast.models.settings import BoostingParams

Tree = leafwise.Tree | symmetric.Tree

# Ordered boosting splits the randomly permuted rows into stages, each as large as all previous stages combined.
ORDERED_STAGES = 5

_FIXED_POINT_SCALE = 2.0**32
_ROW_FIELDS = {
    "demand": np.float64,
    "fold": np.int32,
    "stage": np.int8,
    "luck": np.uint64,
}
BLOCK_SCHEMA = pa.schema(
    {
        "code_type": pa.string(),
        **dict.fromkeys(("codes", "so_far", *_ROW_FIELDS), pa.binary()),
    }
)


@dataclass(frozen=True)
class Block:
    """A few thousand training rows packed into a single DataFrame row to avoid Spark's per-row overhead.

    ``codes`` holds the bin codes of each column, and ``so_far`` the running predictions of each model and stage.
    ``luck`` is a hash of the row id that determines all sampling decisions for that row.
    """

    codes: np.ndarray
    so_far: np.ndarray
    demand: np.ndarray
    fold: np.ndarray
    stage: np.ndarray
    luck: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, codes: np.ndarray, n_predictions: int) -> Block:
        fields = {
            name: table[name].to_numpy().astype(dtype)
            for name, dtype in _ROW_FIELDS.items()
        }
        return cls(codes, np.zeros((n_predictions, len(table))), **fields)

    @classmethod
    def read(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
        return (
            cls.unpack(*batch.slice(i, 1).to_pylist())
            for batch in batches
            for i in range(len(batch))
        )

    @classmethod
    def unpack(cls, row: Mapping[str, bytes | str]) -> Block:
        dtypes = {"codes": row["code_type"], "so_far": np.float64, **_ROW_FIELDS}
        fields = {
            name: np.frombuffer(row[name], dtype) for name, dtype in dtypes.items()
        }
        matrices = {
            name: fields[name].reshape(-1, len(fields["demand"]))
            for name in ("codes", "so_far")
        }
        return cls(**fields | matrices)

    def as_batch(self) -> pa.RecordBatch:
        fields = {name: [values.tobytes()] for name, values in vars(self).items()}
        return pa.record_batch(
            {"code_type": [self.codes.dtype.str], **fields}, schema=BLOCK_SCHEMA
        )


@dataclass(frozen=True)
class ModelSpec:
    """One of the models trained on the same blocks: its held-out fold, feature columns and prediction slice."""

    settings: BoostingParams
    held_out: int | None
    layout: HistogramLayout
    predictions: slice

    def layout_of(self, tree_idx: int) -> HistogramLayout:
        """Return the histogram layout of the features sampled for a tree."""
        return self.layout.draw(
            self.settings.feature_share,
            random.Random(f"features {self.settings.seed} {tree_idx}"),
        )

    def draws(self, tree_idx: int, row_hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the rows sampled for a tree, using multiplicative hashing of ``row_hashes``."""
        multiplier = np.uint64(
            random.Random(f"rows {self.settings.seed} {tree_idx}").getrandbits(64) | 1
        )
        return row_hashes * multiplier <= np.uint64(
            int(self.settings.row_share * 2**64) - 1
        )


@dataclass(frozen=True)
class BlockSample:
    """The block data needed to grow every level of one tree: its sampled features and rows, and gradient ``terms``.

    ``losses`` holds the unweighted loss and row count of the training and held-out sets before the tree is added.
    """

    codes: BinCodes
    layout: HistogramLayout
    drawn: np.ndarray
    terms: GradientTerms
    losses: np.ndarray
    shared: HistogramAccumulator | None

    def losses_and_root(self) -> list[np.ndarray]:
        return [self.losses, *self.histograms(symmetric.Tree(), [0])]

    def histograms(
        self, tree: Tree, nodes: Sequence[str] | Sequence[int]
    ) -> list[np.ndarray]:
        accumulator = self.shared or HistogramAccumulator()
        accumulator.add(
            self.layout,
            len(nodes),
            self.codes,
            tree.locate(self.codes, self._members, nodes),
            self.terms,
        )
        return [] if self.shared else list(accumulator.by_node())

    @cached_property
    def _members(self) -> dict[str, np.ndarray]:
        return {"": np.flatnonzero(self.drawn)}


class BlockResiduals:
    """One model's training state for one block. Aggregation methods return partial sums to be added across blocks.

    Ordered boosting keeps one running prediction per stage, with leaf values fitted to the rows of that stage and all
    earlier ones. Splits are chosen using each row's residual from the preceding stage, which was not trained on its
    label. The last stage is trained on all rows and is the final model (Prokhorenkova et al., 2018).

    If a ``shared`` accumulator is given, histograms are added to it and omitted from the returned lists.
    """

    def __init__(
        self, block: Block, spec: ModelSpec, shared: HistogramAccumulator | None = None
    ) -> None:
        self._block = block
        self._learner = spec
        self._settings = spec.settings
        self._shared = shared
        self._learns = (
            np.ones(len(block.fold), bool)
            if spec.held_out is None
            else block.fold != spec.held_out
        )
        self._trees = ()
        self._n_added = 0
        self._tree_no = 0
        self._draw = None
        self._so_far = block.so_far[spec.predictions]

    def after(self, first_tree_idx: int, trees: Sequence[Tree]) -> BlockResiduals:
        """Register the trees grown since the block was stored, numbered from ``first_tree_idx``."""
        if len(trees) > len(self._trees):
            self._trees, self._draw = tuple(trees), None
        self._tree_no = first_tree_idx + len(trees)
        return self

    def settled(self) -> BlockResiduals:
        """Apply the pending trees to all running predictions so that later calls need not traverse them."""
        for tree in self._trees[self._n_added :]:
            self._so_far = self._so_far + tree.steps(self._block.codes)
        self._n_added = len(self._trees)
        return self

    @property
    def so_far(self) -> np.ndarray:
        """The current predictions for every stage and row."""
        return self.settled()._so_far

    @property
    def draw(self) -> BlockSample:
        """The training sample for the next tree."""
        self._draw = self._draw or self._new_draw()
        return self._draw

    def losses_and_root(self) -> list[np.ndarray]:
        """Return the unweighted training and held-out losses with row counts, and the next tree's root histogram."""
        return self.draw.losses_and_root()

    def histograms(
        self, tree: Tree, nodes: Sequence[str] | Sequence[int]
    ) -> list[np.ndarray]:
        """Return histograms of the sampled rows and features for the given nodes of the tree being grown."""
        return self.draw.histograms(tree, nodes)

    def leaf_sums(self, tree: symmetric.Tree) -> list[np.ndarray]:
        """Return per-leaf sums for each stage, over all of that stage's training rows.

        Once rows are sorted by stage, each stage trains on a prefix, so only that prefix's predictions are updated.
        """
        block, rows = self._block, np.flatnonzero(self._learns)
        rows = rows.take(block.stage.take(rows).argsort(kind="stable"))
        cached = self._so_far if self._settings.ordered else self.so_far
        ends = block.stage.take(rows).searchsorted(
            np.arange(ORDERED_STAGES, dtype=np.int8), "right"
        )[-len(cached) :]
        stage_preds = [preds.take(rows[:end]) for preds, end in zip(cached, ends)]
        for pending_tree in self._trees[self._n_added :]:
            leaves = pending_tree.leaves_of(block.codes, rows)
            for preds, leaf_values in zip(stage_preds, pending_tree.values):
                preds += leaf_values.take(leaves[: len(preds)], mode="wrap")
        demand, leaves = block.demand.take(rows), tree.leaves_of(block.codes, rows)
        return [
            _sums(leaves[:end], self._terms(demand[:end], preds), tree.n_leaves)
            for preds, end in zip(stage_preds, ends)
        ]

    def _new_draw(self) -> BlockSample:
        block = self._block
        layout = self._learner.layout_of(self._tree_no)
        row_mask = self._learns
        if self._settings.row_share < 1:
            row_mask = row_mask & self._learner.draws(self._tree_no, block.luck)
        if self._settings.ordered:
            row_mask = row_mask & (block.stage > 0)
        prev_stage_preds, final_preds = self._predicted()
        return BlockSample(
            block.codes,
            layout,
            row_mask,
            self._terms(block.demand, prev_stage_preds),
            self._losses(final_preds),
            self._shared,
        )

    def _losses(self, preds: np.ndarray) -> np.ndarray:
        residuals = self._block.demand - preds
        row_losses = _quantize(self._costs(residuals))
        splits = row_losses.compress(self._learns), row_losses.compress(~self._learns)
        return np.array([[split.sum() for split in splits], list(map(len, splits))])

    def _predicted(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predictions from its preceding stage and the final stage. Plain boosting has one stage."""
        if not self._settings.ordered:
            return self.so_far[-1], self.so_far[-1]
        prev_stage = np.maximum(self._block.stage - 1, 0).astype(np.intp)
        n_rows = len(self._block.demand)
        prev_stage_preds = self._so_far.take(
            prev_stage * n_rows + np.arange(n_rows), mode="wrap"
        )
        final_preds = self._so_far[-1].copy()
        for tree in self._trees[self._n_added :]:
            leaves = tree.leaves_of(self._block.codes)
            final_preds += tree.values[-1].take(leaves, mode="wrap")
            leaves += prev_stage * tree.n_leaves
            prev_stage_preds += tree.values.take(leaves, mode="wrap")
        return prev_stage_preds, final_preds

    def _terms(self, demand: np.ndarray, preds: np.ndarray) -> GradientTerms:
        residuals, params = demand - preds, self._settings
        if params.least_peak is None:
            return GradientTerms(_quantize(residuals), [])
        peaks = np.flatnonzero(demand >= params.least_peak)
        labels = demand[peaks]
        weights = self._curvature(labels, residuals[peaks]) * (
            params.weights.of(labels) if params.weights else 1.0
        )
        residuals[peaks] *= weights
        return GradientTerms(_quantize(residuals), [(peaks, _quantize(weights) - 1)])

    def _costs(self, residuals: np.ndarray) -> np.ndarray:
        row_losses = residuals * residuals
        demand = self._block.demand
        loss = self._settings.loss
        if loss:
            peaks = np.flatnonzero(demand >= loss.peak)
            row_losses[peaks] = (
                loss.weights_of(demand[peaks], residuals[peaks])
                * residuals[peaks]
                * residuals[peaks]
            )
        return row_losses

    def _curvature(
        self, demand: np.ndarray, residuals: np.ndarray
    ) -> np.ndarray | float:
        return (
            self._settings.loss.weights_of(demand, residuals)
            if self._settings.loss
            else 1.0
        )


def _sums(bins: np.ndarray, terms: GradientTerms, n_bins: int) -> np.ndarray:
    counts = np.bincount(bins, minlength=n_bins)
    hessians = [
        counts + np.bincount(bins[peaks], excess_weights, n_bins)
        for peaks, excess_weights in terms.excess
    ]
    return np.array(
        [np.bincount(bins, terms.residuals, n_bins), counts, *hessians], np.float64
    )


def _quantize(values: np.ndarray) -> np.ndarray:
    scaled = values * _FIXED_POINT_SCALE
    return np.multiply(np.rint(scaled, out=scaled), 1 / _FIXED_POINT_SCALE, out=scaled)
