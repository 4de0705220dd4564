"""Symmetric (oblivious) trees: all nodes of a level share one split, so the outcomes form the bits of a row's leaf index.

Split ``i`` adds ``2**i`` to the leaf index if its feature exceeds its threshold. A model is stored as one row per tree.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator, Mapping, Sequence
from dataclasses import dataclass
from operator import methodcaller

import numpy as np

from demandcast.models.binning import HistogramLayout
from demandcast.models.histograms import BinCodes, HistogramRequest
from demandcast.models.penalties import NO_REGULARIZATION, ROWS, Regularization
from demandcast.models.settings import BoostingParams

COLUMNS = (
    "features array<string>, thresholds array<double>, leaf_rows array<bigint>, leaf_values array<double>,"
    " gains array<double>"
)
TREES_PER_CHECKPOINT = 12


@dataclass(frozen=True)
class Test:
    """A split condition: whether a row's bin in ``column`` is greater than ``last_bin``."""

    column: int
    last_bin: int
    gain: float


@dataclass(frozen=True)
class Tree:
    """A tree's splits, leaf row counts and leaf values. An ordered model has one set of leaf values per stage."""

    tests: tuple[Test, ...] = ()
    leaf_rows: np.ndarray | None = None
    values: np.ndarray | None = None

    @classmethod
    def fitted(
        cls,
        splits: tuple[Test, ...],
        sums: Sequence[np.ndarray],
        penalties: Regularization,
        rate: float,
    ) -> Tree:
        return cls(
            splits,
            sums[-1][ROWS].astype(np.int64),
            rate * np.array([penalties.value(stage_sums) for stage_sums in sums]),
        )

    @property
    def n_leaves(self) -> int:
        return 2 ** len(self.tests)

    def leaves_of(self, codes: BinCodes, rows: np.ndarray | None = None) -> np.ndarray:
        """Return the leaf index of each of the given ``rows``, or of all rows by default."""
        leaf_indices = np.zeros(len(codes[0]), np.min_scalar_type(self.n_leaves - 1))
        for split in reversed(self.tests):
            leaf_indices += leaf_indices
            leaf_indices += (codes[split.column] > split.last_bin).view(np.uint8)
        return (
            leaf_indices if rows is None else leaf_indices.take(rows, mode="wrap")
        ).astype(np.intp)

    def locate(
        self,
        codes: BinCodes,
        rows_by_node: Mapping[str, np.ndarray],
        leaves: Sequence[int],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the root's rows that fall in one of ``leaves``, and the position in ``leaves`` of each row's leaf."""
        leaf_positions = np.full(self.n_leaves, -1)
        leaf_positions[leaves] = np.arange(len(leaves))
        row_positions = leaf_positions.take(self.leaves_of(codes, rows_by_node[""]))
        matched_indices = np.flatnonzero(row_positions >= 0)
        return rows_by_node[""].take(matched_indices), row_positions.take(
            matched_indices
        )

    def steps(self, codes: np.ndarray) -> np.ndarray:
        """Return the tree's contribution to the prediction for each stage and row."""
        return self.values.take(self.leaves_of(codes), axis=1)

    def table_rows(
        self, number: int, features: Mapping[int, tuple[str, Sequence]]
    ) -> Iterator[dict]:
        """Yield the tree as a table row, given each column's feature name and bin thresholds."""
        yield {
            "features": [features[split.column][0] for split in self.tests],
            "thresholds": [
                features[split.column][1][split.last_bin] for split in self.tests
            ],
            "leaf_rows": self.leaf_rows,
            "leaf_values": self.values[-1],
            "gains": [split.gain for split in self.tests],
        }


def constant(totals: Sequence[np.ndarray]) -> Tree:
    """Return a single-leaf tree that predicts the mean label."""
    return Tree.fitted((), totals, NO_REGULARIZATION, rate=1.0)


def grow(
    root: np.ndarray, layout: HistogramLayout, settings: BoostingParams
) -> Generator[Callable, Sequence[np.ndarray], Tree]:
    """Grow a tree from its root histogram, yielding requests for any further histograms it needs.

    Each level takes the split with the highest total gain over all leaves. A split is reused only if no other is left.
    Only the smaller child of each leaf is scanned; its sibling is derived by histogram subtraction.
    """
    score, splits = settings.penalties.score, ()
    cumulative_sums = {0: _cumulative_bin_sums(root, layout)}
    excluded_bins = list(layout.starts + layout.sizes - 1)
    for level in range(settings.depth):
        scores = sum(
            score(left_sums) + score(left_sums[:, -1:] - left_sums)
            for left_sums in cumulative_sums.values()
        )
        gains = scores - scores[-1]
        scores[excluded_bins] = -np.inf
        best_bin = int(scores.argmax())
        excluded_bins.append(best_bin)
        feature_idx = layout.owners[best_bin]
        splits += (
            Test(
                int(layout.columns[feature_idx]),
                int(best_bin - layout.starts[feature_idx]),
                float(gains[best_bin]),
            ),
        )

        sums, children = np.zeros((len(root), 2 << level)), {}
        for leaf, left_sums in cumulative_sums.items():
            left, right = leaf, leaf + (1 << level)
            sums[:, left], sums[:, right] = (
                left_sums[:, best_bin],
                left_sums[:, -1] - left_sums[:, best_bin],
            )
            children[leaf] = (
                (left, right)
                if sums[ROWS, left] <= sums[ROWS, right]
                else (right, left)
            )
        if level + 1 < settings.depth:
            leaves_to_scan = [
                smaller for smaller, _ in children.values() if sums[ROWS, smaller]
            ]
            histograms = (
                (yield HistogramRequest(Tree(splits), leaves_to_scan))
                if leaves_to_scan
                else ()
            )
            scanned_sums = {
                leaf: _cumulative_bin_sums(histogram, layout)
                for leaf, histogram in zip(leaves_to_scan, histograms)
            }
            sibling_sums = {
                larger: cumulative_sums[leaf] - scanned_sums.get(smaller, 0)
                for leaf, (smaller, larger) in children.items()
            }
            cumulative_sums = scanned_sums | sibling_sums

    sums_by_stage = (
        (yield methodcaller("leaf_sums", Tree(splits))) if settings.ordered else [sums]
    )
    return Tree.fitted(splits, sums_by_stage, settings.penalties, settings.rate)


def _cumulative_bin_sums(histogram: np.ndarray, layout: HistogramLayout) -> np.ndarray:
    """Return cumulative sums over each column's bins, so that a column's last bin holds the totals of all rows."""
    increments = histogram.copy()
    increments[:, layout.starts[1:]] -= layout.total(histogram)[:, None]
    return increments.cumsum(axis=1, out=increments)
