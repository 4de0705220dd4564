"""Per-task histogram accumulation over blocks, and the sparse format in which tasks emit the sums."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import TYPE_CHECKING

import numpy as np

from demandcast.models.binning import HistogramLayout

if TYPE_CHECKING:
    from demandcast.models.blocks import BlockSample, BlockResiduals, Tree

# Maximum number of joint bins per feature bundle, across all nodes, that still fits in the CPU cache.
_BUNDLE_BINS = 2**12

# The bin index of each row, stored as one array per column.
BinCodes = np.ndarray | Sequence[np.ndarray]


@dataclass(frozen=True)
class HistogramRequest:
    """A request for the histograms of ``nodes`` in a partially grown ``tree``, with their ``n_rows`` if known."""

    tree: Tree
    nodes: Sequence[str] | Sequence[int]
    n_rows: Sequence[float] = ()

    def __call__(self, residuals: BlockResiduals | BlockSample) -> list[np.ndarray]:
        return residuals.histograms(self.tree, self.nodes)


@dataclass(frozen=True, slots=True)
class GradientTerms:
    """Per-row contributions to the histogram sums, apart from the row count.

    Only peak rows have a weight other than 1, so weights are stored sparsely: for weighted data, ``excess`` holds the
    indices of those rows and their weights minus 1.
    """

    residuals: np.ndarray
    excess: list[tuple[np.ndarray, np.ndarray]]

    def take(self, rows: np.ndarray) -> GradientTerms:
        excess = []
        for peak_rows, extra_weights in self.excess:
            peak_ids = np.zeros(len(self.residuals), np.min_scalar_type(len(peak_rows)))
            peak_ids[peak_rows] = np.arange(1, len(peak_rows) + 1)
            peak_ids = peak_ids.take(rows)
            excess.append(
                (
                    indices := np.flatnonzero(peak_ids > 0),
                    extra_weights.take(peak_ids.take(indices) - 1),
                )
            )
        return GradientTerms(self.residuals.take(rows), excess)


class HistogramAccumulator:
    """Accumulates sums per node and bin over any number of blocks for a single request.

    Categorical features can have more bins than a block has rows, so per-block histograms would cost more than the
    rows themselves. Columns with few bins are bundled: each row is added once to their joint histogram, and the
    per-column histograms are recovered as its marginals.
    """

    def __init__(self) -> None:
        self._n_nodes, self._sums = 0, []

    def add(
        self,
        layout: HistogramLayout,
        n_nodes: int,
        codes: BinCodes,
        assignments: tuple[np.ndarray, np.ndarray],
        terms: GradientTerms,
    ) -> None:
        """Accumulate a subset of a block's rows. ``assignments`` holds the row indices and each row's node index."""
        rows, node_indices = assignments
        if not self._n_nodes:
            self._n_nodes, self._bundles = n_nodes, _bundles(
                layout, min(_BUNDLE_BINS, len(rows) // 2) // n_nodes
            )
            self._layout, self._width = layout, max(
                bundle.end for bundle in self._bundles
            )
            self._sums = [
                np.zeros(n_nodes * self._width, dtype)
                for dtype in (complex, float)[: 1 + len(terms.excess)]
            ]
        (packed_sums, *excess), terms = self._sums, terms.take(rows)
        # Pack each row's residual and count into a complex number so that both are added in one operation.
        packed_terms = terms.residuals + 1j
        node_offsets = (node_indices * self._width).astype(
            np.min_scalar_type(len(packed_sums))
        )
        # Process one bundle at a time to keep the bin indices and their sums in the CPU cache.
        for bundle in self._bundles:
            bins = bundle.joint(codes, rows) + node_offsets
            np.add.at(packed_sums[bundle.start :], bins, packed_terms)
            for excess_sums, (peak_rows, extra_weights) in zip(excess, terms.excess):
                np.add.at(
                    excess_sums[bundle.start :], bins.take(peak_rows), extra_weights
                )

    def by_node(self) -> Iterator[np.ndarray]:
        """Yield each node's dense histogram, or nothing if no block was added."""
        for packed_sums, *excess in zip(*map(self._by_column, self._sums)):
            yield np.array(
                [
                    packed_sums.real,
                    packed_sums.imag,
                    *(packed_sums.imag + extra_weights for extra_weights in excess),
                ]
            )

    def filled(self) -> Iterator[SparseSums]:
        """Yield each node's histogram in sparse form, without copying the empty bins."""
        for packed_sums, *excess in zip(*map(self._by_column, self._sums)):
            yield SparseSums.packed(packed_sums.real, packed_sums.imag, excess)

    def _by_column(self, total: np.ndarray) -> np.ndarray:
        total = total.reshape(self._n_nodes, -1)
        offsets = _get_bin_offsets(self._layout)
        for bundle in self._bundles:
            for column, sums in (
                bundle.margins(total) if len(bundle.columns) > 1 else ()
            ):
                total[:, offsets[column] : offsets[column] + sums.shape[1]] = sums
        return total[:, : self._layout.width]


@dataclass(slots=True)
class _FeatureBundle:
    """A group of ``columns`` and their bin counts. Their joint bins begin at offset ``start`` in a node's sums."""

    start: int
    columns: list[int]
    sizes: list[int]

    @property
    def end(self) -> int:
        return self.start + math.prod(self.sizes)

    def joint(self, codes: BinCodes, rows: np.ndarray) -> np.ndarray:
        """Return the joint bin index of each row. Small subsets, as below the root, are filtered before combining."""
        filter_first = 2 * len(rows) <= len(codes[0])
        joint_codes, *other_codes = (
            codes[column].take(rows, mode="wrap") if filter_first else codes[column]
            for column in self.columns
        )
        for column_codes, size in zip(other_codes, self.sizes[1:]):
            joint_codes = joint_codes * np.uint16(size)
            joint_codes += column_codes
        return joint_codes if filter_first else joint_codes.take(rows, mode="wrap")

    def margins(self, node_sums: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each column with its marginal sums per node and bin."""
        remaining = node_sums[:, self.start : self.end]
        for column, size in zip(self.columns[:-1], self.sizes):
            joint_sums = remaining.reshape(len(remaining), size, -1)
            yield column, joint_sums.sum(axis=2)
            remaining = joint_sums.sum(axis=1)
        yield self.columns[-1], remaining


def _bundles(layout: HistogramLayout, max_bins: int) -> list[_FeatureBundle]:
    """Greedily bundle the widest remaining column with as many of the narrowest as fit in ``max_bins`` joint bins.

    A single-column bundle uses that column's own offset in the layout. Joint bins are placed after the layout's end.
    """
    remaining = sorted(zip(layout.sizes.tolist(), layout.columns.tolist()))
    bundles = []
    offsets = _get_bin_offsets(layout)
    end = layout.width
    while remaining:
        size, column = remaining.pop()
        bundles.append(bundle := _FeatureBundle(offsets[column], [column], [size]))
        while remaining and math.prod(bundle.sizes) * remaining[0][0] <= max_bins:
            size, column = remaining.pop(0)
            bundle.columns.insert(0, column)
            bundle.sizes.insert(0, size)
        if len(bundle.columns) > 1:
            bundle.start = end
            end = bundle.end
    return bundles


def _get_bin_offsets(layout: HistogramLayout) -> dict[int, int]:
    return dict(zip(layout.columns.tolist(), layout.starts.tolist()))


@dataclass(frozen=True, slots=True)
class SparseSums:
    """A sparse histogram of ``width`` bins. Most bins of a categorical feature are empty for a given node and task.

    Bin indices and counts use the smallest dtype that fits. For weighted data, ``excess`` holds the few bins whose
    weight differs from their count, along with the differences.
    """

    width: int
    bins: np.ndarray
    residuals: np.ndarray
    counts: np.ndarray
    excess: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, sums: np.ndarray) -> SparseSums:
        residuals, counts, *hessians = sums
        return cls.packed(residuals, counts, [weights - counts for weights in hessians])

    @classmethod
    def packed(
        cls, residuals: np.ndarray, counts: np.ndarray, excess: Sequence[np.ndarray]
    ) -> SparseSums:
        bins = np.flatnonzero(counts != 0)
        sparse_excess = [
            (
                narrowest(peak_bins := np.flatnonzero(extra_weights != 0)),
                extra_weights[peak_bins],
            )
            for extra_weights in excess
        ]
        return cls(
            len(counts),
            narrowest(bins),
            residuals[bins],
            narrowest(counts[bins]),
            sparse_excess,
        )

    @property
    def shape(self) -> tuple[int, int]:
        return 2 + len(self.excess), self.width

    @property
    def n_bytes(self) -> int:
        return sum(
            array.nbytes
            for array in chain((self.bins, self.residuals, self.counts), *self.excess)
        )

    def added_to(self, total: np.ndarray | None) -> np.ndarray:
        """Add these sums in place to the dense histogram ``total``, allocating it if it is None, and return it."""
        total = np.zeros(self.shape) if total is None else total
        (residuals, counts, *hessians), bins = total, self.bins.astype(np.intp)
        residuals[bins] += self.residuals
        counts[bins] += self.counts
        for weights, (peak_bins, extra_weights) in zip(hessians, self.excess):
            weights[bins] += self.counts
            weights[peak_bins] += extra_weights
        return total


def narrowest(numbers: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))), copy=False)
