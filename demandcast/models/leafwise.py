"""Leaf-wise trees: the leaf with the highest gain is split next, on a numeric threshold or a set of category values.

A node is identified by its *path*, the ``L`` and ``R`` branches taken from the root. A model is a table of nodes.
"""

from __future__ import annotations

import heapq
from collections.abc import Generator, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np

from demandcast.models.binning import HistogramLayout
from demandcast.models.histograms import BinCodes, HistogramRequest, narrowest
from demandcast.models.penalties import (
    CURVATURE,
    GAIN_TOLERANCE,
    NO_REGULARIZATION,
    RESIDUAL,
    ROWS,
    Regularization,
)
from demandcast.models.settings import BoostingParams

COLUMNS = (
    "path string, feature string, threshold double, left_values array<string>,"
    " n_rows bigint, residual_sum double, value double, gain double"
)
# Each tree takes about 20 scans and starts by re-evaluating all trees grown since the last checkpoint.
TREES_PER_CHECKPOINT = 3
# Category values whose mean residuals are equal to this many decimals are ordered lexicographically.
MEAN_DECIMALS = 9


@dataclass(frozen=True, slots=True)
class Split:
    """A split on ``column``. Bins up to ``last_bin`` (numeric) or in ``left_bins`` (categorical) go left.

    ``n_bins`` is the column's total number of bins.
    """

    column: int
    last_bin: int | None
    left_bins: np.ndarray | None
    n_bins: int
    left_sums: np.ndarray
    gain: float

    def goes_left(self, codes: np.ndarray) -> np.ndarray:
        return (
            codes <= self.last_bin
            if self.left_bins is None
            else is_in_set(codes, self.left_bins, self.n_bins)
        )


@dataclass(frozen=True)
class Tree:
    """A tree's splits, node sums and node values, keyed by path."""

    splits: Mapping[str, Split]
    sums: Mapping[str, np.ndarray] = field(default_factory=dict)
    values: Mapping[str, float] = field(default_factory=dict)

    def locate(
        self, codes: BinCodes, rows_by_path: dict[str, np.ndarray], paths: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the rows in the given nodes, and each row's node as an index into ``paths``.

        ``rows_by_path`` must contain the root's rows, and caches those of the other nodes as they are computed.
        """
        node_rows = [self._rows_in(path, codes, rows_by_path) for path in paths]
        return np.concatenate(node_rows), np.repeat(
            np.arange(len(paths)), list(map(len, node_rows))
        )

    def _rows_in(
        self, path: str, codes: BinCodes, rows_by_path: dict[str, np.ndarray]
    ) -> np.ndarray:
        # A recursive nested function would create a reference cycle and keep the block in memory after processing.
        if path not in rows_by_path:
            parent = path[:-1]
            rows = self._rows_in(parent, codes, rows_by_path)
            split = self.splits[parent]
            is_left = split.goes_left(codes[split.column].take(rows, mode="wrap"))
            rows_by_path[f"{parent}L"], rows_by_path[f"{parent}R"] = rows.compress(
                is_left
            ), rows.compress(~is_left)
        return rows_by_path[path]

    def steps(self, codes: np.ndarray) -> np.ndarray:
        """Return this tree's contribution to each row's prediction."""
        leaves = [path for path in self.values if path not in self.splits]
        contributions = np.empty(codes.shape[1])
        rows, leaf_indices = self.locate(
            codes, {"": np.arange(len(contributions))}, leaves
        )
        contributions[rows] = np.take(
            [self.values[path] for path in leaves], leaf_indices
        )
        return contributions

    def table_rows(
        self, number: int, features: Mapping[int, tuple[str, Sequence]]
    ) -> Iterator[dict]:
        """Yield one model table row per node. ``features`` maps each column to its feature name and bin values."""
        for path, value in sorted(self.values.items()):
            sums = self.sums[path].tolist()
            node = {"path": path, "n_rows": int(sums[ROWS]), "value": value}
            node["residual_sum"] = sums[RESIDUAL] if number else None
            if split := self.splits.get(path):
                (node["feature"], bin_values), node["gain"] = (
                    features[split.column],
                    split.gain,
                )
                if split.left_bins is None:
                    node["threshold"] = bin_values[split.last_bin]
                else:
                    node["left_values"] = [
                        bin_values[code] for code in split.left_bins.tolist()
                    ]
            yield node


def constant(totals: Sequence[np.ndarray]) -> Tree:
    """Return a single-leaf tree that predicts the mean label."""
    sums = totals[-1][:, 0]
    return Tree({}, {"": sums}, {"": float(NO_REGULARIZATION.value(sums))})


def grow(
    root: np.ndarray, layout: HistogramLayout, params: BoostingParams
) -> Generator[HistogramRequest, Sequence[np.ndarray], Tree]:
    """Grow a tree from its root histogram, yielding requests for any further histograms.

    Splitting one leaf at a time would cost one scan per leaf. Instead, each scan speculatively expands every node that
    best-first growth would split given the gains known so far. Splits later displaced by better, deeper ones are
    pruned, which gives exactly the best-first tree in about one scan per level. Only the smaller child is scanned if
    the parent's histogram is still available; its sibling is derived by histogram subtraction.
    """
    penalties, sums, histograms = params.penalties, {"": layout.total(root)}, {"": root}
    splits, gains, unexpanded = {}, {}, {}
    while histograms:
        for path, histogram in histograms.items():
            if split := find_best_split(histogram, sums[path], layout, penalties):
                splits[path], gains[path] = split, split.gain
                sums[f"{path}L"], sums[f"{path}R"] = (
                    split.left_sums,
                    sums[path] - split.left_sums,
                )
                smaller, larger = sorted(
                    (f"{path}L", f"{path}R"), key=lambda child: sums[child][ROWS]
                )
                if sums[larger][ROWS] >= 2 * penalties.min_leaf_rows:
                    unexpanded[path] = smaller, larger

        selected = select_splits_best_first(gains, params.leaves)
        to_expand = {
            path: unexpanded.pop(path)
            for path in selected[: params.leaves - 2]
            if path in unexpanded
        }
        to_scan = [
            child
            for path, children in to_expand.items()
            for child in (children[:1] if path in histograms else children)
        ]
        ancestor_splits = {
            path[:depth]: splits[path[:depth]]
            for path in to_scan
            for depth in range(len(path))
        }
        request = HistogramRequest(
            Tree(ancestor_splits),
            to_scan,
            [float(sums[path][ROWS]) for path in to_scan],
        )
        scanned = dict(zip(to_scan, (yield request))) if to_scan else {}
        histograms = scanned | {
            larger: np.subtract(
                histograms[path], scanned[smaller], out=histograms[path]
            )
            for path, (smaller, larger) in to_expand.items()
            if larger not in scanned
        }

    final_sums = {path: sums[path] for path in list_node_paths(selected)}
    values = params.rate * penalties.value(np.column_stack(list(final_sums.values())))
    return Tree(
        {path: splits[path] for path in selected},
        final_sums,
        dict(zip(final_sums, values.tolist())),
    )


def find_best_split(
    histogram: np.ndarray,
    total: np.ndarray,
    layout: HistogramLayout,
    penalties: Regularization,
) -> Split | None:
    """Return a node's highest-gain split, if any. Ties go to the first column, then the shortest prefix of bins.

    The optimal subset of a categorical feature's values is a prefix once they are sorted by mean residual in the node
    (Fisher, 1958), so one cumulative sum over the non-empty bins covers both numeric and categorical columns.
    The subset with fewer rows goes left, so that values unseen in this node go right with the majority.
    """
    if total[ROWS] < 2 * penalties.min_leaf_rows:
        return None
    bins = np.flatnonzero(histogram[ROWS] > 0)
    bin_features = layout.owners.take(bins)
    categorical = slice(bin_features.searchsorted(layout.n_numbers), None)
    category_sums = histogram.take(bins[categorical], axis=1)
    means = (category_sums[RESIDUAL] / category_sums[CURVATURE]).round(MEAN_DECIMALS)
    bins[categorical] = bins[categorical].take(
        _argsort_within_groups(bin_features[categorical], means)
    )

    left = histogram.take(bins, axis=1)
    feature_starts = bins.searchsorted(layout.starts)
    left[:, feature_starts[1:]] -= total[:, None]
    left = left.cumsum(axis=1)
    right = total[:, None] - left
    scores = penalties.score(left) + penalties.score(right)
    scores *= np.minimum(left[ROWS], right[ROWS]) >= penalties.min_leaf_rows
    best = int((scores >= scores.max() - GAIN_TOLERANCE).argmax())
    gain = float(scores[best] - penalties.score(total))
    feature_idx = bin_features[best]
    if gain <= GAIN_TOLERANCE:
        return None
    codes = bins[bin_features == feature_idx] - layout.starts[feature_idx]
    prefix_len = best + 1 - feature_starts[feature_idx]
    if feature_idx < layout.n_numbers:
        last_bin = int(codes[prefix_len - 1])
        left_bins = None
        child_sums = left
    elif left[ROWS, best] <= right[ROWS, best]:
        last_bin = None
        left_bins = narrowest(codes[:prefix_len])
        child_sums = left
    else:
        last_bin = None
        left_bins = narrowest(codes[prefix_len:])
        child_sums = right
    return Split(
        int(layout.columns[feature_idx]),
        last_bin,
        left_bins,
        int(layout.sizes[feature_idx]),
        child_sums[:, best].copy(),
        gain,
    )


def _argsort_within_groups(group_ids: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Return a stable argsort by group and mean, using two vectorised sorts that are much faster than a stable one."""
    count, order = len(means), means.argsort()
    sorted_means = means.take(order)
    keys = group_ids.take(order) * count
    keys[1:] += (sorted_means[1:] > sorted_means[:-1]).cumsum()
    index_bits = count.bit_length()
    return np.sort(keys << index_bits | order) & (2**index_bits - 1)


def select_splits_best_first(gains: Mapping[str, float], leaves: int) -> list[str]:
    """Return the paths to split in best-first order, given each splittable node's gain. Ties are broken by path."""
    selected = []
    queue = [(-gains[""], "")] if "" in gains else []
    while queue and len(selected) + 1 < leaves:
        tied = [heapq.heappop(queue)]
        while queue and queue[0][0] <= tied[0][0] + GAIN_TOLERANCE:
            tied.append(heapq.heappop(queue))
        best_path, *other_paths = sorted(path for _, path in tied)
        selected.append(best_path)
        for path in (*other_paths, f"{best_path}L", f"{best_path}R"):
            if path in gains:
                heapq.heappush(queue, (-gains[path], path))
    return selected


def list_node_paths(split_paths: Sequence[str]) -> list[str]:
    """Return the root path followed by the paths of both children of each split node."""
    return ["", *(path + branch for path in split_paths for branch in "LR")]


def is_in_set(codes: np.ndarray, members: np.ndarray, n_codes: int) -> np.ndarray:
    is_member = np.zeros(n_codes, bool)
    is_member[members] = True
    return is_member.take(codes)
