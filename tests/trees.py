"""Reference implementations of exhaustive split search and tree traversal, written for clarity rather than speed."""

import numpy as np
import pandas as pd
import pytest


def leaf_score(samples, penalties):
    return max(abs(samples.residual.sum()) - penalties.l1, 0) ** 2 / (
        samples.weight.sum() + penalties.l2
    )


def leaf_value(samples, penalties):
    residual_sum = samples.residual.sum()
    return (
        np.sign(residual_sum)
        * max(abs(residual_sum) - penalties.l1, 0)
        / (samples.weight.sum() + penalties.l2)
    )


def find_best_split(samples, features, penalties, list_smaller):
    """Return the best split as (gain, feature, left values), or None if no valid split has a positive gain.

    ``samples`` must have a weighted ``residual`` column and a ``weight`` column.
    """
    candidates = []
    parent_score = leaf_score(samples, penalties)
    records = np.rec.fromarrays(
        [samples.residual, samples.weight], names=["residual", "weight"]
    )
    for feature in features:
        histogram = samples.groupby(feature)[["residual", "weight"]].sum()
        sorted_values = list(histogram.index)
        if samples[feature].dtype == object:
            sorted_values = [
                value
                for _, value in sorted(
                    zip((histogram.residual / histogram.weight).round(9), sorted_values)
                )
            ]
        ranks = pd.Index(sorted_values).get_indexer(samples[feature])
        for split_idx in range(1, len(sorted_values)):
            left = records[ranks < split_idx]
            right = records[ranks >= split_idx]
            if min(len(left), len(right)) >= penalties.min_leaf_rows:
                gain = (
                    leaf_score(left, penalties)
                    + leaf_score(right, penalties)
                    - parent_score
                )
                is_flipped = (
                    list_smaller
                    and samples[feature].dtype == object
                    and len(left) > len(right)
                )
                candidates.append(
                    (
                        gain,
                        feature,
                        (
                            sorted_values[split_idx:]
                            if is_flipped
                            else sorted_values[:split_idx]
                        ),
                    )
                )
    max_gain = max((gain for gain, *_ in candidates), default=0)
    return next(
        (
            split
            for split in candidates
            if split[0] >= max_gain - 1e-9 and split[0] > 1e-9
        ),
        None,
    )


def grow_best_first_tree(samples, features, leaves, penalties, list_smaller=False):
    """Grow a tree leaf-wise and return its nodes keyed by path.

    Categories with lower mean residuals go left. With ``list_smaller``, the side of a categorical split
    with fewer rows goes left instead.
    """
    node_samples = {"": samples}
    candidate_splits = {"": find_best_split(samples, features, penalties, list_smaller)}
    applied_splits = {}
    while len(applied_splits) + 1 < leaves and (
        gains := {path: split[0] for path, split in candidate_splits.items() if split}
    ):
        path = min(
            path for path, gain in gains.items() if gain >= max(gains.values()) - 1e-9
        )
        _, feature, left_values = applied_splits[path] = candidate_splits.pop(path)
        left_mask = node_samples[path][feature].isin(left_values)
        for child, subset in (
            (f"{path}L", node_samples[path][left_mask]),
            (f"{path}R", node_samples[path][~left_mask]),
        ):
            node_samples[child], candidate_splits[child] = subset, find_best_split(
                subset, features, penalties, list_smaller
            )
    return {
        path: {
            "n_rows": len(subset),
            "residual_sum": subset.residual.sum(),
            "value": leaf_value(subset, penalties),
        }
        | dict(
            zip(
                ("gain", "feature", "left"),
                applied_splits.get(path, (None, None, None)),
            )
        )
        for path, subset in node_samples.items()
    }


def assert_same_nodes(actual, expected, rate=1.0):
    """Assert that the rows of a node table match the output of ``grow_best_first_tree``."""
    assert sorted(node["path"] for node in actual) == sorted(expected)
    for node in actual:
        expected_node = expected[node["path"]] | {
            "value": rate * expected[node["path"]]["value"]
        }
        left_values = expected_node.pop("left")
        assert {name: node[name] for name in expected_node} == pytest.approx(
            expected_node, abs=1e-8
        )
        assert node["left_values"] == (
            left_values if left_values and isinstance(left_values[0], str) else None
        )


def predict_from_nodes(nodes, samples):
    """Traverse a single tree and return the leaf value for each row of a pandas DataFrame."""
    paths = np.full(len(samples), "", object)
    predictions = np.zeros(len(samples))
    for node in sorted(nodes, key=lambda node: node["path"]):
        node_mask = paths == node["path"]
        if node["feature"] is None:
            predictions[node_mask] = node["value"]
        else:
            values = samples[node["feature"]][node_mask]
            left_mask = (
                values <= node["threshold"]
                if node["left_values"] is None
                else values.isin(node["left_values"])
            )
            paths[node_mask] += np.where(left_mask, "L", "R")
    return predictions


def symmetric_leaf_indices(tree, samples):
    splits = enumerate(zip(tree["features"], tree["thresholds"]))
    return sum(
        (
            2**i * (samples[name].to_numpy() > threshold)
            for i, (name, threshold) in splits
        ),
        np.zeros(len(samples), int),
    )


def group_by_tree(trees):
    """Group the rows of an Arrow table by ``tree_no`` and return one list of dicts per tree."""
    rows_by_tree = {}
    for row in sorted(
        trees.to_pylist(), key=lambda row: (row["tree_no"], row.get("path"))
    ):
        rows_by_tree.setdefault(row["tree_no"], []).append(row)
    assert list(rows_by_tree) == list(range(len(rows_by_tree)))
    return list(rows_by_tree.values())
