"""Tests for the jobs that publish trees as tables, checked against pandas reference implementations."""

from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest

from demandcast.models.exact_tree import exact_tree
from demandcast.models.penalties import Regularization
from demandcast.models.settings import FULL
from demandcast.operators.ordered import build_ordered_means
from demandcast.sources.csv_files import read_forecast
from demandcast.sources.tables import read_table
from tests.helpers import to_indexed_pandas, collect_sorted, column, make_df
from tests.test_boosting import FEATURES, NUMBERS, make_training_data, make_noisy_rows
from tests.trees import assert_same_nodes, grow_best_first_tree

REDUCED_CONFIG = replace(
    FULL, sampled=replace(FULL.sampled, trees=60), early=replace(FULL.early, trees=100)
)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_exact_tree_matches_reference_with_distributed_sort(spark, as_if_large):
    train_pdf = make_noisy_rows()
    regularization = Regularization(l2=1, l1=0.5, min_leaf_rows=15)
    nodes_df = exact_tree(
        make_training_data(spark, train_pdf).rows,
        "demand - 0.4",
        NUMBERS,
        ["weather"],
        5,
        regularization,
    )
    residuals_pdf = train_pdf.assign(residual=train_pdf.demand - 0.4, weight=1)
    assert_same_nodes(
        nodes_df.toArrow().to_pylist(),
        grow_best_first_tree(residuals_pdf, FEATURES, 5, regularization),
    )


def test_exact_tree_breaks_ties_by_path_feature_and_threshold(spark):
    samples = [
        (0, 0, 3.0),
        (0, 1, 4.0),
        (0, 2, 3.0),
        (1, 0, -3.0),
        (1, 1, -4.0),
        (1, 2, -3.0),
        (1, 2, None),
    ]
    rows = [
        (row_id, side, step, step, label)
        for row_id, (side, step, label) in enumerate(samples)
    ]
    df = make_df(spark, "row_id long, side int, step int, twin int, label double", rows)
    fit_tree = partial(
        exact_tree, target="label", categories=[], leaves=3, penalties=Regularization()
    )
    splits_df = (
        fit_tree(df, numbers=["side", "twin", "step"])
        .where("gain > 0")
        .select("path", "feature", "threshold")
    )
    assert collect_sorted(splits_df) == [("", "side", 0.0), ("L", "twin", 0.0)]
    assert collect_sorted(fit_tree(df.where("false"), numbers=["side"])) == [
        ("", None, None, None, 0, 0.0, 0.0, None)
    ]


def test_label_change_affects_ordered_means_of_later_rows_only(spark, as_if_large):
    train_df = make_training_data(spark, make_noisy_rows(60).assign(weather="sun")).rows
    ordered_ids = column(
        train_df.selectExpr("row_id", "md5(concat('2026:', row_id)) AS digest"),
        "row_id",
        by="digest",
    )
    modified_df = train_df.selectExpr(
        "split",
        "row_id",
        "fold",
        "weather",
        f"demand + int(row_id = {ordered_ids[40]}) AS demand",
    )
    before, after = (
        to_indexed_pandas(
            build_ordered_means(df, ["weather"], [None, ordered_ids[40] % 3])
            .drop("split")
            .toArrow()
        ).loc[ordered_ids]
        for df in (train_df, modified_df)
    )
    changed_with_all_folds, changed_with_fold_held_out = (
        (after - before).abs() > 1e-12
    ).T.to_numpy()
    assert list(changed_with_all_folds) == [False] * 41 + [True] * 19
    assert not changed_with_fold_held_out.any()
