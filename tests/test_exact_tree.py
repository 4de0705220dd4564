"""Tests for the join strategy that routes rows to child nodes in an exact tree."""

import pytest

from demandcast.models import exact_tree as trees
from demandcast.models.penalties import Regularization
from tests.helpers import settings
from tests.test_boosting import FEATURES, NUMBERS, make_training_data, make_noisy_rows
from tests.trees import assert_same_nodes, grow_best_first_tree


@pytest.mark.parametrize(("limit", "is_shuffled"), [(1000, False), (1, True)])
def test_rows_are_shuffled_only_when_broadcast_limit_is_exceeded(
    spark, as_if_large, monkeypatch, limit, is_shuffled
):
    pdf = make_noisy_rows()
    penalties = Regularization(l2=1, l1=0.5, min_leaf_rows=15)
    shuffled_row_counts = []
    original_join = trees.balanced_join

    def spy_join(df, *args):
        shuffled_row_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(trees, "balanced_join", spy_join)
    with settings(spark, {trees.MAX_BROADCAST_VALUES_SETTING: limit}):
        nodes_df = trees.exact_tree(
            make_training_data(spark, pdf).rows,
            "demand - 0.4",
            NUMBERS,
            ["weather"],
            5,
            penalties,
        )
    targets = pdf.assign(residual=pdf.demand - 0.4, weight=1)
    assert_same_nodes(
        nodes_df.toArrow().to_pylist(),
        grow_best_first_tree(targets, FEATURES, 5, penalties),
    )
    assert any(shuffled_row_counts) == is_shuffled
