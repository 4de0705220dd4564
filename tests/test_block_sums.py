"""Test the aggregates that a task computes from a single block."""

import pickle
from dataclasses import replace

import numpy as np
import pytest

from demandcast.models import symmetric
from demandcast.models.binning import HistogramLayout
from demandcast.models.blocks import ORDERED_STAGES, Block, ModelSpec, BlockResiduals
from demandcast.models.settings import QUICK


@pytest.mark.parametrize(
    "model", [QUICK.stopped, QUICK.weighted], ids=["plain", "weighted"]
)
def test_ordered_histograms_do_not_apply_new_trees_to_every_stage(monkeypatch, model):
    rng, n_rows = np.random.default_rng(1), 500
    block = Block(
        codes=rng.integers(0, 4, (3, n_rows), np.uint8),
        so_far=rng.random((ORDERED_STAGES, n_rows)),
        demand=rng.random(n_rows),
        fold=rng.integers(0, 5, n_rows, np.int32),
        stage=rng.integers(0, ORDERED_STAGES, n_rows, np.int8),
        luck=rng.integers(0, 2**63, n_rows, np.uint64),
    )
    spec = ModelSpec(
        model,
        0,
        HistogramLayout(np.arange(3), np.full(3, 4), 3),
        slice(0, ORDERED_STAGES),
    )
    splits = [(symmetric.Test(column, 1, 1.0),) for column in range(3)]
    trees = [
        symmetric.Tree(split, None, rng.random((ORDERED_STAGES, 2))) for split in splits
    ]
    updated_block = replace(
        block, so_far=sum((tree.steps(block.codes) for tree in trees), block.so_far)
    )
    expected = BlockResiduals(updated_block, spec).after(4, []).losses_and_root()

    monkeypatch.delattr(symmetric.Tree, "steps")
    for actual_sums, expected_sums in zip(
        BlockResiduals(block, spec).after(1, trees).losses_and_root(),
        expected,
        strict=True,
    ):
        np.testing.assert_array_equal(actual_sums, expected_sums)


@pytest.mark.parametrize(
    "model", [QUICK.stopped, QUICK.weighted], ids=["plain", "weighted"]
)
def test_ordered_leaf_sums_apply_new_trees_only_to_stage_training_rows(
    monkeypatch, model
):
    rng, n_rows = np.random.default_rng(2), 500
    codes = rng.integers(0, 4, (3, n_rows), np.uint8)
    stage = rng.integers(1, ORDERED_STAGES, n_rows, np.int8)
    demand = rng.random(n_rows)
    fold = rng.integers(0, 5, n_rows, np.int32)
    block = Block(
        codes,
        rng.random((ORDERED_STAGES, n_rows)),
        demand,
        fold,
        stage,
        np.zeros(n_rows, np.uint64),
    )
    spec = ModelSpec(
        model,
        0,
        HistogramLayout(np.arange(3), np.full(3, 4), 3),
        slice(0, ORDERED_STAGES),
    )
    splits = [(symmetric.Test(column, 1, 1.0),) for column in range(3)]
    *trees, current_tree = (
        symmetric.Tree(split, None, rng.random((ORDERED_STAGES, 2))) for split in splits
    )
    predictions = sum((tree.steps(codes) for tree in trees), block.so_far)
    weights = [model.weights.of(demand)] if model.weights else []

    monkeypatch.delattr(symmetric.Tree, "steps")
    actual = BlockResiduals(block, spec).after(1, trees).leaf_sums(current_tree)
    for max_stage, sums in zip(range(ORDERED_STAGES), actual, strict=True):
        terms = [
            np.prod([demand - predictions[max_stage], *weights], axis=0),
            1,
            *weights,
        ]
        expected = [
            np.bincount(codes[2] > 1, ((fold != 0) & (stage <= max_stage)) * term)
            for term in terms
        ]
        np.testing.assert_allclose(sums, expected, rtol=0, atol=n_rows / 2**33)


@pytest.mark.parametrize(
    "model", [QUICK.weighted, QUICK.specialist], ids=["weighted", "specialist"]
)
def test_sample_stores_weights_only_for_peak_rows(model):
    n_rows = 10_000
    model = replace(model, ordered=False)
    demand = np.where(np.arange(n_rows) % 100 == 0, 1.0, 0.25)
    zeros = np.zeros(n_rows, np.uint8)
    block = Block(zeros[None], np.zeros((1, n_rows)), demand, zeros, zeros, zeros)
    sample = BlockResiduals(
        block,
        ModelSpec(
            model, None, HistogramLayout(np.arange(1), np.ones(1, int), 1), slice(0, 1)
        ),
    ).draw
    assert len(pickle.dumps(sample)) < 11 * n_rows
    peak_weight = 3 if model.loss else 12.5
    assert sample.losses_and_root()[1].ravel().tolist() == [
        9900 * 0.25 + 100 * peak_weight,
        n_rows,
        9900 + 100 * peak_weight,
    ]
