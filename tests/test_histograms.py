"""Tests for per-task partial histograms, checked against per-bin reference sums."""

import gc
import pickle
import tracemalloc
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest

from demandcast.functions.losses import TAIL_WEIGHTS
from demandcast.models import histograms, leafwise, passes, symmetric
from demandcast.models.binning import HistogramLayout
from demandcast.models.blocks import Block, ModelSpec, BlockResiduals
from demandcast.models.histograms import HistogramRequest
from demandcast.models.settings import BoostingParams

BASE_PARAMS = BoostingParams(trees=1, rate=1.0, depth=2)
SPLIT_HISTOGRAM_REQUEST = HistogramRequest(
    symmetric.Tree((symmetric.Test(0, 0, 1.0),)), [0, 1]
)


def make_block(bin_counts, n_rows, seed=0):
    rng = np.random.default_rng(seed)
    zeros = np.zeros(n_rows, np.int8)
    codes = np.array(
        [rng.integers(0, n_bins, n_rows) for n_bins in bin_counts],
        np.min_scalar_type(max(bin_counts) - 1),
    )
    return Block(
        codes,
        np.zeros((1, n_rows)),
        rng.integers(0, 65, n_rows) / 64,
        zeros,
        zeros,
        zeros.astype(np.uint64),
    )


def compute_partial_histograms(blocks, bin_counts, params=BASE_PARAMS):
    spec = ModelSpec(
        params,
        None,
        HistogramLayout(
            np.arange(len(bin_counts)), np.array(bin_counts), len(bin_counts)
        ),
        slice(0, 1),
    )
    return list(
        passes._compute_partial_results(
            [(passes.BoostingState(spec, 1, []), SPLIT_HISTOGRAM_REQUEST)], 0, blocks
        )
    )


def assert_histogram_sums(
    partials, blocks, bin_counts, terms_fn=lambda demand: [demand, 1]
):
    codes = np.hstack([block.codes for block in blocks])
    demand = np.hstack([block.demand for block in blocks])
    for (_, histogram), node_mask in zip(
        partials, (codes[0] == 0, codes[0] > 0), strict=True
    ):
        expected = [
            np.hstack(
                [
                    np.bincount(column, node_mask * term, n_bins)
                    for column, n_bins in zip(codes, bin_counts)
                ]
            )
            for term in terms_fn(demand)
        ]
        np.testing.assert_array_equal(histogram.added_to(None), expected)


def test_high_cardinality_histogram_serializes_only_non_empty_bins():
    bin_counts = [2, 50_000]
    blocks = [make_block(bin_counts, 200, seed) for seed in range(3)]
    partials = compute_partial_histograms(blocks, bin_counts)
    assert_histogram_sums(partials, blocks, bin_counts)
    assert len(pickle.dumps(partials)) < 20_000


def test_empty_partition_yields_no_histograms():
    assert (
        compute_partial_histograms([], [2, 3], replace(BASE_PARAMS, ordered=True)) == []
    )


@pytest.fixture
def additions(monkeypatch):
    """Record the number of terms in each ``np.add.at`` call made by the histograms module."""
    counts = []

    def add_at(total, bins, terms):
        counts.append(len(bins))
        np.add.at(total, bins, terms)

    monkeypatch.setattr(
        histograms,
        "np",
        SimpleNamespace(**vars(np) | {"add": SimpleNamespace(at=add_at)}),
    )
    return counts


def test_sample_weights_need_extra_additions_only_for_peak_rows(additions):
    bin_counts = [200, 200, 200]
    block = make_block(bin_counts, 1000)
    partials = compute_partial_histograms(
        [block], bin_counts, replace(BASE_PARAMS, weights=TAIL_WEIGHTS)
    )
    assert_histogram_sums(
        partials,
        [block],
        bin_counts,
        lambda y: [y * TAIL_WEIGHTS.of(y), 1, TAIL_WEIGHTS.of(y)],
    )
    assert sum(additions) == 3 * (1000 + (block.demand >= TAIL_WEIGHTS.high).sum())


def test_low_cardinality_columns_are_bundled_to_reduce_additions(additions):
    bin_counts = [2, 32, 32, 3, 1, 32, 12, 32, 4]
    blocks = [make_block(bin_counts, n_rows, n_rows) for n_rows in (9000, 1000)]
    assert_histogram_sums(
        compute_partial_histograms(blocks, bin_counts), blocks, bin_counts
    )
    assert sum(additions) <= 4 * 10_000


@pytest.mark.parametrize("n_blocks", [2, 60])
def test_task_memory_is_bounded_by_one_block_and_one_histogram_set(n_blocks):
    bin_counts = [2, 50_000]
    split = leafwise.Split(0, 0, None, 2, np.zeros(2), 1.0)
    tree = leafwise.Tree({"": split}, values={"": 0.0, "L": -0.5, "R": 0.5})
    spec = ModelSpec(
        replace(BASE_PARAMS, depth=None, leaves=3),
        None,
        HistogramLayout(np.arange(2), np.array(bin_counts), 1),
        slice(0, 1),
    )
    requests = [
        (passes.BoostingState(spec, 1, [tree]), HistogramRequest(tree, ["L", "R"]))
    ]
    gc.disable()
    tracemalloc.start()
    try:
        assert (
            sum(
                1
                for _ in passes._compute_partial_results(
                    requests, 0, (make_block(bin_counts, 500) for _ in range(n_blocks))
                )
            )
            == 2
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.enable()
    assert peak_bytes < 5.5e6


def test_weighted_bins_without_peaks_serialize_in_under_12_bytes_each():
    bin_counts = [2, 50_000]
    block = make_block(bin_counts, 5000)
    block = replace(block, demand=np.where(np.arange(5000) < 50, 1, block.demand / 2))
    partials = compute_partial_histograms(
        [block], bin_counts, replace(BASE_PARAMS, weights=TAIL_WEIGHTS)
    )
    assert_histogram_sums(
        partials,
        [block],
        bin_counts,
        lambda y: [y * TAIL_WEIGHTS.of(y), 1, TAIL_WEIGHTS.of(y)],
    )
    assert len(pickle.dumps(partials)) < 12 * 5000


def test_result_size_is_bounded_by_node_row_counts():
    bin_counts = [2, 50_000]
    blocks = [make_block(bin_counts, 1000, seed) for seed in range(4)]
    n_rows = np.bincount(np.hstack([block.codes[0] for block in blocks])).tolist()
    spec = ModelSpec(
        BASE_PARAMS,
        None,
        HistogramLayout(np.arange(2), np.array(bin_counts), 2),
        slice(0, 1),
    )
    max_bytes = passes._estimate_max_result_bytes(
        [
            (
                passes.BoostingState(spec, 1, []),
                replace(SPLIT_HISTOGRAM_REQUEST, n_rows=n_rows),
            )
        ],
        len(blocks),
    )
    assert (
        sum(
            len(pickle.dumps(compute_partial_histograms([block], bin_counts)))
            for block in blocks
        )
        <= max_bytes
        < 100_000
    )


@pytest.mark.parametrize("count", [0, 1, 2, 1024, 3000])
def test_categories_are_stably_sorted_by_column_then_mean(count):
    rng = np.random.default_rng(count)
    column_ids = np.sort(rng.integers(30, 34, count))
    means = rng.integers(0, 9, count) * rng.choice([-0.1, 0.1], count)
    np.testing.assert_array_equal(
        leafwise._argsort_within_groups(column_ids, means),
        np.lexsort((means, column_ids)),
    )


def test_small_node_bundles_bins_only_for_its_own_rows():
    bin_counts = [2, 3, 4]
    row_indices = np.arange(0, 200_000, 1000)
    block = make_block(bin_counts, 200_000)
    accumulator = histograms.HistogramAccumulator()
    sample = BlockResiduals(
        block,
        ModelSpec(
            BASE_PARAMS,
            None,
            HistogramLayout(np.arange(3), np.array(bin_counts), 3),
            slice(0, 1),
        ),
    ).draw
    tracemalloc.start()
    try:
        accumulator.add(
            sample.layout,
            1,
            block.codes,
            (row_indices, np.zeros_like(row_indices)),
            sample.terms,
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    ((residuals, _),) = accumulator.by_node()
    expected = np.hstack(
        [
            np.bincount(column[row_indices], block.demand[row_indices])
            for column in block.codes
        ]
    )
    np.testing.assert_array_equal(residuals, expected)
    assert peak_bytes < 100_000


@pytest.mark.parametrize("n_blocks", [2, 60])
def test_task_holds_one_sampled_block_and_does_not_copy_histograms(n_blocks):
    bin_counts = [2, 2, 2, 2, 50_000]
    tree = symmetric.Tree(tuple(symmetric.Test(column, 0, 1.0) for column in range(4)))
    state = passes.BoostingState(
        ModelSpec(
            BASE_PARAMS,
            None,
            HistogramLayout(np.arange(5), np.array(bin_counts), 4),
            slice(0, 1),
        ),
        1,
        [],
    )
    sampled_blocks = (
        passes._sample_block([state], make_block(bin_counts, 5000))
        for _ in range(n_blocks)
    )
    gc.disable()
    tracemalloc.start()
    try:
        assert (
            sum(
                1
                for _ in passes._compute_partial_results(
                    [(state, HistogramRequest(tree, list(range(16))))],
                    0,
                    sampled_blocks,
                )
            )
            == 16
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.enable()
    assert peak_bytes < 1.2 * 16 * sum(bin_counts) * np.dtype(complex).itemsize
