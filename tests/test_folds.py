"""Tests that fold assignment is balanced, deterministic and independent of partitioning."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from demandcast.operators.folds import (
    split_fold,
    with_grouped_folds,
    with_shuffled_folds,
    with_stratified_folds,
)
from demandcast.queries.encodings import (
    fold_balance,
    folds_grouped,
    folds_shuffled,
    folds_stratified,
)
from tests.helpers import collect_sorted, column, forecast, make_df, run_sql


def spread(folds):
    sizes = Counter(folds)
    assert set(sizes) <= set(range(5))
    return max(sizes.values()) - min(sizes[fold] for fold in range(5))


def assert_groups_intact_and_balanced(df):
    cell_counts = df.groupBy("geohash", "fold").count().collect()
    assert len(cell_counts) == len({cell for cell, _, _ in cell_counts})
    group_sizes = defaultdict(list)
    for _, fold, count in cell_counts:
        group_sizes[fold].append(count)
    assert len(group_sizes) == min(5, len(cell_counts))
    min_fold_size = min(sum(group_sizes.get(fold, [])) for fold in range(5))
    total = sum(count for *_, count in cell_counts)
    assert all(
        sum(counts) - min_fold_size <= max(min(counts), 0.01 * total)
        for counts in group_sizes.values()
    )


@pytest.mark.parametrize("count", [1, 3, 5, 1003, 3_000_001])
def test_shuffled_fold_sizes_differ_by_at_most_one_row(spark, count):
    df = with_shuffled_folds(
        spark.range(count).selectExpr("id * 5 - 7 AS row_id", "0.5D AS demand")
    )
    assert spread(dict(df.groupBy("fold").count().collect())) <= 1


def test_shuffled_folds_depend_on_seed_but_not_partitioning(spark):
    df = forecast(spark, np.linspace(0, 1, 2000).tolist())
    folds = column(with_shuffled_folds(df), "fold")
    assert column(with_shuffled_folds(df.repartition(7)), "fold") == folds
    assert (
        np.mean(np.equal(column(with_shuffled_folds(df, seed=1), "fold"), folds)) < 0.3
    )
    assert abs(np.corrcoef(folds, range(2000))[0, 1]) < 0.1
    assert abs(np.corrcoef(folds[1:], folds[:-1])[0, 1]) < 0.1


def test_rare_strata_are_balanced_and_unlabelled_rows_get_null_fold(spark):
    folds = column(
        with_stratified_folds(
            forecast(spark, [0.01] * 101 + [0.5] * 7 + [1.0] * 3 + [None] * 2)
        ),
        "fold",
    )
    assert max(spread(folds[:101]), spread(folds[101:108]), spread(folds[108:111])) <= 1
    assert folds[111:] == [None, None]


def test_fold_assignment_handles_empty_input(spark):
    empty_df = make_df(spark, "row_id long, geohash string, demand double", [])
    for assign_folds in (
        with_shuffled_folds,
        with_stratified_folds,
        with_grouped_folds,
    ):
        assert assign_folds(empty_df).count() == 0


def test_each_row_is_in_one_validation_set_and_four_training_sets(spark):
    df = with_shuffled_folds(forecast(spark, [0.1] * 23))
    splits = [
        [column(split_df, "row_id") for split_df in split_fold(df, fold)]
        for fold in range(5)
    ]
    assert all(
        sorted(training + validation) == list(range(23))
        for training, validation in splits
    )
    assert sorted(row_id for _, validation in splits for row_id in validation) == list(
        range(23)
    )


@pytest.mark.parametrize(
    "sizes",
    [
        [3, 1],
        [1] * 5,
        [900, 1, 1, 1, 1, 1],
        [50, 40, 30, 30, 20, 20, 9, 1],
        [20_000, *random.Random(6).choices(range(1, 30), k=3000)],
    ],
    ids=len,
)
def test_grouped_folds_keep_cells_intact_and_balance_row_counts(spark, sizes):
    cells_df = make_df(
        spark,
        "geohash string, n int",
        [(f"c{i}", size) for i, size in enumerate(sizes)],
    )
    df = cells_df.selectExpr("geohash", "explode(sequence(1, n)) AS copy")
    assert_groups_intact_and_balanced(with_grouped_folds(df))
    baseline_df, repartitioned_df = (
        with_grouped_folds(input_df).where("copy = 1")
        for input_df in (df, df.repartition(5))
    )
    assert collect_sorted(baseline_df) == collect_sorted(repartitioned_df)


def test_fold_queries_produce_balanced_folds_on_full_panel(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert spread(column(folds_shuffled(spark, data_dir), "fold")) <= 1
    stratified = folds_stratified(spark, data_dir).collect()
    assert all(
        spread(row.fold for row in stratified if row.demand_bin == stratum) <= 1
        for stratum in range(6)
    )
    assert_groups_intact_and_balanced(folds_grouped(spark, data_dir))


def test_fold_balance_reports_row_and_cell_counts_per_scheme(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    counts_sql = "SELECT count(*), count(DISTINCT geohash), count(*) FILTER (demand >= 0.99) FROM train_panel"
    n_rows, n_cells, n_extreme = run_sql(counts_sql, data_dir).to_pylist()[0].values()
    totals = fold_balance(spark, data_dir).toArrow().to_pandas().groupby("scheme").sum()
    assert (totals.n_rows.tolist(), totals.n_extreme.tolist()) == (
        [n_rows] * 3,
        [n_extreme] * 3,
    )
    assert totals.n_cells["grouped"] == n_cells < totals.n_cells["shuffled"]
