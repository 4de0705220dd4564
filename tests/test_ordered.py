"""Tests for ordered target means accumulated across range partitions of the row permutation."""

import pytest

from demandcast.operators.ordered import (
    DEFAULT_PERMUTATION,
    label_without,
    ordered_column_name,
    build_ordered_means,
    with_ordered_means,
)
from demandcast.scale.skew import MAX_TASK_ROWS_SETTING
from tests.helpers import assert_same_table, get_executed_plan, settings

KEYS, HELD_OUT = ["hot", "rare"], [None, 1]


@pytest.fixture
def panel(spark):
    return spark.range(600).selectExpr(
        "if(id < 450, 'train', 'score') AS split",
        "id % 450 AS row_id",
        "if(id < 450, int(id % 3), NULL) AS fold",
        "id * 37 % 101 / 100D AS demand",
        "if(id % 10 = 0, NULL, 'sun') AS hot",
        "string(id * 7 % 500) AS rare",
    )


def test_partitioned_means_match_per_key_windows_without_exploding_rows(
    spark, panel, as_if_large
):
    mean_exprs = {}
    for fold in HELD_OUT:
        label = f"if(split = 'train', {label_without(fold)}, NULL)"
        for key in KEYS:
            preceding_frame = f"ORDER BY {DEFAULT_PERMUTATION.digest} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
            windows = (
                f"OVER (PARTITION BY {key})",
                f"OVER (PARTITION BY {key} {preceding_frame})",
            )
            full_mean, running_mean = (
                DEFAULT_PERMUTATION.mean(
                    f"coalesce(sum({label}) {window}, 0)", f"count({label}) {window}"
                )
                for window in windows
            )
            mean_exprs[ordered_column_name(key, fold)] = (
                f"if({label} IS NULL, {full_mean}, {running_mean})"
            )
    expected_df = panel.selectExpr(
        "split", "row_id", *(f"{expr} AS {name}" for name, expr in mean_exprs.items())
    )
    with settings(spark, {MAX_TASK_ROWS_SETTING: 400}):
        actual_df = with_ordered_means(panel, KEYS, HELD_OUT)
    assert "Generate" not in get_executed_plan(actual_df)
    assert_same_table(
        actual_df.select(*expected_df.columns).toArrow(), expected_df.toArrow()
    )


def test_duplicate_ids_share_means_and_empty_input_returns_no_rows(panel, as_if_large):
    duplicated_df = panel.union(panel)
    encoded_df = with_ordered_means(duplicated_df, KEYS)
    means_df = build_ordered_means(duplicated_df, KEYS)
    assert (encoded_df.count(), means_df.count()) == (1200, 600)
    assert_same_table(
        encoded_df.select(*means_df.columns).distinct().toArrow(), means_df.toArrow()
    )
    assert build_ordered_means(panel.filter("row_id < 0"), KEYS).isEmpty()
