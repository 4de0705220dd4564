"""Test that numeric features reach Python tasks in a few Arrow columns, regardless of the feature count."""

import numpy as np
import pytest

from demandcast.models.binning import Binning
from demandcast.models.blocks import Block, ModelSpec
from demandcast.models.passes import build_blocks
from demandcast.models.settings import QUICK
from demandcast.operators.ordered import with_ordered_means
from demandcast.scale.workers import ship_library
from tests.helpers import get_executed_plan

NUMERIC_COLUMNS = [f"x{i}" for i in range(12)]


@pytest.fixture
def wide_rows(spark):
    ship_library(spark)
    numeric_exprs = [
        f"double(id % {i + 2}) AS {name}" for i, name in enumerate(NUMERIC_COLUMNS)
    ]
    base_exprs = [
        "'train' AS split",
        "id AS row_id",
        "0 AS fold",
        "double(id) AS demand",
        "string(id % 2) AS kind",
    ]
    return lambda n_rows: spark.range(n_rows, numPartitions=1).selectExpr(
        *base_exprs, *numeric_exprs
    )


def test_numeric_features_are_sketched_and_binned_from_one_column(
    wide_rows, monkeypatch
):
    df, column_counts = wide_rows(70_000), []
    map_in_arrow = type(df).mapInArrow

    def record_column_count(input_df, *args):
        column_counts.append(len(input_df.columns))
        return map_in_arrow(input_df, *args)

    monkeypatch.setattr(type(df), "mapInArrow", record_column_count)
    binning = Binning.learn(df, NUMERIC_COLUMNS, {"kind": ["0", "1"]}, 32)
    blocks = build_blocks(
        df,
        binning,
        [ModelSpec(QUICK.sampled, None, binning.layout(binning.bins), slice(0, 1))],
    )
    blocks = list(Block.read(blocks.toArrow().to_batches()))
    ids = np.hstack([block.demand for block in blocks])
    assert sorted(ids) == list(range(70_000))
    expected = [ids % divisor for divisor in (*range(2, 14), 2)]
    np.testing.assert_array_equal(
        np.hstack([block.codes for block in blocks]), expected
    )
    assert column_counts == [1, 6]


def test_ordered_means_pass_through_numeric_features_in_one_column(wide_rows):
    df = wide_rows(30).selectExpr(
        "*", "array(NULL, double('nan'), -1e300)[int(row_id % 3)] AS `odd.one`"
    )
    result_df = with_ordered_means(df, ["kind"])
    assert result_df.dtypes == [*df.dtypes, ("kind_ordered", "double")]
    assert sorted(map(repr, result_df.drop("kind_ordered").collect())) == sorted(
        map(repr, df.collect())
    )
    (cogroup_node,) = {
        line
        for line in get_executed_plan(result_df).splitlines()
        if "FlatMapCoGroupsInArrow" in line
    }
    assert "x0#" not in cogroup_node
