"""Tests for scans, shuffles and generated code size in physical plans."""

import io
import re
from contextlib import redirect_stdout

import pytest

from demandcast.operators.deliveries import parse_lines
from demandcast.operators.panel import build_split_panel
from demandcast.operators.predictions import align_forecasts
from demandcast.plans.features import EarlyWindowContext
from demandcast.queries import encodings, features, forecasts
from demandcast.scale.skew import MIN_SHARD_ROWS_SETTING
from demandcast.sources.tables import read_table
from tests.helpers import get_executed_plan, reading, score_rows, settings, train_rows

HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_reference_day_scan_uses_predicate_pushdown_and_column_pruning(spark, folder):
    scans = [
        line
        for line in get_executed_plan(
            features.same_slot_lookup(spark, folder)
        ).splitlines()
        if "FileScan" in line
    ]
    assert any("EqualTo(day_no,48)" in scan for scan in scans)
    assert not any("landmarks" in scan for scan in scans)


@pytest.mark.parametrize(
    "query",
    [encodings.folds_shuffled, encodings.folds_stratified, encodings.folds_grouped],
)
def test_folds_are_assigned_without_a_shuffle(spark, folder, as_if_large, query):
    assert "hashpartitioning" not in get_executed_plan(query(spark, folder))


def test_multiple_forecasts_are_aligned_in_one_shuffle(spark, folder):
    forecasts = {
        name: read_table(spark, folder, f"{name}_preds")
        for name in ("anchor", "stack", "specialist")
    }
    assert get_executed_plan(align_forecasts(forecasts)).count("Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [forecasts.forecast_final, forecasts.tail_max_gap, forecasts.blend_saved_base],
)
def test_published_forecast_plan_has_no_csv_scan_or_shuffle(spark, folder, query):
    assert not re.search(
        "FileScan csv|Exchange", get_executed_plan(query(spark, folder))
    )


@pytest.mark.parametrize(
    ("query", "keys"),
    [
        (features.features_baseline, ["geohash"]),
        (features.features_advanced, ["geohash", "weather", "road_type"]),
    ],
)
def test_feature_tables_limit_panel_scans_and_use_one_salted_join_per_key(
    spark, folder, query, keys
):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, MIN_SHARD_ROWS_SETTING: 1}
    ):
        plan = get_executed_plan(query(spark, folder))
    assert re.findall(r"SortMergeJoin \[(\w+)#\d+, _shard", plan) == keys
    assert 0 < plan.count("train_panel.parquet") <= 4


def test_cell_skewed_only_in_score_split_is_salted(spark):
    context = EarlyWindowContext.learn(
        build_split_panel(train_rows(spark, reading(0.5)), "train")
    )
    with settings(spark, {MIN_SHARD_ROWS_SETTING: 10}):
        assert "_shard" in get_executed_plan(
            context.features(
                build_split_panel(score_rows(spark, *[reading()] * 100), "score")
            ).rows
        )


def parsed_deliveries(spark, folder):
    return parse_lines(read_table(spark, folder, "panel_lines"))


@pytest.mark.parametrize(
    "query",
    [
        features.features_advanced,
        features.features_early_window_rich,
        parsed_deliveries,
    ],
)
def test_wide_plans_stay_below_jit_huge_method_limit(spark, folder, query):
    df = query(spark, folder)
    df.toArrow()
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain_output.getvalue())))
        < HUGE_METHOD_LIMIT
    )
