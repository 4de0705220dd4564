"""Tests for forecast blending and peak correction using worked examples."""

import numpy as np
import pytest

from demandcast.operators import blending, peaks
from demandcast.operators.panel import build_panel
from demandcast.operators.predictions import align_forecasts
from demandcast.queries import forecasts
from demandcast.queries.inputs_sql import CANDIDATE_VALUES_CTE, specialist_pairs_cte
from demandcast.sources.schemas import PREDICTIONS
from tests.helpers import (
    FAR_CELL,
    NAN,
    collect_sorted,
    column,
    forecast,
    make_df,
    reading,
    run_sql,
    score_rows,
    train_rows,
)


def test_align_forecasts_matches_on_id_and_drops_duplicates_and_missing_values(spark):
    first_df = make_df(
        spark, PREDICTIONS, [(3, 0.3), (1, 0.1), (1, 0.1), (2, NAN), (4, 0.4), (5, 0.5)]
    )
    second_df = make_df(
        spark, PREDICTIONS, [(1, 1.1), (2, 1.2), (3, 1.3), (4, None), (6, 1.6)]
    )
    assert collect_sorted(align_forecasts({"a": first_df, "b": second_df})) == [
        (1, 0.1, 1.1),
        (3, 0.3, 1.3),
    ]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (peaks.PeakRule(), [0.2, 0.5, 0.7, 0.97]),
        (peaks.PeakRule(gap=0.3), [0.2, 0.873, 0.7, 0.8]),
        (peaks.PeakRule(saturate_from=0.9), [0.2, 1.0, 0.7, 1.0]),
        (peaks.PeakRule(quantile=0.0, coefficient=1.0), [0.2, 0.9, 0.7, 1.0]),
    ],
)
def test_peak_rules(spark, rule, expected):
    base = [0.2, 0.5, 0.7, 0.8]
    aligned_df = align_forecasts(
        {
            "base": forecast(spark, base),
            "specialist": forecast(spark, [0.1, 0.9, 0.6, 1.0]),
        }
    )
    corrected_df = peaks.correct_peaks(aligned_df, rule)
    assert column(corrected_df, "demand") == pytest.approx(expected)
    assert column(corrected_df, "changed") == [
        before != after for before, after in zip(base, expected)
    ]


def test_second_boost_threshold_applies_to_already_boosted_value(spark):
    values = [step / 200 for step in range(101)]
    boosted = column(
        peaks.boost_tails(
            forecast(spark, values).selectExpr("*", "'one' AS candidate")
        ),
        "demand",
    )
    assert boosted[:97] == values[:97]
    assert boosted[97] == pytest.approx(0.485 * 1.075 * 1.035)


@pytest.mark.parametrize(
    ("labels", "top"),
    [([1.0, 1.0, 0.0, 0.0], 0.902), ([1.0, 0.0, 0.0, 0.0], 0.9), ([], 0.9)],
)
def test_stretch_tail_requires_strictly_higher_peak_rate_in_labels(spark, labels, top):
    stretched_df = peaks.stretch_tail(
        forecast(spark, [0.1, 0.2, 0.3, 0.9]), forecast(spark, labels)
    )
    assert column(stretched_df, "demand") == pytest.approx([0.1, 0.2, 0.3, top])


def test_calibration_uses_only_slots_present_on_both_days(spark):
    train_df = train_rows(
        spark,
        reading(0.1),
        reading(0.4, day=49),
        reading(1.0, slot=1),
        reading(0.5, FAR_CELL),
    )
    panel = build_panel(
        train_df,
        score_rows(
            spark, reading(day=49, slot=9), reading(cell=FAR_CELL, day=49, slot=9)
        ),
    )
    calibrated_df = blending.calibrate_cells(forecast(spark, [0.5, 0.5]), panel)
    assert column(calibrated_df, "factor") == pytest.approx([5.4 / 5.1, 1.0])


def assert_rank_is_close(values, quantile_level, threshold):
    assert (values < threshold).sum() <= (quantile_level + 1e-4) * len(values) + 1
    assert (values <= threshold).sum() >= (quantile_level - 1e-4) * len(values) - 1


def test_final_forecast_is_exact_given_its_approximate_threshold(spark, data_root):
    folder = f"{data_root}/sf0.1"
    pairs = run_sql(
        f"WITH {specialist_pairs_cte('stack_preds')} SELECT * FROM pairs ORDER BY row_id",
        folder,
    ).to_pandas()
    actual = (
        forecasts.forecast_final_approx(spark, folder)
        .toArrow()
        .sort_by("row_id")
        .to_pandas()
    )
    (threshold,) = set(actual.threshold)
    assert_rank_is_close(pairs.s, 0.996, threshold)
    base = 0.983 * pairs.b + 0.017 * pairs.s
    assert actual.row_id.equals(pairs.row_id)
    expected = np.where(pairs.s >= threshold, np.maximum(base, 0.97 * pairs.s), base)
    np.testing.assert_allclose(actual.demand, expected.clip(0, 1))


def test_approximate_thresholds_are_within_rank_error_bound(spark, data_root):
    folder = f"{data_root}/sf0.1"
    candidates = run_sql(
        f"WITH {CANDIDATE_VALUES_CTE} SELECT * FROM candidate_values", folder
    ).to_pandas()
    demand_by_candidate = candidates.groupby("candidate").demand
    thresholds = forecasts.tail_thresholds_approx(spark, folder).collect()
    assert len(thresholds) == 4 * len(demand_by_candidate)
    for row in thresholds:
        assert row.n_rows == len(demand_by_candidate.get_group(row.candidate))
        assert_rank_is_close(
            demand_by_candidate.get_group(row.candidate),
            row.quantile_permille / 1000,
            row.threshold,
        )
