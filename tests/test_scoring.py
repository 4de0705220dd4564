"""Edge-case tests for metrics, audits and tuning."""

import numpy as np
import pytest

from demandcast.operators import audit, metrics, tuning
from demandcast.operators.panel import build_split_panel
from demandcast.operators.predictions import (
    MisalignedForecastError,
    find_alignment_problems,
    validate_score_ids,
)
from demandcast.queries.panels import panel_coverage_approx
from demandcast.queries.scoring import fit_stack_weights
from demandcast.sources.schemas import PREDICTIONS, TABLES
from tests.helpers import (
    NAN,
    collect_sorted,
    column,
    forecast,
    make_df,
    reading,
    run_sql,
    settings,
    train_rows,
)


def held_out(spark, pairs):
    rows = [
        (row_id, 0, label, prediction)
        for row_id, (label, prediction) in enumerate(pairs)
    ]
    return make_df(
        spark, "row_id long, fold int, demand double, prediction double", rows
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(0.0, 0.5), (0.25, 0.75), (0.5, 1.0)], -5.0),
        ([(0.1, 0.1)] * 3, 1.0),
        ([(0.1, 0.1), (0.1, 0.1), (0.1, 0.2)], 0.0),
        ([(0.1, 0.1)], None),
        ([], None),
    ],
)
def test_r2_penalizes_bias_and_handles_constant_labels(spark, pairs, expected):
    (pooled,) = (
        metrics.compute_r2_by_fold(held_out(spark, pairs)).where("fold = -1").collect()
    )
    assert (pooled.n_rows, pooled.r2) == (len(pairs), pytest.approx(expected))


@pytest.mark.parametrize(("peaks", "expected"), [(10, None), (11, 1.0)])
def test_tail_r2_requires_more_than_ten_peak_rows(spark, peaks, expected):
    predictions_df = held_out(spark, [(1.0, 1.0)] * peaks + [(0.2, 0.9)])
    assert collect_sorted(metrics.r2_tail(predictions_df)) == [
        (peaks + 1, peaks, expected)
    ]


def test_asymmetric_loss_triples_weight_of_under_predicted_peaks_only(spark):
    predictions_df = held_out(spark, [(0.9, 0.7), (0.9, 1.0), (0.5, 0.3), (0.8, 0.8)])
    residuals_df = metrics.with_asymmetric_residuals(predictions_df)
    assert column(residuals_df, "gradient") == pytest.approx([-1.2, 0.2, -0.4, 0.0])
    assert column(residuals_df, "hessian") == [6, 2, 2, 2]
    assert metrics.asymmetric_mse(
        predictions_df
    ).first().asymmetric_mse == pytest.approx(0.17 / 4)


@pytest.mark.parametrize("names_per_page", [1, 256])
def test_alignment_problems_are_independent_of_page_size(spark, names_per_page):
    rows = [(0, "ok", 0.1), (1, "ok", None), (9, "", NAN)]
    rows += [(0, "OK", 0.1), (0, "OK", 0.1), (9, "OK", 0.1), (9, "OK", 0.2)]
    candidates_df = make_df(spark, TABLES["candidate_preds"], rows)
    problems_df = find_alignment_problems(
        candidates_df, forecast(spark, [0.0, 0.0]), names_per_page
    )
    assert collect_sorted(problems_df) == [
        ("", 0, "missing", 0),
        ("", 1, "missing", 0),
        ("", 9, "extra", 1),
        ("OK", 0, "repeated", 2),
        ("OK", 1, "missing", 0),
        ("OK", 9, "extra", 2),
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [(0, 0.1)],
        [(0, 0.1), (1, 0.1), (2, 0.1)],
        [(0, 0.1), (1, 0.1), (1, 0.1)],
        [(0, 0.1), (1, NAN)],
    ],
    ids=["missing", "extra", "repeated", "blank"],
)
def test_saved_forecast_ids_must_match_score_ids(spark, rows):
    score_df = forecast(spark, [0.0, 0.0])
    validate_score_ids(score_df, anchor=score_df)
    with pytest.raises(
        MisalignedForecastError, match="^early differs from the score rows on 1 ids"
    ):
        validate_score_ids(
            score_df, anchor=score_df, early=make_df(spark, PREDICTIONS, rows)
        )


@pytest.mark.parametrize("labels", [[0.2, 0.7], []], ids=["tied", "unscored"])
def test_blend_tuning_selects_smallest_weight_when_tied_or_unscored(spark, labels):
    forecast_df = forecast(spark, [0.1, 0.6])
    trials_df = tuning.tune_blend_weight(
        forecast_df, forecast_df, forecast(spark, labels)
    )
    assert column(trials_df, "is_best", by="weight_pct") == [True] + [False] * 9


def assert_optimal(errors, weights, mse):
    """Assert that the weights are optimal on the simplex: shifting towards any one forecast cannot lower the MSE."""
    blend_errors = errors @ weights
    assert min(weights) >= 0
    assert sum(weights) == pytest.approx(1, abs=1e-12)
    assert mse == pytest.approx(np.mean(blend_errors**2), rel=1e-9, abs=1e-15)
    assert min(errors.T @ blend_errors / len(blend_errors)) >= mse * (1 - 1e-7) - 1e-15


@pytest.mark.parametrize(
    "case", ["independent", "identical", "one useless", "one perfect"]
)
def test_stack_weights_are_optimal(spark, case):
    rng = np.random.default_rng(8)
    labels = rng.random(200)
    errors = rng.normal(0, [0.1, 0.2, 0.3], (200, 3))
    third_model_errors = {
        "independent": errors[:, 2],
        "identical": errors[:, 0],
        "one useless": 3 * errors[:, 0],
        "one perfect": 0,
    }
    errors[:, 2] = third_model_errors[case]
    forecasts = {
        name: forecast(spark, (labels + error).tolist())
        for name, error in zip("abc", errors.T)
    }
    weights_df = tuning.fit_stack_weights(forecasts, forecast(spark, labels.tolist()))
    assert_optimal(
        errors, column(weights_df, "weight", by="model"), weights_df.first().mse
    )


def test_stack_weights_are_optimal_for_saved_forecasts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    model_names = ("anchor", "early", "specialist", "stack")
    error_exprs = ", ".join(
        f"{name}_preds.demand - late_labels.demand AS {name}" for name in model_names
    )
    joins = " ".join(f"JOIN {name}_preds USING (row_id)" for name in model_names)
    errors = (
        run_sql(
            f"SELECT DISTINCT row_id, {error_exprs} FROM late_labels {joins}", folder
        )
        .to_pandas()
        .dropna()
    )
    weights_df = fit_stack_weights(spark, folder)
    assert weights_df.first().n_rows == len(errors)
    assert_optimal(
        errors[list(model_names)].to_numpy(),
        column(weights_df, "weight", by="model"),
        weights_df.first().mse,
    )


def test_stack_weights_are_null_without_labels(spark):
    weights_df = tuning.fit_stack_weights(
        {"a": forecast(spark, [0.1])}, forecast(spark, [])
    )
    assert collect_sorted(weights_df) == [("a", None, 0, None)]


@pytest.mark.parametrize("labels", [[0.1] * 3, []], ids=["constant", "empty"])
def test_explained_variance_is_null_for_constant_or_empty_labels(spark, labels):
    actual_df = audit.compute_explained_variance(
        build_split_panel(train_rows(spark, *map(reading, labels)), "train")
    )
    assert collect_sorted(actual_df) == sorted(
        (name, min(len(labels), 1), None) for name in audit.ATTRIBUTES
    )


def test_approximate_coverage_is_close_to_exact_counts(spark, data_root):
    folder = f"{data_root}/sf0.1"
    exact_counts_sql = """
        SELECT day_no, coalesce(hour, -1), count(*), count(DISTINCT geohash)
        FROM (SELECT *, split_part(time_text, ':', 1)::INT AS hour FROM train_panel) GROUP BY day_no, ROLLUP (hour)"""
    expected = sorted(
        tuple(row.values()) for row in run_sql(exact_counts_sql, folder).to_pylist()
    )
    actual = sorted(map(tuple, panel_coverage_approx(spark, folder).collect()))
    assert actual == [(*row[:3], pytest.approx(row[3], rel=0.05)) for row in expected]
