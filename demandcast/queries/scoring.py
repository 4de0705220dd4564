"""Queries for cross-validation metrics, candidate forecast evaluation and parameter tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.functions.sql import select
from demandcast.operators import candidates, levels, metrics, predictions, tuning
from demandcast.plans import adjustments
from demandcast.queries.inputs import read_labelled_panel, read_combined_panel
from demandcast.sources.tables import read_table, read_tables


def r2_by_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute out-of-fold R-squared per fold and overall (reported as fold -1)."""
    return metrics.compute_r2_by_fold(_read_oof_predictions(spark, folder))


def r2_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Compute out-of-fold R-squared on rows with saturated labels only."""
    return metrics.r2_tail(_read_oof_predictions(spark, folder))


def extreme_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count saturated labels and out-of-fold predictions, per fold and overall."""
    return metrics.extreme_counts(_read_oof_predictions(spark, folder))


def asymmetric_mse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute out-of-fold MSE with underpredicted peaks weighted 3x, per fold and overall."""
    return metrics.asymmetric_mse(_read_oof_predictions(spark, folder))


def asymmetric_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each out-of-fold row's residual, weight, gradient and Hessian for the next boosting round."""
    residuals_df = metrics.with_asymmetric_residuals(
        _read_oof_predictions(spark, folder)
    )
    return select(residuals_df, "row_id", "residual", "weight", "gradient", "hessian")


def error_by_demand_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Compute out-of-fold error metrics per demand bin."""
    return metrics.error_by_demand_bin(_read_oof_predictions(spark, folder))


def naive_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute R-squared for a baseline that predicts each cell's early-window mean for the rest of the day."""
    return metrics.evaluate_naive_baseline(read_labelled_panel(spark, folder))


def fit_asymmetric_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the optimal constant forecast per cell, with underpredicted peaks weighted 3x."""
    return levels.fit_asymmetric_levels(read_table(spark, folder, "train_panel"))


def check_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Find each candidate's missing, duplicate and extra row IDs relative to the score panel."""
    return predictions.find_alignment_problems(
        *read_tables(spark, folder, "candidate_preds", "score_panel")
    )


def prediction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each candidate's mean, standard deviation and peak count, including candidates with no valid values."""
    candidates_df = read_table(spark, folder, "candidate_preds")
    return candidates.summarise(
        predictions.candidate_values(candidates_df, keep_unusable=True)
    )


def anchor_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each candidate's drift from the anchor (the current best forecast)."""
    candidates_df, anchor_df = read_tables(
        spark, folder, "candidate_preds", "anchor_preds"
    )
    drift_df = candidates.compare_with_anchor(
        predictions.candidate_values(candidates_df), anchor_df
    )
    return select(drift_df, "candidate", *candidates.DRIFT_MEASURES)


def candidate_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the candidates by 100 * R-squared on the labels received so far."""
    candidates_df, labels_df = read_tables(
        spark, folder, "candidate_preds", "late_labels"
    )
    return candidates.leaderboard(
        predictions.candidate_values(candidates_df), labels_df
    )


def compare_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate whether calibration, same-slot blending, scaling or tail boosting improves the anchor forecast."""
    anchor_df, labels_df = read_tables(spark, folder, "anchor_preds", "late_labels")
    return adjustments.compare_adjustments(
        anchor_df, read_combined_panel(spark, folder), labels_df
    )


def tune_blend_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Score each weight for blending the early-window forecast into the anchor and flag the best one."""
    return tuning.tune_blend_weight(
        *read_tables(spark, folder, "anchor_preds", "early_preds", "late_labels")
    )


def tune_tail_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Score the final forecast over a grid of peak-correction quantiles and coefficients."""
    return tuning.tune_peak_rule(
        *read_tables(spark, folder, "stack_preds", "specialist_preds", "late_labels")
    )


def fit_stack_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fit stacking weights for the four saved forecasts on the labels received so far."""
    forecast_names = ("anchor", "early", "stack", "specialist")
    forecasts = {
        name: read_table(spark, folder, f"{name}_preds") for name in forecast_names
    }
    return tuning.fit_stack_weights(forecasts, read_table(spark, folder, "late_labels"))


def _read_oof_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.join_labels(*read_tables(spark, folder, "fold_preds", "train_panel"))
