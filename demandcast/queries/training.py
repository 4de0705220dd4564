"""Model training queries. They train on all rows and default to the ``QUICK`` model settings.

The three jobs that publish a model default to ``FULL``.
Queries that evaluate accuracy log their metrics and add them to ``report`` if one is provided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.models.settings import FULL, QUICK, ModelSet
from demandcast.plans import diagnostics, exports, training_jobs
from demandcast.plans.cross_validated import (
    train_advanced_models,
    train_baseline_models,
)
from demandcast.plans.early_window import EarlyWindowTraining
from demandcast.plans.end_to_end import run_end_to_end
from demandcast.plans.from_deliveries import run_from_deliveries
from demandcast.plans.specialist import run_specialist
from demandcast.queries.inputs import (
    export_csv_inputs,
    read_panels,
    create_scratch_output,
)
from demandcast.reporting import Report
from demandcast.sources.data_folder import PANEL_FILES, TableFolder
from demandcast.sources.tables import read_table, read_tables


def boost_early_stopping(
    spark: SparkSession,
    folder: str,
    models: ModelSet = QUICK,
    report: Report | None = None,
) -> DataFrame:
    """Return out-of-fold and fold-averaged predictions from boosted trees with early stopping on the held-out fold."""
    runs = train_baseline_models(
        *read_panels(spark, folder), {"stopped": models.stopped}, report or Report()
    )
    return runs["stopped"].predictions


def boost_subsampled(
    spark: SparkSession,
    folder: str,
    models: ModelSet = QUICK,
    report: Report | None = None,
) -> DataFrame:
    """Return out-of-fold and fold-averaged predictions from boosted trees with row and feature subsampling."""
    runs = train_baseline_models(
        *read_panels(spark, folder), {"sampled": models.sampled}, report or Report()
    )
    return runs["sampled"].predictions


def boost_tail_weighted(
    spark: SparkSession,
    folder: str,
    models: ModelSet = QUICK,
    report: Report | None = None,
) -> DataFrame:
    """Return out-of-fold and fold-averaged predictions from boosted trees that upweight peak rows."""
    runs = train_advanced_models(
        *read_panels(spark, folder), {"weighted": models.weighted}, report or Report()
    )
    return runs["weighted"].predictions


def boost_asymmetric(
    spark: SparkSession,
    folder: str,
    models: ModelSet = QUICK,
    report: Report | None = None,
) -> DataFrame:
    """Return out-of-fold and fold-averaged predictions from the peak specialist, which penalizes missed peaks 3x."""
    runs = train_advanced_models(
        *read_panels(spark, folder),
        {"specialist": models.specialist},
        report or Report(),
    )
    return runs["specialist"].predictions


def boost_categories(
    spark: SparkSession, folder: str, models: ModelSet = QUICK
) -> DataFrame:
    """Predict every row using only its slot and raw categorical features, including location."""
    return diagnostics.predict_from_categories(
        *read_panels(spark, folder), models.categories
    )


def boosting_curve(
    spark: SparkSession, folder: str, models: ModelSet = QUICK
) -> DataFrame:
    """Return the training and validation loss per fold and boosting round, with the early stopping point."""
    return diagnostics.boosting_curves(*read_panels(spark, folder), models.stopped)


def feature_importance(
    spark: SparkSession, folder: str, models: ModelSet = QUICK
) -> DataFrame:
    """Return the baseline model's feature importances."""
    return diagnostics.feature_importance(*read_panels(spark, folder), models.sampled)


def validate_early_window(
    spark: SparkSession,
    folder: str,
    models: ModelSet = QUICK,
    report: Report | None = None,
) -> DataFrame:
    """Return the early-window model's predictions for held-out cells, alongside the naive forecast."""
    training = EarlyWindowTraining.of(read_table(spark, folder, "train_panel"))
    return training.validate(models.early_check, report or Report())


def validate_next_day(
    spark: SparkSession,
    folder: str,
    models: ModelSet = QUICK,
    report: Report | None = None,
) -> DataFrame:
    """Predict the forecast day's labelled rows using only the reference day, alongside each cell's mean."""
    return diagnostics.validate_next_day(
        read_table(spark, folder, "train_panel"), models.sampled, report or Report()
    )


def forecast_baseline(
    spark: SparkSession, folder: str, models: ModelSet = QUICK
) -> DataFrame:
    """Run the baseline training job and return its 14 candidate forecasts."""
    data = export_csv_inputs(spark, folder, **PANEL_FILES, anchor="anchor_preds")
    return training_jobs.run_baseline(data, create_scratch_output(spark), models).rows


def forecast_advanced(
    spark: SparkSession, folder: str, models: ModelSet = QUICK
) -> DataFrame:
    """Run the peak-focused training job and return its nine candidate forecasts."""
    data = export_csv_inputs(
        spark, folder, **PANEL_FILES, anchor="anchor_preds", stack="stack_preds"
    )
    return training_jobs.run_advanced(data, create_scratch_output(spark), models).rows


def forecast_early_window(
    spark: SparkSession, folder: str, models: ModelSet = QUICK
) -> DataFrame:
    """Run the early-window training job and return its six candidate forecasts."""
    data = export_csv_inputs(spark, folder, **PANEL_FILES, anchor="anchor_preds")
    return training_jobs.run_early_window(
        data, create_scratch_output(spark), models
    ).rows


def forecast_early_window_rich(
    spark: SparkSession, folder: str, models: ModelSet = QUICK
) -> DataFrame:
    """Run the early-window training job with momentum features and return its eight candidate forecasts."""
    data = export_csv_inputs(
        spark, folder, **PANEL_FILES, anchor="anchor_preds", early="early_preds"
    )
    return training_jobs.run_early_window_rich(
        data, create_scratch_output(spark), models
    ).rows


def forecast_end_to_end(
    spark: SparkSession, folder: str, models: ModelSet = QUICK
) -> DataFrame:
    """Retrain using only the panels and return the final forecast with its three component forecasts."""
    return run_end_to_end(
        export_csv_inputs(spark, folder, **PANEL_FILES),
        create_scratch_output(spark),
        models,
    ).rows


def forecast_from_deliveries(
    spark: SparkSession, folder: str, models: ModelSet = QUICK
) -> DataFrame:
    """Train on the raw CSV deliveries' train rows and return a forecast and the cell mean for every score id."""
    return run_from_deliveries(
        read_table(spark, folder, "panel_lines"), create_scratch_output(spark), models
    ).rows


def retrain_specialist(
    spark: SparkSession, folder: str, models: ModelSet = FULL
) -> DataFrame:
    """Return predictions from the peak specialist's saved fold models, with retained and trained tree counts per fold."""
    return run_specialist(
        TableFolder(spark, folder), create_scratch_output(spark), models
    ).rows


def export_leafwise_model(
    spark: SparkSession, folder: str, models: ModelSet = FULL
) -> DataFrame:
    """Export the baseline leaf-wise model as a portable node table that any tool can use for inference."""
    return exports.run_leafwise_export(
        TableFolder(spark, folder), create_scratch_output(spark), models
    ).rows


def export_symmetric_model(
    spark: SparkSession, folder: str, models: ModelSet = FULL
) -> DataFrame:
    """Export the early-window model's trees with their split conditions, leaf row counts and leaf values."""
    return exports.run_symmetric_export(
        TableFolder(spark, folder), create_scratch_output(spark), models
    ).rows.drop("gains")


def residual_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one exact tree to the cross-validation residuals and return its nodes as error segments."""
    return diagnostics.error_segments(
        *read_tables(spark, folder, "fold_preds", "train_panel")
    )
