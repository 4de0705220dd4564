"""Forecast post-processing queries: blending, adjustments, peak correction and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.functions.numeric import mix
from demandcast.functions.sql import select
from demandcast.operators import blending, peaks
from demandcast.operators.predictions import align_forecasts, candidate_values
from demandcast.plans import final
from demandcast.queries.inputs import (
    export_csv_inputs,
    create_scratch_output,
    read_combined_panel,
)
from demandcast.sources import forecast_files
from demandcast.sources.tables import read_table

_MODELS = {"stack": "stack_preds", "specialist": "specialist_preds"}


def forecast_final(spark: SparkSession, folder: str) -> DataFrame:
    """Blend the stack and specialist forecasts, then peak-correct the specialist's top 0.4% of rows."""
    inputs = export_csv_inputs(spark, folder, **_MODELS)
    return select(
        final.run_final(inputs, create_scratch_output(spark)).rows, "row_id", "demand"
    )


def forecast_final_saved_base(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the final forecast using a saved base forecast (here the anchor) instead of the blend."""
    inputs = export_csv_inputs(spark, folder, **_MODELS, base="anchor_preds")
    return select(
        final.run_final(inputs, create_scratch_output(spark)).rows, "row_id", "demand"
    )


def forecast_final_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the final forecast using a single-pass approximation of the peak threshold."""
    inputs = export_csv_inputs(spark, folder, **_MODELS)
    result = final.run_final(
        inputs, create_scratch_output(spark), peaks.PeakRule(exact=False)
    )
    return select(result.rows, "row_id", "base", "threshold", "demand")


def tail_max_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """Raise the anchor forecast towards the specialist on the specialist's top 0.4% of rows."""
    return select(
        _run_peak_correction(spark, folder, "anchor_preds", peaks.PEAK_RULE),
        "row_id",
        "demand",
        "changed",
    )


def tail_max_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Raise the stack forecast towards the specialist where the specialist is at least 0.1 higher."""
    return select(
        _run_peak_correction(spark, folder, "stack_preds", peaks.GAP_RULE),
        "row_id",
        "demand",
        "changed",
    )


def tail_saturate(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the gap rule to the anchor forecast and set demand to 1 where the specialist is at least 0.9."""
    corrected_df = _run_peak_correction(
        spark, folder, "anchor_preds", peaks.SATURATING_RULE
    )
    return select(corrected_df, "row_id", "demand", "saturated", "changed")


def blend_saved_base(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the base forecast and save it for reuse by the final job."""
    return final.run_save_base(export_csv_inputs(spark, folder, **_MODELS)).rows


def blend_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Build five candidates by blending the early-window forecast into the anchor at weights from 10% to 30%."""
    inputs = export_csv_inputs(
        spark, folder, anchor="anchor_preds", early="early_preds"
    )
    return final.run_blend_sweep(inputs, create_scratch_output(spark)).rows


def publish_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Write each candidate to a separate CSV output and read the results back."""
    output_path = create_scratch_output(spark)
    forecast_files.publish_candidates(_read_candidates(spark, folder), output_path)
    return forecast_files.read_candidates(spark, output_path)


def top_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """Return each candidate's rows at or above its exact 0.996 quantile."""
    return peaks.top_fraction(_read_candidates(spark, folder))


def tail_thresholds_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the four quantiles used as correction thresholds for each candidate."""
    return peaks.estimate_peak_thresholds(_read_candidates(spark, folder))


def tail_boost(spark: SparkSession, folder: str) -> DataFrame:
    """Scale up the upper tail of each candidate by two fixed factors."""
    return peaks.boost_tails(_read_candidates(spark, folder))


def tail_stretch(spark: SparkSession, folder: str) -> DataFrame:
    """Average the stack and specialist, stretching the upper tail towards 1 if the labels have a higher peak rate."""
    aligned_df = align_forecasts(
        {name: read_table(spark, folder, table) for name, table in _MODELS.items()}
    )
    mean_df = select(aligned_df, "row_id", demand=mix("stack", "specialist", 0.5))
    return peaks.stretch_tail(mean_df, read_table(spark, folder, "train_panel"))


def calibrate_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Rescale the anchor per cell by the ratio of forecast-day to reference-day demand in the early window."""
    return blending.calibrate_cells(
        read_table(spark, folder, "anchor_preds"), read_combined_panel(spark, folder)
    )


def blend_same_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Blend the anchor forecast with the reference day's demand for the same cell and slot."""
    return blending.blend_with_same_slot(
        read_table(spark, folder, "anchor_preds"), read_combined_panel(spark, folder)
    )


def scale_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Scale the stack forecast by a constant factor to correct its overall level."""
    return blending.scale_forecast(read_table(spark, folder, "stack_preds"))


def _read_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return candidate_values(read_table(spark, folder, "candidate_preds"))


def _run_peak_correction(
    spark: SparkSession, folder: str, base: str, rule: peaks.PeakRule
) -> DataFrame:
    inputs = export_csv_inputs(spark, folder, base=base, specialist="specialist_preds")
    paths = inputs.file("base"), inputs.file("specialist"), create_scratch_output(spark)
    return final.run_peak_correction(spark, *paths, rule).rows
