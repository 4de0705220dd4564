"""Queries that replay stored tables through the streaming jobs in micro-batches and return the output tables.

If ``job_folder`` is given, the job's state is persisted there and later calls resume from the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.models.settings import QUICK, ModelSet
from demandcast.queries.inputs import create_scratch_output
from demandcast.sources.tables import read_table, read_tables
from demandcast.streaming.features import CellHistory, CellHourEncodings, EarlyProfiles
from demandcast.streaming.feed import AreaDemand, LatestReadings
from demandcast.streaming.forecasts import (
    BlendedPredictions,
    ForecastAccuracy,
    ForecastScoring,
)
from demandcast.streaming.ingest import DeliveryIngest
from demandcast.streaming.replay import replay_deliveries


def stream_ingest_csv(
    spark: SparkSession, folder: str, job_folder: str | None = None
) -> DataFrame:
    """Ingest CSV files as they arrive and return the accepted and rejected line counts per file."""
    job = DeliveryIngest(spark, job_folder or create_scratch_output(spark))
    for delivery in replay_deliveries(
        read_table(spark, folder, "panel_lines"), job.staging
    ):
        job.start(delivery).awaitTermination()
    return job.read()


def stream_latest_readings(
    spark: SparkSession, folder: str, job_folder: str | None = None
) -> DataFrame:
    """Return the latest reading for each row ID in the feed."""
    return LatestReadings(spark, job_folder or create_scratch_output(spark)).backfill(
        folder, "demand_feed"
    )


def stream_area_demand(
    spark: SparkSession, folder: str, job_folder: str | None = None
) -> DataFrame:
    """Aggregate the feed's demand and late message counts per area and 15-minute slot."""
    return AreaDemand(spark, job_folder or create_scratch_output(spark)).backfill(
        folder, "demand_feed"
    )


def stream_early_profile(
    spark: SparkSession, folder: str, job_folder: str | None = None
) -> DataFrame:
    """Compute the early-window profile per cell and day."""
    return EarlyProfiles(spark, job_folder or create_scratch_output(spark)).backfill(
        folder, "train_panel"
    )


def stream_cell_history(
    spark: SparkSession, folder: str, job_folder: str | None = None
) -> DataFrame:
    """Compute the lag and rolling features for each cell's next row."""
    return CellHistory(spark, job_folder or create_scratch_output(spark)).backfill(
        folder, "train_panel"
    )


def stream_encoding_refresh(
    spark: SparkSession, folder: str, job_folder: str | None = None
) -> DataFrame:
    """Return the current target encoding for each cell and hour."""
    return CellHourEncodings(
        spark, job_folder or create_scratch_output(spark)
    ).backfill(folder, "train_panel")


def stream_forecast_scoring(
    spark: SparkSession,
    folder: str,
    job_folder: str | None = None,
    models: ModelSet = QUICK,
) -> DataFrame:
    """Predict demand for each score row as it arrives, using an early-window model trained and saved beforehand."""
    job = ForecastScoring(spark, job_folder or create_scratch_output(spark))
    job.train_once(read_table(spark, folder, "train_panel"), models.early)
    return job.backfill(folder, "score_panel")


def stream_blend_predictions(
    spark: SparkSession, folder: str, job_folder: str | None = None
) -> DataFrame:
    """Blend the stack and specialist predictions, which arrive separately, and apply the gap rule."""
    job = BlendedPredictions(spark, job_folder or create_scratch_output(spark))
    return job.backfill(folder, "stack_preds", "specialist_preds")


def stream_forecast_accuracy(
    spark: SparkSession, folder: str, job_folder: str | None = None
) -> DataFrame:
    """Track the anchor forecast's accuracy per hour of day as labels arrive."""
    static_dfs = read_tables(spark, folder, "anchor_preds", "score_panel")
    return ForecastAccuracy(
        spark, job_folder or create_scratch_output(spark), *static_dfs
    ).backfill(folder, "late_labels")
