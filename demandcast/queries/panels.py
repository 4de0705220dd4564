"""Queries for loading, storing and auditing panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import audit
from demandcast.operators.panel import fill_categories, union_splits
from demandcast.plans import stored_panels
from demandcast.plans.ingest import DeliveryStore
from demandcast.queries.inputs import (
    export_csv_inputs,
    read_panels,
    read_labelled_panel,
    create_scratch_output,
    read_combined_panel,
)
from demandcast.sources.data_folder import PANEL_FILES
from demandcast.sources.tables import read_table


def scan_panel_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read both panels from CSV as the training jobs do, treating empty categorical values as null."""
    return union_splits(*export_csv_inputs(spark, folder, **PANEL_FILES).panels())


def prepare_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Union the train and score rows into one stored panel, filling missing categorical and numeric values."""
    return stored_panels.prepare_panel(
        *read_panels(spark, folder), create_scratch_output(spark)
    )


def upsert_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed's new and corrected readings into the stored training panel and return the result."""
    table_path = create_scratch_output(spark)
    stored_panels.store_training_panel(
        read_table(spark, folder, "train_panel"), table_path
    )
    return stored_panels.upsert_training_panel(
        read_table(spark, folder, "demand_feed"), table_path
    ).drop("received_at")


def ingest_panel_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the CSV deliveries and return the valid, typed rows."""
    return _load_deliveries(spark, folder).accepted()


def quarantine_panel_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected CSV lines, each with its file name, line number and first failed validation check."""
    return _load_deliveries(spark, folder).quarantine()


def audit_panel_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate (cell, day, slot) keys within each split."""
    return audit.find_duplicate_keys(read_combined_panel(spark, folder))


def panel_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute completeness metrics for each slot in the train and score splits."""
    return audit.compute_coverage(read_combined_panel(spark, folder))


def panel_coverage_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct cells reporting per hour and day, as a cheap way to detect outages."""
    return audit.estimate_coverage(read_labelled_panel(spark, folder))


def demand_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of demand variance explained by each attribute individually."""
    return audit.compute_explained_variance(
        fill_categories(read_labelled_panel(spark, folder))
    )


def _load_deliveries(spark: SparkSession, folder: str) -> DeliveryStore:
    store = DeliveryStore(spark, create_scratch_output(spark))
    store.load(read_table(spark, folder, "panel_lines"))
    return store
