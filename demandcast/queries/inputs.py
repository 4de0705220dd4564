"""Input and output helpers shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators.panel import build_split_panel, build_panel
from demandcast.scale.scratch import create_scratch_folder
from demandcast.sources.data_folder import DataFolder
from demandcast.sources.tables import read_table, read_tables

ROW_KEY = ("split", "row_id")


def read_panels(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "train_panel", "score_panel")


def read_combined_panel(spark: SparkSession, folder: str) -> DataFrame:
    return build_panel(*read_panels(spark, folder))


def read_labelled_panel(spark: SparkSession, folder: str) -> DataFrame:
    return build_split_panel(read_table(spark, folder, "train_panel"), "train")


def export_csv_inputs(spark: SparkSession, folder: str, **tables: str) -> DataFolder:
    """Export full tables as CSV inputs for a job. ``tables`` maps each job input name to its source table."""
    input_dfs = {
        name: read_table(spark, folder, table) for name, table in tables.items()
    }
    return DataFolder.export(spark, create_scratch_folder(spark, "inputs"), **input_dfs)


def create_scratch_output(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "output")
