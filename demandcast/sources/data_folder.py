"""Resolve and read a job's inputs by name from a data folder."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from demandcast.scale.parallel import run_in_parallel
from demandcast.sources import csv_files
from demandcast.sources.filesystem import FileSystem
from demandcast.sources.schemas import SCORE_PANEL, TRAIN_PANEL
from demandcast.sources.tables import read_table, table_path

PANEL_FILES = {"train": "train_panel", "test": "score_panel"}


@dataclass(frozen=True)
class DataFolder:
    """A folder containing the panels ``train.csv`` and ``test.csv``, and saved forecasts such as ``anchor.csv``.

    Each input may be a file, a folder of part files, or the output of an upstream job. ``elsewhere`` overrides the
    paths of inputs stored outside the folder, and ``multiline`` allows line breaks inside the panels' quoted fields.
    """

    spark: SparkSession
    path: str
    elsewhere: Mapping[str, str] = field(default_factory=dict)
    multiline: bool = False

    @classmethod
    def export(cls, spark: SparkSession, path: str, **tables: DataFrame) -> DataFolder:
        """Write each table unchanged as a CSV input named after its keyword, and return the folder."""
        folder = cls(spark, path, multiline=True)
        run_in_parallel(
            spark,
            *(
                partial(csv_files.export_csv, table, folder.file(name))
                for name, table in tables.items()
            ),
        )
        return folder

    def file(self, name: str) -> str:
        return self.elsewhere.get(name, f"{self.path}/{name}.csv")

    def panels(self) -> tuple[DataFrame, DataFrame]:
        """Read the train and score panels."""
        read_panel = partial(csv_files.read_csv, self.spark, multiline=self.multiline)
        return read_panel(self.file("train"), TRAIN_PANEL), read_panel(
            self.file("test"), SCORE_PANEL
        )

    def panel_signature(self) -> list[str]:
        """Return a fingerprint for each panel that changes when the panel is rewritten."""
        return [
            FileSystem(self.spark, path).signature(path)
            for path in map(self.file, ("train", "test"))
        ]

    def forecast(self, name: str) -> DataFrame:
        return csv_files.read_forecast(self.spark, self.file(name))

    def forecast_if_present(self, name: str) -> DataFrame | None:
        return csv_files.read_forecast_if_present(self.spark, self.file(name))


@dataclass(frozen=True)
class TableFolder(DataFolder):
    """A data folder whose panels are the Parquet tables ``train_panel`` and ``score_panel``.

    Unlike CSV, Parquet distinguishes empty strings from NULL in categorical columns.
    """

    def file(self, name: str) -> str:
        return (
            table_path(self.path, PANEL_FILES[name])
            if name in PANEL_FILES
            else super().file(name)
        )

    def panels(self) -> tuple[DataFrame, DataFrame]:
        train_df, score_df = (
            read_table(self.spark, self.path, table_name)
            for table_name in PANEL_FILES.values()
        )
        return train_df, score_df
