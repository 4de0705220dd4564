"""Panels stored as Parquet tables: the prepared panel for analysis, and the training panel updated by a change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.functions.sql import select
from demandcast.operators import feed
from demandcast.operators.panel import fill_categories, fill_numbers, union_splits
from demandcast.sources.log_table import LogTable
from demandcast.sources.schemas import CATEGORIES
from demandcast.sources.tables import publish_table, read_published_table


def prepare_panel(train: DataFrame, score: DataFrame, output_path: str) -> DataFrame:
    """Union both splits, fill missing values, and publish the panel partitioned by split and day for partition pruning."""
    numeric_columns = ("lanes", "temperature")
    filled_df = fill_numbers(
        fill_categories(union_splits(train, score)), numeric_columns
    )
    columns = (
        "split",
        "row_id",
        "geohash",
        "day_no",
        "time_text",
        "demand",
        *CATEGORIES,
        *numeric_columns,
    )
    publish_table(select(filled_df, *columns), output_path, "split", "day_no")
    return read_published_table(train.sparkSession, output_path)


def store_training_panel(train: DataFrame, output_path: str) -> None:
    """Write train rows to a table that supports upserts from a change feed."""
    LogTable(train.sparkSession, output_path, feed.resolve).replace(
        feed.add_tracking_columns(train)
    )


def read_training_panel(spark: SparkSession, path: str) -> DataFrame:
    return LogTable(spark, path, feed.resolve).read()


def upsert_training_panel(messages: DataFrame, output_path: str) -> DataFrame:
    """Upsert a change feed into the stored training panel, writing only its deduplicated change records.

    An interrupted merge leaves the table unchanged and is safe to retry.
    """
    LogTable(messages.sparkSession, output_path, feed.resolve).add(
        feed.to_change_records(messages)
    )
    return read_training_panel(messages.sparkSession, output_path)
