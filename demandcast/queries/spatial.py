"""Queries for cell geometry, centroids and nearest neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.functions.sql import select
from demandcast.operators import neighbours, spatial
from demandcast.plans.features import build_spatial_features
from demandcast.queries.inputs import ROW_KEY, read_panels, read_combined_panel
from demandcast.scale.lookup import join_lookups
from demandcast.scale.scratch import materialize


def cell_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cell dimension table with each cell's centre and extent."""
    return spatial.with_geometry(
        spatial.get_distinct_cells(read_combined_panel(spark, folder))
    )


def centroid_by_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each row's coordinates and its offset from the row-weighted centroid of its split."""
    df = spatial.with_position(read_combined_panel(spark, folder))
    return select(
        join_lookups(df, spatial.build_split_centroid_lookup(df)),
        *ROW_KEY,
        *spatial.POSITION_COLUMNS,
    )


def centroid_by_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cell's offset from the centroid of all cells."""
    cells_df = materialize(cell_dimension(spark, folder), "cells")
    return select(
        spatial.with_cell_centroid(cells_df), "geohash", *spatial.OFFSET_COLUMNS
    )


def nearest_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Find each cell's eight nearest neighbours, excluding the cell itself."""
    return neighbours.find_nearest_cells(cell_dimension(spark, folder))


def nearest_cells_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find eight approximate nearest neighbours per cell using a narrower search that retains high recall."""
    return neighbours.find_nearest_cells(cell_dimension(spark, folder), exact=False)


def neighbour_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate reference-day demand over each cell's eight nearest neighbours."""
    cell_levels_df = materialize(
        spatial.compute_cell_levels(read_combined_panel(spark, folder)), "levels"
    )
    return select(
        spatial.with_neighbour_stats(cell_levels_df),
        "geohash",
        *spatial.neighbour_columns(),
    )


def features_spatial(spark: SparkSession, folder: str) -> DataFrame:
    """Build twelve location and neighbourhood features for each row."""
    return build_spatial_features(*read_panels(spark, folder))
