"""Queries for demand strata, cross-validation folds and categorical encodings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from demandcast.functions.losses import TAIL_WEIGHTS, demand_bin
from demandcast.functions.sql import select, with_columns
from demandcast.operators import encoding, folds
from demandcast.operators.ordered import build_ordered_means
from demandcast.operators.panel import IS_TRAIN, LOCATION_COLUMNS, fill_categories
from demandcast.queries.inputs import ROW_KEY, read_combined_panel
from demandcast.sources.tables import read_table

_CATEGORIES = ("road_type", "weather", "large_vehicles", "landmarks")


def demand_bins_and_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each train row's demand stratum and a sample weight that upweights peaks."""
    train = read_table(spark, folder, "train_panel")
    return select(
        train, "row_id", demand_bin=demand_bin(), weight=TAIL_WEIGHTS.weight()
    )


def folds_shuffled(spark: SparkSession, folder: str) -> DataFrame:
    """Assign train rows to five equal, shuffled folds. ``folds.split_fold`` gives a fold's training and validation sets."""
    return select(
        folds.with_shuffled_folds(read_table(spark, folder, "train_panel")),
        "row_id",
        "fold",
    )


def folds_stratified(spark: SparkSession, folder: str) -> DataFrame:
    """Assign train rows to five shuffled folds, stratified by demand bin."""
    df = folds.with_stratified_folds(read_table(spark, folder, "train_panel"))
    return select(df, "row_id", demand_bin=demand_bin(), fold="fold")


def folds_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """Assign train rows to five folds of near-equal size, keeping each cell within one fold."""
    return select(
        folds.with_grouped_folds(read_table(spark, folder, "train_panel")),
        "row_id",
        "geohash",
        "fold",
    )


def fold_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare how evenly the three splitters distribute rows, cells and peaks across folds."""
    train = read_table(spark, folder, "train_panel")
    splitters = {
        "shuffled": folds.with_shuffled_folds,
        "stratified": folds.with_stratified_folds,
        "grouped": folds.with_grouped_folds,
    }
    balance_dfs = [
        folds.compute_fold_balance(splitter(train)).selectExpr(
            f"'{name}' AS scheme", "*"
        )
        for name, splitter in splitters.items()
    ]
    return reduce(DataFrame.union, balance_dfs)


def encode_smoothed(spark: SparkSession, folder: str) -> DataFrame:
    """Build the lookup table of smoothed mean demand per cell, area, road type and weather, used to score new rows."""
    return encoding.build_encoding_table(
        fill_categories(read_combined_panel(spark, folder))
    )


def encode_leave_one_out(spark: SparkSession, folder: str) -> DataFrame:
    """Compute leave-one-out target encodings by cell and slot, and by cell and hour."""
    df = encoding.encode_leave_one_out(read_combined_panel(spark, folder))
    return select(
        df, *ROW_KEY, *(spec.name for spec in encoding.LEAVE_ONE_OUT_ENCODINGS)
    )


def encode_out_of_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute out-of-fold target encodings for cell, area, road type and weather."""
    return _encode_with_id_folds(
        read_combined_panel(spark, folder), encoding.SINGLE_KEY_ENCODINGS
    )


def encode_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute out-of-fold target encodings for three location and time interactions."""
    return _encode_with_id_folds(
        read_combined_panel(spark, folder), encoding.INTERACTION_ENCODINGS
    )


def encode_column_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Compute out-of-fold encodings of demand by two- and three-column keys, and of temperature by weather and day."""
    encodings = [
        encoding.TargetEncoding.of("road_type", "weather"),
        encoding.TargetEncoding.of("gh_p4", "landmarks", "hour"),
        encoding.TargetEncoding(
            "temperature_by_weather_day_te", ("weather", "day_no"), target="temperature"
        ),
    ]
    return _encode_with_id_folds(read_combined_panel(spark, folder), encodings)


def encode_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the eight categorical features as dense integer codes shared by both splits."""
    df = encoding.encode_ordinal(
        fill_categories(read_combined_panel(spark, folder)), _CATEGORIES
    )
    return select(
        df, *ROW_KEY, *(f"{name}_code" for name in (*LOCATION_COLUMNS, *_CATEGORIES))
    )


def encode_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the eight categorical features as the mean demand of preceding rows in a seeded permutation."""
    return build_ordered_means(
        read_combined_panel(spark, folder), (*LOCATION_COLUMNS, *_CATEGORIES)
    )


def _encode_with_id_folds(
    panel: DataFrame, encodings: Sequence[encoding.TargetEncoding]
) -> DataFrame:
    """Encode every row, assigning train folds by row id modulo the fold count so other tools can reproduce them."""
    folded_df = with_columns(
        fill_categories(panel),
        fold=f"if({IS_TRAIN}, int(pmod(row_id, {folds.NUM_FOLDS})), NULL)",
    )
    return select(
        encoding.encode_out_of_fold(folded_df, encodings),
        *ROW_KEY,
        "fold",
        *(spec.name for spec in encodings),
    )
