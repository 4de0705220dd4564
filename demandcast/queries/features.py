"""Queries for time, imputation, reference-day, history and profile features, by feature group and as full tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.functions.sql import select
from demandcast.operators import impute, profile, reference_day
from demandcast.operators.history import (
    DEFAULT_HISTORY,
    HistorySpec,
    SeriesSpec,
    fill_history,
    with_history,
)
from demandcast.operators.panel import (
    CLOCK_COLUMNS,
    IS_SCORE,
    IS_TRAIN,
    PREFIX_LENGTHS,
    mean_demand,
    with_cyclical_features,
)
from demandcast.operators.shift import compare_splits
from demandcast.operators.tallies import mean_of
from demandcast.plans import features
from demandcast.queries.inputs import (
    ROW_KEY,
    read_panels,
    read_labelled_panel,
    read_combined_panel,
)
from demandcast.scale.lookup import join_lookups
from demandcast.scale.skew import find_hot_keys_by_column


def time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's hour, minute and slot, their cyclical encodings, and its geohash prefixes."""
    return select(
        with_cyclical_features(read_combined_panel(spark, folder)),
        *ROW_KEY,
        *CLOCK_COLUMNS,
        *PREFIX_LENGTHS,
    )


def impute_hierarchical(spark: SparkSession, folder: str) -> DataFrame:
    """Impute temperature with the exact median by area and day, falling back to the area and then the global median."""
    return select(
        impute.fill_from_area_medians(read_combined_panel(spark, folder)),
        *ROW_KEY,
        "temperature",
        "filled_from",
    )


def impute_hierarchical_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Impute temperature with the approximate median by area and day, falling back to the area and then the global median."""
    imputed_df = impute.fill_from_area_medians(
        read_combined_panel(spark, folder), exact=False
    )
    return select(imputed_df, *ROW_KEY, "temperature", "filled_from")


def impute_train_median(spark: SparkSession, folder: str) -> DataFrame:
    """Impute temperature in both splits with the median of the train rows."""
    panel = read_combined_panel(spark, folder)
    imputed_df = impute.fill_with_constant(
        panel, "temperature", impute.compute_train_median(panel)
    )
    return select(imputed_df, *ROW_KEY, "temperature", "was_missing")


def same_slot_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up reference-day demand at each row's cell and slot, both raw and masked where it would leak the label."""
    panel = read_combined_panel(spark, folder)
    column = reference_day.same_slot_column()
    df = join_lookups(panel, reference_day.build_slot_lookup(panel, offsets=()))
    return select(
        reference_day.mask_same_slot(df, into=f"{column}_hidden"),
        *ROW_KEY,
        column,
        f"{column}_hidden",
    )


def offset_slot_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up reference-day demand in each row's cell at seven slot offsets."""
    panel = read_combined_panel(spark, folder)
    return select(
        join_lookups(panel, reference_day.build_slot_lookup(panel)),
        *ROW_KEY,
        *reference_day.offset_columns(),
    )


def reference_day_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return reference-day demand statistics for each row's cell, area and slot."""
    panel = read_combined_panel(spark, folder)
    df = join_lookups(panel, *reference_day.build_statistics_lookups(panel))
    return select(df, *ROW_KEY, *reference_day.statistics_columns())


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return demand lagged by one and two rows within each cell."""
    return select(
        with_history(read_combined_panel(spark, folder), HistorySpec(windows=())),
        *ROW_KEY,
        *DEFAULT_HISTORY.lag_columns,
    )


def rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rolling mean, maximum and standard deviation of demand over each cell's previous three and six rows."""
    return select(
        with_history(read_combined_panel(spark, folder), HistorySpec(lags=())),
        *ROW_KEY,
        *DEFAULT_HISTORY.rolling_columns,
    )


def history_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all lag and rolling features, filling nulls from the reference day and then with mean demand."""
    panel = read_combined_panel(spark, folder)
    hot_keys = find_hot_keys_by_column(panel, "geohash")
    df = join_lookups(
        with_history(panel, hot=hot_keys["geohash"]),
        reference_day.build_slot_lookup(panel, offsets=()),
        hot=hot_keys,
    )
    return select(
        fill_history(df, reference_day.same_slot_column(), mean_demand(panel)),
        *ROW_KEY,
        *DEFAULT_HISTORY.columns,
    )


def history_any_series(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lag and rolling temperature features per area, ordered by minute, filling nulls with the train mean."""
    panel = read_combined_panel(spark, folder)
    series = SeriesSpec(
        group=("gh_p4",),
        order=("day_no", "hour", "minute", IS_SCORE, "row_id"),
        target="temperature",
    )
    filled_df = fill_history(
        with_history(panel, series=series),
        None,
        mean_of(panel.filter(IS_TRAIN), series.target),
    )
    return select(filled_df, *ROW_KEY, *DEFAULT_HISTORY.columns)


def early_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return demand in the first nine slots per cell and day, with its level, spread and trend."""
    return profile.early_profiles(read_labelled_panel(spark, folder))


def early_profile_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Compute demand momentum and acceleration over the first nine slots per cell and day."""
    return select(
        profile.with_momentum(early_profile(spark, folder)),
        "geohash",
        "day_no",
        *profile.MOMENTUM_COLUMNS,
    )


def features_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Build the 43 features for the baseline models."""
    return features.baseline_features(*read_panels(spark, folder)).rows


def features_advanced(spark: SparkSession, folder: str) -> DataFrame:
    """Build the 56 features and the stratified folds for the models that target peak demand."""
    return features.advanced_features(*read_panels(spark, folder)).rows


def features_early_window(spark: SparkSession, folder: str) -> DataFrame:
    """Build the 29 features for the early-window model."""
    return features.early_window_features(*read_panels(spark, folder)).rows


def features_early_window_rich(spark: SparkSession, folder: str) -> DataFrame:
    """Build the 34 features for the early-window model with momentum."""
    return features.early_window_features(
        *read_panels(spark, folder), momentum=True
    ).rows


def feature_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the distribution shift between train and score rows for each baseline and history feature."""
    feature_table = features.build_baseline_and_history_features(
        *read_panels(spark, folder)
    )
    return compare_splits(feature_table.rows, feature_table.features)
