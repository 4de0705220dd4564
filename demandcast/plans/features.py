"""Feature tables for model training, each built over the union of train and score rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from demandcast.config import CALENDAR, Calendar
from demandcast.functions.sql import quoted, select
from demandcast.operators import encoding, impute, profile, reference_day, spatial
from demandcast.operators.folds import FOLD_SEED, NUM_FOLDS, with_stratified_folds
from demandcast.operators.history import DEFAULT_HISTORY, fill_history, with_history
from demandcast.operators.neighbours import NUM_NEIGHBOURS
from demandcast.operators.panel import (
    CLOCK_COLUMNS,
    IS_SCORE,
    IS_TRAIN,
    LOCATION_COLUMNS,
    PREFIX_LENGTHS,
    numeric_feature_expr,
    build_panel,
    fill_categories,
    with_cyclical_features,
    with_geohash_prefixes,
)
from demandcast.operators.tallies import mean_of, tally
from demandcast.scale.codegen import break_codegen_stage
from demandcast.scale.lookup import Lookup, join_lookups, rekey_lookups
from demandcast.scale.parallel import run_in_parallel
from demandcast.scale.scratch import materialize
from demandcast.scale.skew import (
    find_hot_keys_by_column,
    find_hot_keys,
    estimate_num_tasks,
)
from demandcast.sources.schemas import CATEGORIES, TRAIN_PANEL

NON_FEATURE_COLUMNS = ("split", "row_id", "demand", "fold")
CATEGORICAL_COLUMNS = (*LOCATION_COLUMNS, *CATEGORIES)

_OUT_OF_FOLD_ENCODINGS = (
    *encoding.SINGLE_KEY_ENCODINGS,
    *encoding.INTERACTION_ENCODINGS,
)
_BASELINE_COLUMNS = [spec.name for spec in encoding.LEAVE_ONE_OUT_ENCODINGS]
_ADVANCED_COLUMNS = [
    *DEFAULT_HISTORY.columns,
    "fold",
    *(spec.name for spec in _OUT_OF_FOLD_ENCODINGS),
]
_LOCATION_TIME_COLUMNS = ["geohash", "gh_p4", "day_no", "hour", "slot"]
_ENCODED_CATEGORIES = [key for key in encoding.ENCODED_KEYS if key in CATEGORIES]


@dataclass(frozen=True)
class FeatureTable:
    """Model input rows. Every column is a feature, except the split, id, label and fold."""

    rows: DataFrame

    @property
    def features(self) -> list[str]:
        return [name for name in self.rows.columns if name not in NON_FEATURE_COLUMNS]

    @property
    def categorical(self) -> list[str]:
        return [name for name in self.features if name in CATEGORICAL_COLUMNS]

    def stored(self) -> FeatureTable:
        """Return a materialized copy of the table, as required for training."""
        return FeatureTable(materialize(self.rows, "features"))

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> FeatureTable:
        """Select the split, id, label and ``columns``, casting numeric features to double with -1 for missing values."""
        passthrough_columns = (*NON_FEATURE_COLUMNS, *CATEGORICAL_COLUMNS)
        exprs = {
            name: (
                name
                if name in passthrough_columns
                else numeric_feature_expr(quoted(name))
            )
            for name in columns
        }
        return cls(select(df, "split", "row_id", "demand", **exprs))


def baseline_features(
    train: DataFrame,
    score: DataFrame,
    calendar: Calendar = CALENDAR,
    *,
    hide_label: bool = False,
) -> FeatureTable:
    """Build 43 features: attributes, time, position, reference-day demand and two leave-one-out encodings.

    Extra input columns are included as numeric features. On the reference day the same-slot feature
    equals the row's own label, so set ``hide_label`` for training tables to prevent target leakage.
    """
    return _build_model_features(train, score, calendar, hide_label, leave_one_out=True)


def build_baseline_and_history_features(
    train: DataFrame, score: DataFrame, calendar: Calendar = CALENDAR
) -> FeatureTable:
    """Build the 51 features that need no folds: 43 baseline features and eight lag and rolling features."""
    return _build_model_features(
        train, score, calendar, hide_label=False, leave_one_out=True, history=True
    )


def advanced_features(
    train: DataFrame,
    score: DataFrame,
    calendar: Calendar = CALENDAR,
    *,
    hide_label: bool = False,
    folds: int = NUM_FOLDS,
    seed: int = FOLD_SEED,
) -> FeatureTable:
    """Build 56 features and a stratified ``fold``, extending the baseline with history and out-of-fold encodings.

    The seven out-of-fold encodings replace the two leave-one-out encodings. With ``hide_label`` the
    same-slot feature is masked on the reference day before it is used to fill missing history features.
    """
    return _build_model_features(
        train, score, calendar, hide_label, folds=folds, seed=seed
    )


def materialize_model_features(
    train: DataFrame, score: DataFrame, calendar: Calendar = CALENDAR
) -> tuple[FeatureTable, FeatureTable]:
    """Return the baseline and advanced training features as projections of one materialized table."""
    combined_df = (
        _build_model_features(
            train, score, calendar, hide_label=True, leave_one_out=True, folds=NUM_FOLDS
        )
        .stored()
        .rows
    )
    return FeatureTable(combined_df.drop(*_ADVANCED_COLUMNS)), FeatureTable(
        combined_df.drop(*_BASELINE_COLUMNS)
    )


def build_spatial_features(
    train: DataFrame,
    score: DataFrame,
    calendar: Calendar = CALENDAR,
    k: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Build twelve features per row: cell geometry, offset from the centroid of all cells, and neighbour demand.

    All are computed once per cell. Missing neighbour features are imputed with the median over the split's rows.
    """
    panel = build_panel(train, score)
    cells_df = spatial.with_cell_centroid(
        materialize(spatial.compute_cell_levels(panel, calendar), "levels")
    )
    neighbour_columns = spatial.neighbour_columns(calendar)
    geometry_exprs = {
        f"gh_{name}": name for name in ("lat", "lon", "lat_err", "lon_err")
    } | {"gh_norm": "lat_lon_norm"}
    passthrough_exprs = {
        name: name for name in (*spatial.OFFSET_COLUMNS, *neighbour_columns)
    }
    cell_features_df = select(
        spatial.with_neighbour_stats(cells_df, k, calendar),
        "geohash",
        **geometry_exprs,
        **passthrough_exprs,
    )
    df = join_lookups(
        panel.select("split", "row_id", "geohash"),
        Lookup("geohash", materialize(cell_features_df, "spatial")),
    )
    return select(
        impute.fill_from_split_medians(df, neighbour_columns),
        "split",
        "row_id",
        *cell_features_df.columns,
    )


@dataclass(frozen=True)
class EarlyWindowContext:
    """Statistics needed to build early-window features, fitted on train rows only.

    ``profiles`` holds the reference day's profiles under split ``train`` and the forecast day's under ``score``.
    """

    profiles: DataFrame
    temperature: float | None

    @classmethod
    def learn(
        cls, panel: DataFrame, calendar: Calendar = CALENDAR, *, momentum: bool = False
    ) -> EarlyWindowContext:
        train_df = panel.filter(
            f"{IS_TRAIN} AND day_no IN ({calendar.reference_day}, {calendar.forecast_day})"
        )
        profiles = profile.early_profiles(train_df, calendar)
        profiles = profile.with_momentum(profiles, calendar) if momentum else profiles
        profiles_by_split = select(
            profiles, "*", split=f"if({calendar.on_reference_day}, 'train', 'score')"
        ).drop("day_no")
        return cls(profiles_by_split, impute.compute_train_median(panel))

    def features(self, panel_rows: DataFrame) -> FeatureTable:
        """Build features for any panel rows, handling skewed geohash keys. An existing ``fold`` column is preserved."""
        hot_keys = find_hot_keys(panel_rows, "geohash")
        df = hot_keys.join(
            fill_categories(hot_keys.spread(panel_rows)),
            self.profiles,
            also_on=["split"],
        )
        df = with_cyclical_features(
            impute.fill_with_constant(
                break_codegen_stage(df), "temperature", self.temperature
            ),
            ["slot"],
        )
        profile_columns = [
            name for name in self.profiles.columns if name not in ("geohash", "split")
        ]
        row_columns = [
            "slot",
            "hour",
            "slot_sin",
            "slot_cos",
            "temperature",
            "lanes",
            "geohash",
            "gh_p4",
            *CATEGORIES,
        ]
        return FeatureTable.of(
            df,
            [
                *profile_columns,
                *row_columns,
                *(name for name in df.columns if name == "fold"),
            ],
        )


def get_early_window_rows(panel: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return the early-window model's training rows (the reference day's horizon) and the score rows."""
    return panel.filter(
        f"{IS_SCORE} OR ({calendar.on_reference_day} AND {calendar.in_horizon})"
    )


def early_window_features(
    train: DataFrame,
    score: DataFrame,
    calendar: Calendar = CALENDAR,
    *,
    momentum: bool = False,
) -> FeatureTable:
    """Build 29 features, or 34 with ``momentum``: row attributes and the cell's profile over that day's first slots."""
    panel = build_panel(train, score)
    return EarlyWindowContext.learn(panel, calendar, momentum=momentum).features(
        get_early_window_rows(panel, calendar)
    )


def _build_model_features(
    train: DataFrame,
    score: DataFrame,
    calendar: Calendar,
    hide_label: bool,
    leave_one_out: bool = False,
    history: bool = False,
    folds: int | None = None,
    seed: int = FOLD_SEED,
) -> FeatureTable:
    """Build the shared features, with optional leave-one-out encodings and history. ``folds`` adds all advanced features.

    All label statistics are rolled up from materialized pre-aggregates, and area-level lookups are rekeyed
    to join on geohash. Row-level features are computed after the shuffles.
    """
    spark = train.sparkSession
    panel = fill_categories(build_panel(train, score))
    history = history or bool(folds)

    def compute_aggregates() -> (
        tuple[DataFrame, DataFrame, DataFrame | None, float | None]
    ):
        input_df, group_keys = (
            (with_stratified_folds(panel, folds, seed), ["split", "fold"])
            if folds
            else (panel, ["split"])
        )
        return input_df, *run_in_parallel(
            spark,
            lambda: materialize(
                tally(input_df, group_keys + _LOCATION_TIME_COLUMNS), "tallies"
            ),
            lambda: (
                materialize(
                    tally(input_df, group_keys + _ENCODED_CATEGORIES), "tallies"
                )
                if folds
                else None
            ),
            lambda: mean_of(train),
        )

    (df, location_aggs, category_aggs, prior), hot_keys, temperature_lookup = (
        run_in_parallel(
            spark,
            compute_aggregates,
            lambda: find_hot_keys_by_column(
                panel, "geohash", *(_ENCODED_CATEGORIES if folds else [])
            ),
            lambda: impute.build_area_median_lookup(panel),
        )
    )
    lookups = []
    columns = _shared_columns(train, calendar)
    # A cell has about one pre-aggregated row per slot, so repartitioning them shuffles far less than partial aggregates.
    cell_aggs = location_aggs.repartition(
        estimate_num_tasks(spark, hot_keys["geohash"].n_rows), "geohash"
    )
    if folds:
        # The geohash join adds the most columns, so run the other shuffle joins first, while rows are narrow.
        for spec in sorted(
            _OUT_OF_FOLD_ENCODINGS, key=lambda spec: spec.keys[0] in LOCATION_COLUMNS
        ):
            source_aggs = {"geohash": cell_aggs, "gh_p4": location_aggs}.get(
                spec.keys[0], category_aggs
            )
            lookups.append(
                encoding.build_out_of_fold_lookup(source_aggs, spec, prior, folds)
            )
        columns += _ADVANCED_COLUMNS
    elif history:
        columns += DEFAULT_HISTORY.columns
    if leave_one_out:
        lookups += [
            encoding.build_leave_one_out_lookup(cell_aggs, spec, prior)
            for spec in encoding.LEAVE_ONE_OUT_ENCODINGS
        ]
        columns += _BASELINE_COLUMNS
    lookups += [
        temperature_lookup,
        reference_day.build_slot_lookup(cell_aggs, calendar),
    ]
    lookups += reference_day.build_statistics_lookups(location_aggs, calendar)

    lookups = rekey_lookups(lookups, "gh_p4", "geohash", location_aggs)
    df = df.drop(*PREFIX_LENGTHS)
    if not history:
        df = hot_keys["geohash"].spread(df)
    elif not all(
        hot_keys[key].few_keys and not hot_keys[key].cheap_to_shuffle
        for key in hot_keys
        if key != "geohash"
    ):
        df = break_codegen_stage(with_history(df, hot=hot_keys["geohash"]))
    else:
        # Any other lookups are materialized for broadcast, so join on geohash first to reuse the history window's shuffle.
        df = with_history(df, hot=hot_keys["geohash"], before_join=True)
        lookups.sort(key=lambda lookup: lookup.key != "geohash")
    df = with_geohash_prefixes(join_lookups(df, *lookups, hot=hot_keys))
    centroid_lookup = spatial.build_split_centroid_lookup(
        spatial.with_position(location_aggs)
    )
    df = break_codegen_stage(
        join_lookups(spatial.with_position(with_cyclical_features(df)), centroid_lookup)
    )
    df = reference_day.mask_same_slot(df, calendar) if hide_label else df
    df = (
        fill_history(df, reference_day.same_slot_column(calendar), prior)
        if history
        else df
    )
    return FeatureTable.of(df, columns)


def _shared_columns(train: DataFrame, calendar: Calendar) -> list[str]:
    return [
        "geohash",
        *CATEGORIES,
        "day_no",
        "lanes",
        "temperature",
        *(name for name in train.columns if name not in TRAIN_PANEL),
        *CLOCK_COLUMNS,
        *PREFIX_LENGTHS,
        *spatial.POSITION_COLUMNS,
        reference_day.same_slot_column(calendar),
        *reference_day.statistics_columns(calendar),
        *reference_day.offset_columns(calendar),
    ]
