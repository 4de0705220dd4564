"""Smoothed target encoding and ordinal encoding of categorical keys.

A key with ``N`` labels that sum to ``S`` is encoded as ``(S + m*g) / (N + m)``, which shrinks rare keys towards
the prior ``g``. A train row's encoding excludes its own label or its whole fold; score rows use every label.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from demandcast.functions.clock import collect_by_time
from demandcast.functions.numeric import nan_to_null
from demandcast.functions.sql import aggregate, array, double, quoted, select
from demandcast.operators.folds import NUM_FOLDS, with_shuffled_folds
from demandcast.operators.panel import IS_TRAIN, LOCATION_COLUMNS, mean_demand
from demandcast.operators.tallies import to_partial_aggregates, mean_of
from demandcast.scale.lookup import Lookup, join_lookups
from demandcast.scale.running import with_running_totals
from demandcast.scale.scratch import materialize
from demandcast.sources.schemas import CATEGORIES

KEY_SMOOTHING = 20.0


@dataclass(frozen=True)
class TargetEncoding:
    """Specification of a column ``name`` that encodes ``keys`` by the smoothed mean of ``target`` over train rows.

    Composite keys are compared column by column. Rows whose key is unseen or contains a NULL get the prior.
    NULL and NaN targets are ignored.
    """

    name: str
    keys: tuple[str, ...]
    smoothing: float = KEY_SMOOTHING
    target: str = "demand"

    @classmethod
    def of(cls, *keys: str, smoothing: float = KEY_SMOOTHING) -> TargetEncoding:
        """Create a demand encoding named after its keys."""
        return cls("_".join([*keys, "te"]), keys, smoothing)


# Encodings used by the models, with their smoothing strengths.
CELL_SLOT_ENCODING = TargetEncoding("gh_slot_te", ("geohash", "slot"), 10.0)
CELL_HOUR_ENCODING = TargetEncoding("gh_hour_te", ("geohash", "hour"), 10.0)
LEAVE_ONE_OUT_ENCODINGS = (CELL_SLOT_ENCODING, CELL_HOUR_ENCODING)
ENCODED_KEYS = ("geohash", "gh_p4", "road_type", "weather")
SINGLE_KEY_ENCODINGS = tuple(map(TargetEncoding.of, ENCODED_KEYS))
INTERACTION_ENCODINGS = (
    TargetEncoding.of("geohash", "slot", smoothing=15.0),
    TargetEncoding.of("geohash", "hour", smoothing=15.0),
    TargetEncoding.of("gh_p4", "slot", smoothing=15.0),
)


def smoothed_mean_expr(
    total: str, count: str, smoothing: float, prior: float | None
) -> str:
    smoothed = f"try_divide(coalesce({total}, 0D) + {double(smoothing)} * {double(prior)}, {count} + {double(smoothing)})"
    return f"coalesce({smoothed}, {double(prior)})"


def build_encoding_table(
    panel: DataFrame,
    keys: Sequence[str] = ENCODED_KEYS,
    smoothing: float = KEY_SMOOTHING,
) -> DataFrame:
    """Build the encodings applied to new rows, for every key value that occurs in either split."""
    unpivoted_df = panel.unpivot(["demand"], list(keys), "feature", "feature_value")
    encoding_expr = smoothed_mean_expr(
        "sum(demand)", "count(demand)", smoothing, mean_demand(panel)
    )
    return aggregate(
        unpivoted_df,
        ["feature", "feature_value"],
        n_rows="count(demand)",
        encoding=encoding_expr,
    )


def build_leave_one_out_lookup(
    panel: DataFrame, encoding: TargetEncoding, prior: float | None
) -> Lookup:
    """Build a lookup that excludes each train row's own label from its key's totals. ``panel`` may be pre-aggregated."""
    join_keys, lookup_df, totals = _aggregate_by_key(
        panel, encoding, "named_struct('total', sum(_total), 'n', sum(_labels))"
    )
    own_label = (
        f"if({IS_TRAIN}, {nan_to_null(f'double({quoted(encoding.target)})')}, NULL)"
    )
    loo_totals = (
        f"{totals}.total - coalesce({own_label}, 0D)",
        f"{totals}.n - int({own_label} IS NOT NULL)",
    )
    return Lookup(
        join_keys,
        lookup_df,
        {encoding.name: smoothed_mean_expr(*loo_totals, encoding.smoothing, prior)},
    )


def build_out_of_fold_lookup(
    panel: DataFrame,
    encoding: TargetEncoding,
    prior: float | None,
    folds: int = NUM_FOLDS,
) -> Lookup:
    """Build a lookup of each key's out-of-fold encodings, followed by its encoding over all folds.

    All are computed in a single aggregation. ``panel`` may be pre-aggregated.
    """
    exclusions = [*(f"fold = {fold}" for fold in range(folds)), "false"]
    sums = (
        [f"sum(if({is_excluded}, 0, {column}))" for column in ("_total", "_labels")]
        for is_excluded in exclusions
    )
    join_keys, lookup_df, fold_encodings = _aggregate_by_key(
        panel,
        encoding,
        array(smoothed_mean_expr(*pair, encoding.smoothing, prior) for pair in sums),
    )
    return Lookup(
        join_keys,
        lookup_df,
        {
            encoding.name: f"coalesce({fold_encodings}[coalesce(fold, {folds})], {double(prior)})"
        },
    )


def encode_leave_one_out(
    panel: DataFrame, encodings: Sequence[TargetEncoding] = LEAVE_ONE_OUT_ENCODINGS
) -> DataFrame:
    """Add one leave-one-out column per encoding, named by its ``name``."""
    priors = _compute_priors(panel, encodings)
    return join_lookups(
        panel,
        *(
            build_leave_one_out_lookup(panel, encoding, priors[encoding.target])
            for encoding in encodings
        ),
    )


def encode_out_of_fold(
    panel: DataFrame,
    encodings: Sequence[TargetEncoding] = SINGLE_KEY_ENCODINGS,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Add one out-of-fold column per encoding, assigning shuffled folds if the panel has no ``fold`` column.

    An existing ``fold`` must be less than ``folds``, and NULL on score rows.
    """
    panel = panel if "fold" in panel.columns else with_shuffled_folds(panel, folds)
    priors = _compute_priors(panel, encodings)
    return join_lookups(
        panel,
        *(
            build_out_of_fold_lookup(panel, encoding, priors[encoding.target], folds)
            for encoding in encodings
        ),
    )


def build_ordinal_dictionary(
    panel: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Number the distinct values of each location and category column from 0, in code-point order."""
    locations_df = (
        panel.select(*LOCATION_COLUMNS)
        .distinct()
        .unpivot([], list(LOCATION_COLUMNS), "feature", "value")
    )
    values_df = locations_df.union(
        panel.unpivot([], list(categories), "feature", "value")
    ).distinct()
    ranked_df = with_running_totals(values_df, ["feature"], ["value"], rank="1")
    return select(ranked_df, "feature", "value", code="int(rank - 1)")


def encode_ordinal(
    panel: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Add ``<column>_code`` for the location and imputed category columns. The four location codes share one join."""
    dictionary_df = materialize(
        build_ordinal_dictionary(panel, categories), "dictionary"
    )

    def get_codes(column: str) -> DataFrame:
        return select(
            dictionary_df.filter(f"feature = '{column}'"),
            **{column: "value", f"{column}_code": "code"},
        )

    cells_df = panel.select(*LOCATION_COLUMNS).distinct()
    for location_col in LOCATION_COLUMNS:
        cells_df = cells_df.join(get_codes(location_col), location_col)
    cell_lookup = Lookup(
        "geohash",
        select(
            cells_df,
            "geohash",
            *(f"{location_col}_code" for location_col in LOCATION_COLUMNS),
        ),
    )
    return join_lookups(
        panel,
        cell_lookup,
        *(Lookup(column, get_codes(column)) for column in categories),
    )


def _compute_priors(
    panel: DataFrame, encodings: Sequence[TargetEncoding]
) -> dict[str, float | None]:
    return {
        target: mean_of(panel.filter(IS_TRAIN), target)
        for target in {encoding.target for encoding in encodings}
    }


def _aggregate_by_key(
    panel: DataFrame, encoding: TargetEncoding, agg_expr: str
) -> tuple[tuple[str, ...], DataFrame, str]:
    """Apply ``agg_expr`` per key and return the join keys, the lookup table and the expression for a row's value.

    If a composite key ends in ``slot`` or ``hour``, the values are packed into an array per remaining key, so
    the lookup can share a join with other features on that key.
    """
    column = f"_{encoding.name}"
    keys = tuple(encoding.keys)
    labelled_df = to_partial_aggregates(panel.filter(IS_TRAIN), encoding.target).filter(
        "_labels > 0"
    )
    if len(keys) == 1 or keys[-1] not in ("slot", "hour"):
        return keys, aggregate(labelled_df, keys, **{column: agg_expr}), column
    key_stats_df = aggregate(labelled_df, keys, _statistic=agg_expr)
    packed_df = aggregate(
        key_stats_df, keys[:-1], **{column: collect_by_time(keys[-1], "_statistic")}
    )
    return keys[:-1], packed_df, f"get({column}, {keys[-1]})"
