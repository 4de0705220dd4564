"""Median imputation of missing measurements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from demandcast.functions.numeric import nan_to_null
from demandcast.functions.sql import aggregate, double, text, with_columns
from demandcast.operators.panel import IS_TRAIN
from demandcast.scale.lookup import Lookup, join_lookups
from demandcast.scale.quantiles import Quantiles, build_quantiles


def build_area_median_lookup(
    panel: DataFrame, column: str = "temperature", *, exact: bool = True
) -> Lookup:
    """Build a lookup that imputes ``column`` with the area-day median, falling back to the area, then overall median.

    All medians are computed from observed values in both splits. ``filled_from`` records the level used.
    """
    quantiles = build_quantiles(panel, column, exact=exact)
    daily_medians_df = quantiles.by(["gh_p4", "day_no"], median=0.5)
    median_maps_df = aggregate(
        daily_medians_df,
        ["gh_p4"],
        _day_medians="map_from_entries(collect_list(struct(day_no, median)))",
    )
    fallbacks = {
        "observed": nan_to_null(column),
        "area_day": "_day_medians[day_no]",
        "area": "_area_median",
        "overall": double(*quantiles.overall(0.5)),
    }
    when_clauses = " ".join(
        f"WHEN {expr} IS NOT NULL THEN '{level}'" for level, expr in fallbacks.items()
    )
    columns = {
        column: f"coalesce({', '.join(fallbacks.values())})",
        "filled_from": f"CASE {when_clauses} END",
    }
    return Lookup(
        "gh_p4",
        quantiles.by(["gh_p4"], _area_median=0.5).join(median_maps_df, "gh_p4"),
        columns,
    )


def fill_from_area_medians(
    panel: DataFrame, column: str = "temperature", *, exact: bool = True
) -> DataFrame:
    return join_lookups(panel, build_area_median_lookup(panel, column, exact=exact))


def compute_train_median(panel: DataFrame, column: str = "temperature") -> float | None:
    """Return the exact median of the non-missing values in the train rows."""
    return Quantiles(panel.filter(IS_TRAIN), column).overall(0.5)[0]


def fill_with_constant(df: DataFrame, column: str, value: float | None) -> DataFrame:
    """Fill missing values in ``column`` with a constant and flag those rows in ``was_missing``."""
    filled_expr = f"coalesce({nan_to_null(column)}, {double(value)})"
    return with_columns(
        df, was_missing=f"{nan_to_null(column)} IS NULL", **{column: filled_expr}
    )


def fill_from_split_medians(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each column to double and fill its NULLs with the exact median of the same split."""
    numeric_df = with_columns(panel, **{name: f"double({name})" for name in columns})
    unpivoted_df = numeric_df.unpivot(
        ["split", "row_id"], list(columns), "feature", "value"
    )
    when_clauses = dict.fromkeys(columns, "")
    for split, name, median in (
        Quantiles(unpivoted_df, "value").by(["split", "feature"], median=0.5).collect()
    ):
        when_clauses[name] += f" WHEN {text(split)} THEN {double(median)}"
    return with_columns(
        numeric_df,
        **{
            name: f"coalesce({name}, CASE split{clauses} END)"
            for name, clauses in when_clauses.items()
            if clauses
        },
    )
