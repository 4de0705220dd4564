"""Cell, area and slot features from the fully labelled reference day. A panel may be given as partial aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from demandcast.config import CALENDAR, Calendar
from demandcast.functions.clock import collect_by_time
from demandcast.functions.sql import aggregate, with_columns
from demandcast.operators.panel import get_reference_day_rows
from demandcast.operators.tallies import (
    STDDEV,
    HIGHEST,
    LOWEST,
    MEAN,
    to_partial_aggregates,
)
from demandcast.scale.lookup import Lookup

# Offsets from a row's own slot at which reference-day demand is looked up.
SLOT_OFFSETS = (-4, -2, -1, 1, 2, 4, 8)

_STATISTICS = {"mean": MEAN, "std": STDDEV, "min": LOWEST, "max": HIGHEST}
_STATISTIC_GROUPS = (
    ("geohash", "gh", tuple(_STATISTICS)),
    ("gh_p4", "p4", ("mean", "std")),
    ("slot", "slot", ("mean", "std")),
)


def same_slot_column(calendar: Calendar = CALENDAR) -> str:
    return f"{calendar.prefix}_same_slot"


def offset_columns(
    calendar: Calendar = CALENDAR, offsets: Sequence[int] = SLOT_OFFSETS
) -> dict[str, int]:
    """Map column names such as ``d48_slot_m4`` (minus four) and ``d48_slot_p1`` (plus one) to their offsets."""
    return {
        f"{calendar.prefix}_slot_{'m' if offset < 0 else 'p'}{abs(offset)}": offset
        for offset in offsets
    }


def statistics_columns(calendar: Calendar = CALENDAR) -> list[str]:
    return [
        f"{calendar.prefix}_{alias}_{name}"
        for _, alias, stat_names in _STATISTIC_GROUPS
        for name in stat_names
    ]


def build_slot_lookup(
    panel: DataFrame,
    calendar: Calendar = CALENDAR,
    offsets: Sequence[int] = SLOT_OFFSETS,
) -> Lookup:
    """Build a lookup of the cell's mean reference-day demand at the row's slot and at each offset, NULL if missing.

    Each cell's day is packed into one array of 96 slots, so a single join serves every offset.
    Duplicate readings of a slot are averaged first, so the join cannot fan out.
    """
    slot_means_df = aggregate(
        to_partial_aggregates(get_reference_day_rows(panel, calendar)),
        ["geohash", "slot"],
        level=MEAN,
    )
    curves_df = aggregate(
        slot_means_df, ["geohash"], _curve=collect_by_time("slot", "level")
    )
    column_offsets = {
        same_slot_column(calendar): 0,
        **offset_columns(calendar, offsets),
    }
    return Lookup(
        "geohash",
        curves_df,
        {
            name: f"get(_curve, slot + ({offset}))"
            for name, offset in column_offsets.items()
        },
    )


def build_statistics_lookups(
    panel: DataFrame, calendar: Calendar = CALENDAR
) -> list[Lookup]:
    """Build lookups of reference-day demand: mean and sample stddev per cell, area and slot, min and max per cell."""
    partials_df = to_partial_aggregates(get_reference_day_rows(panel, calendar))
    lookups = []
    for key, alias, stat_names in _STATISTIC_GROUPS:
        stats_df = aggregate(
            partials_df,
            [key],
            **{
                f"{calendar.prefix}_{alias}_{name}": _STATISTICS[name]
                for name in stat_names
            },
        )
        lookups.append(Lookup(key, stats_df, bounded=key == "slot"))
    return lookups


def mask_same_slot(
    df: DataFrame, calendar: Calendar = CALENDAR, into: str | None = None
) -> DataFrame:
    """Set the same-slot feature to NULL on the reference day itself, where it would leak the row's own label."""
    column = same_slot_column(calendar)
    return with_columns(
        df, **{into or column: f"if({calendar.on_reference_day}, NULL, {column})"}
    )
