"""Data quality checks to run on a panel before using its features: duplicate keys, coverage and explained variance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from demandcast.config import CALENDAR, Calendar
from demandcast.functions.numeric import clip, nan_to_null
from demandcast.functions.sql import aggregate, double, explode_variants, select, text
from demandcast.operators.panel import IS_TRAIN
from demandcast.scale.skew import find_hot_keys, estimate_num_tasks

ATTRIBUTES = (
    "geohash",
    "gh_p4",
    "slot",
    "hour",
    "road_type",
    "lanes",
    "large_vehicles",
    "landmarks",
    "weather",
)
ALL_HOURS = -1

_GRAIN = ("split", "geohash", "day_no", "slot")
# HyperLogLog sketches use 2**14 registers, for a standard error below 1%.
_SKETCH_BITS = 14


def find_duplicate_keys(panel: DataFrame) -> DataFrame:
    """Return the (split, cell, day, slot) keys that have more than one row, with the range of their labels.

    Nearly every key is unique, so rows are aggregated only after repartitioning to a task count based on the row
    count. Rows with hot keys are instead pre-aggregated by label before the shuffle.
    """
    hot_keys = find_hot_keys(panel, *_GRAIN)
    is_hot = f"{hot_keys.shard_count} > 1"
    n_tasks = estimate_num_tasks(panel.sparkSession, hot_keys.n_rows)
    non_hot_df = _aggregate_duplicates(
        panel.filter(f"NOT {is_hot}").repartition(n_tasks, *_GRAIN)
    )
    return (
        non_hot_df.union(_aggregate_duplicates(panel.filter(is_hot)))
        if hot_keys.shards
        else non_hot_df
    )


def _aggregate_duplicates(df: DataFrame) -> DataFrame:
    label_counts_df = aggregate(
        df, [*_GRAIN, "demand"], n="count(*)", first_id="min(row_id)"
    )
    return aggregate(
        label_counts_df,
        _GRAIN,
        n_rows="sum(n)",
        first_row_id="min(first_id)",
        n_demands="count(demand)",
        min_demand="min(demand)",
        max_demand="max(demand)",
    ).filter("n_rows > 1")


def compute_coverage(panel: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return exact counts of rows, cells, areas, new cells and missing temperatures per split, day and slot.

    A cell is new if it has no training rows on the reference day. Rows are first aggregated to one per cell and slot.
    An area has at most 1,024 cells, so one shuffle by area serves both the cell history and the area count without skew.
    """
    group_keys = ["split", "day_no", "slot"]
    cells_df = aggregate(
        panel,
        [*group_keys, "gh_p4", "geohash"],
        n="count(*)",
        gaps=f"count_if({nan_to_null('temperature')} IS NULL)",
        total="sum(demand)",
    ).repartition("gh_p4")
    has_history = f"max({IS_TRAIN} AND {calendar.on_reference_day}) OVER (PARTITION BY gh_p4, geohash)"
    areas_df = aggregate(
        select(cells_df, "*", has_history=has_history),
        [*group_keys, "gh_p4"],
        n="sum(n)",
        cells="count(*)",
        new="count_if(NOT has_history)",
        gaps="sum(gaps)",
        total="sum(total)",
    )
    return aggregate(
        areas_df,
        group_keys,
        n_rows="sum(n)",
        n_cells="sum(cells)",
        n_areas="count(*)",
        n_cells_without_history="sum(new)",
        n_missing_temperature="sum(gaps)",
        mean_demand="sum(total) / sum(n)",
    )


def estimate_coverage(df: DataFrame) -> DataFrame:
    """Count rows and approximate distinct cells per day and hour. Daily totals (hour -1) merge the hourly sketches."""
    hourly_df = aggregate(
        df,
        ["day_no", "hour"],
        n="count(*)",
        cells=f"hll_sketch_agg(geohash, {_SKETCH_BITS})",
    )
    periods_df = select(
        hourly_df, "day_no", "n", "cells", hour=f"explode(array(hour, {ALL_HOURS}))"
    )
    return aggregate(
        periods_df,
        ["day_no", "hour"],
        n_rows="sum(n)",
        n_cells="hll_sketch_estimate(hll_union_agg(cells))",
    )


def compute_explained_variance(
    labelled_df: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return each attribute's cardinality and the fraction of demand variance that it explains (eta squared)."""
    has_variance = "min(demand) < max(demand)"
    mean, total_sum_squares = labelled_df.selectExpr(
        "avg(demand)", f"if({has_variance}, var_pop(demand) * count(demand), NULL)"
    ).first()
    attribute_values = [
        {"attribute": i, "value": f"string({name})"}
        for i, name in enumerate(attributes)
    ]
    between_sum_squares = f"count(*) * pow(avg(demand) - {double(mean)}, 2)"
    groups_df = aggregate(
        explode_variants(labelled_df, ["demand"], attribute_values),
        ["attribute", "value"],
        between=between_sum_squares,
    )

    agg_exprs, output_rows = {}, []
    for i, name in enumerate(attributes):
        agg_exprs[f"n_{i}"] = f"count_if(attribute = {i})"
        agg_exprs[f"share_{i}"] = (
            f"try_divide(sum(if(attribute = {i}, `between`, NULL)), {double(total_sum_squares)})"
        )
        output_rows.append(
            {
                "attribute": text(name),
                "n_groups": f"n_{i}",
                "explained": clip(f"share_{i}"),
            }
        )
    return explode_variants(aggregate(groups_df, **agg_exprs), [], output_rows)
