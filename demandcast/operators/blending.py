"""Blending and calibration of forecasts. Forecasts are joined on ``row_id``, never aligned by position."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from demandcast.config import CALENDAR, Calendar
from demandcast.functions.numeric import clip, nan_to_null, mix
from demandcast.functions.sql import aggregate, double, explode_variants, select, text
from demandcast.operators.panel import IS_SCORE, IS_TRAIN, mean_demand
from demandcast.operators.predictions import align_forecasts
from demandcast.operators.reference_day import same_slot_column, build_slot_lookup
from demandcast.scale.lookup import Lookup, join_lookups

# Weight of the stacked model in the base forecast. The peak model gets the remainder.
STACK_WEIGHT = 0.983
# Defaults for the optional adjustments.
SAME_SLOT_WEIGHT = 0.7
LEVEL_FACTOR = 1.003
CALIBRATION_SMOOTHING = 10.0


def blend(first_df: DataFrame, second_df: DataFrame, weight: float) -> DataFrame:
    """Return the clipped weighted average for ids in both forecasts. ``weight`` applies to the first."""
    return select(
        align_forecasts({"a": first_df, "b": second_df}),
        "row_id",
        demand=clip(mix("a", "b", weight)),
    )


def sweep(
    prefix: str, first_expr: str, second_expr: str, percents: Iterable[int]
) -> dict[str, str]:
    """Build weighted-average expressions named ``<prefix><percent>``, where ``percent`` weights the first value."""
    return {
        f"{prefix}{percent}": mix(first_expr, second_expr, percent / 100)
        for percent in percents
    }


def build_candidates(aligned_df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Build one unclipped candidate forecast per named expression, dropping ids where it evaluates to NULL."""
    variants = [
        {"candidate": text(name), "demand": expr} for name, expr in exprs.items()
    ]
    return select(
        explode_variants(aligned_df, ["row_id"], variants).filter("demand IS NOT NULL"),
        "candidate",
        "row_id",
        "demand",
    )


def clip_forecast(forecast: DataFrame) -> DataFrame:
    return forecast.selectExpr(
        *(
            f"{clip(name)} AS demand" if name == "demand" else name
            for name in forecast.columns
        )
    )


def scale_forecast(forecast: DataFrame, factor: float = LEVEL_FACTOR) -> DataFrame:
    """Multiply a forecast by a constant. Ids with no valid value are kept with NULL demand."""
    scaled_df = aggregate(
        forecast, ["row_id"], demand=f"max({nan_to_null('demand')}) * {double(factor)}"
    )
    return clip_forecast(scaled_df)


def blend_with_same_slot(
    forecast: DataFrame,
    panel: DataFrame,
    weight: float = SAME_SLOT_WEIGHT,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Blend each score row's forecast with the reference day's demand for the same cell and slot, if available."""
    same_slot_col = same_slot_column(calendar)
    joined_df = _join_forecast(
        join_lookups(
            panel.filter(IS_SCORE), build_slot_lookup(panel, calendar, offsets=())
        ),
        forecast,
    )
    return clip_forecast(
        select(
            joined_df,
            "row_id",
            same_slot_col,
            demand=f"coalesce({mix(same_slot_col, 'forecast', weight)}, forecast)",
        )
    )


def calibrate_cells(
    forecast: DataFrame,
    panel: DataFrame,
    smoothing: float = CALIBRATION_SMOOTHING,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Scale each cell's forecast by the ratio of its early-window demand to the same slots of the reference day.

    ``smoothing`` slots of mean demand are added to both sums, which keeps low-demand cells near a factor of 1.
    """
    slot_demand_df = aggregate(
        panel.filter(f"{IS_TRAIN} AND {calendar.in_early_window}"),
        ["geohash", "slot"],
        before=f"avg(if({calendar.on_reference_day}, demand, NULL))",
        today=f"avg(if(day_no = {calendar.forecast_day}, demand, NULL))",
    ).filter("before IS NOT NULL AND today IS NOT NULL")
    smoothing_term = f"{double(smoothing)} * {double(mean_demand(panel))}"
    ratios_df = aggregate(
        slot_demand_df,
        ["geohash"],
        _ratio=f"try_divide(sum(today) + {smoothing_term}, sum(before) + {smoothing_term})",
    )
    factors_df = join_lookups(
        panel.filter(IS_SCORE),
        Lookup("geohash", ratios_df, {"factor": "coalesce(_ratio, 1D)"}),
    )
    return select(
        _join_forecast(factors_df, forecast),
        "row_id",
        "factor",
        demand=clip("forecast * factor"),
    )


def _join_forecast(score_df: DataFrame, forecast: DataFrame) -> DataFrame:
    return score_df.join(select(forecast, "row_id", forecast="demand"), "row_id")
