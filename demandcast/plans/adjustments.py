"""Evaluate whether the optional post-processing adjustments improve a forecast."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from demandcast.config import CALENDAR, Calendar
from demandcast.functions.sql import select, text
from demandcast.operators import blending
from demandcast.operators.candidates import leaderboard
from demandcast.operators.peaks import boost_tails


def compare_adjustments(
    forecast_df: DataFrame,
    panel: DataFrame,
    labels_df: DataFrame,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Rank the unadjusted forecast against each adjusted variant, using the labels available so far."""
    variants = {
        "unchanged": forecast_df,
        "calibrated": blending.calibrate_cells(forecast_df, panel, calendar=calendar),
        "same_slot": blending.blend_with_same_slot(
            forecast_df, panel, calendar=calendar
        ),
        "scaled": blending.scale_forecast(forecast_df),
        "boosted": boost_tails(select(forecast_df, "*", candidate="'boosted'")),
    }
    candidate_dfs = [
        select(df, "row_id", "demand", candidate=text(name))
        for name, df in variants.items()
    ]
    return leaderboard(reduce(DataFrame.union, candidate_dfs), labels_df)
