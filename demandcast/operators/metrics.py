"""Metrics and diagnostics for held-out predictions: rows with a ``fold``, a ``prediction`` and the true ``demand``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from demandcast.config import CALENDAR, Calendar
from demandcast.functions.losses import (
    ASYMMETRIC_LOSS,
    AsymmetricLoss,
    demand_bin,
    is_extreme,
    r2,
    squared_error,
)
from demandcast.functions.sql import aggregate, select, with_columns
from demandcast.operators.profile import early_profiles
from demandcast.scale.lookup import Lookup, join_lookups

POOLED_FOLD = -1
MIN_TAIL_ROWS = 11


def join_labels(predictions_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Inner-join held-out predictions to their labels on ``row_id``, dropping unmatched rows."""
    return predictions_df.join(train_df.select("row_id", "demand"), "row_id")


def by_fold(held_out_df: DataFrame, /, **metric_exprs: str) -> DataFrame:
    """Compute ``n_rows`` and the given metrics per fold, and pooled over all rows as fold -1.

    A placeholder row of NULLs, which aggregates ignore, ensures the pooled row exists even for empty input.
    """
    exploded_df = with_columns(held_out_df, fold=f"explode(array(fold, {POOLED_FOLD}))")
    padded_df = exploded_df.unionByName(
        held_out_df.sparkSession.sql(f"SELECT {POOLED_FOLD} AS fold"),
        allowMissingColumns=True,
    )
    return aggregate(padded_df, ["fold"], n_rows="count(demand)", **metric_exprs)


def compute_r2_by_fold(held_out_df: DataFrame) -> DataFrame:
    return by_fold(held_out_df, r2=r2())


def tail_metric_exprs() -> dict[str, str]:
    """Return expressions for the extreme-label count and R-squared on those labels, which needs more than ten."""
    tail_demand = f"if({is_extreme('demand')}, demand, NULL)"
    return {
        "n_tail": f"count({tail_demand})",
        "r2_tail": r2("prediction", tail_demand, min_rows=MIN_TAIL_ROWS),
    }


def r2_tail(held_out_df: DataFrame) -> DataFrame:
    return aggregate(held_out_df, n_rows="count(*)", **tail_metric_exprs())


def extreme_counts(held_out_df: DataFrame) -> DataFrame:
    """Compute the count and rate of labels and predictions at the top of the demand range, per fold."""
    label_count = f"count_if({is_extreme('demand')})"
    prediction_count = f"count_if({is_extreme('prediction')})"
    return by_fold(
        held_out_df,
        n_extreme_labels=label_count,
        n_extreme_predictions=prediction_count,
        label_rate=f"try_divide({label_count}, count(demand))",
        prediction_rate=f"try_divide({prediction_count}, count(demand))",
    )


def asymmetric_mse(
    held_out_df: DataFrame, loss: AsymmetricLoss = ASYMMETRIC_LOSS
) -> DataFrame:
    """Compute the standard and peak-weighted MSE per fold, both normalised by row count rather than total weight."""
    return by_fold(
        held_out_df,
        n_missed_peaks=f"count_if({loss.missed_peak()})",
        mse=f"avg({squared_error()})",
        asymmetric_mse=f"avg({loss.cost()})",
    )


def with_asymmetric_residuals(
    df: DataFrame, loss: AsymmetricLoss = ASYMMETRIC_LOSS
) -> DataFrame:
    """Add each row's ``residual`` and ``weight``, and the loss's ``gradient`` and ``hessian`` at its prediction."""
    weighted_df = select(df, "*", residual="prediction - demand", weight=loss.weight())
    return select(
        weighted_df, "*", gradient="2 * residual * weight", hessian="2 * weight"
    )


def error_by_demand_bin(held_out_df: DataFrame) -> DataFrame:
    """Summarise errors per demand bin to show where the model over- or under-predicts."""
    return aggregate(
        select(held_out_df, "*", demand_bin=demand_bin()),
        ["demand_bin"],
        n_rows="count(*)",
        mean_demand="avg(demand)",
        mean_prediction="avg(prediction)",
        rmse=f"sqrt(avg({squared_error()}))",
        under_share="avg(int(prediction < demand))",
    )


def evaluate_naive_baseline(
    labelled_df: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute R-squared over the reference day's horizon when predicting each cell's early-window mean (0 if missing)."""
    reference_day_df = labelled_df.filter(calendar.on_reference_day)
    early_mean_lookup = Lookup(
        "geohash",
        early_profiles(reference_day_df, calendar).select("geohash", "m_mean"),
    )
    horizon_df = join_lookups(
        reference_day_df.filter(calendar.in_horizon), early_mean_lookup
    )
    return aggregate(
        horizon_df,
        n_rows="count(*)",
        n_without_profile="count_if(m_mean IS NULL)",
        r2=r2("nvl(m_mean, 0D)"),
    )
