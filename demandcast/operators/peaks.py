"""Corrections for the upper tail of a forecast, where averaged models underpredict saturated demand."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from demandcast.functions.losses import is_extreme
from demandcast.functions.numeric import clip
from demandcast.functions.sql import (
    aggregate,
    array,
    double,
    explode_variants,
    select,
    with_columns,
)
from demandcast.scale.lookup import Lookup, join_lookups
from demandcast.scale.quantiles import SKETCH_ACCURACY, Quantiles, build_quantiles
from demandcast.scale.scratch import materialize

# A corrected value within this tolerance of the original counts as unchanged.
CHANGE_TOLERANCE = 1e-6
# The quantiles, in thousandths, that the corrections use as thresholds.
PEAK_PERMILLES = (965, 980, 995, 996)
# (quantile, factor) pairs, applied in order: values above the quantile are multiplied by the factor.
BOOST_STEPS = ((0.965, 1.075), (0.98, 1.035))
# Values at or above this quantile are moved towards 1 by this fraction of the remaining distance.
STRETCH_QUANTILE = 0.995
STRETCH_SHARE = 0.02


@dataclass(frozen=True)
class PeakRule:
    """A rule for raising a base forecast to ``coefficient`` times the peak specialist's prediction.

    The rule applies to rows at or above the specialist's ``quantile``, exact or approximate. If ``gap`` is set, it
    applies instead where the specialist exceeds the base by at least that much, which can be evaluated row by row.
    Demand is set to 1 wherever the specialist reaches ``saturate_from``.
    """

    quantile: float = 0.996
    coefficient: float = 0.97
    gap: float | None = None
    saturate_from: float | None = None
    exact: bool = True

    def raised(self, threshold: float | None) -> str:
        """Return a SQL expression for the unclipped correction, from the ``base`` and ``specialist`` columns."""
        if self.gap is None:
            condition = f"specialist >= {double(threshold)}"
        else:
            condition = f"specialist - base >= {double(self.gap)}"
        return f"if({condition}, greatest(base, {double(self.coefficient)} * specialist), base)"


PEAK_RULE = PeakRule()
GAP_RULE = PeakRule(gap=0.1)
SATURATING_RULE = PeakRule(gap=0.1, saturate_from=0.9)


def correct_peaks(predictions_df: DataFrame, rule: PeakRule = PEAK_RULE) -> DataFrame:
    """Add ``threshold``, ``saturated``, ``demand`` and ``changed`` to rows with a ``base`` and a ``specialist``.

    Rows with a NULL base count towards the specialist's quantile and are then dropped.
    """
    threshold = None
    if rule.gap is None:
        predictions_df = materialize(predictions_df, "pairs")
        (threshold,) = build_quantiles(
            predictions_df, "specialist", exact=rule.exact
        ).overall(rule.quantile)
    is_saturated = (
        "false"
        if rule.saturate_from is None
        else f"specialist >= {double(rule.saturate_from)}"
    )
    corrected_df = with_columns(
        predictions_df.filter("base IS NOT NULL"),
        threshold=double(threshold),
        saturated=is_saturated,
        demand=f"if({is_saturated}, 1D, {clip(rule.raised(threshold))})",
    )
    return with_columns(
        corrected_df, changed=f"abs(demand - base) > {double(CHANGE_TOLERANCE)}"
    )


def top_fraction(
    candidates_df: DataFrame, quantile: float = PEAK_RULE.quantile
) -> DataFrame:
    """Return each candidate's rows at or above its exact quantile, including ties, with that ``threshold``."""
    candidates_df = materialize(candidates_df, "candidates")
    thresholds_df = Quantiles(candidates_df, "demand").by(
        ["candidate"], threshold=quantile
    )
    return join_lookups(candidates_df, Lookup("candidate", thresholds_df)).filter(
        "demand >= threshold"
    )


def boost_tails(
    candidates_df: DataFrame, steps: tuple[tuple[float, float], ...] = BOOST_STEPS
) -> DataFrame:
    """Multiply each candidate's highest values by fixed factors and clip the result.

    All thresholds are computed from the original values, but each step tests the output of the previous step,
    so a value that starts just below the second threshold can get both factors.
    """
    candidates_df = materialize(candidates_df, "candidates")
    quantiles = {f"from_{step}": quantile for step, (quantile, _) in enumerate(steps)}
    boosted_df = join_lookups(
        candidates_df,
        Lookup(
            "candidate",
            Quantiles(candidates_df, "demand").by(["candidate"], **quantiles),
        ),
    )
    for threshold, (_, factor) in zip(quantiles, steps):
        boosted_df = with_columns(
            boosted_df,
            demand=f"if(demand > {threshold}, demand * {double(factor)}, demand)",
        )
    return select(boosted_df, "candidate", "row_id", demand=clip("demand"))


def stretch_tail(
    forecast_df: DataFrame,
    labels_df: DataFrame,
    quantile: float = STRETCH_QUANTILE,
    fraction: float = STRETCH_SHARE,
) -> DataFrame:
    """Move the top predictions towards 1, but only if the share of saturated labels exceeds that of top predictions.

    ``demand`` is replaced and clipped, and ``stretched`` flags the adjusted rows.
    """
    forecast_df = materialize(forecast_df, "forecast")
    is_top = f"demand >= {double(*Quantiles(forecast_df, 'demand').overall(quantile))}"
    n_top, n_predictions = forecast_df.selectExpr(
        f"count_if({is_top})", "count(demand)"
    ).first()
    n_extreme, n_labels = labels_df.selectExpr(
        f"count_if({is_extreme('demand')})", "count(demand)"
    ).first()
    should_stretch = is_top if n_extreme * n_predictions > n_top * n_labels else "false"
    adjusted_demand = (
        f"if({should_stretch}, demand + {double(fraction)} * (1 - demand), demand)"
    )
    return with_columns(
        forecast_df, demand=clip(adjusted_demand), stretched=should_stretch
    )


def estimate_peak_thresholds(
    candidates_df: DataFrame, permilles: tuple[int, ...] = PEAK_PERMILLES
) -> DataFrame:
    """Estimate each candidate's peak thresholds from a single quantile sketch, which keeps them monotonic."""
    quantiles = array(double(permille / 1000) for permille in permilles)
    sketch = f"percentile_approx(demand, {quantiles}, {SKETCH_ACCURACY})"
    variants = [
        {"quantile_permille": permille, "n_rows": "n", "threshold": f"found[{index}]"}
        for index, permille in enumerate(permilles)
    ]
    return explode_variants(
        aggregate(candidates_df, ["candidate"], n="count(demand)", found=sketch),
        ["candidate"],
        variants,
    )
