"""Tune blend weights and peak rules against labels. All trials are evaluated in a single aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations, combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from demandcast.functions.numeric import mix
from demandcast.functions.sql import aggregate, array, double, explode_variants, select
from demandcast.operators.blending import STACK_WEIGHT
from demandcast.operators.candidates import SCORE_DECIMALS, score
from demandcast.operators.peaks import PEAK_PERMILLES, PeakRule
from demandcast.operators.predictions import align_forecasts
from demandcast.scale.quantiles import Quantiles
from demandcast.scale.scratch import materialize

# Search grids, in percent: the new forecast's blend weight and the specialist's coefficient.
BLEND_PERCENTS = (0, 6, 8, 10, 12, 14, 15, 20, 25, 30)
COEFFICIENT_PERCENTS = (97, 100)


def tune_blend_weight(
    anchor_df: DataFrame,
    new_df: DataFrame,
    labels_df: DataFrame,
    percents: Sequence[int] = BLEND_PERCENTS,
) -> DataFrame:
    """Score each weight for blending a new forecast into the anchor. Ties for ``is_best`` go to the smallest weight."""
    percents = sorted(percents)
    aligned_df = align_forecasts(
        {"anchor": anchor_df, "new": new_df, "label": labels_df}
    )
    trial_scores = array(
        score(mix("new", "anchor", percent / 100), "label") for percent in percents
    )
    scores_df = aggregate(aligned_df, n="count(*)", scores=trial_scores)
    rounded_scores = f"transform(scores, score -> round(score, {SCORE_DECIMALS}))"
    ranked_df = select(
        scores_df,
        "*",
        best=f"coalesce(array_position({rounded_scores}, array_max({rounded_scores})), 1) - 1",
    )
    variants = [
        {
            "weight_pct": percent,
            "n_rows": "n",
            "score": f"scores[{index}]",
            "is_best": f"best = {index}",
        }
        for index, percent in enumerate(percents)
    ]
    return explode_variants(ranked_df, [], variants)


def tune_peak_rule(
    stack_df: DataFrame,
    specialist_df: DataFrame,
    labels_df: DataFrame,
    permilles: Sequence[int] = PEAK_PERMILLES,
    coefficient_percents: Sequence[int] = COEFFICIENT_PERCENTS,
) -> DataFrame:
    """Score the final forecast for each quantile and coefficient. Thresholds use all ids, labelled or not."""
    aligned_df = align_forecasts(
        {"stack": stack_df, "specialist": specialist_df, "label": labels_df},
        optional=["label"],
    )
    predictions_df = materialize(
        select(
            aligned_df,
            "specialist",
            "label",
            base=mix("stack", "specialist", STACK_WEIGHT),
        ),
        "pairs",
    )
    thresholds = Quantiles(predictions_df, "specialist").overall(
        *(permille / 1000 for permille in permilles)
    )

    grid = list(product(zip(permilles, thresholds), coefficient_percents))
    trial_scores = [
        score(PeakRule(coefficient=percent / 100).raised(threshold), "label")
        for (_, threshold), percent in grid
    ]
    scores_df = aggregate(
        predictions_df.filter("label IS NOT NULL"),
        n="count(*)",
        scores=array(trial_scores),
    )
    variants = [
        {
            "quantile_permille": permille,
            "coef_pct": percent,
            "threshold": double(threshold),
            "n_scored": "n",
            "score": f"scores[{index}]",
        }
        for index, ((permille, threshold), percent) in enumerate(grid)
    ]
    return explode_variants(scores_df, [], variants)


def fit_stack_weights(
    forecasts: Mapping[str, DataFrame], labels_df: DataFrame
) -> DataFrame:
    """Fit non-negative weights that sum to 1 and minimize the squared error of the blended forecast.

    Since the weights sum to 1, the blend's error is the weighted sum of the forecasts' errors. Spark therefore reduces
    all rows to the second-moment matrix of those errors, which has one row and column per forecast.
    """
    names = list(forecasts)
    index_pairs = list(combinations_with_replacement(range(len(names)), 2))
    moment_exprs = [
        f"avg(({names[i]} - label) * ({names[j]} - label))" for i, j in index_pairs
    ]
    n_rows, *means = (
        align_forecasts({**forecasts, "label": labels_df})
        .selectExpr("count(*)", *moment_exprs)
        .first()
    )

    weights, mse = [None] * len(names), None
    if n_rows:
        moments = np.zeros((len(names), len(names)))
        for (i, j), mean in zip(index_pairs, means):
            moments[i, j] = moments[j, i] = mean
        best_weights = min(
            _generate_candidate_weights(moments), key=lambda w: w @ moments @ w
        )
        weights, mse = best_weights.tolist(), max(
            0.0, float(best_weights @ moments @ best_weights)
        )
    rows = [
        {"model": name, "weight": weight, "n_rows": n_rows, "mse": mse}
        for name, weight in zip(names, weights)
    ]
    schema = pa.schema(
        {
            "model": pa.string(),
            "weight": pa.float64(),
            "n_rows": pa.int64(),
            "mse": pa.float64(),
        }
    )
    return labels_df.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))


def _generate_candidate_weights(moments: np.ndarray) -> list[np.ndarray]:
    """Return the best weights for each forecast subset, clipped and renormalized. These include the global optimum."""
    n_forecasts = len(moments)
    scaled_moments = moments / (np.abs(moments).max() or 1.0)
    candidates = []
    for size in range(1, n_forecasts + 1):
        for subset in map(list, combinations(range(n_forecasts), size)):
            kkt_matrix = np.block(
                [
                    [scaled_moments[np.ix_(subset, subset)], np.ones((size, 1))],
                    [np.ones((1, size)), 0.0],
                ]
            )
            weights = np.zeros(n_forecasts)
            weights[subset] = np.linalg.lstsq(kkt_matrix, np.eye(size + 1)[size])[0][
                :size
            ].clip(min=0.0)
            candidates.append(weights / weights.sum())
    return candidates
