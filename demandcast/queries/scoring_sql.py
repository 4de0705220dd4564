"""The scoring and tuning queries in DuckDB SQL."""

from demandcast.queries.features_sql import EARLY_PROFILE
from demandcast.queries.forecasts_sql import BLEND_SAME_SLOT, CALIBRATE_CELLS, boosted
from demandcast.queries.inputs_sql import (
    CANDIDATE_VALUES_CTE,
    DEMAND_BIN,
    PANEL_CTES,
    clip,
    r2,
    specialist_pairs_cte,
)

_OOF_JOIN = "fold_preds JOIN train_panel USING (row_id)"
_IS_MISSED_PEAK = "demand >= 0.8 AND prediction < demand"


def _fold_metrics_sql(metric_exprs: str) -> str:
    return f"""
SELECT coalesce(fold, -1) AS fold, count(*) AS n_rows, {metric_exprs}
FROM {_OOF_JOIN} GROUP BY ROLLUP (fold_preds.fold)"""


R2_BY_FOLD = _fold_metrics_sql(f"{r2('prediction', 'demand')} AS r2")

EXTREME_COUNTS = _fold_metrics_sql(
    """
    count(*) FILTER (demand >= 0.99) AS n_extreme_labels, count(*) FILTER (prediction >= 0.99) AS n_extreme_predictions,
    avg((demand >= 0.99)::INT) AS label_rate, avg((prediction >= 0.99)::INT) AS prediction_rate"""
)

ASYMMETRIC_MSE = _fold_metrics_sql(
    f"""
    count(*) FILTER ({_IS_MISSED_PEAK}) AS n_missed_peaks, avg(pow(prediction - demand, 2)) AS mse,
    avg(CASE WHEN {_IS_MISSED_PEAK} THEN 3 ELSE 1 END * pow(prediction - demand, 2)) AS asymmetric_mse"""
)

R2_TAIL = f"""
SELECT (SELECT count(*) FROM {_OOF_JOIN}) AS n_rows, count(*) AS n_tail,
    CASE WHEN count(*) > 10 THEN {r2("prediction", "demand")} END AS r2_tail
FROM {_OOF_JOIN} WHERE demand >= 0.99"""

ASYMMETRIC_RESIDUALS = f"""
SELECT row_id, prediction - demand AS residual, CASE WHEN {_IS_MISSED_PEAK} THEN 3 ELSE 1 END::DOUBLE AS weight,
    2 * residual * weight AS gradient, 2 * weight AS hessian
FROM {_OOF_JOIN}"""

ERROR_BY_DEMAND_BIN = f"""
SELECT {DEMAND_BIN} AS demand_bin, count(*) AS n_rows, avg(demand) AS mean_demand, avg(prediction) AS mean_prediction,
    sqrt(avg(pow(prediction - demand, 2))) AS rmse, avg((prediction < demand)::INT) AS under_share
FROM {_OOF_JOIN} GROUP BY 1"""

NAIVE_BASELINE = f"""
WITH {PANEL_CTES}
SELECT count(*) AS n_rows, count(*) - count(m_mean) AS n_without_profile, {r2("coalesce(m_mean, 0)", "demand")} AS r2
FROM day48 LEFT JOIN ({EARLY_PROFILE}) USING (geohash, day_no) WHERE slot BETWEEN 9 AND 55"""

FIT_ASYMMETRIC_LEVELS = """
WITH cuts AS (SELECT DISTINCT geohash, unnest([greatest(demand, 0.8), 2]) AS cut FROM train_panel),
trials AS (
    SELECT geohash, cut, weighted_avg(demand, CASE WHEN demand >= cut THEN 3 ELSE 1 END) AS level
    FROM cuts JOIN train_panel USING (geohash) GROUP BY ALL
),
costs AS (
    SELECT geohash, count(*) AS n_rows, avg(demand) AS mean_demand, level,
        avg(weight * pow(level - demand, 2)) AS loss, abs(avg(weight * (level - demand))) AS slope
    FROM (
        SELECT *, CASE WHEN demand >= 0.8 AND level < demand THEN 3 ELSE 1 END AS weight
        FROM trials JOIN train_panel USING (geohash)
    )
    GROUP BY geohash, cut, level
)
SELECT geohash, n_rows, mean_demand, level AS best_level, loss
FROM costs QUALIFY row_number() OVER (PARTITION BY geohash ORDER BY slope) = 1"""

CHECK_ALIGNMENT = """
WITH counts AS (SELECT candidate, row_id, count(*) AS n FROM candidate_preds GROUP BY ALL),
wanted AS (SELECT candidate, row_id, true AS is_wanted FROM (SELECT DISTINCT candidate FROM counts), score_panel)
SELECT candidate, row_id,
    CASE WHEN n IS NULL THEN 'missing' WHEN is_wanted THEN 'repeated' ELSE 'extra' END AS problem,
    coalesce(n, 0) AS n_rows
FROM counts FULL JOIN wanted USING (candidate, row_id) WHERE n IS DISTINCT FROM 1 OR is_wanted IS NULL"""

PREDICTION_SUMMARY = f"""
WITH {CANDIDATE_VALUES_CTE}
SELECT candidate, count(demand) AS n_rows, avg(demand) AS mean_demand, stddev_samp(demand) AS std_sample,
    stddev_pop(demand) AS std_population, count(*) FILTER (demand >= 0.99) AS n_extreme
FROM (SELECT DISTINCT candidate FROM candidate_preds) LEFT JOIN candidate_values USING (candidate) GROUP BY ALL"""

ANCHOR_DRIFT = f"""
WITH {CANDIDATE_VALUES_CTE}
SELECT candidate, count(*) AS n_rows,
    CASE WHEN count(DISTINCT v.demand) > 1 AND count(DISTINCT a.demand) > 1 THEN corr(v.demand, a.demand) END
        AS correlation,
    count(*) FILTER (abs(v.demand - a.demand) > 1e-6) AS n_changed,
    100 * avg((abs(v.demand - a.demand) > 0.005)::INT) AS pct_moved
FROM candidate_values v JOIN anchor_preds a USING (row_id) GROUP BY candidate"""


def _leaderboard_sql(candidate_values_cte: str) -> str:
    return f"""
WITH {candidate_values_cte},
scores AS (
    SELECT candidate, count(*) AS n_scored, count(*) / (SELECT count(*) FROM late_labels) AS coverage,
        100 * {r2(clip("v.demand"), "l.demand")} AS score
    FROM candidate_values v JOIN late_labels l USING (row_id) GROUP BY candidate
)
SELECT *, CASE WHEN score IS NOT NULL THEN
    1 + (SELECT count(*) FROM scores other WHERE round(other.score, 6) > round(scores.score, 6))
END::INT AS place
FROM scores"""


CANDIDATE_LEADERBOARD = _leaderboard_sql(CANDIDATE_VALUES_CTE)

COMPARE_ADJUSTMENTS = _leaderboard_sql(f"""
candidate_values AS (
    {boosted("(SELECT 'boosted' AS candidate, * FROM anchor_preds)")}
    UNION ALL SELECT 'unchanged', row_id, demand FROM anchor_preds
    UNION ALL SELECT 'calibrated', row_id, demand FROM ({CALIBRATE_CELLS})
    UNION ALL SELECT 'same_slot', row_id, demand FROM ({BLEND_SAME_SLOT})
    UNION ALL SELECT 'scaled', row_id, demand * 1.003 FROM anchor_preds
)""")

TUNE_BLEND_WEIGHT = f"""
WITH matched AS (
    SELECT a.demand AS anchor, e.demand AS early, l.demand AS label
    FROM anchor_preds a JOIN early_preds e USING (row_id) JOIN late_labels l USING (row_id)
),
scores AS (
    SELECT weight_pct, count(label) AS n_rows,
        100 * {r2(clip("(1 - weight_pct / 100) * anchor + weight_pct / 100 * early"), "label")} AS score
    FROM unnest([0, 6, 8, 10, 12, 14, 15, 20, 25, 30]) weights(weight_pct) LEFT JOIN matched ON true GROUP BY 1
)
SELECT *, row_number() OVER (ORDER BY round(score, 6) DESC NULLS LAST, weight_pct) = 1 AS is_best FROM scores"""

_TUNED_DEMAND = clip(
    "CASE WHEN s >= threshold THEN greatest(base, s * coef_pct / 100) ELSE base END"
)
TUNE_TAIL_RULE = f"""
WITH {specialist_pairs_cte("stack_preds")},
thresholds AS (
    SELECT unnest([965, 980, 995, 996]) AS quantile_permille,
        unnest(quantile_cont(s, [0.965, 0.98, 0.995, 0.996]::DOUBLE[])) AS threshold
    FROM pairs
),
scored AS (SELECT s, 0.983 * b + 0.017 * s AS base, demand AS label FROM pairs JOIN late_labels USING (row_id))
SELECT quantile_permille, coef_pct, threshold, count(label) AS n_scored, 100 * {r2(_TUNED_DEMAND, "label")} AS score
FROM (SELECT *, unnest([97, 100]) AS coef_pct FROM thresholds) LEFT JOIN scored ON true GROUP BY 1, 2, 3"""
