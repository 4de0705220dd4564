"""The blending and peak-correction queries in DuckDB SQL."""

from demandcast.queries.features_sql import SAME_SLOT_LOOKUP
from demandcast.queries.inputs_sql import (
    CANDIDATE_VALUES_CTE,
    PANEL_CTES,
    GLOBAL_MEAN_DEMAND,
    clip,
    specialist_pairs_cte,
)

BASE_BLEND = "(0.983 * b + 0.017 * s)"
_IS_TOP_QUANTILE = "s >= (SELECT quantile_cont(s, 0.996::DOUBLE) FROM pairs)"


def raised(base: str, condition: str) -> str:
    return clip(
        f"CASE WHEN {condition} THEN greatest({base}, 0.97 * s) ELSE {base} END"
    )


FORECAST_FINAL = f"WITH {specialist_pairs_cte('stack_preds')} SELECT row_id, {raised(BASE_BLEND, _IS_TOP_QUANTILE)} AS demand FROM pairs"

FORECAST_FINAL_SAVED_BASE = f"""
WITH {specialist_pairs_cte("stack_preds")}
SELECT row_id, {raised("saved.demand", _IS_TOP_QUANTILE)} AS demand FROM pairs JOIN anchor_preds saved USING (row_id)"""

TAIL_MAX_QUANTILE = f"""
WITH {specialist_pairs_cte("anchor_preds")},
corrected AS (SELECT row_id, b, {raised("b", _IS_TOP_QUANTILE)} AS demand FROM pairs)
SELECT row_id, demand, abs(demand - b) > 1e-6 AS changed FROM corrected"""

TAIL_MAX_GAP = f"""
WITH {specialist_pairs_cte("stack_preds")}
SELECT row_id, {raised("b", "s - b >= 0.1")} AS demand, abs(demand - b) > 1e-6 AS changed FROM pairs"""

TAIL_SATURATE = f"""
WITH {specialist_pairs_cte("anchor_preds")}
SELECT row_id, CASE WHEN s >= 0.9 THEN 1 ELSE {raised("b", "s - b >= 0.1")} END AS demand, s >= 0.9 AS saturated,
    abs(demand - b) > 1e-6 AS changed
FROM pairs"""

BLEND_SAVED_BASE = f"WITH {specialist_pairs_cte('stack_preds')} SELECT row_id, {clip(BASE_BLEND)} AS demand FROM pairs"

BLEND_SWEEP = f"""
SELECT 'mix' || share AS candidate, row_id, {clip("(1 - share / 100) * a.demand + share / 100 * e.demand")} AS demand
FROM anchor_preds a JOIN early_preds e USING (row_id), unnest([10, 15, 20, 25, 30]) shares(share)"""

PUBLISH_CANDIDATES = f"""
WITH {CANDIDATE_VALUES_CTE}
SELECT candidate, row_id, {clip("demand")} AS demand FROM candidate_values"""

TOP_FRACTION = f"""
WITH {CANDIDATE_VALUES_CTE}
SELECT *, quantile_cont(demand, 0.996::DOUBLE) OVER (PARTITION BY candidate) AS threshold
FROM candidate_values QUALIFY demand >= threshold"""


def boosted(candidates: str) -> str:
    return f"""
SELECT candidate, row_id, {clip("CASE WHEN v > second_threshold THEN v * 1.035 ELSE v END")} AS demand
FROM (
    SELECT candidate, row_id, quantile_cont(demand, 0.98::DOUBLE) OVER own AS second_threshold,
        CASE WHEN demand > quantile_cont(demand, 0.965::DOUBLE) OVER own THEN demand * 1.075 ELSE demand END AS v
    FROM {candidates} WINDOW own AS (PARTITION BY candidate)
)"""


TAIL_BOOST = f"WITH {CANDIDATE_VALUES_CTE} {boosted('candidate_values')}"

TAIL_STRETCH = f"""
WITH {specialist_pairs_cte("stack_preds")},
means AS (SELECT row_id, 0.5 * b + 0.5 * s AS p FROM pairs),
tops AS (SELECT *, p >= quantile_cont(p, 0.995::DOUBLE) OVER () AS is_top FROM means),
marked AS (
    SELECT *, is_top AND (SELECT avg((demand >= 0.99)::INT) FROM train_panel) > avg(is_top::INT) OVER () AS stretched
    FROM tops
)
SELECT row_id, {clip("CASE WHEN stretched THEN p + 0.02 * (1 - p) ELSE p END")} AS demand, stretched FROM marked"""

CALIBRATE_CELLS = f"""
WITH {PANEL_CTES},
slots AS (SELECT geohash, day_no, slot, avg(demand) AS v FROM labelled WHERE slot <= 8 GROUP BY ALL),
ratios AS (
    SELECT geohash, (sum(today.v) + 10 * {GLOBAL_MEAN_DEMAND}) / nullif(sum(yesterday.v) + 10 * {GLOBAL_MEAN_DEMAND}, 0) AS ratio
    FROM slots yesterday JOIN slots today USING (geohash, slot)
    WHERE yesterday.day_no = 48 AND today.day_no = 49 GROUP BY geohash
)
SELECT row_id, coalesce(ratio, 1) AS factor, {clip("demand * factor")} AS demand
FROM score_panel JOIN anchor_preds USING (row_id) LEFT JOIN ratios USING (geohash)"""

BLEND_SAME_SLOT = f"""
SELECT row_id, d48_same_slot, {clip("coalesce(0.7 * d48_same_slot + 0.3 * demand, demand)")} AS demand
FROM ({SAME_SLOT_LOOKUP}) JOIN anchor_preds USING (row_id) WHERE split = 'score'"""

SCALE_PREDICTIONS = f"""
SELECT DISTINCT row_id, CASE WHEN NOT isnan(demand) THEN {clip("demand * 1.003")} END AS demand FROM stack_preds"""
