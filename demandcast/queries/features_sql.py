"""DuckDB reference SQL for the feature queries."""

from demandcast.queries.encodings_sql import (
    ENCODE_LEAVE_ONE_OUT,
    INTERACTION_COLUMNS,
    SINGLE_KEY_COLUMNS,
)
from demandcast.queries.inputs_sql import PANEL_CTES, GLOBAL_MEAN_DEMAND
from demandcast.queries.spatial_sql import CENTROID_BY_ROWS

TIME_FEATURES = f"""
WITH {PANEL_CTES}
SELECT split, row_id, hour, minute, slot,
    sin(2 * pi() * slot / 96) AS slot_sin, cos(2 * pi() * slot / 96) AS slot_cos,
    sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
    sin(2 * pi() * minute / 60) AS minute_sin, cos(2 * pi() * minute / 60) AS minute_cos,
    gh_p3, gh_p4, gh_p5
FROM panel"""

IMPUTE_HIERARCHICAL = f"""
WITH {PANEL_CTES},
medians AS (
    SELECT split, row_id, temperature AS observed,
        median(temperature) OVER (PARTITION BY gh_p4, day_no) AS area_day,
        median(temperature) OVER (PARTITION BY gh_p4) AS area,
        median(temperature) OVER () AS overall
    FROM panel
)
SELECT split, row_id, coalesce(observed, area_day, area, overall) AS temperature,
    CASE WHEN observed IS NOT NULL THEN 'observed' WHEN area_day IS NOT NULL THEN 'area_day'
        WHEN area IS NOT NULL THEN 'area' WHEN overall IS NOT NULL THEN 'overall' END AS filled_from
FROM medians"""

IMPUTE_TRAIN_MEDIAN = f"""
WITH {PANEL_CTES}
SELECT split, row_id, coalesce(temperature, (SELECT median(temperature) FROM labelled)) AS temperature,
    panel.temperature IS NULL AS was_missing
FROM panel"""


def _day48_demand_sql(offset: int) -> str:
    return f"(SELECT avg(demand) FROM day48 WHERE geohash = panel.geohash AND slot = panel.slot + ({offset}))"


SAME_SLOT_LOOKUP = f"""
WITH {PANEL_CTES}
SELECT split, row_id, {_day48_demand_sql(0)} AS d48_same_slot,
    CASE WHEN day_no <> 48 THEN {_day48_demand_sql(0)} END AS d48_same_slot_hidden
FROM panel"""

OFFSET_SLOT_LOOKUP = f"""
WITH {PANEL_CTES}
SELECT split, row_id,
    {_day48_demand_sql(-4)} AS d48_slot_m4, {_day48_demand_sql(-2)} AS d48_slot_m2, {_day48_demand_sql(-1)} AS d48_slot_m1,
    {_day48_demand_sql(1)} AS d48_slot_p1, {_day48_demand_sql(2)} AS d48_slot_p2, {_day48_demand_sql(4)} AS d48_slot_p4,
    {_day48_demand_sql(8)} AS d48_slot_p8
FROM panel"""

REFERENCE_DAY_STATS = f"""
WITH {PANEL_CTES}
SELECT split, row_id, COLUMNS('d48_.*')
FROM panel
LEFT JOIN (
    SELECT geohash, avg(demand) AS d48_gh_mean, stddev_samp(demand) AS d48_gh_std,
        min(demand) AS d48_gh_min, max(demand) AS d48_gh_max
    FROM day48 GROUP BY ALL
) USING (geohash)
LEFT JOIN (
    SELECT gh_p4, avg(demand) AS d48_p4_mean, stddev_samp(demand) AS d48_p4_std FROM day48 GROUP BY ALL
) USING (gh_p4)
LEFT JOIN (
    SELECT slot, avg(demand) AS d48_slot_mean, stddev_samp(demand) AS d48_slot_std FROM day48 GROUP BY ALL
) USING (slot)"""

_CELL_WINDOW = "PARTITION BY geohash ORDER BY day_no, slot, split = 'score', row_id"

LAG_FEATURES = f"""
WITH {PANEL_CTES}
SELECT split, row_id, lag(demand, 1) OVER ({_CELL_WINDOW}) AS lag_1, lag(demand, 2) OVER ({_CELL_WINDOW}) AS lag_2
FROM panel"""

ROLLING_FEATURES = f"""
WITH {PANEL_CTES}
SELECT split, row_id,
    avg(demand) OVER three AS roll3_mean, max(demand) OVER three AS roll3_max,
    stddev_samp(demand) OVER three AS roll3_std,
    avg(demand) OVER six AS roll6_mean, max(demand) OVER six AS roll6_max, stddev_samp(demand) OVER six AS roll6_std
FROM panel
WINDOW three AS ({_CELL_WINDOW} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    six AS ({_CELL_WINDOW} ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)"""

HISTORY_FALLBACK = f"""
SELECT split, row_id, coalesce(COLUMNS('lag_.*|roll.*'), d48_same_slot, {GLOBAL_MEAN_DEMAND})
FROM ({LAG_FEATURES})
JOIN ({ROLLING_FEATURES}) USING (split, row_id)
JOIN ({SAME_SLOT_LOOKUP}) USING (split, row_id)"""

_AREA_WINDOW = (
    "PARTITION BY gh_p4 ORDER BY day_no, 60 * hour + minute, split DESC, row_id"
)
_AREA_HISTORY_EXPRS = {
    **{f"lag_{lag}": f"lag(known, {lag}) OVER ({_AREA_WINDOW})" for lag in (1, 2)},
    **{
        f"roll{size}_{name}": f"{function}(known) OVER ({_AREA_WINDOW} ROWS BETWEEN {size} PRECEDING AND 1 PRECEDING)"
        for size in (3, 6)
        for name, function in (("mean", "avg"), ("max", "max"), ("std", "stddev_samp"))
    },
}
HISTORY_ANY_SERIES = f"""
WITH {PANEL_CTES}
SELECT split, row_id, {", ".join(f"coalesce({expr}, mean) AS {name}" for name, expr in _AREA_HISTORY_EXPRS.items())}
FROM (SELECT *, CASE WHEN split = 'train' THEN temperature END AS known, avg(known) OVER () AS mean FROM panel)"""

EARLY_PROFILE = f"""
WITH {PANEL_CTES},
slots AS (SELECT geohash, day_no, slot, avg(demand) AS v FROM labelled WHERE slot <= 8 GROUP BY ALL),
centred AS (SELECT *, v - avg(v) OVER (PARTITION BY geohash, day_no) AS deviation FROM slots)
SELECT geohash, day_no, {", ".join(f"max(v) FILTER (slot = {slot}) AS m{slot}" for slot in range(9))},
    avg(v) AS m_mean, stddev_samp(v) AS m_std, max(v) AS m_max, min(v) AS m_min, m8 AS m_last, m0 AS m_first,
    sum(deviation * (slot - 4)) / 60 AS m_trend, max(v) - min(v) AS m_range
FROM centred GROUP BY geohash, day_no"""

EARLY_PROFILE_MOMENTUM = f"""
SELECT geohash, day_no, list_avg([m0, m1, m2]) AS m_first3, list_avg([m6, m7, m8]) AS m_last3,
    m_last3 - m_first3 AS m_momentum, (m8 - m7) - (m1 - m0) AS m_accel,
    CASE WHEN m8 IS NOT NULL AND m_mean <> 0 THEN least(5, m8 / m_mean) END AS m_last_over_mean
FROM ({EARLY_PROFILE})"""

FEATURES_BASELINE = f"""
WITH {PANEL_CTES}
SELECT split, row_id, demand, geohash, road_type, large_vehicles, landmarks, weather,
    coalesce(COLUMNS('^(day_no|lanes|temperature|(hour|minute|slot)(_sin|_cos)?)$')::DOUBLE, -1),
    gh_p3, gh_p4, gh_p5, coalesce(COLUMNS('^(gh_d?l..|gh_dist_centroid|d48_same_slot|d48_(gh|p4|slot)_.*|.*_te)$'), -1)
FROM (SELECT * EXCLUDE (temperature, hour, minute, slot, gh_p3, gh_p4, gh_p5) FROM panel)
JOIN ({IMPUTE_HIERARCHICAL}) USING (split, row_id)
JOIN ({TIME_FEATURES}) USING (split, row_id)
JOIN ({CENTROID_BY_ROWS}) USING (split, row_id)
JOIN ({SAME_SLOT_LOOKUP}) USING (split, row_id)
JOIN ({REFERENCE_DAY_STATS}) USING (split, row_id)
JOIN ({OFFSET_SLOT_LOOKUP}) USING (split, row_id)
JOIN ({ENCODE_LEAVE_ONE_OUT}) USING (split, row_id)"""

# Fold assignment is pseudo-random, so this query reads it from a ``folds(split, row_id, fold)`` view.
FEATURES_ADVANCED_GIVEN_FOLDS = f"""
WITH {PANEL_CTES}
SELECT * EXCLUDE (gh_slot_te, gh_hour_te)
FROM ({FEATURES_BASELINE})
JOIN ({HISTORY_FALLBACK}) USING (split, row_id)
JOIN (
    SELECT split, row_id, fold, {SINGLE_KEY_COLUMNS}, {INTERACTION_COLUMNS} FROM panel JOIN folds USING (split, row_id)
) USING (split, row_id)"""


def _early_window_features_sql(profiles_sql: str) -> str:
    return f"""
WITH {PANEL_CTES}
SELECT split, row_id, demand, coalesce(COLUMNS('^m([0-8]|_.*)$'), -1), slot::DOUBLE AS slot, hour::DOUBLE AS hour,
    sin(2 * pi() * slot / 96) AS slot_sin, cos(2 * pi() * slot / 96) AS slot_cos,
    coalesce(temperature, (SELECT median(temperature) FROM labelled), -1) AS temperature,
    coalesce(lanes, -1)::DOUBLE AS lanes, panel.geohash, gh_p4, road_type, large_vehicles, landmarks, weather
FROM panel LEFT JOIN ({profiles_sql}) profiles
    ON profiles.geohash = panel.geohash AND profiles.day_no = CASE split WHEN 'train' THEN 48 ELSE 49 END
WHERE split = 'score' OR (panel.day_no = 48 AND slot BETWEEN 9 AND 55)"""


FEATURES_EARLY_WINDOW = _early_window_features_sql(EARLY_PROFILE)

FEATURES_EARLY_WINDOW_RICH = _early_window_features_sql(
    f"SELECT * FROM ({EARLY_PROFILE}) JOIN ({EARLY_PROFILE_MOMENTUM}) USING (geohash, day_no)"
)

_TEXT_FEATURES = (
    "geohash, gh_p3, gh_p4, gh_p5, road_type, large_vehicles, landmarks, weather"
)
_ALL_FEATURES = f"""
SELECT * EXCLUDE (row_id, demand) FROM ({FEATURES_BASELINE}) JOIN ({HISTORY_FALLBACK}) USING (split, row_id)"""
_SPLIT_SHARE_COLUMNS = """
count(*) FILTER (split = 'train') / nullif((SELECT count(*) FROM train_panel), 0) AS train,
count(*) FILTER (split = 'score') / nullif((SELECT count(*) FROM score_panel), 0) AS score"""
FEATURE_SHIFT = f"""
WITH features AS MATERIALIZED ({_ALL_FEATURES}),
numbers AS (
    SELECT name, round(value, 8) + 0 AS x, {_SPLIT_SHARE_COLUMNS}
    FROM (UNPIVOT features ON COLUMNS(* EXCLUDE (split, {_TEXT_FEATURES}))) GROUP BY name, x
),
running AS (
    SELECT *, sum(train - score) OVER (PARTITION BY name ORDER BY x) AS gap,
        x BETWEEN min(x) FILTER (train > 0) OVER whole AND max(x) FILTER (train > 0) OVER whole AS seen
    FROM numbers WINDOW whole AS (PARTITION BY name)
),
categories AS (SELECT name, {_SPLIT_SHARE_COLUMNS} FROM (UNPIVOT features ON {_TEXT_FEATURES}) GROUP BY name, value),
found AS (
    SELECT name, max(abs(gap)) AS distance, sum(score * (NOT seen)::INT) AS unseen_share FROM running GROUP BY name
    UNION ALL
    SELECT name, sum(abs(train - score)) / 2, sum(score * (train = 0)::INT) FROM categories GROUP BY name
)
SELECT column_name AS feature, if(column_type = 'VARCHAR', 'category', 'number') AS kind, distance, unseen_share
FROM (DESCRIBE {_ALL_FEATURES}) LEFT JOIN found ON name = column_name WHERE column_name <> 'split'"""
