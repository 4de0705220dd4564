"""DuckDB reference SQL for the demand strata and encoding queries."""

from demandcast.queries.inputs_sql import DEMAND_BIN, PANEL_CTES, GLOBAL_MEAN_DEMAND


def _holdout_encoding_sql(
    name: str, key: str, smoothing: int, holdout_key: str, target: str = "demand"
) -> str:
    """Build a smoothed target encoding over ``key``, excluding rows that share the current row's ``holdout_key``."""
    window = f"""OVER (
        PARTITION BY {key} ORDER BY {holdout_key} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    )"""
    label = f"CASE WHEN split = 'train' THEN {target} END"
    total = f"coalesce(sum({label}) {window}, 0)"
    count = f"count({label}) {window}"
    return f"({total} + {smoothing} * (SELECT avg({target}) FROM labelled)) / ({count} + {smoothing}) AS {name}"


SINGLE_KEY_COLUMNS = ", ".join(
    _holdout_encoding_sql(f"{key}_te", key, 20, "fold")
    for key in ("geohash", "gh_p4", "road_type", "weather")
)
INTERACTION_COLUMNS = ", ".join(
    _holdout_encoding_sql(
        f"{location_key}_{time_key}_te", f"{location_key}, {time_key}", 15, "fold"
    )
    for location_key, time_key in (
        ("geohash", "slot"),
        ("geohash", "hour"),
        ("gh_p4", "slot"),
    )
)
_PANEL_WITH_ID_FOLDS = "(SELECT *, CASE WHEN split = 'train' THEN (row_id % 5 + 5) % 5 END::INT AS fold FROM panel)"

DEMAND_BINS_AND_WEIGHTS = f"""
SELECT row_id, {DEMAND_BIN} AS demand_bin,
    CASE WHEN demand >= 0.98 THEN 12.5 WHEN demand >= 0.85 THEN 2.5 ELSE 1 END::DOUBLE AS weight
FROM train_panel"""

ENCODE_SMOOTHED = f"""
WITH {PANEL_CTES}
SELECT feature, feature_value, count(demand) AS n_rows,
    (coalesce(sum(demand), 0) + 20 * {GLOBAL_MEAN_DEMAND}) / (count(demand) + 20) AS encoding
FROM (UNPIVOT panel ON geohash, gh_p4, road_type, weather INTO NAME feature VALUE feature_value)
GROUP BY feature, feature_value"""

ENCODE_LEAVE_ONE_OUT = f"""
WITH {PANEL_CTES}
SELECT split, row_id,
    {_holdout_encoding_sql("gh_slot_te", "geohash, slot", 10, "split, row_id")},
    {_holdout_encoding_sql("gh_hour_te", "geohash, hour", 10, "split, row_id")}
FROM panel"""

ENCODE_OUT_OF_FOLD = f"WITH {PANEL_CTES} SELECT split, row_id, fold, {SINGLE_KEY_COLUMNS} FROM {_PANEL_WITH_ID_FOLDS}"

ENCODE_INTERACTIONS = f"WITH {PANEL_CTES} SELECT split, row_id, fold, {INTERACTION_COLUMNS} FROM {_PANEL_WITH_ID_FOLDS}"

ENCODE_COLUMN_LISTS = f"""
WITH {PANEL_CTES}
SELECT split, row_id, fold,
    {_holdout_encoding_sql("road_type_weather_te", "road_type, weather", 20, "fold")},
    {_holdout_encoding_sql("gh_p4_landmarks_hour_te", "gh_p4, landmarks, hour", 20, "fold")},
    {_holdout_encoding_sql("temperature_by_weather_day_te", "weather, day_no", 20, "fold", "temperature")}
FROM {_PANEL_WITH_ID_FOLDS}"""

_CATEGORICAL_COLUMNS = (
    "geohash",
    "gh_p3",
    "gh_p4",
    "gh_p5",
    "road_type",
    "weather",
    "large_vehicles",
    "landmarks",
)
_ORDINAL_CODE_COLUMNS = ", ".join(
    f"(dense_rank() OVER (ORDER BY {name}) - 1)::INT AS {name}_code"
    for name in _CATEGORICAL_COLUMNS
)
ENCODE_ORDINAL = (
    f"WITH {PANEL_CTES} SELECT split, row_id, {_ORDINAL_CODE_COLUMNS} FROM panel"
)

_PRECEDING_ROWS_WINDOW = "ORDER BY split DESC, md5('2026:' || row_id), row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ORDERED_MEAN_COLUMNS = ", ".join(
    f"""(coalesce(sum(demand) OVER (PARTITION BY {name} {_PRECEDING_ROWS_WINDOW}), 0) + 0.094)
        / (count(demand) OVER (PARTITION BY {name} {_PRECEDING_ROWS_WINDOW}) + 1) AS {name}_ordered"""
    for name in _CATEGORICAL_COLUMNS
)
ENCODE_ORDERED = (
    f"WITH {PANEL_CTES} SELECT split, row_id, {_ORDERED_MEAN_COLUMNS} FROM panel"
)
