"""DuckDB SQL fragments shared across queries, written for readability rather than scalability."""

PANEL_CTES = """
tagged AS (
    SELECT 'train' AS split, * FROM train_panel
    UNION ALL BY NAME
    SELECT 'score' AS split, * FROM score_panel
),
panel AS (
    SELECT * REPLACE (
            coalesce(road_type, 'Missing') AS road_type,
            coalesce(large_vehicles, 'Missing') AS large_vehicles,
            coalesce(landmarks, 'Missing') AS landmarks,
            coalesce(weather, 'Missing') AS weather,
            CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature
        ),
        split_part(time_text, ':', 1)::INT AS hour,
        split_part(time_text, ':', 2)::INT AS minute,
        4 * split_part(time_text, ':', 1)::INT + split_part(time_text, ':', 2)::INT // 15 AS slot,
        geohash[:3] AS gh_p3, geohash[:4] AS gh_p4, geohash[:5] AS gh_p5
    FROM tagged
),
labelled AS (SELECT * FROM panel WHERE split = 'train'),
day48 AS (SELECT * FROM labelled WHERE day_no = 48)"""

GLOBAL_MEAN_DEMAND = "(SELECT avg(demand) FROM train_panel)"

CELL_CTES = """
bits AS (
    SELECT geohash, place,
        ((strpos('0123456789bcdefghjkmnpqrstuvwxyz', geohash[place // 5 + 1]) - 1) >> (4 - place % 5)) & 1 AS is_upper
    FROM (SELECT geohash, unnest(range(5 * length(geohash))) AS place FROM (SELECT DISTINCT geohash FROM panel))
),
cells AS (
    SELECT geohash,
        sum((2 * is_upper - 1) * 45 / pow(2, place // 2)) FILTER (place % 2 = 1) AS lat,
        sum((2 * is_upper - 1) * 90 / pow(2, place // 2)) FILTER (place % 2 = 0) AS lon,
        min(45 / pow(2, place // 2)) FILTER (place % 2 = 1) AS lat_err,
        min(90 / pow(2, place // 2)) FILTER (place % 2 = 0) AS lon_err
    FROM bits GROUP BY geohash
)"""

CANDIDATE_VALUES_CTE = """
candidate_values AS (
    SELECT candidate, row_id, CASE WHEN min(demand) = max(demand) THEN min(demand) ELSE avg(demand) END AS demand
    FROM candidate_preds WHERE NOT isnan(demand) GROUP BY ALL
)"""

DEMAND_BIN = "len(list_filter([0.05, 0.15, 0.35, 0.65, 0.9]::DOUBLE[], lambda edge: edge <= demand))::INT"


def specialist_pairs_cte(table: str) -> str:
    """Build the ``pairs`` CTE, joining a forecast (``b``) to the specialist (``s``) and dropping null or NaN values."""
    return f"""
pairs AS (
    SELECT DISTINCT row_id, saved.demand AS b, specialist.demand AS s
    FROM {table} saved JOIN specialist_preds specialist USING (row_id)
    WHERE NOT isnan(saved.demand) AND NOT isnan(specialist.demand)
)"""


def clip(value: str) -> str:
    return f"least(1, greatest(0, {value}))"


def r2(prediction: str, label: str) -> str:
    sum_squared_errors = f"sum(pow({prediction} - {label}, 2))"
    return f"""CASE
        WHEN count({label}) < 2 THEN NULL
        WHEN count(DISTINCT {label}) = 1 THEN ({sum_squared_errors} = 0)::DOUBLE
        ELSE 1 - {sum_squared_errors} / (var_pop({label}) * count({label}))
    END"""
