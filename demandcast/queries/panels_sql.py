"""The panel queries in DuckDB SQL."""

from demandcast.queries.inputs_sql import PANEL_CTES

SCAN_PANEL_CSV = f"""
WITH {PANEL_CTES}
SELECT * EXCLUDE (split) REPLACE (
    nullif(road_type, '') AS road_type, nullif(large_vehicles, '') AS large_vehicles,
    nullif(landmarks, '') AS landmarks, nullif(weather, '') AS weather
), split
FROM tagged"""

PREPARE_PANEL = f"""
WITH {PANEL_CTES}
SELECT split, row_id, geohash, day_no, time_text, demand, road_type, large_vehicles, landmarks, weather,
    coalesce(lanes, -1)::DOUBLE AS lanes, coalesce(temperature, -1) AS temperature
FROM panel"""

LATEST_MESSAGES = """
SELECT * FROM demand_feed WHERE demand IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY received_at DESC, message_id DESC) = 1"""

UPSERT_PANEL = f"""
WITH winners AS ({LATEST_MESSAGES})
SELECT *, NULL::BIGINT AS message_id, 'kept' AS change FROM train_panel ANTI JOIN winners USING (row_id)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at),
    CASE WHEN row_id IN (SELECT row_id FROM train_panel) THEN 'updated' ELSE 'inserted' END AS change
FROM winners"""

VALIDATED_LINES_CTES = r"""
split_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
            lambda field: nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        ) END AS fields
    FROM panel_lines
),
records AS (
    SELECT line.* EXCLUDE (fields),
        CASE WHEN list_contains(header.fields, 'demand') THEN 'train' ELSE 'score' END AS split,
        CASE WHEN len(line.fields) = len(header.fields) THEN map(header.fields, line.fields) END AS field
    FROM split_lines line JOIN split_lines header ON header.file_name = line.file_name AND header.line_no = 1
    WHERE line.line_no > 1
),
forms AS (SELECT '[+-]?\d+' AS whole, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS fraction),
typed AS (
    SELECT records.*,
        CASE WHEN field['Index'] SIMILAR TO whole THEN try_cast(field['Index'] AS BIGINT) END AS row_id,
        field['geohash'] AS geohash,
        CASE WHEN field['day'] SIMILAR TO whole THEN try_cast(field['day'] AS INT) END AS day_no,
        field['timestamp'] AS time_text,
        CASE WHEN field['demand'] SIMILAR TO fraction THEN try_cast(field['demand'] AS DOUBLE) END AS demand,
        CASE WHEN field['NumberofLanes'] SIMILAR TO whole THEN try_cast(field['NumberofLanes'] AS INT) END AS lanes,
        CASE WHEN field['Temperature'] SIMILAR TO fraction THEN try_cast(field['Temperature'] AS DOUBLE) END AS degrees
    FROM records, forms
),
judged AS (
    SELECT *, CASE
        WHEN field IS NULL THEN 'fields'
        WHEN row_id IS NULL THEN 'index'
        WHEN coalesce(geohash, '') NOT SIMILAR TO '[0-9b-hjkmnp-z]{6}' THEN 'geohash'
        WHEN day_no IS NULL THEN 'day'
        WHEN coalesce(time_text, '') NOT SIMILAR TO '(\d|[01]\d|2[0-3]):(\d|[0-5]\d)' THEN 'time'
        WHEN split = 'train' AND coalesce(demand, -1) NOT BETWEEN 0 AND 1 THEN 'demand'
    END AS reason
    FROM typed
)"""

INGEST_PANEL_CSV = f"""
WITH {VALIDATED_LINES_CTES}
SELECT file_name, split, row_id, geohash, day_no, time_text, demand, field['RoadType'] AS road_type, lanes,
    field['LargeVehicles'] AS large_vehicles, field['Landmarks'] AS landmarks,
    CASE WHEN isfinite(degrees) THEN degrees END AS temperature, field['Weather'] AS weather
FROM judged WHERE reason IS NULL"""

QUARANTINE_PANEL_CSV = f"""
WITH {VALIDATED_LINES_CTES}
SELECT line_id, file_name, line_no, line_text, reason FROM judged WHERE reason IS NOT NULL"""

AUDIT_PANEL_KEYS = f"""
WITH {PANEL_CTES}
SELECT split, geohash, day_no, slot, count(*) AS n_rows, min(row_id) AS first_row_id,
    count(DISTINCT demand) AS n_demands, min(demand) AS min_demand, max(demand) AS max_demand
FROM panel GROUP BY ALL HAVING count(*) > 1"""

PANEL_COVERAGE = f"""
WITH {PANEL_CTES}
SELECT split, day_no, slot, count(*) AS n_rows, count(DISTINCT geohash) AS n_cells, count(DISTINCT gh_p4) AS n_areas,
    count(DISTINCT geohash) FILTER (geohash NOT IN (SELECT geohash FROM day48)) AS n_cells_without_history,
    count(*) - count(temperature) AS n_missing_temperature, avg(demand) AS mean_demand
FROM panel GROUP BY split, day_no, slot"""

DEMAND_DRIVERS = f"""
WITH {PANEL_CTES},
attributes AS (
    SELECT demand, geohash, gh_p4, slot::TEXT AS slot, hour::TEXT AS hour, road_type,
        coalesce(lanes::TEXT, 'none') AS lanes, large_vehicles, landmarks, weather
    FROM labelled
),
means AS (
    SELECT attribute, count(*) AS n, avg(demand) AS mean
    FROM (UNPIVOT attributes ON COLUMNS(* EXCLUDE demand) INTO NAME attribute VALUE content)
    GROUP BY attribute, content
)
SELECT attribute, count(n) AS n_groups,
    sum(n * pow(mean - (SELECT avg(demand) FROM labelled), 2))
        / (SELECT var_pop(demand) * count(*) FROM labelled HAVING count(DISTINCT demand) > 1) AS explained
FROM unnest(['geohash', 'gh_p4', 'slot', 'hour', 'road_type', 'lanes', 'large_vehicles', 'landmarks', 'weather'])
    AS names(attribute)
LEFT JOIN means USING (attribute) GROUP BY attribute"""
