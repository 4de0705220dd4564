"""The expected final output of each streaming job, as DuckDB SQL batch queries over the full input."""

from demandcast.queries.features_sql import EARLY_PROFILE
from demandcast.queries.forecasts_sql import BASE_BLEND, raised
from demandcast.queries.inputs_sql import (
    PANEL_CTES,
    GLOBAL_MEAN_DEMAND,
    r2,
    specialist_pairs_cte,
)
from demandcast.queries.panels_sql import VALIDATED_LINES_CTES, LATEST_MESSAGES

STREAM_INGEST_CSV = f"""
WITH {VALIDATED_LINES_CTES}
SELECT file_name, count(line_id) - count(reason) AS n_accepted, count(reason) AS n_rejected,
    avg(demand) FILTER (reason IS NULL) AS mean_demand
FROM (SELECT DISTINCT file_name FROM panel_lines) LEFT JOIN judged USING (file_name) GROUP BY file_name"""

STREAM_LATEST_READINGS = f"SELECT row_id, message_id, geohash, day_no, time_text, demand FROM ({LATEST_MESSAGES})"

STREAM_AREA_DEMAND = """
WITH messages AS (
    SELECT DISTINCT message_id, geohash[:4] AS gh_p4, day_no, demand, received_at,
        60 * split_part(time_text, ':', 1)::INT + split_part(time_text, ':', 2)::INT AS minutes
    FROM demand_feed WHERE demand IS NOT NULL
)
SELECT gh_p4, day_no, minutes // 15 AS slot, count(*) AS n_messages,
    count(*) FILTER (received_at > TIMESTAMP '2025-02-17' + to_days(day_no - 48) + to_minutes(minutes + 60)) AS n_late,
    avg(demand) AS mean_demand, max(demand) AS max_demand
FROM messages GROUP BY 1, 2, 3"""

STREAM_EARLY_PROFILE = EARLY_PROFILE

STREAM_CELL_HISTORY = f"""
WITH {PANEL_CTES},
cells AS (
    SELECT geohash, count(*) AS n_rows, max(day_no) AS last_day, last(slot ORDER BY day_no, slot) AS last_slot,
        list(demand ORDER BY day_no DESC, slot DESC, row_id DESC) AS back
    FROM labelled GROUP BY geohash
)
SELECT * EXCLUDE (back), back[1] AS lag_1, back[2] AS lag_2,
    list_avg(back[:3]) AS roll3_mean, list_max(back[:3]) AS roll3_max, list_stddev_samp(back[:3]) AS roll3_std,
    list_avg(back[:6]) AS roll6_mean, list_max(back[:6]) AS roll6_max, list_stddev_samp(back[:6]) AS roll6_std
FROM cells"""

STREAM_ENCODING_REFRESH = f"""
WITH {PANEL_CTES}
SELECT geohash, hour, count(*) AS n_rows, (sum(demand) + 10 * {GLOBAL_MEAN_DEMAND}) / (count(*) + 10) AS gh_hour_te
FROM labelled GROUP BY geohash, hour"""

STREAM_BLEND_PREDICTIONS = f"""
WITH {specialist_pairs_cte("stack_preds")}
SELECT row_id, {raised(BASE_BLEND, f"s - {BASE_BLEND} >= 0.1")} AS demand FROM pairs"""

STREAM_FORECAST_ACCURACY = f"""
SELECT split_part(time_text, ':', 1)::INT AS hour, count(*) AS n_rows, avg(a.demand - l.demand) AS bias,
    avg(pow(a.demand - l.demand, 2)) AS mse, {r2("a.demand", "l.demand")} AS r2
FROM late_labels l JOIN anchor_preds a USING (row_id) JOIN score_panel USING (row_id) GROUP BY 1"""
