"""Table schemas and the mapping from column names to CSV headers."""

from __future__ import annotations

from collections.abc import Mapping

from demandcast.functions.sql import quoted

TRAIN_PANEL = {
    "row_id": "bigint",
    "geohash": "string",
    "day_no": "int",
    "time_text": "string",
    "demand": "double",
    "road_type": "string",
    "lanes": "int",
    "large_vehicles": "string",
    "landmarks": "string",
    "temperature": "double",
    "weather": "string",
}
SCORE_PANEL = {name: dtype for name, dtype in TRAIN_PANEL.items() if name != "demand"}
PREDICTIONS = {"row_id": "bigint", "demand": "double"}
PANEL_LINES = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}
DEMAND_FEED = {"message_id": "bigint", **TRAIN_PANEL, "received_at": "timestamp_ntz"}

TABLES = {
    "train_panel": TRAIN_PANEL,
    "score_panel": SCORE_PANEL,
    "panel_lines": PANEL_LINES,
    "demand_feed": DEMAND_FEED,
    "anchor_preds": PREDICTIONS,
    "early_preds": PREDICTIONS,
    "stack_preds": PREDICTIONS,
    "specialist_preds": PREDICTIONS,
    "late_labels": PREDICTIONS,
    "candidate_preds": {"row_id": "bigint", "candidate": "string", "demand": "double"},
    "fold_preds": {"row_id": "bigint", "fold": "int", "prediction": "double"},
}

# The header name of each column in panel and prediction CSV files.
CSV_HEADERS = {
    "row_id": "Index",
    "geohash": "geohash",
    "day_no": "day",
    "time_text": "timestamp",
    "demand": "demand",
    "road_type": "RoadType",
    "lanes": "NumberofLanes",
    "large_vehicles": "LargeVehicles",
    "landmarks": "Landmarks",
    "temperature": "Temperature",
    "weather": "Weather",
}

CATEGORIES = ("road_type", "large_vehicles", "landmarks", "weather")


def to_ddl(schema: Mapping[str, str]) -> str:
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())
