"""Upserts of labelled rows from a change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from demandcast.functions.numeric import nan_to_null
from demandcast.functions.sql import aggregate, select
from demandcast.sources.schemas import TRAIN_PANEL

# A stored panel tracks each row's source message, so a late-arriving older message cannot overwrite it.
TRACKED_PANEL_SCHEMA = {
    **TRAIN_PANEL,
    "message_id": "bigint",
    "received_at": "timestamp_ntz",
    "change": "string",
}


def filter_valid_readings(feed_df: DataFrame) -> DataFrame:
    """Drop messages with NULL or NaN demand, which indicates a failed reading."""
    return feed_df.filter(f"{nan_to_null('demand')} IS NOT NULL")


def get_latest_messages(messages_df: DataFrame) -> DataFrame:
    """Return the latest message per ``row_id`` by ``received_at``, breaking ties by the largest ``message_id``."""
    payload_cols = ", ".join(name for name in messages_df.columns if name != "row_id")
    latest_df = aggregate(
        messages_df,
        ["row_id"],
        winner=f"max_by(struct({payload_cols}), struct(received_at, message_id))",
    )
    return select(latest_df, "row_id", "winner.*")


def add_tracking_columns(train_df: DataFrame) -> DataFrame:
    """Convert a train table to a tracked panel, with NULL message metadata and every row marked ``kept``."""
    null_metadata = {
        name: f"CAST(NULL AS {TRACKED_PANEL_SCHEMA[name]})"
        for name in ("message_id", "received_at")
    }
    return select(train_df, *TRAIN_PANEL, **null_metadata, change="'kept'")


def to_change_records(feed_df: DataFrame) -> DataFrame:
    """Convert the latest valid message per id to a tracked row, marked ``inserted`` until matched to an existing row."""
    latest_df = get_latest_messages(
        select(
            filter_valid_readings(feed_df),
            *(name for name in TRACKED_PANEL_SCHEMA if name != "change"),
        )
    )
    return select(latest_df, "*", change="'inserted'")


def resolve(rows: DataFrame) -> DataFrame:
    """Merge tracked rows and change records into one row per id.

    The merge is idempotent, order-independent and can be applied incrementally. ``change`` is ``kept`` or
    ``updated`` for rows of the original panel and ``inserted`` for new rows. Only ids with a change record
    are aggregated; the rest pass through an anti join.
    """
    original_df = rows.filter("change = 'kept'")
    changes_df = rows.filter("change != 'kept'")
    changed_ids_df = changes_df.select("row_id")
    replaced_df = original_df.select("row_id", "change").join(
        changed_ids_df, "row_id", "semi"
    )
    columns = ", ".join(name for name in TRACKED_PANEL_SCHEMA if name != "change")
    upserts_df = aggregate(
        changes_df.unionByName(replaced_df, allowMissingColumns=True),
        ["row_id"],
        winner=f"max_by(struct({columns}), struct(received_at, message_id))",
        change="if(every(change = 'inserted'), 'inserted', 'updated')",
    )
    return original_df.join(changed_ids_df, "row_id", "anti").unionByName(
        select(upserts_df, "winner.*", "change")
    )
