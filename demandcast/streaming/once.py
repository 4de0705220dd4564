"""Streaming deduplication and joins that emit each key exactly once, regardless of duplicates or late arrivals.

A streaming ``dropDuplicates`` or join shuffles every duplicate of a row to one task, whereas an aggregation combines
them map-side first. Each micro-batch has a single timestamp, which is unchanged on replay, so a key is new if all
its rows carry the current batch timestamp. Both functions require the update output mode.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from demandcast.functions.sql import aggregate, select
from demandcast.operators.predictions import source_column_expr, union_valid_predictions


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Emit one row per key, in the batch where it first appears. Rows with the same key are assumed identical."""
    value_aggs = {name: f"first({name})" for name in stream_df.columns if name != key}
    deduped_df = aggregate(
        _with_batch_time(stream_df),
        [key],
        **value_aggs,
        _seen=_single_timestamp_agg("_batch_time"),
    )
    return deduped_df.filter("_seen = current_timestamp()").drop("_seen")


def join_prediction_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Join prediction streams on row id, one column per stream. Each id is emitted in the batch that completes it."""
    value_aggs = {name: f"max({source_column_expr(name, 'value')})" for name in streams}
    arrival_aggs = {
        f"_{name}_seen": _single_timestamp_agg(source_column_expr(name, "_batch_time"))
        for name in streams
    }
    joined_df = aggregate(
        _with_batch_time(union_valid_predictions(streams)),
        ["row_id"],
        **value_aggs,
        **arrival_aggs,
    )
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in value_aggs)
    return joined_df.filter(
        f"{is_complete} AND current_timestamp() IN ({', '.join(arrival_aggs)})"
    ).drop(*arrival_aggs)


def _with_batch_time(stream_df: DataFrame) -> DataFrame:
    return select(stream_df, "*", _batch_time="current_timestamp()")


def _single_timestamp_agg(time_expr: str) -> str:
    """Build an aggregate expression for a group's timestamp, which is NULL if it has several distinct ones."""
    return f"if(min({time_expr}) = max({time_expr}), min({time_expr}), NULL)"
