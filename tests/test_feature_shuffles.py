"""Tests for the number of shuffles needed to build a feature table."""

from demandcast.operators.history import with_history
from demandcast.operators.panel import build_split_panel
from demandcast.operators.reference_day import build_slot_lookup
from demandcast.scale.lookup import join_lookups
from demandcast.scale.skew import find_hot_keys_by_column
from tests.helpers import (
    CELL,
    NEXT_CELL,
    assert_same_table,
    get_executed_plan,
    reading,
    settings,
    train_rows,
)


def test_history_window_and_geohash_join_share_one_shuffle(spark, either_size):
    readings = [
        reading(slot / 50, CELL if slot % 5 else NEXT_CELL, slot=slot)
        for slot in range(50)
    ]
    panel = build_split_panel(train_rows(spark, *readings), "train")
    hot_keys = find_hot_keys_by_column(panel, "geohash")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        baseline_df, shared_shuffle_df = (
            join_lookups(
                with_history(panel, hot=hot_keys["geohash"], before_join=before_join),
                build_slot_lookup(panel),
                hot=hot_keys,
            )
            for before_join in (False, True)
        )
        assert (
            "Exchange"
            not in get_executed_plan(shared_shuffle_df).partition("Window")[0]
        )
        assert_same_table(shared_shuffle_df.toArrow(), baseline_df.toArrow())
