"""Tests for delivery ingestion, panel storage and upserts."""

from datetime import datetime
from itertools import permutations

import pytest

from demandcast.operators import deliveries, feed
from demandcast.plans import stored_panels
from demandcast.plans.ingest import DeliveryStore
from demandcast.sources.delivery_files import read_delivery_lines
from demandcast.sources.log_table import LogTable
from demandcast.sources.schemas import PANEL_LINES
from tests.helpers import (
    collect_sorted,
    column,
    make_feed_df,
    make_df,
    reading,
    score_rows,
    settings,
    train_rows,
)

HEADER = "Index,geohash,day,timestamp,demand,RoadType,NumberofLanes,LargeVehicles,Landmarks,Temperature,Weather"
VALID_LINE = "1,qp02z1,48,2:0,0.5,local,2,banned,school,10.5,rain"

# Synthetic malformed lines, each paired with the first validation check it should fail.
INVALID_LINES = [
    (None, "fields"),
    ("", "fields"),
    (VALID_LINE + ",", "fields"),
    (VALID_LINE.replace("rain", '"rain'), "fields"),
    (HEADER, "index"),
    ("," * 10, "index"),
    ("9223372036854775808" + VALID_LINE[1:], "index"),
    (VALID_LINE.replace("qp02z1,48", "QP02Z1,x"), "geohash"),
    (VALID_LINE.replace("48", "48 "), "day"),
    (VALID_LINE.replace("2:0", "24:00"), "time"),
    (VALID_LINE.replace("2:0", "2:000"), "time"),
    (VALID_LINE.replace(",0.5,", ",NaN,"), "demand"),
    (VALID_LINE.replace(",0.5,", ",1.01,"), "demand"),
    (VALID_LINE.replace(",0.5,", ',"",'), "demand"),
]


def make_lines_df(spark, **files):
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return make_df(
        spark, PANEL_LINES, [(line_id, *row) for line_id, row in enumerate(rows)]
    )


def make_message(message_id, row_id, demand, minute):
    return reading(
        demand,
        message_id=message_id,
        row_id=row_id,
        received_at=datetime(2025, 2, 17, 0, minute),
    )


def test_rejection_reason_is_first_failed_check(spark, either_size):
    parsed_df = deliveries.parse_lines(
        make_lines_df(
            spark, one=[HEADER, VALID_LINE, *(line for line, _ in INVALID_LINES)]
        )
    )
    assert column(deliveries.get_rejected_lines(parsed_df), "reason", by="line_no") == [
        reason for _, reason in INVALID_LINES
    ]


def test_parses_each_file_with_its_own_header(spark):
    header = '"Weather",Temperature,Landmarks,LargeVehicles,NumberofLanes,RoadType,timestamp,day,geohash,Index'
    line = '"rain, light",21.5°C,"the ""Old"" Mill","",two, local,02:15,49,qp02z1,"-3"'
    lines_df = make_lines_df(
        spark,
        a=[HEADER, VALID_LINE.replace(",0.5,", ",5E-1,")],
        b=[header, line],
        c=[header],
    )
    parsed_df = deliveries.parse_lines(lines_df)
    assert collect_sorted(deliveries.get_accepted_rows(parsed_df)) == [
        (
            "a",
            "train",
            1,
            "qp02z1",
            48,
            "2:0",
            0.5,
            "local",
            2,
            "banned",
            "school",
            10.5,
            "rain",
        ),
        (
            "b",
            "score",
            -3,
            "qp02z1",
            49,
            "02:15",
            None,
            " local",
            None,
            None,
            'the "Old" Mill',
            None,
            "rain, light",
        ),
    ]
    assert collect_sorted(deliveries.count_lines_per_file(parsed_df)) == [
        ("a", 1, 0, 0.5),
        ("b", 1, 0, None),
        ("c", 0, 0, None),
    ]


def test_loads_each_delivery_exactly_once_after_interruption(
    spark, tmp_path, monkeypatch
):
    store = DeliveryStore(spark, str(tmp_path))
    lines = [HEADER, VALID_LINE, VALID_LINE, ""]
    assert (store.accepted().count(), store.files().count()) == (0, 0)
    store.load(make_lines_df(spark, a=lines))

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(LogTable, "add", raise_interrupted)
        store.load(make_lines_df(spark, b=lines))
    assert store.accepted().count() == 2

    for _ in range(2):
        store.load(make_lines_df(spark, a=lines, b=lines))
    assert column(store.accepted(), "file_name", by="file_name") == ["a", "a", "b", "b"]
    assert column(store.quarantine(), "file_name", by="file_name") == ["a", "b"]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    numbered_lines = [
        f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 500)
    ]
    files = {"big 1+1%.csv": numbered_lines, "small.csv": ["only"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines) + "\r\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        actual_df = read_delivery_lines(spark, str(tmp_path))
    assert collect_sorted(actual_df.drop("line_id")) == collect_sorted(
        make_lines_df(spark, **files).drop("line_id")
    )


def test_prepared_panel_is_partitioned_by_day_and_overwritten_on_rerun(spark, tmp_path):
    score_df = score_rows(spark, reading(day=49))
    stored_panels.prepare_panel(
        train_rows(spark, reading(0.9, day=47)), score_df, str(tmp_path)
    )
    stored_df = stored_panels.prepare_panel(
        train_rows(spark, reading(0.1, weather="")), score_df, str(tmp_path)
    )
    actual_df = stored_df.select("split", "day_no", "weather", "lanes")
    assert collect_sorted(actual_df) == [
        ("score", 49, "Missing", -1),
        ("train", 48, "", -1),
    ]
    assert sum("split=train/day_no=48" in file for file in stored_df.inputFiles()) == 1


def test_feed_merge_is_order_independent_and_idempotent(spark):
    panel_df = feed.add_tracking_columns(
        train_rows(spark, reading(0.1, lanes=2), reading(0.2, lanes=2))
    )
    batches = [
        [make_message(9, 0, 0.3, minute=1), make_message(4, 7, 0.6, minute=5)],
        [
            make_message(2, 0, 0.4, minute=2),
            make_message(5, 7, 0.7, minute=5),
            make_message(6, 1, None, minute=9),
        ]
        * 2,
    ]
    for batch_order in permutations(batches):
        first_df, second_df = (
            feed.to_change_records(make_feed_df(spark, *batch)) for batch in batch_order
        )
        merged_df = feed.resolve(
            feed.resolve(panel_df.unionByName(first_df))
            .unionByName(second_df)
            .unionByName(first_df)
        )
        actual_df = merged_df.select(
            "row_id", "demand", "lanes", "message_id", "change"
        )
        assert collect_sorted(actual_df) == [
            (0, 0.4, None, 2, "updated"),
            (1, 0.2, 2, None, "kept"),
            (7, 0.7, None, 5, "inserted"),
        ]


def test_failed_upsert_leaves_panel_readable(spark, tmp_path):
    stored_panels.store_training_panel(train_rows(spark, reading(0.1)), str(tmp_path))
    messages_df = make_feed_df(spark, make_message(1, 0, 0.9, minute=1))
    with pytest.raises(Exception, match="stopped"):
        stored_panels.upsert_training_panel(
            messages_df.filter("raise_error('stopped') IS NULL"), str(tmp_path)
        )
    assert column(
        stored_panels.read_training_panel(spark, str(tmp_path)), "demand"
    ) == [0.1]
    assert column(
        stored_panels.upsert_training_panel(messages_df, str(tmp_path)), "demand"
    ) == [0.9]


def test_upsert_writes_only_change_records(spark, tmp_path):
    stored_panels.store_training_panel(
        train_rows(spark, *(reading(n / 5000) for n in range(5000))), str(tmp_path)
    )
    for step in range(9):
        merged_df = stored_panels.upsert_training_panel(
            make_feed_df(spark, make_message(step, 0, 0.9, step)), str(tmp_path)
        )
    assert spark.read.parquet(str(tmp_path)).count() == 5000 + 9 + 1
    assert collect_sorted(merged_df.groupBy("change", "message_id").count()) == [
        ("kept", None, 4999),
        ("updated", 8, 1),
    ]
