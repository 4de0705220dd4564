"""Streams end in the batch answer although their input is shuffled, they are restarted, and they crash mid-batch."""

import re
from contextlib import contextmanager
from itertools import count

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from demandcast.operators.peaks import PEAK_RULE
from demandcast.queries import streams, streams_sql
from demandcast.queries.catalog import discover_queries, get_reference_sql
from demandcast.sources.delivery_files import read_raw_lines, read_delivery_lines
from demandcast.sources.log_table import LogTable
from demandcast.sources.schemas import PREDICTIONS, TABLES
from demandcast.sources.tables import read_tables, table_path
from demandcast.streaming.features import CellHistory, CellHourEncodings, EarlyProfiles
from demandcast.streaming.feed import AreaDemand, LatestReadings
from demandcast.streaming.forecasts import BlendedPredictions, ForecastAccuracy
from demandcast.streaming.ingest import DeliveryIngest
from demandcast.streaming.replay import replay_table, read_parquet_stream
from tests.helpers import (
    NAN,
    collect_sorted,
    assert_same_table,
    forecast,
    get_executed_plan,
    reading,
    run_sql,
    score_rows,
    settings,
)
from tests.test_stored_panels import VALID_LINE, HEADER

JOBS = [
    (LatestReadings, [], ["demand_feed"], streams_sql.STREAM_LATEST_READINGS),
    (AreaDemand, [], ["demand_feed"], streams_sql.STREAM_AREA_DEMAND),
    (EarlyProfiles, [], ["train_panel"], streams_sql.STREAM_EARLY_PROFILE),
    (CellHistory, [], ["train_panel"], streams_sql.STREAM_CELL_HISTORY),
    (CellHourEncodings, [], ["train_panel"], streams_sql.STREAM_ENCODING_REFRESH),
    (
        BlendedPredictions,
        [],
        ["stack_preds", "specialist_preds"],
        streams_sql.STREAM_BLEND_PREDICTIONS,
    ),
    (
        ForecastAccuracy,
        ["anchor_preds", "score_panel"],
        ["late_labels"],
        streams_sql.STREAM_FORECAST_ACCURACY,
    ),
]


@contextmanager
def crash_after_storing(monkeypatch, batch=0):
    """Stop the stream at the worst moment: its batch is in the table but not yet in the checkpoint."""
    add, stored = LogTable.add, count()

    def add_and_crash(*args):
        add(*args)
        if next(stored) == batch:
            raise InterruptedError("crashed for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed for the test"
    ):
        patch.setattr(LogTable, "add", add_and_crash)
        yield


@pytest.mark.parametrize(
    ("job", "at_rest", "streamed", "sql"), JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_a_stream_survives_restarts_and_any_arrival_order(
    spark, data_root, tmp_path, monkeypatch, job, at_rest, streamed, sql
):
    folder = f"{data_root}/sf0.001"
    draw = np.random.default_rng(9)
    tables = {name: pq.read_table(table_path(folder, name)) for name in streamed}
    waves = {
        name: np.array_split(draw.permutation(len(table)), 3)
        for name, table in tables.items()
    }

    def land_and_run(wave):
        for name, table in tables.items():
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                table.take(waves[name][wave]), tmp_path / name / f"{wave}.parquet"
            )
        watched = [
            read_parquet_stream(spark, str(tmp_path / name), TABLES[name])
            for name in streamed
        ]
        return job(
            spark, str(tmp_path / "job"), *read_tables(spark, folder, *at_rest)
        ).catch_up(*watched)

    assert land_and_run(0).count() > 0
    with crash_after_storing(monkeypatch):
        land_and_run(1)
    assert_same_table(land_and_run(2).toArrow(), run_sql(sql, folder))


def test_csv_files_are_loaded_as_they_land(spark, data_root, tmp_path, monkeypatch):
    folder = f"{data_root}/sf0.001"
    landing = tmp_path / "landing"
    landing.mkdir()
    lines = (
        pq.read_table(table_path(folder, "panel_lines"))
        .sort_by("line_no")
        .to_pandas()
        .fillna("")
    )
    first, *others = lines.groupby("file_name").line_text
    job = DeliveryIngest(spark, str(tmp_path / "job"))

    def land_and_run(files):
        for name, texts in files:
            (landing / name).write_text("".join(f"{text}\n" for text in texts))
        return job.catch_up(read_raw_lines(spark, str(landing), streaming=True))

    with crash_after_storing(monkeypatch):
        land_and_run([first])
    counts = land_and_run(others).toArrow()
    assert_same_table(counts, run_sql(streams_sql.STREAM_INGEST_CSV, folder))
    assert job.store.accepted().count() == sum(counts["n_accepted"].to_pylist())
    assert job.store.quarantine().count() == sum(counts["n_rejected"].to_pylist())


def test_a_replay_delivers_every_row_in_several_batches(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    job = CellHourEncodings(spark, str(tmp_path))
    query = job.start(replay_table(spark, folder, "train_panel", job.staging))
    query.awaitTermination()
    sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(sizes) >= 3
    assert sum(sizes) == pq.read_metadata(table_path(folder, "train_panel")).num_rows


REPLAY_QUERIES = [
    query
    for name, query in discover_queries().items()
    if name.startswith("stream_") and get_reference_sql(query)
]


@pytest.mark.parametrize("query", REPLAY_QUERIES)
def test_a_stopped_replay_resumes_from_its_job_folder(
    spark, data_root, tmp_path, monkeypatch, query
):
    folder = f"{data_root}/sf0.001"
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        with crash_after_storing(monkeypatch, batch=1):
            query(spark, folder, str(tmp_path))
        assert_same_table(
            query(spark, folder, str(tmp_path)).toArrow(),
            run_sql(get_reference_sql(query), folder),
        )
    assert {staged.name for staged in tmp_path.glob("input/*/*")} == {"version=000001"}


def test_a_finished_replay_adds_nothing_and_refuses_another_table(
    spark, data_root, tmp_path
):
    first, again = (
        streams.stream_cell_history(
            spark, f"{data_root}/sf0.001", str(tmp_path)
        ).toArrow()
        for _ in "12"
    )
    assert_same_table(again, first)
    with pytest.raises(ValueError, match="has changed"):
        streams.stream_cell_history(spark, f"{data_root}/sf0.01", str(tmp_path))


@pytest.mark.parametrize(
    ("watched", "waves"), [("", [["mon", "tue"]]), ("/*", [["mon"], ["tue"]])]
)
def test_files_of_one_name_in_two_folders_are_two_deliveries(
    spark, tmp_path, watched, waves
):
    job = DeliveryIngest(spark, str(tmp_path / "job"))
    landing = tmp_path / "land ing"
    for days in waves:
        for day in days:
            (landing / day).mkdir(parents=True)
            (landing / day / "train.csv").write_text(
                f"{HEADER}\n{VALID_LINE}\n{VALID_LINE}\n{day}\n"
            )
        job.catch_up(read_raw_lines(spark, f"{landing}{watched}", streaming=True))
    job.store.load(read_delivery_lines(spark, str(landing)))
    assert collect_sorted(job.read()) == [
        ("mon/train.csv", 2, 1, 0.5),
        ("tue/train.csv", 2, 1, 0.5),
    ]
    assert collect_sorted(job.store.quarantine().select("line_no", "line_text")) == [
        (4, "mon"),
        (4, "tue"),
    ]
    assert job.store.accepted().count() == 4


def test_a_batch_of_labels_reads_only_its_pages_of_the_forecast(spark, tmp_path):
    published = forecast(spark, [0.5] * 100), score_rows(spark, *[reading()] * 100)
    changes = ForecastAccuracy(spark, str(tmp_path), *published, page_rows=10).changes(
        forecast(spark, [0.25] * 3), 0
    )
    assert len(list(tmp_path.glob("forecast/*/page=*"))) > 9
    assert re.search(
        r"PartitionFilters: \[.*\(page#\d+ = 1\)", get_executed_plan(changes)
    )
    assert collect_sorted(changes.select("_rows", "error")) == [(3, 0.75)]


def test_accuracy_on_nearly_equal_labels_keeps_its_digits_across_batches(
    spark, tmp_path
):
    labels = forecast(spark, [0.9, 0.9 + 2**-25] * 20)
    job = ForecastAccuracy(
        spark,
        str(tmp_path),
        forecast(spark, [0.9] * 40),
        score_rows(spark, *[reading()] * 40),
    )
    first, second = (
        job.changes(labels.where(part), 0) for part in ("row_id < 7", "row_id >= 7")
    )
    assert job.present(job.merge(first.union(second))).first().r2 == pytest.approx(-1)


def test_an_id_is_appended_when_its_second_side_arrives_and_never_again(
    spark, tmp_path
):
    job = BlendedPredictions(spark, str(tmp_path / "job"))
    counts = []
    for arrivals in [([0.2], []), ([0.2], [NAN]), ([0.2], [0.2, 0.2]), ([0.2], [0.2])]:
        for side, values in zip("ab", arrivals):
            forecast(spark, values).write.parquet(str(tmp_path / side), mode="append")
        counts.append(
            job.catch_up(
                *(
                    read_parquet_stream(spark, str(tmp_path / side), PREDICTIONS)
                    for side in "ab"
                )
            ).count()
        )
    assert counts == [0, 0, 1, 1]


def test_a_stream_cannot_wait_for_a_quantile(spark, tmp_path):
    with pytest.raises(ValueError, match="gap"):
        BlendedPredictions(spark, str(tmp_path), PEAK_RULE)
