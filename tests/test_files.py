"""Tests for CSV inputs, published forecasts and versioned outputs."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from demandcast.sources import csv_files, forecast_files
from demandcast.sources.data_folder import DataFolder
from demandcast.sources.filesystem import FileSystem
from demandcast.sources.log_table import LogTable
from demandcast.sources.schemas import CATEGORIES, PREDICTIONS, TRAIN_PANEL
from demandcast.sources.tables import read_tables
from demandcast.sources.versions import VersionedFolder
from tests.helpers import (
    collect_sorted,
    assert_same_table,
    column,
    forecast,
    make_df,
    reading,
    settings,
    train_rows,
)

CANDIDATES_SCHEMA = "candidate string, row_id long, demand double"
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def read_ids_in_file_order(folder):
    part_files = sorted(Path(folder).glob("*.csv"))
    return [
        int(line.split(",")[0])
        for part_file in part_files
        for line in part_file.read_text().split()[1:]
    ]


def test_panel_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "train.csv").write_text(
        "Weather,demand,Index,geohash,timestamp,day,RoadType,Landmarks,LargeVehicles,Temperature,NumberofLanes,Toll\n"
        '"rain, light",0.5,9000000000,qp02z1,2:0,48, local,"the ""Old"" Mill",,21.5°C,2.0,3\n'
    )
    df = csv_files.read_csv(spark, str(tmp_path / "train.csv"), TRAIN_PANEL)
    assert df.dtypes == [*TRAIN_PANEL.items(), ("Toll", "string")]
    assert collect_sorted(df) == [
        (
            9 * 10**9,
            "qp02z1",
            48,
            "2:0",
            0.5,
            " local",
            2,
            None,
            'the "Old" Mill',
            None,
            "rain, light",
            "3",
        )
    ]


def test_exported_panels_round_trip_without_precision_loss(spark, data_root, tmp_path):
    train, score = read_tables(
        spark, f"{data_root}/sf0.001", "train_panel", "score_panel"
    )
    train = train.union(
        train_rows(
            spark, reading(0.1 + 0.2, row_id=-1, landmarks='two\nlines, a \\ and a "')
        )
    )
    exported = DataFolder.export(spark, str(tmp_path), train=train, test=score)
    for original_df, reloaded_df in zip((train, score), exported.panels()):
        assert_same_table(
            reloaded_df.toArrow(),
            original_df.replace("", None, list(CATEGORIES)).toArrow(),
            tolerance=0,
        )


def test_invalid_inputs_are_rejected(spark, tmp_path):
    (tmp_path / "unnamed.csv").write_text("id,demand\n1,0.5\n")
    (tmp_path / "broken.csv").write_text("Index,demand\none,0.5\n")
    data_folder = DataFolder(spark, str(tmp_path))
    assert data_folder.forecast_if_present("absent") is None
    with pytest.raises(FileNotFoundError):
        data_folder.forecast("absent")
    with pytest.raises(ValueError, match="Index"):
        data_folder.forecast("unnamed")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        data_folder.forecast("broken").collect()


def test_forecast_file_matches_expected_bytes(spark, tmp_path):
    df = make_df(
        spark, PREDICTIONS, [(2**62 + 1, 1.5), (10, 1 / 3), (9, -0.2), (11, None)]
    )
    assert forecast_files.write_forecast(df, str(tmp_path), single_file=True) == {
        "n_rows": 4
    }
    (file,) = tmp_path.glob("*.csv")
    assert (
        file.read_bytes()
        == b"Index,demand\n9,0\n10,0.3333333333333333\n11,\n4611686018427387905,1\n"
    )


def test_rows_are_globally_sorted_across_part_files(spark, tmp_path):
    df = forecast(spark, [0.5] * 1000).repartition(3)
    with settings(spark, NO_COALESCE_SETTINGS):
        assert forecast_files.write_forecast(df, str(tmp_path / "one")) == {
            "n_rows": 1000
        }
        candidates_df = df.selectExpr("*", "explode(array('a', 'b')) AS candidate")
        forecast_files.write_candidates(candidates_df, str(tmp_path / "two"))
    for folder in ("one", "two/candidate=a", "two/candidate=b"):
        assert len(list((tmp_path / folder).glob("*.csv"))) > 1
        assert read_ids_in_file_order(tmp_path / folder) == list(range(1000))


def test_empty_forecast_round_trips(spark, tmp_path):
    assert forecast_files.write_forecast(
        forecast(spark, []), str(tmp_path / "one")
    ) == {"n_rows": 0}
    assert csv_files.read_forecast(spark, str(tmp_path / "one")).count() == 0
    forecast_files.publish_candidates(
        make_df(spark, CANDIDATES_SCHEMA, []), str(tmp_path / "two")
    )
    assert forecast_files.read_candidates(spark, str(tmp_path / "two")).count() == 0


def test_arbitrary_candidate_names_round_trip_in_distinct_folders(spark, tmp_path):
    names = [
        "a",
        "A",
        "!A",
        "",
        " ",
        "w=0.2/x",
        "..",
        "007",
        "1e3",
        "%41",
        "~41",
        "a+b",
        "a*",
        "[x]",
        "é🌧",
    ]
    names += ["__HIVE_DEFAULT_PARTITION__", "~~", "漢" * 299 + "a", "漢" * 299 + "b"]
    df = make_df(
        spark, CANDIDATES_SCHEMA, [(name, i, 0.5) for i, name in enumerate(names)]
    )
    forecast_files.publish_candidates(df, str(tmp_path))
    assert collect_sorted(
        forecast_files.read_candidates(spark, str(tmp_path))
    ) == collect_sorted(df)
    assert len(
        {
            folder.lower()
            for folder in forecast_files.list_candidate_folders(spark, str(tmp_path))
        }
    ) == len(names)


@pytest.mark.parametrize(
    ("a", "b"), [("a", "b"), ("a" * 300, "b" * 300)], ids=["short", "long"]
)
def test_overwriting_one_candidate_preserves_others(spark, tmp_path, a, b):
    forecast_files.publish_candidates(
        make_df(spark, CANDIDATES_SCHEMA, [(a, 1, 0.1), (a, 2, 0.1), (b, 1, 0.2)]),
        str(tmp_path),
    )
    for value in (0.9, 0.3):
        forecast_files.publish_candidates(
            make_df(spark, CANDIDATES_SCHEMA, [(a, 3, value)]), str(tmp_path)
        )
    assert collect_sorted(forecast_files.read_candidates(spark, str(tmp_path))) == [
        (a, 3, 0.3),
        (b, 1, 0.2),
    ]


def test_uncommitted_version_is_not_visible_to_readers(spark, tmp_path):
    output = VersionedFolder(spark, str(tmp_path))
    (tmp_path / "notes.txt").write_text("not ours")

    def publish(value, fail=False):
        with output.publish() as version:
            forecast_files.write_forecast(forecast(spark, [value]), version.path)
            if fail:
                raise InterruptedError

    publish(0.1)
    with pytest.raises(InterruptedError):
        publish(0.2, fail=True)
    assert column(csv_files.read_forecast(spark, str(tmp_path)), "demand") == [0.1]
    publish(0.3)
    assert column(csv_files.read_forecast(spark, str(tmp_path)), "demand") == [0.3]
    assert (tmp_path / "notes.txt").exists()


def test_removing_unmanaged_folder_is_rejected(spark, tmp_path):
    with pytest.raises(PermissionError):
        FileSystem(spark, str(tmp_path)).remove_own_folder(str(tmp_path))


def test_log_table_compacts_similar_sized_parts_and_deletes_only_its_own(
    spark, tmp_path
):
    compacted_row_counts = []

    def compact(df):
        compacted_row_counts.append(df.count())
        return df.coalesce(1)

    LogTable(spark, str(tmp_path)).add(
        spark.range(-1000, 0, 1, 1).selectExpr("xxhash64(id) AS id")
    )
    reopened_table = LogTable(spark, str(tmp_path), compact)
    for batch in range(49):
        reopened_table.add(
            spark.range(1000 * batch, 1000 * batch + 1000, 1, 1).selectExpr(
                "xxhash64(id) AS id"
            )
        )
    stored_df = LogTable(spark, str(tmp_path)).read()
    assert stored_df.count() == stored_df.distinct().count() == 50_000
    assert (compacted_row_counts, len(stored_df.inputFiles())) == ([8000] * 6, 8)
    assert (tmp_path / "version=000001").exists()
    assert len(list(tmp_path.iterdir())) == 1 + 8 + 8
