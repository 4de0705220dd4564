"""End-to-end job tests from CSV inputs to published forecasts, using the library API and the CLI."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from demandcast import cli
from demandcast.models.settings import QUICK
from demandcast.plans.ingest import DeliveryStore
from demandcast.queries import features_sql, panels_sql
from demandcast.queries.inputs import export_csv_inputs
from demandcast.sources.csv_files import export_csv, read_forecast
from demandcast.sources.data_folder import PANEL_FILES
from demandcast.sources.forecast_files import publish_candidates, read_candidates
from demandcast.sources.tables import read_published_table, read_table
from tests.helpers import (
    to_indexed_pandas,
    assert_beats_cell_means,
    column,
    run_queries,
    run_sql,
)
from tests.test_stored_panels import VALID_LINE, HEADER

FIVE_TREE_CONFIG = QUICK.resized(
    trees=5, limit=5, depth=5, rate=0.5, patience=2, bins=32
)
TINY_CONFIG = QUICK.resized(trees=1, limit=2, depth=2, rate=0.5, patience=1, bins=32)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def published(spark, folder):
    jobs = (
        "end_to_end",
        "advanced",
        "baseline",
        "early_window",
        "early_window_rich",
        "from_deliveries",
    )
    options = {f"forecast_{job}": {"models": FIVE_TREE_CONFIG} for job in jobs}
    return run_queries(spark, folder, list(options), options)


def saved(folder, name):
    predictions = run_sql(f"SELECT DISTINCT * FROM {name}_preds", folder).to_pandas()
    return predictions.set_index("row_id").demand


def pivot_by_candidate(table):
    return to_indexed_pandas(table).pivot(columns="candidate", values="demand")


def assert_candidates(actual, expected):
    expected_pdf = pd.DataFrame(expected).reindex(actual.index).clip(0, 1)
    pd.testing.assert_frame_equal(
        actual, expected_pdf, check_like=True, check_names=False, rtol=0, atol=1e-12
    )


def boosted(values):
    boosted_once = values.where(values <= values.quantile(0.965), values * 1.075)
    return boosted_once.where(
        boosted_once <= values.quantile(0.98), boosted_once * 1.035
    )


def test_baseline_job(published, folder):
    actual = pivot_by_candidate(published["forecast_baseline"].result())
    anchor = saved(folder, "anchor")
    blend = (actual.stopped + actual.sampled) / 2
    blends = {"blend": blend} | {
        f"safe{p}": p / 100 * anchor + (1 - p / 100) * blend
        for p in (45, 50, 55, 60, 65)
    }
    boosted_blends = {f"{name}_boost": boosted(actual[name]) for name in blends}
    assert_candidates(
        actual,
        {"stopped": actual.stopped, "sampled": actual.sampled}
        | blends
        | boosted_blends,
    )
    assert_beats_cell_means(actual.stopped, folder)
    assert_beats_cell_means(actual.sampled, folder)


def test_advanced_job(published, folder):
    actual = pivot_by_candidate(published["forecast_advanced"].result())
    mean = (actual.weighted + actual.specialist) / 2
    is_peak = mean >= mean.quantile(0.995)
    saturation_rate = run_sql(
        "SELECT avg((demand >= 0.99)::INT) FROM train_panel", folder
    )[0][0].as_py()
    blend = mean.mask(
        is_peak & (saturation_rate > is_peak.mean()), mean + 0.02 * (1 - mean)
    )
    blends = {
        f"safe{p}": p / 100 * saved(folder, "anchor") + (1 - p / 100) * blend
        for p in (40, 45, 50)
    }
    blends |= {
        f"stack{p}": p / 100 * saved(folder, "stack") + (1 - p / 100) * blend
        for p in (85, 90, 95)
    }
    assert_candidates(
        actual,
        {"weighted": actual.weighted, "specialist": actual.specialist, "blend": blend}
        | blends,
    )
    assert_beats_cell_means(actual.weighted, folder)
    assert_beats_cell_means(actual.specialist, folder)


def test_early_window_job(published, folder):
    actual = pivot_by_candidate(published["forecast_early_window"].result())
    anchor = saved(folder, "anchor")
    blends = {
        f"mix{p}": p / 100 * actual.pure + (1 - p / 100) * anchor
        for p in (10, 15, 20, 25, 30)
    }
    assert_candidates(actual, {"pure": actual.pure} | blends)
    assert_beats_cell_means(actual.pure, folder)


def test_rich_early_window_job(published, folder):
    actual = pivot_by_candidate(published["forecast_early_window_rich"].result())
    anchor = saved(folder, "anchor")
    early_blend = (actual.pure + saved(folder, "early")) / 2
    blends = {
        f"mix{p}": p / 100 * actual.pure + (1 - p / 100) * anchor
        for p in (6, 8, 10, 12)
    }
    blends |= {
        f"both{p}": p / 100 * early_blend + (1 - p / 100) * anchor for p in (8, 10, 12)
    }
    assert_candidates(actual, {"pure": actual.pure} | blends)
    assert_beats_cell_means(actual.pure, folder)


def test_end_to_end_job(published, folder):
    actual = to_indexed_pandas(published["forecast_end_to_end"].result())
    base = (
        0.983 * (0.86 * actual.baseline + 0.14 * actual.early)
        + 0.017 * actual.specialist
    )
    is_peak = actual.specialist >= actual.specialist.quantile(0.996)
    np.testing.assert_allclose(
        actual.demand,
        base.mask(is_peak, np.maximum(base, 0.97 * actual.specialist)),
        atol=1e-12,
    )
    assert_beats_cell_means(actual.demand, folder)


def test_forecast_from_deliveries_beats_cell_mean_baseline(published, folder):
    reference_sql = f"""
        WITH {features_sql.PANEL_CTES},
        accepted AS (SELECT DISTINCT * EXCLUDE (file_name) FROM ({panels_sql.INGEST_PANEL_CSV})),
        wanted AS (
            SELECT row_id, geohash, coalesce(avg(demand) OVER (PARTITION BY geohash), avg(demand) OVER ()) AS cell_mean,
                4 * split_part(time_text, ':', 1)::INT + split_part(time_text, ':', 2)::INT // 15 AS slot
            FROM accepted QUALIFY split = 'score'
        )
        SELECT row_id, avg(cell_mean) AS cell_mean, avg(usual) AS usual
        FROM wanted LEFT JOIN (SELECT geohash, slot, avg(demand) AS usual FROM day48 GROUP BY ALL) USING (geohash, slot)
        GROUP BY row_id"""
    actual = to_indexed_pandas(published["forecast_from_deliveries"].result())
    reference = to_indexed_pandas(run_sql(reference_sql, folder))
    pd.testing.assert_series_equal(actual.cell_mean, reference.cell_mean)
    assert actual.demand.between(0, 1).all()
    assert ((actual.demand - reference.usual) ** 2).mean() < (
        (reference.cell_mean - reference.usual) ** 2
    ).mean()


def test_panel_signature_changes_when_files_change(spark, data_root):
    inputs = export_csv_inputs(spark, f"{data_root}/sf0.001", **PANEL_FILES)
    original_signature = inputs.panel_signature()
    inputs.panels()[0].write.csv(inputs.file("train"), mode="append")
    assert inputs.panel_signature() != original_signature


@pytest.fixture
def run_cli(spark, capsys):
    def run(*args):
        cli.main(list(map(str, args)))
        return json.loads(capsys.readouterr().out)

    return run


@pytest.fixture
def saved_files(tmp_path):
    (tmp_path / "stack.csv").write_text("Index,demand\n2,0.5\n1,0.2\n3,\n")
    (tmp_path / "specialist.csv").write_text("demand,Index\n0.2,1\n1.0,2\n0.4,3\n")
    return tmp_path


def test_final_job_prefers_saved_base_forecast(spark, run_cli, saved_files):
    output_dir = saved_files / "final"
    summary = run_cli("final", saved_files, output_dir, "--single-file")
    assert summary["forecast"][0]["mean_demand"] == pytest.approx((0.2 + 0.97) / 2)
    assert [file.read_text() for file in Path(summary["published"]).glob("*.csv")] == [
        "Index,demand\n1,0.2\n2,0.97\n"
    ]

    run_cli("save-base", saved_files, "--stack-weight", 0.02)
    run_cli("final", saved_files, output_dir)
    assert column(read_forecast(spark, str(output_dir)), "demand") == pytest.approx(
        [0.2, 0.99]
    )


def test_in_place_peak_correction_is_idempotent(run_cli, saved_files):
    output_dir = saved_files / "corrected"
    specialist_path = saved_files / "specialist.csv"
    options = ("--gap", 0.1, "--saturate-from", 0.9)
    (first_run,) = run_cli(
        "correct-peaks",
        saved_files / "stack.csv",
        specialist_path,
        output_dir,
        *options,
    )["forecast"]
    (second_run,) = run_cli(
        "correct-peaks", output_dir, specialist_path, output_dir, *options
    )["forecast"]
    assert [
        (run["n_changed"], run["n_extreme"]) for run in (first_run, second_run)
    ] == [(1, 1), (0, 1)]


def test_sweep_accepts_input_path_overrides(run_cli, saved_files):
    options = (
        "--input",
        f"anchor={saved_files / 'stack.csv'}",
        "--new",
        "specialist",
        "--percents",
        50,
    )
    (blend,) = run_cli("sweep", saved_files, saved_files / "sweep", *options)[
        "candidates"
    ]
    assert (blend["candidate"], blend["mean_demand"], blend["pct_moved"]) == (
        "mix50",
        pytest.approx(0.475),
        50,
    )


def test_cli_ingest_stream_and_query_commands(spark, run_cli, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    landing_dir = tmp_path / "landing"
    train_df = read_table(spark, folder, "train_panel")
    export_csv(train_df, str(landing_dir / "csv"))
    train_df.write.parquet(str(landing_dir / "parquet"))

    assert (
        run_cli("ingest", landing_dir / "csv", tmp_path / "store")["n_accepted"]
        == train_df.count()
    )
    stream_summary = run_cli(
        "stream", "cell-history", landing_dir / "parquet", tmp_path / "history"
    )
    assert len(stream_summary["recent_batch_rows"]) == 1
    run_cli("query", "demand_bins_and_weights", folder, tmp_path / "bins")
    assert (
        read_published_table(spark, str(tmp_path / "bins")).count() == train_df.count()
    )


def test_cli_builds_forecast_from_raw_deliveries(spark, run_cli, tmp_path):
    unlabelled = (
        HEADER.replace("demand,", ""),
        VALID_LINE.replace("0.5,", "", 1),
        VALID_LINE.replace("48,2:0,0.5", "49,3:0"),
    )
    lines_by_day = {
        "mon": [HEADER, VALID_LINE, "broken"],
        "tue": [HEADER, VALID_LINE, VALID_LINE.replace("0.5,", "0.3,", 1)],
        "wed": unlabelled,
    }
    for day, lines in lines_by_day.items():
        (tmp_path / "landing" / day).mkdir(parents=True)
        (tmp_path / "landing" / day / "rows.csv").write_text("\n".join(lines))
    summary = run_cli(
        "from-deliveries", tmp_path / "landing", tmp_path / "out", "--size", "quick"
    )
    assert summary["deliveries"] == [{"n_files": 3, "n_accepted": 5, "n_rejected": 1}]
    assert column(read_forecast(spark, f"{tmp_path}/out/forecast"), "demand") == [
        pytest.approx(0.4, abs=0.11)
    ]
    assert (
        DeliveryStore(spark, f"{tmp_path}/out/deliveries")
        .quarantine()
        .first()
        .line_text
        == "broken"
    )
    with pytest.raises(ValueError, match="no labelled rows"):
        run_cli(
            "from-deliveries",
            tmp_path / "landing" / "wed",
            tmp_path / "other",
            "--size",
            "quick",
        )
