"""Tests that compare query results on small inputs with hand-computed values."""

from math import hypot, sqrt

import pytest
from pytest import approx

from tests.helpers import NAN, reading, run_queries
from tests.made_tables import write_tables

# Two adjacent geohash cells in one area just north-east of (0, 0), and a cell in another area just south-west of it.
CORNER = "s00000"
ABOVE = "s00001"
OPPOSITE = "7zzzzz"
HEIGHT, WIDTH = 180 / 2**15, 360 / 2**15

TABLES = {
    "train_panel": [
        reading(0.2, CORNER, slot=8, row_id=1, temperature=10.0, weather="rain"),
        reading(
            0.4, CORNER, row_id=2, time_text="02:14", temperature=14.0, weather="rain"
        ),
        reading(1.0, ABOVE, slot=9, row_id=3, temperature=NAN, weather="Missing"),
        reading(0.4, ABOVE, day=49, slot=8, row_id=4),
    ],
    "score_panel": [
        reading(
            cell=CORNER, day=49, slot=8, row_id=1, temperature=99.0, weather="Rain"
        ),
        reading(cell=OPPOSITE, day=49, slot=9, row_id=2),
        reading(cell=OPPOSITE, day=49, slot=9, row_id=3),
    ],
    "fold_preds": [(1, 0, 0.3), (2, 0, 0.1), (3, 1, 0.99), (4, 1, 0.8), (9, 2, 1.0)],
    "anchor_preds": [(1, 0.1), (2, 0.2), (3, 0.3)],
    "stack_preds": [(1, 0.5), (1, 0.5), (2, 0.999), (3, 0.0), (4, NAN), (5, -0.1)],
    "specialist_preds": [(1, 0.5), (2, 0.999), (3, 1.0)],
    "late_labels": [(1, 0.5), (3, 1.0)],
    "candidate_preds": [
        (1, "a", 0.1),
        (2, "a", 0.2),
        (2, "a", 0.4),
        (3, "a", 0.2),
        (1, "A", 0.2),
        (2, "A", 0.2),
    ],
}

# Query name -> (row filter, columns to compare, expected rows).
EXPECTED = {
    "audit_panel_keys": (
        "n_rows > 0",
        "split geohash slot n_rows first_row_id n_demands min_demand max_demand",
        [
            ("score", OPPOSITE, 9, 2, 2, 0, NAN, NAN),
            ("train", CORNER, 8, 2, 1, 2, 0.2, 0.4),
        ],
    ),
    "error_by_demand_bin": (
        "n_rows > 0",
        "demand_bin n_rows mean_demand mean_prediction rmse under_share",
        [
            (2, 1, 0.2, 0.3, 0.1, 0),
            (3, 2, 0.4, 0.45, sqrt(0.125), 0.5),
            (5, 1, 1, 0.99, 0.01, 1),
        ],
    ),
    "extreme_counts": (
        "n_rows >= 0",
        "fold n_rows n_extreme_labels n_extreme_predictions label_rate prediction_rate",
        [(-1, 4, 1, 1, 0.25, 0.25), (0, 2, 0, 0, 0, 0), (1, 2, 1, 1, 0.5, 0.5)],
    ),
    "blend_same_slot": (
        "row_id > 0",
        "row_id d48_same_slot demand",
        [(1, 0.3, 0.24), (2, NAN, 0.2), (3, NAN, 0.3)],
    ),
    "scale_predictions": (
        "row_id > 0",
        "row_id demand",
        [(1, 0.5015), (2, 1), (3, 0), (4, NAN), (5, 0)],
    ),
    "top_fraction": (
        "row_id > 0",
        "candidate row_id demand threshold",
        [("A", 1, 0.2, 0.2), ("A", 2, 0.2, 0.2), ("a", 2, 0.3, 0.2992)],
    ),
    "tune_tail_rule": (
        "quantile_permille in (965, 996)",
        "quantile_permille coef_pct threshold n_scored score",
        [
            (965, 97, 0.99993, 2, 99.28),
            (965, 100, 0.99993, 2, 100),
            (996, 97, 0.999992, 2, 99.28),
            (996, 100, 0.999992, 2, 100),
        ],
    ),
    "encode_smoothed": (
        "feature == 'weather'",
        "feature_value n_rows encoding",
        [("Missing", 2, 11.4 / 22), ("Rain", 0, 0.5), ("rain", 2, 10.6 / 22)],
    ),
    "impute_train_median": (
        "row_id in (1, 3)",
        "split row_id temperature was_missing",
        [
            ("score", 1, 99, False),
            ("score", 3, 12, True),
            ("train", 1, 10, False),
            ("train", 3, 12, True),
        ],
    ),
    "reference_day_stats": (
        "split == 'score' and row_id < 3",
        "row_id d48_gh_mean d48_gh_std d48_gh_min d48_gh_max d48_p4_mean d48_p4_std d48_slot_mean d48_slot_std",
        [
            (1, 0.3, sqrt(0.02), 0.2, 0.4, 1.6 / 3, sqrt(0.52 / 3), 0.3, sqrt(0.02)),
            (2, *[NAN] * 6, 1, NAN),
        ],
    ),
    "centroid_by_rows": (
        "row_id == 1",
        "split gh_lat gh_lon gh_dlat gh_dlon",
        [
            ("score", HEIGHT / 2, WIDTH / 2, HEIGHT * 2 / 3, WIDTH * 2 / 3),
            ("train", HEIGHT / 2, WIDTH / 2, -HEIGHT / 2, 0),
        ],
    ),
    "centroid_by_cells": (
        f"geohash != '{ABOVE}'",
        "geohash gh_dlat gh_dlon gh_dist_centroid",
        [
            (OPPOSITE, -HEIGHT, -WIDTH * 2 / 3, hypot(HEIGHT, WIDTH * 2 / 3)),
            (CORNER, 0, WIDTH / 3, WIDTH / 3),
        ],
    ),
    "features_spatial": (
        "row_id == 4",
        "gh_lat gh_lat_err gh_lon_err gh_norm gh_dlat gh_dlon knn_d48_mean",
        [
            (
                HEIGHT * 1.5,
                HEIGHT / 2,
                WIDTH / 2,
                hypot(HEIGHT * 1.5, WIDTH / 2),
                HEIGHT,
                WIDTH / 3,
                NAN,
            )
        ],
    ),
    "anchor_drift": (
        "n_rows > 0",
        "candidate n_rows correlation n_changed pct_moved",
        [("A", 2, NAN, 1, 50), ("a", 3, 0.5, 2, 200 / 3)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return run_queries(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **TABLES), EXPECTED
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(results, name):
    condition, columns, expected = EXPECTED[name]
    actual_pdf = results[name].result().to_pandas().query(condition)[columns.split()]
    assert sorted(actual_pdf.itertuples(index=False, name=None)) == [
        approx(row, nan_ok=True) for row in expected
    ]
