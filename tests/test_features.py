"""Tests for imputation, reference-day, history, profile and encoding features on hand-written rows."""

import random
import statistics

import numpy as np
import pytest

from demandcast.config import Calendar
from demandcast.operators import encoding, impute, reference_day
from demandcast.operators.history import (
    DEFAULT_HISTORY,
    HistorySpec,
    SeriesSpec,
    fill_history,
    with_history,
)
from demandcast.operators.panel import build_split_panel, build_panel, fill_categories
from demandcast.operators.tallies import tally
from demandcast.plans.features import (
    advanced_features,
    baseline_features,
    early_window_features,
    materialize_model_features,
)
from demandcast.queries import features, features_sql
from demandcast.queries.inputs import read_panels
from demandcast.scale.lookup import join_lookups
from tests.helpers import (
    CELL,
    FAR_CELL,
    NAN,
    NEXT_CELL,
    collect_sorted,
    assert_same_table,
    column,
    make_df,
    reading,
    run_sql,
    score_rows,
    train_rows,
)


def labelled(spark, *rows):
    return build_split_panel(train_rows(spark, *rows), "train")


def chronological_key(row, split):
    return (
        row["day_no"],
        *map(int, row["time_text"].split(":")),
        split == "score",
        row["row_id"],
    )


def test_temperature_falls_back_from_area_day_to_area_to_global_median(spark):
    rows = [
        (CELL, 48, 10.0),
        (NEXT_CELL, 48, 20.0),
        (CELL, 49, 60.0),
        (FAR_CELL, 48, 30.0),
        (CELL, 48, None),
        (FAR_CELL, 49, NAN),
        ("000000", 48, None),
    ]
    panel = labelled(
        spark,
        *(reading(0.1, cell, day, temperature=value) for cell, day, value in rows),
    )
    imputed_df = impute.fill_from_area_medians(panel)
    assert column(imputed_df, "temperature") == [10, 20, 60, 30, 15, 30, 25]
    assert column(imputed_df, "filled_from") == ["observed"] * 4 + [
        "area_day",
        "area",
        "overall",
    ]


@pytest.mark.parametrize("exact", [True, False])
def test_imputation_returns_null_when_all_temperatures_are_missing(spark, exact):
    imputed_df = impute.fill_from_area_medians(
        labelled(spark, reading(0.1, temperature=NAN)), exact=exact
    )
    assert collect_sorted(imputed_df.select("temperature", "filled_from")) == [
        (None, None)
    ]


def test_approximate_medians_use_correct_group_within_rank_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    imputed = features.impute_hierarchical_approx(spark, data_dir).toArrow()
    check_sql = f"""
        WITH {features_sql.PANEL_CTES},
        fills AS (
            SELECT DISTINCT gh_p4, day_no, filled.filled_from, filled.temperature AS fill, exact.filled_from AS wanted
            FROM filled JOIN panel USING (split, row_id)
            JOIN ({features_sql.IMPUTE_HIERARCHICAL}) exact USING (split, row_id)
            WHERE panel.temperature IS DISTINCT FROM filled.temperature
        )
        SELECT filled_from = wanted
            AND greatest(count_if(temperature < fill), count_if(temperature > fill)) <= 0.501 * count(temperature) + 1
        FROM fills JOIN panel ON filled_from = 'overall'
            OR (panel.gh_p4 = fills.gh_p4 AND (filled_from = 'area' OR panel.day_no = fills.day_no))
        GROUP BY fills.gh_p4, fills.day_no, filled_from, wanted, fill"""
    assert imputed["temperature"].null_count == 0
    assert set(run_sql(check_sql, data_dir, filled=imputed)[0].to_pylist()) == {True}


def test_offsets_match_exact_slots_and_duplicates_are_averaged(spark):
    observations = [(0.1, 9), (0.2, 11), (0.4, 11), (0.8, 18), (0.7, 95)]
    train = train_rows(
        spark,
        *(reading(value, slot=slot) for value, slot in observations),
        reading(0.9, day=49, slot=8),
    )
    panel = build_panel(
        train, score_rows(spark, reading(day=49, slot=10), reading(day=49, slot=0))
    )
    rows = (
        join_lookups(panel, reference_day.build_slot_lookup(panel))
        .filter("split = 'score'")
        .orderBy("row_id")
        .collect()
    )
    actual = [
        {
            name: value
            for name, value in row.asDict().items()
            if name.startswith("d48") and value
        }
        for row in rows
    ]
    assert actual == [
        pytest.approx({"d48_slot_m1": 0.1, "d48_slot_p1": 0.3, "d48_slot_p8": 0.8}),
        {},
    ]


def test_history_is_partitioned_by_cell_and_includes_score_rows(spark):
    other_cell_rows = [
        reading(value, NEXT_CELL, slot=slot)
        for slot, value in enumerate([0.1, 0.2, 0.3, 0.4])
    ]
    train = train_rows(
        spark, *other_cell_rows, reading(0.9, slot=0), reading(0.8, slot=1)
    )
    panel = build_panel(
        train, score_rows(spark, *(reading(day=49, slot=slot) for slot in (9, 10, 30)))
    )
    history_df = with_history(panel).filter(f"geohash = '{CELL}'")
    assert column(history_df, "lag_1", by="slot") == [None, 0.9, 0.8, None, None]
    assert column(history_df, "roll3_mean", by="slot") == pytest.approx(
        [None, 0.9, 0.85, 0.85, 0.8]
    )
    assert column(fill_history(history_df, "absent", 0.5), "lag_2", by="slot") == [
        0.5,
        0.5,
        0.9,
        0.8,
        0.5,
    ]


@pytest.mark.parametrize("slots", [1, 4, 96])
def test_chunked_hot_key_history_matches_sequential_reference(
    spark, as_if_large, slots
):
    rng = random.Random(slots)

    def make_rows(n_rows):
        cells = [CELL] * 8 + [NEXT_CELL, FAR_CELL]
        ids = [rng.choice([-1, 1, 2**50]) * i for i in range(1, n_rows + 1)]
        return [
            reading(
                rng.random(),
                rng.choice(cells),
                rng.choice([48, 49]),
                rng.randrange(slots),
                row_id=row_id,
            )
            for row_id in ids
        ]

    train, score = make_rows(400), make_rows(100)
    timeline = [(row, "train", row["demand"]) for row in train] + [
        (row, "score", None) for row in score
    ]
    timeline.sort(key=lambda entry: chronological_key(*entry[:2]))
    history_by_cell, expected = {}, {}
    for row, split, label in timeline:
        history = history_by_cell.setdefault(row["geohash"], [None] * 6)
        values = [history[-1], history[-2]]
        for window_size in (3, 6):
            observed = [value for value in history[-window_size:] if value is not None]
            values += (
                [statistics.mean(observed), max(observed)] if observed else [None, None]
            )
            values.append(statistics.stdev(observed) if len(observed) > 1 else None)
        expected[split, row["row_id"]] = pytest.approx(values)
        history.append(label)

    actual = with_history(
        build_panel(train_rows(spark, *train), score_rows(spark, *score))
    )
    actual = actual.select("split", "row_id", *DEFAULT_HISTORY.columns).collect()
    assert len(actual) == len(expected)
    assert {(split, row_id): values for split, row_id, *values in actual} == expected


@pytest.fixture
def encodable(spark):
    train = [("a", 0, 0.2), ("a", 1, 0.4), ("a", 1, 0.6), ("b", 0, 0.8)]
    panel = build_panel(
        train_rows(
            spark,
            *(reading(label, weather=key, lanes=fold) for key, fold, label in train),
        ),
        score_rows(
            spark,
            *(
                reading(weather=key, row_id=n)
                for n, key in enumerate(["a", "b", "c", None], start=10)
            ),
        ),
    )
    return panel.withColumnRenamed("lanes", "fold")


@pytest.mark.parametrize(
    "by", [(), ("slot",), ("day_no", "geohash"), ("geohash", "hour")]
)
def test_target_encodings_exclude_current_row_or_fold(encodable, by):
    specs = [encoding.TargetEncoding("te", ("weather", *by), smoothing=2)]
    expected_unlabelled = [0.44, 0.6, 0.5, 0.5]
    leave_one_out_df = encoding.encode_leave_one_out(encodable, specs)
    assert column(leave_one_out_df, "te") == pytest.approx(
        [0.5, 0.45, 0.4, 0.5, *expected_unlabelled]
    )
    out_of_fold_df = encoding.encode_out_of_fold(encodable, specs)
    assert column(out_of_fold_df, "te") == pytest.approx(
        [0.5, 0.4, 0.4, 0.5, *expected_unlabelled]
    )
    one_row_per_fold_df = encoding.encode_out_of_fold(
        encodable.drop("fold"), specs, folds=4
    )
    assert column(one_row_per_fold_df, "te") == pytest.approx(
        column(leave_one_out_df, "te")
    )


def test_encoding_supports_custom_target_and_composite_keys_without_collisions(
    spark, either_size
):
    train = [
        ("a_b", "c", 0, 10.0),
        ("a_b", "c", 1, 20.0),
        ("a", "b_c", 1, 60.0),
        ("a_b", "c", 2, NAN),
    ]
    train.append(("a", None, 0, 30.0))
    score = [
        ("a_b", "c", None, 999.0),
        ("a", "b_c", None, None),
        ("a", None, None, None),
    ]
    rows = [
        (i, "train" if i < len(train) else "score", *row)
        for i, row in enumerate(train + score)
    ]
    panel = make_df(
        spark,
        "row_id long, split string, one string, other string, fold int, heat double",
        rows,
    )
    encoded_df = encoding.encode_out_of_fold(
        panel, [encoding.TargetEncoding("te", ("one", "other"), 1, "heat")], folds=3
    )
    assert column(encoded_df, "te") == pytest.approx([25, 20, 30, 20, 30, 20, 45, 30])


def test_history_supports_custom_partition_keys_ordering_and_target(spark, either_size):
    timeline = [
        ("train", "x", 1, 1.0),
        ("train", "x", 1, NAN),
        ("score", "x", 1, 3.0),
        ("train", "x", 2, 4.0),
    ]
    timeline += [
        ("train", "x", 1, 5.0),
        ("train", None, 1, 6.0),
        ("train", "x", 1, 7.0),
        ("train", None, 1, 8.0),
    ]
    rows = [(i, *row, f"step {i}") for i, row in enumerate(timeline)]
    panel = make_df(
        spark,
        "row_id long, split string, town string, line int, heat double, step string",
        rows[::-1],
    )
    history_df = with_history(
        panel,
        HistorySpec(lags=(1,), windows=(4,)),
        SeriesSpec(("town", "line"), ("step",), "heat"),
    )
    assert column(history_df, "lag_1") == [None, 1, None, None, None, None, 5, 6]
    assert column(history_df, "roll4_mean") == [None, 1, 1, None, 1, None, 3, 6]


def test_ordinal_codes_follow_code_point_order(spark):
    values = ["", " a", "Missing", None, "a", "é", "ｆ", "🌧"]
    panel = fill_categories(
        labelled(spark, *(reading(0.1, weather=value) for value in values))
    )
    assert column(encoding.encode_ordinal(panel), "weather_code") == [
        0,
        1,
        2,
        2,
        3,
        4,
        5,
        6,
    ]


def test_advanced_features_match_sql_given_same_folds(spark, data_root, either_size):
    data_dir = f"{data_root}/sf0.001"
    actual = features.features_advanced(spark, data_dir).toArrow()
    folds = actual.select(["split", "row_id", "fold"])
    assert_same_table(
        actual,
        run_sql(features_sql.FEATURES_ADVANCED_GIVEN_FOLDS, data_dir, folds=folds),
    )


def test_feature_tables_declare_expected_feature_counts(spark):
    train = train_rows(spark, reading(0.3, slot=9))
    score = score_rows(spark, reading(day=49, slot=9))
    tables = [
        build(train, score)
        for build in (baseline_features, advanced_features, early_window_features)
    ]
    tables.append(early_window_features(train, score, momentum=True))
    assert [(len(table.features), len(table.categorical)) for table in tables] == [
        (43, 8),
        (56, 8),
        (29, 6),
        (34, 6),
    ]


def test_materialized_table_matches_baseline_and_advanced_features(spark, data_root):
    panels = read_panels(spark, f"{data_root}/sf0.001")
    for materialized, build in zip(
        materialize_model_features(*panels), (baseline_features, advanced_features)
    ):
        assert_same_table(
            materialized.rows.toArrow(), build(*panels, hide_label=True).rows.toArrow()
        )


def test_history_fallback_does_not_leak_hidden_label(spark):
    train = train_rows(spark, reading(0.9, slot=9), reading(0.1, FAR_CELL))
    table = advanced_features(
        train, score_rows(spark, reading(day=49, slot=9)), hide_label=True
    )
    df = table.rows.filter(f"geohash = '{CELL}'").select(
        "split", "d48_same_slot", "lag_2"
    )
    assert collect_sorted(df) == [("score", 0.9, 0.9), ("train", -1.0, 0.5)]


def test_score_row_labels_do_not_leak_into_features(spark):
    train = train_rows(spark, reading(0.3, slot=9), reading(0.5, slot=10))
    unlabelled_df, labelled_df = (
        build(spark, reading(1.0, day=48, slot=9)) for build in (score_rows, train_rows)
    )
    assert collect_sorted(
        baseline_features(train, unlabelled_df).rows
    ) == collect_sorted(baseline_features(train, labelled_df).rows)


def test_features_support_custom_reference_day_and_extra_columns(spark):
    train = train_rows(spark, reading(0.3, day=7, slot=9)).selectExpr(
        "*", "'50' AS `speed limit (km.h)`"
    )
    table = baseline_features(
        train, score_rows(spark, reading(day=8, slot=9)), Calendar(reference_day=7)
    )
    df = table.rows.select("split", "d7_same_slot", "`speed limit (km.h)`")
    assert collect_sorted(df) == [("score", 0.3, -1.0), ("train", 0.3, 50.0)]


@pytest.mark.parametrize("tallied", [False, True])
def test_stddev_is_numerically_stable_for_nearly_equal_labels(spark, tallied):
    labels = [0.9, float(np.float32(0.9))] * 20
    panel = build_split_panel(
        train_rows(spark, *(reading(y, slot=i**2 % 7) for i, y in enumerate(labels))),
        "train",
    )
    source = (
        tally(panel, ["split", "day_no", "geohash", "gh_p4", "slot"])
        if tallied
        else panel
    )
    actual = join_lookups(
        panel, *reference_day.build_statistics_lookups(source)
    ).first()
    assert [actual.d48_gh_std, actual.d48_p4_std] == pytest.approx(
        [statistics.stdev(labels)] * 2, rel=0, abs=1e-14
    )
