"""Boosting tests on small problems with known results, using one block or aggregating across many."""

from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD

from demandcast.functions.losses import ASYMMETRIC_LOSS, TAIL_WEIGHTS
from demandcast.models import boosting
from demandcast.models.boosting import TREES_PER_CHECKPOINT_SETTING
from demandcast.models.fit_log import CheckpointLog, TrainingProgress
from demandcast.models.passes import BLOCK_ROWS_SETTING, FAN_IN_SETTING
from demandcast.models.penalties import Regularization
from demandcast.models.settings import FULL, QUICK, BoostingParams
from demandcast.models.training import (
    CheckpointConfig,
    TrainingData,
    predict_forecast,
    compute_loss_curves,
    predict,
)
from demandcast.operators.ordered import DEFAULT_PERMUTATION
from demandcast.scale.parallel import run_in_parallel
from demandcast.scale.scratch import materialize
from tests.helpers import assert_scalable_plan, column, settings
from tests.trees import (
    assert_same_nodes,
    grow_best_first_tree,
    group_by_tree,
    leaf_score,
    symmetric_leaf_indices,
    predict_from_nodes,
)

NUMBERS = ["x", "z"]
FEATURES = ["x", "z", "weather"]
LEAFWISE = BoostingParams(
    trees=2,
    rate=0.5,
    leaves=7,
    penalties=Regularization(l2=1, l1=0.05, min_leaf_rows=5),
)
SYMMETRIC = BoostingParams(trees=2, rate=0.5, depth=3, penalties=Regularization(l2=6))
SUBSAMPLING_PARAMS = {"row_share": 0.7, "feature_share": 0.7}
SMALL_BLOCK_SETTINGS = {BLOCK_ROWS_SETTING: 150}


def make_noisy_rows(n_rows=400):
    rng = np.random.default_rng(10)
    x = rng.integers(0, 20, n_rows) / 20
    z = rng.integers(0, 9, n_rows) * 1.0
    category = rng.integers(0, 12, n_rows)
    demand = (
        0.6 * x
        + 0.3 * (category % 3 == 0)
        + 0.2 * (z > 5) * x
        + rng.normal(0, 0.2, n_rows)
    ).clip(0, 1)
    weather = [f"kind {code}" for code in category]
    return pd.DataFrame(
        {
            "x": x,
            "z": z,
            "weather": weather,
            "demand": demand,
            "fold": np.arange(n_rows) % 3,
        }
    )


def make_training_data(spark, pdf, features=FEATURES):
    df = spark.createDataFrame(
        pdf.assign(split="train", row_id=range(len(pdf)))
    ).coalesce(2)
    return TrainingData(materialize(df, "test"), features)


def trees_of(model):
    return group_by_tree(model.trees.toArrow())


def predictions(model, df):
    return column(predict([model], df), "prediction")


@pytest.fixture(scope="module")
def data(spark):
    return make_training_data(spark, make_noisy_rows())


@pytest.fixture
def passes(monkeypatch):
    """Record the task count and model count of each scan over the blocks."""
    calls, original_sum_over = [], boosting.sum_over

    def spy_sum_over(blocks, n_tasks, requests):
        calls.append((n_tasks, len(requests)))
        return original_sum_over(blocks, n_tasks, requests)

    monkeypatch.setattr(boosting, "sum_over", spy_sum_over)
    return calls


@pytest.mark.parametrize(
    "objective",
    [{}, {"loss": ASYMMETRIC_LOSS, "weights": TAIL_WEIGHTS}],
    ids=["plain", "peaks"],
)
def test_distributed_leafwise_trees_match_exhaustive_search(
    spark, data, passes, objective
):
    with settings(spark, SMALL_BLOCK_SETTINGS):
        model = data.fit(replace(LEAFWISE, **objective))
    pdf, (base_tree, *trees) = make_noisy_rows(), trees_of(model)
    y_pred = predict_from_nodes(base_tree, pdf)
    for nodes in trees:
        weight = np.select([pdf.demand >= 0.98, pdf.demand >= 0.85], [12.5, 2.5], 1)
        weight = (
            weight * np.where((pdf.demand >= 0.8) & (y_pred < pdf.demand), 3, 1)
            if objective
            else 1
        )
        targets = pdf.assign(residual=weight * (pdf.demand - y_pred), weight=weight)
        assert_same_nodes(
            nodes,
            grow_best_first_tree(
                targets, FEATURES, 7, LEAFWISE.penalties, list_smaller=True
            ),
            rate=0.5,
        )
        y_pred += predict_from_nodes(nodes, pdf)
    assert min(n_tasks for n_tasks, _ in passes) > 1
    assert predictions(model, data.labelled) == pytest.approx(y_pred.clip(0, 1))


def brute_force_symmetric_splits(pdf, depth, penalties):
    """Return each level's split feature and each row's leaf index by evaluating every split across all leaves."""
    leaves, features = np.zeros(len(pdf), int), []
    splits = [
        (name, value) for name in NUMBERS for value in sorted(set(pdf[name]))[:-1]
    ]
    for level in range(depth):
        candidates = {
            (name, value): leaves + 2**level * (pdf[name] > value)
            for name, value in splits
        }
        best = max(
            candidates,
            key=lambda split: sum(
                leaf_score(group, penalties)
                for _, group in pdf.groupby(candidates[split])
            ),
        )
        splits.remove(best)
        leaves, features = candidates[best].to_numpy(), [*features, best[0]]
    return features, leaves


@pytest.mark.parametrize("ordered", [False, True], ids=["plain", "ordered"])
def test_distributed_symmetric_trees_match_exhaustive_search(spark, data, ordered):
    with settings(spark, SMALL_BLOCK_SETTINGS):
        model = replace(data, features=NUMBERS).fit(
            replace(SYMMETRIC, trees=3, ordered=ordered)
        )
    pdf = make_noisy_rows()
    positions = np.array(
        column(data.rows.selectExpr("row_id", f"{DEFAULT_PERMUTATION.place} AS p"), "p")
    )
    prefix_preds = {
        end: np.full(len(pdf), pdf.demand[positions < end].mean())
        for end in (1 / 16, 1 / 8, 1 / 4, 1 / 2, 1)
    }
    for (tree,) in trees_of(model)[1:]:
        ordered_preds = np.select(
            [positions >= end for end in reversed(prefix_preds)],
            [*reversed(prefix_preds.values())],
            np.nan,
        )
        residual = pdf.demand - (ordered_preds if ordered else prefix_preds[1])
        features, leaves = brute_force_symmetric_splits(
            pdf.assign(residual=residual, weight=residual.notna()),
            3,
            SYMMETRIC.penalties,
        )
        assert (tree["features"], tree["leaf_rows"]) == (
            features,
            list(np.bincount(leaves, minlength=8)),
        )
        assert (symmetric_leaf_indices(tree, pdf) == leaves).all()
        for end, y_pred in prefix_preds.items():
            residual_sums = np.bincount(
                leaves, (pdf.demand - y_pred) * (positions < end), 8
            )
            leaf_values = (
                0.5 * residual_sums / (np.bincount(leaves, positions < end, 8) + 6)
            )
            y_pred += leaf_values[leaves]
        assert tree["leaf_values"] == pytest.approx(leaf_values, abs=1e-10)
    assert_scalable_plan(predict([model], data.labelled))
    assert predictions(model, data.labelled) == pytest.approx(
        prefix_preds[1].clip(0, 1)
    )


@pytest.mark.parametrize(
    "model", [LEAFWISE, replace(SYMMETRIC, ordered=True)], ids=["leafwise", "symmetric"]
)
def test_model_is_independent_of_block_size_fan_in_and_checkpoint_interval(
    spark, data, model
):
    params = replace(model, trees=40, rate=0.035, **SUBSAMPLING_PARAMS)
    expected = trees_of(data.fit(params))
    with settings(spark, {TREES_PER_CHECKPOINT_SETTING: 15}):
        assert trees_of(data.fit(params)) == expected
    with settings(
        spark,
        SMALL_BLOCK_SETTINGS | {FAN_IN_SETTING: 2, TREES_PER_CHECKPOINT_SETTING: 1},
    ):
        assert trees_of(data.fit(replace(params, trees=2))) == expected[:3]


@pytest.mark.parametrize(("collectable", "merged"), [(10**6, False), (1, True)])
def test_partial_sums_are_shuffled_only_when_too_large_to_collect(
    spark, data, monkeypatch, collectable, merged
):
    expected = trees_of(data.fit(LEAFWISE))
    partition_counts = []
    original_partition_by = RDD.partitionBy
    monkeypatch.setattr("demandcast.models.passes._BIN_BYTES", 10**6)
    monkeypatch.setattr("demandcast.models.passes._COLLECTED_BYTES", collectable)
    monkeypatch.setattr(
        RDD,
        "partitionBy",
        lambda rdd, n: partition_counts.append(n) or original_partition_by(rdd, n),
    )
    with settings(spark, SMALL_BLOCK_SETTINGS):
        assert trees_of(data.fit(LEAFWISE)) == expected
    assert bool(partition_counts) == merged
    assert all(count > 1 for count in partition_counts)


def test_folds_share_scans_and_match_separate_fits(spark, data, passes):
    numeric_data = replace(data, features=NUMBERS)
    stump_params = replace(SYMMETRIC, trees=50, rate=1.0, depth=1, patience=1)
    fold_params = numeric_data.by_fold(stump_params)
    separate_fits = run_in_parallel(
        spark,
        *(
            partial(numeric_data.fit_together, {fold: params})
            for fold, params in fold_params.items()
        ),
    )
    with settings(spark, SMALL_BLOCK_SETTINGS):
        joint_fit = numeric_data.fit_folds(stump_params)
    for fold, fit in enumerate(separate_fits):
        assert (trees_of(joint_fit[fold]), joint_fit[fold].progress) == (
            trees_of(fit[fold]),
            fit[fold].progress,
        )
    tree_counts = {model.progress.n_grown for model in joint_fit.values()}
    assert len(tree_counts) > 1
    assert (len(passes), passes[0][1]) == (max(tree_counts) + 2, 3)


def test_level_scans_do_not_traverse_earlier_trees_or_leak_cached_rdds(
    spark, data, monkeypatch
):
    params = replace(LEAFWISE, **SUBSAMPLING_PARAMS)
    calls = []
    original_sum_over = boosting.sum_over
    expected = list(map(trees_of, data.fit_folds(params).values()))

    def spy_sum_over(blocks, n_tasks, requests):
        calls.extend((blocks, len(state.trees)) for state, _ in requests)
        return original_sum_over(blocks, n_tasks, requests)

    monkeypatch.setattr(boosting, "sum_over", spy_sum_over)
    with settings(spark, SMALL_BLOCK_SETTINGS):
        assert list(map(trees_of, data.fit_folds(params).values())) == expected
    assert {(blocks.is_cached, n_trees) for blocks, n_trees in calls} == {(False, 0)}


def test_blocks_are_partitioned_evenly_across_cores(spark, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    partition_sizes = []
    original_sum_over = boosting.sum_over
    uneven_data = make_training_data(spark, make_noisy_rows(100 * n_cores), NUMBERS)
    original_conf = spark.conf.getAll

    def spy_sum_over(blocks, n_tasks, requests):
        partition_sizes.append(blocks.glom().map(len).collect())
        return original_sum_over(blocks, n_tasks, requests)

    monkeypatch.setattr(boosting, "sum_over", spy_sum_over)
    with settings(spark, {BLOCK_ROWS_SETTING: 10}):
        uneven_data.fit(replace(SYMMETRIC, trees=1, depth=1))
    assert all(
        len(sizes) == n_cores and max(sizes) - min(sizes) <= 1
        for sizes in partition_sizes
    )
    assert (len(partition_sizes), spark.conf.getAll) == (3, original_conf)


def test_skewed_target_grows_deep_tree_within_leaf_limit(spark):
    pdf = pd.DataFrame({"x": np.arange(250.0), "demand": 0.97 ** np.arange(250)})
    _, nodes = trees_of(
        make_training_data(spark, pdf, ["x"]).fit(
            BoostingParams(trees=1, rate=1.0, leaves=127)
        )
    )
    assert sum(node["feature"] is None for node in nodes) == 127
    assert max(len(node["path"]) for node in nodes) > 7
    targets = pdf.assign(residual=pdf.demand - pdf.demand.mean(), weight=1)
    assert {node["path"] for node in nodes} == set(
        grow_best_first_tree(targets, ["x"], 127, Regularization())
    )


def test_regularized_leaf_values_match_manual_calculation(spark):
    pdf = pd.DataFrame(
        {"x": [0.0, 0.0, 0.0, 1.0, 1.0], "demand": [0.0, 0.1, 0.2, 0.7, 1.0]}
    )
    params = BoostingParams(
        trees=2, rate=1.0, leaves=4, penalties=Regularization(l2=1, l1=0.5)
    )
    (base_node,), (root, left, right), second_tree = trees_of(
        make_training_data(spark, pdf, ["x"]).fit(params)
    )
    assert (base_node["value"], base_node["residual_sum"], base_node["n_rows"]) == (
        pytest.approx(0.4),
        None,
        5,
    )
    assert (left["residual_sum"], left["value"], right["value"]) == pytest.approx(
        (-0.9, -0.4 / 4, 0.4 / 3)
    )
    assert (root["threshold"], root["value"], root["gain"]) == pytest.approx(
        (0.5, 0, 0.4**2 / 4 + 0.4**2 / 3)
    )
    assert [node["value"] for node in second_tree] == pytest.approx(
        [0, -0.1 / 4, (0.4 - 0.8 / 3) / 3]
    )


@pytest.mark.parametrize(
    ("objective", "labels", "expected"),
    [
        ({}, [0.0, 1.0], 0.5),
        ({"loss": ASYMMETRIC_LOSS}, [0.0, 1.0], 3 / 4),
        ({"weights": TAIL_WEIGHTS}, [0.0, 1.0], 12.5 / 13.5),
        ({"loss": ASYMMETRIC_LOSS}, [0.8, 1.0], (0.8 + 3 * 1.0) / 4),
    ],
    ids=["squared", "asymmetric", "weighted", "over-predicted peak"],
)
def test_each_objective_converges_to_its_optimum(spark, objective, labels, expected):
    train_data = make_training_data(
        spark, pd.DataFrame({"x": [0.0, 0.0, 1.0], "demand": [*labels, 0.3]}), ["x"]
    )
    model = train_data.fit(BoostingParams(trees=3, rate=1.0, depth=2, **objective))
    assert predictions(model, train_data.labelled) == pytest.approx(
        [expected, expected, 0.3]
    )


@pytest.mark.parametrize("patience", [1, 4])
def test_early_stopping_truncates_to_best_iteration(spark, data, patience):
    overfit_params = replace(
        LEAFWISE, trees=30, loss=ASYMMETRIC_LOSS, weights=TAIL_WEIGHTS
    )
    param_sets = overfit_params, replace(overfit_params, patience=patience)
    full_model, stopped_model = (
        fit[0]
        for fit in run_in_parallel(
            spark, *(partial(data.fit_together, {0: params}) for params in param_sets)
        )
    )
    validation_pdf = make_noisy_rows().query("fold == 0")
    errors = (
        np.cumsum(
            [
                predict_from_nodes(nodes, validation_pdf)
                for nodes in trees_of(full_model)
            ],
            axis=0,
        )[1:]
        - validation_pdf.demand.to_numpy()
    )
    losses = (
        np.where((errors < 0) & (validation_pdf.demand >= 0.8).to_numpy(), 3, 1)
        * errors**2
    ).mean(axis=1)
    n_grown = next(
        count for count in range(1, 31) if count - losses[:count].argmin() > patience
    )
    assert 1 < stopped_model.progress.n_kept == n_grown - patience
    assert stopped_model.progress.held_out_losses == pytest.approx(losses[:n_grown])
    assert trees_of(stopped_model) == trees_of(full_model)[: n_grown - patience + 1]


def test_tied_losses_select_earliest_iteration():
    assert TrainingProgress(6, held_out_losses=[5, 3, 4, 3, 3, 3.5]).n_kept == 2


def test_loss_curve_has_no_stopping_point_unless_early_stopping_triggers(data):
    curves_df = compute_loss_curves(
        data, replace(LEAFWISE, trees=3, rate=0.1, patience=2)
    )
    assert (curves_df.count(), curves_df.where("is_stopping_point").count()) == (9, 0)


def test_features_and_rows_are_subsampled_per_tree(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(11).random((2000, 5)), columns=list("abcde")
    )
    params = BoostingParams(
        trees=6, rate=0.1, leaves=60, row_share=0.85, feature_share=0.8
    )
    _, *trees = trees_of(
        make_training_data(
            spark, pdf.assign(demand=pdf.mean(axis=1)), list("abcde")
        ).fit(params)
    )
    feature_sets = {
        frozenset(node["feature"] for node in nodes) - {None} for nodes in trees
    }
    sample_sizes = [nodes[0]["n_rows"] for nodes in trees]
    assert len(feature_sets) > 1 < len(set(sample_sizes))
    assert set(map(len, feature_sets)) == {4}
    assert sample_sizes == pytest.approx([1700] * 6, abs=60)


@pytest.mark.parametrize(
    "model", [LEAFWISE, replace(SYMMETRIC, ordered=True)], ids=["leafwise", "symmetric"]
)
def test_held_out_labels_do_not_leak_into_out_of_fold_predictions(spark, model):
    def predict_out_of_fold(pdf):
        train_data = make_training_data(spark, pdf)
        return np.array(
            column(
                predict(train_data.fit_folds(model).values(), train_data.labelled),
                "prediction",
            )
        )

    pdf = make_noisy_rows()
    flipped_pdf = pdf.assign(demand=pdf.demand.mask(pdf.fold == 0, 1 - pdf.demand))
    before, after = run_in_parallel(
        spark,
        partial(predict_out_of_fold, pdf),
        partial(predict_out_of_fold, flipped_pdf),
    )
    assert (after == before)[pdf.fold == 0].all()
    assert (after != before)[pdf.fold == 1].any()


def test_interrupted_fit_resumes_from_last_checkpoint_and_yields_same_model(
    spark, data, tmp_path, monkeypatch
):
    params = replace(LEAFWISE, trees=9, **SUBSAMPLING_PARAMS)
    checkpoint = CheckpointConfig(str(tmp_path), ["noisy rows"])
    logged_tree_ids = []
    original_add = CheckpointLog.add

    def fail_on_third_add(log, trees, progress, blocks):
        logged_tree_ids.append(sorted({tree["tree_no"] for tree in trees}))
        original_add(
            log, trees, progress, None if len(logged_tree_ids) == 3 else blocks
        )

    expected = trees_of(data.fit(params))
    monkeypatch.setattr(CheckpointLog, "add", fail_on_third_add)
    with settings(spark, {TREES_PER_CHECKPOINT_SETTING: 3}):
        with pytest.raises(AttributeError, match="write"):
            data.fit(params, checkpoint)
        assert (
            trees_of(data.fit(params, checkpoint))
            == trees_of(data.fit(params, checkpoint))
            == expected
        )
    assert logged_tree_ids == [[], [0, 1, 2, 3], [4, 5, 6], [4, 5, 6], [7, 8, 9]]
    assert trees_of(data.fit(replace(params, seed=1), checkpoint)) != expected


def test_recomputing_evicted_cache_yields_same_model(spark, data, monkeypatch):
    params = replace(LEAFWISE, loss=ASYMMETRIC_LOSS, **SUBSAMPLING_PARAMS)
    original_sum_over = boosting.sum_over
    expected = trees_of(data.fit(params))
    monkeypatch.setattr(
        boosting,
        "sum_over",
        lambda blocks, *args: original_sum_over(blocks.unpersist(True).cache(), *args),
    )
    with settings(spark, SMALL_BLOCK_SETTINGS):
        assert trees_of(data.fit(params)) == expected


def test_rows_without_fold_get_mean_of_clipped_fold_predictions(data):
    models = data.fit_folds(replace(LEAFWISE, rate=1.9, trees=1)).values()
    pdf = make_noisy_rows()
    raw_preds = np.array(
        [
            sum(predict_from_nodes(nodes, pdf) for nodes in trees_of(model))
            for model in models
        ]
    )
    assert raw_preds.min() < 0
    assert column(
        predict_forecast(models, data.rows.drop("fold")), "demand"
    ) == pytest.approx(raw_preds.clip(0, 1).mean(0))


def test_training_requires_labelled_rows(data):
    with pytest.raises(ValueError, match="no labelled rows"):
        replace(data, rows=data.rows.where("false")).fit(LEAFWISE)


@pytest.mark.parametrize(
    "wrong",
    [{"depth": 3}, {"leaves": None}, {"ordered": True}, {"row_share": 0}, {"bins": 1}],
)
def test_invalid_params_are_rejected(wrong):
    with pytest.raises(ValueError, match="trees|shares"):
        replace(LEAFWISE, **wrong)


def test_quick_preset_preserves_model_specific_params():
    assert (QUICK.specialist.loss, QUICK.weighted.weights) == (
        FULL.specialist.loss,
        FULL.weighted.weights,
    )
    assert (
        QUICK.sampled.patience,
        QUICK.sampled.row_share,
        QUICK.stopped.patience,
    ) == (None, 0.85, 2)
    assert (QUICK.stopped.trees, QUICK.sampled.penalties) == (
        2200,
        Regularization(l2=1, l1=0.5, min_leaf_rows=15),
    )


def test_checkpoint_uses_one_block_per_batch_without_affecting_other_jobs(
    spark, data, monkeypatch
):
    block_batch_sizes = []
    other_batch_sizes = []
    original_move_on = boosting.move_on

    def collect_batch_sizes(df):
        def count_batch_rows(batches):
            return (pd.DataFrame({"length": [len(batch)]}) for batch in batches)

        return [
            size
            for (size,) in df.coalesce(1)
            .mapInPandas(count_batch_rows, "length long")
            .collect()
        ]

    def spy_move_on(blocks, states):
        block_batch_sizes.extend(collect_batch_sizes(blocks))
        other_batch_sizes.extend(collect_batch_sizes(spark.range(50)))
        return original_move_on(blocks, states)

    monkeypatch.setattr(boosting, "move_on", spy_move_on)
    with settings(spark, SMALL_BLOCK_SETTINGS | {TREES_PER_CHECKPOINT_SETTING: 1}):
        data.fit(LEAFWISE)
    assert block_batch_sizes == [1, 1, 1] * 2
    assert other_batch_sizes == [50] * 2
