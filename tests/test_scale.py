"""Tests that the large-scale utilities match simple reference implementations and distribute work across tasks."""

import random
import tempfile
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest

from demandcast.scale.lookup import Lookup, join_lookups
from demandcast.scale.quantiles import MAX_DISTINCT_SETTING, ApproxQuantiles, Quantiles
from demandcast.scale.running import with_running_totals
from demandcast.scale.scratch import RollingTable, materialize, get_shared_folder
from demandcast.scale.skew import find_hot_keys
from demandcast.session import worker_socket_settings
from tests.helpers import (
    NAN,
    collect_sorted,
    column,
    make_df,
    get_executed_plan,
    settings,
)

QUANTILE_LEVELS = (0.0, 0.003, 0.5, 0.965, 0.996, 1.0)


def make_edge_case_samples():
    rng = np.random.default_rng(3)
    return {
        "smooth": rng.random(30_000),
        "tied": rng.integers(0, 4, 9000) / 4,
        "mostly one value": np.concatenate([np.full(8000, 0.25), rng.random(900)]),
        "narrow": 0.5 + rng.random(9000) * 1e-12,
        "wide": rng.standard_cauchy(9000) ** 7,
        "constant": np.full(50, 0.1),
        **{f"{size} values": rng.random(size) for size in (1, 2, 3, 251, 513)},
    }


@pytest.fixture(scope="module")
def samples(spark):
    values = [
        (name, float(value))
        for name, sample in make_edge_case_samples().items()
        for value in sample
    ]
    rows = [
        (row_id, *row)
        for row_id, row in enumerate(
            [*values, ("smooth", None), ("smooth", NAN), ("blank", None)]
        )
    ]
    return materialize(
        make_df(spark, "row_id long, name string, x double", rows).repartition(4),
        "test",
    )


def test_grouped_quantiles_match_numpy(samples, either_size):
    actual_df = Quantiles(samples, "x").by(
        ["name"], **{f"q{index}": level for index, level in enumerate(QUANTILE_LEVELS)}
    )
    expected = {
        name: pytest.approx(np.quantile(sample, QUANTILE_LEVELS), rel=1e-15, abs=0)
        for name, sample in make_edge_case_samples().items()
    }
    assert {name: quantiles for name, *quantiles in actual_df.collect()} == expected


def test_overall_quantiles_match_numpy(samples, either_size):
    expected = np.quantile(
        np.concatenate(list(make_edge_case_samples().values())), QUANTILE_LEVELS
    )
    assert Quantiles(samples, "x").overall(*QUANTILE_LEVELS) == pytest.approx(
        expected, rel=1e-15, abs=0
    )


def test_quantiles_are_exact_with_single_refinement_pass(spark, samples):
    with settings(spark, {MAX_DISTINCT_SETTING: 1000}):
        actual = Quantiles(samples.filter("name = 'smooth'"), "x").overall(
            *QUANTILE_LEVELS
        )
    assert actual == pytest.approx(
        np.quantile(make_edge_case_samples()["smooth"], QUANTILE_LEVELS),
        rel=1e-15,
        abs=0,
    )


def test_quantiles_are_none_for_all_null_input(samples):
    assert Quantiles(samples.filter("name = 'blank'"), "x").overall(0.5, 0.9) == [
        None,
        None,
    ]


def test_approximate_quantiles_are_within_rank_error_bound(samples):
    values = np.concatenate(list(make_edge_case_samples().values()))
    for level, estimate in zip(
        QUANTILE_LEVELS, ApproxQuantiles(samples, "x").overall(*QUANTILE_LEVELS)
    ):
        assert (values < estimate).sum() <= (level + 1e-4) * len(values) + 1
        assert (values <= estimate).sum() >= (level - 1e-4) * len(values) - 1


def test_salting_distributes_hot_key_without_changing_join_result(spark, as_if_large):
    key_expr = "CASE WHEN id < 15000 THEN 7 WHEN id < 29990 THEN id END"
    skewed_df = spark.range(30_000).selectExpr("id AS row_id", f"{key_expr} AS key")
    lookup_df = spark.range(0, 30_000, 7).selectExpr(
        "int(id) AS key", "id * 2 AS found"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = join_lookups(skewed_df, Lookup("key", lookup_df))
        partition_counts_df = (
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        assert max(count for _, count in partition_counts_df.collect()) < 30_000 / 4
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_df.join(lookup_df, "key", "left")
    )


def test_small_lookup_join_does_not_shuffle_large_input(spark):
    df = spark.range(3_000_000).selectExpr("id AS row_id", "id % 3 AS key")
    joined_df = join_lookups(df, Lookup("key", df.groupBy("key").count()))
    assert "hashpartitioning" not in get_executed_plan(joined_df)
    assert joined_df.filter("count = 1000000").count() == 3_000_000


def test_small_inputs_are_not_salted(spark):
    assert find_hot_keys(spark.range(1000).selectExpr("1 AS key"), "key").shards == {}


def test_running_totals_span_partitions(spark):
    rng = random.Random(4)
    rows = [
        (row_id, "big" if row_id < 900 else f"small{row_id // 40}", rng.randrange(9))
        for row_id in range(1000)
    ]
    groups = sorted({group for _, group, _ in rows})
    expected = [
        total
        for name in groups
        for total in accumulate(x for _, group, x in rows if group == name)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        df = make_df(spark, "row_id int, name string, x int", rows)
        totals_df = with_running_totals(df, ["name"], ["row_id"], total="x")
    assert column(totals_df, "total") == expected


def test_scratch_tables_are_written_to_shared_folder(spark):
    (file_uri,) = materialize(spark.range(3).coalesce(1), "test").inputFiles()
    assert Path(urlparse(file_uri).path).is_relative_to(
        urlparse(get_shared_folder(spark)).path
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_rolling_table_keeps_only_latest_version(spark):
    table = RollingTable("test")
    first_df = table.replace(spark.range(3))
    first_file = Path(urlparse(first_df.inputFiles()[0]).path)
    second_df = table.replace(first_df.selectExpr("id + 1 AS id"))
    assert not first_file.exists()
    assert column(second_df, "id", by="id") == [1, 2, 3]


def test_unix_sockets_require_local_mode_and_short_temp_path(monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", "/tmp")
    assert (
        worker_socket_settings("local[8]")["spark.python.unix.domain.socket.dir"]
        == "/tmp"
    )
    assert not any(
        map(worker_socket_settings, [None, "yarn", "local-cluster[2,1,1024]"])
    )
    monkeypatch.setattr(tempfile, "tempdir", "/deep" * 20)
    assert not worker_socket_settings("local[8]")
