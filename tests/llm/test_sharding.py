"""Test that histogram-based bin packing matches packing the groups sequentially."""

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from demandcast.llm.capacity_tree import CapacityTree
from demandcast.llm.sharding import (
    best_fit_decreasing,
    find_min_capacity,
    shard_documents,
    write_shards,
)
from tests.helpers import collect_sorted, settings
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def pack_sequentially(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        candidates = [load for load in loads if load + size <= capacity]
        if candidates:
            loads[loads.index(max(candidates))] += size
        else:
            loads.append(size)
    return loads


def test_capacity_tree_finds_best_fit_and_stays_balanced():
    rng, tree, entries = random.Random(17), CapacityTree(), []
    for shard in range(3000):
        tree.add(shard // 3, shard)
        entries.append((shard // 3, shard))
        if shard % 3 == 0:
            size = rng.randrange(shard // 2 + 1)
            best_fit = next((entry for entry in entries if entry[0] >= size), None)
            assert tree.pop_tightest(size) == best_fit
            entries = [entry for entry in entries if entry != best_fit]
    assert tree.height <= 1.45 * len(entries).bit_length()


@pytest.mark.parametrize("seed", range(20))
def test_histogram_packing_matches_sequential_packing(seed):
    rng = random.Random(seed)
    sizes = [int(rng.paretovariate(1) * 5) for _ in range(rng.randrange(1, 400))]
    histogram = sorted(Counter(sizes).items(), reverse=True)
    capacity = find_min_capacity(histogram, 1 + seed)
    loads = Counter()
    for assignment in best_fit_decreasing(histogram, capacity):
        loads[assignment.shard] += assignment.size * assignment.count
    assert list(loads.values()) == pack_sequentially(sizes, capacity)
    assert len(loads) <= 1 + seed


def test_fixed_shard_count_isolates_oversized_group_and_balances_the_rest(
    spark, as_if_large
):
    rng = random.Random(18)
    texts = [generate_prose(rng, rng.randrange(80)) for _ in range(400)] + [
        f"{n:05}" for n in range(2500)
    ]
    rows = list(enumerate(texts + texts[:50] + [generate_prose(rng, 30)] * 1500))
    with settings(spark, NO_COALESCE_SETTINGS):
        result = (
            shard_documents(documents(spark, rows), n_shards=8)
            .toPandas()
            .sort_values("doc_id")
        )
    loads = result.groupby("shard")["size"].sum()
    assert (result.groupby([text for _, text in rows]).shard.nunique() == 1).all()
    assert (result.slot == result.groupby("shard").cumcount()).all()
    assert (list(loads.index), (result.shard == 0).sum()) == (list(range(8)), 1500)
    assert loads[1:].max() < 1.01 * loads[1:].min()


def test_fixed_capacity_sharding_handles_edge_case_rows(spark):
    result_df = shard_documents(documents(spark, EDGE_CASE_ROWS), capacity=100)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    expected = [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded]
    group_sizes = [
        count * (len(text) + 16)
        for text, count in Counter(text for _, text in encoded).items()
    ]
    assert collect_sorted(result_df.select("doc_id", "size", "text_crc32")) == sorted(
        expected, key=repr
    )
    shards = result_df.toPandas().groupby("shard")
    assert shards["size"].sum().tolist() == pack_sequentially(group_sizes, 100)
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in shards.slot)


def test_groups_by_custom_column(spark):
    result_df = shard_documents(
        documents(spark, EDGE_CASE_ROWS), n_shards=4, group_column="label"
    )
    assert {row.shard for row in result_df.collect()} == {0}


def test_shard_files_contain_full_rows_in_slot_order(spark, as_if_large, tmp_path):
    rng = random.Random(19)
    rows = [
        *enumerate(
            [generate_prose(rng, rng.randrange(80)) for _ in range(200)]
            + ["a copy"] * 300
        ),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rng.sample(rows, len(rows))).selectExpr(
        "*", "'theirs' AS shard"
    )
    text_by_id = dict(rows)
    with settings(spark, NO_COALESCE_SETTINGS):
        write_shards(docs_df, str(tmp_path / "shards"), n_shards=4)
    files = sorted(tmp_path.glob("shards/*/*.parquet"))
    written = [
        (file.parent.name, row)
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assignments = (
        shard_documents(docs_df, n_shards=4).orderBy("shard", "slot").collect()
    )
    assert len(files) > 4
    assert [
        (partition_dir, row["doc_id"], zlib.crc32((row["text"] or "").encode()))
        for partition_dir, row in written
    ] == [
        (f"shard={assignment.shard}", assignment.doc_id, assignment.text_crc32)
        for assignment in assignments
    ]
    assert all(
        row["text"] == text_by_id[row["doc_id"]]
        for _, row in written
        if row["doc_id"] is not None
    )
    assert {(row["size"], row["digest"], row["document"]) for _, row in written} == {
        ("theirs",) * 3
    }


def test_empty_input_writes_no_shards_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    write_shards(documents(spark, []), str(tmp_path / "shards"), capacity=100)
    assert not list(tmp_path.glob("shards/shard=*"))
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(documents(spark, []), str(tmp_path / "shards"), capacity=100)


def test_empty_input_returns_no_rows_and_shard_count_or_capacity_is_required(spark):
    assert shard_documents(documents(spark, []), n_shards=4).count() == 0
    with pytest.raises(ValueError, match="either"):
        shard_documents(documents(spark, []))
