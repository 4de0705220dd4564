"""Tests for varint encoding, corpus-wide counts, grouping across batches and connected components."""

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from demandcast.llm.arrays import (
    decode_varints,
    lengths_to_offsets,
    row_sums,
    encode_varints,
)
from demandcast.llm.components import LINKS_PER_TASK_SETTING, find_component_roots
from demandcast.llm.corpus_counts import BLOCK_BYTES_SETTING, BlockedDocuments
from demandcast.llm.tasks import map_groups
from demandcast.llm.text import Words
from demandcast.scale.scratch import Workspace
from tests.helpers import collect_sorted, make_df, settings
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_prose


@given(st.lists(st.lists(st.integers(0, 2**64 - 1))))
def test_varints_round_trip(rows):
    numbers = [number for row in rows for number in row]
    offsets = lengths_to_offsets(list(map(len, rows)))
    values, decoded_offsets = decode_varints(
        encode_varints(np.array(numbers, np.uint64), offsets)
    )
    assert (values.tolist(), decoded_offsets.tolist()) == (numbers, offsets.tolist())


def test_every_block_receives_corpus_wide_counts(spark):
    rng = random.Random(1)
    texts = [generate_prose(rng, rng.randrange(40)) for _ in range(60)]

    def count_words(rows):
        keys, counts = np.unique(
            Words.of(rows["text"]).hashes() >> 4, return_counts=True
        )
        return keys, counts[:, None]

    def sum_word_counts(rows, totals):
        words = Words.of(rows["text"])
        return rows["doc_id"], row_sums(
            totals[np.unique(words.hashes() >> 4, return_inverse=True)[1]],
            words.offsets,
        )

    with settings(spark, {BLOCK_BYTES_SETTING: 500}):
        blocks = BlockedDocuments.of(make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)))
    result_df = blocks.apply(
        sum_word_counts, "doc_id long, total long", blocks.totals(count_words, 60)
    )
    counts = Counter(" ".join(texts).split())
    assert blocks.count > 10
    assert dict(result_df.collect()) == {
        i: sum(map(counts.get, text.split())) for i, text in enumerate(texts)
    }


def test_map_groups_reassembles_groups_spanning_batches(spark):
    def summarise(group):
        return np.array(
            [[group["key"][0].as_py()], [len(group)], [group["id"][-1].as_py()]]
        )

    df = spark.range(50).selectExpr("id", "least(id DIV 3, 5) AS key")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        actual = collect_sorted(
            map_groups(df, ["key"], ["id"], summarise, "key long, n long, last long")
        )
    assert actual == [(key, 3, 3 * key + 2) for key in range(5)] + [(5, 35, 49)]


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_finds_connected_components_of_chain_star_and_pair(spark, links_per_task):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(-1, -2), (-2, -1)]
    )
    with settings(spark, {LINKS_PER_TASK_SETTING: links_per_task}), Workspace(
        "test"
    ) as workspace:
        roots_df = find_component_roots(
            make_df(spark, "a long, b long", edges), workspace
        )
        actual = roots_df.toPandas().groupby("root").node.agg(["min", "max", "size"])
        files = roots_df.inputFiles()
    assert sorted(actual.to_numpy().tolist()) == [
        [-2, -1, 2],
        [0, 150, 151],
        [1000, 1099, 100],
    ]
    assert not any(Path(urlparse(file).path).exists() for file in files)
