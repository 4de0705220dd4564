"""Tests that sequence packing includes every token exactly once and places similar documents together."""

import random
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from demandcast.llm.hilbert import hilbert_keys
from demandcast.llm.packing import assemble_sequences, pack_documents
from demandcast.llm.queries import PACKING_TOKENIZER
from demandcast.llm.tokenizer import resolve_tokenizer_path
from tests.helpers import collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_prose


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_through_packing(spark, as_if_large, end_id):
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    packed_df = pack_documents(
        documents(spark, EDGE_CASE_ROWS), path, end_id, sequence_length=100
    )
    sequences = (
        assemble_sequences(packed_df, 100, pad_id=7).orderBy("sequence_id").collect()
    )
    token_stream = np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()

    reconstructed, position = [], 0
    for segment in packed_df.orderBy("sequence_id", "offset").collect():
        if segment.start == 0:
            reconstructed.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.sequence_id, segment.offset, segment.start) == (
            *divmod(position, 100),
            len(reconstructed[-1][2]),
        )
        reconstructed[-1][2].extend(token_stream[position : position + segment.length])
        position += segment.length

    tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted(reconstructed, key=repr) == sorted(
        ((doc_id, len(token_ids), token_ids) for doc_id, token_ids in expected),
        key=repr,
    )
    assert token_stream[position:] == [7] * (-position % 100)
    assert {row.n_tokens for row in sequences[:-1]} == {100}


def test_packing_groups_by_topic_regardless_of_partitioning(spark):
    rng = random.Random(6)
    topics = [SYLLABLES[start : start + 4] for start in range(0, 20, 4)]
    docs_df = documents(
        spark, [(i, generate_prose(rng, 300, topics[i % 5])) for i in range(150)]
    )
    packed_df, repacked_df = (
        pack_documents(df, resolve_tokenizer_path(PACKING_TOKENIZER), 2)
        for df in (docs_df, docs_df.repartition(7))
    )
    first_segments = (
        packed_df.where("start = 0").toPandas().sort_values(["sequence_id", "offset"])
    )
    assert first_segments.curve_key.is_monotonic_increasing
    assert (np.diff(first_segments.doc_id % 5) == 0).mean() > 0.7
    assert collect_sorted(packed_df) == collect_sorted(repacked_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER), 2
        ).count()
        == 0
    )
