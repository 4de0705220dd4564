"""End-to-end tests for the built-in corpus queries and the corpus pipeline."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from demandcast.llm import queries, queries_sql
from demandcast.llm.__main__ import main
from demandcast.llm.resampling import HashedNgrams
from demandcast.llm.tokenizer import resolve_tokenizer_path
from demandcast.sources.tables import read_published_table, table_path
from tests.helpers import make_arrow_table, collect_sorted, assert_same_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose, run_corpus_sql
from tests.llm.test_embedding_dedup import (
    brute_force_adjacency,
    make_vectors_at_cosine,
    l2_normalize,
)
from tests.llm.test_resampling import brute_force_resample


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def run(spark, folder):
    """Return a function that runs a query and left-joins its result onto the documents and labels."""
    docs, labels = (
        pq.read_table(table_path(folder, name)).to_pandas()
        for name in ("documents", "labels")
    )
    return lambda query: docs.merge(labels, how="left").merge(
        query(spark, folder).toPandas(), how="left"
    )


@pytest.mark.parametrize("name", ["ngram_jaccard_join", "url_filter", "ranked_search"])
def test_query_matches_reference_sql(spark, folder, name):
    expected = run_corpus_sql(getattr(queries_sql, name.upper()), folder)
    assert_same_table(getattr(queries, name)(spark, folder).toArrow(), expected)


def test_toxicity_is_accurate_on_holdout_without_label_leakage(
    spark, folder, run, tmp_path
):
    result = run(queries.toxicity_scores)
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.doc_id
    ]
    holdout = result[result.held_out].dropna(subset="toxic")
    assert (holdout.predicted == holdout.toxic).groupby(
        holdout.toxic
    ).mean().min() > 0.8

    (tmp_path / "documents.parquet").symlink_to(table_path(folder, "documents"))
    flipped = result.assign(toxic=result.toxic.mask(result.held_out, 1 - result.toxic))
    flipped[["doc_id", "toxic"]].to_parquet(tmp_path / "labels.parquet")
    rescored = result[["doc_id"]].merge(
        queries.toxicity_scores(spark, str(tmp_path)).toPandas()
    )
    np.testing.assert_allclose(rescored.score, result.score, atol=0.01)


def test_bpe_round_trip_digests_match_reference(run):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.ENCODING_TOKENIZER))
    for row in run(queries.bpe_round_trip).itertuples():
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row.text)
        ]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [
            len(ids),
            *digests,
        ]


def test_token_counts_match_full_document_tokenization(run):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    result = run(queries.token_counts)
    for row in result.itertuples():
        count = len(tokenizer.encode(row.text, add_special_tokens=False))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (
            len(row.text.encode()),
            count,
            count > 2048,
        )
    assert result.n_splices.any()


def test_importance_resampling_matches_brute_force(spark, folder):
    tables = (
        pq.read_table(table_path(folder, name)) for name in ("documents", "benchmark")
    )
    docs, benchmark = (
        list(zip(table[0].to_pylist(), table["text"].to_pylist())) for table in tables
    )
    result_df = queries.importance_resampling(spark, folder)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert collect_sorted(result_df) == brute_force_resample(
        docs, benchmark, 10, HashedNgrams(1, 10_000), 20
    )


def test_packed_chunk_checksums_match_reference(run):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    chunks = run(queries.hilbert_packing)
    for chunk in chunks.itertuples():
        ids = np.array(
            [*tokenizer.encode(chunk.text, add_special_tokens=False).ids, 2], "<u4"
        )
        assert (chunk.doc_tokens, chunk.ids_crc32) == (
            len(ids),
            zlib.crc32(ids[chunk.start :][: chunk.length]),
        )
    assert set(chunks.groupby("sequence_id").length.sum()[:-1]) == {4096}


def test_lm_scores_are_higher_for_low_quality_documents(run):
    scores = run(queries.lm_scores).groupby("quality").score
    assert scores.quantile(0.25)[0] > scores.quantile(0.75)[1]


def test_learned_rules_match_labels_on_documents_passing_base_rules(run):
    result = run(queries.quality_rules)
    evaluated = result[~result.base_failed].dropna(subset="quality")
    assert not result[result.base_failed].kept.any()
    assert (evaluated.kept == evaluated.quality).groupby(
        evaluated.quality
    ).mean().min() > 0.95


def test_best_fit_sharding_produces_forty_balanced_shards(run):
    shard_sizes = run(queries.best_fit_sharding).groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(40))
    assert shard_sizes.max() < 1.01 * shard_sizes.min()


def test_license_scan_flags_exactly_the_documents_with_a_notice(run):
    result = run(queries.license_scan)
    has_notice = result.text.str.contains(r"(?m)^Released under the MIT License\.$")
    assert has_notice.any()
    assert result.licenses.str.contains("MIT").equals(has_notice)


def test_embedding_link_counts_match_brute_force_for_every_vector(
    spark, folder, tmp_path
):
    rows = pq.read_table(table_path(folder, "embeddings")).sort_by("vec_id").to_pandas()
    near_duplicates = make_vectors_at_cosine(
        np.random.default_rng(24), l2_normalize(np.stack(rows.embedding[:50])), 0.97
    ).astype(np.float32)
    rows = pd.concat(
        [
            rows,
            rows[:50].assign(
                vec_id=rows.vec_id.max() + np.arange(1, 51),
                embedding=list(near_duplicates),
            ),
        ]
    )
    rows.to_parquet(table_path(tmp_path, "embeddings"), index=False)
    adjacency = brute_force_adjacency(
        l2_normalize(np.stack(rows.embedding).astype(float)), rows.label.to_numpy()
    )
    result = (
        queries.embedding_near_duplicates(spark, str(tmp_path))
        .toPandas()
        .sort_values("vec_id")
    )
    assert (list(result.vec_id), list(result.n_links)) == (
        list(rows.vec_id),
        list(adjacency.sum(axis=1)),
    )
    assert adjacency.any()


def test_cli_publishes_query_result(spark, folder, tmp_path):
    main(["url_filter", folder, str(tmp_path)])
    assert (
        read_published_table(spark, str(tmp_path)).count()
        == pq.read_metadata(table_path(folder, "pages")).num_rows
    )


def write_corpus(spark, folder, rows, labels):
    documents(spark, rows).write.parquet(table_path(folder, "documents"))
    pq.write_table(
        make_arrow_table("doc_id long, quality int, toxic int", labels),
        table_path(folder, "labels"),
    )
    return str(folder)


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    # In every ten texts, inject synthetic noise into the first and a synthetic insult into the second.
    rng = random.Random(21)
    transforms = [
        lambda text: text.replace(" ", " ## "),
        lambda text: f"grubwit {text} grubwit",
        *[str] * 8,
    ]
    rows = [
        (doc_id, transforms[doc_id % 10](generate_prose(rng, 100)))
        for doc_id in range(200)
    ]
    extra_rows = [
        (500, rows[2][1]),
        (501, rows[3][1] + " more"),
        rows[4],
        (None, generate_prose(rng, 100)),
    ]
    labels = [
        (doc_id, int(doc_id % 10 != 0), int(doc_id % 10 == 1)) for doc_id in range(150)
    ]
    folder = write_corpus(spark, tmp_path, rows + extra_rows + EDGE_CASE_ROWS, labels)

    valid_edge_cases = [EDGE_CASE_ROWS[9], extra_rows[-1]]
    high_quality, non_toxic = (
        [row for row in rows if row[0] % 10 > limit] + valid_edge_cases
        for limit in (0, 1)
    )
    docs_df = spark.read.parquet(table_path(folder, "documents"))
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES,
        [high_quality + extra_rows[:-1], non_toxic + extra_rows[:-1], non_toxic],
    ):
        result_df = stage(spark, docs_df, folder)
        docs_df = documents(spark, expected)
        assert (result_df.columns, collect_sorted(result_df)) == (
            docs_df.columns,
            collect_sorted(docs_df),
        )

    packed_df = corpus_pipeline.run(spark, folder).where("start = 0")
    assert collect_sorted(packed_df.select("doc_id")) == collect_sorted(
        docs_df.select("doc_id")
    )


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("toxicity", []),
        ("near_duplicates", [(1003, "one"), (1004, "ONE")]),
        ("packing", []),
    ],
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, tmp_path, name, gone
):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, EDGE_CASE_ROWS), write_corpus(spark, tmp_path, [], [])
    )
    expected_df = documents(spark, (Counter(EDGE_CASE_ROWS) - Counter(gone)).elements())
    if name == "packing":
        result_df = result_df.where("start = 0").select("doc_id")
        expected_df = expected_df.select("doc_id")
    assert collect_sorted(result_df) == collect_sorted(expected_df)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
