"""Test ranked search against brute-force BM25 scoring. All texts are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandcast.llm.postings import Postings, score_top_k_candidates
from demandcast.llm.search import QUERY_BYTES_SETTING, Bm25, SearchIndex
from tests import helpers
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    alphanumeric_words,
    documents,
    generate_prose,
)


def brute_force_search(rows, queries, k, tenths=20, percent=50):
    docs = [
        (doc_id, Counter(terms), len(terms))
        for doc_id, text in rows
        if (terms := alphanumeric_words(text))
    ]
    n_docs = len(docs)
    n_terms = sum(length for *_, length in docs)
    doc_freqs = Counter(term for _, counts, _ in docs for term in counts)

    def score(terms, counts, length):
        length_norm = tenths * (100 - percent + percent * length * n_docs // n_terms)
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in terms
        }
        return sum(
            idf[term] * (10**9 * counts[term] // (1000 * counts[term] + length_norm))
            for term in terms
        )

    results = []
    for query_id in {query_id for query_id, _ in queries}:
        terms = {
            term
            for other_id, text in queries
            if other_id == query_id
            for term in alphanumeric_words(text)
        }
        scores = [
            (-score(terms & set(counts), counts, n), doc_id)
            for doc_id, counts, n in docs
            if doc_id is not None
        ]
        top_k = sorted(pair for pair in scores if pair[0])[:k]
        results += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
        ]
    return sorted(results, key=repr)


def make_corpus():
    rng = random.Random(51)
    duplicate_text = generate_prose(rng, 30, SYLLABLES[:5])
    texts = [
        (
            duplicate_text
            if i % 3 == 0
            else generate_prose(rng, rng.randint(1, 80), SYLLABLES[:5])
        )
        for i in range(600)
    ]
    rows = [
        (doc_id, f"Everywhere {text}")
        for doc_id, text in zip(rng.sample(range(-300, 300), 600), texts)
    ]
    queries = [
        *enumerate(
            [
                duplicate_text,
                "everywhere",
                "nowhere",
                *(generate_prose(rng, 12, SYLLABLES[:5]) for _ in range(20)),
            ]
        )
    ]
    return rows + EDGE_CASE_ROWS, [
        *queries,
        *enumerate(EDGE_CASE_TEXTS, 100),
        queries[4],
        (5, "one more"),
        (None, "nobody's ONE"),
    ]


@pytest.fixture(scope="module")
def index(spark):
    return SearchIndex.build(
        documents(spark, make_corpus()[0]).repartition(3), segment_bytes=30_000
    )


def test_top_k_results_match_brute_force(spark, index):
    rows, queries = make_corpus()
    result_df = index.search(documents(spark, queries), k=7, id_column="doc_id")
    assert helpers.collect_sorted(result_df) == brute_force_search(rows, queries, 7)


def test_batched_queries_on_reloaded_index_with_custom_bm25_parameters(
    spark, index, tmp_path
):
    rows, queries = make_corpus()
    index.segments.write.parquet(str(tmp_path / "index"))
    reloaded_index = SearchIndex.of(spark.read.parquet(str(tmp_path / "index")))
    with helpers.settings(spark, {QUERY_BYTES_SETTING: 50_000}):
        result_df = reloaded_index.search(
            documents(spark, queries[:8]),
            k=1000,
            bm25=Bm25(1.2, 0.75),
            id_column="doc_id",
        )
    assert helpers.collect_sorted(result_df) == brute_force_search(
        rows, queries[:8], 1000, tenths=12, percent=75
    )


def test_empty_tables_and_blank_corpora_return_no_results(spark, index):
    queries_df = documents(spark, [(1, "one")])
    assert index.search(queries_df.filter("false"), id_column="doc_id").count() == 0
    for rows in ([], EDGE_CASE_ROWS[:3]):
        assert (
            SearchIndex.build(documents(spark, rows))
            .search(queries_df, id_column="doc_id")
            .count()
            == 0
        )


def postings(gains):
    docs = sorted(gains)
    return Postings(
        np.array(docs), np.array([gains[doc] for doc in docs]), max(gains.values())
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 11), st.integers(1, 5), min_size=1), max_size=6
    ),
    st.integers(1, 4),
    st.lists(st.integers(1, 12), max_size=4),
)
def test_pruning_retains_documents_at_or_above_kth_score(
    term_scores, k, competing_scores
):
    totals = sum(map(Counter, term_scores), Counter())
    threshold = [
        *sorted([*totals.values(), *competing_scores], reverse=True),
        *[1] * k,
    ][k - 1]
    candidates = dict(
        zip(
            *score_top_k_candidates(
                list(map(postings, term_scores)),
                12,
                k,
                np.array(competing_scores, np.int64),
            )
        )
    )
    assert (
        {doc: total for doc, total in totals.items() if total >= threshold}.items()
        <= candidates.items()
        <= totals.items()
    )


def test_frequent_terms_create_no_accumulators():
    rare = postings({3: 90, 5: 80, 8: 2})
    frequent = postings(dict.fromkeys(range(1000), 4))
    docs, scores = score_top_k_candidates(
        [rare, frequent, frequent], 1000, 2, np.empty(0, np.int64)
    )
    assert (list(docs), list(scores)) == ([3, 5], [98, 88])
