"""Test importance resampling against a pure-Python reference implementation. All texts are synthetic."""

import hashlib
import math
import random
import zlib
from collections import Counter

import pytest

from demandcast.llm.resampling import (
    HashedNgrams,
    _find_nth_smallest,
    _rank_top_percent,
    filter_sampled,
    resample,
)
from tests.helpers import collect_sorted, make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    alphanumeric_words,
    documents,
    generate_prose,
)


def brute_force_resample(rows, target, percent, features, min_words):
    def hash_ngrams(text):
        words = alphanumeric_words(text)
        ngrams = (
            words[i : i + n]
            for n in range(1, features.longest + 1)
            for i in range(len(words) - n + 1)
        )
        return [
            zlib.crc32(" ".join(ngram).encode()) % features.n_buckets
            for ngram in ngrams
        ]

    def score_document(doc_id, text):
        ratios = (
            (target_counts[b] + 1)
            * (n_corpus + n_buckets)
            / ((corpus_counts[b] + 1) * (n_target + n_buckets))
            for b in hash_ngrams(text)
        )
        log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
        weight = sum(log_ratios) // max(len(log_ratios), 1)
        uniform = (
            int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = (
            None
            if doc_id is None
            else weight + math.floor(-1000 * math.log(-math.log(uniform)))
        )
        return [doc_id, len(log_ratios), weight, score, None]

    corpus_counts, target_counts = (
        Counter(bucket for _, text in table for bucket in hash_ngrams(text))
        for table in (rows, target)
    )
    n_corpus = corpus_counts.total()
    n_target = target_counts.total()
    n_buckets = features.n_buckets
    scored_rows = [score_document(*row) for row in rows]
    long_enough = (
        row
        for row, (_, text) in zip(scored_rows, rows)
        if len(alphanumeric_words(text)) >= min_words
    )
    eligible = sorted(
        (row for row in long_enough if row[0] is not None),
        key=lambda row: (-row[3], row[0]),
    )
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, scored_rows), key=repr)


@pytest.mark.parametrize(
    ("percent", "features", "min_words", "n_targets"),
    [
        (10, HashedNgrams(), 20, 5),
        (100, HashedNgrams(3, 97), 0, 5),
        (0, HashedNgrams(2), 1, 0),
    ],
)
def test_scores_and_ranks_match_brute_force(
    spark, percent, features, min_words, n_targets
):
    rng = random.Random(31)
    rows = [
        (i - 50, generate_prose(rng, rng.randint(0, 60))) for i in range(300)
    ] + EDGE_CASE_ROWS
    target = [
        (None, None),
        *((0, generate_prose(rng, 50, SYLLABLES[:6])) for _ in range(4)),
    ][:n_targets]
    result_df = resample(
        documents(spark, rows).repartition(3),
        documents(spark, target),
        percent,
        features,
        min_words,
    )
    assert collect_sorted(result_df) == brute_force_resample(
        rows, target, percent, features, min_words
    )


def test_cutoff_breaks_ties_by_smallest_id_and_splits_duplicates(spark):
    rows = [(9, 7), (-4, 5), (2, 5), (2, 5), (2, 5), (2**62, 5), (0, 4), (1, -3)]
    scored_df = make_df(spark, "doc_id long, score long", rows).selectExpr(
        "*", "1 AS n_features", "true AS eligible"
    )
    ranked_df = _rank_top_percent(scored_df, 50)
    assert collect_sorted(ranked_df.filter("rank > 0").select("rank", "doc_id")) == [
        (1, 9),
        (2, -4),
        (3, 2),
        (4, 2),
    ]
    assert ranked_df.count() == len(rows)


def test_bisection_spans_all_64_bit_integers(spark):
    df = make_df(spark, "value long", [(-(2**63),), (-1,), (-1,), (2**63 - 1,)])
    assert _find_nth_smallest(df, "value", 3) == (-1, 1)


def test_sampled_documents_preserve_columns_and_resemble_target(spark):
    rng = random.Random(32)
    rows = [
        (
            doc_id,
            generate_prose(
                rng, 40, SYLLABLES[:2] if doc_id % 10 == 0 else SYLLABLES[2:5]
            ),
        )
        for doc_id in range(400)
    ]
    docs_df = documents(spark, rows)
    target_df = documents(spark, [(0, generate_prose(rng, 20_000, SYLLABLES[:2]))])
    sampled_df = filter_sampled(docs_df, resample(docs_df, target_df, percent=5))
    assert sampled_df.columns == docs_df.columns
    assert [row.doc_id % 10 for row in sampled_df.collect()].count(0) > 16


def test_empty_input_returns_no_rows(spark):
    assert (
        resample(documents(spark, []), documents(spark, EDGE_CASE_ROWS[:5])).count()
        == 0
    )
