"""Tests for cross-entropy difference scores against brute-force leave-one-out n-gram models."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from demandcast.llm.corpus_counts import BLOCK_BYTES_SETTING
from demandcast.llm.lm_scoring import cross_entropy_difference
from tests.helpers import collect_sorted, column, make_df, settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_prose,
    split_words,
)


def brute_force_scores(rows, target_ids, order, prior):
    docs = [split_words(re.sub("[.,:;]", " ", text or "")) for _, text in rows]
    in_target = [doc_id is not None and doc_id in target_ids for doc_id, _ in rows]
    doc_freq = Counter(
        word
        for tokens, is_target in zip(docs, in_target)
        if is_target
        for word in set(tokens)
    )
    docs = [
        ("<s>", *(word if doc_freq[word] > 1 else "<unk>" for word in tokens), "</s>")
        * bool(tokens)
        for tokens in docs
    ]
    ngram_counts = [
        Counter(
            tokens[pos : pos + n]
            for n in range(order + 1)
            for pos in range(len(tokens) - n + 1 if n else len(tokens) - 1)
        )
        for tokens in docs
    ]

    def cross_entropy(tokens, train_counts):
        counts, total = sum(train_counts, Counter()), 0
        for pos in range(1, len(tokens)):
            prob = (
                counts[tokens[pos : pos + 1]] + (tokens[pos] in ("<unk>", "</s>"))
            ) / (counts[()] + 2)
            for context_len in range(1, min(order, pos + 1)):
                prob = (counts[tokens[pos - context_len : pos + 1]] + prior * prob) / (
                    counts[tokens[pos - context_len : pos]] + prior
                )
            total -= math.log(prob)
        return total / (len(tokens) - 1)

    for i, ((doc_id, _), tokens) in enumerate(zip(rows, docs)):
        if tokens:
            target_loss = cross_entropy(
                tokens,
                [
                    counts
                    for j, counts in enumerate(ngram_counts)
                    if j != i and in_target[j]
                ],
            )
            background_loss = cross_entropy(
                tokens, ngram_counts[:i] + ngram_counts[i + 1 :]
            )
            yield doc_id, in_target[i], len(
                tokens
            ) - 1, target_loss, background_loss, target_loss - background_loss
        else:
            yield doc_id, in_target[i], 0, None, None, None


@pytest.mark.parametrize(
    ("order", "target_ids"),
    [(3, [*range(10), 3, 1000, 1003, None, -5]), (2, []), (1, [0, 1])],
)
def test_scores_match_brute_force(spark, order, target_ids):
    rng = random.Random(order)
    rows = EDGE_CASE_ROWS + [
        (i, generate_prose(rng, rng.randrange(60), SYLLABLES[:3])) for i in range(25)
    ]
    with settings(spark, {BLOCK_BYTES_SETTING: 20_000}):
        result_df = cross_entropy_difference(
            documents(spark, rows),
            make_df(spark, "doc_id int", zip(target_ids)),
            order,
            5,
        )
    expected = sorted(brute_force_scores(rows, target_ids, order, 5), key=repr)
    assert collect_sorted(result_df) == [pytest.approx(row) for row in expected]


def test_held_out_in_domain_documents_score_lowest(spark):
    rng = random.Random(15)
    rows = [(i, generate_prose(rng, 100, SYLLABLES[i % 2 :][:4])) for i in range(200)]
    result_df = cross_entropy_difference(
        documents(spark, rows), make_df(spark, "doc_id long", zip(range(0, 100, 2)))
    )
    scores = np.array(column(result_df, "score", by="doc_id"))
    assert scores[100::2].max() < 0 < scores[101::2].min()


def test_empty_input_returns_no_rows(spark):
    assert (
        cross_entropy_difference(
            documents(spark, []), make_df(spark, "doc_id long", [(1,)])
        ).count()
        == 0
    )
