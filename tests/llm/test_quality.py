"""Tests for text statistics against a pure-Python reference, and for decision lists on data with known rules."""

import random
from collections import Counter

import numpy as np
import pytest

from demandcast.llm.decision_list import (
    Condition,
    DecisionList,
    _find_best_splits,
    learn_decision_list,
)
from demandcast.llm.quality import (
    drop_low_quality,
    apply_quality_rules,
    learn_quality_rules,
)
from tests.helpers import collect_sorted, column, make_df, get_executed_plan
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"
COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
]


def brute_force_quality_stats(doc_id, text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        len(set(words)),
    )


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(10)
    fragments = ["a ", "b ", "é ", "A", "\n", "\n", "\r\n", " ", "#|", "\u00a0"]
    rows = EDGE_CASE_ROWS + [
        (i, "".join(rng.choices(fragments, k=rng.randrange(40)))) for i in range(500)
    ]
    result_df = apply_quality_rules(documents(spark, rows), DecisionList())
    assert collect_sorted(result_df.select(COLUMNS)) == sorted(
        (brute_force_quality_stats(*row) for row in rows), key=repr
    )


def test_base_rules_at_boundary_values(spark):
    def make_text(n_unique, n_repeats):
        return " ".join([*map(str, range(n_unique)), *["again"] * n_repeats])

    result_df = apply_quality_rules(
        documents(
            spark, enumerate([make_text(49, 0), make_text(25, 25), make_text(25, 26)])
        ),
        DecisionList(),
    )
    assert column(result_df, "kept", by="doc_id") == [False, True, False]


def test_two_rules_are_recovered_from_noisy_labels():
    rng = np.random.default_rng(11)
    statistics = dict(zip("abcd", rng.random((4, 6000))))
    is_bad = (statistics["a"] > 0.9) | (
        (statistics["b"] <= 0.3) & (statistics["c"] > 0.6)
    )
    rules = learn_decision_list(
        statistics, is_bad ^ (rng.random(6000) < 0.03), np.ones(6000)
    ).rules
    actual = [
        sorted(
            (condition.statistic, condition.above, round(condition.threshold, 1))
            for condition in rule
        )
        for rule in rules
    ]
    assert sorted(actual) == [[("a", True, 0.9)], [("b", False, 0.3), ("c", True, 0.6)]]


def test_random_and_single_class_labels_produce_no_rules():
    rng = np.random.default_rng(12)
    for is_bad in (rng.random(2000) < 0.1, np.ones(2000, bool), np.zeros(2000, bool)):
        assert (
            learn_decision_list(
                dict(zip("ab", rng.random((2, 2000)))), is_bad, np.ones(2000)
            )
            == DecisionList()
        )


@pytest.mark.parametrize("seed", range(5))
def test_best_splits_match_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 15, 80).astype(float)
    weights = rng.integers(1, 4, 80)
    bad_weights = weights * (rng.random(80) < abs(values - 6) / 9)

    def compute_gain(condition):
        covered = condition.holds({"x": values})
        true_positives = bad_weights[covered].sum()
        return true_positives and true_positives * np.log(
            true_positives
            / weights[covered].sum()
            / (bad_weights.sum() / weights.sum())
        )

    midpoints = np.convolve(np.unique(values), [0.5, 0.5], "valid")
    best_splits = [
        max(
            (Condition("x", above, midpoint) for midpoint in midpoints),
            key=compute_gain,
        )
        for above in (False, True)
    ]
    actual = [
        (condition, gain)
        for gain, _, condition in _find_best_splits(
            "x", values, bad_weights, weights - bad_weights
        )
    ]
    assert actual == [
        (condition, pytest.approx(compute_gain(condition), abs=1e-6))
        for condition in best_splits
    ]


def test_first_matching_rule_is_reported_as_reason(spark):
    rules = DecisionList(
        (
            (Condition("x", True, 2.0), Condition("x", False, 3.0)),
            (Condition("x", True, 1.0),),
        )
    )
    result_df = make_df(spark, "row_id int", zip([1, 2, 3])).selectExpr(
        "*", f"{rules.sql({'x': 'row_id'})} AS why"
    )
    assert column(result_df, "why") == [None, "x > 1", "x > 2 and x <= 3"]


def make_junk_and_prose(seed):
    """Generate synthetic texts where the first two of every ten are low quality: one uppercase, one symbol-heavy."""
    rng = random.Random(seed)
    transforms = [str.upper, lambda text: text.replace(" ", "$$ "), *[str] * 8]
    return [
        (i, transforms[i % 10](generate_prose(rng, rng.randint(60, 200))))
        for i in range(200)
    ]


def test_learned_rules_generalize_to_unseen_documents(spark):
    labels = [(i, int(i % 10 > 1)) for i in range(200)] + [
        (1000, 0),
        (1003, 1),
        (None, 0),
        (1004, None),
    ]
    rules = learn_quality_rules(
        documents(spark, make_junk_and_prose(13) + EDGE_CASE_ROWS),
        make_df(spark, LABELS_SCHEMA, labels),
    )
    unseen_rows = make_junk_and_prose(14)
    filtered_df = drop_low_quality(
        documents(spark, unseen_rows + EDGE_CASE_ROWS), rules
    )
    clean_rows = [row for row in unseen_rows if row[0] % 10 > 1] + [
        row for row in EDGE_CASE_ROWS if row[1] == LONG_TEXT
    ]
    assert collect_sorted(filtered_df) == collect_sorted(documents(spark, clean_rows))
    assert (
        get_executed_plan(filtered_df).count("ArrowEvalPython"),
        get_executed_plan(filtered_df).count("Exchange"),
    ) == (1, 0)


def test_duplicates_of_mislabelled_text_count_as_one_example(spark):
    rows = make_junk_and_prose(13)
    labels = [(i, int(i % 10 > 1)) for i in range(200)]

    def learn_with_duplicates(ids):
        docs_df = documents(spark, rows + [(doc_id, rows[2][1]) for doc_id in ids])
        return learn_quality_rules(
            docs_df,
            make_df(spark, LABELS_SCHEMA, labels + [(doc_id, 0) for doc_id in ids]),
        )

    assert (
        learn_with_duplicates(range(200, 300))
        == learn_with_duplicates([200])
        != DecisionList()
    )


def test_empty_input_returns_no_rules_and_no_rows(spark):
    rules = learn_quality_rules(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert (rules, apply_quality_rules(documents(spark, []), rules).collect()) == (
        DecisionList(),
        [],
    )
