"""Test the toxicity classifier on held-out documents. All insults are synthetic."""

import math
import random
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from demandcast.llm.labelled import sample_per_class
from demandcast.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from demandcast.scale.scratch import Workspace
from tests.helpers import collect_sorted, column, make_df, get_executed_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    words,
)

INSULTS = ["grubwit", "snollygus", "muckhead"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_labelled_examples(seed, count):
    """Generate (doc_id, text) rows in which every fifth document is toxic."""
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        tokens = words(rng, rng.randint(5, 200))
        for _ in range(0 if doc_id % 5 else 1 + len(tokens) // 50):
            tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
        rows.append((doc_id, " ".join(tokens)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (1000, 0),
        (1001, None),
        (None, 1),
    ]
    docs_df = documents(spark, make_labelled_examples(7, 400) + EDGE_CASE_ROWS)
    return train_toxicity_model(
        docs_df, make_df(spark, LABELS_SCHEMA, labels), examples_per_class=200
    )


def test_held_out_accuracy(spark, model):
    scored_df = score_toxicity(documents(spark, make_labelled_examples(8, 500)), model)
    assert (
        np.mean(
            np.array(column(scored_df, "predicted", by="doc_id"))
            == (np.arange(500) % 5 == 0)
        )
        > 0.99
    )
    assert "Exchange" not in get_executed_plan(scored_df)


def test_duplicated_toxic_text_does_not_mask_other_insults(spark):
    rng = random.Random(10)
    # A synthetic text containing one insult. Its exact and near duplicates make up a third of the rows.
    toxic_text = " ".join([*words(rng, 650, ascii_lowercase), INSULTS[0]])
    duplicates = [toxic_text] * 100 + [f"{toxic_text} {i}" for i in range(100)]
    docs_df = documents(
        spark, make_labelled_examples(7, 400) + list(enumerate(duplicates, 400))
    )
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 400)) for doc_id in range(600)]
    fitted = train_toxicity_model(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    scores = fitted.scores(
        pa.array([text for _, text in make_labelled_examples(8, 500)])
    ).to_numpy()
    assert np.mean((scores >= 0.5) == (np.arange(500) % 5 == 0)) > 0.99
    assert fitted.scores(pa.array([toxic_text]))[0].as_py() >= 0.5


def test_detects_obfuscated_and_trailing_insults(model):
    text_with_toxic_suffix = LONG_TEXT + " you muckhead, you snollygus, you grubwit"
    texts = [
        "you GRUBWIT!!",
        "such snollyguses, ***muckheaded***",
        text_with_toxic_suffix,
        LONG_TEXT,
        generate_prose(random.Random(9), 3),
    ]
    assert [score >= 0.5 for score in model.scores(pa.array(texts)).to_pylist()] == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_batch_scores_match_single_row_scores(model):
    texts = ["grub", "wit", "", "a muckhead", "ba"]
    assert model.scores(pa.array(texts)).to_pylist() == [
        model.scores(pa.array([text]))[0].as_py() for text in texts
    ]


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scored_rows = score_toxicity(docs_df, model).collect()
    assert all(0 <= row.score < 0.5 for row in scored_rows)
    assert len({row.score for row in scored_rows if not row.text}) == 1
    assert collect_sorted(
        drop_toxic(docs_df.union(documents(spark, [(1, "grubwit")])), model)
    ) == collect_sorted(docs_df)


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 1 / 3), ([(1003, 0)], 1 / 4), ([(1003, 1), (1004, 1)], 3 / 5)],
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, EDGE_CASE_ROWS if labels else [])
    constant_model = train_toxicity_model(
        docs_df, make_df(spark, LABELS_SCHEMA, labels)
    )
    assert constant_model.scores(
        pa.array(["", "grubwit"])
    ).to_pylist() == pytest.approx([score, score])
    assert len(score_toxicity(docs_df, constant_model).collect()) == docs_df.count()


def test_sample_is_bounded_and_weighted(spark):
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, "text") for doc_id in range(1000)] + [(0, "again")] * 50,
    )
    labels = [(doc_id, int(doc_id < 3)) for doc_id in range(2000)] + [
        (1, 1),
        (2, 0),
        (3, 5),
    ]
    with Workspace("test") as workspace:
        sample = (
            sample_per_class(
                docs_df, make_df(spark, LABELS_SCHEMA, labels), 10, workspace
            )
            .toPandas()
            .sort_values("doc_id")
        )
    assert sample.groupby("label").weight.agg(
        ["size", "sum"]
    ).round().to_numpy().tolist() == [[10, 997], [2, 2]]
    assert sample.text.iloc[0] == "again"


def test_distinct_sample_deduplicates_texts_within_each_class(spark):
    rows = [(doc_id, "copy") for doc_id in range(500)] + [
        (0, "least but one"),
        (1, "another"),
        (500, "rare"),
    ]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, [*rows, (501, "copy"), (502, "copy")])
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id <= 500)) for doc_id in range(503)]
    )
    with Workspace("test") as workspace:
        sample_df = sample_per_class(
            docs_df, labels_df, 3, workspace, distinct=True
        ).select("doc_id", "text", "label", "weight")
        sampled_rows = sorted(sample_df.collect())
    assert sampled_rows == [
        (0, "copy", 1, 1),
        (1, "another", 1, 1),
        (500, "rare", 1, 1),
        (501, "copy", 0, 1),
    ]


def count_ngrams(text):
    code_points = [ord(char.lower() if char.isalnum() else " ") for char in f" {text} "]
    counts = Counter()
    for start in range(len(code_points)):
        rolling_hash = 0
        for length, char in enumerate(code_points[start : start + 8], 1):
            rolling_hash = (rolling_hash + char) * 0x9E3779B1 % 2**32
            rolling_hash ^= rolling_hash >> 15
            counts[rolling_hash >> 10] += length >= 3
    return +counts


def test_ratios_features_and_scores_match_reference(spark):
    rows = [(doc_id, text[:900]) for doc_id, text in make_labelled_examples(33, 40)]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    )
    fitted = train_toxicity_model(documents(spark, rows), labels_df)
    clean = Counter()
    toxic = Counter()
    for doc_id, text in rows:
        (clean if doc_id % 5 else toxic).update(
            {ngram: 1 + math.log(n) for ngram, n in count_ngrams(text).items()}
        )

    toxic_share = toxic.total() / (toxic.total() + clean.total())
    ratios = {}
    for ngram in sorted(toxic | clean):
        class_stats, total = (
            (toxic[ngram], toxic_share),
            (clean[ngram], 1 - toxic_share),
        ), toxic[ngram] + clean[ngram]
        if (
            2
            * sum(
                count * math.log(count / (expected_share * total))
                for count, expected_share in class_stats
                if count
            )
            > 10.83
        ):
            ratios[ngram] = math.log(
                (1 + toxic[ngram] / toxic_share)
                / (1 + clean[ngram] / (1 - toxic_share))
            )
    assert dict(
        zip(fitted.features.hashes.tolist(), fitted.features.ratios)
    ) == pytest.approx(ratios, rel=1e-5)

    weights = dict(zip(ratios, fitted.weights))
    for _, text in rows:
        densities = {
            ngram: 1000 * n / (len(text) + 102)
            for ngram, n in count_ngrams(text).items()
            if ngram in ratios
        }
        margin = fitted.bias + sum(
            weights[ngram] * ratios[ngram] * math.log1p(n)
            for ngram, n in densities.items()
        )
        assert fitted.scores(pa.array([text]))[0].as_py() == pytest.approx(
            1 / (1 + math.exp(-margin)), abs=1e-5
        )
