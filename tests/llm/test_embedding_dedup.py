"""Tests for pivot-index embedding deduplication against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from demandcast.llm.embedding_dedup import TILE_VECTORS_SETTING, cluster_by_embedding
from demandcast.llm.pivot_index import Pivots, nearest_pivots
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    NAN,
    collect_sorted,
    column,
    make_df,
    settings,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int, node string, vector string, kept string"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    return cosine * vectors + np.sqrt(1 - cosine**2) * l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )


def run_embedding_classes(spark, vectors, labels):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    return (
        cluster_by_embedding(make_df(spark, EMBEDDINGS_SCHEMA, rows))
        .toPandas()
        .sort_values("vec_id", ignore_index=True)
    )


def brute_force_adjacency(vectors, labels):
    return (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(19)
    originals = l2_normalize(rng.normal(size=(2000, 64)))
    neighbours = make_vectors_at_cosine(
        rng, originals[:1000], 0.9301
    ), make_vectors_at_cosine(rng, originals[1000:], 0.9299)
    vectors = np.vstack([originals, *neighbours])
    labels = np.zeros(len(vectors), int)
    actual = run_embedding_classes(spark, vectors, labels).n_links
    expected = brute_force_adjacency(vectors, labels).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum() > 0


@pytest.mark.parametrize(
    "sizes",
    [{}, {**LARGE_DATA_SETTINGS, TILE_VECTORS_SETTING: 16}],
    ids=["whole lists", "split lists"],
)
def test_dense_cluster_duplicates_and_chain_match_brute_force(spark, sizes):
    rng = np.random.default_rng(20)
    originals = l2_normalize(rng.normal(size=(200, 32)))
    chain = [originals[:1]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.96))
    vectors = np.vstack(
        [
            originals,
            make_vectors_at_cosine(rng, originals[[1] * 150], 0.97),
            originals[[1, 2] * 20],
            *chain[1:],
        ]
    )
    labels = np.where(np.arange(len(vectors)) % 7 == 3, 1, 0)
    adjacency = brute_force_adjacency(vectors, labels)
    component_ids = np.arange(len(vectors))
    for _ in range(20):
        component_ids = np.minimum(
            component_ids, np.where(adjacency, component_ids, len(vectors)).min(axis=1)
        )
    with settings(spark, sizes):
        actual = run_embedding_classes(spark, vectors, labels)
    assert actual.n_links.tolist() == adjacency.sum(axis=1).tolist()
    assert actual.component_id.tolist() == component_ids.tolist()
    assert actual.kept.tolist() == (component_ids == actual.vec_id).tolist()


def make_clustered_pairs(count, n_clusters, cluster_cosine):
    """Return vectors with intra-cluster similarity near ``cluster_cosine``, then a neighbour of each at cosine 0.9301."""
    rng = np.random.default_rng(23)
    originals = l2_normalize(rng.normal(size=(count, 60)))
    neighbours = make_vectors_at_cosine(
        rng, originals, (0.9301 - cluster_cosine) / (1 - cluster_cosine)
    )
    centroids = (
        np.sqrt(cluster_cosine) * np.eye(n_clusters)[rng.integers(0, n_clusters, count)]
    )
    return np.vstack(
        [
            np.hstack([centroids, np.sqrt(1 - cluster_cosine) * residuals])
            for residuals in (originals, neighbours)
        ]
    )


@pytest.mark.parametrize(("n_clusters", "usual"), [(1, 0.7), (5, 0.8)])
def test_clustered_vectors_keep_high_recall_with_few_candidate_pairs(
    spark, monkeypatch, n_clusters, usual
):
    vectors = make_clustered_pairs(2000, n_clusters, usual)
    labels = np.zeros(4000, int)
    fitted = []
    original_fit = Pivots.fit
    monkeypatch.setattr(
        Pivots, "fit", lambda *args: fitted.append(original_fit(*args)) or fitted[0]
    )
    actual = run_embedding_classes(spark, vectors, labels).n_links
    expected = brute_force_adjacency(vectors, labels).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.9 * expected.sum()

    (pivots,) = fitted
    membership = (
        ((pivots.centre - vectors) @ pivots.points.T).argsort().argsort() < pivots.depth
    ).astype(np.float32)
    assert (membership @ membership.T >= 2).mean() < 0.1


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, float("-inf")],
    ]
    singletons = [
        *((vector, 1) for vector in invalid_vectors * 2),
        *[([1.0, 1.0], None)] * 2,
        ([1.0, 1.0], 2),
        ([1.0] * 5000, 1),
    ]
    linked = [
        (50, [1.0, 1.0], 1),
        (50, [1.0, 1.0], 1),
        (51, [1e300, 1e300], 1),
        (None, [1e-300, 1.1e-300], 1),
    ]
    rows = (
        [(i, *row) for i, row in enumerate(singletons)]
        + linked
        + [(None, [-1.0, 1.0], 1)]
    )
    expected = [(i, 0, i, True) for i in range(len(singletons))]
    expected += [(50, 3, 50, True)] * 2 + [
        (51, 3, 50, False),
        (None, 3, 50, False),
        (None, 0, None, False),
    ]
    assert collect_sorted(
        cluster_by_embedding(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    ) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_embedding(make_df(spark, EMBEDDINGS_SCHEMA, [])).count() == 0


def test_pivots_are_sorted_nearest_first(spark):
    df = make_df(
        spark,
        "row_id int, vector array<float>",
        [(0, [0.1, 0.9, -1.0, 0.5]), (1, [3.0, 1.0, 2.0, 0.0])],
    )
    result_df = df.withColumn(
        "pivots", nearest_pivots("vector", np.eye(4, dtype=np.float32), 3)
    )
    assert column(result_df, "pivots") == [[1, 3, 0], [0, 2, 1]]
