"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from demandcast.llm import jaccard
from demandcast.llm.arrays import lengths_to_offsets, to_binary
from demandcast.llm.corpus_counts import BLOCK_BYTES_SETTING
from demandcast.llm.jaccard import (
    TILE_SHINGLES_SETTING,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from demandcast.llm.tasks import map_groups
from demandcast.llm.tiles import (
    fold_signatures,
    overlap_upper_bounds,
    build_packed_signatures,
    build_signatures,
)
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    collect_sorted,
    column,
    make_df,
    get_executed_plan,
    settings,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, split_words, words

SMALL_TILE_SETTINGS = {
    **LARGE_DATA_SETTINGS,
    TILE_SHINGLES_SETTING: 3000,
    BLOCK_BYTES_SETTING: 5000,
}


def brute_force_clusters(rows, width, threshold_pct):
    shingle_sets = []
    for _, text in rows:
        tokens = split_words((text or "").encode().lower().decode())
        shingle_sets.append(
            {
                tuple(tokens[i : i + width])
                for i in range(max(len(tokens) - width + 1, bool(tokens)))
            }
        )
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    labelled_ids = [
        (doc_id, label)
        for (doc_id, _), label in zip(rows, labels)
        if doc_id is not None
    ]
    min_ids = {label: doc_id for doc_id, label in sorted(labelled_ids, reverse=True)}
    return sorted(
        (
            (row[0], len(shingles), min_ids.get(label))
            for row, shingles, label in zip(rows, shingle_sets, labels)
        ),
        key=repr,
    )


def make_near_duplicate_groups(rng):
    """Generate near-duplicates through successive small edits, many near the threshold and size-band boundaries."""
    passage, texts = words(rng, 40), []
    for length, count in [(6, 5), (34, 20), (68, 25), (130, 90), (258, 20)]:
        group = [words(rng, length)]
        for _ in range(count):
            variant = list(rng.choice(group))
            position = rng.randrange(length)
            variant[position : position + rng.randrange(3)] = words(
                rng, rng.randrange(3)
            )
            group.append(variant)
        texts += group
    texts += [passage + words(rng, rng.randrange(12)) for _ in range(30)]
    rng.shuffle(texts)
    return [(i - 20, " ".join(text)) for i, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("width", "percent", "sizes"),
    [(4, 85, SMALL_TILE_SETTINGS), (5, 80, {}), (2, 30, {}), (3, 100, {})],
)
def test_clusters_match_brute_force(spark, width, percent, sizes):
    rows = make_near_duplicate_groups(random.Random(percent))
    with settings(spark, sizes):
        result_df = cluster_by_jaccard(documents(spark, rows), width, percent / 100)
    assert collect_sorted(result_df) == brute_force_clusters(rows, width, percent)


def test_edge_cases_and_long_shared_prefixes_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, LONG_TEXT + " more"),
        (2, LONG_TEXT[:200_000] + LONG_TEXT[:200_000:-1]),
        (3, None),
        (4, ""),
    ]
    assert collect_sorted(
        cluster_by_jaccard(documents(spark, rows), 4, 0.85)
    ) == brute_force_clusters(rows, 4, 85)


def test_near_duplicates_and_template_pages_have_bounded_tile_replication(
    spark, monkeypatch
):
    rng, row_counts = random.Random(22), []
    original = words(rng, 100)
    template = words(rng, 100)
    texts = [" ".join([*original, str(n)]) for n in range(150)]
    texts += [" ".join(template + [f"{n}.{i}" for i in range(12)]) for n in range(150)]
    monkeypatch.setattr(
        jaccard,
        "map_groups",
        lambda df, *args: row_counts.append(df.count()) or map_groups(df, *args),
    )
    with settings(spark, {TILE_SHINGLES_SETTING: 8000}):
        result_df = cluster_by_jaccard(documents(spark, enumerate(texts)), 4, 0.85)
    assert column(result_df, "component_id", by="doc_id") == [0] * 150 + list(
        range(150, 300)
    )
    assert sum(row_counts) <= 3 * len(texts)


def make_overlapping_pages(count, n_passages):
    """Generate pages that each concatenate seven passages sampled from a small shared pool."""
    rng = random.Random(23)
    passages = [" ".join(words(rng, 50)) for _ in range(n_passages)]
    return [(i, " ".join(rng.sample(passages, 7))) for i in range(count)]


def test_overlapping_pages_match_brute_force(spark):
    rows = make_overlapping_pages(250, 11)
    with settings(spark, {TILE_SHINGLES_SETTING: 5000}):
        actual = collect_sorted(cluster_by_jaccard(documents(spark, rows)))
    assert actual == brute_force_clusters(rows, 5, 80)
    assert 100 < len({component for *_, component in actual}) < 230


def test_tile_shuffle_bytes_scale_near_linearly_with_overlapping_pages(
    spark, monkeypatch
):
    shuffle_bytes = []

    def record_shuffle_bytes(df, *args):
        payload_col = "shingles" if "shingles" in df.columns else "bitmap"
        shuffle_bytes[-1] += df.selectExpr(
            f"coalesce(sum(length({payload_col})), 0)"
        ).first()[0]
        return map_groups(df, *args)

    monkeypatch.setattr(jaccard, "map_groups", record_shuffle_bytes)
    for count in (3000, 9000):
        shuffle_bytes.append(0)
        cluster_by_jaccard(documents(spark, make_overlapping_pages(count, 16)), 4, 0.85)
    assert shuffle_bytes[1] <= 4 * shuffle_bytes[0]


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in zip("aabb", (20, 17, 20, 16))
    ]
    result_df = cluster_by_jaccard(documents(spark, enumerate(texts)), 1, 0.85)
    assert column(result_df, "component_id", by="doc_id") == [0, 0, 2, 3]


def test_deduplication_keeps_blank_texts_and_null_ids_without_shuffling_by_text(spark):
    retained_rows = [
        ("a", None, "one two"),
        ("b", None, "one two"),
        ("c", 1, "one two"),
        ("d", 1, "other"),
    ]
    retained_rows += [("e", 3, None), ("f", 4, None), ("g", 5, ""), ("h", 6, " \n")]
    duplicate_rows = [("i", 2, "ONE two"), retained_rows[2], retained_rows[4]]
    deduplicated_df = drop_near_duplicates(
        make_df(
            spark,
            "digest string, doc_id long, text string",
            retained_rows + duplicate_rows,
        )
    )
    assert collect_sorted(deduplicated_df) == retained_rows
    assert not re.search(
        r"hashpartitioning\([^)]*text#", get_executed_plan(deduplicated_df)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_signatures_give_tight_upper_bound_on_overlap():
    hashes = np.random.default_rng(2).integers(0, 2**64, 1000, np.uint64)
    shifts = np.arange(0, 500, 10)
    bitmaps = build_signatures(
        np.concatenate([hashes[shift : shift + 500] for shift in shifts]),
        lengths_to_offsets([500] * 50),
    )
    bounds = overlap_upper_bounds(bitmaps[0], bitmaps, np.full(50, 1000))
    assert (bounds >= 500 - shifts).all()
    assert (bounds[shifts > 60] < 460).all()


def test_folded_signatures_of_different_widths_preserve_overlap_bound():
    hashes = np.random.default_rng(3).integers(0, 2**64, 1100, np.uint64)
    sizes = np.array([250, 255, 256, 300, 1100])
    bitmaps = fold_signatures(
        build_packed_signatures(
            to_binary(
                np.concatenate([hashes[:size] for size in sizes]),
                lengths_to_offsets(sizes),
            )
        )
    )
    assert (
        bitmaps[0] == build_signatures(hashes[:250], lengths_to_offsets([250]))
    ).all()
    assert (overlap_upper_bounds(bitmaps[0], bitmaps, sizes + 250) >= 250).all()
    assert np.bitwise_count(bitmaps[1] ^ bitmaps[2]).sum() == 1
