"""Near-duplicate detection for embeddings using an inverted pivot index (Tellez, Chávez and Navarro, 2011).

Each vector is added to the inverted lists of its nearest pivots. Vectors in a list that share enough pivots are
verified by exact cosine similarity. A pair is evaluated only in the list of its lowest shared pivot, so it is counted
once and candidate pairs are never shuffled. A list too long for one tile is split by the second shared pivot, and then
into blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from demandcast.functions.sql import aggregate, select, with_columns
from demandcast.llm.components import (
    find_component_roots,
    find_local_roots,
    with_component_ids,
)
from demandcast.llm.pivot_index import fit_pivots, nearest_pivots, normalize_rows
from demandcast.llm.tasks import map_groups
from demandcast.scale.scratch import Workspace
from demandcast.scale.skew import balanced_join

TILE_VECTORS_SETTING = "spark.demandcast.llm.tileVectors"
_DEFAULT_TILE_VECTORS = 1024
_UNSPLIT = -1
_INVERTED_LIST_KEYS = ["kind", "pivot", "second"]
_TILE_KEYS = [*_INVERTED_LIST_KEYS, "low", "high"]
_DIGEST_COLUMNS = ["digest", "more_digest"]
_IS_COMPARABLE = """label IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


def cluster_by_embedding(
    embeddings: DataFrame,
    threshold: float = 0.93,
    depth: int = 10,
    min_shared: int = 2,
    max_pivots: int = 2**14,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Rows with the same label are linked if they share ``min_shared`` of their ``depth`` nearest pivots and their cosine
    similarity is at least ``threshold``, so there are no false positives. ``component_id`` is the minimum id in the
    connected component. The depth is increased until a trial reaches 98% recall on pairs exactly at the threshold.
    Every row is indexed; only the pivots are fitted on a sample, of at most ``2 * max_pivots`` rows.

    A row has no links if its label is NULL, or its vector is NULL, empty, all zeros or has a NULL or non-finite
    element. Vectors of different lengths are never linked. Identical vectors always are, so duplicate rows count as
    links and are all returned. A row with a NULL id can be linked but is never kept, and a component with only NULL
    ids has a NULL ``component_id``. Other columns are ignored; empty input gives empty output.
    """
    if not -1 <= threshold <= 1 or not 2 <= min_shared <= depth:
        raise ValueError(
            "the threshold must be a cosine, and from 2 to `depth` pivots must be shared"
        )
    label = col(label_column) if label_column else lit(0)
    input_df = embeddings.select(
        col(id_column).cast("long"), vector_column, label
    ).toDF("vec_id", "vector", "label")
    valid_df = select(
        input_df.filter(_IS_COMPARABLE),
        "vec_id",
        "vector",
        kind="xxhash64(label, size(vector))",
        digest="xxhash64(label, vector)",
        more_digest="xxhash64(size(vector), vector, label)",
    )
    with Workspace("embeddings") as workspace:
        # Collapse exact duplicates into one weighted node so that each distinct vector is compared only once.
        deduplicated = aggregate(
            valid_df,
            [*_DIGEST_COLUMNS, "kind"],
            vector="first(vector)",
            weight="count(*)",
            first_id="min(vec_id)",
        )
        nodes = workspace.store(
            deduplicated.withColumn("node", monotonically_increasing_id())
        )
        pivots = fit_pivots(nodes, threshold, max_pivots, depth, min_shared)
        nearest = nearest_pivots("vector", pivots.points, pivots.depth, pivots.centre)
        index = workspace.store(nodes.select("node", "kind", nearest.alias("pivots")))

        min_shared = min(min_shared, len(pivots.points))
        memberships = _build_list_memberships(index, min_shared, workspace).join(
            nodes.select("node", "weight", "vector"), "node"
        )
        find_links = partial(
            _find_tile_links, threshold=threshold, min_shared=min_shared
        )
        tile_links = workspace.store(
            map_groups(
                _assign_tiles(memberships),
                _TILE_KEYS,
                ["part"],
                find_links,
                "a long, b long, n_links long",
            )
        )

        roots = find_component_roots(
            tile_links.filter("a != b").select("a", "b"), workspace
        )
        components = with_component_ids(
            nodes.select("node", *_DIGEST_COLUMNS, "weight", "first_id"),
            roots,
            workspace,
        )
        degrees = aggregate(
            tile_links.withColumnRenamed("a", "node"), ["node"], n_links="sum(n_links)"
        )
        components = workspace.store(components.join(degrees, "node", "left"))

        clustered = balanced_join(
            workspace.store(valid_df.select("vec_id", *_DIGEST_COLUMNS)),
            components,
            _DIGEST_COLUMNS,
            "vec_id",
        )
        clustered = select(
            clustered,
            "vec_id",
            n_links="coalesce(n_links, 0) + weight - 1",
            component_id="component_id",
        )
        invalid_df = select(
            input_df.filter(f"({_IS_COMPARABLE}) IS NOT TRUE"),
            "vec_id",
            n_links="0L",
            component_id="vec_id",
        )
        return workspace.keep(
            with_columns(
                clustered.union(invalid_df), kept="(vec_id = component_id) IS TRUE"
            )
        )


def _build_list_memberships(
    index: DataFrame, min_shared: int, workspace: Workspace
) -> DataFrame:
    """Return each node's postings in the inverted lists, with the number of blocks each list is split into."""
    tile_vectors = int(
        index.sparkSession.conf.get(TILE_VECTORS_SETTING, str(_DEFAULT_TILE_VECTORS))
    )

    def with_block_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        oversized_lists = aggregate(
            df, keys, n_parts=f"ceil(count(*) / {tile_vectors})"
        ).filter("n_parts > 1")
        return balanced_join(df, workspace.store(oversized_lists), keys, "node", "left")

    # Prefix filtering: a vector's highest pivots cannot be the lowest of `min_shared` shared pivots.
    postings = with_columns(
        index,
        pivot=f"explode(slice(array_sort(pivots), 1, size(pivots) - {min_shared - 1}))",
    )
    second_pivots = f"if(n_parts > 1 AND {min_shared > 1}, filter(pivots, other -> other > pivot), array({_UNSPLIT}))"
    split_postings = with_columns(
        with_block_counts(postings, _INVERTED_LIST_KEYS[:2]),
        second=f"explode({second_pivots})",
    ).drop("n_parts")
    return with_columns(
        with_block_counts(workspace.store(split_postings), _INVERTED_LIST_KEYS),
        n_parts="coalesce(n_parts, 1)",
    )


def _assign_tiles(memberships: DataFrame) -> DataFrame:
    """Replicate rows into tiles, one for each unordered pair of blocks in a list, including self-pairs."""
    block_pairs = with_columns(
        memberships,
        part="pmod(xxhash64(node), n_parts)",
        other="explode(sequence(0, n_parts - 1))",
    )
    return with_columns(
        block_pairs, low="least(part, other)", high="greatest(part, other)"
    ).drop("other", "n_parts")


def _find_tile_links(
    tile: pa.RecordBatch, threshold: float, min_shared: int
) -> Sequence[np.ndarray]:
    """Return the id, local component root and weighted degree of each node that has links in this tile."""
    _, pivot, second, low, high = (tile[key][0].as_py() for key in _TILE_KEYS)
    part = tile["part"].to_numpy()
    left = np.flatnonzero(part == low)
    right = np.flatnonzero(part == high)
    pivots, pivot_indices = np.unique(
        tile["pivots"].flatten().to_numpy().reshape(len(tile), -1), return_inverse=True
    )
    incidence = np.zeros(
        (len(pivots), len(right)), np.min_scalar_type(pivot_indices.shape[1])
    )
    incidence[pivot_indices[right], np.arange(len(right))[:, None]] = 1

    n_shared = incidence[pivot_indices[left].T].sum(axis=0, dtype=incidence.dtype)
    incidence[pivots >= max(pivot, second)] = 0
    belongs_to_tile = incidence[pivot_indices[left].T].sum(
        axis=0, dtype=incidence.dtype
    ) == (second != _UNSPLIT)
    is_candidate = (n_shared >= min_shared) & belongs_to_tile & (left[:, None] < right)

    left_mask = is_candidate.any(axis=1)
    right_mask = is_candidate.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    vectors = normalize_rows(tile["vector"])
    src, dst = np.nonzero(
        is_candidate[left_mask][:, right_mask]
        & (vectors[left] @ vectors[right].T >= threshold)
    )
    if not len(src):
        return np.empty((3, 0), np.int64)
    src = left[src]
    dst = right[dst]
    node_ids = tile["node"].to_numpy()
    weights = tile["weight"].to_numpy()
    n_links = (
        np.bincount(src, weights[dst], len(tile))
        + np.bincount(dst, weights[src], len(tile))
    ).astype(np.int64)
    return np.array(
        [node_ids, node_ids[find_local_roots(src, dst, len(tile))], n_links]
    )[:, n_links > 0]
