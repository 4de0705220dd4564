"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from demandcast.functions.sql import aggregate, explode_variants, select
from demandcast.llm.tasks import prepare_workers
from demandcast.scale.scratch import Workspace
from demandcast.scale.skew import balanced_join

LINKS_PER_TASK_SETTING = "spark.demandcast.llm.linksPerTask"
_DEFAULT_LINKS_PER_TASK = 250_000


def find_component_roots(
    edges: DataFrame, workspace: Workspace, seed: int = 0
) -> DataFrame:
    """Map each ``node`` in the edge list ``(a, b)`` to a ``root``, the representative of its connected component.

    Each round relabels every node with its minimum-hash neighbour, which removes at least a quarter of the nodes
    on average for any graph. Edges are aggregated before the shuffle and joined in shards, so nodes may have any
    degree. Rounds continue until the remaining edges fit in a single task.
    """
    edges = workspace.store(edges)
    if edges.count() <= int(
        edges.sparkSession.conf.get(
            LINKS_PER_TASK_SETTING, str(_DEFAULT_LINKS_PER_TASK)
        )
    ):
        prepare_workers(edges.sparkSession)
        return workspace.store(
            edges.coalesce(1).mapInArrow(
                _resolve_partition_roots, "node long, root long"
            )
        )

    neighbours = explode_variants(
        edges, [], [{"node": src, "other": dst} for src in "ab" for dst in "ab"]
    )
    labels = workspace.store(
        aggregate(neighbours, ["node"], root=f"min_by(other, xxhash64(other, {seed}))")
    )
    relabelled = replace_with_roots(
        replace_with_roots(edges, "a", labels, spread_by="b"),
        "b",
        labels,
        spread_by="a, old_a",
    )
    contracted = (
        relabelled.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    roots = find_component_roots(contracted, workspace, seed + 1)
    resolved = replace_with_roots(
        labels.toDF("member", "name"), "name", roots, spread_by="member"
    )
    return workspace.store(select(resolved, node="member", root="name"))


def replace_with_roots(
    df: DataFrame, column: str, roots: DataFrame, spread_by: str
) -> DataFrame:
    """Replace the nodes in ``column`` with their roots, keeping the original values as ``old_<column>``.

    Nodes missing from ``roots`` are their own root.
    """
    joined = balanced_join(
        df,
        select(roots, **{column: "node", "_root": "root"}),
        [column],
        spread_by,
        "left",
    )
    other_columns = [name for name in df.columns if name != column]
    return select(
        joined,
        *other_columns,
        **{column: f"coalesce(_root, {column})", f"old_{column}": column},
    )


def with_component_ids(
    nodes: DataFrame, roots: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add a ``component_id`` column with the minimum ``first_id`` in each ``node``'s component."""
    with_roots = workspace.store(
        replace_with_roots(nodes, "node", roots, spread_by="first_id")
    )
    component_ids = workspace.store(
        aggregate(with_roots, ["node"], component_id="min(first_id)")
    )
    return (
        balanced_join(with_roots, component_ids, ["node"], "old_node")
        .drop("node")
        .withColumnRenamed("old_node", "node")
    )


def find_local_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each node in ``range(n_nodes)``, computed in memory within a task."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent


def _resolve_partition_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [np.column_stack([batch["a"], batch["b"]]).ravel() for batch in batches]
    if endpoints:
        nodes, indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[
                    find_local_roots(indices[::2], indices[1::2], len(nodes))
                ],
            }
        )
