"""A single leaf-wise tree with exact split finding in Spark SQL: every distinct feature value is a candidate.

Boosting bins its features to keep thousands of trees cheap, but a tree meant for interpretation should not depend on
binning. Here each level's aggregates per node and value stay in a DataFrame and are sorted across partitions, so
features may have any cardinality. Only the best split of each frontier node is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col

from demandcast.functions.sql import (
    aggregate,
    double,
    explode_variants,
    quoted,
    select,
    text,
    with_columns,
)
from demandcast.models.leafwise import (
    MEAN_DECIMALS,
    select_splits_best_first,
    list_node_paths,
)
from demandcast.models.penalties import GAIN_TOLERANCE, RESIDUAL, ROWS, Regularization
from demandcast.operators.panel import MISSING_TEXT, numeric_feature_expr
from demandcast.scale.running import with_running_totals
from demandcast.scale.scratch import RollingTable, Workspace
from demandcast.scale.skew import balanced_join, fits_one_task
from demandcast.sources.tables import create_literal_table

MAX_BROADCAST_VALUES_SETTING = "spark.demandcast.maxBroadcastValues"
_MAX_BROADCAST_VALUES = 2**20

_NODE_FEATURE = ["path", "feature_no"]
_NODES = "path string, feature string, threshold double, n_rows bigint, residual_sum double, value double, gain double"


def exact_tree(
    rows: DataFrame,
    target: str,
    numbers: Sequence[str],
    categories: Sequence[str],
    leaves: int,
    penalties: Regularization,
) -> DataFrame:
    """Fit a best-first tree to the SQL expression ``target`` and return its nodes in the leaf-wise model schema.

    ``threshold`` is the largest value that goes left, and ``left_values`` is sorted by mean target. Ties in gain are
    broken by path, then by feature order in ``numbers`` and ``categories``, then by the smallest left child.
    Missing numeric values become -1 and missing strings become ``Missing``. Rows with a null target are ignored; if
    none remain, the tree is an empty root. ``rows`` must have a ``row_id`` column.
    """
    feature_exprs = {
        f"feature_{idx}": numeric_feature_expr(quoted(name))
        for idx, name in enumerate(numbers)
    }
    for idx, name in enumerate(categories, len(numbers)):
        feature_exprs[f"feature_{idx}"] = (
            f"coalesce(string({quoted(name)}), {text(MISSING_TEXT)})"
        )
    rows = select(
        rows, "row_id", **feature_exprs, residual=f"double({target})", path="''"
    ).filter("residual IS NOT NULL")

    with Workspace("tree") as workspace, RollingTable("tree") as frontier_table:
        rows = frontier_table.replace(rows)
        sums = {
            "": np.array(
                rows.selectExpr(
                    "coalesce(sum(residual), 0)", "double(count(*))"
                ).first()
            )
        }
        splits, expanded, candidate_dfs, frontier = {}, set(), [], [""]
        while frontier:
            is_small = fits_one_task(
                rows.sparkSession, max(sums[path][ROWS] for path in frontier)
            )
            candidate_dfs.append(
                workspace.store(
                    _build_candidate_splits(
                        rows, len(numbers), len(feature_exprs), is_small
                    )
                )
            )
            for split in _select_best_splits(
                candidate_dfs[-1], {path: sums[path] for path in frontier}, penalties
            ):
                splits[split.path], left_sums = split, np.array(
                    [split.left_sum, split.left_rows]
                )
                sums[f"{split.path}L"], sums[f"{split.path}R"] = (
                    left_sums,
                    sums[split.path] - left_sums,
                )

            selected = select_splits_best_first(
                {path: split.gain for path, split in splits.items()}, leaves
            )
            to_expand = [
                path for path in selected[: leaves - 2] if path not in expanded
            ]
            expanded.update(to_expand)
            frontier = [
                path
                for path in list_node_paths(to_expand)[1:]
                if sums[path][ROWS] >= 2 * penalties.min_leaf_rows
            ]
            if frontier:
                assigned_df = _assign_child_nodes(
                    rows,
                    candidate_dfs[-1],
                    [splits[path] for path in to_expand],
                    len(numbers),
                )
                rows = frontier_table.replace(
                    assigned_df.filter(assigned_df.path.isin(frontier))
                )

        names = [*numbers, *categories]
        final_splits = {path: splits[path] for path in selected}
        nodes = [
            _build_node_row(path, sums[path], final_splits.get(path), names, penalties)
            for path in list_node_paths(selected)
        ]
        left_categories_df = _get_left_categories(
            reduce(DataFrame.union, candidate_dfs), list(final_splits.values())
        )
        left_values_df = aggregate(
            left_categories_df,
            ["path"],
            left_values="sort_array(collect_list(struct(left_rows, text))).text",
        )
        nodes_df = create_literal_table(rows.sparkSession, nodes, _NODES).join(
            left_values_df, "path", "left"
        )
        return workspace.keep(
            nodes_df.select(
                *nodes_df.columns[:3], "left_values", *nodes_df.columns[3:-1]
            )
        )


def _build_candidate_splits(
    rows: DataFrame, n_numeric: int, n_features: int, is_small: bool
) -> DataFrame:
    """Return one candidate split per node, feature and value, with the left child's row count and residual sum."""
    variants = [
        {"feature_no": idx, "number": double(None), "text": "string(NULL)"}
        | {"number" if idx < n_numeric else "text": f"feature_{idx}"}
        for idx in range(n_features)
    ]
    long_df = explode_variants(rows, ["path", "residual"], variants)
    value_stats_df = aggregate(
        long_df, [*_NODE_FEATURE, "number", "text"], n="count(*)", total="sum(residual)"
    )
    ranked_df = with_columns(
        value_stats_df, rank=f"coalesce(number, round(total / n, {MEAN_DECIMALS}))"
    )
    if not is_small:
        return with_running_totals(
            ranked_df, _NODE_FEATURE, ["rank", "text"], left_rows="n", left_sum="total"
        )
    running_window = "OVER (PARTITION BY path, feature_no ORDER BY rank, text ROWS UNBOUNDED PRECEDING)"
    return with_columns(
        ranked_df,
        left_rows=f"sum(n) {running_window}",
        left_sum=f"sum(total) {running_window}",
    )


def _select_best_splits(
    candidates_df: DataFrame, sums: Mapping[str, np.ndarray], penalties: Regularization
) -> list[Row]:
    """Collect the highest-gain split of each node that has a valid one."""
    node_totals = [(path, *node_sums.tolist()) for path, node_sums in sums.items()]
    candidates_df = _join_nodes(
        candidates_df, node_totals, "path string, node_sum double, node_rows double"
    )
    score = penalties.score_sql
    children_score = f"{score('left_sum', 'left_rows')} + {score('node_sum - left_sum', 'node_rows - left_rows')}"
    gains_df = with_columns(
        candidates_df, gain=f"{children_score} - {score('node_sum', 'node_rows')}"
    ).filter(
        f"least(left_rows, node_rows - left_rows) >= {penalties.min_leaf_rows} AND gain > {double(GAIN_TOLERANCE)}"
    )
    max_gain_df = broadcast(aggregate(gains_df, ["path"], greatest="max(gain)"))
    tied_df = gains_df.join(max_gain_df, "path").filter(
        f"gain >= greatest - {double(GAIN_TOLERANCE)}"
    )
    best_df = aggregate(
        tied_df,
        ["path"],
        cut="min(struct(feature_no, left_rows, left_sum, number, gain))",
    )
    return best_df.select("path", "cut.*").collect()


def _get_left_categories(candidates_df: DataFrame, splits: Sequence[Row]) -> DataFrame:
    """Return the category values that the given splits send to the left child."""
    boundaries = [(split.path, split.feature_no, split.left_rows) for split in splits]
    joined_df = _join_nodes(
        candidates_df.filter("text IS NOT NULL"),
        boundaries,
        "path string, split_on int, last bigint",
    )
    return joined_df.filter("feature_no = split_on AND left_rows <= last").select(
        "path", "text", "left_rows"
    )


def _assign_child_nodes(
    rows: DataFrame, candidates_df: DataFrame, splits: Sequence[Row], n_numeric: int
) -> DataFrame:
    """Return the rows of the split nodes, with ``path`` updated to the child node that each row falls into.

    Rows are shuffled only for nodes with too many left category values to broadcast.
    """
    feature_cols = [name for name in rows.columns if name.startswith("feature_")]
    cases = [f"WHEN {idx} THEN {name}" for idx, name in enumerate(feature_cols)]
    conditions = [(split.path, split.feature_no, split.number) for split in splits]
    split_values_df = with_columns(
        _join_nodes(rows, conditions, "path string, split_on int, threshold double"),
        number=(
            f"CASE split_on {' '.join(cases[:n_numeric])} END"
            if n_numeric
            else double(None)
        ),
        text=(
            f"CASE split_on {' '.join(cases[n_numeric:])} END"
            if cases[n_numeric:]
            else "string(NULL)"
        ),
    )
    left_categories_df = _get_left_categories(candidates_df, splits)
    join_keys = ["path", "text"]
    oversized_paths = (
        _get_nodes_over_broadcast_limit(left_categories_df)
        if any(split.feature_no >= n_numeric for split in splits)
        else []
    )
    is_oversized = col("path").isin(oversized_paths)
    joined_df = split_values_df.filter(~is_oversized).join(
        broadcast(left_categories_df.filter(~is_oversized)), join_keys, "left"
    )
    if oversized_paths:
        oversized_df = balanced_join(
            split_values_df.filter(is_oversized),
            left_categories_df.filter(is_oversized),
            join_keys,
            "row_id",
            "left",
        )
        joined_df = joined_df.unionByName(oversized_df)
    branch_expr = "if(number <= threshold OR left_rows IS NOT NULL, 'L', 'R')"
    return select(
        joined_df,
        "row_id",
        *feature_cols,
        "residual",
        path=f"concat(path, {branch_expr})",
    )


def _get_nodes_over_broadcast_limit(listed: DataFrame) -> list[str]:
    """Return the nodes whose category values exceed the shared broadcast limit, which is filled smallest first."""
    limit = int(
        listed.sparkSession.conf.get(
            MAX_BROADCAST_VALUES_SETTING, str(_MAX_BROADCAST_VALUES)
        )
    )
    sizes = sorted(
        (count, path) for path, count in listed.groupBy("path").count().collect()
    )
    return [
        path
        for (_, path), total in zip(sizes, accumulate(count for count, _ in sizes))
        if total > limit
    ]


def _join_nodes(rows: DataFrame, nodes: Sequence[tuple], schema: str) -> DataFrame:
    """Inner join per-node attributes on ``path``. Broadcasting is safe because the leaf count bounds ``nodes``."""
    return rows.join(
        broadcast(create_literal_table(rows.sparkSession, nodes, schema)), "path"
    )


def _build_node_row(
    path: str,
    sums: np.ndarray,
    split: Row | None,
    names: Sequence[str],
    penalties: Regularization,
) -> tuple:
    feature, threshold, gain = (
        (names[split.feature_no], split.number, split.gain)
        if split
        else (None, None, None)
    )
    return (
        path,
        feature,
        threshold,
        int(sums[ROWS]),
        float(sums[RESIDUAL]),
        float(penalties.value(sums)),
        gain,
    )
