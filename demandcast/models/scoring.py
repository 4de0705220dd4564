"""Scoring rows against tables of trees. A model's size is bounded by its settings, so it is broadcast to every task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from demandcast.functions.sql import (
    aggregate,
    array,
    quoted,
    select,
    struct,
    text,
    with_columns,
)
from demandcast.models.leafwise import is_in_set
from demandcast.scale.batches import pack_columns, columns_of
from demandcast.scale.codegen import break_codegen_stage
from demandcast.scale.workers import ship_library

_LEAF = -1
_NODES_PER_BATCH = 2**14


@dataclass(frozen=True)
class Forest:
    """A table of ``trees``, a feature-to-column mapping, and a ``where`` predicate that selects the rows to score.

    ``depth`` is set for symmetric trees and ``None`` for leaf-wise trees.
    """

    trees: DataFrame
    depth: int | None
    columns: Mapping[str, str]
    where: str = "true"


def with_scores(
    df: DataFrame, forests: Mapping[str, Forest], *, vectorised: bool = False
) -> DataFrame:
    """Add a column per forest with the sum of each row's leaf values, or NULL for rows that its predicate excludes.

    Scoring is stateless and needs no shuffle, so it works the same for streaming and batch. Symmetric trees are
    scored in pure SQL. Leaf-wise trees can be a hundred levels deep, so they are traversed in an Arrow UDF.
    If ``vectorised``, symmetric trees are too, which gives the same scores much faster but needs Python on the executors.
    """
    sql_forests = {
        name: forest
        for name, forest in forests.items()
        if forest.depth and not vectorised
    }
    udf_forests = {
        name: forest for name, forest in forests.items() if name not in sql_forests
    }
    udf_columns = {
        column for forest in udf_forests.values() for column in forest.columns.values()
    }
    numeric_columns = sorted(
        udf_columns - {name for name, dtype in df.dtypes if dtype == "string"}
    )
    scored_df = _with_symmetric_scores(df, sql_forests) if sql_forests else df
    return scored_df.withColumns(
        {
            name: _build_vectorised_score(forest, numeric_columns)
            for name, forest in udf_forests.items()
        }
    )


def _with_symmetric_scores(df: DataFrame, forests: Mapping[str, Forest]) -> DataFrame:
    """Score symmetric trees in SQL. Each forest is one array from a scalar subquery; each split sets a leaf index bit."""
    input_columns = list(
        dict.fromkeys(
            column for forest in forests.values() for column in forest.columns.values()
        )
    )
    tree_arrays, score_exprs = {}, {}
    for name, forest in forests.items():
        map_entries = ", ".join(
            f"{text(feature)}, {input_columns.index(column)}"
            for feature, column in forest.columns.items()
        )
        split_fields = {
            f"input_{i}": f"map({map_entries})[get(features, {i})]"
            for i in range(forest.depth)
        }
        split_fields |= {
            f"threshold_{i}": f"get(thresholds, {i})" for i in range(forest.depth)
        }
        tree_struct = struct(
            {"tree_no": "tree_no", **split_fields, "leaf_values": "leaf_values"}
        )
        tree_arrays[f"_{name}"] = aggregate(
            forest.trees, trees=f"sort_array(collect_list({tree_struct}))"
        ).scalar()

        leaf_expr = " + ".join(
            f"if(_inputs[_tree.input_{i}] > _tree.threshold_{i}, {2**i}, 0)"
            for i in range(forest.depth)
        )
        total_expr = f"reduce({quoted(f'_{name}')}, 0D, (_total, _tree) -> _total + _tree.leaf_values[{leaf_expr}])"
        score_exprs[name] = f"if({forest.where}, {total_expr}, NULL)"
    # Exploding a single-element array stops the optimizer from rebuilding the input array for every tree.
    inputs_expr = f"explode(array({array(f'double({quoted(column)})' for column in input_columns)}))"
    prepared_df = with_columns(
        break_codegen_stage(df), _inputs=inputs_expr
    ).withColumns(tree_arrays)
    return select(prepared_df, *map(quoted, df.columns), **score_exprs)


def _build_vectorised_score(forest: Forest, numeric_columns: Sequence[str]) -> Column:
    """Build a forest's Arrow UDF score. All forests take the same array of ``numeric_columns``, so Spark sends it once."""
    spark = forest.trees.sparkSession
    features = list(forest.columns)
    columns = list(forest.columns.values())
    ship_library(spark)
    arrays_cls = _SymmetricTreeArrays if forest.depth else _LeafwiseTreeArrays
    string_columns = [column for column in columns if column not in numeric_columns]
    broadcast_trees = spark.sparkContext.broadcast(
        arrays_cls(forest.trees.select(*arrays_cls.COLUMNS).toArrow(), features)
    )

    def score(
        should_score: pa.Array, packed_values: pa.Array, *string_arrays: pa.Array
    ) -> pa.Array:
        row_mask = should_score.fill_null(False).to_numpy(zero_copy_only=False)
        values_by_column = dict(
            zip(
                numeric_columns,
                arrays_cls.numbers_of(packed_values, len(numeric_columns)),
            )
        ) | dict(zip(string_columns, string_arrays))
        return pa.array(
            broadcast_trees.value.totals(
                [values_by_column[name] for name in columns], np.flatnonzero(row_mask)
            ),
            mask=~row_mask,
        )

    return arrow_udf(score, "double")(
        expr(forest.where),
        expr(pack_columns(numeric_columns)),
        *map(quoted, string_columns),
    )


class _SymmetricTreeArrays:
    """The splits and leaf values of symmetric trees, ordered by tree number."""

    COLUMNS = ("tree_no", "features", "thresholds", "leaf_values")

    def __init__(self, trees: pa.Table, features: Sequence[str]) -> None:
        self._trees = [
            (
                list(zip(map(features.index, tree["features"]), tree["thresholds"])),
                np.array(tree["leaf_values"]),
            )
            for tree in trees.sort_by("tree_no").to_pylist()
        ]

    @staticmethod
    def numbers_of(packed_values: pa.Array, n_columns: int) -> np.ndarray:
        """Unpack the numeric columns. As in SQL, NULL exceeds no threshold and NaN exceeds every threshold."""
        return (
            pc.list_flatten(packed_values)
            .fill_null(-np.inf)
            .to_numpy()
            .reshape(len(packed_values), n_columns)
            .T
        )

    def totals(
        self, features: Sequence[np.ndarray], row_indices: np.ndarray
    ) -> np.ndarray:
        inputs = [feature[row_indices] for feature in features]
        sums = np.zeros(len(row_indices))
        for splits, leaf_values in self._trees:
            leaf_indices = np.zeros(
                len(row_indices), np.min_scalar_type(len(leaf_values) - 1)
            )
            for feature_idx, threshold in reversed(splits):
                leaf_indices += leaf_indices
                leaf_indices += ~(inputs[feature_idx] <= threshold)
            sums += leaf_values.take(leaf_indices)
        totals = np.zeros(len(features[0]))
        totals[row_indices] = sums
        return totals


class _LeafwiseTreeArrays:
    """The nodes of all trees as flat arrays. Sorting by path puts them in preorder: node, left subtree, right subtree."""

    COLUMNS = ("tree_no", "path", "feature", "threshold", "left_values", "value")
    numbers_of = staticmethod(columns_of)

    def __init__(self, nodes: pa.Table, features: Sequence[str]) -> None:
        nodes = nodes.sort_by([("tree_no", "ascending"), ("path", "ascending")])
        left_categories = (
            pc.list_flatten(nodes["left_values"]).combine_chunks().dictionary_encode()
        )
        sizes = pc.list_value_length(nodes["left_values"]).fill_null(0).to_numpy()
        feature_indices = pc.index_in(nodes["feature"], pa.array(features)).fill_null(
            _LEAF
        )
        if (
            pc.sum(pc.not_equal(feature_indices, _LEAF)).as_py()
            != pc.count(nodes["feature"]).as_py()
        ):
            raise ValueError("the trees split on a feature that the rows do not have")
        end_offsets = np.cumsum(sizes)
        self._texts = left_categories.dictionary
        self._left_codes = left_categories.indices.to_numpy()
        self._nodes = (
            feature_indices.to_numpy(),
            nodes["threshold"].to_numpy(),
            end_offsets - sizes,
            end_offsets,
            nodes["value"].to_numpy(),
        )

    def totals(
        self, features: Sequence[pa.Array | np.ndarray], row_indices: np.ndarray
    ) -> np.ndarray:
        """Sum the leaf values of the selected rows over all trees. Categories that a split does not list go right."""
        inputs = list(map(self._as_numbers, features))
        totals = np.zeros(len(features[0]))
        stack = []
        for offset in range(
            0, len(self._nodes[0]) if len(row_indices) else 0, _NODES_PER_BATCH
        ):
            nodes = zip(
                *(
                    column[offset : offset + _NODES_PER_BATCH].tolist()
                    for column in self._nodes
                )
            )
            for feature_idx, threshold, start, end, leaf_value in nodes:
                node_rows = stack.pop() if stack else row_indices
                if feature_idx == _LEAF:
                    totals[node_rows] += leaf_value
                    continue
                feature_values = inputs[feature_idx].take(node_rows)
                left_codes = self._left_codes[start:end]
                left_mask = (
                    is_in_set(feature_values, left_codes, len(self._texts) + 1)
                    if start < end
                    else feature_values <= threshold
                )
                stack += node_rows.compress(~left_mask), node_rows.compress(left_mask)
        return totals

    def _as_numbers(self, feature: pa.Array | np.ndarray) -> np.ndarray:
        if isinstance(feature, np.ndarray):
            return np.ascontiguousarray(feature)
        return (
            pc.index_in(feature, self._texts)
            .fill_null(len(self._texts))
            .cast(pa.int64())
            .to_numpy()
        )
