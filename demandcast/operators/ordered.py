"""Ordered target encoding: a category's mean demand over the preceding rows of a seeded permutation.

Leave-one-out means leak a row's label, because within a key they decrease as the label increases. Means over only the
preceding rows do not, and unlike out-of-fold means they need no folds. A key with ``N`` preceding labels that sum to
``S`` is encoded as ``(S + prior) / (N + 1)``. The prior is a constant, so no label can leak through it.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from demandcast.functions.sql import double, quoted, select, text, with_columns
from demandcast.operators.panel import IS_TRAIN, MISSING_TEXT
from demandcast.scale.batches import pack_columns
from demandcast.scale.scratch import Workspace
from demandcast.scale.skew import fits_one_task, estimate_num_tasks
from demandcast.scale.workers import ship_library

# The number of hexadecimal digits that a double can represent exactly.
_SORT_KEY_DIGITS = 13
# Approximate number of in-memory copies of a range partition while a Python worker processes it.
_COPIES = 4
_BATCH_ROWS = 2**13
_SUMS_SCHEMA = "stretch int, key_no int, value string, sums array<double>"


@dataclass(frozen=True)
class Permutation:
    """A deterministic row order based only on row ids, and the prior demand used for smoothing."""

    seed: int = 2026
    prior: float = 0.094

    @property
    def digest(self) -> str:
        """SQL expression for the primary sort key. Ties are broken by row id."""
        return f"md5(concat('{self.seed}:', row_id))"

    @property
    def place(self) -> str:
        """SQL expression for a row's relative position in the order, uniformly distributed over [0, 1)."""
        return f"(bigint(conv(left({self.digest}, {_SORT_KEY_DIGITS}), 16, 10)) / {double(16**_SORT_KEY_DIGITS)})"

    def mean(self, total: str, count: str) -> str:
        return f"({total} + {double(self.prior)}) / ({count} + 1)"

    def mean_of(self, totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """NumPy equivalent of ``mean``, for use inside a task."""
        return (totals + self.prior) / (counts + 1)


DEFAULT_PERMUTATION = Permutation()


def ordered_column_name(key: str, held_out: int | None = None) -> str:
    return f"{key}_ordered" if held_out is None else f"{key}_ordered_without_{held_out}"


def label_without(held_out: int | None) -> str:
    """Return a SQL expression for a row's demand, masked to NULL in the held-out fold."""
    return "demand" if held_out is None else f"if(fold = {held_out}, NULL, demand)"


def build_ordered_means(
    panel: DataFrame,
    keys: Sequence[str],
    held_out: Collection[int | None] = (None,),
    permutation: Permutation = DEFAULT_PERMUTATION,
) -> DataFrame:
    """Materialize ``split``, ``row_id`` and the columns added by ``with_ordered_means``, with one row per id."""
    with Workspace("ordered") as workspace:
        return workspace.keep(
            _encode_by_range(
                panel,
                _OrderedMeanEncoder(
                    keys, list(held_out), permutation, ["split", "row_id"], True
                ),
            )
        )


def with_ordered_means(
    panel: DataFrame,
    keys: Sequence[str],
    held_out: Collection[int | None] = (None,),
    permutation: Permutation = DEFAULT_PERMUTATION,
) -> DataFrame:
    """Add a column named by ``ordered_column_name`` per key and ``held_out`` fold, where ``None`` holds out nothing.

    Score rows and rows in the held-out fold contribute no label and are ordered after all other rows.
    NULL keys are treated as ``Missing``. Rows with a NULL id cannot be ordered and are dropped. Rows with the same id
    within a split all get the maximum of their means.
    """
    required_columns = {
        "split",
        "row_id",
        "demand",
        "fold",
        *(key.lower() for key in keys),
    }
    passthrough_columns = [
        name
        for name, dtype in panel.dtypes
        if dtype == "double" and name.lower() not in required_columns
    ]
    packed_df = select(
        panel,
        *(quoted(name) for name in panel.columns if name not in passthrough_columns),
        _own=pack_columns(passthrough_columns),
    )
    encoder = _OrderedMeanEncoder(
        keys, list(held_out), permutation, packed_df.columns, False
    )
    unpack_exprs = {
        name: f"_own[{index}] AS {quoted(name)}"
        for index, name in enumerate(passthrough_columns)
    }
    columns = [
        unpack_exprs.get(name, quoted(name))
        for name in (*panel.columns, *encoder.columns)
    ]
    return select(_encode_by_range(packed_df, encoder), *columns)


def _encode_by_range(panel: DataFrame, encoder: _OrderedMeanEncoder) -> DataFrame:
    """Split the permutation into ranges of bounded size and encode each from the per-value sums of the earlier ranges.

    Rows are not exploded per key or fold, and a hot key value yields only one partial aggregate per range.
    """
    spark = panel.sparkSession
    value_columns = encoder.values
    ship_library(spark)
    n_rows = panel.count()
    n_partitions = (
        1
        if fits_one_task(spark, n_rows)
        else max(2, estimate_num_tasks(spark, _COPIES * n_rows))
    )
    input_df = select(
        panel.where("row_id IS NOT NULL"),
        *map(quoted, encoder.kept),
        **{
            column: f"coalesce(string({quoted(key)}), {text(MISSING_TEXT)})"
            for column, key in zip(value_columns, encoder.keys)
        },
        _label=f"double(if({IS_TRAIN}, demand, NULL))",
        _fold="fold" if any(fold is not None for fold in encoder.held_out) else "0",
        _digest=f"unhex({encoder.shuffle.digest})",
        _stretch=f"int({encoder.shuffle.place} * {n_partitions})",
    )

    def group_by_partition(df: DataFrame, partition_column: str) -> GroupedData:
        return df.repartitionById(n_partitions, partition_column).groupBy(
            partition_column
        )

    projected_df = input_df.select("_stretch", "_label", "_fold", *value_columns)
    partial_sums_df = group_by_partition(projected_df, "_stretch").applyInArrow(
        lambda table: encoder.tally(table), _SUMS_SCHEMA
    )
    sums_by_value = group_by_partition(
        with_columns(
            partial_sums_df, part=f"int(pmod(xxhash64(key_no, value), {n_partitions}))"
        ),
        "part",
    )
    offsets_by_range = group_by_partition(
        sums_by_value.applyInArrow(_compute_range_offsets, _SUMS_SCHEMA), "stretch"
    )
    schema = select(
        panel,
        *map(quoted, encoder.kept),
        **dict.fromkeys(encoder.columns, double(None)),
    ).schema
    return (
        group_by_partition(input_df, "_stretch")
        .cogroup(offsets_by_range)
        .applyInArrow(lambda table, offsets: encoder.add(table, offsets), schema)
    )


@dataclass(frozen=True)
class _OrderedMeanEncoder:
    """Executor-side encoding of one range. ``sums`` holds the label totals excluding each fold, then the counts."""

    keys: Sequence[str]
    held_out: Sequence[int | None]
    shuffle: Permutation
    kept: Sequence[str]
    distinct: bool

    @property
    def values(self) -> list[str]:
        return [f"_value_{key_index}" for key_index in range(len(self.keys))]

    @property
    def columns(self) -> list[str]:
        return [
            ordered_column_name(key, fold)
            for fold in self.held_out
            for key in self.keys
        ]

    def tally(self, table: pa.Table) -> pa.Table:
        terms, partial_sums = self._terms(table), []
        for key_index, name in enumerate(self.values):
            encoded = table[name].combine_chunks().dictionary_encode()
            sums = _sum_by_code(terms, encoded.indices.to_numpy())
            constants = {"stretch": table["_stretch"][0].as_py(), "key_no": key_index}
            columns = {
                column: np.full(len(sums), value, np.int32)
                for column, value in constants.items()
            }
            partial_sums.append(
                pa.table(
                    columns
                    | {"value": encoded.dictionary, "sums": _to_list_array(sums)}
                )
            )
        return pa.concat_tables(partial_sums)

    def add(self, table: pa.Table, offsets: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            table, [(name, "ascending") for name in ("_digest", "row_id", "split")]
        ).to_numpy()
        sorted_table = table.select(
            ["row_id", "split", "_label", "_fold", *self.values]
        ).take(order)
        id_codes = [
            _dictionary_encode(sorted_table[name]) for name in ("row_id", "split")
        ]
        is_first = np.diff(id_codes, prepend=-1).any(axis=0)
        first_indices = np.flatnonzero(is_first)
        ranks = np.empty(len(table), np.intp)
        ranks[order] = is_first.cumsum() - 1

        terms, encodings = self._terms(sorted_table), {}
        has_label = np.tile(terms[:, len(self.held_out) :] > 0, 2)
        for key_index, (key, name) in enumerate(zip(self.keys, self.values)):
            key_offsets = offsets.filter(pc.equal(offsets["key_no"], key_index))
            codes = pc.index_in(sorted_table[name], key_offsets["value"]).to_numpy()
            preceding_sums, global_sums = np.hsplit(_to_matrix(key_offsets["sums"]), 2)
            sums = np.where(
                has_label,
                preceding_sums[codes] + _exclusive_cumsum_by_code(terms, codes),
                global_sums[codes],
            )
            for fold, means in zip(
                self.held_out, self.shuffle.mean_of(*np.hsplit(sums, 2)).T
            ):
                means_by_id = (
                    means
                    if is_first.all()
                    else np.maximum.reduceat(means, first_indices)
                )
                encodings[ordered_column_name(key, fold)] = means_by_id[ranks]

        result = pa.table(
            {name: table[name] for name in self.kept}
            | {name: encodings[name] for name in self.columns}
        )
        result = result.take(np.sort(order[first_indices])) if self.distinct else result
        return pa.Table.from_batches(result.to_batches(_BATCH_ROWS))

    def _terms(self, table: pa.Table) -> np.ndarray:
        """Return each row's contribution to the label totals and counts."""
        labels = table["_label"].to_numpy()
        folds = table["_fold"].to_numpy()
        is_valid = table["_label"].is_valid().to_numpy()
        has_label = np.column_stack(
            [
                is_valid if fold is None else is_valid & (folds != fold)
                for fold in self.held_out
            ]
        )
        return np.hstack([np.where(has_label, labels[:, None], 0), has_label])


def _compute_range_offsets(tallies: pa.Table) -> pa.Table:
    """Return each value's sums over earlier ranges, then over all ranges. Requires all of its partial aggregates."""
    tallies = tallies.sort_by("stretch")
    key_indices = tallies["key_no"].to_numpy()
    sums = _to_matrix(tallies["sums"])
    codes, _ = pd.factorize(
        _dictionary_encode(tallies["value"]) * (key_indices.max() + 1) + key_indices
    )
    offsets_and_totals = _to_list_array(
        np.hstack(
            [_exclusive_cumsum_by_code(sums, codes), _sum_by_code(sums, codes)[codes]]
        )
    )
    return tallies.select(["stretch", "key_no", "value"]).append_column(
        "sums", offsets_and_totals
    )


def _exclusive_cumsum_by_code(terms: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Sum the preceding rows with the same code. Shifting first keeps a row's own terms from affecting the rounding."""
    shifted = pd.DataFrame(terms).groupby(codes, sort=False).shift(fill_value=0)
    return shifted.groupby(codes, sort=False).cumsum(skipna=False).to_numpy()


def _sum_by_code(terms: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.column_stack([np.bincount(codes, column) for column in terms.T])


def _dictionary_encode(column: pa.ChunkedArray) -> np.ndarray:
    return (
        column.combine_chunks()
        .dictionary_encode("encode")
        .indices.to_numpy()
        .astype(np.intp)
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], np.int32), matrix.ravel()
    )


def _to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_column).to_numpy().reshape(len(list_column), -1)
