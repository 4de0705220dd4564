"""Discretize features into integer bin codes, once for all trees and folds of a fit.

Numeric features get up to a few hundred bins of roughly equal frequency. Categorical features get one bin per value.
"""

from __future__ import annotations

import random
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from demandcast.functions.sql import aggregate, number_array, quoted, select
from demandcast.scale.batches import pack_columns, columns_of, rebatch

# Compute more quantiles than bins to capture rare values of low-cardinality features.
_QUANTILES_PER_BIN = 8
_ROWS_PER_SORTED_RUN = 2**16


@dataclass(frozen=True)
class HistogramLayout:
    """The layout of a flat histogram that concatenates the bins of ``columns``, numeric columns first."""

    columns: np.ndarray
    sizes: np.ndarray
    n_numbers: int

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    @cached_property
    def width(self) -> int:
        return int(self.sizes.sum())

    @cached_property
    def owners(self) -> np.ndarray:
        """The index into ``columns`` for each bin."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def total(self, histogram: np.ndarray) -> np.ndarray:
        """Return the totals over all rows. Each row is in one bin per column, so summing the first column suffices."""
        return histogram[:, : self.sizes[0]].sum(axis=1)

    def draw(self, fraction: float, rng: random.Random) -> HistogramLayout:
        n_columns = len(self.columns)
        sampled = np.sort(
            rng.sample(range(n_columns), max(1, round(fraction * n_columns)))
        )
        return HistogramLayout(
            self.columns[sampled],
            self.sizes[sampled],
            int((sampled < self.n_numbers).sum()),
        )


@dataclass(frozen=True)
class Binning:
    """The upper bin edges of numeric columns and the values of categorical columns in code-point order."""

    thresholds: Mapping[str, Sequence[float]]
    values: Mapping[str, Sequence[str]]

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        numeric_columns: Sequence[str],
        categories: Mapping[str, Sequence[str]],
        max_bins: int,
    ) -> Binning:
        """Fit bin edges from approximate quantiles in one scan. Casting to float32 masks summation-order differences.

        Inserting values one at a time into Spark's quantile sketch is slow. Large tables are therefore first sorted
        in runs, and the sketch merges the per-run quantiles, which are sampled at twice its resolution.
        """
        if not numeric_columns:
            return cls({}, categories)
        n_quantiles = _QUANTILES_PER_BIN * max_bins
        packed_df = select(df, numbers=pack_columns(numeric_columns, "float"))
        if df.count() > _ROWS_PER_SORTED_RUN:
            spacing = max(1, _ROWS_PER_SORTED_RUN // (4 * n_quantiles))
            packed_df = packed_df.mapInArrow(
                partial(_compute_run_quantiles, len(numeric_columns), spacing),
                "numbers array<float>",
            )
        exploded_df = select(packed_df, "posexplode(numbers) AS (place, value)")
        probabilities = number_array(
            (i / n_quantiles for i in range(n_quantiles + 1)), "DOUBLE"
        )
        quantiles = dict(
            aggregate(
                exploded_df,
                ["place"],
                grid=f"percentile_approx(value, {probabilities}, {2 * n_quantiles})",
            ).collect()
        )
        return cls(
            {
                name: _compute_bin_thresholds(np.array(quantiles[i]), max_bins)
                for i, name in enumerate(numeric_columns)
            },
            categories,
        )

    @cached_property
    def bins(self) -> dict[str, Sequence[float] | Sequence[str]]:
        """The bin edges or categories of each column, in the column order of the binned data."""
        return {**self.thresholds, **self.values}

    def place_of(self, column: str) -> int:
        return list(self.bins).index(column)

    def layout(self, columns: Iterable[str]) -> HistogramLayout:
        ordered = sorted(columns, key=self.place_of)
        indices = [self.place_of(name) for name in ordered]
        sizes = [len(self.bins[name]) for name in ordered]
        return HistogramLayout(
            np.array(indices),
            np.array(sizes),
            sum(name in self.thresholds for name in ordered),
        )

    @property
    def inputs(self) -> list[str]:
        """SQL expressions that select the columns required by ``codes``."""
        return [
            f"{pack_columns(self.thresholds)} AS _numbers",
            *map(quoted, self.values),
        ]

    def codes(self, table: pa.Table) -> np.ndarray:
        """Return the bin codes as an array of shape (columns, rows)."""
        columns = columns_of(table["_numbers"], len(self.thresholds))
        numeric = (
            np.searchsorted(edges[:-1], column)
            for edges, column in zip(self.thresholds.values(), columns)
        )
        categorical = (
            pc.index_in(table[name], pa.array(values)).to_numpy()
            for name, values in self.values.items()
        )
        dtype = np.min_scalar_type(max(map(len, self.bins.values())) - 1)
        return np.array(
            [column_codes.astype(dtype) for column_codes in chain(numeric, categorical)]
        )


def _compute_run_quantiles(
    n_columns: int, spacing: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each run of rows, yield every column's values at ranks about ``spacing`` apart, including min and max."""
    for run in rebatch(batches, _ROWS_PER_SORTED_RUN):
        ranks = (
            np.linspace(0, len(run) - 1, max(2, len(run) // spacing))
            .round()
            .astype(np.intp)
        )
        quantiles = np.column_stack(
            [np.sort(column)[ranks] for column in columns_of(run["numbers"], n_columns)]
        )
        yield pa.record_batch(
            {"numbers": pa.array(list(quantiles), pa.list_(pa.float32()))}
        )


def _compute_bin_thresholds(quantiles: np.ndarray, max_bins: int) -> list[float]:
    """Return bin edges at the midpoints of adjacent values, using equal-frequency bins if there are too many values."""
    values = np.unique(quantiles)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) > max_bins:
        edge_indices = np.searchsorted(
            values, quantiles[_QUANTILES_PER_BIN:-1:_QUANTILES_PER_BIN]
        )
        midpoints = np.unique(midpoints.take(edge_indices, mode="clip"))
    return [*midpoints.tolist(), sys.float_info.max]
