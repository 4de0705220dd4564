"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` is exact but holds all of a group's distinct values in one task. When cardinality is too high,
a sketch first finds lower and upper bounds for each quantile. Clamping the values to those bounds preserves the
order statistics between them, so ``percentile`` returns the same quantile from far fewer distinct values.
Every step is a scan with partial aggregation; the full dataset is never sorted or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from demandcast.functions.sql import (
    aggregate,
    array,
    double,
    number_array,
    select,
    with_columns,
)
from demandcast.scale.scratch import materialize
from demandcast.scale.skew import HotKeys, find_hot_keys

MAX_DISTINCT_SETTING = "spark.demandcast.quantileMaxDistinct"
_MAX_DISTINCT = 200_000

# Each pass splits the bounded range into _NUM_CUT_POINTS equal-frequency bins and keeps the bin containing the quantile,
# plus a margin on both sides that far exceeds the sketch error. At most 1/_NARROWING_FACTOR of the values remain.
_NUM_CUT_POINTS = 512
_NARROWING_FACTOR = 100
_CUT_POINT_ACCURACY = 4 * _NUM_CUT_POINTS

# Approximate quantiles guarantee a rank error of at most 1/10,000. The sketch is configured for half of that.
SKETCH_ACCURACY = 20_000


class Quantiles:
    """Exact quantiles of a column, overall or per group, ignoring NULL and NaN.

    The input is scanned several times, so materialize it first if it is expensive. Group keys must not be NULL,
    and grouped input needs a ``row_id`` column for salting large groups across tasks.
    """

    def __init__(self, rows: DataFrame, column: str) -> None:
        self.rows = rows.filter(f"{column} IS NOT NULL AND NOT isnan({column})")
        self.column = column

    def overall(self, *levels: float) -> list[float | None]:
        """Return the quantiles over all values, or ``None`` for each level if there are no values."""
        return list(
            self.by([], **{f"q{i}": level for i, level in enumerate(levels)}).first()
        )

    def by(self, keys: Sequence[str], /, **levels: float) -> DataFrame:
        """Return one row per non-empty group, with one column per named quantile level."""
        initial_bounds = array(map(double, (-math.inf, math.inf)))
        df = with_columns(self.rows, **{f"_{name}": initial_bounds for name in levels})
        hot_keys = find_hot_keys(self.rows, *keys) if keys and self._passes else None
        for _ in range(self._passes):
            bounds_exprs = {
                f"_{name}": self._narrowed(f"_{name}", level)
                for name, level in levels.items()
            }
            df = self._with_brackets(aggregate(df, keys, **bounds_exprs), hot_keys)

        clamped_exprs = {
            name: f"least(greatest({self.column}, _{name}[0]), _{name}[1])"
            for name in levels
        }
        counts_df = aggregate(
            select(df, *keys, **clamped_exprs), [*keys, *levels], _copies="count(*)"
        )
        quantile_exprs = {
            name: f"percentile({name}, {double(level)}, _copies)"
            for name, level in levels.items()
        }
        return aggregate(counts_df, keys, **quantile_exprs)

    @cached_property
    def _passes(self) -> int:
        """Number of narrowing passes needed to bring every bounded range within the distinct value limit."""
        max_distinct = int(
            self.rows.sparkSession.conf.get(MAX_DISTINCT_SETTING, str(_MAX_DISTINCT))
        )
        n_rows, n_distinct = self.rows.selectExpr(
            "count(*)", f"approx_count_distinct({self.column}, 0.1D)"
        ).first()
        return (
            0
            if min(n_rows, n_distinct) <= max_distinct
            else math.ceil(math.log(n_rows / max_distinct, _NARROWING_FACTOR))
        )

    def _narrowed(self, bounds_column: str, level: float) -> str:
        """Return an aggregate expression that tightens ``[low, high]`` around both order statistics of a quantile.

        A bound is left unchanged if the quantile may fall on it, which excludes long runs of ties from the search.
        """
        value = self.column
        low = f"{bounds_column}[0]"
        high = f"{bounds_column}[1]"
        interior_value = (
            f"if({value} > {low} AND {value} < {high}, double({value}), NULL)"
        )
        grid = number_array(
            (i / _NUM_CUT_POINTS for i in range(_NUM_CUT_POINTS + 1)), "DOUBLE"
        )
        rank = f"({double(level)} * (count(*) - 1) - count_if({value} <= {low}))"
        cuts_per_value = f"try_divide({_NUM_CUT_POINTS}D, count({interior_value}))"

        def get_cut_point(index: str) -> str:
            return f"percentile_approx({interior_value}, {grid}, {_CUT_POINT_ACCURACY})[int(least(greatest({index}, 0), {_NUM_CUT_POINTS}))]"

        lower_cut = get_cut_point(f"floor(({rank} - 1) * {cuts_per_value}) - 1")
        upper_cut = get_cut_point(f"ceil(({rank} + 2) * {cuts_per_value}) + 1")
        new_low = f"coalesce(if({rank} >= 1, {lower_cut}, NULL), min({low}))"
        new_high = f"coalesce(if({rank} + 2 <= count({interior_value}), {upper_cut}, NULL), max({high}))"
        return array([new_low, new_high])

    def _with_brackets(
        self, bounds_df: DataFrame, hot_keys: HotKeys | None
    ) -> DataFrame:
        if hot_keys is not None:
            return hot_keys.join(self.rows, materialize(bounds_df, "brackets"))
        bounds_by_column = bounds_df.first().asDict()
        return with_columns(
            self.rows,
            **{
                name: array(map(double, bounds))
                for name, bounds in bounds_by_column.items()
            },
        )


class ApproxQuantiles(Quantiles):
    """Single-scan approximate quantiles. Each result is an input value with a rank error of at most 1/10,000."""

    def by(self, keys: Sequence[str], /, **levels: float) -> DataFrame:
        sketch_expr = f"percentile_approx({self.column}, {array(map(double, levels.values()))}, {SKETCH_ACCURACY})"
        quantiles_df = aggregate(self.rows, keys, _found=sketch_expr)
        return select(
            quantiles_df,
            *keys,
            **{name: f"_found[{i}]" for i, name in enumerate(levels)},
        )


def build_quantiles(rows: DataFrame, column: str, *, exact: bool = True) -> Quantiles:
    return Quantiles(rows, column) if exact else ApproxQuantiles(rows, column)
