"""Lag and rolling-window features over time series, by default demand per cell.

A series holds a group's rows from both splits in order. Offsets count rows, not slots, so windows span gaps and
midnight. Score rows occupy a position in the series but have a NULL target.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from demandcast.functions.numeric import nan_to_null, row_max, row_mean, row_std
from demandcast.functions.sql import (
    aggregate,
    array,
    double,
    quoted,
    select,
    struct,
    text,
    with_columns,
)
from demandcast.operators.panel import IS_SCORE
from demandcast.scale.skew import HotKeys, find_hot_keys

_SAMPLES_PER_RANGE = 16


@dataclass(frozen=True)
class SeriesSpec:
    """Specification of one time series of ``target`` per value of the ``group`` columns.

    ``order`` lists columns or expressions that uniquely order a group's rows. NULL and NaN targets count as missing.
    """

    group: tuple[str, ...] = ("geohash",)
    order: tuple[str, ...] = ("day_no", "slot", IS_SCORE, "row_id")
    target: str = "demand"


@dataclass(frozen=True)
class HistorySpec:
    """Lag offsets (``lags``) and trailing window sizes (``windows``), both measured in rows."""

    lags: tuple[int, ...] = (1, 2)
    windows: tuple[int, ...] = (3, 6)

    @property
    def depth(self) -> int:
        return max(self.lags + self.windows)

    @property
    def lag_columns(self) -> list[str]:
        return [f"lag_{lag}" for lag in self.lags]

    @property
    def rolling_columns(self) -> list[str]:
        return [
            f"roll{size}_{stat}"
            for size in self.windows
            for stat in ("mean", "max", "std")
        ]

    @property
    def columns(self) -> list[str]:
        return self.lag_columns + self.rolling_columns

    def summarise(self, df: DataFrame, lag_exprs: Sequence[str]) -> DataFrame:
        """Add the lag and rolling features, given ``depth`` expressions for the previous labels, most recent first."""
        df = with_columns(
            df,
            **{f"roll{size}_mean": row_mean(lag_exprs[:size]) for size in self.windows},
        )
        features = {f"lag_{lag}": lag_exprs[lag - 1] for lag in self.lags}
        for size in self.windows:
            features[f"roll{size}_max"] = row_max(lag_exprs[:size])
            features[f"roll{size}_std"] = row_std(lag_exprs[:size], f"roll{size}_mean")
        return with_columns(df, **features)


DEFAULT_HISTORY = HistorySpec()
CELL_DEMAND_SERIES = SeriesSpec()


def with_history(
    panel: DataFrame,
    history: HistorySpec = DEFAULT_HISTORY,
    series: SeriesSpec = CELL_DEMAND_SERIES,
    hot: HotKeys | None = None,
    *,
    before_join: bool = False,
) -> DataFrame:
    """Add the features in ``history.columns``, which are NULL where too few previous targets are available.

    A regular group is a single window partition. A hot group is range-partitioned, and each range gets copies
    of the few rows preceding it, so the result is identical and no task has to sort the whole group.
    With ``before_join``, rows stay partitioned by the shards of ``hot``, so a subsequent join by group avoids a shuffle.
    """
    hot = hot or find_hot_keys(panel, *series.group)
    order_exprs = {f"_order{index}": expr for index, expr in enumerate(series.order)}
    target_expr = (
        f"if({IS_SCORE}, NULL, {nan_to_null(f'double({quoted(series.target)})')})"
    )
    df = with_columns(
        panel, **order_exprs, _value=target_expr, _stretch="0", _copy="false"
    )
    if hot.shards:
        df = _range_partition_hot_groups(df, hot, list(order_exprs))
        overlap_df = _build_overlap_rows(
            df.filter(f"{hot.shard_count} > 1"),
            series.group,
            list(order_exprs),
            history.depth,
        )
        df = df.unionByName(overlap_df, allowMissingColumns=True)

    df, partition_cols = (
        (hot.shuffle_for_join(df, "_stretch"), hot.join_keys)
        if before_join
        else (df, series.group)
    )
    passthrough_cols = [*panel.columns, *partition_cols[len(series.group) :]]
    window_spec = f"PARTITION BY {', '.join(partition_cols)}, _stretch ORDER BY {', '.join(order_exprs)}"
    lag_exprs = {
        f"_back{offset}": f"lag(_value, {offset}) OVER ({window_spec})"
        for offset in range(1, history.depth + 1)
    }
    df = with_columns(df, **lag_exprs).filter("NOT _copy")
    return select(
        history.summarise(df, list(lag_exprs)),
        *map(quoted, passthrough_cols),
        *history.columns,
    )


def fill_history(
    df: DataFrame,
    same_slot_col: str | None,
    prior: float | None,
    history: HistorySpec = DEFAULT_HISTORY,
) -> DataFrame:
    """Fill NULL history features, including standard deviations, from ``same_slot_col`` if present, else the prior."""
    fallback = (
        f"{same_slot_col}, {double(prior)}"
        if same_slot_col in df.columns
        else double(prior)
    )
    return with_columns(
        df, **{name: f"coalesce({name}, {fallback})" for name in history.columns}
    )


def _range_partition_hot_groups(
    df: DataFrame, hot: HotKeys, order_cols: Sequence[str]
) -> DataFrame:
    """Assign ordered range ids to the rows of hot groups by binary search over boundaries from a bounded sample.

    The boundaries affect only how evenly the ranges are sized, not the resulting features.
    """
    is_hot = f"{hot.shard_count} > 1"
    sort_key = struct({name: name for name in (*hot.keys, *order_cols)})
    sample_size = _SAMPLES_PER_RANGE * sum(hot.shards.values())
    sort_keys_df = select(df.filter(is_hot), place=sort_key)
    sample_df = sort_keys_df.sample(min(1.0, sample_size / hot.n_hot_rows), seed=0)
    boundaries_agg = f"filter(sort_array(collect_list(place)), (place, rank) -> rank % {_SAMPLES_PER_RANGE} = 0)"
    boundaries_json, n_boundaries = aggregate(
        sample_df, listed=f"to_json({boundaries_agg})", count=f"size({boundaries_agg})"
    ).first()

    boundaries = f"from_json({text(boundaries_json)}, {text(f'array<{sort_keys_df.dtypes[0][1]}>')})"
    step_sizes = array(1 << power for power in range(n_boundaries.bit_length(), -1, -1))
    search_step = f"(_found, _step) -> _found + if({sort_key} >= get({boundaries}, _found + _step - 1), _step, 0)"
    return with_columns(
        df, _stretch=f"if({is_hot}, reduce({step_sizes}, 0, {search_step}), 0)"
    )


def _build_overlap_rows(
    hot_df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], depth: int
) -> DataFrame:
    """Return copies of the ``depth`` rows preceding each range. These span at most ``depth`` earlier ranges."""
    partition_clause = f"PARTITION BY {', '.join(group_cols)}"
    latest_first_window = f"{partition_clause}, _stretch ORDER BY {', '.join(f'{name} DESC' for name in order_cols)}"
    last_rows_df = with_columns(
        hot_df, _age=f"row_number() OVER ({latest_first_window})"
    ).filter(f"_age <= {depth}")
    tails_df = aggregate(
        last_rows_df,
        [*group_cols, "_stretch"],
        _tail=f"collect_list(struct({', '.join(order_cols)}, _value))",
    )

    preceding_window = f"{partition_clause} ORDER BY _stretch ROWS BETWEEN {depth} PRECEDING AND 1 PRECEDING"
    preceding_df = with_columns(
        tails_df, _carried=f"flatten(collect_list(_tail) OVER ({preceding_window}))"
    )
    return select(
        preceding_df,
        *group_cols,
        "_stretch",
        f"inline(slice(sort_array(_carried, false), 1, {depth}))",
        _copy="true",
    )
