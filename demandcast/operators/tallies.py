"""Partial aggregates (tallies): mergeable label summaries that roll up to the statistics of any coarser group.

Features that aggregate labels accept partial aggregates in place of raw rows. A feature table can therefore aggregate
the panel once by cell, slot and fold, and roll up all its cell, area, slot and hour statistics from the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from demandcast.functions.numeric import nan_to_null
from demandcast.functions.sql import aggregate, quoted, with_columns

MEAN = "try_divide(sum(_total), sum(_labels))"
LOWEST, HIGHEST = "min(_lowest)", "max(_highest)"
# The total sum of squared deviations is the within-group sum plus the between-group sum over the partial aggregates.
# The between-group term uses two centred cross products, which avoids the catastrophic cancellation of raw squares.
_PARTIAL_MEAN = "try_divide(_total, _labels)"
_SUM_SQUARED_DEVIATIONS = f"(sum(_spread) + regr_sxy(_total, {_PARTIAL_MEAN}) - {MEAN} * regr_sxy(_labels, {_PARTIAL_MEAN}))"
_VARIANCE = f"greatest({_SUM_SQUARED_DEVIATIONS}, 0) / (sum(_labels) - 1)"
# Capped at max - min, so rounding error cannot give identical labels a non-zero standard deviation.
STDDEV = f"if(sum(_labels) > 1, least(sqrt({_VARIANCE}), {HIGHEST} - {LOWEST}), NULL)"


def to_partial_aggregates(df: DataFrame, target: str = "demand") -> DataFrame:
    """Convert each row to a partial aggregate of ``target``, treating NULL and NaN as missing. No-op if already so."""
    if "_labels" in df.columns:
        return df
    label = nan_to_null(f"double({quoted(target)})")
    count_exprs = {"_rows": "1L", "_labels": f"bigint({label} IS NOT NULL)"}
    return with_columns(
        df, **count_exprs, _total=label, _spread="0D", _lowest=label, _highest=label
    )


def tally(df: DataFrame, keys: Sequence[str], *sum_columns: str) -> DataFrame:
    """Compute one partial aggregate of demand per key, along with the sums of any ``sum_columns``."""
    sum_exprs = {
        name: f"sum({name})" for name in ("_rows", "_labels", "_total", *sum_columns)
    }
    return aggregate(
        to_partial_aggregates(df),
        keys,
        **sum_exprs,
        _spread=_SUM_SQUARED_DEVIATIONS,
        _lowest=LOWEST,
        _highest=HIGHEST,
    )


def mean_of(df: DataFrame, target: str = "demand") -> float | None:
    """Return the mean of the non-missing targets, from either raw rows or partial aggregates."""
    return aggregate(to_partial_aggregates(df, target), mean=MEAN).first().mean
