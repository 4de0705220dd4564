"""NULL-aware arithmetic expressions. The library always represents missing values as NULL."""

from __future__ import annotations

from collections.abc import Sequence

from demandcast.functions.sql import double


def nan_to_null(value: str) -> str:
    """Replace NaN with NULL. Spark orders NaN above every number, so it must be removed before comparisons."""
    return f"nanvl({value}, {double(None)})"


def clip(value: str, low: float = 0.0, high: float = 1.0) -> str:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves NULL."""
    lower, upper = double(low), double(high)
    return f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END"


def mix(first: str, second: str, weight: float) -> str:
    """Return the weighted average ``weight * first + (1 - weight) * second``.

    ``1 - weight`` is rounded to remove floating-point error: ``1 - 0.983`` becomes 0.017, not 0.017000000000000015.
    """
    return f"({double(weight)} * {first} + {double(round(1 - weight, 15))} * {second})"


def group_mean(value: str) -> str:
    """Return the group mean, clamped to the group's min and max so that identical values average without rounding error."""
    return f"least(greatest(avg({value}), min({value})), max({value}))"


def row_count(values: Sequence[str]) -> str:
    """Count the non-null values in a row."""
    return f"({' + '.join(f'int({value} IS NOT NULL)' for value in values)})"


def row_sum(values: Sequence[str]) -> str:
    """Return the sum of a row's non-null values, or 0 if all are NULL."""
    return f"({' + '.join(f'coalesce({value}, 0D)' for value in values)})"


def row_mean(values: Sequence[str]) -> str:
    """Return the mean of a row's non-null values, or NULL if all are NULL."""
    return f"try_divide({row_sum(values)}, {row_count(values)})"


def row_max(values: Sequence[str]) -> str:
    return f"greatest({', '.join(values)}, NULL)"


def row_min(values: Sequence[str]) -> str:
    return f"least({', '.join(values)}, NULL)"


def row_std(values: Sequence[str], mean: str) -> str:
    """Return the sample standard deviation of a row's non-null values around ``mean``, or NULL for fewer than two."""
    sum_of_squares = row_sum(
        [f"({value} - {mean}) * ({value} - {mean})" for value in values]
    )
    return f"sqrt(try_divide({sum_of_squares}, greatest({row_count(values)} - 1, 0)))"
