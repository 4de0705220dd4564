"""SQL literals, and shorthands that apply named SQL expressions to a DataFrame."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def double(value: float | None) -> str:
    """A literal of type DOUBLE. A bare ``0.97`` would be read as a decimal."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"{float(value)!r}D" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def text(value: str) -> str:
    """A string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def quoted(name: str) -> str:
    """A column name, whatever characters it has."""
    return f"`{name.replace('`', '``')}`"


def array(items: Iterable[object]) -> str:
    return f"array({', '.join(map(str, items))})"


def number_array(numbers: Iterable[float], sql_type: str) -> str:
    """An array literal of hundreds of numbers or more, which is much quicker to parse as one string."""
    return f"CAST(split('{','.join(map(str, numbers))}', ',') AS ARRAY<{sql_type}>)"


def struct(fields: Mapping[str, object]) -> str:
    return f"named_struct({', '.join(f'{text(name)}, {value}' for name, value in fields.items())})"


def with_columns(frame: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns."""
    return frame.withColumns({name: expr(formula) for name, formula in columns.items()})


def select(frame: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Keep some columns and compute others after them."""
    return frame.selectExpr(
        *kept, *(f"{formula} AS {quoted(name)}" for name, formula in columns.items())
    )


def aggregate(
    frame: DataFrame, keys: Sequence[str] = (), /, **columns: str
) -> DataFrame:
    """Aggregate per key, or over the whole frame without keys."""
    return frame.groupBy(*keys).agg(
        *(expr(f"{formula} AS {quoted(name)}") for name, formula in columns.items())
    )


def explode_variants(
    frame: DataFrame, kept: Sequence[str], variants: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Turn each row into one row per variant, where all variants define the same columns."""
    return frame.selectExpr(*kept, f"inline({array(map(struct, variants))})")
