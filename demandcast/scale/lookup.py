"""Lookup features: aggregate by key, then join the result back to the rows.

Defining a feature separately from its join lets all lookups that share a join key be attached in a single join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from demandcast.functions.sql import aggregate, with_columns
from demandcast.scale.codegen import break_codegen_stage
from demandcast.scale.parallel import run_in_parallel
from demandcast.scale.scratch import materialize
from demandcast.scale.skew import HotKeys, profile_key_skew

Key = str | tuple[str, ...]


@dataclass(frozen=True)
class Lookup:
    """A lookup table that is unique on ``key``, plus the derived columns to compute after joining it.

    The table's own columns are also added to the output, except those prefixed with an underscore.
    ``bounded`` marks a key with a small fixed range, such as the slot, so the table is always broadcast.
    """

    key: Key
    table: DataFrame
    columns: Mapping[str, str] = field(default_factory=dict)
    bounded: bool = False


def join_lookups(
    df: DataFrame,
    *lookups: Lookup,
    hot: Mapping[str, HotKeys] | None = None,
    spread_by: str = "row_id",
) -> DataFrame:
    """Add the lookup columns to ``df`` with one left join per key, preserving the row count.

    ``hot`` holds precomputed skew profiles for inputs that are expensive to scan. Missing keys are profiled here.
    """
    lookups_by_key: dict[tuple[str, ...], list[Lookup]] = {}
    for lookup in lookups:
        lookups_by_key.setdefault(_key_columns(lookup.key), []).append(lookup)
    unbounded_keys = [
        key
        for key, group in lookups_by_key.items()
        if not all(lookup.bounded for lookup in group)
    ]
    hot = {profile.keys: profile for profile in (hot or {}).values()}
    if unprofiled_keys := [key for key in unbounded_keys if key not in hot]:
        hot |= dict(zip(unprofiled_keys, profile_key_skew(df, unprofiled_keys)))

    def build_lookup_table(key: tuple[str, ...]) -> DataFrame:
        tables = [lookup.table for lookup in lookups_by_key[key]]
        if key not in unbounded_keys:
            return broadcast(_full_outer_join(tables, key))
        table = _full_outer_join(
            [hot[key].repeat(table) for table in tables], hot[key].join_keys
        )
        # A materialized table has a known size, so Spark broadcasts it if it fits. Otherwise Spark would
        # only discover that it is small after starting to shuffle the large side of the join.
        return (
            materialize(table, "lookup")
            if hot[key].few_keys and not hot[key].cheap_to_shuffle
            else table
        )

    tables = run_in_parallel(
        df.sparkSession, *(partial(build_lookup_table, key) for key in lookups_by_key)
    )
    for (key, group), table in zip(lookups_by_key.items(), tables):
        left_df, join_keys = (
            (hot[key].deal(df, spread_by), hot[key].join_keys)
            if key in unbounded_keys
            else (df, [*key])
        )
        derived_columns = {
            name: expr for lookup in group for name, expr in lookup.columns.items()
        }
        internal_columns = [name for name in table.columns if name.startswith("_")]
        df = with_columns(
            left_df.join(table, join_keys, "left"), **derived_columns
        ).drop(*internal_columns)
        df = break_codegen_stage(df) if len(lookups_by_key) > 1 else df
    return df


def rekey_lookups(
    lookups: Sequence[Lookup], coarse_key: str, fine_key: str, mapping_df: DataFrame
) -> list[Lookup]:
    """Merge the lookups on ``coarse_key`` into one lookup on ``fine_key``, so the rows are joined only once.

    ``mapping_df`` contains both columns, and ``fine_key`` must determine ``coarse_key``. The fan-out per coarse key
    must be small; for example, an area contains at most 1,024 cells.
    """
    coarse_lookups = [
        lookup for lookup in lookups if _key_columns(lookup.key) == (coarse_key,)
    ]
    table = _full_outer_join([lookup.table for lookup in coarse_lookups], [coarse_key])
    columns = {
        name: expr for lookup in coarse_lookups for name, expr in lookup.columns.items()
    }
    rekeyed = Lookup(
        fine_key,
        mapping_df.select(fine_key, coarse_key)
        .distinct()
        .join(table, coarse_key)
        .drop(coarse_key),
        columns,
    )
    return [
        *(lookup for lookup in lookups if _key_columns(lookup.key) != (coarse_key,)),
        rekeyed,
    ]


def _key_columns(key: Key) -> tuple[str, ...]:
    return (key,) if isinstance(key, str) else key


def _full_outer_join(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join tables that are unique on ``keys``, using a single shuffle."""
    if len(tables) == 1:
        return tables[0]
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    agg_exprs = {
        name: f"any_value({name}, true)"
        for name in union_df.columns
        if name not in keys
    }
    return aggregate(union_df, keys, **agg_exprs)
