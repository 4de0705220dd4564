"""Clean saved forecasts, align them by id, and validate that they cover the score rows.

A forecast is a table ``(row_id, demand)``. A candidates table holds several forecasts, identified by ``candidate``.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from demandcast.functions.numeric import group_mean, nan_to_null
from demandcast.functions.sql import aggregate, select, text
from demandcast.scale.skew import balanced_join

_NAMES_PER_PAGE = 256
_MAX_BROADCAST_PAGES = 256


class MisalignedForecastError(ValueError):
    """Raised when a saved forecast does not have exactly one value for each score row."""


def union_valid_predictions(forecasts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the forecasts as ``(row_id, source, value)``, dropping NULL and NaN predictions."""
    tagged_dfs = [
        select(df, "row_id", source=text(name), value=nan_to_null("demand"))
        for name, df in forecasts.items()
    ]
    return reduce(DataFrame.union, tagged_dfs).filter("value IS NOT NULL")


def source_column_expr(source_name: str, column: str) -> str:
    """Return a SQL expression for a ``union_valid_predictions`` column, masked to NULL for all other sources."""
    return f"if(source = {text(source_name)}, {column}, NULL)"


def align_forecasts(
    forecasts: Mapping[str, DataFrame], optional: Collection[str] = ()
) -> DataFrame:
    """Pivot to one row per id and one column per forecast, keeping the ids in every forecast that is not ``optional``.

    NULL and NaN predictions count as missing, and duplicate rows count once. One partial aggregation both
    aligns and deduplicates the rows, so any number of forecasts takes a single shuffle.
    """
    pivot_exprs = {
        name: f"max({source_column_expr(name, 'value')})" for name in forecasts
    }
    aligned_df = aggregate(
        union_valid_predictions(forecasts), ["row_id"], **pivot_exprs
    )
    return aligned_df.filter(
        " AND ".join(
            f"{name} IS NOT NULL" for name in forecasts if name not in optional
        )
    )


def candidate_values(
    candidates_df: DataFrame, *, keep_unusable: bool = False
) -> DataFrame:
    """Average the valid values per candidate and id. Ids with none are dropped, or NULL if ``keep_unusable`` is set."""
    cleaned_df = select(
        candidates_df, "candidate", "row_id", demand=nan_to_null("demand")
    )
    filtered_df = (
        cleaned_df if keep_unusable else cleaned_df.filter("demand IS NOT NULL")
    )
    return aggregate(filtered_df, ["candidate", "row_id"], demand=group_mean("demand"))


def find_alignment_problems(
    candidates_df: DataFrame,
    score_df: DataFrame,
    names_per_bucket: int = _NAMES_PER_PAGE,
) -> DataFrame:
    """Return each candidate's ids that are ``missing``, ``extra`` or ``repeated`` relative to the score rows.

    An id's missing candidates are the set difference between all candidate names and those present for it, so only
    invalid pairs are exploded into rows. Long name lists are hashed into buckets (``page``) to bound array sizes.
    """
    names_df = candidates_df.select("candidate").distinct()
    n_buckets = max(1, math.ceil(names_df.count() / names_per_bucket))
    bucket_expr = f"int(pmod(xxhash64(candidate), {n_buckets}))"
    bucket_names_df = aggregate(
        select(names_df, "*", page=bucket_expr),
        ["page"],
        roll="collect_list(candidate)",
    )

    counts_df = aggregate(candidates_df, ["candidate", "row_id"], n_rows="count(*)")
    expected_df = select(
        score_df, "row_id", page=f"explode(sequence(0, {n_buckets - 1}))"
    )
    ids_df = aggregate(
        select(counts_df, "*", page=bucket_expr).unionByName(
            expected_df, allowMissingColumns=True
        ),
        ["row_id", "page"],
        expected="bool_or(candidate IS NULL)",
        found="collect_list(if(candidate IS NULL, NULL, struct(candidate, n_rows)))",
    )
    can_broadcast = n_buckets <= _MAX_BROADCAST_PAGES
    ids_df = (
        ids_df.join(broadcast(bucket_names_df), "page")
        if can_broadcast
        else balanced_join(ids_df, bucket_names_df, ["page"], "row_id")
    )

    missing_expr = "transform(array_except(roll, found.candidate), name -> named_struct('candidate', name, 'n_rows', 0L))"
    violations_df = select(
        ids_df,
        "*",
        f"inline(if(expected, concat(filter(found, one -> one.n_rows > 1), {missing_expr}), found))",
    )
    problem_expr = "CASE WHEN NOT expected THEN 'extra' WHEN n_rows = 0 THEN 'missing' ELSE 'repeated' END"
    return select(
        violations_df, "candidate", "row_id", problem=problem_expr, n_rows="n_rows"
    )


def validate_score_ids(score_df: DataFrame, **forecasts: DataFrame) -> None:
    """Raise ``MisalignedForecastError`` unless each forecast has one valid row per score id and no extra ids."""
    tagged_dfs = [select(score_df, "row_id", source="string(NULL)", value="0D")]
    tagged_dfs += [
        select(df, "row_id", source=text(name), value=nan_to_null("demand"))
        for name, df in forecasts.items()
    ]
    mismatch_exprs = {}
    for name in forecasts:
        is_source = f"source <=> {text(name)}"
        mismatch_exprs[name] = (
            f"count_if({is_source}) != count_if(source IS NULL) OR any({is_source} AND value IS NULL)"
        )
    per_id_df = aggregate(
        reduce(DataFrame.union, tagged_dfs), ["row_id"], **mismatch_exprs
    )
    mismatch_counts = (
        aggregate(per_id_df, **{name: f"count_if({name})" for name in forecasts})
        .first()
        .asDict()
    )
    errors = [
        f"{name} differs from the score rows on {count} ids"
        for name, count in mismatch_counts.items()
        if count
    ]
    if errors:
        raise MisalignedForecastError("; ".join(errors))
