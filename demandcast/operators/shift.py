"""Measure feature distribution shift between the train and score rows.

Cross-validation draws its held-out rows from the train rows, so it cannot detect a feature that behaves differently
at forecast time, such as a lag feature once the labels end. Comparing the two splits' distributions can.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from demandcast.functions.sql import (
    aggregate,
    array,
    double,
    quoted,
    select,
    with_columns,
)
from demandcast.operators.panel import IS_SCORE, IS_TRAIN
from demandcast.scale.running import with_running_totals
from demandcast.scale.scratch import Workspace
from demandcast.sources.tables import create_literal_table

# Numbers are compared at this many decimals, to ignore floating-point differences caused by summation order.
DECIMALS = 8

# Order-preserving log-scale bins, each about 1% as wide as its values are large. Doubles span at most 142,000 bins.
_RANGE = "signum(number) * rint(100 * log1p(abs(number)))"
_COUNTS = {"n_train": "count_if(is_train)", "n_score": "count_if(is_score)"}


def compare_splits(panel: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's ``kind``, ``distance`` between the splits and ``unseen_share``. Features must be non-NULL.

    For a ``number``, the metrics are the exact Kolmogorov-Smirnov distance and the share of score rows outside the
    train range. For a ``category`` (any string column), they are the total variation distance and the share of
    score rows with a value not seen in training. Both are NULL if a split is empty.

    Numbers are counted by bin first, and by exact value only in the bins that can affect a result.
    """
    feature_kinds = {
        name: "category" if dict(panel.dtypes)[name] == "string" else "number"
        for name in features
    }
    with Workspace("tallies") as workspace:
        value_exprs = {
            f"value_{index}": quoted(name) for index, name in enumerate(feature_kinds)
        }
        features_df = workspace.store(
            select(panel, is_train=IS_TRAIN, is_score=IS_SCORE, **value_exprs)
        )
        totals = aggregate(features_df, **_COUNTS).first()
        train_total, score_total = (
            double(total if all(totals) else None) for total in totals
        )
        numeric_counts_df = workspace.keep(
            _count_numeric_values(
                _unpivot_features(features_df, feature_kinds, "number"),
                train_total,
                score_total,
                workspace,
            )
        )
        category_counts_df = workspace.keep(
            aggregate(
                _unpivot_features(features_df, feature_kinds, "category"),
                ["place", "category"],
                **_COUNTS,
            )
        )

    numeric_shift_df = aggregate(
        with_running_totals(
            numeric_counts_df,
            ["place"],
            ["number"],
            train_so_far="n_train",
            score_so_far="n_score",
        ),
        ["place"],
        distance=f"max(abs(train_so_far / {train_total} - score_so_far / {score_total}))",
        unseen_share=f"sum(if(train_so_far = 0 OR train_so_far - n_train = {train_total}, n_score, 0)) / {score_total}",
    )
    category_shift_df = aggregate(
        category_counts_df,
        ["place"],
        distance=f"sum(abs(n_train * {score_total} - n_score * {train_total})) / (2 * {train_total} * {score_total})",
        unseen_share=f"sum(if(n_train = 0, n_score, 0)) / {score_total}",
    )
    metadata_rows = [
        (index, *feature) for index, feature in enumerate(feature_kinds.items())
    ]
    metadata_df = create_literal_table(
        panel.sparkSession, metadata_rows, "place int, feature string, kind string"
    )
    return metadata_df.join(
        numeric_shift_df.union(category_shift_df), "place", "left"
    ).drop("place")


def _unpivot_features(
    rows: DataFrame, feature_kinds: Mapping[str, str], kind: str
) -> DataFrame:
    """Unpivot the features of one ``kind`` to one row per value, with the feature's index in ``place``."""
    indices = [
        index
        for index, feature_kind in enumerate(feature_kinds.values())
        if feature_kind == kind
    ]
    sql_type, value_expr = (
        ("STRING", "value")
        if kind == "category"
        else ("DOUBLE", f"rint(value * {10**DECIMALS}D) + 0D")
    )
    array_expr = (
        f"CAST({array(f'value_{index}' for index in indices)} AS ARRAY<{sql_type}>)"
    )
    long_df = select(
        rows, "is_train", "is_score", f"posexplode({array_expr}) AS (nth, value)"
    ).filter("value IS NOT NULL")
    return select(
        long_df,
        "is_train",
        "is_score",
        place=f"int({array(indices)}[nth])",
        **{kind: value_expr},
    )


def _count_numeric_values(
    long_df: DataFrame, train_total: str, score_total: str, workspace: Workspace
) -> DataFrame:
    """Count each split's rows per feature and ``number``, collapsing bins that cannot affect a result to their maximum.

    Within a bin, the gap between the empirical CDFs is largest if all rows of one split come first. A bin needs exact
    counts if that bound reaches the largest gap at any bin boundary, or if it holds the train minimum or maximum.
    """
    long_df = with_columns(long_df, range_no=_RANGE)
    bins_df = workspace.store(
        aggregate(
            long_df,
            ["place", "range_no"],
            lowest="min(number)",
            number="max(number)",
            **_COUNTS,
        )
    )
    cumulative_window = (
        "OVER (PARTITION BY place ORDER BY range_no ROWS UNBOUNDED PRECEDING)"
    )
    cumulative_df = with_columns(
        bins_df,
        train_so_far=f"sum(n_train) {cumulative_window}",
        score_so_far=f"sum(n_score) {cumulative_window}",
    )
    cumulative_df = with_columns(
        cumulative_df,
        gap=f"train_so_far / {train_total} - score_so_far / {score_total}",
    )
    gap_upper_bound = f"greatest(abs(gap + n_score / {score_total}), abs(gap - n_train / {train_total}))"
    is_train_boundary = f"n_train > 0 AND train_so_far IN (n_train, {train_total})"
    needs_exact_counts = f"lowest < number AND ({gap_upper_bound} >= max(abs(gap)) OVER (PARTITION BY place) OR {is_train_boundary})"
    flagged_bins_df = with_columns(
        cumulative_df, matters=f"coalesce({needs_exact_counts}, false)"
    )

    flagged_values_df = long_df.join(
        broadcast(flagged_bins_df.filter("matters").select("place", "range_no")),
        ["place", "range_no"],
        "semi",
    )
    exact_counts_df = aggregate(flagged_values_df, ["place", "number"], **_COUNTS)
    return exact_counts_df.union(
        flagged_bins_df.filter("NOT matters").select(*exact_counts_df.columns)
    )
