"""Deterministic cross-validation folds that depend only on the data and seed, not on row order or partitioning.

Each splitter derives a compact assignment rule from aggregates and applies it per row, so the rows are never shuffled.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from demandcast.functions.losses import DEMAND_EDGES, demand_bin, is_extreme
from demandcast.functions.sql import aggregate, number_array, select, with_columns
from demandcast.scale.skew import hash_bucket

NUM_FOLDS = 5
FOLD_SEED = 2026

# Number of low hash bits ignored in each histogram pass.
_RADIX_SHIFTS = (54, 42, 30, 18, 6, 0)

# The largest groups are assigned individually. Every remaining group holds under 0.1% of the rows,
# and those are assigned by hash bucket, each of which stays well below 1%.
_MAX_LARGE_GROUPS = 1000
_NUM_GROUP_BUCKETS = 4096


def with_shuffled_folds(
    rows: DataFrame, folds: int = NUM_FOLDS, seed: int = FOLD_SEED
) -> DataFrame:
    """Add a pseudo-random ``fold`` to the labelled rows. Fold sizes differ by at most one."""
    return _assign_folds_by_hash(rows, "if(demand IS NULL, NULL, 0)", folds, seed)


def with_stratified_folds(
    rows: DataFrame,
    folds: int = NUM_FOLDS,
    seed: int = FOLD_SEED,
    edges: Sequence[float] = DEMAND_EDGES,
) -> DataFrame:
    """Add a pseudo-random ``fold`` stratified by demand bin, so peaks are spread evenly across folds."""
    return _assign_folds_by_hash(rows, demand_bin("demand", edges), folds, seed)


def with_grouped_folds(
    rows: DataFrame, folds: int = NUM_FOLDS, group: str = "geohash"
) -> DataFrame:
    """Add a ``fold`` that never splits a group. Groups are assigned largest first to the fold with the fewest rows."""
    keyed_df = with_columns(
        rows,
        _group=f"string({group})",
        _bundle=hash_bucket([group], _NUM_GROUP_BUCKETS),
    )
    group_sizes_df = keyed_df.groupBy("_group", "_bundle").count()
    large_groups = (
        group_sizes_df.orderBy(desc("count"), "_group")
        .limit(_MAX_LARGE_GROUPS)
        .collect()
    )
    bucket_sizes = [0] * _NUM_GROUP_BUCKETS
    for bucket, count in keyed_df.groupBy("_bundle").count().collect():
        bucket_sizes[bucket] = count
    for _, bucket, count in large_groups:
        bucket_sizes[bucket] -= count

    assignments = _assign_folds_greedily(
        [count for *_, count in large_groups] + bucket_sizes, folds
    )
    schema = pa.schema({"_group": pa.string(), "_fold": pa.int32()})
    large_folds_df = rows.sparkSession.createDataFrame(
        pa.table(
            [[row[0] for row in large_groups], assignments[: len(large_groups)]], schema
        )
    )
    bucket_folds = number_array(assignments[len(large_groups) :], "INT")
    joined_df = keyed_df.join(broadcast(large_folds_df), "_group", "left")
    return with_columns(
        joined_df, fold=f"coalesce(_fold, {bucket_folds}[_bundle])"
    ).drop("_group", "_bundle", "_fold")


def split_fold(rows: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation rows for one fold. Rows with a NULL fold are excluded from both."""
    return rows.filter(f"fold != {fold}"), rows.filter(f"fold = {fold}")


def compute_fold_balance(rows: DataFrame) -> DataFrame:
    """Return the row, cell and extreme-label counts and the mean demand of each validation fold."""
    return aggregate(
        rows.filter("fold IS NOT NULL"),
        ["fold"],
        n_rows="count(*)",
        n_cells="count(DISTINCT geohash)",
        n_extreme=f"count_if({is_extreme('demand')})",
        mean_demand="avg(demand)",
    )


def _assign_folds_by_hash(
    rows: DataFrame, stratum_expr: str, folds: int, seed: int
) -> DataFrame:
    """Split each stratum into equal-sized folds by ranges of the row id's hash, which is collision-free."""
    hash_expr = f"xxhash64({seed}L, bigint(row_id))"
    boundaries = _find_fold_boundaries(
        select(rows, stratum=stratum_expr, draw=hash_expr).filter(
            "stratum IS NOT NULL"
        ),
        folds,
    )
    when_clauses = " ".join(
        f"WHEN {stratum} THEN {' + '.join(['0', *(f'int({hash_expr} >= {boundary}L)' for boundary in stratum_boundaries)])}"
        for stratum, stratum_boundaries in sorted(boundaries.items())
    )
    return with_columns(
        rows,
        fold=(
            f"CASE {stratum_expr} {when_clauses} END"
            if when_clauses
            else "CAST(NULL AS INT)"
        ),
    )


def _find_fold_boundaries(hashes_df: DataFrame, folds: int) -> dict[int, list[int]]:
    """Return, per stratum, the hash value at which each fold after the first begins.

    Uses radix selection: a histogram of the leading bits locates each boundary's bin, and only those bins are
    refined until every boundary lies on a bin edge. This takes three passes for millions of rows, five for trillions.
    """
    histogram = _build_prefix_histogram(hashes_df, "0L", _RADIX_SHIFTS[0])
    sizes = {
        stratum: sum(count for _, count in bins)
        for (stratum, _), bins in histogram.items()
    }
    pending = [
        (stratum, 0, size * fold // folds)
        for stratum, size in sizes.items()
        for fold in range(1, folds)
    ]
    boundaries: dict[int, list[int]] = {stratum: [] for stratum in sizes}
    for shift, next_shift in zip(_RADIX_SHIFTS, (*_RADIX_SHIFTS[1:], None)):
        located = [
            (stratum, *_locate_rank(histogram[stratum, parent_prefix], rank))
            for stratum, parent_prefix, rank in pending
        ]
        pending = []
        for stratum, prefix, rank in located:
            if rank == 0 or next_shift is None:
                boundaries[stratum].append(prefix << shift)
            else:
                pending.append((stratum, prefix, rank))
        if not pending:
            break
        parent_expr = f"shiftright(draw, {shift})"
        pending_prefixes = ", ".join(f"{prefix}L" for _, prefix, _ in pending)
        histogram = _build_prefix_histogram(
            hashes_df.filter(f"{parent_expr} IN ({pending_prefixes})"),
            parent_expr,
            next_shift,
        )
    return boundaries


def _build_prefix_histogram(
    hashes_df: DataFrame, parent_expr: str, shift: int
) -> dict[tuple[int, int], list[tuple[int, int]]]:
    """Return sorted ``(prefix, count)`` bins of the hashes shifted right by ``shift``, keyed by stratum and parent bin."""
    binned_df = select(
        hashes_df, "stratum", parent=parent_expr, prefix=f"shiftright(draw, {shift})"
    )
    histogram = defaultdict(list)
    for stratum, parent_prefix, prefix, count in sorted(
        binned_df.groupBy(*binned_df.columns).count().collect()
    ):
        histogram[stratum, parent_prefix].append((prefix, count))
    return histogram


def _locate_rank(bins: list[tuple[int, int]], rank: int) -> tuple[int, int]:
    """Return the prefix of the bin containing the zero-based ``rank``, and the rank within that bin."""
    for prefix, count in bins:
        if rank < count:
            return prefix, rank
        rank -= count
    raise RuntimeError("the rows changed while their folds were being assigned")


def _assign_folds_greedily(weights: Sequence[int], folds: int) -> list[int]:
    """Return each item's fold, assigning items in descending weight order to the least-loaded fold."""
    loads = [(0, fold) for fold in range(folds)]
    assignments = [0] * len(weights)
    for index in sorted(range(len(weights)), key=lambda i: -weights[i]):
        load, assignments[index] = loads[0]
        heapq.heapreplace(loads, (load + weights[index], assignments[index]))
    return assignments
