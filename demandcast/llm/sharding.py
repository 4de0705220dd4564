"""Sharding by best-fit decreasing bin packing: whole groups, largest first, go to the fullest shard that has room.

Groups of equal size are interchangeable, so the packing is planned on a size histogram and specifies how many groups
of each size go to each shard. Sizes are rounded up to 13 significant bits, by 0.025% at most, which bounds the
histogram for any corpus. Spark then numbers the groups of each size and joins them to the placement plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from demandcast.functions.sql import aggregate, quoted, select, with_columns
from demandcast.llm.capacity_tree import CapacityTree
from demandcast.scale.running import with_running_totals
from demandcast.scale.scratch import Workspace
from demandcast.scale.skew import balanced_join
from demandcast.sources.tables import create_literal_table

_SIZE_BITS = 13
# Placements are joined in pages of this many groups, so that a common size does not become a hot join key.
_PAGE_SIZE = 1024
# Relative tolerance of the search for the minimum capacity.
_CAPACITY_PRECISION = 2**-14
_SLOT_ORDER = ("doc_id", "digest", "text_crc32")


class Placement(NamedTuple):
    """An assignment of ``count`` groups of equal size, starting at index ``first``, to one shard."""

    size: int
    first: int
    count: int
    shard: int


def shard_documents(
    docs: DataFrame,
    capacity: int | None = None,
    n_shards: int | None = None,
    row_overhead: int = 16,
    group_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each input row.

    Pass either ``capacity`` in bytes, to use as few shards as best fit allows, or ``n_shards``, to use the minimum
    capacity that fits. The latter gives nearly equal shards, though with very few groups the last ones stay empty.
    A row's size is its text length in bytes plus ``row_overhead``. Rows with equal texts, or with equal values of
    ``group_column``, share a shard. A group larger than the capacity gets its own shard.

    Slots are consecutive within a shard and ordered by id. A NULL text or group is treated as an empty string. Groups
    of equal size are placed in digest order. Duplicate rows and rows with a NULL id each get a slot. Other columns are
    ignored, and empty input produces empty output.
    """
    _validate_shard_limits(capacity, n_shards)
    with Workspace("shards") as workspace:
        rows = workspace.store(
            docs.select(
                *_build_sharding_columns(
                    row_overhead, group_column, id_column, text_column
                )
            )
        )
        assigned = workspace.store(
            balanced_join(
                rows,
                _assign_group_shards(rows, capacity, n_shards, workspace),
                ["digest"],
                "doc_id",
            )
        )
        numbered = with_running_totals(assigned, ["shard"], _SLOT_ORDER, position="1")
        return workspace.keep(
            select(
                numbered, "doc_id", "size", "text_crc32", "shard", slot="position - 1"
            )
        )


def write_shards(
    docs: DataFrame,
    path: str,
    capacity: int | None = None,
    n_shards: int | None = None,
    row_overhead: int = 16,
    group_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write every row, with all its columns, as Parquet to ``<path>/shard=<n>``, as assigned by ``shard_documents``.

    A large shard is written by several tasks, as files whose names sort in slot order. An existing ``shard`` column
    is replaced, and empty input produces no shards. ``path`` must not exist yet.
    """
    _validate_shard_limits(capacity, n_shards)
    document = struct(*map(quoted, docs.drop("shard").columns)).alias("document")
    rows = docs.select(
        *_build_sharding_columns(row_overhead, group_column, id_column, text_column),
        document,
    )
    with Workspace("shards") as workspace:
        assigned = balanced_join(
            rows,
            _assign_group_shards(rows, capacity, n_shards, workspace),
            ["digest"],
            "doc_id",
        )
        assigned.orderBy("shard", *_SLOT_ORDER).select(
            "document.*", "shard"
        ).write.partitionBy("shard").parquet(path)


def best_fit_decreasing(
    histogram: Sequence[tuple[int, int]], capacity: int
) -> list[Placement]:
    """Pack ``(size, count)`` pairs sorted by descending size, with the same result as placing groups one at a time.

    The best-fitting shard for a group remains the best fit for the next group of that size while it has room, so it
    is filled in one step.
    """
    open_shards = CapacityTree()
    n_shards = 0
    plan = []
    for size, count in histogram:
        n_placed = 0
        while n_placed < count:
            free_bytes, shard = open_shards.pop_tightest(size) or (capacity, n_shards)
            n_shards = max(n_shards, shard + 1)
            n_to_place = min(count - n_placed, max(1, free_bytes // size))
            plan.append(Placement(size, n_placed, n_to_place, shard))
            n_placed += n_to_place
            if free_bytes > n_to_place * size:
                open_shards.add(free_bytes - n_to_place * size, shard)
    return plan


def find_min_capacity(histogram: Sequence[tuple[int, int]], n_shards: int) -> int:
    """Find a capacity that fits in ``n_shards``, by exponential search from the mean shard size and then bisection."""

    def fits(capacity: int) -> bool:
        return all(
            placement.shard < n_shards
            for placement in best_fit_decreasing(histogram, capacity)
        )

    # Groups larger than the mean shard size get their own shards, so exclude them from the lower bound.
    remaining_bytes = sum(size * count for size, count in histogram)
    remaining_shards = n_shards
    for size, count in histogram:
        if size * remaining_shards <= remaining_bytes:
            break
        remaining_bytes = remaining_bytes - size * count
        remaining_shards = remaining_shards - count
    lower_bound = max(remaining_bytes - 1, 0) // remaining_shards
    step = tolerance = max(1, int(lower_bound * _CAPACITY_PRECISION))
    while not fits(lower_bound + step):
        lower_bound, step = lower_bound + step, 2 * step
    while step > tolerance:
        step //= 2
        lower_bound += 0 if fits(lower_bound + step) else step
    return lower_bound + step


def _validate_shard_limits(capacity: int | None, n_shards: int | None) -> None:
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )


def _build_sharding_columns(
    row_overhead: int, group_column: str | None, id_column: str, text_column: str
) -> list[Column]:
    text = coalesce(col(text_column).cast("string"), lit(""))
    group_key = (
        coalesce(col(group_column).cast("string"), lit("")) if group_column else text
    )
    return [
        col(id_column).cast("long").alias("doc_id"),
        (octet_length(text).cast("long") + row_overhead).alias("size"),
        crc32(text).alias("text_crc32"),
        unhex(sha2(group_key, 256)).alias("digest"),
    ]


def _assign_group_shards(
    rows: DataFrame, capacity: int | None, n_shards: int | None, workspace: Workspace
) -> DataFrame:
    """Map each group's ``digest`` to its ``shard``."""
    groups = aggregate(rows, ["digest"], exact="greatest(sum(size), 1)")
    dropped_bits = f"greatest(length(bin(exact)) - {_SIZE_BITS}, 0)"
    rounded_size = (
        f"shiftleft(shiftright(exact - 1, {dropped_bits}) + 1, {dropped_bits})"
    )
    groups = workspace.store(select(groups, "digest", size=rounded_size))

    histogram = sorted(
        map(tuple, groups.groupBy("size").count().collect()), reverse=True
    )
    return workspace.store(
        _apply_placement_plan(
            groups,
            best_fit_decreasing(
                histogram, capacity or find_min_capacity(histogram, n_shards)
            ),
        )
    )


def _apply_placement_plan(groups: DataFrame, plan: Sequence[Placement]) -> DataFrame:
    placements = create_literal_table(
        groups.sparkSession, plan, "size long, first long, count long, shard int"
    )
    pages = with_columns(
        placements,
        page=f"explode(sequence(first DIV {_PAGE_SIZE}, (first + count - 1) DIV {_PAGE_SIZE}))",
    )
    numbered = with_running_totals(groups, ["size"], ["digest"], position="1")
    joined = with_columns(numbered, page=f"(position - 1) DIV {_PAGE_SIZE}").join(
        pages, ["size", "page"]
    )
    return joined.filter("position > first AND position <= first + count").select(
        "digest", "shard"
    )
