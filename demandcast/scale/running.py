"""Running totals over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from demandcast.functions.sql import aggregate, select, with_columns
from demandcast.scale.scratch import materialize


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], /, **terms: str
) -> DataFrame:
    """Add a cumulative sum of each named expression within each group, in ascending ``order``.

    The rows are range-partitioned into blocks. Each block is summed independently and offset by the total of the
    preceding blocks, so the only window over a whole group has one row per block. Range boundaries are sampled,
    so the blocks are materialized before being read twice. Keys must not be NULL, and ``order`` must have no ties.
    """
    blocks_df = materialize(
        with_columns(
            rows.repartitionByRange(*keys, *order), _block="spark_partition_id()"
        ),
        "blocks",
    )
    block_keys = [*keys, "_block"]

    totals_df = aggregate(
        blocks_df, block_keys, **{name: f"sum({term})" for name, term in terms.items()}
    )
    offset_window = f"PARTITION BY {', '.join(keys)} ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets_df = select(
        totals_df,
        *block_keys,
        **{
            f"_{name}": f"coalesce(sum({name}) OVER ({offset_window}), 0)"
            for name in terms
        },
    )

    block_window = f"PARTITION BY {', '.join(block_keys)} ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING"
    running_totals = {
        name: f"_{name} + sum({term}) OVER ({block_window})"
        for name, term in terms.items()
    }
    return select(
        blocks_df.join(offsets_df, block_keys), *rows.columns, **running_totals
    )
