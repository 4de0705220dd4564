"""Helpers for passing rows to tasks as Arrow batches and rebatching them on the worker."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from demandcast.functions.sql import array, quoted


def pack_columns(columns: Iterable[str], element_type: str = "double") -> str:
    """Return a SQL expression that packs numeric columns into one array per row.

    An array transfers to a task several times faster than separate columns: Spark checks the size of every column
    in an Arrow batch after each appended row, which costs more than writing the values.
    """
    return f"CAST({array(f'{element_type}({quoted(name)})' for name in columns)} AS ARRAY<{element_type}>)"


def columns_of(arrays: pa.Array | pa.ChunkedArray, count: int) -> np.ndarray:
    """Unpack ``pack_columns`` output into ``count`` columns, converting NULL to NaN. Runs on the worker."""
    return (
        pc.list_flatten(arrays)
        .to_numpy(zero_copy_only=False)
        .reshape(len(arrays), count)
        .T
    )


def rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``batch_size`` rows. The last table may be smaller."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while len(table) >= batch_size:
            yield table[:batch_size]
            table = table[batch_size:]
        pending = table.to_batches() if len(table) else []
    if pending:
        yield pa.Table.from_batches(pending)
