"""Helpers for running NumPy and Arrow code in Spark tasks, on slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demandcast.llm.arrays import lengths_to_offsets, run_start_mask
from demandcast.scale.workers import release_memory, ship_library

Columns = Sequence[pa.Array | pa.ChunkedArray | np.ndarray]

_SLICE_SIZE = 2**18
# Fixed overhead added to each row's size, which also bounds the number of rows in a slice.
_ROW_SIZE = 2**9
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "7m"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors, so that it need not be installed there.

    Also cap the size of the Arrow batches sent to Python, unless the session sets its own limit. Several copies of
    each batch are held off-heap, and batches are split into slices anyway.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def iter_slices(column: pa.Array, slice_size: int = _SLICE_SIZE) -> Iterator[slice]:
    """Split a text or list column into slices of about ``slice_size`` bytes or elements. Rows are never split."""
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    starts = lengths_to_offsets(
        length_func(column).fill_null(0).to_numpy() + _ROW_SIZE
    )[:-1]
    boundaries = [*np.flatnonzero(run_start_mask(starts // slice_size)), len(column)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def make_sliced_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to one column slice by slice. Other columns stay in the JVM."""
    prepare_workers(SparkSession.active())

    def apply_to_slices(column: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [func(column[row_slice]) for row_slice in iter_slices(column)]
        )
        release_memory()
        return result

    return arrow_udf(apply_to_slices, result_type)


def map_slices(
    df: DataFrame,
    slice_column: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    slice_size: int = _SLICE_SIZE,
) -> DataFrame:
    """Map each slice of rows to any number of output rows. ``slice_size`` is measured on ``slice_column``."""
    build_table = make_table_builder(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[slice_column], slice_size):
                yield from build_table(func(batch[row_slice])).to_batches()
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Like ``groupBy(*keys).applyInArrow``, but batches many small groups into one round trip to Python.

    Keys must be non-NULL integers. The caller is responsible for bounding the group size.
    """
    build_table = make_table_builder(df.sparkSession, schema)

    def apply_to_groups(
        batch: pa.RecordBatch, boundaries: Sequence[int]
    ) -> list[pa.RecordBatch]:
        results = [func(batch[start:end]) for start, end in pairwise(boundaries)]
        return (
            build_table(
                [np.concatenate(column) for column in zip(*results)]
            ).to_batches()
            if results
            else []
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_group = None
        for batch in batches:
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            group_starts = np.flatnonzero(
                np.any([run_start_mask(batch[key].to_numpy()) for key in keys], axis=0)
            )
            yield from apply_to_groups(batch, group_starts)
            pending_group = batch[group_starts[-1] :]
        if pending_group is not None:
            yield from apply_to_groups(pending_group, [0, len(pending_group)])
        release_memory()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )


def make_table_builder(
    spark: SparkSession, schema: str | StructType
) -> Callable[[Columns], pa.Table]:
    """Return a function that builds an Arrow table from a task's columns, with the schema that Spark expects."""
    prepare_workers(spark)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return lambda columns: pa.Table.from_arrays(list(columns), schema=arrow_schema)


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing NULL with the empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so that other columns cannot collide with those an operator adds."""
    return docs.select(
        col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )


def filter_by_text(
    docs: DataFrame, text_column: str, filter_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter on ``text``, nesting the input columns in a struct so that ``filter_func`` cannot overwrite them."""
    wrapped = docs.select(col(text_column).alias("text"), struct("*").alias("document"))
    return filter_func(wrapped).select("document.*")
