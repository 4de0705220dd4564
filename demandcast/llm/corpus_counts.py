"""Exact corpus-wide n-gram counts, made available to the documents that contain each n-gram.

Exploding a corpus into n-gram rows, grouping them and joining the counts back shuffles many times the corpus size.
Instead, documents are hash-partitioned into blocks once. Each block counts its n-grams locally and sends each distinct
one, packed into a few bytes, to the task that owns its hash range. That task sums the counts and responds in request
order, so responses need no keys. Each n-gram is sent at most once per block, regardless of its frequency.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, when, xxhash64

from demandcast.llm.arrays import decode_varints, run_start_mask, encode_varints
from demandcast.llm.tasks import Columns, make_table_builder

BLOCK_BYTES_SETTING = "spark.demandcast.llm.blockBytes"
_DEFAULT_BLOCK_BYTES = 2**22
_MIN_BLOCK_BYTES = 2**17
_ROW_BYTES = 64
# Block size grows with the square root of a very large corpus, so a block always has more n-grams than there are blocks.
_BYTES_PER_BLOCK_PAIR = 16


@dataclass(frozen=True)
class BlockedDocuments:
    """Documents with a ``block`` column that partitions them into ``count`` blocks of roughly equal byte size."""

    rows: DataFrame
    count: int
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> BlockedDocuments:
        """Assign rows of ``doc_id`` and ``text`` to blocks.

        Rows are hashed by id so that duplicate texts spread across blocks. Rows with a NULL id are hashed by text.
        """
        spark = docs.sparkSession
        n_bytes = docs.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
        configured_bytes = int(
            spark.conf.get(BLOCK_BYTES_SETTING, str(_DEFAULT_BLOCK_BYTES))
        )
        block_bytes = max(configured_bytes, math.isqrt(n_bytes * _BYTES_PER_BLOCK_PAIR))
        min_parallel_blocks = min(
            4 * spark.sparkContext.defaultParallelism, n_bytes // _MIN_BLOCK_BYTES
        )
        n_blocks = max(1, math.ceil(n_bytes / block_bytes), min_parallel_blocks)
        block = coalesce(
            assign_block("doc_id", n_blocks), assign_block("text", n_blocks)
        )
        return cls(docs.withColumn("block", block), n_blocks, n_bytes)

    def apply(
        self, block_fn: Callable[..., Columns], schema: str, *totals: DataFrame
    ) -> DataFrame:
        """Call ``block_fn`` with each block's rows, followed by one array for each DataFrame in ``totals``.

        Each array is flat and holds the corpus-wide totals for the keys that the block counted, in the same order.
        """
        build_table = make_table_builder(self.rows.sparkSession, schema)
        if not totals:
            return self.rows.groupBy("block").applyInArrow(
                lambda rows: build_table(block_fn(rows)), schema
            )
        n_parts = len(totals)

        def apply_with_totals(rows: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("owner")
            parts = [
                responses["totals"].filter(pc.equal(responses["part"], i))
                for i in range(n_parts)
            ]
            return build_table(
                block_fn(
                    rows, *(decode_varints(part)[0].view(np.int64) for part in parts)
                )
            )

        responses = reduce(
            DataFrame.union,
            (df.withColumn("part", lit(i)) for i, df in enumerate(totals)),
        )
        return (
            self.rows.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(apply_with_totals, schema)
        )

    def totals(
        self,
        count_fn: Callable[..., tuple[np.ndarray, np.ndarray]],
        key_bits: int,
        *prior_totals: DataFrame,
    ) -> DataFrame:
        """Sum the per-block counts from ``count_fn`` across all blocks, for use in ``apply``.

        ``count_fn`` is called like ``block_fn`` in ``apply``. It must return distinct ascending keys, uniformly
        distributed below ``2**key_bits``, and a matrix with one row of counts per key.
        """
        keys_per_owner = np.uint64((2**key_bits - 1) // self.count + 1)

        def build_requests(rows: pa.Table, *parts: np.ndarray) -> Columns:
            keys, counts = count_fn(rows, *parts)
            owner = keys // keys_per_owner
            run_starts = np.flatnonzero(run_start_mask(owner))
            offsets = np.append(run_starts, len(keys))
            deltas = np.diff(keys, prepend=np.uint64(0))
            deltas[run_starts] = keys[run_starts]
            block = np.full(len(run_starts), rows["block"][0].as_py())
            packed_counts = encode_varints(counts.ravel(), offsets * counts.shape[1])
            return (
                owner[run_starts],
                block,
                encode_varints(deltas, offsets),
                packed_counts,
            )

        requests = self.apply(
            build_requests,
            "owner int, block int, gaps binary, counts binary",
            *prior_totals,
        )
        return requests.groupBy("owner").applyInArrow(
            _resolve_count_requests, "owner int, block int, totals binary"
        )


def assign_block(column: str, n_blocks: int) -> Column:
    """Hash ``column`` to a block number, returning NULL for NULL values."""
    return when(
        col(column).isNotNull(), pmod(xxhash64(column), lit(n_blocks)).cast("int")
    )


def _resolve_count_requests(questions: pa.Table) -> pa.Table:
    deltas, offsets = decode_varints(questions["gaps"])
    prefix_sums = np.cumsum(deltas)
    keys = prefix_sums - np.repeat(
        (prefix_sums - deltas)[offsets[:-1]], np.diff(offsets)
    )
    counts, count_offsets = decode_varints(questions["counts"])
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = [
        np.bincount(key_indices, column)[key_indices]
        for column in counts.reshape(len(keys), -1).T
    ]
    packed_totals = encode_varints(np.column_stack(totals).ravel(), count_offsets)
    return questions.select(["owner", "block"]).append_column("totals", packed_totals)
