"""Spark jobs for training: binning rows into blocks, aggregating over blocks, and updating their predictions.

Tasks are stateless between passes. Each receives the trees grown since the last checkpoint, so any task can be retried.
Those trees are applied at the start of each new tree. Its levels then scan cached samples, which are narrower than blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from demandcast.functions.sql import select
from demandcast.models.binning import Binning
from demandcast.models.blocks import (
    BLOCK_SCHEMA,
    ORDERED_STAGES,
    Block,
    BlockSample,
    ModelSpec,
    BlockResiduals,
    Tree,
)
from demandcast.models.histograms import (
    SparseSums,
    HistogramAccumulator,
    HistogramRequest,
    narrowest,
)
from demandcast.operators.ordered import DEFAULT_PERMUTATION
from demandcast.scale.batches import rebatch
from demandcast.scale.workers import settle_worker

BlockRequest = Callable[[BlockResiduals | BlockSample], list[np.ndarray]]
# The samples of one block, keyed by each model's held-out fold.
SamplesByFold = dict[int | None, BlockSample]

BLOCK_ROWS_SETTING = "spark.demandcast.blockRows"
_BLOCK_ROWS = 2**15
# Approximate maximum blocks per task. Amortises the cost of starting each task and sending its partial sums.
_BLOCKS_PER_TASK = 64
# Partial sums are merged by shuffles with this fan-in until they are few and small enough to collect.
FAN_IN_SETTING = "spark.demandcast.histogramFanIn"
_DEFAULT_FAN_IN = 32
_COLLECTED_BYTES = 2**27
_BIN_BYTES, _WEIGHTED_BIN_BYTES = 16, 28

BLOCK_SPARK_SCHEMA = from_arrow_schema(BLOCK_SCHEMA)

# Partial sums keyed by (model index, index within that model's result, task group).
_PartialResult = tuple[tuple[int, int, int], SparseSums]


@dataclass(frozen=True)
class BoostingState:
    """The trees a model has grown since the blocks were last checkpointed, numbered from ``first_no``."""

    learner: ModelSpec
    first_no: int
    trees: list[Tree]

    def residuals(
        self, block: Block, accumulator: HistogramAccumulator | None = None
    ) -> BlockResiduals:
        return BlockResiduals(block, self.learner, accumulator).after(
            self.first_no, self.trees
        )

    def view_of(
        self, data: Block | SamplesByFold, accumulator: HistogramAccumulator
    ) -> BlockResiduals | BlockSample:
        if isinstance(data, Block):
            return self.residuals(data, accumulator)
        return replace(data[self.learner.held_out], shared=accumulator)


def get_rows_per_block(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(_BLOCK_ROWS)))


def build_blocks(
    df: DataFrame, binning: Binning, model_specs: Sequence[ModelSpec]
) -> DataFrame:
    """Bin materialised rows with ``row_id``, ``demand`` and ``fold`` into blocks, repartitioning only to use idle cores."""
    spark = df.sparkSession
    n_predictions = model_specs[-1].predictions.stop
    rows_per_block = get_rows_per_block(spark)
    stage_expr = (
        f"greatest({ORDERED_STAGES} + floor(log2({DEFAULT_PERMUTATION.place})), 0)"
    )
    df = select(
        df,
        *binning.inputs,
        "demand",
        fold="coalesce(fold, -1)",
        stage=stage_expr if any(spec.settings.ordered for spec in model_specs) else "0",
        luck="xxhash64('draws', row_id)",
    )
    n_blocks = math.ceil(df.count() / rows_per_block)
    if n_blocks <= spark.sparkContext.defaultParallelism:
        df = df.repartition(n_blocks, "luck")

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, rows_per_block):
            yield Block.of(batch, binning.codes(batch), n_predictions).as_batch()

    return df.mapInArrow(pack_blocks, BLOCK_SPARK_SCHEMA)


@contextmanager
def held_for_passes(blocks: DataFrame, n_blocks: int) -> Iterator[RDD[Block]]:
    """Cache the checkpointed blocks as an RDD of unpacked arrays, and unpersist it on exit.

    Training runs thousands of short passes. Planning each as a query and converting every block from cached rows back
    to Arrow would take several times as long as the aggregation itself.
    """
    n_cores = blocks.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * max(1, math.ceil(n_blocks / (n_cores * _BLOCKS_PER_TASK)))
    cached_rdd = (
        blocks.coalesce(n_tasks)
        .rdd.map(Block.unpack)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        yield cached_rdd
    finally:
        cached_rdd.unpersist()


def cache_block_samples(
    blocks: RDD[Block], growths: Sequence[BoostingState]
) -> RDD[SamplesByFold]:
    """Cache the training sample for each model's next tree. The models share the bin codes, most of which fit in a byte."""
    return blocks.map(partial(_sample_block, growths)).persist(
        StorageLevel.MEMORY_AND_DISK
    )


def sum_over(
    blocks: RDD[Block] | RDD[SamplesByFold],
    n_tasks: int,
    asked: Sequence[tuple[BoostingState, BlockRequest]],
) -> list[list[np.ndarray]]:
    """Evaluate each model's request and sum the results over all blocks in a single scan.

    Results that might be too large to collect are measured first. Most are far below the estimate and need no shuffle.
    """
    partials = task_results = blocks.mapPartitionsWithIndex(
        partial(_compute_partial_results, asked)
    )
    fan_in = int(SparkSession.active().conf.get(FAN_IN_SETTING, str(_DEFAULT_FAN_IN)))
    n_bytes = _estimate_max_result_bytes(asked, n_tasks)
    try:
        if 1 < n_tasks <= fan_in and n_bytes > _COLLECTED_BYTES:
            n_bytes = (
                task_results.persist(StorageLevel.MEMORY_AND_DISK)
                .mapPartitions(_get_partial_sizes)
                .sum()
            )
        while n_tasks > 1 and (n_tasks > fan_in or n_bytes > _COLLECTED_BYTES):
            n_active_cores, n_tasks = min(
                n_tasks, blocks.context.defaultParallelism
            ), math.ceil(n_tasks / fan_in)
            n_reducers, n_bytes = max(
                n_active_cores, n_tasks * len(asked)
            ), _estimate_max_result_bytes(asked, n_tasks)
            partials = (
                partials.map(partial(_rekey_partial, n_tasks))
                .partitionBy(n_reducers)
                .mapPartitions(_merged)
            )
        return _assemble_results(partials.collect(), len(asked))
    finally:
        if task_results.is_cached:
            task_results.unpersist()


def move_on(blocks: DataFrame, growths: Sequence[BoostingState]) -> DataFrame:
    """Return the blocks with the new trees' outputs added to their running predictions."""

    def update_predictions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in Block.read(batches):
            predictions = block.so_far.copy()
            for state in growths:
                predictions[state.learner.predictions] = state.residuals(block).so_far
            yield replace(block, so_far=predictions).as_batch()

    return blocks.mapInArrow(update_predictions, BLOCK_SPARK_SCHEMA)


def _sample_block(growths: Sequence[BoostingState], block: Block) -> SamplesByFold:
    settle_worker()
    codes = (
        block.codes if block.codes.itemsize == 1 else list(map(narrowest, block.codes))
    )
    return {
        state.learner.held_out: replace(state.residuals(block).draw, codes=codes)
        for state in growths
    }


def _compute_partial_results(
    asked: Sequence[tuple[BoostingState, BlockRequest]],
    task: int,
    blocks: Iterable[Block | SamplesByFold],
) -> Iterator[_PartialResult]:
    """Yield one task's partial sums for every request. Histograms come last in each model's result."""
    settle_worker()
    accumulators = [HistogramAccumulator() for _ in asked]
    totals = [[] for _ in asked]
    for block in blocks:
        for model_idx, (state, request) in enumerate(asked):
            block_sums = request(state.view_of(block, accumulators[model_idx]))
            totals[model_idx] = (
                list(map(np.add, totals[model_idx], block_sums))
                if totals[model_idx]
                else block_sums
            )
    for model_idx in range(len(asked)):
        for result_idx, sparse_sums in enumerate(
            chain(
                map(SparseSums.of, totals[model_idx]), accumulators[model_idx].filled()
            )
        ):
            yield (model_idx, result_idx, task), sparse_sums


def _estimate_max_result_bytes(
    asked: Sequence[tuple[BoostingState, BlockRequest]], n_tasks: int
) -> float:
    """Return an upper bound on the bytes ``n_tasks`` tasks send. A node has at most one non-empty bin per row and column."""
    total_bytes = 0
    for state, request in asked:
        layout = state.learner.layout
        settings = state.learner.settings
        if not isinstance(request, HistogramRequest):
            n_bins = n_tasks * max(
                layout.width, ORDERED_STAGES * 2 ** (settings.depth or 0)
            )
        elif request.n_rows:
            n_bins = np.minimum.outer(request.n_rows, n_tasks * layout.sizes).sum()
        else:
            n_bins = n_tasks * layout.width * len(request.nodes)
        total_bytes += n_bins * (
            _WEIGHTED_BIN_BYTES if settings.weights or settings.loss else _BIN_BYTES
        )
    return total_bytes


def _get_partial_sizes(parts: Iterable[_PartialResult]) -> Iterator[int]:
    settle_worker()
    return (sparse_sums.n_bytes for _, sparse_sums in parts)


def _assemble_results(
    parts: Sequence[_PartialResult], n_models: int
) -> list[list[np.ndarray]]:
    """Return each model's sums in order. They share one allocation, which pages in much faster than hundreds would."""
    shapes = dict(
        sorted({key[:2]: sparse_sums.shape for key, sparse_sums in parts}.items())
    )
    end_offsets = np.cumsum(list(map(math.prod, shapes.values())))
    totals = {
        key: flat.reshape(shapes[key])
        for key, flat in zip(shapes, np.split(np.zeros(end_offsets[-1]), end_offsets))
    }
    for key, sparse_sums in parts:
        sparse_sums.added_to(totals[key[:2]])
    return [
        [sums for (owner_idx, _), sums in totals.items() if owner_idx == model_idx]
        for model_idx in range(n_models)
    ]


def _sum_partials(
    parts: Iterable[_PartialResult],
) -> dict[tuple[int, int, int], np.ndarray]:
    totals = {}
    for key, sparse_sums in parts:
        totals[key] = sparse_sums.added_to(totals.get(key))
    return totals


def _merged(parts: Iterable[_PartialResult]) -> Iterator[_PartialResult]:
    settle_worker()
    return ((key, SparseSums.of(sums)) for key, sums in _sum_partials(parts).items())


def _rekey_partial(n_groups: int, part: _PartialResult) -> _PartialResult:
    (model_idx, result_idx, task_group), sums = part
    return (model_idx, result_idx, task_group % n_groups), sums
