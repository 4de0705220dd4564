"""Gradient boosting loop that trains the models of all folds together, one tree level per scan of the blocks.

Each model is trained by a generator that yields aggregation requests, such as the histograms of some nodes, and is
sent the results. It never reads rows directly and can stop independently. All models start each tree in the same scan.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Generator, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from operator import methodcaller
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from demandcast.functions.sql import with_columns
from demandcast.models import leafwise, symmetric
from demandcast.models.blocks import Block, ModelSpec
from demandcast.models.fit_log import CheckpointLog, TrainingProgress
from demandcast.models.histograms import HistogramRequest
from demandcast.models.passes import (
    BoostingState,
    BlockRequest,
    cache_block_samples,
    held_for_passes,
    move_on,
    sum_over,
)
from demandcast.models.settings import BoostingParams

TREES_PER_CHECKPOINT_SETTING = "spark.demandcast.treesPerCheckpoint"
_TREES_PER_TASK = 250
_NEXT_ROOT = methodcaller("losses_and_root")

_ModelState = tuple[BoostingState, TrainingProgress]
_ScanFn = Callable[
    [Sequence[tuple[BoostingState, BlockRequest]]], list[list[np.ndarray]]
]


def get_tree_module(params: BoostingParams) -> ModuleType:
    return leafwise if params.leaves else symmetric


def train_boosted_models(
    log: CheckpointLog,
    specs: Sequence[ModelSpec],
    features: Sequence[Mapping[int, tuple[str, Sequence]]],
) -> list[TrainingProgress]:
    """Train all models to completion from the latest checkpoint. ``features`` describes each model's columns."""
    progress, n_blocks = log.progress(), None
    while pending := [
        model_idx for model_idx, status in enumerate(progress) if not status.finished
    ]:
        blocks = log.blocks()
        n_blocks = n_blocks or blocks.count()
        models = [
            (
                BoostingState(specs[model_idx], progress[model_idx].n_grown + 1, []),
                progress[model_idx],
            )
            for model_idx in pending
        ]
        trained = (
            _grow_single_block(blocks, models)
            if n_blocks == 1
            else _grow_distributed(log, n_blocks, models)
        )
        tree_rows = []
        for model_idx, (state, status) in zip(pending, trained):
            progress[model_idx] = status
            for tree_no, tree in enumerate(state.trees, state.first_no):
                key = {"model": model_idx, "tree_no": tree_no}
                tree_rows += (
                    key | row for row in tree.table_rows(tree_no, features[model_idx])
                )
        log.add(
            tree_rows,
            progress,
            move_on(
                blocks, [state for state, status in trained if not status.finished]
            ),
        )
    return progress


def _grow_distributed(
    log: CheckpointLog, n_blocks: int, models: Sequence[_ModelState]
) -> Sequence[_ModelState]:
    """Grow each model's trees up to the next checkpoint, running one Spark job per tree level."""
    blocks = log.blocks_by_file()
    n_trees = _get_trees_per_checkpoint(
        blocks, get_tree_module(models[0][0].learner.settings).TREES_PER_CHECKPOINT
    )
    with held_for_passes(
        blocks, n_blocks
    ) as cached_blocks, ExitStack() as sample_cleanup:
        n_tasks, samples = cached_blocks.getNumPartitions(), None

        def scan(
            requests: Sequence[tuple[BoostingState, BlockRequest]],
        ) -> list[list[np.ndarray]]:
            nonlocal samples
            if requests[0][1] is _NEXT_ROOT:
                sample_cleanup.close()
                samples = cache_block_samples(
                    cached_blocks, [state for state, _ in requests]
                )
                sample_cleanup.callback(samples.unpersist)
            elif not isinstance(requests[0][1], HistogramRequest):
                return sum_over(cached_blocks, n_tasks, requests)
            return sum_over(
                samples,
                n_tasks,
                [(replace(state, trees=[]), request) for state, request in requests],
            )

        _grow_in_lockstep(models, n_trees, scan)
    return models


def _grow_single_block(
    block: DataFrame, models: Sequence[_ModelState]
) -> Sequence[_ModelState]:
    """Grow trees up to the next checkpoint when all rows fit in one block, so no cross-task aggregation is needed.

    Launching a job would take about 100 times as long as scanning the block, so each model is trained entirely
    inside one task. The resulting trees are identical to those of ``_grow_distributed``.
    """
    n_trees = _get_trees_per_checkpoint(block, _TREES_PER_TASK)

    def train_model(model_idx: int, local_block: Block) -> bytes:
        state, _ = models[model_idx]
        residuals = state.residuals(local_block)

        def scan(
            requests: Sequence[tuple[BoostingState, BlockRequest]],
        ) -> list[list[np.ndarray]]:
            return [
                request(residuals.after(state.first_no, state.trees).settled())
                for _, request in requests
            ]

        _grow_in_lockstep([models[model_idx]], n_trees, scan)
        return pickle.dumps(models[model_idx])

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pickled_models = list(
                map(train_model, batch["model"].to_pylist(), Block.read([batch]))
            )
            yield pa.record_batch({"model": batch["model"], "grown": pickled_models})

    replicated_df = with_columns(
        block, model=f"explode(sequence(0, {len(models) - 1}))"
    ).repartitionById(len(models), "model")
    results = (
        replicated_df.mapInArrow(train_partition, "model int, grown binary")
        .toArrow()
        .sort_by("model")
    )
    return list(map(pickle.loads, results["grown"].to_pylist()))


def _grow_in_lockstep(models: Sequence[_ModelState], count: int, scan: _ScanFn) -> None:
    """Batch requests of the same type into one scan. Models further along in their tree wait for the others."""
    generators = [_grow_trees(state, progress, count) for state, progress in models]
    requests = [_next_request(generator, None) for generator in generators]
    while priorities := {
        idx: _request_priority(request)
        for idx, request in enumerate(requests)
        if request
    }:
        scheduled = [
            idx
            for idx, priority in priorities.items()
            if priority == min(priorities.values())
        ]
        for idx, result in zip(
            scheduled, scan([(models[idx][0], requests[idx]) for idx in scheduled])
        ):
            requests[idx] = _next_request(generators[idx], result)


def _request_priority(request: BlockRequest) -> int:
    """Return the scheduling order: level histograms first, then leaf sums, then the next tree's root."""
    return (
        0
        if isinstance(request, HistogramRequest)
        else 2 if request is _NEXT_ROOT else 1
    )


def _grow_trees(
    state: BoostingState, progress: TrainingProgress, count: int
) -> Generator[BlockRequest, list[np.ndarray], None]:
    """Add up to ``count`` trees. The scan that builds a root histogram also computes the loss of the trees so far."""
    spec = state.learner
    params = state.learner.settings
    tree_module = get_tree_module(params)
    early_stopping = params.patience and spec.held_out is not None
    if progress.n_grown < 0:
        state.trees.append(
            tree_module.constant((yield methodcaller("leaf_sums", symmetric.Tree())))
        )
        progress.n_grown = 0

    last_tree_no = progress.n_grown + count
    while True:
        (loss_sums, n_rows), root_histogram = yield _NEXT_ROOT
        if len(progress.training_losses) < progress.n_grown:
            progress.training_losses.append(float(loss_sums[0] / n_rows[0]))
            progress.held_out_losses += (
                [float(loss_sums[1] / n_rows[1])] if early_stopping else []
            )
        should_stop_early = (
            bool(early_stopping)
            and progress.n_grown - progress.n_kept >= params.patience
        )
        progress.finished = should_stop_early or progress.n_grown >= params.trees
        if progress.finished or progress.n_grown == last_tree_no:
            return
        state.trees.append(
            (
                yield from tree_module.grow(
                    root_histogram, spec.layout_of(progress.n_grown + 1), params
                )
            )
        )
        progress.n_grown += 1


def _next_request(
    generator: Generator, result: list[np.ndarray] | None
) -> BlockRequest | None:
    try:
        return generator.send(result)
    except StopIteration:
        return None


def _get_trees_per_checkpoint(blocks: DataFrame, default: int) -> int:
    return int(blocks.sparkSession.conf.get(TREES_PER_CHECKPOINT_SETTING, str(default)))
