"""Iterative training as repeated aggregations over cached partitions, shared by many models.

Boosting needs a pass over the data for every level of every tree, and tuning multiplies that by the number of folds
and hyperparameter settings. Here a batch of models trains in lockstep and needs only as many Spark jobs as its longest
fit. Rows stay on the executors; the driver receives only aggregates whose size depends on the model, such as
histograms.

This is the only module that uses the RDD API. Planning a DataFrame query takes longer than running such a pass, and a
fit makes about a thousand passes.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Generator, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from tabulark.functions.randomness import seeded_uniform
from tabulark.functions.vectors import point, to_matrix
from tabulark.ml import kernels
from tabulark.ml.kernels import RowBlock
from tabulark.ml.layout import repartition_deterministically
from tabulark.ml.learner import Predictor, Trial
from tabulark.sources.files import delete_checkpoint
from tabulark.workspace import get_shared_dir

# Takes a block's rows and a model's per-row state for that block. A measure returns a partial aggregate that is
# summed across partitions; an update returns the new state.
BlockFunction = Callable[[Any, Any], Any]
# A generator that yields the measures to compute next, receives their sums, and returns the fitted model.
Trainer = Generator[Sequence[BlockFunction], Sequence[Any], Predictor]

# Python tasks have a much higher startup cost than JVM tasks, so use fewer partitions for the same row count.
_ROW_COST = 0.05
_MERGE_FAN_IN = 32
# Tasks process rows in blocks to bound memory use and keep arrays in the CPU cache.
_BLOCK_ROWS = 50_000
_MAX_PENDING_UPDATES = 12
_MAX_PENDING_ROW_UPDATES = 400_000
# Fixed overhead of an update, expressed as an equivalent number of rows.
_UPDATE_OVERHEAD_ROWS = 8_000
_GENERATIONS_PER_CHECKPOINT = 8
# Caching a generation copies every row, so it only pays off after several updates, regardless of the row count.
_MIN_PENDING_UPDATES = 4
# Blocks are already pickled. A serialised storage level would also compress them and decompress them on every pass.
_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER


@dataclass
class _FitState:
    held_out: int
    trainer: Trainer | None = None
    measures: Sequence[BlockFunction] = ()
    updates: list[BlockFunction] = field(default_factory=list)


def train_in_lockstep(
    df: DataFrame,
    trials: Sequence[Trial],
    prepare: Callable[[RowBlock, int], Any],
    start: Callable[[Trial, Callable[[BlockFunction], None]], Trainer],
) -> list[Predictor]:
    """Run one trainer per trial to completion and return the models in trial order.

    ``prepare`` converts a block into the training input for the trials of a given held-out fold. ``start`` creates a
    trial's trainer, and receives the callback that the trainer uses to submit updates.
    """
    fits = {fit_id: _FitState(trial.held_out) for fit_id, trial in enumerate(trials)}
    for fit, trial in zip(fits.values(), trials):
        fit.trainer = start(trial, fit.updates.append)
        fit.measures = next(fit.trainer)
    models = {}
    data = _TrainingData(df, trials, prepare)
    try:
        while fits:
            for fit_id, sums in data.measure(fits).items():
                try:
                    fits[fit_id].measures = fits[fit_id].trainer.send(sums)
                except StopIteration as stop:
                    models[fit_id] = stop.value
                    del fits[fit_id]
    finally:
        data.release()
    return [models[fit_id] for fit_id in range(len(trials))]


class _TrainingData:
    """Caches the prepared rows of each fold and the state of each fit, per partition.

    Pending updates are replayed on every pass until that costs more than caching a new RDD generation with them
    applied. Each generation can be recomputed from the previous one, and periodic checkpoints truncate the lineage.
    """

    def __init__(
        self,
        df: DataFrame,
        trials: Sequence[Trial],
        prepare: Callable[[RowBlock, int], Any],
    ) -> None:
        self._spark = df.sparkSession
        get_shared_dir(self._spark)
        learner = trials[0].learner
        folds = {trial.held_out for trial in trials}
        row_count = df.count()
        cores = self._spark.sparkContext.defaultParallelism
        partitioned_df = repartition_deterministically(
            df, learner.row_id, row_count, len(trials) * _ROW_COST, cores
        ).select(
            point(learner.features),
            learner.label,
            "fold",
            seeded_uniform("training", learner.seed, learner.row_id),
        )
        serialize = partial(_serialize_blocks, len(learner.features), _BLOCK_ROWS)
        blocks = (
            partitioned_df.toDF(*RowBlock._fields)
            .mapInArrow(serialize, "block binary")
            .rdd
        )
        self._tasks = blocks.getNumPartitions()
        self._update_cost = row_count / max(self._tasks, 1) + _UPDATE_OVERHEAD_ROWS
        self._generations = 0
        self._cached = [
            blocks.map(partial(kernels.unpack, prepare, folds)).persist(_STORAGE)
        ]
        self._checkpointed: list[RDD] = []

    def measure(self, fits: dict[int, _FitState]) -> dict[int, list]:
        pending_counts = [len(fit.updates) for fit in fits.values()]
        is_replay_costly = (
            sum(pending_counts) * self._update_cost > _MAX_PENDING_ROW_UPDATES
        )
        if max(pending_counts) > _MAX_PENDING_UPDATES or (
            is_replay_costly and max(pending_counts) >= _MIN_PENDING_UPDATES
        ):
            self._apply_updates(fits)
        work = {
            fit_id: (fit.held_out, fit.updates, fit.measures)
            for fit_id, fit in fits.items()
        }
        partial_sums = self._cached[-1].mapPartitions(partial(kernels.measure, work))
        if self._tasks > _MERGE_FAN_IN:
            sums = partial_sums.treeReduce(
                kernels.add, math.ceil(math.log(self._tasks, _MERGE_FAN_IN))
            )
        else:
            sums = partial_sums.reduce(kernels.add)
        self.release(keep=1)
        return sums

    def release(self, keep: int = 0) -> None:
        """Unpersist this run's cached RDDs and delete its checkpoints, except for the latest ``keep`` of each."""
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._checkpointed) > keep:
            delete_checkpoint(self._spark, self._checkpointed.pop(0))

    def _apply_updates(self, fits: dict[int, _FitState]) -> None:
        work = {
            fit_id: (fit.held_out, list(fit.updates)) for fit_id, fit in fits.items()
        }
        generation = (
            self._cached[-1].map(partial(kernels.advance, work)).persist(_STORAGE)
        )
        if self._generations % _GENERATIONS_PER_CHECKPOINT == 0:
            generation.checkpoint()
            self._checkpointed.append(generation)
        self._generations += 1
        self._cached.append(generation)
        for fit in fits.values():
            fit.updates.clear()


def _serialize_blocks(
    width: int, block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch(batches, block_rows):
        points, *other_columns = table.columns
        block = RowBlock(
            to_matrix(points, width), *[column.to_numpy() for column in other_columns]
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``size`` rows. The last table may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) > size:
            table = pa.Table.from_batches(buffer)
            yield table[:size]
            buffer = table[size:].to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)
