"""Distributed boosting: each pass over the cached blocks completes one tree for every unfinished fit.

Training takes hundreds of short passes over blocks that are opaque to Catalyst, and planning a query for
each would cost more than the pass itself. Like MLlib's trainers, this one therefore iterates on a cached RDD,
and selects splits on the executors that aggregate a fit's sums. Only trees and losses return to the driver.

When even the overhead of a job exceeds the cost of a pass, the tasks of one barrier stage keep their blocks in
memory and run all passes for a cache version in lockstep. If that stage fails, its passes are rerun as regular
jobs, which produce identical trees.
"""

import copy
import gc
import logging
import math
import pickle
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark import RDD, Broadcast, StorageLevel, TaskContext

from forecourt.models.lockstep import BarrierTask, run_barrier_stage
from forecourt.models.trees import (
    Block,
    TreeGrower,
    TreeUpdate,
    ResidentBlock,
    Sums,
    Tree,
)
from forecourt.sources import files

# Approximate limits per block: BLOCK_ROWS rows and MAX_SCORES_PER_BLOCK scores (one per row and class).
BLOCK_ROWS = 1 << 16
MAX_SCORES_PER_BLOCK = 1 << 22
# A reducer merges the sums of at most FAN_IN tasks. Up to MAX_COLLECTED_SUMS are collected to the driver
# to avoid a shuffle, provided that their total size over all passes cannot exceed MAX_COLLECTED_BYTES.
FAN_IN = 32
MAX_COLLECTED_SUMS = 8
MAX_COLLECTED_BYTES = 32 << 20
# How often the cached scores are refreshed (in trees) and checkpointed (in cache versions).
TREES_PER_VERSION = 12
VERSIONS_PER_CHECKPOINT = 5
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_log = logging.getLogger(__name__)


class EncodedRows(NamedTuple):
    """A batch of patterns (distinct rows): their hash keys, bin indices per column and ad counts per fold."""

    keys: np.ndarray
    bins: Mapping[str, np.ndarray]
    per_fold: np.ndarray


@dataclass(eq=False)
class Fit:
    """Training state of one model, with ``fold`` held out. The fit is active until it has recorded ``goal`` losses.

    It then pauses until ``goal`` is raised, or set to 0 to end it. Only a fit with no held-out fold retains its
    ``trees``. ``recent`` holds the completed trees that have not yet been applied to the cached scores.
    """

    target: str
    inputs: Sequence[str]
    grower: TreeGrower
    fold: int | None
    goal: int = 0
    growing: list[Tree] = field(init=False)
    recent: list[Tree] = field(default_factory=list)
    trees: list[Tree] = field(default_factory=list)
    # Held-out log loss and held-out row count after each tree.
    losses: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self):
        self.growing = [self.grower.seedling(0)]

    @property
    def unfinished(self) -> bool:
        return len(self.losses) < self.goal

    def advance(self, loss: np.ndarray, updated_trees: Sequence[Tree]) -> None:
        """Record the result of a pass: the loss of the completed trees and the new state of the growing ones."""
        if self.growing[0].number:
            self.losses.append(loss)
        self.growing = [
            *(tree for tree in updated_trees if tree.leaves is None),
            self.grower.seedling(updated_trees[-1].number + 1),
        ]
        finished = [tree for tree in updated_trees if tree.leaves is not None]
        self.recent = self.recent + finished
        if self.fold is None:
            self.trees += finished

    def without_history(self) -> "Fit":
        """Return a copy that trains identically but is small enough to serialize with every job."""
        fit_copy = copy.copy(self)
        fit_copy.goal, fit_copy.trees, fit_copy.losses = (
            self.goal - len(self.losses),
            [],
            [],
        )
        return fit_copy


_Progress = Mapping[int, tuple[TreeGrower, Sequence[Tree], Sequence[Tree]]]
# The result of one pass for one fit: (fit ID, loss, tree update).
_Step = tuple[int, np.ndarray, TreeUpdate]


def _get_active_progress(
    fits: Iterable[tuple[int, Fit]], most_recent: int
) -> _Progress:
    """Return the state, by fit ID, of each unfinished fit that is not yet due for a new cache version."""
    return {
        fit_id: (fit.grower, fit.recent, fit.growing)
        for fit_id, fit in fits
        if fit.unfinished and len(fit.recent) < most_recent
    }


@cache
def _prepare_worker() -> None:
    """Avoid two overheads that would otherwise cost a short task as much as its actual work.

    Freezing the GC excludes imported modules from the collection after each task. Allocating and freeing one
    large array makes the C allocator reuse memory for smaller ones instead of requesting it from the OS each time.
    """
    if TaskContext.get():
        gc.freeze()
        np.empty(30 << 20, np.uint8)


def _split_into_blocks(
    fits: Sequence[Fit], block_rows: int, rows: EncodedRows
) -> Iterator[tuple[int, Block]]:
    for fit_id, fit in enumerate(fits):
        bins = np.stack([rows.bins[name] for name in fit.inputs])
        labels = rows.bins[fit.target] - 1
        max_rows = min(block_rows, MAX_SCORES_PER_BLOCK // fit.grower.classes + 1)
        for idx in np.array_split(
            np.arange(len(labels)), math.ceil(len(labels) / max_rows)
        ):
            yield fit_id, fit.grower.new_block(
                rows.keys[idx],
                bins.take(idx, 1),
                labels[idx],
                rows.per_fold[idx],
                fit.fold,
            )


def _apply_recent_trees(
    news: Broadcast, blocks: Iterable[tuple[int, Block]]
) -> Iterator[tuple[int, Block]]:
    _prepare_worker()
    for fit_id, block in blocks:
        if fit_id in news.value:
            grower, recent_trees = news.value[fit_id]
            yield fit_id, (
                grower.with_trees(block, recent_trees) if recent_trees else block
            )


def _sum_by_fit(parts: Iterable[tuple[int, Sums]]) -> Iterable[tuple[int, Sums]]:
    _prepare_worker()
    totals = {}
    for fit_id, sums in parts:
        totals[fit_id] = totals[fit_id].plus(sums) if fit_id in totals else sums
    return totals.items()


def _compute_sums(
    progress: _Progress, blocks: Iterable[tuple[int, Block]]
) -> Iterable[tuple[int, Sums]]:
    def iter_block_sums() -> Iterator[tuple[int, Sums]]:
        for fit_id, block in blocks:
            if fit_id in progress:
                grower, recent_trees, growing_trees = progress[fit_id]
                yield fit_id, grower.measure(block, recent_trees, growing_trees)

    return _sum_by_fit(iter_block_sums())


def _compute_resident_sums(
    progress: _Progress, resident_blocks: Iterable[tuple[int, ResidentBlock]]
) -> Iterator[tuple[int, Sums]]:
    for fit_id, block in resident_blocks:
        if fit_id in progress:
            _, recent_trees, growing_trees = progress[fit_id]
            block.count(recent_trees)
            yield fit_id, block.measure(recent_trees, growing_trees)


def _key_by_bundle(
    bundles: int, task: int, sums: Iterable[tuple[int, Sums]]
) -> Iterator[tuple[int, tuple[int, Sums]]]:
    return ((task % bundles, fit_sums) for fit_sums in sums)


def _compute_growth_steps(
    growers: Mapping[int, TreeGrower], parts: Iterable[tuple[int, Sums]]
) -> Iterator[_Step]:
    return (
        (fit_id, sums.loss, growers[fit_id].growth(sums))
        for fit_id, sums in _sum_by_fit(parts)
    )


def _serialize_steps(steps: Iterable[_Step]) -> list[bytes]:
    """Pickle and compress a task's ``steps`` into one payload.

    Splits compress well: each has one bit per bin of the largest predictor, and nearly all bits are equal.
    """
    return [zlib.compress(pickle.dumps(list(steps), pickle.HIGHEST_PROTOCOL), 1)]


def _deserialize_steps(payloads: Iterable[bytes]) -> list[_Step]:
    return [
        step for payload in payloads for step in pickle.loads(zlib.decompress(payload))
    ]


def _can_collect(tasks: int, growers: Sequence[TreeGrower]) -> bool:
    return (
        tasks * len(growers) <= MAX_COLLECTED_SUMS
        and tasks * sum(grower.most_summed_bytes for grower in growers)
        <= MAX_COLLECTED_BYTES
    )


def _one_pass(blocks: RDD, tasks: int, progress: _Progress) -> list[_Step]:
    """Run one pass and return each fit's loss and tree update.

    Each task pre-aggregates its blocks, so the data transferred scales with the task count, not the row count.
    """
    sums = blocks.mapPartitions(partial(_compute_sums, progress))
    growers = {fit_id: grower for fit_id, (grower, _, _) in progress.items()}
    if _can_collect(tasks, list(growers.values())):
        return list(_compute_growth_steps(growers, sums.collect()))
    num_partitions = tasks
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        shuffled_sums = sums.mapPartitionsWithIndex(
            partial(_key_by_bundle, num_partitions)
        ).partitionBy(num_partitions, int)
        sums = shuffled_sums.values().mapPartitions(_sum_by_fit)
    sums_by_fit = sums.partitionBy(min(len(progress), tasks), list(progress).index)
    serialized_steps = sums_by_fit.mapPartitions(
        lambda parts: _serialize_steps(_compute_growth_steps(growers, parts))
    )
    try:
        return _deserialize_steps(serialized_steps.collect())
    finally:
        serialized_steps.cleanShuffleDependencies()


def _run_barrier_passes(
    fits: Mapping[int, Fit],
    most_recent: int,
    member: BarrierTask,
    blocks: Iterable[tuple[int, Block]],
) -> Iterator[_Step]:
    """Run one barrier task's share of the passes for a cache version.

    Each fit is assigned an owner task, which aggregates its sums and selects its splits.
    """
    resident_blocks = [
        (fit_id, ResidentBlock(fits[fit_id].grower, block))
        for fit_id, block in blocks
        if fit_id in fits
    ]
    owner_ranks = {fit_id: index % member.size for index, fit_id in enumerate(fits)}
    peer_ranks, iteration = [
        rank for rank in range(member.size) if rank != member.rank
    ], 0
    while progress := _get_active_progress(fits.items(), most_recent):
        sums, iteration = (
            dict(_sum_by_fit(_compute_resident_sums(progress, resident_blocks))),
            iteration + 1,
        )
        remote_fit_ids = [
            fit_id for fit_id in progress if owner_ranks[fit_id] != member.rank
        ]
        for fit_id in remote_fit_ids:
            member.post(f"sums-{iteration}-{fit_id}-{member.rank}", sums.get(fit_id))
        for fit_id in [fit_id for fit_id in progress if fit_id not in remote_fit_ids]:
            parts = [
                sums.get(fit_id),
                *(
                    member.wait_for(f"sums-{iteration}-{fit_id}-{rank}")
                    for rank in peer_ranks
                ),
            ]
            fit = fits[fit_id]
            partial_sums = [(fit_id, part) for part in parts if part is not None]
            _, loss, update = next(
                _compute_growth_steps({fit_id: fit.grower}, partial_sums)
            )
            member.post(f"trees-{iteration}-{fit_id}", (loss, update))
            fit.advance(loss, update.applied(fit.growing))
            yield fit_id, loss, update
        for fit_id in remote_fit_ids:
            loss, update = member.wait_for(f"trees-{iteration}-{fit_id}")
            fits[fit_id].advance(loss, update.applied(fits[fit_id].growing))


def _passes_in_step(
    blocks: RDD, tasks: int, fits: Mapping[int, Fit], shared: Path
) -> list[_Step]:
    """Run all passes for one cache version in a single barrier job. Each fit's steps are returned in order."""
    run_passes = partial(_run_barrier_passes, fits, TREES_PER_VERSION)
    return _deserialize_steps(
        run_barrier_stage(
            blocks,
            tasks,
            shared,
            lambda member, partition: _serialize_steps(run_passes(member, partition)),
        )
    )


class FitGroup:
    """A group of fits that are trained together, and their cached blocks on the executors.

    With a mounted ``shared`` directory, training runs one job per cache version; otherwise, one job per pass.
    """

    def __init__(
        self, encoded_rdd: RDD, fits: Sequence[Fit], shared: Path | None = None
    ):
        self._fits = fits
        self._tasks = encoded_rdd.getNumPartitions()
        self._shared = shared
        # Cache versions of the blocks, starting at the latest checkpoint. The next pass materializes the last one.
        self._versions = [
            encoded_rdd.flatMap(partial(_split_into_blocks, fits, BLOCK_ROWS)).persist(
                _STORAGE_LEVEL
            )
        ]
        self._versions[0].checkpoint()

    def _steps(self, progress: _Progress) -> list[_Step]:
        if self._shared:
            fits = {fit_id: self._fits[fit_id].without_history() for fit_id in progress}
            try:
                return _passes_in_step(
                    self._versions[-1], self._tasks, fits, self._shared
                )
            except Py4JJavaError as error:
                _log.warning(
                    "a barrier stage failed, so its lane goes on with a job per pass: %s",
                    error,
                )
                self._shared = None
        return _one_pass(self._versions[-1], self._tasks, progress)

    def _pass(self) -> bool:
        """Run at least one pass for the fits still active on this cache version. Return False if there are none."""
        progress = _get_active_progress(enumerate(self._fits), TREES_PER_VERSION)
        for fit_id, loss, update in self._steps(progress) if progress else []:
            self._fits[fit_id].advance(loss, update.applied(self._fits[fit_id].growing))
        return bool(progress)

    def _pass_on_new_version(self) -> None:
        """Apply the recent trees to the cached scores, drop the blocks of ended fits, and run a pass on the result."""
        previous_rdd = self._versions[-1]
        updates = {
            fit_id: (fit.grower, fit.recent)
            for fit_id, fit in enumerate(self._fits)
            if fit.goal
        }
        updated_rdd = previous_rdd.mapPartitions(
            partial(_apply_recent_trees, previous_rdd.context.broadcast(updates))
        ).persist(_STORAGE_LEVEL)
        self._versions.append(updated_rdd)
        if should_checkpoint := len(self._versions) > VERSIONS_PER_CHECKPOINT:
            updated_rdd.checkpoint()
        for fit in self._fits:
            fit.recent = []
        self._pass()
        previous_rdd.unpersist()
        if should_checkpoint:
            files.remove_checkpoint(self._versions[0])
            self._versions = [updated_rdd]

    def advance(self) -> None:
        """Run passes until each fit has reached its goal or is due for a new cache version."""
        if any(
            fit.unfinished and 2 * len(fit.recent) > TREES_PER_VERSION
            for fit in self._fits
        ):
            self._pass_on_new_version()
        while self._pass():
            pass

    def release(self) -> None:
        """Unpersist the cached blocks and delete their checkpoints."""
        for version in self._versions:
            files.remove_checkpoint(version.unpersist())
