"""Train and cross-validate multiclass gradient-boosted trees on Spark in shared passes over the data.

MLlib's boosting is binary only, cannot report a multiclass loss and cannot resume training, so one model per
class, fold and target would take hundreds of thousands of jobs here. This trainer uses the same steps
regardless of table size:

1. Identical training rows are aggregated into one weighted *pattern*. The features are categorical, so this
   table is far smaller than the ads table, and a frequently listed vehicle takes only one row.
2. Each model consists of several *fits*: one on all rows, and one per held-out fold. Patterns are hash-partitioned
   across at least two tasks, which cache them as *blocks* of bounded size.
3. In each pass, tasks sum gradient histograms over their blocks. Histogram size depends only on the
   models. One pass completes a tree for every unfinished target, regardless of its settings.
4. Fits are assigned round-robin to a few *fit groups* that run their passes independently, so some compute
   histograms while others wait for splits. A group whose rows fit in task memory runs a dozen passes in one
   barrier stage. Models that do not all fit in memory together are trained in sequential *waves*. If a single
   model is too large, its fits alternate, one barrier stage at a time.
5. Every few trees, the cached scores are updated and the groups synchronize. Scores are checkpointed
   periodically to limit recomputation after an executor is lost.
6. A model stops early when its mean validation loss has not improved for ``patience`` rounds. The full-data fit
   lags behind the fold fits and only grows to the best number of trees.

Sums are exact, so the trees do not depend on the partitioning or on which models are trained together.
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_if, lit, pmod, xxhash64

from forecourt.features import Predictors
from forecourt.models.boosted_model import BoostedModel, Models
from forecourt.models.lockstep import barrier_slots, get_shared_scratch_dir
from forecourt.models.passes import BLOCK_ROWS, EncodedRows, Fit, FitGroup
from forecourt.models.trees import BoostingConfig, TreeGrower
from forecourt.models.vocabulary import Vocabulary, build_vocabulary
from forecourt.runtime import materialize, prepare_rdd_jobs, run_concurrently

MIN_TASKS = 2
MAX_LANES = 6
# Cost is measured in class scores. _COST_PER_ROW is the per-row overhead, and TASK_WORK is the target cost per task.
_COST_PER_ROW = 150
TASK_WORK = 1_600_000
# A fit group uses barrier execution if it needs at most MAX_BARRIER_TASKS tasks and each task's rows fit in
# MAX_HELD_WORK (256 MiB, also measured in class scores). _ROW_SIZE is the per-row memory overhead in the same unit.
MAX_BARRIER_TASKS = 16
MAX_HELD_WORK = 1 << 26
_ROW_SIZE = 22


class ModelSpec(NamedTuple):
    """The target, input columns and hyperparameters of a model to train."""

    target: str
    inputs: Sequence[str]
    settings: BoostingConfig = BoostingConfig()


def count_patterns(
    cases: DataFrame, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Group ``cases`` by all columns except ``row_id``, adding a total count (``weight``) and ``per_fold`` counts."""
    fold = pmod(xxhash64("row_id", lit(settings.seed)), lit(settings.folds))
    fold_counts = array(
        *[count_if(fold == fold_id) for fold_id in range(settings.folds)]
    )
    patterns = cases.groupBy(*cases.drop("row_id").columns)
    return materialize(
        patterns.agg(count("*").alias("weight"), fold_counts.alias("per_fold"))
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive small batches into batches of up to ``BLOCK_ROWS`` rows."""
    pending = []
    for batch in filter(len, batches):
        if pending and sum(map(len, pending)) + len(batch) > BLOCK_ROWS:
            yield from pa.Table.from_batches(pending).combine_chunks().to_batches()
            pending = []
        pending.append(batch)
    if pending:
        yield from pa.Table.from_batches(pending).combine_chunks().to_batches()


def _encode_patterns(
    patterns: DataFrame, vocabulary: Vocabulary, num_tasks: int
) -> RDD:
    """Encode the patterns as ``EncodedRows``, hash-partitioned for the training passes."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            bins = {
                name: vocabulary.bins(name, batch[name]).astype(np.int32)
                for name in vocabulary.values
            }
            fold_counts = np.asarray(batch["per_fold"].flatten()).reshape(
                len(batch), -1
            )
            encoded = EncodedRows(
                np.asarray(batch["key"]).view(np.uint64), bins, fold_counts
            )
            yield pa.record_batch({"rows": [pickle.dumps(encoded)]})

    keyed = patterns.withColumn("key", xxhash64(*vocabulary.values))
    partitioned = keyed.repartitionById(
        num_tasks, pmod("key", lit(num_tasks)).cast("int")
    )
    return partitioned.mapInArrow(encode_partition, "rows binary").rdd.map(
        lambda row: pickle.loads(row.rows)
    )


def _estimate_cost(
    rows: int, fits: Sequence[Fit], row_overhead: int = _COST_PER_ROW
) -> int:
    return sum(rows * (fit.grower.classes + row_overhead) for fit in fits)


def _plan_concurrent_layout(
    rows: int, fits: Sequence[Fit], slots: int
) -> tuple[int, int] | None:
    """Return the (groups, tasks per group) that minimize peak task cost, or None if slots or memory are insufficient."""

    def max_task_cost(
        layout: tuple[int, int], row_overhead: int = _COST_PER_ROW
    ) -> float:
        num_groups, num_tasks = layout
        return (
            max(
                _estimate_cost(rows, fits[i::num_groups], row_overhead)
                for i in range(num_groups)
            )
            / num_tasks
        )

    target_tasks = math.ceil(_estimate_cost(rows, fits) / TASK_WORK)
    max_groups = max(
        min(math.ceil(target_tasks / MIN_TASKS), MAX_LANES, slots // MIN_TASKS), 1
    )
    layouts = [
        (
            num_groups,
            max(
                min(
                    math.ceil(target_tasks / num_groups),
                    slots // num_groups,
                    MAX_BARRIER_TASKS,
                ),
                MIN_TASKS,
            ),
        )
        for num_groups in range(max_groups, 0, -1)
    ]
    best_layout = min(layouts, key=max_task_cost)
    return (
        best_layout
        if MIN_TASKS <= slots and max_task_cost(best_layout, _ROW_SIZE) <= MAX_HELD_WORK
        else None
    )


def _plan_sequential_layout(
    rows: int, fits: Sequence[Fit], slots: int
) -> tuple[int, int] | None:
    """Plan one group per fit, using the smallest equal share of ``slots`` that holds its rows, or return None.

    These groups have more tasks in total than there are cores, so Spark starts one group's stage as another's ends.
    """
    max_fit_size = max(_estimate_cost(rows, [fit], _ROW_SIZE) for fit in fits)
    for concurrency in range(len(fits), 0, -1):
        num_tasks = min(slots // concurrency, MAX_BARRIER_TASKS)
        if (
            num_tasks >= MIN_TASKS
            and len(fits) % concurrency == 0
            and max_fit_size <= num_tasks * MAX_HELD_WORK
        ):
            return len(fits), num_tasks
    return None


def _assign_fit_groups(
    patterns: DataFrame, rows: int, vocabulary: Vocabulary, fits: Sequence[Fit]
) -> list[FitGroup]:
    """Assign the fits to groups round-robin.

    Barrier tasks need one core each. Regular tasks are oversubscribed by up to 1.5x, since not all groups
    compute histograms at the same time.
    """
    spark = patterns.sparkSession
    shared_dir, slots = get_shared_scratch_dir(spark), barrier_slots(spark)
    layout = _plan_concurrent_layout(rows, fits, slots) or _plan_sequential_layout(
        rows, fits, slots
    )
    if shared_dir and layout:
        num_groups, num_tasks = layout
    else:
        target_tasks = math.ceil(_estimate_cost(rows, fits) / TASK_WORK)
        shared_dir, num_groups = None, min(
            math.ceil(target_tasks / MIN_TASKS), MAX_LANES
        )
        num_tasks = max(
            math.ceil(
                min(target_tasks, 1.5 * spark.sparkContext.defaultParallelism)
                / num_groups
            ),
            MIN_TASKS,
        )
    encoded_rdd = _encode_patterns(patterns, vocabulary, num_tasks)
    return [
        FitGroup(encoded_rdd, fits[i::num_groups], shared_dir)
        for i in range(num_groups)
    ]


def early_stopping_round(losses: list[float], settings: BoostingConfig) -> int:
    """Return the round at which training stops unless a later round improves on the best of ``losses``."""
    best_round = 1
    for round_no, loss in enumerate(losses, start=1):
        if round_no <= best_round + settings.patience and loss < losses[best_round - 1]:
            best_round = round_no
    return min(best_round + settings.patience, settings.max_rounds)


class _RoundSearch:
    """Tracks the fits of one model spec and selects the number of boosting rounds by cross-validation."""

    def __init__(self, spec: ModelSpec, vocabulary: Vocabulary):
        self._recipe, self._vocabulary = spec, vocabulary
        target, inputs, settings = spec
        bin_counts = tuple(len(vocabulary.values[name]) + 1 for name in inputs)
        grower = TreeGrower(
            settings,
            len(vocabulary.values[target]),
            bin_counts,
            tuple(map(vocabulary.is_ordered, inputs)),
        )
        folds = [None, *range(settings.folds)] if grower.classes > 1 else []
        self.fits = [Fit(target, inputs, grower, fold) for fold in folds]
        self._losses = []

    def extend(self) -> None:
        """Set each fit's goal to the round it must reach regardless of future losses, so no tree is wasted."""
        if not self.fits:
            return
        full_fit, *fold_fits = self.fits
        for fold_losses in zip(*(fit.losses[len(self._losses) :] for fit in fold_fits)):
            self._losses.append(
                float(
                    np.mean(
                        [loss / num_rows for loss, num_rows in fold_losses if num_rows]
                    )
                )
            )
        full_fit.goal = int(np.argmin(self._losses or [0])) + 1
        for fit in fold_fits:
            fit.goal = early_stopping_round(self._losses, self._recipe.settings)
        if not any(fit.unfinished for fit in self.fits):
            for fit in self.fits:
                fit.goal = 0

    def model(self) -> BoostedModel:
        trees = self.fits[0].trees[: np.argmin(self._losses) + 1] if self.fits else []
        return BoostedModel(
            self._recipe.target,
            self._recipe.inputs,
            self._vocabulary,
            trees,
            self._losses,
        )


def _plan_waves(
    searches: Sequence[_RoundSearch], rows: int, slots: int
) -> list[list[_RoundSearch]]:
    """Pack ``searches`` into waves that fit in barrier task memory, either together or one fit at a time.

    Searches that are too large for barrier execution share one final wave.
    """

    def fits_in_memory(*wave: _RoundSearch) -> bool:
        return (
            _plan_concurrent_layout(
                rows, [fit for search in wave for fit in search.fits], slots
            )
            is not None
        )

    waves, oversized = [], []
    for search in searches:
        if not fits_in_memory(search) and not _plan_sequential_layout(
            rows, search.fits, slots
        ):
            oversized.append(search)
        elif wave := next(
            (wave for wave in waves if fits_in_memory(*wave, search)), None
        ):
            wave.append(search)
        else:
            waves.append([search])
    return [wave for wave in (*waves, oversized) if wave]


def _train_wave(
    patterns: DataFrame,
    rows: int,
    vocabulary: Vocabulary,
    searches: Sequence[_RoundSearch],
) -> None:
    fits = [fit for search in searches for fit in search.fits]
    fit_groups = _assign_fit_groups(patterns, rows, vocabulary, fits)
    try:
        while True:
            for search in searches:
                search.extend()
            if not any(fit.unfinished for fit in fits):
                return
            run_concurrently(
                patterns.sparkSession, *(group.advance for group in fit_groups)
            )
    finally:
        for group in fit_groups:
            group.release()


def train_model_specs(
    patterns: DataFrame, specs: Sequence[ModelSpec]
) -> list[BoostedModel]:
    """Train all ``specs`` in shared passes. Their folds and seed must match those passed to ``count_patterns``."""
    spark = patterns.sparkSession
    prepare_rdd_jobs(spark)
    columns = patterns.drop("weight", "per_fold").columns
    vocabulary, num_rows = run_concurrently(
        spark, lambda: build_vocabulary(patterns, columns), patterns.count
    )
    searches = [_RoundSearch(spec, vocabulary) for spec in specs]
    slots = barrier_slots(spark) if get_shared_scratch_dir(spark) else 0
    for wave in _plan_waves(
        [search for search in searches if search.fits], num_rows, slots
    ):
        _train_wave(patterns, num_rows, vocabulary, wave)
    return [search.model() for search in searches]


def train_on_patterns(
    patterns: DataFrame,
    predictors: Predictors,
    settings: BoostingConfig = BoostingConfig(),
) -> Models:
    """Train like ``train_boosted`` on cases already aggregated by ``count_patterns`` with the same ``settings``."""
    specs = [
        ModelSpec(target, inputs, settings) for target, inputs in predictors.items()
    ]
    return dict(zip(predictors, train_model_specs(patterns, specs)))


def train_boosted(
    cases: DataFrame,
    predictors: Predictors,
    settings: BoostingConfig = BoostingConfig(),
) -> Models:
    """Train one model per target in ``predictors`` on all ``cases``.

    ``cases`` must contain only ``row_id`` and categorical columns (string or integer), with no null targets.
    A target with fewer than two classes gets a model without trees.
    """
    return train_on_patterns(count_patterns(cases, settings), predictors, settings)
