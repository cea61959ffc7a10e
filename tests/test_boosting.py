"""Tests for boosted trees: learning a synthetic signal, early stopping, and invariance to partitioning."""

import math
import pickle
import random
import tracemalloc
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD, TaskContext

from forecourt.models import boosting, lockstep, passes, trees
from forecourt.models.boosted_model import feature_importance, load_models, save_models
from forecourt.models.boosting import (
    ModelSpec,
    count_patterns,
    early_stopping_round,
    train_boosted,
    train_model_specs,
)
from forecourt.models.histograms import Histograms, bundle_predictors
from forecourt.models.trees import BoostingConfig, TreeGrower, Tree, route, sample_rows
from forecourt.runtime import create_local_table

SCHEMA = "row_id bigint, model string, year int, noise string, shape string, age string"
TASKS = {"shape": ("model", "year", "noise"), "age": ("model", "year", "noise")}


def generate_labelled_rows(count, seed):
    """Generate rows where model determines shape and year determines age, each with 20% label noise."""
    rng, rows = random.Random(seed), []
    for row_id in range(count):
        model = rng.choice([0, rng.randrange(40), rng.randrange(40)])
        year = rng.randrange(1990, 2020, 2)
        shape = model * 7 % 9 if rng.random() < 0.8 else rng.randrange(9)
        is_old = (year < 2005) == (rng.random() < 0.8)
        rows.append(
            (
                row_id,
                f"model {model}",
                year,
                rng.choice("ab"),
                f"shape {shape}",
                "old" if is_old else "new",
            )
        )
    return rows


def batch(rows):
    return pa.record_batch(
        list(map(pa.array, zip(*rows))),
        [column.split()[0] for column in SCHEMA.split(", ")],
    )


@pytest.fixture(scope="module")
def cases(spark):
    return create_local_table(spark, generate_labelled_rows(3000, seed=1), SCHEMA)


@pytest.fixture(scope="module")
def models(cases):
    return train_boosted(cases, TASKS)


@pytest.mark.parametrize("target", TASKS)
def test_holdout_accuracy_is_near_optimal(models, target):
    holdout = batch(generate_labelled_rows(4000, seed=2))
    assert (
        np.mean(np.array(models[target].predict(holdout)) == np.array(holdout[target]))
        > 0.78
    )


@pytest.mark.parametrize("target", TASKS)
def test_model_is_truncated_at_lowest_cross_validation_loss(models, target):
    model = models[target]
    assert len(model.trees) == np.argmin(model.losses) + 1
    assert len(model.losses) == len(model.trees) + 50
    assert 0 < min(model.losses) < model.losses[0] < math.log(len(model.classes)) + 0.01


@pytest.mark.parametrize(
    ("losses", "end"),
    [
        ([], 3),
        ([5, 4, 4, 4], 4),
        ([5, 6, 4], 5),
        ([5, 6, 6, 1], 3),
        ([9, 8, 7, 6, 5], 6),
    ],
)
def test_early_stopping_resets_only_on_strict_improvement_within_patience(losses, end):
    assert early_stopping_round(losses, BoostingConfig(patience=2, max_rounds=6)) == end


def test_first_tree_leaf_values_equal_newton_step(spark):
    rows = [
        (n, "a" if n < 30 else "b", 2000, "a", "x" if n < 24 or n >= 70 else "y", "")
        for n in range(80)
    ]
    config = BoostingConfig(max_rounds=1, depth=1, row_share=1.0, predictor_share=1.0)
    model = train_boosted(
        create_local_table(spark, rows, SCHEMA), {"shape": ("noise", "model")}, config
    )["shape"]

    def newton_step(class_count, leaf_count):
        return 0.1 * (class_count - leaf_count / 2) / (2 * leaf_count / 4 + 1)

    expected = [
        [newton_step(24, 30), newton_step(6, 30)],
        [newton_step(10, 50), newton_step(40, 50)],
    ]
    np.testing.assert_allclose(
        model.scores(batch([rows[0], rows[-1]])), expected, rtol=1e-6
    )


def before_each_pass(monkeypatch, hook):
    """Force one Spark job per pass and call ``hook(blocks, fits)`` before each. It may return replacement blocks."""
    original_pass = passes._one_pass
    monkeypatch.setattr(boosting, "MAX_HELD_WORK", 0)

    def run_with_hook(blocks, tasks, fits):
        return original_pass(hook(blocks, fits) or blocks, tasks, fits)

    monkeypatch.setattr(passes, "_one_pass", run_with_hook)


def test_trees_are_invariant_to_partitioning_cache_loss_and_task_retries(
    spark, cases, models, scattered, monkeypatch
):
    def fail_once(blocks):
        if (
            TaskContext.get().partitionId() == 1
            and TaskContext.get().attemptNumber() == 0
        ):
            raise ConnectionAbortedError("failed by the test")
        return blocks

    def inject_faults(blocks, fits):
        spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
            blocks.id(), True
        )
        return (
            blocks.mapPartitions(fail_once)
            if any(growing[0].number == 9 for *_, growing in fits.values())
            else None
        )

    monkeypatch.setattr(passes, "BLOCK_ROWS", 300)
    monkeypatch.setattr(passes, "TREES_PER_VERSION", 5)
    monkeypatch.setattr(passes, "VERSIONS_PER_CHECKPOINT", 3)
    monkeypatch.setattr(passes, "FAN_IN", 2)
    monkeypatch.setattr(boosting, "MIN_TASKS", 5)
    monkeypatch.setattr(boosting, "TASK_WORK", 1)
    monkeypatch.setattr(boosting, "MAX_LANES", 2)
    before_each_pass(monkeypatch, inject_faults)
    retrained = train_boosted(
        cases.repartition(5), TASKS, BoostingConfig(max_rounds=24)
    )

    for target, model in retrained.items():
        assert model.losses == models[target].losses[:24]
        np.testing.assert_equal(model.trees, models[target].trees[: len(model.trees)])


def test_training_data_is_distributed_across_partitions(cases, monkeypatch):
    partition_sizes = []

    def record_sizes(blocks, _):
        partition_sizes.append(
            blocks.mapPartitions(
                lambda part: [sum(len(block.keys) for _, block in part)]
            ).collect()
        )

    before_each_pass(monkeypatch, record_sizes)
    train_boosted(cases, {"age": TASKS["age"]}, BoostingConfig(max_rounds=1, depth=1))
    assert partition_sizes and all(
        max(sizes) < 0.6 * sum(sizes) for sizes in partition_sizes
    )


def before_each_barrier_stage(monkeypatch, hook):
    """Call ``hook(blocks, fits)`` before each barrier stage. It may return replacement blocks."""
    original_stage = passes._passes_in_step

    def run_with_hook(blocks, tasks, fits, shared):
        return original_stage(hook(blocks, fits) or blocks, tasks, fits, shared)

    monkeypatch.setattr(passes, "_passes_in_step", run_with_hook)


def assert_same_initial_rounds(actual_models, expected_models, rounds):
    for target, model in actual_models.items():
        assert model.losses == expected_models[target].losses[:rounds]
        np.testing.assert_equal(
            model.trees, expected_models[target].trees[: len(model.trees)]
        )


def test_barrier_mode_grows_many_trees_per_job_on_partitioned_data(
    spark, cases, models, monkeypatch
):
    partition_sizes = []

    def record_sizes_and_evict_cache(blocks, _):
        partition_sizes.append(
            blocks.mapPartitions(
                lambda part: [sum(len(block.keys) for _, block in part)]
            ).collect()
        )
        spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
            blocks.id(), True
        )

    monkeypatch.setattr(boosting, "MAX_LANES", 1)
    monkeypatch.setattr(boosting, "MIN_TASKS", min(3, lockstep.barrier_slots(spark)))
    monkeypatch.setattr(
        passes, "_one_pass", lambda *_: pytest.fail("a pass became a job of its own")
    )
    before_each_barrier_stage(monkeypatch, record_sizes_and_evict_cache)
    assert_same_initial_rounds(
        train_boosted(cases, TASKS, BoostingConfig(max_rounds=40)), models, 40
    )
    assert 0 < len(partition_sizes) <= 6 and all(
        max(sizes) < 0.6 * sum(sizes) for sizes in partition_sizes
    )
    assert not list(lockstep.get_shared_scratch_dir(spark).glob("lockstep-*"))


def test_barrier_task_failure_falls_back_to_regular_jobs(
    cases, models, monkeypatch, caplog
):
    def fail_partition(blocks):
        if TaskContext.get().partitionId() == 1:
            raise ConnectionAbortedError("failed by the test")
        return blocks

    def fail_in_later_rounds(blocks, fits):
        return (
            blocks.mapPartitions(fail_partition)
            if any(fit.growing[0].number > 9 for fit in fits.values())
            else None
        )

    before_each_barrier_stage(monkeypatch, fail_in_later_rounds)
    assert_same_initial_rounds(
        train_boosted(cases, TASKS, BoostingConfig(max_rounds=24)), models, 24
    )
    assert "failed by the test" in caplog.text


@pytest.mark.parametrize(
    ("module", "name", "answer"),
    [(lockstep, "scratch_folder", "hdfs:///scratch/a"), (boosting, "barrier_slots", 1)],
)
def test_barrier_mode_requires_shared_mount_and_two_cores(
    cases, models, monkeypatch, module, name, answer
):
    monkeypatch.setattr(module, name, lambda *_: answer)
    before_each_barrier_stage(
        monkeypatch, lambda *_: pytest.fail("a barrier stage was started")
    )
    assert_same_initial_rounds(
        train_boosted(cases, TASKS, BoostingConfig(max_rounds=3)), models, 3
    )


def test_barrier_task_wait_times_out(tmp_path):
    first, second = (
        lockstep.BarrierTask(rank, 2, tmp_path, patience=0.05) for rank in range(2)
    )
    first.post("sums", [1, 2])
    assert second.wait_for("sums") == [1, 2]
    with pytest.raises(TimeoutError):
        first.wait_for("trees")


def test_unfinished_models_share_passes_without_changing_results(
    cases, models, monkeypatch
):
    model_counts = []
    monkeypatch.setattr(boosting, "MAX_LANES", 1)
    before_each_pass(
        monkeypatch,
        lambda _, fits: model_counts.append(
            len({grower for grower, _, _ in fits.values()})
        ),
    )
    specs = [
        ModelSpec(target, TASKS[target], BoostingConfig(max_rounds=rounds))
        for target, rounds in zip(TASKS, (20, 4))
    ]
    shape_model, age_model = train_model_specs(count_patterns(cases), specs)

    assert (
        model_counts[: 4 + 6] == [2] * 10
        and model_counts[-1] == 1
        and len(model_counts) <= 20 + 6 + 2 * passes.TREES_PER_VERSION
    )
    assert (shape_model.losses, age_model.losses) == (
        models["shape"].losses[:20],
        models["age"].losses[:4],
    )


def test_small_aggregates_skip_shuffle_and_stale_checkpoints_are_deleted(
    spark, cases, models, monkeypatch
):
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    checkpoint_counts = []
    monkeypatch.setattr(passes, "TREES_PER_VERSION", 2)
    monkeypatch.setattr(passes, "VERSIONS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(passes, "MAX_COLLECTED_SUMS", 100)
    before_each_pass(
        monkeypatch,
        lambda *_: checkpoint_counts.append(len(list(checkpoint_dir.glob("rdd-*")))),
    )
    model = train_boosted(cases, {"age": TASKS["age"]}, BoostingConfig(max_rounds=8))[
        "age"
    ]
    assert model.losses == models["age"].losses[:8]
    assert max(checkpoint_counts) == 1 and not list(checkpoint_dir.glob("rdd-*"))


def test_pass_does_not_materialize_full_score_matrix():
    rng = np.random.default_rng(2)
    num_rows = 4000
    num_classes = 2000
    grower = TreeGrower(BoostingConfig(depth=2), num_classes, (50, 9), (False, True))
    keys = rng.integers(2**64, size=num_rows, dtype=np.uint64)
    labels = rng.integers(num_classes, size=num_rows)
    block = grower.new_block(
        keys, np.stack([labels % 50, labels % 9]), labels, np.ones((num_rows, 5)), 0
    )
    fit = passes.Fit("target", ("a", "b"), grower, 0)
    tracemalloc.start()
    for _ in range(6):
        sums = grower.measure(block, fit.recent, fit.growing)
        fit.advance(sums.loss, grower.grow(fit.growing, sums))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(fit.recent) == 4 and peak_bytes < 0.2 * num_rows * num_classes * 4


def test_batched_routing_matches_per_tree_traversal_for_mixed_depths():
    rng = np.random.default_rng(3)
    bins = rng.integers([[40], [3], [17]], size=(3, 200))
    forest = []
    for depth in (0, 1, 5, 3, 7, 6):
        split_predictors = rng.integers(-1, 3, (1 << depth) - 1)
        right_masks = (
            rng.integers(2, size=(len(split_predictors), 40))
            * (split_predictors >= 0)[:, None]
        )
        forest.append(Tree(0, split_predictors, np.packbits(right_masks, axis=1)))

    def find_leaf(tree, row):
        node = 0
        while node < len(tree.predictors):
            node = (
                2 * node
                + 1
                + int(np.unpackbits(tree.rights[node])[row[tree.predictors[node]]])
            )
        return node - len(tree.predictors)

    assert route(forest, bins).tolist() == [
        [find_leaf(tree, row) for row in bins.T] for tree in forest
    ]


@pytest.mark.parametrize("weight", [0, 1, 7, 1000, 10**9])
def test_pattern_sample_counts_are_binomial_across_trees(weight):
    salts = np.random.default_rng(1).integers(2**64, size=4000, dtype=np.uint64)
    keys = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B8], np.uint64)
    counts = sample_rows(keys, np.array([weight, 3.0]), 0.8, salts)[:, 0]
    assert abs(counts.mean() - 0.8 * weight) <= 0.03 * math.sqrt(weight)
    assert counts.var() == pytest.approx(0.16 * weight, rel=0.1)
    assert 0 <= counts.min() and counts.max() <= weight
    assert (sample_rows(keys[:1], np.array([weight]), 0.8, salts)[:, 0] == counts).all()


def test_split_sketch_is_consistent_across_class_counts():
    sketch_5, sketch_6 = (
        trees._sample_for_tree(
            TreeGrower(BoostingConfig(), num_classes, (3, 3), (False, False)), 0
        ).sketch
        for num_classes in (5, 6)
    )
    np.testing.assert_array_equal(sketch_5, sketch_6[:, :5])


def test_unknown_and_missing_values_are_scored(models):
    rows = batch(
        [
            (0, "never seen", 1993, None, "", ""),
            (1, None, 2031, "c", "", ""),
            (2, "", None, "a", "", ""),
        ]
    )
    assert np.isfinite(models["shape"].scores(rows)).all()
    assert models["age"].predict(rows).to_pylist()[:2] == ["old", "new"]


def test_feature_importance_counts_splits_and_breaks_ties_by_name(spark, cases):
    stumps = train_boosted(
        cases, TASKS, BoostingConfig(max_rounds=4, depth=1, predictor_share=1.0)
    )
    assert sorted(feature_importance(spark, stumps).collect()) == [
        ("age", "model", 0, 2),
        ("age", "noise", 0, 3),
        ("age", "year", 4, 1),
        ("shape", "model", 4, 1),
        ("shape", "noise", 0, 2),
        ("shape", "year", 0, 3),
    ]


def test_save_load_round_trip_preserves_scores(spark, models, tmp_path):
    save_models(spark, models, str(tmp_path / "models"))
    loaded = load_models(spark, str(tmp_path / "models"))
    rows = batch(generate_labelled_rows(300, seed=3))
    for target, model in models.items():
        assert (loaded[target].classes, loaded[target].losses) == (
            model.classes,
            model.losses,
        )
        np.testing.assert_array_equal(loaded[target].scores(rows), model.scores(rows))


@pytest.mark.parametrize("count", [0, 1, 2])
def test_trains_on_empty_or_tiny_input(spark, count):
    rows = [(0, "a", 2000, "a", "x", ""), (1, "b", 2000, "a", "y", "")][:count]
    model = train_boosted(
        create_local_table(spark, rows, SCHEMA), TASKS, BoostingConfig(max_rounds=60)
    )["shape"]
    assert model.classes == ["x", "y"][:count]
    assert not rows or set(model.predict(batch(rows)).to_pylist()) <= set(model.classes)


def test_learns_signal_in_rare_values_of_high_cardinality_feature(spark):
    common_df = spark.range(49_000 * 6).selectExpr(
        "id row_id", "concat('common ', id % 49000) model", "'x' shape"
    )
    rare_df = spark.range(1_000 * 4).selectExpr(
        "-1 - id", "concat('rare ', id % 1000)", "if(id % 2 = 0, 'y', 'z')"
    )
    model = train_boosted(
        common_df.union(rare_df),
        {"shape": ("model",)},
        BoostingConfig(max_rounds=3, depth=2),
    )["shape"]
    assert len(model.vocabulary.values["model"]) == 50_000
    inputs = pa.record_batch(
        {"model": [f"rare {i}" for i in range(1000)] + ["common 7"]}
    )
    assert model.predict(inputs).to_pylist() == ["y", "z"] * 500 + ["x"]


@pytest.mark.parametrize(("classes", "depth"), [(3, 3), (200, 2), (4, 7)])
def test_resident_block_computes_same_sums_without_rerouting(
    monkeypatch, classes, depth
):
    rng, num_rows = np.random.default_rng(4), 1500
    grower = TreeGrower(
        BoostingConfig(depth=depth), classes, (50, 9, 3, 2), (False, True, False, False)
    )
    keys = rng.integers(2**64, size=num_rows, dtype=np.uint64)
    labels = rng.integers(classes, size=num_rows)
    bins = rng.integers([[50], [9], [3], [2]], size=(4, num_rows))
    block = grower.new_block(
        keys, bins, labels, rng.integers(300, size=(num_rows, 5)), 0
    )
    fit = passes.Fit("target", "abcd", grower, 0)
    resident_block = trees.ResidentBlock(grower, block)
    for _ in range(depth + 5):
        sums = grower.measure(block, fit.recent, fit.growing)
        with monkeypatch.context() as patch:
            patch.setattr(
                trees,
                "route",
                lambda *_: pytest.fail("the rows were routed from the root"),
            )
            resident_block.count(fit.recent)
            np.testing.assert_equal(
                resident_block.measure(fit.recent, fit.growing), sums
            )
        fit.advance(sums.loss, grower.grow(fit.growing, sums))


@pytest.mark.parametrize(
    ("most_combinations", "bundle_count"), [(0, 4), (30, 2), (1000, 1)]
)
def test_bundled_histograms_match_per_predictor_histograms(
    most_combinations, bundle_count
):
    rng = np.random.default_rng(5)
    num_rows = 200
    selected_predictors = np.array([0, 1, 3])
    expected = {}
    global_bins = rng.integers(
        [[0], [40], [43], [45]], [[40], [43], [45], [49]], size=(4, num_rows)
    )
    nodes, sample_weights, hessians = rng.integers([[4], [3], [2]], size=(3, num_rows))
    gradients = rng.integers(-9, 9, size=(2, num_rows))
    for row in np.flatnonzero(sample_weights):
        for cell in [
            (3 + nodes[row], bin_index)
            for bin_index in global_bins[selected_predictors, row]
        ]:
            expected[cell] = expected.get(cell, 0) + sample_weights[row] * np.array(
                [hessians[row], *gradients[:, row]]
            )

    bundles = bundle_predictors(global_bins, most_combinations)
    histograms = Histograms(bundles, np.arange(num_rows), hessians, 7, 2)
    histograms.add(slice(3, 7), nodes, selected_predictors, gradients, sample_weights)
    node_indices, bin_indices, sums = histograms.occupied(49)
    assert len(bundles) == bundle_count and list(
        zip(node_indices, bin_indices)
    ) == sorted(expected)
    np.testing.assert_array_equal(sums.T, [expected[cell] for cell in sorted(expected)])


def test_multiclass_leaf_sums_are_exact_beyond_single_precision():
    rng = np.random.default_rng(6)
    weights = rng.integers(99, size=(3, 60))
    values = rng.integers(2 ** (np.arange(200) % 21), size=(60, 200))
    product = trees._exact_matmul(weights.astype(float), values.astype(np.float32))
    np.testing.assert_array_equal(product, weights @ values)


def test_models_over_combined_memory_budget_train_sequentially_in_barrier_mode(
    cases, models, monkeypatch
):
    patterns = count_patterns(cases)
    stage_targets = set()
    monkeypatch.setattr(boosting, "TASK_WORK", 10**12)
    monkeypatch.setattr(boosting, "MAX_HELD_WORK", 100 * patterns.count())
    monkeypatch.setattr(
        passes, "_one_pass", lambda *_: pytest.fail("a pass became a job of its own")
    )
    before_each_barrier_stage(
        monkeypatch,
        lambda _, fits: stage_targets.add(
            frozenset(fit.target for fit in fits.values())
        ),
    )
    assert_same_initial_rounds(
        boosting.train_on_patterns(patterns, TASKS, BoostingConfig(max_rounds=8)),
        models,
        8,
    )
    assert stage_targets == {frozenset([target]) for target in TASKS}


@pytest.mark.parametrize("room", [0, 10**9], ids=["a job per pass", "in step"])
def test_pass_collects_less_than_one_tree_per_fit_and_no_histograms(
    spark, monkeypatch, room
):
    result_sizes, original_collect = [], RDD.collect

    def collect_and_record_size(rdd):
        values = original_collect(rdd)
        result_sizes.append(len(pickle.dumps(values)))
        return values

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    monkeypatch.setattr(boosting, "MAX_HELD_WORK", room)
    monkeypatch.setattr(boosting, "TASK_WORK", 10**6)
    train_df = spark.range(16_000).selectExpr(
        "id row_id", "int(id % 4000) year", "string(id % 4000 div 1500) age"
    )
    model = train_boosted(train_df, {"age": ("year",)}, BoostingConfig(max_rounds=4))[
        "age"
    ]
    num_fits, passes_per_fit = 6, 4 + 6
    assert (
        len(model.trees) == 4
        and 0
        < sum(result_sizes)
        < num_fits * passes_per_fit * model.trees[0].rights.nbytes / 4
    )


@pytest.mark.parametrize(("slots", "layout"), [(12, (6, 2)), (8, (2, 4)), (2, None)])
def test_concurrent_layout_balances_large_input_across_barrier_tasks(slots, layout):
    grower = TreeGrower(BoostingConfig(), 5, (9, 9), (False, False))
    fits = [passes.Fit("size", "ab", grower, fold) for fold in (None, *range(5))]
    assert boosting._plan_concurrent_layout(10**6, fits, slots) == layout


def test_fits_of_model_over_memory_budget_run_sequentially_in_barrier_mode(
    cases, models, monkeypatch
):
    patterns, task_costs = count_patterns(cases), []
    memory_budget = 20 * patterns.count()

    def record_task_cost(blocks, fits):
        [fit] = fits.values()
        max_partition_rows = blocks.mapPartitions(
            lambda part: [sum(len(block.keys) for _, block in part)]
        ).max()
        task_costs.append(
            boosting._estimate_cost(max_partition_rows, [fit], boosting._ROW_SIZE)
        )

    monkeypatch.setattr(boosting, "MAX_HELD_WORK", memory_budget)
    monkeypatch.setattr(
        passes, "_one_pass", lambda *_: pytest.fail("a pass became a job of its own")
    )
    before_each_barrier_stage(monkeypatch, record_task_cost)
    assert_same_initial_rounds(
        boosting.train_on_patterns(patterns, TASKS, BoostingConfig(max_rounds=16)),
        models,
        16,
    )
    assert task_costs and max(task_costs) <= memory_budget


@pytest.mark.parametrize(
    ("rows", "slots", "layout"),
    [
        (200_000, 12, (6, 4)),
        (370_000, 12, (6, 6)),
        (750_000, 12, (6, 12)),
        (900_000, 12, None),
        (100, 1, None),
    ],
)
def test_sequential_layout_scales_cores_with_row_count(rows, slots, layout):
    grower = TreeGrower(BoostingConfig(), 1000, (9, 9), (False, False))
    fits = [passes.Fit("model", "ab", grower, fold) for fold in (None, *range(5))]
    assert boosting._plan_sequential_layout(rows, fits, slots) == layout
