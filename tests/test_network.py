"""Tests for the neural network on synthetic data."""

import tracemalloc

import numpy as np
import pytest
from pyspark import RDD

from seedline.models import layers
from seedline.models.batches import cached_batches, lay_out
from seedline.models.network import (
    Network,
    NetworkConfig,
    _apply_adam_update,
    evaluate_checkpoints,
    score_checkpoints,
)
from seedline.sources.tables import create_local_df
from tests.helpers import get_final_plan, mean_log_loss, to_sorted_tuples

SMALL_NETWORK_SETTINGS = NetworkConfig(
    hidden=(16, 8), learning_rate=0.05, weight_penalty=0.0
)


@pytest.fixture(scope="module")
def exclusive_or(spark):
    """Return an XOR dataset (not linearly separable) with one poorly scaled feature and one all-null feature."""
    points = np.random.default_rng(0).uniform(-1, 1, (9000, 2))
    rows = [
        (n, 1000 * a + 5000, b, None, int(a * b > 0)) for n, (a, b) in enumerate(points)
    ]
    return create_local_df(
        spark, rows, "id bigint, a double, b double, c double, label int"
    )


def start(df):
    return Network.start(df, ["a", "b", "c"], SMALL_NETWORK_SETTINGS)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    widths = [3, 16, 8, 1]
    x = rng.normal(size=(20, 3))
    y = rng.integers(0, 2, 20).astype(float)
    parameters = layers.init_parameters(widths, 0).astype(np.float64)

    def loss(perturbed_parameters):
        _, probs = layers.forward(perturbed_parameters, widths, x)
        return -np.log(np.where(y == 1, probs, 1 - probs)).sum()

    numeric = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    activations, probs = layers.forward(parameters, widths, x)
    assert layers.compute_gradient(
        parameters, widths, activations, probs - y
    ) == pytest.approx(numeric, abs=1e-7)


def test_gradient_does_not_copy_layer_activations():
    widths = [3, 256, 8, 1]
    parameters = layers.init_parameters(widths, 0)
    activations, probs = layers.forward(
        parameters, widths, np.ones((2000, 3), np.float32)
    )
    tracemalloc.start()
    try:
        layers.compute_gradient(parameters, widths, activations, probs)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < activations[1].nbytes / 2


def test_adam_update_is_bit_exact_and_uses_one_scratch_array():
    widths = [10, 256, 128, 1]
    parameters = layers.init_parameters(widths, 0)
    m, sqrt_v, grad = np.random.default_rng(0).standard_normal(
        (3, len(parameters)), np.float32
    )
    state = np.stack([parameters, m, sqrt_v * sqrt_v])
    total_grad = 0.02 * parameters + grad
    m = m + (1 - 0.9) * (total_grad - m)
    v = state[2] + (1 - 0.999) * (total_grad * total_grad - state[2])
    updated_parameters = parameters - m * (0.002 / (1 - 0.9**7)) / (
        np.sqrt(v * (1 / (1 - 0.999**7))) + 1e-7
    )
    tracemalloc.start()
    try:
        _apply_adam_update(state, grad, 7, 0.002, 0.02, widths)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(state, [np.rint(updated_parameters * 2**20) / 2**20, m, v])
    assert peak_bytes < 2 * parameters.nbytes


@pytest.mark.parametrize(("batches", "passes"), [(1, 30), (3, 10)])
def test_learns_xor(exclusive_or, batches, passes):
    untrained = Network.start(
        exclusive_or, ["a", "b", "c"], SMALL_NETWORK_SETTINGS._replace(batches=batches)
    )
    network = untrained.train(exclusive_or, "label", "id", passes)
    scored = network.score(exclusive_or).toPandas()
    assert (
        network.steps == 30
        and ((scored.probability > 0.5) == scored.label).mean() > 0.93
    )
    assert network.history[-1][0] < network.history[0][0] / 2


@pytest.mark.parametrize(
    ("schedule", "passes"), [({}, 4), ({"batches": 64}, 1), ({"batch_size": 32}, 2)]
)
def test_training_is_independent_of_task_count(
    exclusive_or, monkeypatch, schedule, passes
):
    if "batches" in schedule:
        monkeypatch.setattr("seedline.models.batches.BLOCK_ROWS", 16)
    monkeypatch.setattr("seedline.models.network._FAN_IN", 3)

    def train_with_tasks(num_tasks):
        monkeypatch.setattr("seedline.models.batches.task_count", lambda _: num_tasks)
        return (
            start(exclusive_or)
            .with_settings(**schedule)
            .train(exclusive_or, "label", "id", passes)
        )

    single_task = train_with_tasks(1)
    multi_task = train_with_tasks(32)
    assert (single_task.steps, single_task.history) == (
        multi_task.steps,
        multi_task.history,
    )
    assert np.array_equal(single_task.state, multi_task.state)


@pytest.mark.parametrize("schedule", [{}, {"batch_size": 32}])
def test_large_batch_collects_one_aggregate_and_trains_same_model(
    exclusive_or, monkeypatch, schedule
):
    untrained = start(exclusive_or).with_settings(**schedule)
    collect_sizes = []
    original_collect = RDD.collect

    def spy_collect(rdd):
        collect_sizes.append(len(results := original_collect(rdd)))
        return results

    baseline = untrained.train(exclusive_or, "label", "id", 2)
    monkeypatch.setattr("seedline.models.network._SHORT_JOB_ROWS", 1000)
    monkeypatch.setattr(RDD, "collect", spy_collect)
    network = untrained.train(exclusive_or, "label", "id", 2)
    assert (
        collect_sizes == [1, 1]
        and network.history == baseline.history
        and np.array_equal(network.state, baseline.state)
    )


def test_large_batch_is_checkpointed_and_trains_same_model(exclusive_or, monkeypatch):
    untrained = start(exclusive_or)
    storage_flags = []
    original_one_pass = Network._one_pass

    def spy_one_pass(network, batches):
        storage_flags.extend(
            (batch.blocks.getStorageLevel().useMemory, batch.blocks.isCheckpointed())
            for batch in batches
        )
        return original_one_pass(network, batches)

    cached = untrained.train(exclusive_or, "label", "id", 2)
    monkeypatch.setattr("seedline.models.batches.CACHED_ROWS", 1000)
    monkeypatch.setattr(Network, "_one_pass", spy_one_pass)
    checkpointed = untrained.train(exclusive_or, "label", "id", 2)
    assert storage_flags == [(False, True)] * 2
    assert checkpointed.history == cached.history and np.array_equal(
        checkpointed.state, cached.state
    )


def test_full_batch_is_balanced_across_partitions(exclusive_or):
    examples_df = exclusive_or.selectExpr("xxhash64(id) AS draw", "array(b) AS values")
    with cached_batches(lay_out(examples_df, 9000, 1), 1) as [batch]:
        partition_sizes = [
            len(b"".join(blocks)) // 4 for blocks in batch.blocks.glom().collect()
        ]
    assert (
        sum(partition_sizes) == 9000
        and len(partition_sizes) == 3
        and min(partition_sizes) > 2500
    )


def test_batch_layout_packs_each_row_once_and_supports_partition_pruning(exclusive_or):
    blocks_df = lay_out(
        exclusive_or.selectExpr("xxhash64(id) AS draw", "array(double(id)) AS values"),
        9000,
        64,
    )
    blocks = blocks_df.collect()
    assert sorted(
        np.frombuffer(b"".join(block.matrix for block in blocks), np.float32)
    ) == list(range(9000))
    assert {block.batch for block in blocks} == set(range(64))
    plan = get_final_plan(blocks_df.where("batch = 5"))
    assert (
        "PartitionFilters: [isnotnull(batch" in plan
        and "Arrow" not in plan
        and "Exchange" not in plan
    )


def test_mini_batch_training_has_one_partial_batch_and_converges_quickly(exclusive_or):
    network = (
        start(exclusive_or)
        .with_settings(batch_size=32)
        .train(exclusive_or, "label", "id", passes=3)
    )
    scored = network.score(exclusive_or).toPandas()
    assert (
        network.batches_learned == 3 * 282
        and ((scored.probability > 0.5) == scored.label).mean() > 0.93
    )


def test_single_mini_batch_matches_full_batch_training(exclusive_or):
    untrained = start(df := exclusive_or.where("id < 300"))
    full, mini = (
        untrained.with_settings(batch_size=size).train(df, "label", "id", 3)
        for size in (None, 300)
    )
    assert (
        mini.state == pytest.approx(full.state, abs=1e-4)
        and mini.batches_learned == full.batches_learned == 3
    )


def test_evaluate_checkpoints_matches_individual_scoring(exclusive_or):
    df = exclusive_or.selectExpr("*", "if(id % 3 = 0, 'few', 'many') AS part")
    checkpoints = []
    start(df).train(df, "label", "id", 2, checkpoints.append)
    metrics = to_sorted_tuples(evaluate_checkpoints(checkpoints, df, "label", "part"))
    assert [row[:4] for row in metrics] == [
        (n, n, *split) for n in (1, 2) for split in [("few", 3000), ("many", 6000)]
    ]
    for epoch, _, split, _, loss, accuracy in metrics:
        scored = checkpoints[epoch - 1].score(df.where(df.part == split)).toPandas()
        assert loss == pytest.approx(
            mean_log_loss(scored.label, scored.probability), abs=1e-6
        )
        assert accuracy == pytest.approx(
            ((scored.probability > 0.5) == scored.label).mean(), abs=1e-3
        )


def test_score_checkpoints_matches_individual_scoring(exclusive_or):
    df = exclusive_or.where("id < 600")
    checkpoints = [start(df)]
    checkpoints[0].train(df, "label", "id", 4, checkpoints.append)
    actual_df = score_checkpoints(checkpoints[::2], df.union(df), "id").select(
        "pass_no", "id", "probability"
    )
    expected = [
        (n, *row)
        for n in (2, 4)
        for row in to_sorted_tuples(
            checkpoints[n].score(df).select("id", "probability")
        )
    ]
    assert np.array(to_sorted_tuples(actual_df)) == pytest.approx(
        np.repeat(expected, 2, axis=0), abs=1e-12
    )


def test_resumed_training_matches_uninterrupted_run_after_repartitioning(
    spark, exclusive_or, tmp_path
):
    uninterrupted = start(exclusive_or).train(exclusive_or, "label", "id", passes=3)
    repartitioned_df = exclusive_or.repartition(7)
    start(repartitioned_df).train(repartitioned_df, "label", "id", passes=1).save(
        spark, tmp_path
    )
    resumed = Network.load(spark, tmp_path).train(
        repartitioned_df, "label", "id", passes=3
    )
    assert resumed.history == uninterrupted.history
    assert np.array_equal(resumed.state, uninterrupted.state)


def test_training_does_not_stop_early_on_uninformative_features(spark, exclusive_or):
    network = Network.start(exclusive_or, ["c"], SMALL_NETWORK_SETTINGS).train(
        exclusive_or, "label", "id", passes=20
    )
    assert network.steps == 20 and list(
        network.curve(spark).toPandas().pass_no
    ) == list(range(1, 21))
