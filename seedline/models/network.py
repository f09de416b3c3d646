"""A feed-forward binary classifier trained with synchronous data parallelism on Spark.

Tasks compute gradients over cached row blocks, Spark sums them, and a single global update follows. The sums
are exact, so results are bitwise reproducible on any cluster. MLlib's multilayer perceptron is not used because
it does not report per-epoch accuracy, cannot be run for an exact number of epochs, and loses its optimizer
state when saved.
"""

from __future__ import annotations

import gc
import json
import logging
import math
import pickle
import sys
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedline.functions.rates import PROBABILITY_CLIP
from seedline.models import layers
from seedline.models.batches import BLOCK_ROWS, Batch, cached_batches, lay_out
from seedline.models.model_store import ModelStore, fingerprint
from seedline.operators.features import FeatureScaler
from seedline.session import task_count
from seedline.sources.store import StoredTable
from seedline.sources.tables import create_local_df

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(layers)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

logger = logging.getLogger(__name__)

DEFAULT_EPOCHS = 256

# Checkpoint every this many epochs, or at the end of an epoch once this many seconds have passed since the last save.
CHECKPOINT_INTERVAL_EPOCHS = 64
CHECKPOINT_INTERVAL_SECONDS = 120

# Mini-batches are processed sequentially within shards of about this many rows.
SHARD_ROWS = 1024

# Fixed-point resolutions. Integer sums do not depend on the order of addition. Means can use the finer resolution.
_UNIT, _FINE_UNIT = 2.0**-18, 2.0**-50

# The L2 penalty drives unused weights towards subnormal floats, which CPUs multiply very slowly. To avoid that,
# weights are quantized to multiples of this step.
_WEIGHT_QUANTIZATION_STEP = 2.0**-20

# Approximate maximum number of partial results that a single task or the driver reduces.
_FAN_IN = 64

# Up to this many rows, collecting a batch's few partial results on the driver is faster than an extra reduce stage.
_SHORT_JOB_ROWS = 50_000

# Standard Adam decay rates for the two moments, and the epsilon that prevents division by zero.
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-7


class NetworkConfig(NamedTuple):
    """Network architecture and training hyperparameters.

    Each epoch runs one Spark job for each of its ``batches``; using several pays off when an epoch takes much
    longer than the job startup overhead. Each job produces one update. If ``batch_size`` is set, there is instead
    one update per mini-batch of that size: shards are trained in parallel and the job averages their states.
    After ``n`` epochs, the learning rate is ``learning_rate / (1 + rate_decay * n)``.
    """

    hidden: Sequence[int] = (256, 128, 64, 32, 16)
    batches: int = 1
    batch_size: int | None = None
    learning_rate: float = 0.002
    rate_decay: float = 0.02
    weight_penalty: float = 0.02
    seed: int = 0


def _compute_metric_sums(probs: np.ndarray, labels: np.ndarray) -> list[float]:
    """Return the row count, total log loss and number of correct predictions."""
    loss = -np.log(
        np.where(labels == 1, probs, 1 - probs)
        .astype(float)
        .clip(PROBABILITY_CLIP, 1 - PROBABILITY_CLIP)
    )
    return [len(labels), loss.sum(), np.count_nonzero((probs > 0.5) == labels)]


def _predict_probabilities(
    parameters: np.ndarray, widths: Sequence[int], inputs: pa.Array
) -> np.ndarray:
    """Return the positive-class probability for each row of ``inputs``, in double precision."""
    x = inputs.flatten().to_numpy().reshape(-1, widths[0])
    params_f64 = parameters.astype(np.float64)
    blocks = np.array_split(x, len(x) // BLOCK_ROWS + 1)
    return np.concatenate(
        [layers.forward(params_f64, widths, block)[1] for block in blocks]
    )


def _compute_metrics_and_gradient(
    parameters: np.ndarray, widths: Sequence[int], matrix: np.ndarray
) -> tuple[list[float], np.ndarray]:
    (activations, probs), labels = (
        layers.forward(parameters, widths, matrix[:, :-1]),
        matrix[:, -1],
    )
    return _compute_metric_sums(probs, labels), layers.compute_gradient(
        parameters, widths, activations, probs - labels
    )


def _to_fixed_point(
    metrics: Sequence[float], values: np.ndarray, resolution: float
) -> np.ndarray:
    parts = [
        np.rint(np.divide(metrics, _UNIT)),
        np.rint(values * (1 / resolution)).ravel(),
    ]
    return np.concatenate(parts, dtype=np.int64, casting="unsafe")


def _apply_adam_update(
    state: np.ndarray,
    slope: np.ndarray,
    step: int,
    rate: float,
    penalty: float,
    widths: Sequence[int],
) -> None:
    """Apply Adam step ``step`` to ``state`` in place, given the mean gradient ``slope``. Biases are not penalized.

    May overwrite ``slope``. Reusing it and one extra buffer keeps a shard's working set in the CPU cache.
    """
    parameters, first_moment, second_moment = state
    grad = penalty * parameters
    for _, bias in layers.unpack_parameters(grad, widths):
        bias[:] = 0
    grad += slope
    buffer = slope.astype(grad.dtype, copy=False)
    first_moment += np.multiply(
        np.subtract(grad, first_moment, out=buffer), 1 - _BETA_1, out=buffer
    )
    second_moment += np.multiply(
        np.subtract(np.square(grad, out=grad), second_moment, out=grad),
        1 - _BETA_2,
        out=grad,
    )
    denom = np.sqrt(
        np.multiply(second_moment, 1 / (1 - _BETA_2**step), out=grad), out=grad
    )
    denom += _EPSILON
    parameters -= np.divide(
        np.multiply(first_moment, rate / (1 - _BETA_1**step), out=buffer),
        denom,
        out=buffer,
    )
    np.rint(
        np.multiply(parameters, 1 / _WEIGHT_QUANTIZATION_STEP, out=parameters),
        out=parameters,
    )
    parameters *= _WEIGHT_QUANTIZATION_STEP


def _compute_block_gradient(
    matrix: np.ndarray, parameters: np.ndarray, widths: Sequence[int]
) -> np.ndarray:
    """Return a block's metric sums and summed gradient in fixed point."""
    return _to_fixed_point(
        *_compute_metrics_and_gradient(parameters, widths, matrix), _UNIT
    )


def _train_shard(
    matrix: np.ndarray,
    start: np.ndarray,
    widths: Sequence[int],
    update: Callable,
    steps: int,
    size: int,
    all_rows: int,
) -> np.ndarray:
    """Train on one shard and return its metric sums, mini-batch count and row-weighted state in fixed point."""
    state = start.copy()
    metrics = np.zeros(4)
    shuffled = np.random.default_rng(steps).permutation(matrix)
    for step, offset in enumerate(range(0, len(matrix), size), steps + 1):
        batch_metrics, grad = _compute_metrics_and_gradient(
            state[0], widths, shuffled[offset : offset + size]
        )
        update(state, np.divide(grad, batch_metrics[0], out=grad), step)
        metrics += [*batch_metrics, 1]
    # Average the square root of the second moment, which is on the same scale as the other two state rows.
    state[2] **= 0.5
    return _to_fixed_point(
        metrics, state.astype(float) * (len(matrix) / all_rows), _FINE_UNIT
    )


def _configure_worker() -> None:
    """Reduce a worker's garbage collection and allocation overhead, either of which would dominate a short task."""
    if len(gc.get_objects(generation=2)) > 10_000:
        # Spark runs garbage collection after every task, which would otherwise traverse all imported modules.
        gc.collect()
        gc.freeze()
        # After freeing one large array, the allocator stops returning smaller allocations to the OS.
        np.empty(16 << 20, np.uint8)


@cache
def _serialize_task(measure: Callable[..., np.ndarray]) -> bytes:
    """Pickle a function that sums ``measure`` over a partition. Cached because pickling slows short jobs noticeably."""

    def sum_partition(
        blocks: Iterable[bytes], num_cols: int, args: Sequence
    ) -> np.ndarray:
        _configure_worker()
        total = np.int64(0)
        for block in blocks:
            total += measure(
                np.frombuffer(block, np.float32).reshape(-1, num_cols), *args
            )
        return total.astype(np.int32) if np.abs(total).max() < 2**31 else total

    return cloudpickle.dumps(sum_partition)


def _sum_over_batch(
    batch: Batch,
    shape: tuple[int, int],
    measure: Callable[..., np.ndarray],
    *args: object,
) -> np.ndarray | int:
    """Sum ``measure(block, *args)`` over a batch of approximately the given ``shape``; return 0 if it is empty.

    Each partial sum is as large as the network. Unless the job is short, they are tree-reduced on the executors,
    so the driver receives a single result regardless of the number of tasks.
    """
    pickled_fn, (num_rows, num_cols) = _serialize_task(measure), shape
    sums_rdd = batch.blocks.mapPartitionsWithIndex(
        lambda _, blocks: [pickle.loads(pickled_fn)(blocks, num_cols, args)]
    )
    add = partial(np.add, dtype=np.int64)
    num_partitions = batch.tasks
    while num_partitions > (_FAN_IN if num_rows <= _SHORT_JOB_ROWS else 1):
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        sums_rdd = sums_rdd.repartition(num_partitions).mapPartitionsWithIndex(
            lambda _, sums: [reduce(add, sums, 0)]
        )
    return reduce(add, sums_rdd.collect(), 0)


@dataclass(frozen=True, eq=False)
class Network:
    """A network with all the state needed to score or resume training.

    ``state`` has three rows: the parameters and Adam's two moments. ``steps`` counts sequential updates, while
    ``batches_learned`` also includes those made in parallel shards. ``history`` holds the training loss
    and accuracy measured during each completed epoch.
    """

    scaling: FeatureScaler
    settings: NetworkConfig
    state: np.ndarray
    steps: int = 0
    batches_learned: int = 0
    history: tuple[tuple[float, float], ...] = ()

    @classmethod
    def start(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        settings: NetworkConfig = NetworkConfig(),
    ) -> Network:
        """Initialize an untrained network, fitting its feature scaler on ``train_df``."""
        parameters = layers.init_parameters(
            [len(features), *settings.hidden, 1], settings.seed
        )
        return cls(
            FeatureScaler.fit(train_df, features),
            settings,
            np.stack([parameters, *[np.zeros_like(parameters)] * 2]),
        )

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        label_col: str,
        key_col: str,
        models: ModelStore,
        passes: int = DEFAULT_EPOCHS,
        settings: NetworkConfig = NetworkConfig(),
    ) -> Network:
        """Train a network for ``passes`` epochs, saving checkpoints to ``models``.

        A rerun with the same data and settings resumes from the last checkpoint and gives exactly the same
        result as an uninterrupted run. If the earlier run completed, training is skipped.
        """
        data_fingerprint = fingerprint(train_df, [key_col, label_col, *features])
        table = models.table(
            "network", rows=data_fingerprint, settings=settings._asdict(), passes=passes
        )
        network = (
            cls.load(models.spark, table.path)
            if table.exists()
            else cls.start(train_df, features, settings)
        )
        saved_at = time.monotonic()

        def checkpoint_if_due(latest: Network) -> None:
            nonlocal saved_at
            overdue = time.monotonic() - saved_at >= CHECKPOINT_INTERVAL_SECONDS
            if (
                overdue
                or latest.passes % CHECKPOINT_INTERVAL_EPOCHS == 0
                or latest.passes == passes
            ):
                latest.save(models.spark, table.path)
                saved_at = time.monotonic()

        return network.train(train_df, label_col, key_col, passes, checkpoint_if_due)

    @property
    def passes(self) -> int:
        """The number of completed epochs; stays 0 if the training set was empty."""
        return len(self.history)

    @property
    def widths(self) -> list[int]:
        """The width of each layer, from input to output."""
        return [len(self.scaling.features), *self.settings.hidden, 1]

    def with_settings(self, **overrides: object) -> Network:
        """Return a copy of the network with the given training settings overridden."""
        return replace(self, settings=self.settings._replace(**overrides))

    def train(
        self,
        train_df: DataFrame,
        label_col: str,
        key_col: str,
        passes: int = DEFAULT_EPOCHS,
        after_pass: Callable[[Network], object] | None = None,
    ) -> Network:
        """Train until ``passes`` epochs are complete. ``train_df`` must hold the same rows given to ``start``.

        ``after_pass`` is called with the network after every epoch, for example to save a checkpoint.
        """
        if self.settings.batches < 1 or (
            self.settings.batch_size is not None and self.settings.batch_size < 1
        ):
            raise ValueError("The number and the size of batches must be at least 1.")
        if not self.scaling.rows or self.passes >= passes:
            return self
        examples_df = train_df.select(
            F.xxhash64(key_col, F.lit(self.settings.seed)).alias("draw"),
            self._values(label_col),
        )
        layout = lay_out(
            examples_df, self.scaling.rows, self.settings.batches, self._lane_rows()
        )
        network = self
        with cached_batches(
            layout, self.settings.batches, self.scaling.rows
        ) as batches:
            while network.passes < passes:
                network = network._one_pass(batches)
                logger.info(
                    "Pass %d: loss %.4f, accuracy %.4f",
                    network.passes,
                    *network.history[-1],
                )
                if after_pass:
                    after_pass(network)
        return network

    def _values(self, label_col: str) -> Column:
        return F.array_append(
            self.scaling.inputs(), F.col(label_col).cast("double")
        ).alias("values")

    def _lane_rows(self) -> int | None:
        """Return the shard size as a multiple of ``batch_size``, so only the table's last mini-batch can be partial."""
        return (size := self.settings.batch_size) and size * max(SHARD_ROWS // size, 1)

    def _batch_shape(self) -> tuple[int, int]:
        """Return the mean number of rows per batch and the number of columns (features plus label)."""
        return self.scaling.rows // self.settings.batches, self.widths[0] + 1

    def _one_pass(self, batches: Sequence[Batch]) -> Network:
        rate = self.settings.learning_rate / (
            1 + self.settings.rate_decay * self.passes
        )
        update = partial(
            _apply_adam_update,
            rate=rate,
            penalty=self.settings.weight_penalty,
            widths=self.widths,
        )
        train_batch = (
            Network._learn_in_lanes
            if self.settings.batch_size
            else Network._learn_together
        )
        network, metrics = self, np.zeros(3)
        for batch in batches:
            network, batch_metrics = train_batch(network, batch, update)
            metrics += batch_metrics
        num_rows, total_loss, num_correct = metrics.tolist()
        return replace(
            network,
            history=(*self.history, (total_loss / num_rows, num_correct / num_rows)),
        )

    def _learn_together(
        self, batch: Batch, update: Callable
    ) -> tuple[Network, np.ndarray | int]:
        """Apply a single update using the mean gradient of the whole batch."""
        sums = _sum_over_batch(
            batch,
            self._batch_shape(),
            _compute_block_gradient,
            self.state[0],
            self.widths,
        )
        if not np.ndim(sums):
            return self, 0
        update(state := self.state.copy(), sums[3:] / sums[0], self.steps + 1)
        updated = replace(
            self,
            state=state,
            steps=self.steps + 1,
            batches_learned=self.batches_learned + 1,
        )
        return updated, sums[:3] * _UNIT

    def _learn_in_lanes(
        self, batch: Batch, update: Callable
    ) -> tuple[Network, np.ndarray | int]:
        """Train each shard on shuffled mini-batches from the same state, then average the states by row count."""
        widths = self.widths
        steps = self.steps
        size = self.settings.batch_size
        all_rows = self.scaling.rows
        sums = _sum_over_batch(
            batch,
            self._batch_shape(),
            _train_shard,
            self.state,
            widths,
            update,
            steps,
            size,
            all_rows,
        )
        if not np.ndim(sums):
            return self, 0
        num_rows, _, _, num_mini_batches = metrics = sums[:4] * _UNIT
        state = (sums[4:].reshape(3, -1) * (_FINE_UNIT * all_rows / num_rows)).astype(
            np.float32
        )
        state[2] **= 2
        total_steps = steps + math.ceil(min(num_rows, self._lane_rows()) / size)
        total_batches = self.batches_learned + int(num_mini_batches)
        return (
            replace(
                self, state=state, steps=total_steps, batches_learned=total_batches
            ),
            metrics[:3],
        )

    def probability(self) -> Column:
        """Return the positive-class probability column for any batch or streaming DataFrame with the features."""
        parameters, widths = self.state[0], self.widths

        @F.arrow_udf("double")
        def predict_udf(inputs: pa.Array) -> pa.Array:
            return pa.array(_predict_probabilities(parameters, widths, inputs))

        return predict_udf(self.scaling.inputs())

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the positive-class probability as ``output_col``. An untrained network returns no rows."""
        return df.filter(F.lit(self.passes > 0)).withColumn(
            output_col, self.probability()
        )

    def curve(self, spark: SparkSession) -> DataFrame:
        """Return the training loss and accuracy per epoch."""
        rows = [
            (epoch, self.scaling.rows, *metrics)
            for epoch, metrics in enumerate(self.history, 1)
        ]
        return create_local_df(
            spark, rows, "pass_no int, train_rows bigint, loss double, accuracy double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights, optimizer state, feature scaler and training progress as a single-row table."""
        metadata = {
            "scaling": asdict(self.scaling),
            "settings": self.settings._asdict(),
            "steps": self.steps,
            "batches_learned": self.batches_learned,
            "history": self.history,
        }
        row = (self.passes, json.dumps(metadata), self.state.astype("<f4").tobytes())
        StoredTable(spark, path).replace(
            create_local_df(
                spark, [row], "passes int, description string, state binary"
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Network:
        """Load the network most recently saved at ``path``."""
        row = StoredTable(spark, path).read().first()
        metadata = json.loads(row.description)
        return cls(
            FeatureScaler(**metadata["scaling"]),
            NetworkConfig(**metadata["settings"]),
            np.frombuffer(row.state, "<f4").reshape(3, -1),
            metadata["steps"],
            metadata["batches_learned"],
            tuple(map(tuple, metadata["history"])),
        )


def score_checkpoints(
    checkpoints: Sequence[Network], df: DataFrame, *passthrough_cols: str | Column
) -> DataFrame:
    """Return ``passthrough_cols``, ``pass_no`` and ``probability`` for each row and trained checkpoint of one run.

    A single UDF scores all ``checkpoints``, so the query plan does not grow with their number. Scoring a row is
    far more expensive than its size suggests, so the input is first repartitioned across all tasks.
    """
    widths = checkpoints[0].widths
    weights = [ckpt.state[0] for ckpt in checkpoints]

    @F.arrow_udf("array<double>")
    def predict_udf(inputs: pa.Array) -> pa.Array:
        probs = np.column_stack(
            [
                _predict_probabilities(parameters, widths, inputs)
                for parameters in weights
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, probs.size + 1, len(weights), np.int32), probs.ravel()
        )

    repartitioned_df = df.repartition(task_count(df.sparkSession))
    scored_df = repartitioned_df.select(
        *passthrough_cols,
        F.posexplode(predict_udf(checkpoints[0].scaling.inputs())).alias(
            "pass_no", "probability"
        ),
    )
    epochs = F.lit([ckpt.passes for ckpt in checkpoints])
    return scored_df.withColumn("pass_no", epochs[F.col("pass_no")]).filter(
        "pass_no > 0"
    )


def evaluate_checkpoints(
    checkpoints: Sequence[Network], df: DataFrame, label_col: str, group_col: str
) -> DataFrame:
    """Compute ``rows``, ``loss`` and ``accuracy`` for one run, grouped by ``pass_no`` and the string ``group_col``.

    All ``checkpoints`` are evaluated in one scan: every task receives all their weights and emits only partial
    sums. ``batches`` is the number of batches each checkpoint was trained on.
    """
    widths = checkpoints[0].widths
    snapshots = [
        (ckpt.passes, ckpt.batches_learned, ckpt.state[0]) for ckpt in checkpoints
    ]

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = (
                batch["values"]
                .flatten()
                .to_numpy()
                .reshape(-1, widths[0] + 1)
                .astype(np.float32)
            )
            groups, sums = (
                batch[group_col].dictionary_encode(null_encoding="encode"),
                [],
            )
            for group_index, group_name in enumerate(groups.dictionary.to_pylist()):
                group_rows = matrix[groups.indices.to_numpy() == group_index]
                blocks = np.array_split(
                    group_rows[:, :-1], len(group_rows) // BLOCK_ROWS + 1
                )
                for *progress, parameters in snapshots:
                    probs = np.concatenate(
                        [
                            layers.forward(parameters, widths, block)[1]
                            for block in blocks
                        ]
                    )
                    sums.append(
                        (
                            group_name,
                            *progress,
                            *_compute_metric_sums(probs, group_rows[:, -1]),
                        )
                    )
            yield pa.record_batch(
                [
                    pa.array(*column)
                    for column in zip(zip(*sums), arrow_types, strict=True)
                ],
                col_names,
            )

    col_names = [group_col, "pass_no", "batches", "rows", "loss", "right"]
    arrow_types = [
        pa.string(),
        pa.int32(),
        pa.int64(),
        pa.int64(),
        pa.float64(),
        pa.int64(),
    ]
    schema = f"{group_col} string, pass_no int, batches bigint, rows bigint, loss double, right bigint"
    examples_df = df.select(group_col, checkpoints[0]._values(label_col)).repartition(
        task_count(df.sparkSession), "values"
    )
    agg_exprs = [
        "sum(rows) AS rows",
        "sum(loss) / sum(rows) AS loss",
        "sum(right) / sum(rows) AS accuracy",
    ]
    return (
        examples_df.mapInArrow(evaluate_partition, schema)
        .groupBy("pass_no", "batches", group_col)
        .agg(*map(F.expr, agg_exprs))
    )
