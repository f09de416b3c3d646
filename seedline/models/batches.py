"""Pack training rows into numeric blocks once, for reuse across many training jobs.

Rows are assigned to blocks and batches by a hash of their key, independent of the cluster and input partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedline.operators.ranking import with_running_totals
from seedline.session import scratch_table, get_shared_dir, task_count

# Target rows per block, chosen so that a block's activations fit in the CPU cache.
BLOCK_ROWS = 512

# Minimum number of blocks that justifies the overhead of launching a task.
_BLOCKS_PER_TASK = 6

# Each task sends a full gradient at every step, so a core gets an additional task only above this many blocks.
_BLOCKS_PER_WAVE = 2048

# Above this many rows per batch, training time dominates and rereading the batch at each step costs little.
CACHED_ROWS = 500_000


class Batch(NamedTuple):
    """A batch's matrix ``blocks`` and the number of ``tasks`` they are partitioned across."""

    blocks: RDD
    tasks: int


def lay_out(
    examples: DataFrame, rows: int, batches: int, exact_rows: int | None = None
) -> DataFrame:
    """Pack ``rows`` examples, each with a random ``draw`` and ``values``, into one ``matrix`` per ``batch`` block.

    If ``exact_rows`` is set, every block except the last has that many rows. Multiple batches are written to
    shared storage partitioned by batch, so reading one batch scans only its own rows.
    """
    num_blocks = math.ceil(rows / batches / (exact_rows or BLOCK_ROWS))
    num_tasks = min(
        task_count(examples.sparkSession),
        num_blocks if exact_rows else math.ceil(num_blocks / _BLOCKS_PER_TASK),
    )
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        num_tasks, num_cores * math.ceil(num_blocks / num_cores / _BLOCKS_PER_WAVE)
    )
    if exact_rows:
        numbered = with_running_totals(
            examples, [], ["draw", "values"], {"place": F.lit(1)}
        )
        with_block_ids = numbered.selectExpr(
            f"(place - 1) div {exact_rows} AS block", "values"
        )
    else:
        with_block_ids = examples.selectExpr(
            f"pmod(draw, {num_blocks * batches}) AS block", "values"
        )

    def pack_block(block: pa.Table) -> pa.Table:
        matrix = (
            block["values"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(block), -1)
            .astype(np.float32)
        )
        batch_id = block["block"][0].as_py() % batches
        return pa.table(
            {"batch": [batch_id], "matrix": [matrix[np.lexsort(matrix.T)].tobytes()]}
        )

    partitioned = with_block_ids.selectExpr(
        "*", f"int(block div {batches} % {num_tasks}) AS task"
    ).repartitionById(num_tasks, "task")
    packed = partitioned.groupBy("task", "block").applyInArrow(
        pack_block, "batch bigint, matrix binary"
    )
    return packed if batches == 1 else scratch_table(packed, ["batch"])


@contextmanager
def cached_batches(
    layout: DataFrame, batches: int, rows: int = 0
) -> Iterator[list[Batch]]:
    """Yield the batches as cached RDDs of matrices. Each step is a job, and RDD jobs launch much faster than queries.

    Caching pins each task to the executor that first ran it. With concurrent jobs, one executor can get more tasks
    than it has cores and become a straggler at every step. So if the total ``rows`` exceed ``CACHED_ROWS`` per
    batch, the batches are only checkpointed to shared storage, where any free core can read them.
    """

    def cache_batch(batch_id: int) -> Batch:
        blocks = layout.filter(F.col("batch") == batch_id).rdd.map(
            lambda row: row.matrix
        )
        # Without a checkpoint, every step would send the whole query plan to its tasks.
        blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        if rows > batches * CACHED_ROWS:
            blocks.count()
            blocks.unpersist(blocking=True)
        return Batch(blocks, blocks.getNumPartitions())

    get_shared_dir(layout.sparkSession)
    cached = [cache_batch(batch_id) for batch_id in range(batches)]
    try:
        yield cached
    finally:
        for batch in cached:
            batch.blocks.unpersist()
