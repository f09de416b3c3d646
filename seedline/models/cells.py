"""Aggregate categorical training rows into contingency table cells, one per combination of feature values and class.

Rows within a cell are interchangeable, so the aggregation is lossless. It takes a single scan, and all
downstream work scales with the number of cells rather than the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedline.functions.text import quoted
from seedline.models.model_store import checksum
from seedline.session import materialize

# Target number of cells per block.
BLOCK_CELLS = 2048

# Maximum number of cells (tens of megabytes) to broadcast to the trees. Larger tables are shuffled.
BROADCAST_CELLS = 250_000

# Possible draw counts for one row in a bootstrap sample. Higher counts have a probability below 1 in 10^19.
_BOOTSTRAP_COUNTS = np.arange(21)


def level(value: Column) -> Column:
    """Encode a category as a 64-bit hash of its exact string value, treating null as its own category."""
    return F.xxhash64(value.cast("string"))


def levels(features: Sequence[str]) -> Column:
    """Return an array column with the ``level`` of each feature."""
    return F.array(*[level(F.col(quoted(name))) for name in features])


def block_count(cell_count: int) -> int:
    """Return the number of blocks needed for ``cell_count`` cells."""
    return max(math.ceil(cell_count / BLOCK_CELLS), 1)


def with_join_hint(cells: DataFrame, cell_count: int) -> DataFrame:
    """Add a broadcast or merge join hint based on ``cell_count``, since the table's stored size is misleadingly small."""
    return cells.hint("broadcast" if cell_count <= BROADCAST_CELLS else "merge")


def replicate_cells_per_tree(
    cells: DataFrame, cell_count: int, trees: DataFrame, tree_count: int
) -> DataFrame:
    """Replicate all ``cells`` for each ``tree`` (numbered from 1), returning one row per tree and ``block``."""
    blocks = cells.groupBy(
        F.pmod(F.xxhash64("levels"), F.lit(block_count(cell_count)))
        .cast("int")
        .alias("block")
    )
    blocks = blocks.agg(
        F.sort_array(F.collect_list(F.struct(*cells.columns))).alias("cells")
    )
    if cell_count <= BROADCAST_CELLS:
        tree_blocks = trees.selectExpr(
            "*", f"explode(sequence(0, {block_count(cell_count) - 1})) AS block"
        )
        return tree_blocks.join(F.broadcast(blocks), "block")
    return blocks.selectExpr("*", f"explode(sequence(1, {tree_count})) AS tree").join(
        trees.hint("merge"), "tree"
    )


def _samples(seed: int) -> Column:
    """Sample the bootstrap ``draws`` and out-of-bag row count (``left_out``) for each of a tree's ``cells``.

    This is a row-level Poisson bootstrap: it samples how many of a cell's rows are drawn zero times, once, twice
    and so on. One draw per block is guaranteed, with the rate reduced to compensate, so no sample is empty.
    """

    def sample_block(
        row_counts: np.ndarray, rng: np.random.Generator
    ) -> dict[str, np.ndarray]:
        rate = 1 - 1 / row_counts.sum()
        histogram = rng.multinomial(
            row_counts,
            np.exp(-rate)
            * rate**_BOOTSTRAP_COUNTS
            / np.maximum(_BOOTSTRAP_COUNTS, 1).cumprod(),
        )
        draws = histogram @ _BOOTSTRAP_COUNTS
        out_of_bag = histogram[:, 0].copy()
        forced_cell = rng.choice(len(row_counts), p=row_counts / row_counts.sum())
        draws[forced_cell] += 1
        out_of_bag[forced_cell] -= (
            rng.integers(row_counts[forced_cell]) < out_of_bag[forced_cell]
        )
        return {"draws": draws, "left_out": out_of_bag}

    @F.arrow_udf("array<struct<draws bigint, left_out bigint>>")
    def bootstrap(
        tree_ids: pa.Array, block_ids: pa.Array, cell_sizes: pa.Array
    ) -> pa.Array:
        samples = [
            sample_block(
                row_counts.values.to_numpy(),
                np.random.default_rng([seed, tree_id, block_id]),
            )
            for tree_id, block_id, row_counts in zip(
                tree_ids.to_pylist(), block_ids.to_pylist(), cell_sizes, strict=True
            )
        ]
        flattened = pa.record_batch(
            {
                name: np.concatenate([sample[name] for sample in samples])
                for name in samples[0]
            }
        )
        return pa.ListArray.from_arrays(
            cell_sizes.offsets.to_numpy() - cell_sizes.offsets[0].as_py(),
            flattened.to_struct_array(),
        )

    return bootstrap("tree", "block", "cells.rows")


@dataclass(frozen=True)
class Cells:
    """A ``table`` of ``size`` cells aggregated from ``rows`` training rows, with a ``fingerprint`` of that data.

    The table holds each cell's feature ``values`` as strings, their ``levels``, its ``label`` and its ``rows`` count.
    """

    features: Sequence[str]
    label: str
    table: DataFrame
    classes: Sequence[int]
    size: int
    rows: int
    fingerprint: str

    @classmethod
    def count(
        cls, train_df: DataFrame, label_col: str, features: Sequence[str]
    ) -> Cells:
        """Count rows per cell, skipping null labels. ``label_col`` must be a low-cardinality integer column."""
        values = F.array(*[F.col(quoted(name)).cast("string") for name in features])
        counts = (
            train_df.dropna(subset=label_col)
            .groupBy(*map(quoted, [label_col, *features]))
            .agg(F.count("*").alias("_rows"))
        )
        table = counts.select(
            values, levels(features), F.col(quoted(label_col)).cast("int"), "_rows"
        )
        table = materialize(table.toDF("values", "levels", "label", "rows"))
        summary_exprs = map(
            F.expr,
            ["sort_array(collect_set(label))", "count(*)", "coalesce(sum(rows), 0)"],
        )
        return cls(
            features,
            label_col,
            table,
            *table.agg(*summary_exprs, checksum(["levels", "label", "rows"])).collect()[
                0
            ],
        )

    def resamples(self, trees: DataFrame, tree_count: int, seed: int) -> DataFrame:
        """Add each tree's blocks of ``cells`` and their bootstrap ``samples``, determined by the counts and ``seed``."""
        replicated = replicate_cells_per_tree(
            self.table.drop("values"), self.size, trees, tree_count
        )
        return replicated.withColumn("samples", _samples(seed))
