"""Level-wise training of all trees in a random forest, with one aggregation and one join per level.

Spark sums each active node's bootstrap counts by feature value and class, selects the best split from those
histograms, and routes the node's cells to its two children. Nodes remain DataFrame rows throughout and are never
collected to the driver, so their number and depth are unbounded. Each level is checkpointed and holds only the
active nodes.

If a tree's cells fit in a few blocks, the data is partitioned by tree once and all levels run without a shuffle.
Larger trees are distributed across the cluster by block, and only their aggregates are combined.

Both joins use explicit strategy hints. Spark estimates an array's size as one element, so it would treat a level
of any size as a small table and collect it on the driver for a broadcast join.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from seedline.models.cells import Cells, block_count
from seedline.operators.joins import lookup, stack
from seedline.session import materialize_in_isolated_session, materialize, task_count

logger = logging.getLogger(__name__)

# A node is identified by its tree and its path of L/R branches from the root.
NODE_KEY = ["tree", "path"]

# Approximate number of (tree, cell) pairs that justifies the overhead of a task.
_PAIRS_PER_TASK = 100_000

# A tree with up to this many blocks (a few megabytes) stays in a single partition.
_BLOCKS_IN_PLACE = 16

# With these settings, a checkpoint preserves its partitioning by tree and a join on the node key can reuse it.
_NO_SHUFFLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}

# Gini impurity decrease, weighted by the node's sample count, from splitting the categories in ``before`` from the
# rest. It is written as a sum of squares so that it is exactly 0 when both sides have the same class distribution.
_GAIN_SQL = """
    aggregate(zip_with(before.counts, counts, (part, whole) -> part * draws - whole * before.draws),
              0D, (total, gap) -> total + gap * gap) / (draws * before.draws * (draws - before.draws))
"""

# Sort each feature's categories by their proportion of the node's majority class and choose the best split point.
# This is optimal for two classes; for more, it finds a split with positive gain whenever one exists. The smaller
# side goes left, so unseen categories follow the larger side. Deep nodes contain few classes, so the search
# considers only those ``present`` and skips pure nodes.
_BEST_SPLITS_SQL = """
WITH tallies AS (
    SELECT tree, path, feature, cell.levels[feature] AS level, sum(cell.draws) AS draws, array({sums}) AS counts
    FROM {{blocks}}
    LATERAL VIEW OUTER inline(slice(sort_array(array({lots})), 1, {tries})) AS lot, feature
    LATERAL VIEW OUTER explode(cells) AS cell
    GROUP BY tree, path, feature, cell.levels[feature]
), nodes AS (
    SELECT tree, path, sum(draws) / {tries} AS draws, collect_list(struct(feature, level, draws, counts)) AS tallies
    FROM tallies GROUP BY tree, path
), totals AS (
    SELECT *, aggregate(
        filter(tallies, (it, place) -> place > 0 AND it.feature = tallies[0].feature),
        tallies[0].counts, (total, it) -> zip_with(total, it.counts, (a, b) -> a + b)
    ) AS counts
    FROM nodes
), classes AS (
    SELECT *, int(array_position(counts, array_max(counts))) - 1 AS commonest,
           CASE WHEN array_max(counts) < draws THEN filter(array({places}), n -> counts[n] > 0D) END AS present
    FROM totals
), lined_up AS (
    SELECT tree, path, draws, transform(present, n -> counts[n]) AS counts, commonest,
        CASE WHEN present IS NOT NULL AND {may_split} THEN sort_array(transform(tallies, it -> struct(
            it.feature, it.counts[commonest] / it.draws AS share,
            array_position(it.counts, array_max(it.counts)) AS own_commonest, it.level, it.draws,
            transform(present, n -> it.counts[n]) AS counts
        ))) END AS line
    FROM classes
), cut AS (
    SELECT *, aggregate(
        line,
        struct(-1 AS feature, draws, counts, 0 AS seen, struct(0D AS gain, 0 AS place, 0D AS draws) AS best),
        (before, it) -> if(
            it.feature != before.feature,
            struct(it.feature, it.draws, it.counts, before.seen + 1 AS seen, before.best),
            struct(
                it.feature, before.draws + it.draws AS draws,
                zip_with(before.counts, it.counts, (a, b) -> a + b) AS counts, before.seen + 1 AS seen,
                greatest(before.best, struct({gain} AS gain, before.seen AS place, before.draws)) AS best
            )
        )
    ).best AS best
    FROM lined_up
)
SELECT tree, path,
       CASE WHEN best.gain > 0D THEN line[best.place].feature END AS feature,
       CASE WHEN best.gain > 0D THEN filter(
           line,
           (it, place) -> it.feature = line[best.place].feature AND (place < best.place) = (2D * best.draws < draws)
       ).level END AS left_levels,
       array({classes})[commonest] AS predicted,
       bigint(draws) AS draws,
       coalesce(1D - aggregate(counts, 0D, (sum, n) -> sum + n * n) / draws / draws, 0D) AS gini,
       coalesce(best.gain, 0D) AS gain
FROM cut
"""

_SAMPLED_CELLS_SQL = """filter(
    zip_with(cells, samples, (cell, sample) -> struct(cell.levels, cell.label, double(sample.draws) AS draws)),
    cell -> cell.draws > 0D
)"""

_CHILD_NODES_SQL = """CASE WHEN feature IS NOT NULL THEN filter(array(
    struct('L' AS turn, filter(cells, it -> array_contains(left_levels, it.levels[feature])) AS cells),
    struct('R' AS turn, filter(cells, it -> NOT array_contains(left_levels, it.levels[feature])) AS cells)
), child -> size(child.cells) > 0) END AS children"""


def _build_split_query(
    num_features: int, classes: Sequence[int], max_depth: int | None, seed: int
) -> str:
    return _BEST_SPLITS_SQL.format(
        lots=", ".join(
            f"struct(xxhash64({seed}, tree, path, {index}), {index})"
            for index in range(num_features)
        ),
        tries=math.ceil(math.sqrt(num_features)),
        sums=", ".join(
            f"sum(if(cell.label = {label}, cell.draws, 0D))" for label in classes
        ),
        classes=", ".join(map(str, classes)),
        places=", ".join(map(str, range(len(classes)))),
        may_split="true" if max_depth is None else f"length(path) < {max_depth}",
        gain=_GAIN_SQL,
    )


def grow_trees(
    cells: Cells, num_trees: int, max_depth: int | None, seed: int
) -> DataFrame:
    """Grow ``num_trees`` trees, each on its own bootstrap sample of ``cells``, and return one row per node.

    Each node considers ``ceil(sqrt(num_features))`` random features, and splits if that reduces Gini impurity and
    its depth is less than ``max_depth``. Split nodes have a ``feature`` index, ``left_levels`` and ``gain``.
    Every node has a sample count (``draws``), an impurity (``gini``) and a majority class (``predicted``).
    """
    if num_trees < 1:
        raise ValueError("A forest needs at least one tree.")
    spark = cells.table.sparkSession
    split_query = _build_split_query(
        len(cells.features), cells.classes or [0], max_depth, seed
    )
    partition_by_tree = block_count(math.ceil(cells.size / _BLOCKS_IN_PLACE)) == 1
    num_partitions = min(
        cells.size * num_trees // _PAIRS_PER_TASK + 1, task_count(spark)
    )

    def split_level(blocks_df: DataFrame) -> tuple[DataFrame, bool]:
        """Return the materialized level and whether any node split, observed during the write to avoid an extra job."""
        splits_df = blocks_df.sparkSession.sql(split_query, blocks=blocks_df)
        observation = Observation()
        if partition_by_tree:
            joined_df = blocks_df.join(splits_df.hint("shuffle_hash"), NODE_KEY)
        else:
            joined_df = lookup(blocks_df, splits_df.hint("merge"), NODE_KEY, "inner")
        level_df = materialize(
            joined_df.selectExpr(*splits_df.columns, _CHILD_NODES_SQL).observe(
                observation, F.count("feature").alias("n")
            )
        )
        return level_df, observation.get["n"] > 0

    tree_ids_df = spark.range(
        1, num_trees + 1, numPartitions=num_partitions
    ).selectExpr("int(id) AS tree")
    roots_df = cells.resamples(tree_ids_df, num_trees, seed).selectExpr(
        "tree", "'' AS path", f"{_SAMPLED_CELLS_SQL} AS cells"
    )
    if partition_by_tree:
        roots_df = materialize_in_isolated_session(
            roots_df, _NO_SHUFFLE_CONF
        ).repartition(num_partitions, "tree")
        roots_df = roots_df.groupBy(*NODE_KEY).agg(
            F.flatten(F.collect_list("cells")).alias("cells")
        )
    level_dfs = []
    active_nodes_df = materialize(roots_df)
    has_next_level = True
    while has_next_level:
        logger.info("Growing level %d", len(level_dfs))
        level_df, has_next_level = split_level(active_nodes_df)
        level_dfs.append(level_df)
        children_df = level_df.selectExpr(*NODE_KEY, "inline(children)")
        active_nodes_df = children_df.selectExpr(
            "tree", "concat(path, turn) AS path", "cells"
        )
    nodes_df = stack(level_dfs).drop("children")
    return nodes_df if partition_by_tree else nodes_df.distinct()
