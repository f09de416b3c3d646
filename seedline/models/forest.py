"""A random forest of fully grown trees, for categorical features and an integer label.

The forest is stored as a table with one row per tree; training, prediction and inspection are Spark queries.
MLlib's forest is not used because it limits depth to 30, keeps every node on the driver and in every task,
and does not expose a tree's out-of-bag rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seedline.models.cells import (
    Cells,
    replicate_cells_per_tree,
    with_join_hint,
    level,
    levels,
)
from seedline.models.model_store import ModelStore
from seedline.models.tree_growth import NODE_KEY, grow_trees
from seedline.operators.joins import lookup
from seedline.session import materialize, scratch_table
from seedline.sources.store import StoredTable
from seedline.sources.tables import create_local_df

TREES = 1000

# Maximum tree depth; None grows a tree until no split reduces impurity.
MaxDepth = int | None


def _collect_trees(nodes_df: DataFrame) -> DataFrame:
    """Collect each tree's ``nodes`` in breadth-first order, so the n-th parent's children are at 2n - 1 and 2n."""
    node = F.struct(
        F.length("path").alias("depth"), "path", *nodes_df.drop(*NODE_KEY).columns
    )
    return nodes_df.groupBy("tree").agg(
        F.sort_array(F.collect_list(node)).alias("nodes")
    )


def lookup_leaf_values(field: str, data_type: str) -> Column:
    """Route each cell in a block of ``cells`` through a tree's ``nodes`` and return ``field`` from its leaf."""

    def find_leaf_indices(
        feature: pa.Array, left_levels: pa.ListArray, cases: pa.ListArray
    ) -> np.ndarray:
        feature = feature.fill_null(-1).to_numpy()
        left_child = 2 * np.cumsum(feature >= 0) - 1
        values = cases.flatten().to_numpy().reshape(len(cases), -1)
        node_idx = np.zeros(len(cases), np.int64)
        # Levels are hashes, so adding the node index gives one lookup key per (node, level) pair.
        left_keys = np.sort(
            left_levels.flatten().to_numpy()
            + pc.list_parent_indices(left_levels).to_numpy()
        )
        active = np.arange(len(cases))
        while len(active := active[feature[node_idx[active]] >= 0]):
            current = node_idx[active]
            keys = values[active, feature[current]] + current
            node_idx[active] = left_child[current] + (
                left_keys.take(left_keys.searchsorted(keys), mode="clip") != keys
            )
        return node_idx

    @F.arrow_udf(f"array<{data_type}>")
    def get_leaf_values(
        node_values: pa.Array, feature: pa.Array, left_levels: pa.Array, cases: pa.Array
    ) -> pa.Array:
        trees = zip(node_values, feature, left_levels, cases, strict=True)
        leaf_values = [
            tree.values.take(find_leaf_indices(*(arg.values for arg in args)))
            for tree, *args in trees
        ]
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, leaf_values)]), pa.concat_arrays(leaf_values)
        )

    return get_leaf_values(
        f"nodes.{field}", "nodes.feature", "nodes.left_levels", "cells.levels"
    ).alias(field)


def plurality_vote(votes_col: str, classes: Sequence[int]) -> Column:
    """Return the class with the most votes (the smallest on ties), or null if there are no votes."""
    top_class = F.lit(list(classes)).cast("array<int>")[
        F.array_position(votes_col, F.array_max(votes_col)) - 1
    ]
    return F.when(F.array_max(votes_col) > 0, top_class)


def permute_each_feature(
    rows: DataFrame,
    features: Sequence[str],
    key: str,
    seed: int = 0,
    circle_size: int = 1000,
) -> DataFrame:
    """Return a copy of ``rows`` per ``feature`` with that feature permuted, plus an unchanged copy labeled null.

    Rows are hashed into buckets of about ``circle_size`` and values are shifted cyclically within each bucket,
    which permutes the whole table without a global sort.
    """
    num_buckets = max(math.ceil(rows.count() / circle_size), 1)
    window = Window.partitionBy(
        F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(num_buckets))
    )
    window = window.orderBy(F.xxhash64(F.lit(seed), key), key)
    values = F.struct(*features)
    permuted_cols = {
        name: F.when(F.col("feature") == name, F.col("_neighbor")[name]).otherwise(
            F.col(name)
        )
        for name in features
    }
    return (
        rows.withColumn(
            "_neighbor",
            F.coalesce(F.lead(values).over(window), F.first(values).over(window)),
        )
        .withColumn("feature", F.explode(F.lit([None, *features])))
        .withColumns(permuted_cols)
        .drop("_neighbor")
    )


@dataclass(frozen=True)
class Forest:
    """A table of ``tree_count`` trees with training metadata. ``trees`` is empty if there were no training rows."""

    features: Sequence[str]
    label: str
    classes: Sequence[int]
    train_rows: int
    tree_count: int
    seed: int | None
    trees: DataFrame

    @classmethod
    def fit(
        cls,
        cells: Cells,
        trees: int = TREES,
        depth: MaxDepth = None,
        seed: int = 0,
        models: ModelStore | None = None,
    ) -> Forest:
        """Train ``trees`` trees, to full depth unless ``depth`` is set, or load them if cached in ``models``.

        The result depends on the aggregated rows and on ``seed``, but not on partitioning or on the cluster.
        """
        trees_df = (models or ModelStore(cells.table.sparkSession)).fetch(
            "forest",
            lambda: _collect_trees(grow_trees(cells, trees, depth, seed)),
            rows=cells.fingerprint,
            settings=[trees, depth, seed],
        )
        return cls(
            cells.features,
            cells.label,
            cells.classes,
            cells.rows,
            trees,
            seed,
            trees_df,
        )

    def save(self, path: str) -> None:
        """Overwrite the forest at ``path``. The previous version stays readable until the write completes."""
        metadata = {
            name: value for name, value in vars(self).items() if name != "trees"
        }
        StoredTable(self.trees.sparkSession, path).replace(
            self.trees.withMetadata("tree", metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        """Load the forest most recently saved at ``path``."""
        trees_df = StoredTable(spark, path).read()
        return cls(**trees_df.schema["tree"].metadata, trees=trees_df)

    @property
    def nodes(self) -> DataFrame:
        """One row per node, with the columns documented in ``grow_trees``."""
        return self.trees.select("tree", F.inline("nodes"))

    def predict(self, rows: DataFrame, counted: bool = False) -> DataFrame:
        """Add the class with the most votes (the smallest on ties) as ``predicted``, and its vote share as ``support``.

        Each distinct feature combination is scored once and the predictions are joined back. Null and unseen
        values are scored too. A forest with no training rows returns an empty DataFrame.

        Set ``counted`` if ``rows`` is already aggregated by its features. Both sides are then similar in size, so a
        sort-merge join is used: a broadcast would collect the predictions on the driver and save almost no shuffle.
        """
        if not self.train_rows:
            return rows.limit(0).selectExpr(
                "*", "int(NULL) AS predicted", "double(NULL) AS support"
            )
        distinct_df = materialize(
            rows.select(levels(self.features).alias("levels")).distinct()
        )
        tree_votes_df = self._leaves(
            distinct_df, num_distinct := distinct_df.count(), "predicted", "int"
        )
        votes = F.expr(
            f"array({', '.join(f'count_if(predicted = {label})' for label in self.classes)}) AS votes"
        )
        predictions_df = tree_votes_df.groupBy("levels").agg(votes)
        predictions_df = predictions_df.select(
            F.col("levels").alias("_levels"),
            plurality_vote("votes", self.classes).alias("predicted"),
            (F.array_max("votes") / self.tree_count).alias("support"),
        )
        keyed_df = rows.withColumn("_levels", levels(self.features))
        predictions_df = scratch_table(predictions_df)
        predictions_df = (
            predictions_df.hint("merge")
            if counted
            else with_join_hint(predictions_df, num_distinct)
        )
        return lookup(keyed_df, predictions_df, ["_levels"]).drop("_levels")

    def _leaves(
        self, cases: DataFrame, size: int, field: str, data_type: str
    ) -> DataFrame:
        """Return each of the ``size`` rows of ``cases`` once per ``tree``, with ``field`` from the leaf it reaches."""
        replicated_df = replicate_cells_per_tree(
            cases, size, self.trees, self.tree_count
        )
        leaves_df = replicated_df.select(
            "tree", "cells", lookup_leaf_values(field, data_type)
        )
        return leaves_df.select("tree", F.inline(F.arrays_zip("cells", field))).select(
            "tree", "cells.*", field
        )

    def _feature_name(self) -> Column:
        return F.get(F.lit(list(self.features)), "feature").alias("feature")

    def split_counts(self) -> DataFrame:
        """Count the total splits and root splits for each feature the forest uses."""
        grouped = self.nodes.dropna(subset="feature").groupBy(self._feature_name())
        return grouped.agg(
            F.expr("count(*) AS splits"), F.expr("count_if(depth = 0) AS root_splits")
        )

    def impurity_importance(self) -> DataFrame:
        """Return each feature's share of the total sample-weighted Gini decrease, or 0 if there are no splits."""
        gains = dict(
            self.nodes.dropna(subset="feature")
            .groupBy(self._feature_name())
            .sum("gain")
            .collect()
        )
        rows = [
            (name, self.train_rows, gains.get(name, 0) / (sum(gains.values()) or 1))
            for name in self.features
        ]
        return create_local_df(
            self.trees.sparkSession,
            rows,
            "feature string, train_rows bigint, importance double",
        )

    def permutation_importance(
        self, test_df: DataFrame, key: str, seed: int = 0
    ) -> DataFrame:
        """Compute the accuracy on ``test_df`` before and after permuting each feature."""
        permuted = permute_each_feature(
            test_df.select(key, self.label, *self.features), self.features, key, seed
        )
        permuted = permuted.groupBy(
            "feature", F.col(self.label).alias("actual"), *self.features
        )
        scores = self.predict(
            materialize(permuted.agg(F.expr("count(*) AS games"))), counted=True
        ).groupBy("feature")
        scores = scores.agg(
            F.expr("sum(games) AS test_rows"),
            F.expr(
                "sum(if(predicted = actual, games, 0)) / sum(games) AS shuffled_accuracy"
            ),
        )
        baseline_accuracy = F.expr(
            "max(if(feature IS NULL, shuffled_accuracy, NULL)) OVER () AS accuracy"
        )
        return (
            scores.select(
                "feature", "test_rows", baseline_accuracy, "shuffled_accuracy"
            )
            .withColumn("importance", F.col("accuracy") - F.col("shuffled_accuracy"))
            .dropna(subset="feature")
        )

    def export(self, cells: Cells) -> DataFrame:
        """Export the nodes in a library-independent format, given the ``cells`` the forest was trained on.

        A split node has a ``feature`` name and ``left_values``, a JSON array of strings and nulls; all other
        values go right. ``train_rows`` counts the training rows that reach a node, whether in-bag or out-of-bag.
        """
        nodes_df = self.nodes
        split_key = ["feature", "left_levels"]
        values_df = cells.table.select(
            F.posexplode("values").alias("feature", "value")
        ).distinct()
        split_levels_df = (
            nodes_df.select(*split_key)
            .distinct()
            .withColumn("level", F.explode("left_levels"))
        )
        # Size estimates for stored trees are far below their exploded size, so hint every join to prevent a broadcast.
        values_df = values_df.withColumn("level", level(F.col("value"))).hint("merge")
        left_values = lookup(split_levels_df, values_df, ["feature", "level"]).groupBy(
            *split_key
        )
        left_values = left_values.agg(
            F.expr(
                "to_json(sort_array(collect_list(struct(value))).value) AS left_values"
            )
        )
        split_nodes_df = lookup(
            nodes_df.filter("feature IS NOT NULL"), left_values.hint("merge"), split_key
        )
        all_nodes_df = split_nodes_df.unionByName(
            nodes_df.filter("feature IS NULL"), allowMissingColumns=True
        )

        leaf_counts_df = self._leaves(
            cells.table.select("levels", "rows"), cells.size, "path", "string"
        )
        leaf_counts_df = leaf_counts_df.groupBy(*NODE_KEY).agg(
            F.sum("rows").alias("rows")
        )
        paths_df = leaf_counts_df.selectExpr(
            "*", "explode(sequence(0, length(path))) AS depth"
        )
        paths_df = paths_df.groupBy("tree", F.expr("left(path, depth) AS path")).agg(
            F.sum("rows").alias("train_rows")
        )
        return all_nodes_df.join(paths_df.hint("merge"), NODE_KEY).select(
            *NODE_KEY,
            self._feature_name(),
            "left_values",
            "draws",
            "gini",
            "predicted",
            "train_rows",
        )

    @classmethod
    def from_export(
        cls, export_df: DataFrame, label: str, features: Sequence[str]
    ) -> Forest:
        """Rebuild a forest that supports ``predict`` from the output of ``export`` alone."""
        index = (
            F.nullif(
                F.array_position(F.lit(list(features)), F.col("feature")), F.lit(0)
            ).cast("int")
            - 1
        )
        error = F.when(
            F.isnotnull("feature"),
            F.raise_error(F.concat(F.lit("Unknown feature "), "feature")),
        )
        left_levels = F.transform(
            F.from_json("left_values", "array<string>"), level
        ).alias("left_levels")
        nodes_df = export_df.select(
            *NODE_KEY,
            F.coalesce(index, error).alias("feature"),
            left_levels,
            "predicted",
        )
        aggs = [
            "sort_array(collect_set(predicted))",
            "coalesce(max(train_rows), 0)",
            "count_if(path = '')",
        ]
        return cls(
            features,
            label,
            *export_df.selectExpr(*aggs).first(),
            None,
            scratch_table(_collect_trees(nodes_df)),
        )
