"""Out-of-bag and out-of-fold predictions: each training row is scored once, by trees not trained on it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedline.models.cells import Cells
from seedline.models.forest import (
    TREES,
    MaxDepth,
    Forest,
    lookup_leaf_values,
    plurality_vote,
)
from seedline.models.model_store import ModelStore, fingerprint
from seedline.operators.joins import stack
from seedline.session import scratch_table

FOLDS = 3


def out_of_bag_votes(forest: Forest, cells: Cells) -> DataFrame:
    """Return each tree's ``vote`` per cell, for the ``left_out`` rows missing from its bootstrap sample.

    A cell's ``rows`` are identical, so any of them can be designated out-of-bag. They are indexed from 0, and
    the out-of-bag rows form a contiguous range that begins at a random ``start`` and wraps around.
    """
    resamples_df = cells.resamples(forest.trees, forest.tree_count, forest.seed)
    scored_df = resamples_df.withColumn("vote", lookup_leaf_values("predicted", "int"))
    votes_df = scored_df.select(
        "tree", F.inline(F.arrays_zip("cells", "samples", "vote"))
    )
    start = F.expr(f"pmod(xxhash64({forest.seed}, tree, levels, label), rows)")
    return votes_df.select("tree", "cells.*", "samples.*", "vote").withColumn(
        "start", start
    )


def out_of_bag_predictions(forest: Forest, cells: Cells) -> DataFrame:
    """Return the out-of-bag ``predicted`` class for each training row, or null if it was in-bag for every tree.

    Vote counts change only at the boundaries of a tree's out-of-bag range, so each cell is run-length encoded as
    ``games`` rows starting at ``first_row``. Each tree adds at most two runs, so cost does not grow with cell size.
    """
    if (cells.rows, list(cells.features)) != (
        forest.train_rows,
        list(forest.features),
    ) or forest.seed is None:
        raise ValueError(
            "Out-of-bag votes need the forest as it was fitted, and the cells that it was fitted on."
        )
    vote_deltas_df = out_of_bag_votes(forest, cells).selectExpr(
        *("levels", "label", "rows", "vote"),
        "stack(3, start, 1, (start + left_out) % rows, -1, 0L, int(start + left_out >= rows)) AS (first_row, change)",
    )
    window = "PARTITION BY levels, label ORDER BY first_row"
    votes_sql = ", ".join(
        f"sum(sum(if(vote = {label}, change, 0))) OVER ({window})"
        for label in forest.classes or [0]
    )
    runs_df = vote_deltas_df.groupBy("levels", "label", "rows", "first_row").agg(
        F.expr(f"array({votes_sql}) AS votes"),
        F.expr(f"coalesce(lead(first_row) OVER ({window}), rows) AS end_row"),
    )
    return runs_df.select(
        "levels",
        F.col("label").alias(forest.label),
        "first_row",
        F.expr("end_row - first_row AS games"),
        plurality_vote("votes", forest.classes).alias("predicted"),
    )


def out_of_fold_predictions(
    train_df: DataFrame,
    label: str,
    features: Sequence[str],
    key: str,
    trees: int = TREES,
    depth: MaxDepth = None,
    num_folds: int = FOLDS,
    models: ModelStore | None = None,
) -> DataFrame:
    """Return each labeled row's ``key``, ``fold`` and the class ``predicted`` by a forest trained on the other folds.

    The prediction is null only if all rows fall into one fold. Folds are processed sequentially and their
    predictions cached in ``models``, so an interrupted run loses at most the fold in progress.
    """
    models = models or ModelStore(train_df.sparkSession)
    fold_col = F.pmod(F.xxhash64(F.lit("fold"), key), F.lit(num_folds)).alias("fold")
    labeled_df = scratch_table(
        train_df.dropna(subset=label).select(key, label, *features, fold_col)
    )
    key_params = {
        "rows": fingerprint(labeled_df, labeled_df.columns),
        "settings": [trees, depth],
    }

    def predict_fold(fold: int) -> DataFrame:
        test_df = labeled_df.filter(F.col("fold") == fold)
        fold_train_df = labeled_df.filter(F.col("fold") != fold)
        forest = Forest.fit(
            Cells.count(fold_train_df, label, features), trees, depth, models=models
        )
        scored_df = (
            forest.predict(test_df)
            if forest.train_rows
            else test_df.selectExpr("*", "int(NULL) AS predicted")
        )
        return scored_df.select(key, "fold", label, "predicted")

    return stack(
        models.fetch("out_of_fold", partial(predict_fold, i), fold=i, **key_params)
        for i in range(num_folds)
    )


def errors_by_class(predictions_df: DataFrame, label: str) -> DataFrame:
    """Count ``games`` and ``errors`` per class in out-of-bag or out-of-fold predictions; nulls count as errors."""
    games = F.col("games") if "games" in predictions_df.columns else F.lit(1)
    errors = F.when(F.col("predicted") == F.col(label), 0).otherwise(games)
    return predictions_df.groupBy(label).agg(
        F.sum(games).alias("games"), F.sum(errors).alias("errors")
    )
