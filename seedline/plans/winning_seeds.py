"""Jobs that predict the winning seed of historical games using naive Bayes and random forest models.

All jobs use games where both seeds are between 1 and 16 and, unless stated otherwise, the same 70/30
train/test split on a hash of the game ID. Jobs with the same ``output_dir`` share the models cached
there, so only the first one trains a forest.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedline.functions.seeds import SEEDS
from seedline.models.cells import Cells
from seedline.models.forest import TREES, MaxDepth, Forest
from seedline.models.forest_errors import (
    errors_by_class,
    out_of_bag_predictions,
    out_of_fold_predictions,
)
from seedline.models.model_store import ModelStore
from seedline.models.naive_bayes import (
    PRECEDING_COUNT_SQL,
    NaiveBayes,
    count_feature_values,
    with_probabilities,
)
from seedline.models.seed_models import (
    BAYES_FEATURES,
    LABEL_COLUMN,
    FEATURE_SETS,
    FOREST_FEATURES,
    MODELS,
    SeedModels,
)
from seedline.operators import evaluation
from seedline.operators.history import filter_valid_seeds
from seedline.operators.joins import stack
from seedline.operators.matchups import TieBreakRule
from seedline.operators.ranking import with_single_partition_rank
from seedline.operators.splits import assign_fold, split_by_hash, is_train
from seedline.plans.history import history_features
from seedline.session import run_in_parallel, resolve_output_dir, scratch_table
from seedline.sources.store import store, store_all
from seedline.sources.tables import create_local_df


def _load_games(
    spark: SparkSession, data_dir: str, ties: TieBreakRule = "winner"
) -> DataFrame:
    return filter_valid_seeds(history_features(spark, data_dir, ties))


def _load_train_test(
    spark: SparkSession, data_dir: str, ties: TieBreakRule = "winner"
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets with only the columns the models need."""
    games = _load_games(spark, data_dir, ties).select(
        "history_id", LABEL_COLUMN, "is_upset", *BAYES_FEATURES
    )
    split_df = split_by_hash(games, "history_id")
    return split_df.filter(is_train()), split_df.filter(~is_train())


def _fit_bayes(
    train: DataFrame, features: Sequence[str] = BAYES_FEATURES
) -> NaiveBayes:
    return NaiveBayes(
        count_feature_values(train, LABEL_COLUMN, features), LABEL_COLUMN, SEEDS
    )


def _unpivot_feature_sets(predictions: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot predictions to one row per game and feature set, with ``actual`` and ``predicted`` columns."""
    wide_df = predictions.withColumns(
        {
            "actual": F.col(LABEL_COLUMN),
            **{name: F.col(name).predicted for name in FEATURE_SETS},
        }
    )
    return wide_df.unpivot(
        ["actual", *id_columns], list(FEATURE_SETS), "feature_set", "predicted"
    )


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six-feature naive Bayes model as a table of class priors and conditional probabilities."""
    train, _ = _load_train_test(spark, data_dir)
    return with_probabilities(
        count_feature_values(train, LABEL_COLUMN, BAYES_FEATURES), LABEL_COLUMN
    )


def naive_bayes_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six-feature naive Bayes model trained on all games, for predicting future tournaments."""
    return with_probabilities(
        count_feature_values(
            _load_games(spark, data_dir), LABEL_COLUMN, BAYES_FEATURES
        ),
        LABEL_COLUMN,
    )


def naive_bayes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six-feature model's prediction and posterior probability for each test game."""
    train, test = _load_train_test(spark, data_dir)
    predictions = _fit_bayes(train).predict(test, {"pick": BAYES_FEATURES})
    return predictions.selectExpr(
        "history_id", LABEL_COLUMN, "pick.predicted AS predicted_seed", "pick.posterior"
    )


def naive_bayes_feature_sets(
    spark: SparkSession, data_dir: str, ties: TieBreakRule = "winner"
) -> DataFrame:
    """Compare test accuracy across feature sets: seeds only, plus team names, and plus round and region."""
    train, test = _load_train_test(spark, data_dir, ties)
    model = _fit_bayes(train)
    scored = _unpivot_feature_sets(
        model.predict(test, FEATURE_SETS), "high_seed", "low_seed"
    )
    impossible_count = F.expr(
        "count_if(predicted NOT IN (high_seed, low_seed)) AS impossible"
    )
    report = evaluation.accuracy(scored, ["feature_set"], impossible_count).select(
        "feature_set",
        model.train_rows.scalar().alias("train_rows"),
        F.col("cases").alias("test_rows"),
        "correct",
        "impossible",
        "accuracy",
    )
    return with_single_partition_rank(report, "correct")


def outcome_blind_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three feature sets, breaking seed ties by team name rather than by game result."""
    return naive_bayes_feature_sets(spark, data_dir, ties="team")


def seed_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dense 16x16 confusion matrix of winning seeds on the test set for each naive Bayes model."""
    train, test = _load_train_test(spark, data_dir)
    scored = _unpivot_feature_sets(_fit_bayes(train).predict(test, FEATURE_SETS))
    grid = create_local_df(
        spark,
        product(FEATURE_SETS, SEEDS, SEEDS),
        "feature_set string, actual int, predicted int",
    )
    grouped = stack([scored.withColumn("played", F.lit(True)), grid]).groupBy(
        *grid.columns
    )
    return grouped.agg(F.count("played").alias("games"))


def naive_bayes_pairing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each of the 136 seed pairings with the seeds-only model trained on all games."""
    games = _load_games(spark, data_dir)
    seed_columns = list(FEATURE_SETS["seeds"])
    grid = create_local_df(
        spark, combinations_with_replacement(SEEDS, 2), "high_seed int, low_seed int"
    )
    pairings = (
        stack([games.select(*seed_columns, LABEL_COLUMN), grid])
        .groupBy(*seed_columns)
        .agg(F.count(LABEL_COLUMN).alias("games"))
    )
    return (
        _fit_bayes(games, seed_columns)
        .predict(pairings, {"pick": seed_columns})
        .selectExpr(
            *pairings.columns,
            "pick.predicted AS predicted_seed",
            "element_at(pick.posteriors, high_seed) AS high_posterior",
            "element_at(pick.posteriors, low_seed) AS low_posterior",
        )
    )


def naive_bayes_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation and return the per-fold accuracy of each naive Bayes model."""
    games = _load_games(spark, data_dir).withColumn(
        "fold", assign_fold("history_id", folds)
    )
    models = NaiveBayes(
        count_feature_values(games, LABEL_COLUMN, BAYES_FEATURES, ["fold"]),
        LABEL_COLUMN,
        SEEDS,
        "fold",
    )
    scored = _unpivot_feature_sets(models.predict(games, FEATURE_SETS), "fold")
    metrics = evaluation.accuracy(scored, ["feature_set", "fold"]).join(
        models.train_rows, "fold"
    )
    return metrics.selectExpr(
        "feature_set", "fold", "train_rows", "cases AS test_rows", "correct", "accuracy"
    )


def naive_bayes_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six-feature model's accuracy for each year when trained only on earlier years."""
    games = _load_games(spark, data_dir).dropna(subset="year")
    models = NaiveBayes(
        count_feature_values(games, LABEL_COLUMN, BAYES_FEATURES, ["year"]),
        LABEL_COLUMN,
        SEEDS,
        "year",
        PRECEDING_COUNT_SQL,
    )
    scored = models.predict(games, {"pick": BAYES_FEATURES}).selectExpr(
        "*", f"{LABEL_COLUMN} AS actual", "pick.predicted"
    )
    favorite_accuracy = F.expr(
        "avg(int(winning_seed <= losing_seed)) AS favorite_accuracy"
    )
    metrics = evaluation.accuracy(
        scored, ["year"], favorite_accuracy
    ).withColumnRenamed("cases", "test_rows")
    return models.train_rows.join(metrics, "year")


def _fit_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    trees: int,
    depth: MaxDepth,
    label: str = LABEL_COLUMN,
) -> tuple[Forest, Cells, DataFrame]:
    """Fit the forest or load it from the model store, and return it with its training cells and the test set."""
    train, test = _load_train_test(spark, data_dir)
    cells = Cells.count(train, label, FOREST_FEATURES)
    return (
        Forest.fit(cells, trees, depth, models=ModelStore(spark, output_dir)),
        cells,
        test,
    )


def forest_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = TREES,
    depth: MaxDepth = None,
) -> DataFrame:
    """Return the forest's prediction for each test game, with the fraction of trees that voted for it."""
    forest, _, test = _fit_forest(spark, data_dir, output_dir, trees, depth)
    predictions = forest.predict(test).withColumnRenamed("predicted", "predicted_seed")
    return predictions.select(
        "history_id", "high_seed", "low_seed", LABEL_COLUMN, "predicted_seed", "support"
    )


def forest_split_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = TREES,
    depth: MaxDepth = None,
) -> DataFrame:
    """Train and save the forest, then count the total splits and root splits on each feature."""
    forest, _, _ = _fit_forest(spark, data_dir, output_dir, trees, depth)
    return forest.split_counts()


def export_full_grown_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = TREES,
) -> DataFrame:
    """Export all forest nodes as a flat table for auditing and scoring, and return the table.

    Writes the ``nodes``, the test ``predictions`` computed from that table alone, and their
    ``accuracy`` and ``confusion`` matrix to ``full_grown_forest``.
    """
    output_path = f"{resolve_output_dir(spark, output_dir)}/full_grown_forest"
    forest, cells, test = _fit_forest(spark, data_dir, output_dir, trees, None)
    exported = forest.export(cells)
    nodes = store(
        exported.withColumnsRenamed({"tree": "tree_no", "predicted": "predicted_seed"}),
        output_path,
        "nodes",
    )

    predictions = Forest.from_export(
        nodes.toDF(*exported.columns), LABEL_COLUMN, FOREST_FEATURES
    ).predict(test)
    scored = store(
        predictions.selectExpr(
            "history_id", f"{LABEL_COLUMN} AS actual", "predicted", "support"
        ),
        output_path,
        "predictions",
    )
    reports = {
        "accuracy": evaluation.accuracy(scored),
        "confusion": evaluation.build_confusion_matrix(scored, SEEDS),
    }
    store_all(spark, output_path, reports)
    return nodes


def _build_error_report(predictions: DataFrame) -> DataFrame:
    with_total = errors_by_class(predictions, LABEL_COLUMN).withColumn(
        LABEL_COLUMN, F.explode(F.array(LABEL_COLUMN, F.lit(0)))
    )
    totals = with_total.groupBy(LABEL_COLUMN).agg(
        F.sum("games").alias("games"), F.sum("errors").alias("errors")
    )
    return totals.withColumn("error_rate", F.col("errors") / F.col("games"))


def forest_error_estimate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = TREES,
    depth: MaxDepth = None,
    folds: int | None = None,
) -> DataFrame:
    """Estimate the forest's error from the training set, per winning seed and overall (reported as seed 0).

    Uses out-of-bag predictions by default, or out-of-fold predictions from cross-validation
    if ``folds`` is set.
    """
    if folds is None:
        forest, cells, _ = _fit_forest(spark, data_dir, output_dir, trees, depth)
        return _build_error_report(out_of_bag_predictions(forest, cells))
    (train, _), model_store = _load_train_test(spark, data_dir), ModelStore(
        spark, output_dir
    )
    predictions = out_of_fold_predictions(
        train,
        LABEL_COLUMN,
        FOREST_FEATURES,
        "history_id",
        trees,
        depth,
        folds,
        model_store,
    )
    return _build_error_report(predictions)


def forest_impurity_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = TREES,
    depth: MaxDepth = None,
) -> DataFrame:
    """Rank the forest's features by their share of the total decrease in Gini impurity."""
    forest, _, _ = _fit_forest(spark, data_dir, output_dir, trees, depth)
    return with_single_partition_rank(forest.impurity_importance(), "importance")


def forest_permutation_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = TREES,
    depth: MaxDepth = None,
) -> DataFrame:
    """Rank the forest's features by the drop in test accuracy when each one is permuted."""
    forest, _, test = _fit_forest(spark, data_dir, output_dir, trees, depth)
    return with_single_partition_rank(
        forest.permutation_importance(test, "history_id"), "importance"
    )


def upset_impurity_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = TREES,
    depth: MaxDepth = None,
) -> DataFrame:
    """Rank features by Gini impurity decrease in a forest trained to predict upsets."""
    forest, _, _ = _fit_forest(spark, data_dir, output_dir, trees, depth, "is_upset")
    return with_single_partition_rank(forest.impurity_importance(), "importance")


def upset_permutation_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = TREES,
    depth: MaxDepth = None,
) -> DataFrame:
    """Rank features by test-set permutation importance in a forest trained to predict upsets."""
    forest, _, test = _fit_forest(spark, data_dir, output_dir, trees, depth, "is_upset")
    return with_single_partition_rank(
        forest.permutation_importance(test, "history_id"), "importance"
    )


def _fit_all_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    trees: int,
    depth: MaxDepth,
) -> tuple[SeedModels, DataFrame, DataFrame]:
    """Return the four fitted models and the training and test sets. The history is read and split only once."""
    games = _load_games(spark, data_dir).select(
        "history_id", LABEL_COLUMN, *BAYES_FEATURES
    )
    split_df = scratch_table(split_by_hash(games, "history_id"))
    train = split_df.filter(is_train())
    test = split_df.filter(~is_train())
    return (
        SeedModels.fit(train, trees, depth, ModelStore(spark, output_dir)),
        train,
        test,
    )


def compare_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = TREES,
    depth: MaxDepth = None,
) -> DataFrame:
    """Rank the three naive Bayes models and the forest by test accuracy, and report kappa for each."""
    models, _, test = _fit_all_models(spark, data_dir, output_dir, trees, depth)
    return evaluation.ranking(
        evaluation.unpivot_predictions(models.predict(test), LABEL_COLUMN, MODELS)
    )


def predict_winning_seed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = TREES,
    depth: MaxDepth = None,
) -> DataFrame:
    """Train three naive Bayes models and the forest on the same split, and return their test predictions.

    Writes the predictions, each model's confusion matrix and statistics, the model ranking,
    and the forest's out-of-bag error and feature importances to ``winning_seed``.
    """
    output_path = f"{resolve_output_dir(spark, output_dir)}/winning_seed"
    models, train, test = _fit_all_models(spark, data_dir, output_dir, trees, depth)
    forest = models.forest

    def write_model_reports() -> DataFrame:
        stored = store(
            models.predict(test).select("history_id", LABEL_COLUMN, *MODELS),
            output_path,
            "predictions",
        )
        scored = evaluation.unpivot_predictions(stored, LABEL_COLUMN, MODELS)
        run_in_parallel(
            spark,
            lambda: store(
                evaluation.accuracy_significance(scored, ["model"]),
                output_path,
                "significance",
            ),
            lambda: store(evaluation.ranking(scored), output_path, "ranking"),
            lambda: store(
                evaluation.build_confusion_matrix(scored, SEEDS, ["model"]),
                output_path,
                "confusion",
            ),
            lambda: store(
                evaluation.compute_per_class_stats(scored, SEEDS, ["model"]),
                output_path,
                "per_class",
            ),
        )
        return stored

    def compute_oob_errors() -> DataFrame:
        return _build_error_report(
            out_of_bag_predictions(
                forest, Cells.count(train, LABEL_COLUMN, FOREST_FEATURES)
            )
        )

    return run_in_parallel(
        spark,
        write_model_reports,
        lambda: store(compute_oob_errors(), output_path, "forest_errors"),
        lambda: store(
            forest.impurity_importance(), output_path, "forest_impurity_importance"
        ),
        lambda: store(
            forest.permutation_importance(test, "history_id"),
            output_path,
            "forest_permutation_importance",
        ),
    )[0]
