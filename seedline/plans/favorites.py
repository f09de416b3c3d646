"""Jobs that train models on earlier seasons to predict whether the favorite wins, and evaluate them on later seasons.

Jobs that produce a single trained network checkpoint it to ``output_dir``. If interrupted and rerun,
they resume automatically and produce the same network.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedline.functions.rates import threshold_prediction
from seedline.models.logistic import Logistic
from seedline.models.model_store import ModelStore
from seedline.models.network import (
    DEFAULT_EPOCHS,
    Network,
    NetworkConfig,
    evaluate_checkpoints,
    score_checkpoints,
)
from seedline.operators import evaluation
from seedline.operators.joins import stack
from seedline.operators.matchups import (
    LABEL,
    get_feature_columns,
    build_possible_matchups,
)
from seedline.operators.ranking import with_single_partition_rank
from seedline.operators.splits import TEST, TRAIN, is_train
from seedline.plans.matchups import (
    BASIC,
    DETAILED,
    OUTCOME_BLIND,
    MatchupVariant,
    load_entrants,
)
from seedline.session import run_in_parallel, materialize, resolve_output_dir
from seedline.sources.store import StoredTable, store, store_all
from seedline.sources.tables import load_table

BUDGETS = (128, 256, 512)
SHORT_BUDGETS = (1, 4, 16)

# Overrides for the ``NetworkConfig`` defaults, such as {"hidden": [32, 16]}.
ConfigOverrides = Mapping[str, object] | None

# Over thousands of updates, the default weight penalty would collapse a deep network to a constant output.
MANY_UPDATES = {"weight_penalty": 0.004}

# Maximum number of epoch checkpoints held in memory and sent to Spark tasks at a time.
_STAGES_PER_SCAN = 100


def fit_network(
    spark: SparkSession,
    data_dir: str,
    variant: MatchupVariant,
    passes: int = DEFAULT_EPOCHS,
    settings: ConfigOverrides = None,
    with_identifiers: bool = False,
    output_dir: str | None = None,
) -> tuple[Network, DataFrame]:
    """Train a network on a variant's training seasons and return it with all matchups, labeled by split.

    If ``with_identifiers`` is set, season, day and team IDs are also used as features. Training resumes from any
    checkpoint in the model store at ``output_dir`` that matches the data and settings.
    """
    matchups_df = materialize(variant.split(spark, data_dir))
    model_store = ModelStore(spark, output_dir)
    train_df = matchups_df.filter(is_train())
    feature_columns = get_feature_columns(matchups_df, with_identifiers)
    return (
        Network.fit(
            train_df,
            feature_columns,
            LABEL,
            "game_id",
            model_store,
            passes,
            NetworkConfig(**(settings or {})),
        ),
        matchups_df,
    )


def load_or_train_network(
    spark: SparkSession,
    data_dir: str,
    variant: MatchupVariant,
    path: str,
    passes: int = DEFAULT_EPOCHS,
    output_dir: str | None = None,
) -> Network:
    """Load the network at ``path``, training and saving one first if no trained network exists there."""
    if (
        StoredTable(spark, path).exists()
        and (network := Network.load(spark, path)).passes
    ):
        return network
    fit_network(spark, data_dir, variant, passes, output_dir=output_dir)[0].save(
        spark, path
    )
    return Network.load(spark, path)


def _run_both_variants(
    spark: SparkSession, job: Callable[[MatchupVariant], DataFrame]
) -> list[DataFrame]:
    return run_in_parallel(spark, partial(job, BASIC), partial(job, DETAILED))


def _predict_and_report(
    network: Network, rows: DataFrame, report_dir: str
) -> DataFrame:
    """Write the network, its predictions for ``rows`` and the evaluation reports, and return the predictions."""
    spark = rows.sparkSession

    def write_predictions_and_reports() -> DataFrame:
        probabilities_df = network.score(rows).select(
            "game_id", "season", "split", LABEL, "probability"
        )
        predictions_df = store(
            probabilities_df.withColumn(
                "prediction", threshold_prediction("probability")
            ),
            report_dir,
            "predictions",
        )
        scored_df = predictions_df.withColumnsRenamed(
            {LABEL: "actual", "prediction": "predicted"}
        )
        reports = {
            "metrics": evaluation.compute_error_metrics(scored_df, ["split"]),
            "confusion": evaluation.build_confusion_matrix(
                scored_df, [0, 1], ["split"]
            ),
        }
        store_all(spark, report_dir, reports)
        return predictions_df

    return run_in_parallel(
        spark,
        write_predictions_and_reports,
        lambda: network.save(spark, f"{report_dir}/model"),
        lambda: store(network.curve(spark).coalesce(1), report_dir, "training_curve"),
    )[0]


def predict_favorite_basic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    passes: int = DEFAULT_EPOCHS,
    settings: ConfigOverrides = None,
    with_identifiers: bool = False,
) -> DataFrame:
    """Train the network on seeds and season records before 2010, and score every matchup.

    Writes the model, predictions, training curve, and per-split metrics and confusion matrices
    to ``favorite_basic``.
    """
    network, matchups_df = fit_network(
        spark, data_dir, BASIC, passes, settings, with_identifiers, output_dir
    )
    return _predict_and_report(
        network, matchups_df, f"{resolve_output_dir(spark, output_dir)}/favorite_basic"
    )


def predict_favorite_detailed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    passes: int = DEFAULT_EPOCHS,
    settings: ConfigOverrides = None,
    with_identifiers: bool = False,
) -> DataFrame:
    """Train the network on seeds and box-score averages before 2015, and score every matchup.

    Writes the same tables as ``predict_favorite_basic`` to ``favorite_detailed``.
    """
    network, matchups_df = fit_network(
        spark, data_dir, DETAILED, passes, settings, with_identifiers, output_dir
    )
    return _predict_and_report(
        network,
        matchups_df,
        f"{resolve_output_dir(spark, output_dir)}/favorite_detailed",
    )


def predict_favorite_outcome_blind(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    passes: int = DEFAULT_EPOCHS,
    settings: ConfigOverrides = None,
) -> DataFrame:
    """Run the basic job on matchups without label leakage, so the test metrics reflect real-world performance.

    Writes the same tables as ``predict_favorite_basic`` to ``favorite_outcome_blind``.
    """
    network, matchups_df = fit_network(
        spark, data_dir, OUTCOME_BLIND, passes, settings, output_dir=output_dir
    )
    return _predict_and_report(
        network,
        matchups_df,
        f"{resolve_output_dir(spark, output_dir)}/favorite_outcome_blind",
    )


def train_basic_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    passes: int = DEFAULT_EPOCHS,
    settings: ConfigOverrides = None,
) -> DataFrame:
    """Train the basic network, store it as ``favorite_basic/model`` and return its loss and accuracy per pass."""
    network, _ = fit_network(
        spark, data_dir, BASIC, passes, settings, output_dir=output_dir
    )
    network.save(spark, f"{resolve_output_dir(spark, output_dir)}/favorite_basic/model")
    return network.curve(spark)


def score_held_out_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the games from 2010 on with the network in ``favorite_basic/model``, training it only if absent."""
    path = f"{resolve_output_dir(spark, output_dir)}/favorite_basic/model"
    network = load_or_train_network(spark, data_dir, BASIC, path, output_dir=output_dir)
    scored_df = network.score(
        BASIC.matchups(spark, data_dir).filter(F.col("season") >= BASIC.cutoff)
    )
    return scored_df.select(
        "game_id",
        LABEL,
        "probability",
        threshold_prediction("probability").alias("prediction"),
    )


def network_training_curve(
    spark: SparkSession,
    data_dir: str,
    passes: int = DEFAULT_EPOCHS,
    settings: ConfigOverrides = None,
) -> DataFrame:
    """Return the per-epoch training loss and accuracy of the basic and detailed networks."""

    def build_training_curve(variant: MatchupVariant) -> DataFrame:
        network, _ = fit_network(spark, data_dir, variant, passes, settings)
        return network.curve(spark).select(F.lit(variant.name).alias("variant"), "*")

    return stack(_run_both_variants(spark, build_training_curve))


def held_out_curve(
    spark: SparkSession,
    data_dir: str,
    passes: int = DEFAULT_EPOCHS,
    every: int = 4,
    settings: ConfigOverrides = None,
) -> DataFrame:
    """Evaluate the leakage-free network on both splits every few epochs; a widening loss gap indicates overfitting."""
    initial_network, matchups_df = fit_network(
        spark, data_dir, OUTCOME_BLIND, passes=0, settings=settings
    )
    checkpoints: list[Network] = []
    final_network = initial_network.train(
        matchups_df.filter(is_train()),
        LABEL,
        "game_id",
        passes,
        after_pass=checkpoints.append,
    )
    scored_df = score_checkpoints(
        [*checkpoints[:-1:every], final_network],
        matchups_df,
        "split",
        F.col(LABEL).alias("actual"),
    )
    return evaluation.compute_error_metrics(scored_df, ["pass_no", "split"]).select(
        "pass_no", "split", "log_loss", "accuracy"
    )


def network_pass_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budgets: Sequence[int] = BUDGETS,
    settings: ConfigOverrides = None,
) -> DataFrame:
    """Evaluate both networks at each epoch count in ``budgets`` and write the training curves to ``pass_sweep``.

    Training is deterministic, so shorter runs are prefixes of the longest and one run covers all epoch counts.
    """
    report_dir = f"{resolve_output_dir(spark, output_dir)}/pass_sweep"

    def score_epoch_counts(variant: MatchupVariant) -> DataFrame:
        initial_network, matchups_df = fit_network(
            spark, data_dir, variant, passes=0, settings=settings
        )
        checkpoints_by_epoch = {}
        curve_dfs = []
        scored_dfs = []

        def record_checkpoint(network: Network) -> None:
            if network.passes in budgets:
                checkpoints_by_epoch[network.passes] = network

        initial_network.train(
            matchups_df.filter(is_train()),
            LABEL,
            "game_id",
            max(budgets),
            record_checkpoint,
        )
        for epochs in sorted(budgets):
            network = checkpoints_by_epoch.get(epochs, initial_network)
            curve_dfs.append(network.curve(spark).withColumn("passes", F.lit(epochs)))
            scored_dfs.append(
                network.score(matchups_df).withColumn("passes", F.lit(epochs))
            )
        store(stack(curve_dfs), report_dir, variant.name)
        return stack(scored_dfs).withColumns(
            {"variant": F.lit(variant.name), "actual": F.col(LABEL)}
        )

    scored_df = stack(_run_both_variants(spark, score_epoch_counts))
    return (
        evaluation.compute_error_metrics(scored_df, ["variant", "passes", "split"])
        .groupBy("variant", "passes")
        .pivot("split", [TRAIN, TEST])
        .agg(
            *[
                F.max(metric).alias(metric)
                for metric in ("cases", "log_loss", "accuracy", "mse")
            ]
        )
        .dropna()
        .selectExpr(
            "variant",
            "passes",
            "train_cases AS train_rows",
            "test_cases AS test_rows",
            "train_log_loss AS train_loss",
            "train_accuracy",
            "test_accuracy",
            "test_mse",
        )
    )


def full_pass_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate both networks after 128, 256 and 512 epochs to check whether longer training helps."""
    return network_pass_sweep(spark, data_dir, output_dir, BUDGETS)


def short_pass_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate both networks after 1, 4 and 16 epochs to check how few suffice when each epoch is expensive."""
    return network_pass_sweep(spark, data_dir, output_dir, SHORT_BUDGETS)


def compare_network_update_schedules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = 32,
    passes: int = DEFAULT_EPOCHS,
    settings: ConfigOverrides = None,
) -> DataFrame:
    """Compare per-epoch loss and accuracy for mini-batch and full-batch training of the basic network.

    Both runs use the same split, initial weights and settings, and are evaluated on the full training and test
    sets after every epoch. The result is empty if either split is empty. Writes these ``curves`` and the final
    networks' test ``metrics`` and ``confusion`` matrices to ``update_schedules``.
    """
    report_dir = f"{resolve_output_dir(spark, output_dir)}/update_schedules"
    initial_network, matchups_df = fit_network(
        spark, data_dir, BASIC, 0, {**MANY_UPDATES, **(settings or {})}
    )
    has_both_splits = matchups_df.select("split").distinct().count() == 2

    def run_schedule(
        schedule: str, schedule_batch_size: int | None
    ) -> tuple[DataFrame, DataFrame]:
        checkpoints, metric_dfs = [initial_network], []

        def buffer_checkpoint(network: Network) -> None:
            if len(checkpoints) == _STAGES_PER_SCAN:
                metric_dfs.append(
                    materialize(
                        evaluate_checkpoints(checkpoints, matchups_df, LABEL, "split")
                    )
                )
                checkpoints.clear()
            checkpoints.append(network)

        configured_network = initial_network.with_settings(
            batch_size=schedule_batch_size
        )
        epochs = passes if has_both_splits else 0
        final_network = configured_network.train(
            matchups_df.filter(is_train()), LABEL, "game_id", epochs, buffer_checkpoint
        )
        curve_df = stack(
            [
                *metric_dfs,
                evaluate_checkpoints(checkpoints, matchups_df, LABEL, "split"),
            ]
        )
        scored_df = final_network.score(matchups_df.filter(~is_train())).select(
            F.col(LABEL).alias("actual"), "probability"
        )
        return curve_df.withColumn("schedule", F.lit(schedule)), scored_df.withColumn(
            "schedule", F.lit(schedule)
        )

    results = run_in_parallel(
        spark,
        partial(run_schedule, "small_batches", batch_size),
        partial(run_schedule, "whole_table", None),
    )
    curves_df, scored_df = map(stack, zip(*results, strict=True))
    curves_df = curves_df.groupBy("schedule", "pass_no", "batches").pivot(
        "split", [TRAIN, TEST]
    )
    curves_df = curves_df.agg(
        *[F.max(metric).alias(metric) for metric in ("rows", "loss", "accuracy")]
    ).dropna()
    metric_columns = [
        f"{split}_{metric}"
        for split in (TRAIN, TEST)
        for metric in ("loss", "accuracy")
    ]
    reports = {
        "curves": curves_df.select(
            "schedule", "pass_no", "train_rows", "test_rows", "batches", *metric_columns
        ),
        "metrics": evaluation.compute_error_metrics(scored_df, ["schedule"]),
        "confusion": evaluation.build_confusion_matrix(
            evaluation.with_prediction(scored_df), [0, 1], ["schedule"]
        ),
    }
    return store_all(spark, report_dir, reports)["curves"]


def network_resume_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: int = 128,
    passes: int = DEFAULT_EPOCHS,
) -> DataFrame:
    """Train the basic network, checkpoint it, resume from the checkpoint, and score matchups at each stage."""
    path = f"{resolve_output_dir(spark, output_dir)}/resumed_network"
    initial_network, matchups_df = fit_network(spark, data_dir, BASIC, passes=0)
    train_df = matchups_df.filter(is_train())
    stopped_network = initial_network.train(train_df, LABEL, "game_id", stop_after)
    stopped_network.save(spark, path)

    restored_network = Network.load(spark, path)
    final_network = restored_network.train(train_df, LABEL, "game_id", passes)
    final_network.save(spark, path)

    networks_by_column = {
        "stopped_probability": stopped_network,
        "restored_probability": restored_network,
        "final_probability": final_network,
    }
    for column, network in networks_by_column.items():
        matchups_df = network.score(matchups_df, column)
    return matchups_df.select("game_id", "split", LABEL, *networks_by_column)


def compare_basic_and_detailed(
    spark: SparkSession, data_dir: str, passes: int = DEFAULT_EPOCHS
) -> DataFrame:
    """Compare both networks with a baseline that always picks the favorite, on the test games that both can score."""

    def score_test_set(variant: MatchupVariant) -> DataFrame:
        network, matchups_df = fit_network(spark, data_dir, variant, passes)
        test_df = matchups_df.filter(
            F.col("season") >= max(BASIC.cutoff, DETAILED.cutoff)
        )
        return network.score(test_df, variant.name).select(
            "game_id", F.col(LABEL).alias("actual"), variant.name
        )

    basic_df, detailed_df = _run_both_variants(spark, score_test_set)
    joined_df = basic_df.join(detailed_df, ["game_id", "actual"]).withColumn(
        "always_favorite", F.lit(1.0)
    )
    scored_df = materialize(
        joined_df.drop("game_id").unpivot("actual", None, "model", "probability")
    )
    accuracy_df = evaluation.accuracy(evaluation.with_prediction(scored_df), ["model"])
    report_df = accuracy_df.join(
        evaluation.compute_roc_summary(scored_df, ["model"]), "model"
    ).selectExpr(
        "model",
        "cases AS games",
        "positives AS favorite_wins",
        "correct",
        "accuracy",
        "roc_area",
    )
    return with_single_partition_rank(report_df, "correct")


def _fit_logistic(
    spark: SparkSession, data_dir: str, variant: MatchupVariant
) -> tuple[Logistic, DataFrame]:
    matchups_df = materialize(variant.split(spark, data_dir))
    return (
        Logistic.fit(
            matchups_df.filter(is_train()), get_feature_columns(matchups_df), LABEL
        ),
        matchups_df,
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score basic matchups with ridge logistic regression; return no rows unless the training set has both classes."""
    model, matchups_df = _fit_logistic(spark, data_dir, BASIC)
    is_fitted = model.scaling.rows > 0 and math.isfinite(model.intercept)
    return matchups_df.filter(F.lit(is_fitted)).select(
        "game_id", "split", LABEL, model.probability().alias("probability")
    )


def predict_winning_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted winner and confidence for each game from 2010 onward, including games between equal seeds."""
    model, matchups_df = _fit_logistic(spark, data_dir, OUTCOME_BLIND)
    test_df = matchups_df.filter(
        ~is_train() & F.lit(model.scaling.rows > 0)
    ).withColumn("chance", model.probability())
    return test_df.selectExpr(
        "game_id",
        "high_team_id",
        "low_team_id",
        f"if({LABEL} = 1, high_team_id, low_team_id) AS winner_id",
        "if(chance >= 0.5, high_team_id, low_team_id) AS predicted_team_id",
        "greatest(chance, 1 - chance) AS confidence",
    )


def score_all_pairings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    passes: int = DEFAULT_EPOCHS,
) -> DataFrame:
    """Predict the favorite's win probability for every possible matchup from 2010 onward, for filling in brackets.

    The network is saved to ``pairing_network`` and reloaded from there for scoring.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/pairing_network"
    entrants_df = load_entrants(spark, data_dir, require_both=False).filter(
        F.col("season") >= OUTCOME_BLIND.cutoff
    )
    _, pairings_df = run_in_parallel(
        spark,
        lambda: fit_network(
            spark, data_dir, OUTCOME_BLIND, passes, output_dir=output_dir
        )[0].save(spark, path),
        lambda: build_possible_matchups(
            entrants_df, load_table(spark, data_dir, "teams")
        ),
    )
    scored_df = Network.load(spark, path).score(pairings_df)
    return scored_df.select(
        "season",
        "league_id",
        "high_team_id",
        "low_team_id",
        "high_seed",
        "low_seed",
        "probability",
    )
