"""Jobs that evaluate external forecasters' picks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedline.functions.seeds import SEEDS
from seedline.operators import evaluation, picks
from seedline.operators.bootstrap import bootstrap_mean
from seedline.operators.picks import FORECASTER_KEY
from seedline.sources.tables import load_tables


def _load_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_tables(spark, data_dir, "game_picks", "game_history")


def pick_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, MSE, Brier score and log loss for each forecaster's favorite win probabilities."""
    scored_df = picks.get_probability_picks(*_load_inputs(spark, data_dir))
    return evaluation.compute_error_metrics(
        scored_df, FORECASTER_KEY
    ).withColumnRenamed("cases", "picks")


def binary_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each forecaster's 2x2 confusion matrix of predicted and actual favorite wins and losses."""
    scored_df = evaluation.with_prediction(
        picks.get_probability_picks(*_load_inputs(spark, data_dir))
    )
    return evaluation.build_confusion_matrix(
        scored_df, [0, 1], FORECASTER_KEY
    ).withColumnRenamed("cases", "picks")


def pick_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the favorite's observed win rate per forecaster in ten equal-width probability bins."""
    calibration_df = evaluation.compute_calibration(
        picks.get_probability_picks(*_load_inputs(spark, data_dir)), FORECASTER_KEY
    )
    return calibration_df.withColumnsRenamed(
        {"cases": "picks", "positives": "favorite_wins", "positive_rate": "win_rate"}
    )


def pick_roc_and_best_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's ROC AUC and the probability threshold that maximizes their accuracy."""
    return evaluation.compute_roc_summary(
        picks.get_probability_picks(*_load_inputs(spark, data_dir)), FORECASTER_KEY
    )


def bootstrap_brier_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's Brier score with a 95% confidence interval from 500 bootstrap resamples."""
    scored_df = picks.get_probability_picks(*_load_inputs(spark, data_dir))
    errors_df = scored_df.withColumn(
        "error", F.expr("(actual - probability) * (actual - probability)")
    )
    return bootstrap_mean(errors_df, "error", FORECASTER_KEY).toDF(
        *FORECASTER_KEY, "picks", "brier", "brier_low", "brier_high"
    )


def agreement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy, no-information rate and Cohen's kappa of each forecaster's winning-seed picks."""
    scored_df = picks.get_seed_picks(*_load_inputs(spark, data_dir))
    return evaluation.compute_agreement_stats(
        scored_df, FORECASTER_KEY
    ).withColumnRenamed("cases", "picks")


def accuracy_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact confidence interval for each forecaster's accuracy, with tests against chance and for error asymmetry."""
    scored_df = picks.get_seed_picks(*_load_inputs(spark, data_dir))
    return evaluation.accuracy_significance(
        scored_df, FORECASTER_KEY
    ).withColumnRenamed("cases", "picks")


def per_class_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest classification metrics per forecaster for each of the 16 winning seeds."""
    stats_df = evaluation.compute_per_class_stats(
        picks.get_seed_picks(*_load_inputs(spark, data_dir)), SEEDS, FORECASTER_KEY
    )
    return stats_df.withColumnRenamed("class", "seed")


def forecaster_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank forecasters by accuracy, using their latest pick for each game."""
    return picks.build_leaderboard(
        picks.get_latest_picks(*_load_inputs(spark, data_dir))
    )


def late_pick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecasters' accuracy by submission time, since the leaderboard includes picks submitted after the game."""
    return picks.audit_pick_timing(*_load_inputs(spark, data_dir))


def paired_forecaster_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run McNemar's test for each pair of forecasters on the games they both picked."""
    return picks.run_mcnemar_tests(
        picks.get_latest_picks(*_load_inputs(spark, data_dir))
    )


def favorite_calls(
    spark: SparkSession, data_dir: str, cutoff: float = 0.5
) -> DataFrame:
    """Threshold each valid probability into a binary favorite-win prediction, alongside the actual outcome."""
    predictions_df = evaluation.with_prediction(
        picks.get_probability_picks(*_load_inputs(spark, data_dir)), cutoff
    )
    return predictions_df.select("pick_id", "probability", "predicted", "actual")


def crowd_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE of binary predictions and the Brier score of probabilities across all forecasters."""
    return evaluation.compute_error_metrics(
        picks.get_probability_picks(*_load_inputs(spark, data_dir))
    ).select("cases", "mse", "brier")


def crowd_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss and accuracy of probability picks across all forecasters."""
    metrics_df = evaluation.compute_error_metrics(
        picks.get_probability_picks(*_load_inputs(spark, data_dir))
    )
    return metrics_df.select("cases", "log_loss", "accuracy")


def crowd_seed_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of winning-seed picks across all forecasters."""
    return evaluation.accuracy(picks.get_seed_picks(*_load_inputs(spark, data_dir)))


def crowd_seed_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full 16x16 confusion matrix of actual and predicted winning seeds across all forecasters."""
    return evaluation.build_confusion_matrix(
        picks.get_seed_picks(*_load_inputs(spark, data_dir)), SEEDS
    )
