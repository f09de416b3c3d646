"""Evaluation metrics for classifiers.

The input, ``scored_df``, has one row per prediction with the columns ``actual`` and ``predicted`` or, for
binary outcomes, ``actual`` (0 or 1) and ``probability``. Metrics are grouped by ``group_cols``, such as
model or forecaster. Rows are pre-aggregated before the shuffle, so groups can be of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seedline.functions.distributions import (
    binomial_tail,
    chi_square_tail,
    clopper_pearson_interval,
)
from seedline.functions.rates import log_loss, threshold_prediction, sum_if
from seedline.operators.ranking import with_running_totals, with_single_partition_rank

# Smaller p-values are reported as 0.
MIN_P_VALUE = 1e-12


def with_prediction(scored_df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``predicted``: 1 where the probability is strictly above ``threshold``, else 0."""
    return scored_df.withColumn(
        "predicted", threshold_prediction("probability", threshold)
    )


def accuracy(
    scored_df: DataFrame, group_cols: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute ``cases``, ``correct`` and ``accuracy`` per group, plus any ``extra_aggs``."""
    correct = F.count_if(F.col("actual") == F.col("predicted"))
    return scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("cases"),
        correct.alias("correct"),
        F.try_divide(correct, F.count("*")).alias("accuracy"),
        *extra_aggs,
    )


def compute_error_metrics(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy and ``mse`` of the 0/1 predictions, and ``brier`` and ``log_loss`` of the probabilities."""
    label_error = F.col("actual") - threshold_prediction("probability")
    prob_error = F.col("actual") - F.col("probability")
    return scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("cases"),
        F.avg((label_error == 0).cast("int")).alias("accuracy"),
        F.avg(label_error * label_error).alias("mse"),
        F.avg(prob_error * prob_error).alias("brier"),
        F.avg(log_loss("actual", "probability")).alias("log_loss"),
    )


def compute_confusion_counts(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``cases`` for each observed pair of actual and predicted class."""
    return scored_df.groupBy(*group_cols, "actual", "predicted").agg(
        F.count("*").alias("cases")
    )


def build_confusion_matrix(
    scored_df: DataFrame, classes: Sequence, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``cases`` for every (actual, predicted) pair of ``classes``, including zero counts."""
    cell_key = F.struct("actual", "predicted")
    in_classes = F.col("actual").isin(list(classes)) & F.col("predicted").isin(
        list(classes)
    )
    counts_by_cell = F.map_from_entries(
        F.collect_list(F.when(in_classes, F.struct(cell_key, "cases")))
    )
    return (
        compute_confusion_counts(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(counts_by_cell.alias("cells"))
        .withColumn("actual", F.explode(F.lit(list(classes))))
        .withColumn("predicted", F.explode(F.lit(list(classes))))
        .select(
            *group_cols,
            "actual",
            "predicted",
            F.coalesce(F.col("cells")[cell_key], F.lit(0)).alias("cases"),
        )
    )


def _compute_class_marginals(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count the actual occurrences, predictions and true positives of each class."""
    is_actual = F.col("as_actual")
    return (
        scored_df.withColumn("as_actual", F.explode(F.lit([True, False])))
        .groupBy(
            *group_cols,
            F.when(is_actual, F.col("actual"))
            .otherwise(F.col("predicted"))
            .alias("class"),
        )
        .agg(
            F.count_if(is_actual).alias("occurred"),
            F.count_if(~is_actual).alias("called"),
            F.count_if(is_actual & (F.col("actual") == F.col("predicted"))).alias(
                "hits"
            ),
        )
    )


def compute_agreement_stats(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy, the no-information rate (the majority class's proportion) and Cohen's kappa."""
    # Use decimals because the product of two counts overflows 64 bits beyond three billion rows.
    decimal_type = "decimal(19,0)"
    totals = _compute_class_marginals(scored_df, group_cols).groupBy(*group_cols)
    totals = totals.agg(
        F.sum("occurred").alias("cases"),
        F.sum("hits").alias("correct"),
        F.max("occurred").alias("commonest"),
        F.sum(
            F.col("occurred").cast(decimal_type) * F.col("called").cast(decimal_type)
        ).alias("by_chance"),
    )
    cases = F.col("cases").cast(decimal_type)
    correct = F.col("correct").cast(decimal_type)
    by_chance = F.col("by_chance")
    kappa = F.try_divide(
        (cases * correct - by_chance).cast("double"),
        (cases * cases - by_chance).cast("double"),
    )
    return totals.select(
        *group_cols,
        "cases",
        "correct",
        F.try_divide("correct", "cases").alias("accuracy"),
        F.try_divide("commonest", "cases").alias("no_information_rate"),
        kappa.alias("kappa"),
    )


def unpivot_predictions(
    predictions_df: DataFrame, label_col: str, model_cols: Sequence[str]
) -> DataFrame:
    """Unpivot one prediction column per model into one row per case and ``model``."""
    return predictions_df.select(F.col(label_col).alias("actual"), *model_cols).unpivot(
        "actual", None, "model", "predicted"
    )


def ranking(scored_df: DataFrame) -> DataFrame:
    """Return ``compute_agreement_stats`` for a small number of models, ranked by correct predictions."""
    return with_single_partition_rank(
        compute_agreement_stats(scored_df, ["model"]), "correct"
    )


def accuracy_significance(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute an exact 95% confidence interval for accuracy and two significance tests.

    ``p_value`` tests whether accuracy exceeds the no-information rate. ``symmetry_p`` (McNemar-Bowker)
    tests whether pairs of classes are confused more often in one direction than in the other.
    """
    cases = F.col("cases")
    is_correct = F.col("actual") == F.col("predicted")
    pair_window = Window.partitionBy(
        *group_cols, F.least("actual", "predicted"), F.greatest("actual", "predicted")
    )
    confusion_df = compute_confusion_counts(scored_df, group_cols)
    confusion_df = (
        confusion_df.repartition(*group_cols) if group_cols else confusion_df
    ).withColumns(
        {
            "occurred": F.sum(cases).over(Window.partitionBy(*group_cols, "actual")),
            "both_ways": F.sum(cases).over(pair_window),
            "speaks_for_pair": ~is_correct
            & (F.col("actual") == F.min("actual").over(pair_window)),
        }
    )
    bowker_term = F.pow(2 * cases - F.col("both_ways"), 2) / F.col("both_ways")
    totals_df = confusion_df.groupBy(*group_cols).agg(
        F.sum(cases).alias("cases"),
        sum_if(is_correct, cases).alias("correct"),
        F.max("occurred").alias("commonest"),
        F.sum(F.when(F.col("speaks_for_pair"), bowker_term)).alias("symmetry_stat"),
        F.count_if("speaks_for_pair").alias("confused_pairs"),
    )
    low, high = clopper_pearson_interval(F.col("correct"), cases)
    results_df = totals_df.filter(cases > 0).select(
        *group_cols,
        "cases",
        "correct",
        low.alias("accuracy_low"),
        high.alias("accuracy_high"),
        binomial_tail(F.col("correct"), cases, F.col("commonest") / cases).alias(
            "p_value"
        ),
        "symmetry_stat",
        chi_square_tail(F.col("symmetry_stat"), F.col("confused_pairs")).alias(
            "symmetry_p"
        ),
    )
    return results_df.withColumns(
        {
            p: F.when(F.col(p) < MIN_P_VALUE, 0.0).otherwise(F.col(p))
            for p in ("p_value", "symmetry_p")
        }
    )


def compute_per_class_stats(
    scored_df: DataFrame, classes: Sequence, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute one-vs-rest counts and rates for each of ``classes``, including those that never occur."""
    entry = F.when(
        F.col("class").isin(list(classes)),
        F.struct("class", F.struct("occurred", "called", "hits")),
    )
    marginals = _compute_class_marginals(scored_df, group_cols).groupBy(*group_cols)
    marginals = marginals.agg(
        F.map_from_entries(F.collect_list(entry)).alias("margins"),
        F.sum("occurred").alias("n"),
    )
    num_actual, num_predicted, tp = (
        F.coalesce(F.col("margins")[F.col("class")][name], F.lit(0))
        for name in ("occurred", "called", "hits")
    )
    counts_df = marginals.withColumn(
        "class", F.explode(F.lit(list(classes)))
    ).withColumns(
        {
            "tp": tp,
            "fn": num_actual - tp,
            "fp": num_predicted - tp,
            "tn": F.col("n") - num_actual - num_predicted + tp,
        }
    )
    rates_df = counts_df.selectExpr(
        *group_cols,
        "class",
        "tp",
        "fn",
        "fp",
        "tn",
        "try_divide(tp, tp + fn) AS sensitivity",
        "try_divide(tn, tn + fp) AS specificity",
        "try_divide(tp, tp + fp) AS pos_pred_value",
        "try_divide(tn, tn + fn) AS neg_pred_value",
        "try_divide(tp + fn, n) AS prevalence",
        "try_divide(tp, n) AS detection_rate",
        "try_divide(tp + fp, n) AS detection_prevalence",
    )
    return rates_df.withColumn(
        "balanced_accuracy", (F.col("sensitivity") + F.col("specificity")) / 2
    )


def compute_calibration(
    scored_df: DataFrame, group_cols: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compute the observed positive rate in each of ``num_bins`` equal-width probability bins."""
    bin_index = F.least(
        F.floor(F.col("probability") * num_bins), F.lit(num_bins - 1)
    ).cast("int")
    return scored_df.groupBy(*group_cols, bin_index.alias("bin")).agg(
        F.count("*").alias("cases"),
        F.sum("actual").alias("positives"),
        F.avg("probability").alias("mean_prob"),
        F.avg("actual").alias("positive_rate"),
    )


def compute_roc_summary(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC AUC, with ties counting as half, and the threshold that maximizes accuracy.

    Probabilities strictly above the threshold predict 1, so -1 means always predicting 1. The lowest wins ties.
    """
    counts_df = scored_df.groupBy(*group_cols, "probability").agg(
        F.count_if(F.col("actual") == 1).alias("ones"),
        F.count_if(F.col("actual") == 0).alias("zeros"),
    )
    counts_df = with_running_totals(
        counts_df,
        group_cols,
        ["probability"],
        {"ones_so_far": "ones", "zeros_so_far": "zeros"},
    )
    added_errors = (F.col("ones_so_far") - F.col("zeros_so_far")).alias("added_errors")
    all_positive_baseline = F.struct(
        F.lit(0).cast("bigint").alias("added_errors"), F.lit(-1.0).alias("probability")
    )
    totals_df = counts_df.groupBy(*group_cols).agg(
        F.sum("ones").alias("positives"),
        F.sum("zeros").alias("negatives"),
        F.sum(F.col("ones") * (F.col("zeros_so_far") - F.col("zeros") / 2)).alias(
            "ordered_pairs"
        ),
        F.least(
            F.min(F.struct(added_errors, "probability")), all_positive_baseline
        ).alias("best"),
    )
    return totals_df.selectExpr(
        *group_cols,
        "positives",
        "negatives",
        "try_divide(ordered_pairs, double(positives) * negatives) AS roc_area",
        "best.probability AS best_cutoff",
        "try_divide(positives - best.added_errors, positives + negatives) AS best_accuracy",
    )
