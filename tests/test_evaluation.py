"""Tests for evaluation metrics against hand-computed values and brute-force references."""

import math
from collections import Counter

import numpy as np
import pytest

from seedline.operators import evaluation
from seedline.operators.bootstrap import bootstrap_mean
from seedline.plans.forecasters_sql import PROBABILITY_PICKS, SEED_PICKS
from seedline.sources.tables import create_local_df
from tests.helpers import parametrize_jobs, to_sorted_tuples


@pytest.fixture(scope="module")
def scored(spark):
    rows = zip([0.9, 0.8, 0.6, 0.5, 0.2, 0.7, 0.4, 0.1], [1, 1, 1, 1, 1, 0, 0, 0])
    return evaluation.with_prediction(
        create_local_df(spark, rows, "probability double, actual int")
    )


def test_error_metrics(scored):
    assert to_sorted_tuples(evaluation.compute_error_metrics(scored)) == [
        pytest.approx((8, 0.625, 0.375, 0.22, 0.620259), abs=1e-6)
    ]


def test_confusion_matrix_has_every_cell(scored):
    cells = {
        (actual, predicted): n
        for actual, predicted, n in to_sorted_tuples(
            evaluation.build_confusion_matrix(scored, [0, 1, 2])
        )
    }
    assert len(cells) == 9
    assert {cell: n for cell, n in cells.items() if n} == {
        (1, 1): 3,
        (1, 0): 2,
        (0, 1): 1,
        (0, 0): 2,
    }


def test_agreement(scored):
    assert to_sorted_tuples(evaluation.compute_agreement_stats(scored)) == [
        (8, 5, 0.625, 0.625, 0.25)
    ]


def test_significance(scored):
    expected = (8, 5, 0.244863, 0.914767, 0.651367, 1 / 3, math.erfc(math.sqrt(1 / 6)))
    assert to_sorted_tuples(evaluation.accuracy_significance(scored)) == [
        pytest.approx(expected, abs=1e-6)
    ]


def test_per_class_stats(scored):
    stats = evaluation.compute_per_class_stats(scored, [1]).first()
    actual = (
        stats.sensitivity,
        stats.specificity,
        stats.pos_pred_value,
        stats.neg_pred_value,
    )
    assert actual == pytest.approx((0.6, 2 / 3, 0.75, 0.5))


def test_roc_auc_and_lowest_optimal_threshold(scored):
    assert to_sorted_tuples(evaluation.compute_roc_summary(scored)) == [
        pytest.approx((5, 3, 11 / 15, 0.1, 0.75))
    ]


def binomial_tail_probability(successes, trials, probability):
    """Compute the binomial upper-tail probability P(X >= successes) by direct summation."""
    if probability in (0, 1):
        return float(probability == 1 or successes == 0)
    return sum(
        math.exp(
            math.log(math.comb(trials, k))
            + k * math.log(probability)
            + (trials - k) * math.log1p(-probability)
        )
        for k in range(successes, trials + 1)
    )


def chi_square_tail_probability(statistic, dof):
    """Compute the chi-square upper-tail probability by recursively reducing the degrees of freedom by two."""
    if statistic == 0 or dof < 2:
        return 1.0 if statistic == 0 else dof * math.erfc(math.sqrt(statistic / 2))
    term = math.exp(
        (dof / 2 - 1) * math.log(statistic / 2) - statistic / 2 - math.lgamma(dof / 2)
    )
    return term + chi_square_tail_probability(statistic, dof - 2)


@parametrize_jobs("accuracy_significance", "usual", "awkward", "empty")
def test_significance_per_forecaster_matches_brute_force(outcome):
    picks = outcome.sql(SEED_PICKS)
    assert sorted(outcome.frame.forecaster_id) == sorted(set(picks.forecaster_id))
    for row in outcome.rows.to_pylist():
        forecaster_picks = picks[picks.forecaster_id == row["forecaster_id"]]
        n = len(forecaster_picks)
        correct = int((forecaster_picks.actual == forecaster_picks.predicted).sum())
        assert (row["picks"], row["correct"]) == (n, correct)
        assert binomial_tail_probability(
            correct, n, row["accuracy_low"]
        ) == pytest.approx(0.025 if correct else 1)
        assert binomial_tail_probability(
            n - correct, n, 1 - row["accuracy_high"]
        ) == pytest.approx(0.025 if correct < n else 1)
        assert row["p_value"] == pytest.approx(
            binomial_tail_probability(
                correct, n, forecaster_picks.actual.value_counts().max() / n
            )
        )

        cells = Counter(zip(forecaster_picks.actual, forecaster_picks.predicted))
        pairs = {(min(cell), max(cell)) for cell in cells if cell[0] != cell[1]}
        statistic = sum(
            (cells[a, b] - cells[b, a]) ** 2 / (cells[a, b] + cells[b, a])
            for a, b in pairs
        )
        expected = (
            (statistic, chi_square_tail_probability(statistic, len(pairs)))
            if pairs
            else (None, None)
        )
        assert (row["symmetry_stat"], row["symmetry_p"]) == pytest.approx(expected)


def assert_confidence_interval(values, sample_size, mean, low, high):
    assert (sample_size, mean) == (len(values), pytest.approx(values.mean()))
    assert values.min() <= low <= high <= values.max()
    if sample_size >= 200:
        std_error = values.std(ddof=0) / math.sqrt(sample_size)
        assert (low, high) == pytest.approx(
            (mean - 1.96 * std_error, mean + 1.96 * std_error),
            abs=0.6 * std_error + 1e-9,
        )


@parametrize_jobs("bootstrap_brier_interval", "usual", "awkward", "empty")
def test_bootstrap_intervals_agree_with_the_normal_approximation(outcome):
    picks = outcome.sql(PROBABILITY_PICKS)
    assert sorted(outcome.frame.forecaster_id) == sorted(set(picks.forecaster_id))
    for forecaster_id, *interval in to_sorted_tuples(outcome.rows):
        forecaster_picks = picks[picks.forecaster_id == forecaster_id]
        assert_confidence_interval(
            (forecaster_picks.actual - forecaster_picks.probability) ** 2, *interval
        )


def test_sliced_bootstrap_is_valid_and_independent_of_partitioning(spark):
    values = np.concatenate([np.random.default_rng(1).random(2000), np.ones(1000)])
    df = create_local_df(
        spark, [(1, value) for value in values], "team int, value double"
    )
    first, second = (
        bootstrap_mean(df.repartition(n), "value", ["team"], slice_size=100).first()
        for n in (1, 3)
    )
    assert (first.low, first.high) == (second.low, second.high)
    assert_confidence_interval(values, *first[1:])
