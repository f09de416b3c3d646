"""Tests for Naive Bayes on a six-game dataset small enough to verify by hand."""

import pytest

from seedline.models.naive_bayes import NaiveBayes, count_feature_values
from seedline.sources.tables import create_local_df
from tests.helpers import get_final_plan

FEATURES = ["high", "low"]
GAMES = [(1, 16, 1), (8, 10, 8), (8, 10, 10), (8, 8, 8), (1, 8, 8), (8, 11, 11)]

EXPECTED = {
    (8, 10): (10, [0.000001, 0, 0.399760, 0.599640, 0.000600]),
    (1, 8): (8, [0.001498, 0, 0.998499, 0.000001, 0.000001]),
    (8, 16): (8, [0.2, 0, 0.4, 0.2, 0.2]),
    # Three classes tie, and the first is predicted.
    (1, 11): (1, [0.333222, 0, 0.333222, 0.000333, 0.333222]),
    # Null and unseen values are skipped, so the posteriors equal the priors.
    (None, 99): (8, [1 / 6, 0, 3 / 6, 1 / 6, 1 / 6]),
}


def test_predictions_and_posteriors_match_expected(spark):
    counts_df = count_feature_values(
        create_local_df(spark, GAMES, "high int, low int, won int"), "won", FEATURES
    )
    model = NaiveBayes(counts_df, "won", [1, 2, 8, 10, 11])
    predictions = model.predict(
        create_local_df(spark, EXPECTED, "high int, low int"), {"pick": FEATURES}
    ).collect()
    assert {
        (row.high, row.low): (row.pick.predicted, row.pick.posteriors)
        for row in predictions
    } == {
        seeds: (predicted, pytest.approx(posteriors, abs=1e-6))
        for seeds, (predicted, posteriors) in EXPECTED.items()
    }


def test_only_low_cardinality_features_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr("seedline.models.naive_bayes.BROADCAST_VALUES", 2)
    counts_df = count_feature_values(
        create_local_df(spark, GAMES, "high int, low int, won int"), "won", FEATURES
    )
    model = NaiveBayes(counts_df, "won", [1, 2, 8, 10, 11])
    predictions_df = model.predict(
        create_local_df(spark, EXPECTED, "high int, low int"), {"pick": FEATURES}
    )
    plan = get_final_plan(predictions_df)
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (1, 1)
    assert {
        (row.high, row.low): row.pick.predicted for row in predictions_df.collect()
    } == {seeds: predicted for seeds, (predicted, _) in EXPECTED.items()}
