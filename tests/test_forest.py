"""Tests for the random forest on synthetic categorical data and on the game history."""

import json

import numpy as np
import pytest

from seedline.models.cells import Cells
from seedline.models.forest import Forest
from seedline.models.forest_errors import (
    errors_by_class,
    out_of_bag_predictions,
    out_of_fold_predictions,
)
from seedline.plans.shared_sql import BOTH_SEEDS_IN_BRACKET, IS_TRAIN
from seedline.plans.winning_seeds_sql import (
    NAIVE_BAYES_FEATURE_SETS,
    NAIVE_BAYES_PREDICT,
)
from seedline.sources.tables import create_local_df
from tests.helpers import parametrize_jobs, to_sorted_tuples

SCHEMA = "id bigint, signal string, noise int, label int"
FEATURES = ["signal", "noise"]
FOREST_REPORTS = [
    "forest_error_estimate",
    "forest_permutation_importance",
    "export_full_grown_forest",
]
TRAINING_GAMES = f"FROM game_history WHERE {BOTH_SEEDS_IN_BRACKET} AND {IS_TRAIN}"
TEST_GAMES = f"FROM game_history WHERE {BOTH_SEEDS_IN_BRACKET} AND NOT {IS_TRAIN}"


def fit(df, features, trees):
    return Forest.fit(Cells.count(df, "label", features), trees)


def compute_out_of_fold_errors(df, features, **params):
    return errors_by_class(
        out_of_fold_predictions(df, "label", features, "id", **params), "label"
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Return a DataFrame whose label depends only on ``signal``, which includes null and empty string values."""
    labels = {"a": 3, "A": 7, "": 7, None: 5}
    rows = [
        (i, signal, i // 4 % 5, labels[signal])
        for i, signal in enumerate(list(labels) * 1000)
    ]
    return create_local_df(spark, rows, SCHEMA)


def test_signal_feature_is_learned_and_ranked_most_important(spark, planted):
    forest = fit(planted, FEATURES, trees=64)
    assert forest.predict(planted).where("predicted = label").count() == 4000
    assert (
        dict(to_sorted_tuples(forest.impurity_importance().drop("train_rows")))[
            "signal"
        ]
        > 0.8
    )
    importances = dict(
        to_sorted_tuples(
            forest.permutation_importance(planted, "id").select("feature", "importance")
        )
    )
    assert importances["signal"] > 0.3 and abs(importances["noise"]) < 0.05


def test_out_of_fold_and_out_of_bag_predictions_do_not_leak_labels(spark):
    labels = np.random.default_rng(5).integers(0, 2, 400)
    df = create_local_df(
        spark, [(i, str(i), 0, int(label)) for i, label in enumerate(labels)], SCHEMA
    )
    forest = fit(df, ["signal"], trees=200)
    assert forest.predict(df).where("predicted = label").count() == 400
    assert (
        compute_out_of_fold_errors(df, ["signal"], trees=20).toPandas().errors.sum()
        > 160
    )
    oob_df = out_of_bag_predictions(forest, Cells.count(df, "label", ["signal"]))
    assert errors_by_class(oob_df, "label").toPandas().errors.sum() > 160


def test_high_cardinality_cross_validation_scores_each_row_once_with_near_optimal_error(
    spark,
):
    rng = np.random.default_rng(6)
    signals = rng.integers(0, 4, 12_000)
    noise = rng.integers(0, 2500, 12_000)
    is_flipped = rng.random(12_000) < 0.25
    assert len(set(zip(signals, noise, strict=True))) > 5000
    labels = np.where(is_flipped, 16 - signals, 1 + signals)
    df = create_local_df(
        spark, zip(range(12_000), map(str, signals), noise, labels, strict=True), SCHEMA
    )
    df = df.selectExpr("*", "noise % 50 AS round", "noise div 50 AS region")
    report = compute_out_of_fold_errors(
        df, ["signal", "round", "region"], trees=30, depth=5
    ).toPandas()
    assert dict(zip(report.label, report.games)) == dict(
        zip(*np.unique(labels, return_counts=True))
    )
    assert report.errors.sum() / 12_000 == pytest.approx(is_flipped.mean(), abs=0.02)


def test_forest_is_unchanged_by_repartition_and_reload_and_handles_unseen_values(
    spark, planted, tmp_path
):
    unseen_df = create_local_df(
        spark, [(0, "new", None, 0), (1, None, 99, 0), (2, "a", 1, 0)], SCHEMA
    )
    fit(planted.repartition(7), FEATURES, trees=40).save(tmp_path)
    forests = fit(planted, FEATURES, trees=40), Forest.load(spark, tmp_path)
    fitted_rows, loaded_rows = (
        to_sorted_tuples(forest.predict(unseen_df)) for forest in forests
    )
    assert fitted_rows == loaded_rows and len(fitted_rows) == 3
    assert all(
        predicted in (3, 5, 7) and 0 < support <= 1
        for *_, predicted, support in fitted_rows
    )


def test_single_training_row_gives_constant_predictions(spark, planted):
    single_row_df = create_local_df(spark, [(0, "a", 0, 9)], SCHEMA)
    forest = fit(single_row_df, FEATURES, trees=10)
    assert to_sorted_tuples(
        forest.predict(planted).select("predicted", "support").distinct()
    ) == [(9, 1.0)]
    assert to_sorted_tuples(forest.impurity_importance()) == [
        ("noise", 1, 0.0),
        ("signal", 1, 0.0),
    ]
    assert to_sorted_tuples(
        compute_out_of_fold_errors(single_row_df, FEATURES, trees=10)
    ) == [(9, 1, 1)]


@parametrize_jobs("forest_predict", "usual", "awkward", "empty")
def test_every_held_out_game_is_assigned_a_class_seen_in_training(outcome):
    assert sorted(outcome.frame.history_id) == sorted(
        outcome.sql(TEST_GAMES).history_id
    )
    assert set(outcome.frame.predicted_seed) <= set(
        outcome.sql(TRAINING_GAMES).winning_seed
    )
    assert outcome.frame.support.between(0, 1, inclusive="right").all()


@parametrize_jobs("forest_predict", "usual", "planted")
def test_held_out_accuracy_is_close_to_always_favorite_baseline(outcome):
    games = outcome.frame
    assert (games.predicted_seed == games.winning_seed).mean() > (
        games.high_seed == games.winning_seed
    ).mean() - 0.07


@parametrize_jobs("forest_predict", "usual")
def test_seed_outside_matchup_is_predicted_only_for_unseen_pairings_with_low_support(
    outcome,
):
    games = outcome.frame
    train = outcome.sql(TRAINING_GAMES)
    seen_pairings = set(map(frozenset, zip(train.winning_seed, train.losing_seed)))
    invalid = games.query("predicted_seed != high_seed and predicted_seed != low_seed")
    assert seen_pairings.isdisjoint(
        map(frozenset, zip(invalid.high_seed, invalid.low_seed))
    )
    assert (
        len(invalid) < 0.01 * len(games)
        and (invalid.support < 0.5).all()
        and games.support.mean() > 0.8
    )


@parametrize_jobs("export_full_grown_forest", "usual")
def test_exported_trees_are_deep_with_consistent_node_statistics(outcome):
    nodes = outcome.frame.set_index(["tree_no", "path"], drop=False)
    train = outcome.sql(TRAINING_GAMES)
    roots = nodes[nodes.path == ""]
    children = nodes[nodes.path != ""]
    assert (
        sorted(roots.tree_no) == list(range(1, 1001))
        and nodes.index.is_unique
        and nodes.draws.min() > 0
    )
    assert set(roots.train_rows) == {
        len(train)
    } and roots.draws.mean() == pytest.approx(len(train), rel=0.005)
    assert (nodes.path.str.len().groupby(level=0).max() > 10).mean() > 0.9

    child_totals = children.assign(impurity=children.draws * children.gini, children=1)
    child_totals = child_totals.groupby([children.tree_no, children.path.str[:-1]]).sum(
        numeric_only=True
    )
    parents = nodes.dropna(subset="feature").sort_index()
    assert list(child_totals.index) == list(parents.index) and set(
        child_totals.children
    ) == {2}
    assert (child_totals.draws == parents.draws).all() and (
        child_totals.train_rows == parents.train_rows
    ).all()
    assert (child_totals.impurity < parents.draws * parents.gini).all()
    assert (nodes.feature.isna() == nodes.left_values.isna()).all()
    seed_lists = map(
        json.loads, set(parents.query("feature == 'low_seed'").left_values)
    )
    assert set().union(*seed_lists) <= set(map(str, range(1, 17)))


@parametrize_jobs("export_full_grown_forest", "usual")
def test_exported_forest_scores_every_held_out_game(spark, outcome):
    predictions, confusion, report = (
        outcome.stored(spark, f"full_grown_forest/{name}")
        for name in ("predictions", "confusion", "accuracy")
    )
    assert sorted(predictions.history_id) == sorted(outcome.sql(TEST_GAMES).history_id)
    assert (len(confusion), confusion.cases.sum()) == (256, len(predictions))
    assert (
        report.accuracy[0]
        == (predictions.actual == predictions.predicted).mean()
        > 0.65
    )


@parametrize_jobs("forest_error_estimate", "usual", "planted")
def test_out_of_bag_error_is_close_to_underdog_win_rate(outcome):
    train = outcome.sql(TRAINING_GAMES)
    report = outcome.frame.set_index("winning_seed")
    assert report.games.to_dict() == {
        0: len(train),
        **train.winning_seed.value_counts(),
    }
    assert report.errors[0] == report.errors.drop(0).sum()
    assert (
        -0.03
        < report.error_rate[0] - (train.winning_seed > train.losing_seed).mean()
        < 0.07
    )


@parametrize_jobs("forest_impurity_importance", "usual", "planted")
def test_seed_features_have_highest_impurity_importance(outcome):
    report = outcome.frame.set_index("feature")
    assert report.importance.sum() == pytest.approx(1)
    assert set(report.place[["high_seed", "low_seed"]]) == {1, 2}
    assert report.importance[["high_seed", "low_seed"]].sum() > 0.75
    assert set(report.train_rows) == {len(outcome.sql(TRAINING_GAMES))}


@parametrize_jobs("forest_permutation_importance", "usual", "planted")
def test_high_seed_has_highest_permutation_importance(outcome):
    report = outcome.frame.set_index("feature")
    assert report.place["high_seed"] == 1 and report.importance["high_seed"] > 0.2
    assert (report.importance[["round", "region"]].abs() < 0.1).all()
    assert set(report.test_rows) == {len(outcome.sql(TEST_GAMES))}


@parametrize_jobs("upset_impurity_importance", "planted")
def test_seed_features_dominate_upset_impurity_importance(outcome):
    assert (
        outcome.frame.set_index("feature").importance[["high_seed", "low_seed"]].sum()
        > 0.75
    )


@parametrize_jobs("upset_permutation_importance", "planted")
def test_upset_accuracy_is_close_to_no_upset_baseline(outcome):
    test = outcome.sql(TEST_GAMES)
    report = outcome.frame.set_index("feature")
    assert (
        report.accuracy > (test.winning_seed - test.losing_seed < 3).mean() - 0.03
    ).all()
    assert (report.importance[["round", "region"]].abs() < 0.03).all()


@parametrize_jobs("forest_split_counts", "usual", "planted")
def test_forest_has_1000_trees(outcome):
    assert outcome.frame.root_splits.sum() == 1000


@parametrize_jobs([*FOREST_REPORTS, "compare_models", "predict_winning_seed"], "empty")
def test_empty_training_set_returns_no_rows(outcome):
    assert outcome.rows.num_rows == 0


@parametrize_jobs("forest_impurity_importance", "empty")
def test_feature_importance_is_zero_without_splits(outcome):
    assert [row[1:] for row in to_sorted_tuples(outcome.rows)] == [(0, 0.0, 1)] * 4


@parametrize_jobs("compare_models", "usual", "planted")
def test_models_are_ranked_by_accuracy(outcome):
    report = outcome.frame.set_index("model")
    bayes = outcome.sql(NAIVE_BAYES_FEATURE_SETS)
    assert report.correct.drop("forest").to_dict() == dict(
        zip("bayes_" + bayes.feature_set, bayes.correct)
    )
    assert (report.place == report.correct.rank(method="min", ascending=False)).all()


@parametrize_jobs("predict_winning_seed", "usual", "awkward")
def test_end_to_end_job_reports_on_all_four_models(spark, outcome):
    scored = outcome.frame
    bayes = outcome.sql(NAIVE_BAYES_PREDICT)
    assert dict(zip(scored.history_id, scored.bayes_all)) == dict(
        zip(bayes.history_id, bayes.predicted_seed)
    )
    ranking = outcome.stored(spark, "winning_seed/ranking").set_index("model")
    assert ranking.correct.to_dict() == {
        model: (scored[model] == scored.winning_seed).sum()
        for model in list(scored)[2:]
    }
    expected_counts = {"confusion": 1024, "per_class": 64, "significance": 4}
    expected_counts |= {
        "forest_impurity_importance": 4,
        "forest_permutation_importance": 4,
    }
    assert {
        name: len(outcome.stored(spark, f"winning_seed/{name}"))
        for name in expected_counts
    } == expected_counts
    assert outcome.stored(spark, "winning_seed/forest_errors").games.max() == len(
        outcome.sql(TRAINING_GAMES)
    )
