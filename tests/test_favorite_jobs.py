"""Tests for the favorite prediction jobs: output rows, valid probabilities and performance on held-out seasons."""

import re

import numpy as np
import pytest

from seedline.plans.favorites import (
    fit_network,
    held_out_curve,
    logistic_baseline,
    predict_winning_team,
)
from seedline.plans.matchups import BASIC
from seedline.plans.matchups_sql import (
    BASIC_FEATURES,
    BASIC_MATCHUPS,
    DETAILED_MATCHUPS,
    OUTCOME_BLIND_MATCHUPS,
    STANDARDIZE_MATCHUP_FEATURES,
)
from seedline.plans.seasons_sql import TEAM_OUTCOME_SPLITS
from seedline.plans.shared_sql import TEAM_SEEDS
from seedline.session import task_count
from tests.helpers import (
    get_final_plan,
    mean_log_loss,
    roc_area,
    parametrize_jobs,
    to_sorted_tuples,
    write_tables,
)
from tests.planted_tables import make_synthetic_league_tables

END_TO_END_JOBS = {
    "predict_favorite_basic": (BASIC_MATCHUPS, 2010),
    "predict_favorite_detailed": (DETAILED_MATCHUPS, 2015),
    "predict_favorite_outcome_blind": (OUTCOME_BLIND_MATCHUPS, 2010),
}

OTHER_JOBS = (
    "train_basic_network",
    "score_held_out_games",
    "network_training_curve",
    "held_out_curve",
    "network_pass_sweep",
    "compare_network_update_schedules",
    "network_resume_training",
    "compare_basic_and_detailed",
    "logistic_baseline",
    "predict_winning_team",
    "score_all_pairings",
    "stream_favorite_predictions",
)


def to_sorted_rows(pdf, *columns):
    return sorted(pdf[list(columns)].itertuples(index=False, name=None))


def get_training_labels(outcome, variant):
    matchups_sql, cutoff = END_TO_END_JOBS[f"predict_favorite_{variant}"]
    return outcome.sql(matchups_sql).query(f"season < {cutoff}").high_seed_won


def compute_baseline_loss(labels):
    return mean_log_loss(labels, labels.mean())


@parametrize_jobs([*END_TO_END_JOBS, *OTHER_JOBS], "empty")
def test_empty_training_set_returns_no_rows(outcome):
    assert outcome.rows.num_rows == 0


@parametrize_jobs(END_TO_END_JOBS, "usual", "planted")
def test_network_beats_baseline_loss_and_meets_held_out_auc_threshold(outcome):
    train, test = (
        outcome.frame.query(f"split == '{split}'") for split in ("train", "test")
    )
    assert (
        mean_log_loss(train.high_seed_won, train.probability)
        < compute_baseline_loss(train.high_seed_won) - 0.03
    )
    assert roc_area(test.high_seed_won, test.probability) > 0.66


@parametrize_jobs(END_TO_END_JOBS, "usual", "planted")
def test_all_matchups_are_scored_and_reports_match_predictions(spark, outcome):
    matchups_sql, cutoff = END_TO_END_JOBS[outcome.job]
    scored = outcome.frame
    columns = ("game_id", "season", "high_seed_won")
    assert to_sorted_rows(scored, *columns) == to_sorted_rows(
        outcome.sql(matchups_sql), *columns
    )
    assert ((scored.split == "train") == (scored.season < cutoff)).all()
    assert scored.probability.between(0, 1).all()
    assert (scored.prediction == (scored.probability > 0.5)).all()

    report_dir = outcome.job.removeprefix("predict_")
    metrics = outcome.stored(spark, f"{report_dir}/metrics").set_index("split")
    confusion = outcome.stored(spark, f"{report_dir}/confusion")
    for split, split_pdf in scored.groupby("split"):
        is_correct = split_pdf.prediction == split_pdf.high_seed_won
        assert (
            metrics.accuracy[split]
            == pytest.approx(is_correct.mean())
            == 1 - metrics.mse[split]
        )
        assert (
            confusion.query("split == @split and actual == predicted").cases.sum()
            == is_correct.sum()
        )
    assert len(outcome.stored(spark, f"{report_dir}/training_curve")) == 256


def test_held_out_seasons_do_not_leak_into_network_with_identifier_features(
    spark, data_dirs, tmp_path
):
    tables = make_synthetic_league_tables()
    for name in ("tourney_games", "regular_games"):
        tables[name] = [
            game
            for i, game in enumerate(tables[name])
            if game["season"] < 2010 or i % 2
        ]
    (full_model, full_df), (sampled_model, sampled_df) = (
        fit_network(spark, data_dir, BASIC, passes=8, with_identifiers=True)
        for data_dir in (data_dirs["planted"], write_tables(tmp_path, **tables))
    )
    assert sampled_df.count() < full_df.count() and np.array_equal(
        full_model.state, sampled_model.state
    )
    assert (
        full_model.widths[0] == 14
        and full_model.history[-1][0] < full_model.history[0][0]
    )


@parametrize_jobs("train_basic_network", "usual", "planted")
def test_training_job_saves_model(spark, outcome):
    assert list(outcome.stored(spark, "favorite_basic/model").passes) == [
        outcome.frame.pass_no.max()
    ]


@parametrize_jobs(
    ["score_held_out_games", "stream_favorite_predictions"], "usual", "planted"
)
def test_saved_network_scores_held_out_games(outcome):
    columns = [
        name for name in outcome.frame if name not in ("probability", "prediction")
    ]
    assert to_sorted_rows(outcome.frame, *columns) == to_sorted_rows(
        outcome.sql(BASIC_MATCHUPS).query("season >= 2010"), *columns
    )
    assert roc_area(outcome.frame.high_seed_won, outcome.frame.probability) > 0.66


@parametrize_jobs("network_training_curve", "usual", "planted")
def test_training_curves_cover_all_epochs_and_loss_decreases(outcome):
    assert set(outcome.frame.variant) == {"basic", "detailed"}
    for variant, curve in outcome.frame.sort_values("pass_no").groupby("variant"):
        labels = get_training_labels(outcome, variant)
        assert list(curve.pass_no) == list(range(1, 257))
        assert set(curve.train_rows) == {len(labels)}
        assert curve.loss.nunique() > 250
        assert curve.loss.iloc[-1] < min(
            curve.loss.iloc[0], compute_baseline_loss(labels)
        )


@parametrize_jobs("network_pass_sweep", "usual", "planted")
def test_sweep_runs_all_epochs_and_longer_training_does_not_degrade_loss(
    spark, outcome
):
    assert set(outcome.frame.variant) == {"basic", "detailed"}
    for variant, sweep in outcome.frame.sort_values("passes").groupby("variant"):
        assert list(sweep.passes) == [128, 256, 512]
        assert (
            sweep.train_loss
            < compute_baseline_loss(get_training_labels(outcome, variant))
        ).all()
        assert sweep.train_loss.iloc[-1] <= sweep.train_loss.iloc[0] + 0.05
        assert list(sweep.test_mse) == pytest.approx(list(1 - sweep.test_accuracy))
        curves = outcome.stored(spark, f"pass_sweep/{variant}")
        assert curves.passes.value_counts().to_dict() == {128: 128, 256: 256, 512: 512}
        assert sweep.train_loss.nunique() == 3


@parametrize_jobs("compare_network_update_schedules", "usual")
def test_mini_batch_converges_faster_than_full_batch_from_same_initialization(
    spark, outcome
):
    labels = get_training_labels(outcome, "basic")
    curves = outcome.frame.set_index(["schedule", "pass_no"]).sort_index()
    mini_batch = curves.loc["small_batches"]
    full_batch = curves.loc["whole_table"]
    assert (
        list(full_batch.batches)
        == list(range(257))
        == list(mini_batch.batches / -(-len(labels) // 32))
    )
    assert list(mini_batch.loc[0]) == pytest.approx(list(full_batch.loc[0])) and set(
        curves.train_rows
    ) == {len(labels)}
    assert mini_batch.train_loss.loc[1:8].mean() < full_batch.train_loss.loc[1:8].mean()
    assert (
        max(mini_batch.train_loss[256], full_batch.train_loss[256])
        < compute_baseline_loss(labels) - 0.03
    )
    metrics = outcome.stored(spark, "update_schedules/metrics").set_index("schedule")
    assert metrics.accuracy.to_dict() == pytest.approx(
        curves.test_accuracy[:, 256].to_dict(), abs=2e-3
    )
    assert (
        outcome.stored(spark, "update_schedules/confusion").cases.sum()
        == 2 * full_batch.test_rows[0]
    )


@parametrize_jobs("held_out_curve", "planted")
def test_held_out_loss_decreases_with_training_loss(outcome):
    losses = outcome.frame.pivot(index="pass_no", columns="split", values="log_loss")
    assert list(losses.index[:3]) == [1, 5, 9]
    assert (losses.iloc[-1] < losses.iloc[0]).all()
    held_out = outcome.sql(OUTCOME_BLIND_MATCHUPS).query("season >= 2010")
    assert losses.test.iloc[-1] < compute_baseline_loss(held_out.high_seed_won)


def test_held_out_curve_uses_single_udf_and_repartitions_across_all_tasks(
    spark, data_dirs
):
    curve_df = held_out_curve(
        spark, data_dirs["planted"], passes=6, every=2, settings={"hidden": [4]}
    )
    plan = get_final_plan(curve_df)
    assert len(set(re.findall(r"pythonUDF\d+", plan))) == 1
    assert f"RoundRobinPartitioning({task_count(spark)})" in plan
    assert [row[:2] for row in to_sorted_tuples(curve_df)] == [
        (n, split) for n in (1, 3, 5, 6) for split in ("test", "train")
    ]


@parametrize_jobs("short_pass_sweep", "planted")
def test_early_epochs_each_reduce_training_loss(outcome):
    losses = outcome.frame.pivot(index="passes", columns="variant", values="train_loss")
    assert losses.shape == (3, 2) and (losses.diff().dropna() < 0).all(axis=None)


@parametrize_jobs("network_resume_training", "usual", "planted")
def test_restored_checkpoint_preserves_predictions_and_resumes_training(spark, outcome):
    assert (
        outcome.frame.stopped_probability == outcome.frame.restored_probability
    ).all()
    train = outcome.frame.query("split == 'train'")
    checkpoint_loss, final_loss = (
        mean_log_loss(train.high_seed_won, train[f"{stage}_probability"])
        for stage in ("stopped", "final")
    )
    assert final_loss != checkpoint_loss and final_loss < min(
        checkpoint_loss + 0.05, compute_baseline_loss(train.high_seed_won)
    )
    assert 128 < outcome.stored(spark, "resumed_network").passes[0] <= 256


@parametrize_jobs("compare_basic_and_detailed", "usual", "planted")
def test_models_are_compared_on_the_same_games(outcome):
    common_games = outcome.sql(
        f"FROM ({BASIC_MATCHUPS}) SEMI JOIN ({DETAILED_MATCHUPS}) USING (game_id)"
    )
    common_games = common_games.query("season >= 2015")
    report = outcome.frame.set_index("model")
    assert set(zip(report.games, report.favorite_wins)) == {
        (len(common_games), common_games.high_seed_won.sum())
    }
    assert (report.correct["always_favorite"], report.roc_area["always_favorite"]) == (
        common_games.high_seed_won.sum(),
        0.5,
    )
    assert (report.roc_area[["basic", "detailed"]] > 0.66).all()
    assert (report.place == report.correct.rank(method="min", ascending=False)).all()


@parametrize_jobs("logistic_baseline", "usual", "awkward")
def test_logistic_baseline_matches_newtons_method_solution(outcome):
    matchups = outcome.sql(STANDARDIZE_MATCHUP_FEATURES).sort_values("game_id")
    design_matrix = np.column_stack(
        [matchups[BASIC_FEATURES].fillna(0), np.ones(len(matchups))]
    )
    x = design_matrix[matchups.split == "train"]
    y = matchups.high_seed_won[matchups.split == "train"].to_numpy()
    weights = np.zeros(11)
    penalty = np.diag([0.01] * 10 + [0])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * probs * (1 - probs)) @ x / len(y) + penalty
        weights -= np.linalg.solve(
            hessian, x.T @ (probs - y) / len(y) + penalty @ weights
        )
    actual = outcome.frame.sort_values("game_id").probability.to_numpy()
    assert np.abs(actual - 1 / (1 + np.exp(-design_matrix @ weights))).max() < 1e-8


def test_single_class_training_set_skips_baseline_but_predicts_winner(spark, tmp_path):
    games = [
        {"season": season, "w_team_id": 1, "l_team_id": 2, "game_id": season}
        for season in (2009, 2010)
    ]
    data_dir = write_tables(
        tmp_path,
        tourney_games=games,
        regular_games=[
            *games,
            *[game | {"w_team_id": 2, "l_team_id": 1} for game in games],
        ],
        tourney_seedings=[
            game | {"team_id": team, "seed_code": f"W0{team}"}
            for game in games
            for team in (1, 2)
        ],
    )
    assert logistic_baseline(spark, data_dir).isEmpty()
    assert to_sorted_tuples(
        predict_winning_team(spark, data_dir).select("game_id", "predicted_team_id")
    ) == [(2010, 1)]


@parametrize_jobs("predict_winning_team", "usual", "planted")
def test_winning_team_predictions_beat_base_rate(outcome):
    predictions = outcome.frame
    matchups = outcome.sql(OUTCOME_BLIND_MATCHUPS)
    assert sorted(predictions.game_id) == sorted(
        matchups.query("season >= 2010").game_id
    )
    assert predictions.confidence.between(0.5, 1).all()
    high_seed_won = predictions.winner_id == predictions.high_team_id
    probs = predictions.confidence.where(
        predictions.predicted_team_id == predictions.high_team_id,
        1 - predictions.confidence,
    )
    assert (
        predictions.predicted_team_id == predictions.winner_id
    ).mean() > high_seed_won.mean() - 0.03
    base_rate = matchups.query("season < 2010").high_seed_won.mean()
    assert mean_log_loss(high_seed_won, probs) < mean_log_loss(high_seed_won, base_rate)


@parametrize_jobs("score_all_pairings", "usual", "planted")
def test_every_possible_pairing_is_scored(outcome):
    expected = outcome.sql(f"""
        WITH field AS (
            FROM ({TEAM_SEEDS}) JOIN ({TEAM_OUTCOME_SPLITS}) USING (season, team_id) JOIN teams USING (team_id)
        )
        SELECT season, league_id, a.team_id AS high_team_id, b.team_id AS low_team_id
        FROM field a JOIN field b USING (season, league_id)
        WHERE season >= 2010 AND (a.seed, a.team_id) < (b.seed, b.team_id)
    """)
    assert to_sorted_rows(outcome.frame, *expected) == to_sorted_rows(
        expected, *expected
    )
    assert outcome.frame.probability.between(0, 1).all()


@parametrize_jobs("score_all_pairings", "usual", "planted")
def test_pairing_probabilities_meet_auc_threshold_on_played_games(outcome):
    played = outcome.sql(OUTCOME_BLIND_MATCHUPS).merge(
        outcome.frame, on=["season", "high_team_id", "low_team_id"]
    )
    assert roc_area(played.high_seed_won, played.probability) > 0.66
