"""Tests for the seed models: upcoming game predictions, deduplicated holdout and neural network comparison."""

from seedline.plans.history_sql import HISTORY_FEATURES
from seedline.plans.ingestion_sql import INGEST_SEED_FILES
from seedline.plans.matchups_sql import BASIC_MATCHUPS
from seedline.plans.quality_sql import RECONCILE_HISTORY_AND_RESULTS
from seedline.plans.seed_forecasts import predict_upcoming_games
from seedline.plans.shared_sql import BOTH_SEEDS_IN_BRACKET, IS_TRAIN
from seedline.plans.winning_seeds import forest_predict
from tests.helpers import (
    assert_same_rows,
    roc_area,
    run_sql,
    parametrize_jobs,
    write_tables,
)
from tests.planted_tables import make_synthetic_league_tables

OPENING_GAMES = f"""
    WITH field AS (
        SELECT season, league_id, seed_code[1] AS region_letter, team_id, seed
        FROM ({INGEST_SEED_FILES}) JOIN teams USING (team_id)
        WHERE regexp_full_match(seed_code, '[WXYZ](0[1-9]|1[0-6])[ab]?')
    )
    SELECT DISTINCT season, league_id, region_letter,
           [region_w, region_x, region_y, region_z][strpos('WXYZ', region_letter)] AS region,
           a.team_id AS high_team_id, a.seed AS high_seed, b.team_id AS low_team_id, b.seed AS low_seed
    FROM field a JOIN field b USING (season, league_id, region_letter) LEFT JOIN seasons USING (season)
    WHERE a.seed + b.seed = 17 AND a.seed < b.seed AND a.team_id <> b.team_id
"""

CONTENT_COLUMNS = [
    "game_date",
    "round",
    "region",
    "winning_seed",
    "winner",
    "losing_seed",
    "loser",
]


@parametrize_jobs(
    [
        "predict_upcoming_games",
        "evaluate_on_distinct_holdout",
        "compare_network_and_seed_models",
    ],
    "empty",
)
def test_empty_training_data_returns_no_rows(outcome):
    assert outcome.rows.num_rows == 0


@parametrize_jobs("predict_upcoming_games", "usual")
def test_predicts_every_opening_game_and_saved_models_reproduce_predictions(
    spark, outcome
):
    expected = run_sql(OPENING_GAMES, outcome.data_dir)
    predictions = outcome.frame
    assert_same_rows(outcome.rows.select(expected.column_names), expected)
    assert (predictions.forest_seed == predictions.high_seed)[
        predictions.high_seed <= 4
    ].mean() >= 0.9
    assert (
        predictions.posterior.between(0, 1).all()
        and predictions.support.between(0, 1).all()
    )

    model_paths = sorted((outcome.output_dir / "seed_models").glob("*/*"))
    assert_same_rows(
        predict_upcoming_games(
            spark, outcome.data_dir, outcome.output_dir, refit=False
        ),
        outcome.rows,
    )
    assert sorted((outcome.output_dir / "seed_models").glob("*/*")) == model_paths


@parametrize_jobs("evaluate_on_distinct_holdout", "usual")
def test_holdout_evaluates_only_distinct_unseen_games(spark, outcome):
    games = outcome.sql(HISTORY_FEATURES).merge(
        outcome.frame.drop(columns="winning_seed"), on="history_id", how="outer"
    )
    games = games.assign(held_out=games.split != "train").sort_values(
        ["held_out", "history_id"]
    )
    assert (~games.held_out).sum() == round(0.7 * len(games)) and set(games.split) == {
        "train",
        "test",
        "repeat",
    }
    assert (
        (games.split == "test") == (games.held_out & ~games.duplicated(CONTENT_COLUMNS))
    ).all()

    is_scorable = (
        (games.split == "test")
        & games.high_seed.between(1, 16)
        & games.low_seed.between(1, 16)
    )
    models = list(outcome.frame)[3:]
    test = games[is_scorable]
    assert games[models].notna().eq(is_scorable, axis=0).all(axis=None)
    assert (test.forest == test.winning_seed).mean() > (
        test.high_seed == test.winning_seed
    ).mean() - 0.07
    ranking = outcome.stored(spark, "distinct_holdout/ranking").set_index("model")
    assert ranking.correct.to_dict() == {
        model: (test[model] == test.winning_seed).sum() for model in models
    }
    assert len(outcome.stored(spark, "distinct_holdout/confusion")) == 4 * 256


@parametrize_jobs("compare_network_and_seed_models", "usual")
def test_all_models_are_evaluated_on_games_common_to_both_sources(spark, outcome):
    scored = outcome.frame
    common_games = outcome.sql(f"""
        SELECT game_id, min(history_id) AS history_id
        FROM (SELECT history_id, game_id FROM ({RECONCILE_HISTORY_AND_RESULTS})) JOIN game_history USING (history_id)
        SEMI JOIN (FROM ({BASIC_MATCHUPS}) WHERE season >= 2010) USING (game_id)
        WHERE {BOTH_SEEDS_IN_BRACKET} AND winning_seed <> losing_seed GROUP BY game_id
    """)
    assert sorted(zip(scored.game_id, scored.history_id)) == sorted(
        zip(common_games.game_id, common_games.history_id)
    )
    assert roc_area(scored.winning_seed == scored.high_seed, scored.probability) > 0.66
    assert (
        scored.network_seed
        == scored.high_seed.where(scored.probability > 0.5, scored.low_seed)
    ).all()
    ranking = outcome.stored(spark, "network_and_seed_models/ranking").set_index(
        "model"
    )
    assert (
        len(ranking) == 4
        and ranking.accuracy["forest_seed"] > ranking.accuracy["high_seed"] - 0.07
    )
    assert all(
        correct == (scored[model] == scored.winning_seed).sum()
        for model, correct in ranking.correct.items()
    )


def test_holdout_labels_do_not_leak_into_forest(spark, data_dirs, tmp_path):
    train_ids = run_sql(
        f"SELECT history_id FROM game_history WHERE {IS_TRAIN}", data_dirs["planted"]
    )[0].to_pylist()
    history = make_synthetic_league_tables()["game_history"]
    for game in history:
        if game["history_id"] not in train_ids:
            game["winning_seed"], game["losing_seed"] = game.get(
                "losing_seed"
            ), game.get("winning_seed")
    baseline_df, flipped_df = (
        forest_predict(spark, data_dir, trees=20).drop("winning_seed")
        for data_dir in (
            data_dirs["planted"],
            write_tables(tmp_path, game_history=history),
        )
    )
    assert_same_rows(baseline_df, flipped_df)
