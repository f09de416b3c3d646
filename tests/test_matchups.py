"""Tests for season records, matchups and seed reports on a synthetic season small enough to verify by hand."""

import pytest

from seedline.operators.history import history_features, seed_frequencies
from seedline.operators.matchups import (
    build_matchups,
    entrants,
    explain_excluded_games,
    get_feature_columns,
)
from seedline.operators.seasons import season_records
from seedline.plans.matchup_steps import blended_and_plain_scoring
from seedline.plans.matchups import load_entrants
from seedline.sources.tables import load_table
from tests.helpers import (
    assert_same_rows,
    frame,
    parametrize_jobs,
    to_sorted_tuples,
    write_tables,
)

RESULTS = [
    (1, 80, 2, 70),
    (1, 90, 3, 60),
    (2, 75, 3, 65),
    (3, 71, 2, 68),
    (2, 60, 4, 50),
    (5, 66, 4, 55),
    (3, 64, 5, 62),
]
SEED_CODES = {1: "W01", 2: "W08", 3: "X08", 4: "W16a", 5: "W10", 6: "Y11"}
BRACKET = {1: (1, 4), 2: (2, 5), 3: (5, 3), 4: (3, 2), 5: (2, 1), 6: (6, 2)}


@pytest.fixture(scope="module")
def regular_games(spark):
    columns = ("w_team_id", "w_score", "l_team_id", "l_score")
    return frame(
        spark,
        "regular_games",
        [dict(zip(columns, row), season=2000) for row in RESULTS],
    )


@pytest.fixture(scope="module")
def seedings(spark):
    return frame(
        spark,
        "tourney_seedings",
        [
            {"season": 2000, "team_id": team, "seed_code": code}
            for team, code in SEED_CODES.items()
        ],
    )


@pytest.fixture(scope="module")
def tourney_games(spark):
    rows = [
        {"game_id": game_id, "season": 2000, "w_team_id": winner, "l_team_id": loser}
        for game_id, (winner, loser) in BRACKET.items()
    ]
    return frame(spark, "tourney_games", rows)


def make_history_df(spark, round_name):
    seeds = {team: int(code[1:3]) for team, code in SEED_CODES.items()}
    rows = [
        {
            "history_id": game_id,
            "round": round_name,
            "winning_seed": seeds[winner],
            "losing_seed": seeds[loser],
        }
        for game_id, (winner, loser) in BRACKET.items()
    ]
    return frame(spark, "game_history", rows)


def test_undefeated_and_winless_teams_are_excluded_by_default(regular_games):
    expected = [(2, 2, 2, 0.5, 68.25), (3, 2, 2, 0.5, 65.0), (5, 1, 1, 0.5, 64.0)]
    assert to_sorted_tuples(season_records(regular_games).drop("season")) == expected
    all_teams_df = season_records(regular_games, require_both=False).drop("season")
    assert to_sorted_tuples(all_teams_df) == sorted(
        [*expected, (1, 2, 0, 1.0, 85.0), (4, 0, 2, 0.0, 52.5)]
    )


def test_seed_ties_are_broken_by_winner_by_default(
    tourney_games, seedings, regular_games
):
    matchups_df = build_matchups(
        tourney_games, entrants(seedings, season_records(regular_games))
    )
    assert to_sorted_tuples(
        matchups_df.select("game_id", "high_team_id", "high_seed_won")
    ) == [(2, 2, 1), (3, 3, 0), (4, 3, 1)]
    assert (
        len(get_feature_columns(matchups_df)),
        len(get_feature_columns(matchups_df, with_identifiers=True)),
    ) == (10, 14)


def test_seed_ties_can_be_broken_by_lower_team_id(
    tourney_games, seedings, regular_games
):
    teams_df = entrants(seedings, season_records(regular_games, require_both=False))
    matchups_df = build_matchups(tourney_games, teams_df, ties="team").select(
        "game_id", "high_team_id", "high_seed_won"
    )
    assert to_sorted_tuples(matchups_df) == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 0),
        (4, 2, 0),
        (5, 1, 0),
    ]


def test_unknown_tiebreak_rule_raises(tourney_games, seedings, regular_games):
    with pytest.raises(ValueError, match="ties"):
        build_matchups(
            tourney_games,
            entrants(seedings, season_records(regular_games)),
            ties="loser",
        )


def test_excluded_games_report_exclusion_reason(tourney_games, seedings, regular_games):
    status_df = explain_excluded_games(
        tourney_games, seedings, season_records(regular_games, require_both=False)
    )
    statuses = [
        status for _, status in to_sorted_tuples(status_df.select("game_id", "status"))
    ]
    assert statuses == ["one_sided", "kept", "kept", "kept", "one_sided", "no_games"]


@parametrize_jobs("outcome_blind_matchups", "awkward")
def test_reversing_results_only_flips_labels_of_outcome_blind_matchups(spark, outcome):
    games_df = load_table(spark, outcome.data_dir, "tourney_games")
    reversed_df = games_df.withColumns(
        {"w_team_id": games_df.l_team_id, "l_team_id": games_df.w_team_id}
    )
    matchups_df = build_matchups(
        reversed_df, load_entrants(spark, outcome.data_dir, False), ties="team"
    )
    assert_same_rows(
        matchups_df.withColumn("high_seed_won", 1 - matchups_df.high_seed_won),
        outcome.rows,
    )


def test_upset_requires_seed_gap_of_at_least_three(spark):
    upsets_df = history_features(make_history_df(spark, "Round of 64")).filter(
        "is_upset = 1"
    )
    assert to_sorted_tuples(upsets_df.select("history_id")) == [(5,), (6,)]


def test_round_names_are_safe_from_sql_injection(spark):
    round_name = "Losers' Final' OR '1' = '1"
    counts_df = seed_frequencies(
        make_history_df(spark, round_name).union(make_history_df(spark, "Play-In")),
        ["x", round_name],
    )
    expected = [(1, 1, 1), (8, 3, 3), (10, 1, 1), (11, 1, 0), (16, 0, 1)]
    assert to_sorted_tuples(counts_df) == [(round_name, 2, *row) for row in expected]


@parametrize_jobs("seed_frequency_by_round", "usual")
def test_frequencies_are_sorted_by_round_and_seed(outcome):
    sort_keys = list(zip(outcome.frame.round_no, outcome.frame.seed))
    assert sort_keys == sorted(sort_keys)


@parametrize_jobs("season_split_summary", "usual")
def test_stored_splits_have_separate_feature_and_label_columns(spark, outcome):
    for summary in outcome.frame.itertuples():
        stored = outcome.stored(spark, f"{summary.variant}_{summary.split}")
        assert list(stored) == ["game_id", "features", "high_seed_won"]
        assert (len(stored), len(stored.features[0])) == (
            summary.row_count,
            summary.feature_count,
        )


def test_blended_points_require_scores_only_for_outcomes_with_games(
    spark, regular_games, tmp_path
):
    null_score_games = [
        {"season": 2000, "w_team_id": winner, "w_score": 70, "l_team_id": 15 - winner}
        for winner in (7, 8)
    ]
    data_dir = write_tables(
        tmp_path, regular_games=regular_games.toArrow().to_pylist() + null_score_games
    )
    points_by_team = dict(
        to_sorted_tuples(
            blended_and_plain_scoring(spark, data_dir).select(
                "team_id", "blended_points"
            )
        )
    )
    assert points_by_team == {
        1: 85.0,
        2: 68.25,
        3: 65.0,
        4: 52.5,
        5: 64.0,
        7: None,
        8: None,
    }


@parametrize_jobs("overall_seed_records", "usual")
def test_overall_seed_records_are_sorted_by_seed(outcome):
    seeds = outcome.rows["seed"].to_pylist()
    assert len(seeds) >= 16 and seeds == sorted(seeds)
