"""Tests for the outputs of the ingestion, validation and approximate aggregation jobs."""

from collections import Counter

import pytest

from seedline.operators.names import resolve_names
from seedline.plans.seasons_sql import TEAM_OUTCOME_SPLITS
from seedline.plans.shared_sql import GAME_SIDES, SEEDED_GAMES, parse_date_sql
from seedline.sources.schemas import BOX_SCORE_STATS
from seedline.sources.store import StoredTable
from tests.helpers import frame, run_sql, parametrize_jobs, to_sorted_tuples


@parametrize_jobs("validate_regular_games", "awkward")
def test_clean_and_rejected_games_account_for_every_row(spark, outcome):
    clean = outcome.stored(spark, "clean_games")
    rejected = outcome.stored(spark, "rejected_games")
    assert len(clean) + rejected.rejected_copies.sum() == len(
        outcome.sql("FROM regular_games")
    )
    assert not clean.duplicated().any() and (clean.w_score > clean.l_score).all()
    assert (rejected.reasons.map(len) > 0).all()


@parametrize_jobs("approx_season_cardinalities", "usual", "awkward", "empty")
def test_cardinalities_are_within_five_percent(outcome):
    sides = outcome.sql(f"FROM ({GAME_SIDES}) WHERE team_id <> opponent_id")
    assert sorted(outcome.frame.season) == sorted(set(sides.season))
    for season, game_count, *estimates in to_sorted_tuples(outcome.rows):
        exact_counts = []
        for subset in (sides[sides.season == season], sides[sides.season <= season]):
            exact_counts += [
                subset.team_id.nunique(),
                len(subset.drop_duplicates(["team_id", "opponent_id"])) / 2,
            ]
        assert game_count == (sides.season == season).sum() / 2
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_names_are_resolved_by_spelling_then_by_season_and_seed(spark):
    # The team names and their misspellings are synthetic.
    long_name = "Upper " * 60
    names = {
        1: "Río Claro",
        2: "Oak",
        3: "Oak",
        4: "Maple",
        5: "Marle",
        6: long_name + "A",
        7: long_name + "Bee",
    }
    seeds = [(2, 2001, "W01"), (3, 2001, "W09"), (3, 2002, "W01"), (5, 2001, "X04")]
    expected = {
        ("Río Claro", None, None): (1, "exact", "name", 1),
        (" RI\u0301O CLARO\u00a0", 2001, 3): (1, "normalized", "name", 1),
        ("Rio Calro", 2001, 3): (1, "misspelled", "name", 1),
        ("Oak", 2001, 1): (2, "exact", "seed", 1),
        ("Oak", 2001, 9): (3, "exact", "seed", 1),
        ("Oak", 2002, 7): (3, "exact", "season", 1),
        ("Oak", 2001, None): (None, "ambiguous", "season", 2),
        ("Male", 2001, 4): (5, "misspelled", "seed", 1),
        ("Male", 1990, 4): (None, "ambiguous", "name", 2),
        (long_name + "Be", 2001, 1): (7, "misspelled", "name", 1),
        ("Willow", 2001, 1): (None, "unknown", None, 0),
        ("", 2001, 1): (None, "unknown", None, 0),
    }
    games = [
        {"winner": name, "date_text": f"3/9/{year}", "winning_seed": seed}
        for name, year, seed in expected
    ]
    resolved_df = resolve_names(
        frame(spark, "game_history", games),
        frame(
            spark,
            "teams",
            [
                {"team_id": team_id, "team_name": name}
                for team_id, name in names.items()
            ],
        ),
        frame(
            spark,
            "tourney_seedings",
            [{"team_id": t, "season": y, "seed_code": code} for t, y, code in seeds],
        ),
    )
    assert {
        row[:3]: row[3:]
        for row in to_sorted_tuples(resolved_df.drop("mentions", "team_name"))
    } == expected


@parametrize_jobs("resolve_history_team_names", "awkward", "empty")
def test_every_name_mention_is_counted_once(outcome):
    assert not outcome.frame.duplicated(["name", "season", "seed"]).any()
    assert (
        outcome.frame.mentions.sum()
        == outcome.sql("SELECT count(winner) + count(loser) n FROM game_history").n[0]
    )


@parametrize_jobs("history_with_season_records", "planted")
def test_synthetic_name_variants_resolve_to_correct_teams(outcome):
    expected = outcome.sql(
        "SELECT game_id AS history_id, w_team_id, l_team_id FROM tourney_games WHERE game_id > 1000"
    )
    assert len(outcome.frame.merge(expected)) == len(expected)


@parametrize_jobs("history_with_season_records", "usual")
def test_resolved_ids_match_games_joined_on_date_score_and_seed(outcome):
    expected = outcome.sql(f"""
        SELECT history_id, min(w_team_id) AS w_true, min(l_team_id) AS l_true
        FROM ({SEEDED_GAMES}) JOIN seasons USING (season)
        JOIN game_history ON {parse_date_sql("date_text")} = {parse_date_sql("day_zero")} + day_num
             AND (winning_score, losing_score, winning_seed, losing_seed) = (w_score, l_score, w_seed, l_seed)
        GROUP BY 1 HAVING count(*) = 1
    """)
    assert sorted(outcome.frame.history_id) == sorted(
        outcome.sql("FROM game_history").history_id
    )
    games = outcome.frame.merge(expected, on="history_id")
    assert len(games) > 3000
    assert (
        (games.w_team_id == games.w_true) & (games.l_team_id == games.l_true)
    ).mean() > 0.99
    winners = games.merge(
        outcome.sql(TEAM_OUTCOME_SPLITS).rename(columns={"team_id": "w_team_id"})
    )
    assert (winners.w_wins == winners.wins).all()


def find_box_score_violations(game, side):
    stats = {
        name: game[f"{side}_{name}"]
        for name in ("score", *BOX_SCORE_STATS)
        if game[f"{side}_{name}"] is not None
    }
    subset_pairs = [
        ("fgm", "fga"),
        ("fgm3", "fga3"),
        ("ftm", "fta"),
        ("fgm3", "fgm"),
        ("fga3", "fga"),
    ]
    weights = {"fgm": 2, "fgm3": 1, "ftm": 1, "score": -1}
    violations = {
        "incomplete": len(stats) <= len(BOX_SCORE_STATS),
        "negative": any(value < 0 for value in stats.values()),
        "impossible_shooting": any(
            stats[a] > stats[b] for a, b in subset_pairs if a in stats and b in stats
        ),
        "points_mismatch": set(weights) <= set(stats)
        and sum(stats[name] * weight for name, weight in weights.items()),
    }
    return [rule for rule, is_violated in violations.items() if is_violated]


@parametrize_jobs("validate_box_scores", "usual", "awkward")
def test_rejected_box_scores_match_invalid_rows_and_their_violations(spark, outcome):
    games = run_sql("FROM regular_box_scores", outcome.data_dir).to_pylist()
    validated = [
        game
        | {f"{side}_faults": find_box_score_violations(game, side) for side in "wl"}
        for game in games
    ]
    expected = Counter(
        str(game) for game in validated if game["w_faults"] or game["l_faults"]
    )
    rejected = (
        StoredTable(spark, outcome.output_dir / "rejected_box_scores")
        .read()
        .toArrow()
        .to_pylist()
    )
    assert expected and Counter(map(str, rejected)) == expected
