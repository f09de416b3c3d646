"""Tables that scale with the number of teams are never broadcast, regardless of file size."""

import re

import pytest
from seedline.plans import matchup_steps, matchups, seed_forecasts, tournaments
from tests.helpers import get_final_plan

SEEDED_JOBS = [
    matchup_steps.games_with_seeds,
    matchup_steps.labels_by_tie_rule,
    matchup_steps.favorite_wins,
    matchup_steps.seed_only_matchups,
    matchups.basic_matchups,
    tournaments.underdog_wins,
    tournaments.team_tournament_record,
]


@pytest.mark.parametrize("job", SEEDED_JOBS, ids=lambda job: job.__name__)
def test_seeds_records_and_names_are_not_broadcast(spark, data_dirs, job):
    plan = get_final_plan(job(spark, data_dirs["planted"]))
    assert re.search("SortMergeJoin.*team_id", plan) and not re.search(
        "BroadcastHashJoin.*team_id", plan
    )


def test_model_comparison_does_not_broadcast_games_links_or_probabilities(
    spark, data_dirs, monkeypatch
):
    plans = []

    def with_plan_capture(write_fn):
        def wrapper(df, *args):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return write_fn(df, *args)

        return wrapper

    for name in ("scratch_table", "store"):
        monkeypatch.setattr(
            seed_forecasts, name, with_plan_capture(getattr(seed_forecasts, name))
        )
    seed_forecasts.compare_network_and_seed_models(
        spark, data_dirs["planted"], passes=1, trees=2, depth=1
    )
    for join_key in ("winner", "winning_score", "history_id", "game_id"):
        assert set(re.findall(rf"(\w+Join) .*\b{join_key}#", "\n".join(plans))) == {
            "SortMergeJoin"
        }
