"""Tests for matchups partitioned by season slice and the ratings computed from them."""

from collections import Counter

import pytest

from seedline.catalog import JOBS
from seedline.operators.schedule import cached_schedule, meetings
from tests.helpers import assert_same_rows, run_sql, statement_for


def test_small_season_iteration_emits_one_sum_per_team_without_shuffling_matchups(
    spark, monkeypatch
):
    monkeypatch.setattr("seedline.operators.schedule._MEETINGS_PER_TASK", 1000)
    games_df = spark.range(20 * 400).selectExpr(
        "id div 400 AS season",
        "id % 20 AS w_team_id",
        "id div 20 % 20 AS l_team_id",
        "1 AS w_score",
        "0 AS l_score",
    )
    with cached_schedule(meetings(games_df, "wins")) as schedule:
        assert schedule.parts > 1 and schedule.rows.count() == 20 * 20 * 19
        assert (
            schedule.rows.select("part", "season", "team_id").distinct().count()
            == 20 * 20
        )
        opponent_wins_df = schedule.facing(
            schedule.sum_by_team(schedule.rows, wins="wins"), "wins"
        )
        totals_df = schedule.sum_by_team(opponent_wins_df, wins="their_wins")
        assert Counter(row.wins for row in totals_df.collect()) == {19 * 19: 20 * 20}
        plan = totals_df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("hot_rows", [1, 50_000])
@pytest.mark.parametrize("job", ["strength_of_schedule", "opponent_adjusted_ratings"])
def test_slicing_seasons_and_replicating_hot_keys_preserves_results(
    spark, data_dirs, monkeypatch, job, hot_rows
):
    monkeypatch.setattr("seedline.operators.schedule.SLICE_TEAMS", 5)
    monkeypatch.setattr("seedline.operators.schedule._MEETINGS_PER_TASK", 1000)
    monkeypatch.setattr("seedline.operators.joins.GROUPED_ROWS", 1000)
    monkeypatch.setattr("seedline.operators.joins.HOT_ROWS", hot_rows)
    assert_same_rows(
        JOBS[job](spark, data_dirs["planted"]),
        run_sql(statement_for(job), data_dirs["planted"]),
    )
