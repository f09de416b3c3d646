"""Tests that single-task and join-based season replay produce the same Elo ratings."""

import pytest

from seedline.operators.season_replay import find_large_seasons
from seedline.plans.seasons import weekly_elo_ratings
from seedline.sources.loop_state import IterationCheckpoint
from tests.helpers import assert_same_rows, get_final_plan, run_sql, statement_for


@pytest.fixture(scope="module")
def expected(data_dirs):
    return run_sql(statement_for("weekly_elo_ratings"), data_dirs["planted"])


def test_small_seasons_use_one_shuffle_and_no_weekly_checkpoints(
    spark, data_dirs, monkeypatch
):
    monkeypatch.setattr(
        IterationCheckpoint,
        "advance",
        lambda *_: pytest.fail("A week's ratings were stored."),
    )
    assert (
        get_final_plan(weekly_elo_ratings(spark, data_dirs["planted"])).count(
            "Exchange"
        )
        == 1
    )


def test_week_can_span_multiple_arrow_batches(spark, data_dirs, monkeypatch, expected):
    monkeypatch.setattr("seedline.operators.season_replay._BATCHES_AT_ONCE", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    assert_same_rows(weekly_elo_ratings(session, data_dirs["planted"]), expected)


@pytest.mark.parametrize(("most_teams", "hot_rows"), [(0, 1), (60, 50_000)])
def test_large_season_join_replay_matches_reference(
    spark, data_dirs, monkeypatch, expected, most_teams, hot_rows
):
    monkeypatch.setattr("seedline.operators.season_replay.MOST_TEAMS", most_teams)
    monkeypatch.setattr("seedline.operators.joins.HOT_ROWS", hot_rows)
    assert_same_rows(weekly_elo_ratings(spark, data_dirs["planted"]), expected)


def test_large_seasons_are_detected_by_game_share_or_team_count(spark, monkeypatch):
    monkeypatch.setattr("seedline.operators.season_replay.FEW_GAMES", 200)
    monkeypatch.setattr("seedline.operators.season_replay.MOST_TEAMS", 50)
    games_df = spark.range(2000).selectExpr(
        "nullif(least(id div 100, 10), 3) AS season",
        "if(id < 100, id, id % 5) AS w_team_id",
        "-1L AS l_team_id",
    )
    assert set(find_large_seasons(games_df)[0]) == {0, 10, None}
