"""Reporting jobs for the ``tourney_games`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seedline.operators import tournaments
from seedline.sources.tables import load_tables

_SEEDED_GAMES = ("tourney_games", "tourney_seedings", "teams")


def underdog_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tournament games won by the worse seed, with team names, seed gap and margin."""
    return tournaments.underdog_wins(*load_tables(spark, data_dir, *_SEEDED_GAMES))


def team_tournament_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's all-time tournament wins, losses, upsets and expected wins based on seeding."""
    return tournaments.all_time_records(*load_tables(spark, data_dir, *_SEEDED_GAMES))


def head_to_head_before_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prior regular-season head-to-head record of the two teams in each tournament game."""
    return tournaments.head_to_head(
        *load_tables(spark, data_dir, "tourney_games", "regular_games")
    )


def audit_tournament_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each league's tournament forms a complete single-elimination bracket with one champion."""
    return tournaments.audit_fields(*load_tables(spark, data_dir, *_SEEDED_GAMES))
