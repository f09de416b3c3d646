"""Data quality jobs that profile, validate and reconcile the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedline.operators import names, quality, reconcile
from seedline.operators.matchups import join_team_seasons
from seedline.operators.profiles import profile_columns
from seedline.operators.seasons import season_records
from seedline.session import resolve_output_dir
from seedline.sources.schemas import GAME_COLUMNS
from seedline.sources.store import store
from seedline.sources.tables import load_table, load_tables

PROFILED_TABLES = (
    "teams",
    "tourney_seedings",
    "regular_games",
    "regular_box_scores",
    "tourney_games",
    "game_history",
)


def profile_input_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and distinct counts and the value range for each column of the models' input tables."""
    return profile_columns(
        {name: load_table(spark, data_dir, name) for name in PROFILED_TABLES}
    )


def validate_regular_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split regular-season games into the ``clean_games`` and ``rejected_games`` tables, and return each violation."""
    folder = resolve_output_dir(spark, output_dir)
    games, teams = load_tables(spark, data_dir, "regular_games", "teams")
    rejected_df = store(
        quality.find_invalid_games(games, teams), folder, "rejected_games"
    )
    store(quality.clean_games(games, rejected_df), folder, "clean_games")
    return rejected_df.select(
        *GAME_COLUMNS, F.explode("reasons").alias("reason"), "copies"
    )


def validate_box_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count box-score violations per season, and write the invalid rows to ``rejected_box_scores``."""
    box_scores = load_table(spark, data_dir, "regular_box_scores")
    rejected_df = store(
        quality.find_invalid_box_scores(box_scores),
        resolve_output_dir(spark, output_dir),
        "rejected_box_scores",
    )
    return quality.summarize_box_violations(box_scores, rejected_df)


def validate_game_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each violation that would cause the seed reports and models to skip or double-count a history row."""
    invalid_df = quality.find_invalid_history(
        load_table(spark, data_dir, "game_history")
    )
    return invalid_df.select("history_id", F.explode("reasons").alias("reason"))


def reconcile_compact_and_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular-season games that differ between the compact results and the box scores."""
    return reconcile.compare_game_logs(
        *load_tables(spark, data_dir, "regular_games", "regular_box_scores")
    )


def reconcile_history_and_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each history row to its tournament game id and report whether the scores agree."""
    return reconcile.link_history(
        *load_tables(
            spark, data_dir, "game_history", "tourney_games", "teams", "seasons"
        )
    )


def resolve_history_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each (name, season, seed) in the history to a team id, handling misspelled and ambiguous names."""
    return names.resolve_names(
        *load_tables(spark, data_dir, "game_history", "teams", "tourney_seedings")
    )


def history_with_season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each history row with its teams' ids and regular-season records, where they can be resolved."""
    history, regular_games = load_tables(
        spark, data_dir, "game_history", "regular_games"
    )
    games = names.convert_history_to_games(
        history, resolve_history_team_names(spark, data_dir)
    )
    return join_team_seasons(
        games, season_records(regular_games, require_both=False), "left"
    )
