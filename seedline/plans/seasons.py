"""Regular-season jobs: records, averages, form and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seedline.operators import profiles, ratings, seasons
from seedline.sources.tables import load_table


def season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wins, losses, win percentage and points per game for each team-season with both a win and a loss."""
    return seasons.season_records(load_table(spark, data_dir, "regular_games"))


def season_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record and 13 per-game box-score averages for each team-season with both a win and a loss."""
    return seasons.season_box_stats(load_table(spark, data_dir, "regular_box_scores"))


def team_outcome_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team-season's record and average points by outcome, including unbeaten and winless teams."""
    return seasons.compute_outcome_splits(load_table(spark, data_dir, "regular_games"))


def box_means_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box-score averages grouped by season, team and outcome (win or loss)."""
    return seasons.compute_box_means_by_outcome(
        load_table(spark, data_dir, "regular_box_scores")
    )


def pregame_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's record and scoring per game day, using only earlier days to avoid data leakage."""
    return seasons.compute_pregame_form(load_table(spark, data_dir, "regular_games"))


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win percentages of each team, its opponents and its opponents' opponents."""
    return ratings.strength_of_schedule(load_table(spark, data_dir, "regular_games"))


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team-season by scoring margin, adjusted for opponent strength over 20 iterations."""
    return ratings.compute_adjusted_ratings(
        load_table(spark, data_dir, "regular_games")
    )


def weekly_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's final regular-season Elo rating, computed with weekly updates."""
    return ratings.compute_weekly_elo(load_table(spark, data_dir, "regular_games"))


def approx_box_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of each box-score statistic per season, for trend analysis and outlier bounds."""
    return profiles.compute_box_percentiles(
        load_table(spark, data_dir, "regular_box_scores")
    )


def approx_season_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of teams and pairings, per season and cumulatively."""
    return profiles.estimate_season_cardinalities(
        load_table(spark, data_dir, "regular_games")
    )
