"""Streaming aggregations. Rows are partially aggregated before the shuffle, and state holds one entry per result row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedline.functions.dates import is_season_day, parse_date
from seedline.models.naive_bayes import count_feature_values, with_probabilities
from seedline.models.seed_models import BAYES_FEATURES, LABEL_COLUMN
from seedline.operators.history import (
    history_features,
    filter_rounds,
    aggregate_seed_results,
    filter_valid_seeds,
)
from seedline.operators.seasons import TEAM_SEASON_KEY, compute_standings
from seedline.sources.tables import load_table
from seedline.streaming.runner import MicroBatchConfig, StreamJob


def stream_season_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Incrementally update each team's season record and mean points as game results arrive."""
    job = StreamJob(spark, data_dir, output_dir, "live_season_records", pace)
    return job.keep_current(
        compute_standings(job.follow("regular_games")), "records", TEAM_SEASON_KEY
    )


def stream_seed_frequencies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Incrementally update each seed's wins, losses and upset wins per round as game history arrives."""
    job = StreamJob(spark, data_dir, output_dir, "live_seed_frequencies", pace)
    return job.keep_current(
        aggregate_seed_results(filter_rounds(job.follow("game_history"))),
        "frequencies",
        ["round", "seed"],
    )


def stream_weekly_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Incrementally update game counts, home and away wins, overtime games and mean total points per calendar week."""
    job = StreamJob(spark, data_dir, output_dir, "live_weekly_scoring", pace)
    season_starts_df = load_table(spark, data_dir, "seasons").select(
        "season", parse_date("day_zero").alias("day_zero")
    )
    # Safe to broadcast: there is one season per calendar year, regardless of the number of games.
    season_starts_df = F.broadcast(season_starts_df.dropna())
    games_df = (
        job.follow("regular_games")
        .filter(is_season_day("day_num"))
        .join(season_starts_df, "season")
    )
    weekly_stats_df = games_df.groupBy(
        F.trunc(F.date_add("day_zero", "day_num"), "week").alias("week_start")
    ).agg(
        F.count("*").alias("games"),
        F.count_if(F.col("w_loc") == "H").alias("home_wins"),
        F.count_if(F.col("w_loc") == "A").alias("away_wins"),
        F.count_if(F.col("num_ot") > 0).alias("overtime_games"),
        F.avg(F.col("w_score").cast("bigint") + F.col("l_score")).alias("mean_total"),
    )
    return job.keep_current(weekly_stats_df, "weeks", ["week_start"])


def stream_naive_bayes_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Incrementally update the winning-seed naive Bayes counts and return the model with its probabilities.

    Only counts are stored, because a single new game would change every probability for its class.
    """
    job = StreamJob(spark, data_dir, output_dir, "live_naive_bayes", pace)
    counts_df = count_feature_values(
        history_features(filter_valid_seeds(job.follow("game_history"))),
        LABEL_COLUMN,
        BAYES_FEATURES,
    )
    return with_probabilities(
        job.keep_current(counts_df, "counts", ["feature", "value", LABEL_COLUMN]),
        LABEL_COLUMN,
    )
