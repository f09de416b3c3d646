"""Jobs that expose each intermediate table between the game history and the seed reports, for tracing data lineage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedline.functions.dates import parse_date
from seedline.functions.seeds import is_upset, seed_index
from seedline.operators import history
from seedline.operators.encoding import SEED_COLUMNS
from seedline.operators.history import ROUNDS, SEED_PAIR_COLUMNS
from seedline.plans.history import history_features, store_history_table
from seedline.sources.tables import load_table

SEED_RESULTS_IN_ROUND = """
    WITH sides AS (
        SELECT inline(array(named_struct('seed', winning_seed, 'won', true),
                            named_struct('seed', losing_seed, 'won', false)))
        FROM {history}
        WHERE round = :round
    )
    SELECT seed, count_if(won) AS wins, count_if(NOT won) AS losses
    FROM sides
    WHERE seed IS NOT NULL
    GROUP BY seed
"""


def query_stored_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statement: str = SEED_RESULTS_IN_ROUND,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write the history table and run a SQL query on it, by default returning each seed's first-round results.

    ``statement`` refers to the table as ``{history}``. Its ``:name`` parameters are bound, never interpolated.
    """
    history_df = store_history_table(spark, data_dir, output_dir)
    return spark.sql(
        statement, args=dict(parameters or {"round": ROUNDS[0]}), history=history_df
    )


def game_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's raw date string and parsed date, which is null if parsing fails."""
    games_df = load_table(spark, data_dir, "game_history")
    return games_df.select(
        "history_id", "date_text", parse_date("date_text").alias("game_date")
    )


def games_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games per calendar year; games without a valid date are grouped under null."""
    return (
        history_features(spark, data_dir)
        .groupBy("year")
        .agg(F.count("*").alias("games"))
    )


def games_of_round(
    spark: SparkSession, data_dir: str, round_name: str = ROUNDS[0]
) -> DataFrame:
    """Return the history features for a single round."""
    return history.filter_rounds(history_features(spark, data_dir), [round_name])


def ordered_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's winning, losing, high and low seeds."""
    return history_features(spark, data_dir).select("history_id", *SEED_COLUMNS)


def seed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each game's four seed columns as indexes into the fixed categories 1 to 16."""
    index_columns = [
        seed_index(column).alias(f"{column}_index") for column in SEED_COLUMNS
    ]
    return history_features(spark, data_dir).select("history_id", *index_columns)


def favorites_and_underdogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's favorite and underdog, breaking seed ties by team name rather than by result."""
    return history_features(spark, data_dir, ties="team").select(
        "history_id", "favorite", "underdog"
    )


def upset_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the underdog won each game, and whether the seed gap was large enough to count as an upset."""
    return load_table(spark, data_dir, "game_history").select(
        "history_id",
        is_upset(*SEED_PAIR_COLUMNS, min_gap=1).cast("int").alias("underdog_won"),
        is_upset(*SEED_PAIR_COLUMNS).cast("int").alias("is_upset"),
    )


def _count_wins_and_losses(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    games_df = history.filter_rounds(load_table(spark, data_dir, "game_history"))
    return [
        games_df.dropna(subset=seed_column)
        .groupBy("round", F.col(seed_column).alias("seed"))
        .agg(F.count("*").alias(count_column))
        for seed_column, count_column in zip(
            SEED_PAIR_COLUMNS, ("wins", "losses"), strict=True
        )
    ]


def seed_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wins per round and seed, omitting seeds with no wins in that round."""
    return _count_wins_and_losses(spark, data_dir)[0]


def seeds_with_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-round wins and losses for seeds with a win in that round; ``losses`` is null if there are none."""
    wins_df, losses_df = _count_wins_and_losses(spark, data_dir)
    return wins_df.join(losses_df, ["round", "seed"], "left")


def seeds_without_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seeds that have losses but no wins in a round, across all years."""
    wins_df, losses_df = _count_wins_and_losses(spark, data_dir)
    return losses_df.join(wins_df, ["round", "seed"], "left_anti")


def seeds_that_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seed's wins and losses per round, leaving missing counts null."""
    wins_df, losses_df = _count_wins_and_losses(spark, data_dir)
    return wins_df.join(losses_df, ["round", "seed"], "full")


def seed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seed's wins and losses per round, filling missing counts with 0."""
    return seeds_that_played(spark, data_dir).fillna(0, ["wins", "losses"])


def seed_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games for each observed combination of round, seed and outcome."""
    wins_df, losses_df = _count_wins_and_losses(spark, data_dir)
    outcomes_df = wins_df.withColumn("outcome", F.lit("win")).union(
        losses_df.withColumn("outcome", F.lit("loss"))
    )
    return outcomes_df.toDF("round", "seed", "games", "outcome")


def overall_seed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seed's wins, losses and upset wins across all six rounds, sorted by seed."""
    games_df = history.filter_rounds(load_table(spark, data_dir, "game_history"))
    return history.aggregate_seed_results(games_df, by=()).orderBy("seed")


def overall_seed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seed's wins and losses across all six rounds in long format for bar charts."""
    games_df = history.filter_rounds(load_table(spark, data_dir, "game_history"))
    return history.unpivot_frequencies(
        history.aggregate_seed_results(games_df, by=()), ["seed"]
    )
