"""Tournament history jobs: the feature table, seed and upset reports, train/test splits and categorical encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seedline.operators import history
from seedline.operators.encoding import encode_history
from seedline.operators.matchups import TieBreakRule
from seedline.operators.splits import (
    distinct_holdout,
    split_by_exact_fraction,
    split_by_hash,
)
from seedline.session import resolve_output_dir
from seedline.sources.store import store
from seedline.sources.tables import load_table

HISTORY_TABLE = "history_features"
BY_YEAR = ("year",)


def history_features(
    spark: SparkSession, data_dir: str, ties: TieBreakRule = "winner"
) -> DataFrame:
    """Return each game with its parsed date, teams ordered by seed and upset flag, excluding scores."""
    return history.history_features(load_table(spark, data_dir, "game_history"), ties)


def store_history_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the history features table, partitioned by year, and return it as read back from storage."""
    return store(
        history_features(spark, data_dir),
        resolve_output_dir(spark, output_dir),
        HISTORY_TABLE,
        BY_YEAR,
    )


def seed_frequency_by_round(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rounds: Sequence[str] = history.ROUNDS,
) -> DataFrame:
    """Write the history table, then use it to count each seed's wins and losses per round, sorted by round and seed."""
    history_df = store_history_table(spark, data_dir, output_dir)
    return history.seed_frequencies(history_df, rounds).orderBy("round_no", "seed")


def seed_frequency_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seed's wins and losses per round in long format for bar charts."""
    return history.unpivot_frequencies(
        history.seed_frequencies(load_table(spark, data_dir, "game_history"))
    )


def winless_seeds_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seeds that lost every game they played in a given year and round."""
    return history.find_winless_seeds(history_features(spark, data_dir))


def upset_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upsets and non-upsets across all historical games."""
    return history.compute_upset_frequency(history_features(spark, data_dir))


def upset_rate_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly upset rate, per round and across all rounds."""
    return history.compute_upset_trends(history_features(spark, data_dir))


def seed_pairing_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the favorite's win rate and mean margin for each seed pairing."""
    return history.compute_pairing_win_rates(
        load_table(spark, data_dir, "game_history")
    )


def history_exact_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random split that assigns exactly 70% of games to the training set."""
    games_df = load_table(spark, data_dir, "game_history").select(
        "history_id", "round", *history.SEED_PAIR_COLUMNS
    )
    return split_by_exact_fraction(games_df, "history_id")


def history_holdout_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated holdout games, excluding any that appear in the training set under another ID."""
    split_df = split_by_hash(history_features(spark, data_dir), "history_id")
    return distinct_holdout(split_df, "history_id", history.GAME_CONTENT_COLUMNS)


def encode_history_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each game's seeds, round, region and teams as category indexes."""
    return encode_history(history_features(spark, data_dir))
