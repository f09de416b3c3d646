"""Jobs that build, split and inspect the favorite-vs-underdog training tables."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedline.functions.seeds import (
    is_valid_seed_code,
    play_in_letter,
    region_letter,
    seed_number,
)
from seedline.operators.features import (
    FeatureScaler,
    assemble_features,
    compute_correlation_and_drift,
)
from seedline.operators.joins import stack
from seedline.operators.matchups import (
    LABEL,
    build_matchups,
    entrants,
    explain_excluded_games,
    get_feature_columns,
)
from seedline.operators.seasons import season_box_stats, season_records
from seedline.operators.splits import TEST, TRAIN, is_train, split_by_season
from seedline.session import run_in_parallel, materialize, resolve_output_dir
from seedline.sources.store import store_all
from seedline.sources.tables import load_table, load_tables


def parse_seed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each seed code into region, seed and play-in letter, and flag malformed codes."""
    return load_table(spark, data_dir, "tourney_seedings").select(
        "season",
        "team_id",
        "seed_code",
        region_letter("seed_code").alias("region_letter"),
        seed_number("seed_code").alias("seed"),
        play_in_letter("seed_code").alias("play_in"),
        is_valid_seed_code("seed_code").alias("well_formed"),
    )


def load_entrants(spark: SparkSession, data_dir: str, require_both: bool) -> DataFrame:
    """Load the seeded teams with their regular-season records."""
    records = season_records(load_table(spark, data_dir, "regular_games"), require_both)
    return entrants(load_table(spark, data_dir, "tourney_seedings"), records)


def basic_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labeled tournament matchups with the favorite's and underdog's seeds and season records."""
    teams = load_entrants(spark, data_dir, require_both=True)
    return build_matchups(load_table(spark, data_dir, "tourney_games"), teams)


def detailed_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labeled tournament matchups with the favorite's and underdog's seeds and box-score averages."""
    stats = season_box_stats(load_table(spark, data_dir, "regular_box_scores"))
    teams = entrants(load_table(spark, data_dir, "tourney_seedings"), stats)
    return build_matchups(load_table(spark, data_dir, "tourney_games"), teams)


def outcome_blind_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build basic matchups without label leakage, including undefeated and winless teams."""
    teams = load_entrants(spark, data_dir, require_both=False)
    return build_matchups(
        load_table(spark, data_dir, "tourney_games"), teams, ties="team"
    )


def enrich_tourney_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all tournament games with both teams' seeds and records, and any reason for exclusion from matchups."""
    games, seedings, regular_games = load_tables(
        spark, data_dir, "tourney_games", "tourney_seedings", "regular_games"
    )
    return explain_excluded_games(
        games, seedings, season_records(regular_games, require_both=False)
    )


class MatchupVariant(NamedTuple):
    """A matchup table and its train/test cutoff, which is the first season held out for testing."""

    name: str
    matchups: Callable[[SparkSession, str], DataFrame]
    cutoff: int

    def split(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return the matchups with a train/test ``split`` column."""
        return split_by_season(self.matchups(spark, data_dir), self.cutoff)

    def standardized(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return game id, split, standardized features and label, fitting the scaler on training seasons only."""
        df = materialize(self.split(spark, data_dir))
        scaler = FeatureScaler.fit(df.filter(is_train()), get_feature_columns(df))
        return df.withColumns(scaler.columns()).select(
            "game_id", "split", *scaler.features, LABEL
        )


# Each cutoff holds out roughly the last 30% of the seasons that its table covers.
BASIC = MatchupVariant("basic", basic_matchups, 2010)
DETAILED = MatchupVariant("detailed", detailed_matchups, 2015)
OUTCOME_BLIND = MatchupVariant("outcome_blind", outcome_blind_matchups, 2010)


def season_split_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training and test sets of both matchup tables and return one summary row per set.

    The tables ``<variant>_train`` and ``<variant>_test`` hold the game id, a struct of features and the label.
    """
    folder = resolve_output_dir(spark, output_dir)

    def write_and_summarize(variant: MatchupVariant) -> DataFrame:
        df = materialize(variant.split(spark, data_dir))
        features = get_feature_columns(df, with_identifiers=True)
        table_names = {split: f"{variant.name}_{split}" for split in (TRAIN, TEST)}
        datasets = {
            name: assemble_features(
                df.filter(F.col("split") == split), features, LABEL, "game_id"
            )
            for split, name in table_names.items()
        }
        stored_datasets = store_all(spark, folder, datasets)
        has_null_feature = " OR ".join(f"features.{name} IS NULL" for name in features)
        return stack(
            stored_datasets[name].select(
                F.lit(variant.name).alias("variant"),
                F.lit(split).alias("split"),
                F.count("*").alias("row_count"),
                F.count_if(F.col(LABEL) == 1).alias("favorite_wins"),
                F.count_if(F.expr(has_null_feature)).alias("incomplete_rows"),
                F.min("features.season").alias("first_season"),
                F.max("features.season").alias("last_season"),
                F.lit(len(features)).alias("feature_count"),
            )
            for split, name in table_names.items()
        )

    return stack(
        run_in_parallel(
            spark,
            lambda: write_and_summarize(BASIC),
            lambda: write_and_summarize(DETAILED),
        )
    )


def standardize_matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the basic features for model input, using statistics from the training seasons only."""
    return BASIC.standardized(spark, data_dir)


def feature_signal_and_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detailed feature's correlation with the label and its drift from training to test seasons."""
    df = DETAILED.split(spark, data_dir)
    return compute_correlation_and_drift(df, get_feature_columns(df), LABEL)
