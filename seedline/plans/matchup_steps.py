"""Jobs that expose each intermediate table between game logs and model inputs, for tracing a value's lineage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedline.functions.rates import outcome_weighted_mean
from seedline.operators.features import assemble_features
from seedline.operators.joins import stack
from seedline.operators.matchups import (
    LABEL,
    join_team_seasons,
    build_matchups,
    get_feature_columns,
    extract_team_seeds,
    winner_is_favorite,
)
from seedline.operators.profiles import compute_table_shapes
from seedline.operators.seasons import (
    BOX_FEATURES,
    TEAM_SEASON_KEY,
    compute_outcome_splits,
)
from seedline.operators.splits import split_by_exact_fraction, is_train
from seedline.plans.matchups import BASIC, DETAILED, basic_matchups
from seedline.plans.seasons import season_box_stats, season_records, team_outcome_splits
from seedline.session import resolve_output_dir
from seedline.sources.deliveries import RESULTS
from seedline.sources.schemas import GAME_COLUMNS
from seedline.sources.store import SEASON_PARTITION_COLUMNS, store
from seedline.sources.tables import load_table, load_tables


def games_with_published_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular-season games with columns renamed to the source file headers, for export."""
    return load_table(spark, data_dir, "regular_games").withColumnsRenamed(
        dict(RESULTS.headers)
    )


def all_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union regular-season and tournament games; only tournament games have a ``game_id``."""
    return stack(load_tables(spark, data_dir, "regular_games", "tourney_games"))


def games_known_only_from_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct box-score results that have no identical row in the compact game log."""
    box_scores, games = load_tables(
        spark, data_dir, "regular_box_scores", "regular_games"
    )
    combined = stack(
        [box_scores.select(*GAME_COLUMNS), games.withColumn("logged", F.lit(True))]
    )
    return (
        combined.groupBy(*GAME_COLUMNS)
        .agg(F.count("logged").alias("logged"))
        .filter("logged = 0")
        .drop("logged")
    )


def win_loss_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win and loss counts per team-season."""
    return team_outcome_splits(spark, data_dir).select(
        *TEAM_SEASON_KEY, "wins", "losses"
    )


def win_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of games won per team-season."""
    return team_outcome_splits(spark, data_dir).select(*TEAM_SEASON_KEY, "win_pct")


def mean_score_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean points in wins and in losses per team-season."""
    return team_outcome_splits(spark, data_dir).select(
        *TEAM_SEASON_KEY, "points_in_wins", "points_in_losses"
    )


def blended_and_plain_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcome-weighted and simple mean points per game, which can differ when scores are null."""
    weighted_mean = outcome_weighted_mean(
        "wins", "points_in_wins", "losses", "points_in_losses"
    )
    return team_outcome_splits(spark, data_dir).select(
        *TEAM_SEASON_KEY, weighted_mean.alias("blended_points"), "mean_points"
    )


def records_by_both_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win-loss records from the game log and from the box scores, for team-seasons present in both."""
    compact_records, box_records = (
        compute_outcome_splits(games).selectExpr(
            *TEAM_SEASON_KEY, f"wins AS {prefix}wins", f"losses AS {prefix}losses"
        )
        for prefix, games in zip(
            ("", "box_"),
            load_tables(spark, data_dir, "regular_games", "regular_box_scores"),
        )
    )
    return compact_records.join(box_records, list(TEAM_SEASON_KEY))


def store_season_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``season_records`` table, partitioned by season, and read it back."""
    return store(
        season_records(spark, data_dir),
        resolve_output_dir(spark, output_dir),
        "season_records",
        SEASON_PARTITION_COLUMNS,
    )


def seeded_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seed of each team-season with a parsable seed code."""
    return extract_team_seeds(load_table(spark, data_dir, "tourney_seedings"))


def entrant_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join seeds, season records and box-score averages on team-season."""
    averages = season_box_stats(spark, data_dir).select(*TEAM_SEASON_KEY, *BOX_FEATURES)
    dfs = [seeded_teams(spark, data_dir), season_records(spark, data_dir), averages]
    return reduce(lambda left, right: left.join(right, list(TEAM_SEASON_KEY)), dfs)


def tourney_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tournament games without the score, location and overtime columns."""
    return load_table(spark, data_dir, "tourney_games").drop(
        "w_score", "l_score", "w_loc", "num_ot"
    )


def sampled_tourney_games(
    spark: SparkSession, data_dir: str, fraction: float = 0.7, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of exactly ``fraction`` of the tournament games."""
    games = split_by_exact_fraction(
        load_table(spark, data_dir, "tourney_games"), "game_id", fraction, seed
    )
    return games.filter(is_train()).drop("split")


def games_with_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join tournament games to the winner's and loser's season records."""
    return join_team_seasons(
        tourney_pairings(spark, data_dir), season_records(spark, data_dir)
    )


def games_with_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join tournament games to the winner's and loser's seeds."""
    return join_team_seasons(
        tourney_pairings(spark, data_dir), seeded_teams(spark, data_dir)
    )


def favorite_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tournament games whose winner was seeded no worse than the loser."""
    return games_with_seeds(spark, data_dir).filter(F.col("w_seed") <= F.col("l_seed"))


def labels_by_tie_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each seeded game under both tie-breakers for equal seeds: favor the winner, or the smaller team id."""
    labels = [
        winner_is_favorite(("w_seed", "l_seed"), ("w_team_id", "l_team_id"), tie_rule)
        .cast("int")
        .alias(f"ties_to_{tie_rule}")
        for tie_rule in ("winner", "team")
    ]
    return games_with_seeds(spark, data_dir).select("game_id", *labels)


def seed_only_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labeled matchups from seeds alone, which covers the most games."""
    return build_matchups(
        load_table(spark, data_dir, "tourney_games"), seeded_teams(spark, data_dir)
    )


def matchup_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's train/test assignment for the basic and detailed networks."""
    return stack(
        variant.split(spark, data_dir).select(
            F.lit(variant.name).alias("variant"), "game_id", "season", "split"
        )
        for variant in (BASIC, DETAILED)
    )


def feature_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and candidate features in the basic and detailed matchups."""
    tables = {
        variant.name: variant.matchups(spark, data_dir) for variant in (BASIC, DETAILED)
    }
    return compute_table_shapes(
        {name: df.drop("game_id", LABEL) for name, df in tables.items()}
    )


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the game id, the ten model features and the label, in that order, from the basic matchups."""
    df = basic_matchups(spark, data_dir)
    return assemble_features(df, get_feature_columns(df), LABEL, "game_id").select(
        "game_id", "features.*", LABEL
    )


def numeric_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all 14 candidate features of the basic matchups to double, for tools that expect a numeric matrix."""
    df = basic_matchups(spark, data_dir)
    return df.withColumns(
        {name: F.col(name).cast("double") for name in get_feature_columns(df, True)}
    )


def standardized_detailed_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the detailed features using statistics from the training seasons."""
    return DETAILED.standardized(spark, data_dir)
