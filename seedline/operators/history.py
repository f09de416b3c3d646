"""Features and seed reports built from the tournament history table, which holds team names and seeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedline.functions.dates import parse_date
from seedline.functions.rates import margin
from seedline.functions.seeds import UPSET_GAP, is_bracket_seed, is_upset, seed_gap
from seedline.operators.matchups import TieBreakRule, winner_is_favorite
from seedline.operators.seasons import unpivot_sides, build_win_loss_aggregates

# The rounds of a 64-team bracket in playing order, as spelled in the history table.
ROUNDS = (
    "Round of 64",
    "Round of 32",
    "Sweet Sixteen",
    "Elite Eight",
    "National Semifinals",
    "National Championship",
)
PLAY_IN_ROUND = "Play-In"

# Legend labels of the two bars drawn for each seed.
FREQUENCY_LABELS = {"wins": "# of wins", "losses": "# of losses"}

SEED_PAIR_COLUMNS = ("winning_seed", "losing_seed")

# History feature rows that match on these columns describe the same game.
GAME_CONTENT_COLUMNS = (
    "game_date",
    "round",
    "region",
    "winning_seed",
    "winner",
    "losing_seed",
    "loser",
)


def history_features(
    history: DataFrame, ties: TieBreakRule = "winner", min_gap: int = UPSET_GAP
) -> DataFrame:
    """Parse each game's date, order its teams by seed and flag upsets; drop scores and overtime.

    All seed-derived columns are null if either seed is null.
    """
    favorite_won = winner_is_favorite(SEED_PAIR_COLUMNS, ("winner", "loser"), ties)
    source_cols_by_output = {
        "high_seed": ("winning_seed", "losing_seed"),
        "low_seed": ("losing_seed", "winning_seed"),
        "favorite": ("winner", "loser"),
        "underdog": ("loser", "winner"),
    }
    derived_cols = {
        "game_date": parse_date("date_text"),
        "favorite_won": favorite_won,
        "upset": is_upset(*SEED_PAIR_COLUMNS, min_gap),
    }
    return history.withColumns(derived_cols).selectExpr(
        "history_id",
        "game_date",
        "year(game_date) AS year",
        "round",
        "region",
        "winning_seed",
        "winner",
        "losing_seed",
        "loser",
        *[
            f"CASE WHEN favorite_won THEN {if_won} WHEN NOT favorite_won THEN {if_lost} END AS {name}"
            for name, (if_won, if_lost) in source_cols_by_output.items()
        ],
        "int(upset) AS is_upset",
    )


def filter_valid_seeds(history: DataFrame) -> DataFrame:
    """Keep games in which both seeds are between 1 and 16."""
    return history.filter(
        is_bracket_seed("winning_seed") & is_bracket_seed("losing_seed")
    )


def filter_rounds(history: DataFrame, rounds: Sequence[str] = ROUNDS) -> DataFrame:
    """Keep games from the given rounds. Names are compared as literals, so they need no SQL escaping."""
    return history.filter(F.col("round").isin(list(rounds)))


def aggregate_seed_results(
    history: DataFrame, by: Sequence[str] = ("round",)
) -> DataFrame:
    """Count wins, losses and upset wins per seed within each ``by`` group. Supports streaming DataFrames."""
    sides = unpivot_sides(history, {"seed": SEED_PAIR_COLUMNS}).dropna(subset="seed")
    upset_wins = F.count_if(F.col("won") & is_upset(*SEED_PAIR_COLUMNS))
    return sides.groupBy(*by, "seed").agg(
        *build_win_loss_aggregates(), upset_wins.alias("upset_wins")
    )


def seed_frequencies(history: DataFrame, rounds: Sequence[str] = ROUNDS) -> DataFrame:
    """Count wins and losses per seed in each of ``rounds``, numbering the rounds in the given order."""
    round_no = F.array_position(
        F.lit(list(rounds)).cast("array<string>"), F.col("round")
    ).cast("int")
    results = aggregate_seed_results(filter_rounds(history, rounds))
    return results.select("round", round_no.alias("round_no"), "seed", "wins", "losses")


def unpivot_frequencies(
    frequencies: DataFrame, keys: Sequence[str] = ("round", "seed")
) -> DataFrame:
    """Unpivot seed frequencies to long format, with one row per bar of a grouped bar chart."""
    labeled = frequencies.withColumnsRenamed(FREQUENCY_LABELS)
    return labeled.unpivot(
        list(keys), list(FREQUENCY_LABELS.values()), "frequency_type", "games"
    )


def find_winless_seeds(features: DataFrame) -> DataFrame:
    """Return the seeds with at least one loss and no wins, per year and round."""
    results = aggregate_seed_results(
        filter_rounds(features).dropna(subset="year"), ("year", "round")
    )
    return results.filter(F.col("wins") == 0).select("year", "round", "seed", "losses")


def compute_upset_frequency(features: DataFrame) -> DataFrame:
    """Count upset and non-upset games."""
    return (
        features.dropna(subset="is_upset")
        .groupBy("is_upset")
        .agg(F.count("*").alias("games"))
    )


def compute_upset_trends(features: DataFrame) -> DataFrame:
    """Compute the upset rate per year and round among upset-eligible games; round 'All' is the yearly total."""
    games = filter_rounds(features).dropna(subset=["year", *SEED_PAIR_COLUMNS])
    round_counts = games.groupBy("year", "round").agg(
        F.count("*").alias("games"),
        F.count_if(F.abs(seed_gap(*SEED_PAIR_COLUMNS)) >= UPSET_GAP).alias("possible"),
        F.count_if(is_upset(*SEED_PAIR_COLUMNS)).alias("upsets"),
    )
    return (
        round_counts.withColumn("round", F.explode(F.array("round", F.lit("All"))))
        .groupBy("year", "round")
        .agg(*[F.sum(name).alias(name) for name in ("games", "possible", "upsets")])
        .withColumn("upset_rate", F.try_divide("upsets", "possible"))
    )


def compute_pairing_win_rates(history: DataFrame) -> DataFrame:
    """Compute the favorite's win rate and mean margin for each pairing of distinct seeds."""
    games = filter_valid_seeds(history).filter(
        F.col("winning_seed") != F.col("losing_seed")
    )
    favorite_won = F.col("winning_seed") < F.col("losing_seed")
    win_margin = margin("winning_score", "losing_score")
    return games.groupBy(
        F.least(*SEED_PAIR_COLUMNS).alias("high_seed"),
        F.greatest(*SEED_PAIR_COLUMNS).alias("low_seed"),
    ).agg(
        F.count("*").alias("games"),
        F.count_if(favorite_won).alias("favorite_wins"),
        (F.count_if(favorite_won) / F.count("*")).alias("win_rate"),
        F.avg(F.when(favorite_won, win_margin).otherwise(-win_margin)).alias(
            "mean_margin"
        ),
        F.count_if(F.col("overtime") > 0).alias("overtime_games"),
    )
