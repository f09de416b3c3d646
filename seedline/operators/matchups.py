"""Training tables that represent tournament games as favorite (``high_``) versus underdog (``low_``).

Game logs are organized by winner and loser, which is unknown at prediction time. A matchup orders the
two teams by seed instead and keeps the result only as its label.

Team tables grow with the number of games, so they use sort-merge joins. Seeds take only two or three bytes per
row in Parquet, so Spark would otherwise broadcast millions of them, as hash tables fifty times that size.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedline.functions.seeds import seed_number
from seedline.operators.joins import lookup, generate_pairs
from seedline.operators.seasons import TEAM_SEASON_KEY, filter_valid_team_pairs

LABEL = "high_seed_won"

# How to choose the favorite between equal seeds: the winner, which leaks the label into the features,
# or the team that sorts first, which does not.
TieBreakRule = Literal["winner", "team"]


def winner_is_favorite(
    seed_cols: tuple[str, str], team_cols: tuple[str, str], ties: TieBreakRule
) -> Column:
    """Return whether the winner is the favorite, or null if either seed is null. Column pairs are (winner, loser)."""
    (w_seed, l_seed), (winner, loser) = map(F.col, seed_cols), map(F.col, team_cols)
    if ties == "winner":
        return w_seed <= l_seed
    if ties == "team":
        return F.when(
            w_seed == l_seed, F.coalesce(winner <= loser, loser.isNull())
        ).otherwise(w_seed < l_seed)
    raise ValueError(f"ties must be 'winner' or 'team', not {ties!r}")


def extract_team_seeds(seedings: DataFrame) -> DataFrame:
    """Parse the seed number of each team-season, dropping rows whose seed code has none."""
    return seedings.select(
        *TEAM_SEASON_KEY, seed_number("seed_code").alias("seed")
    ).dropna(subset="seed")


def entrants(seedings: DataFrame, stats: DataFrame) -> DataFrame:
    """Return the seeded team-seasons that have statistics, with the seed followed by the ``stats`` columns."""
    return extract_team_seeds(seedings).join(stats.hint("merge"), list(TEAM_SEASON_KEY))


def join_team_seasons(
    games: DataFrame, team_seasons: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the columns of a team-season table for the winner (``w_``) and for the loser (``l_``)."""
    for side in ("w_", "l_"):
        games = lookup(
            games,
            team_seasons.hint("merge"),
            {"season": "season", f"{side}team_id": "team_id"},
            how,
            side,
        )
    return games


def join_team_names(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``w_team_name`` and ``l_team_name``, which are null for ids missing from ``teams``."""
    team_names = teams.select("team_id", "team_name").hint("merge")
    for side in ("w_", "l_"):
        games = lookup(games, team_names, {f"{side}team_id": "team_id"}, prefix=side)
    return games


def orient_by_seed(
    games: DataFrame, attributes: Sequence[str], ties: TieBreakRule = "winner"
) -> DataFrame:
    """Convert each ``w_``/``l_`` pair of ``attributes`` to a ``high_``/``low_`` pair and add the label.

    Scores, location and overtime are dropped, since they are known only after the game.
    """
    favorite_won = winner_is_favorite(
        ("w_seed", "l_seed"), ("w_team_id", "l_team_id"), ties
    )
    oriented_exprs = [
        f"if({LABEL} = 1, {if_won}{name}, {if_lost}{name}) AS {side}{name}"
        for side, if_won, if_lost in (("high_", "w_", "l_"), ("low_", "l_", "w_"))
        for name in attributes
    ]
    labeled = games.withColumn(LABEL, favorite_won.cast("int"))
    return labeled.selectExpr("game_id", "season", "day_num", *oriented_exprs, LABEL)


def build_matchups(
    games: DataFrame, entrants: DataFrame, ties: TieBreakRule = "winner"
) -> DataFrame:
    """Build one labeled row per game between two ``entrants``, with all attributes of both teams.

    With ``ties='team'``, games with the same team on both sides are dropped, as they cannot be ordered.
    """
    if ties == "team":
        games = filter_valid_team_pairs(games)
    attributes = [name for name in entrants.columns if name != "season"]
    game_keys = games.select("game_id", "season", "day_num", "w_team_id", "l_team_id")
    return orient_by_seed(join_team_seasons(game_keys, entrants), attributes, ties)


def get_feature_columns(
    matchups: DataFrame, with_identifiers: bool = False
) -> list[str]:
    """Return the feature column names in schema order.

    Season, day and team ids carry no signal about team strength, so they require ``with_identifiers``.
    """
    if with_identifiers:
        return [
            name for name in matchups.columns if name not in ("game_id", "split", LABEL)
        ]
    side_cols = [
        name for name in matchups.columns if name.startswith(("high_", "low_"))
    ]
    return [
        name for name in side_cols if name != LABEL and not name.endswith("_team_id")
    ]


def explain_excluded_games(
    games: DataFrame, seedings: DataFrame, records: DataFrame
) -> DataFrame:
    """Return every game with both teams' seeds and records, and the reason if it is excluded from the matchups.

    ``records`` must include undefeated and winless teams.
    """
    team_seasons = extract_team_seeds(seedings).join(
        records.select(*TEAM_SEASON_KEY, "wins", "losses"),
        list(TEAM_SEASON_KEY),
        "full",
    )
    enriched = join_team_seasons(games, team_seasons, "left").fillna(
        0, ["w_wins", "w_losses", "l_wins", "l_losses"]
    )
    status = (
        F.when(F.expr("w_team_id IS NULL OR l_team_id IS NULL"), "no_team")
        .when(F.expr("w_seed IS NULL OR l_seed IS NULL"), "no_seed")
        .when(F.expr("w_wins + w_losses = 0 OR l_wins + l_losses = 0"), "no_games")
        .when(F.least("w_wins", "w_losses", "l_wins", "l_losses") == 0, "one_sided")
        .otherwise("kept")
    )
    side_cols = [
        side + name
        for side in ("w_", "l_")
        for name in ("team_id", "seed", "wins", "losses")
    ]
    return enriched.select("game_id", "season", *side_cols, status.alias("status"))


def build_possible_matchups(entrants: DataFrame, teams: DataFrame) -> DataFrame:
    """Build an unlabeled matchup for each pair of entrants in a season and league, ordered by seed, then id."""
    leagues = teams.select("team_id", "league_id").dropna()
    pairs = generate_pairs(
        lookup(entrants, leagues, ["team_id"], "inner"),
        ["season", "league_id"],
        ["seed", "team_id"],
    )
    attributes = [name for name in entrants.columns if name != "season"]
    return pairs.select(
        "season",
        "league_id",
        *[F.col(f"first.{name}").alias(f"high_{name}") for name in attributes],
        *[F.col(f"second.{name}").alias(f"low_{name}") for name in attributes],
    )
