"""Team-season statistics from game logs with one row per game, winner first."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seedline.functions.rates import outcome_weighted_mean, win_share
from seedline.operators.joins import summarize

TEAM_SEASON_KEY = ("season", "team_id")

# Box-score counts that are averaged into features. For three-pointers, only attempts are used.
BOX_FEATURES = (
    "fgm",
    "fga",
    "fga3",
    "ftm",
    "fta",
    "oreb",
    "dreb",
    "ast",
    "tov",
    "stl",
    "blk",
    "pf",
)


def unpivot_sides(
    games: DataFrame, column_pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Unpivot each game into two rows: one for the winner (``won`` is true) and one for the loser.

    ``column_pairs`` maps each output column to its winner and loser source columns. The input is
    scanned once, and pairs that the caller does not use are pruned from the scan.
    """
    return games.selectExpr("*", "explode(array(true, false)) AS won").withColumns(
        {
            name: F.expr(f"if(won, {winner_col}, {loser_col})")
            for name, (winner_col, loser_col) in column_pairs.items()
        }
    )


def to_team_games(games: DataFrame, stats: Sequence[str] = ("score",)) -> DataFrame:
    """Return one row per game and non-null team, with ``team_id``, ``opponent_id``, ``won`` and its own ``stats``."""
    column_pairs = {name: (f"w_{name}", f"l_{name}") for name in ("team_id", *stats)}
    team_games = unpivot_sides(
        games, {**column_pairs, "opponent_id": ("l_team_id", "w_team_id")}
    )
    return team_games.filter("team_id IS NOT NULL")


def filter_valid_team_pairs(games: DataFrame) -> DataFrame:
    """Keep the games whose two team ids are non-null and distinct."""
    return games.filter("w_team_id != l_team_id")


def with_team_pair(games: DataFrame) -> DataFrame:
    """Add ``team_a`` and ``team_b``, the two team ids in ascending order; both are null if either id is null."""
    return games.selectExpr(
        "*",
        "CASE WHEN w_team_id <= l_team_id THEN w_team_id WHEN w_team_id > l_team_id THEN l_team_id END AS team_a",
        "CASE WHEN w_team_id <= l_team_id THEN l_team_id WHEN w_team_id > l_team_id THEN w_team_id END AS team_b",
    )


def build_win_loss_aggregates() -> list[Column]:
    """Return aggregate expressions that count ``wins`` and ``losses`` over team-game rows."""
    return [F.expr("count_if(won) AS wins"), F.expr("count_if(NOT won) AS losses")]


def compute_outcome_splits(games: DataFrame) -> DataFrame:
    """Return each team-season's win-loss record and its mean points in wins, in losses and overall."""
    won, score = F.col("won"), F.col("score")
    means = {
        "points_in_wins": F.avg(F.when(won, score)),
        "points_in_losses": F.avg(F.when(~won, score)),
        "mean_points": F.avg(score),
    }
    totals = to_team_games(games).groupBy(*TEAM_SEASON_KEY)
    totals = totals.agg(
        *build_win_loss_aggregates(),
        *[mean.alias(name) for name, mean in means.items()],
    )
    return totals.select(
        *TEAM_SEASON_KEY, "wins", "losses", win_share().alias("win_pct"), *means
    )


def _aggregate_season_means(
    agg_by_team: Callable[..., DataFrame], stats: Mapping[str, str], require_both: bool
) -> DataFrame:
    """Compute wins, losses and a per-game mean for each ``{output name: statistic}`` in one ``agg_by_team`` call."""
    record_cols = [*TEAM_SEASON_KEY, "wins", "losses"]
    if not require_both:
        return agg_by_team(
            *build_win_loss_aggregates(), *map(F.avg, stats.values())
        ).toDF(*record_cols, *stats)
    means = agg_by_team(
        *build_win_loss_aggregates(),
        *[
            F.expr(f"avg(if(won, {stat}, NULL)) AS {stat}_in_wins")
            for stat in stats.values()
        ],
        *[
            F.expr(f"avg(if(won, NULL, {stat})) AS {stat}_in_losses")
            for stat in stats.values()
        ],
    )
    weighted_means = [
        outcome_weighted_mean("wins", f"{stat}_in_wins", "losses", f"{stat}_in_losses")
        for stat in stats.values()
    ]
    return (
        means.filter("wins > 0 AND losses > 0")
        .select(*record_cols, *weighted_means)
        .toDF(*record_cols, *stats)
    )


def season_records(games: DataFrame, require_both: bool = True) -> DataFrame:
    """Return wins, losses, win percentage and points per game for each team-season.

    With ``require_both``, points per game is a weighted average of the means in wins and in losses, so a team
    needs at least one of each. Without it, undefeated and winless teams are kept and a simple mean is used.
    """
    return aggregate_season_records(to_team_games(games), require_both)


def aggregate_season_records(
    team_games: DataFrame, require_both: bool = True
) -> DataFrame:
    """Compute ``season_records`` from ``to_team_games`` output, which may be filtered to a subset of teams."""
    records = _aggregate_season_means(
        team_games.groupBy(*TEAM_SEASON_KEY).agg, {"ppg": "score"}, require_both
    )
    return records.select(
        *TEAM_SEASON_KEY, "wins", "losses", win_share().alias("win_pct"), "ppg"
    )


def season_box_stats(
    box_scores: DataFrame,
    stats: Sequence[str] = BOX_FEATURES,
    require_both: bool = True,
) -> DataFrame:
    """Return wins, losses, points per game and per-game ``stats``, averaged as in ``season_records``."""
    agg_by_team = partial(
        summarize, to_team_games(box_scores, ("score", *stats)), TEAM_SEASON_KEY
    )
    return _aggregate_season_means(
        agg_by_team, {"ppg": "score", **{stat: stat for stat in stats}}, require_both
    )


def compute_box_means_by_outcome(
    box_scores: DataFrame, stats: Sequence[str] = BOX_FEATURES
) -> DataFrame:
    """Return mean points and ``stats`` per team-season and outcome (win or loss)."""
    means = (
        to_team_games(box_scores, ("score", *stats))
        .groupBy(*TEAM_SEASON_KEY, "won")
        .agg(
            F.count("*").alias("games"),
            F.avg("score").alias("points"),
            *[F.avg(s).alias(s) for s in stats],
        )
    )
    outcome = F.when(F.col("won"), "win").otherwise("loss")
    return means.select(
        *TEAM_SEASON_KEY, outcome.alias("outcome"), "games", "points", *stats
    )


def compute_standings(games: DataFrame) -> DataFrame:
    """Return each team-season's record to date and the last day it played. Also supports streaming DataFrames."""
    totals = to_team_games(games).groupBy(*TEAM_SEASON_KEY)
    totals = totals.agg(
        *build_win_loss_aggregates(),
        F.avg("score").alias("mean_points"),
        F.max("day_num").alias("last_day"),
    )
    return totals.select(
        *TEAM_SEASON_KEY,
        "wins",
        "losses",
        win_share().alias("win_pct"),
        "mean_points",
        "last_day",
    )


def compute_pregame_form(games: DataFrame, recent_days: int = 28) -> DataFrame:
    """Return each team's record and scoring averages prior to each day on which it played.

    Games are pre-aggregated by day, so a window holds one row per day regardless of how many games a team has.
    """
    daily_totals = (
        to_team_games(games.filter(F.col("day_num").isNotNull()))
        .groupBy(*TEAM_SEASON_KEY, "day_num")
        .agg(
            *build_win_loss_aggregates(),
            F.sum("score").alias("points"),
            F.count("score").alias("scored_games"),
        )
        .withColumn("day", F.col("day_num").cast("bigint"))
    )
    team_window = Window.partitionBy(*TEAM_SEASON_KEY).orderBy("day")
    prior_window = team_window.rowsBetween(Window.unboundedPreceding, -1)
    recent_window = team_window.rangeBetween(-recent_days, -1)
    form = daily_totals.select(
        *TEAM_SEASON_KEY,
        "day_num",
        F.coalesce(F.sum("wins").over(prior_window), F.lit(0)).alias("prior_wins"),
        F.coalesce(F.sum("losses").over(prior_window), F.lit(0)).alias("prior_losses"),
        F.try_divide(
            F.sum("points").over(prior_window), F.sum("scored_games").over(prior_window)
        ).alias("prior_ppg"),
        F.try_divide(
            F.sum("points").over(recent_window),
            F.sum("scored_games").over(recent_window),
        ).alias("recent_ppg"),
    )
    prior_win_pct = win_share("prior_wins", "prior_losses").alias("prior_win_pct")
    return form.select(
        *TEAM_SEASON_KEY,
        "day_num",
        "prior_wins",
        "prior_losses",
        prior_win_pct,
        "prior_ppg",
        "recent_ppg",
    )
