"""Opponent-adjusted team ratings.

A large season is never collected into a single task: each iteration joins games to the current team values and
re-aggregates them, so a team that plays nearly every other team does not become a bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedline.functions.dates import is_season_day
from seedline.operators.joins import HotKeys, stack, summarize
from seedline.operators.schedule import PARTITIONED_TEAM_KEY, cached_schedule, meetings
from seedline.operators.season_replay import (
    RATINGS_SCHEMA,
    find_large_seasons,
    replay_seasons,
)
from seedline.operators.seasons import (
    TEAM_SEASON_KEY,
    filter_valid_team_pairs,
    to_team_games,
)
from seedline.session import scratch_table
from seedline.sources.loop_state import IterationCheckpoint
from seedline.sources.tables import create_local_df

# Number of rating iterations chained into one query before the lineage is truncated.
_STEPS_PER_QUERY = 10


def strength_of_schedule(games: DataFrame) -> DataFrame:
    """Return each team's win percentage, its opponents' in their other games, and its opponents' opponents'."""
    with cached_schedule(meetings(games, "wins")) as schedule:

        def compute_weighted_mean(
            matchups: DataFrame, win_pct: Column, name: str, **extra_sums: str
        ) -> DataFrame:
            weight = F.when(win_pct.isNotNull(), F.col("games"))
            sums = schedule.sum_by_team(
                matchups, **extra_sums, total=win_pct * weight, counted=weight
            )
            return sums.withColumn(name, F.col("total") / F.col("counted")).drop(
                "total", "counted"
            )

        record_cols = {"games": "games", "wins": "wins"}
        matchups = schedule.facing(
            schedule.sum_by_team(schedule.rows, **record_cols), *record_cols
        )
        other_games_win_pct = F.expr(
            "try_divide(their_wins - (games - wins), their_games - games)"
        )
        first_order = schedule.stored(
            compute_weighted_mean(
                matchups, other_games_win_pct, "opponent_win_pct", **record_cols
            )
        )
        matchups = schedule.facing(first_order, "opponent_win_pct")
        second_order = compute_weighted_mean(
            matchups, F.col("their_opponent_win_pct"), "second_order_win_pct"
        )
        win_pcts = first_order.selectExpr(
            *PARTITIONED_TEAM_KEY,
            "games",
            "wins / games AS win_pct",
            "opponent_win_pct",
        )
        return schedule.result(
            win_pcts.join(second_order.hint("shuffle_hash"), PARTITIONED_TEAM_KEY)
        )


def compute_adjusted_ratings(
    games: DataFrame, steps: int = 20, initial_rating: float = 100.0
) -> DataFrame:
    """Rate teams by scoring margin, adjusted for opponent strength over ``steps`` iterations.

    Each iteration moves every rating halfway to the team's mean margin plus its opponents' mean rating.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    head_to_head = meetings(
        games.filter("w_score > l_score AND l_score >= 0"), "margin"
    )
    # Give each team as many zero-margin games against itself as it has real games, which damps each update by half.
    teams = scratch_table(
        summarize(head_to_head, TEAM_SEASON_KEY, F.sum("games").alias("games"))
    )
    with cached_schedule(
        stack(
            [
                head_to_head,
                teams.selectExpr("*", "team_id AS opponent_id", "0L AS margin"),
            ]
        )
    ) as schedule:
        matchups = schedule.rows.withColumn(
            "their_rating", F.lit(float(initial_rating))
        )
        for step in range(1, steps + 1):
            points = F.expr("margin + games * their_rating")
            ratings = schedule.sum_by_team(
                matchups, weight="games", margin="margin", points=points
            ).selectExpr(
                *PARTITIONED_TEAM_KEY,
                "weight div 2 AS games",
                "2 * margin / weight AS mean_margin",
                "points / weight AS rating",
            )
            latest = ratings.select(*PARTITIONED_TEAM_KEY, "rating")
            if step < steps:
                matchups = schedule.facing(
                    latest if step % _STEPS_PER_QUERY else schedule.stored(latest),
                    "rating",
                )
        return schedule.result(ratings)


def compute_weekly_elo(
    games: DataFrame,
    k_factor: float = 20.0,
    initial_rating: float = 1500.0,
    scale: float = 400.0,
) -> DataFrame:
    """Return each team's end-of-season Elo rating, updated weekly by its mean residual (actual minus expected result).

    Games are partitioned by season and replayed within each task. Seasons too large for one task are computed
    with joins instead, one week at a time.
    """
    weekly_games = filter_valid_team_pairs(games).filter(is_season_day("day_num"))
    weekly_games = weekly_games.selectExpr(
        "season", "w_team_id", "l_team_id", "day_num div 7 AS week"
    )
    large_seasons, num_partitions = find_large_seasons(weekly_games)
    is_large = F.isnull("season") | F.col("season").isin(
        [season for season in large_seasons if season is not None]
    )
    ratings = replay_seasons(
        weekly_games.filter(~is_large), num_partitions, k_factor, initial_rating, scale
    )
    return (
        stack(
            [
                ratings,
                _compute_elo_with_joins(
                    weekly_games.filter(is_large), k_factor, initial_rating, scale
                ),
            ]
        )
        if large_seasons
        else ratings
    )


def _compute_elo_with_joins(
    games: DataFrame, k_factor: float, initial_rating: float, scale: float
) -> DataFrame:
    """Join-based version of ``compute_weekly_elo`` for seasons of any size. ``games`` must have a ``week`` column.

    All seasons are processed together. Games are first partitioned by week, so each iteration reads only its own
    partition, and a week's ratings are dropped as soon as the next week's are checkpointed.
    """
    games_by_week = scratch_table(games.hint("rebalance", "week"), ["week"])
    hot_keys = HotKeys(to_team_games(games_by_week, stats=()), TEAM_SEASON_KEY)
    weeks = sorted(
        row.week for row in games_by_week.select("week").distinct().collect()
    )

    w_rating, l_rating = (
        F.coalesce(name, F.lit(initial_rating)) for name in ("w_rating", "l_rating")
    )
    winner_residual = 1 - 1 / (1 + F.pow(10.0, (l_rating - w_rating) / scale))
    residual = (
        F.when(F.col("won"), winner_residual)
        .otherwise(-winner_residual)
        .alias("surprise")
    )
    rating_delta = k_factor * F.coalesce(F.avg("surprise"), F.lit(0.0))
    updates = [
        (F.coalesce(F.max("games"), F.lit(0)) + F.count("surprise")).alias("games"),
        (
            F.coalesce(F.max("weeks"), F.lit(0))
            + F.least(F.count("surprise"), F.lit(1))
        ).alias("weeks"),
        (F.coalesce(F.max("rating"), F.lit(initial_rating)) + rating_delta).alias(
            "rating"
        ),
    ]
    ratings = create_local_df(games.sparkSession, [], RATINGS_SCHEMA)
    checkpoint = IterationCheckpoint(games.sparkSession)
    for week in weeks:
        week_games = games_by_week.filter(F.col("week") == week)
        latest = ratings.select(*TEAM_SEASON_KEY, "rating")
        for side in ("w_", "l_"):
            week_games = hot_keys.lookup(
                week_games,
                latest,
                {"season": "season", f"{side}team_id": "team_id"},
                prefix=side,
            )
        residuals = to_team_games(week_games, stats=()).select(
            *TEAM_SEASON_KEY, residual
        )
        ratings = checkpoint.advance(
            stack([ratings, residuals]).groupBy(*TEAM_SEASON_KEY).agg(*updates)
        )
    return ratings
