"""Reconciliation checks between sources that report the same games."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedline.functions.dates import parse_date
from seedline.functions.text import normalize_name
from seedline.operators.joins import lookup, stack
from seedline.operators.matchups import join_team_names
from seedline.session import materialize

FIRST_BOX_SCORE_SEASON = 2003


def compare_game_logs(
    games: DataFrame, box_scores: DataFrame, first_season: int = FIRST_BOX_SCORE_SEASON
) -> DataFrame:
    """Return the games that differ between the compact results and the box scores, labeled with the ``problem``.

    The logs are unioned and counted rather than joined, so duplicate games cannot cause a join fan-out.
    """
    game_key = ["season", "day_num", "w_team_id", "l_team_id"]
    score_cols = ["w_score", "l_score"]
    combined = stack(
        df.select(*game_key, *score_cols, F.lit(from_box).alias("from_box"))
        for df, from_box in ((games, False), (box_scores, True))
    )
    compared = (
        combined.filter(F.col("season") >= first_season)
        .dropna(subset=game_key)
        .groupBy(*game_key, *score_cols)
        .agg(
            F.count_if(~F.col("from_box")).alias("compact"),
            F.count_if("from_box").alias("box"),
        )
        .groupBy(*game_key)
        .agg(
            F.sum("compact").alias("compact_rows"),
            F.sum("box").alias("box_rows"),
            F.bool_or(F.least("compact", "box") == 0).alias("unshared_score"),
        )
    )
    mismatch_type = (
        F.when(F.col("box_rows") == 0, "no_box")
        .when(F.col("compact_rows") == 0, "no_compact")
        .when(F.col("unshared_score"), "scores_differ")
        .when(F.col("compact_rows") != F.col("box_rows"), "copies_differ")
    )
    return compared.select(
        *game_key, "compact_rows", "box_rows", mismatch_type.alias("problem")
    ).dropna(subset="problem")


def link_history(
    history: DataFrame, games: DataFrame, teams: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Match each history row to a tournament ``game_id`` by date and both team names.

    The last two joins are hinted as sort-merge joins. Spark estimates the size of the games with team names from
    their source files, which hold only ids, and would otherwise broadcast them.
    """
    join_keys = ["day", "winner", "loser"]
    score_cols = ["winning_score", "losing_score"]
    season_starts = seasons.select(
        "season", F.unix_date(parse_date("day_zero")).cast("bigint").alias("day_zero")
    )
    games_with_names = join_team_names(
        lookup(games, season_starts, ["season"], "inner"),
        teams.withColumn("team_name", normalize_name("team_name")),
    )
    results = materialize(
        games_with_names.selectExpr(
            "day_zero + day_num AS day",
            "w_team_name AS winner",
            "l_team_name AS loser",
            "w_score AS winning_score",
            "l_score AS losing_score",
            "game_id",
        )
        .dropna(subset=join_keys)
        .groupBy(*join_keys, *score_cols)
        .agg(F.count("*").alias("copies"), F.min("game_id").alias("agreeing_id"))
    )
    match_counts = results.groupBy(*join_keys).agg(
        F.sum("copies").alias("matches"), F.min("agreeing_id").alias("first_id")
    )
    normalized_history = history.select(
        "history_id",
        F.unix_date(parse_date("date_text")).cast("bigint").alias("day"),
        normalize_name("winner").alias("winner"),
        normalize_name("loser").alias("loser"),
        *score_cols,
    )
    status = (
        F.when(F.col("matches").isNull(), "unmatched")
        .when(F.col("agreeing_id").isNull(), "scores_differ")
        .otherwise("agrees")
    )
    matched = lookup(normalized_history, match_counts.hint("merge"), join_keys)
    return lookup(matched, results.hint("merge"), [*join_keys, *score_cols]).select(
        "history_id",
        F.coalesce("matches", F.lit(0)).alias("matches"),
        status.alias("status"),
        F.coalesce("agreeing_id", "first_id").alias("game_id"),
    )
