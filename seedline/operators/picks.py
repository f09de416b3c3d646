"""Evaluation of external forecasters' picks against game results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedline.functions.dates import parse_date
from seedline.functions.seeds import is_bracket_seed
from seedline.operators.evaluation import accuracy
from seedline.operators.history import filter_valid_seeds
from seedline.operators.joins import lookup, generate_pairs
from seedline.operators.ranking import with_rank

FORECASTER_KEY = ("forecaster_id",)

# The 95th percentile of the chi-square distribution with one degree of freedom.
CHI_SQUARE_CRITICAL_VALUE = 3.841459


def get_probability_picks(picks: DataFrame, history: DataFrame) -> DataFrame:
    """Return picks with a valid ``probability``, with ``actual`` set to 1 if the favorite won."""
    valid_picks = picks.filter(F.col("favorite_prob").between(0, 1))
    results = history.selectExpr(
        "history_id", "int(winning_seed <= losing_seed) AS actual"
    ).dropna()
    return lookup(valid_picks, results, ["history_id"], "inner").withColumnRenamed(
        "favorite_prob", "probability"
    )


def get_seed_picks(picks: DataFrame, history: DataFrame) -> DataFrame:
    """Return valid seed picks, with the picked seed as ``predicted`` and the winning seed as ``actual``."""
    results = history.filter(is_bracket_seed("winning_seed")).selectExpr(
        "history_id", "winning_seed AS actual"
    )
    valid_picks = picks.filter(is_bracket_seed("picked_seed"))
    return lookup(valid_picks, results, ["history_id"], "inner").withColumnRenamed(
        "picked_seed", "predicted"
    )


def get_latest_picks(picks: DataFrame, history: DataFrame) -> DataFrame:
    """Return each forecaster's latest valid seed pick per game, with ``actual`` and ``favorite_won``.

    Null timestamps sort earliest, and ties are broken by the highest ``pick_id``.
    """
    latest_picks = (
        picks.filter(is_bracket_seed("picked_seed"))
        .groupBy(*FORECASTER_KEY, "history_id")
        .agg(
            F.max_by("picked_seed", F.struct("submitted_at", "pick_id")).alias(
                "predicted"
            )
        )
    )
    results = filter_valid_seeds(history).selectExpr(
        "history_id",
        "winning_seed AS actual",
        "int(winning_seed <= losing_seed) AS favorite_won",
    )
    return lookup(latest_picks, results, ["history_id"], "inner")


def audit_pick_timing(picks: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each forecaster's seed pick accuracy by submission time: before, on or after game day."""
    results = history.filter(is_bracket_seed("winning_seed")).select(
        "history_id",
        F.col("winning_seed").alias("actual"),
        parse_date("date_text").alias("game_date"),
    )
    scored_picks = lookup(
        picks.filter(is_bracket_seed("picked_seed")), results, ["history_id"], "inner"
    ).selectExpr(
        *FORECASTER_KEY,
        "actual",
        "picked_seed AS predicted",
        """CASE sign(datediff(date(submitted_at), game_date))
           WHEN -1 THEN 'before' WHEN 0 THEN 'game_day' WHEN 1 THEN 'after' ELSE 'unknown' END AS timing""",
    )
    return accuracy(scored_picks, [*FORECASTER_KEY, "timing"]).withColumnRenamed(
        "cases", "picks"
    )


def build_leaderboard(latest_picks: DataFrame) -> DataFrame:
    """Rank forecasters by accuracy, then game count, alongside a baseline that always picks the favorite."""
    scores = accuracy(
        latest_picks, FORECASTER_KEY, F.avg("favorite_won").alias("favorite_accuracy")
    )
    return with_rank(scores.withColumnRenamed("cases", "games"), ["accuracy", "games"])


def run_mcnemar_tests(latest_picks: DataFrame) -> DataFrame:
    """Run McNemar's test with continuity correction for each pair of forecasters on the games both picked."""
    outcomes = latest_picks.selectExpr(
        "history_id", *FORECASTER_KEY, "actual = predicted AS hit"
    )
    a_correct = F.col("first.hit")
    b_correct = F.col("second.hit")
    contingency_tables = (
        generate_pairs(outcomes, ["history_id"], FORECASTER_KEY)
        .groupBy(
            F.col("first.forecaster_id").alias("forecaster_a"),
            F.col("second.forecaster_id").alias("forecaster_b"),
        )
        .agg(
            F.count_if(a_correct & b_correct).alias("both_right"),
            F.count_if(a_correct & ~b_correct).alias("only_a"),
            F.count_if(~a_correct & b_correct).alias("only_b"),
            F.count_if(~a_correct & ~b_correct).alias("both_wrong"),
        )
    )
    discordant_diff = F.col("only_a") - F.col("only_b")
    statistic = F.try_divide(
        F.pow(F.greatest(F.abs(discordant_diff) - 1, F.lit(0)), 2),
        F.col("only_a") + F.col("only_b"),
    )
    better_forecaster = F.when(discordant_diff > 0, F.col("forecaster_a")).otherwise(
        F.col("forecaster_b")
    )
    return contingency_tables.withColumns(
        {
            "statistic": statistic,
            "better": F.when(statistic > CHI_SQUARE_CRITICAL_VALUE, better_forecaster),
        }
    )
