"""Data quality rules for games, tournament history and box scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedline.functions.dates import parse_date
from seedline.functions.seeds import SEEDS
from seedline.functions.text import matching_condition_names
from seedline.operators.history import PLAY_IN_ROUND, ROUNDS
from seedline.operators.joins import HotKeys, skew_aware_anti_join, lookup, stack
from seedline.sources.schemas import BOX_SCORE_STATS, GAME_COLUMNS

DUPLICATE_REASON = "repeated"

# SQL conditions that flag an invalid game row. A condition that evaluates to null is not a violation.
GAME_VALIDATION_RULES = {
    "missing_value": "day_num IS NULL OR w_team_id IS NULL OR l_team_id IS NULL OR w_score IS NULL OR l_score IS NULL",
    "same_team": "w_team_id = l_team_id",
    "unknown_team": "(w_team_id IS NOT NULL AND w_listed IS NULL) OR (l_team_id IS NOT NULL AND l_listed IS NULL)",
    "negative_score": "w_score < 0 OR l_score < 0",
    "winner_not_ahead": "w_score <= l_score",
    "bad_location": "w_loc NOT IN ('H', 'A', 'N')",
    DUPLICATE_REASON: "copies > 1",
}

# SQL conditions that flag an invalid history row.
HISTORY_VALIDATION_RULES = {
    "unreadable_date": "game_date IS NULL",
    "other_round": f"round IS NULL OR round NOT IN {(*ROUNDS, PLAY_IN_ROUND)}",
    "missing_seed": "winning_seed IS NULL OR losing_seed IS NULL",
    "impossible_seed": f"winning_seed NOT IN {SEEDS} OR losing_seed NOT IN {SEEDS}",
    "missing_name": "winner IS NULL OR loser IS NULL",
    "winner_not_ahead": "winning_score <= losing_score",
    DUPLICATE_REASON: "history_id > first_id",
}

BOX_VALUES = ("score", *BOX_SCORE_STATS)
_BOX_VALUE_PLACEHOLDERS = ["{" + name + "}" for name in BOX_VALUES]

# SQL templates that flag an invalid side of a box score; placeholders are filled with that side's columns.
BOX_VALIDATION_RULES = {
    "incomplete": f"({' | '.join(_BOX_VALUE_PLACEHOLDERS)}) IS NULL",
    "negative": f"least({', '.join(_BOX_VALUE_PLACEHOLDERS)}) < 0",
    "impossible_shooting": "{fgm} > {fga} OR {fgm3} > {fga3} OR {ftm} > {fta} OR {fgm3} > {fgm} OR {fga3} > {fga}",
    "points_mismatch": "{score} != 2L * {fgm} + {fgm3} + {ftm}",
}


def find_invalid_games(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the distinct game rows that fail validation, with their ``reasons`` and number of ``copies``.

    ``rejected_copies`` is ``copies - 1`` when duplication is the only violation, since one copy is retained.
    """
    distinct_games = games.groupBy(*GAME_COLUMNS).agg(F.count("*").alias("copies"))
    known_teams = teams.select("team_id", F.lit(True).alias("listed"))
    hot_keys = HotKeys(
        games.selectExpr("explode(array(w_team_id, l_team_id)) AS team_id"), ["team_id"]
    )
    for side in ("w_", "l_"):
        distinct_games = hot_keys.lookup(
            distinct_games, known_teams, {f"{side}team_id": "team_id"}, prefix=side
        )
    return (
        distinct_games.filter(" OR ".join(GAME_VALIDATION_RULES.values()))
        .select(
            *GAME_COLUMNS,
            matching_condition_names(GAME_VALIDATION_RULES).alias("reasons"),
            "copies",
        )
        .withColumn(
            "rejected_copies",
            F.expr(f"copies - int(reasons = array('{DUPLICATE_REASON}'))"),
        )
    )


def clean_games(games: DataFrame, invalid_games: DataFrame) -> DataFrame:
    """Remove ``invalid_games`` from ``games``, retaining one copy of each otherwise valid duplicate."""
    row_key = F.struct(*GAME_COLUMNS).alias("whole_row")
    valid_games = skew_aware_anti_join(
        games.select(*GAME_COLUMNS, row_key),
        invalid_games.select(row_key),
        ["whole_row"],
    )
    return valid_games.drop("whole_row").union(
        invalid_games.filter("rejected_copies < copies").select(*GAME_COLUMNS)
    )


def find_invalid_history(history: DataFrame) -> DataFrame:
    """Return invalid history rows with their ``reasons``. Duplicates are flagged except for the lowest id."""
    keyed_history = history.withColumn(
        "content", F.struct(*history.drop("history_id").columns)
    )
    first_ids = keyed_history.groupBy("content").agg(
        F.expr("if(count(*) > 1, min(history_id), NULL) AS first_id")
    )
    enriched = lookup(keyed_history, first_ids.dropna(), ["content"]).withColumn(
        "game_date", parse_date("date_text")
    )
    invalid_history = enriched.filter(" OR ".join(HISTORY_VALIDATION_RULES.values()))
    return invalid_history.select(
        *history.columns,
        matching_condition_names(HISTORY_VALIDATION_RULES).alias("reasons"),
    )


def _build_box_rules(prefix: str) -> dict[str, str]:
    columns = {name: prefix + name for name in BOX_VALUES}
    return {
        rule_name: condition.format(**columns)
        for rule_name, condition in BOX_VALIDATION_RULES.items()
    }


def find_invalid_box_scores(box_scores: DataFrame) -> DataFrame:
    """Return box scores with an invalid side, listing each side's violations in ``w_faults`` and ``l_faults``."""
    winner_rules = _build_box_rules("w_")
    loser_rules = _build_box_rules("l_")
    invalid_box_scores = box_scores.filter(
        " OR ".join([*winner_rules.values(), *loser_rules.values()])
    ).hint("rebalance")
    return invalid_box_scores.withColumns(
        {
            "w_faults": matching_condition_names(winner_rules),
            "l_faults": matching_condition_names(loser_rules),
        }
    )


def summarize_box_violations(
    box_scores: DataFrame, invalid_box_scores: DataFrame
) -> DataFrame:
    """Count, per season, the box-score sides that violate each rule and those that pass all rules.

    Violations come from the small ``invalid_box_scores`` table, so only ``season`` is reread from ``box_scores``.
    """
    side_counts = box_scores.groupBy("season").agg(F.expr("2 * count(*) AS sides"))
    side_violations = invalid_box_scores.selectExpr(
        "season", "explode(array(w_faults, l_faults)) AS faults"
    )
    return (
        stack([side_counts, side_violations])
        .groupBy("season")
        .agg(
            F.expr("sum(sides) AS sides"),
            *[
                F.expr(
                    f"count_if(array_contains(faults, '{rule_name}')) AS {rule_name}"
                )
                for rule_name in BOX_VALIDATION_RULES
            ],
            F.expr("sum(sides) - count_if(array_size(faults) > 0) AS sound"),
        )
    )
