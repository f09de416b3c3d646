"""Entity resolution from team names in the history table to team ids.

Name matching generates candidate teams, which are then disambiguated by season and seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedline.functions.dates import infer_year
from seedline.functions.text import fold_case_and_accents
from seedline.operators.history import SEED_PAIR_COLUMNS
from seedline.operators.joins import lookup
from seedline.operators.matchups import extract_team_seeds
from seedline.operators.seasons import unpivot_sides
from seedline.session import materialize

MENTION_KEY = ("name", "season", "seed")

# Match levels, strongest first: the candidate held that seed in that season, was seeded in that
# season, or matches on name only.
MATCH_LEVELS = ("seed", "season", "name")


def _season() -> Column:
    """Derive the season from the game date; a tournament's calendar year is its season."""
    return infer_year("date_text").cast("bigint")


def _explode_match_keys() -> Column:
    """Explode to one row per match level, with the level index as ``strength`` and its join key as ``clue``."""
    season = F.col("season").cast("string")
    match_keys = F.array(
        F.concat(season, F.lit("/"), F.col("seed").cast("string")), season, F.lit("")
    )
    return F.posexplode(match_keys).alias("strength", "clue")


def _explode_deletion_hashes(name_col: str) -> Column:
    """Explode to one row per distinct hash of the name and its single-character deletions."""
    positions = F.sequence(F.lit(1), F.length(name_col) + 1)
    hashes = F.transform(
        positions,
        lambda position: F.xxhash64(F.overlay(name_col, F.lit(""), position, 1)),
    )
    return F.explode(F.array_distinct(hashes)).alias("variant")


def _match_within_one_edit(spellings: DataFrame, known_names: DataFrame) -> DataFrame:
    """Match each spelling to known names that differ by one inserted, deleted, substituted or moved character.

    Such names always share a deletion variant, so an equi-join finds every match without a cross join.
    """
    candidate_pairs = spellings.select(
        "spelling", _explode_deletion_hashes("spelling")
    ).join(known_names.select("known", _explode_deletion_hashes("known")), "variant")
    is_anagram = F.sort_array(F.split("spelling", "")) == F.sort_array(
        F.split("known", "")
    )
    return (
        candidate_pairs.filter(
            (F.levenshtein("spelling", "known", 1) == 1) | is_anagram
        )
        .drop("variant")
        .distinct()
    )


def resolve_names(
    history: DataFrame, teams: DataFrame, seedings: DataFrame
) -> DataFrame:
    """Resolve each distinct (name, season, seed) in the history to a team.

    ``match`` is 'exact', 'normalized' (case, accents or spacing differ), 'misspelled', 'ambiguous'
    (``candidates`` teams match equally well) or 'unknown'; the last two have a null ``team_id``. ``evidence``
    is the strongest level that matched, and ``mentions`` counts the occurrences in the history.
    """
    sides = unpivot_sides(
        history, {"name": ("winner", "loser"), "seed": SEED_PAIR_COLUMNS}
    ).dropna(subset="name")
    mentions = (
        sides.withColumn("season", _season())
        .groupBy(*MENTION_KEY)
        .agg(F.count("*").alias("mentions"))
    )
    mentions = materialize(
        mentions.withColumn("spelling", fold_case_and_accents("name"))
    )
    catalog = materialize(
        teams.select(
            "team_id", "team_name", fold_case_and_accents("team_name").alias("known")
        )
    )

    spellings = mentions.select("spelling").distinct()
    known_names = catalog.select("known").distinct()
    unmatched = spellings.join(
        known_names, F.col("spelling") == F.col("known"), "left_anti"
    ).filter("spelling != ''")
    name_candidates = lookup(
        mentions, _match_within_one_edit(unmatched, known_names), ["spelling"]
    )
    name_candidates = name_candidates.withColumn(
        "known", F.coalesce("known", "spelling")
    ).select("*", _explode_match_keys())

    # Pre-aggregate teams per match key so that a name shared by many teams does not fan out the join.
    team_counts = (
        catalog.join(extract_team_seeds(seedings), "team_id", "left")
        .select("known", "team_id", _explode_match_keys())
        .dropna(subset="clue")
        .groupBy("known", "strength", "clue")
        .agg(
            F.count_distinct("team_id").alias("teams"),
            F.min("team_id").alias("team_id"),
        )
    )
    level_aggregates = [
        F.struct(
            F.lit(level).alias("evidence"),
            F.sum(F.when(F.col("strength") == level_index, F.col("teams"))).alias(
                "candidates"
            ),
            F.min(F.when(F.col("strength") == level_index, F.col("team_id"))).alias(
                "team_id"
            ),
        )
        for level_index, level in enumerate(MATCH_LEVELS)
    ]
    best_matches = (
        lookup(name_candidates, team_counts, ["known", "strength", "clue"])
        .groupBy(*MENTION_KEY, "mentions", "spelling")
        .agg(F.array(*level_aggregates).alias("options"))
        .withColumn(
            "best", F.get(F.filter("options", lambda option: option.candidates > 0), 0)
        )
        .withColumn(
            "team_id", F.when(F.col("best.candidates") == 1, F.col("best.team_id"))
        )
    )
    match_type = (
        F.when(F.col("best").isNull(), "unknown")
        .when(F.col("team_id").isNull(), "ambiguous")
        .when(F.col("name") == F.col("team_name"), "exact")
        .when(F.col("spelling") == F.col("known"), "normalized")
        .otherwise("misspelled")
    )
    return lookup(best_matches, catalog, ["team_id"]).select(
        *MENTION_KEY,
        "mentions",
        "team_id",
        "team_name",
        match_type.alias("match"),
        "best.evidence",
        F.coalesce("best.candidates", F.lit(0)).alias("candidates"),
    )


def convert_history_to_games(
    history: DataFrame, resolved_names: DataFrame
) -> DataFrame:
    """Convert the history to game log columns with team ids, ready to be joined to season statistics."""
    team_ids = materialize(
        resolved_names.dropna(subset="team_id").select(
            F.struct(*MENTION_KEY).alias("mention"), "team_id"
        )
    )
    games = history.withColumn("season", _season())
    for side, name_col, seed_col in (
        ("w_", "winner", "winning_seed"),
        ("l_", "loser", "losing_seed"),
    ):
        # A struct join key makes the comparison null-safe for a missing season or seed.
        mention_key = F.struct(
            F.col(name_col).alias("name"), "season", F.col(seed_col).alias("seed")
        )
        games = lookup(
            games.withColumn("mention", mention_key), team_ids, ["mention"], prefix=side
        )
    return games.selectExpr(
        "history_id",
        "season",
        "round",
        "w_team_id",
        "winning_seed AS w_seed",
        "winning_score AS w_score",
        "l_team_id",
        "losing_seed AS l_seed",
        "losing_score AS l_score",
    )
