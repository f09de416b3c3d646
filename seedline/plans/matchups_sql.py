"""DuckDB SQL equivalents of the matchup jobs."""

from seedline.plans.seasons_sql import (
    SEASON_BOX_STATS,
    SEASON_RECORDS,
    TEAM_OUTCOME_SPLITS,
)
from seedline.plans.shared_sql import BOX_STATS, TEAM_SEEDS, count_where

_BASIC_ATTRIBUTES = ["seed", "wins", "losses", "win_pct", "ppg"]
_DETAILED_ATTRIBUTES = ["seed", "wins", "losses", "ppg", *BOX_STATS]

BASIC_FEATURES = [
    f"{side}_{name}" for side in ("high", "low") for name in _BASIC_ATTRIBUTES
]
DETAILED_FEATURES = [
    f"{side}_{name}" for side in ("high", "low") for name in _DETAILED_ATTRIBUTES
]


def matchups_sql(
    stats_sql: str,
    attributes: list[str],
    favorite_won: str = "w.seed <= l.seed",
    underdog_won: str = "w.seed > l.seed",
) -> str:
    """Build SQL that unions favorite wins and underdog wins, with the ``attributes`` of both teams."""

    def build_branch(
        high_alias: str, low_alias: str, label: int, condition: str
    ) -> str:
        columns = ", ".join(
            f"{alias}.{name} AS {side}_{name}"
            for side, alias in (("high", high_alias), ("low", low_alias))
            for name in ["team_id", *attributes]
        )
        return f"""
            SELECT game_id, g.season, day_num, {columns}, {label} AS high_seed_won
            FROM tourney_games g
            JOIN entrants w ON w.season = g.season AND w.team_id = g.w_team_id
            JOIN entrants l ON l.season = g.season AND l.team_id = g.l_team_id
            WHERE {condition}
        """

    return f"""
        WITH entrants AS (SELECT * FROM ({TEAM_SEEDS}) JOIN ({stats_sql}) USING (season, team_id))
        {build_branch("w", "l", 1, favorite_won)} UNION ALL {build_branch("l", "w", 0, underdog_won)}
    """


def standardized(matchups: str, features: list[str], cutoff: int) -> str:
    """Build SQL that standardizes ``features`` using statistics from the seasons before ``cutoff``."""
    train_window = f"FILTER (WHERE season < {cutoff}) OVER ()"
    scaled_columns = ", ".join(
        f"({name} - avg({name}) {train_window}) / sqrt(var_pop({name}) {train_window} + 0.001) AS {name}"
        for name in features
    )
    return f"SELECT game_id, if(season < {cutoff}, 'train', 'test') AS split, {scaled_columns}, high_seed_won FROM ({matchups})"


PARSE_SEED_CODES = f"""
    SELECT season, team_id, seed_code, nullif(regexp_extract(seed_code, '^[WXYZ]'), '') AS region_letter, seed,
           nullif(regexp_extract(seed_code, '(?s)^...([ab])', 1), '') AS play_in,
           coalesce(regexp_full_match(seed_code, '[WXYZ]..[ab]?') AND seed BETWEEN 1 AND 16, false) AS well_formed
    FROM tourney_seedings LEFT JOIN ({TEAM_SEEDS}) USING (season, team_id)
"""

BASIC_MATCHUPS = matchups_sql(SEASON_RECORDS, _BASIC_ATTRIBUTES)

DETAILED_MATCHUPS = matchups_sql(SEASON_BOX_STATS, _DETAILED_ATTRIBUTES)

OUTCOME_BLIND_MATCHUPS = matchups_sql(
    f"SELECT *, mean_points AS ppg FROM ({TEAM_OUTCOME_SPLITS})",
    _BASIC_ATTRIBUTES,
    "(w.seed, w.team_id) < (l.seed, l.team_id)",
    "(w.seed, w.team_id) > (l.seed, l.team_id)",
)

ENRICH_TOURNEY_GAMES = f"""
    WITH seeds AS ({TEAM_SEEDS}), records AS ({TEAM_OUTCOME_SPLITS})
    SELECT game_id, g.season,
           w_team_id, ws.seed AS w_seed, coalesce(wr.wins, 0) AS w_wins, coalesce(wr.losses, 0) AS w_losses,
           l_team_id, ls.seed AS l_seed, coalesce(lr.wins, 0) AS l_wins, coalesce(lr.losses, 0) AS l_losses,
           CASE WHEN w_team_id IS NULL OR l_team_id IS NULL THEN 'no_team'
                WHEN ws.seed IS NULL OR ls.seed IS NULL THEN 'no_seed'
                WHEN wr.team_id IS NULL OR lr.team_id IS NULL THEN 'no_games'
                WHEN 0 IN (wr.wins, wr.losses, lr.wins, lr.losses) THEN 'one_sided'
                ELSE 'kept' END AS status
    FROM tourney_games g
    LEFT JOIN seeds ws ON ws.season = g.season AND ws.team_id = w_team_id
    LEFT JOIN seeds ls ON ls.season = g.season AND ls.team_id = l_team_id
    LEFT JOIN records wr ON wr.season = g.season AND wr.team_id = w_team_id
    LEFT JOIN records lr ON lr.season = g.season AND lr.team_id = l_team_id
"""

SEASON_SPLIT_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{variant}' AS variant, '{split}' AS split, count(*) AS row_count,
           {count_where("high_seed_won = 1")} AS favorite_wins,
           {count_where(" OR ".join(f"{name} IS NULL" for name in ["day_num", *features]))} AS incomplete_rows,
           min(season) AS first_season, max(season) AS last_season, {feature_count} AS feature_count
    FROM ({matchups}) WHERE season {comparison} {cutoff}
    """
    for variant, matchups, features, feature_count, cutoff in (
        ("basic", BASIC_MATCHUPS, BASIC_FEATURES, 14, 2010),
        ("detailed", DETAILED_MATCHUPS, DETAILED_FEATURES, 36, 2015),
    )
    for split, comparison in (("train", "<"), ("test", ">="))
)

STANDARDIZE_MATCHUP_FEATURES = standardized(BASIC_MATCHUPS, BASIC_FEATURES, 2010)

FEATURE_SIGNAL_AND_DRIFT = f"WITH matchups AS MATERIALIZED ({DETAILED_MATCHUPS}) " + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, count(x) AS train_values, count(held_out) AS test_values, avg(x) AS train_mean,
           avg(held_out) AS test_mean, stddev_pop(x) AS train_sd,
           CASE WHEN train_sd >= 1e-9 THEN (test_mean - train_mean) / train_sd END AS shift,
           CASE WHEN train_sd >= 1e-9 AND stddev_pop(y) FILTER (WHERE x IS NOT NULL) >= 1e-9
                THEN corr(x, y) END AS label_correlation
    FROM (SELECT if(season < 2015, {name}, NULL) AS x, if(season < 2015, NULL, {name}) AS held_out,
                 high_seed_won AS y FROM matchups)
    """ for name in DETAILED_FEATURES
)
