"""DuckDB SQL equivalents of the profiling, validation and reconciliation jobs."""

from seedline.plans.shared_sql import (
    BOTH_SEEDS_IN_BRACKET,
    IN_SIX_ROUNDS,
    count_where,
    parse_date_sql,
)
from seedline.sources.schemas import BOX_SCORE_STATS, SCHEMAS, TEXT

PROFILE_INPUT_TABLES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
           count(*) - count({field.name}) AS null_count, count(DISTINCT {field.name}) AS distinct_count,
           min({"NULL" if field.dataType == TEXT else field.name})::BIGINT AS min_value,
           max({"NULL" if field.dataType == TEXT else field.name})::BIGINT AS max_value
    FROM {table}
    """
    for table in (
        "teams",
        "tourney_seedings",
        "regular_games",
        "regular_box_scores",
        "tourney_games",
        "game_history",
    )
    for field in SCHEMAS[table]
)

_GAME_VALIDATION_RULES = {
    "missing_value": "list_count([day_num, w_team_id, w_score, l_team_id, l_score]) < 5",
    "same_team": "w_team_id = l_team_id",
    "unknown_team": """(w_team_id IS NOT NULL AND w_team_id NOT IN (SELECT team_id FROM teams))
                       OR (l_team_id IS NOT NULL AND l_team_id NOT IN (SELECT team_id FROM teams))""",
    "negative_score": "least(w_score, l_score) < 0",
    "winner_not_ahead": "w_score <= l_score",
    "bad_location": "NOT regexp_full_match(w_loc, '[HAN]')",
    "repeated": "copies > 1",
}

VALIDATE_REGULAR_GAMES = (
    "WITH games AS (SELECT *, count(*) AS copies FROM regular_games GROUP BY ALL) "
    + " UNION ALL ".join(
        f"SELECT * EXCLUDE (copies), '{reason}' AS reason, copies FROM games WHERE {condition}"
        for reason, condition in _GAME_VALIDATION_RULES.items()
    )
)

_HISTORY_VALIDATION_RULES = {
    "unreadable_date": f"({parse_date_sql('date_text')}) IS NULL",
    "other_round": f"({IN_SIX_ROUNDS} OR round = 'Play-In') IS NOT TRUE",
    "missing_seed": "list_count([winning_seed, losing_seed]) < 2",
    "impossible_seed": f"NOT ({BOTH_SEEDS_IN_BRACKET})",
    "missing_name": "winner || loser IS NULL",
    "winner_not_ahead": "winning_score <= losing_score",
    "repeated": f"""history_id NOT IN (
        SELECT min(history_id) FROM game_history GROUP BY {", ".join(SCHEMAS["game_history"].names[1:])}
    )""",
}

VALIDATE_GAME_HISTORY = " UNION ALL ".join(
    f"SELECT history_id, '{reason}' AS reason FROM game_history WHERE {condition}"
    for reason, condition in _HISTORY_VALIDATION_RULES.items()
)

_BOX_VALUES = ["score", *BOX_SCORE_STATS]

_BOX_SIDES = " UNION ALL ".join(
    f"SELECT season, {', '.join(f'{side}_{name} AS {name}' for name in _BOX_VALUES)} FROM regular_box_scores"
    for side in "wl"
)

VALIDATE_BOX_SCORES = f"""
    SELECT season, count(*) AS sides, {count_where("a")} AS incomplete, {count_where("b")} AS negative,
           {count_where("c")} AS impossible_shooting, {count_where("d")} AS points_mismatch,
           {count_where("(a OR b OR c OR d) IS NOT TRUE")} AS sound
    FROM (
        SELECT season, {" OR ".join(f"{name} IS NULL" for name in _BOX_VALUES)} AS a,
               {" OR ".join(f"{name} < 0" for name in _BOX_VALUES)} AS b,
               fgm > fga OR fgm3 > fga3 OR ftm > fta OR fgm3 > fgm OR fga3 > fga AS c,
               score <> 2 * fgm::BIGINT + fgm3 + ftm AS d
        FROM ({_BOX_SIDES})
    )
    GROUP BY season
"""


def _game_summary_sql(table: str) -> str:
    return f"""(
        SELECT season, day_num, w_team_id, l_team_id, count(*) AS n,
               list_sort(list(DISTINCT concat(w_score, ':', l_score))) AS scores
        FROM {table}
        WHERE season >= 2003 AND day_num IS NOT NULL AND w_team_id IS NOT NULL AND l_team_id IS NOT NULL
        GROUP BY 1, 2, 3, 4
    )"""


RECONCILE_COMPACT_AND_BOX = f"""
    SELECT season, day_num, w_team_id, l_team_id, coalesce(c.n, 0) AS compact_rows, coalesce(b.n, 0) AS box_rows,
           CASE WHEN b.n IS NULL THEN 'no_box' WHEN c.n IS NULL THEN 'no_compact'
                WHEN b.scores <> c.scores THEN 'scores_differ' WHEN b.n <> c.n THEN 'copies_differ' END AS problem
    FROM {_game_summary_sql("regular_games")} c
    FULL JOIN {_game_summary_sql("regular_box_scores")} b USING (season, day_num, w_team_id, l_team_id)
    WHERE problem IS NOT NULL
"""


def _plain(column: str) -> str:
    return f"translate(trim({column}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


RECONCILE_HISTORY_AND_RESULTS = f"""
    WITH numbered AS (
        SELECT game_id, w_score, l_score, {parse_date_sql("day_zero")} - DATE '1970-01-01' + day_num AS played,
               {_plain("w.team_name")} AS w_name, {_plain("l.team_name")} AS l_name
        FROM tourney_games JOIN seasons USING (season)
        JOIN teams w ON w.team_id = w_team_id JOIN teams l ON l.team_id = l_team_id
    ),
    linked AS (
        SELECT history_id, game_id, if(w_score = winning_score AND l_score = losing_score, game_id, NULL) AS agreeing
        FROM game_history LEFT JOIN numbered ON played = {parse_date_sql("date_text")} - DATE '1970-01-01'
             AND w_name = {_plain("winner")} AND l_name = {_plain("loser")}
    )
    SELECT history_id, count(game_id) AS matches,
           CASE WHEN matches = 0 THEN 'unmatched' WHEN count(agreeing) > 0 THEN 'agrees'
                ELSE 'scores_differ' END AS status,
           coalesce(min(agreeing), min(game_id)) AS game_id
    FROM linked GROUP BY history_id
"""
