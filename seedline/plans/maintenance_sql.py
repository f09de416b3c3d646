"""DuckDB SQL equivalents of the rebuild and correction jobs."""

from seedline.plans.history_sql import SEED_FREQUENCY_BY_ROUND, STORE_HISTORY_TABLE
from seedline.plans.matchups_sql import BASIC_MATCHUPS, DETAILED_MATCHUPS
from seedline.plans.seasons_sql import SEASON_BOX_STATS, SEASON_RECORDS

REBUILD_DERIVED_TABLES = " UNION ALL ".join(
    f"SELECT '{job}' AS job, count(*) AS row_count, {column_count} AS column_count FROM ({query})"
    for job, query, column_count in (
        ("season_records", SEASON_RECORDS, 6),
        ("season_box_stats", SEASON_BOX_STATS, 17),
        ("basic_matchups", BASIC_MATCHUPS, 16),
        ("detailed_matchups", DETAILED_MATCHUPS, 38),
        ("store_history_table", STORE_HISTORY_TABLE, 14),
        ("seed_frequency_by_round", SEED_FREQUENCY_BY_ROUND, 5),
    )
)

LATEST_CORRECTIONS = """
    SELECT *, count(*) OVER game AS versions
    FROM (
        SELECT DISTINCT *, least(w_team_id, l_team_id) AS team_a, greatest(w_team_id, l_team_id) AS team_b
        FROM game_corrections WHERE day_num IS NOT NULL AND w_team_id IS NOT NULL AND l_team_id IS NOT NULL
    )
    WINDOW game AS (PARTITION BY season, day_num, team_a, team_b)
    QUALIFY row_number() OVER (game ORDER BY issued_at DESC, correction_id DESC) = 1
"""

MERGE_GAME_CORRECTIONS = f"""
    WITH deciding AS ({LATEST_CORRECTIONS})
    SELECT *, NULL::BIGINT AS correction_id FROM regular_games g
    WHERE NOT EXISTS (
        SELECT 1 FROM deciding c WHERE c.season = g.season AND c.day_num = g.day_num
        AND ((c.team_a = g.w_team_id AND c.team_b = g.l_team_id) OR (c.team_b = g.w_team_id AND c.team_a = g.l_team_id))
    )
    UNION ALL
    SELECT season, day_num, w_team_id, w_score, l_team_id, l_score, w_loc, num_ot, correction_id
    FROM deciding WHERE voided IS NOT TRUE
"""

REFRESH_SEASON_RECORDS = f"""
    WITH corrected AS ({MERGE_GAME_CORRECTIONS})
    SELECT r.*, EXISTS (
        SELECT 1 FROM ({LATEST_CORRECTIONS}) c WHERE c.season = r.season AND r.team_id IN (c.team_a, c.team_b)
    ) AS touched
    FROM ({SEASON_RECORDS.replace("regular_games", "corrected")}) r
"""
