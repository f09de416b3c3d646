"""DuckDB SQL equivalents of the new-season job's steps that do not use the neural network."""

from seedline.plans.ingestion_sql import INGEST_RESULT_FILES, INGEST_SEED_FILES

_GAME_KEY = (
    "[season, day_num, least(w_team_id, l_team_id), greatest(w_team_id, l_team_id)]"
)
_GAME_KEY_NOT_NULL = "season IS NOT NULL AND day_num IS NOT NULL AND w_team_id IS NOT NULL AND l_team_id IS NOT NULL"

EXTENDED_GAME_LOG = f"""
SELECT * FROM regular_games
UNION ALL
SELECT season, day_num, w_team_id, w_score, l_team_id, l_score, w_loc, num_ot
FROM ({INGEST_RESULT_FILES}) JOIN delivered_files USING (file_id)
WHERE status = 'ok' AND {_GAME_KEY_NOT_NULL} AND {_GAME_KEY} NOT IN (SELECT {_GAME_KEY} FROM regular_games WHERE {_GAME_KEY_NOT_NULL})
QUALIFY row_number() OVER (PARTITION BY {_GAME_KEY} ORDER BY sent_at DESC, file_id DESC, line_no DESC) = 1
"""

OPENING_RECORDS = f"""
WITH log AS MATERIALIZED ({EXTENDED_GAME_LOG}), sides AS (
    SELECT season, w_team_id AS team_id, true AS won, w_score AS score FROM log
    UNION ALL
    SELECT season, l_team_id, false, l_score FROM log
), entrants AS (
    SELECT DISTINCT season, league_id, seed_code[1] AS region_letter, team_id, seed
    FROM ({INGEST_SEED_FILES}) JOIN teams USING (team_id)
    WHERE regexp_full_match(seed_code, '[WXYZ](0[1-9]|1[0-6])[ab]?')
), field AS (
    SELECT entrants.*, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses, avg(score) AS ppg
    FROM entrants LEFT JOIN sides USING (season, team_id) GROUP BY ALL
)
SELECT season, league_id, region_letter,
       a.team_id AS high_team_id, a.seed AS high_seed, a.wins AS high_wins, a.losses AS high_losses, a.ppg AS high_ppg,
       b.team_id AS low_team_id, b.seed AS low_seed, b.wins AS low_wins, b.losses AS low_losses, b.ppg AS low_ppg
FROM field a JOIN field b USING (season, league_id, region_letter)
WHERE a.seed + b.seed = 17 AND a.seed < b.seed AND a.team_id <> b.team_id
"""
