"""DuckDB SQL equivalents of the intermediate steps between game logs and model inputs."""

from seedline.plans.history_sql import exact_split_sql
from seedline.plans.matchups_sql import (
    BASIC_FEATURES,
    BASIC_MATCHUPS,
    DETAILED_FEATURES,
    DETAILED_MATCHUPS,
    matchups_sql,
    standardized,
)
from seedline.plans.seasons_sql import (
    SEASON_BOX_STATS,
    SEASON_RECORDS,
    TEAM_OUTCOME_SPLITS,
)
from seedline.plans.shared_sql import SEEDED_GAMES, TEAM_SEEDS

GAMES_WITH_PUBLISHED_HEADERS = """
    SELECT * FROM regular_games renamed(Season, DayNum, WTeamID, WScore, LTeamID, LScore, WLoc, NumOT)
"""

ALL_GAMES = "SELECT * FROM regular_games UNION ALL BY NAME SELECT * FROM tourney_games"

GAMES_KNOWN_ONLY_FROM_BOX_SCORES = """
    SELECT season, day_num, w_team_id, w_score, l_team_id, l_score, w_loc, num_ot FROM regular_box_scores
    EXCEPT SELECT * FROM regular_games
"""

WIN_LOSS_COUNTS = f"SELECT season, team_id, wins, losses FROM ({TEAM_OUTCOME_SPLITS})"

WIN_PERCENTAGES = f"SELECT season, team_id, win_pct FROM ({TEAM_OUTCOME_SPLITS})"

MEAN_SCORE_BY_OUTCOME = f"SELECT season, team_id, points_in_wins, points_in_losses FROM ({TEAM_OUTCOME_SPLITS})"

BLENDED_AND_PLAIN_SCORING = f"""
    SELECT season, team_id,
           CASE WHEN losses = 0 THEN points_in_wins WHEN wins = 0 THEN points_in_losses
                ELSE win_pct * points_in_wins + (1 - win_pct) * points_in_losses END AS blended_points, mean_points
    FROM ({TEAM_OUTCOME_SPLITS})
"""

RECORDS_BY_BOTH_LOGS = f"""
    SELECT * FROM ({WIN_LOSS_COUNTS})
    NATURAL JOIN ({WIN_LOSS_COUNTS.replace("regular_games", "regular_box_scores")})
        boxed(season, team_id, box_wins, box_losses)
"""

STORE_SEASON_RECORDS = SEASON_RECORDS

SEEDED_TEAMS = TEAM_SEEDS

ENTRANT_PROFILES = f"""
    SELECT * FROM ({TEAM_SEEDS}) NATURAL JOIN ({SEASON_RECORDS})
    NATURAL JOIN (SELECT * EXCLUDE (wins, losses, ppg) FROM ({SEASON_BOX_STATS}))
"""

TOURNEY_PAIRINGS = (
    "SELECT game_id, season, day_num, w_team_id, l_team_id FROM tourney_games"
)

SAMPLED_TOURNEY_GAMES = f"""
    SELECT * EXCLUDE (split) FROM ({exact_split_sql("tourney_games", "game_id")}) WHERE split = 'train'
"""

GAMES_WITH_RECORDS = f"""
    SELECT * FROM ({TOURNEY_PAIRINGS})
    NATURAL JOIN ({SEASON_RECORDS}) w(season, w_team_id, w_wins, w_losses, w_win_pct, w_ppg)
    NATURAL JOIN ({SEASON_RECORDS}) l(season, l_team_id, l_wins, l_losses, l_win_pct, l_ppg)
"""

GAMES_WITH_SEEDS = f"SELECT game_id, season, day_num, w_team_id, l_team_id, w_seed, l_seed FROM ({SEEDED_GAMES})"

FAVORITE_WINS = f"{GAMES_WITH_SEEDS} WHERE w_seed <= l_seed"

LABELS_BY_TIE_RULE = f"""
    SELECT game_id, (w_seed <= l_seed)::INT AS ties_to_winner,
           ((w_seed, w_team_id) <= (l_seed, l_team_id))::INT AS ties_to_team
    FROM ({SEEDED_GAMES})
"""

SEED_ONLY_MATCHUPS = matchups_sql(
    "SELECT season, team_id FROM tourney_seedings", ["seed"]
)

MATCHUP_SPLITS = f"""
    SELECT 'basic' AS variant, game_id, season, if(season < 2010, 'train', 'test') AS split FROM ({BASIC_MATCHUPS})
    UNION ALL SELECT 'detailed', game_id, season, if(season < 2015, 'train', 'test') FROM ({DETAILED_MATCHUPS})
"""

FEATURE_TABLE_SHAPES = f"""
    SELECT 'basic' AS table_name, count(*) AS row_count, 14 AS column_count FROM ({BASIC_MATCHUPS})
    UNION ALL SELECT 'detailed', count(*), 36 FROM ({DETAILED_MATCHUPS})
"""

MODEL_INPUTS = f"SELECT game_id, {', '.join(BASIC_FEATURES)}, high_seed_won FROM ({BASIC_MATCHUPS})"

NUMERIC_MATCHUPS = f"""
    SELECT game_id, COLUMNS(* EXCLUDE (game_id, high_seed_won))::DOUBLE, high_seed_won FROM ({BASIC_MATCHUPS})
"""

STANDARDIZED_DETAILED_MATCHUPS = standardized(
    DETAILED_MATCHUPS, DETAILED_FEATURES, 2015
)
