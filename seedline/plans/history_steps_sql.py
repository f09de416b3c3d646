"""DuckDB SQL equivalents of the intermediate steps between the game history and the seed reports."""

from seedline.plans.history_sql import (
    HISTORY_FEATURES,
    LOSSES_PER_SEED,
    SEED_FREQUENCY_BY_ROUND,
    SEED_FREQUENCY_LONG,
    SEED_INDEXES,
    WINS_PER_SEED,
)
from seedline.plans.shared_sql import IN_SIX_ROUNDS, parse_date_sql

QUERY_STORED_HISTORY = (
    f"SELECT seed, wins, losses FROM ({SEED_FREQUENCY_BY_ROUND}) WHERE round_no = 1"
)

GAME_DATES = f"SELECT history_id, date_text, {parse_date_sql('date_text')} AS game_date FROM game_history"

GAMES_PER_YEAR = (
    f"SELECT year, count(*) AS games FROM ({HISTORY_FEATURES}) GROUP BY year"
)

GAMES_OF_ROUND = f"SELECT * FROM ({HISTORY_FEATURES}) WHERE round = 'Round of 64'"

ORDERED_SEEDS = f"SELECT history_id, winning_seed, losing_seed, high_seed, low_seed FROM ({HISTORY_FEATURES})"

SEED_CATEGORIES = f"SELECT history_id, {SEED_INDEXES} FROM ({HISTORY_FEATURES})"

FAVORITES_AND_UNDERDOGS = f"""
    SELECT history_id,
           if(high_seed = low_seed, list_sort([winner, loser], 'ASC', 'NULLS LAST')[1], h.favorite) AS favorite,
           if(high_seed = low_seed, list_sort([winner, loser], 'ASC', 'NULLS LAST')[2], h.underdog) AS underdog
    FROM ({HISTORY_FEATURES}) h
"""

UPSET_FLAGS = f"""
    SELECT history_id, (winning_seed > losing_seed)::INT AS underdog_won, is_upset FROM ({HISTORY_FEATURES})
"""

SEED_WINS = WINS_PER_SEED

SEEDS_WITH_WINS = (
    f"SELECT * FROM ({WINS_PER_SEED}) LEFT JOIN ({LOSSES_PER_SEED}) USING (round, seed)"
)

SEEDS_WITHOUT_WINS = (
    f"SELECT round, seed, losses FROM ({SEED_FREQUENCY_BY_ROUND}) WHERE wins = 0"
)

SEEDS_THAT_PLAYED = f"{SEEDS_WITH_WINS} UNION ALL BY NAME {SEEDS_WITHOUT_WINS}"

SEED_RECORDS = f"SELECT round, seed, wins, losses FROM ({SEED_FREQUENCY_BY_ROUND})"

SEED_OUTCOMES = f"""
    SELECT round, seed, games, if(frequency_type = '# of wins', 'win', 'loss') AS outcome
    FROM ({SEED_FREQUENCY_LONG}) WHERE games > 0
"""

OVERALL_SEED_RECORDS = f"""
    SELECT seed, sum(wins)::BIGINT AS wins, sum(losses)::BIGINT AS losses, (
        SELECT count(*) FROM ({HISTORY_FEATURES}) WHERE {IN_SIX_ROUNDS} AND winning_seed = f.seed AND is_upset = 1
    ) AS upset_wins
    FROM ({SEED_FREQUENCY_BY_ROUND}) f GROUP BY seed ORDER BY seed
"""

OVERALL_SEED_BARS = f"""
    SELECT seed, frequency_type, sum(games)::BIGINT AS games FROM ({SEED_FREQUENCY_LONG}) GROUP BY 1, 2
"""
