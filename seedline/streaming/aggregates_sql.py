"""DuckDB SQL for the expected results of the streaming aggregations after all input has been processed."""

from seedline.plans.history_sql import SEED_FREQUENCY_BY_ROUND
from seedline.plans.shared_sql import GAME_SIDES, count_where, parse_date_sql
from seedline.plans.winning_seeds_sql import NAIVE_BAYES_FINAL_MODEL

STREAM_SEASON_RECORDS = f"""
    SELECT season, team_id, {count_where("won = 1")} AS wins, {count_where("won = 0")} AS losses,
           avg(won) AS win_pct, avg(score) AS mean_points, max(day_num) AS last_day
    FROM ({GAME_SIDES}) GROUP BY 1, 2
"""

STREAM_SEED_FREQUENCIES = f"""
    SELECT round, seed, wins, losses, (
        SELECT count(*) FROM game_history h
        WHERE h.round = f.round AND winning_seed = f.seed AND winning_seed::BIGINT - losing_seed >= 3
    ) AS upset_wins
    FROM ({SEED_FREQUENCY_BY_ROUND}) f
"""

STREAM_WEEKLY_SCORING = f"""
    SELECT played - (isodow(played)::INT - 1) AS week_start, count(*) AS games,
           {count_where("w_loc = 'H'")} AS home_wins, {count_where("w_loc = 'A'")} AS away_wins,
           {count_where("num_ot > 0")} AS overtime_games, avg(w_score::BIGINT + l_score) AS mean_total
    FROM (SELECT *, {parse_date_sql("day_zero")} + if(day_num BETWEEN 0 AND 366, day_num, NULL) AS played
          FROM regular_games JOIN seasons USING (season))
    WHERE played IS NOT NULL GROUP BY 1
"""

STREAM_NAIVE_BAYES_MODEL = NAIVE_BAYES_FINAL_MODEL
