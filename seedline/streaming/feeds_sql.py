"""DuckDB reference queries for the final output of the streaming feed jobs, once all rows have arrived."""

from seedline.plans.ingestion_sql import INGEST_RESULT_FILES
from seedline.plans.maintenance_sql import LATEST_CORRECTIONS
from seedline.plans.shared_sql import count_where

STREAM_RESULT_FILES = f"""
    SELECT file_id, file_name, deliveries, {count_where("status = 'ok'")} AS ok_lines,
           {count_where("status = 'bad_shape'")} AS bad_shape_lines,
           {count_where("status = 'bad_number'")} AS bad_number_lines
    FROM (SELECT min(file_id) AS file_id, file_name, count(*) AS deliveries
          FROM delivered_files WHERE kind = 'results' GROUP BY file_name, content)
    LEFT JOIN ({INGEST_RESULT_FILES}) USING (file_id)
    GROUP BY 1, 2, 3
"""

STREAM_GAME_CORRECTIONS = f"""
    SELECT season, day_num, team_a, team_b, versions, correction_id, coalesce(voided, false) AS voided,
           w_team_id, w_score, l_score
    FROM ({LATEST_CORRECTIONS})
"""

STREAM_PICK_ACCURACY = f"""
    SELECT forecaster_id, {count_where("winning_seed BETWEEN 1 AND 16")} AS settled, count(*) - settled AS unsettled,
           {count_where("picked_seed = winning_seed")} AS correct, correct / nullif(settled, 0) AS accuracy
    FROM game_picks LEFT JOIN game_history USING (history_id)
    WHERE picked_seed BETWEEN 1 AND 16 GROUP BY 1
"""
