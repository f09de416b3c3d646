"""DuckDB SQL equivalents of the forecaster jobs."""

from seedline.plans.shared_sql import BOTH_SEEDS_IN_BRACKET, count_where, parse_date_sql

PROBABILITY_PICKS = """
    SELECT pick_id, forecaster_id, favorite_prob AS probability, (favorite_prob > 0.5)::INT AS predicted,
           (winning_seed <= losing_seed)::INT AS actual
    FROM game_picks JOIN game_history USING (history_id)
    WHERE favorite_prob BETWEEN 0 AND 1 AND winning_seed IS NOT NULL AND losing_seed IS NOT NULL
"""

SEED_PICKS = """
    SELECT forecaster_id, winning_seed AS actual, picked_seed AS predicted, submitted_at, date_text
    FROM game_picks JOIN game_history USING (history_id)
    WHERE winning_seed BETWEEN 1 AND 16 AND picked_seed BETWEEN 1 AND 16
"""

_LATEST_PICKS = f"""
    SELECT forecaster_id, history_id, picked_seed = winning_seed AS hit, winning_seed <= losing_seed AS favorite_won
    FROM game_picks JOIN game_history USING (history_id)
    WHERE picked_seed BETWEEN 1 AND 16 AND {BOTH_SEEDS_IN_BRACKET}
    QUALIFY row_number() OVER (
        PARTITION BY forecaster_id, history_id ORDER BY submitted_at DESC NULLS LAST, pick_id DESC
    ) = 1
"""

_CLIPPED_PROBABILITY = "least(greatest(probability, 1e-7), 1 - 1e-7)"
_LOG_LOSS = f"avg(-actual * ln({_CLIPPED_PROBABILITY}) - (1 - actual) * ln(1 - {_CLIPPED_PROBABILITY})) AS log_loss"
_ACCURACY = "avg((actual = predicted)::INT) AS accuracy"
_SQUARED_ERRORS = (
    "avg(pow(actual - predicted, 2)) AS mse, avg(pow(actual - probability, 2)) AS brier"
)
_ALL_SEEDS = "(SELECT range::INT AS seed FROM range(1, 17))"

PICK_ERROR_METRICS = f"""
    SELECT forecaster_id, count(*) AS picks, {_ACCURACY}, {_SQUARED_ERRORS}, {_LOG_LOSS}
    FROM ({PROBABILITY_PICKS}) GROUP BY 1
"""

BINARY_CONFUSION_MATRIX = f"""
    SELECT forecaster_id, cell.actual, cell.predicted,
           {count_where("p.actual = cell.actual AND p.predicted = cell.predicted")} AS picks
    FROM ({PROBABILITY_PICKS}) p, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cell(actual, predicted) GROUP BY 1, 2, 3
"""

PICK_CALIBRATION = f"""
    SELECT forecaster_id, least(floor(probability * 10), 9)::INT AS bin, count(*) AS picks,
           {count_where("actual = 1")} AS favorite_wins, avg(probability) AS mean_prob, avg(actual) AS win_rate
    FROM ({PROBABILITY_PICKS}) GROUP BY 1, 2
"""

PICK_ROC_AND_BEST_CUTOFF = f"""
    WITH picks AS ({PROBABILITY_PICKS}),
    areas AS (
        SELECT forecaster_id, {count_where("actual = 1")} AS positives, {count_where("actual = 0")} AS negatives,
               (sum(actual * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_area
        FROM (SELECT *, (rank() OVER by_chance + count(*) OVER by_chance) / 2 AS mid_rank FROM picks
              WINDOW by_chance AS (PARTITION BY forecaster_id ORDER BY probability))
        GROUP BY 1
    ),
    cutoffs AS (
        SELECT forecaster_id, best_cutoff, avg(((probability > best_cutoff)::INT = actual)::INT) AS best_accuracy
        FROM (SELECT forecaster_id, probability AS best_cutoff FROM picks UNION SELECT forecaster_id, -1 FROM picks)
        JOIN picks USING (forecaster_id)
        GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY forecaster_id ORDER BY best_accuracy DESC, best_cutoff) = 1
    )
    SELECT * FROM areas JOIN cutoffs USING (forecaster_id)
"""

_ONE_VS_REST_COUNTS = f"""
    SELECT forecaster_id, seed, count(*) AS n,
           {count_where("actual = seed AND predicted = seed")} AS tp,
           {count_where("actual = seed AND predicted <> seed")} AS fn,
           {count_where("actual <> seed AND predicted = seed")} AS fp,
           {count_where("actual <> seed AND predicted <> seed")} AS tn
    FROM ({SEED_PICKS}), {_ALL_SEEDS} GROUP BY 1, 2
"""

AGREEMENT_STATS = f"""
    SELECT forecaster_id, n AS picks, sum(tp)::BIGINT AS correct, correct / n AS accuracy,
           max(tp + fn) / n AS no_information_rate,
           (n * correct - sum((tp + fn) * (tp + fp))) / nullif(n * n - sum((tp + fn) * (tp + fp)), 0) AS kappa
    FROM ({_ONE_VS_REST_COUNTS}) GROUP BY forecaster_id, n
"""

PER_CLASS_STATS = f"""
    SELECT forecaster_id, seed, tp, fn, fp, tn,
           tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
           tp / nullif(tp + fp, 0) AS pos_pred_value, tn / nullif(tn + fn, 0) AS neg_pred_value,
           (tp + fn) / n AS prevalence, tp / n AS detection_rate, (tp + fp) / n AS detection_prevalence,
           (sensitivity + specificity) / 2 AS balanced_accuracy
    FROM ({_ONE_VS_REST_COUNTS})
"""

FORECASTER_LEADERBOARD = f"""
    SELECT forecaster_id, count(*) AS games, {count_where("hit")} AS correct, correct / games AS accuracy,
           avg(favorite_won::INT) AS favorite_accuracy, rank() OVER (ORDER BY accuracy DESC, games DESC) AS place
    FROM ({_LATEST_PICKS}) GROUP BY 1
"""

LATE_PICK_AUDIT = f"""
    SELECT forecaster_id,
           CASE WHEN submitted_at < played THEN 'before' WHEN submitted_at < played + 1 THEN 'game_day'
                WHEN submitted_at >= played + 1 THEN 'after' ELSE 'unknown' END AS timing,
           count(*) AS picks, {count_where("actual = predicted")} AS correct, {_ACCURACY}
    FROM (SELECT *, {parse_date_sql("date_text")} AS played FROM ({SEED_PICKS})) GROUP BY 1, 2
"""

PAIRED_FORECASTER_TEST = f"""
    WITH picks AS ({_LATEST_PICKS})
    SELECT a.forecaster_id AS forecaster_a, b.forecaster_id AS forecaster_b,
           {count_where("a.hit AND b.hit")} AS both_right, {count_where("a.hit AND NOT b.hit")} AS only_a,
           {count_where("b.hit AND NOT a.hit")} AS only_b, {count_where("NOT a.hit AND NOT b.hit")} AS both_wrong,
           pow(greatest(0, abs(only_a - only_b) - 1), 2) / nullif(only_a + only_b, 0) AS statistic,
           CASE WHEN statistic > 3.841459 THEN if(only_a > only_b, a.forecaster_id, b.forecaster_id) END AS better
    FROM picks a JOIN picks b ON a.history_id = b.history_id AND a.forecaster_id < b.forecaster_id
    GROUP BY a.forecaster_id, b.forecaster_id
"""

FAVORITE_CALLS = (
    f"SELECT pick_id, probability, predicted, actual FROM ({PROBABILITY_PICKS})"
)

CROWD_SQUARED_ERROR = (
    f"SELECT count(*) AS cases, {_SQUARED_ERRORS} FROM ({PROBABILITY_PICKS})"
)

CROWD_LOG_LOSS = (
    f"SELECT count(*) AS cases, {_LOG_LOSS}, {_ACCURACY} FROM ({PROBABILITY_PICKS})"
)

CROWD_SEED_ACCURACY = f"""
    SELECT count(*) AS cases, {count_where("actual = predicted")} AS correct, {_ACCURACY} FROM ({SEED_PICKS})
"""

CROWD_SEED_CONFUSION = f"""
    SELECT a.seed AS actual, b.seed AS predicted, count(p.actual) AS cases
    FROM {_ALL_SEEDS} a JOIN {_ALL_SEEDS} b ON true
    LEFT JOIN ({SEED_PICKS}) p ON p.actual = a.seed AND p.predicted = b.seed GROUP BY 1, 2
"""
