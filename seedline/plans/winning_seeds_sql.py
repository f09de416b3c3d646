"""DuckDB SQL equivalents of the naive Bayes jobs."""

from seedline.plans.history_sql import HISTORY_FEATURES
from seedline.plans.history_steps_sql import FAVORITES_AND_UNDERDOGS
from seedline.plans.shared_sql import BOTH_SEEDS_IN_BRACKET, IS_TRAIN, count_where

_FEATURES = ["high_seed", "low_seed", "favorite", "underdog", "round", "region"]

_GAMES = f"SELECT * FROM ({HISTORY_FEATURES}) WHERE {BOTH_SEEDS_IN_BRACKET}"
_GAMES_WITH_FOLDS = f"SELECT *, (('0x' || md5('42:' || history_id)[:8])::BIGINT % 5)::INT AS fold FROM ({_GAMES})"
_ALL_SEEDS = "(SELECT range::INT AS seed FROM range(1, 17))"
_CORRECT_COUNT = count_where("predicted = winning_seed")


def _values(table: str) -> str:
    """Build SQL that unpivots to one row per game and non-null feature.

    ``rank`` determines which of the nested feature sets include the feature.
    """
    return " UNION ALL ".join(
        f"""SELECT part, history_id, winning_seed, '{feature}' AS feature, {rank} AS rank, {feature}::TEXT AS value
            FROM {table} WHERE {feature} IS NOT NULL"""
        for rank, feature in enumerate(_FEATURES, 1)
    )


def _build_model_sql(games_sql: str) -> str:
    return f"""
        WITH train AS (SELECT 0 AS part, * FROM ({games_sql}))
        SELECT feature, value, winning_seed, count(*) AS games,
               games / sum(games) OVER (PARTITION BY feature, winning_seed) AS probability
        FROM ({_values("train")}) GROUP BY 1, 2, 3
        UNION ALL
        SELECT 'prior', '', winning_seed, count(*), count(*) / sum(count(*)) OVER () FROM train GROUP BY winning_seed
    """


def _build_scoring_ctes(train_sql: str, test_sql: str) -> str:
    """Build CTEs that score each test row with the model trained for its ``part``.

    ``scores`` holds the score of every class, and ``picks`` holds the highest-scoring class.
    """
    return f"""
        WITH train AS MATERIALIZED ({train_sql}), test AS MATERIALIZED ({test_sql}),
        priors AS (
            SELECT part, winning_seed AS class, sum(count(*)) OVER (PARTITION BY part)::BIGINT AS train_rows,
                   count(*) / train_rows AS prior
            FROM train GROUP BY 1, 2
        ),
        shares AS (
            SELECT part, feature, value, winning_seed AS class,
                   count(*) / sum(count(*)) OVER (PARTITION BY part, feature, winning_seed) AS share
            FROM ({_values("train")}) GROUP BY part, feature, value, winning_seed
        ),
        factors AS (
            SELECT history_id, class, rank, coalesce(share, 0.001) AS factor
            FROM ({_values("test")})
            JOIN (SELECT DISTINCT part, feature, value FROM shares) USING (part, feature, value)
            JOIN priors USING (part) LEFT JOIN shares USING (part, feature, value, class)
        ),
        scores AS (
            SELECT feature_set, history_id, class, train_rows,
                   prior * coalesce(product(factor) FILTER (WHERE rank <= width), 1) AS score,
                   score / sum(score) OVER (PARTITION BY feature_set, history_id) AS posterior
            FROM test JOIN priors USING (part) LEFT JOIN factors USING (history_id, class),
                 (VALUES ('seeds', 2), ('teams', 4), ('all', 6)) sets(feature_set, width)
            GROUP BY feature_set, history_id, class, train_rows, prior
        ),
        picks AS (
            SELECT * FROM test JOIN (
                SELECT feature_set, history_id, train_rows, min(class) AS predicted,
                       arg_min(posterior, class) AS posterior
                FROM (FROM scores QUALIFY score >= (1 - 1e-9) * max(score) OVER (PARTITION BY feature_set, history_id))
                GROUP BY 1, 2, 3
            ) USING (history_id)
        )
    """


def _build_holdout_ctes(games_sql: str) -> str:
    base_sql = f"SELECT 0 AS part, * FROM ({games_sql})"
    return _build_scoring_ctes(
        f"{base_sql} WHERE {IS_TRAIN}", f"{base_sql} WHERE NOT {IS_TRAIN}"
    )


def _build_feature_sets_sql(games_sql: str) -> str:
    return f"""
        {_build_holdout_ctes(games_sql)}
        SELECT feature_set, train_rows, count(*) AS test_rows, {_CORRECT_COUNT} AS correct,
               {count_where("predicted <> winning_seed AND predicted <> losing_seed")} AS impossible,
               correct / test_rows AS accuracy, rank() OVER (ORDER BY correct DESC)::INT AS place
        FROM picks GROUP BY 1, 2
    """


NAIVE_BAYES_MODEL = _build_model_sql(f"{_GAMES} AND {IS_TRAIN}")

NAIVE_BAYES_FINAL_MODEL = _build_model_sql(_GAMES)

NAIVE_BAYES_PREDICT = f"""
    {_build_holdout_ctes(_GAMES)}
    SELECT history_id, winning_seed, predicted AS predicted_seed, posterior FROM picks WHERE feature_set = 'all'
"""

NAIVE_BAYES_FEATURE_SETS = _build_feature_sets_sql(_GAMES)

OUTCOME_BLIND_FEATURE_SETS = _build_feature_sets_sql(
    f"FROM (SELECT * EXCLUDE (favorite, underdog) FROM ({_GAMES})) JOIN ({FAVORITES_AND_UNDERDOGS}) USING (history_id)"
)

SEED_CONFUSION_MATRIX = f"""
    {_build_holdout_ctes(_GAMES)}
    SELECT grid.*, count(history_id) AS games
    FROM (SELECT unnest(['seeds', 'teams', 'all']) AS feature_set, a.seed AS actual, b.seed AS predicted
          FROM {_ALL_SEEDS} a, {_ALL_SEEDS} b) grid
    LEFT JOIN picks p ON p.feature_set = grid.feature_set AND winning_seed = actual AND p.predicted = grid.predicted
    GROUP BY ALL
"""

_SEED_PAIRINGS = f"""
    SELECT 0 AS part, 100 * a.seed + b.seed AS history_id, a.seed AS high_seed, b.seed AS low_seed,
           NULL AS winning_seed, NULL AS favorite, NULL AS underdog, NULL AS round, NULL AS region
    FROM {_ALL_SEEDS} a JOIN {_ALL_SEEDS} b ON a.seed <= b.seed
"""

NAIVE_BAYES_PAIRING_TABLE = f"""
    {_build_scoring_ctes(f"SELECT 0 AS part, * FROM ({_GAMES})", _SEED_PAIRINGS)}
    SELECT high_seed, low_seed, coalesce(games, 0) AS games, predicted AS predicted_seed,
           sum(if(class = high_seed, s.posterior, 0)) AS high_posterior,
           sum(if(class = low_seed, s.posterior, 0)) AS low_posterior
    FROM picks JOIN scores s USING (feature_set, history_id)
    LEFT JOIN (SELECT high_seed, low_seed, count(*) AS games FROM train GROUP BY 1, 2) USING (high_seed, low_seed)
    WHERE feature_set = 'seeds' GROUP BY 1, 2, 3, 4
"""

_CROSS_VALIDATION_TRAIN_GAMES = (
    f"SELECT * FROM ({_GAMES_WITH_FOLDS}) JOIN range(5) folds(part) ON fold <> part"
)

NAIVE_BAYES_CROSS_VALIDATION = f"""
    {_build_scoring_ctes(_CROSS_VALIDATION_TRAIN_GAMES, f"SELECT fold AS part, * FROM ({_GAMES_WITH_FOLDS})")}
    SELECT feature_set, fold, train_rows, count(*) AS test_rows, {_CORRECT_COUNT} AS correct, correct / test_rows AS accuracy
    FROM picks GROUP BY 1, 2, 3
"""

_WALK_FORWARD_TRAIN_GAMES = f"SELECT * FROM ({_GAMES}) JOIN (SELECT DISTINCT year AS part FROM ({_GAMES})) ON year < part"

NAIVE_BAYES_WALK_FORWARD = f"""
    {_build_scoring_ctes(_WALK_FORWARD_TRAIN_GAMES, f"SELECT year AS part, * FROM ({_GAMES})")}
    SELECT year, train_rows, count(*) AS test_rows, {_CORRECT_COUNT} AS correct, correct / test_rows AS accuracy,
           avg((winning_seed <= losing_seed)::INT) AS favorite_accuracy
    FROM picks WHERE feature_set = 'all' GROUP BY 1, 2
"""
