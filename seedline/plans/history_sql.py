"""DuckDB SQL equivalents of the history jobs."""

from seedline.plans.shared_sql import (
    BOTH_SEEDS_IN_BRACKET,
    IN_SIX_ROUNDS,
    ROUND_LIST,
    IS_TRAIN,
    count_where,
    parse_date_sql,
)


def exact_split_sql(table: str, key: str) -> str:
    """Build a query that adds a ``split`` column: 'train' for the first 70% of rows in hash order, otherwise 'test'."""
    return f"""
        SELECT *, if(row_number() OVER (ORDER BY md5('42:' || {key})) <= round_even(7 * count(*) OVER () / 10, 0),
                     'train', 'test') AS split
        FROM {table}
    """


HISTORY_FEATURES = f"""
    SELECT history_id, {parse_date_sql("date_text")} AS game_date, year(game_date)::INT AS year, round, region,
           winning_seed, winner, losing_seed, loser,
           CASE WHEN gap IS NOT NULL THEN least(winning_seed, losing_seed) END AS high_seed,
           CASE WHEN gap IS NOT NULL THEN greatest(winning_seed, losing_seed) END AS low_seed,
           CASE WHEN gap <= 0 THEN winner WHEN gap > 0 THEN loser END AS favorite,
           CASE WHEN gap <= 0 THEN loser WHEN gap > 0 THEN winner END AS underdog,
           (gap >= 3)::INT AS is_upset
    FROM (SELECT *, winning_seed::BIGINT - losing_seed AS gap FROM game_history)
"""

STORE_HISTORY_TABLE = HISTORY_FEATURES

WINS_PER_SEED, LOSSES_PER_SEED = (
    f"""SELECT round, {seed_column} AS seed, count(*) AS {count_column} FROM game_history
        WHERE {IN_SIX_ROUNDS} AND {seed_column} IS NOT NULL GROUP BY 1, 2"""
    for seed_column, count_column in (
        ("winning_seed", "wins"),
        ("losing_seed", "losses"),
    )
)

SEED_FREQUENCY_BY_ROUND = f"""
    SELECT round, list_position({ROUND_LIST}, round) AS round_no, seed,
           coalesce(wins, 0) AS wins, coalesce(losses, 0) AS losses
    FROM ({WINS_PER_SEED}) FULL JOIN ({LOSSES_PER_SEED}) USING (round, seed)
"""

SEED_FREQUENCY_LONG = f"""
    WITH wide AS ({SEED_FREQUENCY_BY_ROUND})
    SELECT round, seed, '# of wins' AS frequency_type, wins AS games FROM wide
    UNION ALL SELECT round, seed, '# of losses', losses FROM wide
"""

WINLESS_SEEDS_BY_ROUND = f"""
    WITH games AS (SELECT * FROM ({HISTORY_FEATURES}) WHERE {IN_SIX_ROUNDS} AND year IS NOT NULL)
    SELECT year, round, losing_seed AS seed, count(*) AS losses
    FROM games l
    WHERE losing_seed IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM games w WHERE w.year = l.year AND w.round = l.round AND w.winning_seed = l.losing_seed
    )
    GROUP BY 1, 2, 3
"""

UPSET_FREQUENCY = f"SELECT is_upset, count(*) AS games FROM ({HISTORY_FEATURES}) WHERE is_upset IS NOT NULL GROUP BY 1"

UPSET_RATE_TRENDS = f"""
    SELECT year, coalesce(round, 'All') AS round, count(*) AS games,
           {count_where("low_seed::BIGINT - high_seed >= 3")} AS possible, {count_where("is_upset = 1")} AS upsets,
           upsets / nullif(possible, 0) AS upset_rate
    FROM ({HISTORY_FEATURES}) h
    WHERE {IN_SIX_ROUNDS} AND year IS NOT NULL AND is_upset IS NOT NULL
    GROUP BY GROUPING SETS ((h.year, h.round), (h.year))
"""

SEED_PAIRING_WIN_RATES = f"""
    SELECT least(winning_seed, losing_seed) AS high_seed, greatest(winning_seed, losing_seed) AS low_seed,
           count(*) AS games, {count_where("winning_seed < losing_seed")} AS favorite_wins,
           favorite_wins / games AS win_rate,
           avg(sign(losing_seed - winning_seed) * (winning_score::BIGINT - losing_score)) AS mean_margin,
           {count_where("overtime > 0")} AS overtime_games
    FROM game_history WHERE {BOTH_SEEDS_IN_BRACKET} AND winning_seed <> losing_seed GROUP BY 1, 2
"""

HISTORY_EXACT_SAMPLE = f"""
    SELECT history_id, round, winning_seed, losing_seed, split FROM ({exact_split_sql("game_history", "history_id")})
"""

_CONTENT_COLUMNS = [
    "game_date",
    "round",
    "region",
    "winning_seed",
    "winner",
    "losing_seed",
    "loser",
]

HISTORY_HOLDOUT_DISTINCT = f"""
    WITH games AS ({HISTORY_FEATURES}),
    unseen AS (SELECT {", ".join(_CONTENT_COLUMNS)} FROM games EXCEPT SELECT {", ".join(_CONTENT_COLUMNS)} FROM games WHERE {IS_TRAIN})
    SELECT min(history_id) AS history_id, u.*
    FROM unseen u JOIN games g ON {" AND ".join(f"u.{column} IS NOT DISTINCT FROM g.{column}" for column in _CONTENT_COLUMNS)}
    GROUP BY ALL
"""

SEED_INDEXES = ", ".join(
    f"CASE WHEN {column} BETWEEN 1 AND 16 THEN {column} - 1 END AS {column}_index"
    for column in ("winning_seed", "losing_seed", "high_seed", "low_seed")
)


def _vocabulary_sql(*columns: str) -> str:
    distinct_values_sql = " UNION ".join(
        f"SELECT DISTINCT {column} AS text FROM game_history" for column in columns
    )
    return f"(SELECT text, row_number() OVER (ORDER BY text) - 1 AS place FROM ({distinct_values_sql}) WHERE text IS NOT NULL)"


ENCODE_HISTORY_CATEGORIES = f"""
    SELECT history_id, {SEED_INDEXES},
           a.place AS round_index, b.place AS region_index, c.place AS favorite_index, d.place AS underdog_index
    FROM ({HISTORY_FEATURES})
    LEFT JOIN {_vocabulary_sql("round")} a ON a.text = round
    LEFT JOIN {_vocabulary_sql("region")} b ON b.text = region
    LEFT JOIN {_vocabulary_sql("winner", "loser")} c ON c.text = favorite
    LEFT JOIN {_vocabulary_sql("winner", "loser")} d ON d.text = underdog
"""
