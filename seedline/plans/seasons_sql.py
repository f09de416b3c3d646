"""DuckDB SQL equivalents of the regular-season jobs."""

from seedline.plans.shared_sql import (
    BOX_STATS,
    GAME_SIDES,
    count_where,
    unpivot_sides_sql,
)


def _weighted_means_sql(
    table: str, stats: dict[str, str], extra_columns: str = ""
) -> str:
    def outcome_means_sql(side: str) -> str:
        means = ", ".join(
            f"avg({side}_{stat}) AS {alias}" for alias, stat in stats.items()
        )
        return f"SELECT season, {side}_team_id AS team_id, count(*) AS n, {means} FROM {table} GROUP BY 1, 2"

    weighted_means = ", ".join(
        f"(w.n * w.{alias} + l.n * l.{alias}) / (w.n + l.n) AS {alias}"
        for alias in stats
    )
    return f"""
        SELECT season, team_id, w.n AS wins, l.n AS losses, {extra_columns} {weighted_means}
        FROM ({outcome_means_sql("w")}) w JOIN ({outcome_means_sql("l")}) l USING (season, team_id)
    """


SEASON_RECORDS = _weighted_means_sql(
    "regular_games", {"ppg": "score"}, "w.n / (w.n + l.n) AS win_pct,"
)

SEASON_BOX_STATS = _weighted_means_sql(
    "regular_box_scores", {"ppg": "score", **{stat: stat for stat in BOX_STATS}}
)

TEAM_OUTCOME_SPLITS = f"""
    SELECT season, team_id, {count_where("won = 1")} AS wins, {count_where("won = 0")} AS losses,
           avg(won) AS win_pct, avg(score) FILTER (WHERE won = 1) AS points_in_wins,
           avg(score) FILTER (WHERE won = 0) AS points_in_losses, avg(score) AS mean_points
    FROM ({GAME_SIDES}) GROUP BY season, team_id
"""

BOX_MEANS_BY_OUTCOME = f"""
    SELECT season, team_id, if(won = 1, 'win', 'loss') AS outcome, count(*) AS games, avg(score) AS points,
           {", ".join(f"avg({stat}) AS {stat}" for stat in BOX_STATS)}
    FROM ({unpivot_sides_sql("regular_box_scores", ["score", *BOX_STATS])}) GROUP BY 1, 2, 3
"""

PREGAME_TEAM_FORM = f"""
    WITH sides AS (SELECT * FROM ({GAME_SIDES}) WHERE day_num IS NOT NULL)
    SELECT d.season, d.team_id, d.day_num, {count_where("won = 1")} AS prior_wins,
           {count_where("won = 0")} AS prior_losses, avg(won) AS prior_win_pct, avg(score) AS prior_ppg,
           avg(score) FILTER (WHERE s.day_num >= d.day_num::BIGINT - 28) AS recent_ppg
    FROM (SELECT DISTINCT season, team_id, day_num FROM sides) d
    LEFT JOIN sides s ON s.season = d.season AND s.team_id = d.team_id AND s.day_num < d.day_num
    GROUP BY 1, 2, 3
"""

STRENGTH_OF_SCHEDULE = f"""
    WITH sides AS (SELECT * FROM ({GAME_SIDES}) WHERE team_id <> opponent_id),
    elsewhere AS (
        SELECT p.season, p.team_id, p.opponent_id, avg(s.won) AS share
        FROM (SELECT DISTINCT season, team_id, opponent_id FROM sides) p
        JOIN sides s ON s.season = p.season AND s.team_id = p.opponent_id AND s.opponent_id <> p.team_id
        GROUP BY 1, 2, 3
    ),
    first_order AS (
        SELECT season, team_id, count(*) AS games, avg(won) AS win_pct, avg(share) AS opponent_win_pct
        FROM sides LEFT JOIN elsewhere USING (season, team_id, opponent_id) GROUP BY 1, 2
    ),
    second_order AS (
        SELECT s.season, s.team_id, avg(f.opponent_win_pct) AS second_order_win_pct
        FROM sides s JOIN first_order f ON f.season = s.season AND f.team_id = s.opponent_id GROUP BY 1, 2
    )
    SELECT * FROM first_order JOIN second_order USING (season, team_id)
"""

_VALID_GAMES = "(FROM regular_games WHERE w_team_id <> l_team_id AND w_score > l_score AND l_score >= 0)"

OPPONENT_ADJUSTED_RATINGS = f"""
    WITH RECURSIVE sides AS MATERIALIZED ({unpivot_sides_sql(_VALID_GAMES, ["score"])}),
    ratings AS (
        SELECT 0 AS step, season, team_id, count(*) AS games, avg(score::BIGINT - opponent_score) AS mean_margin,
               100::DOUBLE AS rating
        FROM sides GROUP BY season, team_id
        UNION ALL
        SELECT own.step + 1, own.season, own.team_id, own.games, own.mean_margin,
               (own.rating + own.mean_margin + avg(other.rating)) / 2
        FROM ratings own
        JOIN sides s ON s.season = own.season AND s.team_id = own.team_id
        JOIN ratings other ON other.season = s.season AND other.team_id = s.opponent_id
        WHERE own.step < 20
        GROUP BY own.step, own.season, own.team_id, own.games, own.mean_margin, own.rating
    )
    SELECT * EXCLUDE (step) FROM ratings WHERE step = 20
"""

WEEKLY_ELO_RATINGS = f"""
    WITH RECURSIVE sides AS MATERIALIZED (
        SELECT *, day_num // 7 AS week FROM ({GAME_SIDES}) WHERE team_id <> opponent_id AND day_num BETWEEN 0 AND 366
    ),
    ratings AS (
        SELECT 0 AS week, season, team_id, count(*) AS games, count(DISTINCT sides.week) AS weeks,
               1500::DOUBLE AS rating
        FROM sides GROUP BY season, team_id
        UNION ALL
        SELECT own.week + 1, own.season, own.team_id, own.games, own.weeks,
               own.rating + 20 * coalesce(avg(s.won - 1 / (1 + pow(10, (other.rating - own.rating) / 400))), 0)
        FROM ratings own
        LEFT JOIN sides s ON s.season = own.season AND s.team_id = own.team_id AND s.week = own.week
        LEFT JOIN ratings other ON other.season = s.season AND other.team_id = s.opponent_id
        WHERE own.week <= 52
        GROUP BY own.week, own.season, own.team_id, own.games, own.weeks, own.rating
    )
    SELECT * EXCLUDE (week) FROM ratings WHERE week = 53
"""

APPROX_BOX_QUANTILES = f"""
    WITH cells AS (
        UNPIVOT (SELECT * EXCLUDE (day_num, w_team_id, l_team_id, w_loc, num_ot) FROM regular_box_scores)
        ON COLUMNS(* EXCLUDE (season)) INTO NAME heading VALUE amount
    ),
    ranked AS (
        SELECT season, substr(heading, 3) AS statistic, amount,
               row_number() OVER (PARTITION BY season, statistic ORDER BY amount) AS place,
               count(*) OVER (PARTITION BY season, statistic) AS n
        FROM cells
    )
    SELECT season, statistic, count(*) AS value_count,
           {", ".join(f"min(amount) FILTER (WHERE 100 * place >= {p} * n) AS p{p:02d}" for p in (1, 25, 50, 75, 99))}
    FROM ranked GROUP BY 1, 2
"""
