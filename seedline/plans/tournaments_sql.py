"""DuckDB SQL equivalents of the tournament reports."""

from seedline.plans.shared_sql import SEEDED_GAMES, count_where

UNDERDOG_WINS = f"""
    SELECT game_id, season, w.team_name AS winner, l.team_name AS loser, w_seed, l_seed, w_seed - l_seed AS seed_gap,
           (w_seed - l_seed >= 3)::INT AS is_upset, w_score::BIGINT - l_score AS margin
    FROM ({SEEDED_GAMES})
    LEFT JOIN teams w ON w.team_id = w_team_id
    LEFT JOIN teams l ON l.team_id = l_team_id
    WHERE w_seed > l_seed
"""

TEAM_TOURNAMENT_RECORD = f"""
    WITH used AS (SELECT *, w_seed - l_seed >= 3 AS upset FROM ({SEEDED_GAMES}) WHERE w_team_id <> l_team_id),
    sides AS (
        SELECT season, w_team_id AS team_id, w_seed AS seed, l_seed AS other, 1 AS won, upset FROM used
        UNION ALL SELECT season, l_team_id, l_seed, w_seed, 0, upset FROM used
    )
    SELECT team_id, team_name, count(DISTINCT season) AS seasons, {count_where("won = 1")} AS wins,
           {count_where("won = 0")} AS losses, {count_where("won = 1 AND upset")} AS upset_wins,
           {count_where("won = 0 AND upset")} AS upset_losses, sum(chance) AS expected_wins
    FROM (SELECT *, if(seed = other, 0.5, avg(won) OVER (PARTITION BY seed, other)) AS chance FROM sides)
    LEFT JOIN teams USING (team_id)
    GROUP BY 1, 2
"""

HEAD_TO_HEAD_BEFORE_GAME = f"""
    SELECT game_id, team_a, team_b, {count_where("r.w_team_id = team_a")} AS a_wins,
           {count_where("r.w_team_id = team_b")} AS b_wins,
           avg(if(r.w_team_id = team_a, 1, -1) * (r.w_score::BIGINT - r.l_score)) AS a_margin,
           max(r.season) AS last_met
    FROM (SELECT game_id, season, least(w_team_id, l_team_id) AS team_a, greatest(w_team_id, l_team_id) AS team_b
          FROM tourney_games WHERE w_team_id <> l_team_id) g
    LEFT JOIN regular_games r ON least(r.w_team_id, r.l_team_id) = team_a
         AND greatest(r.w_team_id, r.l_team_id) = team_b AND r.season <= g.season
    GROUP BY 1, 2, 3
"""

AUDIT_TOURNAMENT_FIELDS = f"""
    WITH fields AS (
        SELECT season, league_id, list(team_id) AS members
        FROM tourney_seedings JOIN teams USING (team_id) WHERE league_id IS NOT NULL GROUP BY 1, 2
    ),
    placed AS (
        SELECT season, league_id, members, l_team_id,
               coalesce(list_contains(members, w_team_id)::INT, 0)
               + coalesce(list_contains(members, l_team_id)::INT, 0) AS sides_inside
        FROM fields LEFT JOIN tourney_games USING (season)
    ),
    counted AS (
        SELECT season, league_id, members, {count_where("sides_inside = 2")} AS games,
               {count_where("sides_inside = 1")} AS stray_games,
               coalesce(list(l_team_id) FILTER (WHERE sides_inside = 2), []) AS losers
        FROM placed GROUP BY 1, 2, 3
    ),
    per_team AS (
        SELECT *, len(list_filter(losers, lambda loser: loser = team_id)) AS defeats
        FROM (SELECT *, unnest(members) AS team_id FROM counted)
    )
    SELECT season, league_id, count(*) AS entrants, games, stray_games, {count_where("defeats = 0")} AS unbeaten,
           {count_where("defeats > 1")} AS beaten_again,
           CASE WHEN unbeaten = 1 THEN min(team_id) FILTER (WHERE defeats = 0) END AS champion_id,
           unbeaten = 1 AND games = entrants - 1 AND stray_games = 0 AS complete
    FROM per_team GROUP BY season, league_id, games, stray_games
"""
