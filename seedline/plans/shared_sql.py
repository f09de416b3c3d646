"""DuckDB fragments that several SQL statements build on.

The statements favor the literal definition over speed, with separate aggregates, joins and unions
where the jobs use one pass, so that they check the jobs independently.
"""

BOX_STATS = "fgm fga fga3 ftm fta oreb dreb ast tov stl blk pf".split()

ROUND_LIST = """['Round of 64', 'Round of 32', 'Sweet Sixteen', 'Elite Eight', 'National Semifinals',
                 'National Championship']"""

IN_SIX_ROUNDS = f"list_contains({ROUND_LIST}, round)"

BOTH_SEEDS_IN_BRACKET = "winning_seed BETWEEN 1 AND 16 AND losing_seed BETWEEN 1 AND 16"

IS_TRAIN = "md5('42:' || history_id) < 'b3333333'"


def count_where(condition: str) -> str:
    """The number of rows that meet ``condition``."""
    return f"count(*) FILTER (WHERE {condition})"


def parse_date_sql(text: str) -> str:
    """The date in a month/day/year text, or null."""
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                     AND NOT ends_with({text}, '/0000') THEN try_strptime({text}, '%m/%d/%Y')::DATE END"""


def unpivot_sides_sql(table: str, stats: list[str]) -> str:
    """One row per game and known team, with its opponent, ``won`` as 0 or 1, and its own ``stats``."""
    return " UNION ALL ".join(
        f"""SELECT season, day_num, {own}_team_id AS team_id, {other}_team_id AS opponent_id, {won} AS won,
                   {other}_score AS opponent_score, {", ".join(f"{own}_{stat} AS {stat}" for stat in stats)}
            FROM {table} WHERE {own}_team_id IS NOT NULL"""
        for own, other, won in (("w", "l", 1), ("l", "w", 0))
    )


GAME_SIDES = unpivot_sides_sql("regular_games", ["score"])

TEAM_SEEDS = """
    SELECT season, team_id, try_cast(substr(seed_code, 2, 2) AS INT) AS seed
    FROM tourney_seedings WHERE regexp_full_match(substr(seed_code, 2, 2), '[0-9]{2}')
"""

SEEDED_GAMES = f"""
    SELECT g.*, w.seed AS w_seed, l.seed AS l_seed
    FROM tourney_games g
    JOIN ({TEAM_SEEDS}) w ON w.season = g.season AND w.team_id = g.w_team_id
    JOIN ({TEAM_SEEDS}) l ON l.season = g.season AND l.team_id = g.l_team_id
"""
