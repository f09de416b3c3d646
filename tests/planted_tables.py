"""Model training data: a synthetic league whose results depend on team strength, mixed with the edge-case rows."""

from __future__ import annotations

import random

from seedline.operators.history import ROUNDS
from seedline.sources.schemas import BOX_SCORE_STATS
from tests.awkward_tables import SEASONS, make_edge_case_tables

TEAMS = tuple(range(101, 133))


def make_synthetic_league_tables(seed: int = 11) -> dict[str, list[dict]]:
    """Return the edge-case tables plus a 32-team league with 300 regular and 600 tournament games per season."""
    rng = random.Random(seed)
    tables = make_edge_case_tables()
    names = {team: "".join(rng.choices("bdeilmnoru", k=9)).title() for team in TEAMS}
    tables["teams"] += [
        {
            "team_id": team,
            "team_name": names[team],
            "league_id": 7,
            "first_season": 2000,
            "last_season": 2020,
        }
        for team in TEAMS
    ]

    def simulate_game(season: int, strength: dict[int, float]) -> dict:
        points = {
            team: rng.gauss(70 + strength[team], 8) for team in rng.sample(TEAMS, 2)
        }
        loser, winner = sorted(points, key=points.get)
        result = {
            "w_team_id": winner,
            "w_score": int(points[winner]) + 1,
            "l_team_id": loser,
        }
        return result | {
            "l_score": int(points[loser]),
            "season": season,
            "day_num": rng.randrange(28),
        }

    def sample_name_variant(team: int) -> str:
        name = names[team]
        return rng.choices(
            [name, name.upper(), name[:4] + name[5:]], weights=[8, 1, 1]
        )[0]

    for season in SEASONS:
        strength = {team: rng.gauss(0, 8) for team in TEAMS}
        ranked = sorted(TEAMS, key=lambda team: -strength[team] + rng.gauss(0, 3))
        seeds = {team: rank // 2 + 1 for rank, team in enumerate(ranked)}
        tables["tourney_seedings"] += [
            {"season": season, "team_id": team, "seed_code": f"X{seeds[team]:02d}"}
            for team in TEAMS
        ]
        for _ in range(300):
            game = simulate_game(season, strength)
            box_score = {
                f"{side}_{name}": game[f"{side}_score"] // 3
                for side in "wl"
                for name in BOX_SCORE_STATS
            }
            tables["regular_games"].append(game)
            tables["regular_box_scores"].append(game | box_score)
        for _ in range(600):
            game, game_id = (
                simulate_game(season, strength),
                len(tables["tourney_games"]) + 1000,
            )
            tables["tourney_games"].append(game | {"game_id": game_id})
            tables["game_history"].append(
                {
                    "history_id": game_id,
                    "date_text": f"3/{game['day_num'] + 1}/{season}",
                    "round": rng.choice(ROUNDS[:2]),
                    "region": "North",
                    "winning_seed": seeds[game["w_team_id"]],
                    "winner": sample_name_variant(game["w_team_id"]),
                    "winning_score": game["w_score"],
                    "losing_seed": seeds[game["l_team_id"]],
                    "loser": sample_name_variant(game["l_team_id"]),
                    "losing_score": game["l_score"],
                }
            )
    return tables
