"""Small input tables of edge cases: nulls, duplicates, ties, boundary values and malformed text.

All names, dates and corrupted file contents here are synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from seedline.operators.history import ROUNDS
from seedline.sources.schemas import BOX_SCORE_STATS

SEASONS = (2002, 2008, 2009, 2014, 2016)
TEAMS = tuple(range(1, 13))
HOT_TEAM_ID = 9999
BOUNDARY_VALUES = (None, None, -1, 0, 2**31 - 1, -(2**31))
EDGE_CASE_NAMES = (
    "Alder",
    "alder",
    "Birch, Upper",
    'The "Cedars"',
    "Élan",
    "E\u0301lan",
    "学院",
    "😀",
    "ﬁr",
    "",
    "Oak",
    "Oak",
)
EDGE_CASE_DATES = (
    None,
    "",
    "2/30/2009",
    "3/7/09",
    "2009-03-07",
    " 3/7/2009",
    "3/7/2009\n",
    "0/7/2009",
    "1/1/0000",
)
EDGE_CASE_SEED_CODES = (
    "",
    "Wxx",
    "w01",
    " W01",
    "W00",
    "X17",
    "Y16ab",
    "Z05\n",
    "W1",
    "😀07b",
    "W٠١",
)

RESULT_HEADER = "Season,DayNum,WTeamID,WScore,LTeamID,LScore,WLoc,NumOT"
HISTORY_HEADER = "Date,Round,Region,Winning Seed,Winner,Winning Score,Losing Seed,Loser,Losing Score,Overtime"

RAW_CSV_FILES = [
    (
        "results",
        f"{RESULT_HEADER}\n2009,1,1,70,2,60,H,0\n\n2009,1,1,70,2,60,H,0\n{RESULT_HEADER}\n2009,1,1\n",
    ),
    (
        "results",
        f"\ufeff{RESULT_HEADER}\r\n2009,NA,,-0,007,60,NA,0\r\n2009,1,1,71.0,2,60,H,0\r\n2009,1,1,7,2,6,H,0\r",
    ),
    (
        "results",
        f'{RESULT_HEADER}\n1,2147483648,1,1,1,1,H,0\n9223372036854775807,-2147483648,1,1,1,1,"h ,0\n \n',
    ),
    (
        "results",
        "WScore,Season,Note,WScore\n+7,2009,x,1\n7,2009,,oops\n 7,2009,x,1\n7,9223372036854775808,1.,1",
    ),
    ("results", "Season\n1.5\n-2\n\nNA\n1234567890123456789"),
    ("results", "\n2009\n1,2"),
    ("results", RESULT_HEADER),
    ("results", ""),
    ("results", None),
    (
        "seedings",
        "Season,Seed,TeamID\n2009,W01,1\n2009,Y16a,2\n2009,Wxx,3\nNA,W01,4\n2009,,5\n2009,x17,\n2009,W02,6,7",
    ),
    ("seedings", "TeamID,Season\n1,2009\nx,2009"),
    ("seedings", "Seed,Season\nW01,2009"),
    (
        "history",
        f'{HISTORY_HEADER}\n3/7/2009,Play-In,"",1,"Birch, Upper","70",16,"The ""Cedars""",60,"NA"\n,,,,,,,,,',
    ),
    (
        "history",
        f'{HISTORY_HEADER}\nx,x,x,1,"open,70,2,b,60,\nx,x,x,1,a"b,70,2,b,60,\nx,x,x,1,"a"b,70,2,b,60,',
    ),
    (
        "history",
        '"WINNER",Winning.Seed,winner\r\n"""",1,b\r\n a ,1?,b\r\n"'
        + 'a,""' * 3000
        + '",2,\r\n"😀",3,""',
    ),
    ("history", 'Winner,"Loser\na,b'),
    ("notes", "Season\n2009"),
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table. Only key and required-column constraints are guaranteed to hold."""
    rng = random.Random(seed)

    def maybe_replace(
        value: object, *replacements: object, rate: float = 0.08
    ) -> object:
        return rng.choice(replacements or (None,)) if rng.random() < rate else value

    def random_timestamp() -> datetime:
        return datetime(2017, 1, 1) + timedelta(days=rng.randrange(3))

    def make_game() -> dict:
        return {
            "season": rng.choice(SEASONS),
            "day_num": maybe_replace(
                rng.choice((0, 1, 7, 28, 29, 30)), *BOUNDARY_VALUES, 367
            ),
            "w_team_id": maybe_replace(rng.choice(TEAMS[:-1]), None, 404, HOT_TEAM_ID),
            "w_score": maybe_replace(rng.randrange(70, 73), None, -5, 700),
            "l_team_id": maybe_replace(
                maybe_replace(rng.choice(TEAMS[1:])), HOT_TEAM_ID, rate=0.3
            ),
            "l_score": maybe_replace(rng.randrange(68, 71), None, None, -5, rate=0.2),
            "w_loc": maybe_replace(rng.choice("HAN"), None, "h", "H ", ""),
            "num_ot": maybe_replace(0, None, 1, 2, rate=0.2),
        }

    def make_box_score(game: dict) -> dict:
        default_stats = {
            "fgm": 25,
            "fga": 60,
            "fgm3": 5,
            "fga3": 20,
            "ftm": 15,
            "fta": 16,
            "blk": 3,
        }
        return game | {
            f"{side}_{stat}": maybe_replace(
                default_stats.get(stat, rng.randrange(20)), None, -1, 99, rate=0.02
            )
            for side in "wl"
            for stat in BOX_SCORE_STATS
        }

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def make_history_row(game: dict) -> dict:
        day = datetime(game["season"], 3, 1) + timedelta(
            days=(game["day_num"] or 0) % 40
        )
        winner, loser = (
            EDGE_CASE_NAMES[(game[f"{side}_team_id"] or 0) % len(EDGE_CASE_NAMES)]
            for side in "wl"
        )
        return {
            "date_text": maybe_replace(
                maybe_replace(f"{day.month}/{day.day}/{day.year}", f"{day:%m/%d/%Y}"),
                *EDGE_CASE_DATES,
            ),
            "round": maybe_replace(
                rng.choice(ROUNDS), None, "Play-In", "round of 64", "Losers' Final"
            ),
            "region": maybe_replace(rng.choice(("North", "Río", "")), None, "north "),
            "winning_seed": maybe_replace(
                rng.choice((1, 1, 2, 4, 5, 16)), *BOUNDARY_VALUES, 17, 9
            ),
            "winner": maybe_replace(winner, None, f" {winner.upper()} "),
            "winning_score": maybe_replace(game["w_score"], *BOUNDARY_VALUES),
            "losing_seed": maybe_replace(
                rng.choice((1, 2, 4, 5, 16, 16)), *BOUNDARY_VALUES, 99
            ),
            "loser": maybe_replace(loser, None, loser + " "),
            "losing_score": maybe_replace(game["l_score"], *BOUNDARY_VALUES),
            "overtime": game["num_ot"] or None,
        }

    def assign_ids(id_column: str, rows: list[dict]) -> list[dict]:
        return [row | {id_column: row_id} for row_id, row in enumerate(rows, -3)]

    regular_games = [make_game() for _ in range(420)]
    tourney_games = [make_game() for _ in range(220)]
    picks = [
        {
            "history_id": maybe_replace(rng.randrange(60), None, 10**6, 5, 5, rate=0.2),
            "forecaster_id": maybe_replace(
                rng.choice((1, 1, 1, 2, 3, 4)), *range(5, 25)
            ),
            "favorite_prob": maybe_replace(
                rng.randrange(11) / 10,
                None,
                float("nan"),
                -1.0,
                70.0,
                -0.0,
                0.29999999999999993,
            ),
            "picked_seed": maybe_replace(
                rng.choice((1, 1, 2, 4, 5, 16)), *BOUNDARY_VALUES, 17
            ),
            "submitted_at": maybe_replace(random_timestamp()),
        }
        for _ in range(400)
    ]
    corrections = []
    for original in rng.choices(regular_games[:50], k=80) + [
        make_game() for _ in range(10)
    ]:
        swapped = {
            "w_team_id": original["l_team_id"],
            "l_team_id": original["w_team_id"],
        }
        changes = {
            "w_score": maybe_replace(80),
            "issued_at": random_timestamp(),
            "voided": rng.choice((True, False, False, None)),
        }
        corrections.append(original | maybe_replace({}, swapped, rate=0.3) | changes)
    files = [
        {
            "file_name": f"{kind}.csv",
            "kind": kind,
            "sent_at": random_timestamp(),
            "content": content,
        }
        for kind, content in RAW_CSV_FILES
    ]
    regions = {f"region_{letter}": letter for letter in "wxyz"}
    return {
        "seasons": [{"season": 2002, "day_zero": "2/30/2002", **regions}]
        + [
            {"season": season, "day_zero": f"3/1/{season}", **regions}
            for season in SEASONS[2:]
        ],
        "teams": [
            {
                "team_id": team,
                "team_name": EDGE_CASE_NAMES[team % len(EDGE_CASE_NAMES)],
                "league_id": None if team in (3, HOT_TEAM_ID) else team // 8,
                "first_season": 2000,
                "last_season": 2020,
            }
            for team in (*TEAMS[1:], HOT_TEAM_ID)
        ],
        "tourney_seedings": [
            {
                "season": season,
                "team_id": team,
                "seed_code": maybe_replace(
                    f"W{team // 2 + 1:02d}", *EDGE_CASE_SEED_CODES, rate=0.2
                ),
            }
            for season in SEASONS
            for team in (*TEAMS, HOT_TEAM_ID, 404)
            if rng.random() < 0.95
        ],
        "regular_games": with_duplicates(regular_games),
        "regular_box_scores": with_duplicates(
            [
                make_box_score(maybe_replace(row, row | {"w_score": 1}))
                for row in regular_games[20:]
            ]
        )
        + [make_box_score(make_game()) for _ in range(10)],
        "tourney_games": assign_ids("game_id", with_duplicates(tourney_games)),
        "game_history": assign_ids(
            "history_id",
            with_duplicates([make_history_row(row) for row in tourney_games]),
        ),
        "game_picks": assign_ids("pick_id", with_duplicates(picks)),
        "game_corrections": with_duplicates(assign_ids("correction_id", corrections)),
        "delivered_files": assign_ids(
            "file_id", [*files, *files[:9], files[0] | {"file_name": "again.csv"}]
        ),
    }
