"""Declared schemas of the input tables. ``w_`` columns describe the winner, ``l_`` columns the loser."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
TEXT = StringType()
TIME = TimestampNTZType()

# Box score statistics for each team: field goals, three-pointers and free throws made and attempted,
# offensive and defensive rebounds, assists, turnovers, steals, blocks and fouls.
BOX_SCORE_STATS = (
    "fgm",
    "fga",
    "fgm3",
    "fga3",
    "ftm",
    "fta",
    "oreb",
    "dreb",
    "ast",
    "tov",
    "stl",
    "blk",
    "pf",
)

_GAME_COLUMN_TYPES = {
    "season": BIGINT,
    "day_num": INT,
    "w_team_id": BIGINT,
    "w_score": INT,
    "l_team_id": BIGINT,
    "l_score": INT,
    "w_loc": TEXT,
    "num_ot": INT,
}

GAME_COLUMNS = tuple(_GAME_COLUMN_TYPES)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "seasons": _build_schema(
        season=BIGINT,
        day_zero=TEXT,
        region_w=TEXT,
        region_x=TEXT,
        region_y=TEXT,
        region_z=TEXT,
    ),
    "teams": _build_schema(
        team_id=BIGINT,
        team_name=TEXT,
        league_id=BIGINT,
        first_season=BIGINT,
        last_season=BIGINT,
    ),
    "tourney_seedings": _build_schema(season=BIGINT, seed_code=TEXT, team_id=BIGINT),
    "regular_games": _build_schema(**_GAME_COLUMN_TYPES),
    "regular_box_scores": _build_schema(
        **_GAME_COLUMN_TYPES,
        **{f"{side}_{stat}": INT for side in "wl" for stat in BOX_SCORE_STATS},
    ),
    "tourney_games": _build_schema(game_id=BIGINT, **_GAME_COLUMN_TYPES),
    "game_history": _build_schema(
        history_id=BIGINT,
        date_text=TEXT,
        round=TEXT,
        region=TEXT,
        winning_seed=INT,
        winner=TEXT,
        winning_score=INT,
        losing_seed=INT,
        loser=TEXT,
        losing_score=INT,
        overtime=INT,
    ),
    "game_picks": _build_schema(
        pick_id=BIGINT,
        history_id=BIGINT,
        forecaster_id=BIGINT,
        favorite_prob=DoubleType(),
        picked_seed=INT,
        submitted_at=TIME,
    ),
    "game_corrections": _build_schema(
        correction_id=BIGINT, issued_at=TIME, voided=BooleanType(), **_GAME_COLUMN_TYPES
    ),
    "delivered_files": _build_schema(
        file_id=BIGINT, file_name=TEXT, kind=TEXT, sent_at=TIME, content=TEXT
    ),
}
