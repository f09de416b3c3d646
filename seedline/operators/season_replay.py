"""Weekly Elo ratings for seasons small enough for one task, using a single shuffle for all weeks.

Teams only play each other within a season, so seasons can be replayed independently. A task streams a season's
games in week order and keeps only a few numbers per team in memory.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedline.session import scratch_table, task_count

# Serialize this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RATINGS_SCHEMA = (
    "season bigint, team_id bigint, games bigint, weeks bigint, rating double"
)

# Approximate maximum number of teams in a season replayed by one task. Each team takes 48 bytes of state.
MOST_TEAMS = 4_000_000

# A season with up to this many games replays quickly in one task, even if it exceeds the per-core average.
FEW_GAMES = 500_000

# Maximum number of Arrow batches from the same week to process together.
_BATCHES_AT_ONCE = 64


class _SeasonState:
    """Ratings and current-week accumulators for the teams seen so far in one season, sorted by team id."""

    def __init__(self, initial_rating: float):
        self.blank = {
            "games": 0,
            "weeks": 0,
            "rating": float(initial_rating),
            "played": 0,
            "surprise": 0.0,
        }
        self.ids = np.empty(0, np.int64)
        self.values = {name: np.full(0, value) for name, value in self.blank.items()}

    def enter(self, team_ids: np.ndarray) -> np.ndarray:
        """Insert any new teams and return the indices of ``team_ids``, which must be sorted and distinct."""
        new_ids = team_ids[~np.isin(team_ids, self.ids, assume_unique=True)]
        insert_indices = self.ids.searchsorted(new_ids)
        self.ids = np.insert(self.ids, insert_indices, new_ids)
        self.values = {
            name: np.insert(array, insert_indices, self.blank[name])
            for name, array in self.values.items()
        }
        return self.ids.searchsorted(team_ids)

    def play(self, games: pa.Table, scale: float) -> None:
        """Accumulate game counts and residuals for a chunk of the week's games, using start-of-week ratings."""
        team_ids, inverse = np.unique(
            [games[name].to_numpy() for name in ("w_team_id", "l_team_id")],
            return_inverse=True,
        )
        indices = self.enter(team_ids)
        w_rating, l_rating = self.values["rating"][indices][inverse]
        residual = 1 - 1 / (1 + 10 ** ((l_rating - w_rating) / scale))
        self.values["played"][indices] += np.bincount(inverse.ravel())
        self.values["surprise"][indices] += np.bincount(
            inverse.ravel(), np.concatenate([residual, -residual])
        )

    def end_week(self, k_factor: float) -> None:
        """Update each rating by the team's mean residual (actual minus expected result) and reset the accumulators."""
        game_counts = self.values["played"]
        residual_sums = self.values["surprise"]
        self.values["games"] += game_counts
        self.values["weeks"] += game_counts > 0
        self.values["rating"] += k_factor * (residual_sums / np.maximum(game_counts, 1))
        game_counts[:], residual_sums[:] = 0, 0


def _split_by_season_and_week(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split sorted batches at every season or week boundary."""
    for batch in batches:
        run_ends = {
            end
            for name in ("season", "week")
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        yield from (batch[start:end] for start, end in pairwise(sorted({0, *run_ends})))


def find_large_seasons(games: DataFrame) -> tuple[list[int | None], int]:
    """Return the few seasons that are too large for one task, and the partition count for replaying the rest.

    A null season is always listed as large, because its games do not form a single season.
    """
    spark = games.sparkSession
    size_aggs = [
        "count(*) AS games",
        "approx_count_distinct(w_team_id) + approx_count_distinct(l_team_id) AS teams",
    ]
    season_sizes = scratch_table(games.groupBy("season").agg(*map(F.expr, size_aggs)))
    num_seasons, total_games = season_sizes.selectExpr(
        "count(*)", "coalesce(sum(games), 0)"
    ).first()
    max_games = max(total_games // spark.sparkContext.defaultParallelism, FEW_GAMES)
    large_seasons = season_sizes.filter(
        f"season IS NULL OR games > {max_games} OR teams > {MOST_TEAMS}"
    ).collect()
    # Allow several partitions per season so that seasons rarely hash to the same one.
    num_partitions = min(
        8 * num_seasons, task_count(spark) + 8 * total_games // FEW_GAMES
    )
    return [row.season for row in large_seasons], max(num_partitions, 1)


def replay_seasons(
    games: DataFrame,
    num_partitions: int,
    k_factor: float,
    initial_rating: float,
    scale: float,
) -> DataFrame:
    """Return final ratings in ``RATINGS_SCHEMA``. Each game needs a ``season``, a ``week`` and two distinct teams."""

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for season, season_batches in groupby(
            _split_by_season_and_week(batches), lambda batch: batch["season"][0]
        ):
            state = _SeasonState(initial_rating)
            for _, week_batches in groupby(
                season_batches, lambda batch: batch["week"][0]
            ):
                for chunk in batched(week_batches, _BATCHES_AT_ONCE):
                    state.play(pa.Table.from_batches(chunk), scale)
                state.end_week(k_factor)
            final_ratings = pa.table(
                {
                    "season": pa.repeat(season, len(state.ids)),
                    "team_id": state.ids,
                    **state.values,
                }
            )
            yield from final_ratings.drop_columns(["played", "surprise"]).to_batches(
                max_chunksize=1 << 16
            )

    typed_games = games.select(
        *[
            F.col(name).cast("bigint")
            for name in ("season", "week", "w_team_id", "l_team_id")
        ]
    )
    return (
        typed_games.repartition(num_partitions, "season")
        .sortWithinPartitions("season", "week")
        .mapInArrow(replay_partition, RATINGS_SCHEMA)
    )
