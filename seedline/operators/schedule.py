"""Head-to-head matchups, partitioned once for iterations that aggregate over each team's opponents.

Teams only play each other within a season, so each season is hashed into as many buckets as its size requires, and
each matchup is stored in the opponent's bucket. An iteration then shuffles one partial sum per team and bucket
instead of one row per matchup.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedline.functions.rates import margin
from seedline.operators.joins import HotKeys, summarize
from seedline.operators.seasons import (
    TEAM_SEASON_KEY,
    filter_valid_team_pairs,
    with_team_pair,
)
from seedline.session import cached, scratch_table, task_count

# Team-season key plus ``part`` (the partition holding this row) and ``home`` (the partition of the team's bucket).
PARTITIONED_TEAM_KEY = ["part", "home", *TEAM_SEASON_KEY]

# Approximate maximum number of teams per bucket, so that their values fit in a hash table.
SLICE_TEAMS = 1_000_000

# Minimum number of matchups that justifies the overhead of a task.
_MEETINGS_PER_TASK = 100_000


def meetings(games: DataFrame, metric: Literal["wins", "margin"]) -> DataFrame:
    """Return the head-to-head ``games`` count and the team's ``metric`` total per team-season and ``opponent_id``."""
    a_won = F.col("w_team_id") == F.col("team_a")
    pair_key = ["season", "team_a", "team_b"]
    score_margin = margin("w_score", "l_score")
    team_a_value, team_b_total_sql = {
        "wins": (a_won.cast("int"), "games - total"),
        "margin": (F.when(a_won, score_margin).otherwise(-score_margin), "-total"),
    }[metric]
    results = with_team_pair(filter_valid_team_pairs(games)).select(
        *pair_key, team_a_value.alias("total")
    )
    pair_totals = scratch_table(
        summarize(
            results,
            pair_key,
            F.count("*").alias("games"),
            F.sum("total").alias("total"),
        )
    )
    unpivot_sql = f"stack(2, team_a, team_b, total, team_b, team_a, {team_b_total_sql}) AS (team_id, opponent_id, {metric})"
    return pair_totals.selectExpr("season", "games", unpivot_sql)


@dataclass(frozen=True)
class PartitionedSchedule:
    """Cached matchup ``rows`` in ``parts`` partitions, with the key hashes of the ``hot`` (skewed) teams.

    A team that plays nearly every other team would skew its bucket. Its matchups are stored in the other teams'
    buckets instead, and its own values are replicated to every partition.
    """

    rows: DataFrame
    parts: int
    hot: list[int]

    def sum_by_team(self, rows: DataFrame, **terms: Column | str) -> DataFrame:
        """Sum each term per ``PARTITIONED_TEAM_KEY``. ``rows`` must derive from ``self.rows`` or from ``facing``."""
        partial_sums = rows.groupBy(*PARTITIONED_TEAM_KEY).agg(
            *[F.sum(term).alias(name) for name, term in terms.items()]
        )
        hot_key_partitions = F.when(
            F.xxhash64(*TEAM_SEASON_KEY).isin(self.hot),
            F.sequence(F.lit(0), F.lit(self.parts - 1)),
        )
        shuffled = self._deal(
            partial_sums.withColumn(
                "part", F.explode(hot_key_partitions.otherwise(F.array("home")))
            )
        )
        return shuffled.groupBy(*PARTITIONED_TEAM_KEY).agg(
            *[F.sum(name).alias(name) for name in terms]
        )

    def facing(self, teams: DataFrame, *value_cols: str) -> DataFrame:
        """Join each matchup to the opponent's ``value_cols`` in the partitioned ``teams``, as ``their_<name>``."""
        opponent_cols = [f"{name} AS their_{name}" for name in value_cols]
        opponents = teams.selectExpr(
            "part", "season", "team_id AS opponent_id", *opponent_cols
        )
        return self.rows.join(
            opponents.hint("shuffle_hash"), ["part", "season", "opponent_id"]
        )

    def stored(self, teams: DataFrame) -> DataFrame:
        """Materialize ``teams`` to truncate its lineage, then restore its partitioning."""
        return self._deal(scratch_table(teams))

    def result(self, teams: DataFrame) -> DataFrame:
        """Drop the replicated rows from ``teams`` and materialize the result so it outlives the cached schedule."""
        return scratch_table(teams.filter("part = home").drop("part", "home"))

    def _deal(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self.parts, "part")


@contextmanager
def cached_schedule(rows: DataFrame) -> Iterator[PartitionedSchedule]:
    """Partition and cache matchup ``rows`` for the duration of a ``with`` block. They should be read from storage."""
    spark = rows.sparkSession
    size_aggs = map(
        F.expr, ["count(*) AS meetings", "approx_count_distinct(team_id) AS teams"]
    )
    seasons = scratch_table(
        rows.groupBy(F.col("season").alias("_season")).agg(*size_aggs)
    )
    total_matchups, total_teams = (
        total or 0 for total in seasons.agg(F.sum("meetings"), F.sum("teams")).first()
    )
    matchups_per_core = max(
        total_matchups // spark.sparkContext.defaultParallelism, _MEETINGS_PER_TASK
    )
    seasons = seasons.selectExpr(
        "_season",
        f"ceil(greatest(meetings / {matchups_per_core}, teams / {SLICE_TEAMS})) AS _slices",
    )
    # Buckets get one partition each if they are large and few; otherwise they are assigned round-robin.
    max_partitions = min(
        total_matchups // _MEETINGS_PER_TASK + 1,
        4 * task_count(spark) + 2 * total_teams // SLICE_TEAMS,
    )
    num_partitions = min(seasons.agg(F.sum("_slices")).first()[0] or 1, max_partitions)
    seasons = seasons.selectExpr("*", "sum(_slices) OVER (ORDER BY _season) AS _end")

    def get_partition_id(team_col: str) -> Column:
        return F.expr(
            f"int(pmod(_end - pmod(xxhash64({team_col}), _slices), {num_partitions}))"
        )

    hot_hashes = HotKeys(rows, TEAM_SEASON_KEY).hashes
    partition_id = F.when(
        F.xxhash64("season", "opponent_id").isin(hot_hashes),
        get_partition_id("team_id"),
    ).otherwise(get_partition_id("opponent_id"))
    matchups = rows.join(F.broadcast(seasons), F.expr("season <=> _season"))
    matchups = matchups.select(
        partition_id.alias("part"),
        get_partition_id("team_id").alias("home"),
        *rows.columns,
    )
    with cached(matchups.repartitionById(num_partitions, "part")) as partitioned:
        # Spark only knows a cached DataFrame's partitioning once the cache is materialized.
        partitioned.count()
        yield PartitionedSchedule(partitioned, num_partitions, hot_hashes)
