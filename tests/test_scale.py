"""Scalability tests: single table scans, skew handling and bounded group sizes."""

import re
from collections import Counter
from itertools import accumulate, combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from seedline.catalog import JOBS
from seedline.operators.joins import (
    HotKeys,
    skew_aware_anti_join,
    lookup,
    generate_pairs,
)
from seedline.operators.ranking import with_running_totals, with_rank
from seedline.session import get_shared_dir
from tests.helpers import (
    assert_same_rows,
    get_final_plan,
    run_sql,
    statement_for,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def strained(spark):
    """Return a session that treats small tables as large, with auto-broadcast and partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "5")
    return session


def test_skew_join_applies_between_aggregations_on_join_key(strained):
    df = strained.range(0, 90_000, 1, 6).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS team", "xxhash64(id) AS points"
    )
    max_points_df = df.groupBy("team").agg(F.max("points").alias("best"))
    counts_df = (
        lookup(df, max_points_df, ["team"])
        .groupBy("team")
        .agg(F.expr("count_if(points <= best) AS games"))
    )
    assert "skew=true" in get_final_plan(counts_df)
    assert dict(counts_df.collect())[-1] == 30_000


def test_anti_join_filters_hot_keys_with_broadcast_join(strained):
    key_expr = (
        "CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN -2 WHEN 2 THEN NULL ELSE id END AS game"
    )
    df = strained.range(40_000).selectExpr(key_expr)
    excluded_df = strained.range(-1, 400).toDF("game")
    result_df = skew_aware_anti_join(df, excluded_df, ["game"], hot_rows=2000)
    assert "BroadcastHashJoin" in get_final_plan(result_df)
    assert Counter(row.game for row in result_df.collect()) == {
        -2: 10_000,
        None: 10_000,
    } | Counter(range(403, 40_000, 4))


def test_compressible_hot_and_null_keys_are_spread_across_partitions(strained):
    df = strained.range(0, 48_000, 1, 12).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS team"
    )
    lookup_df = strained.range(-1, 400).selectExpr("id", "true AS listed")
    joined_df = HotKeys(df, ["team"], hot_rows=2000).lookup(
        df, lookup_df, {"team": "id"}
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("listed"))
        .collect()
    )
    _, row_counts, match_counts = zip(*partition_counts, strict=True)
    assert (sum(row_counts), sum(match_counts)) == (48_000, 16_133) and max(
        row_counts
    ) < 8000


@pytest.mark.parametrize(
    "job", ["strength_of_schedule", "weekly_elo_ratings", "validate_regular_games"]
)
def test_salting_hot_keys_preserves_results(spark, data_dirs, monkeypatch, job):
    monkeypatch.setattr("seedline.operators.joins.HOT_ROWS", 1)
    assert_same_rows(
        JOBS[job](spark, data_dirs["planted"]),
        run_sql(statement_for(job), data_dirs["planted"]),
    )


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="bigint"):
        lookup(spark.range(1), spark.range(1).selectExpr("int(id)"), ["id"])


def test_running_totals_accumulate_across_range_partitions(strained):
    df = strained.range(600).selectExpr("if(id % 3 = 0, NULL, id % 7) AS team", "id")
    actual = with_running_totals(
        df, ["team"], [F.desc("id")], {"total": "id"}
    ).collect()
    for team in {row.team for row in actual}:
        team_rows = sorted(
            (row for row in actual if row.team == team), key=lambda row: -row.id
        )
        assert [row.total for row in team_rows] == list(
            accumulate(row.id for row in team_rows)
        )
    assert len(actual) == 600


def test_ties_share_rank_across_range_partitions(strained):
    df = strained.range(300).selectExpr("id", "if(id % 3 = 0, 40, id % 90) AS score")
    ranked = with_rank(df, ["score"]).collect()
    assert [row.place for row in ranked] == [
        1 + sum(other.score > row.score for other in ranked) for row in ranked
    ]


def test_blockwise_pairing_of_large_group_emits_each_pair_once(spark):
    members_df = spark.range(50).selectExpr("id div 45 AS league", "id")
    pairs_df = generate_pairs(members_df, ["league"], ["id"], block_size=4).selectExpr(
        "first.id AS a", "second.id AS b"
    )
    assert to_sorted_tuples(pairs_df) == [
        *combinations(range(45), 2),
        *combinations(range(45, 50), 2),
    ]


@pytest.mark.parametrize(
    ("job", "scans", "shuffles"),
    [
        ("season_records", 1, 1),
        ("season_box_stats", 1, 1),
        ("seed_frequency_long", 1, 1),
        ("basic_matchups", 3, 5),
    ],
)
def test_core_jobs_scan_each_table_once_and_stay_in_the_jvm(
    strained, data_dirs, job, scans, shuffles
):
    plan = get_final_plan(JOBS[job](strained, data_dirs["awkward"]))
    assert (plan.count("FileScan"), len(re.findall(r"- Exchange", plan))) == (
        scans,
        shuffles,
    )
    assert not re.search(
        r"Python|Pandas|CartesianProduct|NestedLoop|SinglePartition|w_loc", plan
    )


def make_mock_cluster_session(checkpoint_dir):
    """Return a mock YARN session and a list that records the paths passed to setCheckpointDir."""
    recorded_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return (
        SimpleNamespace(
            conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
        ),
        recorded_dirs,
    )


def test_cluster_uses_configured_checkpoint_dir():
    session, recorded_dirs = make_mock_cluster_session("hdfs:///shared")
    assert [get_shared_dir(session)] == recorded_dirs == ["hdfs:///shared"]


def test_cluster_without_checkpoint_dir_raises_instead_of_using_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_cluster_session(None)[0])
