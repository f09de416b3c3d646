"""Tests for aggregation on high-cardinality, possibly skewed keys."""

from pyspark.sql import functions as F

from seedline.operators.joins import summarize
from seedline.plans.seasons import season_box_stats
from tests.helpers import assert_same_rows, get_final_plan, run_sql, statement_for


def test_summarize_matches_group_by_for_hot_null_and_rare_keys(spark, monkeypatch):
    monkeypatch.setattr("seedline.operators.joins.GROUPED_ROWS", 5000)
    monkeypatch.setattr("seedline.operators.joins.HOT_ROWS", 2000)
    df = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 700 END AS team", "id"
    )
    agg_exprs = F.count("*").alias("games"), F.sum("id").alias("points")
    actual_df = summarize(df, ["team"], *agg_exprs)
    assert "Union" in get_final_plan(actual_df)
    assert_same_rows(actual_df, df.groupBy("team").agg(*agg_exprs))


def test_large_box_score_input_skips_map_side_aggregation(
    spark, data_dirs, monkeypatch
):
    monkeypatch.setattr("seedline.operators.joins.GROUPED_ROWS", 100)
    stats_df = season_box_stats(spark, data_dirs["planted"])
    after_shuffle, before_shuffle = get_final_plan(stats_df).split("- Exchange")
    assert "HashAggregate" in after_shuffle and "HashAggregate" not in before_shuffle
    assert_same_rows(
        stats_df, run_sql(statement_for("season_box_stats"), data_dirs["planted"])
    )
