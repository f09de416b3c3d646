"""Tests that the join strategies for large or skewed tables return the same rows as plain joins."""

import pytest
from pyspark.sql import functions as F

from seedline.llm import skew
from seedline.llm.components import connected_components
from seedline.llm.decontamination import drop_contaminated
from seedline.llm.exact_dedup import drop_exact_duplicates
from seedline.llm.near_dedup import drop_near_duplicates
from seedline.session import scratch_table
from seedline.sources.tables import create_local_df
from tests.helpers import to_sorted_tuples
from tests.llm.samples import documents, replace_words, make_random_text

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture(autouse=True)
def large_table_routes(spark, monkeypatch):
    """Force the large-table join strategies and disable coalescing so small inputs span multiple partitions."""
    monkeypatch.setattr("seedline.llm.skew.BROADCAST_ROWS", -1)
    monkeypatch.setattr("seedline.operators.joins.HOT_ROWS", 300)
    spark.conf.set(COALESCE_PARTITIONS_KEY, "false")
    yield
    spark.conf.unset(COALESCE_PARTITIONS_KEY)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_prefiltered_salted_lookup_matches_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "SIEVE_WORDS", 20)
    df = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0L WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 6000, 7).selectExpr("id AS key", "-id AS value")
    result_df = skew.lookup_with_minimal_shuffle(df, lookup_df, "key", how)
    assert sorted(result_df.collect()) == sorted(
        df.join(lookup_df, "key", how).select(*result_df.columns).collect()
    )


def test_prefilter_excludes_most_unmatched_rows_from_shuffle(spark, monkeypatch):
    monkeypatch.setattr(skew, "SIEVE_WORDS", 1000)
    candidates_df, _ = skew._split_by_possible_match(
        spark.range(110_000), spark.range(10_000), "id"
    )
    assert (
        candidates_df.filter("id < 10000").count() == 10_000
        and candidates_df.filter("id >= 10000").count() < 7000
    )


def test_salting_spreads_hot_key_across_partitions(spark):
    df = spark.range(6000).selectExpr("0L AS key")
    lookup_df = spark.range(5).toDF("key").hint("merge")
    partition_counts_df = (
        skew.salted_lookup(scratch_table(df), lookup_df, ["key"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    assert len(sizes) > 1 and sum(sizes) == 6000


def test_connected_components_handles_high_degree_nodes(spark):
    edges_df = spark.range(2, 6000).selectExpr("id AS a", "10000 + id % 2 AS b")
    roots = dict(connected_components(edges_df).collect())
    assert roots == {node: 2 + node % 2 for node in [*range(4, 6000), 10000, 10001]}


def test_filters_handle_corpus_dominated_by_one_text(spark):
    hot_text = make_random_text(1, 12)
    original = make_random_text(2, 200)
    near_duplicate = replace_words(make_random_text(2, 200), 100)
    docs_df = scratch_table(
        documents(
            spark, [(1, original), (2, near_duplicate), *[(None, hot_text)] * 2000]
        )
    )
    benchmark_df = create_local_df(
        spark, [(1, hot_text)], "item_id bigint, text string"
    )
    assert to_sorted_tuples(
        drop_contaminated(docs_df, benchmark_df).select("doc_id")
    ) == [(1,), (2,)]
    assert sorted(
        row.text for row in drop_exact_duplicates(docs_df).collect()
    ) == sorted([hot_text, original, near_duplicate])
    assert sorted(
        row.text for row in drop_near_duplicates(docs_df).collect()
    ) == sorted([hot_text, near_duplicate])
