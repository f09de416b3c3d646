"""Tests for the filter audit against a reference implementation that applies the filters sequentially."""

from itertools import permutations

import pytest
from pyspark.sql import functions as F

from seedline.llm import filter_audit, jobs
from seedline.llm.filter_audit import audit_filters, compute_filter_failures
from seedline.llm.jobs_sql import FILTER_INTERACTIONS_SQL
from seedline.sources.tables import create_local_df
from tests.helpers import (
    assert_same_rows,
    get_final_plan,
    get_shared_data_dir,
    to_sorted_tuples,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents, run_sql, load_shared_table

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def make_text_with_distinct_words(count, repeats=0):
    return " ".join([f"w{i}" for i in range(count)] + ["w0"] * repeats)


# Each text narrowly passes or fails a filter's threshold.
BOUNDARY_CASES = {
    make_text_with_distinct_words(49): "A",
    make_text_with_distinct_words(50): "",
    make_text_with_distinct_words(50).replace(" ", " ", 1): "A",
    make_text_with_distinct_words(50).replace(" ", "\x0b"): "",
    make_text_with_distinct_words(65, repeats=35): "",
    make_text_with_distinct_words(64, repeats=36): "B",
    make_text_with_distinct_words(50) + "😀" + "Z" * 10: "",
    make_text_with_distinct_words(50) + "É" + "Z" * 11: "C",
    make_text_with_distinct_words(50) + "|": "D",
    "NO NO NO #": "ABCD",
}

ROWS = [
    *[(i, text, "web") for i, text in enumerate(BOUNDARY_CASES)],
    *[
        (100 + i, text, [None, "", "books"][i % 3])
        for i, text in enumerate(BOUNDARY_CASES)
    ],
    *[(*row, "odd") for row in EDGE_CASE_ROWS],
]
LABEL_ROWS = [
    (0, 1, 0),
    (0, 1, 1),
    (5, None, 1),
    (9, 1, None),
    (101, 1, 1),
    (905, 1, 0),
    (None, 1, 1),
    (777, 1, 1),
]


def corpus(spark, rows=ROWS):
    return documents(spark, rows, ", source string").withColumns(
        dict.fromkeys(["part", "hash", "words"], F.lit(0))
    )


def fails_filter(filter_id, row):
    doc_id, text = row[0], row[1] or ""
    words = text.encode().split()
    earlier_rows = (
        other for other in ROWS if None not in (doc_id, other[0]) and other[0] < doc_id
    )
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * sum("A" <= character <= "Z" for character in text) > 5 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": any((other[1] or "") == text for other in earlier_rows),
    }[filter_id]


def apply_filter_permutations():
    failed_filters = [
        {filter_id for filter_id in "ABCDE" if fails_filter(filter_id, row)}
        for row in ROWS
    ]
    ids_by_label = [
        {row[0] for row in LABEL_ROWS if row[column] == 1} - {None} for column in (1, 2)
    ]
    for source in {row[2] or "" for row in ROWS}:
        row_indices, report = [
            n for n, row in enumerate(ROWS) if (row[2] or "") == source
        ], []
        for order in map("".join, permutations("ABCDE")):
            remaining = set(row_indices)
            for step, filter_id in enumerate(order, 1):
                failing = {n for n in row_indices if filter_id in failed_filters[n]}
                removed, remaining = remaining & failing, remaining - failing
                removed_by_label = [
                    sum(ROWS[n][0] in ids for n in removed) for ids in ids_by_label
                ]
                exclusive_failures = sum(
                    failed_filters[n] == {filter_id} for n in row_indices
                )
                report.append(
                    (
                        source,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        len(failing - removed),
                        exclusive_failures,
                        *removed_by_label,
                    )
                )
        totals = {
            filter_id: sum(row[4] for row in report if row[1][row[2] - 1] == filter_id)
            for filter_id in "ABCDE"
        }
        yield from ((*row, totals[row[1][row[2] - 1]]) for row in report)


def test_filter_threshold_boundaries(spark):
    failures = to_sorted_tuples(
        compute_filter_failures(corpus(spark))
        .filter("part = 'web'")
        .select("doc_id", "failed")
    )
    failed_filters = [
        "".join(
            filter_id for bit, filter_id in enumerate("ABCDE") if bitmask >> bit & 1
        )
        for _, bitmask in failures
    ]
    assert failed_filters == list(BOUNDARY_CASES.values())


@pytest.mark.parametrize("strained", [False, True])
def test_counts_match_sequential_filtering(spark, monkeypatch, strained):
    if strained:
        monkeypatch.setattr(filter_audit, "_text_hash", lambda: F.xxhash64("text") % 2)
        monkeypatch.setattr("seedline.llm.skew.BROADCAST_ROWS", 0)
        monkeypatch.setattr("seedline.operators.joins._HOT_KEY_SAMPLE", 1.0)
        monkeypatch.setattr("seedline.operators.joins.HOT_ROWS", 1)
    report_df = audit_filters(
        corpus(spark), create_local_df(spark, LABEL_ROWS, LABEL_SCHEMA)
    )
    assert to_sorted_tuples(report_df) == sorted(apply_filter_permutations())


def test_hot_key_dedup_uses_semi_join_against_one_row_per_salt(spark):
    texts_df = spark.range(0, 120_000, 1, 6).selectExpr(
        "id AS doc_id", "if(id % 4 > 0, 'same', string(id)) AS text"
    )
    texts_df = texts_df.withColumn("hash", F.xxhash64("text"))
    duplicate_stats_df = filter_audit.find_duplicate_rows(texts_df, texts_df).agg(
        F.count("*"), F.min("doc_id")
    )
    assert (
        "LeftSemi" in (plan := get_final_plan(duplicate_stats_df))
        and "first_salt" in plan
        and "NestedLoop" not in plan
    )
    assert to_sorted_tuples(duplicate_stats_df) == [(89_999, 2)]


def test_supports_custom_filters_and_columns(spark):
    pages_df = create_local_df(
        spark,
        [("a", "x", 1), ("b", "x", 1), ("c", "yy", 1)],
        "url string, body string, shard int",
    )
    labels_df = create_local_df(spark, [], "url string, quality int, toxic int")
    report_df = audit_filters(
        pages_df,
        labels_df,
        "url",
        "body",
        "shard",
        {"S": lambda text, words: F.length(text) < 2},
    )
    expected = [("ES", 1, 1, 1), ("ES", 2, 1, 3), ("SE", 1, 2, 3), ("SE", 2, 0, 1)]
    assert (
        to_sorted_tuples(report_df.select("filter_order", "step", "removed", "shapley"))
        == expected
    )
    with pytest.raises(ValueError, match="one letter"):
        audit_filters(
            pages_df,
            labels_df,
            "url",
            "body",
            "shard",
            {"E": lambda text, words: F.lit(True)},
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_filters(
            corpus(spark, []), create_local_df(spark, LABEL_ROWS, LABEL_SCHEMA)
        ).collect()
        == []
    )


def test_job_matches_reference_sql(spark):
    expected = run_sql(
        FILTER_INTERACTIONS_SQL,
        documents=load_shared_table("documents"),
        labels=load_shared_table("labels"),
    )
    assert_same_rows(
        jobs.filter_interactions(spark, get_shared_data_dir("sf0.01")), expected
    )
