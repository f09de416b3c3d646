"""Tests for train/test splits."""

import math

import pytest

from seedline.operators.splits import split_by_exact_fraction, split_by_hash, is_train
from tests.helpers import parametrize_jobs, to_sorted_tuples


@pytest.mark.parametrize(
    ("rows", "fraction", "expected"), [(5, 0.7, 4), (15, 0.7, 10), (9, 0, 0), (9, 1, 9)]
)
def test_exact_split_rounds_halves_to_even(spark, rows, fraction, expected):
    assert (
        split_by_exact_fraction(spark.range(rows), "id", fraction)
        .filter(is_train())
        .count()
        == expected
    )


def test_exact_split_of_large_input_is_independent_of_partitioning(spark):
    input_df = spark.range(100_001)
    first, second = (
        to_sorted_tuples(split_by_exact_fraction(df, "id").filter(is_train()))
        for df in (input_df, input_df.repartition(7))
    )
    assert len(first) == 70_001
    assert first == second


def test_exact_split_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="repeats"):
        split_by_exact_fraction(spark.range(10).selectExpr("1 AS id"), "id")


def test_hash_split_rejects_fraction_above_one(spark):
    with pytest.raises(ValueError, match="fraction"):
        split_by_hash(spark.range(1), "id", 70)


@parametrize_jobs("history_exact_sample", "usual")
def test_sample_is_unbiased_across_rounds_and_seeds(outcome):
    for column in ("round", "winning_seed", "losing_seed"):
        for _, group in outcome.frame.groupby(column):
            if len(group) >= 100:
                assert abs((group.split == "train").mean() - 0.7) <= 2.5 / math.sqrt(
                    len(group)
                )
